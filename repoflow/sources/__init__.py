"""Readers for the landed tables and for raw search responses and wire lines."""
