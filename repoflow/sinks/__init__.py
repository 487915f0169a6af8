"""Outputs: table versions, text files and result publication."""
