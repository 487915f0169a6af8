"""Description cleaning and tokenising."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Everything that is not an ASCII letter or the plain space is deleted from descriptions.
# In Java regular expressions (no UNICODE_CHARACTER_CLASS flag) \p{Alpha} is exactly [A-Za-z];
# this spelling runs several times faster than the explicit ranges on long Unicode text.
NOT_ASCII_LETTER_OR_SPACE = r"[^\p{Alpha} ]+"


def clean_text(col: Column | str) -> Column:
    """Null becomes empty, then every character other than A-Z, a-z and U+0020 is deleted.

    Nothing is trimmed and runs of spaces stay, so ``C#`` becomes ``C``, ``Real-time`` becomes
    ``Realtime`` and a newline joins the words around it.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.regexp_replace(F.coalesce(c, F.lit("")), NOT_ASCII_LETTER_OR_SPACE, "")


def split_words(col: Column | str) -> Column:
    """Split a cleaned description on single spaces; empty tokens are kept (filter them)."""
    c = F.col(col) if isinstance(col, str) else col
    return F.split(c, " ", -1)


def explode_words(col: Column | str) -> Column:
    """One row per space-separated token of a cleaned description, empty tokens included."""
    return F.explode(split_words(col))


def has_word(col: Column | str) -> Column:
    """True when a cleaned description holds at least one non-empty token."""
    c = F.col(col) if isinstance(col, str) else col
    return F.length(F.replace(c, F.lit(" "), F.lit(""))) > 0
