"""Cleaning Chinese text with built-in regular expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Punctuation and symbol categories, every Unicode white-space character (the Z
# categories plus the control white space), and ASCII letters and digits.
CLEAN_PATTERN = "[\\p{P}\\p{S}\\p{Z}\\t\\n\\x0B\\f\\r\\x{85}A-Za-z0-9]"


def clean_text(c) -> Column:
    """Delete punctuation, symbols, white space and ASCII letters and digits; Han and
    other characters stay. Cleaning twice equals cleaning once."""
    col = F.col(c) if isinstance(c, str) else c
    return F.regexp_replace(col, CLEAN_PATTERN, "")


def characters(c) -> Column:
    """The characters (code points) of a string as an array; '' gives []."""
    col = F.col(c) if isinstance(c, str) else c
    return F.filter(F.split(col, "", -1), lambda x: x != "")
