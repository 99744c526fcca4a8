"""Column expressions for text: decoding bytes and the three ways of splitting lines.

All of these are built-in Spark SQL expressions, so they run inside whole-stage code
generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java's \s: space, tab, LF, VT, FF, CR.
ASCII_WHITESPACE = "[ \\t\\n\\x0B\\f\\r]"
# Anything other than ASCII letters, digits and underscore.
NON_WORD = "[^A-Za-z0-9_]"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utf8_text(c) -> Column:
    """Bytes as UTF-8 text; invalid byte sequences become U+FFFD, null stays null."""
    return F.make_valid_utf8(_col(c).cast("string"))


def is_utf8(c) -> Column:
    """True when the bytes are valid UTF-8 (null for null)."""
    return F.is_valid_utf8(_col(c).cast("string"))


def split_on_space(c) -> Column:
    """Split at each single space, keeping leading and inner empty tokens.

    Trailing empty tokens are dropped, so a line of spaces gives no tokens and an
    empty line gives one empty token (the behaviour of a JVM ``split(" ")``).
    """
    v = _col(c)
    trimmed = F.rtrim(v)
    return (F.when(v.isNull(), F.lit(None))
            .when((v != "") & (trimmed == ""), F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, " ", -1)))


def normalized_words(c) -> Column:
    """Lower-case, split at single spaces, drop empty tokens."""
    return F.filter(F.split(F.lower(_col(c)), " ", -1), lambda w: w != "")


def whitespace_tokens(c) -> Column:
    """Lower-case and split at every ASCII white-space character.

    Leading and inner empty tokens stay and trailing ones go: ' a' gives ['', 'a'],
    'A  b ' gives ['a', '', 'b'], '' gives [''] and ' ' gives [] -- the same tokens
    as ``pyspark.ml.feature.Tokenizer``.
    """
    low = F.lower(_col(c))
    trimmed = F.regexp_replace(low, ASCII_WHITESPACE + "+$", "")
    return (F.when(low.isNull(), F.lit(None))
            .when(low == "", F.array(F.lit("")))
            .when(trimmed == "", F.array().cast("array<string>"))
            .otherwise(F.split(trimmed, ASCII_WHITESPACE, -1)))


def pattern_tokens(c, pattern: str = NON_WORD) -> Column:
    """Lower-case, split at every match of ``pattern`` and drop empty tokens."""
    return F.filter(F.split(F.lower(_col(c)), pattern, -1), lambda w: w != "")


def ngrams(tokens, n: int = 2) -> Column:
    """Every run of ``n`` consecutive tokens joined by one space; none if too short."""
    t = _col(tokens)
    grams = F.transform(F.sequence(F.lit(1), F.size(t) - n + 1),
                        lambda i: F.array_join(F.slice(t, i, n), " "))
    return (F.when(t.isNull(), F.lit(None))
            .when(F.size(t) >= n, grams)
            .otherwise(F.array().cast("array<string>")))


def without_words(tokens, stop_words, case_sensitive: bool = False) -> Column:
    """Drop listed words from a token array, keeping order and repeats."""
    t = _col(tokens)
    if case_sensitive:
        words = [F.lit(w) for w in stop_words]
        return F.filter(t, lambda x: ~x.isin(*words)) if words else t
    words = [F.lit(w.lower()) for w in stop_words]
    return F.filter(t, lambda x: ~F.lower(x).isin(*words)) if words else t
