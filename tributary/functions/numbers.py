"""Parsing typed numbers: a scalar function registered for SQL.

Accepts an optional '+' or '-' followed by one or more decimal digits of any script
(full-width '３２' is 32) and nothing else, and a value that fits 32 bits; anything else
(null, empty, surrounding spaces, '34.0', words, 18-digit numbers) gives null.
Runs as a vectorised pandas UDF.
"""

from __future__ import annotations

import re

import pandas as pd
from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_SIGNED_DIGITS = re.compile(r"[+-]?\d+")
_INT_MIN, _INT_MAX = -(2 ** 31), 2 ** 31 - 1


def parse_int32_value(text):
    if text is None or not isinstance(text, str) or not _SIGNED_DIGITS.fullmatch(text):
        return None
    digits = "".join(str(int(digit)) for digit in text.lstrip("+-")).lstrip("0") or "0"
    if len(digits) > 10:
        return None
    value = -int(digits) if text[0] == "-" else int(digits)
    return value if _INT_MIN <= value <= _INT_MAX else None


@F.pandas_udf(T.IntegerType())
def parse_int32(texts: pd.Series) -> pd.Series:
    return texts.map(parse_int32_value).astype("Int32")


def register_parse_int(spark: SparkSession, name: str = "parse_int32") -> None:
    if not name:
        raise ValueError("the function needs a non-empty name")
    spark.udf.register(name, parse_int32)
