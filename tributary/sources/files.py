"""Reading files with declared schemas: JSON lines, text lines and columnar files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_json(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """JSON lines. With a schema no inference pass runs and types are fixed (a field
    that does not fit its type reads as null); without one Spark infers it."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.option("mode", "PERMISSIVE").json(path)


def read_text(spark: SparkSession, path: str, whole_file: bool = False) -> DataFrame:
    """One row per line (blank lines included) in a ``value`` column, or one row per
    file with ``whole_file``."""
    return spark.read.option("wholetext", str(bool(whole_file)).lower()).text(path)


def read_files(spark: SparkSession, path: str, fmt: str = "parquet", schema=None, **options) -> DataFrame:
    """Files of any Spark format under ``path`` (Parquet by default), from any file
    system Spark reaches (local, HDFS, object stores)."""
    reader = spark.read.format(fmt)
    if schema is not None:
        reader = reader.schema(schema)
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(path)
