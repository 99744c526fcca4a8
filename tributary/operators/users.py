"""A labelled user table generated inside Spark, for load tests of training and scoring.

Every value is a function of (seed, column name, row id) through ``md5``, so the table is
the same however it is partitioned, and any slice can be regenerated on its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Our own stand-in phrases for the declare column; 'yes' drives the label rule.
PHRASES = ["yes", "no", "maybe later", "not sure", "of course", "never", "absolutely",
           "ask me again", "sure thing", "no comment"]
NAMES = ["Avery", "Blake", "Casey", "Devon", "Emery", "Finley", "Gray", "Harper", "Indigo", "Jules"]


def _draw(seed: int, column: str, modulus: int) -> Column:
    h = F.md5(F.concat_ws(":", F.lit(str(seed)), F.lit(column), F.col("id").cast("string")))
    return F.pmod(F.conv(F.substring(h, 1, 8), 16, 10).cast("long"), F.lit(modulus)).cast("int")


def generate_users(spark: SparkSession, rows: int, seed: int = 42, partitions: int | None = None) -> DataFrame:
    """``rows`` users with id 0..rows-1: age 18-49, gender 0-1, degree 0-4, one of ten
    phrases, day of week 1-7, day of month 1-31, and label 0 when age > 30 and the
    phrase is exactly 'yes', otherwise 1."""
    base = spark.range(0, rows, numPartitions=partitions) if partitions else spark.range(0, rows)
    phrases = F.array(*[F.lit(p) for p in PHRASES])
    names = F.array(*[F.lit(n) for n in NAMES])
    users = base.select(
        F.col("id"),
        F.element_at(names, _draw(seed, "name", len(NAMES)) + 1).alias("name"),
        (18 + _draw(seed, "age", 32)).alias("age"),
        _draw(seed, "gender", 2).alias("gender"),
        _draw(seed, "degree", 5).alias("degree"),
        F.element_at(phrases, _draw(seed, "declare", len(PHRASES)) + 1).alias("declare"),
        (1 + _draw(seed, "day_of_week", 7)).alias("day_of_week"),
        (1 + _draw(seed, "day_of_month", 31)).alias("day_of_month"))
    label = F.when((F.col("age") > 30) & (F.col("declare") == "yes"), 0).otherwise(1).cast("int")
    return users.select("id", label.alias("label"), "name", "age", "gender", "degree", "declare",
                        "day_of_week", "day_of_month")
