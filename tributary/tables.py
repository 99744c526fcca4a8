"""Reading the input tables and the schemas the jobs declare for them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of a data folder; filters and projections reach the scan."""
    return spark.read.parquet(table_path(root, name))


# Records as a topic consumer receives them (the columns of Spark's Kafka source).
TOPIC_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestamp_type", T.IntegerType()),
])

# One declared schema for user profiles, used by training and by stream scoring alike.
PROFILE_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("label", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("gender", T.IntegerType()),
    T.StructField("degree", T.IntegerType()),
    T.StructField("declare", T.StringType()),
    T.StructField("day_of_week", T.IntegerType()),
    T.StructField("day_of_month", T.IntegerType()),
])

LOG_EVENT_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("byte_offset", T.LongType()),
    T.StructField("body", T.StringType()),
    T.StructField("headers", T.MapType(T.StringType(), T.StringType())),
    T.StructField("read_at", T.TimestampType()),
])
