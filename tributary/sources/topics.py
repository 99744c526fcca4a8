"""Topic records: reading them as a table or a stream, and choosing start positions.

A topic record has Kafka's columns (key, value, topic, partition, offset, timestamp,
timestamp_type). On a cluster the stream comes from Spark's Kafka source
(``kafka_stream``); offline, and in tests, the same columns are read from Parquet files
(``topic_table`` / ``topic_file_stream``), so every transformation downstream is the same.

A replay after a producer or consumer restart can deliver a record again at the same
(topic, partition, offset); ``distinct_records`` keeps one copy.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.offsets import first_deliveries
from ..tables import TOPIC_SCHEMA, read_table

# Records of one micro-batch of a live topic, so that a long backlog is read in steps.
MAX_OFFSETS_PER_TRIGGER = 50_000_000

def topic_table(spark: SparkSession, root: str, table: str = "topic_records") -> DataFrame:
    """Topic records of a data folder as a bounded table."""
    return read_table(spark, root, table)


def topic_files(spark: SparkSession, root: str, table: str = "topic_records") -> DataFrame:
    """The records present now in the files a ``topic_file_stream`` reads, as a table."""
    return spark.read.schema(TOPIC_SCHEMA).parquet(f"{root.rstrip('/')}/{table}*.parquet")


def topic_file_stream(spark: SparkSession, root: str, table: str = "topic_records",
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Topic records in Parquet tables of ``root`` named ``<table>.parquet`` (or
    ``<table>*.parquet`` for later drops), read as a stream with a declared schema. A table
    is one file or a folder of part files."""
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root.rstrip('/')}/{table}*.parquet")


def kafka_stream(spark: SparkSession, bootstrap_servers: str, *, subscribe: str | None = None,
                 subscribe_pattern: str | None = None, starting_offsets: str | None = None,
                 starting_timestamp: int | None = None,
                 max_offsets_per_trigger: int | None = MAX_OFFSETS_PER_TRIGGER,
                 fail_on_data_loss: bool = True) -> DataFrame:
    """A live topic stream from Spark's Kafka source, with the same columns as
    ``topic_file_stream``. Needs the spark-sql-kafka package on the classpath."""
    reader = spark.readStream.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
    for k, v in kafka_start_options(subscribe=subscribe, subscribe_pattern=subscribe_pattern,
                                    starting_offsets=starting_offsets,
                                    starting_timestamp=starting_timestamp,
                                    max_offsets_per_trigger=max_offsets_per_trigger,
                                    fail_on_data_loss=fail_on_data_loss).items():
        reader = reader.option(k, v)
    return reader.load().withColumnRenamed("timestampType", "timestamp_type")


def kafka_start_options(*, subscribe=None, subscribe_pattern=None, starting_offsets=None,
                        starting_timestamp=None, max_offsets_per_trigger=None, fail_on_data_loss=True) -> dict:
    """Options for Spark's Kafka source. Exactly one of subscribe / subscribe_pattern,
    and at most one start position: 'earliest', 'latest', a {topic: {partition: offset}}
    mapping (inclusive), or a timestamp in milliseconds."""
    if (subscribe is None) == (subscribe_pattern is None):
        raise ValueError("give exactly one of subscribe and subscribe_pattern")
    if starting_offsets is not None and starting_timestamp is not None:
        raise ValueError("give at most one start position")
    opts = {"subscribe": subscribe} if subscribe else {"subscribePattern": subscribe_pattern}
    if isinstance(starting_offsets, dict):
        opts["startingOffsets"] = json.dumps(
            {t: {str(p): int(o) for p, o in parts.items()} for t, parts in starting_offsets.items()})
    elif starting_offsets is not None:
        if starting_offsets not in ("earliest", "latest"):
            raise ValueError(f"unknown start position {starting_offsets!r}")
        opts["startingOffsets"] = starting_offsets
    if starting_timestamp is not None:
        opts["startingTimestamp"] = str(int(starting_timestamp))
    if max_offsets_per_trigger:
        opts["maxOffsetsPerTrigger"] = str(int(max_offsets_per_trigger))
    opts["failOnDataLoss"] = str(bool(fail_on_data_loss)).lower()
    return opts


def of_topic(records: DataFrame, topic: str) -> DataFrame:
    return records.where(F.col("topic") == topic)


def distinct_records(records: DataFrame) -> DataFrame:
    """One row per (topic, partition, offset); copies from replays are dropped.

    Copies are exact, so on a table one hash aggregation over the selected columns
    removes them (select the needed columns first). A stream remembers the ranges of
    offsets it has seen, so a replayed record is dropped in whichever later batch it arrives.
    """
    if records.isStreaming:
        return first_deliveries(records)
    return records.distinct()
