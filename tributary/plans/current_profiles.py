"""Every user's latest profile, kept from the running user-info stream.

The stream's state holds one record per user: the latest by timestamp, then offset, then
partition. Each batch writes the users it touched under its batch number, so a batch that
runs again replaces its own rows. Late and repeated records lose against the state, hence
the last change of a user is always the current profile.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from ..functions.records import parsed_object, user_info_columns
from ..session import run_folder
from ..sinks.topics import publish
from ..sources.topics import of_topic, topic_file_stream
from ..streaming import runner
from ..tables import PROFILE_SCHEMA, TOPIC_SCHEMA
from .profiles import profile_json

PLACE = ["timestamp", "offset", "partition"]
CHANGES = StructType([*PROFILE_SCHEMA.fields, *[TOPIC_SCHEMA[name] for name in ("partition", "offset", "timestamp")],
                      StructField("key", StringType()), StructField("value", StringType())])


def latest_profiles(records: DataFrame) -> DataFrame:
    """One row per id of decoded user-info records, a table or a stream: the latest."""
    parsed = of_topic(records, "user-info").select(*PLACE, parsed_object("value").alias("object"))
    decoded = parsed.select(*PLACE, *user_info_columns(F.col("object"))).where(F.col("id").isNotNull())
    fields = [name for name in PROFILE_SCHEMA.names if name != "id"]
    latest = decoded.groupBy("id").agg(F.max(F.struct(*PLACE, *fields)).alias("latest"))
    return latest.select("id", *[f"latest.{name}" for name in [*fields, "partition", "offset", "timestamp"]])


def follow_profiles(records: DataFrame, changes: str, checkpoint: str, bootstrap_servers: str | None = None,
                    topic: str = "user-profiles", until_caught_up: bool = False, **run_opts) -> StreamingQuery:
    """Write changed profiles to ``changes`` as records arrive, and to a live topic if
    servers are given. The query runs until its handle stops it; started again on the same
    checkpoint, it goes on where it stopped."""
    latest = latest_profiles(records).withColumns({"key": F.col("id").cast("string"), "value": profile_json()})

    def write(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(batch, changes, batch_id)
        if bootstrap_servers:
            written = batch.sparkSession.read.schema(batch.schema).parquet(runner.batch_path(changes, batch_id))
            publish(written.select("key", "value"), bootstrap_servers, topic)

    return runner.run(latest.writeStream.outputMode("update").foreachBatch(write), checkpoint,
                      until_caught_up=until_caught_up, **run_opts)


def read_profiles(spark: SparkSession, changes: str) -> DataFrame:
    """The current profile of every user, from the changes written so far."""
    written = runner.read_batches(spark, changes, CHANGES)
    columns = [name for name in written.columns if name not in ("id", "key", "value", "batch_id")]
    last = written.groupBy("id").agg(F.max_by(F.struct(*columns), "batch_id").alias("last"))
    return last.select("id", "last.*")


def current_user_profiles(spark: SparkSession, root: str, work: str | None = None) -> DataFrame:
    """Follow the user-info records of a folder until all are read; return the profiles."""
    work = work or run_folder(spark, "current-profiles")
    follow_profiles(topic_file_stream(spark, root), f"{work}/changes", f"{work}/checkpoint", until_caught_up=True)
    return read_profiles(spark, f"{work}/changes")
