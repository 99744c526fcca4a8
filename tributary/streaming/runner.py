"""Running Structured Streaming queries, and batch-keyed writes that make
``foreachBatch`` output exactly-once.

A micro-batch that fails after writing part of its output is replayed with the same
batch id. Writing each batch's output under ``batch_id=<id>`` with overwrite makes the
replay replace what the failed attempt left, so the table holds every batch once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

ONE_SECOND = {"processingTime": "1 second"}


def run(writer: DataStreamWriter, checkpoint: str, *, trigger: dict | None = None,
        until_caught_up: bool = True, path: str | None = None) -> StreamingQuery:
    """Start a query with a stable checkpoint and the given trigger (default: every
    second). With ``until_caught_up`` the call returns once everything available has
    been processed and the query has stopped; restarting on the same checkpoint
    continues where it stopped."""
    w = writer.option("checkpointLocation", checkpoint).trigger(**(trigger or ONE_SECOND))
    query = w.start(path) if path else w.start()
    if until_caught_up:
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        if query.exception() is not None:
            raise query.exception()
    return query


def batch_path(root: str, batch_id: int) -> str:
    return f"{root.rstrip('/')}/batch_id={int(batch_id)}"


def write_batch(df: DataFrame, root: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch's rows under its batch id, replacing a failed attempt."""
    df.write.mode("overwrite").format(fmt).save(batch_path(root, batch_id))


def batch_writer(root: str, transform: Callable[[DataFrame], DataFrame] | None = None):
    """A ``foreachBatch`` function writing each (transformed) batch under its id."""
    def write(df: DataFrame, batch_id: int) -> None:
        write_batch(transform(df) if transform else df, root, batch_id)
    return write


def read_if_written(spark, path: str, schema) -> DataFrame | None:
    """The Parquet table at ``path``, or None if there is none yet. Other errors stand."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def read_batches(spark, root: str, schema=None) -> DataFrame:
    """All batches written by ``write_batch`` (with their ``batch_id`` column). When no
    batch has been written yet, an empty table of ``schema`` (plus batch_id)."""
    try:
        return spark.read.option("basePath", root).parquet(f"{root.rstrip('/')}/batch_id=*")
    except AnalysisException as error:
        if schema is None or error.getCondition() != "PATH_NOT_FOUND":
            raise
        fields = list(schema.fields) + [T.StructField("batch_id", T.IntegerType())]
        return spark.createDataFrame([], T.StructType(fields))
