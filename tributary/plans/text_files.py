"""Plain text files as lines, read once or followed as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from ..sources.files import read_text
from ..streaming import runner
from ..streaming.sources import line_stream

ARRIVED_SCHEMA = "line string, arrived_at timestamp"


def scan_lines(spark: SparkSession, folder: str) -> DataFrame:
    """One row per line of the text files in ``folder``, blank lines included. A line ends
    at LF, CR LF or a lone CR."""
    return read_text(spark, folder).withColumnRenamed("value", "line")


def follow_lines(spark: SparkSession, folder: str, out: str, checkpoint: str, until_caught_up: bool = False,
                 **run_opts) -> StreamingQuery:
    """Write every line of the text files that arrive in ``folder`` to ``out``, with the time
    at which it was received, and return the running query to watch and stop. Started again
    on the same checkpoint, it goes on where it stopped."""
    lines = line_stream(spark, folder, with_arrival_time=True).selectExpr("value AS line", "timestamp AS arrived_at")
    return runner.run(lines.writeStream.format("parquet").outputMode("append"), checkpoint, path=out,
                      until_caught_up=until_caught_up, **run_opts)


def followed_lines(spark: SparkSession, out: str) -> DataFrame:
    """The lines that ``follow_lines`` has written so far."""
    return spark.read.schema(ARRIVED_SCHEMA).parquet(out)
