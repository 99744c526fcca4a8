"""Line streams from files dropped into a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def line_stream(spark: SparkSession, folder: str, with_arrival_time: bool = False,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Unbounded lines of the text files arriving in ``folder`` (column ``value``),
    optionally stamped with the time each batch is processed."""
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    lines = reader.load(folder)
    return lines.withColumn("timestamp", F.current_timestamp()) if with_arrival_time else lines
