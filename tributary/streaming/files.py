"""Growing log files followed line by line, and the headers of their events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources import tail
from . import runner
from .spool import LINES_SCHEMA


def with_headers(headers: Column, constants: dict, path: Column | None = None, file_key: str = "file") -> Column:
    """An event's headers (null counts as empty) with constant entries and, optionally,
    the source file's path under ``file_key``; the added entries replace existing ones."""
    base = F.coalesce(headers, F.create_map().cast("map<string,string>"))
    extra = {**constants}
    pairs = [x for k, v in extra.items() for x in (F.lit(k), F.lit(v))]
    if path is not None:
        pairs += [F.lit(file_key), path]
    added = F.create_map(*pairs)
    kept = F.map_filter(base, lambda k, v: ~F.array_contains(F.map_keys(added), k))
    return F.map_concat(kept, added)


def tail_to_text(spark: SparkSession, log_dir: str, out: str, checkpoint: str, file_glob: str = "*",
                 max_bytes: int = tail.MAX_BYTES, lines_per_file: int = 1000, **run_opts) -> DataFrame:
    """Follow growing log files under ``log_dir``, writing each batch's bodies to rolling
    text files (``<out>/text/batch_id=N``) in batches of ``lines_per_file`` lines, one file each, and
    the lines with their positions to ``<out>/lines``. Restarting resumes from the
    remembered positions. Returns every line read so far."""
    tail.register(spark)
    stream = (spark.readStream.format("tail_files").option("path", log_dir).option("glob", file_glob)
              .option("max_bytes", int(max_bytes))
              .option("position_file", f"{checkpoint.rstrip('/')}-positions.json").load())

    def process(batch: DataFrame, batch_id: int) -> None:
        runner.write_batch(batch, f"{out}/lines", batch_id)
        (batch.select("body").write.mode("overwrite").option("maxRecordsPerFile", int(lines_per_file))
         .text(runner.batch_path(f"{out}/text", batch_id)))

    runner.run(stream.writeStream.foreachBatch(process), checkpoint, **run_opts)
    lines = runner.read_batches(spark, f"{out}/lines", spark.createDataFrame([], LINES_SCHEMA).schema)
    return lines.drop("batch_id")
