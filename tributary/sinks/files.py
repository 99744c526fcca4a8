"""Writing DataFrames as JSON lines or CSV.

Output is one file per task by default; ``single_file`` first gathers the rows into one
task, which suits small reports only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def _prepare(df: DataFrame, single_file: bool) -> DataFrame:
    return df.coalesce(1) if single_file else df


def write_json(df: DataFrame, path: str, mode: str = "overwrite", single_file: bool = False,
               compression: str | None = None) -> None:
    writer = _prepare(df, single_file).write.mode(mode)
    if compression:
        writer = writer.option("compression", compression)
    writer.json(path)


def write_csv(df: DataFrame, path: str, mode: str = "overwrite", sep: str = ",", header: bool = False,
              single_file: bool = False, null_value: str | None = None) -> None:
    writer = _prepare(df, single_file).write.mode(mode).option("sep", sep).option("header", str(header).lower())
    if null_value is not None:
        writer = writer.option("nullValue", null_value)
    writer.csv(path)
