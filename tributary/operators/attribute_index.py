"""A bitmap index from attribute values to the ids of the rows that hold them.

The index is a Parquet table of (part, column, value, word, bits), stored by column and sorted
by value. Bit ``i`` of ``bits`` stands for the id ``64 * word + i``. A common value takes one
row for 64 ids, a rare one never takes more rows than it has ids, and every step is a built-in
aggregate over ``word``, so no value is ever held whole by one task.

Each batch of new or changed rows is added as a ``part`` of its own. For every column, entries
without a value mark all ids of the batch; what earlier parts say about those ids no longer
counts. Adding a batch twice under one number changes nothing.

Values are compared as text. A null value never matches, and rows without an id are left out.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def attribute_bitmaps(rows: DataFrame, columns: Iterable[str], key: str = "id") -> DataFrame:
    """(column, value, word, bits) of some rows, with one entry per column that marks them all."""
    entries = [F.struct(F.lit(name).alias("column"), value.alias("value"))
               for name in columns for value in (F.col(name).cast("string"), F.lit(None).cast("string"))]
    found = rows.where(F.col(key).isNotNull()).select(F.col(key).cast("long").alias("number"), F.explode(F.array(*entries)).alias("entry"))
    return (found.groupBy("entry.column", "entry.value", F.shiftright("number", 6).alias("word"))
            .agg(F.expr("bit_or(shiftleft(1L, cast(number & 63 as int)))").alias("bits")))


def _append(bitmaps: DataFrame, path: str) -> None:
    order = ["column", "value", "word"]
    bitmaps.repartitionByRange(*order).sortWithinPartitions(*order).write.mode("append").partitionBy("column").parquet(path)


def add_to_index(rows: DataFrame, path: str, columns: Iterable[str], part: int = 0, key: str = "id") -> DataFrame:
    """Add new or changed rows to the index at ``path`` and return the index. Only the batch is
    read; a higher ``part`` replaces what lower ones hold about the same ids."""
    _append(attribute_bitmaps(rows, columns, key).withColumn("part", F.lit(part).cast("long")), path)
    return rows.sparkSession.read.parquet(path)


def merge_parts(index: DataFrame, path: str) -> DataFrame:
    """The index with all parts merged into one, written to the new folder ``path``."""
    seen = (index.where("value is null").groupBy("column", "word")
            .agg(F.collect_list(F.struct("part", "bits")).alias("seen")))
    later = F.expr("aggregate(filter(seen, s -> s.part > part and value is not null), 0L, (all, s) -> all | s.bits)")
    left = index.join(seen, ["column", "word"]).withColumn("bits", F.col("bits").bitwiseAND(F.bitwise_not(later)))
    merged = left.where("bits <> 0").groupBy("column", "value", "word").agg(F.max("part").alias("part"), F.expr("bit_or(bits)").alias("bits"))
    last = index.agg(F.max("part")).first()[0]
    _append(merged.withColumn("part", F.lit(last).cast("long")), path)
    return index.sparkSession.read.parquet(path)


def _bits_where(condition: Column) -> Column:
    return F.bit_or(F.when(condition, F.col("bits")).otherwise(F.lit(0).cast("long")))


def matching_ids(index: DataFrame, conditions: Iterable[tuple[str, str]]) -> DataFrame:
    """The ids whose rows meet every (column, value as text) condition. Only the entries of the
    named values are read, and those that mark the ids of a part."""
    wanted = list(dict.fromkeys(conditions))
    if not wanted:
        raise ValueError("a lookup needs at least one condition")
    terms = [(F.col("column") == name) & (F.col("value") == value) for name, value in wanted]
    needed = index.where(F.col("column").isin([name for name, _ in wanted]) & (reduce(Column.__or__, terms) | F.col("value").isNull()))
    parts = needed.groupBy("word", "part").agg(
        _bits_where(F.col("value").isNull()).alias("seen"), reduce(Column.bitwiseAND, map(_bits_where, terms)).alias("hit"))
    words = parts.groupBy("word").agg(F.sort_array(F.collect_list(F.struct("part", "seen", "hit"))).alias("parts")).select(
        "word", F.expr("aggregate(parts, 0L, (bits, p) -> (bits & ~p.seen) | p.hit)").alias("bits"))
    places = F.expr("filter(sequence(0, 63), i -> (shiftrightunsigned(bits, i) & 1L) = 1L)")
    return words.where("bits <> 0").select("word", F.explode(places).alias("place")).select((F.col("word") * 64 + F.col("place")).alias("id"))
