"""Mixing sources to target weights.

Each source gets a share of the words of all documents in proportion to its weight, but never
more than ``MAX_EPOCHS`` times its own; what a full source cannot take goes to the others by
weight, until none is above its limit. A source's target is then filled with whole passes over
its documents (epochs) first. The words still missing come from a weighted random sample without
replacement (Efraimidis and Spirakis): every document draws an exponential key, divided by its
quality weight, and documents are taken in the order of their keys until their sizes add up to
what is missing. The last one is taken if more than half of it fits. Only whole documents are
taken, so a source misses its target by at most half a document.

Keys come from a hash of the document's id, so every run takes the same documents. The order is
a range partitioning over (source, key): a source of any size spreads over many tasks, and sums
are carried from part to part. Null is a source like any other. Documents without words are
never taken; a quality that is null counts as 1, one that is not above 0 puts a document last.
Rows that repeat an id are separate documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tributary.session import checkpointed

MAX_EPOCHS = 3


def count_words(text: Column) -> Column:
    """The number of words between spaces, tabs and line breaks. A null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def sampling_key(identity: Column, quality: Column, seed: int = 0) -> Column:
    """An exponential draw for each document, the smaller the sooner it is taken."""
    # The hash's upper 53 bits as a number above 0 and below 1.
    draw = (F.shiftrightunsigned(F.xxhash64(identity, F.lit(seed)), 11) + 0.5) / F.lit(2.0**53)
    weight = F.coalesce(quality.cast("double"), F.lit(1.0))
    return F.when(weight > 0, -F.log(draw) / weight).otherwise(F.lit(float("inf")))


def source_targets(sources: DataFrame, max_epochs: int = MAX_EPOCHS) -> DataFrame:
    """Add the ``target`` of each source to a table of (source, weight, source_size).

    Sources reach their limits in the order of limit over weight. The words left for the others,
    per unit of their weight, rise as long as sources are full and fall afterwards, so their
    maximum is the level at which all words are dealt out. Sorting takes one row per source."""
    limit = F.col("source_size") * max_epochs
    earlier = Window.orderBy(limit / F.col("weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everywhere = Window.partitionBy()
    words = F.sum("source_size").over(everywhere) - F.coalesce(F.sum(limit).over(earlier), F.lit(0))
    weights = F.sum("weight").over(everywhere) - F.coalesce(F.sum("weight").over(earlier), F.lit(0))
    levels = sources.withColumn("level", words / weights)
    target = F.least(limit.cast("double"), F.col("weight") * F.max("level").over(everywhere))
    return levels.withColumn("target", target).drop("level")


def mix_sources(docs: DataFrame, weights: DataFrame, doc_id: str = "doc_id", source: str = "source", size: str = "size",
                quality: str | None = None, max_epochs: int = MAX_EPOCHS, seed: int = 0) -> DataFrame:
    """How many words the mix takes of each document (``taken``, repeats counted), beside its
    ``doc_id``, ``size``, ``source_size`` and its source's ``target``.

    ``weights`` holds one row (source, weight) for every source, with weights above 0."""
    draws = sampling_key(F.col(doc_id), F.col(quality) if quality else F.lit(1.0), seed)
    # Written before it is sorted, so that finding the ranges does not read the texts again.
    rows = checkpointed(docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), F.col(size).cast("long").alias("size"), draws.alias("key")))
    order = ["source", "key", "doc_id", "size"]
    dealt = checkpointed(rows.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))

    # One row per source and part of it, at most sources plus partitions.
    parts = checkpointed(dealt.groupBy("source", "part").agg(F.sum("size").alias("part_size")))
    sizes = parts.groupBy("source").agg(F.sum("part_size").alias("source_size"))
    known = weights.select(F.col("source").alias("name"), "weight")
    targets = source_targets(sizes.join(known, F.col("source").eqNullSafe(F.col("name"))).drop("name"), max_epochs)
    before = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.withColumn("carried", F.coalesce(F.sum("part_size").over(before), F.lit(0))).drop("part_size")
    named = targets.withColumnRenamed("source", "name")
    carried = carried.join(named, F.col("source").eqNullSafe(F.col("name"))).select(
        F.col("part").alias("p"), F.col("source").alias("s"), "carried", "source_size", "target")

    # A group of these joins and windows is the share of one source in one part.
    within = Window.partitionBy("part", "source").orderBy("key", "doc_id", "size").rowsBetween(Window.unboundedPreceding, -1)
    summed = dealt.withColumn("earlier", F.coalesce(F.sum("size").over(within), F.lit(0)))
    found = summed.join(carried, (F.col("part") == F.col("p")) & F.col("source").eqNullSafe(F.col("s")))
    epochs = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    missing = F.col("target") - epochs * F.col("source_size")
    again = F.col("carried") + F.col("earlier") + F.col("size") / 2 < missing
    return found.select("doc_id", "size", "source_size", "target", (F.col("size") * (epochs + again.cast("long"))).cast("long").alias("taken"))
