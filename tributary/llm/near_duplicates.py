"""Near-duplicate documents by MinHash with tensored banding, confirmed on full sets.

A document is the set of its distinct word shingles. Two documents are linked if the
intersection of their sets has at least ``THRESHOLD`` percent of the size of their union.

Each set gets ``PARTS`` part keys of ``ROWS`` minimum hashes. Every pair of part keys forms
one table key, so 20 small collections stand for 190 tables and need 60 hash functions
instead of 1,140. Two sets at the threshold share a table with a probability above 0.99998.
Documents that share a table meet in the groups of their part keys, where all full sets are
compared exactly. Large groups are dealt into pairs of blocks, so no task holds one whole.

Equal sets count as linked at once, and only their smallest document goes on, so exact copies
never multiply. Links leave a task as one tree per linked set of documents.

Defined results for odd input: a text without words, or null, has an empty set and no links.
With fewer words than a shingle, the whole sequence is the only member. A row without an id
has no links and a null component. Repeated rows get equal results; different texts under one
id may take on each other's links.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tributary.llm.components import connected_components
from tributary.llm.word_hashes import hash_runs, hash_words, mix, odd_numbers, split_words
from tributary.session import checkpointed

SHINGLE_WORDS = 5
THRESHOLD = 80
PARTS, ROWS = 20, 3
# Documents of a group that are compared in one go.
BLOCK = 512

_NO_ID = -(2**63)
FEATURES = "id long, n_shingles long, set_key binary, parts array<long>"


def shingle_set(text: str | None, size: int) -> np.ndarray:
    """The sorted distinct hashes of a text's shingles."""
    hashes = hash_words(split_words(text, fold_case=True))
    return np.unique(hash_runs(hashes, min(size, max(1, len(hashes))), seed=2))


def part_keys(shingles: np.ndarray) -> np.ndarray:
    """``PARTS`` keys, each joining ``ROWS`` minimum hashes of a set that is not empty."""
    factors = odd_numbers(PARTS * ROWS, seed=3)
    least = np.array([(shingles * factor >> np.uint64(8)).min() for factor in factors], np.uint64)
    return (mix(least.reshape(PARTS, ROWS)) * odd_numbers(ROWS, seed=4)).sum(axis=1).astype(np.int64)


def _features(size: int):
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch["text"]:
                shingles = shingle_set(text, size)
                sums = [int(mix(shingles + np.uint64(salt)).sum()) for salt in (1, 2)]
                rows.append((len(shingles), b"".join(s.to_bytes(8, "little") for s in sums) if len(shingles) else None,
                             part_keys(shingles) if len(shingles) else None))
            yield pd.concat([batch[["id"]], pd.DataFrame(rows, columns=["n_shingles", "set_key", "parts"])], axis=1)

    return describe


def linked_trees(sets: list[np.ndarray], threshold: int) -> np.ndarray:
    """For each set, the number of the first set that it is linked with, directly or not."""
    sizes = np.array([len(s) for s in sets])
    members, inverse, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    owner = np.repeat(np.arange(len(sets)), sizes)
    common = np.zeros((len(sets), len(sets)), np.float32)
    # Only members of two sets or more add to an intersection; they are counted in slices.
    rank = np.cumsum(counts > 1) - 1
    used = counts[inverse] > 1
    column, owner = rank[inverse[used]], owner[used]
    order = np.argsort(column, kind="stable")
    column, owner = column[order], owner[order]
    for first in range(0, int(column[-1]) + 1 if len(column) else 0, 8192):
        a, b = np.searchsorted(column, (first, first + 8192))
        table = np.zeros((len(sets), 8192), np.float32)
        table[owner[a:b], column[a:b] - first] = 1
        common += table @ table.T
    common = common.astype(np.int64)
    linked = 100 * common >= threshold * (sizes[:, None] + sizes[None, :] - common)
    label = np.arange(len(sets))
    while True:
        least = np.where(linked, label[None, :], len(sets)).min(axis=1)
        least = np.minimum(label, least)
        if (least == label).all():
            return label
        label = least[least]


def _links(size: int, threshold: int):
    def compare(group: pd.DataFrame) -> pd.DataFrame:
        rows = group.drop_duplicates(["id", "text"]).sort_values("id")
        ids = rows["id"].to_numpy()
        first = ids[linked_trees([shingle_set(text, size) for text in rows["text"]], threshold)]
        return pd.DataFrame({"a": ids, "b": first})[ids != first]

    return compare


def _meeting_groups(features: DataFrame) -> DataFrame:
    """(id, group, n) of the documents to compare: those that share a table key, in the
    groups of their part keys; groups with the same members are kept once."""
    parts = features.select("id", F.posexplode("parts").alias("place", "value")).select("id", F.xxhash64("place", "value").alias("part"))
    common = parts.groupBy("part").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    parts = checkpointed(parts.join(common, "part"))
    keys = parts.groupBy("id").agg(F.sort_array(F.collect_list("part")).alias("k"))
    tables = (keys.select("id", "k", F.posexplode("k").alias("place", "one"))
              .select("id", "one", F.explode(F.slice("k", F.col("place") + 2, PARTS)).alias("other"))
              .select("id", F.xxhash64("one", "other").alias("table")))
    shared = tables.groupBy("table").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    meeting = tables.join(shared, "table").select("id").distinct()
    parts = parts.join(meeting, "id")
    groups = parts.groupBy("part").agg(F.count("*").alias("n"), F.sum(F.xxhash64("id").cast("decimal(38,0)")).alias("members"))
    groups = groups.where("n > 1").groupBy("n", "members").agg(F.min("part").alias("part"))
    return parts.join(groups.select("part", "n"), "part").select("id", F.col("part").alias("group"), "n").distinct()


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    shingle_words: int = SHINGLE_WORDS, threshold: int = THRESHOLD) -> DataFrame:
    """One row per row of ``docs``: its id, ``n_shingles`` and ``component_id``, the smallest
    id that links lead to."""
    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("id"), F.col(text).alias("text"))
    features = rows.mapInPandas(_features(shingle_words), FEATURES)
    features = checkpointed(features.withColumn("set_key", F.when(F.col("id") != _NO_ID, F.col("set_key"))))
    # Written first, so that the join can split the rows of a set that very many share.
    equal = checkpointed(features.where("set_key is not null").groupBy("set_key").agg(F.min("id").alias("first")))
    first = checkpointed(features.join(equal, "set_key", "left").select(
        "id", "n_shingles", F.coalesce("first", "id").alias("first"), F.when(F.col("id") == F.col("first"), F.col("parts")).alias("parts")))
    groups = _meeting_groups(first.where("parts is not null"))
    # A group of several blocks is compared in every pair of blocks.
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    own = F.pmod(F.xxhash64("id"), blocks).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), blocks - 1), lambda other: F.struct(F.least(own, other).alias("x"), F.greatest(own, other).alias("y")))
    dealt = groups.select("id", "group", F.explode(pairs).alias("pair"))
    links = dealt.join(rows, "id").groupBy("group", "pair").applyInPandas(_links(shingle_words, threshold), "a long, b long")
    components = connected_components(links).select(F.col("node").alias("first"), "component")
    return first.join(components, "first", "left").select(
        F.nullif("id", F.lit(_NO_ID)).alias(doc_id), "n_shingles",
        F.nullif(F.coalesce("component", "first"), F.lit(_NO_ID)).alias("component_id"))
