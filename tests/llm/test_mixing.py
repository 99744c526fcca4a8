"""Source mixing: targets against a plain version, whole documents, and repeatable draws."""

import re
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tributary.llm.mixing import MAX_EPOCHS, count_words, mix_sources, sampling_key
from tributary.llm.queries import mixed_documents


def plain_targets(sizes, weights):
    """Deal all words by weight, fill the sources that are above their limit, and deal the rest anew."""
    targets, open_sources, left = {}, set(sizes), float(sum(sizes.values()))
    while open_sources:
        level = left / sum(weights[s] for s in open_sources)
        full = {s for s in open_sources if weights[s] * level > MAX_EPOCHS * sizes[s]}
        if not full:
            return targets | {s: weights[s] * level for s in open_sources}
        targets |= {s: float(MAX_EPOCHS * sizes[s]) for s in full}
        left -= sum(MAX_EPOCHS * sizes[s] for s in full)
        open_sources -= full
    return targets


def assert_mix(rows, docs, weights):
    """``docs`` are (doc_id, source, size), and so is every row of the mix by its id."""
    sizes = defaultdict(int)
    for _, source, size in docs:
        sizes[source] += size
    targets = plain_targets(sizes, weights)
    assert sorted((r.doc_id, r.size, r.source_size) for r in rows) == sorted((d, n, sizes[s]) for d, s, n in docs)
    of, taken, longest = {(d, n): s for d, s, n in docs}, defaultdict(int), defaultdict(int)
    for row in rows:
        source = of[row.doc_id, row.size]
        assert row.target == pytest.approx(targets[source])
        assert row.taken in [row.size * n for n in range(MAX_EPOCHS + 1)]
        taken[source] += row.taken
        longest[source] = max(longest[source], row.size)
    assert all(abs(taken[s] - targets[s]) <= longest[s] / 2 + 1e-6 for s in sizes)


@pytest.mark.parametrize("tables", ["small_root", "odd_root"])
def test_documents_meet_their_targets(spark, request, tables):
    root = request.getfixturevalue(tables)
    docs = [(r.doc_id, r.source, len(re.findall(r"[^\x20\x09-\x0D]+", r.text or ""))) for r in spark.read.parquet(f"{root}/documents.parquet").collect()]
    names = sorted({s for _, s, _ in docs}, key=lambda s: (s is None, s or ""))
    rows = mixed_documents(spark, root).collect()
    assert_mix(rows, docs, {s: i % 3 + 1 for i, s in enumerate(names)})
    assert sorted(rows) == sorted(mixed_documents(spark, root).collect())


def test_hot_small_null_and_empty_sources(spark):
    docs = [(i, "hot", 1 + i % 9) for i in range(3000)] + [(5000 + i, s, n) for i, (s, n) in enumerate([("tiny", 4), ("none", 0), (None, 30), (None, 7)])]
    weights = {"hot": 1.0, "tiny": 50.0, "none": 2.0, None: 0.5}
    df = spark.createDataFrame([(*row, "clash") for row in docs], "doc_id long, source string, size long, part string").repartition(7)
    table = spark.createDataFrame(list(weights.items()), "source string, weight double")
    assert_mix(mix_sources(df, table).collect(), docs, weights)
    assert mix_sources(df.limit(0), table).count() == 0
    assert mix_sources(df.withColumn("size", F.lit(0)), table).agg(F.sum("taken")).first()[0] == 0


def test_better_documents_are_drawn_sooner(spark):
    keys = spark.range(20_000).select((F.col("id") % 2 + 1).alias("quality"), "id")
    wins = keys.withColumn("key", sampling_key(F.col("id"), F.col("quality"))).groupBy(F.shiftright("id", 1)).agg(
        (F.min_by("quality", "key") == 2).cast("int").alias("better"))
    assert wins.agg(F.avg("better")).first()[0] == pytest.approx(2 / 3, abs=0.02)


def test_words_are_counted_between_white_space(spark):
    texts = [None, "", " \t\n", "a", " a  b\x0bc\xa0d ", "x" * 100_000]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    assert [r[0] for r in df.select(count_words(F.col("text"))).collect()] == [0, 0, 0, 1, 3, 1]
