"""Offset ranges: copies are dropped in any order, and the state does not grow with the topic."""

import datetime as dt

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tributary.operators import offsets
from tributary.sources.topics import distinct_records
from tributary.streaming import runner
from tributary.tables import TOPIC_SCHEMA


@given(st.lists(st.lists(st.integers(0, 60), max_size=30), max_size=6))
def test_ranges_hold_exactly_the_numbers_seen(batches):
    seen, known = np.zeros((0, 2), np.int64), set()
    for batch in batches:
        new, seen = offsets.add_numbers(seen, np.array(batch, np.int64))
        expected = []
        for number in batch:
            expected.append(number not in known)
            known.add(number)
        assert new.tolist() == expected
        assert {n for start, end in seen.tolist() for n in range(start, end)} == known
        assert (seen[1:, 0] > seen[:-1, 1]).all()  # no two ranges touch


def test_state_stays_small_over_drops_with_copies(spark, tmp_path):
    size, at = 100_000, dt.datetime(2026, 5, 8, 1, 30, 0, 123456)

    def drop(name, numbers):
        rows = numbers.select(F.lit(None).cast("binary").alias("key"), F.col("id").cast("string").cast("binary").alias("value"), F.lit("t").alias("topic"),
                              (F.col("id") % 2).cast("int").alias("partition"), F.floor(F.col("id") / 2).alias("offset"),
                              F.lit(at).alias("timestamp"), F.lit(0).alias("timestamp_type"))
        rows.write.parquet(str(tmp_path / "in" / f"{name}.parquet"))

    def read():
        stream = spark.readStream.schema(TOPIC_SCHEMA).parquet(str(tmp_path / "in" / "*.parquet"))
        runner.run(distinct_records(stream).writeStream.format("parquet"), str(tmp_path / "ckpt"), path=str(tmp_path / "out"))
        return spark.read.parquet(str(tmp_path / "out"))

    ids = spark.range(size)
    drop("b", ids.where("id >= 60000 or id % 7 = 0").union(ids.where("id % 50 = 0 and id >= 60000")))
    assert read().count() == ids.where("id >= 60000 or id % 7 = 0").count()
    drop("a", ids.where("id < 70000"))  # late ones and copies
    assert read().count() == size
    drop("c", ids.where("id % 3 = 0"))  # only copies
    back = read()
    assert back.count() == size == back.select("partition", "offset", "value").distinct().count()
    assert back.select("timestamp").distinct().collect() == [(at,)]
    state = spark.read.format("statestore").load(str(tmp_path / "ckpt"))
    assert 2 <= state.count() <= 2 * offsets.LANES
    sizes = state.select(F.length(F.to_json("value")).alias("n")).agg(F.max("n")).first()[0]
    assert sizes < 400
