"""Dropping replayed records of a stream by the offset ranges seen so far.

A topic numbers the records of each partition without gaps, so all that has been read of it is
a few ranges of offsets, however long the topic grows. The stream keeps these ranges as state
instead of one entry per record. A record is new if its offset lies in none of them, whether it
comes in order, late or after a restart.

Each partition is spread over ``LANES`` tasks: blocks of ``BLOCK`` offsets are dealt to the lanes in
turn, and a lane numbers the offsets of its blocks consecutively, so its ranges close up too. Only
offsets that a topic skips for good leave gaps, of 16 bytes each.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

LANES = 8
BLOCK = 4096


def add_numbers(seen: np.ndarray, numbers: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which ``numbers`` occur for the first time, given the sorted ranges (start, end) seen so
    far, and the ranges with these numbers in them."""
    distinct, first = np.unique(numbers, return_index=True)
    if len(seen):
        before = np.searchsorted(seen[:, 0], distinct, "right") - 1
        known = (before >= 0) & (distinct < seen[before, 1])
        distinct, first = distinct[~known], first[~known]
    new = np.zeros(len(numbers), bool)
    new[first] = True
    if not len(distinct):
        return new, seen
    breaks = np.flatnonzero(np.diff(distinct) > 1)
    runs = np.column_stack([distinct[np.r_[0, breaks + 1]], distinct[np.r_[breaks, len(distinct) - 1]] + 1])
    ranges = np.concatenate([seen, runs])
    ranges = ranges[ranges[:, 0].argsort()]
    starts = np.flatnonzero(np.r_[True, ranges[1:, 0] > ranges[:-1, 1]])
    return new, np.column_stack([ranges[starts, 0], ranges[np.r_[starts[1:] - 1, len(ranges) - 1], 1]])


def _keep_new(key: tuple, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    seen = np.frombuffer(state.get[0], np.int64).reshape(-1, 2) if state.exists else np.zeros((0, 2), np.int64)
    for batch in batches:
        block, place = np.divmod(batch["offset"].to_numpy(np.int64), BLOCK)
        new, seen = add_numbers(seen, block // LANES * BLOCK + place)
        yield batch[new].drop(columns="_lane")
    state.update((seen.tobytes(),))


def first_deliveries(records: DataFrame) -> DataFrame:
    """A stream of topic records without the copies that replays add. It needs the columns
    ``topic``, ``partition`` and ``offset``, and keeps all others."""
    # Times pass as numbers, which no time zone can shift.
    times = [f.name for f in records.schema if isinstance(f.dataType, T.TimestampType)]
    plain = records.withColumns({name: F.unix_micros(name) for name in times})
    lane = F.pmod(F.floor(F.col("offset") / BLOCK), F.lit(LANES)).cast("int")
    kept = plain.withColumn("_lane", lane).groupBy("topic", "partition", "_lane").applyInPandasWithState(
        _keep_new, plain.schema, "ranges binary", "append", "NoTimeout")
    return kept.withColumns({name: F.timestamp_micros(name) for name in times})
