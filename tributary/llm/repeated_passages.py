"""Substring deduplication: remove passages that an earlier document already holds.

A word is removed if it lies in a run of ``WINDOW`` words that also starts in a document
with a smaller id. Runs are judged on the input, so the first copy always stays.

Looking up every run would move the whole corpus as hashes. Instead, short anchors of 7
words are hashed only where their position modulo 7 is 0, 1 or 3. Those places form a
difference cover: any two places of a match can be moved ahead by the same 0 to 6 words so
that both fall on it, hence two copies of a 13-word run always share an aligned anchor.
Only runs around an anchor that occurs elsewhere are then extended to full length, hashed to
128 bits and looked up.

Documents are dealt into chunks by a hash of their id. A chunk sends each distinct hash
once, with its smallest document id, so a passage that fills a third of the corpus costs one
entry per chunk and no task ever holds all its copies.

Defined results for odd input: a null or empty text has no words. A null id counts as the
smallest. Documents with equal ids never remove each other's words.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.llm.word_hashes import hash_runs, hash_words, split_words

WINDOW = 13
PERIOD, COVER = 7, (0, 1, 3)
ANCHOR = WINDOW - PERIOD + 1
# Characters of text per chunk, which one task holds at a time.
CHUNK_CHARS = 16_000_000
_NO_ID = -(2**63)


class Chunk:
    """The words of some documents, one after the other, as hashes."""

    def __init__(self, docs: pd.DataFrame):
        self.ids = docs["id"].to_numpy(np.int64)
        parts = [hash_words(split_words(text)) for text in docs["text"]]
        self.lengths = np.array([len(part) for part in parts], np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.hashes = np.concatenate([*parts, np.zeros(0, np.uint64)])
        self.owner = np.repeat(np.arange(len(parts)), self.lengths)
        count = max(0, len(self.hashes) - WINDOW + 1)
        # Places where a window lies within one document.
        self.windows = np.flatnonzero(self.owner[:count] == self.owner[WINDOW - 1:])

    def anchors(self, buckets: int) -> tuple[np.ndarray, np.ndarray]:
        """Place and key of every anchor; a key is a bucket number and a 32-bit tag."""
        hashes = hash_runs(self.hashes, ANCHOR, seed=7)
        places = np.arange(len(hashes))
        offset = places - self.starts[self.owner[:len(hashes)]]
        on_cover = np.isin(offset % PERIOD, COVER) & (offset + ANCHOR <= self.lengths[self.owner[:len(hashes)]])
        places = places[on_cover]
        return places, bucket_of(hashes[places], buckets) << np.uint64(32) | hashes[places] & np.uint64(0xFFFFFFFF)


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """An even split of hashes by their upper half."""
    return (hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)


def _by_bucket(bucket: np.ndarray, chunk: int, columns: dict[str, np.ndarray]) -> pd.DataFrame:
    """One row per bucket, holding its part of arrays that are sorted by bucket."""
    numbers, starts = np.unique(bucket, return_index=True)
    ends = [*starts[1:].tolist(), len(bucket)]
    parts = {name: [values[a:b].tobytes() for a, b in zip(starts.tolist(), ends)] for name, values in columns.items()}
    return pd.DataFrame({"chunk": np.full(len(numbers), chunk, np.int64), "bucket": numbers.astype(np.int64), **parts})


def _arrays(rows: pd.DataFrame, name: str, kind: type) -> tuple[np.ndarray, np.ndarray]:
    """The arrays of all rows joined, and the row that each value came from."""
    parts = [np.frombuffer(value, kind) for value in rows[name]]
    return np.concatenate([*parts, np.zeros(0, kind)]), np.repeat(np.arange(len(parts)), [len(p) for p in parts])


def _ask_anchors(buckets: int):
    def ask(key: tuple, docs: pd.DataFrame) -> pd.DataFrame:
        keys = np.unique(Chunk(docs).anchors(buckets)[1])
        return _by_bucket(keys >> np.uint64(32), key[0], {"tags": keys.astype(np.uint32)})

    return ask


def _shared_anchors(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, the tags of a bucket that another chunk has too."""
    tags, owner = _arrays(rows, "tags", np.uint32)
    _, inverse, counts = np.unique(tags, return_inverse=True, return_counts=True)
    shared = counts[inverse] > 1
    ends = np.cumsum(np.bincount(owner, shared, len(rows)).astype(int))
    tags = tags[shared]
    found = [tags[a:b].tobytes() for a, b in zip([0, *ends[:-1].tolist()], ends.tolist())]
    return pd.DataFrame({"chunk": rows["chunk"], "bucket": rows["bucket"], "tags": found})


def _ask_windows(buckets: int):
    def ask(key: tuple, docs: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
        chunk = Chunk(docs)
        places, keys = chunk.anchors(buckets)
        tags, row = _arrays(shared, "tags", np.uint32)
        known = np.sort(shared["bucket"].to_numpy(np.uint64)[row] << np.uint64(32) | tags)
        marked = np.zeros(len(chunk.hashes) + 1, np.int64)
        marked[places[np.isin(keys, known)] + 1] = 1
        before = np.cumsum(marked)
        windows = chunk.windows[before[chunk.windows + PERIOD] > before[chunk.windows]]
        first, second = (hash_runs(chunk.hashes, WINDOW, seed)[windows] for seed in (13, 14))
        ids = chunk.ids[chunk.owner[windows]]
        order = np.lexsort((ids, second, first))
        first, second, ids = first[order], second[order], ids[order]
        new = np.r_[True, (first[1:] != first[:-1]) | (second[1:] != second[:-1])][:len(first)]
        first, second, ids = first[new], second[new], ids[new]
        return _by_bucket(bucket_of(first, buckets), key[0], {"first": first, "second": second, "ids": ids})

    return ask


def _earlier_windows(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
    """For each chunk, the windows that a smaller document of another chunk holds."""
    first, owner = _arrays(rows, "first", np.uint64)
    second, ids = _arrays(rows, "second", np.uint64)[0], _arrays(rows, "ids", np.int64)[0]
    order = np.lexsort((ids, second, first))
    a, b, ids, owner = first[order], second[order], ids[order], owner[order]
    group = np.cumsum(np.r_[True, (a[1:] != a[:-1]) | (b[1:] != b[:-1])][:len(a)]) - 1
    least = ids[np.searchsorted(group, np.arange(group[-1] + 1))][group] if len(group) else ids
    earlier = ids > least
    a, owner = a[earlier], owner[earlier]
    order = np.argsort(owner, kind="stable")
    ends = np.cumsum(np.bincount(owner, minlength=len(rows)))
    found = [a[order[x:y]].tobytes() for x, y in zip([0, *ends[:-1].tolist()], ends.tolist())]
    return pd.DataFrame({"chunk": rows["chunk"], "windows": found})


def _keep_words(key: tuple, docs: pd.DataFrame, earlier: pd.DataFrame) -> pd.DataFrame:
    chunk = Chunk(docs)
    hashes = hash_runs(chunk.hashes, WINDOW, 13)[chunk.windows]
    ids = chunk.ids[chunk.owner[chunk.windows]]
    order = np.lexsort((ids, hashes))
    group = np.cumsum(np.r_[True, np.diff(hashes[order]) != 0][:len(hashes)])
    least = np.empty(len(hashes), np.int64)
    least[order] = ids[order][np.searchsorted(group, group)]
    removed = chunk.windows[(ids > least) | np.isin(hashes, _arrays(earlier, "windows", np.uint64)[0])]
    edges = np.zeros(len(chunk.hashes) + 1, np.int64)
    np.add.at(edges, removed, 1)
    np.add.at(edges, removed + WINDOW, -1)
    keep = np.cumsum(edges[:-1]) == 0
    rows = []
    for text, start, length in zip(docs["text"], chunk.starts, chunk.lengths, strict=True):
        words, kept = split_words(text), keep[start:start + length]
        if not kept.all():
            words = [words[i] for i in np.flatnonzero(kept).tolist()]
        rows.append((length, length - len(words), b" ".join(words).decode()))
    found = pd.DataFrame(rows, columns=["n_words", "n_removed", "kept"])
    return pd.concat([docs[["id"]].reset_index(drop=True), found], axis=1)


def remove_repeated_passages(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                             chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """One row per document: its id, ``n_words``, ``n_removed`` and ``kept``, the words that
    stay joined by single spaces."""
    spark = docs.sparkSession
    chars = docs.agg(F.coalesce(F.sum(F.length(text)), F.lit(0))).first()[0]
    chunks = max(2 * int(spark.conf.get("spark.sql.shuffle.partitions")), -(-chars // chunk_chars))
    key: Column = F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID))
    rows = docs.select(F.pmod(F.xxhash64(key), F.lit(chunks)).alias("chunk"), key.alias("id"), F.col(text).alias("text"))
    by_chunk = rows.groupBy("chunk")
    anchors = by_chunk.applyInPandas(_ask_anchors(chunks), "chunk long, bucket long, tags binary")
    shared = anchors.groupBy("bucket").applyInPandas(_shared_anchors, "chunk long, bucket long, tags binary")
    windows = by_chunk.cogroup(shared.groupBy("chunk")).applyInPandas(
        _ask_windows(chunks), "chunk long, bucket long, first binary, second binary, ids binary")
    earlier = windows.groupBy("bucket").applyInPandas(_earlier_windows, "chunk long, windows binary")
    kept = by_chunk.cogroup(earlier.groupBy("chunk")).applyInPandas(
        _keep_words, "id long, n_words long, n_removed long, kept string")
    return kept.select(F.nullif("id", F.lit(_NO_ID)).alias(doc_id), "n_words", "n_removed", "kept")
