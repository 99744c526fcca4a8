"""Grouping spelling variants: words that one inserted, deleted or replaced letter tells apart.

Each frequent word becomes a vector of letter counts. One edit changes these counts by a squared
distance of 2 (a replaced letter) or 1 (one more letter), so the words of one length only have to
be compared with those of the same and of the next length. Blocks of words are compared by matrix
products (Gram matrices), which give all squared distances of two blocks at once; pairs at most 2
apart are then verified letter by letter.

The blocks of one length are dealt by a hash of the word, and every pair of blocks is one small
group of its own, so no length is too frequent for a task. A word has no more neighbours than its
length times the size of the alphabet allows, so no word collects more than a few thousand.

A word's form is its most frequent neighbour, if that is ``ratio`` times as frequent as the word;
its root is where the forms lead. Null words are left out; repeated rows are occurrences.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import checkpointed

# Letters share this many counters, by code point. Sharing only makes distances smaller.
COUNTERS = 64
# Words per block if all had one length, and words compared with another block at once.
BLOCK_WORDS = 40_000
SLICE_WORDS = 512
# Up to this length, squared distances are exact in single precision.
SINGLE_PRECISION = 2000

CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def letter_runs(text: Column) -> Column:
    """The runs of Latin letters in a text, with A to Z in lower case. A null text has none."""
    runs = F.regexp_extract_all(F.translate(text, CAPITALS, SMALL), F.lit("[a-zÀ-ÿ]++"), 0)
    return F.coalesce(runs, F.array().cast("array<string>"))


def _letters(words: list[str]) -> np.ndarray:
    """Words of one length as rows of code points."""
    return np.frombuffer("".join(words).encode("utf-32-le"), np.uint32).reshape(len(words), -1)


def _counts(letters: np.ndarray) -> np.ndarray:
    rows, length = letters.shape
    place = np.arange(rows)[:, None] * COUNTERS + letters % COUNTERS
    counts = np.bincount(place.ravel(), minlength=rows * COUNTERS).reshape(rows, COUNTERS)
    return counts.astype(np.float32 if length <= SINGLE_PRECISION else np.float64)


def _one_edit(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether one edit leads from each row of ``a`` to the same row of ``b``, which is as long
    or one letter longer."""
    if a.shape[1] == b.shape[1]:
        return (a != b).sum(axis=1) == 1
    same_start = np.logical_and.accumulate(a == b[:, :-1], axis=1).sum(axis=1)
    same_end = np.logical_and.accumulate((a == b[:, 1:])[:, ::-1], axis=1).sum(axis=1)
    return same_start + same_end >= a.shape[1]


def near_words(a: list[str], b: list[str]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places in ``a`` and ``b`` of all pairs that one edit tells apart. Each list holds
    words of one length; those of ``b`` are as long as those of ``a`` or one letter longer."""
    letters_a, letters_b = _letters(a), _letters(b)
    counts_a, counts_b = _counts(letters_a), _counts(letters_b)
    # With these columns, the product of two rows is minus half their squared distance.
    half_a, half_b = (np.square(counts).sum(axis=1, keepdims=True) / 2 for counts in (counts_a, counts_b))
    left = np.hstack([counts_a, half_a, np.ones_like(half_a)])
    right = np.hstack([counts_b, -np.ones_like(half_b), -half_b]).T.copy()
    for start in range(0, len(a), SLICE_WORDS):
        i, j = np.nonzero(left[start:start + SLICE_WORDS] @ right >= -1)
        near = _one_edit(letters_a[i + start], letters_b[j])
        yield i[near] + start, j[near]


def _near_in_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """Both directions of all near pairs between the one or two blocks of a group."""
    first = blocks.iloc[0]
    alone = (first.length_a, first.piece_a) == (first.length_b, first.piece_b)
    found = [(np.zeros(0, object), np.zeros(0, object), np.zeros(0, np.int64))]
    if alone or len(blocks) == 2:
        in_order = blocks.sort_values("length", kind="stable")
        a, b = in_order.iloc[0], in_order.iloc[-1]
        words_a, words_b = np.array(a.words, object), np.array(b.words, object)
        for i, j in near_words(list(a.words), list(b.words)):
            found.append((words_a[i], words_b[j], b.n[j]))
            if not alone:
                found.append((words_b[j], words_a[i], a.n[i]))
    return pd.DataFrame(dict(zip(("word", "near", "near_n"), map(np.concatenate, zip(*found)))))


def near_pairs(counted: DataFrame) -> DataFrame:
    """All near pairs (word, near, near_n) of a table of distinct words with their ``n``."""
    pieces = 1 + counted.count() // BLOCK_WORDS
    length, piece = F.length("word"), F.pmod(F.xxhash64("word"), F.lit(pieces)).cast("int")
    blocks = counted.groupBy(length.alias("length"), piece.alias("piece")).agg(F.collect_list(F.struct("word", "n")).alias("w"))

    def pair(length_a, piece_a, length_b, piece_b):
        return F.struct(length_a.alias("length_a"), piece_a.alias("piece_a"), length_b.alias("length_b"), piece_b.alias("piece_b"))

    own, at, others = F.col("length"), F.col("piece"), F.sequence(F.lit(0), F.lit(pieces - 1))
    pairs = F.concat(F.transform(others, lambda other: pair(own, F.least(at, other), own, F.greatest(at, other))),
                     F.transform(others, lambda other: pair(own, at, own + 1, other)),
                     F.transform(others, lambda other: pair(own - 1, other, own, at)))
    dealt = blocks.select("length", "piece", F.col("w.word").alias("words"), F.col("w.n").alias("n"), F.explode(pairs).alias("p"))
    keys = ["length_a", "piece_a", "length_b", "piece_b"]
    return dealt.select("length", "piece", "words", "n", "p.*").groupBy(*keys).applyInPandas(_near_in_blocks, "word string, near string, near_n long")


def _roots(forms: DataFrame) -> DataFrame:
    """Follow (word, form) to the last form of each word. Every step doubles the length of the
    way known, and a form is always more frequent than its word, so there are few steps."""
    found = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        further = found.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = checkpointed(found.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")))
        if longer.where("moved").isEmpty():
            return longer.drop("moved")
        found = longer.drop("moved")


def spelling_variants(words: DataFrame, word: str = "word", min_length: int = 6, min_count: int = 5, ratio: float = 5) -> DataFrame:
    """Group the words of a table with one row per occurrence.

    Returns each word of at least ``min_length`` letters and ``min_count`` occurrences, with its
    ``form`` (or null), its ``root`` (the word itself without a form), its number of occurrences
    ``n`` and of near words ``n_near``, and its form's occurrences ``form_n``."""
    long_enough = words.select(F.col(word).alias("word")).where(F.length("word") >= min_length)
    counted = checkpointed(long_enough.groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= min_count))
    near = near_pairs(counted).groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    found = counted.join(near, "word", "left")
    better = -F.col("best.less") >= ratio * F.col("n")
    formed = checkpointed(found.select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(better, F.col("best.near")).alias("form"),
                                       F.when(better, -F.col("best.less")).alias("form_n")))
    roots = _roots(formed.where("form is not null"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
