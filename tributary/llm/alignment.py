"""Alignment of the tokens that two tokenizers give the same text.

Every token covers a range of the text's bytes. Where a token of each tokenizer ends at the
same byte, both sequences can be cut. The cuts are found by divide and conquer: a shared end
near the middle splits an interval, both halves are treated alike, and an interval without a
shared end is one group. Two tokens are linked if their ranges overlap.

Neither tokenizer joins a word with the white space behind it, so the ends of words are shared
ends too, and every distinct word is encoded and aligned once per task. Texts with white space
other than spaces and line breaks are encoded whole, and so is everything if a tokenizer
does not keep words apart.

A text is encoded with a space before it. Null and empty texts have no tokens, nor has a text
that the tokens of either side do not spell byte by byte. Repeated rows are aligned and counted
one by one.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from itertools import chain, pairwise

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tributary.session import run_folder

WORD = re.compile(r"[ \n]*[^ \n]+|[ \n]+")
OTHER_SPACES = [chr(i) for i in range(0x3001) if chr(i).isspace() and chr(i) not in " \n"]
# Distinct words and characters kept by one task; beyond them only words that came again stay.
KNOWN_WORDS = 150_000
KNOWN_CHARS = 20_000_000
# Characters of text whose documents are aligned together, and words encoded in one call.
GROUP_CHARS = 1_000_000
ENCODED_WORDS = 10_000
# Words that are encoded as one text.
JOINED_WORDS = 100

ALIGNED = "n_a long, n_b long, n_groups long, groups string, pairs array<long>, times array<int>"


class ByteTokenizer:
    """A byte-level tokenizer. Strings of special tokens inside a text are ordinary text."""

    def __init__(self, definition: str):
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_str(definition)
        self.library.encode_special_tokens = True
        # The byte-level alphabet: printable Latin-1 characters stand for themselves, the
        # other bytes for the characters from 256 on.
        plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        others = sorted(set(range(256)) - set(plain))
        byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        vocabulary = self.library.get_vocab()
        self.bytes = [b""] * (max(vocabulary.values()) + 1)
        for token, i in vocabulary.items():
            self.bytes[i] = bytes(byte[c] for c in token) if all(c in byte for c in token) else token.encode()
        parts = json.loads(definition)
        splitter = parts["pre_tokenizer"] or {}
        self.keeps_words = parts["normalizer"] is None and splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)

    def encode(self, texts: list[str]) -> list[list[int]]:
        return [found.ids for found in self.library.encode_batch_fast(texts, add_special_tokens=False)]


class PieceTokenizer:
    """A SentencePiece model, whose own leading space is left to the caller."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        proto.normalizer_spec.add_dummy_prefix = False
        self.library = SentencePieceProcessor(model_proto=proto.SerializeToString())
        kinds = proto.SentencePiece
        self.bytes = [bytes([int(p.piece[1:-1], 16)]) if p.type == kinds.BYTE else p.piece.replace("▁", " ").encode()
                      for p in proto.pieces]
        crossing = re.compile(rb"[^ \n][ \n]")
        self.keeps_words = (proto.normalizer_spec.name == "identity" and proto.trainer_spec.model_type == proto.trainer_spec.BPE
                            and not any(map(crossing.search, self.bytes)))

    def encode(self, texts: list[str]) -> list[list[int]]:
        return self.library.encode(texts, num_threads=1)


def shared_cuts(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two rising sequences of ends, with the same last end, can be cut: the number of
    entries of each up to every shared end, in order. All intervals of one depth are halved
    together."""
    cuts = [np.array([len(a) - 1] if len(a) else [], np.int64)]
    first, last = np.zeros(len(cuts[0]), np.int64), cuts[0]
    while len(first):
        middle, cut = (first + last) // 2, np.full(len(first), -1)
        searching, distance = np.flatnonzero(first < last), 0
        while len(searching):
            for end in (middle[searching] + distance, middle[searching] - distance):
                inside = (end >= first[searching]) & (end < last[searching])
                near, end = searching[inside], end[inside]
                shared = b[np.searchsorted(b, a[end])] == a[end]
                cut[near[shared]] = end[shared]
            distance += 1
            reach = np.maximum(middle[searching] - first[searching], last[searching] - 1 - middle[searching])
            searching = searching[(cut[searching] < 0) & (reach >= distance)]
        halved = cut >= 0
        cuts.append(cut[halved])
        first, last = np.r_[first[halved], cut[halved] + 1], np.r_[cut[halved], last[halved]]
    found = np.sort(np.concatenate(cuts))
    return found + 1, np.searchsorted(b, a[found]) + 1


class Aligner:
    """Aligns texts and remembers the parts it has met, by number."""

    def __init__(self, a: ByteTokenizer, b: PieceTokenizer):
        self.a, self.b = a, b
        self.keeps_words = a.keeps_words and b.keeps_words
        self.sizes_a, self.sizes_b = (np.array([len(token) for token in side.bytes]) for side in (a, b))
        # Every id as text, inside a group and at the end of its side of the group.
        self.names_a, self.names_b = (np.array([[f"{i}," for i in range(len(side.bytes))], [f"{i}{end}" for i in range(len(side.bytes))]], object)
                                      for side, end in ((a, "|"), (b, ";")))
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}
        self.chars = 0
        self.groups: list[str] = []
        # One row per part: tokens of both sides, groups, and whether the tokens spell it.
        self.counts = np.zeros((0, 4), np.int64)
        self.links, self.ends = np.zeros(0, np.int64), np.zeros(1, np.int64)
        self.uses = np.zeros(0, np.int64)

    def forget_rare(self) -> None:
        """Keep the parts that were met more than once since the last time, or none if even these
        are too many."""
        often = self.uses > 1
        kept = np.flatnonzero(often).tolist()
        parts, groups = list(self.numbers), self.groups
        parts = [parts[i] for i in kept]
        chars = sum(map(len, parts))
        if len(parts) > KNOWN_WORDS // 2 or chars > KNOWN_CHARS // 2:
            self.forget()
            return
        sizes = np.diff(self.ends)
        self.numbers, self.chars = dict(zip(parts, range(len(parts)), strict=True)), chars
        self.groups, self.counts = [groups[i] for i in kept], self.counts[often]
        self.links, self.ends = self.links[np.repeat(often, sizes)], np.r_[0, np.cumsum(sizes[often])]
        self.uses = np.zeros(len(parts), np.int64)

    def parts(self, text: str | None) -> list[str]:
        """The parts of a text that can be aligned on their own."""
        if not text:
            return []
        text = " " + text
        if not self.keeps_words or any(space in text for space in OTHER_SPACES):
            return [text]
        if any(pair in text for pair in ("  ", " \n", "\n ", "\n\n", "\0")):
            return WORD.findall(text)
        return text.replace(" ", "\0 ").replace("\n", "\0\n").split("\0")[1:]  # the same, found faster

    def learn(self, parts: list[str]) -> None:
        counts, links = [self.counts], [self.links]
        for start in range(0, len(parts), ENCODED_WORDS):
            group = parts[start:start + ENCODED_WORDS]
            self.numbers.update(zip(group, range(len(self.numbers), len(self.numbers) + len(group)), strict=True))
            self.chars += sum(map(len, group))
            for known, new in zip((counts, links), self._align(group), strict=True):
                known.append(new)
        self.counts, self.links = np.concatenate(counts), np.concatenate(links)
        # Tokens of one side and the other, less one for every group, are the links.
        sizes = self.counts[:, 0] + self.counts[:, 1] - self.counts[:, 2]
        self.ends = np.r_[0, np.cumsum(sizes)]
        self.uses = np.r_[self.uses, np.zeros(len(parts), np.int64)]

    def _encoded(self, parts: list[str]) -> list[np.ndarray] | None:
        """The ids of each side, part after part, and their number in every part; None if some part
        is not spelled. Words are encoded as runs of text, since what follows changes no word."""
        cuts = {*range(0, len(parts), JOINED_WORDS if self.keeps_words else 1), len(parts)}
        cuts.update(i for i, part in enumerate(parts, 1) if part[-1].isspace())
        texts = ["".join(parts[i:j]) for i, j in pairwise(sorted(cuts))]
        raw, ends = "".join(texts).encode(), np.cumsum([len(part.encode()) for part in parts])
        found = []
        for side, sizes in ((self.a, self.sizes_a), (self.b, self.sizes_b)):
            ids = list(chain.from_iterable(side.encode(texts)))
            if b"".join(map(side.bytes.__getitem__, ids)) != raw:
                return None
            ids = np.array(ids, np.int64)
            token_ends = np.r_[0, np.cumsum(sizes[ids])]
            counts = np.searchsorted(token_ends, ends)
            if (token_ends[counts] != ends).any():
                return None
            found += ids, np.diff(counts, prepend=0)
        return found

    def _spelled(self, parts: list[str]) -> tuple[list[np.ndarray], np.ndarray]:
        """The same with no ids for parts that are not spelled, and which parts are."""
        found = self._encoded(parts)
        if found is not None or len(parts) == 1:
            return found or [np.zeros(0, np.int64), np.zeros(1, np.int64)] * 2, np.full(len(parts), found is not None)
        half = len(parts) // 2
        (left, spelled), (right, others) = self._spelled(parts[:half]), self._spelled(parts[half:])
        return [np.concatenate(both) for both in zip(left, right, strict=True)], np.r_[spelled, others]

    def _align(self, parts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Keep the groups of each part, and return its counts and links."""
        (ids_a, n_a, ids_b, n_b), spelled = self._spelled(parts)
        # The parts are aligned as one text: the end of each is an end of both sides.
        ends_a, ends_b = np.cumsum(self.sizes_a[ids_a]), np.cumsum(self.sizes_b[ids_b])
        cuts_a, cuts_b = shared_cuts(ends_a, ends_b)
        group_a, group_b = np.searchsorted(cuts_a, np.arange(len(ids_a)), "right"), np.searchsorted(cuts_b, np.arange(len(ids_b)), "right")
        closing_a, closing_b = np.zeros(len(ids_a), np.int64), np.zeros(len(ids_b), np.int64)
        closing_a[cuts_a - 1] = closing_b[cuts_b - 1] = 1
        names = np.r_[self.names_a[closing_a, ids_a], self.names_b[closing_b, ids_b]]
        names = names[np.argsort(np.r_[2 * group_a, 2 * group_b + 1], kind="stable")].tolist()
        ends = np.cumsum(n_a + n_b).tolist()
        self.groups += ["".join(names[i:j]) for i, j in zip([0, *ends], ends)]
        n_groups = np.diff(np.searchsorted(cuts_a, np.r_[0, np.cumsum(n_a)], "right"))
        # Between two neighbouring ends of either side lies the overlap of exactly one pair.
        ends = np.union1d(ends_a, ends_b)
        pairs = (ids_a[np.searchsorted(ends_a, ends)] << 32) | ids_b[np.searchsorted(ends_b, ends)]
        return np.column_stack([n_a, n_b, n_groups, spelled]), pairs

    def align(self, texts: list[str | None]) -> pd.DataFrame:
        """One row per text, with the columns of ``ALIGNED``."""
        if len(self.numbers) > KNOWN_WORDS or self.chars > KNOWN_CHARS:
            self.forget_rare()
        split = [self.parts(text) for text in texts]
        self.learn(list(set(chain.from_iterable(split)) - self.numbers.keys()))
        lengths = np.array([len(parts) for parts in split], np.int64)
        number = np.fromiter(map(self.numbers.__getitem__, chain.from_iterable(split)), np.int64, lengths.sum())
        self.uses += np.bincount(number, minlength=len(self.uses))
        numbers, owner = number.tolist(), np.repeat(np.arange(len(texts)), lengths)
        spelled = np.bincount(owner, 1 - self.counts[number, 3], len(texts)) == 0
        totals = [np.bincount(owner, self.counts[number, i], len(texts)).astype(np.int64) * spelled for i in range(3)]
        # Each distinct part of a text brings its links as often as it occurs.
        parts, occurrences = np.unique((owner << 32) | number, return_counts=True)
        owner, number = parts >> 32, parts & 0xFFFFFFFF
        kept = spelled[owner]
        owner, number, occurrences = owner[kept], number[kept], occurrences[kept]
        sizes = self.ends[number + 1] - self.ends[number]
        place = np.arange(sizes.sum()) + np.repeat(self.ends[number] - np.cumsum(sizes) + sizes, sizes)
        pairs, owner, times = self.links[place], np.repeat(owner, sizes), np.repeat(occurrences, sizes)
        order = np.lexsort((pairs, owner))
        pairs, owner, times = pairs[order], owner[order], times[order]
        first = np.flatnonzero(np.r_[True, (pairs[1:] != pairs[:-1]) | (owner[1:] != owner[:-1])]) if len(pairs) else np.zeros(0, np.int64)
        times = np.add.reduceat(times, first).astype(np.int32) if len(first) else np.zeros(0, np.int32)
        pairs, ends = pairs[first], np.searchsorted(owner[first], np.arange(len(texts) + 1)).tolist()
        text_ends = np.cumsum(lengths).tolist()
        groups = ["".join(map(self.groups.__getitem__, numbers[i:j]))[:-1] if ok else ""
                  for i, j, ok in zip([0, *text_ends], text_ends, spelled.tolist())]
        return pd.DataFrame({"n_a": totals[0], "n_b": totals[1], "n_groups": totals[2], "groups": groups,
                             "pairs": [pairs[i:j] for i, j in zip(ends, ends[1:])],
                             "times": [times[i:j] for i, j in zip(ends, ends[1:])]})


def align_tokens(spark: SparkSession, text: Column, byte_tokenizer: str, piece_model: bytes) -> Column:
    """The alignment of a text column, as a struct: tokens of the byte-level tokenizer (``n_a``)
    and of the piece model (``n_b``), their groups as ``a1,a2|b1;a3|b2,b3``, and the distinct
    linked id pairs (the first id times 2^32 plus the second) with the times each occurs."""
    shared = spark.sparkContext.broadcast({"files": (byte_tokenizer, piece_model)})

    def align(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        # A Python worker keeps the value for its next task, and with it the aligner and its words.
        kept = shared.value
        if "aligner" not in kept:
            definition, model = kept["files"]
            kept["aligner"] = Aligner(ByteTokenizer(definition), PieceTokenizer(model))
        aligner = kept["aligner"]
        for texts in batches:
            group = texts.str.len().fillna(0).cumsum() // GROUP_CHARS
            yield from (aligner.align(rows.tolist()) for _, rows in texts.groupby(group.to_numpy(), sort=False))

    return F.pandas_udf(align, ALIGNED).asNondeterministic()(text)


def with_link_counts(aligned: DataFrame, pairs: str = "pairs", times: str = "times") -> DataFrame:
    """Replace the links of each row by what the whole table says of them: ``n_links``, how many
    of them are the most frequent of their first id (``n_best``), and ``count_sum``, where a
    pair's count is the number of rows that hold it. ``aligned`` is written once on the way.

    Spark sends the counts to all tasks if they are small, else it shuffles by pair; a row has a
    pair once, so no pair outweighs the number of rows."""
    spark = aligned.sparkSession
    folder = run_folder(spark, "aligned")
    aligned.withColumn("_row", F.monotonically_increasing_id()).write.option("compression", "zstd").parquet(folder)
    written = spark.read.parquet(folder)
    links = written.select("_row", F.explode(F.arrays_zip(F.col(pairs).alias("pair"), F.col(times).alias("times"))).alias("l"))
    links = links.select("_row", "l.pair", "l.times")
    counts = links.groupBy("pair").agg(F.count("*").alias("count"))
    same_first = Window.partitionBy(F.shiftright("pair", 32))  # at most one row per id of the other side
    counts = counts.withColumn("best", F.col("count") == F.max("count").over(same_first))
    sums = links.join(counts, "pair").groupBy("_row").agg(
        F.sum("times").alias("n_links"), F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"),
        F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    joined = written.drop(pairs, times).join(sums, "_row", "left").drop("_row")
    return joined.fillna(0, ["n_links", "n_best", "count_sum"])
