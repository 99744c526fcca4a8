"""SentencePiece encoding with seeded merge dropout, and lossless decoding.

A byte-pair model joins neighbouring pieces, the best-scored candidate first. With dropout,
each candidate is skipped if a hash keyed by the seed, the document, the word's position in
it and the candidate's place falls below the dropout rate. Every occurrence of a word is
therefore drawn on its own, and repeats exactly when a lost task runs again. With rate 0 the
result equals the library's own.

Pieces never cross from a word into the space after it, so words are segmented one by one.
An occurrence that skips none of the merges its word takes without dropout has the word's
plain segmentation, which is kept for words that come again; the others are segmented anew.
Spaces, line breaks, unknown characters (as bytes) and the model's own space mark all survive
decoding. A null text encodes as null; an empty one as no pieces. The model must use the identity normaliser, a dummy prefix and byte fallback.
"""

from __future__ import annotations

import heapq
import re
from collections import Counter
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pandas as pd
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

SPACE = "▁"
WORD = re.compile(r" *[^ \n]+| +|\n")
# Words up to this length are segmented together as rows of a matrix; longer ones alone.
SHORT = 24
KNOWN_WORDS = 500_000
# Characters of text whose new words are segmented together.
GROUP_CHARS = 2_000_000
_NEVER = np.iinfo(np.int32).max


def split_words(text: str) -> list[str]:
    """The matches of ``WORD``, found faster where no two spaces follow each other."""
    if "  " in text or "\0" in text:
        return WORD.findall(text)
    return list(filter(None, text.replace(" ", "\0 ").replace("\n", "\0\n\0").split("\0")))


def _mix(values: np.ndarray) -> np.ndarray:
    """A 64-bit finaliser: every input bit changes about half of the output bits."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class PieceModel:
    """The pieces of a model file and the merges they allow."""

    def __init__(self, model: bytes):
        from sentencepiece import sentencepiece_model_pb2

        proto = sentencepiece_model_pb2.ModelProto()
        proto.ParseFromString(model)
        spec = proto.normalizer_spec
        if spec.name != "identity" or not spec.add_dummy_prefix or spec.remove_extra_whitespaces:
            raise ValueError("the model must keep texts as they are and add a dummy prefix")
        kinds = proto.SentencePiece
        self.ids = {p.piece.replace(SPACE, " "): i for i, p in enumerate(proto.pieces) if p.type == kinds.NORMAL}
        if any(re.search(r"[^ ] |\n", piece) for piece in self.ids):
            raise ValueError("a piece of the model crosses a word's end")
        self.bytes = {int(p.piece[1:-1], 16): i for i, p in enumerate(proto.pieces) if p.type == kinds.BYTE}
        output = [b""] * len(proto.pieces)
        for piece, i in self.ids.items():
            output[i] = piece.encode()
        for byte, i in self.bytes.items():
            output[i] = bytes([byte])
        # The bytes of all pieces in a row, and the end and size of each.
        self.output, self.sizes = np.frombuffer(b"".join(output), np.uint8), np.array([len(piece) for piece in output])
        self.ends = np.cumsum(self.sizes)
        # Symbols are piece ids; characters that are no piece themselves come after them.
        self.symbols = dict(self.ids)
        for char in {c for piece in self.ids for c in piece}:
            self.symbols.setdefault(char, len(proto.pieces) + len(self.symbols))
        self.unknown = 2 * len(proto.pieces) + len(self.symbols)
        self.chars = np.full(0x110000, self.unknown, np.int32)
        for char in self.symbols.keys() & {c for piece in self.ids for c in piece}:
            self.chars[ord(char)] = self.symbols[char]
        # Candidates are compared by rank: equal scores share one, and the leftmost is first.
        scores = np.array([-p.score for p in proto.pieces])
        rank = np.unique(scores, return_inverse=True)[1]
        pairs = sorted({
            (self.symbols[piece[:cut]] * (self.unknown + 1) + self.symbols[piece[cut:]], i)
            for piece, i in self.ids.items() for cut in range(1, len(piece))
            if piece[:cut] in self.symbols and piece[cut:] in self.symbols})
        self.pairs = np.array([key for key, _ in pairs], np.int64)
        self.merged = np.array([i for _, i in pairs], np.int32)
        self.rank = rank[self.merged].astype(np.int32)

    def decode(self, ids: np.ndarray) -> str:
        sizes = self.sizes[ids]
        place = np.repeat(self.ends[ids] - np.cumsum(sizes), sizes) + np.arange(sizes.sum())
        return self.output[place].tobytes()[1:].decode()

    def find(self, left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank and result of joining two symbols; ``_NEVER`` where no piece allows it."""
        keys = left.astype(np.int64) * (self.unknown + 1) + right
        at = np.minimum(np.searchsorted(self.pairs, keys), len(self.pairs) - 1)
        found = self.pairs[at] == keys
        return np.where(found, self.rank[at], _NEVER), self.merged[at]


def _place(start: np.ndarray, middle: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of the candidate that joins two symbols of a word."""
    place = (start.astype(np.uint64) << np.uint64(42)) ^ (middle.astype(np.uint64) << np.uint64(21)) ^ end.astype(np.uint64)
    return _mix(place + np.uint64(0x9E3779B97F4A7C15))


# The same hashes for all places in short words, by start, middle and end.
_PLACES = _place(*np.indices((SHORT + 1,) * 3))


class Segmenter:
    """Segments words with dropout. Each word comes with the key of its draws."""

    def __init__(self, model: PieceModel, rate: float):
        self.model = model
        self.limit = np.uint64(min(int(rate * 2**64), 2**64 - 1))

    def skipped(self, key: np.ndarray, place: np.ndarray) -> np.ndarray:
        return _mix(key ^ place) < self.limit

    def together(self, words: list[str], keys: np.ndarray | int, merges: list[tuple[np.ndarray, np.ndarray]] | None = None) -> list[bytes]:
        """Segment words of one length: every step joins the best candidate of each word.

        A symbol stays in the column where it starts; ``after`` and ``before`` link it to
        its neighbours, and the column of a symbol joined to its left becomes -1. ``merges``
        receives the places of all merges, word by word, and their number in each word."""
        size, count = len(words[0]), len(words)
        points = np.frombuffer("".join(words).encode("utf-32-le"), np.uint32)
        symbols = self.model.chars[points].reshape(count, size)
        after = np.tile(np.arange(1, size + 3, dtype=np.int32), (count, 1))
        before = np.tile(np.arange(-1, size + 1, dtype=np.int32), (count, 1))
        key = np.broadcast_to(np.asarray(keys, np.uint64), count)
        taken: list[tuple[np.ndarray, np.ndarray]] = []
        rank = np.full((count, size), _NEVER, np.int32)
        merged = np.zeros((count, size), np.int32)

        def propose(rows: np.ndarray, starts: np.ndarray) -> None:
            middles = after[rows, starts]
            real = middles < size
            rank[rows[~real], starts[~real]] = _NEVER
            rows, starts, middles = rows[real], starts[real], middles[real]
            ranks, results = self.model.find(symbols[rows, starts], symbols[rows, middles])
            possible = ranks != _NEVER
            at = [part[possible] for part in (rows, starts, middles)]
            skipped = self.skipped(key[at[0]], _PLACES[at[1], at[2], after[at[0], at[2]]])
            ranks[np.flatnonzero(possible)[skipped]] = _NEVER
            rank[rows, starts], merged[rows, starts] = ranks, results

        for start in range(size - 1):
            propose(np.arange(count), np.full(count, start))
        active = np.arange(count)
        while len(active):
            best = rank[active].argmin(axis=1)
            going = rank[active, best] != _NEVER
            active, best = active[going], best[going]
            gone = after[active, best]
            symbols[active, best] = merged[active, best]
            symbols[active, gone], rank[active, gone] = -1, _NEVER
            following = after[active, gone]
            if merges is not None:
                taken.append((active, _PLACES[best, gone, following]))
            after[active, best], before[active, following] = following, best
            propose(active, best)
            left = before[active, best]
            propose(active[left >= 0], left[left >= 0])
        if merges is not None:
            rows, places = map(np.concatenate, zip((active, np.zeros(0, np.uint64)), *taken, strict=True))
            merges.append((places[rows.argsort(kind="stable")], np.bincount(rows, minlength=count)))
        kept = symbols >= 0
        ends = 4 * np.cumsum(kept.sum(axis=1))
        ids = symbols[kept].astype(np.int32).tobytes()
        found = [ids[a:b] for a, b in zip([0, *ends.tolist()], ends.tolist())]
        for i in np.flatnonzero((symbols >= len(self.model.sizes)).any(axis=1)).tolist():
            found[i] = self._ids(words[i], [*np.flatnonzero(kept[i]).tolist(), size])
        return found

    def alone(self, word: str, key: int) -> bytes:
        """Segment one word of any length with a heap of candidates."""
        ends = list(range(1, len(word) + 1))  # end of the symbol that starts at each place
        before = list(range(-1, len(word) - 1))  # start of the symbol to its left
        live, symbol = [True] * len(word), [self.model.symbols.get(c, self.model.unknown) for c in word]
        agenda: list[tuple[int, int, int, int, int]] = []

        def propose(starts: list[int]) -> None:
            starts = [s for s in starts if s >= 0 and ends[s] < len(word)]
            if not starts:
                return
            middles = [ends[s] for s in starts]
            lasts = [ends[m] for m in middles]
            rank, merged = self.model.find(np.array([symbol[s] for s in starts]), np.array([symbol[m] for m in middles]))
            skipped = self.skipped(np.uint64(key), _place(np.array(starts), np.array(middles), np.array(lasts)))
            for entry in zip(rank.tolist(), starts, middles, lasts, merged.tolist(), skipped.tolist(), strict=True):
                if entry[0] != _NEVER and not entry[5]:
                    heapq.heappush(agenda, entry[:5])

        propose(list(range(len(word))))
        while agenda:
            _, start, middle, end, merged = heapq.heappop(agenda)
            if live[start] and live[middle] and ends[start] == middle and ends[middle] == end:
                live[middle], ends[start], symbol[start] = False, end, merged
                if end < len(word):
                    before[end] = start
                propose([before[start], start])
        return self._ids(word, [s for s in range(len(word)) if live[s]] + [len(word)])

    def _ids(self, word: str, cuts: list[int]) -> bytes:
        ids: list[int] = []
        for start, end in zip(cuts, cuts[1:]):
            piece = self.model.ids.get(word[start:end])
            ids += [piece] if piece is not None else [self.model.bytes[b] for b in word[start:end].encode()]
        return np.array(ids, np.int32).tobytes()

    def segment(self, words: list[str], keys: np.ndarray) -> list[bytes]:
        """The piece ids of each word, as 32-bit integers."""
        found = np.empty(len(words), object)
        for rows in _by_length(words):
            group = [words[i] for i in rows.tolist()]
            if len(group[0]) > SHORT:
                found[rows] = [self.alone(word, key) for word, key in zip(group, keys[rows].tolist(), strict=True)]
            else:
                found[rows] = self.together(group, keys[rows])
        return found.tolist()


def _by_length(words: list[str]) -> Iterator[np.ndarray]:
    """The numbers of words of one length, at most 20,000 at a time."""
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    order = lengths.argsort(kind="stable")
    for rows in np.split(order, np.flatnonzero(np.diff(lengths[order])) + 1):
        yield from (rows[i:i + 20_000] for i in range(0, len(rows), 20_000))


class Sampler:
    """Segments each occurrence of a word by its own draws, and keeps plain segmentations."""

    def __init__(self, model: PieceModel, rate: float, seed: int):
        self.plain, self.drawn, self.seed = Segmenter(model, 0.0), Segmenter(model, rate), _mix(np.array([seed % 2**64], np.uint64))
        self.forget()

    def forget(self) -> None:
        self.numbers: dict[str, int] = {}  # -1 for words met once
        self.ids = np.array([b""], object)  # the last one stands for words that are not kept
        self.merges, self.ends = np.zeros(0, np.uint64), np.zeros(1, np.int64)

    def learn(self, words: list[str]) -> None:
        merges, ids = [(self.merges, np.diff(self.ends))], self.ids[:-1].tolist()
        for rows in _by_length(words):
            group = [words[i] for i in rows.tolist()]
            self.numbers.update(zip(group, range(len(ids), len(ids) + len(group)), strict=True))
            ids += self.plain.together(group, 0, merges)
        self.ids = np.array([*ids, b""], object)
        places, numbers = map(np.concatenate, zip(*merges, strict=True))
        self.merges, self.ends = places, np.r_[0, np.cumsum(numbers)]

    def keys(self, documents: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The key of every word of some documents, given their keys and numbers of words."""
        first = np.repeat(np.cumsum(lengths) - lengths, lengths)
        position = (np.arange(len(first)) - first).astype(np.uint64)
        return _mix(np.repeat(_mix(documents ^ self.seed), lengths) + position)

    def segment(self, words: list[str], keys: np.ndarray) -> list[bytes]:
        """The piece ids of each occurrence, as 32-bit integers."""
        if len(self.numbers) > KNOWN_WORDS:
            self.forget()
        number = np.fromiter(map(self.numbers.get, words, repeat(-1)), np.int64, len(words))
        at = np.flatnonzero(number < 0)
        missing = [words[i] for i in at.tolist()]
        times = {word: n for word, n in Counter(missing).items() if len(word) <= SHORT}
        again = [word for word, n in times.items() if n > 1 or word in self.numbers]
        self.numbers.update(dict.fromkeys(times, -1))
        self.learn(again)
        number[at] = np.fromiter(map(self.numbers.get, missing, repeat(-1)), np.int64, len(at))
        # Long words nearly always skip a merge, so they have no plain segmentation here, nor have words met once.
        lengths = np.where(number < 0, 0, self.ends[number + 1] - self.ends[number])
        owner = np.repeat(np.arange(len(words)), lengths)
        merge = np.arange(len(owner)) + np.repeat(self.ends[number] - np.cumsum(lengths) + lengths, lengths)
        anew = number < 0
        anew[owner[self.drawn.skipped(keys[owner], self.merges[merge])]] = True
        found, rows = self.ids[number], np.flatnonzero(anew)
        found[rows] = self.drawn.segment([words[i] for i in rows.tolist()], keys[rows])
        return found.tolist()


def read_model(path: str) -> bytes:
    """The bytes of a model file on the machine that builds the query."""
    with open(path, "rb") as file:
        return file.read()


def encode_pieces(spark: SparkSession, text: Column, key: Column, model: bytes, rate: float = 0.1,
                  seed: int = 0, checked: bool = False) -> Column:
    """The piece ids of a text column. ``key`` names the document in the draws: equal texts
    with one key are cut alike. With ``checked``, a struct of ``ids`` and ``lossless``: whether
    they decode to the text."""
    shared = spark.sparkContext.broadcast({"file": model})

    def encode(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[tuple[pd.Series, list | None]]:
        # A Python worker keeps the value for its next task, and with it the sampler and its words.
        kept = shared.value
        if "sampler" not in kept:
            kept["sampler"] = Sampler(PieceModel(kept["file"]), rate, seed)
        sampler = kept["sampler"]
        pieces = sampler.plain.model
        for texts, documents in batches:
            group = texts.str.len().fillna(0).cumsum() // GROUP_CHARS
            for _, rows in texts.groupby(group.to_numpy(), sort=False):
                part = [split_words(" " + t) if t else [] for t in rows]
                lengths = np.array([len(words) for words in part])
                keys = sampler.keys(documents.loc[rows.index].to_numpy(np.int64).view(np.uint64), lengths)
                found = sampler.segment([word for words in part for word in words], keys)
                ends = np.cumsum(lengths).tolist()
                out = [None if t is None else np.frombuffer(b"".join(found[start:end]), np.int32)
                       for t, start, end in zip(rows, [0, *ends], ends)]
                same = [None if ids is None else pieces.decode(ids) == t for ids, t in zip(out, rows, strict=True)] if checked else None
                yield pd.Series(out, dtype=object), same

    def ids_only(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        return (ids for ids, _ in encode(batches))

    def with_check(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        return (pd.DataFrame({"ids": ids, "lossless": same}) for ids, same in encode(batches))

    udf = F.pandas_udf(with_check, "ids array<int>, lossless boolean") if checked else F.pandas_udf(ids_only, "array<int>")
    udf = udf.asNondeterministic()
    return udf(text, F.xxhash64(key))


def decode_pieces(spark: SparkSession, ids: Column, model: bytes) -> Column:
    """The text that piece ids stand for."""
    shared = spark.sparkContext.broadcast(model)

    def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        pieces = PieceModel(shared.value)
        for batch in batches:
            yield pd.Series([None if ids is None else pieces.decode(ids) for ids in batch], dtype=object)

    return F.pandas_udf(decode, "string").asNondeterministic()(ids)
