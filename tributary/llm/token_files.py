"""Token files: encode documents and store their token ids as compressed byte planes.

Documents are range-partitioned by id, so the files hold them in ascending order across
shards. Inside a shard, whole documents form chunks; the ids of a chunk are cut into blocks
of ``BLOCK_IDS``. A block's 32-bit little-endian ids are transposed into byte planes (all
lowest bytes first, then the next ones), planes that are zero throughout are left out, and
each plane is compressed with zstandard. A chunk row also holds its index: the documents,
their lengths and the number of ids before it in the shard.

The chunk rows are stored as Parquet, so any store that Spark writes will do, a failed task
leaves nothing behind, and a reader can open any chunk alone. A null or empty text has only
the closing id. Documents with equal ids stay separate, in any order; those without an id come
first.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from string import ascii_letters

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

BLOCK_IDS = 1 << 16
CHUNK_IDS = 1 << 18
LEVEL = 3
# Distinct words kept by one task; beyond it the memory starts anew.
KNOWN_WORDS = 1_000_000
_NO_ID = -(2**63)
# Latin letters, and a run of them with ASCII punctuation behind it.
LETTERS = re.compile("[A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u012f\u0131-\u024f]+")
LETTERS_AND_MARKS = re.compile(f"({LETTERS.pattern})([!-/:-@[-`{{-~]*)")

CHUNKS = ("shard int, chunk int, before long, n_ids long, doc_ids array<long>, lengths array<long>, "
          "blocks array<struct<n:int,planes:array<binary>>>")


class WordEncoder(dict):
    """Encodes texts, word by word if the tokenizer never joins tokens across a space or line break.

    Such a tokenizer gives a word the same ids wherever it stands, so every distinct word is
    encoded once. If it also keeps a run of Latin letters together, as ``_keeps_letters``
    tries, such a run goes straight to the model in the form that the tokenizer's own
    normalizer and splitter give its letters. All other words take the whole tokenizer.

    The encoder maps each word it has met to its ids, as little-endian unsigned 32-bit
    integers, and encodes a new one when it is looked up.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        self.whole = Tokenizer.from_str(tokenizer_json)
        self.model = self.whole.model
        self[""] = b""
        self.runs: dict[str, bytes] = {}
        forms = {c: self._split(c) for c in map(chr, range(0x250)) if LETTERS.fullmatch(c)}
        self.forms = {ord(c): pieces[0] for c, pieces in forms.items() if pieces}
        self.lowers = all(self.forms.get(ord(c)) == c.lower() for c in ascii_letters)
        self.direct = self._keeps_letters()
        self.by_word = self._keeps_words()

    def _split(self, text: str) -> list[str]:
        whole = self.whole
        if not (whole.normalizer and whole.pre_tokenizer):
            return []
        return [piece for piece, _ in whole.pre_tokenizer.pre_tokenize_str(whole.normalizer.normalize_str(text))]

    def _keeps_letters(self) -> bool:
        sample = "".join(map(chr, self.forms))
        return bool(sample) and self._split(f"{sample}.,") == [sample.translate(self.forms), *self._split(".,")]

    def _keeps_words(self) -> bool:
        """Whether probe texts have the same ids word by word: not if a space or a line break is
        part of a token, or if the place of a word counts."""
        probes = ["Hello World", " a  b\n\nc ", "one two, three\nfour", "x"]
        return all(self._whole(probe) == b"".join(map(self._whole, probe.replace("\n", " ").split(" "))) for probe in probes)

    def _whole(self, text: str) -> bytes:
        return np.array(self.whole.encode(text, add_special_tokens=False).ids, "<u4").tobytes()

    def __missing__(self, word: str) -> bytes:
        ids = self[word] = self._encode(word)
        return ids

    def _encode(self, word: str) -> bytes:
        if self.direct and self.lowers and word.isascii() and word.isalpha():
            form, marks = word.lower(), ""
        elif self.direct and (run := LETTERS_AND_MARKS.fullmatch(word)):
            form, marks = run[1].translate(self.forms), run[2]
        else:
            return self._whole(word)
        if form not in self.runs:
            self.runs[form] = array("I", [token.id for token in self.model.tokenize(form)]).tobytes()
        if marks not in self.runs:
            self.runs[marks] = self._whole(marks) if marks else b""
        return self.runs[form] + self.runs[marks]

    def encode(self, texts: list[str]) -> list[bytes]:
        """The ids of each text."""
        if not self.by_word:
            found = self.whole.encode_batch_fast(texts, add_special_tokens=False)
            return [np.array(text.ids, "<u4").tobytes() for text in found]
        if len(self) > KNOWN_WORDS:
            self.clear()
            self.runs.clear()
            self[""] = b""
        return [b"".join(map(self.__getitem__, text.replace("\n", " ").split(" "))) for text in texts]


def pack_block(ids: np.ndarray, level: int = LEVEL) -> dict:
    """One block of unsigned 32-bit ids as compressed byte planes, lowest bytes first."""
    import zstandard

    planes = np.ascontiguousarray(ids.astype("<u4").view(np.uint8).reshape(-1, 4).T)
    used = max((i + 1 for i in range(4) if planes[i].any()), default=0)
    compressor = zstandard.ZstdCompressor(level=level)
    return {"n": len(ids), "planes": [compressor.compress(plane.tobytes()) for plane in planes[:used]]}


def unpack_block(block: dict) -> np.ndarray:
    import zstandard

    planes = np.zeros((4, block["n"]), np.uint8)
    for i, plane in enumerate(block["planes"]):
        planes[i] = np.frombuffer(zstandard.ZstdDecompressor().decompress(plane), np.uint8)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _pack_chunk(shard: int, chunk: int, before: int, doc_ids: list[int], parts: list[bytes]) -> dict:
    ids = np.frombuffer(b"".join(parts), "<u4")
    return {"shard": shard, "chunk": chunk, "before": before, "n_ids": len(ids), "doc_ids": doc_ids,
            "lengths": [len(part) // 4 for part in parts],
            "blocks": [pack_block(ids[i:i + BLOCK_IDS]) for i in range(0, len(ids), BLOCK_IDS)]}


def write_token_files(docs: DataFrame, folder: str, tokenizer_json: str, end_id: int,
                      doc_id: str = "doc_id", text: str = "text") -> None:
    """Encode ``docs`` and write their chunks to ``folder``, in ascending order of the id."""
    definition = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, shard = WordEncoder(definition.value), TaskContext.get().partitionId()
        end = end_id.to_bytes(4, "little")
        chunk = before = size = 0
        doc_ids: list[int] = []
        parts: list[bytes] = []
        for batch in batches:
            for start in range(0, len(batch), 256):
                rows = batch.iloc[start:start + 256]
                encoded = encoder.encode(rows["text"].tolist())
                for key, ids in zip(rows["doc_id"].tolist(), encoded, strict=True):
                    doc_ids.append(key)
                    parts.append(ids + end)
                    size += len(parts[-1]) // 4
                    if size >= CHUNK_IDS:
                        yield pd.DataFrame([_pack_chunk(shard, chunk, before, doc_ids, parts)])
                        chunk, before, size, doc_ids, parts = chunk + 1, before + size, 0, [], []
        if parts:
            yield pd.DataFrame([_pack_chunk(shard, chunk, before, doc_ids, parts)])

    rows = docs.select(F.coalesce(F.col(doc_id).cast("long"), F.lit(_NO_ID)).alias("doc_id"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    ordered = rows.repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInPandas(pack, CHUNKS).write.option("compression", "uncompressed").parquet(folder)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents of a folder: ``doc_id``, ``start`` (ids of all documents before it),
    ``n_tokens`` and ``ids`` (little-endian unsigned 32-bit integers).

    Only one total per shard is sorted in one place; all else is read chunk by chunk."""

    def unpack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                ids = np.concatenate([unpack_block(block) for block in row.blocks]).tobytes()
                ends = np.cumsum(row.lengths)
                starts = ends - row.lengths
                yield pd.DataFrame({
                    "shard": row.shard, "doc_id": row.doc_ids, "start": row.before + starts, "n_tokens": row.lengths,
                    "ids": [ids[4 * a:4 * b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]})

    chunks = spark.read.schema(CHUNKS).parquet(folder)
    totals = chunks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    shards = totals.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    found = chunks.mapInPandas(unpack, "shard int, doc_id long, start long, n_tokens long, ids binary")
    # One row per shard, and a shard is one task of the writer: far below any broadcast limit.
    return found.join(F.broadcast(shards), "shard").select(
        F.nullif("doc_id", F.lit(_NO_ID)).alias("doc_id"), (F.col("start") + F.col("offset")).alias("start"), "n_tokens", "ids")
