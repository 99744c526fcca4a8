"""Benchmark decontamination: find passages of test items inside documents.

Test questions and answers are normalised to words (ASCII lower case; everything but
letters, digits and non-ASCII characters separates). Their windows of 13 consecutive words
form one Aho-Corasick automaton over word numbers, which reads every document once. Hits
are mapped back to code point offsets of the original text.

Defined results for odd input: a null or wordless text has no words and no hits. A null or
wordless item has no window. An item shorter than a window is one window of all its words.
Items that share a window are all reported; an item without an id still marks words.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tributary.session import checkpointed

WINDOW = 13
# Items are matched in blocks of about this many characters, so an automaton stays near
# 100 MB however large the benchmark is.
BLOCK_CHARS = 1_000_000

_KEPT = b"0123456789abcdefghijklmnopqrstuvwxyz"
_NORMAL = bytes(
    code if code >= 128 or code in _KEPT else code + 32 if 65 <= code <= 90 else 32
    for code in range(256)
)

FOUND = ("struct<n_words:long,hits:array<struct<first:long,last:long>>,items:array<string>,"
         "spans:array<struct<start:long,end:long>>>")


def normal_words(text: str | None) -> list[bytes]:
    """The words of a text as UTF-8, ASCII letters in lower case."""
    return (text or "").encode().translate(_NORMAL).split()


def item_windows(words: list[bytes], size: int = WINDOW) -> set[tuple[bytes, ...]]:
    if not words:
        return set()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))}


def build_automaton(items: list[tuple[str | None, str | None]], size: int = WINDOW):
    """Word numbers and the automaton over the windows of (id, text) items."""
    import ahocorasick

    owners: dict[tuple[bytes, ...], set[str]] = defaultdict(set)
    for item_id, text in items:
        for window in item_windows(normal_words(text), size):
            owners[window].update([] if item_id is None else [item_id])
    numbers: dict[bytes, int] = {}
    automaton = ahocorasick.Automaton(ahocorasick.STORE_ANY, ahocorasick.KEY_SEQUENCE)
    for window, ids in owners.items():
        key = tuple(numbers.setdefault(word, len(numbers) + 1) for word in window)
        automaton.add_word(key, (len(key), ids))
    if owners:
        automaton.make_automaton()
    return numbers, automaton if owners else None


def merged(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Inclusive ranges with overlapping and touching ones joined, in order."""
    out: list[tuple[int, int]] = []
    for first, last in sorted(ranges):
        if out and first <= out[-1][1] + 1:
            out[-1] = (out[-1][0], max(out[-1][1], last))
        else:
            out.append((first, last))
    return out


def text_spans(text: str, hits: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Code point offsets (end exclusive) in the original text of ranges of word positions."""
    if not hits:
        return []
    raw = text.encode()
    words = [match.span() for match in re.finditer(rb"[^ ]+", raw.translate(_NORMAL))]
    spans, at, chars = [], 0, 0
    for first, last in hits:
        offsets = []
        for byte in (words[first][0], words[last][1]):
            chars += len(raw[at:byte].decode())
            at = byte
            offsets.append(chars)
        spans.append((offsets[0], offsets[1]))
    return spans


def _scanner(items, size: int):
    """A vectorised function that adds the hits of some items to those found before."""

    def scan(batches: Iterator[tuple[pd.Series, pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
        numbers, automaton = build_automaton(items.value, size)
        number = numbers.get
        for texts, earlier_hits, earlier_items in batches:
            rows = []
            for text, hits, ids in zip(texts, earlier_hits, earlier_items, strict=True):
                words = normal_words(text)
                hits = [] if hits is None else [(r["first"], r["last"]) for r in hits]
                ids = set() if ids is None else set(ids)
                if automaton is not None and words:
                    for end, (length, owners) in automaton.iter(tuple([number(w, 0) for w in words])):
                        hits.append((end - length + 1, end))
                        ids |= owners
                hits = merged(hits)
                rows.append((len(words), hits, sorted(ids), text_spans(text, hits) if hits else []))
            yield pd.DataFrame(rows, columns=["n_words", "hits", "items", "spans"])

    return scan


def find_contamination(docs: DataFrame, items: DataFrame, text: str = "text", item_id: str = "item_id",
                       item_text: str = "text", out: str = "found", size: int = WINDOW,
                       block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``docs`` with a struct column ``out``: number of words, hit word ranges, ids of the
    items found (sorted as strings) and the hit spans of the original text.

    Documents are read in place, without a shuffle. The items reach the driver one block at
    a time, each of a checked size. A benchmark larger than one block is looked for in as many
    passes as it has blocks; each writes only the hits, under a digest of the text they are in.
    """
    spark = docs.sparkSession
    pairs = items.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text"))
    total = pairs.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, -(-total // block_chars))

    def scanned(part: list[tuple], hits: Column, ids: Column) -> Column:
        scan = F.pandas_udf(_scanner(spark.sparkContext.broadcast(part), size), FOUND)
        return scan.asNondeterministic()(F.col(text), hits, ids)

    nothing = F.lit(None).cast(FOUND)
    if blocks == 1:
        return docs.withColumn(out, scanned([tuple(row) for row in pairs.collect()], nothing["hits"], nothing["items"]))
    digest, hits = F.sha2(F.col(text), 256), []
    for block in range(blocks):
        part = pairs.where(F.pmod(F.xxhash64("id", "text"), F.lit(blocks)) == block).collect()
        found = docs.select(digest.alias("digest"), scanned([tuple(row) for row in part], nothing["hits"], nothing["items"]).alias("found"))
        hits.append(checkpointed(found.where(F.size("found.hits") > 0).select("digest", "found.hits", "found.items").dropDuplicates(["digest"])))
    joined = reduce(DataFrame.union, hits).groupBy("digest").agg(
        F.flatten(F.collect_list("hits")).alias("hits"), F.flatten(F.collect_list("items")).alias("items"))
    rows = docs.select(F.struct("*").alias("doc"), F.col(text), digest.alias("digest")).join(joined, "digest", "left")
    kept = [F.col("doc").getField(name).alias(name) for name in docs.columns if name != out]
    return rows.select("doc", scanned([], F.col("hits"), F.col("items")).alias("found")).select(*kept, F.col("found").alias(out))


def hit_words(found: Column) -> Column:
    """The number of words inside any occurrence of a window."""
    return F.aggregate(found["hits"], F.lit(0).cast("long"), lambda n, r: n + r["last"] - r["first"] + 1)


def is_contaminated(found: Column) -> Column:
    """At least a twentieth of the document's words belong to test items."""
    return (hit_words(found) > 0) & (20 * hit_words(found) >= found["n_words"])
