"""Token alignment against a plain version that encodes whole texts and compares all offsets."""

import hashlib
import os
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql import functions as F

from tributary.llm import alignment
from tributary.llm.alignment import Aligner, ByteTokenizer, PieceTokenizer, align_tokens, shared_cuts, with_link_counts
from tributary.llm.queries import aligned_tokens

FOLDER = os.environ["TOKENIZER_DIR"]
# Made up for the test: other kinds of white space, marks that a piece model reads as spaces,
# strings of special tokens, scripts without spaces, and one long run of letters.
TEXTS = [None, "", " ", "a", "Plain words, plain words.", "  two\n\n lines \n", "tab\t b\r\n  c\x85　d \x1c e", "it's ▁ here",
         "<|endoftext|> <s> </s>", "日本語のテキスト と 한국어", "naïve café É 👍🏽 \x00", "ab" * 3000, "Plain words, plain words."]


@pytest.fixture(scope="module")
def files():
    with open(f"{FOLDER}/byte_bpe_50k.json", encoding="utf-8") as definition, open(f"{FOLDER}/piece_bpe_32k.model", "rb") as model:
        return definition.read(), model.read()


def plain_alignment(texts, files):
    from sentencepiece import SentencePieceProcessor

    a, b, library = ByteTokenizer(files[0]), PieceTokenizer(files[1]), SentencePieceProcessor(model_proto=files[1])
    rows, held = [], Counter()
    for text in texts:
        ids_a, ids_b = (a.encode([" " + text])[0], library.encode(text)) if text else ([], [])
        spelled = [b"".join(side.bytes[t] for t in ids) for side, ids in ((a, ids_a), (b, ids_b))]
        if not text or spelled != [(" " + text).encode()] * 2:
            rows.append(([], [], "", Counter()))
            continue
        ends_a, ends_b = (list(accumulate(len(side.bytes[t]) for t in ids)) for side, ids in ((a, ids_a), (b, ids_b)))
        shared = sorted(set(ends_a) & set(ends_b))
        sides = []
        for ids, ends in ((ids_a, ends_a), (ids_b, ends_b)):
            cuts = [0, *np.searchsorted(ends, shared, "right").tolist()]
            sides.append([",".join(map(str, ids[i:j])) for i, j in zip(cuts, cuts[1:])])
        groups = ["|".join(group) for group in zip(*sides, strict=True)]
        links, j = Counter(), 0
        for i, end in enumerate(ends_a):
            start = end - len(a.bytes[ids_a[i]])
            while j and ends_b[j - 1] > start:
                j -= 1
            while j < len(ids_b) and ends_b[j] - len(b.bytes[ids_b[j]]) < end:
                if ends_b[j] > start:
                    links[ids_a[i], ids_b[j]] += 1
                j += 1
        rows.append((ids_a, ids_b, ";".join(groups), links))
        held.update(links.keys())
    best = defaultdict(int)
    for (left, _), count in held.items():
        best[left] = max(best[left], count)
    return [(len(ids_a), len(ids_b), groups.count("|"), links.total(), sum(n for p, n in links.items() if held[p] == best[p[0]]),
             sum(n * held[p] for p, n in links.items()), hashlib.sha256(groups.encode()).hexdigest() if groups else "")
            for ids_a, ids_b, groups, links in rows]


def test_cuts_are_the_shared_ends():
    random = np.random.default_rng(5)
    for size in (0, 1, 2, 7, 300):
        a, b = (np.unique(np.r_[random.integers(1, 3 * size + 2, size), 3 * size + 2]) if size else np.zeros(0, int) for _ in range(2))
        shared = np.intersect1d(a, b)
        cuts_a, cuts_b = shared_cuts(a, b)
        assert a[cuts_a - 1].tolist() == b[cuts_b - 1].tolist() == shared.tolist()


def test_words_that_come_again_outlast_rare_ones(files, monkeypatch):
    tokenizers = ByteTokenizer(files[0]), PieceTokenizer(files[1])
    texts = [f"common words {i} and rare{i} common words é" for i in range(200)]
    expected = Aligner(*tokenizers).align(texts)
    monkeypatch.setattr(alignment, "KNOWN_WORDS", 40)
    small, encoded = Aligner(*tokenizers), Counter()
    monkeypatch.setattr(small, "_align", lambda parts: encoded.update(parts) or Aligner._align(small, parts))
    for start in range(0, len(texts), 10):
        found, part = small.align(texts[start:start + 10]), expected.iloc[start:start + 10]
        assert found.astype(str).values.tolist() == part.astype(str).values.tolist()
        assert len(small.numbers) <= 40 + 20
    assert [encoded[part] for part in (" common", " words", " and", " é")] == [1] * 4
    small.align([f"only{i}" for i in range(100)])
    monkeypatch.setattr(alignment, "KNOWN_CHARS", 10)  # even the words that stay are too many
    small.align(["common"])
    assert list(small.numbers) == [" common"]


def test_words_are_encoded_in_runs(files, monkeypatch):
    aligner, encoded = Aligner(ByteTokenizer(files[0]), PieceTokenizer(files[1])), []
    encode = aligner.a.encode
    monkeypatch.setattr(aligner.a, "encode", lambda texts: encoded.extend(texts) or encode(texts))
    found = aligner.align([" ".join(f"word{i}" for i in range(1000)) + " "])
    assert found["n_a"][0] == len(encode(["".join(f" word{i}" for i in range(1000)) + " "])[0])
    assert len(encoded) < 50


def test_a_worker_loads_the_tokenizers_once(spark, files, tmp_path, monkeypatch):
    class Noted(ByteTokenizer):
        def __init__(self, definition):
            super().__init__(definition)
            (tmp_path / os.urandom(8).hex()).write_text(str(os.getpid()))

    monkeypatch.setattr(alignment, "ByteTokenizer", Noted)
    rows = spark.range(0, 24, numPartitions=24).select(align_tokens(spark, F.concat(F.lit("word "), "id"), *files).alias("t"))
    assert rows.where("t.n_a > 0").count() == 24
    loads = [file.read_text() for file in tmp_path.iterdir()]
    assert loads and len(loads) == len(set(loads))


def test_alignment_of_odd_texts(spark, files):
    df = spark.createDataFrame([(i % 5, t, "clash") for i, t in enumerate(TEXTS)], "doc_id long, text string, pair string")
    aligned = df.withColumn("t", align_tokens(spark, F.col("text"), *files)).select("*", "t.*").drop("t")
    rows = with_link_counts(aligned).collect()
    digest = [hashlib.sha256(r.groups.encode()).hexdigest() if r.groups else "" for r in rows]
    got = [(r.text, r.n_a, r.n_b, r.n_groups, r.n_links, r.n_best, r.count_sum, d) for r, d in zip(rows, digest)]
    expected = [(t, *row) for t, row in zip(TEXTS, plain_alignment(TEXTS, files), strict=True)]
    assert sorted(got, key=repr) == sorted(expected, key=repr)
    assert with_link_counts(aligned.limit(0)).count() == 0


@pytest.mark.parametrize("tables", ["small_root", "odd_root"])
def test_documents_equal_the_plain_version(spark, request, tables, files):
    root = request.getfixturevalue(tables)
    docs = spark.read.parquet(f"{root}/documents.parquet").select("doc_id", "text").collect()
    expected = [(doc.doc_id, *row) for doc, row in zip(docs, plain_alignment([d.text for d in docs], files), strict=True)]
    assert sorted(map(tuple, aligned_tokens(spark, root).collect()), key=repr) == sorted(expected, key=repr)
