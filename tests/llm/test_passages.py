"""Repeated passages, benchmark passages and near duplicates against plain set logic."""

import random
import re

import pytest

from tributary.llm.contamination import find_contamination, hit_words, is_contaminated
from tributary.llm.near_duplicates import near_duplicates
from tributary.llm.repeated_passages import WINDOW, remove_repeated_passages

DOCS = "doc_id long, text string, chunk string, id string, found string"


def made_up_texts(seed, count=60):
    """Random texts that share passages, with nulls, empty, short and exact copies."""
    pick = random.Random(seed)
    word = lambda: pick.choice("abcdefgh") * pick.randint(1, 3)
    passage = [word() for _ in range(30)]
    texts = [None, "", " \t\n", "one", "a b\x0bc", "é " * 40]
    while len(texts) < count:
        words = [word() for _ in range(pick.randint(1, 60))]
        cut = pick.randint(0, 20)
        texts.append(pick.choice([" ", "\n", "  "]).join(words + passage[cut:cut + pick.randint(5, 25)] + words[:3]))
    return texts + texts[6:16] + [texts[20] + " tail", "x " + texts[21]]


def frame(spark, texts):
    return spark.createDataFrame([(i, t, "c", "i", "f") for i, t in enumerate(texts)], DOCS)


@pytest.mark.parametrize("seed", [1, 2])
def test_repeated_passages_match_every_window_looked_up(spark, seed):
    texts = made_up_texts(seed)
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    first = {}
    for i, w in enumerate(words):
        for k in range(len(w) - WINDOW + 1):
            first.setdefault(tuple(w[k:k + WINDOW]), i)
    expected = {}
    for i, w in enumerate(words):
        gone = {j for k in range(len(w) - WINDOW + 1) if first[tuple(w[k:k + WINDOW])] < i for j in range(k, k + WINDOW)}
        expected[i] = (len(w), len(gone), " ".join(x for j, x in enumerate(w) if j not in gone))
    for chars in (300, 16_000_000):
        got = remove_repeated_passages(frame(spark, texts), chunk_chars=chars).collect()
        assert {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in got} == expected


def test_repeated_passages_with_null_and_equal_ids(spark):
    text = " ".join("abcdefghijklmnop")
    df = spark.createDataFrame([(None, text), (5, text), (5, text)], "doc_id long, text string")
    got = remove_repeated_passages(df).collect()
    assert sorted((r.doc_id is None, r.n_removed) for r in got) == [(False, 16), (False, 16), (True, 0)]
    assert remove_repeated_passages(df.limit(0)).count() == 0


def test_contamination_spans_and_items(spark):
    question = " ".join(f"w{i}" for i in range(15))
    items = [(1, question), (10, question), (2, "Short item"), (3, None), (4, "!!!"), (None, "no id here")]
    texts = [f"É {question.upper()}!", "a short, ITEM b", "no id, here", "w0 w1 w2", None, ""]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    for block in (1_000_000, 40):  # one pass, and several
        found = find_contamination(frame(spark, texts), benchmark, out="result", block_chars=block)
        rows = found.select("*", hit_words(found["result"]).alias("n"), is_contaminated(found["result"]).alias("bad")).collect()
        rows.sort(key=lambda r: r.doc_id)
        assert [(r.result["n_words"], r.n, r.result["items"], r.bad) for r in rows] == [
            (16, 15, ["1", "10"], True), (4, 2, ["2"], True), (3, 3, [], True), (3, 0, [], False), (0, 0, [], False), (0, 0, [], False)]
        assert [texts[r.doc_id][s["start"]:s["end"]] for r in rows[:2] for s in r.result["spans"]] == [question.upper(), "short, ITEM"]
        assert {r["found"] for r in rows} == {"f"}


@pytest.mark.parametrize("size", [2, 5])
def test_near_duplicates_match_all_pairs(spark, size):
    pick = random.Random(size)
    base = [[pick.choice("abcdefghijklmnopqrstuvwxyz") * 2 for _ in range(80)] for _ in range(4)]
    texts = [None, "", "Lone", "lone", "two words"]
    for words in base * 12:
        copy = list(words)
        for _ in range(pick.randint(0, 6)):
            copy[pick.randrange(len(copy))] = "new" + str(pick.random())
        texts.append(" ".join(copy))
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    root = list(range(len(texts)))

    def top(i):
        return i if root[i] == i else top(root[i])

    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 80 * len(a | b):
                x, y = top(i), top(j)
                root[max(x, y)] = min(x, y)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(frame(spark, texts), shingle_words=size).collect()}
    assert got == {i: (len(s), top(i)) for i, s in enumerate(sets)}
    assert near_duplicates(frame(spark, texts).limit(0)).count() == 0
