"""Spelling variants against a version that tries every edit of every word."""

import random
from collections import Counter

import numpy as np
from pyspark.sql import functions as F

from tributary.llm import spelling
from tributary.llm.spelling import letter_runs, near_words, spelling_variants


def edits(word, letters):
    """All words that one edit leads to."""
    places = range(len(word) + 1)
    return ({word[:i] + word[i + 1:] for i in places[:-1]} | {word[:i] + c + word[i:] for i in places for c in letters}
            | {word[:i] + c + word[i + 1:] for i in places[:-1] for c in letters}) - {word}


def plain_variants(words, min_length=6, min_count=5, ratio=5):
    counts = {w: n for w, n in Counter(words).items() if w is not None and len(w) >= min_length and n >= min_count}
    letters = {c for w in counts for c in w}
    near = {w: edits(w, letters) & counts.keys() for w in counts}
    best = {w: min(found, key=lambda other: (-counts[other], other)) for w, found in near.items() if found}
    forms = {w: f for w, f in best.items() if counts[f] >= ratio * counts[w]}
    rows = []
    for word, n in counts.items():
        root = word
        while root in forms:
            root = forms[root]
        form = forms.get(word)
        rows.append((word, form, root, n, len(near[word]), counts.get(form)))
    return rows


def some_words(seed, letters):
    """Made-up words in groups of near ones, the first of each group the most frequent."""
    pick, words = random.Random(seed), [None] * 9
    for _ in range(60):
        word, n = "".join(pick.choices(letters, k=pick.choice([5, 6, 7, 7, 12]))), 800
        while n >= 4:
            words += [word] * n
            word, n = pick.choice(sorted(edits(word, letters))), n // pick.choice([3, 5, 6])
    return words


def test_variants_equal_the_plain_version(spark, monkeypatch):
    for seed, letters, block in ((1, "abc", 40_000), (2, "abcdeéå%", 60)):
        monkeypatch.setattr(spelling, "BLOCK_WORDS", block)  # 60: several blocks of each length
        words = some_words(seed, letters)
        df = spark.createDataFrame([(w, "clash") for w in words], "word string, n string").repartition(5)
        assert sorted(map(tuple, spelling_variants(df).collect())) == sorted(plain_variants(words))
    assert spelling_variants(df.limit(0)).count() == 0


def test_very_long_words_are_compared_exactly():
    word = "ab" * 20_000
    others = ["b" + word[1:], word[:-2] + "ba", word]
    assert [(i.tolist(), j.tolist()) for i, j in near_words([word], others)] == [([0], [0])]
    assert [j.tolist() for _, j in near_words([word], [word + "x", "x" + word, word[:9] + "y" + word[9:], word[::-1] + "b"])] == [[0, 1, 2, 3]]


def test_slices_cover_all_words(monkeypatch):
    monkeypatch.setattr(spelling, "SLICE_WORDS", 3)
    words = ["aaaaaa", "aaaaab", "aaaabb", "bbbbbb", "abaaaa", "aaabba", "cccccc"]
    found = {(words[a], words[b]) for i, j in near_words(words, words) for a, b in zip(np.atleast_1d(i), np.atleast_1d(j))}
    assert found == {(a, b) for a in words for b in words if sum(x != y for x, y in zip(a, b)) == 1}


def test_letter_runs(spark):
    df = spark.createDataFrame([(t,) for t in (None, "", "It's ÉLAN, naïve_x 3rd\nΩmega")], "text string")
    assert [r[0] for r in df.select(letter_runs(F.col("text"))).collect()] == [[], [], ["it", "s", "Élan", "naïve", "x", "rd", "mega"]]
