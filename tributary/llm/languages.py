"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. A run of three letters (one space
stands for anything between words) is the product of its letters' vectors, rotated by their
place, and a text is the sum over its runs. Summing the labelled texts of a language gives
its prototype; a new text gets the language whose prototype has the highest cosine.

Sums allow two shortcuts. Training adds up the counts of equal runs first and makes each
run's vector once. A text's product with a prototype is the sum of its runs' products, which
a task keeps for runs that it has met. The length of a text's vector is taken as that of
its counts, since vectors of different runs are all but orthogonal.

Letters in an order that no labelled language knows score 0 give or take ``chance_score``,
however many they are, so one rule tells such texts at every length.

Defined results for odd input: a text that is null or has no letter is ``UNKNOWN`` with score
0, and so is every text when no labelled row exists. Ties go to the language that sorts
first. Texts of any length are read whole, in pieces of ``GROUP_CHARS``.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 8192
UNKNOWN = "und"
# Texts are counted together up to these bounds, which keeps the tables of counts small.
GROUP_CHARS = 500_000
GROUP_TEXTS = 128
# Runs whose vectors are made at once, and what a task keeps of the runs and letters it has met.
SLICE_RUNS = 256
KEPT_PRODUCTS = 8_000_000
KEPT_LETTERS = 8192

_SMALL = 1 << 22


def letter_vector(letter: str, dimensions: int = DIMENSIONS) -> np.ndarray:
    """The fixed random vector of a letter; a space stands for the gap between words."""
    random = np.random.Generator(np.random.Philox(key=ord(letter)))
    return random.integers(0, 2, dimensions, dtype=np.int8) * np.int8(2) - np.int8(1)


def chance_score(dimensions: int = DIMENSIONS) -> float:
    """Three standard deviations of the cosine between unrelated vectors."""
    return 3 / dimensions ** 0.5


def _counted(values: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values below ``size``, in order, and how often each occurs."""
    if size > _SMALL:
        return np.unique(values, return_counts=True)
    counts = np.bincount(values, minlength=size)
    found = np.flatnonzero(counts)
    return found, counts[found]


def _runs_of_group(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    owner = np.repeat(np.arange(len(texts)), [len(text) for text in texts])
    seen = np.zeros(0x110000, bool)
    seen[points] = True
    alphabet = np.array([32, *(p for p in np.flatnonzero(seen).tolist() if chr(p).isalpha())], np.int64)
    place = np.zeros(0x110000, np.int64)
    place[alphabet] = np.arange(len(alphabet))
    places = place[points]
    keep = places > 0
    keep[1:] |= places[:-1] > 0
    keep |= np.r_[True, owner[1:] != owner[:-1]][:len(owner)]
    places, owner = places[keep], owner[keep]
    size = len(alphabet)
    codes = (places[:-2] * size + places[1:-1]) * size + places[2:]
    within = owner[:-2] == owner[2:]
    codes, owner = codes[within], owner[:-2][within]
    runs, _ = _counted(codes, size ** 3)
    pairs, counts = _counted(owner * max(1, len(runs)) + np.searchsorted(runs, codes), len(texts) * len(runs))
    letters = alphabet[np.stack([runs // size // size, runs // size % size, runs % size])]
    named = letters[0] << 42 | letters[1] << 21 | letters[2]
    return pairs // max(1, len(runs)), named[pairs % max(1, len(runs))], counts


def _pieces(text: str) -> Iterator[str]:
    """A text in pieces that share two characters, so that each of its runs is in just one."""
    start = 0
    while len(text) - start > GROUP_CHARS:
        cut = start + GROUP_CHARS
        letter = next((i for i in range(cut, len(text)) if text[i].isalpha()), None)
        if letter is None:
            yield text[start:cut] + " "
            return
        yield text[start:cut] + (" " if letter > cut else "") + text[letter]
        start = letter - 1
    yield text[start:]


def text_runs(texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, run and count of every run that occurs in a text. A run is a number made
    of its three code points."""
    texts = [f" {text.lower()} " for text in texts]
    if len(texts) > 1 or len(texts[0]) <= GROUP_CHARS:
        return _runs_of_group(texts)
    runs, counts = np.zeros(0, np.int64), np.zeros(0, np.int64)
    for piece in _pieces(texts[0]):
        _, more, times = _runs_of_group([piece])
        runs, place = np.unique(np.concatenate([runs, more]), return_inverse=True)
        counts = np.bincount(place, np.concatenate([counts, times]), len(runs)).astype(np.int64)
    return np.zeros(len(runs), np.int64), runs, counts


def text_groups(texts: list[str]) -> Iterator[slice]:
    """Consecutive texts within the bounds on characters and number; a longer text is alone."""
    start = chars = 0
    for i, text in enumerate(texts):
        if i > start and (chars + len(text) > GROUP_CHARS or i - start >= GROUP_TEXTS):
            yield slice(start, i)
            start, chars = i, 0
        chars += len(text)
    if start < len(texts):
        yield slice(start, len(texts))


class RunVectors:
    """Makes the vectors of runs, and keeps those of the letters that it has met."""

    def __init__(self, dimensions: int = DIMENSIONS):
        self.dimensions = dimensions
        self.letters: dict[int, np.ndarray] = {}

    def slices(self, runs: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
        for start in range(0, len(runs), SLICE_RUNS):
            part = slice(start, start + SLICE_RUNS)
            letters = np.stack([runs[part] >> 42, runs[part] >> 21 & 0x1FFFFF, runs[part] & 0x1FFFFF])
            used, place = np.unique(letters, return_inverse=True)
            if len(self.letters) > KEPT_LETTERS:
                self.letters.clear()
            for letter in used.tolist():
                if letter not in self.letters:
                    self.letters[letter] = letter_vector(chr(letter), self.dimensions)
            table = np.stack([self.letters[letter] for letter in used.tolist()])
            first, second, third = place.reshape(letters.shape)
            product = np.roll(table, 2, axis=1)[first]
            product *= np.roll(table, 1, axis=1)[second]
            product *= table[third]
            yield part, product.astype(np.float32)


def learn_languages(labelled: DataFrame, text: str = "text", lang: str = "lang",
                    dimensions: int = DIMENSIONS, even: bool = False) -> dict[str, np.ndarray]:
    """Unit prototypes by language, from every row that has both a text and a label. With
    ``even``, texts weigh alike, so that a very long one does not outweigh its language.

    The result has one vector per distinct label, which is what reaches the driver."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            texts, names = batch["text"].tolist(), batch["lang"].to_numpy(object)
            for part in text_groups(texts):
                owner, runs, counts = text_runs(texts[part])
                weight = counts / np.array([max(1, len(text)) for text in texts[part]])[owner] if even else counts
                rows = pd.DataFrame({"lang": names[part][owner], "run": runs, "weight": weight.astype(float)})
                yield rows.groupby(["lang", "run"], as_index=False)["weight"].sum()

    def summed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        made, totals = RunVectors(dimensions), {}
        for batch in batches:
            for name, rows in batch.groupby("lang"):
                weight = rows["weight"].to_numpy()
                for part, vectors in made.slices(rows["run"].to_numpy()):
                    totals[name] = totals.get(name, 0) + weight[part] @ vectors
        if totals:
            yield pd.DataFrame({"lang": list(totals), "vector": [v.tolist() for v in totals.values()]})

    rows = labelled.select(F.col(text).alias("text"), F.col(lang).cast("string").alias("lang")).dropna()
    runs = rows.mapInPandas(counted, "lang string, run long, weight double").groupBy("lang", "run").agg(F.sum("weight").alias("weight"))
    vectors = (runs.mapInPandas(summed, "lang string, vector array<double>")
               .select("lang", F.posexplode("vector").alias("place", "value"))
               .groupBy("lang", "place").agg(F.sum("value").alias("value"))
               .groupBy("lang").agg(F.sort_array(F.collect_list(F.struct("place", "value"))).alias("vector")))
    prototypes = {}
    for row in vectors.collect():
        vector = np.array([entry["value"] for entry in row["vector"]])
        if vector.any():
            prototypes[row["lang"]] = vector / np.linalg.norm(vector)
    return prototypes


class Products:
    """The products of runs with all prototypes; those of runs met before are kept."""

    def __init__(self, table: np.ndarray):
        self.table, self.vectors = table, RunVectors(table.shape[1])
        self.runs, self.values = np.zeros(0, np.int64), np.zeros((0, len(table)), np.float32)

    def of(self, runs: np.ndarray) -> np.ndarray:
        place = np.searchsorted(self.runs, runs)
        known = np.zeros(len(runs), bool)
        inside = place < len(self.runs)
        known[inside] = self.runs[place[inside]] == runs[inside]
        if not known.all():
            new = np.unique(runs[~known])
            if (len(self.runs) + len(new)) * len(self.table) > KEPT_PRODUCTS:
                self.runs, self.values, new = self.runs[:0], self.values[:0], np.unique(runs)
            made = np.concatenate([vectors @ self.table.T for _, vectors in self.vectors.slices(new)])
            joined = np.concatenate([self.runs, new])
            order = np.argsort(joined)
            self.runs, self.values = joined[order], np.concatenate([self.values, made])[order]
            place = np.searchsorted(self.runs, runs)
        return self.values[place]


def predict_language(text: Column, prototypes: dict[str, np.ndarray]) -> Column:
    """A struct of ``lang`` and ``score`` (the cosine, from 0 to 1) for a text column."""
    names = np.array([*sorted(prototypes), UNKNOWN], dtype=object)
    dimensions = len(next(iter(prototypes.values()))) if prototypes else DIMENSIONS
    table = np.stack([*(prototypes[name] for name in names[:-1]), np.zeros(dimensions)]).astype(np.float32)

    def cosines(texts: list[str], products: Products) -> np.ndarray:
        owner, runs, counts = text_runs(texts)
        sums = np.zeros((len(texts), len(names)))
        for start in range(0, len(runs), GROUP_CHARS):
            part = slice(start, start + GROUP_CHARS)
            values = products.of(runs[part])
            for i in range(len(names) - 1):
                sums[:, i] += np.bincount(owner[part], counts[part] * values[:, i], len(texts))
        lengths = np.sqrt(np.bincount(owner, counts.astype(float) ** 2, len(texts)) * dimensions)
        sums /= np.maximum(lengths, 1e-9)[:, None]
        sums[:, -1] = np.where(lengths > 0, -2, 2)
        return sums

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        products = Products(table)
        for batch in batches:
            texts = ["" if value is None else value for value in batch]
            found = np.concatenate([np.zeros((0, len(names))), *(cosines(texts[part], products) for part in text_groups(texts))])
            best = found.argmax(axis=1)
            score = np.where(best < len(names) - 1, np.clip(found.max(axis=1, initial=-2), 0, 1), 0)
            yield pd.DataFrame({"lang": names[best], "score": score.astype(float)})

    udf = F.pandas_udf(predict, "lang string, score double")
    return udf.asNondeterministic()(text)
