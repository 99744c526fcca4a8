"""Document fingerprints by consistent weighted sampling.

A text is a set of words weighted by how often they occur. For each of ``SIZE`` samples,
every word draws two gamma variables and a uniform shift from its own hash, which turn its
weight into a value; the smallest value is the sample. Two texts then share a sample with a
probability equal to their generalised Jaccard similarity: the sum of the smaller weights
over the sum of the larger ones. The part of equal samples estimates that similarity.

Equal texts have equal fingerprints on every cluster. A null text counts as empty, and an
empty text has the single word "", so it is like other empty texts only.
"""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SIZE = 32


def _uniform(bits: Column) -> Column:
    """A number between 0 and 1, both excluded, from 32 bits."""
    return (bits + F.lit(0.5)) * F.lit(2.0**-32)


def _gamma(hashed: Column) -> Column:
    """A variable of the gamma distribution with shape 2: two exponential ones added."""
    high, low = F.shiftrightunsigned(hashed, 32), hashed.bitwiseAND(F.lit(0xFFFFFFFF))
    return -F.log(_uniform(high) * _uniform(low))


def _draws(word: Column, sample: int) -> Column:
    """The variables of a word for one sample, which depend on nothing else."""
    rate, offset, shift = (F.xxhash64(word, F.lit(3 * sample + i)) for i in range(3))
    return F.struct(_gamma(rate).alias("r"), F.log(_gamma(offset)).alias("c"),
                    _uniform(F.shiftrightunsigned(shift, 32)).alias("b"))


def _value(draws: Column, log_weight: Column) -> Column:
    r, c, b = draws["r"], draws["c"], draws["b"]
    return c - r * (F.floor(log_weight / r + b) - b + F.lit(1.0))


def fingerprint_texts(docs: DataFrame, key: str, texts: list[str], size: int = SIZE) -> DataFrame:
    """One row per distinct key: the key and, for each text column, its fingerprint as an
    array of ``size`` numbers under the same name. Keys should be unique; the texts of rows
    that share a key are taken together.

    Words are counted and sampled per key. If the rows arrive partitioned by the key, as
    from a join on it, nothing is shuffled; a word's draws serve all text columns.
    """
    versions = F.array(*[F.struct(F.lit(i).alias("i"), F.coalesce(F.col(text), F.lit("")).alias("t"))
                         for i, text in enumerate(texts)])
    words = (docs.select(F.col(key).alias("key"), F.explode(versions).alias("v"))
             .select("key", F.col("v.i").alias("i"), F.explode(F.split(F.btrim("v.t", F.lit(" \t\n\x0b\f\r")), r"[ \t-\r]+")).alias("word")))
    counts = words.groupBy("key", F.xxhash64("word").alias("word")).agg(
        *[F.sum(F.when(F.col("i") == i, 1.0)).alias(f"n{i}") for i in range(len(texts))])
    logs = counts.select("key", "word", *[F.log(f"n{i}").alias(f"n{i}") for i in range(len(texts))])
    samples = logs.groupBy("key").agg(*[
        F.min(_value(_draws(F.col("word"), s), F.col(f"n{i}"))).alias(f"v{i}_{s}")
        for s in range(size) for i in range(len(texts))])
    return samples.select(F.col("key").alias(key), *[
        F.array(*[f"v{i}_{s}" for s in range(size)]).alias(text) for i, text in enumerate(texts)])


def likeness(a: Column, b: Column, size: int = SIZE) -> Column:
    """The part of equal samples of two fingerprints, from 0 to 1."""
    return reduce(add, [(a[i] == b[i]).cast("int") for i in range(size)]) / F.lit(float(size))


def fingerprint_text(fingerprint: Column) -> Column:
    """A fingerprint as a string of eight hexadecimal digits per sample."""
    return F.array_join(F.transform(fingerprint, lambda v: F.lpad(F.lower(F.hex(F.xxhash64(v).bitwiseAND(F.lit(0xFFFFFFFF)))), 8, "0")), "")
