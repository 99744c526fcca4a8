"""Feature operators on DataFrames, mostly thin compositions of ``pyspark.ml.feature``.

Fitted stages stay MLlib stages so they compose and save inside a ``Pipeline``; the
helpers here add array input and output at the edges (``array_to_vector`` /
``vector_to_array``) and null handling where a job needs nulls kept rather than
rejected.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import pandas as pd
from pyspark.ml.feature import (DCT, MaxAbsScaler, MinMaxScaler, Normalizer, PCA,
                                PolynomialExpansion, StandardScaler, VectorAssembler)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..session import checkpointed
from .scan import global_rank


def bucket_index(c, splits: Sequence[float]) -> Column:
    """Index of the bucket ``[splits[j], splits[j+1])`` holding the value, the last
    bucket closed at its top (``Bucketizer`` semantics); null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    if len(splits) < 3 or any(a >= b for a, b in zip(splits, splits[1:])):
        raise ValueError("splits must be at least three strictly increasing values")
    expr = F.when(col.isNull(), F.lit(None).cast("double"))
    for j in range(len(splits) - 1):
        lo, hi = splits[j], splits[j + 1]
        last = j == len(splits) - 2
        cond = col >= F.lit(lo) if not math.isinf(lo) else F.lit(True)
        upper = (col <= F.lit(hi)) if last else (col < F.lit(hi))
        if math.isinf(hi):
            upper = F.lit(True)
        expr = expr.when(cond & upper, F.lit(float(j)))
    return expr.otherwise(F.lit(None).cast("double"))


def binarize(c, threshold: float) -> Column:
    """1.0 when strictly above ``threshold``, else 0.0; null stays null."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(col.isNull(), F.lit(None).cast("double")).when(col > threshold, 1.0).otherwise(0.0)


def one_hot_drop_last(df: DataFrame, c: str) -> Column:
    """One-hot vector as an array: categories 0..m with m the column's largest value;
    value v < m sets slot v, value m gives all zeros, null gives null. Fitting reads
    the category count (one number) the way ``OneHotEncoder.fit`` does."""
    m = df.select(F.max(c)).first()[0]
    col = F.col(c)
    if m is None or m <= 0:
        return F.when(col.isNull(), F.lit(None).cast("array<double>")).otherwise(F.array().cast("array<double>"))
    vec = F.array(*[F.when(col == i, 1.0).otherwise(0.0) for i in range(int(m))]) if m <= 64 else \
        F.transform(F.sequence(F.lit(0), F.lit(int(m) - 1)), lambda i: F.when(i == col, 1.0).otherwise(0.0))
    return F.when(col.isNull(), F.lit(None).cast("array<double>")).otherwise(vec)


def frequency_index(df: DataFrame, c: str, name: str) -> DataFrame:
    """Index each non-null value of ``c`` by frequency over the rows (most frequent 0,
    ties by value ascending); null values get null. The ranking is a distributed scan,
    so the number of distinct values is not bounded by driver memory."""
    freq = df.where(F.col(c).isNotNull()).groupBy(c).agg(F.count(F.lit(1)).alias("_freq"))
    ranked = global_rank(freq, [F.col("_freq").desc(), F.col(c)], name="_idx")
    return (df.join(ranked.select(c, F.col("_idx").cast("double").alias(name)), c, "left"))


def assemble(df: DataFrame, cols: Sequence[str], out: str = "features") -> DataFrame:
    """Concatenate numeric columns into a vector, skipping rows with a null."""
    return VectorAssembler(inputCols=list(cols), outputCol=out, handleInvalid="skip").transform(df)


def with_vector(df: DataFrame, array_col: str, vec_col: str = "_vec") -> DataFrame:
    return df.withColumn(vec_col, array_to_vector(F.col(array_col)))


def _fit_apply(stage, df: DataFrame, keys: Sequence[str], array_col: str, out: str) -> DataFrame:
    staged = with_vector(df.select(*dict.fromkeys([*keys, array_col])), array_col)
    stage.setInputCol("_vec").setOutputCol("_out")
    if hasattr(stage, "fit"):
        # Fitting and applying read the input twice; it is written once to the shared
        # checkpoint folder instead of being recomputed.
        staged = checkpointed(staged)
        stage = stage.fit(staged)
    return stage.transform(staged).select(*keys, vector_to_array("_out").alias(out))


def scale_standard(df, keys, array_col, out="scaled"):
    """Divide each slot by its sample standard deviation (no centring; sd 0 gives 0)."""
    return _fit_apply(StandardScaler(withMean=False, withStd=True), df, keys, array_col, out)


def scale_min_max(df, keys, array_col, out="scaled"):
    """Rescale each slot to [0, 1]; a constant slot gives 0.5."""
    return _fit_apply(MinMaxScaler(), df, keys, array_col, out)


def scale_max_abs(df, keys, array_col, out="scaled"):
    """Divide each slot by its largest absolute value (0 gives 0)."""
    return _fit_apply(MaxAbsScaler(), df, keys, array_col, out)


def normalize(df, keys, array_col, p: float, out: str):
    """Divide each vector by its p-norm; a zero vector is unchanged."""
    return _fit_apply(Normalizer(p=p), df, keys, array_col, out)


def polynomial(df, keys, array_col, degree: int, out="expanded"):
    """All monomials of the slots up to ``degree``, without the constant."""
    return _fit_apply(PolynomialExpansion(degree=degree), df, keys, array_col, out)


def dct(df, keys, array_col, out="dct"):
    """Orthonormal DCT-II of each vector."""
    return _fit_apply(DCT(inverse=False), df, keys, array_col, out)


def pca(df, keys, array_col, k: int, out="projected"):
    """Project rows (not centred) on the top-k principal components of the set."""
    return _fit_apply(PCA(k=k), df, keys, array_col, out)


# Registered aggregates: the mean of whole numbers, mergeable from (mean, count) parts.
# A group without values comes back as null (Arrow carries NaN results as null); jobs
# that merge parts turn a zero total count into NaN.

@F.pandas_udf(T.DoubleType())
def long_mean(v: pd.Series) -> float:
    v = v.dropna()
    return float(v.astype("float64").mean()) if len(v) else float("nan")


@F.pandas_udf(T.LongType())
def long_count(v: pd.Series) -> int:
    return int(v.notna().sum())


def register_aggregates(spark: SparkSession, mean_name: str = "long_mean",
                        count_name: str = "long_count") -> None:
    """Register the whole-number mean and count aggregates for SQL under the given names."""
    if not mean_name or not count_name:
        raise ValueError("aggregate names must be non-empty")
    spark.udf.register(mean_name, long_mean)
    spark.udf.register(count_name, long_count)
