"""LIBSVM text: ``label index:value ...`` lines parsed into a label and a fixed-width vector.

The parse is plain Spark SQL over a table of lines (source, line_no, line), so it runs
in whole-stage code generation and needs no pass over the data to learn the width:
the caller declares the number of features. ``read_libsvm_files`` reads the same format
from files with Spark's own reader.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NUMBER = "^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$"
PAIR = "^[0-9]+:[^:]*$"


def _stripped(line: Column) -> Column:
    return F.regexp_replace(line, "^[ \\t]+|[ \\t]+$", "")


def _fold_pairs(pairs, num_features: int) -> Column:
    """One pass over the ``index:value`` tokens: (reason, last index, features). The
    reason stays null while every pair is well formed, in range and ascending."""
    init = F.struct(F.lit(None).cast("string").alias("reason"), F.lit(0).alias("last"),
                    F.array_repeat(F.lit(0.0), num_features).alias("features"))

    def step(acc, p):
        idx = F.substring_index(p, ":", 1).try_cast("int")
        val = F.substring_index(p, ":", -1)
        reason = (F.when(acc["reason"].isNotNull(), acc["reason"])
                  .when(~p.rlike(PAIR), F.lit("bad_pair"))
                  .when(~val.rlike(NUMBER), F.lit("bad_value"))
                  .when(idx.isNull() | (idx < 1) | (idx > num_features), F.lit("bad_index"))
                  .when(idx <= acc["last"], F.lit("indices_not_ascending")))
        features = F.when(reason.isNull(), F.transform(
            acc["features"], lambda x, j: F.when(j + 1 == idx, val.cast("double")).otherwise(x))
        ).otherwise(acc["features"])
        return F.struct(reason.alias("reason"), F.coalesce(idx, F.lit(0)).alias("last"),
                        features.alias("features"))

    return F.aggregate(pairs, init, step)


def parse_libsvm(lines: DataFrame, num_features: int, line: str = "line",
                 keys=("source", "line_no")) -> tuple[DataFrame, DataFrame]:
    """Parse LIBSVM lines into (valid rows, rejected rows).

    Blank lines and lines starting with '#' are not data. A data line is valid when
    the label and every value are decimal numbers and the indices are integers from 1
    to ``num_features`` in strictly ascending order. Valid rows: keys, label (double),
    features (array of ``num_features`` doubles, absent indices 0.0). Rejected rows:
    keys, line, reason. Each line is split once and its pairs folded in one pass.
    """
    data_line = ~F.col(line).rlike("^[ \\t]*(#|$)")
    tokens = F.split(_stripped(F.col(line)), "[ \\t]+", -1)
    staged = lines.where(data_line).select(*keys, F.col(line), tokens.alias("_tok"))
    pairs = F.slice(F.col("_tok"), 2, F.greatest(F.size("_tok") - 1, F.lit(0)))
    label = F.element_at("_tok", 1)
    parsed = staged.select(*keys, F.col(line), label.alias("_label"), _fold_pairs(pairs, num_features).alias("_p"))
    reason = F.when(~F.col("_label").rlike(NUMBER), F.lit("bad_label")).otherwise(F.col("_p.reason"))
    parsed = parsed.select(*keys, F.col(line), F.col("_label"), F.col("_p.features").alias("_features"),
                           reason.alias("_reason"))
    valid = (parsed.where(F.col("_reason").isNull())
             .select(*keys, F.col("_label").cast("double").alias("label"), F.col("_features").alias("features")))
    rejected = parsed.where(F.col("_reason").isNotNull()).select(*keys, F.col(line), F.col("_reason").alias("reason"))
    return valid, rejected


def read_libsvm_files(spark: SparkSession, path: str, num_features: int) -> DataFrame:
    """LIBSVM files read by Spark's reader with a declared width (no extra pass);
    vector indices are 0-based, file indices 1-based."""
    return spark.read.format("libsvm").option("numFeatures", num_features).load(path)
