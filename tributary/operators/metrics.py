"""Quality of a scored, labelled table: ROC and PR curves, accuracy and AUC.

The curves have one point per distinct score. Scores are first reduced to
(score, positives, negatives) by a partial aggregation, then the cumulative counts
down the score order come from the distributed scan in ``scan.running_sums``, so a
table with billions of distinct scores never passes through one task. AUC is the
trapezoid area under the ROC points (tied scores count half) as one more sum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .scan import running_sums


def score_counts(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row per distinct score: threshold, pos (label 1 rows), neg (label 0 rows)."""
    return (scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
            .groupBy(F.col(score).cast("double").alias("threshold"))
            .agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).cast("long").alias("pos"),
                 F.sum(F.when(F.col(label) == 0, 1).otherwise(0)).cast("long").alias("neg")))


def _cumulative(scored: DataFrame, label: str, score: str) -> DataFrame:
    counts = score_counts(scored, label, score)
    return running_sums(counts, [F.col("threshold").desc()], ["pos", "neg"], count_name=None)


def _ratio(num, den):
    return F.when(den == 0, F.lit(0.0)).otherwise(num / den)


def roc_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(threshold, fpr, tpr) at every distinct score, plus (+inf, 0, 0)."""
    cum = _cumulative(scored, label, score)
    totals = cum.select(F.sum("pos").alias("p"), F.sum("neg").alias("n"))
    p, n = totals.select("p").scalar(), totals.select("n").scalar()
    points = cum.select("threshold", _ratio(F.col("cum_neg"), n).alias("fpr"),
                        _ratio(F.col("cum_pos"), p).alias("tpr"))
    start = cum.sparkSession.createDataFrame([(float("inf"), 0.0, 0.0)], "threshold double, fpr double, tpr double")
    return start.unionByName(points)


def pr_curve(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """(threshold, recall, precision) at every distinct score, plus a first point at
    +inf with recall 0 and the precision of the highest threshold."""
    cum = _cumulative(scored, label, score)
    p = cum.select(F.sum("pos")).scalar()
    points = cum.select("threshold", _ratio(F.col("cum_pos"), p).alias("recall"),
                        _ratio(F.col("cum_pos"), F.col("cum_pos") + F.col("cum_neg")).alias("precision"))
    top = cum.select(F.max_by(_ratio(F.col("pos"), F.col("pos") + F.col("neg")), F.col("threshold"))).scalar()
    start = cum.sparkSession.range(1).select(F.lit(float("inf")).alias("threshold"),
                                             F.lit(0.0).alias("recall"), top.alias("precision"))
    return start.unionByName(points)


def auc(scored: DataFrame, label: str = "label", score: str = "score") -> DataFrame:
    """One row: the area under the ROC curve (0.0 when a class is missing)."""
    cum = _cumulative(scored, label, score)
    # In floating point: the products of row counts pass 64 bits at billions of rows.
    area = F.sum(F.col("neg").cast("double") * (2.0 * F.col("cum_pos") - F.col("pos")))
    return cum.select(_ratio(area, 2.0 * F.sum("pos") * F.sum("neg")).alias("auc"))


def binary_metrics(scored: DataFrame, label: str = "label", score: str = "score",
                   cutoff: float = 0.5) -> DataFrame:
    """One row: rows, accuracy of (score > cutoff) against the label, and AUC."""
    kept = scored.where(F.col(label).isNotNull() & F.col(score).isNotNull())
    area = auc(kept, label, score).scalar()
    return kept.select(F.count(F.lit(1)).alias("rows"),
                       F.avg((F.when(F.col(score) > cutoff, 1).otherwise(0) == F.col(label)).cast("double"))
                       .alias("accuracy"),
                       area.alias("auc"))
