"""Refitting the birth-intent classifier on received records, and choosing which one serves.

Saved classifiers are never overwritten. Which one serves is the last line of a log table,
so a switch is one small append and earlier choices can be looked up.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..models import classifier as clf
from ..operators.metrics import auc
from ..session import checkpointed, run_folder
from ..sources.topics import topic_table
from ..tables import PROFILE_SCHEMA
from .models import train_and_save
from .topics import decode_user_info

CUTOFF = datetime(2026, 5, 10, tzinfo=timezone.utc)


def put_into_service(spark: SparkSession, log: str, model_path: str) -> None:
    """Add ``model_path`` to the log of serving classifiers."""
    entry = spark.range(1).select(F.current_timestamp().alias("since"), F.lit(model_path).alias("model_path"))
    entry.write.mode("append").parquet(log)


def serving_model(spark: SparkSession, log: str) -> str:
    """The folder of the classifier that serves now."""
    return spark.read.parquet(log).select(F.max_by("model_path", "since")).first()[0]


def labelled_records(records: DataFrame) -> DataFrame:
    """Decoded user-info records with label 0 or 1: the profile columns and the timestamp."""
    decoded = decode_user_info(records).where(F.col("_obj").isNotNull() & F.col("label").isin(0, 1))
    return decoded.select(*PROFILE_SCHEMA.names, "timestamp")


def record_quality(model: PipelineModel, records: DataFrame) -> tuple[int, float | None, float | None]:
    """Number of records, share of right predictions (null without records) and area under
    the ROC curve (null unless both labels occur)."""
    scored = checkpointed(clf.score(model, records).select("label", "probability", "prediction"))
    rows, accuracy, labels = scored.agg(
        F.count("*"), F.avg((F.col("prediction") == F.col("label")).cast("double")), F.count_distinct("label")).first()
    return rows, accuracy, auc(scored, "label", "probability").first()[0] if labels == 2 else None


def retrain_birth_classifier(spark: SparkSession, root: str, cutoff: datetime = CUTOFF, log: str | None = None) -> DataFrame:
    """Fit the classifier to the records before ``cutoff``, compare it with the serving one on
    the records since then, and put it into service if its area under the ROC curve is higher.

    ``log`` names the classifiers in service. Without one, a classifier is first trained on
    the stored profiles and put into service."""
    if log is None:
        log = run_folder(spark, "serving")
        put_into_service(spark, log, train_and_save(spark, root)[0])
    records = checkpointed(labelled_records(topic_table(spark, root)))
    path = run_folder(spark, "birth-classifier")
    clf.save(clf.birth_classifier().fit(clf.with_target(records.where(F.col("timestamp") < F.lit(cutoff)))), path)
    newer = records.where(F.col("timestamp") >= F.lit(cutoff))
    current = record_quality(clf.load(serving_model(spark, log)), newer)
    retrained = record_quality(clf.load(path), newer)
    better = None not in (current[2], retrained[2]) and retrained[2] > current[2]
    if better:
        put_into_service(spark, log, path)
    return spark.createDataFrame([("current", *current, not better), ("retrained", *retrained, better)],
                                 "model string, rows long, accuracy double, auc double, serving boolean")
