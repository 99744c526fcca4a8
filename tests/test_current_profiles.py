"""Current profiles and retraining: late records, restarts, and the choice of a model."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tributary.plans.current_profiles import current_user_profiles, follow_profiles, latest_profiles
from tributary.plans.retraining import put_into_service, retrain_birth_classifier, serving_model
from tributary.sinks.topics import kafka_sink_options
from tributary.sources.topics import topic_file_stream, topic_table
from tributary.tables import TOPIC_SCHEMA


def write_records(spark, path, rows):
    """Made-up user-info records from (offset, hour, value) rows."""
    records = [(None, v if isinstance(v, bytes) else json.dumps(v).encode(), "user-info", 0, o, dt.datetime(2026, 5, 8, h), 0) for o, h, v in rows]
    spark.createDataFrame(records, TOPIC_SCHEMA).toPandas().to_parquet(path, coerce_timestamps="us")


def test_late_records_and_restarts_keep_the_latest_profile(spark, tmp_path):
    root, work = str(tmp_path / "in"), str(tmp_path / "work")
    (tmp_path / "in").mkdir()
    assert current_user_profiles(spark, root, work).count() == 0
    write_records(spark, f"{root}/topic_records.parquet", [(0, 5, {"id": 1, "name": "a", "age": 3}), (1, 6, {"id": 2, "name": "b"}), (2, 6, b"{"), (3, 6, {"id": None})])
    assert {r.id: r.name for r in current_user_profiles(spark, root, work).collect()} == {1: "a", 2: "b"}
    write_records(spark, f"{root}/topic_records_2.parquet", [(4, 4, {"id": 2, "name": "late"}), (5, 7, {"id": 1, "name": "new"}), (0, 5, {"id": 1, "name": "a", "age": 3})])
    got = {r.id: (r.name, r.age, r.offset) for r in current_user_profiles(spark, root, work).collect()}
    assert got == {1: ("new", None, 5), 2: ("b", None, 1)}
    last = spark.read.parquet(f"{work}/changes").groupBy("key").agg(F.max_by("value", "batch_id").alias("value"))
    assert {r.key: json.loads(r.value) for r in last.collect()} == {"1": {"id": 1, "name": "new"}, "2": {"id": 2, "name": "b"}}


def test_stream_equals_the_table_and_runs_until_stopped(spark, small_root, tmp_path):
    query = follow_profiles(topic_file_stream(spark, small_root), str(tmp_path / "changes"), str(tmp_path / "checkpoint"))
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    expected = latest_profiles(topic_table(spark, small_root))
    got = spark.read.parquet(str(tmp_path / "changes")).select(*expected.columns)
    assert got.count() > 0 and got.exceptAll(expected).isEmpty() and expected.exceptAll(got).isEmpty()


def test_better_model_goes_into_service(spark, small_root, tmp_path):
    rows = {r.model: r for r in retrain_birth_classifier(spark, small_root).collect()}
    current, retrained = rows["current"], rows["retrained"]
    assert current.rows == retrained.rows > 0 and current.serving != retrained.serving
    assert retrained.serving == (retrained.auc > current.auc)
    log = str(tmp_path / "log")
    for path in ("first", "second"):
        put_into_service(spark, log, path)
        assert serving_model(spark, log) == path


def test_sink_options_name_servers_and_topic():
    options = kafka_sink_options("a:9092,b:9092", "out", headers=True)
    assert options["kafka.bootstrap.servers"] == "a:9092,b:9092" and options["topic"] == "out" and options["includeHeaders"] == "true"
    assert "topic" not in kafka_sink_options("a:9092")
    with pytest.raises(ValueError):
        kafka_sink_options("")
