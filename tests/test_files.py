from pyspark.sql import functions as F

from tributary.operators.users import generate_users
from tributary.plans.profiles import rule_label
from tributary.session import run_folder
from tributary.sinks.files import write_csv, write_json
from tributary.sources.files import read_files, read_json, read_text
from tributary.streaming import runner
from tributary.streaming.sources import line_stream
from tributary.tables import PROFILE_SCHEMA


def test_generated_users_follow_rule_and_partitioning(spark):
    a = generate_users(spark, 5000, partitions=3)
    b = generate_users(spark, 5000, partitions=7)
    assert a.exceptAll(b).count() == 0
    assert a.where(F.col("label") != rule_label(F.col("age"), F.col("declare"))).count() == 0
    assert a.agg(F.min("age"), F.max("age")).first() == (18, 49)


def test_json_round_trip_with_declared_schema(spark):
    users = generate_users(spark, 300)
    path = run_folder(spark, "json")
    write_json(users, path)
    back = read_json(spark, path, PROFILE_SCHEMA)
    assert back.schema == PROFILE_SCHEMA
    assert back.exceptAll(users).count() == 0 and users.exceptAll(back).count() == 0


def test_csv_and_text(spark):
    users = generate_users(spark, 100).select("id", "name")
    path = run_folder(spark, "csv")
    write_csv(users, path, sep="|", single_file=True)
    lines = read_text(spark, path)
    assert lines.count() == 100
    back = read_files(spark, path, "csv", schema="id long, name string", sep="|")
    assert back.exceptAll(users).count() == 0


def test_line_stream(spark, tmp_path):
    folder = tmp_path / "in"
    folder.mkdir()
    (folder / "a.txt").write_text("x y\n\nz\n")
    work = run_folder(spark, "lines")
    stream = line_stream(spark, str(folder), with_arrival_time=True)
    runner.run(stream.writeStream.format("parquet"), f"{work}/ckpt", path=f"{work}/out")
    got = spark.read.parquet(f"{work}/out")
    assert sorted(r.value for r in got.collect()) == ["", "x y", "z"]
    assert got.where(F.col("timestamp").isNull()).count() == 0
