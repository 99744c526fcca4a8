"""Batch jobs over topic records and stored consumer positions.

``root`` holds ``topic_records.parquet`` and ``offset_commits.parquet``. The ``*_SQL``
constants state the results in plain SQL (DuckDB's JSON functions) for tests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.records import parsed_object, reject_reason, user_info_columns
from ..functions.text import utf8_text
from ..session import run_folder
from ..sources.topics import distinct_records, of_topic, topic_table
from ..tables import read_table


def decode_user_info(records: DataFrame) -> DataFrame:
    """Distinct user-info records with their parsed object and decoded columns:
    partition, offset, key (text), value (bytes), timestamp, the nine profile columns,
    and ``_obj`` (null when the value does not decode)."""
    recs = distinct_records(of_topic(records, "user-info")
                            .select("topic", "partition", "offset", "key", "value", "timestamp"))
    with_obj = recs.withColumn("_obj", parsed_object("value"))
    return with_obj.select("partition", "offset", utf8_text("key").alias("key"), "value", "timestamp",
                           "_obj", *user_info_columns(F.col("_obj")))


DECODED_COLUMNS = ["partition", "offset", "key", "id", "label", "name", "age", "gender", "degree",
                   "declare", "day_of_week", "day_of_month"]


def decoded_rows(decoded: DataFrame) -> DataFrame:
    return decoded.where(F.col("_obj").isNotNull()).select(*DECODED_COLUMNS)


def rejected_rows(decoded: DataFrame) -> DataFrame:
    reason = reject_reason("value", F.col("_obj"), F.col("id"))
    return decoded.select("partition", "offset", "value", reason.alias("reason")).where(F.col("reason").isNotNull())


def decode_user_records(spark: SparkSession, root: str) -> DataFrame:
    """User-info values decoded into typed profile columns (records that decode)."""
    return decoded_rows(decode_user_info(topic_table(spark, root)))


_USER_INFO_SQL = """
WITH r AS (SELECT DISTINCT ON (partition, "offset") partition, "offset", key, value
           FROM topic_records WHERE topic = 'user-info'),
t AS (SELECT *, TRY(decode(value)) AS txt FROM r),
j AS (SELECT *, CASE WHEN txt IS NOT NULL AND json_valid(txt) AND json_type(txt::JSON) = 'OBJECT'
                     THEN txt::JSON END AS js FROM t)
"""


def _int_sql(field: str, kind: str) -> str:
    return (f"CASE WHEN json_type(js, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(js, '$.{field}')::VARCHAR AS {kind}) "
            f"WHEN json_type(js, '$.{field}') = 'VARCHAR' AND regexp_full_match(json_extract_string(js, '$.{field}'), '-?[0-9]+') "
            f"THEN TRY_CAST(json_extract_string(js, '$.{field}') AS {kind}) END")


def _str_sql(field: str) -> str:
    return f"CASE WHEN json_type(js, '$.{field}') = 'VARCHAR' THEN json_extract_string(js, '$.{field}') END"


DECODE_USER_RECORDS_SQL = _USER_INFO_SQL + f"""
SELECT partition, "offset", TRY(decode(key)) AS key,
  {_int_sql('id', 'BIGINT')} AS id, {_int_sql('label', 'INTEGER')} AS label, {_str_sql('name')} AS name,
  {_int_sql('age', 'INTEGER')} AS age, {_int_sql('gender', 'INTEGER')} AS gender,
  {_int_sql('degree', 'INTEGER')} AS degree, {_str_sql('declare')} AS declare,
  {_int_sql('dayOfWeek', 'INTEGER')} AS day_of_week, {_int_sql('dayOfMonth', 'INTEGER')} AS day_of_month
FROM j WHERE js IS NOT NULL
"""


def quarantine_user_records(spark: SparkSession, root: str, quarantine_path: str | None = None) -> DataFrame:
    """User-info records that cannot be used, with a reason, written to a quarantine
    table in place of what an earlier run left there; the job reads the table back. Good records are unaffected."""
    decoded = decode_user_info(topic_table(spark, root))
    path = quarantine_path or run_folder(spark, "quarantine")
    rejected_rows(decoded).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


QUARANTINE_USER_RECORDS_SQL = _USER_INFO_SQL + f"""
SELECT partition, "offset", value,
  CASE WHEN value IS NULL THEN 'not_json' WHEN txt IS NULL THEN 'invalid_utf8'
       WHEN js IS NULL THEN 'not_json' ELSE 'missing_id' END AS reason
FROM j WHERE value IS NULL OR txt IS NULL OR js IS NULL OR ({_int_sql('id', 'BIGINT')}) IS NULL
"""


def committed_positions(commits: DataFrame) -> DataFrame:
    """Per (group_id, topic, partition), the highest next offset over the group's
    commits. Keys are '<topic>-<partition>'; the topic may itself contain hyphens."""
    entries = commits.select("group_id", F.explode(
        F.from_json("offsets", "map<string,bigint>")).alias("tp", "next_offset"))
    parts = entries.select(
        "group_id",
        F.regexp_extract("tp", "^(.*)-([0-9]+)$", 1).alias("topic"),
        F.regexp_extract("tp", "^(.*)-([0-9]+)$", 2).alias("p"),
        "next_offset").where((F.col("p") != "") & F.col("next_offset").isNotNull())
    return (parts.groupBy("group_id", "topic", F.col("p").cast("int").alias("partition"))
            .agg(F.max("next_offset").alias("next_offset")))


def resume_positions(spark: SparkSession, root: str) -> DataFrame:
    """The offset a restarted consumer of each group must start from, per partition."""
    return committed_positions(read_table(spark, root, "offset_commits"))


RESUME_POSITIONS_SQL = """
WITH e AS (SELECT group_id, j.key AS tp, j.value::BIGINT AS next_offset
           FROM offset_commits, json_each(offsets::JSON) AS j
           WHERE offsets IS NOT NULL AND json_valid(offsets))
SELECT group_id, regexp_extract(tp, '^(.*)-([0-9]+)$', 1) AS topic,
       regexp_extract(tp, '^(.*)-([0-9]+)$', 2)::INTEGER AS partition, max(next_offset) AS next_offset
FROM e WHERE regexp_matches(tp, '^(.*)-([0-9]+)$') AND next_offset IS NOT NULL
GROUP BY ALL
"""


def consumer_lag(spark: SparkSession, root: str) -> DataFrame:
    """Per consumer group, topic and partition: its stored position, the end of the
    partition (highest offset + 1) and the records between them still to be read."""
    positions = committed_positions(read_table(spark, root, "offset_commits"))
    ends = (topic_table(spark, root).groupBy("topic", "partition")
            .agg((F.max("offset") + 1).alias("end_offset")))
    joined = positions.join(ends, ["topic", "partition"], "left")
    lag = F.greatest(F.coalesce(F.col("end_offset"), F.lit(0)) - F.col("next_offset"), F.lit(0))
    return joined.select("group_id", "topic", "partition", "next_offset",
                         F.coalesce(F.col("end_offset"), F.lit(0).cast("long")).alias("end_offset"),
                         lag.alias("lag"))


CONSUMER_LAG_SQL = """
WITH pos AS (""" + RESUME_POSITIONS_SQL + """),
ends AS (SELECT topic, partition, max("offset") + 1 AS end_offset FROM topic_records GROUP BY ALL)
SELECT group_id, topic, partition, next_offset, coalesce(end_offset, 0) AS end_offset,
       greatest(coalesce(end_offset, 0) - next_offset, 0) AS lag
FROM pos LEFT JOIN ends USING (topic, partition)
"""
