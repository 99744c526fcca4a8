"""Jobs over tailed log events: filtering, stable ids, routing, replication, bucketed
and archived storage. ``root`` holds ``log_events.parquet``; output folders are taken
under the session's shared checkpoint folder unless given."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.dates import floor_minutes
from ..operators import logs as lg
from ..session import run_folder
from ..tables import read_table

DISTINCT_EVENTS_SQL = """
WITH e AS (SELECT file_path, byte_offset, arg_min_null(body, read_at) AS body,
                  arg_min_null(headers, read_at) AS headers, min(read_at) AS read_at
           FROM log_events GROUP BY file_path, byte_offset)
"""


def events(spark: SparkSession, root: str) -> DataFrame:
    return lg.distinct_events(read_table(spark, root, "log_events"))


def filter_log_regex(spark: SparkSession, root: str, pattern: str = " (ERROR|WARN) ",
                     mode: str = "keep") -> DataFrame:
    """Events whose body matches the pattern (mode 'keep') or does not (mode 'drop')."""
    if mode not in ("keep", "drop"):
        raise ValueError("mode is 'keep' or 'drop'")
    return lg.filter_regex(events(spark, root), pattern, mode == "keep").select("file_path", "byte_offset", "body")


FILTER_LOG_REGEX_SQL = DISTINCT_EVENTS_SQL + """
SELECT file_path, byte_offset, body FROM e WHERE regexp_matches(body, ' (ERROR|WARN) ')
"""


def stable_event_ids(spark: SparkSession, root: str) -> DataFrame:
    """An id per log position that is the same every time the line is read."""
    raw = read_table(spark, root, "log_events").select(*lg.EVENT_KEY).distinct()
    return raw.withColumn("event_id", lg.stable_id(F.col("file_path"), F.col("byte_offset")))


STABLE_EVENT_IDS_SQL = """
SELECT DISTINCT file_path, byte_offset, file_path || '#' || byte_offset::VARCHAR AS event_id FROM log_events
"""

STATE_ROUTES = {"CZ": ["c1"], "US": ["c2", "c3"]}


def route_logs_by_state(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Events routed by their 'state' header (CZ to c1, US to c2 and c3, others to c4),
    each route written to its own folder and read back."""
    routed = lg.route_by_header(events(spark, root), "state", STATE_ROUTES, ["c4"])
    back = lg.write_routes(routed.select("file_path", "byte_offset", "body", "route"),
                           out or run_folder(spark, "routes"))
    return back.select("file_path", "byte_offset", "route")


ROUTE_LOGS_BY_STATE_SQL = DISTINCT_EVENTS_SQL + """
SELECT file_path, byte_offset, unnest(CASE WHEN headers['state'] = 'CZ' THEN ['c1']
                                           WHEN headers['state'] = 'US' THEN ['c2', 'c3'] ELSE ['c4'] END) AS route
FROM e
"""


def replicate_logs(spark: SparkSession, root: str, destinations: dict | None = None,
                   optional=("c3",)) -> DataFrame:
    """Every event copied to destinations c1, c2 and the optional c3 (whose failure is
    ignored); the copies read back with their destination."""
    base = run_folder(spark, "replicas")
    dests = destinations or {name: f"{base}/{name}" for name in ("c1", "c2", "c3")}
    written = lg.replicate(events(spark, root).select("file_path", "byte_offset", "body"),
                           f"{base}/_staged", dests, optional)
    out = None
    for name, path in written.items():
        part = spark.read.parquet(path).select(F.lit(name).alias("destination"), "file_path", "byte_offset", "body")
        out = part if out is None else out.unionByName(part)
    return out


REPLICATE_LOGS_SQL = DISTINCT_EVENTS_SQL + """
SELECT d.destination, file_path, byte_offset, body FROM e, (VALUES ('c1'), ('c2'), ('c3')) d(destination)
"""


def logs_to_time_buckets(spark: SparkSession, root: str, round_minutes: int = 10,
                         bucket_root: str = "/data/events", out: str | None = None,
                         max_lines_per_file: int = 1_000_000, compression: str | None = None) -> DataFrame:
    """Bodies written as text under time-bucket folders (event time rounded down to
    ``round_minutes``); returns each event with its bucket path."""
    ev = lg.with_bucket_path(events(spark, root), bucket_root, round_minutes)
    lg.write_time_buckets(ev, out or run_folder(spark, "buckets"), round_minutes,
                          max_lines_per_file=max_lines_per_file, compression=compression)
    return ev.select("file_path", "byte_offset", "bucket_path", "body")


LOGS_TO_TIME_BUCKETS_SQL = DISTINCT_EVENTS_SQL + """
SELECT file_path, byte_offset,
  '/data/events/' || strftime(time_bucket(INTERVAL 10 MINUTE, read_at::TIMESTAMP), '%y-%m-%d/%H%M/%S') AS bucket_path, body
FROM e
"""


def archive_log_events(spark: SparkSession, root: str, out: str | None = None,
                       compression: str = "snappy") -> DataFrame:
    """Events with headers and body stored in compressed Parquet (self-describing), read
    back."""
    path = out or run_folder(spark, "archive")
    events(spark, root).select("file_path", "byte_offset", "headers", "body", "read_at") \
        .write.mode("overwrite").option("compression", compression).parquet(path)
    return spark.read.parquet(path)


ARCHIVE_LOG_EVENTS_SQL = DISTINCT_EVENTS_SQL + "SELECT file_path, byte_offset, headers, body, read_at FROM e"


LOG_LINE = "^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}),\\d{3} +(INFO|WARN|ERROR|DEBUG) "


def log_level_counts(spark: SparkSession, root: str) -> DataFrame:
    """Lines per host, hour (of the time written in the line, UTC) and level. Stack
    lines (starting with a tab, no time) belong to the ERROR line before them and are
    not counted on their own; the host is the event's 'host' header."""
    ev = events(spark, root)
    stamp = F.regexp_extract("body", LOG_LINE, 1)
    level = F.regexp_extract("body", LOG_LINE, 2)
    leveled = ev.select(F.col("headers")["host"].alias("host"), stamp.alias("stamp"), level.alias("level")) \
        .where(F.col("level") != "")
    # The written time is UTC; parse it with an explicit zone and round down to the
    # hour arithmetically, so the session time zone plays no part.
    secs = F.unix_seconds(F.to_timestamp(F.concat(F.col("stamp"), F.lit(" UTC")), "yyyy-MM-dd HH:mm:ss z"))
    hour = F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))
    return (leveled.groupBy("host", hour.alias("hour"), "level")
            .agg(F.count(F.lit(1)).alias("lines")))


LOG_LEVEL_COUNTS_SQL = DISTINCT_EVENTS_SQL + """
, l AS (SELECT headers['host'] AS host,
               regexp_extract(body, '^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}),\\d{3} +(INFO|WARN|ERROR|DEBUG) ', 1) AS stamp,
               regexp_extract(body, '^(\\d{4}-\\d{2}-\\d{2} \\d{2}:\\d{2}:\\d{2}),\\d{3} +(INFO|WARN|ERROR|DEBUG) ', 2) AS level
        FROM e)
SELECT host, date_trunc('hour', strptime(stamp, '%Y-%m-%d %H:%M:%S'))::TIMESTAMPTZ AS hour, level, count(*) AS lines
FROM l WHERE level <> '' GROUP BY ALL
"""


# An access line: its time, and what follows the first "AccessLog - ".
ACCESS_LINE = (r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}),[0-9]{3}(?:(?!AccessLog - ).)*+"
               r"AccessLog - [A-Z]+ (\S+) ([0-9]{3}) ([0-9]{1,9})ms(?: .*)?\z")


def endpoint_latency_report(spark: SparkSession, root: str) -> DataFrame:
    """Requests, server errors and 95th-percentile response time per endpoint and UTC hour.

    Equal durations are counted before anything is ranked, so a busy endpoint costs one row
    per distinct duration."""
    lines = read_table(spark, root, "log_events").select("file_path", "byte_offset", "body").distinct()
    part = [F.regexp_extract("body", ACCESS_LINE, i) for i in range(1, 5)]
    time = F.try_to_timestamp(F.concat(part[0], F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ssXXX"))
    requests = lines.where(part[0] != "").select(
        floor_minutes(time, 60).alias("hour"),
        F.regexp_replace(F.substring_index(part[1], "?", 1), "[0-9]+", "N").alias("endpoint"),
        part[2].startswith("5").cast("long").alias("error"), part[3].cast("long").alias("ms")).where("hour is not null")
    counted = requests.groupBy("hour", "endpoint", "ms").agg(F.count("*").alias("n"), F.sum("error").alias("errors"))
    group = Window.partitionBy("hour", "endpoint")
    placed = counted.select("*", F.sum("n").over(group.orderBy("ms")).alias("up_to"), F.sum("n").over(group).alias("all"))
    return placed.groupBy("hour", "endpoint").agg(
        F.sum("n").alias("requests"), F.sum("errors").alias("server_errors"),
        F.min(F.when(F.expr("100 * up_to >= 95 * all"), F.col("ms"))).alias("p95_ms"))


ENDPOINT_LATENCY_REPORT_SQL = r"""
WITH l AS (SELECT DISTINCT file_path, byte_offset, body FROM log_events),
a AS (SELECT try_strptime(substr(body, 1, 19), '%Y-%m-%d %H:%M:%S') AS t,
             regexp_extract(substr(body, strpos(body, 'AccessLog - ') + 12),
                            '(?s)^[A-Z]+ (\S+) ([0-9]{3}) ([0-9]{1,9})ms( .*)?$', ['target', 'status', 'ms']) AS r
      FROM l WHERE regexp_matches(body, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}')
               AND contains(body, 'AccessLog - '))
SELECT date_trunc('hour', t)::TIMESTAMP AT TIME ZONE 'UTC' AS hour,
       regexp_replace(split_part(r.target, '?', 1), '[0-9]+', 'N', 'g') AS endpoint, count(*) AS requests,
       count(*) FILTER (r.status LIKE '5%') AS server_errors, quantile_disc(r.ms::BIGINT, 0.95) AS p95_ms
FROM a WHERE t IS NOT NULL AND r.target <> '' GROUP BY ALL
"""


ERROR_LINE = r"(?s)^([0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3}) ERROR (.*)\z"


def following_lines(lines: DataFrame, block_bits: int = 20) -> DataFrame:
    """``lines`` with ``next``, the body of the next line of the same file.

    A file is ordered in blocks of 2 to the power of ``block_bits`` bytes, so no task sorts a
    whole large file; only the first line of each block is passed on to the block before."""
    placed = lines.withColumn("block", F.shiftright("byte_offset", block_bits))
    heads = placed.groupBy("file_path", "block").agg(F.min(F.struct("byte_offset", "body")).alias("head"))
    after = heads.select(F.col("file_path").alias("file"), F.col("block").alias("before"),
                         F.lead("head.body").over(Window.partitionBy("file_path").orderBy("block")).alias("after"))
    within = Window.partitionBy("file_path", "block").orderBy("byte_offset", "body")
    found = placed.withColumn("inner", F.lead(F.struct("body")).over(within))
    joined = found.join(after, F.col("file_path").eqNullSafe(F.col("file")) & F.col("block").eqNullSafe(F.col("before")), "left")
    return joined.select(*lines.columns, F.coalesce("inner", F.struct(F.col("after").alias("body")))["body"].alias("next"))


def error_digest(spark: SparkSession, root: str, block_bits: int = 20) -> DataFrame:
    """Every distinct fault in the log files: its text, the first stack line under it, how often
    and in how many files it occurs, and when first and last. Numbers read 'N', so that faults
    that differ only in ids, durations or line numbers count as one."""
    lines = read_table(spark, root, "log_events").select("file_path", "byte_offset", "body").distinct()
    time = F.try_to_timestamp(F.concat(F.regexp_extract("body", ERROR_LINE, 1), F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ss,SSSXXX"))
    place = F.when(F.col("next").startswith("\t"), F.regexp_replace(F.expr("substring(next, 2)"), "[0-9]+", "N"))
    errors = following_lines(lines, block_bits).where(F.col("body").rlike(ERROR_LINE)).select(
        "file_path", F.regexp_replace(F.regexp_extract("body", ERROR_LINE, 2), "[0-9]+", "N").alias("fault"),
        place.alias("place"), time.alias("time")).where("time is not null")
    by_file = errors.groupBy("fault", "place", "file_path").agg(
        F.count("*").alias("n"), F.min("time").alias("first"), F.max("time").alias("last"))
    return by_file.groupBy("fault", "place").agg(
        F.sum("n").alias("errors"), F.count("file_path").alias("files"),
        F.min("first").alias("first_seen"), F.max("last").alias("last_seen"))


ERROR_DIGEST_SQL = r"""
WITH l AS (SELECT DISTINCT file_path, byte_offset, body FROM log_events),
n AS (SELECT *, lead(body) OVER (PARTITION BY file_path ORDER BY byte_offset NULLS FIRST, body NULLS FIRST) AS following FROM l),
e AS (SELECT file_path, try_strptime(substr(body, 1, 23), '%Y-%m-%d %H:%M:%S,%g') AS t,
             regexp_replace(substr(body, 31), '[0-9]+', 'N', 'g') AS fault,
             CASE WHEN starts_with(following, chr(9)) THEN regexp_replace(substr(following, 2), '[0-9]+', 'N', 'g') END AS place
      FROM n WHERE regexp_matches(body, '^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2},[0-9]{3} ERROR '))
SELECT fault, place, count(*) AS errors, count(DISTINCT file_path) AS files,
       min(t)::TIMESTAMP AT TIME ZONE 'UTC' AS first_seen, max(t)::TIMESTAMP AT TIME ZONE 'UTC' AS last_seen
FROM e WHERE t IS NOT NULL GROUP BY ALL
"""
