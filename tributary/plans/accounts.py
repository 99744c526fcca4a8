"""Jobs over the accounts table: previews, date arithmetic, typed-text parsing and
parameterised SQL.

The accounts table lives in a database; these jobs take it as a DataFrame (read over
JDBC by ``tributary.sources.jdbc`` or from files), so the same code serves both.
"""

from __future__ import annotations

import datetime as dt
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.dates import shift_days, utc_day_of_month, utc_day_of_week, utc_format
from ..functions.numbers import register_parse_int
from ..tables import read_table


def accounts_table(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "accounts")


def preview(df: DataFrame, key: str, n: int = 20) -> DataFrame:
    """The ``n`` rows with the smallest ``key`` (a distributed top-k, values not cut)."""
    return df.orderBy(key).limit(n)


def preview_accounts(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The first ``n`` accounts by id, for inspection."""
    return preview(accounts_table(spark, root).select("id", "name", "city", "age_text", "created_at"), "id", n)


PREVIEW_ACCOUNTS_SQL = "SELECT id, name, city, age_text, created_at FROM accounts ORDER BY id LIMIT 20"


def date_shift_parts(spark: SparkSession, root: str, days: int = 30) -> DataFrame:
    """Each account's creation time moved by ``days`` calendar days (UTC), formatted,
    with its day of month and day of week (Sunday = 1)."""
    a = accounts_table(spark, root)
    shifted = shift_days(F.col("created_at"), days)
    return a.select("id", shifted.alias("shifted")).select(
        "id", "shifted",
        utc_format(F.col("shifted"), "yyyy-MM-dd HH:mm:ss").alias("shifted_text"),
        utc_day_of_month(F.col("shifted")).alias("day_of_month"),
        utc_day_of_week(F.col("shifted")).alias("day_of_week"))


DATE_SHIFT_PARTS_SQL = """
SELECT id, created_at + INTERVAL 30 DAY AS shifted,
       strftime(created_at + INTERVAL 30 DAY, '%Y-%m-%d %H:%M:%S') AS shifted_text,
       dayofmonth(created_at + INTERVAL 30 DAY)::INTEGER AS day_of_month,
       (dayofweek(created_at + INTERVAL 30 DAY) + 1)::INTEGER AS day_of_week
FROM accounts
"""


def parse_age_text(spark: SparkSession, root: str, function_name: str = "parse_int32") -> DataFrame:
    """The typed age text of each account parsed as a 32-bit integer by a function
    registered for SQL; bad input gives null."""
    register_parse_int(spark, function_name)
    accounts_table(spark, root).select("id", "age_text").createOrReplaceTempView("_accounts_age")
    return spark.sql(f"SELECT id, age_text, {function_name}(age_text) AS age FROM _accounts_age")


def stored_sql(name: str) -> str:
    """A SQL text kept beside the jobs in ``tributary/plans/sql``."""
    return resources.files("tributary.plans").joinpath("sql", f"{name}.sql").read_text()


def accounts_created_on_day(spark: SparkSession, root: str, dt_text: str = "2026-01-15") -> DataFrame:
    """Accounts created on the UTC day ``dt_text`` (yyyy-MM-dd), by a stored SQL text with
    the date bound as a named parameter. Text that is not a valid date raises."""
    day = dt.datetime.strptime(dt_text, "%Y-%m-%d").date()
    if day.isoformat() != dt_text:
        raise ValueError(f"not a date as yyyy-MM-dd: {dt_text!r}")
    accounts_table(spark, root).createOrReplaceTempView("accounts")
    return spark.sql(stored_sql("accounts_created_on_day"), args={"dt": day})


ACCOUNTS_CREATED_ON_DAY_SQL = """
SELECT id, name, created_at FROM accounts
WHERE created_at >= TIMESTAMPTZ '2026-01-15 00:00:00+00' AND created_at < TIMESTAMPTZ '2026-01-16 00:00:00+00'
"""
