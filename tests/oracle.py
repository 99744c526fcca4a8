"""Comparing a Spark result with a DuckDB query over the same Parquet tables."""

import datetime as dt
import decimal
import glob
import math
import os

import duckdb


class DuckResult:
    def __init__(self, columns, rows):
        self.columns = columns
        self.rows = rows


def duck(sql: str, root: str) -> DuckResult:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return DuckResult(cols, cur.fetchall())


def _norm(v, digits):
    if v is None:
        return None
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, digits)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        if v == 0:
            return 0.0
        mag = math.floor(math.log10(abs(v)))
        return round(v, max(digits - 1 - mag, 0)) + 0.0
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    return v


def rows_of(values, digits):
    return sorted((tuple(_norm(x, digits) for x in r) for r in values), key=repr)


def assert_same(spark_df, expected: DuckResult, digits: int = 9):
    got_cols = spark_df.columns
    assert list(got_cols) == list(expected.columns), (got_cols, expected.columns)
    a = rows_of([tuple(r) for r in spark_df.collect()], digits)
    b = rows_of(expected.rows, digits)
    assert len(a) == len(b), (len(a), len(b))
    for x, y in zip(a, b):
        assert x == y, (x, y)
