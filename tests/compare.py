"""Helpers to compare a Spark result with DuckDB SQL or a Python model, as row multisets."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb

TABLES = (
    "transcripts",
    "recordings",
    "callers",
    "sentences",
    "name_frequencies",
    "noise_words",
    "flag_rules",
    "recipes",
    "customer",
    "documents",
    "conversations",
    "pages",
)


def normalize(value):
    """A comparable, hashable form: timestamps as UTC ISO text, lists as tuples, NaN and None alike."""
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 9)
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    return value


def spark_rows(df) -> Counter:
    return Counter(tuple(normalize(v) for v in row) for row in df.collect())


def duckdb_rows(sql: str, base_dir: str) -> tuple[list[str], Counter]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(base_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    cols = list(rel.columns)
    rows = Counter(tuple(normalize(v) for v in row) for row in rel.fetchall())
    con.close()
    return cols, rows


def assert_same_rows(spark_df, sql: str, base_dir: str) -> None:
    cols, expected = duckdb_rows(sql, base_dir)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    got = spark_rows(spark_df)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} extra; "
        f"e.g. missing {list(missing)[:2]}, extra {list(extra)[:2]}"
    )
