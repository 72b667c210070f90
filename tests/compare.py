"""Compare Spark results with DuckDB results as multisets of rows."""

from __future__ import annotations

import datetime
import decimal
from collections import Counter

import duckdb

TABLES = [
    "edge_log_lines",
    "shipped_files",
    "fused_lines",
    "access_log",
    "person_json",
    "person_text",
    "sensor_csv",
    "user_profiles",
    "word_lines",
    "documents",
    "benchmark",
]


def duck_rows(data_dir: str, sql: str) -> list[tuple]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return [tuple(normalize(v) for v in row) for row in con.execute(sql).fetchall()]


def normalize(v):
    if isinstance(v, float):
        return float(f"{v:.10g}")
    if isinstance(v, decimal.Decimal):
        return float(f"{float(v):.10g}")
    if isinstance(v, (list, tuple)):
        return tuple(normalize(x) for x in v)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    return v


def spark_rows(df) -> list[tuple]:
    return [tuple(normalize(v) for v in row) for row in df.collect()]


def assert_same_rows(actual: list[tuple], expected: list[tuple]) -> None:
    a, e = Counter(actual), Counter(expected)
    missing = list((e - a).elements())[:5]
    extra = list((a - e).elements())[:5]
    assert not missing and not extra, (
        f"{len(actual)} rows vs {len(expected)} expected; missing {missing}; extra {extra}"
    )
