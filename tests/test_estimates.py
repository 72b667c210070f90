"""Estimates stay within their stated bounds; the inferred schema report."""

import json
import math

import pytest
from pyspark.sql import functions as F

from cdnlens.plans import people, reports


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_percentile_estimates_within_rank_error(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    access = spark.read.parquet(f"{data_dir}/access_log.parquet")
    values = {}
    for r in access.where(F.col("responseTime").isNotNull()).select("day", "responseTime").collect():
        values.setdefault(r["day"], []).append(r["responseTime"])
    for row in reports.response_time_percentiles_approx(spark, data_dir).collect():
        vals = sorted(values[row["day"]])
        n = len(vals)
        assert row["samples"] == n
        for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = row[col]
            need = math.ceil(p * n)
            at_or_below = sum(1 for x in vals if x <= v)
            below = sum(1 for x in vals if x < v)
            assert v in vals
            assert at_or_below >= need - 0.01 * n and below <= need + 0.01 * n


@pytest.mark.parametrize("folder", ["odd", "sf0.001", "sf0.01"])
def test_distinct_estimates_within_five_percent(spark, data_root, folder):
    data_dir = f"{data_root}/{folder}"
    exact = {r["day"]: r for r in reports.daily_request_totals(spark, data_dir).collect()}
    for row in reports.distinct_clients_per_day_approx(spark, data_dir).collect():
        truth = exact[row["day"]]
        assert row["requests"] == truth["requests"]
        for est, true in [(row["clients"], truth["clients"]), (row["urls"], truth["urls"])]:
            assert (est == 0) if true == 0 else abs(est - true) <= 0.05 * true


def test_inferred_json_schema(spark, data_root):
    rows = [tuple(r) for r in people.json_inferred_schema(spark, f"{data_root}/odd").collect()]
    assert rows == [
        (1, "_corrupt_record", "string"),
        (2, "address", "struct<city:string,zip:string>"),
        (3, "age", "double"),
        (4, "name", "string"),
        (5, "tags", "array<bigint>"),
        (6, "vip", "boolean"),
    ]


def test_first_rows_are_input_rows(spark, data_root):
    data_dir = f"{data_root}/odd"
    everyone = [tuple(r) for r in people.people_age_offset(spark, data_dir).select("name", "age").collect()]
    for n in (1, 5, len(everyone) + 10):
        got = [tuple(r) for r in people.people_first_row(spark, data_dir, n).collect()]
        assert len(got) == min(n, len(everyone))
        assert all(row in everyone for row in got)


def test_walkthrough_holds_the_rows_of_each_step(spark, data_root):
    data_dir = f"{data_root}/odd"
    steps = {}
    for r in people.people_json_report(spark, data_dir).collect():
        steps.setdefault(r["title"], []).append(json.loads(r["row"]))
    expected = {
        "names": people.people_names(spark, data_dir),
        "age_offset": people.people_age_offset(spark, data_dir),
        "older_than_22": people.people_older_than(spark, data_dir),
        "age_equals_23": people.people_age_equals_filter(spark, data_dir),
        "count_by_age": people.people_count_by_age(spark, data_dir),
        "sorted_by_age": people.people_sorted_by_age(spark, data_dir),
        "pairs_of_one_age": people.people_age_pair_counts(spark, data_dir).select("age", "pairs"),
        "schema": people.json_inferred_schema(spark, data_dir).select("column_name", "data_type"),
    }
    assert list(steps) == [
        "schema", "names", "age_offset", "older_than_22", "age_equals_23", "count_by_age",
        "sorted_by_age", "pairs_of_one_age",
    ]
    for title, df in expected.items():
        rows = [r.asDict() for r in df.collect()]
        assert sorted(map(str, steps[title])) == sorted(map(str, rows)), title
    ages = [r["age"] for r in steps["sorted_by_age"]]
    assert ages == sorted(ages, key=lambda a: (a is not None, a))
    pairs = sum(r["pairs"] for r in steps["pairs_of_one_age"])
    assert pairs == people.people_self_join_by_age(spark, data_dir).count()


def test_hourly_stream_against_batch_counts(spark, data_root, workdir):
    from cdnlens.operators import rawlog
    from cdnlens.streaming import ingest

    data_dir = f"{data_root}/sf0.001"
    out = ingest.streaming_hourly_traffic_windowed(spark, data_dir, f"{workdir}/w")
    lines = spark.read.parquet(f"{data_dir}/edge_log_lines.parquet")
    parsed = rawlog.parse_raw_lines(lines).where(F.col("reason").isNull())
    # One micro-batch holds every line; afterwards the watermark is the latest
    # time less the two-hour allowance, and every hour ending by then is closed.
    latest = parsed.agg(F.max("epoch_ms")).first()[0]
    closed_before = latest - 2 * 3600 * 1000
    per_hour = {}
    for r in parsed.select("time", "epoch_ms", "size").collect():
        hour_ms = r["epoch_ms"] // 3600000 * 3600000
        if hour_ms + 3600000 <= closed_before:
            key = r["time"][:13] + ":00:00"
            n, b = per_hour.get(key, (0, 0))
            per_hour[key] = (n + 1, b + (r["size"] or 0))
    got = {r["hour_start"]: (r["requests"], r["bytes"]) for r in out.collect()}
    assert got == per_hour
