"""The nightly run over made-up lines: late lines, repeated runs, untouched days."""

import os

from cdnlens.plans.log_jobs import restore_comma_fields
from cdnlens.plans.nightly import RANKING_SCHEMA, nightly_traffic_run, take_in_batch

LINE = '10.0.0.1 HIT 5 [{day}/Mar/2025:12:00:00 +0800] "GET http://a/{url} HTTP/1.1" 200 {size} "-" "agent"'


def shipped(spark, ship_day, *lines):
    rows = [
        (f"pop/{ship_day}/f.log", i, LINE.format(day=day, url=url, size=size))
        for i, (day, url, size) in enumerate(lines)
    ]
    # A line shipped twice counts once; a short line is rejected.
    rows += [rows[0], (f"pop/{ship_day}/f.log", 99, "cut short")]
    return spark.createDataFrame(rows, "file string, line_no bigint, value string")


def ranking(spark, root):
    rows = spark.read.schema(RANKING_SCHEMA).parquet(f"{root}/ranking").collect()
    return sorted((r.day, r.rank, r.url, r.times, r.traffics) for r in rows)


def test_late_lines_renew_their_day_and_a_repeated_run_changes_nothing(spark, workdir):
    first = shipped(spark, "20250301", ("01", "x", 10), ("01", "y", 20))
    second = shipped(spark, "20250302", ("02", "x", 1), ("01", "x", 15))
    take_in_batch(spark, first, workdir)
    assert ranking(spark, workdir) == [
        ("20250301", 1, "http://a/y", 1, 20),
        ("20250301", 2, "http://a/x", 1, 10),
    ]
    take_in_batch(spark, second, workdir)
    after = [
        ("20250301", 1, "http://a/x", 2, 25),
        ("20250301", 2, "http://a/y", 1, 20),
        ("20250302", 1, "http://a/x", 1, 1),
    ]
    assert ranking(spark, workdir) == after
    untouched = sorted(os.listdir(f"{workdir}/ranking/day=20250302"))
    take_in_batch(spark, first, workdir)
    assert ranking(spark, workdir) == after
    assert sorted(os.listdir(f"{workdir}/ranking/day=20250302")) == untouched
    rejects = spark.read.parquet(f"{workdir}/rejects")
    assert [tuple(r) for r in rejects.select("line_no", "reason").distinct().collect()] == [
        (99, "too_few_tokens")
    ]


def test_commas_of_urls_and_referers_are_restored(spark, workdir):
    head = "10.0.0.1,HIT,5,2025-03-01 12:00:00,GET"
    lines = {
        1: f"{head},http://a/x,y,HTTP/1.1,200,7,http://b/1,2,agent)",
        2: f"{head},http://a/x,HTTP/1.1,200,7,-,agent)",
        3: f"{head},http://a/x,y,HTTP/1.1,OK,7,-,agent)",
        4: "cut,short",
    }
    rows = [("f", n, value) for n, value in lines.items()]
    df = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    df.write.parquet(f"{workdir}/data/fused_lines.parquet")
    table = restore_comma_fields(spark, f"{workdir}/data", quarantine=f"{workdir}/bad")
    found = {(r.url, r.protocol, r.status, r.size, r.referer, r.ua) for r in table.collect()}
    assert found == {
        ("http://a/x,y", "HTTP/1.1", "200", 7, "http://b/1,2", "agent)"),
        ("http://a/x", "HTTP/1.1", "200", 7, "-", "agent)"),
    }
    bad = spark.read.parquet(f"{workdir}/bad").select("line_no", "reason").collect()
    assert {tuple(r) for r in bad} == {(3, "unplaced_fields"), (4, "too_few_fields")}


def test_a_night_without_lines_gives_an_empty_ranking(spark, workdir):
    lines = spark.createDataFrame([], "file string, line_no bigint, value string")
    lines.write.parquet(f"{workdir}/edge_log_lines.parquet")
    ranking = nightly_traffic_run(spark, workdir)
    assert ranking.count() == 0 and ranking.columns == ["day", "rank", "url", "times", "traffics"]
