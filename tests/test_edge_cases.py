"""Edge cases built from small rows: split rules, time handling, staged-format
quirks, error modes, JSON and delimited parsing, joins and counts."""

import pytest
from pyspark.errors import PySparkException

from cdnlens.functions.logtime import offset_millis
from cdnlens.operators import fused as FU
from cdnlens.operators import rawlog as RL
from cdnlens.operators import reports as R
from cdnlens.operators import tables as TB
from cdnlens.plans import log_jobs

# A made-up access-log line for the tests, and its staged form.
LINE = (
    '192.0.2.1 HIT 12 [07/Apr/2018:22:38:09 +0800] "GET http://cdn.example.com/a.png HTTP/1.1" '
    '200 512 "-" "Mozilla/5.0 (KHTML, like Gecko)"'
)
STAGED = (
    "192.0.2.1,HIT,12,2018-04-07 22:38:09,GET,http://cdn.example.com/a.png,HTTP/1.1,200,512,-,"
    '"Mozilla/5.0 (KHTML  like Gecko)")'
)


def shipped(spark, *values):
    return spark.createDataFrame(
        [("pop/20180407/00.log", i + 1, v) for i, v in enumerate(values)],
        "file string, line_no bigint, value string",
    )


def numbered(spark, *values):
    return spark.createDataFrame(list(enumerate(values)), "line_id bigint, value string")


def test_comma_tokens_follow_split_rules(spark):
    lines = numbered(spark, "a,b,a", "b,,c,,", ",a", "", ",,,", "A, a")
    got = {r["word"]: r["count"] for r in TB.token_counts(lines).collect()}
    assert got == {"a": 3, "": 3, "b": 2, "c": 1, "A": 1, " a": 1}


def test_well_formed_line_epoch_time_and_staged_text(spark):
    lines = shipped(spark, LINE)
    assert RL.log_time_to_epoch(lines).first()["epoch_ms"] == 1523111889000
    assert RL.normalize_log_lines(lines).first()["value"] == STAGED
    rec = RL.parse_raw_lines(lines).first()
    assert (rec["time"], rec["day"], rec["city"], rec["size"]) == (
        "2018-04-07 22:38:09",
        "20180407",
        "-",
        512,
    )
    assert rec["ua"] == "Mozilla/5.0 (KHTML, like Gecko)"


@pytest.mark.parametrize(
    "line, time",
    [
        (LINE + "   ", "2018-04-07 22:38:09"),
        (LINE.replace("+0800", "+0000"), "2018-04-08 06:38:09"),
        (LINE.replace("+0800", "-0500"), "2018-04-08 11:38:09"),
        (LINE.replace("[07", "07"), "2018-04-07 22:38:09"),
        (LINE.replace("+0800]", "+0800"), "1970-01-01 08:00:00"),
        (LINE.replace("Apr", "Xxx"), "1970-01-01 08:00:00"),
        (LINE.replace("+0800]", "+08002691]"), "2018-04-07 22:38:09"),
    ],
)
def test_log_time_variants(spark, line, time):
    assert RL.normalize_log_time(shipped(spark, line)).first()["time"] == time


def test_time_text_ignores_session_zone(spark):
    # 02:30 local on 2025-03-09 does not exist in the US Pacific zone.
    lines = shipped(spark, LINE.replace("07/Apr/2018:22:38:09 +0800", "09/Mar/2025:02:30:00 +0800"))
    for zone in ("America/Los_Angeles", "UTC", "Asia/Kathmandu"):
        spark.conf.set("spark.sql.session.timeZone", zone)
        assert RL.normalize_log_time(lines).first()["time"] == "2025-03-09 02:30:00"
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")


def test_fixed_offsets():
    assert offset_millis("+08:00") == 8 * 3600 * 1000
    assert offset_millis("-0530") == -(5 * 3600 + 30 * 60) * 1000
    assert offset_millis("UTC") == 0
    with pytest.raises(ValueError):
        offset_millis("Asia/Shanghai")


def staged_record(spark, value):
    lines = spark.createDataFrame([("f", 1, value)], "file string, line_no bigint, value string")
    return FU.parse_fused_lines(lines).first()


def test_staged_text_keeps_format_quirks(spark):
    comma_url = LINE.replace("a.png", "a,b")
    staged = RL.normalize_log_lines(shipped(spark, comma_url)).first()["value"]
    rec = staged_record(spark, staged)
    assert rec["reason"] == "extra_fields"
    assert (rec["url"], rec["protocol"], rec["status"], rec["size"], rec["referer"]) == (
        "http://cdn.example.com/a",
        "b",
        "HTTP/1.1",
        200,
        "512",
    )
    two_commas = RL.normalize_log_lines(shipped(spark, LINE.replace("a.png", "a,b,c"))).first()
    assert staged_record(spark, two_commas["value"])["reason"] == "bad_integer"
    no_agent = LINE[: LINE.index(' "Mozilla')]
    assert RL.normalize_log_lines(shipped(spark, no_agent)).first()["value"].endswith(",-,)")
    dash_size = RL.normalize_log_lines(shipped(spark, LINE.replace(" 512 ", " - "))).first()
    assert dash_size["reason"] is None
    assert staged_record(spark, dash_size["value"])["reason"] == "bad_integer"


def test_reject_reasons(spark):
    lines = shipped(spark, "", "a b c", LINE.replace(" 12 ", " 1.5 "), LINE.replace("Apr", "Xxx"), LINE)
    got = sorted((r["line_no"], r["reason"]) for r in RL.raw_line_rejects(lines).collect())
    assert got == [(1, "too_few_tokens"), (2, "too_few_tokens"), (3, "bad_integer"), (4, "bad_time")]
    records, rejects = log_jobs.accepted_raw_records(lines)
    assert records.count() == 2 and rejects.count() == 3


def test_fail_mode_stops_the_job(spark):
    records, rejects = log_jobs.accepted_raw_records(shipped(spark, LINE, "short line"), "fail")
    assert rejects is None
    with pytest.raises(PySparkException):
        records.collect()
    good, _ = log_jobs.accepted_raw_records(shipped(spark, LINE), "fail")
    assert good.count() == 1


def test_strict_integers_in_staged_lines(spark):
    base = STAGED.split(",")
    for size, ok in [("+7", True), ("-7", True), (" 7", False), ("7.0", False), ("9" * 20, False)]:
        value = ",".join(base[:8] + [size] + base[9:])
        reason = staged_record(spark, value)["reason"]
        assert (reason is None) == ok, (size, reason)
    short_time = ",".join(base[:3] + ["2018-04-0"] + base[4:])
    assert staged_record(spark, short_time)["reason"] == "short_time"


def test_json_people_rows(spark):
    # Made-up JSON lines, some deliberately broken.
    lines = numbered(
        spark,
        '{"name": "Ann", "age": 23}',
        '{"name": "Bo ", "age": 22.5}',
        '{"name": "Cy", "age": "x"}',
        '{"name": "Di"}',
        '{"name": ',
        "not json",
        '[{"name": "Ed", "age": 1}]',
    )
    rows = [tuple(r) for r in TB.people_from_json_lines(lines).collect()]
    assert rows == [
        ("Ann", 23.0),
        ("Bo ", 22.5),
        ("Cy", None),
        ("Di", None),
        (None, None),
        (None, None),
        (None, None),
    ]


def test_delimited_people(spark):
    lines = numbered(spark, "1,Ann,22,extra", "2,Bo", "3,Cy, 22", "4,,5", "5,Ed,n/a", "", "6,Fa,40,")
    records, rejects = TB.people_from_delimited(lines)
    assert sorted(tuple(r) for r in records.collect()) == [(1, "Ann", 22), (4, "", 5), (6, "Fa", 40)]
    assert rejects.count() == 4


def test_self_join_pairs(spark):
    people = spark.createDataFrame(
        [("a", 22.0), ("b", 23.0), ("c", 23.0), ("d", None)], "name string, age double"
    )
    assert TB.people_self_join(people).count() == 5
    counts = {r["age"]: r["pairs"] for r in TB.same_key_pair_counts(people).collect()}
    assert counts == {22.0: 1, 23.0: 4}


def access_rows(spark, rows):
    cols = "day string, url string, size bigint, hit string, ip string, status string"
    return spark.createDataFrame(rows, cols)


def test_visits_null_url_and_sql_form(spark):
    access = access_rows(
        spark,
        [
            ("20250307", None, 5, "HIT", "a", "200"),
            ("20250307", None, 6, "HIT", "a", "200"),
            ("20250307", "u", 7, "MISS", "b", "404"),
        ],
    )
    visits = {r["url"]: r["times"] for r in R.url_visits_for_day(access).collect()}
    assert visits == {None: 0, "u": 1}
    visits_sql = {r["url"]: r["times"] for r in R.url_visits_for_day_sql(spark, access).collect()}
    assert visits_sql == {None: 2, "u": 1}


def test_ranking_order_and_ties(spark):
    access = access_rows(
        spark,
        [
            ("20250307", "b", 10, "HIT", "x", "200"),
            ("20250307", "a", 10, "HIT", "x", "200"),
            ("20250307", None, 10, "HIT", "x", "200"),
            ("20250307", "c", None, "HIT", "x", "200"),
            ("20250307", "d", 20, "HIT", "x", "200"),
        ],
    )
    order = [r["url"] for r in R.url_traffic_for_day(access).collect()]
    assert order == ["d", None, "a", "b", "c"]
    top = [(r["rank"], r["url"]) for r in R.top_urls_per_day(access, 2).collect()]
    assert sorted(top) == [(1, "d"), (2, None)]


def test_percentiles_against_brute_force(spark):
    import math

    values = [5, 1, 1, 9, 3, 3, 3, 7, 100, 2, 2, 8]
    rows = [("20250307", v) for v in values] + [("20250308", 4)]
    access = spark.createDataFrame(rows, "day string, responseTime bigint")
    got = {r["day"]: r for r in R.response_time_percentiles(access).collect()}
    ordered = sorted(values)
    for p, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
        assert got["20250307"][col] == ordered[math.ceil(p * len(values)) - 1]
    assert got["20250308"]["p50"] == 4 and got["20250307"]["max_rt"] == 100
    approx = {r["day"]: r for r in R.response_time_percentiles_approx(access).collect()}
    assert approx["20250307"]["p50"] == got["20250307"]["p50"]


def test_error_urls_and_origin(spark):
    access = access_rows(
        spark,
        [
            ("d1", "u", 1, "MISS", "a", "404"),
            ("d1", "u", 1, "MISS", "a", "503"),
            ("d1", "v", 1, "HIT", "a", "4040"),
            ("d1", "v", 1, "HIT", "a", "200"),
        ],
    )
    errors = [tuple(r) for r in R.error_urls_per_day(access).collect()]
    assert errors == [("d1", 1, "u", 2, 1)]
    origin = [tuple(r) for r in R.origin_traffic_by_url(access).collect()]
    assert origin == [(1, "u", 2, 2)]


def test_dedupe_keeps_unnumbered_lines(spark):
    lines = spark.createDataFrame(
        [("f", 1, "a"), ("f", 1, "a"), ("f", 2, "a"), ("t", None, "x"), ("t", None, "x")],
        "file string, line_no bigint, value string",
    )
    got = sorted(tuple(r) for r in log_jobs.dedupe_lines(lines).collect())
    assert got == [("f", 1, "a"), ("f", 2, "a"), ("t", None, "x"), ("t", None, "x")]
