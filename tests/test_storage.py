"""Round trips of the writers: day folders, file caps, partial rewrites,
keyed merges, JSON append and streaming restarts."""

import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cdnlens.plans import log_jobs, storage
from cdnlens.schemas import ACCESS_LOG_COLUMNS
from cdnlens.sources.files import scan_day_partitions, write_day_partitions
from cdnlens.streaming import ingest as streaming
from tests.compare import assert_same_rows, spark_rows


def files_per_day(path):
    counts = {}
    for f in glob.glob(f"{path}/day=*/*.parquet"):
        day = os.path.basename(os.path.dirname(f))[4:]
        counts[day] = counts.get(day, 0) + 1
    return counts


def test_day_partitions_round_trip_keeps_text_days(spark, data_root, workdir):
    access = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    write_day_partitions(access, f"{workdir}/t")
    back = scan_day_partitions(spark, f"{workdir}/t")
    assert back.columns == ACCESS_LOG_COLUMNS
    assert dict(back.dtypes)["day"] == "string"
    assert_same_rows(spark_rows(back), spark_rows(access))
    assert "19700101" in files_per_day(f"{workdir}/t")


def test_file_cap_per_day_and_compaction(spark, data_root, workdir):
    access = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    access.repartition(24).write.partitionBy("day").parquet(f"{workdir}/scattered")
    assert max(files_per_day(f"{workdir}/scattered").values()) > 3
    compacted = storage.compact_day_files(spark, f"{workdir}/scattered", f"{workdir}/c", 3)
    assert max(files_per_day(f"{workdir}/c").values()) <= 3
    assert_same_rows(spark_rows(compacted), spark_rows(access))


def test_day_folders_are_pruned(spark, data_root, workdir):
    access = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    write_day_partitions(access, f"{workdir}/t")
    one_day = scan_day_partitions(spark, f"{workdir}/t").where(F.col("day") == "20250307")
    plan = one_day.groupBy("url").agg(F.sum("size"))._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "20250307" in plan
    assert "ReadSchema: struct<url:string,size:bigint>" in plan


def test_reprocess_only_chosen_days(spark, data_root, workdir):
    access = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    table = f"{workdir}/t"
    write_day_partitions(access, table)
    untouched = sorted(glob.glob(f"{table}/day=20250310/*"))
    fused = spark.read.parquet(f"{data_root}/odd/fused_lines.parquet")
    days = ["20250305", "20250306", "20991231"]
    result = storage.reprocess_days_from_lines(spark, table, fused, days)
    records, _ = log_jobs.accepted_fused_records(fused)
    expected = access.where(~F.col("day").isin(days)).unionByName(
        records.where(F.col("day").isin(days))
    )
    assert_same_rows(spark_rows(result), spark_rows(expected))
    assert sorted(glob.glob(f"{table}/day=20250310/*")) == untouched
    again = storage.reprocess_days_from_lines(spark, table, fused, days)
    assert_same_rows(spark_rows(again), spark_rows(expected))


def test_emptied_day(spark, data_root, workdir):
    access = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    table = f"{workdir}/t"
    write_day_partitions(access, table)
    empty = spark.createDataFrame([], access.schema)
    result = storage.reprocess_days(spark, table, empty, ["20250307"])
    assert result.where(F.col("day") == "20250307").count() == 0
    assert result.count() == access.where(F.col("day") != "20250307").count()


def test_merge_is_keyed_and_idempotent(spark, workdir):
    rows = [
        ("pop/20250301/a.log", 1, "x"),
        ("pop/20250301/a.log", 1, "x"),
        ("pop/20250301/a.log", 2, "y"),
        ("pop/20250302/b.log", 1, "x"),
    ]
    lines = spark.createDataFrame(rows, "file string, line_no bigint, value string")
    target = f"{workdir}/merged"
    for day in ["20250301", "20250302", "20250301"]:
        storage.merge_shipped_batch(spark, target, lines.where(F.col("file").contains(day)))
    merged = spark.read.parquet(target).select("file", "line_no", "value")
    assert sorted(tuple(r) for r in merged.collect()) == sorted(set(rows))


def test_json_append_twice_doubles_rows(spark, data_root, workdir):
    target = f"{workdir}/json"
    storage.export_user_favorites(spark, f"{data_root}/odd", target)
    twice = storage.export_user_favorites(spark, f"{data_root}/odd", target)
    profiles = spark.read.parquet(f"{data_root}/odd/user_profiles.parquet")
    once = spark_rows(profiles.select("name", "favorite_numbers"))
    assert_same_rows(spark_rows(twice), once + once)
    text = "".join(open(f).read() for f in glob.glob(f"{target}/*.json"))
    assert "null" not in text and '"favorite_numbers":[]' in text


def _write_source_file(rows, path):
    table = pa.table(
        {
            "file": [r[0] for r in rows],
            "line_no": pa.array([r[1] for r in rows], pa.int64()),
            "value": [r[2] for r in rows],
        }
    )
    pq.write_table(table, path)


def test_stream_resumes_without_loss_or_doubles(spark, data_root, workdir):
    edge = spark.read.parquet(f"{data_root}/sf0.001/edge_log_lines.parquet")
    rows = [tuple(r) for r in edge.collect()]
    half = len(rows) // 2
    source = f"{workdir}/source"
    os.makedirs(source)
    _write_source_file(rows[:half], f"{source}/part-0.parquet")
    paths = (f"{workdir}/table", f"{workdir}/quarantine", f"{workdir}/ckpt")
    first = streaming.ingest_raw_stream(spark, source, *paths)
    first_count = first.count()
    _write_source_file(rows[half:], f"{source}/part-1.parquet")
    streaming.ingest_raw_stream(spark, source, *paths)
    # A restart with nothing new must not write anything again.
    final = streaming.ingest_raw_stream(spark, source, *paths)
    records, rejects = log_jobs.accepted_raw_records(edge)
    assert 0 < first_count < final.count()
    assert_same_rows(spark_rows(final), spark_rows(records))
    quarantined = spark.read.parquet(paths[1])
    assert quarantined.count() == rejects.count()


def test_running_url_totals_across_restarts(spark, data_root, workdir):
    edge = spark.read.parquet(f"{data_root}/sf0.001/edge_log_lines.parquet")
    rows = [tuple(r) for r in edge.collect()]
    source = f"{workdir}/source"
    os.makedirs(source)
    third = len(rows) // 3
    for i, chunk in enumerate([rows[:third], rows[third : 2 * third], rows[2 * third :]]):
        _write_source_file(chunk, f"{source}/part-{i}.parquet")
        totals = streaming.run_daily_url_totals(
            spark, source, f"{workdir}/updates", f"{workdir}/ckpt"
        )
    records, _ = log_jobs.accepted_raw_records(edge)
    expected = records.groupBy("day", "url").agg(
        F.count(F.lit(1)).alias("times"), F.sum("size").alias("traffics")
    )
    assert_same_rows(spark_rows(totals), spark_rows(expected))


def _line_at(hhmm):
    # A made-up access-log line at the given +08:00 time on 2025-03-07.
    return (
        f'192.0.2.9 HIT 5 [07/Mar/2025:{hhmm}:00 +0800] "GET http://cdn.example.com/x HTTP/1.1" '
        '200 100 "-" "curl/8.4.0"'
    )


def test_hourly_windows_close_and_drop_late_lines(spark, workdir):
    source = f"{workdir}/source"
    os.makedirs(source)
    batches = [
        ["10:05", "10:40", "14:10"],  # watermark moves to 12:10
        ["13:30"],
        # Arriving lines are held to the watermark of the batch before: 09:30
        # falls in an hour closed at 12:10 and is dropped; 20:00 moves the
        # watermark to 18:00, closing 13:00 and 14:00.
        ["09:30", "20:00"],
    ]
    for i, times in enumerate(batches):
        rows = [(f"pop/20250307/{i}.log", j + 1, _line_at(t)) for j, t in enumerate(times)]
        path = f"{source}/part-{i}.parquet"
        _write_source_file(rows, path)
        # The stream takes new files in modification-time order: make it the batch order.
        os.utime(path, (1_700_000_000 + i * 60, 1_700_000_000 + i * 60))
    out = streaming.run_hourly_traffic(
        spark,
        source,
        f"{workdir}/hours",
        f"{workdir}/ckpt",
        lateness="2 hours",
        max_files_per_trigger=1,
    )
    got = sorted((r["hour_start"], r["hour"], r["requests"], r["bytes"]) for r in out.collect())
    assert got == [
        ("2025-03-07 10:00:00", 10, 2, 200),
        ("2025-03-07 13:00:00", 13, 1, 100),
        ("2025-03-07 14:00:00", 14, 1, 100),
    ]


def test_build_caps_files_per_day_and_replaces_the_table(spark, data_root, workdir):
    target = f"{workdir}/table"
    first = log_jobs.build_log_table(spark, f"{data_root}/odd", target, f"{workdir}/q1").count()
    assert max(files_per_day(target).values()) <= 10
    again = log_jobs.build_log_table(spark, f"{data_root}/sf0.001", target, f"{workdir}/q2")
    fused = spark.read.parquet(f"{data_root}/sf0.001/fused_lines.parquet")
    records, rejects = log_jobs.accepted_fused_records(fused)
    assert_same_rows(spark_rows(again), spark_rows(records))
    assert first != again.count()
    assert spark.read.parquet(f"{workdir}/q2").count() == rejects.count()


def test_staged_text_refuses_an_existing_target(spark, data_root, workdir):
    import pytest
    from pyspark.errors import AnalysisException

    target = f"{workdir}/text"
    log_jobs.normalize_log_lines(spark, f"{data_root}/sf0.001", target, f"{workdir}/q")
    with pytest.raises(AnalysisException):
        log_jobs.normalize_log_lines(spark, f"{data_root}/sf0.001", target, f"{workdir}/q2")


def test_direct_ingest_fail_mode_stops_on_bad_lines(spark, data_root, workdir):
    import pytest
    from pyspark.errors import PySparkException

    with pytest.raises(PySparkException):
        log_jobs.ingest_raw_logs_direct(
            spark, f"{data_root}/odd", f"{workdir}/t", f"{workdir}/q", on_error="fail"
        )


def test_stream_of_text_log_files(spark, data_root, workdir):
    edge = spark.read.parquet(f"{data_root}/sf0.001/edge_log_lines.parquet")
    values = [r["value"] for r in edge.select("value").collect()]
    source = f"{workdir}/logs"
    os.makedirs(source)
    half = len(values) // 2
    for i, chunk in enumerate([values[:half], values[half:]]):
        with open(f"{source}/edge-{i}.log", "w", encoding="utf-8") as out:
            out.write("\n".join(chunk) + "\n")
    table = streaming.ingest_raw_stream(
        spark,
        source,
        f"{workdir}/table",
        f"{workdir}/quarantine",
        f"{workdir}/ckpt",
        source_format="text",
        max_files_per_trigger=1,
    )
    records, _ = log_jobs.accepted_raw_records(edge)
    assert_same_rows(spark_rows(table), spark_rows(records))


def test_hourly_windows_follow_half_hour_zones(spark, workdir):
    source = f"{workdir}/source"
    os.makedirs(source)
    rows = [("pop/20250307/0.log", j + 1, _line_at(t)) for j, t in enumerate(["10:05", "23:59"])]
    _write_source_file(rows, f"{source}/part-0.parquet")
    out = streaming.run_hourly_traffic(
        spark, source, f"{workdir}/hours", f"{workdir}/ckpt", lateness="1 hour", tz="+05:30"
    )
    # 10:05 at +08:00 is 07:35 at +05:30.
    got = [(r["hour_start"], r["hour"]) for r in out.collect()]
    assert got == [("2025-03-07 07:00:00", 7)]


def test_sensor_readings_keep_header_names_for_any_line(spark, workdir):
    from cdnlens.plans import sensors_words

    # Made-up sensor CSV lines, one with an unquoted comma and one empty.
    lines = [
        "reading_id,ts,sensor,value,unit",
        "1,2025-03-01 10:00:00,temp,a-1,20.5,C",
        "2,2025-03-01 11:00:00,temp-a,21.0,C",
        "",
        '3,2025-03-02 09:00:00,"temp-a, spare",19.5,C',
        "reading_id,ts,sensor,value,unit",
        "4,,TEMP-A,,C",
    ]
    table = pa.table({"line_id": pa.array(range(len(lines)), pa.int64()), "value": lines})
    os.makedirs(f"{workdir}/data")
    pq.write_table(table, f"{workdir}/data/sensor_csv.parquet")
    readings = sensors_words.sensor_readings(spark, f"{workdir}/data")
    assert readings.columns == ["reading_id", "ts", "sensor", "value", "unit"]
    counts = {r["sensor"]: r["count"] for r in sensors_words.sensor_counts(spark, f"{workdir}/data").collect()}
    assert counts == {"temp": 1, "temp-a": 1, None: 1, "temp-a, spare": 1, "TEMP-A": 1}
    assert sensors_words.sensor_row_count(spark, f"{workdir}/data").first()["count"] == 5


def test_reports_read_a_day_partitioned_access_table(spark, data_root, workdir):
    from cdnlens.plans import reports

    access = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    write_day_partitions(access, f"{workdir}/data/access_log.parquet")
    stored = reports.daily_url_traffic(spark, f"{workdir}/data")
    flat = reports.daily_url_traffic(spark, f"{data_root}/odd")
    assert [tuple(r) for r in stored.collect()] == [tuple(r) for r in flat.collect()]
    plan = stored._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan


def test_stream_jobs_take_a_table_kept_as_a_folder(spark, data_root, workdir):
    edge = spark.read.parquet(f"{data_root}/sf0.001/edge_log_lines.parquet")
    edge.repartition(3).write.parquet(f"{workdir}/data/edge_log_lines.parquet")
    table = streaming.streaming_raw_log_ingest(spark, f"{workdir}/data", f"{workdir}/w")
    records, _ = log_jobs.accepted_raw_records(edge)
    assert_same_rows(spark_rows(table), spark_rows(records))


def test_registered_view_prunes_days(spark, data_root, workdir):
    from cdnlens.plans import reports

    access = spark.read.parquet(f"{data_root}/odd/access_log.parquet")
    write_day_partitions(access, f"{workdir}/t")
    reports.register_access_logs(spark, f"{workdir}/t")
    df = spark.sql(
        "SELECT url, sum(size) AS bytes FROM access_logs WHERE day = :day GROUP BY url",
        args={"day": "20250307"},
    )
    expected = access.where(F.col("day") == "20250307").groupBy("url").agg(F.sum("size"))
    assert_same_rows(spark_rows(df), spark_rows(expected))
    assert "PartitionFilters: [isnotnull(day" in df._jdf.queryExecution().executedPlan().toString()


def test_lines_without_a_shipping_day_survive_a_second_merge(spark, workdir):
    # Made-up lines; the path of the second file names no day.
    first = [("pop/20250301/a.log", 1, "old"), ("loose.log", 1, "kept"), ("loose.log", 2, "old")]
    second = [("pop/20250301/a.log", 2, "new"), ("loose.log", 2, "new"), ("pop/20250302/b.log", 1, "new")]
    for name, rows in (("one", first), ("two", second), ("three", second)):
        lines = spark.createDataFrame(rows, "file string, line_no bigint, value string")
        lines.write.parquet(f"{workdir}/{name}/edge_log_lines.parquet")
        merged = storage.upsert_shipped_lines(spark, f"{workdir}/{name}", f"{workdir}/target")
    assert sorted(map(tuple, merged.collect())) == [
        ("loose.log", 1, "kept"), ("loose.log", 2, "new"), ("pop/20250301/a.log", 1, "old"),
        ("pop/20250301/a.log", 2, "new"), ("pop/20250302/b.log", 1, "new"),
    ]
