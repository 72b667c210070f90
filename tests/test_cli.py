"""The command-line runner."""

from cdnlens.__main__ import _jobs, main
from cdnlens.plans import reports
from tests.compare import assert_same_rows, spark_rows


def test_jobs_are_found_by_name():
    jobs = _jobs()
    assert {"daily_url_traffic", "build_log_table", "streaming_raw_log_ingest"} <= set(jobs)
    assert {"client_visits", "nightly_traffic_run", "audit_shipped_files"} <= set(jobs)
    assert "text_lines" not in jobs


def test_runs_a_job_with_parameters_and_writes_the_result(spark, data_root, workdir):
    data_dir = f"{data_root}/odd"
    out = f"{workdir}/top"
    code = main(["top_urls_per_day", data_dir, "--param", "k=3", "--output", out])
    assert code == 0
    written = spark.read.parquet(out)
    assert_same_rows(spark_rows(written), spark_rows(reports.top_urls_per_day(spark, data_dir, k=3)))
    assert main(["daily_url_traffic", data_dir, "--param", "day=20250307", "--show", "2"]) == 0
