"""Checks of shipped log files against the list of what edge nodes delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnlens.operators.percentiles import counted_percentiles
from cdnlens.plans.log_jobs import DISTINCT_REQUESTS_CTE, distinct_requests
from cdnlens.sources.tables import read_table


def delivery_audit(lines: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Compare the ``lines (file, line_no)`` that came with the ``deliveries (file, line_count)``.

    One row per file of either side: whether it was ``listed``, the lines
    ``expected``, the distinct lines ``received``, the ``repeated`` copies
    beyond them, and how many of the numbers 1 to ``expected`` are ``missing``
    (null where the expected count is unknown).
    """
    expected = deliveries.select("file", F.col("line_count").alias("expected"))
    # Copies are counted per line first, so a large file is spread over many tasks.
    distinct = lines.groupBy("file", "line_no").agg(F.count(F.lit(1)).alias("copies"))
    came = (
        distinct.join(expected, "file", "left")
        .groupBy("file")
        .agg(
            F.count(F.lit(1)).alias("received"),
            F.sum(F.col("copies") - 1).alias("repeated"),
            F.count_if(F.col("line_no").between(1, F.col("expected"))).alias("in_range"),
        )
    )
    wanted = F.when(F.col("expected") > 0, F.col("expected")).when(F.col("expected") <= 0, 0)
    return expected.withColumn("listed", F.lit(True)).join(came, "file", "full").select(
        "file",
        F.coalesce("listed", F.lit(False)).alias("listed"),
        "expected",
        F.coalesce("received", F.lit(0)).alias("received"),
        F.coalesce("repeated", F.lit(0)).alias("repeated"),
        (wanted - F.coalesce("in_range", F.lit(0))).alias("missing"),
    )


def audit_shipped_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files that never came, came unannounced, or came with lines missing or repeated."""
    return delivery_audit(
        read_table(spark, data_dir, "edge_log_lines").select("file", "line_no"),
        read_table(spark, data_dir, "shipped_files"),
    )


def arrival_delays(requests: DataFrame, deliveries: DataFrame) -> DataFrame:
    """How long lines took to arrive, per day of their own time.

    ``requests`` has ``file, day, epoch_ms``, ``deliveries`` has ``file,
    arrived_ms`` with one row per file. Returns ``day, lines, timed, p50_ms,
    p99_ms, max_ms, complete_ms``; ``timed`` counts the lines whose arrival is
    known, and the last column is when the last of them came.
    """
    counted = requests.groupBy("file", "day", "epoch_ms").agg(F.count(F.lit(1)).alias("n"))
    delays = (
        counted.join(deliveries.select("file", "arrived_ms"), "file", "left")
        .withColumn("delay", F.col("arrived_ms") - F.col("epoch_ms"))
        .groupBy("day", "delay")
        .agg(F.sum("n").alias("n"), F.max("arrived_ms").alias("arrived_ms"))
    )
    timed = F.col("delay").isNotNull()
    days = delays.groupBy("day").agg(
        F.sum("n").alias("lines"),
        F.coalesce(F.sum(F.when(timed, F.col("n"))), F.lit(0)).alias("timed"),
        F.max("delay").alias("max_ms"),
        F.max("arrived_ms").alias("complete_ms"),
    )
    found = counted_percentiles(delays.where(timed), "day", "delay", [0.5, 0.99], width=60_000)
    return days.join(found, "day", "left").select(
        "day",
        "lines",
        "timed",
        F.get("found", F.lit(0)).alias("p50_ms"),
        F.get("found", F.lit(1)).alias("p99_ms"),
        "max_ms",
        "complete_ms",
    )


def arrival_delay_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """When a day's totals can be taken as complete."""
    fields = ["day", "epoch_ms"]
    lines = read_table(spark, data_dir, "edge_log_lines")
    requests = distinct_requests(lines, fields, [F.col(c) for c in fields])
    return arrival_delays(requests, read_table(spark, data_dir, "shipped_files"))


ARRIVAL_DELAY_BY_DAY_SQL = "WITH " + DISTINCT_REQUESTS_CTE + """,
timed AS (
  SELECT day, arrived_ms, arrived_ms - epoch_ms AS delay
  FROM requests LEFT JOIN shipped_files USING (file))
SELECT day, count(*) AS lines, count(delay) AS timed,
       quantile_disc(delay, 0.5) AS p50_ms, quantile_disc(delay, 0.99) AS p99_ms,
       max(delay) AS max_ms, max(arrived_ms) AS complete_ms
FROM timed GROUP BY day
"""

AUDIT_SHIPPED_FILES_SQL = """
WITH files AS (SELECT file FROM edge_log_lines UNION SELECT file FROM shipped_files)
SELECT f.file, s.file IS NOT NULL AS listed, s.line_count AS expected,
       count(DISTINCT l.line_no) AS received,
       count(l.line_no) - count(DISTINCT l.line_no) AS repeated,
       greatest(s.line_count, CASE WHEN s.line_count IS NOT NULL THEN 0 END)
         - count(DISTINCT l.line_no) FILTER (l.line_no BETWEEN 1 AND s.line_count) AS missing
FROM files f LEFT JOIN shipped_files s USING (file) LEFT JOIN edge_log_lines l USING (file)
GROUP BY f.file, s.file, s.line_count
"""
