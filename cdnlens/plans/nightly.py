"""The nightly run: take in newly shipped lines and refresh the traffic ranking."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdnlens.functions.text import one_of
from cdnlens.operators.ranking import top_k_per_group
from cdnlens.operators.rawlog import DEFAULT_TZ
from cdnlens.plans.log_jobs import RAW_TOKENS_CTE, accepted_raw_records, ship_day
from cdnlens.schemas import ACCESS_LOG_COLUMNS, ACCESS_LOG_SCHEMA
from cdnlens.sources.tables import read_table
from cdnlens.sources.workspace import scratch_path

TABLE_SCHEMA = T.StructType([*ACCESS_LOG_SCHEMA.fields, T.StructField("ship_day", T.StringType())])
RANKING_SCHEMA = "day string, rank int, url string, times bigint, traffics bigint"


def _replace_parts(df: DataFrame, path: str, *parts: str) -> None:
    """Write ``df`` over those folders of the table at ``path`` that it has rows for."""
    writer = df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    writer.partitionBy(*parts).parquet(path)


def take_in_batch(
    spark: SparkSession, lines: DataFrame, root: str, k: int = 20, tz: str = DEFAULT_TZ
) -> None:
    """Bring the tables under ``root`` up to date with the lines of whole shipping days.

    ``access/`` is stored by day of the line's own time and by shipping day, so
    a batch replaces what it brought before and nothing else. ``rejects/`` keeps
    rejected lines with a reason. ``ranking/`` is renewed for the days that the
    batch has lines for. Running a batch again changes nothing.
    """
    shipped = lines.select("file", "line_no", "value").distinct()
    records, _ = accepted_raw_records(shipped, "quarantine", tz, [*ACCESS_LOG_COLUMNS, "file"])
    # Copies of rejected lines go after the check, so that few lines are shuffled.
    rejects = accepted_raw_records(lines, "quarantine", tz)[1].distinct()
    records = records.withColumn("ship_day", ship_day()).drop("file")
    _replace_parts(records.hint("rebalance", "day", "ship_day"), f"{root}/access", "day", "ship_day")
    _replace_parts(rejects.withColumn("ship_day", ship_day()), f"{root}/rejects", "ship_day")

    access = spark.read.schema(TABLE_SCHEMA).parquet(f"{root}/access")
    # A few shipping days and the days of their lines: short lists of names.
    batch = [r[0] for r in lines.select(ship_day()).distinct().collect()]
    came = access.where(one_of("ship_day", batch)).select("day").distinct()
    touched = access.where(one_of("day", [r["day"] for r in came.collect()]))
    urls = touched.groupBy("day", "url").agg(
        F.count(F.lit(1)).alias("times"), F.sum("size").alias("traffics")
    )
    ranked = top_k_per_group(urls, ["day"], [F.col("traffics").desc(), F.col("url")], k)
    _replace_parts(ranked.select("rank", "url", "times", "traffics", "day"), f"{root}/ranking", "day")


def nightly_traffic_run(
    spark: SparkSession, data_dir: str, root: str | None = None, k: int = 20
) -> DataFrame:
    """Take in ``edge_log_lines`` one shipping day after the other.

    Returns the stored ranking: the ``k`` URLs with the most bytes of every day.
    """
    root = root or scratch_path(spark, "nightly")
    lines = read_table(spark, data_dir, "edge_log_lines").withColumn("ship_day", ship_day())
    # Laid out by shipping day first, so that each night reads its own lines only.
    shipped = f"{root}/shipped"
    _replace_parts(lines.hint("rebalance", "ship_day"), shipped, "ship_day")
    by_day = spark.read.schema(lines.schema).parquet(shipped)
    days = [r["ship_day"] for r in by_day.select("ship_day").distinct().collect()]
    for day in sorted(days, key=lambda d: d or ""):
        take_in_batch(spark, by_day.where(F.col("ship_day").eqNullSafe(F.lit(day))), root, k)
    if not days:
        return spark.createDataFrame([], RANKING_SCHEMA)
    return spark.read.schema(RANKING_SCHEMA).parquet(f"{root}/ranking").select(
        "day", "rank", "url", "times", "traffics"
    )


NIGHTLY_TRAFFIC_RUN_SQL = "WITH " + RAW_TOKENS_CTE + r""",
shipped AS (
  SELECT DISTINCT file, line_no, replace(substr(wall, 1, 10), '-', '') AS day, t[7] AS url,
         CAST(t[10] AS BIGINT) AS size
  FROM pr WHERE ints_ok),
urls AS (SELECT day, url, count(*) AS times, sum(size) AS traffics FROM shipped GROUP BY day, url)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY traffics DESC, url) AS INTEGER) AS rank,
       url, times, CAST(traffics AS BIGINT) AS traffics
FROM urls QUALIFY rank <= 20
"""
