"""Jobs about where requests come from: busy address ranges, distinct clients of any period."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdnlens.operators import networks
from cdnlens.sources.files import scan_day_partitions, scan_parquet
from cdnlens.sources.tables import read_table, table_path
from cdnlens.sources.workspace import scratch_path


def busy_networks(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """Address ranges of any size that send a notable share of all requests in their own right."""
    return networks.busy_networks(read_table(spark, data_dir, "access_log"), percent)


def clients_over_any_period(
    spark: SparkSession, data_dir: str, summaries: str | None = None
) -> DataFrame:
    """Requests and distinct clients of every run of days.

    One small summary per day is stored in the folder ``summaries``; all
    periods are answered from there, without the log.
    """
    target = summaries or scratch_path(spark, "client-summaries")
    access = scan_day_partitions(spark, table_path(data_dir, "access_log"))
    networks.client_summaries(access).write.mode("overwrite").parquet(target)
    return networks.clients_of_all_periods(scan_parquet(spark, target))
