"""Jobs that store, rewrite and merge tables.

Targets are caller-given folders; without one a fresh folder under the
session's shared checkpoint folder is used. Writers replace only what their
job is about: a whole table, chosen day folders, or one shipping day.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdnlens.functions.text import one_of
from cdnlens.plans.log_jobs import accepted_fused_records, ship_day
from cdnlens.schemas import ACCESS_LOG_COLUMNS, SHIPPED_LINES_SCHEMA
from cdnlens.sources.files import replace_folder, scan_day_partitions, write_day_partitions, write_json_append
from cdnlens.sources.tables import read_table, table_path
from cdnlens.sources.workspace import scratch_path

DEFAULT_REPROCESS_DAYS = ("20250305", "20250306")


def store_and_reload_by_day(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Store ``access_log`` with one folder per day and read it back whole.

    The read uses a declared schema, so ``day`` stays text (``'20250307'``)
    and the columns come back in the stored order, with no session setting
    changed.
    """
    target = target or scratch_path(spark, "access-by-day")
    access = scan_day_partitions(spark, table_path(data_dir, "access_log"))
    write_day_partitions(access, target)
    return scan_day_partitions(spark, target)


def compact_day_files(
    spark: SparkSession, table_path: str, target: str, max_files_per_day: int = 10
) -> DataFrame:
    """Rewrite a day-partitioned table into ``target`` with few, large files.

    Each day is spread over at most ``max_files_per_day`` writer tasks (a
    heavy day still over several), so it ends with at most that many files.
    The rows are unchanged. The new copy is written beside the target, under a
    hidden name, and takes its place with one folder rename, so readers see the
    old table, for a moment none, or the whole new one. Object stores do not
    rename folders in one step. A table that was at ``target`` before stays
    beside it under a hidden name. Returns the compacted table.
    """
    stored = scan_day_partitions(spark, table_path)
    folder, _, name = target.rstrip("/").rpartition("/")
    hidden = f"{folder}/.{name}-{uuid.uuid4().hex[:12]}"
    write_day_partitions(stored, hidden, max_files_per_day=max_files_per_day)
    replace_folder(spark, hidden, target)
    return scan_day_partitions(spark, target)


def reprocess_days(
    spark: SparkSession,
    table_path: str,
    new_records: DataFrame,
    days: Iterable[str],
    max_files_per_day: int | None = None,
) -> DataFrame:
    """Replace the folders of ``days`` in a stored table with ``new_records``.

    Only the chosen days change: days with new rows are replaced through a
    dynamic partition overwrite, chosen days without new rows are emptied,
    and every other day folder is left untouched. Running it again gives the
    same table. Returns the table as read afterwards.
    """
    days = sorted(set(days))
    fresh = new_records.where(F.col("day").isin(days)).select(*ACCESS_LOG_COLUMNS)
    write_day_partitions(
        fresh,
        table_path,
        max_files_per_day=max_files_per_day,
        partition_overwrite="dynamic",
    )
    # The days that received rows: at most len(days) values reach the driver.
    present = {r["day"] for r in fresh.select("day").distinct().collect()}
    row_schema = T.StructType(
        [f for f in scan_day_partitions(spark, table_path).schema.fields if f.name != "day"]
    )
    for day in days:
        if day not in present:
            empty = spark.createDataFrame([], row_schema)
            empty.write.mode("overwrite").parquet(f"{table_path.rstrip('/')}/day={day}")
    return scan_day_partitions(spark, table_path)


def reprocess_days_from_lines(
    spark: SparkSession,
    table_path: str,
    fused_lines: DataFrame,
    days: Iterable[str] = DEFAULT_REPROCESS_DAYS,
) -> DataFrame:
    """Rebuild ``days`` of the stored table from new comma-separated lines,
    parsed as the table build parses them (malformed lines left out)."""
    records, _ = accepted_fused_records(fused_lines, "quarantine")
    return reprocess_days(spark, table_path, records, days)


# --- merge shipped lines by key ----------------------------------------------

_MERGED_SCHEMA = T.StructType(
    SHIPPED_LINES_SCHEMA.fields + [T.StructField("ship_day", T.StringType())]
)


def _read_merged(spark: SparkSession, target: str) -> DataFrame | None:
    try:
        return spark.read.schema(_MERGED_SCHEMA).parquet(target)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def merge_shipped_batch(
    spark: SparkSession, target: str, batch: DataFrame, ship_days: Iterable[str] | None = None
) -> None:
    """Merge one batch of shipped lines into ``target`` keyed by (file, line_no).

    The target is stored by shipping day (taken from the file path), and a
    key's shipping day never changes, so a batch only rewrites the days it
    ships: existing rows of those days whose key is not in the batch are
    kept, and the batch's rows (one per key: copies of a shipped line are
    identical) are written over them. Only
    those day folders are read. Merging the same batch again gives the same
    target. ``ship_days`` names the batch's shipping days when the caller
    knows them, which saves a pass over the batch. Lines need their line
    number: the key is what makes a re-shipped line replace its earlier copy.
    """
    incoming = (
        batch.select("file", "line_no", "value")
        .distinct()
        .withColumn("ship_day", ship_day())
    )
    existing = _read_merged(spark, target)
    if existing is None:
        merged = incoming
    else:
        if ship_days is None:
            # The batch's shipping days: a handful of values reach the driver.
            ship_days = [r["ship_day"] for r in incoming.select("ship_day").distinct().collect()]
        days = list(ship_days)
        current = existing.where(one_of("ship_day", days))
        kept = current.join(incoming.select("file", "line_no"), ["file", "line_no"], "left_anti")
        # The target is read and rewritten: cut the lineage first so a retried
        # task never reads files the overwrite has replaced.
        cut = scratch_path(spark, "merged-days")
        kept.unionByName(incoming).write.parquet(cut)
        merged = spark.read.schema(_MERGED_SCHEMA).parquet(cut)
    (
        merged.select("file", "line_no", "value", "ship_day")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("ship_day")
        .parquet(target)
    )


def upsert_shipped_lines(
    spark: SparkSession, data_dir: str, target: str | None = None, work_dir: str | None = None
) -> DataFrame:
    """Merge ``edge_log_lines`` into a keyed table one shipping day at a time,
    in day order; returns ``file, line_no, value`` of the final target.

    Days that the target lacks have nothing to merge with and are written
    together in one pass. If it has others, those lines are laid out by
    shipping day first, so each batch reads only its own folder.
    """
    target = target or scratch_path(spark, "shipped-lines")
    batches = work_dir or scratch_path(spark, "shipped-batches")
    lines = read_table(spark, data_dir, "edge_log_lines").withColumn("ship_day", ship_day())
    existing = _read_merged(spark, target)
    known = []
    if existing is not None:
        known = [r["ship_day"] for r in existing.select("ship_day").distinct().collect()]
    fresh = lines.where(~one_of("ship_day", known))
    (
        fresh.select("file", "line_no", "value", "ship_day")
        .distinct()
        .hint("rebalance", "ship_day")
        .write.mode("append")
        .partitionBy("ship_day")
        .parquet(target)
    )
    if not known:
        return spark.read.schema(_MERGED_SCHEMA).parquet(target).select("file", "line_no", "value")
    (
        lines.where(one_of("ship_day", known))
        .hint("rebalance", "ship_day")
        .write.mode("errorifexists")
        .partitionBy("ship_day")
        .parquet(batches)
    )
    by_day = spark.read.schema(_MERGED_SCHEMA).parquet(batches)
    # One value per shipping day reaches the driver: the list of batches.
    days = [r["ship_day"] for r in by_day.select("ship_day").distinct().collect()]
    for day in sorted(days, key=lambda d: d or ""):
        batch = by_day.where(F.col("ship_day").eqNullSafe(F.lit(day)))
        merge_shipped_batch(spark, target, batch, [day])
    return spark.read.schema(_MERGED_SCHEMA).parquet(target).select("file", "line_no", "value")


# --- Parquet → JSON Lines export -----------------------------------------------

FAVORITES_SCHEMA = "name string, favorite_numbers array<int>"


def export_user_favorites(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Append each profile's name and favorite numbers to ``target`` as JSON
    Lines (null fields left out of the objects); returns what the target
    holds afterwards, read with the exported schema."""
    target = target or scratch_path(spark, "user-favorites")
    profiles = read_table(spark, data_dir, "user_profiles")
    write_json_append(profiles.select("name", "favorite_numbers"), target)
    return spark.read.schema(FAVORITES_SCHEMA).json(target)


# --- the same results in SQL, over tables named like the data files ------------

STORE_AND_RELOAD_BY_DAY_SQL = "SELECT * FROM access_log"

UPSERT_SHIPPED_LINES_SQL = """
SELECT file, line_no, any_value(value) AS value FROM edge_log_lines GROUP BY file, line_no
"""

EXPORT_USER_FAVORITES_SQL = "SELECT name, favorite_numbers FROM user_profiles"
