"""Continuous ingestion and running reports over shipped log lines.

Sources are folders that receive Parquet files of shipped lines
(``file, line_no, value``); each run picks up the files not yet processed.
Every query keeps its progress in a checkpoint folder, so a stopped job
resumes where it stopped, and writes through Spark's file sink, whose commit
log makes each micro-batch land exactly once. Rejected lines go to a second
query on the same source with its own checkpoint, so both outputs are
exactly-once as well.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cdnlens.functions.logtime import offset_millis, wall_clock_text
from cdnlens.plans.log_jobs import (
    DEFAULT_TZ,
    INGEST_RAW_LOGS_DIRECT_SQL,
    PARSE_LOG_RECORDS_SQL,
    accepted_fused_records,
    accepted_raw_records,
)
from cdnlens.schemas import ACCESS_LOG_COLUMNS, ACCESS_LOG_SCHEMA, SHIPPED_LINES_SCHEMA
from cdnlens.operators import rawlog as RL
from cdnlens.operators.layout import bounded_day_layout
from cdnlens.sources.tables import table_path
from cdnlens.sources.workspace import scratch_path


def shipped_line_stream(
    spark: SparkSession,
    source: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of shipped lines from the Parquet files arriving in ``source``.

    The schema is declared, so no file is read to infer it. ``file_pattern``
    restricts the files picked up (a glob on the file name).
    """
    reader = spark.readStream.schema(SHIPPED_LINES_SCHEMA)
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(source)


def text_line_stream(
    spark: SparkSession,
    source: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of lines from the text log files arriving in ``source``.

    ``file`` is the path of the file each line came from; the line number is
    not known for text and is null.
    """
    reader = spark.readStream.format("text")
    if file_pattern:
        reader = reader.option("pathGlobFilter", file_pattern)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(source).select(
        F.col("_metadata.file_path").alias("file"),
        F.lit(None).cast("bigint").alias("line_no"),
        "value",
    )


def _line_stream(spark, source, source_format, file_pattern, max_files_per_trigger) -> DataFrame:
    if source_format == "parquet":
        return shipped_line_stream(spark, source, file_pattern, max_files_per_trigger)
    if source_format == "text":
        return text_line_stream(spark, source, file_pattern, max_files_per_trigger)
    raise ValueError("source_format must be 'parquet' or 'text'")


def _start(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(processingTime="1 minute").start()


def start_table_ingest(
    records: DataFrame,
    rejects: DataFrame,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
    max_files_per_day: int = 4,
) -> list[StreamingQuery]:
    """Append ``records`` to a day-partitioned Parquet table and ``rejects`` to
    a quarantine folder, each query with its own checkpoint. A batch adds at
    most ``max_files_per_day`` files to a day."""
    table_writer = (
        bounded_day_layout(records.select(*ACCESS_LOG_COLUMNS), max_files_per_day)
        .writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/table")
        .option("path", table_path)
        .partitionBy("day")
    )
    quarantine_writer = (
        rejects.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", f"{checkpoint_dir}/quarantine")
        .option("path", quarantine_path)
    )
    return [_start(table_writer, available_now), _start(quarantine_writer, available_now)]


def _await(queries: list[StreamingQuery]) -> None:
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def ingest_raw_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    file_pattern: str | None = None,
    tz: str = DEFAULT_TZ,
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """Ingest every raw-line file in ``source`` not yet processed, then stop.

    Accepted lines go to the day of their own time however late they arrive;
    rejected lines (too few tokens, bad integers) go to the quarantine with
    their reason. Run it again after new files arrive, or after a failure:
    the checkpoint resumes from the last committed batch. ``source_format``
    is ``parquet`` for files of shipped lines or ``text`` for the log files
    themselves. Returns the table.
    """
    stream = _line_stream(spark, source, source_format, file_pattern, max_files_per_trigger)
    records, rejects = accepted_raw_records(stream, "quarantine", tz)
    _await(start_table_ingest(records, rejects, table_path, quarantine_path, checkpoint_dir))
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(table_path).select(*ACCESS_LOG_COLUMNS)


def ingest_fused_stream(
    spark: SparkSession,
    source: str,
    table_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    file_pattern: str | None = None,
    max_files_per_trigger: int | None = None,
    source_format: str = "parquet",
) -> DataFrame:
    """As :func:`ingest_raw_stream` for staged comma-separated lines."""
    stream = _line_stream(spark, source, source_format, file_pattern, max_files_per_trigger)
    records, rejects = accepted_fused_records(stream, "quarantine")
    _await(start_table_ingest(records, rejects, table_path, quarantine_path, checkpoint_dir))
    return spark.read.schema(ACCESS_LOG_SCHEMA).parquet(table_path).select(*ACCESS_LOG_COLUMNS)


# --- running totals --------------------------------------------------------------

_UPDATES_SCHEMA = "day string, url string, times bigint, traffics bigint, batch_id bigint"


def _publish_updates(updates_path: str):
    def publish(batch: DataFrame, batch_id: int) -> None:
        # Rewriting the batch's own folder makes a replayed batch idempotent.
        batch.write.mode("overwrite").parquet(f"{updates_path}/batch_id={batch_id}")

    return publish


def current_url_totals(spark: SparkSession, updates_path: str) -> DataFrame:
    """The latest published totals of each (day, url)."""
    updates = spark.read.schema(_UPDATES_SCHEMA).parquet(updates_path)
    latest = updates.groupBy("day", "url").agg(
        F.max_by(F.struct("times", "traffics"), "batch_id").alias("t")
    )
    return latest.select("day", "url", "t.times", "t.traffics")


def run_daily_url_totals(
    spark: SparkSession,
    source: str,
    updates_path: str,
    checkpoint_dir: str,
    file_pattern: str | None = None,
    tz: str = DEFAULT_TZ,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Keep per-day, per-URL request and byte totals over the raw-line stream.

    The running totals live in the query's state store (kept in the
    checkpoint across restarts). Each micro-batch publishes the (day, url)
    rows it changed under ``updates_path/batch_id=N``; late lines count
    toward their own day whenever they arrive. Returns the current totals.
    """
    stream = shipped_line_stream(spark, source, file_pattern, max_files_per_trigger)
    records, _ = accepted_raw_records(stream, "quarantine", tz)
    totals = records.groupBy("day", "url").agg(
        F.count(F.lit(1)).alias("times"), F.sum("size").alias("traffics")
    )
    writer = (
        totals.writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint_dir)
        .foreachBatch(_publish_updates(updates_path))
    )
    _await([_start(writer, True)])
    return current_url_totals(spark, updates_path)


def run_hourly_traffic(
    spark: SparkSession,
    source: str,
    output_path: str,
    checkpoint_dir: str,
    lateness: str = "2 hours",
    file_pattern: str | None = None,
    tz: str = DEFAULT_TZ,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Hourly requests and bytes by event time, each hour closed after ``lateness``.

    Lines whose time is unreadable are left out. The watermark trails the
    latest event time by ``lateness``; an hour is written once the watermark
    passes its end, and lines arriving for an hour already closed are
    dropped, which keeps the state bounded. Spark holds arriving lines to the
    watermark of the previous micro-batch, so a line can still count while
    the batch that closes its hour is running. Columns: ``hour_start`` (text at
    ``tz``), ``day``, ``hour``, ``requests``, ``bytes``.
    """
    stream = shipped_line_stream(spark, source, file_pattern, max_files_per_trigger)
    parsed = RL.parse_raw_lines(stream, tz, ["epoch_ms", "size", "reason"])
    timed = parsed.where(F.col("reason").isNull()).select(
        F.timestamp_millis("epoch_ms").alias("event_time"), "size"
    )
    hourly = (
        timed.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", "1 hour", startTime=_hour_alignment(tz)).alias("w"))
        .agg(F.count(F.lit(1)).alias("requests"), F.coalesce(F.sum("size"), F.lit(0)).alias("bytes"))
    )
    start_text = wall_clock_text(F.unix_millis(F.col("w.start")), tz)
    out = hourly.select(
        start_text.alias("hour_start"),
        F.translate(F.substring(start_text, 1, 10), "-", "").alias("day"),
        F.substring(start_text, 12, 2).cast("int").alias("hour"),
        "requests",
        "bytes",
    )
    writer = (
        out.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_dir)
        .option("path", output_path)
    )
    _await([_start(writer, True)])
    return spark.read.schema(HOURLY_SCHEMA).parquet(output_path)


def _hour_alignment(tz: str) -> str:
    """Window start offset so that windows cover whole hours of the zone ``tz``."""
    minutes = (offset_millis(tz) // 60000) % 60
    return f"{minutes} minutes"


HOURLY_SCHEMA = "hour_start string, day string, hour int, requests bigint, bytes bigint"


# --- jobs over a data folder --------------------------------------------------------


def table_stream_source(spark: SparkSession, data_dir: str, name: str) -> tuple[str, str | None]:
    """Folder and file-name filter that stream the named table of a data folder.

    A table kept as one Parquet file is streamed from the data folder with a
    filter on its file name; a table kept as a folder of part files is
    streamed from that folder. Spark's own listing of the table tells which.
    """
    path = table_path(data_dir, name)
    files = spark.read.parquet(path).inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + path.rstrip("/").split("/")[-1]):
        return data_dir, path.rstrip("/").split("/")[-1]
    return path, None


def _workspace(spark: SparkSession, work_dir: str | None, label: str) -> str:
    return (work_dir or scratch_path(spark, label)).rstrip("/")


def streaming_raw_log_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream ``edge_log_lines`` of a data folder into ``work_dir/table``."""
    w = _workspace(spark, work_dir, "stream-raw")
    source, pattern = table_stream_source(spark, data_dir, "edge_log_lines")
    return ingest_raw_stream(
        spark, source, f"{w}/table", f"{w}/quarantine", f"{w}/checkpoints", file_pattern=pattern
    )


def streaming_fused_ingest(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Stream ``fused_lines`` of a data folder into ``work_dir/table``."""
    w = _workspace(spark, work_dir, "stream-fused")
    source, pattern = table_stream_source(spark, data_dir, "fused_lines")
    return ingest_fused_stream(
        spark, source, f"{w}/table", f"{w}/quarantine", f"{w}/checkpoints", file_pattern=pattern
    )


def streaming_daily_url_traffic(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Running (day, url) totals over ``edge_log_lines`` of a data folder."""
    w = _workspace(spark, work_dir, "stream-url-totals")
    source, pattern = table_stream_source(spark, data_dir, "edge_log_lines")
    return run_daily_url_totals(
        spark, source, f"{w}/updates", f"{w}/checkpoint", file_pattern=pattern
    )


def streaming_hourly_traffic_windowed(
    spark: SparkSession, data_dir: str, work_dir: str | None = None, lateness: str = "2 hours"
) -> DataFrame:
    """Closed hourly windows over ``edge_log_lines`` of a data folder."""
    w = _workspace(spark, work_dir, "stream-hourly")
    source, pattern = table_stream_source(spark, data_dir, "edge_log_lines")
    return run_hourly_traffic(
        spark, source, f"{w}/hours", f"{w}/checkpoint", lateness, file_pattern=pattern
    )


# --- the same final results in SQL, over tables named like the data files -------

STREAMING_RAW_LOG_INGEST_SQL = INGEST_RAW_LOGS_DIRECT_SQL
STREAMING_FUSED_INGEST_SQL = PARSE_LOG_RECORDS_SQL
STREAMING_DAILY_URL_TRAFFIC_SQL = (
    "WITH direct AS (" + INGEST_RAW_LOGS_DIRECT_SQL + ")\n"
    "SELECT day, url, count(*) AS times, CAST(sum(size) AS BIGINT) AS traffics\n"
    "FROM direct GROUP BY day, url"
)
