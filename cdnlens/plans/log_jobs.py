"""Log ingestion jobs: raw edge lines and staged comma-separated lines.

Two routes lead from raw lines to the typed, day-partitioned access table:

* **staged**: raw lines → comma-separated text folder → typed table. The text
  keeps the format's quirks (commas in URL or referer shift fields).
* **direct**: raw lines → typed table in one plan, URL, referer and user
  agent kept whole, one full write less.

Every job reads the named tables of a data folder. Jobs that write take
their target folders as arguments; without one they use fresh folders under
the session's shared checkpoint folder. ``on_error='fail'`` stops at the
first bad line, ``'quarantine'`` writes bad lines with their reason to a
side folder and goes on.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnlens.operators import fused as FU
from cdnlens.operators import rawlog as RL
from cdnlens.operators.reports import DEFAULT_DAY, top_urls_by_traffic_for_day
from cdnlens.operators.validation import check_on_error, fail_on_reason
from cdnlens.schemas import ACCESS_LOG_COLUMNS, REJECT_COLUMNS
from cdnlens.sources.files import scan_day_partitions, scan_text, write_day_partitions, write_text
from cdnlens.sources.tables import read_table
from cdnlens.sources.workspace import scratch_path

DEFAULT_TZ = RL.DEFAULT_TZ
DEFAULT_MAX_FILES_PER_DAY = 10


def _edge_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "edge_log_lines")


def _fused_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fused_lines")


# --- read-only views of the raw lines ----------------------------------------


def extract_log_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.extract_log_fields(_edge_lines(spark, data_dir))


def log_time_to_epoch(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.log_time_to_epoch(_edge_lines(spark, data_dir))


def normalize_log_time(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return RL.normalize_log_time(_edge_lines(spark, data_dir), tz)


def raw_line_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    return RL.raw_line_rejects(_edge_lines(spark, data_dir))


def dedupe_lines(lines: DataFrame) -> DataFrame:
    """One row per (file, line_no): re-shipped copies of a line are dropped.

    Copies of a shipped line are identical in every column, so removing
    whole-row repeats keeps one row per (file, line_no); as a hash aggregate
    keyed on the row, it removes copies inside each task before the shuffle.
    Equal text at different positions is kept. Lines without a number (read
    from plain text) cannot be told apart from their copies and all stay.
    """
    # An unnumbered line gets a position of its own below every line number.
    position = F.coalesce(F.col("line_no"), F.lit(-1) - F.monotonically_increasing_id())
    keyed = lines.withColumn("_position", position)
    return keyed.distinct().drop("_position")


def dedupe_shipped_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return dedupe_lines(_edge_lines(spark, data_dir)).select("file", "line_no", "value")


def ship_day(file_col: str = "file"):
    """The ``yyyyMMdd`` folder of a shipped file path ``pop/yyyyMMdd/…``."""
    return F.get(F.split(F.col(file_col), "/"), 1)


def late_lines(lines: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``ship_day, event_day, late, lines`` over distinct accepted raw lines.

    Only the two keys and the two days cross the shuffle that removes
    re-shipped copies; the line text is dropped before it.
    """
    accepted = RL.accepted_line_days(lines, tz)
    keyed = accepted.select(
        "file", "line_no", ship_day().alias("ship_day"), F.col("day").alias("event_day")
    )
    distinct = dedupe_lines(keyed)
    return (
        distinct.groupBy("ship_day", "event_day")
        .agg(F.count(F.lit(1)).alias("lines"))
        .select(
            "ship_day",
            "event_day",
            (F.col("event_day") < F.col("ship_day")).alias("late"),
            "lines",
        )
    )


def late_lines_by_day(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return late_lines(_edge_lines(spark, data_dir), tz)


def distinct_requests(
    lines: DataFrame, columns: Sequence[str], outputs: Sequence[Column], tz: str = DEFAULT_TZ
) -> DataFrame:
    """``outputs`` of every accepted raw line with a readable time, each shipped line once.

    ``columns`` names the parsed fields that the outputs use. Only the line's
    key and the outputs cross the shuffle that removes re-shipped copies.
    """
    wanted = dict.fromkeys(["file", "line_no", *columns, "reason"])
    parsed = RL.parse_raw_lines(lines, tz, list(wanted)).where("reason is null")
    return dedupe_lines(parsed.select("file", "line_no", *outputs))


def edge_pop(file_col: str = "file"):
    """The edge point of presence that shipped a file: its first path segment."""
    return F.get(F.split(F.col(file_col), "/"), 0)


def pop_traffic(lines: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``pop, day, requests, bytes, hits, hit_ratio`` per edge and event day.

    Each shipped line counts once: re-shipped copies (same file and line
    number) are dropped after parsing, when only the few columns the report
    needs cross the shuffle. The day is that of the line's own time.
    """
    records, _ = accepted_raw_records(
        lines, "quarantine", tz, ["file", "line_no", "day", "hit", "size"]
    )
    distinct = dedupe_lines(records)
    is_hit = F.col("hit") == F.lit("HIT")
    return (
        distinct.groupBy(edge_pop().alias("pop"), "day")
        .agg(
            F.count(F.lit(1)).alias("requests"),
            F.coalesce(F.sum("size"), F.lit(0).cast("bigint")).alias("bytes"),
            F.count(F.when(is_hit, F.lit(1))).alias("hits"),
        )
        .withColumn("hit_ratio", F.col("hits") / F.col("requests"))
    )


def pop_daily_traffic(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    return pop_traffic(_edge_lines(spark, data_dir), tz)


# --- direct route -------------------------------------------------------------


def accepted_raw_records(
    lines: DataFrame,
    on_error: str = "quarantine",
    tz: str = DEFAULT_TZ,
    columns: Sequence[str] = tuple(ACCESS_LOG_COLUMNS),
):
    """Typed access records from raw lines, and the rejected lines.

    Returns ``(records, rejects)``; ``rejects`` is None with ``on_error='fail'``,
    in which case reading ``records`` stops at the first rejected line.
    Lines with an unreadable time are kept (time at the epoch). ``columns``
    picks the record columns, so a report computes and reads only what it
    uses. The rejects
    plan only splits and checks the integers, so writing both outputs costs
    one full parse and one light pass.
    """
    check_on_error(on_error)
    parsed = RL.parse_raw_lines(lines, tz, [*columns, "reason"])
    fatal = F.col("reason").isNotNull() & RL.is_fatal_raw_reason(F.col("reason"))
    if on_error == "fail":
        checked = fail_on_reason(parsed, F.when(fatal, F.col("reason")), "raw log line")
        return checked.select(*columns), None
    records = parsed.where(~fatal | F.col("reason").isNull()).select(*columns)
    return records, RL.fatal_raw_lines(lines).select(*REJECT_COLUMNS)


def parse_raw_logs(spark: SparkSession, data_dir: str, tz: str = DEFAULT_TZ) -> DataFrame:
    """Accepted raw lines as typed records, without writing anything."""
    records, _ = accepted_raw_records(_edge_lines(spark, data_dir), "quarantine", tz)
    return records


def write_raw_lines_as_table(
    lines: DataFrame,
    target: str,
    quarantine: str | None,
    on_error: str = "quarantine",
    tz: str = DEFAULT_TZ,
    max_files_per_day: int | None = None,
) -> None:
    """Raw lines → day-partitioned access table at ``target`` (replaced)."""
    records, rejects = accepted_raw_records(lines, on_error, tz)
    write_day_partitions(records, target, max_files_per_day=max_files_per_day)
    if rejects is not None and quarantine is not None:
        rejects.write.mode("overwrite").parquet(quarantine)


def ingest_raw_logs_direct(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    quarantine: str | None = None,
    on_error: str = "quarantine",
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Raw edge lines straight to the typed table; returns the stored rows."""
    target = target or scratch_path(spark, "access-direct")
    quarantine = quarantine or scratch_path(spark, "access-direct-rejects")
    write_raw_lines_as_table(_edge_lines(spark, data_dir), target, quarantine, on_error, tz)
    return scan_day_partitions(spark, target)


def raw_logs_to_daily_traffic(
    spark: SparkSession,
    data_dir: str,
    day: str = DEFAULT_DAY,
    k: int = 20,
    table_path: str | None = None,
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """From raw lines to one day's ``k`` top URLs by bytes in one job.

    The day is the wall-clock day of each line's own time, not its file's.
    With ``table_path`` the parsed table is also stored by day and the
    report reads back only that day's folder; without it the whole chain is
    one lazy plan and nothing is written.
    """
    lines = _edge_lines(spark, data_dir)
    if table_path is not None:
        records, _ = accepted_raw_records(lines, "quarantine", tz)
        write_day_partitions(records, table_path)
        records = scan_day_partitions(spark, table_path)
    else:
        records, _ = accepted_raw_records(lines, "quarantine", tz, ["day", "url", "size"])
    return top_urls_by_traffic_for_day(records, day, k)


# --- staged route -------------------------------------------------------------


def write_staged_text(
    lines: DataFrame,
    target: str,
    quarantine: str | None,
    on_error: str = "quarantine",
    tz: str = DEFAULT_TZ,
) -> None:
    """Raw lines → comma-separated text folder (refuses an existing target)."""
    check_on_error(on_error)
    staged = RL.normalize_log_lines(lines, tz)
    if on_error == "fail":
        staged = fail_on_reason(staged, F.col("reason"), "raw log line")
        write_text(staged, target)
        return
    write_text(staged.where(F.col("reason").isNull()), target)
    if quarantine is not None:
        RL.short_raw_lines(lines).write.mode("overwrite").parquet(quarantine)


def normalize_log_lines(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    quarantine: str | None = None,
    on_error: str = "quarantine",
    tz: str = DEFAULT_TZ,
) -> DataFrame:
    """Write the staged text folder; return ``file, line_no, value`` of each
    staged line (the text files themselves hold only ``value``)."""
    target = target or scratch_path(spark, "staged-text")
    quarantine = quarantine or scratch_path(spark, "staged-text-rejects")
    lines = _edge_lines(spark, data_dir)
    write_staged_text(lines, target, quarantine, on_error, tz)
    staged = RL.normalize_log_lines(lines, tz)
    return staged.where(F.col("reason").isNull()).select("file", "line_no", "value")


def accepted_fused_records(lines: DataFrame, on_error: str = "quarantine"):
    """Typed records from staged lines, and the malformed lines.

    Lines flagged only ``extra_fields`` are accepted, their extra fields
    ignored. Returns ``(records, rejects)`` as :func:`accepted_raw_records`.
    """
    check_on_error(on_error)
    parsed = FU.parse_fused_lines(lines, [*ACCESS_LOG_COLUMNS, "reason"])
    fatal = F.col("reason").isNotNull() & FU.is_fatal_fused_reason(F.col("reason"))
    if on_error == "fail":
        checked = fail_on_reason(parsed, F.when(fatal, F.col("reason")), "staged log line")
        return checked.select(*ACCESS_LOG_COLUMNS), None
    records = parsed.where(~fatal | F.col("reason").isNull()).select(*ACCESS_LOG_COLUMNS)
    return records, FU.fatal_fused_lines(lines).select(*REJECT_COLUMNS)


def parse_log_records(spark: SparkSession, data_dir: str) -> DataFrame:
    records, _ = accepted_fused_records(_fused_lines(spark, data_dir), "quarantine")
    return records


def flag_malformed_records(spark: SparkSession, data_dir: str) -> DataFrame:
    return FU.flag_malformed_records(_fused_lines(spark, data_dir))


def write_fused_lines_as_table(
    lines: DataFrame,
    target: str,
    quarantine: str | None,
    on_error: str = "quarantine",
    max_files_per_day: int | None = DEFAULT_MAX_FILES_PER_DAY,
) -> None:
    """Staged lines → day-partitioned access table at ``target`` (replaced)."""
    records, rejects = accepted_fused_records(lines, on_error)
    write_day_partitions(records, target, max_files_per_day=max_files_per_day)
    if rejects is not None and quarantine is not None:
        rejects.write.mode("overwrite").parquet(quarantine)


def text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Lines of a text folder as ``file, line_no, value`` (line number unknown)."""
    return scan_text(spark, path).select(
        F.col("_metadata.file_path").alias("file"),
        F.lit(None).cast("bigint").alias("line_no"),
        "value",
    )


def build_log_table(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    quarantine: str | None = None,
    on_error: str = "quarantine",
    max_files_per_day: int = DEFAULT_MAX_FILES_PER_DAY,
) -> DataFrame:
    """Staged lines → typed table partitioned by day; returns the stored rows."""
    target = target or scratch_path(spark, "access-table")
    quarantine = quarantine or scratch_path(spark, "access-table-rejects")
    write_fused_lines_as_table(
        _fused_lines(spark, data_dir), target, quarantine, on_error, max_files_per_day
    )
    return scan_day_partitions(spark, target)


def staged_log_ingest(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    tz: str = DEFAULT_TZ,
    max_files_per_day: int = DEFAULT_MAX_FILES_PER_DAY,
) -> DataFrame:
    """Both stored stages in turn: raw → text folder → typed table.

    ``work_dir`` receives ``text/``, ``text_rejects/``, ``table/`` and
    ``table_rejects/``. Returns the stored table.
    """
    work_dir = (work_dir or scratch_path(spark, "staged-ingest")).rstrip("/")
    write_staged_text(
        _edge_lines(spark, data_dir), f"{work_dir}/text", f"{work_dir}/text_rejects", "quarantine", tz
    )
    write_fused_lines_as_table(
        text_lines(spark, f"{work_dir}/text"),
        f"{work_dir}/table",
        f"{work_dir}/table_rejects",
        "quarantine",
        max_files_per_day,
    )
    return scan_day_partitions(spark, f"{work_dir}/table")


def restore_comma_fields(
    spark: SparkSession,
    data_dir: str,
    target: str | None = None,
    quarantine: str | None = None,
) -> DataFrame:
    """The typed table from staged lines, with commas in URLs and referers restored.

    Lines whose shifted fields cannot be told apart go to ``quarantine`` with
    the other malformed ones. Returns the stored rows.
    """
    target = target or scratch_path(spark, "restored-table")
    quarantine = quarantine or scratch_path(spark, "restored-table-rejects")
    lines = _fused_lines(spark, data_dir)
    fatal = F.coalesce(FU.is_fatal_fused_reason(F.col("reason")), F.lit(False))
    parsed = FU.parse_fused_lines(lines, [*ACCESS_LOG_COLUMNS, "reason"], FU.restored_fields)
    write_day_partitions(parsed.where(~fatal).select(*ACCESS_LOG_COLUMNS), target)
    flagged = FU.parse_fused_lines(lines, REJECT_COLUMNS, FU.restored_fields)
    flagged.where(fatal).write.mode("overwrite").parquet(quarantine)
    return scan_day_partitions(spark, target)


# --- the same results in SQL, over tables named like the data files ------------
# Tokens follow the split rules above; list positions are 1-based, so t[1] is
# token 0. The log time is cut from after the first "[" to before the last "]".

RAW_TOKENS_CTE = r"""
tok AS (
  SELECT file, line_no, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ' ') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ' '), ' ') END AS t
  FROM edge_log_lines),
tm AS (
  SELECT *, t[4] || ' ' || t[5] AS lt FROM tok WHERE len(t) >= 11),
br AS (
  SELECT *, instr(lt, '[') AS lb,
         CASE WHEN instr(reverse(lt), ']') > 0
              THEN length(lt) - instr(reverse(lt), ']') + 1 ELSE 0 END AS rb
  FROM tm),
ep AS (
  SELECT *,
    try_strptime(regexp_extract(CASE WHEN rb > lb THEN substr(lt, lb + 1, rb - lb - 1) ELSE '' END,
                                '^(\d{2}/[A-Za-z]{3}/\d{4}:\d{2}:\d{2}:\d{2} [+-]\d{4})', 1),
                 '%d/%b/%Y:%H:%M:%S %z') AS instant
  FROM br),
pr AS (
  SELECT *, coalesce(epoch_ms(instant), 0) AS epoch_ms,
         strftime(epoch_ms(coalesce(epoch_ms(instant), 0) + 28800000), '%Y-%m-%d %H:%M:%S') AS wall,
         regexp_full_match(t[3], '[+-]?[0-9]+') AND TRY_CAST(t[3] AS BIGINT) IS NOT NULL
           AND regexp_full_match(t[10], '[+-]?[0-9]+') AND TRY_CAST(t[10] AS BIGINT) IS NOT NULL
           AS ints_ok
  FROM ep)
"""

EXTRACT_LOG_FIELDS_SQL = "WITH " + RAW_TOKENS_CTE + r"""
SELECT file, line_no, t[1] AS ip, t[2] AS hit, t[3] AS response_time, lt AS log_time,
       replace(t[6], '"', '') AS method, t[7] AS url, replace(t[8], '"', '') AS protocol,
       t[9] AS status, t[10] AS size, replace(t[11], '"', '') AS referer,
       array_to_string(t[12:], ' ') AS ua
FROM pr
"""

LOG_TIME_TO_EPOCH_SQL = "WITH " + RAW_TOKENS_CTE + "SELECT file, line_no, epoch_ms FROM pr"

NORMALIZE_LOG_TIME_SQL = "WITH " + RAW_TOKENS_CTE + "SELECT file, line_no, wall AS time FROM pr"

RAW_LINE_REJECTS_SQL = "WITH " + RAW_TOKENS_CTE + r"""
SELECT file, line_no, value, 'too_few_tokens' AS reason FROM tok WHERE len(t) < 11
UNION ALL
SELECT file, line_no, value, CASE WHEN NOT ints_ok THEN 'bad_integer' ELSE 'bad_time' END
FROM pr WHERE NOT ints_ok OR instant IS NULL
"""

_STAGED_VALUE = r"""concat_ws(',', t[1], t[2], t[3], wall, replace(t[6], '"', ''), t[7],
  replace(t[8], '"', ''), t[9], t[10], replace(t[11], '"', ''),
  replace(array_to_string(t[12:], ' '), ',', ' ') || ')')"""

NORMALIZE_LOG_LINES_SQL = "WITH " + RAW_TOKENS_CTE + (
    "SELECT file, line_no, " + _STAGED_VALUE + " AS value FROM pr"
)

_DIRECT_RECORDS = r"""
SELECT t[1] AS ip, '-' AS city, t[2] AS hit, CAST(t[3] AS BIGINT) AS "responseTime",
       wall AS time, replace(substr(wall, 1, 10), '-', '') AS day,
       replace(t[6], '"', '') AS method, t[7] AS url, replace(t[8], '"', '') AS protocol,
       t[9] AS status, CAST(t[10] AS BIGINT) AS size, replace(t[11], '"', '') AS referer,
       regexp_replace(array_to_string(t[12:], ' '), '^"|"$', '', 'g') AS ua
FROM pr WHERE ints_ok
"""

INGEST_RAW_LOGS_DIRECT_SQL = "WITH " + RAW_TOKENS_CTE + _DIRECT_RECORDS

RAW_LOGS_TO_DAILY_TRAFFIC_SQL = "WITH " + RAW_TOKENS_CTE + ", direct AS (" + _DIRECT_RECORDS + r""")
SELECT day, url, CAST(sum(size) AS BIGINT) AS traffics FROM direct WHERE day = '20250307'
GROUP BY day, url ORDER BY traffics DESC NULLS LAST, url ASC NULLS FIRST LIMIT 20
"""

DEDUPE_SHIPPED_LINES_SQL = """
SELECT file, line_no, any_value(value) AS value FROM edge_log_lines GROUP BY file, line_no
"""

LATE_LINES_BY_DAY_SQL = "WITH " + RAW_TOKENS_CTE + ", direct AS (" + r"""
  SELECT DISTINCT file, line_no, split_part(file, '/', 2) AS ship_day,
         replace(substr(wall, 1, 10), '-', '') AS event_day
  FROM pr WHERE ints_ok)
SELECT ship_day, event_day, event_day < ship_day AS late, count(*) AS lines
FROM direct GROUP BY ship_day, event_day
"""

FUSED_FIELDS_CTE = r"""
fs AS (
  SELECT file, line_no, value,
         CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ',') , ',') END AS f
  FROM {source}),
fr AS (
  SELECT *, CASE
    WHEN len(f) < 11 THEN 'too_few_fields'
    WHEN NOT (regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
          AND regexp_full_match(f[9], '[+-]?[0-9]+') AND TRY_CAST(f[9] AS BIGINT) IS NOT NULL)
      THEN 'bad_integer'
    WHEN length(f[4]) < 10 THEN 'short_time'
    WHEN len(f) > 11 THEN 'extra_fields' END AS reason
  FROM fs)
"""

FUSED_RECORDS_SELECT = r"""
SELECT f[1] AS ip, '-' AS city, f[2] AS hit, CAST(f[3] AS BIGINT) AS "responseTime",
       f[4] AS time, replace(substr(f[4], 1, 10), '-', '') AS day, f[5] AS method, f[6] AS url,
       f[7] AS protocol, f[8] AS status, CAST(f[9] AS BIGINT) AS size, f[10] AS referer,
       f[11] AS ua
FROM fr WHERE reason IS NULL OR reason = 'extra_fields'
"""

PARSE_LOG_RECORDS_SQL = "WITH " + FUSED_FIELDS_CTE.format(source="fused_lines") + FUSED_RECORDS_SELECT

FLAG_MALFORMED_RECORDS_SQL = "WITH " + FUSED_FIELDS_CTE.format(source="fused_lines") + """
SELECT file, line_no, value, reason FROM fr WHERE reason IS NOT NULL
"""

RESTORE_COMMA_FIELDS_SQL = "WITH " + FUSED_FIELDS_CTE.format(source="fused_lines") + r""",
placed AS (
  SELECT *, CASE WHEN len(f) > 11 THEN list_filter(range(7, len(f) - 3), lambda p:
      starts_with(f[p], 'HTTP/') AND regexp_full_match(f[p + 1], '[0-9]{3}')
      AND regexp_full_match(f[p + 2], '[+-]?[0-9]+') AND TRY_CAST(f[p + 2] AS BIGINT) IS NOT NULL)[1]
    ELSE 7 END AS p
  FROM fs)
SELECT f[1] AS ip, '-' AS city, f[2] AS hit, CAST(f[3] AS BIGINT) AS "responseTime",
       f[4] AS time, replace(substr(f[4], 1, 10), '-', '') AS day, f[5] AS method,
       array_to_string(f[6:p - 1], ',') AS url, f[p] AS protocol, f[p + 1] AS status,
       CAST(f[p + 2] AS BIGINT) AS size, array_to_string(f[p + 3:len(f) - 1], ',') AS referer,
       f[len(f)] AS ua
FROM placed
WHERE p IS NOT NULL AND len(f) >= 11 AND length(f[4]) >= 10
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS BIGINT) IS NOT NULL
  AND regexp_full_match(f[p + 2], '[+-]?[0-9]+') AND TRY_CAST(f[p + 2] AS BIGINT) IS NOT NULL
"""

STAGED_LOG_INGEST_SQL = "WITH " + RAW_TOKENS_CTE + (
    ", staged AS (SELECT file, line_no, " + _STAGED_VALUE + " AS value FROM pr), "
) + FUSED_FIELDS_CTE.format(source="staged") + FUSED_RECORDS_SELECT

#: Each shipped line with a readable time once, as the table ``requests``.
DISTINCT_REQUESTS_CTE = RAW_TOKENS_CTE + r""",
requests AS (
  SELECT DISTINCT file, line_no, wall, epoch_ms, t[2] AS hit, t[7] AS url,
         CAST(t[10] AS BIGINT) AS size, replace(substr(wall, 1, 10), '-', '') AS day,
         epoch_ms // 1000 + 28800 AS second
  FROM pr WHERE ints_ok AND instant IS NOT NULL)
"""

POP_DAILY_TRAFFIC_SQL = "WITH " + RAW_TOKENS_CTE + r""",
direct AS (
  SELECT DISTINCT file, line_no, split_part(file, '/', 1) AS pop,
         replace(substr(wall, 1, 10), '-', '') AS day, t[2] AS hit, CAST(t[10] AS BIGINT) AS size
  FROM pr WHERE ints_ok)
SELECT pop, day, count(*) AS requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       count(*) FILTER (WHERE hit = 'HIT') AS hits,
       count(*) FILTER (WHERE hit = 'HIT') / count(*) AS hit_ratio
FROM direct GROUP BY pop, day
"""
