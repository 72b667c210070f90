"""Raw edge access-log lines → fields, times, staged text and typed records.

A raw line reads::

    ip hit responseTime [dd/MMM/yyyy:HH:mm:ss ±hhmm] "method url protocol" status size "referer" "user agent…"

It is split on single spaces (trailing empty tokens dropped), so token ``i``
is the i-th space-separated piece and a doubled space shifts the fields
after it. Every expression is a built-in Spark function: a line is split once
per projection and never leaves the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdnlens.functions.logtime import (
    day_key,
    log_time_epoch_ms,
    log_time_instant,
    log_time_is_readable,
    wall_clock_text,
)
from cdnlens.functions.text import is_int64_text, split_tokens, strip_double_quotes, strip_outer_quotes
from cdnlens.operators.layout import evaluate_once
from cdnlens.schemas import ACCESS_LOG_COLUMNS

MIN_TOKENS = 11
DEFAULT_TZ = "+08:00"

_T = "_tokens"


def _tok(i: int) -> Column:
    return F.get(F.col(_T), i)


def _log_time() -> Column:
    return F.concat(_tok(3), F.lit(" "), _tok(4))


def _agent_tokens() -> Column:
    """Tokens 11 onward joined with single spaces; empty when there are none."""
    rest = F.greatest(F.size(F.col(_T)) - MIN_TOKENS, F.lit(0))
    return F.array_join(F.slice(F.col(_T), MIN_TOKENS + 1, rest), " ")


def tokenize(lines: DataFrame, column: str = "value", fenced: bool = True) -> DataFrame:
    """Add the token array used by every other operator in this module.

    With ``fenced`` the array is computed once per line even when a filter
    on it follows directly; projections reuse it without a fence.
    """
    tokens = lines.withColumn(_T, split_tokens(F.col(column), " "))
    return evaluate_once(tokens) if fenced else tokens


def _enough_tokens() -> Column:
    return F.size(F.col(_T)) >= MIN_TOKENS


def extract_log_fields(lines: DataFrame) -> DataFrame:
    """Cut lines into their eleven text fields plus the user agent.

    Lines with fewer than 11 tokens give no row. Quotes are removed from
    method, protocol and referer; ``ua`` keeps its quotes and commas. Nothing
    is checked or converted.
    """
    t = tokenize(lines).where(_enough_tokens())
    return t.select(
        "file",
        "line_no",
        _tok(0).alias("ip"),
        _tok(1).alias("hit"),
        _tok(2).alias("response_time"),
        _log_time().alias("log_time"),
        strip_double_quotes(_tok(5)).alias("method"),
        _tok(6).alias("url"),
        strip_double_quotes(_tok(7)).alias("protocol"),
        _tok(8).alias("status"),
        _tok(9).alias("size"),
        strip_double_quotes(_tok(10)).alias("referer"),
        _agent_tokens().alias("ua"),
    )


def log_time_to_epoch(lines: DataFrame) -> DataFrame:
    """Epoch milliseconds of each line's log time, 0 when unreadable."""
    t = tokenize(lines).where(_enough_tokens())
    return t.select("file", "line_no", log_time_epoch_ms(_log_time()).alias("epoch_ms"))


def normalize_log_time(lines: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Each line's log time as ``yyyy-MM-dd HH:mm:ss`` at the offset ``tz``."""
    t = tokenize(lines).where(_enough_tokens())
    return t.select(
        "file", "line_no", wall_clock_text(log_time_epoch_ms(_log_time()), tz).alias("time")
    )


def raw_reject_reason(check_time: bool = True) -> Column:
    """First reason a tokenized raw line cannot become an access record.

    ``too_few_tokens`` and ``bad_integer`` reject the line; ``bad_time`` (an
    unreadable time, stored as the epoch) is a warning the line survives.
    """
    reason = F.when(~_enough_tokens(), F.lit("too_few_tokens")).when(
        ~(is_int64_text(_tok(2)) & is_int64_text(_tok(9))), F.lit("bad_integer")
    )
    if check_time:
        reason = reason.when(~log_time_is_readable(_log_time()), F.lit("bad_time"))
    return reason


def raw_line_rejects(lines: DataFrame) -> DataFrame:
    """Raw lines that cannot become clean access records, with the reason."""
    t = tokenize(lines, fenced=False)
    flagged = evaluate_once(t.select("file", "line_no", "value", raw_reject_reason().alias("reason")))
    return flagged.where(F.col("reason").isNotNull())


def _staged_value(tz: str) -> Column:
    time = wall_clock_text(log_time_epoch_ms(_log_time()), tz)
    ua = F.concat(F.translate(_agent_tokens(), ",", " "), F.lit(")"))
    return F.concat_ws(
        ",",
        _tok(0),
        _tok(1),
        _tok(2),
        time,
        strip_double_quotes(_tok(5)),
        _tok(6),
        strip_double_quotes(_tok(7)),
        _tok(8),
        _tok(9),
        strip_double_quotes(_tok(10)),
        ua,
    )


def normalize_log_lines(lines: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """Raw lines → the 11-field comma-separated staged text, with a reason.

    Returns ``file, line_no, value, raw, reason``: ``reason`` is
    ``too_few_tokens`` for a line that cannot be staged (its ``value`` is
    then null), and null otherwise. Integer fields are not checked here. The
    staged text keeps the quirks of the format: only the user agent loses
    its commas, keeps its quotes and gains a closing ``)``.
    """
    t = tokenize(lines, fenced=False)
    staged = t.select(
        "file",
        "line_no",
        F.when(_enough_tokens(), _staged_value(tz)).alias("value"),
        F.col("value").alias("raw"),
        F.when(~_enough_tokens(), F.lit("too_few_tokens")).alias("reason"),
    )
    return evaluate_once(staged)


RAW_RECORD_EXTRAS = ("file", "line_no", "value", "reason", "epoch_ms")


def parse_raw_lines(
    lines: DataFrame, tz: str = DEFAULT_TZ, columns: Sequence[str] | None = None
) -> DataFrame:
    """Raw lines → typed access records plus ``reason`` (direct route).

    URL, referer and user agent stay whole: there is no comma-separated text
    in between. The user agent loses only its outer quotes. An unreadable
    time becomes the epoch shown at ``tz`` (``1970-01-01 08:00:00`` at
    +08:00) and the line is kept, flagged ``bad_time``. By default returns
    the access columns followed by ``file``, ``line_no``, ``value``,
    ``reason`` and ``epoch_ms`` (the instant of the log time, 0 when
    unreadable); ``columns`` picks fewer, so only those are computed and
    only the input columns they need are read.
    """
    columns = list(columns) if columns is not None else [*ACCESS_LOG_COLUMNS, *RAW_RECORD_EXTRAS]
    t = tokenize(lines, fenced=False).withColumn("_instant", log_time_instant(_log_time()))
    epoch = F.coalesce(F.unix_millis("_instant"), F.lit(0).cast("bigint"))
    t = t.withColumn("_epoch", epoch)
    ok = _enough_tokens() & is_int64_text(_tok(2)) & is_int64_text(_tok(9))
    time = F.when(ok, wall_clock_text(F.col("_epoch"), tz))
    reason = (
        F.when(~_enough_tokens(), F.lit("too_few_tokens"))
        .when(~ok, F.lit("bad_integer"))
        .when(F.col("_instant").isNull(), F.lit("bad_time"))
    )
    exprs = {
        "ip": _tok(0),
        "city": F.lit("-"),
        "hit": _tok(1),
        "responseTime": F.when(ok, _tok(2).try_cast("bigint")),
        "time": time,
        "day": day_key(time),
        "method": strip_double_quotes(_tok(5)),
        "url": _tok(6),
        "protocol": strip_double_quotes(_tok(7)),
        "status": _tok(8),
        "size": F.when(ok, _tok(9).try_cast("bigint")),
        "referer": strip_double_quotes(_tok(10)),
        "ua": strip_outer_quotes(_agent_tokens()),
        "file": F.col("file"),
        "line_no": F.col("line_no"),
        "value": F.col("value"),
        "reason": reason,
        "epoch_ms": F.col("_epoch"),
    }
    return evaluate_once(t.select(*[exprs[c].alias(c) for c in columns]))


FATAL_RAW_REASONS = ("too_few_tokens", "bad_integer")


def short_raw_lines(lines: DataFrame) -> DataFrame:
    """Lines too short to stage (``too_few_tokens``), with their reason."""
    t = tokenize(lines)
    return t.where(~_enough_tokens()).select(
        "file", "line_no", "value", F.lit("too_few_tokens").alias("reason")
    )


def accepted_line_days(lines: DataFrame, tz: str = DEFAULT_TZ) -> DataFrame:
    """``file, line_no, day`` of each line the direct route accepts.

    Only what the day needs is computed: tokens, the two integer checks and
    the log time.
    """
    t = tokenize(lines, fenced=False)
    ok = _enough_tokens() & is_int64_text(_tok(2)) & is_int64_text(_tok(9))
    time = wall_clock_text(log_time_epoch_ms(_log_time()), tz)
    days = evaluate_once(
        t.select("file", "line_no", ok.alias("_ok"), F.when(ok, day_key(time)).alias("day"))
    )
    return days.where(F.col("_ok")).select("file", "line_no", "day")


def fatal_raw_lines(lines: DataFrame) -> DataFrame:
    """Lines the direct route rejects (``too_few_tokens``, ``bad_integer``),
    with their reason: a light pass that skips the time parse."""
    t = tokenize(lines, fenced=False)
    flagged = evaluate_once(
        t.select("file", "line_no", "value", raw_reject_reason(check_time=False).alias("reason"))
    )
    return flagged.where(F.col("reason").isNotNull())


def is_fatal_raw_reason(reason: Column) -> Column:
    return reason.isin(*FATAL_RAW_REASONS)
