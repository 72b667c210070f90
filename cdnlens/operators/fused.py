"""Staged comma-separated log lines → typed access records.

The staged format is ``ip,hit,responseTime,time,method,url,protocol,status,
size,referer,ua)`` with no quoting. Fields are split on commas with trailing
empty fields dropped, so a comma inside the URL or the referer shifts the
fields after it: the stored values then follow the positions, as any reader
of this format would see them.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdnlens.functions.logtime import day_key
from cdnlens.functions.text import is_int64_text, split_tokens
from cdnlens.operators.layout import evaluate_once
from cdnlens.schemas import ACCESS_LOG_COLUMNS

FIELD_COUNT = 11
MIN_TIME_CHARS = 10

_F = "_fields"

# Reasons that stop a line from becoming a record, and the one warning.
FATAL_FUSED_REASONS = ("too_few_fields", "unplaced_fields", "bad_integer", "short_time")


def _f(i: int) -> Column:
    return F.get(F.col(_F), i)


def split_fields(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add the field array; projections reuse it without computing it again."""
    return lines.withColumn(_F, split_tokens(F.col(column), ","))


def restored_fields(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add the field array with commas put back into the URL and the referer.

    In a line of more than eleven fields, the protocol is the first field from
    position 6 on that starts with ``HTTP/`` and is followed by a three-digit
    status, an integer size and two more fields. What lies before it belongs to
    the URL, what lies between the size and the last field to the referer. The
    array is null where there is no such place.
    """
    split = evaluate_once(split_fields(lines, column))
    f, n = F.col(_F), F.size(F.col(_F))

    def is_protocol(p: Column) -> Column:
        return (
            F.get(f, p).startswith("HTTP/")
            & F.get(f, p + 1).rlike(r"^[0-9]{3}\z")
            & is_int64_text(F.get(f, p + 2))
        )

    # The places that leave room for status, size, referer and user agent.
    places = F.filter(F.sequence(F.lit(6), n - 5), is_protocol)
    placed = split.withColumn("_p", F.when(n > FIELD_COUNT, F.get(places, 0)))
    p = F.col("_p")
    joined = F.concat(
        F.slice(f, 1, 5),
        F.array(F.array_join(F.slice(f, F.lit(6), p - 5), ",")),
        F.slice(f, p + 1, F.lit(3)),
        F.array(F.array_join(F.slice(f, p + 4, n - p - 4), ","), F.element_at(f, -1)),
    )
    whole = F.when(n <= FIELD_COUNT, f).when(p.isNotNull(), joined)
    return evaluate_once(placed.withColumn(_F, whole).drop("_p"))


def fused_reason() -> Column:
    """First reason that applies to a split staged line, or null."""
    n = F.size(F.col(_F))
    return (
        F.when(F.col(_F).isNull() & F.col("value").isNotNull(), F.lit("unplaced_fields"))
        .when(n < FIELD_COUNT, F.lit("too_few_fields"))
        .when(~(is_int64_text(_f(2)) & is_int64_text(_f(8))), F.lit("bad_integer"))
        .when(F.length(_f(3)) < MIN_TIME_CHARS, F.lit("short_time"))
        .when(n > FIELD_COUNT, F.lit("extra_fields"))
    )


def is_fatal_fused_reason(reason: Column) -> Column:
    return reason.isin(*FATAL_FUSED_REASONS)


def parse_fused_lines(
    lines: DataFrame,
    columns: Sequence[str] | None = None,
    split: Callable[[DataFrame], DataFrame] = split_fields,
) -> DataFrame:
    """Split staged lines into the access columns plus ``file, line_no, value, reason``.

    Rows whose reason is fatal carry nulls in the typed columns; fields
    beyond the eleventh are ignored. ``columns`` picks fewer outputs, so
    only those are computed and read. ``split`` cuts the lines into fields:
    :func:`restored_fields` keeps commas of the URL and the referer in place.
    """
    columns = list(columns) if columns is not None else [
        *ACCESS_LOG_COLUMNS, "file", "line_no", "value", "reason"
    ]
    s = split(lines)
    exprs = {
        "ip": _f(0),
        "city": F.lit("-"),
        "hit": _f(1),
        "responseTime": _f(2).try_cast("bigint"),
        "time": _f(3),
        "day": day_key(_f(3)),
        "method": _f(4),
        "url": _f(5),
        "protocol": _f(6),
        "status": _f(7),
        "size": _f(8).try_cast("bigint"),
        "referer": _f(9),
        "ua": _f(10),
        "file": F.col("file"),
        "line_no": F.col("line_no"),
        "value": F.col("value"),
        "reason": fused_reason(),
    }
    return evaluate_once(s.select(*[exprs[c].alias(c) for c in columns]))


def fatal_fused_lines(lines: DataFrame) -> DataFrame:
    """Staged lines the parser rejects, with their reason (no typed columns)."""
    return flag_malformed_records(lines).where(is_fatal_fused_reason(F.col("reason")))


def flag_malformed_records(lines: DataFrame) -> DataFrame:
    """Staged lines with a reason: rejected (fatal) or accepted with a warning."""
    s = split_fields(lines)
    flagged = evaluate_once(s.select("file", "line_no", "value", fused_reason().alias("reason")))
    return flagged.where(F.col("reason").isNotNull())
