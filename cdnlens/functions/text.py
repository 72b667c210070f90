"""String expressions: delimiter splitting, strict integer checks, quotes."""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def split_tokens(c: ColumnOrName, sep: str) -> Column:
    """Split on a one-character literal, dropping trailing empty tokens.

    These are the rules log shippers and the JVM's ``String.split`` follow:
    leading and inner empty tokens stay, trailing ones vanish, an empty string
    gives one empty token and a string made only of separators gives none.
    Spark's ``split`` keeps trailing empties, so they are trimmed first.
    """
    if len(sep) != 1:
        raise ValueError("sep must be a single character")
    value = _col(c)
    trimmed = F.rtrim(value, F.lit(sep))
    return (
        F.when(value == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, re.escape(sep), -1))
    )


_SIGNED_DIGITS = r"^[+-]?[0-9]+\z"


def is_int64_text(c: ColumnOrName) -> Column:
    """True when the text is an optional sign and ASCII digits fitting 64 bits.

    ``try_cast`` alone would also accept padded text such as ``" 12 "``.
    Null text is not an integer.
    """
    value = _col(c)
    return F.coalesce(
        value.rlike(_SIGNED_DIGITS) & value.try_cast("bigint").isNotNull(), F.lit(False)
    )


def is_int32_text(c: ColumnOrName) -> Column:
    """As :func:`is_int64_text`, for 32-bit integers."""
    value = _col(c)
    return F.coalesce(
        value.rlike(_SIGNED_DIGITS) & value.try_cast("int").isNotNull(), F.lit(False)
    )


def strip_double_quotes(c: ColumnOrName) -> Column:
    """Remove every double quote."""
    return F.translate(_col(c), '"', "")


def strip_outer_quotes(c: ColumnOrName) -> Column:
    """Remove one leading and one trailing double quote, if present."""
    value = _col(c)
    head = F.when(value.startswith('"'), value.substr(F.lit(2), F.length(value))).otherwise(value)
    return F.when(head.endswith('"'), head.substr(F.lit(1), F.length(head) - 1)).otherwise(head)


def one_of(column: str, values: Iterable[str | None]) -> Column:
    """Whether the column holds one of the values, null being a value like any other."""
    values = list(values)
    named = F.col(column).isin([v for v in values if v is not None])
    return F.when(F.col(column).isNull(), F.lit(None in values)).otherwise(named)
