"""Access-log time expressions.

Edge nodes write ``[dd/MMM/yyyy:HH:mm:ss ±hhmm]``. The instant is read with
its own offset, so the result never depends on the session time zone, and is
shown as wall-clock text at a fixed reporting offset.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from cdnlens.functions.text import ColumnOrName, _col

# Text after the first "[" (or from the start when there is none), as far as
# the log time pattern reaches; a "]" must follow somewhere after it.
_BRACKETED_TIME = (
    r"(?s)^(?:[^\[]*\[)?+"
    r"([0-9]{2}/[A-Za-z]{3}/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}).*\]"
)
_LOG_TIME_PATTERN = "dd/MMM/yyyy:HH:mm:ss Z"
_NTZ_EPOCH = "1970-01-01 00:00:00"


def log_time_instant(c: ColumnOrName) -> Column:
    """The bracketed log time as a timestamp, null when unreadable."""
    return _parsed_instant(c)


def _parsed_instant(c: ColumnOrName) -> Column:
    text = F.regexp_extract(_col(c), _BRACKETED_TIME, 1)
    return F.try_to_timestamp(text, F.lit(_LOG_TIME_PATTERN))


def log_time_is_readable(c: ColumnOrName) -> Column:
    """True when the bracketed log time can be read."""
    return _parsed_instant(c).isNotNull()


def log_time_epoch_ms(c: ColumnOrName) -> Column:
    """Bracketed log time with offset → epoch milliseconds; 0 when unreadable."""
    return F.coalesce(F.unix_millis(_parsed_instant(c)), F.lit(0).cast("bigint"))


def offset_millis(tz: str) -> int:
    """Milliseconds east of UTC for a fixed offset such as ``+08:00`` or ``-0500``."""
    m = re.fullmatch(r"(?:UTC|GMT)?([+-])([0-9]{1,2}):?([0-9]{2})?", tz.strip())
    if tz.strip() in ("Z", "UTC", "GMT"):
        return 0
    if not m:
        raise ValueError(f"not a fixed offset: {tz!r}")
    sign = 1 if m.group(1) == "+" else -1
    hours, minutes = int(m.group(2)), int(m.group(3) or 0)
    if hours > 18 or minutes > 59:
        raise ValueError(f"offset out of range: {tz!r}")
    return sign * (hours * 3600 + minutes * 60) * 1000


def wall_clock_text(epoch_ms: ColumnOrName, tz: str = "+08:00") -> Column:
    """Epoch milliseconds → ``yyyy-MM-dd HH:mm:ss`` at a fixed offset (whole seconds).

    The shifted instant is built as a zone-less timestamp, so neither the
    session zone nor its daylight-saving gaps can move the text.
    """
    whole_seconds = F.floor(_col(epoch_ms) / 1000) * 1000
    shifted = whole_seconds + F.lit(offset_millis(tz))
    local = F.timestamp_add("MILLISECOND", shifted, F.lit(_NTZ_EPOCH).cast("timestamp_ntz"))
    # A zone-less timestamp cast to text; date_format would pass it through
    # the session zone first.
    return local.cast("string")


def day_key(time_text: ColumnOrName) -> Column:
    """``yyyyMMdd`` from the first ten characters of ``yyyy-MM-dd …`` text."""
    return F.translate(F.substring(_col(time_text), 1, 10), "-", "")


def wall_clock_seconds(time_text: ColumnOrName) -> Column:
    """Seconds between 1970-01-01 00:00:00 and ``yyyy-MM-dd HH:mm:ss`` text on the same clock.

    Null when the text is not a time.
    """
    # Read as UTC: a difference of zone-less timestamps would pass through the session zone.
    return F.unix_seconds(F.concat(_col(time_text), F.lit("Z")).try_cast("timestamp"))


def seconds_as_text(seconds: ColumnOrName) -> Column:
    """The inverse of :func:`wall_clock_seconds`."""
    return wall_clock_text(_col(seconds) * 1000, "Z")
