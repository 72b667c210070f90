"""Network addresses as bit strings, so that a prefix of the address is a prefix of the text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BYTE = "(25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
#: Four numbers from 0 to 255 without leading zeros.
IPV4 = f"{_BYTE}(\\.{_BYTE}){{3}}"


def _bits(number: Column, base: int, width: int) -> Column:
    return F.lpad(F.conv(number, base, 2), width, "0")


def ipv4_bits(ip: Column) -> Column:
    """The 32 bits of an IPv4 address; null for any other text."""
    parts = F.transform(F.split(ip, "\\."), lambda x: _bits(x, 10, 8))
    return F.when(ip.rlike(f"\\A{IPV4}\\z"), F.array_join(parts, ""))


def ipv6_bits(ip: Column) -> Column:
    """The 128 bits of an IPv6 address in any of its spellings; null for any other text.

    One run of zero groups can be left out (``::``), and the last two groups can
    be written as an IPv4 address.
    """
    last = ipv4_bits(F.regexp_extract(ip, "[^:]*\\z", 0))
    tail = F.concat_ws(
        ":",
        F.conv(F.substring(last, 1, 16), 2, 16),
        F.conv(F.substring(last, 17, 16), 2, 16),
    )
    plain = F.when(last.isNull(), ip).otherwise(F.concat(F.regexp_extract(ip, "\\A.*:", 0), tail))
    halves = F.split(plain, "::")

    def groups(half: Column) -> Column:
        return F.when(half == "", F.array().cast("array<string>")).otherwise(F.split(half, ":"))

    first, second = groups(F.get(halves, F.lit(0))), groups(F.get(halves, F.lit(1)))
    missing = F.greatest(8 - F.size(first) - F.size(second), F.lit(0))
    found = F.when(F.size(halves) == 1, first).when(
        (F.size(halves) == 2) & (missing > 0),
        F.concat(first, F.array_repeat(F.lit("0"), missing), second),
    )
    valid = (F.size(found) == 8) & F.forall(found, lambda x: x.rlike("\\A[0-9a-fA-F]{1,4}\\z"))
    return F.when(valid, F.array_join(F.transform(found, lambda x: _bits(x, 16, 16)), ""))


def first_address(bits: Column) -> Column:
    """The address of 32 or 128 bits: dotted decimal, or eight groups of four hex digits."""

    def part(width: int, base: int):
        return lambda i: F.conv(F.substring(bits, i * width + 1, F.lit(width)), 2, base)

    v4 = F.array_join(F.transform(F.sequence(F.lit(0), F.lit(3)), part(8, 10)), ".")
    v6 = F.transform(
        F.sequence(F.lit(0), F.lit(7)), lambda i: F.lower(F.lpad(part(16, 16)(i), 4, "0"))
    )
    return F.when(F.length(bits) == 32, v4).otherwise(F.array_join(v6, ":"))
