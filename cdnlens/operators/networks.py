"""Who sends the requests: busy address ranges, and distinct clients of any period."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdnlens.functions.address import first_address, ipv4_bits, ipv6_bits
from cdnlens.operators.layout import evaluate_once
from cdnlens.schemas import NO_TIME_DAY

#: Bits by which prefixes grow from one pass over the addresses to the next.
_STEP_BITS = 16
#: Rows of a client sketch are 2 to this power; its error is about 0.8 %.
SKETCH_ROWS_LOG2 = 14


def _addresses(access: DataFrame) -> DataFrame:
    """``family, address, requests`` per distinct address, the address as bits."""
    by_text = access.groupBy("ip").agg(F.count(F.lit(1)).alias("requests"))
    parsed = evaluate_once(
        by_text.select(ipv4_bits(F.col("ip")).alias("v4"), ipv6_bits(F.col("ip")).alias("v6"), "requests")
    )
    family = F.when(F.col("v4").isNotNull(), 4).when(F.col("v6").isNotNull(), 6)
    named = parsed.select(family.alias("family"), F.coalesce("v4", "v6").alias("address"), "requests")
    return named.where("address IS NOT NULL").groupBy("family", "address").agg(
        F.sum("requests").alias("requests")
    )


def _large_prefixes(addresses: DataFrame, least: float) -> list[tuple[int, str, int]]:
    """``family, prefix, requests`` of every prefix with at least ``least`` requests.

    A prefix is only looked at if the one 16 bits shorter is large. Of each
    length there are at most total / least, which bounds what the driver gets.
    """
    spark = addresses.sparkSession
    whole = addresses.groupBy("family").agg(F.sum("requests").alias("requests"))
    found = [(r["family"], "", r["requests"]) for r in whole.collect() if r["requests"] >= least]
    open_ones = [(family, prefix) for family, prefix, _ in found]
    start = 0
    while open_ones:
        parents = spark.createDataFrame(open_ones, "family int, parent string")
        inside = addresses.withColumn("parent", F.substring("address", 1, start)).join(
            F.broadcast(parents), ["family", "parent"], "left_semi"
        )
        lengths = F.sequence(F.lit(start + 1), F.lit(start + _STEP_BITS))
        prefixes = inside.select("family", "address", "requests", F.explode(lengths).alias("bits"))
        prefix = F.substring(F.col("address"), F.lit(1), F.col("bits")).alias("prefix")
        counted = prefixes.groupBy("family", prefix).agg(F.sum("requests").alias("requests"))
        large = [tuple(r) for r in counted.where(F.col("requests") >= least).collect()]
        found += large
        start += _STEP_BITS
        open_ones = [(f, p) for f, p, _ in large if len(p) == start < (32 if f == 4 else 128)]
    return found


def busy_networks(access: DataFrame, percent: int = 1) -> DataFrame:
    """Address ranges that send at least ``percent`` of all requests in their own right.

    Prefixes are judged from the longest to the shortest, and requests that lie
    in a longer busy prefix no longer count as a shorter one's own. Returns
    ``family`` (4 or 6), ``first_ip``, ``bits`` (length of the prefix),
    ``own_requests`` and ``requests``. Rows whose ``ip`` is not an address drop
    out, all spellings of an address are one, repeated rows count again.
    """
    addresses = _addresses(access).persist()
    total = addresses.agg(F.coalesce(F.sum("requests"), F.lit(0))).first()[0]
    large = _large_prefixes(addresses, total * percent / 100) if total else []
    addresses.unpersist()
    busy: list[tuple[int, str, int, int, int]] = []
    # Requests of busy prefixes, handed from each prefix to the one a bit shorter.
    taken: dict[tuple[int, str], int] = {}
    for family, prefix, requests in sorted(large, key=lambda x: -len(x[1])):
        below = taken.get((family, prefix), 0)
        if 100 * (requests - below) >= percent * total:
            busy.append((family, prefix, len(prefix), requests - below, requests))
            below = requests
        if prefix:
            shorter = family, prefix[:-1]
            taken[shorter] = taken.get(shorter, 0) + below
    rows = access.sparkSession.createDataFrame(
        busy, "family int, prefix string, bits int, own_requests bigint, requests bigint"
    )
    width = F.when(F.col("family") == 4, 32).otherwise(128)
    first = first_address(F.rpad(F.col("prefix"), width, F.lit("0")))
    return rows.select("family", first.alias("first_ip"), "bits", "own_requests", "requests")


def client_summaries(access: DataFrame) -> DataFrame:
    """One row per day: ``day, requests`` and ``clients``, a sketch of its distinct addresses.

    A sketch has a bounded size and can be merged with those of other days.
    Requests without a real time are left out.
    """
    return access.where(F.col("day") != NO_TIME_DAY).groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.hll_sketch_agg("ip", SKETCH_ROWS_LOG2).alias("clients"),
    )


def clients_of_all_periods(summaries: DataFrame) -> DataFrame:
    """``from_day, to_day, requests, clients`` of every run of days, from summaries alone.

    Each period's sketch comes from that of the period a day shorter, so a
    period costs one merge however long it is.
    """
    starts = summaries.select(F.col("day").alias("from_day"))
    ends = summaries.withColumnRenamed("day", "to_day")
    longer = Window.partitionBy("from_day").orderBy("to_day")
    return starts.join(ends, F.col("from_day") <= F.col("to_day")).select(
        "from_day",
        "to_day",
        F.sum("requests").over(longer).alias("requests"),
        F.hll_sketch_estimate(F.hll_union_agg("clients").over(longer)).alias("clients"),
    )


def clients_between(summaries: DataFrame, from_day: str, to_day: str) -> DataFrame:
    """``requests, clients`` of one period, reading only the summaries of its days."""
    return summaries.where(F.col("day").between(from_day, to_day)).agg(
        F.coalesce(F.sum("requests"), F.lit(0)).alias("requests"),
        F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("clients")), F.lit(0)).alias("clients"),
    )


def merged_summaries(parts: list[DataFrame]) -> DataFrame:
    """Summaries of the same days from several sources, such as late requests, as one."""
    return reduce(DataFrame.unionByName, parts).groupBy("day").agg(
        F.sum("requests").alias("requests"), F.hll_union_agg("clients").alias("clients")
    )
