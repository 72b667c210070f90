"""Figures for billing and for sizing caches and origins."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cdnlens.functions.logtime import wall_clock_seconds
from cdnlens.operators.clients import with_previous_second
from cdnlens.sources.workspace import scratch_path

SLOT_SECONDS = 300
CACHE_TARGETS = (50, 80, 90, 95, 99)
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: str = "url") -> Column:
    """Host and port of a URL, A-Z in lower case; null without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.when(F.contains(F.col(url), F.lit("://")), F.translate(host, _UPPER, _LOWER))


def bandwidth_p95(requests: DataFrame) -> DataFrame:
    """95th-percentile bandwidth per month and host of ``requests (time, host, size)``.

    A month is cut into slots of five minutes, and those without traffic count
    as zero. Returns ``month, host, bytes, peak_bytes, p95_bytes, p95_mbps``.
    """
    month = F.translate(F.substring("time", 1, 7), "-", "")
    slot = F.floor(wall_clock_seconds("time") / SLOT_SECONDS)
    slots = requests.groupBy(month.alias("month"), "host", slot.alias("slot")).agg(
        F.sum("size").alias("bytes")
    )
    # A month has at most 8928 slots, so a group fits into one array.
    months = slots.groupBy("month", "host").agg(
        F.sum("bytes").alias("bytes"),
        F.array_sort(F.collect_list("bytes")).alias("busy"),
        F.count_if(F.col("bytes") < 0).alias("below"),
    )
    days = F.dayofmonth(F.last_day(F.to_date(F.concat("month", F.lit("01")), "yyyyMMdd")))
    all_slots = days * (24 * 3600 // SLOT_SECONDS)
    idle = all_slots - F.size("busy")
    rank = F.floor((all_slots * 95 + 99) / 100).cast("int")
    p95 = (
        F.when(rank <= F.col("below"), F.get("busy", rank - 1))
        .when(rank <= F.col("below") + idle, F.lit(0))
        .otherwise(F.get("busy", rank - idle - 1))
    )
    largest = F.element_at("busy", -1)
    peak = F.when(idle > 0, F.greatest(largest, F.lit(0))).otherwise(largest)
    return months.select(
        "month", "host", "bytes", peak.alias("peak_bytes"), p95.alias("p95_bytes")
    ).withColumn("p95_mbps", F.col("p95_bytes") * 8 / SLOT_SECONDS / 1000000)


def avoidable_fetches(requests: DataFrame, lifetime: int = 3600) -> DataFrame:
    """Origin fetches that a cache lifetime of ``lifetime`` seconds would save.

    ``requests`` has ``pop, url, time, day, hit, size``. A miss is avoidable if
    the same edge site saw the same URL 1 to ``lifetime`` seconds earlier.
    Returns ``pop, day, requests, misses, avoidable, avoidable_bytes``.
    """
    missed = ~F.col("hit").eqNullSafe("HIT")
    seconds = requests.groupBy(
        "pop", "url", "day", wall_clock_seconds("time").alias("second")
    ).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count_if(missed).alias("misses"),
        F.sum(F.when(missed, F.col("size"))).alias("missed_bytes"),
    )
    known = with_previous_second(seconds, ["pop", "url"], lifetime)
    saved = F.col("second") - F.col("previous") <= lifetime
    return known.groupBy("pop", "day").agg(
        F.sum("requests").alias("requests"),
        F.sum("misses").alias("misses"),
        F.coalesce(F.sum(F.when(saved, F.col("misses"))), F.lit(0)).alias("avoidable"),
        F.coalesce(F.sum(F.when(saved, F.col("missed_bytes"))), F.lit(0)).alias("avoidable_bytes"),
    )


def cache_capacity(access: DataFrame, targets: Sequence[int] = CACHE_TARGETS) -> DataFrame:
    """URLs and bytes a cache must hold to serve given shares of a day's requests.

    The most requested URLs are taken first, equals in order of the URL, until
    they hold ``target`` percent of the requests. Returns ``day, target, urls,
    requests, cache_bytes``.

    The ranking is stored in sorted parts. Each part keeps its own running
    count and the sums of the parts before it are added, so a day may be spread
    over many tasks.
    """
    spark = access.sparkSession
    urls = (
        access.where("url is not null")
        .groupBy("day", "url")
        .agg(F.count(F.lit(1)).alias("times"), F.coalesce(F.max("size"), F.lit(0)).alias("size"))
    )
    order = [F.col("times").desc(), F.col("url")]
    path = scratch_path(spark, "ranked-urls")
    parts = urls.repartitionByRange("day", *order).withColumn("part", F.spark_partition_id())
    parts.write.parquet(path)
    ranked = spark.read.schema(parts.schema).parquet(path)

    whole = Window.partitionBy("day")
    earlier = whole.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    sums = ranked.groupBy("day", "part").agg(F.sum("times").alias("held"))
    sums = sums.select(
        F.col("day").alias("of_day"),
        F.col("part").alias("of_part"),
        F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias("offset"),
        F.sum("held").over(whole).alias("total"),
    )
    running = Window.partitionBy("day", "part").orderBy(*order)
    before = F.sum("times").over(running.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    placed = ranked.withColumn("before", before - F.col("times")).join(
        sums, F.col("day").eqNullSafe(F.col("of_day")) & (F.col("part") == F.col("of_part"))
    )
    # A URL is needed for a target that the URLs before it do not reach.
    reached = (F.col("before") + F.col("offset")) * 100
    rows = []
    for t in targets:
        needed = reached < F.col("total") * t
        rows.append(
            F.struct(
                F.lit(t).alias("target"),
                F.count_if(needed).alias("urls"),
                F.sum(F.when(needed, F.col("times"))).alias("requests"),
                F.sum(F.when(needed, F.col("size"))).alias("cache_bytes"),
            )
        )
    return placed.groupBy("day").agg(F.array(*rows).alias("rows")).select("day", F.inline("rows"))
