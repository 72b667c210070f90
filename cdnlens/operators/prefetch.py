"""Which URLs clients fetch soon after another one."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdnlens.functions.logtime import wall_clock_seconds
from cdnlens.schemas import NO_TIME_DAY

#: URLs of a client's block of time that one group of rows pairs with all others of the block.
_GROUP_URLS = 500


def prefetch_rules(access: DataFrame, min_followed: int = 2, within: int = 1800) -> DataFrame:
    """Pairs of URLs where the second often follows the first within ``within`` seconds.

    Returns ``url, next_url, requests, followed, confidence, lift``: how many
    requests of ``url`` there are, how many of them the same client (address
    and user agent) follows with ``next_url``, that share, and how many times
    the usual share of ``next_url`` it is. Requests without a URL or a real time are
    left out, repeated rows count again.

    Time is cut into blocks of ``within`` seconds. A request is followed by a
    URL if that comes later in the same block, or early enough in the next one,
    so the URL's last and first time there are all that a pair needs.
    """
    kept = access.where(F.col("url").isNotNull() & ~F.col("day").eqNullSafe(NO_TIME_DAY))
    totals = kept.groupBy("url").agg(F.count(F.lit(1)).alias("requests"))
    # As one column, so that clients with a null address or agent match themselves.
    seconds = kept.groupBy(
        F.struct("ip", "ua").alias("client"), "url", wall_clock_seconds("time").alias("second")
    ).agg(F.count(F.lit(1)).alias("n"))
    block = F.floor(F.col("second") / within)
    here = seconds.select(
        "client", "url", block.alias("block"), F.struct("second", "n").alias("own"),
        F.col("second").alias("last"), F.lit(None).cast("bigint").alias("first"),
    )
    ahead = seconds.select(
        "client", "url", (block - 1).alias("block"), F.lit(None).cast("struct<second:bigint,n:bigint>").alias("own"),
        F.lit(None).cast("bigint").alias("last"), F.col("second").alias("first"),
    )
    cells = here.unionByName(ahead).groupBy("client", "block", "url").agg(
        F.collect_list("own").alias("own"), F.max("last").alias("last"), F.min("first").alias("first")
    )
    # A client with very many URLs at a time is shared out among several groups.
    in_block = F.count(F.lit(1)).over(Window.partitionBy("client", "block"))
    cells = cells.withColumn("groups", F.ceil(in_block / _GROUP_URLS))
    leading = (
        cells.where(F.size("own") > 0)
        .join(totals.where(F.col("requests") >= min_followed), "url")
        .select("client", "block", "url", "own", F.pmod(F.xxhash64("url"), "groups").alias("group"))
    )
    following = cells.select(
        "client",
        "block",
        F.col("url").alias("next_url"),
        "last",
        "first",
        F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("groups") - 1)).alias("group"),
    )
    followed = F.aggregate(
        "own",
        F.lit(0).cast("bigint"),
        lambda so_far, x: so_far
        + F.when((x["second"] < F.col("last")) | (x["second"] >= F.col("first") - within), x["n"])
        .otherwise(0),
    )
    pairs = (
        leading.join(following, ["client", "block", "group"])
        .where("url <> next_url")
        .groupBy("url", "next_url")
        .agg(F.sum(followed).alias("followed"))
        .where(F.col("followed") >= min_followed)
    )
    share = totals.select(F.col("url").alias("next_url"), F.col("requests").alias("next_requests"))
    every = totals.select(F.sum("requests")).scalar()
    confidence = F.col("followed") / F.col("requests")
    return pairs.join(totals, "url").join(share, "next_url").select(
        "url",
        "next_url",
        "requests",
        "followed",
        confidence.alias("confidence"),
        (confidence / (F.col("next_requests") / every)).alias("lift"),
    )
