"""What single clients do over time: visits and peak request rates.

A client that sends a large part of all requests is cut into blocks of time,
so that no task holds its whole history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdnlens.functions.logtime import seconds_as_text, wall_clock_seconds
from cdnlens.schemas import NO_TIME_DAY


def with_previous_second(seconds: DataFrame, keys: list[str], within: int) -> DataFrame:
    """Add ``previous``: the latest earlier ``second`` of the same keys.

    ``seconds`` has one row per keys and second. Seconds more than ``within``
    back may be missed (null). Each block of ``within`` seconds is ordered by
    itself and is told the last second of the block before.
    """
    blocks = seconds.withColumn("block", F.floor(F.col("second") / within))
    last = blocks.groupBy(*keys, "block").agg(F.max("second").alias("second"))
    told = last.withColumn("block", F.col("block") + 1).withColumn("told", F.lit(True))
    in_order = Window.partitionBy(*keys, "block").orderBy("second")
    return (
        blocks.unionByName(told, allowMissingColumns=True)
        .withColumn("previous", F.lag("second").over(in_order))
        .where("told is null")
        .drop("told", "block")
    )


def _timed(access: DataFrame) -> DataFrame:
    """Requests with a real time, as ``second``."""
    kept = access.where(~F.col("day").eqNullSafe(NO_TIME_DAY))
    return kept.withColumn("second", wall_clock_seconds("time"))


def client_visits(access: DataFrame, idle_seconds: int = 1800) -> DataFrame:
    """Visits: the requests of a client with no pause over ``idle_seconds``.

    A client is a pair of address and user agent. Returns ``ip, ua, started,
    ended, seconds, requests, urls, bytes``; requests without a real time are
    left out, repeated rows count again.
    """
    # As one column, so that clients with a null address or agent match themselves.
    client = F.struct("ip", "ua").alias("client")
    requests = (
        _timed(access)
        .groupBy(client, "second", "url")
        .agg(F.count(F.lit(1)).alias("requests"), F.sum("size").alias("bytes"))
    )
    distinct = requests.select("client", "second").distinct()
    seconds = with_previous_second(distinct, ["client"], idle_seconds)
    pause = F.col("second") - F.col("previous")
    starts = seconds.select(
        "client",
        "second",
        F.floor(F.col("second") / idle_seconds).alias("block"),
        F.when(pause.isNull() | (pause > idle_seconds), F.col("second")).alias("start"),
    )
    # A visit began at the latest start so far: in the same block or in one before.
    before = Window.partitionBy("client").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        starts.groupBy("client", "block")
        .agg(F.max("start").alias("latest"))
        .select("client", "block", F.max("latest").over(before).alias("carried"))
    )
    so_far = Window.partitionBy("client", "block").orderBy("second")
    begun = starts.join(carried, ["client", "block"]).select(
        "client", "second", F.coalesce(F.max("start").over(so_far), "carried").alias("begun")
    )
    visits = (
        requests.join(begun, ["client", "second"])
        .groupBy("client", "begun", "url")
        .agg(
            F.max("second").alias("last"),
            F.sum("requests").alias("requests"),
            F.sum("bytes").alias("bytes"),
        )
        .groupBy("client", "begun")
        .agg(
            F.max("last").alias("last"),
            F.sum("requests").alias("requests"),
            F.count("url").alias("urls"),
            F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes"),
        )
    )
    return visits.select(
        "client.ip",
        "client.ua",
        seconds_as_text("begun").alias("started"),
        seconds_as_text("last").alias("ended"),
        (F.col("last") - F.col("begun")).alias("seconds"),
        "requests",
        "urls",
        "bytes",
    )


def client_peak_rates(access: DataFrame, span: int = 60, block: int = 3600) -> DataFrame:
    """The most requests each address made within any ``span`` seconds.

    Returns ``ip, requests, peak, peak_start``, the last being the time of the
    first request of the earliest such window. Requests without a real time are
    left out, repeated rows count again.
    """
    seconds = _timed(access).groupBy("ip", "second").agg(F.count(F.lit(1)).alias("n"))
    # The first seconds of a block also end windows that start in the block before.
    home = F.floor(F.col("second") / block)
    seen_from = F.array_distinct(F.array(home, F.floor((F.col("second") - (span - 1)) / block)))
    spread = seconds.select("ip", "second", "n", home.alias("home"), F.explode(seen_from).alias("block"))
    ahead = Window.partitionBy("ip", "block").orderBy("second").rangeBetween(0, span - 1)
    windows = spread.withColumn("inside", F.sum("n").over(ahead)).where("home = block")
    best = F.max(F.struct("inside", (-F.col("second")).alias("earliest")))
    peaks = windows.groupBy("ip").agg(F.sum("n").alias("requests"), best.alias("best"))
    return peaks.select(
        "ip",
        "requests",
        F.col("best.inside").alias("peak"),
        seconds_as_text(-F.col("best.earliest")).alias("peak_start"),
    )
