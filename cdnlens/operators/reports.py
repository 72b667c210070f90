"""Reports over the typed access table.

Each function takes the access DataFrame and returns a small result
DataFrame. Aggregations run partial-then-final, so a URL or client that
appears in a large share of the rows is collapsed inside each task before
the shuffle. Per-group top-k reports cap each group before the shuffle too.
Requests count rows, repeats included; byte sums ignore null sizes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdnlens.functions.logtime import day_key
from cdnlens.operators.percentiles import counted_percentiles
from cdnlens.operators.ranking import top_k, top_k_per_group

DEFAULT_DAY = "20250307"
ACCESS_VIEW = "access_logs"


def _bytes() -> Column:
    return F.coalesce(F.sum("size"), F.lit(0).cast("bigint"))


def _url_order(metric: str) -> list[Column]:
    return [F.col(metric).desc_nulls_last(), F.col("url").asc_nulls_first()]


# --- one day's URL rankings -------------------------------------------------


def url_visits_for_day(access: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """``day, url, times``: non-null URL values per URL on ``day``, all URLs,
    largest first, ties by URL (null first). The null-URL group counts 0."""
    return (
        access.where(F.col("day") == F.lit(day))
        .groupBy("day", "url")
        .agg(F.count("url").alias("times"))
        .orderBy(*_url_order("times"))
    )


URL_VISITS_SQL_TEXT = """
SELECT day, url, count(1) AS times
FROM access_logs
WHERE day = :day
GROUP BY day, url
ORDER BY times DESC, url ASC NULLS FIRST
"""


def url_visits_for_day_sql(
    spark: SparkSession, access: DataFrame, day: str = DEFAULT_DAY
) -> DataFrame:
    """As :func:`url_visits_for_day` in SQL over the view ``access_logs``,
    counting rows, so the null-URL group has its row count."""
    access.createOrReplaceTempView(ACCESS_VIEW)
    return spark.sql(URL_VISITS_SQL_TEXT, args={"day": day})


def url_traffic_for_day(access: DataFrame, day: str = DEFAULT_DAY) -> DataFrame:
    """``day, url, traffics``: bytes per URL on ``day`` (null when every size
    is null), largest first with nulls last, ties by URL (null first)."""
    return (
        access.where(F.col("day") == F.lit(day))
        .groupBy("day", "url")
        .agg(F.sum("size").alias("traffics"))
        .orderBy(*_url_order("traffics"))
    )


URL_TRAFFIC_SQL_TEXT = """
SELECT day, url, sum(size) AS traffics
FROM access_logs
WHERE day = :day
GROUP BY day, url
ORDER BY traffics DESC NULLS LAST, url ASC NULLS FIRST
"""


def url_traffic_for_day_sql(
    spark: SparkSession, access: DataFrame, day: str = DEFAULT_DAY
) -> DataFrame:
    """As :func:`url_traffic_for_day` in SQL over the view ``access_logs``."""
    access.createOrReplaceTempView(ACCESS_VIEW)
    return spark.sql(URL_TRAFFIC_SQL_TEXT, args={"day": day})


def top_urls_by_traffic_for_day(
    access: DataFrame, day: str = DEFAULT_DAY, k: int = 20
) -> DataFrame:
    """The ``k`` URLs with the most bytes on ``day``: ``day, url, traffics``."""
    return url_traffic_for_day(access, day).limit(k)


def top_urls_by_traffic_for_day_sql(
    spark: SparkSession, access: DataFrame, day: str = DEFAULT_DAY, k: int = 20
) -> DataFrame:
    """SQL form of :func:`top_urls_by_traffic_for_day`."""
    access.createOrReplaceTempView(ACCESS_VIEW)
    return spark.sql(URL_TRAFFIC_SQL_TEXT + "LIMIT :k", args={"day": day, "k": k})


def top_visited_urls(
    spark: SparkSession, access: DataFrame, day: str = DEFAULT_DAY, k: int = 20
) -> DataFrame:
    """``rank, day, url, times``: the first ``k`` rows of the SQL visit ranking."""
    ranked = top_k(url_visits_for_day_sql(spark, access, day), _url_order("times"), k)
    return ranked.select("rank", "day", "url", "times")


# --- every day at once -------------------------------------------------------


def top_urls_per_day(access: DataFrame, k: int = 10) -> DataFrame:
    """``day, rank, url, times, traffics``: each day's ``k`` URLs by bytes."""
    per_url = access.groupBy("day", "url").agg(
        F.count(F.lit(1)).alias("times"), F.sum("size").alias("traffics")
    )
    ranked = top_k_per_group(per_url, ["day"], _url_order("traffics"), k)
    return ranked.select("day", "rank", "url", "times", "traffics")


def top_clients_by_traffic(access: DataFrame, k: int = 10) -> DataFrame:
    """``day, rank, ip, requests, traffics``: each day's ``k`` clients by bytes."""
    per_ip = access.groupBy("day", "ip").agg(
        F.count(F.lit(1)).alias("requests"), _bytes().alias("traffics")
    )
    order = [F.col("traffics").desc(), F.col("ip").asc_nulls_first()]
    ranked = top_k_per_group(per_ip, ["day"], order, k)
    return ranked.select("day", "rank", "ip", "requests", "traffics")


def error_urls_per_day(access: DataFrame, k: int = 10) -> DataFrame:
    """``day, rank, url, errors, server_errors``: each day's ``k`` URLs with the
    most 4xx/5xx answers (a three-character status starting 4 or 5)."""
    status = F.col("status")
    errors = access.where((F.length(status) == 3) & F.substring(status, 1, 1).isin("4", "5"))
    per_url = errors.groupBy("day", "url").agg(
        F.count(F.lit(1)).alias("errors"),
        F.count(F.when(F.substring(status, 1, 1) == "5", F.lit(1))).alias("server_errors"),
    )
    order = [F.col("errors").desc(), F.col("url").asc_nulls_first()]
    ranked = top_k_per_group(per_url, ["day"], order, k)
    return ranked.select("day", "rank", "url", "errors", "server_errors")


def origin_traffic_by_url(access: DataFrame, k: int = 20) -> DataFrame:
    """``rank, url, misses, origin_bytes``: URLs ranked by bytes of requests
    not served from cache (``hit`` other than exactly ``HIT``)."""
    misses = access.where(~F.col("hit").eqNullSafe("HIT"))
    per_url = misses.groupBy("url").agg(
        F.count(F.lit(1)).alias("misses"), _bytes().alias("origin_bytes")
    )
    order = [F.col("origin_bytes").desc(), F.col("url").asc_nulls_first()]
    return top_k(per_url, order, k).select("rank", "url", "misses", "origin_bytes")


def daily_request_totals(access: DataFrame) -> DataFrame:
    """``day, requests, bytes, urls, clients`` with exact distinct counts."""
    return access.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        _bytes().alias("bytes"),
        F.countDistinct("url").alias("urls"),
        F.countDistinct("ip").alias("clients"),
    )


def hourly_traffic(access: DataFrame) -> DataFrame:
    """``day, hour, requests, bytes`` per hour of the stored wall-clock time."""
    hour = F.substring("time", 12, 2).try_cast("int")
    return access.groupBy("day", hour.alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"), _bytes().alias("bytes")
    )


def status_code_mix(access: DataFrame) -> DataFrame:
    """``day, status, requests, share``; a day's shares sum to 1."""
    per_status = access.groupBy("day", "status").agg(F.count(F.lit(1)).alias("requests"))
    day_total = F.sum("requests").over(Window.partitionBy("day"))
    return per_status.withColumn("share", F.col("requests") / day_total)


def cache_hit_ratio(access: DataFrame) -> DataFrame:
    """``day, requests, hits, hit_ratio, byte_hit_ratio`` (hit means exactly ``HIT``)."""
    is_hit = F.col("hit") == F.lit("HIT")
    totals = access.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(is_hit, F.lit(1))).alias("hits"),
        F.sum(F.when(is_hit, F.col("size"))).alias("_hit_bytes"),
        F.sum("size").alias("_bytes"),
    )
    hit_bytes = F.coalesce(F.col("_hit_bytes"), F.lit(0))
    byte_ratio = F.when(F.coalesce(F.col("_bytes"), F.lit(0)) != 0, hit_bytes / F.col("_bytes"))
    return totals.select(
        "day",
        "requests",
        "hits",
        (F.col("hits") / F.col("requests")).alias("hit_ratio"),
        byte_ratio.alias("byte_hit_ratio"),
    )


def referer_traffic(access: DataFrame) -> DataFrame:
    """``referer, requests, bytes`` over the whole table."""
    return access.groupBy("referer").agg(
        F.count(F.lit(1)).alias("requests"), _bytes().alias("bytes")
    )


def user_agent_traffic(access: DataFrame) -> DataFrame:
    """``ua, requests, bytes, clients`` per user agent text as stored."""
    return access.groupBy("ua").agg(
        F.count(F.lit(1)).alias("requests"),
        _bytes().alias("bytes"),
        F.countDistinct("ip").alias("clients"),
    )


def traffic_by_method_protocol(access: DataFrame) -> DataFrame:
    """``day, method, protocol, requests, bytes``."""
    return access.groupBy("day", "method", "protocol").agg(
        F.count(F.lit(1)).alias("requests"), _bytes().alias("bytes")
    )


_IPV4 = r"^[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}$"


def ip_family_mix(access: DataFrame) -> DataFrame:
    """``day, family, requests, bytes, clients``: traffic by client address
    family (``ipv4``, ``ipv6`` for text with a colon, ``other``)."""
    ip = F.col("ip")
    family = (
        F.when(ip.rlike(_IPV4), F.lit("ipv4"))
        .when(ip.contains(":"), F.lit("ipv6"))
        .otherwise(F.lit("other"))
    )
    return access.groupBy("day", family.alias("family")).agg(
        F.count(F.lit(1)).alias("requests"),
        _bytes().alias("bytes"),
        F.countDistinct("ip").alias("clients"),
    )


def derive_day_key(access: DataFrame) -> DataFrame:
    """``time, day_key``: the ``yyyyMMdd`` key of every record's time text."""
    return access.select("time", day_key("time").alias("day_key"))


# --- percentiles and estimates ----------------------------------------------

PERCENTILES = (0.5, 0.9, 0.99)


def response_time_percentiles(
    access: DataFrame, percentiles: Sequence[float] = PERCENTILES
) -> DataFrame:
    """Exact nearest-rank percentiles of ``responseTime`` per day.

    ``pXX`` is the smallest value with at least ceil(p·n) values at or below
    it. Values are first counted per (day, value), which collapses repeats
    before the shuffle. Columns: ``day, samples, p50, p90, p99, max_rt``.
    """
    counts = (
        access.where(F.col("responseTime").isNotNull())
        .groupBy("day", "responseTime")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    totals = counts.groupBy("day").agg(
        F.sum("n").alias("samples"), F.max("responseTime").alias("max_rt")
    )
    found = counted_percentiles(counts, "day", "responseTime", percentiles, width=1000)
    return totals.join(found, "day").select(
        "day",
        "samples",
        *[F.get("found", F.lit(i)).alias(_pct_name(p)) for i, p in enumerate(percentiles)],
        "max_rt",
    )


def _pct_name(p: float) -> str:
    digits = f"{p:.4f}".split(".")[1].rstrip("0")
    return "p" + (digits if len(digits) > 1 else digits + "0")


def response_time_percentiles_approx(
    access: DataFrame, percentiles: Sequence[float] = PERCENTILES, accuracy: int = 10000
) -> DataFrame:
    """Approximate percentiles per day with rank error at most n / ``accuracy``.

    A mergeable quantile sketch of bounded size is built per task and per
    day, so the memory needed does not grow with the number of rows.
    """
    rt = F.col("responseTime")
    sketch = F.percentile_approx(rt, list(percentiles), accuracy)
    result = (
        access.where(rt.isNotNull())
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("samples"), sketch.alias("_q"))
    )
    return result.select(
        "day",
        "samples",
        *[F.get(F.col("_q"), i).alias(_pct_name(p)) for i, p in enumerate(percentiles)],
    )


def distinct_clients_per_day_approx(access: DataFrame, rsd: float = 0.01) -> DataFrame:
    """``day, requests, clients, urls`` with HyperLogLog++ distinct estimates.

    The sketch has a fixed size per day, so no shuffle of distinct values is
    needed; ``rsd`` is the relative standard deviation.
    """
    return access.groupBy("day").agg(
        F.count(F.lit(1)).alias("requests"),
        F.approx_count_distinct("ip", rsd).alias("clients"),
        F.approx_count_distinct("url", rsd).alias("urls"),
    )


def most_requested_urls_per_day(access: DataFrame, k: int = 10) -> DataFrame:
    """``day, rank, url, times``: each day's ``k`` most requested URLs.

    Counts are exact, so they meet any counting-error bound; partial
    aggregation collapses a hot URL inside each task and the per-day limit
    is applied before the shuffle to the ranking step.
    """
    per_url = (
        access.where(F.col("url").isNotNull())
        .groupBy("day", "url")
        .agg(F.count(F.lit(1)).alias("times"))
    )
    order = [F.col("times").desc(), F.col("url").asc()]
    ranked = top_k_per_group(per_url, ["day"], order, k)
    return ranked.select("day", "rank", "url", "times")
