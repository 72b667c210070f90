"""Report jobs over the typed access table ``access_log`` of a data folder.

Each job takes ``(spark, data_dir)`` plus its parameters. The ``*_SQL``
constants state the same results in plain SQL over tables named like the
data folder's files; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cdnlens.operators import reports as R
from cdnlens.sources.files import scan_day_partitions
from cdnlens.sources.tables import table_path

DEFAULT_DAY = R.DEFAULT_DAY


def _access(spark: SparkSession, data_dir: str) -> DataFrame:
    """``access_log`` read with its declared schema: a single Parquet file or
    the day-partitioned folder the build jobs write (``day`` stays text and
    day filters prune folders)."""
    return scan_day_partitions(spark, table_path(data_dir, "access_log"))


def daily_url_visits(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return R.url_visits_for_day(_access(spark, data_dir), day)


def daily_url_visits_sql(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    return R.url_visits_for_day_sql(spark, _access(spark, data_dir), day)


def daily_url_traffic(spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY) -> DataFrame:
    return R.url_traffic_for_day(_access(spark, data_dir), day)


def daily_url_traffic_sql(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY
) -> DataFrame:
    return R.url_traffic_for_day_sql(spark, _access(spark, data_dir), day)


def top_k_urls_by_visits(
    spark: SparkSession, data_dir: str, day: str = DEFAULT_DAY, k: int = 20
) -> DataFrame:
    return R.top_visited_urls(spark, _access(spark, data_dir), day, k)


def top_urls_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_urls_per_day(_access(spark, data_dir), k)


def top_clients_by_traffic(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_clients_by_traffic(_access(spark, data_dir), k)


def error_urls_per_day(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.error_urls_per_day(_access(spark, data_dir), k)


def origin_traffic_by_url(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return R.origin_traffic_by_url(_access(spark, data_dir), k)


def daily_request_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.daily_request_totals(_access(spark, data_dir))


def hourly_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.hourly_traffic(_access(spark, data_dir))


def status_code_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.status_code_mix(_access(spark, data_dir))


def cache_hit_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.cache_hit_ratio(_access(spark, data_dir))


def referer_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.referer_traffic(_access(spark, data_dir))


def user_agent_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.user_agent_traffic(_access(spark, data_dir))


def traffic_by_method_protocol(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.traffic_by_method_protocol(_access(spark, data_dir))


def ip_family_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.ip_family_mix(_access(spark, data_dir))


def derive_day_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.derive_day_key(_access(spark, data_dir))


def response_time_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.response_time_percentiles(_access(spark, data_dir))


def response_time_percentiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.response_time_percentiles_approx(_access(spark, data_dir))


def distinct_clients_per_day_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.distinct_clients_per_day_approx(_access(spark, data_dir))


def approx_top_urls(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.most_requested_urls_per_day(_access(spark, data_dir), k)


def register_access_logs(
    spark: SparkSession, table_path: str, view: str = R.ACCESS_VIEW
) -> DataFrame:
    """Register a stored access table as a SQL view (``access_logs``) for
    ad-hoc queries; a ``day`` filter in the SQL prunes the day folders."""
    stored = scan_day_partitions(spark, table_path)
    stored.createOrReplaceTempView(view)
    return stored


def top_daily_traffic(
    spark: SparkSession, table_path: str, day: str = DEFAULT_DAY, k: int = 20, form: str = "table"
) -> DataFrame:
    """The ``k`` URLs with the most bytes on ``day`` from a stored table.

    ``table_path`` is a day-partitioned access table; it is read with a
    declared schema (``day`` stays text) and only the ``day`` folder is
    scanned. ``form`` picks the table-API or the SQL form (view
    ``access_logs``); both return the same rows.
    """
    stored = scan_day_partitions(spark, table_path)
    if form == "sql":
        return R.top_urls_by_traffic_for_day_sql(spark, stored, day, k)
    if form == "table":
        return R.top_urls_by_traffic_for_day(stored, day, k)
    raise ValueError("form must be 'table' or 'sql'")


# --- the same results in SQL, over tables named like the data files ----------

DAILY_URL_VISITS_SQL = """
SELECT day, url, count(url) AS times FROM access_log WHERE day = '20250307'
GROUP BY day, url ORDER BY times DESC, url ASC NULLS FIRST
"""

DAILY_URL_VISITS_SQL_SQL = """
SELECT day, url, count(*) AS times FROM access_log WHERE day = '20250307'
GROUP BY day, url ORDER BY times DESC, url ASC NULLS FIRST
"""

DAILY_URL_TRAFFIC_SQL = """
SELECT day, url, CAST(sum(size) AS BIGINT) AS traffics FROM access_log WHERE day = '20250307'
GROUP BY day, url ORDER BY traffics DESC NULLS LAST, url ASC NULLS FIRST
"""

TOP_K_URLS_BY_VISITS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY times DESC, url ASC NULLS FIRST) AS INTEGER) AS rank,
       day, url, times
FROM (SELECT day, url, count(*) AS times FROM access_log WHERE day = '20250307' GROUP BY day, url)
QUALIFY rank <= 20
"""

TOP_URLS_PER_DAY_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, url, times, traffics FROM (
  SELECT day, url, count(*) AS times, CAST(sum(size) AS BIGINT) AS traffics,
         row_number() OVER (PARTITION BY day
                            ORDER BY sum(size) DESC NULLS LAST, url ASC NULLS FIRST) AS rank
  FROM access_log GROUP BY day, url) WHERE rank <= 10
"""

TOP_CLIENTS_BY_TRAFFIC_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, ip, requests, traffics FROM (
  SELECT day, ip, count(*) AS requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS traffics,
         row_number() OVER (PARTITION BY day
                            ORDER BY coalesce(sum(size), 0) DESC, ip ASC NULLS FIRST) AS rank
  FROM access_log GROUP BY day, ip) WHERE rank <= 10
"""

ERROR_URLS_PER_DAY_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, url, errors, server_errors FROM (
  SELECT day, url, count(*) AS errors,
         count(*) FILTER (WHERE substr(status, 1, 1) = '5') AS server_errors,
         row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, url ASC NULLS FIRST) AS rank
  FROM access_log WHERE length(status) = 3 AND substr(status, 1, 1) IN ('4', '5')
  GROUP BY day, url) WHERE rank <= 10
"""

ORIGIN_TRAFFIC_BY_URL_SQL = """
SELECT CAST(rank AS INTEGER) AS rank, url, misses, origin_bytes FROM (
  SELECT url, count(*) AS misses, CAST(coalesce(sum(size), 0) AS BIGINT) AS origin_bytes,
         row_number() OVER (ORDER BY coalesce(sum(size), 0) DESC, url ASC NULLS FIRST) AS rank
  FROM access_log WHERE hit IS DISTINCT FROM 'HIT' GROUP BY url) WHERE rank <= 20
"""

DAILY_REQUEST_TOTALS_SQL = """
SELECT day, count(*) AS requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       count(DISTINCT url) AS urls, count(DISTINCT ip) AS clients
FROM access_log GROUP BY day
"""

HOURLY_TRAFFIC_SQL = """
SELECT day, CAST(substr(time, 12, 2) AS INTEGER) AS hour, count(*) AS requests,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM access_log GROUP BY 1, 2
"""

STATUS_CODE_MIX_SQL = """
SELECT day, status, count(*) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY day) AS share
FROM access_log GROUP BY day, status
"""

CACHE_HIT_RATIO_SQL = """
SELECT day, count(*) AS requests, count(*) FILTER (WHERE hit = 'HIT') AS hits,
       count(*) FILTER (WHERE hit = 'HIT') / count(*) AS hit_ratio,
       CASE WHEN coalesce(sum(size), 0) = 0 THEN NULL
            ELSE coalesce(sum(size) FILTER (WHERE hit = 'HIT'), 0) / sum(size) END
         AS byte_hit_ratio
FROM access_log GROUP BY day
"""

REFERER_TRAFFIC_SQL = """
SELECT referer, count(*) AS requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM access_log GROUP BY referer
"""

USER_AGENT_TRAFFIC_SQL = """
SELECT ua, count(*) AS requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       count(DISTINCT ip) AS clients
FROM access_log GROUP BY ua
"""

TRAFFIC_BY_METHOD_PROTOCOL_SQL = """
SELECT day, method, protocol, count(*) AS requests,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM access_log GROUP BY day, method, protocol
"""

DERIVE_DAY_KEY_SQL = """
SELECT time, replace(substr(time, 1, 10), '-', '') AS day_key FROM access_log
"""

RESPONSE_TIME_PERCENTILES_SQL = """
WITH v AS (
  SELECT day, "responseTime" AS rt,
         row_number() OVER (PARTITION BY day ORDER BY "responseTime") AS pos,
         count(*) OVER (PARTITION BY day) AS n
  FROM access_log WHERE "responseTime" IS NOT NULL)
SELECT day, max(n) AS samples,
       max(rt) FILTER (WHERE pos = (n + 1) // 2) AS p50,
       max(rt) FILTER (WHERE pos = (9 * n + 9) // 10) AS p90,
       max(rt) FILTER (WHERE pos = (99 * n + 99) // 100) AS p99,
       max(rt) AS max_rt
FROM v GROUP BY day
"""

# Exact counts meet the estimate's error bound with no slack used.
APPROX_TOP_URLS_EXACT_SQL = """
SELECT day, CAST(rank AS INTEGER) AS rank, url, times FROM (
  SELECT day, url, count(*) AS times,
         row_number() OVER (PARTITION BY day ORDER BY count(*) DESC, url ASC) AS rank
  FROM access_log WHERE url IS NOT NULL GROUP BY day, url) WHERE rank <= 10
"""

IP_FAMILY_MIX_SQL = r"""
SELECT day,
       CASE WHEN regexp_full_match(ip, '[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}\.[0-9]{1,3}') THEN 'ipv4'
            WHEN contains(ip, ':') THEN 'ipv6' ELSE 'other' END AS family,
       count(*) AS requests, CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes,
       count(DISTINCT ip) AS clients
FROM access_log GROUP BY 1, 2
"""
