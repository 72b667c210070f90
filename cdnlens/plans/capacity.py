"""Jobs for billing, for sizing caches and for watching single clients.

The ``*_SQL`` constants state the same results in plain SQL over tables named
like the data folder's files; the tests compare both.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnlens.operators import capacity, clients, prefetch
from cdnlens.plans.log_jobs import DISTINCT_REQUESTS_CTE, distinct_requests, edge_pop
from cdnlens.sources.files import scan_day_partitions
from cdnlens.sources.tables import read_table, table_path


def billing_bandwidth_p95(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each host is billed for: its 95th-percentile bandwidth per month."""
    lines = read_table(spark, data_dir, "edge_log_lines")
    outputs = [F.col("time"), capacity.url_host().alias("host"), F.col("size")]
    return capacity.bandwidth_p95(distinct_requests(lines, ["time", "url", "size"], outputs))


def avoidable_origin_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Origin fetches that an hour of caching would have saved, per edge site and day."""
    fields = ["url", "time", "day", "hit", "size"]
    lines = read_table(spark, data_dir, "edge_log_lines")
    requests = distinct_requests(lines, fields, [F.col(c) for c in fields])
    return capacity.avoidable_fetches(requests.withColumn("pop", edge_pop()))


def cache_capacity_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """How large a cache must be to serve given shares of each day's requests."""
    return capacity.cache_capacity(scan_day_partitions(spark, table_path(data_dir, "access_log")))


def client_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Length, requests, URLs and bytes of every client's visits."""
    return clients.client_visits(scan_day_partitions(spark, table_path(data_dir, "access_log")))


def client_peak_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The busiest minute of every address, for rate limits and abuse reports."""
    return clients.client_peak_rates(scan_day_partitions(spark, table_path(data_dir, "access_log")))


def prefetch_rules(spark: SparkSession, data_dir: str, min_followed: int = 2) -> DataFrame:
    """URLs that clients fetch within half an hour of another one, for fetching them ahead."""
    return prefetch.prefetch_rules(read_table(spark, data_dir, "access_log"), min_followed)


BILLING_BANDWIDTH_P95_SQL = "WITH " + DISTINCT_REQUESTS_CTE + r""",
slots AS (
  SELECT day[1:6] AS month, second // 300 AS slot, sum(size) AS b,
         CASE WHEN contains(url, '://') THEN
           translate(regexp_extract(url, '^.*?://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') END AS host
  FROM requests GROUP BY ALL),
months AS (
  SELECT month, host, sum(b) AS bytes, list(b) AS busy,
         288 * day(last_day(strptime(month || '01', '%Y%m%d'))) AS n
  FROM slots GROUP BY month, host),
filled AS (
  SELECT *, list_sort(list_concat(busy, [0 FOR i IN range(n - len(busy))])) AS every FROM months)
SELECT month, host, CAST(bytes AS BIGINT) AS bytes, CAST(every[-1] AS BIGINT) AS peak_bytes,
       CAST(every[(95 * n + 99) // 100] AS BIGINT) AS p95_bytes,
       CAST(every[(95 * n + 99) // 100] AS DOUBLE) * 8 / 300 / 1000000 AS p95_mbps
FROM filled
"""

AVOIDABLE_ORIGIN_FETCHES_SQL = "WITH " + DISTINCT_REQUESTS_CTE + r""",
seen AS (
  SELECT *, split_part(file, '/', 1) AS pop, hit <> 'HIT' AS missed FROM requests),
told AS (
  SELECT *, missed AND count(*) OVER (
    PARTITION BY pop, url ORDER BY second RANGE BETWEEN 3600 PRECEDING AND 1 PRECEDING) > 0 AS saved
  FROM seen)
SELECT pop, day, count(*) AS requests, count(*) FILTER (missed) AS misses,
       count(*) FILTER (saved) AS avoidable,
       CAST(coalesce(sum(size) FILTER (saved), 0) AS BIGINT) AS avoidable_bytes
FROM told GROUP BY pop, day
"""

CACHE_CAPACITY_PLAN_SQL = """
WITH urls AS (
  SELECT day, url, count(*) AS times, coalesce(max(size), 0) AS size
  FROM access_log WHERE url IS NOT NULL GROUP BY day, url),
placed AS (
  SELECT *, sum(times) OVER (PARTITION BY day ORDER BY times DESC, url) - times AS before,
         sum(times) OVER (PARTITION BY day) AS total
  FROM urls)
SELECT day, target, count(*) AS urls, CAST(sum(times) AS BIGINT) AS requests,
       CAST(sum(size) AS BIGINT) AS cache_bytes
FROM placed, (SELECT unnest([50, 80, 90, 95, 99]) AS target)
WHERE before * 100 < total * target GROUP BY day, target
"""

_TIMED_CTE = """
timed AS (
  SELECT *, epoch_ms(CAST(time AS TIMESTAMP)) // 1000 AS second
  FROM access_log WHERE day IS DISTINCT FROM '19700101')
"""

CLIENT_VISITS_SQL = "WITH " + _TIMED_CTE + """,
paused AS (
  SELECT *, coalesce(second - lag(second) OVER (PARTITION BY ip, ua ORDER BY second) > 1800, true)
    AS starts
  FROM timed),
numbered AS (
  SELECT *, count(*) FILTER (starts) OVER (
    PARTITION BY ip, ua ORDER BY second ROWS UNBOUNDED PRECEDING) AS visit
  FROM (SELECT * FROM paused))
SELECT ip, ua, min(time) AS started, max(time) AS ended, max(second) - min(second) AS seconds,
       count(*) AS requests, count(DISTINCT url) AS urls,
       CAST(coalesce(sum(size), 0) AS BIGINT) AS bytes
FROM numbered GROUP BY ip, ua, visit
"""

CLIENT_PEAK_RATES_SQL = "WITH " + _TIMED_CTE + """,
windows AS (
  SELECT ip, time, count(*) OVER (
    PARTITION BY ip ORDER BY second RANGE BETWEEN CURRENT ROW AND 59 FOLLOWING) AS inside
  FROM timed)
SELECT ip, count(*) AS requests, max(inside) AS peak,
       min(time) FILTER (inside = top) AS peak_start
FROM (SELECT *, max(inside) OVER (PARTITION BY ip) AS top FROM windows) GROUP BY ip
"""

PREFETCH_RULES_SQL = """
WITH kept AS (
  SELECT url, ip, ua, epoch_ms(CAST(time AS TIMESTAMP)) // 1000 AS second, row_number() OVER () AS id
  FROM access_log WHERE url IS NOT NULL AND day IS DISTINCT FROM '19700101'),
totals AS (SELECT url, count(*) AS requests FROM kept GROUP BY url),
pairs AS (
  SELECT a.url, b.url AS next_url, count(DISTINCT a.id) AS followed
  FROM kept a JOIN kept b ON a.ip IS NOT DISTINCT FROM b.ip AND a.ua IS NOT DISTINCT FROM b.ua
    AND a.url <> b.url AND b.second BETWEEN a.second + 1 AND a.second + 1800
  GROUP BY ALL HAVING followed >= 2)
SELECT p.url, next_url, t.requests, followed, followed / t.requests AS confidence,
       followed / t.requests / (n.requests / (SELECT count(*) FROM kept)) AS lift
FROM pairs p JOIN totals t ON p.url = t.url JOIN totals n ON next_url = n.url
"""
