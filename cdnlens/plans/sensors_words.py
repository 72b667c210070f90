"""Sensor readings from CSV text and token counts over free text.

``sensor_csv`` keeps CSV text one line per row, in file order by
``line_id``; lines equal to the header are no readings. ``word_lines`` holds free text with comma-separated tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cdnlens.operators import tables as TB
from cdnlens.operators.series import hourly_without_gaps
from cdnlens.sources.tables import read_table

# Every field as text; types are applied per column where a job needs them.
SENSOR_HEADER = "reading_id,ts,sensor,value,unit"
SENSOR_TEXT_SCHEMA = "reading_id string, ts string, sensor string, value string, unit string"
_NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def _reading_lines(spark: SparkSession, data_dir: str, header: str) -> DataFrame:
    return read_table(spark, data_dir, "sensor_csv").where(F.col("value") != F.lit(header))


def sensor_readings(spark: SparkSession, data_dir: str, header: str = SENSOR_HEADER) -> DataFrame:
    """Readings with the header's column names and types inferred from all lines.

    Lines equal to ``header`` are left out; every other line gives one row.
    Quoted fields may hold commas and an empty field is null. A column is
    ``bigint``, ``double`` or ``timestamp`` if all its values are, and text
    otherwise. ``sensor`` is a name and stays text, so ``007`` and ``7`` differ.
    """
    names = [n.strip() for n in header.split(",")]
    text_schema = ", ".join(f"`{n}` string" for n in names)
    rows = _reading_lines(spark, data_dir, header).select(F.from_csv("value", text_schema).alias("r"))
    rows = rows.select("r.*")
    types = ("bigint", "double", "timestamp")
    fits = rows.agg(
        *[
            F.coalesce(
                F.bool_and(F.col(n).isNull() | F.col(n).try_cast(t).isNotNull()), F.lit(False)
            ).alias(f"{n} {t}")
            for n in names
            for t in types
        ]
    ).first()
    inferred = {n: next((t for t in types if fits[f"{n} {t}"]), "string") for n in names}
    inferred["sensor"] = "string"
    return rows.select(*[F.col(n).try_cast(inferred[n]).alias(n) for n in names])


def sensor_counts(
    spark: SparkSession, data_dir: str, total: Observation | None = None
) -> DataFrame:
    """``sensor, count``: readings per exact sensor text, null sensor a group.

    The total number of readings goes to ``total`` as ``readings`` when the
    result is computed, at no extra pass.
    """
    readings = sensor_readings(spark, data_dir)
    readings = readings.observe(
        total or Observation("sensor readings"), F.count(F.lit(1)).alias("readings")
    )
    return readings.groupBy("sensor").agg(F.count(F.lit(1)).alias("count"))


def sensor_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """``count``: every non-header line, however malformed."""
    readings = _reading_lines(spark, data_dir, SENSOR_HEADER)
    return readings.agg(F.count(F.lit(1)).alias("count"))


def sensor_daily_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sensor, day, readings, valued, mean_value, min_value, max_value``.

    Lines are parsed with CSV quoting rules by ``from_csv`` (no staging or
    inference pass); ``day`` is the date part of ``ts`` as written, readings
    without a time are left out, and the statistics use the readings whose
    value is a number.
    """
    readings = _reading_lines(spark, data_dir, SENSOR_HEADER)
    rows = readings.select(F.from_csv("value", SENSOR_TEXT_SCHEMA).alias("r")).select("r.*")
    value = F.when(F.col("value").rlike(_NUMBER), F.col("value").try_cast("double"))
    dated = rows.where(F.col("ts").isNotNull() & (F.col("ts") != "")).select(
        "sensor",
        F.try_to_date(F.substring("ts", 1, 10), "yyyy-MM-dd").alias("day"),
        value.alias("v"),
    )
    return dated.groupBy("sensor", "day").agg(
        F.count(F.lit(1)).alias("readings"),
        F.count("v").alias("valued"),
        F.avg("v").alias("mean_value"),
        F.min("v").alias("min_value"),
        F.max("v").alias("max_value"),
    )


def sensor_gaps_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """``sensor, hour, readings, value`` for every hour from a sensor's first reading to its last.

    Readings without a sensor, a full time or a finite value are left out.
    """
    lines = _reading_lines(spark, data_dir, SENSOR_HEADER)
    rows = lines.select(F.from_csv("value", SENSOR_TEXT_SCHEMA).alias("r")).select("r.*")
    number = F.when(F.col("value").rlike(_NUMBER), F.col("value").try_cast("double"))
    return hourly_without_gaps(rows.select("sensor", "ts", number.alias("value")))


def comma_word_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.token_counts(read_table(spark, data_dir, "word_lines"))


def top_words(spark: SparkSession, data_dir: str, k: int = 20) -> DataFrame:
    return TB.top_tokens(read_table(spark, data_dir, "word_lines"), k)


# --- the same results in SQL, over tables named like the data files ------------
# A CSV field is either a double-quoted text without quotes inside, or text
# without commas or quotes; an empty field is null.

_CSV_FIELD = r'("[^"]*"|[^,"]*)'
_SENSOR_CTE = r"""
readings AS (
  SELECT regexp_extract(value, '^' || repeat('(?:"[^"]*"|[^,"]*),', 1) || '{f}', 1) AS ts_raw,
         regexp_extract(value, '^' || repeat('(?:"[^"]*"|[^,"]*),', 2) || '{f}', 1) AS sensor_raw,
         regexp_extract(value, '^' || repeat('(?:"[^"]*"|[^,"]*),', 3) || '{f}', 1) AS value_raw
  FROM sensor_csv
  WHERE value <> (SELECT value FROM sensor_csv ORDER BY line_id LIMIT 1)),
typed AS (
  SELECT nullif(trim(ts_raw, '"'), '') AS ts, nullif(trim(sensor_raw, '"'), '') AS sensor,
         TRY_CAST(nullif(trim(value_raw, '"'), '') AS DOUBLE) AS v
  FROM readings)
""".replace("{f}", _CSV_FIELD)

SENSOR_COUNTS_SQL = "WITH " + _SENSOR_CTE + "SELECT sensor, count(*) AS count FROM typed GROUP BY sensor"

SENSOR_ROW_COUNT_SQL = """
SELECT count(*) AS count FROM sensor_csv
WHERE value <> (SELECT value FROM sensor_csv ORDER BY line_id LIMIT 1)
"""

SENSOR_DAILY_STATS_SQL = "WITH " + _SENSOR_CTE + """
SELECT sensor, TRY_CAST(substr(ts, 1, 10) AS DATE) AS day, count(*) AS readings,
       count(v) AS valued, avg(v) AS mean_value, min(v) AS min_value, max(v) AS max_value
FROM typed WHERE ts IS NOT NULL GROUP BY 1, 2
"""

SENSOR_GAPS_FILLED_SQL = "WITH " + _SENSOR_CTE + r""",
hours AS (
  SELECT sensor, epoch_ms(TRY_CAST(ts AS TIMESTAMP)) // 3600000 AS h, count(*) AS readings, avg(v) AS v
  FROM typed
  WHERE sensor IS NOT NULL AND isfinite(v) AND TRY_CAST(ts AS TIMESTAMP) IS NOT NULL
    AND regexp_full_match(ts, '\d{4}-\d\d-\d\d \d\d:\d\d:\d\d')
  GROUP BY 1, 2),
grid AS (SELECT sensor, unnest(range(min(h), max(h) + 1)) AS h FROM hours GROUP BY sensor)
SELECT g.sensor, strftime(make_timestamp(g.h * 3600000000), '%Y-%m-%d %H:00:00') AS hour,
       CASE WHEN a.h = g.h THEN a.readings ELSE 0 END AS readings,
       CASE WHEN a.h = g.h THEN a.v ELSE a.v + (b.v - a.v) * (g.h - a.h) / (b.h - a.h) END AS value
FROM grid g ASOF JOIN hours a ON g.sensor = a.sensor AND g.h >= a.h
ASOF JOIN hours b ON g.sensor = b.sensor AND g.h <= b.h
"""

_WORDS_CTE = """
words AS (
  SELECT unnest(CASE WHEN value = '' THEN ['']
                     WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
                     ELSE string_split(rtrim(value, ','), ',') END) AS word
  FROM word_lines)
"""

COMMA_WORD_COUNT_SQL = "WITH " + _WORDS_CTE + "SELECT word, count(*) AS count FROM words GROUP BY word"

TOP_WORDS_SQL = "WITH " + _WORDS_CTE + """
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, word ASC) AS INTEGER) AS rank,
       word, count(*) AS count
FROM words GROUP BY word ORDER BY rank LIMIT 20
"""
