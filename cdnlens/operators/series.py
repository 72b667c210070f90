"""Measurements on an even grid of time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cdnlens.functions.logtime import seconds_as_text, wall_clock_seconds

_TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
#: Hours of a gap that are generated together, so that no gap is too long for memory.
_STRETCH = 1000


def hourly_without_gaps(readings: DataFrame) -> DataFrame:
    """The mean value of every hour between a sensor's first and last reading.

    ``readings`` has ``sensor, ts, value``; those with a null sensor, a ``ts``
    that is no full time or a value that is not finite are left out. Returns
    ``sensor, hour, readings, value``. An hour without readings has the value
    on the straight line between its neighbours with readings. Readings are
    summed up by hour before a sensor's hours are ordered.
    """
    second = F.when(F.col("ts").rlike(_TIME), wall_clock_seconds("ts"))
    infinite = F.col("value").isNull() | F.isnan("value") | (F.abs("value") == float("inf"))
    hours = (
        readings.where(F.col("sensor").isNotNull() & ~infinite)
        .select("sensor", F.floor(second / 3600).alias("at"), "value")
        .where("at is not null")
        .groupBy("sensor", "at")
        .agg(F.count(F.lit(1)).alias("readings"), F.avg("value").alias("value"))
    )
    in_order = Window.partitionBy("sensor").orderBy("at")
    spans = hours.select(
        "*",
        F.coalesce(F.lead("at").over(in_order), F.col("at") + 1).alias("next_at"),
        F.coalesce(F.lead("value").over(in_order), "value").alias("next_value"),
    )
    length = F.col("next_at") - F.col("at")
    stretches = spans.select(
        "*", F.explode(F.sequence(F.lit(0).cast("bigint"), length - 1, F.lit(_STRETCH).cast("bigint"))).alias("from")
    )
    steps = stretches.select(
        "*", F.explode(F.sequence("from", F.least(F.col("from") + (_STRETCH - 1), length - 1))).alias("step")
    )
    between = F.col("value") + (F.col("next_value") - F.col("value")) * F.col("step") / length
    return steps.select(
        "sensor",
        seconds_as_text((F.col("at") + F.col("step")) * 3600).alias("hour"),
        F.when(F.col("step") == 0, F.col("readings")).otherwise(0).alias("readings"),
        F.when(F.col("step") == 0, F.col("value")).otherwise(between).alias("value"),
    )
