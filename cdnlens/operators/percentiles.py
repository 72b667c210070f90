"""Exact percentiles of counted values, without a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def rank_needed(p: float, n: Column) -> Column:
    """ceil(p * n) in exact arithmetic: p as a fraction, decimals, no doubles."""
    frac = Fraction(str(p))
    num, den = frac.numerator, frac.denominator
    scaled = (n.cast("decimal(38,0)") * F.lit(num) + F.lit(den - 1)).cast("decimal(38,0)")
    return F.floor(scaled / F.lit(den).cast("decimal(38,0)")).cast("bigint")


def counted_percentiles(
    counts: DataFrame, group: str, value: str, percentiles: Sequence[float], width: int
) -> DataFrame:
    """Nearest-rank percentiles per group of ``counts (group, value, n)``.

    The p-th percentile is the smallest value with at least ceil(p·n) values at
    or below it. Returns the group and ``found``, the percentiles in order.

    Values are first counted in cells of ``width``; a running count over the
    cells tells which one holds a rank, and only the values of that cell are
    put in order. A task so handles the cells of a group or the values of a
    cell, never all values of a group.
    """
    celled = counts.select(group, value, "n", F.expr(f"`{value}` div {width}L").alias("cell"))
    in_order = Window.partitionBy(group).orderBy("cell")
    cells = (
        celled.groupBy(group, "cell")
        .agg(F.sum("n").alias("held"))
        .withColumn("upto", F.sum("held").over(in_order))
        .withColumn("total", F.sum("held").over(Window.partitionBy(group)))
    )
    ranks = F.array(*[rank_needed(p, F.col("total")) for p in percentiles])
    wanted = (
        cells.select(group, "cell", "held", "upto", F.posexplode(ranks).alias("k", "rank"))
        .where("rank <= upto and rank > upto - held")
        .select(group, "cell", "k", (F.col("rank") - F.col("upto") + F.col("held")).alias("rank"))
    )
    inside = Window.partitionBy(group, "cell", "k").orderBy(value)
    reached = (
        celled.join(wanted, [group, "cell"])
        .withColumn("upto", F.sum("n").over(inside))
        .where("upto >= rank")
    )
    picks = [F.min(F.when(F.col("k") == i, F.col(value))) for i in range(len(percentiles))]
    return reached.groupBy(group).agg(F.array(*picks).alias("found"))
