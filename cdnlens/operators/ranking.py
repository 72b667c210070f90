"""Ordered reports: whole rankings, top-k, and top-k within each group."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with a 1-based rank.

    ``orderBy().limit()`` is planned as a distributed top-k
    (TakeOrderedAndProject): each task keeps k rows and only those are
    merged. The rank is then numbered over at most k rows.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    head = df.orderBy(*order).limit(k)
    w = Window.orderBy(*order)
    return head.withColumn(rank_col, F.row_number().over(w))


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_col: str = "rank",
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, with a 1-based rank.

    A ``row_number() <= k`` filter lets Spark insert a partial group limit
    before the shuffle, so each task sends at most k rows per group and a
    group holding most of the rows never reaches one task whole.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
