"""Output layout: how rows are spread over writer tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def bounded_day_layout(df: DataFrame, max_files_per_day: int) -> DataFrame:
    """Shuffle so that each ``day`` lands in at most ``max_files_per_day`` tasks.

    The salt is a hash of the whole row, so a retried task sees the same
    assignment (no ``rand``), and a day holding a large share of the rows is
    still split over ``max_files_per_day`` writers instead of one.
    """
    if max_files_per_day < 1:
        raise ValueError("max_files_per_day must be at least 1")
    salt = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(max_files_per_day))
    return df.repartition(F.col("day"), salt)


def evaluate_once(df: DataFrame) -> DataFrame:
    """Compute every column of ``df`` once per row before later filters.

    The optimizer pushes a filter below the projection that computes the
    columns it tests, copying their expressions into the filter; for a
    parser that means splitting each line again for every use of the tokens.
    Passing the row through a one-element generator keeps such filters above
    it, so the parse runs once.
    """
    return df.select(F.inline(F.array(F.struct(*[F.col(c) for c in df.columns]))))
