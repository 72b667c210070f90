"""Fail or quarantine rows that carry a rejection reason."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ON_ERROR = ("fail", "quarantine")


def check_on_error(on_error: str) -> None:
    if on_error not in ON_ERROR:
        raise ValueError(f"on_error must be one of {ON_ERROR}, got {on_error!r}")


def fail_on_reason(df: DataFrame, reason: Column, what: str) -> DataFrame:
    """Keep ``df`` as is, but stop the job at the first row with a reason.

    The check sits in a filter, so column pruning cannot remove it.
    """
    message = F.concat(F.lit(f"malformed {what}: "), reason)
    return df.where(F.when(reason.isNotNull(), F.raise_error(message)).otherwise(F.lit(True)))
