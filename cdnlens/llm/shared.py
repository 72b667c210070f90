"""Helpers that several training-data operators use."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextvars import ContextVar

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnlens.sources.workspace import scratch_path

#: White space between words: space, tab, line feed, vertical tab, form feed, carriage return.
WORD_SPACE = "[\\x20\\x09-\\x0D]+"
WORD_SPACE_CHARS = " \t\n\x0b\x0c\r"


#: Whether Spark removes the shuffle files of a query as soon as it has ended.
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Where tables go that are of use for a while only.
_passing_folder: ContextVar[str | None] = ContextVar("passing_folder", default=None)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the shared working folder and read it back.

    The result no longer depends on the executors that computed it, and
    generated row numbers in it stay as they are. Its shuffle files are of no
    more use then and leave the disk at once.
    """
    spark = df.sparkSession
    folder = _passing_folder.get()
    path = f"{folder}/{label}-{uuid.uuid4().hex[:12]}" if folder else scratch_path(spark, label)
    before = spark.conf.get(_SHUFFLE_CLEANUP, None)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        # A query takes the setting from the time when its last step was added.
        df.select("*").write.parquet(path)
    finally:
        if before is None:
            spark.conf.unset(_SHUFFLE_CLEANUP)
        else:
            spark.conf.set(_SHUFFLE_CLEANUP, before)
    return spark.read.schema(df.schema).parquet(path)


def stored_alone(spark: SparkSession, label: str, build: Callable[[], DataFrame]) -> DataFrame:
    """Store what ``build`` returns, and remove the tables that it stored on its way."""
    folder = scratch_path(spark, label)
    outer = _passing_folder.set(folder)
    try:
        result = build()
        _passing_folder.reset(outer)
        outer = None
        return stored(result, label)
    finally:
        if outer:
            _passing_folder.reset(outer)
        path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def text_or_empty(column: str = "text") -> Column:
    return F.coalesce(F.col(column), F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text, in order; an empty array where it has none."""
    trimmed = F.btrim(text, F.lit(WORD_SPACE_CHARS))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, WORD_SPACE)
    )


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: one in five, by its id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0, F.lit(False))
