"""File sources and sinks: text, JSON Lines, CSV and Parquet.

Scans return lazy DataFrames so that column pruning and filters reach the
file reader. Sinks take the output path from the caller.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from cdnlens.schemas import ACCESS_LOG_SCHEMA


def scan_text(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """One row per line of a file or a folder of part files: ``value string``."""
    return spark.read.option("lineSep", "\n").text(path)


def scan_json(
    spark: SparkSession, path: str, schema: T.StructType | str | None = None
) -> DataFrame:
    """JSON Lines. Without a schema Spark infers one from every line; lines
    that are not JSON objects then appear in ``_corrupt_record``."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def scan_csv(
    spark: SparkSession,
    path: str,
    header: bool = True,
    infer_schema: bool = True,
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """CSV with quoting. Give a schema to skip the extra inference pass."""
    reader = spark.read.option("header", header)
    if schema is not None:
        reader = reader.schema(schema)
    else:
        reader = reader.option("inferSchema", infer_schema)
    return reader.csv(path)


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Parquet with its own schema, nested columns included."""
    return spark.read.parquet(path)


def scan_day_partitions(
    spark: SparkSession, path: str, schema: T.StructType = ACCESS_LOG_SCHEMA
) -> DataFrame:
    """Read a table stored under ``day=yyyyMMdd/`` folders.

    The declared schema keeps ``day`` a string without touching session
    settings. Spark moves partition columns to the end, so the stored column
    order is selected again. A filter on ``day`` prunes whole folders.
    """
    df = spark.read.schema(schema).parquet(path)
    return df.select(*[f.name for f in schema.fields])


def write_text(df: DataFrame, path: str, column: str = "value") -> None:
    """One line per row; refuses to write over an existing target."""
    (
        df.select(F.col(column).cast("string").alias("value"))
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .text(path)
    )


def write_day_partitions(
    df: DataFrame,
    path: str,
    max_files_per_day: int | None = None,
    mode: str = "overwrite",
    partition_overwrite: str = "static",
) -> None:
    """Write Parquet with one folder per ``day``.

    Rows are shuffled on ``day`` and a deterministic salt in
    ``[0, max_files_per_day)``, so each day is written by at most that many
    tasks and so holds at most that many files, while a heavy day still
    spreads over several tasks. With no cap, Spark's rebalance hint sizes the
    output partitions and splits skewed days adaptively.

    ``partition_overwrite='static'`` replaces the whole table;
    ``'dynamic'`` replaces only the days present in ``df``.
    """
    from cdnlens.operators.layout import bounded_day_layout

    cols = list(df.columns)
    if max_files_per_day is not None:
        laid_out = bounded_day_layout(df, max_files_per_day)
    else:
        laid_out = df.hint("rebalance", "day")
    (
        laid_out.select(*cols)
        .write.mode(mode)
        .option("partitionOverwriteMode", partition_overwrite)
        .partitionBy("day")
        .parquet(path)
    )


def write_json_append(df: DataFrame, path: str) -> None:
    """Append JSON Lines; fields whose value is null are left out."""
    df.write.mode("append").json(path)


def read_json_lines(
    spark: SparkSession, lines: DataFrame, schema: T.StructType | str, column: str = "value", keep: Sequence[str] = ()
) -> DataFrame:
    """Parse a column of JSON Lines text with a declared schema.

    A line that is not a JSON object, or has text after it, gives a row whose
    fields are all null; a field of the wrong kind is null while the others
    are kept. ``NaN`` and ``Infinity`` are no numbers.
    """
    options = {"mode": "PERMISSIVE", "allowNonNumericNumbers": "false"}
    parsed = F.from_json(F.when(is_one_object(F.col(column)), F.col(column)), schema, options)
    return lines.select(*keep, parsed.alias("_json")).select(*keep, "_json.*")


def is_one_object(line: Column) -> Column:
    """Whether nothing but white space follows the object that a JSON line starts with.

    The parser stops at the end of the first value. Inside an object, outside
    its strings, only a comma or a closing bracket can follow a brace.
    """
    bare = F.regexp_replace(line, r'"(?:[^"\\]++|\\.)*+"', "")
    return line.rlike(r"\}\s*\z") & ~bare.rlike(r"\}\s*[^\s,\]}]")


def replace_folder(spark: SparkSession, source: str, target: str) -> None:
    """Move folder ``source`` to ``target``; one that is there is set aside under a hidden name."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    old, new = path(target), path(source)
    store = old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    aside = path(old.getParent(), f".{old.getName()}-{uuid.uuid4().hex[:12]}")
    if store.exists(old) and not store.rename(old, aside):
        raise OSError(f"could not set {target} aside")
    if not store.rename(new, old):
        raise OSError(f"could not move {source} to {target}")
