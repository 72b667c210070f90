"""General table operators: people records, sensor readings, token counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdnlens.functions.text import is_int32_text, split_tokens
from cdnlens.operators.layout import evaluate_once
from cdnlens.operators.ranking import top_k
from cdnlens.operators.validation import check_on_error, fail_on_reason
from cdnlens.schemas import PEOPLE_SCHEMA
from cdnlens.sources.files import read_json_lines


def people_from_json_lines(lines: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """``name string, age double`` from JSON Lines text, one row per line.

    An integer age is exact, a fractional one kept; a missing, null or
    non-numeric age is null, and a line that is not a JSON object gives a
    row of nulls. Columns named in ``keep`` come first.
    """
    return read_json_lines(lines.sparkSession, lines, PEOPLE_SCHEMA, keep=keep)


def people_with_offset(people: DataFrame, offset: float = 10) -> DataFrame:
    """``name, age, num`` with ``num = age - offset``."""
    return people.select("name", "age", (F.col("age") - F.lit(offset)).alias("num"))


def people_self_join(people: DataFrame, key: str = "age") -> DataFrame:
    """Inner equi-join of the rows with themselves on ``key``.

    A key held by k rows gives k·k pairs, each row paired with itself too;
    null keys never match. Output columns are prefixed ``l_`` and ``r_``.
    """
    cols = people.columns
    left = people.select(*[F.col(c).alias(f"l_{c}") for c in cols])
    right = people.select(*[F.col(c).alias(f"r_{c}") for c in cols])
    return left.join(right, F.col(f"l_{key}") == F.col(f"r_{key}"), "inner")


def same_key_pair_counts(people: DataFrame, key: str = "age") -> DataFrame:
    """Per non-null key, its rows and the k·k pairs a self-join makes,
    computed without making the pairs."""
    return (
        people.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("people"))
        .withColumn("pairs", F.col("people") * F.col("people"))
    )


# --- delimited people lines ----------------------------------------------------


def people_from_delimited(lines: DataFrame, on_error: str = "quarantine"):
    """``id int, name string, age int`` from ``id,name,age`` lines.

    Fields are split on commas with trailing empty fields dropped; extra
    fields are ignored. A line with fewer than three fields, or an id or age
    that is not an optional sign and digits fitting 32 bits, is malformed.
    Returns ``(records, rejects)``; with ``on_error='fail'`` rejects is None
    and reading the records stops at the first malformed line.
    """
    check_on_error(on_error)
    parts = evaluate_once(lines.withColumn("_p", split_tokens(F.col("value"), ",")))
    f = [F.get(F.col("_p"), i) for i in range(3)]
    reason = F.when(F.size("_p") < 3, F.lit("too_few_fields")).when(
        ~(is_int32_text(f[0]) & is_int32_text(f[2])), F.lit("bad_integer")
    )
    parsed = evaluate_once(
        parts.select(
            "line_id",
            "value",
            reason.alias("reason"),
            f[0].try_cast("int").alias("id"),
            f[1].alias("name"),
            f[2].try_cast("int").alias("age"),
        )
    )
    if on_error == "fail":
        return fail_on_reason(parsed, F.col("reason"), "people line").select("id", "name", "age"), None
    records = parsed.where(F.col("reason").isNull()).select("id", "name", "age")
    rejects = parsed.where(F.col("reason").isNotNull()).select("line_id", "value", "reason")
    return records, rejects


# --- comma-separated tokens -----------------------------------------------------


def token_counts(lines: DataFrame, sep: str = ",") -> DataFrame:
    """``word, count``: occurrences of each exact token over all lines.

    Tokens follow :func:`split_tokens`; case, spaces and Unicode form are
    kept, the empty token counts. Counting is partial per task first, so a
    very common token is collapsed before the shuffle.
    """
    words = lines.select(F.explode(split_tokens(F.col("value"), sep)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("count"))


def top_tokens(lines: DataFrame, k: int = 20, sep: str = ",") -> DataFrame:
    """``rank, word, count``: the ``k`` most frequent tokens, ties by word in
    code-point order."""
    order: list[Column] = [F.col("count").desc(), F.col("word").asc()]
    return top_k(token_counts(lines, sep), order, k).select("rank", "word", "count")
