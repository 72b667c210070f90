"""Mixing sources to target weights by temperature.

Each source's share of the tokens is raised to an exponent between 0 (all
sources alike) and 1 (as they are) and the results are normalised. Bisection
finds the smallest exponent that keeps within a repetition limit, or the one at
which the weights reach a target entropy. The weights become token budgets:
whole passes over a source, then part of one. A source's documents are dealt
into blocks by hash; every pass has its own order of the blocks, and a partial
pass takes them in that order until its budget is used.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdnlens.llm.shared import text_or_empty, words_of
from cdnlens.sources.tables import read_table

BLOCKS = 256
MOST_PASSES = 2.0
_STEPS = 40


def _entropy(weights: list[float]) -> float:
    return -sum(w * math.log(w) for w in weights if w > 0)


def tempered(shares: list[float], exponent: float) -> list[float]:
    """Normalised powers of the shares; an empty source keeps weight 0."""
    powers = [s**exponent if s > 0 else 0.0 for s in shares]
    return [p / sum(powers) for p in powers]


def passes_needed(shares: list[float], exponent: float) -> float:
    """How often the most repeated source is read when the least repeated is read once."""
    rates = [w / s for w, s in zip(tempered(shares, exponent), shares, strict=True) if s > 0]
    return max(rates) / min(rates)


def mixing_exponent(
    shares: list[float], most_passes: float = MOST_PASSES, entropy: float | None = None
) -> float:
    """The exponent for a target entropy, or the flattest mix, within ``most_passes``."""
    if not any(shares):
        return 1.0

    def too_flat(exponent: float) -> bool:
        return passes_needed(shares, exponent) > most_passes or (
            entropy is not None and _entropy(tempered(shares, exponent)) > entropy
        )

    if not too_flat(0.0):
        return 0.0
    low, high = 0.0, 1.0
    for _ in range(_STEPS):
        middle = (low + high) / 2
        low, high = (middle, high) if too_flat(middle) else (low, middle)
    return high


def source_passes(
    docs: DataFrame, most_passes: float = MOST_PASSES, entropy: float | None = None
) -> DataFrame:
    """How often each source is read: ``mixed, passes``, with 1 for the least repeated.

    ``docs`` has ``source`` and ``n_tokens``. The table of sources, one row
    each, goes through the driver.
    """
    totals = docs.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).collect()
    every = sum(r["tokens"] for r in totals) or 1
    shares = [r["tokens"] / every for r in totals]
    exponent = mixing_exponent(shares, most_passes, entropy)
    weights = tempered(shares, exponent) if any(shares) else shares
    rates = [w / s if s else None for w, s in zip(weights, shares, strict=True)]
    least = min((r for r in rates if r), default=1.0)
    rows = [(t["source"], r / least if r else 1.0) for t, r in zip(totals, rates, strict=True)]
    return docs.sparkSession.createDataFrame(rows, "mixed string, passes double")


def mixed(
    docs: DataFrame,
    most_passes: float = MOST_PASSES,
    entropy: float | None = None,
    blocks: int = BLOCKS,
) -> DataFrame:
    """``docs`` repeated so that sources reach their target weights.

    Every document comes at least once and none over ``most_passes`` times,
    rounded up. Adds ``n_tokens`` (words of the text), ``pass`` (from 0) and
    ``place`` (0 to 1), by which to sort for an even mix; input columns of
    those names are replaced. Null texts have no tokens, and documents without
    a source are a source of their own.
    """
    added = ("n_tokens", "pass", "place")
    names = [c for c in docs.columns if c not in added]
    block = F.pmod(F.xxhash64("doc_id", F.xxhash64("text")), F.lit(blocks)).alias("mix_block")
    sized = docs.select(
        F.struct(*[F.col(c) for c in names]).alias("row"),
        "source",
        block,
        F.size(words_of(text_or_empty())).cast("long").alias("n_tokens"),
    )
    passes = source_passes(sized.select("source", "n_tokens"), most_passes, entropy)
    sizes = sized.groupBy("source", "mix_block").agg(F.sum("n_tokens").alias("tokens"))
    dealt = sizes.join(passes, F.col("source").eqNullSafe(F.col("mixed"))).select(
        "mixed",
        F.col("mix_block").alias("of_block"),
        "tokens",
        "passes",
        F.explode(F.sequence(F.lit(0), F.ceil("passes").cast("int") - 1)).alias("pass"),
    )
    # A source has as many rows per pass as there are blocks.
    a_pass = Window.partitionBy("mixed", "pass")
    order = a_pass.orderBy(F.xxhash64("mixed", "pass", "of_block"), "of_block")
    before = F.sum("tokens").over(order) - F.col("tokens")
    budget = F.least(F.col("passes") - F.col("pass"), F.lit(1.0)) * F.sum("tokens").over(a_pass)
    chosen = dealt.select(
        "*",
        F.row_number().over(order).alias("turn"),
        (before + F.col("tokens") / 2 <= budget).alias("within"),
    ).where((F.col("pass") == 0) | F.col("within"))
    plan = chosen.groupBy("mixed", "of_block", "passes").agg(
        F.collect_list(F.struct("pass", "turn")).alias("turns")
    )
    spread = F.pmod(F.xxhash64("row.doc_id", "turn.pass"), F.lit(1 << 20)) / (1 << 20)
    place = (F.col("turn.pass") + (F.col("turn.turn") - 1 + spread) / blocks) / F.col("passes")
    return (
        sized.join(
            plan,
            F.col("source").eqNullSafe(F.col("mixed")) & (F.col("mix_block") == F.col("of_block")),
        )
        .select("row", "n_tokens", "passes", F.explode("turns").alias("turn"))
        .select("row.*", "n_tokens", F.col("turn.pass").alias("pass"), F.least(place, F.lit(1.0)).alias("place"))
    )


def mixture_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mix of all ``documents``: which comes when, and how often."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return mixed(docs).select("doc_id", "source", "n_tokens", "pass", "place")
