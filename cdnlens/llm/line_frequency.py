"""Quality rules from how often a line recurs across the documents of a host.

Template lines (menus, notices, slogans) stand in many different documents of
one source. They are found by counting, per source, the distinct documents that
hold each normalised line; lines above the limit are removed, and documents
that have little else are rejected. Copies of one document count once: what is
counted is the hash of the whole normalised text, which copies share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnlens.llm.shared import WORD_SPACE_CHARS, text_or_empty, words_of
from cdnlens.operators.layout import evaluate_once
from cdnlens.sources.tables import read_table

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.lower(F.btrim(line, F.lit(WORD_SPACE_CHARS))))


def _has_word(line: Column) -> Column:
    return F.btrim(line, F.lit(WORD_SPACE_CHARS)) != ""


def _row_key() -> Column:
    """Tells rows with the same ``doc_id`` apart by content; identical rows share it."""
    return F.xxhash64("source", "text")


def text_statistics(docs: DataFrame, keep: list[str]) -> DataFrame:
    """Word, symbol and repetition counts of each whole text, beside the columns ``keep``.

    ``n_repeat_words`` counts the words inside three-word windows that occur at
    least twice in the text. Windows are compared by 64-bit hash.
    """
    text = F.col("text")
    lines = F.filter(F.split("text", "\n"), _has_word)
    step = evaluate_once(
        docs.withColumn("text", text_or_empty()).select(*keep, "text", words_of(text).alias("words"))
    )
    joined = F.concat_ws("", "words")
    step = evaluate_once(
        step.select(
            *keep,
            F.size("words").cast("long").alias("n_words"),
            F.length(joined).cast("long").alias("word_chars"),
            (F.length(joined) - F.length(F.translate(joined, SYMBOLS, "")))
            .cast("long")
            .alias("n_symbols"),
            (F.size(lines) - F.size(F.array_distinct(lines))).cast("long").alias("n_dup_lines"),
            F.transform("words", lambda w: F.xxhash64(w)).alias("hashes"),
        )
    )
    n = F.size("hashes")
    pairs = F.zip_with("hashes", F.slice("hashes", F.lit(2), n), lambda a, b: F.xxhash64(a, b))
    windows = F.zip_with(pairs, F.slice("hashes", F.lit(3), n), lambda a, b: F.xxhash64(a, b))
    kept = [*keep, "n_words", "word_chars", "n_symbols", "n_dup_lines"]
    step = evaluate_once(
        step.select(
            *kept,
            F.when(n < 4, F.array().cast("array<bigint>"))
            .otherwise(F.slice(windows, F.lit(1), F.greatest(n - 2, F.lit(0))))
            .alias("windows"),
        )
    )
    placed = F.array_sort(F.transform("windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    step = evaluate_once(
        step.select(
            *kept,
            F.when(F.size(F.array_distinct("windows")) < F.size("windows"), placed).alias("placed"),
        )
    )

    def same(x: Column, j: Column) -> Column:
        return F.get("placed", j)["h"] == x["h"]

    repeated = F.array_sort(
        F.filter(
            F.transform(
                "placed",
                lambda x, j: F.when(
                    (F.coalesce(same(x, j + 1), F.lit(False)))
                    | ((j > 0) & same(x, F.greatest(j - 1, F.lit(0)))),
                    x["i"],
                ),
            ),
            lambda i: i.isNotNull(),
        )
    )
    step = evaluate_once(step.select(*kept, repeated.alias("starts")))
    # Each repeated window covers three words, less those the next one covers too.
    covered = F.aggregate(
        F.zip_with(
            "starts",
            F.slice("starts", F.lit(2), F.greatest(F.size("starts"), F.lit(0))),
            lambda a, b: F.coalesce(F.least(b - a, F.lit(3)), F.lit(3)),
        ),
        F.lit(0),
        lambda total, x: total + x,
    )
    return step.select(*kept, F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"))


def host_lines(docs: DataFrame) -> DataFrame:
    """Every line with a word: ``doc_id, source, row_key, pos, line, n_chars, seen_in``.

    ``line`` is the hash of the normalised line. ``seen_in`` stands for the
    document that the line is seen in: the hash of all its normalised lines.
    """
    lines = F.transform(
        F.filter(F.split(text_or_empty(), "\n"), _has_word),
        lambda x, i: F.struct(
            i.alias("pos"), _line_hash(x).alias("line"), F.length(x).alias("n_chars")
        ),
    )
    step = evaluate_once(
        docs.select("doc_id", "source", _row_key().alias("row_key"), lines.alias("lines"))
    )
    return step.select(
        "doc_id", "source", "row_key", F.xxhash64("lines.line").alias("seen_in"), F.inline("lines")
    ).select("doc_id", "source", "row_key", "pos", "line", "n_chars", "seen_in")


def frequent_lines(docs: DataFrame, max_share: float, min_documents: int) -> DataFrame:
    """Lines in over ``max_share`` of a source's documents and in over ``min_documents``.

    Returns ``source, line, documents``. Documents without a source form a
    source of their own.
    """
    counted = (
        host_lines(docs)
        .groupBy("source", "line", "seen_in")
        .agg(F.lit(1).alias("one"))
        .groupBy("source", "line")
        .agg(F.count("one").alias("documents"))
        .where(F.col("documents") > min_documents)
    )
    hosts = docs.groupBy(F.col("source").alias("host")).agg(
        F.count(F.lit(1)).alias("host_documents")
    )
    return counted.join(
        hosts,
        F.col("source").eqNullSafe(F.col("host"))
        & (F.col("documents") > max_share * F.col("host_documents")),
    ).select("source", "line", "documents")


def removed_lines(docs: DataFrame, frequent: DataFrame) -> DataFrame:
    """The frequent lines in each document: ``of_doc, of_key, removed``.

    ``removed`` has position, hash and length of each such line. Rows repeated
    whole share one result.
    """
    marked = frequent.select(F.col("source").alias("host"), F.col("line").alias("frequent"))
    return (
        host_lines(docs)
        .join(
            marked,
            F.col("source").eqNullSafe(F.col("host")) & (F.col("line") == F.col("frequent")),
            "left_semi",
        )
        .groupBy(F.col("doc_id").alias("of_doc"), F.col("row_key").alias("of_key"))
        .agg(F.collect_set(F.struct("pos", "line", "n_chars")).alias("removed"))
    )


def _judged(
    docs: DataFrame, keep: list[str], max_share: float, min_documents: int, min_left: float
) -> DataFrame:
    """Every row of ``docs`` with its statistics, frequent lines and verdict."""
    removed = removed_lines(docs, frequent_lines(docs, max_share, min_documents))
    sized = docs.withColumn("row_key", _row_key()).withColumn("all_chars", F.length("text"))
    stats = text_statistics(sized, ["doc_id", "row_key", "all_chars", *keep])
    joined = stats.join(
        removed,
        F.col("doc_id").eqNullSafe(F.col("of_doc")) & (F.col("row_key") == F.col("of_key")),
        "left",
    )
    gone = F.aggregate("removed.n_chars", F.lit(0), lambda total, n: total + n)
    depleted = F.coalesce(
        F.col("all_chars") - gone < min_left * F.col("all_chars"), F.lit(False)
    )
    failed = (F.col("n_words") < MIN_WORDS) | (
        100 * F.col("n_repeat_words") > 50 * F.col("n_words")
    )
    return joined.withColumn("base_failed", failed).withColumn("kept", ~failed & ~depleted)


def quality_verdicts(
    docs: DataFrame, max_share: float = 0.01, min_documents: int = 20, min_left: float = 0.3
) -> DataFrame:
    """Statistics and verdict for every document.

    A document fails the base rules with under 50 words, or with over half of
    its words in repeated three-word windows. Otherwise it is rejected when
    removing its source's frequent lines leaves under ``min_left`` of its
    characters. Null texts count as empty; repeated rows get the same verdict.
    Input columns other than doc_id, source and text are ignored.
    """
    judged = _judged(
        docs.select("doc_id", "source", "text"), [], max_share, min_documents, min_left
    )
    return judged.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.coalesce(F.size("removed"), F.lit(0)).alias("n_frequent_lines"),
    )


def without_frequent_lines(
    docs: DataFrame, max_share: float = 0.01, min_documents: int = 20, min_left: float = 0.3
) -> DataFrame:
    """The accepted documents, with the frequent lines of their source taken out.

    Columns are those of ``docs``; only ``text`` changes.
    """
    packed = docs.select(
        "doc_id", "source", "text", F.struct(*[F.col(c) for c in docs.columns]).alias("row")
    )
    judged = _judged(packed, ["row"], max_share, min_documents, min_left).where("kept")
    lines = F.split("row.text", "\n")
    left = F.filter(
        lines, lambda x: ~_has_word(x) | ~F.array_contains("removed.line", _line_hash(x))
    )
    text = F.when(F.col("removed").isNull(), F.col("row.text")).otherwise(F.array_join(left, "\n"))
    return judged.select(
        *[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in docs.columns]
    )


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality statistics and verdicts of all ``documents``."""
    return quality_verdicts(read_table(spark, data_dir, "documents"))
