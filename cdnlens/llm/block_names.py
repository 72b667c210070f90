"""Exact duplicates by naming blocks: every text gets one integer identity.

Texts are cut into blocks of a fixed number of characters. The distinct blocks
are sorted and numbered, so a text becomes a short sequence of block names.
Adjacent names are then paired and the distinct pairs numbered in turn, which
halves every sequence, until each text has a single name. Names stand for
compared content, not for hashes, so two texts share an identity exactly when
they are equal.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnlens.llm.shared import stored, text_or_empty
from cdnlens.sources.tables import read_table

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def ascii_lower(text: Column) -> Column:
    """Lower-case A to Z and leave every other character as it is."""
    return F.translate(text, _UPPER, _UPPER.lower())


def _numbered(distinct: DataFrame, order: list[str]) -> DataFrame:
    """Give each row an integer name that follows a sort inside its partition.

    The sort makes the numbers of a recomputed partition come out the same.
    """
    return distinct.sortWithinPartitions(*order).withColumn(
        "name", F.monotonically_increasing_id()
    )


def text_identities(
    texts: DataFrame, block_chars: int = 4096, digest: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Name the ``text`` of every row; returns the other columns, ``row``, ``level`` and ``name``.

    Rows have equal ``(level, name)`` exactly when their texts are equal.
    ``row`` numbers the rows. A block's digest only speeds up the join between
    blocks and their names: if two different blocks share one, the blocks
    themselves are joined. A null text is a text of its own, equal to the
    empty one.
    """
    others = [c for c in texts.columns if c != "text"]
    blocks = F.regexp_extract_all(text_or_empty(), F.lit(f"(?s).{{1,{block_chars}}}"), F.lit(0))
    blocks = F.when(F.size(blocks) == 0, F.array(F.lit(""))).otherwise(blocks)
    distinct = (
        texts.select(F.explode(blocks).alias("block"))
        .select(digest("block").alias("digest"), "block")
        .distinct()
    )
    names = _numbered(distinct, ["digest", "block"])
    keys = ["digest"]
    by_digest = stored(names.select("digest", "name"), "block-names")
    if by_digest.count() > by_digest.select("digest").distinct().count():
        keys = ["digest", "block"]
        by_digest = stored(names, "block-names")
    pieces = (
        texts.withColumn("row", F.monotonically_increasing_id())
        .select(*others, "row", F.posexplode(blocks).alias("pos", "block"))
        .withColumn("digest", digest("block"))
        .select(*others, "row", "pos", *keys)
        .join(by_digest, keys)
        .select(*others, "row", "pos", "name")
    )
    pieces = stored(pieces, "named-blocks")
    return _paired_to_one(pieces, others)


def _paired_to_one(pieces: DataFrame, others: list[str]) -> DataFrame:
    """Pair adjacent names, level by level, until each row has one."""
    many = pieces.where("pos > 0").select("row").distinct()
    done = pieces.join(many, "row", "left_anti").select(
        *others, "row", F.lit(0).alias("level"), "name"
    )
    heads = pieces.where("pos = 0").select(*others, "row")
    left = stored(pieces.join(many, "row", "left_semi").select("row", "pos", "name"), "block-level")
    level = 0
    while not left.isEmpty():
        level += 1
        pairs = left.groupBy("row", F.expr("pos div 2").cast("int").alias("pos")).agg(
            F.max(F.when(F.col("pos") % 2 == 0, F.col("name"))).alias("first"),
            F.coalesce(F.max(F.when(F.col("pos") % 2 == 1, F.col("name"))), F.lit(-1)).alias(
                "second"
            ),
        )
        names = _numbered(pairs.select("first", "second").distinct(), ["first", "second"])
        named = stored(
            pairs.join(names, ["first", "second"]).select("row", "pos", "name"), "block-level"
        )
        many = named.where("pos > 0").select("row").distinct()
        single = named.join(many, "row", "left_anti")
        done = done.unionByName(
            heads.join(single, "row").select(*others, "row", F.lit(level).alias("level"), "name")
        )
        left = named.join(many, "row", "left_semi")
    return done


def exact_duplicates(docs: DataFrame, block_chars: int = 4096) -> DataFrame:
    """Group documents whose texts are equal apart from the case of A to Z.

    One row per document: ``doc_id``, ``keep_id`` (the largest ``doc_id`` of
    its group), ``group_size``, ``kept`` and ``text_sha256`` (of the text so
    lower-cased). One row of a group is kept; among rows repeated with the same
    id it is one of them, and a null id is kept only where no row has an id.
    Null texts count as empty. Other columns are ignored.
    """
    folded = docs.select("doc_id", ascii_lower(text_or_empty()).alias("text"))
    named = text_identities(
        folded.select("doc_id", F.sha2("text", 256).alias("text_sha256"), "text"), block_chars
    )
    groups = named.groupBy("level", "name").agg(
        F.max(F.struct("doc_id", "row")).alias("keep"), F.count(F.lit(1)).alias("group_size")
    )
    return named.join(groups, ["level", "name"]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row") == F.col("keep.row")).alias("kept"),
        "text_sha256",
    )


def exact_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates among all ``documents``."""
    return exact_duplicates(read_table(spark, data_dir, "documents"))


EXACT_DUPLICATE_REPORT_SQL = """
WITH t AS (
  SELECT doc_id, translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
                           'abcdefghijklmnopqrstuvwxyz') AS text
  FROM documents
)
SELECT doc_id,
       max(doc_id) OVER (PARTITION BY text) AS keep_id,
       count(*) OVER (PARTITION BY text) AS group_size,
       row_number() OVER (PARTITION BY text ORDER BY doc_id DESC NULLS LAST) = 1 AS kept,
       sha256(text) AS text_sha256
FROM t
"""
