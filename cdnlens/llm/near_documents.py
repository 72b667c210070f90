"""Near-duplicate documents by ProbMinHash signatures over weighted word shingles.

A document is the multiset of its runs of five words. Every shingle sends
arrivals to the registers of the signature as a Poisson process whose rate is
the shingle's weight, and a register keeps the shingle that arrives first.
Arrivals later than the latest register are never needed, which ends the
process early. Two documents agree in a register with the probability Jaccard
similarity of their weights. A second signature gives every shingle the same
weight, so that texts which differ in repetitions only are found too. Documents
that agree in a band of registers of either one are candidates, and candidates
are confirmed by the exact similarity of their shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnlens.llm.grouping import Compared, grouped
from cdnlens.llm.shared import stored, text_or_empty
from cdnlens.llm.slices import split_words, text_slices
from cdnlens.sources.tables import read_table

SHINGLE_WORDS = 5
SIMILARITY = 0.8
BANDS, BAND_REGISTERS = 16, 4
_REGISTERS = BANDS * BAND_REGISTERS


def _mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers (the finishing steps of a common hash function)."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def word_shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every run of five words, and the text that each belongs to.

    A shorter text is one shingle, a text without words none. Case of A to Z
    does not count.
    """
    plain = pc.replace_substring_regex(pc.ascii_lower(pc.fill_null(texts, "")), "[\\t\\r\\v\\f]+", " ")
    codes, pieces, words = split_words(plain)
    values = _mixed(pd.util.hash_array(np.array(words.to_pylist(), object), categorize=False))
    empty = pc.equal(words, "").to_numpy(zero_copy_only=False)
    owner = np.repeat(np.arange(len(texts)), pieces)
    inside = ~empty[codes]
    hashes, owner = values[codes[inside]], owner[inside]
    lengths = np.bincount(owner, minlength=len(texts))
    total = np.zeros(len(hashes), np.uint64)
    for k in range(SHINGLE_WORDS):
        # Past the end of a text the run goes on with nothing.
        n = len(hashes) - k
        same = owner[:n] == owner[k:]
        total[:n] += np.where(same, _mixed(hashes[k:] + np.uint64(k)), 0).astype(np.uint64)
    places = np.arange(len(hashes)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    whole = places <= np.maximum(lengths[owner] - SHINGLE_WORDS, 0)
    return _mixed(total[whole]), owner[whole]


def signatures(shingles: np.ndarray, owner: np.ndarray, texts: int) -> tuple:
    """ProbMinHash registers of all texts, and their distinct shingles.

    Returns the registers by weight, those with all weights one, the distinct
    shingles and the number of them per text.
    """
    keyed = shingles ^ _mixed(owner.astype(np.uint64))
    _, first, counts = np.unique(keyed, return_index=True, return_counts=True)
    order = np.argsort(owner[first], kind="stable")
    first, weights = first[order], counts[order].astype(np.float64)
    items, of = shingles[first], owner[first]
    sizes = np.bincount(of, minlength=texts)
    weighted = _registers(items, of, weights, texts)
    # Texts without repetitions have the same registers in both.
    even = weighted if (weights == 1).all() else _registers(items, of, np.ones(len(items)), texts)
    return weighted, even, items, sizes


def _registers(items: np.ndarray, of: np.ndarray, weights: np.ndarray, texts: int) -> np.ndarray:
    """The item that arrives first in each register of each text."""
    earliest = np.full(texts * _REGISTERS, np.inf)
    kept = np.zeros(texts * _REGISTERS, np.uint64)
    item, text, rate, time = items, of, weights, np.zeros(len(items))
    step = 0
    while len(item):
        step += 1
        draw = _mixed(item + np.uint64(step * 0x9E3779B97F4A7C15 % 2**64))
        time = time - np.log(((draw >> np.uint64(11)).astype(np.float64) + 1) / 2**53) / rate
        latest = earliest.reshape(texts, _REGISTERS).max(axis=1)
        going = time < latest[text]
        item, text, rate, time, draw = (x[going] for x in (item, text, rate, time, draw))
        register = text * _REGISTERS + (_mixed(draw) % np.uint64(_REGISTERS)).astype(np.int64)
        np.minimum.at(earliest, register, time)
        won = earliest[register] == time
        kept[register[won]] = item[won]
    return kept.reshape(texts, _REGISTERS)


def _band_hashes(registers: np.ndarray) -> np.ndarray:
    bands = np.zeros((len(registers), BANDS), np.uint64)
    for k in range(BAND_REGISTERS):
        bands = _mixed(bands + registers[:, k::BAND_REGISTERS] + np.uint64(k + 1))
    return _mixed(bands + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        found, owner = word_shingles(batch.column("text"))
        weighted, even, items, sizes = signatures(found, owner, batch.num_rows)
        bands = np.concatenate([_band_hashes(weighted), _band_hashes(even)], axis=1)
        # Texts without words share no bucket.
        ends = np.cumsum(np.where(sizes > 0, 2 * BANDS, 0), dtype=np.int32)
        cuts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
        yield pa.record_batch(
            [
                batch.column("node"),
                pa.ListArray.from_arrays(
                    pa.array(np.concatenate([[0], ends]).astype(np.int32)),
                    pa.array(bands[sizes > 0].ravel()),
                ),
                pa.ListArray.from_arrays(
                    pa.array(cuts), pa.array(items.astype(np.uint32).view(np.int32))
                ),
            ],
            ["node", "bands", "shingles"],
        )


def _similar(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        left, right = batch.column("left"), batch.column("right")
        close = []
        for x, y in zip(left, right, strict=True):
            x, y = (np.unique(v.values.to_numpy()) for v in (x, y))
            common = len(np.intersect1d(x, y, assume_unique=True))
            close.append(common >= SIMILARITY * (len(x) + len(y) - common))
        yield batch.select(["a", "b"]).filter(pa.array(close, pa.bool_()))


def near_duplicates(docs: DataFrame) -> DataFrame:
    """The class of near copies that each document is in.

    One row per document: ``doc_id``, ``class_id`` (the smallest ``doc_id`` of
    the class), ``class_size`` and ``kept`` (true for one document of a class;
    among rows repeated with its id for one of them). Documents are linked from
    a similarity of 0.8 of their sets of five-word runs, and a class is what
    links connect. Equal texts are always in one class, null and empty ones
    too; other texts without words are in a class of their own text. Texts are
    told apart by a 64-bit hash. Other columns are ignored.
    """
    rows = stored(
        docs.select(
            "doc_id",
            F.xxhash64(text_or_empty()).alias("node"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "documents",
    )
    return _classes(rows, similar_texts(docs)).drop("row")


def similar_texts(docs: DataFrame) -> DataFrame:
    """Link similar texts; returns ``node, root`` of those with a smaller relative.

    A node is the 64-bit hash of a text.
    """
    keyed = docs.select(text_or_empty().alias("text")).withColumn("node", F.xxhash64("text"))
    sketches = stored(
        keyed.select("node", "text").mapInArrow(
            _sketch, "node bigint, bands array<bigint>, shingles array<int>"
        ),
        "document-sketches",
    )
    buckets = sketches.select("node", F.explode("bands").alias("bucket")).distinct()

    def compare(nodes: DataFrame) -> Compared:
        # Copies of a text have the same shingles; any one of them will do.
        sets = sketches.select("node", "shingles").join(nodes, "node", "left_semi")
        sets = stored(
            sets.groupBy("node").agg(F.first("shingles").alias("shingles")), "compared-shingles"
        )
        left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
        right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
        return Compared(
            lambda pairs: (
                pairs.join(left, "a")
                .join(right, "b")
                .select("a", "b", "left", "right")
                .mapInArrow(_similar, "a bigint, b bigint")
            ),
            lambda some: sets.join(some, "node", "left_semi").select(
                "node", F.col("shingles").cast("array<bigint>").alias("shingles")
            ),
        )

    return grouped(buckets, compare, SIMILARITY)


def _classes(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Class and verdict of every row of ``rows (doc_id, node, row)``."""
    placed = rows.join(groups, "node", "left").select(
        "doc_id", "row", F.coalesce("root", "node").alias("root")
    )
    classes = placed.groupBy("root").agg(
        F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row")).alias("first"),
        F.count(F.lit(1)).alias("class_size"),
    )
    return placed.join(classes, "root").select(
        "doc_id",
        F.col("first.doc_id").alias("class_id"),
        "class_size",
        (F.col("row") == F.col("first.row")).alias("kept"),
        "row",
    )


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """One document of each class of near copies, with all its columns."""
    numbered = stored(
        docs.select(
            F.struct(*[F.col(c) for c in docs.columns]).alias("original"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "documents",
    )
    texts = numbered.select("original.doc_id", "original.text", "row")
    rows = texts.select("doc_id", F.xxhash64(text_or_empty()).alias("node"), "row")
    kept = _classes(rows, similar_texts(texts)).where("kept").select("row")
    return numbered.join(kept, "row", "left_semi").select("original.*")


def near_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classes of near copies among all ``documents``."""
    return near_duplicates(read_table(spark, data_dir, "documents"))
