"""Ranked search of all documents for the texts of a query set, by shared terms.

The index is split by terms. Bundles of items carry a sparse list of documents
and their scores so far from one group of terms to the next, rare terms first,
and each group adds the integer contributions of its own postings. After the
last group the best documents are selected. Documents are indexed in blocks of
bounded size, and a bundle is about one block, so neither a frequent term nor a
large table makes a task larger.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cdnlens.llm.block_names import ascii_lower
from cdnlens.llm.shared import stored, text_or_empty
from cdnlens.llm.slices import text_slices
from cdnlens.sources.tables import read_table

#: Everything between terms: ASCII characters that are neither letters nor digits.
BETWEEN_TERMS = "[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+"
_TERM_BYTES = bytes(
    ord(chr(b).lower()) if b < 128 and chr(b).isalnum() else b if b >= 128 else 32
    for b in range(256)
)
BLOCK_DOCUMENTS, BLOCK_BYTES = 4096, 16_000_000
#: Items whose scores a task holds at a time.
BUNDLE_ITEMS = 1000
#: A group of terms ends where its terms are in more than this share of the documents.
GROUP_SHARES = (0.001, 0.01, 0.1)

_INDEX = (
    "block bigint, term string, places array<int>, counts array<int>, lengths array<int>, "
    "doc_ids array<bigint>"
)
_BUNDLES = "items bigint, block bigint, item int, places array<int>, scores array<bigint>"


def _lists(values: np.ndarray, sizes: np.ndarray, kind: pa.DataType) -> pa.ListArray:
    ends = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def _indexed(batch: pa.RecordBatch, block: int) -> Iterator[pa.RecordBatch]:
    """The postings of a block, a row per term, and a row without term that names its documents.

    Documents are numbered by ascending id, so that places order them like ids.
    """
    names = [part.split()[0] for part in _INDEX.split(", ")]
    kinds = [pa.int64(), pa.string(), *[pa.list_(pa.int32())] * 3, pa.list_(pa.int64())]
    schema = pa.schema(list(zip(names, kinds)))
    batch = batch.take(pc.sort_indices(batch, [("doc_id", "ascending")], null_placement="at_end"))
    n = batch.num_rows
    plain = [(t or "").encode().translate(_TERM_BYTES) for t in batch.column("text").to_pylist()]
    parts = pc.ascii_split_whitespace(pa.array(plain, pa.binary()).cast(pa.string()))
    terms = pc.list_flatten(parts).dictionary_encode()
    codes = terms.indices.to_numpy(zero_copy_only=False).astype(np.int64)
    owner = np.repeat(np.arange(n), pc.list_value_length(parts).to_numpy(zero_copy_only=False))
    filled = pc.not_equal(terms.dictionary, "").to_numpy(zero_copy_only=False)[codes]
    codes, owner = codes[filled], owner[filled]
    lengths = np.bincount(owner, minlength=n)
    postings, counts = np.unique(codes * n + owner, return_counts=True)
    places = postings % n
    found, sizes = np.unique(postings // n, return_counts=True)
    yield pa.record_batch(
        [
            pa.array(np.full(len(found), block), pa.int64()),
            terms.dictionary.take(pa.array(found)),
            _lists(places, sizes, pa.int32()),
            _lists(counts, sizes, pa.int32()),
            _lists(lengths[places], sizes, pa.int32()),
            pa.nulls(len(found), kinds[5]),
        ],
        schema=schema,
    )
    whole = np.array([n])
    yield pa.record_batch(
        [
            pa.array([block], pa.int64()),
            pa.nulls(1, pa.string()),
            pa.nulls(1, kinds[2]),
            pa.nulls(1, kinds[3]),
            _lists(lengths, whole, pa.int32()),
            pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), batch.column("doc_id")),
        ],
        schema=schema,
    )


def _index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    block = TaskContext.get().partitionId() << 32
    for batch in text_slices(batches, "text", BLOCK_BYTES):
        for start in range(0, batch.num_rows, BLOCK_DOCUMENTS):
            yield from _indexed(batch.slice(start, BLOCK_DOCUMENTS), block)
            block += 1


def item_terms(text: Column) -> Column:
    """The distinct terms of a text."""
    return F.array_remove(F.array_distinct(F.split(ascii_lower(text), BETWEEN_TERMS)), "")


def _scores(left: pa.Table, right: pa.Table, corpus: tuple[int, int]) -> tuple:
    """The scores of a block's documents for the items of a bundle, with a group's terms added.

    Returns the bundle, the block, the items and a table of scores, items by documents.
    """
    head = (left if left.num_rows else right).slice(0, 1)
    documents, terms = corpus
    asking = [np.asarray(x.values) for x in right.column("asking")]
    known = left.column("item").to_numpy()
    items = np.unique(np.concatenate([known, *asking]).astype(np.int64))
    scores = np.zeros((len(items), BLOCK_DOCUMENTS), np.int64)
    if left.num_rows:
        places = left.column("places").combine_chunks()
        of = np.repeat(np.searchsorted(items, known), pc.list_value_length(places).to_numpy())
        carried = left.column("scores").combine_chunks().flatten().to_numpy()
        scores[of, places.flatten().to_numpy()] = carried
    columns = [right.column(c) for c in ("weight", "places", "counts", "lengths")]
    for rows, weight, places, counts, lengths in zip(asking, *columns, strict=True):
        often, long = (x.values.to_numpy().astype(np.int64) for x in (counts, lengths))
        # Documents longer than the average count a little less; all in whole numbers.
        size = 50 + 50 * long * documents // terms
        added = weight.as_py() * (1_000_000_000 * often // (1000 * often + 20 * size))
        scores[np.ix_(np.searchsorted(items, rows), places.values.to_numpy())] += added
    return head["items"][0].as_py(), head["block"][0].as_py(), items, scores


def _bundle(items: int, block: int, numbers: np.ndarray, scores: np.ndarray) -> pa.Table:
    """A bundle's rows: the documents with a score, per item."""
    of, places = np.nonzero(scores)
    sizes = np.bincount(of, minlength=len(numbers))
    return pa.table(
        {
            "items": pa.array(np.full(len(numbers), items), pa.int64()),
            "block": pa.array(np.full(len(numbers), block), pa.int64()),
            "item": pa.array(numbers, pa.int32()),
            "places": _lists(places, sizes, pa.int32()),
            "scores": _lists(scores[of, places], sizes, pa.int64()),
        }
    )


def _best(scores: np.ndarray, k: int) -> np.ndarray:
    """The scores with only the ``k`` highest of each row left; of equal ones the first."""
    width = scores.shape[1]
    # The place breaks ties, so that exactly k are left.
    order = scores * width + np.arange(width)[::-1]
    if k < width:
        least = np.partition(order, width - k, axis=1)[:, width - k]
        scores = np.where(order >= least[:, None], scores, 0)
    return scores


def _adding(corpus: tuple[int, int], k: int | None) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """A step of the pipeline: add the scores of one group of terms; the last one selects."""

    def add(left: pa.Table, right: pa.Table) -> pa.Table:
        items, block, numbers, scores = _scores(left, right, corpus)
        return _bundle(items, block, numbers, _best(scores, k) if k else scores)

    return add


def ranked(docs: DataFrame, queries: DataFrame, k: int = 50) -> DataFrame:
    """The ``k`` documents that share most with each item of ``queries (item_id, text)``.

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``, for scores
    above 0; equal scores are ordered by ``doc_id``. A rare term weighs more,
    and repetitions and length of a document are damped, in whole numbers
    throughout. Null and empty texts have no terms: such documents are never
    found, such items find nothing. Repeated rows are documents, or items, of
    their own. Other columns are ignored.
    """
    items = stored(
        queries.select("item_id", item_terms(text_or_empty()).alias("terms")).withColumn(
            "number", F.monotonically_increasing_id()
        ),
        "search-items",
    )
    asked = items.select("number", F.explode("terms").alias("term"))
    wanted = asked.select("term").distinct().withColumn("wanted", F.lit(True))
    index = docs.select("doc_id", "text").mapInArrow(_index, _INDEX)
    index = index.join(wanted, "term", "left").where("wanted OR term IS NULL").drop("wanted")
    index = stored(index, "postings")
    blocks, postings = index.where("term IS NULL"), index.where("term IS NOT NULL")
    corpus = blocks.select(F.explode("lengths").alias("n")).agg(
        F.count_if(F.col("n") > 0), F.coalesce(F.sum("n"), F.lit(0))
    )
    documents, terms = corpus.first()
    held = postings.groupBy("term").agg(F.sum(F.size("places")).alias("df"))
    weight = F.floor(1000 * F.log((2 * F.lit(documents) + 2) / (2 * F.col("df") + 1)))
    group = sum((F.col("df") > share * documents).cast("int") for share in GROUP_SHARES)
    # Items are numbered within a bundle, which holds a bounded number of them.
    asking = (
        asked.groupBy("term", F.expr(f"number div {BUNDLE_ITEMS}").alias("items"))
        .agg(F.collect_list(F.pmod("number", F.lit(BUNDLE_ITEMS)).cast("int")).alias("asking"))
        .join(held.select("term", weight.cast("long").alias("weight"), group.alias("group")), "term")
    )
    owned = postings.drop("doc_ids").join(asking, "term").drop("term")
    bundles = docs.sparkSession.createDataFrame([], _BUNDLES)
    for number in range(len(GROUP_SHARES) + 1):
        last = number == len(GROUP_SHARES)
        bundles = (
            bundles.groupBy("items", "block")
            .cogroup(owned.where(F.col("group") == number).groupBy("items", "block"))
            .applyInArrow(_adding((documents, terms), k if last else None), _BUNDLES)
        )
    found = bundles.select(
        (F.col("items") * BUNDLE_ITEMS + F.col("item")).alias("number"),
        "block",
        F.explode(F.arrays_zip("places", "scores")).alias("hit"),
    )
    named = found.join(blocks.select("block", "doc_ids"), "block").select(
        "number",
        F.element_at("doc_ids", F.col("hit.places") + 1).alias("doc_id"),
        F.col("hit.scores").alias("score"),
    )
    order = Window.partitionBy("number").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    best = named.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return best.join(items.select("number", "item_id"), "number").select(
        "item_id", "rank", "doc_id", "score"
    )


def search_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 50 documents closest to each text of ``benchmark``."""
    return ranked(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


SEARCH_REPORT_SQL = """
WITH d AS (
  SELECT doc_id, list_filter(regexp_split_to_array(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+'), lambda x: x <> '') AS terms
  FROM documents
),
size AS (SELECT count(*) FILTER (len(terms) > 0) AS n, sum(len(terms))::BIGINT AS l FROM d),
posting AS (
  SELECT doc_id, term, count(*) AS tf, any_value(n) AS n
  FROM (SELECT doc_id, unnest(terms) AS term, len(terms) AS n FROM d) GROUP BY doc_id, term
),
weight AS (
  SELECT term, floor(1000 * ln((2 * any_value(size.n) + 2) / (2 * count(*) + 1)))::BIGINT AS w
  FROM posting, size GROUP BY term
),
item AS (
  SELECT DISTINCT item_id, unnest(list_filter(regexp_split_to_array(
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
           '[\\x00-\\x2F\\x3A-\\x40\\x5B-\\x60\\x7B-\\x7F]+'), lambda x: x <> '')) AS term
  FROM benchmark
),
scored AS (
  SELECT item_id, doc_id,
         sum(w * ((1000000000 * tf) // (1000 * tf + 20 * (50 + (50 * p.n * size.n) // size.l))))
           ::BIGINT AS score
  FROM item JOIN weight USING (term) JOIN posting p USING (term), size
  GROUP BY item_id, doc_id
)
SELECT item_id,
       (row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id))::INT AS rank,
       doc_id, score
FROM scored WHERE score > 0
QUALIFY row_number() OVER (PARTITION BY item_id ORDER BY score DESC, doc_id) <= 50
"""
