"""Groups of near copies: candidate pairs from shared buckets, then connected components.

Both steps are joins and aggregations on slim ``long`` columns. The members of
a bucket are compared with two of them first. Only those that are not in the
same group afterwards are compared with one another, and a small table of bits
tells most of these apart without reading them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cdnlens.llm.shared import stored


#: Words of 64 bits that tell how far two sets are apart at least.
PARITY_WORDS = 16
#: Nodes of a bucket that a task compares with as many others.
BLOCK_NODES = 2000
#: Buckets are compared in so many turns, and only those of one turn are dealt out at a time.
TURNS = 4
#: Nodes of a bucket among which the nearest one is looked for.
NEAREST_NODES = 5000


class Compared(NamedTuple):
    """How nodes are compared."""

    #: Takes pairs ``a, b`` and returns those that are similar enough.
    confirm: Callable[[DataFrame], DataFrame]
    #: Takes ``node`` and returns ``node, shingles``, the set that each is compared by.
    sets: Callable[[DataFrame], DataFrame]


class Outlines(NamedTuple):
    """What tells most nodes apart without reading them."""

    #: ``node`` and some slim columns.
    table: DataFrame
    #: SQL condition that rows ``x`` and ``y`` of the table may be of similar nodes.
    possible: str


def connected(links: DataFrame) -> DataFrame:
    """Distributed union-find: the smallest node reachable from each node of ``links (a, b)``.

    Returns ``node, root`` for every linked node that is not its own root.
    Links are turned toward smaller nodes in alternation, first among a node's
    larger neighbours, then among its smaller ones, until every group is a star
    around its smallest node. The number of rounds grows with the logarithm of
    the longest chain.
    """
    edges = stored(_toward_smaller(links.where("a <> b")), "links")
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b"), F.col("a")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.where("b > a").join(least, "a")
        large = large.select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(least, "a")
        small = small.select(F.col("b").alias("a"), F.col("least").alias("b")).union(
            small.select("a", "least")
        )
        turned = stored(_toward_smaller(small.where("a <> b")), "links")
        changed = turned.exceptAll(edges).isEmpty() and edges.count() == turned.count()
        edges = turned
        if changed:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _toward_smaller(links: DataFrame) -> DataFrame:
    return links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _nearer(
    members: DataFrame, groups: DataFrame, tried: DataFrame, compared: Compared
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Compare one node of each unsettled bucket with its nodes of other groups.

    ``members`` has ``bucket, node`` of nodes not yet compared with one another.
    The one compared with its whole bucket leaves it. Chosen is the node that
    shares buckets with most others, as an original does among its variants.
    Returns the members left in unsettled buckets, the groups and the pairs tried.
    """
    placed = members.join(groups, "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("group")
    )
    ends = placed.groupBy("bucket").agg(
        F.min("group").alias("low"), F.max("group").alias("high"), F.count(F.lit(1)).alias("size")
    )
    placed = stored(
        placed.join(ends.where("low < high"), "bucket").select("bucket", "node", "group", "size"),
        "unsettled",
    )
    if placed.isEmpty():
        return placed.select("bucket", "node"), groups, tried
    reach = placed.groupBy("node").agg(F.sum("size").alias("reach"))
    chosen = stored(
        placed.join(reach, "node")
        .groupBy("bucket")
        .agg(F.max(F.struct("reach", "node", "group")).alias("most"))
        .select(
            "bucket", F.col("most.node").alias("other"), F.col("most.group").alias("other_group")
        ),
        "compared-with-all",
    )
    pairs = placed.join(chosen, "bucket").where("group <> other_group")
    pairs = _toward_smaller(pairs.select(F.col("node").alias("a"), F.col("other").alias("b")))
    pairs = stored(pairs.join(tried, ["a", "b"], "left_anti"), "pairs")
    links = stored(compared.confirm(pairs), "confirmed")
    if not links.isEmpty():
        groups = connected(groups.select("node", "root").union(links).toDF("a", "b"))
    left = placed.select("bucket", "node").join(
        chosen.select("bucket", F.col("other").alias("node")), ["bucket", "node"], "left_anti"
    )
    return left, groups, tried.union(pairs)


def _parities(sets: DataFrame) -> DataFrame:
    """``node, size`` and, per bit of a small table, whether an odd number of shingles falls on it.

    Every shingle that only one of two sets holds changes one bit at most. So
    the bits that differ are a lower bound of how far the sets are apart.
    """
    each = sets.select("node", F.explode(F.array_distinct("shingles")).alias("shingle")).select(
        "node", F.xxhash64("shingle").alias("h")
    )
    bit = F.expr("shiftleft(1L, CAST(h & 63 AS INT))")
    word = F.expr(f"shiftrightunsigned(h, 6) % {PARITY_WORDS}")
    return each.groupBy("node").agg(
        F.count(F.lit(1)).alias("size"),
        *[F.bit_xor(F.when(word == k, bit).otherwise(0)).alias(f"p{k}") for k in range(PARITY_WORDS)],
    )


def _possible_by_parity(similarity: float) -> str:
    """Whether rows ``x`` and ``y`` of parities may be of similar sets; always so if they are."""
    apart = " + ".join(f"bit_count(x.p{k} ^ y.p{k})" for k in range(PARITY_WORDS))
    # Sets of similarity s differ in (1 - s) / (1 + s) of their summed sizes at most.
    return f"{apart} <= (x.size + y.size) * {(1 - similarity) / (1 + similarity)} + 1e-6"


def _possible_pairs(members: DataFrame, outlines: DataFrame, possible: str) -> DataFrame:
    """Pairs of different groups in a bucket whose outlines meet the condition ``possible``.

    ``members`` has ``bucket, node, group``. Large buckets are cut into blocks,
    and each pair of blocks is compared by itself.
    """
    sizes = members.groupBy("bucket").agg(
        F.ceil(F.count(F.lit(1)) / BLOCK_NODES).cast("int").alias("blocks")
    )
    placed = members.join(sizes, "bucket").join(outlines, "node")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    placed = stored(placed, "members-with-outlines")
    turn = F.pmod(F.xxhash64("bucket"), F.lit(TURNS))
    found = [
        stored(_pairs_of_blocks(placed.where(turn == k), possible), "possible-pairs")
        for k in range(TURNS)
    ]
    return reduce(DataFrame.union, found).distinct()


def _pairs_of_blocks(placed: DataFrame, possible: str) -> DataFrame:
    left = placed.select(
        "*", F.explode(F.expr("sequence(block, blocks - 1)")).alias("other")
    ).withColumnRenamed("block", "first").withColumnRenamed("other", "second")
    right = placed.select("*", F.explode(F.expr("sequence(0, block)")).alias("first"))
    right = right.withColumnRenamed("block", "second").drop("blocks")
    x, y = left.drop("blocks").alias("x"), right.alias("y")
    keys = " AND ".join(f"x.{c} = y.{c}" for c in ("bucket", "first", "second"))
    pairs = x.join(
        y,
        F.expr(
            f"{keys} AND x.group <> y.group AND (x.first < x.second OR x.node < y.node)"
            f" AND {possible}"
        ),
    )
    return _toward_smaller(pairs.select(F.col("x.node").alias("a"), F.col("y.node").alias("b")))


def grouped(
    buckets: DataFrame, compare: Callable[[DataFrame], Compared], similarity: float
) -> DataFrame:
    """Group nodes that share a bucket and are similar.

    ``buckets`` has ``bucket, node`` and is read twice. ``compare`` is called
    once, with every ``node`` that shares a bucket. Returns ``node, root`` for
    every node that is not the smallest of its group.

    At first each node is compared with the smallest node of its buckets, and
    then with the node that shares most buckets. Nodes of buckets that still
    hold several groups are compared with all of the others there, first by a
    few bits that rule most pairs out. No pair is confirmed twice.
    """
    # One shuffle serves both the aggregation and the join; its rows are two numbers each.
    buckets = buckets.repartition("bucket")
    ends = buckets.groupBy("bucket").agg(F.min("node").alias("low"), F.max("node").alias("high"))
    shared = stored(
        buckets.join(ends.where("low < high"), "bucket").select("bucket", "node", "low"),
        "shared-buckets",
    )
    compared = compare(shared.select("node").distinct())
    pairs = shared.where("node <> low").select(F.col("node").alias("a"), F.col("low").alias("b"))
    tried = stored(_toward_smaller(pairs), "pairs")
    groups = connected(compared.confirm(tried))
    members = shared.where("node <> low").select("bucket", "node")
    members, groups, tried = _nearer(members, groups, tried, compared)
    placed = members.join(groups, "node", "left").select(
        "bucket", "node", F.coalesce("root", "node").alias("group")
    )
    ends = placed.groupBy("bucket").agg(F.min("group").alias("low"), F.max("group").alias("high"))
    unsettled = stored(
        placed.join(ends.where("low < high").select("bucket"), "bucket", "left_semi"), "unsettled"
    )
    if unsettled.isEmpty():
        return groups
    sets = compared.sets(stored(unsettled.select("node").distinct(), "unsettled-nodes"))
    pairs = _possible_pairs(unsettled, _parities(sets), _possible_by_parity(similarity))
    pairs = pairs.join(tried, ["a", "b"], "left_anti")
    links = stored(compared.confirm(stored(pairs, "pairs")), "confirmed")
    if links.isEmpty():
        return groups
    return connected(groups.select("node", "root").union(links).toDF("a", "b"))


def grouped_by_outlines(
    buckets: list[DataFrame],
    most_apart: int,
    outlines: Outlines,
    confirm: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Group nodes that share a bucket and are similar, where buckets hold many unlike nodes.

    ``buckets`` are tables of ``bucket, node, bits`` that have no bucket in common. Nodes whose
    ``bits`` differ in more than ``most_apart`` places are not similar. ``confirm`` takes pairs
    ``a, b`` whose outlines agree well enough and returns those that are similar. Returns
    ``node, root`` for every node that is not the smallest of its group.

    Each node is compared with the nearest one before it in a bucket first, which joins near copies
    by a number of pairs in proportion to the nodes. Then all nodes of a bucket that are not in the
    same group by now are compared with one another.
    """
    found = [
        stored(
            some.repartition("bucket").mapInArrow(
                lambda batches: _nearest(batches, most_apart),
                "bucket bigint, node bigint, bits bigint, nearest bigint, nodes bigint",
            ),
            "shared-buckets",
        )
        for some in buckets
    ]
    shared = reduce(DataFrame.union, found)
    # The nodes are slim beside their outlines, which need no sorting then.
    nodes = shared.select("node").distinct().hint("shuffle_hash")
    slim = stored(outlines.table.join(nodes, "node", "left_semi"), "outlines")

    def possible(pairs: DataFrame) -> DataFrame:
        x, y = slim.alias("x"), slim.alias("y")
        near = pairs.join(x, F.expr("a = x.node")).join(y, F.expr(f"b = y.node AND {outlines.possible}"))
        return stored(near.select("a", "b"), "pairs")

    pairs = shared.where("node <> nearest").select(F.col("node").alias("a"), F.col("nearest").alias("b"))
    tried = possible(_toward_smaller(pairs))
    groups = connected(confirm(tried))
    members = shared.join(groups, "node", "left").select(
        "bucket", "node", "bits", F.coalesce("root", "node").alias("group"), "nodes"
    )
    small = members.where(F.col("nodes") <= NEAREST_NODES).drop("nodes").repartition("bucket")
    pairs = small.mapInArrow(lambda batches: _apart(batches, most_apart), "a bigint, b bigint")
    large = stored(
        members.where(F.col("nodes") > NEAREST_NODES).select("bucket", "node", "group"), "large-buckets"
    )
    if not large.isEmpty():
        pairs = pairs.union(_possible_pairs(large, outlines.table, outlines.possible))
    links = confirm(possible(pairs.distinct().join(tried, ["a", "b"], "left_anti")))
    return connected(groups.select("node", "root").union(links).toDF("a", "b"))


def _by_bucket(batches: Iterable[pa.RecordBatch], *names: str) -> tuple[list[np.ndarray], np.ndarray]:
    """The columns of a partition in order of its buckets, and the size of each row's bucket."""
    parts = [[batch.column(c).to_numpy() for c in ("bucket", *names)] for batch in batches]
    if not parts:
        return [np.zeros(0, np.int64)] * (len(names) + 1), np.zeros(0, np.int64)
    columns = [np.concatenate(c) for c in zip(*parts, strict=True)]
    # Rows alone in their bucket go before the others are moved.
    order = np.argsort(columns[0])
    bucket = columns[0][order]
    starts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)])
    sizes = np.diff(np.append(starts, len(bucket)))
    sizes = np.repeat(sizes, sizes)
    order = order[sizes > 1]
    return [c[order] for c in columns], sizes[sizes > 1]


def _places(bucket: np.ndarray) -> np.ndarray:
    """The place of each row in its bucket, from 0."""
    rows = np.arange(len(bucket))
    first = np.append(True, bucket[1:] != bucket[:-1])[: len(bucket)]
    return rows - np.maximum.accumulate(np.where(first, rows, 0))


def _differing(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """The number of bits that differ; of signed numbers numpy would count those of the absolute value."""
    return np.bitwise_count((x ^ y).view(np.uint64))


def _nearest(batches: Iterable[pa.RecordBatch], most_apart: int) -> Iterator[pa.RecordBatch]:
    """The nodes that have others near them in a bucket, each with the nearest before it or itself.

    Larger buckets are searched in blocks, and the first node of a block is compared with the first
    of the bucket. All of their nodes are returned.
    """
    (bucket, node, bits), sizes = _by_bucket(batches, "node", "bits")
    places = _places(bucket)
    within = places % NEAREST_NODES
    least = np.full(len(node), most_apart + 1, np.uint8)
    nearest, near = np.arange(len(node)), sizes > NEAREST_NODES
    begins = near & (within == 0)
    nearest[begins] -= places[begins]
    rows, back = np.flatnonzero(within), 1
    while len(rows):
        apart = _differing(bits[rows], bits[rows - back])
        closer = apart < least[rows]
        least[rows[closer]] = apart[closer]
        nearest[rows[closer]] = rows[closer] - back
        close = rows[apart <= most_apart]
        near[close] = near[close - back] = True
        back += 1
        rows = rows[within[rows] >= back]
    columns = [bucket[near], node[near], bits[near], node[nearest[near]], sizes[near]]
    yield pa.record_batch([pa.array(c) for c in columns], ["bucket", "node", "bits", "nearest", "nodes"])


def _apart(batches: Iterable[pa.RecordBatch], most_apart: int) -> Iterator[pa.RecordBatch]:
    """Pairs of nodes near each other that share a bucket and no group."""
    (bucket, node, bits, group), sizes = _by_bucket(batches, "node", "bits", "group")
    places, back = _places(bucket), 1
    rows = np.flatnonzero(places)
    while len(rows):
        other = rows - back
        apart = _differing(bits[rows], bits[other])
        found = (apart <= most_apart) & (group[rows] != group[other])
        x, y = node[rows[found]], node[other[found]]
        yield pa.record_batch([pa.array(np.maximum(x, y)), pa.array(np.minimum(x, y))], ["a", "b"])
        back += 1
        rows = rows[places[rows] >= back]
