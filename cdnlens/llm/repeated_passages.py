"""Passages that occur more than once in a corpus, to the byte.

Every stretch of 400 bytes is placed relative to an anchor, the position in it
whose surroundings have the smallest hash. Equal stretches have equal anchors,
so only stretches that share the bytes around their anchor need comparing, and
most of those are equal whole. The others differ at one end, where a passage
begins or stops. There the shared middle becomes a single symbol, and a suffix
array over the few bytes around it shows which stretches are equal.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnlens.llm.shared import stored, text_or_empty
from cdnlens.llm.slices import ranges, text_slices
from cdnlens.llm.suffix_order import suffix_order
from cdnlens.sources.tables import read_table

PASSAGE_BYTES = 400
_GRAM = 32
#: Stretches compared as one band, and in one row of the suffix array.
BAND, NARROW = 128, 32
#: Larger groups are compared by a hash of each stretch instead of a suffix array.
GROUP_ROWS = 1000
#: Rows of one suffix array, unless a group has more.
SUFFIX_ROWS = 2000
#: Stretches placed at a time; positions then fit into the low bits beside a hash.
_PART = 1 << 19
_POSITION = np.uint64((1 << 20) - 1)
_BASE = 0x9E3779B97F4A7C15
_SYMBOLS = np.random.Generator(np.random.PCG64(1)).integers(1, 2**63, 256, np.uint64)

_BANDS = "node bigint, at int, low int, high int, key bigint, whole bigint"


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


@lru_cache(maxsize=1)
def _powers() -> tuple[np.ndarray, np.ndarray]:
    """Powers of the base and of its inverse modulo 2**64."""
    steps = np.ones((2, _PART + PASSAGE_BYTES + 1), np.uint64)
    steps[0, 1:], steps[1, 1:] = _BASE, pow(_BASE, -1, 2**64)
    return tuple(np.cumprod(steps, axis=1, dtype=np.uint64))


class _Hashed:
    """Hashes of any stretch of a text in constant time."""

    def __init__(self, text: np.ndarray):
        powers, self._inverse = _powers()
        sums = np.cumsum(_SYMBOLS[text] * powers[: len(text)], dtype=np.uint64)
        self._sums = np.concatenate([np.zeros(1, np.uint64), sums])

    def between(self, start: np.ndarray, stop: np.ndarray) -> np.ndarray:
        return _mixed((self._sums[stop] - self._sums[start]) * self._inverse[start])

    def grams(self) -> np.ndarray:
        sums = self._sums[_GRAM:] - self._sums[:-_GRAM]
        return _mixed(sums * self._inverse[: len(sums)])


def _anchors(hashed: _Hashed) -> np.ndarray:
    """For every stretch the place in it where the smallest hash lies, the first of equal ones."""
    grams = hashed.grams()
    least = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    width, covered = PASSAGE_BYTES - _GRAM + 1, 1
    while covered < width:
        step = min(covered, width - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (least & _POSITION).astype(np.int64)


def _bands_of(text: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, ...]:
    """Bands of neighbouring stretches with one anchor.

    ``ends`` has, for every byte, the end of its document. Returns the place
    that a band counts from, its first and last stretch from there, the hash of
    the bytes that all of its stretches hold, and a hash of the whole band.
    """
    hashed = _Hashed(text)
    anchor = _anchors(hashed)
    starts = np.arange(len(anchor))
    inside = starts + PASSAGE_BYTES <= ends[: len(anchor)]
    anchor, starts = anchor[inside], starts[inside]
    number = (anchor - starts) // BAND
    fresh = np.ones(len(starts), bool)
    fresh[1:] = (np.diff(anchor) != 0) | (np.diff(number) != 0) | (np.diff(starts) != 1)
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(starts)) - 1
    number = number[first]
    at = anchor[first] - BAND * number - (BAND - 1)
    low, high = starts[first] - at, starts[last] - at
    key = hashed.between(at + BAND - 1, at + PASSAGE_BYTES)
    whole = hashed.between(starts[first], starts[last] + PASSAGE_BYTES)
    return (
        at,
        low,
        high,
        _mixed(key + number.astype(np.uint64)),
        _mixed(whole + (low * BAND + high + BAND * BAND * number).astype(np.uint64)),
    )


def _bands(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kinds = [pa.int64(), *[pa.int32()] * 3, *[pa.int64()] * 2]
    names = [part.split()[0] for part in _BANDS.split(", ")]
    for batch in text_slices(batches, "text", _PART):
        nodes = batch.column("node").to_numpy()
        texts = [np.frombuffer(t or b"", np.uint8) for t in batch.column("text").to_pylist()]
        sizes = np.array([len(t) for t in texts])
        text, ends = np.concatenate(texts), np.cumsum(sizes)
        owner = np.repeat(np.arange(len(texts)), sizes)
        for begin in range(0, max(len(text) - PASSAGE_BYTES + 1, 0), _PART):
            part = slice(begin, begin + _PART + PASSAGE_BYTES - 1)
            at, *found = _bands_of(text[part], ends[owner[part]] - begin)
            # A band may count from before its document; its stretches all lie inside.
            of = owner[begin + at + found[0]]
            columns = [nodes[of], begin + at - (ends - sizes)[of], *found]
            columns = [c.view(np.int64) if c.dtype == np.uint64 else c for c in columns]
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds)], names)


def _narrowed(texts: DataFrame) -> DataFrame:
    """Cut each band of ``texts`` into narrow ones, with the bytes that differ between stretches.

    Returns ``whole, shift, low, high, middle, left, right``: ``middle`` hashes
    the bytes that all stretches of the narrow band hold, and ``left`` and
    ``right`` are those around it that belong to some.
    """

    def cut(start: Column, size: Column | int) -> Column:
        return F.substring(F.col("bytes"), start.cast("int") + 1, F.lit(size) if isinstance(size, int) else size)

    shifts = F.array(*[F.lit(s) for s in range(0, BAND, NARROW)])
    each = texts.select("*", F.explode(shifts).alias("shift")).where(
        F.col("low") < F.col("shift") + NARROW
    ).where(F.col("high") >= F.col("shift"))
    low = F.greatest(F.col("low") - F.col("shift"), F.lit(0))
    high = F.least(F.col("high") - F.col("shift"), F.lit(NARROW - 1))
    at = F.col("at") + F.col("shift")
    return each.select(
        "whole",
        "shift",
        low.alias("low"),
        high.alias("high"),
        F.xxhash64("key", "shift", cut(at + NARROW - 1, PASSAGE_BYTES - NARROW + 1)).alias("middle"),
        cut(at + low, NARROW - 1 - low).alias("left"),
        cut(at + PASSAGE_BYTES, high).alias("right"),
    )


def _equal_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stretches of each group's bands that another band of the group holds too."""
    for batch in batches:
        members = batch.column("members")
        ends = np.cumsum(pc.list_value_length(members).to_numpy(zero_copy_only=False))
        start = 0
        while start < len(members):
            most = (ends[start - 1] if start else 0) + SUFFIX_ROWS
            stop = max(start + 1, int(np.searchsorted(ends, most, "right")))
            part = members.slice(start, stop - start)
            group = pc.list_parent_indices(part).to_numpy(zero_copy_only=False)
            yield _found(group, pc.list_flatten(part))
            start = stop


def _found(group: np.ndarray, rows: pa.StructArray) -> pa.RecordBatch:
    # Bytes count from 2, what no stretch holds is 0, each row ends with 1.
    width = 2 * NARROW
    table = np.zeros((len(rows), width), np.int64)
    low, high = (rows.field(c).to_numpy(zero_copy_only=False) for c in ("low", "high"))
    for side, starts in (("left", low), ("right", np.full(len(rows), NARROW))):
        parts = rows.field(side)
        sizes = pc.binary_length(parts).to_numpy(zero_copy_only=False).astype(np.int64)
        joined = np.frombuffer(b"".join(parts.to_pylist()), np.uint8)
        owner = np.repeat(np.arange(len(rows)), sizes)
        table[owner, ranges(starts.astype(np.int64), sizes)] = joined.astype(np.int64) + 2
    table[:, NARROW - 1] = 258 + group
    table[:, -1] = 1
    text = table.ravel()
    order = np.array(suffix_order(text.tolist()), np.int64)
    row, shift = order // width, order % width
    order = order[(shift >= low[row]) & (shift <= high[row])]
    stretches = np.lib.stride_tricks.sliding_window_view(text, NARROW)
    same = np.zeros(len(order) + 1, bool)
    same[1:-1] = (stretches[order[1:]] == stretches[order[:-1]]).all(axis=1)
    equal = order[same[1:] | same[:-1]]
    row = equal // width
    return pa.record_batch(
        [
            rows.field("whole").take(pa.array(row)),
            pc.add(rows.field("shift").take(pa.array(row)), pa.array(equal % width, pa.int32())),
        ],
        ["whole", "stretch"],
    )


def _compared(narrow: DataFrame) -> DataFrame:
    """``whole, stretch`` of the stretches that more than one of the narrow bands hold."""
    sizes = narrow.groupBy("middle").agg(F.count(F.lit(1)).alias("rows")).where("rows > 1")
    sized = stored(narrow.join(sizes, "middle"), "narrow-bands")
    columns = ["whole", "shift", "low", "high", "left", "right"]
    small = (
        sized.where(F.col("rows") <= GROUP_ROWS)
        .groupBy("middle")
        .agg(F.collect_list(F.struct(*columns)).alias("members"))
        .select("members")
        .mapInArrow(_equal_stretches, "whole bigint, stretch int")
    )
    start = F.col("start")
    stretch = F.xxhash64(
        "middle",
        start,
        F.substring(F.col("left"), start - F.col("low") + 1, F.lit(NARROW)),
        F.substring(F.col("right"), F.lit(1), start),
    )
    single = (
        sized.where(F.col("rows") > GROUP_ROWS)
        .select("*", F.explode(F.sequence("low", "high")).alias("start"))
        .select("whole", (F.col("shift") + start).alias("stretch"), stretch.alias("content"))
    )
    often = single.groupBy("content").count().where("count > 1").select("content")
    return small.union(single.join(often, "content", "left_semi").select("whole", "stretch"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Where each text holds stretches of 400 bytes that start elsewhere too.

    Returns ``node``, the 64-bit hash of a text, and ``spans``, an array of
    ``start, stop`` in bytes, overlapping and in no order.
    """
    texts = docs.select(text_or_empty().cast("binary").alias("text")).select(
        F.xxhash64("text").alias("node"), "text"
    )
    bands = stored(texts.mapInArrow(_bands, _BANDS), "passage-bands")
    often = bands.groupBy("key").agg(F.count(F.lit(1)).alias("uses")).where("uses > 1")
    shared = stored(bands.join(often.select("key"), "key", "left_semi"), "shared-bands")
    kinds = stored(
        shared.groupBy("key", "whole").agg(
            F.count(F.lit(1)).alias("uses"), F.min(F.struct("node", "at", "low", "high")).alias("one")
        ),
        "kinds-of-bands",
    )
    mixed = kinds.groupBy("key").agg(F.count(F.lit(1)).alias("kinds")).where("kinds > 1")
    wanted = kinds.join(mixed.select("key"), "key", "left_semi").select("key", "whole", "one.*")
    # Copies of a text give the same bytes.
    cut = _narrowed(texts.withColumnRenamed("text", "bytes").join(wanted, "node")).distinct()
    single = kinds.where("uses = 1").select("whole")
    part = _compared(cut).join(single, "whole", "left_semi").select(
        "whole", F.col("stretch").alias("low"), F.col("stretch").alias("high")
    )
    all_of = kinds.where("uses > 1").select("whole", "one.low", "one.high")
    equal = part.union(all_of).groupBy("whole").agg(
        F.collect_list(F.struct("low", "high")).alias("stretches")
    )
    spans = F.transform(
        "stretches",
        lambda x: F.struct(
            (F.col("at") + x["low"]).alias("start"),
            (F.col("at") + x["high"] + PASSAGE_BYTES).alias("stop"),
        ),
    )
    found = shared.select("node", "at", "whole").distinct().join(equal, "whole")
    return found.select("node", spans.alias("spans")).groupBy("node").agg(
        F.flatten(F.collect_list("spans")).alias("spans")
    )


_KEPT = "doc_id bigint, n_bytes bigint, n_removed bigint, n_spans bigint, kept binary"


def _removed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in _KEPT.split(", ")]
    kinds = [*[pa.int64()] * 4, pa.binary()]
    for batch in text_slices(batches, "text"):
        rows = []
        for doc_id, text, spans in zip(*(batch.column(c) for c in ("doc_id", "text", "spans"))):
            text = text.as_py()
            kept, n_spans, at = [], 0, 0
            for start, stop in sorted((x["start"], x["stop"]) for x in spans.as_py() or []):
                if start > at or not n_spans:
                    n_spans += 1
                    kept.append(text[at:start])
                at = max(at, stop)
            kept = b"".join([*kept, text[at:]])
            rows.append((doc_id.as_py(), len(text), len(text) - len(kept), n_spans, kept))
        yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)


def without_repeated_passages(docs: DataFrame) -> DataFrame:
    """What is left of each text without the passages that occur more than once.

    A byte goes if a stretch of 400 bytes that covers it also starts at another
    place, in the same text or in any other. One row per input row: ``doc_id``,
    ``n_bytes``, ``n_removed``, ``n_spans`` (runs of removed bytes) and ``kept``,
    the bytes left, which may begin or end inside a character. No copy is
    spared, so of texts of 400 bytes or more that occur twice nothing is left;
    rows repeated whole are such texts. Null texts count as empty, shorter ones
    stay whole. Other columns are ignored. Stretches and texts are told apart
    by 64-bit hashes.
    """
    texts = docs.select("doc_id", text_or_empty().cast("binary").alias("text"))
    spans = repeated_spans(docs)
    joined = texts.withColumn("node", F.xxhash64("text")).join(spans, "node", "left")
    return joined.select("doc_id", "text", "spans").mapInArrow(_removed, _KEPT)


def repeated_passage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each of ``documents`` is in passages that occur more than once."""
    left = without_repeated_passages(read_table(spark, data_dir, "documents"))
    return left.select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256")
    )
