"""Periodic runs: stretches of a text in which the same words come round again and again.

Lags are followed as diagonals of the table that compares a text with itself.
Going through the words in order, every earlier occurrence of the words at hand
lengthens the match at its lag, and a diagonal that ends is reported at once if
it matched long enough. Only lags that match are held. Long lags need long
matches, so they are followed in longer steps, which keeps the work near linear
even in a text of one repeated word.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cdnlens.llm.slices import text_slices

MIN_WORDS = 12

REPORT = (
    "doc_id bigint, n_runs bigint, start bigint, length bigint, period bigint, "
    "exponent_milli bigint, runs_sha256 string, collapsed_sha256 string"
)

_MIX = np.uint64(0x9E3779B97F4A7C15)


def _joined(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number for each pair of numbers."""
    x = (first ^ (first >> np.uint64(29))) * _MIX + second
    return (x ^ (x >> np.uint64(32))) * _MIX


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """All maximal runs ``(start, length, period)`` of a row of word numbers (uint64).

    A run has the smallest period q and at least ``max(12, 2 q)`` words, and no
    neighbouring word continues it.
    """
    found: dict[tuple[int, int], int] = {}
    # A run of period q matches itself at lag q over max(12 - q, q) words or more. Any 6 of
    # those hold 4 words that start at a multiple of 3; any 2 k - 1 hold k from a multiple of k.
    low, high, group, step = 1, 8, 4, 3
    grams = _joined(words[:-1], words[1:])
    grams = _joined(grams[:-2], grams[2:])
    places = np.arange(len(grams))
    while len(places) and 2 * low <= len(words):
        places = _repeated(grams, places)
        looping = _looping_since(len(words), found, group)
        for start, length, lag in _diagonals(words, grams, places, looping, low, high, step):
            known = found.get((start, length), lag)
            # A multiple of the period matches over the same stretch.
            found[start, length] = min(known, lag)
        if high > 8:
            grams = _joined(grams[:-group], grams[group:])
            places = places[places < len(grams)]
            group *= 2
        low, high, step = high, 2 * high, group
    return sorted((start, length, lag) for (start, length), lag in found.items())


def _repeated(grams: np.ndarray, places: np.ndarray) -> np.ndarray:
    """The places, in order, whose group of words comes more than once."""
    _, which, counts = np.unique(grams[places], return_inverse=True, return_counts=True)
    return places[counts[which] > 1]


def _looping_since(n: int, found: dict[tuple[int, int], int], group: int) -> np.ndarray:
    """Where the known run starts that a group of words from each place lies in; else ``n``.

    Within a run whose period fits into the group, the group comes back at
    multiples of the period only, which tell nothing new.
    """
    since = np.full(n, n)
    for (start, length), period in found.items():
        if period <= group:
            inside = since[start : max(start, start + length - group + 1)]
            np.minimum(inside, start, out=inside)
    return since


def _diagonals(
    words: np.ndarray,
    grams: np.ndarray,
    places: np.ndarray,
    looping: np.ndarray,
    low: int,
    high: int,
    step: int,
) -> Iterator[tuple[int, int, int]]:
    """Follow the lags from ``low`` to below ``high`` in steps; yields ``(start, length, lag)``."""
    _, which = np.unique(grams[places], return_inverse=True)
    span = len(words) + 2 * high
    keys = np.sort(which * span + places + high)
    now = places % step == 0
    base = which[now] * span + high
    here = places[now]
    first = np.searchsorted(keys, base + here - high + 1)
    last = np.searchsorted(keys, base + np.minimum(here - low, looping[here] - 1), "right")
    some = last > first
    active: dict[int, int] = {}
    before = -1
    for at, offset, i, j in zip(
        here[some].tolist(), base[some].tolist(), first[some].tolist(), last[some].tolist()
    ):
        if at != before + step:
            yield from _ended(words, active, before, step)
            active = {}
        matching = {}
        for earlier in (keys[i:j] - offset).tolist():
            lag = at - earlier
            matching[lag] = active.pop(lag, at)
        yield from _ended(words, active, before, step)
        active, before = matching, at
    yield from _ended(words, active, before, step)


def _ended(
    words: np.ndarray, active: dict[int, int], last: int, step: int
) -> Iterator[tuple[int, int, int]]:
    """Runs among the diagonals that matched from their first place to ``last``."""
    for lag, first in active.items():
        start, stop = _back(words, first, lag, step), _on(words, last, lag, step)
        length = stop - start + lag
        if length >= max(MIN_WORDS, 2 * lag):
            yield start - lag, length, lag


def _on(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """The first place from ``at`` on where the words no longer match at the lag."""
    width = 4 * step
    while at < len(words):
        ahead = words[at : at + width]
        differ = ahead != words[at - lag : at - lag + len(ahead)]
        k = int(differ.argmax())
        if differ[k]:
            return at + k
        at += len(ahead)
    return at


def _back(words: np.ndarray, at: int, lag: int, step: int) -> int:
    """The first place of the match at the lag that ``at`` lies in."""
    width = 4 * step
    while at > lag:
        begin = max(lag, at - width)
        differ = (words[begin:at] != words[begin - lag : at - lag])[::-1]
        k = int(differ.argmax())
        if differ[k]:
            return at - k
        at = begin
    return at


def kept_words(n: int, runs: list[tuple[int, int, int]]) -> np.ndarray:
    """Which of ``n`` words stay when every run shrinks to its first period."""
    change = np.zeros(n + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    return np.cumsum(change[:n]) == 0


def _described(doc_id: int | None, text: str | None) -> tuple:
    # Splitting bytes cuts at the six ASCII white-space characters only.
    words = (text or "").encode().split()
    runs = []
    if len(words) >= MIN_WORDS:
        runs = periodic_runs(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
    if runs:
        kept = kept_words(len(words), runs)
        words = [w for w, stays in zip(words, kept.tolist()) if stays]
        start, length, period = min(runs, key=lambda r: (-r[1], r[0], r[2]))
        longest = (start, length, period, 1000 * length // period)
    else:
        longest = (None,) * 4
    listed = "".join(f"{s},{n},{q}\n" for s, n, q in sorted(runs, key=lambda r: (r[0], r[2])))
    return (
        doc_id,
        len(runs),
        *longest,
        hashlib.sha256(listed.encode()).hexdigest(),
        hashlib.sha256(b" ".join(words)).hexdigest(),
    )


def _report(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    names = [part.split()[0] for part in REPORT.split(", ")]
    types = [pa.int64()] * 6 + [pa.string()] * 2
    for batch in text_slices(batches, "text"):
        rows = map(_described, batch.column("doc_id").to_pylist(), batch.column("text").to_pylist())
        columns = zip(*rows, strict=True)
        yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)


def run_report(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document, and what is left when each shrinks to one period.

    One row per input row: ``doc_id``, ``n_runs``, the longest run (``start``
    from 0, ``length`` and ``period`` in words, ``exponent_milli``, its length
    in thousandths of a period), ``runs_sha256`` of the lines
    ``start,length,period`` of all runs, and ``collapsed_sha256`` of the words
    left, joined by spaces. Among runs of equal length the first counts. Null
    and empty texts have no words and no run; repeated rows are reported each.
    Other columns are ignored. Words are told apart by a 64-bit hash.
    """
    return docs.select("doc_id", "text").mapInArrow(_report, REPORT)


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_slices(batches, "text"):
        yield batch.set_column(
            batch.schema.get_field_index("text"),
            "text",
            pa.array(map(collapsed, batch.column("text").to_pylist()), pa.string()),
        )


def collapsed(text: str | None) -> str | None:
    """The text with every run shrunk to its first period; others come back unchanged."""
    words = (text or "").encode().split()
    if len(words) < MIN_WORDS:
        return text
    runs = periodic_runs(np.fromiter(map(hash, words), np.int64, len(words)).view(np.uint64))
    if not runs:
        return text
    kept = kept_words(len(words), runs).tolist()
    return b" ".join(w for w, stays in zip(words, kept) if stays).decode()


def without_periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with the ``text`` of looping documents shrunk; null texts stay null."""
    return docs.mapInArrow(_collapse, docs.schema)
