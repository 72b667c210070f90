"""Arrow batches of texts, cut into pieces of bounded size for work in Python."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes of text that a Python worker works on at a time, unless one text is longer.
SLICE_BYTES = 4_000_000


def text_slices(
    batches: Iterable[pa.RecordBatch], column: str, most: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that a slice holds ``most`` bytes of ``column`` or a single row."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(
            zero_copy_only=False
        )
        ends = np.cumsum(sizes, dtype=np.int64)
        start = 0
        while start < batch.num_rows:
            before = ends[start - 1] if start else 0
            stop = max(start + 1, int(np.searchsorted(ends, before + most, "right")))
            yield batch.slice(start, stop - start)
            start = stop


def split_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Cut texts at spaces and line feeds.

    Returns the word number of every piece in order, the number of pieces in
    each text and the distinct words. Null texts have one empty piece, as
    empty ones do.
    """
    flat = pc.replace_substring(pc.fill_null(texts, ""), "\n", " ")
    parts = pc.split_pattern(flat, " ")
    words = pc.list_flatten(parts).dictionary_encode()
    lengths = pc.list_value_length(parts).to_numpy(zero_copy_only=False)
    return words.indices.to_numpy(zero_copy_only=False), lengths, words.dictionary


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The numbers ``start .. start + length - 1`` of every pair, one after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - (ends - lengths), lengths)
