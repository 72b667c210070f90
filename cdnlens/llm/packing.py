"""Packing documents into training sequences of a fixed number of tokens.

A document longer than a sequence fills whole sequences with its front part.
What is left of it goes into one of the partly filled sequences by the
sum-of-squares rule: choose the fill level that keeps the sum of the squared
numbers of open sequences per level smallest, which avoids collecting
sequences that nothing fits into. Each task packs the documents it reads, so no
text is moved. At its end the few sequences still open are refilled from one
another, and the last one is cut into lengths that are powers of two, which
need no padding.
"""

from __future__ import annotations

import itertools
import os
import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from cdnlens.llm.slices import ranges, split_words, text_slices
from cdnlens.sources.tables import read_table

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1

PIECES = (
    "doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
    "sequence_id bigint, offset bigint"
)
#: Words whose token ids a worker remembers before it starts afresh.
_REMEMBERED_WORDS = 1_000_000


class WordTokenizer:
    """Token ids of whole texts, encoding each distinct word once.

    Right for vocabularies that drop white space and never join tokens across
    it, so that a text's ids are those of its words in order.
    """

    def __init__(self, definition: str):
        # Spark runs a task per core; threads of the tokenizer's own would only compete.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        self._forget()

    def _forget(self) -> None:
        self._known: dict[str, int] = {}
        self._ids = np.empty(0, np.uint32)
        self._ends = np.zeros(1, np.int64)

    def _learn(self, words: list[str]) -> None:
        encode = getattr(self._tokenizer, "encode_batch_fast", self._tokenizer.encode_batch)
        found = [x.ids for x in encode(words, add_special_tokens=False)]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        self._known.update(zip(words, range(len(self._known), len(self._known) + len(words))))
        self._ids = np.concatenate(
            [self._ids, np.fromiter(itertools.chain.from_iterable(found), np.uint32)]
        )
        self._ends = np.concatenate([self._ends, self._ends[-1] + ends])

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in a row, and the number of ids of each text."""
        texts = pc.fill_null(texts, "")
        # Fewer distinct words: the vocabulary ignores case and never joins letters
        # with the punctuation after them. Text that may hold special tokens stays as it is.
        if not pc.any(pc.match_substring(texts, "<|")).as_py():
            texts = pc.replace_substring_regex(
                pc.ascii_lower(texts), r"([\pL\pN])([.,;:!?|#$%&*])", r"\1 \2"
            )
        codes, pieces, words = split_words(texts)
        words = words.to_pylist()
        if len(self._known) + len(words) > _REMEMBERED_WORDS:
            self._forget()
        fresh = [w for w in words if w not in self._known]
        if fresh:
            self._learn(fresh)
        known = np.fromiter(map(self._known.__getitem__, words), np.int64, len(words))[codes]
        starts = self._ends[known]
        per_word = self._ends[known + 1] - starts
        total = np.concatenate([[0], np.cumsum(per_word)])
        ends = np.cumsum(pieces)
        return self._ids[ranges(starts, per_word)], total[ends] - total[ends - pieces]


@lru_cache(maxsize=2)
def _tokenizer(definition: str) -> WordTokenizer:
    return WordTokenizer(definition)


class LevelPacker:
    """Places pieces into sequences of ``size`` tokens by the sum-of-squares rule.

    A piece is ``(doc_id, start, ids, doc_tokens)``. ``counts[h]`` is the number
    of open sequences filled to level ``h``.
    """

    def __init__(self, size: int, first_id: int):
        self.size = size
        self.next_id = first_id
        self.counts = np.zeros(size + 1, np.int64)
        self.open: list[list[list[tuple]]] = [[] for _ in range(size)]
        self.rows: list[tuple] = []

    def _close(self, pieces: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, tokens in pieces:
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            self.rows.append((doc_id, start, len(ids), crc, tokens, self.next_id, offset))
            offset += len(ids)
        self.next_id += 1

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        """Pack one document; what exceeds whole sequences is placed by its length."""
        size, tokens = self.size, len(ids)
        whole = tokens - tokens % size
        for start in range(0, whole, size):
            self._close([(doc_id, start, ids[start : start + size], tokens)])
        rest = tokens - whole
        if not rest:
            return
        # Moving a sequence from level h to h + rest changes the sum of squares
        # by 2 (counts[h + rest] - counts[h]) + 2; a filled one leaves it, a new
        # one only joins it.
        top = size - rest
        change = 2 * (self.counts[rest:] - self.counts[: top + 1]) + 2
        change[top] = 1 - 2 * self.counts[top]
        change[0] = 1 + 2 * self.counts[rest]
        change[1:][self.counts[1 : top + 1] == 0] = np.iinfo(np.int64).max
        level = int(np.argmin(change))
        pieces = self.open[level].pop() if level else []
        self.counts[level] -= bool(level)
        pieces.append((doc_id, whole, ids[whole:].copy(), tokens))
        if level + rest == size:
            self._close(pieces)
        else:
            self.counts[level + rest] += 1
            self.open[level + rest].append(pieces)

    def finish(self) -> None:
        """Refill the open sequences from one another, cutting pieces where needed."""
        left = [p for level in reversed(self.open) for pieces in level for p in pieces]
        room = sum(len(p[2]) for p in left)
        sizes = [self.size] * (room // self.size)
        sizes += [1 << b for b in reversed(range(self.size.bit_length())) if room % self.size >> b & 1]
        at = 0
        for size in sizes:
            pieces = []
            while size:
                doc_id, start, ids, tokens = left[at]
                pieces.append((doc_id, start, ids[:size], tokens))
                if len(ids) > size:
                    left[at] = (doc_id, start + size, ids[size:], tokens)
                else:
                    at += 1
                size -= min(size, len(ids))
            self._close(pieces)
        self.open = [[] for _ in range(self.size)]
        self.counts[:] = 0


def packed(docs: DataFrame, definition: str, sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack every document's tokens; returns one row per piece.

    ``definition`` is the JSON of a tokenizer that drops white space. Each
    document's ids end with the end-of-document id. Columns: ``doc_id``,
    ``start`` and ``length`` of the piece in its document's ids, ``ids_crc32``,
    ``doc_tokens``, ``sequence_id`` and ``offset`` in that sequence. Sequences
    hold ``sequence_tokens`` ids, or a smaller power of two. Null and empty
    texts are documents of one id; repeated rows are packed each. Other
    columns are ignored.
    """
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(shared.value)
        packer = LevelPacker(sequence_tokens, TaskContext.get().partitionId() << 32)

        def rows() -> pa.RecordBatch:
            columns = list(zip(*packer.rows, strict=True)) or [[]] * 7
            packer.rows = []
            names = [part.split()[0] for part in PIECES.split(", ")]
            return pa.record_batch([pa.array(c, pa.int64()) for c in columns], names)

        for batch in text_slices(batches, "text"):
            ids, lengths = tokenizer.encode(batch.column("text"))
            ends = np.cumsum(lengths)
            for doc_id, end, length in zip(
                batch.column("doc_id").to_pylist(), ends, lengths, strict=True
            ):
                packer.add(doc_id, np.append(ids[end - length : end], np.uint32(END_OF_DOCUMENT)))
            yield rows()
        packer.finish()
        yield rows()

    return docs.select("doc_id", "text").mapInArrow(pack, PIECES)


def tokenizer_definition(path: str | None = None) -> str:
    """The JSON of the word tokenizer, by default from the folder TOKENIZER_DIR names."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")) as f:
        return f.read()


def packed_sequences(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """All ``documents`` packed into sequences of 2048 tokens."""
    return packed(read_table(spark, data_dir, "documents"), tokenizer_definition(tokenizer))
