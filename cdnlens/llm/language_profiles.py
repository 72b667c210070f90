"""Language identification with hyperdimensional profiles.

Every letter has a fixed random vector of plus and minus ones. The vectors of
three letters in a row are shifted by their position and multiplied into one
vector for the trigram, and a text's vector is the sum of its trigrams'. The
sum over all training texts of a language is its prototype. A text gets the
language whose prototype has the largest cosine with the text's vector.

The cosine is linear in the trigram counts, so each trigram's product with
every prototype is computed once and the texts only look those values up.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnlens.llm.shared import held_out
from cdnlens.llm.slices import text_slices
from cdnlens.sources.tables import read_table

DIMENSIONS = 1024
UNKNOWN = "und"
#: Letters share this many vectors, by code point; 0 stands for whatever is no letter.
#: With 101 the Latin letters, their accented forms, Greek and Cyrillic stay apart.
_SLOTS = 101
_SIDE = _SLOTS + 1


@lru_cache(maxsize=1)
def _letter_slots() -> np.ndarray:
    points = np.arange(0x110000)
    letters = np.fromiter((chr(p).isalpha() for p in points), bool, len(points))
    return np.where(letters, points % _SLOTS + 1, 0).astype(np.int32)


def _letter_vectors(shift: int) -> np.ndarray:
    signs = np.random.default_rng(20).integers(0, 2, (_SIDE, DIMENSIONS)) * 2 - 1
    return np.roll(signs, shift, axis=1).astype(np.float32)


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Trigram codes of all texts, each code's text, and whether a text has a letter.

    Words are separated by one slot 0, and trigrams with a gap inside are left out.
    """
    lowered = pc.utf8_lower(pc.fill_null(texts, ""))
    lengths = pc.utf8_length(lowered).to_numpy(zero_copy_only=False).astype(np.int64) + 2
    joined = " " + "  ".join(lowered.to_pylist()) + " "
    slots = _letter_slots()[np.frombuffer(joined.encode("utf-32-le"), np.uint32)]
    owner = np.repeat(np.arange(len(lengths)), lengths)
    a, b, c = slots[:-2], slots[1:-1], slots[2:]
    used = np.flatnonzero(b)
    codes = (a[used] * _SIDE + b[used]) * _SIDE + c[used]
    texts_of = owner[used + 1]
    return codes, texts_of, np.bincount(texts_of, minlength=len(lengths)) > 0


def _bundled(counts: np.ndarray) -> np.ndarray:
    """The sum of the trigram vectors, each as often as counted."""
    inner = (counts.reshape(-1, _SIDE).astype(np.float32) @ _letter_vectors(0)).reshape(
        _SIDE, _SIDE, DIMENSIONS
    )
    pairs = np.einsum("abd,bd->ad", inner, _letter_vectors(1))
    return np.einsum("ad,ad->d", pairs, _letter_vectors(2)).astype(np.float64)


def _counted(batches: Iterable[pa.RecordBatch]) -> dict[str, np.ndarray]:
    """Trigram counts of all texts of each language."""
    counts: dict[str, np.ndarray] = {}
    for batch in text_slices(batches, "text"):
        codes, owner, _ = _trigrams(batch.column("text"))
        langs = batch.column("lang").dictionary_encode()
        of_text = langs.indices.to_numpy(zero_copy_only=False)
        for k, lang in enumerate(langs.dictionary.to_pylist()):
            seen = np.bincount(codes[of_text[owner] == k], minlength=_SIDE**3)
            counts[lang] = counts.get(lang, 0) + seen
    return counts


def _units(sums: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    return {k: v / max(np.linalg.norm(v), 1e-9) for k, v in sorted(sums.items())}


def profiles_of(rows: pa.RecordBatch) -> dict[str, np.ndarray]:
    """A unit prototype for each ``lang`` of rows held in memory, none of them null."""
    return _units({lang: _bundled(seen) for lang, seen in _counted([rows]).items()})


def train_profiles(docs: DataFrame) -> dict[str, np.ndarray]:
    """A unit prototype for each ``lang``, from all rows that have one.

    Sums of vectors need no sample: every task adds up its own texts, and Spark
    adds up the tasks' sums, one vector per language.
    """

    def bundle(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, seen in _counted(batches).items():
            yield pa.record_batch(
                [
                    pa.array([lang] * DIMENSIONS),
                    pa.array(range(DIMENSIONS), pa.int32()),
                    pa.array(_bundled(seen)),
                ],
                ["lang", "dimension", "value"],
            )

    sums = (
        docs.where("lang IS NOT NULL AND text IS NOT NULL")
        .select("text", "lang")
        .mapInArrow(bundle, "lang string, dimension int, value double")
        .groupBy("lang", "dimension")
        .agg(F.sum("value").alias("value"))
        .collect()
    )
    profiles: dict[str, np.ndarray] = {}
    for lang, dimension, value in sums:
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[dimension] = value
    return _units(profiles)


class ProfileMatcher:
    """Compares texts with the prototypes of all languages."""

    def __init__(self, profiles: dict[str, np.ndarray]):
        self.langs = list(profiles)
        pairs = (_letter_vectors(2)[:, None, :] * _letter_vectors(1)[None, :, :]).reshape(
            -1, DIMENSIONS
        )
        self.products = np.stack(
            [
                (pairs @ (_letter_vectors(0) * p.astype(np.float32)).T).ravel()
                for p in profiles.values()
            ]
        )

    def match(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The number of the nearest language (-1: no letter) and its share of the cosines.

        The length of a text's own vector divides all its cosines alike, so
        neither result needs it.
        """
        codes, owner, lettered = _trigrams(texts)
        cosines = np.stack(
            [np.bincount(owner, p[codes], minlength=len(lettered)) for p in self.products]
        ).clip(0)
        best = np.where(lettered, cosines.argmax(axis=0), -1)
        return best, cosines.max(axis=0) / np.maximum(cosines.sum(axis=0), 1e-9)


_matchers: dict[int, ProfileMatcher] = {}


def matcher_for(key: int, profiles: dict[str, np.ndarray]) -> ProfileMatcher:
    """The matcher of a broadcast set of profiles, built once per worker."""
    if key not in _matchers:
        _matchers.clear()
        _matchers[key] = ProfileMatcher(profiles)
    return _matchers[key]


def identify_language(docs: DataFrame, profiles: dict[str, np.ndarray]) -> DataFrame:
    """Add ``lang_pred`` and ``score`` (0 to 1) to ``doc_id`` and ``held_out``.

    ``docs`` needs ``doc_id, held_out, text``. Texts that are null or have no
    letter get ``und`` and score 0. Without any profile every text does.
    """
    shared = docs.sparkSession.sparkContext.broadcast(profiles)
    key = int(np.random.default_rng().integers(1 << 62))

    def identify(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = matcher_for(key, shared.value) if shared.value else None
        for batch in text_slices(batches, "text"):
            best, score = np.full(batch.num_rows, -1), np.zeros(batch.num_rows)
            if matcher:
                best, score = matcher.match(batch.column("text"))
            names = pa.array([*(matcher.langs if matcher else []), UNKNOWN])
            chosen = names.take(pa.array(np.where(best < 0, len(names) - 1, best)))
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    chosen,
                    pa.array(np.where(best < 0, 0.0, score)),
                ],
                ["doc_id", "held_out", "lang_pred", "score"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "held_out", "text").mapInArrow(
        identify, "doc_id bigint, held_out boolean, lang_pred string, score double"
    )


def language_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of all ``documents``, learned from the four in five not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out())
    return identify_language(docs, train_profiles(docs.where("NOT held_out")))
