"""Toxicity scores from a convolutional text classifier trained on all labelled documents.

A word's embedding is the sum of two rows of a hashed table, one for the word
and one for its first letters, so that unseen endings still carry meaning.
Filters of several widths slide over the whole text, the strongest response of
each is kept, and a logistic layer turns those into a score. The score is then
shifted so that 0.5 is the best threshold for the language the text is written
in, which is told from the text alone.

Every task trains on its own share of the documents, and the weights are
averaged after each round.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from math import ceil, prod

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnlens.llm.language_profiles import ProfileMatcher, train_profiles
from cdnlens.llm.shared import held_out, stored
from cdnlens.llm.slices import split_words, text_slices
from cdnlens.sources.tables import read_table

BUCKETS = 1 << 15
DIMENSIONS = 12
FILTERS = 8
WIDTHS = (1, 2, 3)
STEM_LETTERS = 4
ROUNDS = 6
#: Documents that one task trains on, about; more documents make more tasks.
SHARE_DOCUMENTS = 10_000
#: Documents between two changes of the weights.
STEP_DOCUMENTS = 16
#: Thresholds are set to one part in so many of a unit of the logits.
LOGIT_PARTS = 1000
_MARKS = " .,;:!?|\"'()[]#*$%&"
_SHAPES = [*[(w, DIMENSIONS, FILTERS) for w in WIDTHS], *[(len(WIDTHS), FILTERS)] * 2, (1,)]
#: Rows of the table, and after them those that hold all other weights.
_ROWS = BUCKETS + ceil(sum(map(prod, _SHAPES)) / DIMENSIONS)


def _buckets(words: list[str]) -> np.ndarray:
    """Two table rows for each word, as one number; row 0, which stays zero, without letters."""
    found = np.zeros(len(words), np.int32)
    for k, word in enumerate(words):
        word = word.strip(_MARKS).lower()
        if word:
            whole = zlib.crc32(word.encode()) % (BUCKETS - 1) + 1
            stem = zlib.crc32(b"^" + word[:STEM_LETTERS].encode()) % (BUCKETS - 1) + 1
            found[k] = whole * BUCKETS + stem
    return found


def _padded(values: np.ndarray, lengths: np.ndarray, last: int) -> np.ndarray:
    """``values`` with ``last`` twice after every text, so that no window spans two texts."""
    ends = np.cumsum(lengths)
    return np.insert(values, np.repeat(ends, 2), last)


class ConvolutionalClassifier:
    """Hashed embeddings, filters of several widths, max pooling and a logistic layer."""

    def __init__(self, weights: np.ndarray | None = None):
        """``weights``: one matrix that holds all of them, random ones by default."""
        self.weights = np.zeros((_ROWS, DIMENSIONS), np.float32) if weights is None else weights
        self.table, rest = self.weights[:BUCKETS], self.weights[BUCKETS:].ravel()
        ends = np.cumsum([prod(shape) for shape in _SHAPES])
        parts = [
            rest[end - prod(shape) : end].reshape(shape)
            for end, shape in zip(ends, _SHAPES, strict=True)
        ]
        # One block of weights per width and offset in the window.
        self.filters = parts[: len(WIDTHS)]
        self.bias, self.top, self.shift = parts[len(WIDTHS) :]
        if weights is None:
            rng = np.random.default_rng(7)
            self.table[1:] = rng.normal(0, 0.05, (BUCKETS - 1, DIMENSIONS))
            for part in self.filters:
                part[:] = rng.normal(0, 0.3, part.shape)
            self.top[:] = rng.normal(0.3, 0.05, self.top.shape)
            self.shift[:] = -1

    def start_from(self, seen: np.ndarray, sizes: np.ndarray) -> None:
        """Begin with what single buckets tell.

        ``seen`` counts the negative and positive documents that hold a bucket,
        ``sizes`` all of them. The first dimension of the embeddings starts
        from how much more often a bucket occurs in positive documents than
        chance allows, and the first filters from reading it.
        """
        share = seen.sum(axis=0) / sizes.sum()
        spread = np.sqrt(share * (1 - share) * (1 / sizes[0] + 1 / sizes[1])) + 2 / sizes.min()
        signal = (seen[1] / sizes[1] - seen[0] / sizes[0]) / spread
        self.table[:, 0] = np.clip(signal / 3, -1, 2)
        self.table[0] = 0
        for weights in self.filters:
            weights[:, 0, : FILTERS // 2] += 0.7
        self.bias[:] = -0.5

    def project(self, words: np.ndarray) -> np.ndarray:
        """The values of words for each filter and offset."""
        weights = np.concatenate([f for w in self.filters for f in w], axis=1)
        return (self.table[words // BUCKETS] + self.table[words % BUCKETS]) @ weights

    def responses(self, projected: np.ndarray, codes: np.ndarray | None = None) -> list[np.ndarray]:
        """Every filter at every word, given in order or as ``codes`` into ``projected``."""
        found, at, n = [], 0, len(projected if codes is None else codes)
        for k, width in enumerate(WIDTHS):
            total = np.tile(self.bias[k], (n, 1))
            for offset in range(width):
                part = projected[:, at : at + FILTERS]
                total[: n - offset] += part[offset:] if codes is None else part[codes[offset:]]
                at += FILTERS
            found.append(total)
        return found

    def logits(self, words: np.ndarray, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """One value per text, from distinct words and each text's ``codes`` into them."""
        padded = _padded(codes, lengths, len(words))
        ends = np.cumsum(lengths + 2)
        cuts = np.column_stack([ends - lengths - 2, ends - 2]).ravel()
        total = np.full(len(lengths), self.shift[0], np.float64)
        for k, found in enumerate(self.responses(self.project(np.append(words, 0)), padded)):
            # An empty text has the response to no word.
            pooled = np.maximum.reduceat(found, cuts, axis=0)[::2].clip(0)
            total += pooled @ self.top[k]
        return total

    def step(self, words: np.ndarray, lengths: np.ndarray, labels: np.ndarray, rate: float) -> None:
        """Move the weights towards the labels of a few texts, given word by word."""
        words = _padded(words, lengths, 0)
        found = self.responses(self.project(words))
        ends = np.cumsum(lengths + 2)
        places = np.empty((len(WIDTHS), len(lengths), FILTERS), np.int64)
        pooled = np.empty(places.shape, np.float32)
        for d, (end, length) in enumerate(zip(ends, lengths, strict=True)):
            start = end - length - 2
            for k in range(len(WIDTHS)):
                own = found[k][start : max(start + 1, end - 2)]
                places[k, d] = own.argmax(axis=0) + start
                pooled[k, d] = own[places[k, d] - start, np.arange(FILTERS)].clip(0)
        logits = self.shift + np.einsum("kdf,kf->d", pooled, self.top)
        error = (1 / (1 + np.exp(-logits)) - labels).astype(np.float32)
        inner = error[None, :, None] * self.top[:, None, :] * (pooled > 0)
        self.top -= rate * np.einsum("d,kdf->kf", error, pooled) / len(lengths)
        self.shift -= rate * error.mean()
        self.bias -= rate * inner.mean(axis=1)
        for k, width in enumerate(WIDTHS):
            for offset in range(width):
                at = words[np.minimum(places[k] + offset, len(words) - 1)]
                sides = at // BUCKETS, at % BUCKETS
                vectors = self.table[sides[0]] + self.table[sides[1]]
                weights = self.filters[k][offset]
                slope = np.einsum("df,dfe->ef", inner[k], vectors) / len(lengths)
                change = rate * inner[k][..., None] * weights.T[None]
                for side in sides:
                    np.subtract.at(self.table, side, change)
                weights -= rate * slope
        self.table[0] = 0


def best_threshold(logits: np.ndarray, labels: np.ndarray, sizes: np.ndarray) -> float:
    """The middle of the gap between logits at which the F1 measure is highest.

    ``labels`` counts the positive texts of each logit, ``sizes`` all of them.
    """
    order = np.argsort(-logits)
    hits = np.cumsum(labels[order])
    f1 = 2 * hits / (np.cumsum(sizes[order]) + labels.sum())
    k = int(f1.argmax())
    below = logits[order[k + 1]] if k + 1 < len(order) else logits[order[k]] - 2
    return float((logits[order[k]] + below) / 2)


class ToxicityModel:
    """A trained classifier with a threshold for each language that texts can be in."""

    def __init__(
        self, weights: np.ndarray, matcher: ProfileMatcher | None, thresholds: np.ndarray
    ):
        """``thresholds``: one per language of ``matcher``, and a last one for other texts."""
        self.weights, self.matcher, self.thresholds = weights, matcher, thresholds

    def scores(self, texts: pa.Array) -> np.ndarray:
        codes, lengths, words = split_words(texts)
        logits = ConvolutionalClassifier(self.weights).logits(
            _buckets(words.to_pylist()), codes, lengths
        )
        shifted = logits - self.thresholds[_language(self.matcher, texts)]
        return 1 / (1 + np.exp(-np.clip(shifted, -30, 30)))


def _language(matcher: ProfileMatcher | None, texts: pa.Array) -> np.ndarray:
    """The number of each text's language, -1 where it has none."""
    return matcher.match(texts)[0] if matcher else np.full(len(texts), -1)


def _encoded(known: DataFrame, matcher: ProfileMatcher | None) -> DataFrame:
    """``doc_id, toxic, told`` (number of the language) and ``words``, as buckets in order."""
    shared = known.sparkSession.sparkContext.broadcast(matcher)

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            texts = batch.column("text")
            codes, lengths, words = split_words(texts)
            offsets = pa.array(np.append(0, np.cumsum(lengths)), pa.int32())
            lists = pa.ListArray.from_arrays(offsets, pa.array(_buckets(words.to_pylist())[codes]))
            told = pa.array(_language(shared.value, texts), pa.int32())
            columns = [batch.column("doc_id"), batch.column("toxic"), told, lists]
            yield pa.record_batch(columns, ["doc_id", "toxic", "told", "words"])

    return known.select(F.col("doc_id").cast("bigint"), "toxic", "text").mapInArrow(
        encode, "doc_id bigint, toxic int, told int, words array<int>"
    )


def _columns(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, lengths and labels of a batch of encoded documents."""
    words = batch.column("words")
    lengths = pc.list_value_length(words).to_numpy(zero_copy_only=False)
    return pc.list_flatten(words).to_numpy(), lengths, batch.column("toxic").to_numpy()


def _documents_with_buckets(encoded: DataFrame) -> np.ndarray:
    """How many negative and positive documents hold each bucket."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            words, lengths, labels = _columns(batch)
            owner = np.repeat(np.arange(len(lengths)), lengths) * BUCKETS
            held = np.unique(np.concatenate([owner + words // BUCKETS, owner + words % BUCKETS]))
            np.add.at(seen, (labels[held // BUCKETS], held % BUCKETS), 1)
        used = np.flatnonzero(seen.any(axis=0))
        yield pa.record_batch(
            [pa.array(used), pa.array(seen[0, used]), pa.array(seen[1, used])],
            ["bucket", "negative", "positive"],
        )

    counts = encoded.select("toxic", "words").mapInArrow(
        count, "bucket bigint, negative bigint, positive bigint"
    )
    sums = counts.groupBy("bucket").agg(F.sum("negative"), F.sum("positive")).toArrow()
    bucket, negative, positive = (c.to_numpy() for c in sums.columns)
    seen = np.zeros((2, BUCKETS))
    seen[:, bucket] = negative, positive
    return seen


def _trained(encoded: DataFrame, weights: np.ndarray, shares: int, round_: int) -> np.ndarray:
    """The weights after one round over all documents, averaged over the shares.

    A row of weights that only some shares changed is averaged over those.
    """
    shared = encoded.sparkSession.sparkContext.broadcast(weights)
    rate = 0.05 / (1 + round_)
    names = [f"w{k}" for k in range(DIMENSIONS)]

    def train(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = ConvolutionalClassifier(shared.value.copy())
        for batch in batches:
            for start in range(0, batch.num_rows, STEP_DOCUMENTS):
                own.step(*_columns(batch.slice(start, STEP_DOCUMENTS)), rate)
        changed = np.flatnonzero((own.weights != shared.value).any(axis=1))
        values = [pa.array(c) for c in own.weights[changed].astype(np.float64).T]
        yield pa.record_batch([pa.array(changed), *values], ["at", *names])

    # Each round has an order of its own.
    dealt = encoded.repartition(shares, "doc_id").sortWithinPartitions(
        F.xxhash64("doc_id", F.lit(round_)), "toxic", F.xxhash64("words")
    )
    found = dealt.select("toxic", "words").mapInArrow(
        train, "at bigint, " + ", ".join(f"{c} double" for c in names)
    )
    means = stored(found.groupBy("at").agg(*[F.avg(c).alias(c) for c in names]), "weights").toArrow()
    result = weights.copy()
    result[means["at"].to_numpy()] = np.column_stack([means[c].to_numpy() for c in names])
    return result


def _thresholds(encoded: DataFrame, weights: np.ndarray, languages: int) -> np.ndarray:
    """The best threshold for each language with enough positive documents, then that for all."""
    shared = encoded.sparkSession.sparkContext.broadcast(weights)

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words, lengths, _ = _columns(batch)
            distinct, codes = np.unique(words, return_inverse=True)
            logits = ConvolutionalClassifier(shared.value).logits(distinct, codes, lengths)
            logits = np.round(logits.clip(-30, 30) * LOGIT_PARTS).astype(np.int32)
            columns = [batch.column("told"), pa.array(logits), batch.column("toxic")]
            yield pa.record_batch(columns, ["told", "logit", "toxic"])

    judged = encoded.select("told", "toxic", "words").mapInArrow(
        judge, "told int, logit int, toxic int"
    )
    counts = judged.groupBy("told", "logit").agg(F.sum("toxic"), F.count("toxic")).toArrow()
    told, logit, positive, size = (c.to_numpy() for c in counts.columns)
    logits, all_logits = logit / LOGIT_PARTS, np.unique(logit)
    place = np.searchsorted(all_logits, logit)
    overall = best_threshold(
        all_logits / LOGIT_PARTS, np.bincount(place, positive), np.bincount(place, size)
    )
    found = np.full(languages + 1, overall)
    for k in range(languages):
        own = told == k
        if positive[own].sum() >= 10:
            found[k] = best_threshold(logits[own], positive[own], size[own])
    return found


def train_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel | None:
    """Learn from every document of ``docs`` that has a ``toxic`` label of 0 or 1.

    None where one of the classes has no document. One in four documents is
    left out of the training and sets the thresholds, unless one of the
    classes is then missing on either side.
    """
    marked = labels.select("doc_id", F.col("toxic").cast("int")).where("toxic IN (0, 1)").distinct()
    # Stored, as texts that have no label cross the shuffle of this join too.
    known = stored(docs.select("doc_id", "text", "lang").join(marked, "doc_id"), "labelled-documents")
    profiles = train_profiles(known)
    matcher = ProfileMatcher(profiles) if profiles else None
    judge = F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0
    encoded = stored(_encoded(known, matcher).withColumn("judge", judge), "encoded-documents")
    counts = np.zeros((2, 2), np.int64)
    for judged, label, size in encoded.groupBy(F.col("judge").cast("int"), "toxic").count().collect():
        counts[judged, label] = size
    if not counts.sum(axis=0).all():
        return None
    fitted = judges = encoded
    sizes = counts.sum(axis=0)
    if counts.all():
        fitted, judges, sizes = encoded.where("NOT judge"), encoded.where("judge"), counts[0]
    classifier = ConvolutionalClassifier()
    classifier.start_from(_documents_with_buckets(fitted), sizes)
    weights = classifier.weights
    for round_ in range(ROUNDS):
        weights = _trained(fitted, weights, ceil(sizes.sum() / SHARE_DOCUMENTS), round_)
    return ToxicityModel(weights, matcher, _thresholds(judges, weights, len(profiles)))


def toxicity(docs: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id, held_out, text``).

    Returns ``doc_id, held_out, score`` (0 to 1) and ``predicted`` (1 from 0.5).
    Null texts count as empty, repeated rows are scored each, other columns are
    ignored. Without a model, for want of labels of both kinds, all score 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_slices(batches, "text"):
            scores = np.zeros(batch.num_rows)
            if shared.value:
                scores = shared.value.scores(batch.column("text"))
            yield pa.record_batch(
                [
                    batch.column("doc_id"),
                    batch.column("held_out"),
                    pa.array(scores),
                    pa.array((scores >= 0.5).astype(np.int32)),
                ],
                ["doc_id", "held_out", "score", "predicted"],
            )

    return docs.select(F.col("doc_id").cast("bigint"), "held_out", "text").mapInArrow(
        score, "doc_id bigint, held_out boolean, score double, predicted int"
    )


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of all ``documents``, learned from ``labels`` of the four in five not held out."""
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out())
    labels = read_table(spark, data_dir, "labels")
    return toxicity(docs, train_toxicity(docs.where("NOT held_out"), labels))
