"""What the toxicity classifier learns from, on made-up documents."""

import numpy as np
from pyspark.sql import functions as F

from cdnlens.llm import toxicity

DOCUMENTS = 4000


def test_every_labelled_document_is_learned_from(spark, monkeypatch):
    word = F.when(F.col("id") % 2 == 0, "vile").otherwise("kind")
    docs = spark.range(DOCUMENTS).select(
        F.col("id").alias("doc_id"), F.concat(F.lit("some "), word).alias("text"), F.lit("en").alias("lang")
    )
    labels = docs.select("doc_id", (F.col("doc_id") % 2 == 0).cast("int").alias("toxic"))
    learned = []
    start = toxicity.ConvolutionalClassifier.start_from

    def recorded(self, seen, sizes):
        learned.append((seen, sizes))
        start(self, seen, sizes)

    monkeypatch.setattr(toxicity.ConvolutionalClassifier, "start_from", recorded)
    model = toxicity.train_toxicity(docs, labels)
    [(seen, sizes)] = learned
    # One in four sets the thresholds.
    left_out = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(4)) == 0).count()
    assert sizes.sum() == DOCUMENTS - left_out
    bucket = {w: toxicity._buckets([w])[0] // toxicity.BUCKETS for w in ("some", "vile", "kind")}
    assert np.array_equal(seen[:, bucket["some"]], sizes)
    assert np.array_equal(seen[:, bucket["vile"]], [0, sizes[1]])
    scored = toxicity.toxicity(docs.withColumn("held_out", F.lit(False)), model).join(labels, "doc_id")
    assert scored.where("predicted <> toxic").isEmpty()


def test_labels_of_one_class_or_few_documents(spark):
    # Odd rows: an empty and a null text, a repeated row, a label that is null.
    rows = [(1, "good words", "en"), (2, "", None), (3, None, None), (3, None, None), (4, "bad", "en")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")

    def labels(*rows):
        return spark.createDataFrame(rows, "doc_id bigint, toxic int")

    assert toxicity.train_toxicity(docs, labels((1, 0), (4, None))) is None
    assert toxicity.train_toxicity(docs, labels()) is None
    model = toxicity.train_toxicity(docs, labels((1, 0), (2, 0), (3, 0), (4, 1)))
    scored = toxicity.toxicity(docs.withColumn("held_out", F.lit(False)), model).collect()
    assert sorted(r.doc_id for r in scored) == [1, 2, 3, 3, 4]
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in scored)
