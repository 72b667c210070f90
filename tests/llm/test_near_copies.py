"""Near copies of lines and documents against comparing every pair; all texts are made up."""

import os
import random
from itertools import combinations

import numpy as np

from cdnlens.llm import grouping
from cdnlens.llm.near_documents import near_duplicates
from cdnlens.llm.shared import stored, stored_alone


def classes(sets, limit=0.8):
    """The smallest key that each key is linked to through similar sets."""
    root = {k: k for k in sets}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for a, b in combinations(sorted(sets), 2):
        common = len(sets[a] & sets[b])
        if common >= limit * (len(sets[a]) + len(sets[b]) - common):
            low, high = sorted((find(a), find(b)))
            root[high] = low
    return {k: find(k) for k in sets}


def variants(rng, originals, copies, edits):
    """Texts with up to ``edits`` words replaced, none near the limit by chance of spelling."""
    for words in originals:
        for _ in range(copies):
            changed = list(words)
            for _ in range(rng.randrange(edits + 1)):
                changed[rng.randrange(len(changed))] = "".join(rng.choices("klmnopqrst", k=7))
            yield " ".join(changed)


def words(rng, n):
    return ["".join(rng.choices("abcdefghij", k=6)) for _ in range(n)]


def test_documents_are_linked_as_by_comparing_all_pairs(spark):
    rng = random.Random(11)
    texts = list(variants(rng, [words(rng, 150) for _ in range(6)], 25, 7))
    rng.shuffle(texts)

    def shingles(text):
        parts = text.split()
        return {tuple(parts[i : i + 5]) for i in range(len(parts) - 4)}

    expected = classes({i: shingles(t) for i, t in enumerate(texts)})
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r["doc_id"]: r["class_id"] for r in near_duplicates(docs).collect()}
    assert found == expected and 6 <= len(set(expected.values())) < len(texts)


def test_tables_used_on_the_way_are_removed(spark):
    tables = []

    def build():
        tables.append(stored(spark.range(5), "numbers"))
        return tables[0].where("id > 2")

    left = stored_alone(spark, "large-numbers", build)
    folder = os.path.dirname(tables[0].inputFiles()[0].removeprefix("file://"))
    assert not os.path.exists(folder) and sorted(r["id"] for r in left.collect()) == [3, 4]


def test_differing_bits_are_counted_in_negative_numbers_too():
    x, y = np.array([-1, 5, -(2**63)]), np.array([0, -5, 1])
    expected = [bin((a ^ b) % 2**64).count("1") for a, b in zip(x.tolist(), y.tolist())]
    assert grouping._differing(x, y).tolist() == expected
