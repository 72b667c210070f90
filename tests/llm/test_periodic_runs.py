"""Periodic runs against a direct search over all lags."""

import hashlib
import random

import numpy as np

from cdnlens.llm.periodic_runs import collapsed, periodic_runs, run_report, without_periodic_runs


def every_run(words):
    found = {}
    for lag in range(1, len(words) // 2 + 1):
        i = lag
        while i < len(words):
            j = i
            while j < len(words) and words[j] == words[j - lag]:
                j += 1
            if j > i and j - i + lag >= max(12, 2 * lag):
                found.setdefault((i - lag, j - i + lag), lag)
            i = j + 1
    return sorted((start, length, lag) for (start, length), lag in found.items())


def looping_words(rng):
    n, kinds = rng.randint(12, 150), rng.choice([1, 2, 3, 5])
    words = [rng.randrange(kinds) for _ in range(n)]
    if rng.random() < 0.7:
        a = rng.randrange(n)
        period = rng.randint(1, max(1, (n - a) // 2))
        words = words[:a] + [words[a + (i - a) % period] for i in range(a, n)]
        for _ in range(rng.choice([0, 0, 1, 2])):
            words[rng.randrange(n)] = 9
    return words


def test_runs_agree_with_a_search_over_all_lags():
    rng = random.Random(7)
    for _ in range(1500):
        words = looping_words(rng)
        numbers = np.array([hash(str(w)) for w in words], np.int64).view(np.uint64)
        assert periodic_runs(numbers) == every_run(words), words


def test_a_long_text_of_one_word_is_one_run():
    assert periodic_runs(np.full(200_000, 5, np.uint64)) == [(0, 200_000, 1)]


def test_report_on_odd_rows(spark):
    nothing = hashlib.sha256(b"").hexdigest()
    loop = "\n".join(["a b\tc"] * 5)
    schema = "doc_id bigint, text string, start string"
    rows = [(1, None, "x"), (2, "", "x"), (3, loop, "x"), (3, loop, "x"), (None, "one two", None)]
    found = [tuple(r) for r in run_report(spark.createDataFrame(rows, schema)).collect()]
    run = hashlib.sha256(b"0,15,3\n").hexdigest()
    expected = [
        (1, 0, None, None, None, None, nothing, nothing),
        (2, 0, None, None, None, None, nothing, nothing),
        (3, 1, 0, 15, 3, 5000, run, hashlib.sha256(b"a b c").hexdigest()),
        (3, 1, 0, 15, 3, 5000, run, hashlib.sha256(b"a b c").hexdigest()),
        (None, 0, None, None, None, None, nothing, hashlib.sha256(b"one two").hexdigest()),
    ]
    assert sorted(found, key=str) == sorted(expected, key=str)
    assert run_report(spark.createDataFrame([], schema)).count() == 0


def test_shrunk_texts_keep_their_other_columns(spark):
    rows = [(1, "a b " * 9, "x"), (2, None, "y"), (3, "left  as it is", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    left = sorted(tuple(r) for r in without_periodic_runs(docs).collect())
    assert left == [(1, "a b", "x"), (2, None, "y"), (3, "left  as it is", None)]
    assert collapsed("x " * 20) == "x"
