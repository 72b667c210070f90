"""Prefetch rules and filled gaps against direct computation; all rows are made up for the tests."""

import random
from collections import Counter

import pytest

from cdnlens.operators import prefetch
from cdnlens.operators.series import hourly_without_gaps


def test_rules_of_a_busy_client_agree_with_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(prefetch, "_GROUP_URLS", 3)
    rng = random.Random(4)
    rows = []
    for _ in range(500):
        second = rng.randrange(4 * 3600)
        time = f"2025-03-07 {second // 3600 + 10:02}:{second // 60 % 60:02}:{second % 60:02}"
        client = rng.choice([("1.1.1.1", "a")] * 3 + [("1.1.1.1", None), (None, None)])
        rows.append((*client, time, "20250307", rng.choice("abcdefghijkl"), second))
    rows += rows[:50]
    access = spark.createDataFrame(
        [*(r[:5] for r in rows), ("9", "9", "1970-01-01 08:00:00", "19700101", "a"), ("9", "9", rows[0][2], "20250307", None)],
        "ip string, ua string, time string, day string, url string",
    )
    requests = Counter(r[4] for r in rows)
    followed = Counter()
    for r in rows:
        followed.update({(r[4], s[4]) for s in rows if s[:2] == r[:2] and s[4] != r[4] and 1 <= s[5] - r[5] <= 1800})
    found = {(r["url"], r["next_url"]): r for r in prefetch.prefetch_rules(access, 20).collect()}
    assert {k: r["followed"] for k, r in found.items()} == {k: n for k, n in followed.items() if n >= 20}
    for (url, next_url), r in found.items():
        confidence = followed[url, next_url] / requests[url]
        assert r["requests"] == requests[url] and r["confidence"] == pytest.approx(confidence)
        assert r["lift"] == pytest.approx(confidence * len(rows) / requests[next_url])
    assert prefetch.prefetch_rules(access.limit(0)).count() == 0


def test_gaps_are_interpolated_however_long(spark):
    rows = [
        ("s", "2025-03-30 00:10:00", 1.0), ("s", "2025-03-30 00:50:00", 3.0), ("s", "2025-03-30 04:00:00", 10.0),
        ("s", "2025-03-30 09:00:00", float("nan")), ("s", "2025-03-31", 5.0), ("s", "2025-02-30 00:00:00", 5.0),
        (None, "2025-03-30 00:10:00", 1.0), ("long", "2020-01-01 00:00:00", 0.0), ("long", "2025-01-01 00:00:00", 43848.0),
    ]
    readings = spark.createDataFrame(rows, "sensor string, ts string, value double")
    found = sorted(tuple(r) for r in hourly_without_gaps(readings).collect())
    assert found[-5:] == [
        ("s", f"2025-03-30 0{h}:00:00", n, v) for h, (n, v) in enumerate([(2, 2.0), (0, 4.0), (0, 6.0), (0, 8.0), (1, 10.0)])
    ]
    assert [r[3] for r in found[:-5]] == pytest.approx(range(43849)) and len({r[1] for r in found[:-5]}) == 43849
