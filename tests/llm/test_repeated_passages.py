"""Repeated passages against a direct count of every stretch of 400 bytes."""

import hashlib
import random
from collections import Counter

from cdnlens.llm import repeated_passages
from cdnlens.llm.suffix_order import suffix_order


def directly(texts):
    counts = Counter(t[i : i + 400] for t in texts for i in range(len(t) - 399))
    for text in texts:
        gone = bytearray(len(text))
        for i in range(len(text) - 399):
            if counts[text[i : i + 400]] > 1:
                gone[i : i + 400] = b"\1" * 400
        spans = sum(x and not y for x, y in zip(gone, b"\0" + gone))
        yield len(text), sum(gone), spans, bytes(b for b, x in zip(text, gone) if not x)


def test_suffixes_come_in_order():
    rng = random.Random(3)
    for _ in range(3000):
        kinds = rng.choice([1, 2, 3, 9])
        text = [rng.randrange(kinds) for _ in range(rng.randint(0, 40))] * rng.randint(1, 3)
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text[i:])


def test_passages_agree_with_a_direct_count(spark, monkeypatch):
    rng = random.Random(5)

    def prose(n):
        return "".join(rng.choices("abcdefgh é\n", k=n))

    shared = [prose(n) for n in (380, 401, 700, 2500)]
    texts = [None, "", "short", "x" * 5000, prose(300_000), "\0" * 450 + prose(50)]
    for _ in range(60):
        passage = rng.choice(shared)
        begin = rng.randrange(80)
        texts.append(prose(rng.randrange(300)) + passage[begin:] + prose(rng.randrange(300)))
    texts += [texts[-1], texts[-2][:-1] + "!", texts[-3] + texts[-3]]
    rows = [(i // 2 or None, t, i) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept int")
    expected = sorted(
        str((r[0], *found)) for r, found in zip(rows, directly([(t or "").encode() for t in texts]))
    )
    for group_rows in (repeated_passages.GROUP_ROWS, 3):
        monkeypatch.setattr(repeated_passages, "GROUP_ROWS", group_rows)
        found = repeated_passages.without_repeated_passages(docs).collect()
        assert sorted(str((*r[:4], bytes(r["kept"]))) for r in found) == expected
    assert repeated_passages.without_repeated_passages(docs.limit(0)).count() == 0


def test_report_names_the_bytes_left(spark):
    docs = spark.createDataFrame([(1, "a" * 399), (2, "b" * 401)], "doc_id bigint, text string")
    left = repeated_passages.without_repeated_passages(docs).collect()
    found = {r["doc_id"]: hashlib.sha256(r["kept"]).hexdigest() for r in left}
    assert found[2] == hashlib.sha256(b"").hexdigest() != found[1]
