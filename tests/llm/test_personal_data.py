"""Personal data against a direct search, and recall on secrets. All values are made up for the tests."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from cdnlens.llm import personal_data as patterns
from cdnlens.llm.personal_data import personal_data

SECRETS = [
    "ssn: |123-45-6789", "password: |hunterlong", "passport |123456789", "passport number |987654321",
    "IBAN |DE89 3704 0044 0532 0130 00", "db1_password=|hunterlong", '"api_key": "|k3y9x8w7v6u5"',
    "password is |Tr0ub4dor&3", "token = |24be64439e3e49cf46b2d7c90f3602a3d0b907ff",
]
ORDINARY = [
    "the secret of success", "a token gesture", "secret recipe", "password protected file",
    "passport control desk", "The secret is out.", "my credential was lost", "password reset page",
]
WORDS = "the a model river house quiet green seven walks under morning paper signal garden".split()


def texts_with_secrets():
    """``text`` and the span of its secret, or none, per document."""
    rng = random.Random(1)
    for i in range(400):
        text = " ".join([*rng.choices(WORDS, k=20), ORDINARY[i % len(ORDINARY)], *rng.choices(WORDS, k=9)])
        if i % 4:
            yield text, None
            continue
        before, value = SECRETS[i // 4 % len(SECRETS)].split("|")
        start = len(text) + 1 + len(before)
        value_end = start + len(value.rstrip('"'))
        yield f"{text} {before}{value}. {rng.choice(WORDS)}", (start, value_end)


def test_announced_secrets_are_found_and_ordinary_words_left_alone(spark):
    made = list(texts_with_secrets())
    docs = spark.createDataFrame([(i, t) for i, (t, _) in enumerate(made)], "doc_id bigint, text string")
    found = {
        (r["doc_id"], tuple(map(int, s.split(":")[1:])))
        for r in personal_data(docs).collect()
        for s in r["spans"].split(",")
        if s.startswith("secret")
    }
    planted = {(i, span) for i, (_, span) in enumerate(made) if span}
    assert len(found & planted) >= 0.95 * len(planted)
    assert len(found - planted) <= 0.02 * len(made)


def luhn(digits):
    doubled = [int(c) * (1 + k % 2) for k, c in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def base_spans(text):
    def digits(m):
        return re.sub("[^0-9]", "", m.group())

    kinds = [
        ("email", r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        ("ip", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         lambda m: all(int(p) <= 255 for p in m.group().split("."))),
        ("card", r"[0-9]([\x20-]?[0-9])+", lambda m: 16 <= len(digits(m)) <= 19 and luhn(digits(m))),
        ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 8 <= len(digits(m)) <= 15),
    ]
    return [f"{k}:{m.start()}:{m.end()}" for k, p, ok in kinds for m in re.finditer(p, text) if ok(m)]


def test_base_spans_equal_a_direct_search(spark):
    rng = random.Random(3)
    pieces = ["a", "Z.b", "@", ".", "-", "1", "25", "256", "+4", " ", "(", ")", "é", "\U0001f600", "\n",
              "x@y.org", "10.0.0.1", "4111 1111 1111 1111", "+1 555-010-9999", "password: "]
    texts = ["".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(1500)]
    texts += [None, "", "1" * 15_000, "a" * 15_000 + "@", "password " * 2_000, "4111-1111-1111-1111 " * 500]
    rows = [(i, t, "clash", 7) for i, t in enumerate(texts)] * 2
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, spans string, n_email int")
    found = personal_data(docs).collect()
    assert len(found) == len(rows)
    for r in found:
        expected = ",".join(base_spans(texts[r["doc_id"]] or ""))
        assert r["base_sha256"] == hashlib.sha256(expected.encode()).hexdigest()
        assert ",".join(s for s in r["spans"].split(",") if not s.startswith("secret")) == expected


@pytest.mark.parametrize("pattern", [patterns.EMAIL, patterns._MIXED])
def test_classes_tested_at_every_character_hold_no_ranges(pattern):
    classes = re.findall(r"\[\^?((?:\\.|[^\]\\])+)\]", pattern.split("(?i:")[0])
    assert classes
    assert not [c for c in classes if re.search(r"\\[sdw]|[A-Za-z0-9]-[A-Za-z0-9]", c)]


def test_white_space_and_marks_end_a_token(spark):
    # Made-up tokens; a no-break space and a letter beyond ASCII are part of one.
    ends = "\t\n\x0b\f\r \"'=:,;()<>[]"
    inside = "\x1c\x85\xa0\u2003é{}|/"
    rows = [(i, f"ab12cd{c}ef34gh") for i, c in enumerate(ends + inside)]
    docs = spark.createDataFrame(rows, "doc_id int, text string")
    spans = patterns.candidate_spans(docs["text"], F.lit(True))
    found = {r[0]: [(x["start"], x["end"]) for x in r[1]] for r in docs.select("doc_id", spans).collect()}
    assert found == {i: [(0, 6), (7, 13)] if i < len(ends) else [(0, 13)] for i in range(len(rows))}


def test_texts_are_searched_once(spark):
    docs = spark.createDataFrame([(1, "token = k3y9x8w7v6u5")], "doc_id int, text string")
    plan = personal_data(docs)._jdf.queryExecution().executedPlan().toString()
    # The result comes from the places found before, not from the texts.
    assert "candidates" in plan and "regexp_extract_all" not in plan and "text" not in plan


@pytest.mark.parametrize(
    ("text", "address", "card"),
    [
        ("in 2024, 3.14 or version 1.2.3", False, False),
        ("1234 5678 9012 345", False, False),
        ("at 10.0.0.1", True, False),
        ("001.002.003.004.", True, False),
        ("4111 1111-11111111", False, True),
    ],
)
def test_only_texts_with_such_numbers_are_searched_for_addresses_and_cards(text, address, card):
    assert bool(re.search(patterns.DOTTED_NUMBERS, text)) == address
    assert bool(re.search(patterns.SIXTEEN_DIGITS, text)) == card
