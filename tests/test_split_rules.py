"""The split expression against a direct statement of the rules, on random text."""

import random

from pyspark.sql import functions as F

from cdnlens.functions.text import is_int64_text, split_tokens


def expected_tokens(text: str, sep: str) -> list[str]:
    """Split on ``sep``; trailing empty tokens dropped; "" gives [""]."""
    if text == "":
        return [""]
    parts = text.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def test_split_matches_the_rules_on_random_text(spark):
    rng = random.Random(7)
    alphabet = ["a", "b", ",", ",", " ", " ", "é", "é", "日", "🙂", '"']
    texts = ["", ",", " ", ",,,", "   ", "a,", ",a", "a,,b,,"]
    texts += ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 12))) for _ in range(400)]
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, v string")
    got = df.select(
        "i", split_tokens("v", ",").alias("comma"), split_tokens("v", " ").alias("space")
    ).collect()
    for row in got:
        text = texts[row["i"]]
        assert row["comma"] == expected_tokens(text, ","), text
        assert row["space"] == expected_tokens(text, " "), text


def test_strict_integer_text(spark):
    samples = {
        "0": True,
        "+12": True,
        "-9223372036854775808": True,
        "9223372036854775807": True,
        "9223372036854775808": False,
        " 12": False,
        "12 ": False,
        "1.0": False,
        "1e3": False,
        "": False,
        "-": False,
        "+": False,
        "٣": False,
    }
    df = spark.createDataFrame([(k,) for k in samples], "v string")
    got = {r["v"]: r["ok"] for r in df.select("v", is_int64_text(F.col("v")).alias("ok")).collect()}
    assert got == samples
