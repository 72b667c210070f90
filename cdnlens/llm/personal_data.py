"""Personal data in text, found by weak supervision.

Email addresses, IP addresses, card and phone numbers have exact patterns.
Other values, such as passwords and access tokens, have no pattern that is both
complete and precise. Candidates for those are all values after an announcing
word and all tokens of letters and digits. Three weak labelers judge them:
a regular expression on the value's shape, a gazetteer of announcing words, and
the characters around the value. Expectation-maximisation estimates how
reliable each labeler is from how they agree over all candidates, and the
resulting probabilities train a naive Bayes classifier on span features, which
decides. Labelers and features have few values each, so the whole corpus is
summed up in a count table of bounded size before anything reaches the driver.
"""

from __future__ import annotations

import itertools
import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnlens.llm.shared import stored, text_or_empty
from cdnlens.operators.layout import evaluate_once
from cdnlens.sources.tables import read_table

# Classes that are tested at every character list single characters: Java looks
# those up in one table, while each range or \s in a class is one more test.
_LETTERS, _DIGITS = string.ascii_letters, string.digits
_HOST_CHAR = f"[{_LETTERS}{_DIGITS}-]"
_MAILBOX_CHAR = f"[{_LETTERS}{_DIGITS}._%+-]"
# The patterns are possessive, and start a match only where a run of their
# characters starts or the previous match ended, so a long run is read once.
EMAIL = rf"(?:\G|(?<!{_MAILBOX_CHAR})){_MAILBOX_CHAR}++@{_HOST_CHAR}++(?:\.{_HOST_CHAR}++)++"
IP = r"(?:\G|(?<![0-9]))[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"[0-9](?:[\x20-]?[0-9])++"
#: What a text with an IP address or a card number has; most texts with other numbers lack it.
DOTTED_NUMBERS = r"[0-9]\.[0-9]++\.[0-9]++\.[0-9]"
SIXTEEN_DIGITS = r"[0-9](?:[\x20-]?[0-9]){15}"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: Words that mostly announce a secret or an identifier, and words that do so at times.
PLAIN_WORDS = (
    "password|passwd|passwort|contraseña|mot de passe|api[ _-]?key|access[ _-]?key|iban|passport|ssn"
)
VAGUE_WORDS = "secret|token|credential"
_AFTER_WORD = r"(?:\s(?:is|number|no\.?|nr\.?))?[\s\x22'=:]{1,5}"
_ANNOUNCEMENT = f"(?i:{PLAIN_WORDS}|{VAGUE_WORDS}){_AFTER_WORD}"
#: White space and the marks that end a token.
_BREAKS = r"\t\n\x0B\f\r\x20\x22'=:,;()<>\[\]"
_TOKEN_CHAR = f"[^{_BREAKS}]"
#: Any value after an announcing word: an account number in groups, digits in groups, or a token.
_ANNOUNCED = (
    rf"(?=[pmacistPMACIST]){_ANNOUNCEMENT}"
    r"(?:[A-Z]{2}[0-9]{2}(?:[ -]?[A-Z0-9]{4}){2,7}(?:[ -]?[A-Z0-9]{1,3})?(?![A-Za-z0-9])"
    rf"|[0-9]++(?:[ -][0-9]++)++|{_TOKEN_CHAR}{{2,}}(?<!\.)(?:(?!{_TOKEN_CHAR})|(?=\.++(?!{_TOKEN_CHAR}))))"
)
#: A token of six characters or more with letters and digits, no part of an email address.
#: One that ends in an announcing word is the name of the value after it.
_MIXED = (
    f"(?<!{_TOKEN_CHAR})(?=[^{_BREAKS}{_DIGITS}]*+[{_DIGITS}])"
    f"(?=[^{_BREAKS}{_LETTERS}]*+[{_LETTERS}]){_TOKEN_CHAR}{{6,}}+"
    f"(?<!(?i:{PLAIN_WORDS}|{VAGUE_WORDS}))"
)
#: Every announcing word contains one of these.
_WORD_PARTS = (
    "passw", "contrase", "mot de passe", "key", "iban", "passport", "ssn", "secret", "token", "credential"
)
SHAPE = (
    r"^(?:[0-9a-f]{12,}|[0-9A-F]{12,}|(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9]).{8,}"
    r"|[A-Z]{2}[0-9]{2}[A-Z0-9 -]{11,38}|[0-9][0-9 -]{5,}[0-9])$"
)
CONTEXT = r"[=:]\s{0,2}[\x22']?$"

SPAN = "array<struct<start:int,end:int,value:string,before:string>>"


def spans_of(text: Column, pattern: str, possible: Column) -> Column:
    """Matches of ``pattern`` with offsets in code points and the 24 characters before.

    The text between matches gives the offsets. Texts where ``possible`` is
    false are not searched.
    """
    gaps = F.split(text, pattern, -1)
    hits = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    zero = F.struct(F.lit(0).alias("at"), F.array().cast(SPAN).alias("found"))
    found = F.aggregate(
        F.arrays_zip(gaps.alias("gap"), hits.alias("hit")),
        zero,
        lambda state, x: F.struct(
            (state["at"] + F.length(x["gap"]) + F.coalesce(F.length(x["hit"]), F.lit(0))).alias("at"),
            F.when(x["hit"].isNull(), state["found"])
            .otherwise(
                F.concat(
                    state["found"],
                    F.array(
                        F.struct(
                            (state["at"] + F.length(x["gap"])).alias("start"),
                            (state["at"] + F.length(x["gap"]) + F.length(x["hit"])).alias("end"),
                            x["hit"].alias("value"),
                            F.right(x["gap"], F.lit(24)).alias("before"),
                        )
                    ),
                )
            )
            .alias("found"),
        ),
        lambda state: state["found"],
    )
    return F.when(possible, found).otherwise(F.array().cast(SPAN))


#: The kinds that have exact patterns, in the order in which they are listed.
BASE_KINDS = ("email", "ip", "card", "phone")
_IP_PART = "0*(?:[0-9]{1,2}|1[0-9]{2}|2[0-4][0-9]|25[0-5])"


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def base_spans(text: Column, digit: Column) -> dict[str, Column]:
    """Exact matches of each of ``BASE_KINDS``.

    ``digit`` tells whether the text has one.
    """
    ips = spans_of(text, IP, digit & text.rlike(DOTTED_NUMBERS))
    cards = spans_of(text, CARD, digit & text.rlike(SIXTEEN_DIGITS))
    phones = spans_of(text, PHONE, F.contains(text, F.lit("+")))
    return {
        "email": spans_of(text, EMAIL, F.contains(text, F.lit("@"))),
        "ip": F.filter(ips, lambda x: x["value"].rlike(rf"^{_IP_PART}(?:\.{_IP_PART}){{3}}$")),
        "card": F.filter(
            cards,
            lambda x: F.length(_digits(x["value"])).between(16, 19)
            & F.call_function("luhn_check", _digits(x["value"])),
        ),
        "phone": F.filter(phones, lambda x: F.length(_digits(x["value"])).between(8, 15)),
    }


LABELERS = ("shape", "gazetteer", "context")
FEATURES = ("size", "digits", "case", "shape", "announced", "assigned", "quoted")


def _votes(x: Column) -> list[Column]:
    return [
        x["value"].rlike(SHAPE),
        x["before"].rlike(f"{_ANNOUNCEMENT}$"),
        x["before"].rlike(CONTEXT),
    ]


def _features(x: Column) -> list[Column]:
    """Span features with at most ten values each."""
    value, size = x["value"], F.length(x["value"])
    shape, announced, assigned = _votes(x)
    plainly = x["before"].rlike(f"(?i:{PLAIN_WORDS}){_AFTER_WORD}$")
    return [
        F.least(size / 6, F.lit(9)).cast("int"),
        (F.length(_digits(value)) * 5 / size).cast("int"),
        value.rlike("[a-z]").cast("int") + 2 * value.rlike("[A-Z]").cast("int"),
        shape.cast("int"),
        announced.cast("int") + plainly.cast("int"),
        assigned.cast("int"),
        x["before"].rlike(r"[\x22']$").cast("int"),
    ]


def candidate_spans(text: Column, digit: Column) -> Column:
    """Values that could be secrets: every announced one, and tokens of letters and digits.

    ``digit`` tells whether the text has one.
    """
    # Most texts have no announcing word, and need no search for one at every character.
    worded = F.exists(
        F.array(F.lower(text)),
        lambda low: reduce(Column.__or__, [F.contains(low, F.lit(w)) for w in _WORD_PARTS]),
    )
    found = F.transform(
        F.when(worded, spans_of(text, f"{_ANNOUNCED}|{_MIXED}", F.lit(True))).otherwise(
            spans_of(text, _MIXED, digit)
        ),
        lambda x: F.struct(
            x["start"],
            x["end"],
            F.regexp_replace(x["value"], f"^{_ANNOUNCEMENT}", "").alias("value"),
            F.concat(x["before"], x["value"]).alias("before"),
        ),
    )
    # The announcing words belong to what is before the value.
    values = F.transform(
        found,
        lambda x: F.struct(
            (x["end"] - F.length(x["value"])).alias("start"),
            x["end"].alias("end"),
            x["value"].alias("value"),
            F.right(
                F.left(x["before"], F.length(x["before"]) - F.length(x["value"])), F.lit(24)
            ).alias("before"),
        ),
    )
    announced = f"{_ANNOUNCEMENT}$"
    return F.filter(values, lambda x: ~F.contains(x["value"], F.lit("@")) | x["before"].rlike(announced))


def found_spans(docs: DataFrame) -> DataFrame:
    """``doc_id``, the places of each kind's spans, and ``candidates`` with their features.

    The values themselves are left out.
    """
    texts = docs.select("doc_id", text_or_empty().alias("text"))
    # A column of its own, so that each text is tested once.
    texts = texts.withColumn("digit", F.col("text").rlike("[0-9]"))
    text, digit = F.col("text"), F.col("digit")
    base = base_spans(text, digit)
    places = [
        F.transform(base[kind], lambda x: F.struct(x["start"], x["end"])).alias(kind) for kind in BASE_KINDS
    ]
    candidates = F.transform(
        candidate_spans(text, digit),
        lambda x: F.struct(x["start"], x["end"], F.array(*_features(x)).alias("features")),
    )
    return texts.select("doc_id", *places, candidates.alias("candidates"))


def vote_counts(found: DataFrame) -> list[tuple[tuple[int, ...], tuple[int, ...], int]]:
    """How often each combination of votes and features occurs over all candidates.

    The votes follow from the features, which have few values, so the table has
    under 6,000 rows however large the corpus is.
    """
    rows = (
        found.select(F.explode("candidates.features").alias("features")).groupBy("features").count().collect()
    )
    at = [FEATURES.index(name) for name in ("shape", "announced", "assigned")]
    return sorted((tuple(min(f[k], 1) for k in at), tuple(f), n) for f, n in rows)


def labeler_reliability(counts: list, rounds: int = 50) -> dict[tuple[int, ...], float]:
    """Expectation-maximisation: the probability that each vote pattern marks a secret.

    Each labeler has two rates, of voting for true and for false candidates.
    They start from the belief that labelers are mostly right, and every count
    is smoothed by one, so that a labeler that always agrees is not taken for
    perfect.
    """
    patterns: dict[tuple[int, ...], int] = {}
    for votes, _, n in counts:
        patterns[votes] = patterns.get(votes, 0) + n
    prior, hit, false = 0.5, [0.8] * len(LABELERS), [0.1] * len(LABELERS)
    posterior: dict[tuple[int, ...], float] = {}
    for _ in range(rounds):
        for votes in itertools.product((0, 1), repeat=len(LABELERS)):
            yes, no = prior, 1 - prior
            for k, v in enumerate(votes):
                yes *= hit[k] if v else 1 - hit[k]
                no *= false[k] if v else 1 - false[k]
            posterior[votes] = yes / (yes + no)
        true = sum(n * posterior[v] for v, n in patterns.items())
        total = sum(patterns.values())
        prior = (true + 1) / (total + 2)
        for k in range(len(LABELERS)):
            voted = sum(n * posterior[v] for v, n in patterns.items() if v[k])
            wrong = sum(n * (1 - posterior[v]) for v, n in patterns.items() if v[k])
            hit[k] = max(0.5, (voted + 4) / (true + 5))
            false[k] = min(0.5, (wrong + 1) / (total - true + 10))
    return posterior


def span_classifier(counts: list) -> tuple[float, list[dict[int, float]]]:
    """Naive Bayes on the span features, trained on the labelers' probabilities.

    Returns the log odds of the classes and, per feature, those of its values.
    """
    posterior = labeler_reliability(counts)
    totals = [1.0, 1.0]
    values: list[dict[int, list[float]]] = [{} for _ in FEATURES]
    for votes, features, n in counts:
        p = posterior[votes]
        totals[0] += n * (1 - p)
        totals[1] += n * p
        for k, v in enumerate(features):
            seen = values[k].setdefault(v, [0.5, 0.5])
            seen[0] += n * (1 - p)
            seen[1] += n * p
    odds = math.log(totals[1] / totals[0])
    return odds, [{v: math.log(b / a) - odds for v, (a, b) in sorted(f.items())} for f in values]


def _is_secret(x: Column, model: tuple[float, list[dict[int, float]]]) -> Column:
    odds, weights = model
    total = F.lit(odds)
    for k, by_value in enumerate(weights):
        chosen = F.lit(0.0)
        for value, weight in by_value.items():
            chosen = F.when(x["features"][k] == value, F.lit(weight)).otherwise(chosen)
        total = total + chosen
    return total > 0


def personal_data(docs: DataFrame) -> DataFrame:
    """All personal data in every text.

    Returns ``doc_id``, the number of email addresses, IP addresses, card and
    phone numbers, the number of secrets, ``base_sha256`` (a digest of the
    first four kinds' spans) and ``spans``: ``kind:start:end`` joined by
    commas, by kind and then start, offsets in code points and the end
    exclusive. A secret never overlaps a span of another kind. Null texts have
    no spans; rows stay as they are, repeated or not, and other columns are
    ignored.
    """
    # Stored, as the classifier must be trained on all candidates before it judges them.
    found = stored(found_spans(docs), "personal-data-places")
    model = span_classifier(vote_counts(found))
    every = F.concat(*BASE_KINDS)
    secret = F.filter(
        "candidates",
        lambda x: _is_secret(x, model)
        & ~F.exists(every, lambda y: (x["start"] < y["end"]) & (y["start"] < x["end"])),
    )

    def listed(kind: str, spans: str) -> Column:
        return F.transform(spans, lambda x: F.concat_ws(":", F.lit(kind), x["start"], x["end"]))

    found = evaluate_once(found.select("*", secret.alias("secret")))
    of_base = F.concat_ws(",", F.concat(*[listed(kind, kind) for kind in BASE_KINDS]))
    return found.select(
        "doc_id",
        *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in (*BASE_KINDS, "secret")],
        F.sha2(of_base, 256).alias("base_sha256"),
        F.concat_ws(
            ",", F.concat(*[listed(kind, kind) for kind in (*BASE_KINDS, "secret")])
        ).alias("spans"),
    )


def personal_data_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in all ``documents``."""
    return personal_data(read_table(spark, data_dir, "documents"))
