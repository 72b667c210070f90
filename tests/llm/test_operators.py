"""Training-data operators on small made-up rows, against brute force where SQL cannot say it."""

import hashlib
import random
import re
import zlib
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from cdnlens.llm import (
    block_names,
    grouping,
    language_profiles,
    line_frequency,
    mixing,
    near_documents,
    packing,
    page_text,
    personal_data,
    shared,
    toxicity,
)

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, row string"


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(words))


#: Made up for the tests: copies, near copies, nulls, an odd row repeated whole, a long text.
LONG = prose(1, 300)
ROWS = [
    (1, LONG, "en", "a"),
    (2, LONG.upper(), "en", "a"),
    (3, LONG.replace(LONG.split()[150], "changed"), "en", "b"),
    (4, None, None, None),
    (5, "", "en", "b"),
    (6, " \t\n ", "en", "b"),
    (None, prose(2, 80), "en", "b"),
    (7, prose(3, 60) + "\n" + prose(4, 10), "fr", "b"),
    (7, prose(3, 60) + "\n" + prose(4, 10), "fr", "b"),
    (8, "x" * 20_000 + " é́ \U0001f600 " + prose(5, 20_000), "fr", "c"),
    (9, "one two", "fr", "c"),
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(*r, len(r[1] or ""), "clash") for r in ROWS]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_exact_duplicates_agree_with_a_dictionary(docs):
    fold = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    groups = defaultdict(list)
    for doc_id, text, *_ in ROWS:
        groups[(text or "").translate(fold)].append(doc_id)
    for blocks in (7, 4096):
        found = block_names.exact_duplicates(docs, blocks).collect()
        assert len(found) == len(ROWS) and sum(r["kept"] for r in found) == len(groups)
        expected = sorted(
            (str(i), str(max((x for x in g if x is not None), default=None)), len(g),
             hashlib.sha256(t.encode()).hexdigest())
            for t, g in groups.items() for i in g
        )
        assert expected == sorted(
            (str(r["doc_id"]), str(r["keep_id"]), r["group_size"], r["text_sha256"]) for r in found
        )


def test_blocks_with_the_same_digest_keep_different_names(spark):
    texts = spark.createDataFrame([(i, t) for i, t in enumerate(["ab", "cd", "ab", "abcd"])],
                                  "doc_id int, text string")
    named = block_names.text_identities(texts, 2, digest=lambda c: F.length(c).cast("long"))
    names = {r["doc_id"]: (r["level"], r["name"]) for r in named.collect()}
    assert names[0] == names[2] and len(set(names.values())) == 3


def test_text_statistics_agree_with_a_direct_count(docs):
    def count(text):
        words, seen = re.findall(r"[^\x20\x09-\x0D]+", text), defaultdict(list)
        for i in range(len(words) - 2):
            seen[tuple(words[i : i + 3])].append(i)
        inside = {i + k for at in seen.values() if len(at) > 1 for i in at for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)),
                len(lines) - len(set(lines)), len(inside))

    extra = ["a b c a b c", "a b c a b", "a a a a a", "a b c x a b c\na b c\na b c\n \n", "# $$ <b>|"]
    more = docs.sparkSession.createDataFrame(
        [(100 + i, t, None, "a", 0, "") for i, t in enumerate(extra)], SCHEMA)
    found = line_frequency.quality_verdicts(docs.union(more)).collect()
    assert sorted((str(r["doc_id"]), *r[1:6]) for r in found) == sorted(
        (str(i), *count(t or ""))
        for i, t in [(r[0], r[1]) for r in ROWS] + [(100 + i, t) for i, t in enumerate(extra)]
    )


def test_template_lines_go_and_depleted_documents_with_them(spark):
    menu = prose(9, 60)
    rows = [(i, f"{menu}\n{prose(100 + i, 60)}", "en", "a", 0, "") for i in range(30)]
    rows += [(50, f"{menu}\n{prose(999, 5)}", "en", "a", 0, ""), (51, menu, "en", "b", 0, "")]
    # Copies of one document are one document: its lines are no template.
    rows += [(60 + i, prose(7, 60) + "\n" + prose(8, 60), "en", "a", 0, "") for i in range(30)]
    kept = line_frequency.without_frequent_lines(spark.createDataFrame(rows, SCHEMA))
    texts = {r["doc_id"]: r["text"] for r in kept.collect()}
    assert 50 not in texts and texts[51] == menu and texts[3] == prose(103, 60)
    assert texts[75] == prose(7, 60) + "\n" + prose(8, 60)
    assert kept.columns == [c.split()[0] for c in SCHEMA.split(", ")]


def test_documents_that_share_several_template_lines_are_counted_apart(spark):
    menus = [prose(40 + k, 8) for k in range(10)]
    rows = [(i, "\n".join([*menus, prose(200 + i, 60)]), "a") for i in range(30)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string")
    found = line_frequency.frequent_lines(docs, 0.01, 20).collect()
    assert [r["documents"] for r in found] == [30] * 10


def test_personal_data_offsets_and_secrets(spark):
    # Addresses, numbers and credentials below are made up for this test.
    text = ("é\U0001f600 a.b@c-d.org_x@y.z, 1.2.3.4.5.6.7.8 999.1.1.1, 4111 1111 1111 1111, "
            "+1 (555) 010-9999 +12 password=3f9a8b7c6d5e4f3a2b1c word2vec model")
    rows = [(1, text), (1, text), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = {r["doc_id"]: r for r in personal_data.personal_data(docs).collect()}
    spans = [s.split(":") for s in found[1]["spans"].split(",")]
    values = [(kind, text[int(a) : int(b)]) for kind, a, b in spans]
    assert values == [
        ("email", "a.b@c-d.org"), ("email", "_x@y.z"), ("ip", "1.2.3.4"), ("ip", "5.6.7.8"),
        ("card", "4111 1111 1111 1111"), ("phone", "+1 (555) 010-9999"),
        ("secret", "3f9a8b7c6d5e4f3a2b1c"),
    ]
    assert found[2]["spans"] == "" and found[3]["base_sha256"] == hashlib.sha256(b"").hexdigest()


def test_packing_is_a_round_trip_with_little_padding(docs):
    from tokenizers import Tokenizer

    definition = packing.tokenizer_definition()
    direct = Tokenizer.from_str(definition)
    extra = ["It's <|endoftext|> HERE, é́ 3.14!", "l'été…  don't\t\x1cstop", "A̸= a,b"]
    more = docs.sparkSession.createDataFrame(
        [(100 + i, t, None, None, 0, "") for i, t in enumerate(extra)], SCHEMA)
    pieces = packing.packed(docs.union(more), definition).collect()
    ids = {}
    for i, text in [r[:2] for r in ROWS] + [(100 + k, t) for k, t in enumerate(extra)]:
        ids[i] = direct.encode(text or "", add_special_tokens=False).ids + [1]
    covered, sequences = defaultdict(int), defaultdict(list)
    for p in pieces:
        own = ids[p["doc_id"]][p["start"] : p["start"] + p["length"]]
        raw = b"".join(x.to_bytes(4, "little") for x in own)
        assert zlib.crc32(raw) == p["ids_crc32"] and len(ids[p["doc_id"]]) == p["doc_tokens"]
        covered[p["doc_id"]] += p["length"]
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    assert covered == {i: len(x) * (2 if i == 7 else 1) for i, x in ids.items()}
    for parts in sequences.values():
        end = 0
        for offset, length in sorted(parts):
            assert offset == end
            end += length
        assert end <= 2048 and end & (end - 1) == 0


def test_near_documents_form_one_class(docs):
    found = near_documents.near_duplicates(docs).collect()
    classes = defaultdict(set)
    for r in found:
        classes[r["class_id"]].add(r["doc_id"])
    assert classes[1] == {1, 2, 3} and classes[7] == {7} and classes[4] == {4, 5}
    assert sum(r["kept"] for r in found) == len(classes) and len(found) == len(ROWS)


def test_variants_of_one_original_form_one_class(spark):
    # Made up for the test: variants are similar to the original, but not to each other.
    original, rng = prose(20, 304).split(), random.Random(21)
    texts = [" ".join(original)]
    for i in range(300):
        words = list(original)
        for k in range(5):
            words[rng.randrange(60 * k + 5, 60 * k + 55)] = f"edit{i}x{k}"
        texts.append(" ".join(words))
    found = near_documents.near_duplicates(
        spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"))
    assert {r["class_id"] for r in found.collect()} == {0}


def test_repetitions_do_not_hide_near_documents(spark):
    start, end = prose(30, 260), prose(31, 44)
    rows = [(k, f"{start} {prose(50 + k, 1)} {' '.join([end] * n)}") for k, n in enumerate([1, 51] * 4)]
    found = near_documents.near_duplicates(spark.createDataFrame(rows, "doc_id int, text string"))
    assert {r["class_id"] for r in found.collect()} == {0}
    texts = near_documents.pa.array([text for _, text in rows[:2]])
    weighted, even, *_ = near_documents.signatures(*near_documents.word_shingles(texts), 2)
    assert (even[0] == even[1]).mean() > 0.7 > (weighted[0] == weighted[1]).mean()


def test_buckets_with_many_groups_are_settled(spark):
    # Twelve sets of shingles, each with four near copies, all in one bucket.
    sets = {g * 10 + i: [*range(g * 100, g * 100 + 40), -g * 10 - i - 1] + [7777] * (g > 0)
            for g in range(12) for i in range(5)}
    table = spark.createDataFrame(list(sets.items()), "node bigint, shingles array<bigint>")

    def confirm(pairs):
        close = [(a, b) for a, b in pairs.collect()
                 if len({*sets[a]} & {*sets[b]}) >= 0.8 * len({*sets[a]} | {*sets[b]})]
        return spark.createDataFrame(close, "a bigint, b bigint")

    buckets = table.select(F.lit(1).cast("bigint").alias("bucket"), "node")
    found = grouping.grouped(buckets, lambda _: grouping.Compared(confirm, lambda _: table), 0.8).collect()
    assert {r["node"]: r["root"] for r in found} == {x: x // 10 * 10 for x in sets if x % 10}


def test_components_agree_with_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(200), rng.randrange(200)) for _ in range(150)]
    links += [(i, i + 1) for i in range(300, 340)]
    parent = {}

    def root(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = root(a), root(b)
        parent[max(a, b)] = min(a, b)
    found = grouping.connected(spark.createDataFrame(links, "a bigint, b bigint")).collect()
    assert {(r["node"], r["root"]) for r in found} == {
        (x, root(x)) for x in list(parent) if root(x) != x
    }


def test_stored_tables_leave_no_shuffle_files(spark):
    disk = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()

    def shuffled():
        return {f for f in str(disk.getAllFiles().mkString(" ")).split() if "shuffle_" in f}

    before = shuffled()
    table = shared.stored(spark.range(1000).repartition(4, "id"), "numbers")
    assert shuffled() <= before and table.count() == 1000


def test_article_text_and_template_lines(spark):
    shown = ("<nav>Menu</nav><article><h1>A &amp; B</h1><p>one<br>two <b>three</b><p>four"
             "<div class='ad'>Buy</div><script>var t='</p>'</script></article><footer>f</footer>")
    plain = "<div>Site name</div><p>{}</p><div>Imprint text</div>"
    rows = [(1, "http://h.org/a/1", shown), (2, "http://h.org/b/1", plain.format("first story")),
            (3, "https://h.org/b/2?x=1", plain.format("second story")), (4, None, None),
            (5, "http://other.org/", plain.format("alone"))]
    found = page_text.main_text(spark.createDataFrame(rows, "page_id int, url string, html string"))
    texts = {r["page_id"]: r["text"] for r in found.collect()}
    assert texts[1] == "A & B\n\none two three\n\nfour" and texts[4] == ""
    assert texts[2] == "first story" and texts[3] == "second story" and "alone" in texts[5]


def test_common_subsequence_has_full_length():
    rng = random.Random(5)
    for _ in range(300):
        a, b = ([rng.randrange(4) for _ in range(rng.randrange(9))] for _ in range(2))
        best = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
        for i, x in enumerate(a):
            for j, y in enumerate(b):
                best[i + 1][j + 1] = best[i][j] + 1 if x == y else max(best[i][j + 1], best[i + 1][j])
        for bits in (1, 1 << 28):
            found = sorted(page_text.shared_lines(a, b, bits))
            rest = iter(b)
            assert len(found) == best[-1][-1] and all(a[i] in rest for i in found)


def test_mixing_keeps_every_document_within_the_limit(spark):
    rows = [(i, prose(i, 20), "big" if i % 8 else "small") for i in range(2000)] + [(None, None, None)]
    docs = spark.createDataFrame(rows, "doc_id int, text string, source string")
    found = mixing.mixed(docs, most_passes=1.5).groupBy("source").agg(
        F.count_distinct("doc_id").alias("ids"), F.count("*").alias("rows")).collect()
    counts = {r["source"]: (r["ids"], r["rows"]) for r in found}
    assert counts["big"] == (1750, 1750) and counts[None] == (0, 1) and counts["small"][0] == 250
    assert abs(counts["small"][1] - 375) <= 8
    even = mixing.mixing_exponent([0.9, 0.1], most_passes=100)
    assert even == 0 and mixing.mixing_exponent([0.9, 0.1], 1.0) > 0.999


def test_held_out_languages_and_toxicity(spark, data_root):
    data_dir = f"{data_root}/sf0.1"
    known = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang")
    found = language_profiles.language_report(spark, data_dir).where("held_out").join(known, "doc_id")
    assert found.agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0] > 0.97
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").select("doc_id", "toxic")
    scored = toxicity.toxicity_report(spark, data_dir).where("held_out").join(labels, "doc_id")
    assert scored.agg(F.avg((F.col("toxic") == F.col("predicted")).cast("int"))).first()[0] > 0.95
