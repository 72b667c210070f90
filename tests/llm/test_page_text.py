"""Page text where markup and neighbouring pages have to work together; all pages are made up."""

from cdnlens.llm import page_text

PLAIN = "<div>Site name</div><p>{}</p><div>Imprint text</div>"
MARKED = "<div>Site name</div><article><p>{}</p></article><div>Imprint text</div>"
SCHEMA = "page_id bigint, url string, html string, text string"


def texts(spark, pages):
    rows = [(i, url, html, "clash") for i, url, html in pages]
    found = page_text.main_text(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(found) == len(rows) and all(r["n_chars"] == len(r["text"]) for r in found)
    return {r["page_id"]: r["text"] for r in found}


def test_an_unmarked_page_between_marked_ones_loses_its_template(spark):
    story = "a story that is long enough to be what the page is about"
    pages = [(1, "http://h.org/a/1", MARKED.format(story)), (2, "http://h.org/a/2", PLAIN.format("two")),
             (3, "http://h.org/a/3", MARKED.format(story + " again"))]
    assert texts(spark, pages) == {1: story, 2: "two", 3: story + " again"}


def test_names_that_only_contain_a_word_for_furniture_are_content(spark):
    html = ("<article><h2 id='search-for-life'>Life</h2><section class='social-security'>Pensions"
            "</section><p class='comment-list'>Reader</p><div class='cookie notice'>Ok</div></article>")
    assert texts(spark, [(1, "http://h.org/", html)]) == {1: "Life\n\nPensions"}


def test_a_teaser_marked_as_article_does_not_hide_the_text(spark):
    long = "the long text that the page is really about, told at length"
    html = f"<article>More news</article><p>{long}</p>"
    assert texts(spark, [(1, "http://h.org/", html)]) == {1: f"More news\n\n{long}"}


def test_large_hosts_repeated_and_odd_pages(spark):
    pages = [(i, f"http://h.org/p/{i:05}", PLAIN.format(f"story {i}")) for i in range(2500)]
    odd = [(9001, "http://h.org/p/00001", PLAIN.format("other story")), (9002, None, None),
           (9003, "http://x.org/", "<p>" + "long " * 100_000)]
    found = texts(spark, pages + odd)
    assert all(found[i] == f"story {i}" for i in range(2500))
    assert found[9001] == "other story" and found[9002] == "" and len(found[9003]) == 499_999
    twice = spark.createDataFrame([(1, "http://h.org/", PLAIN.format("one"), "")] * 2, SCHEMA)
    assert [r["text"] for r in page_text.main_text(twice).collect()] == ["Site name\n\none\n\nImprint text"] * 2
    assert page_text.main_text(twice.limit(0)).count() == 0


def test_marked_pages_are_compared_with_their_neighbours_too(spark):
    html = "<nav>Home</nav><article><p>{0}</p></article><footer>Page {0}</footer><div>Imprint</div>"
    rows = [(k, f"http://h.org/a/{k}", html.format(f"story {k}"), "") for k in (1, 2)]
    pages = page_text._addressed(spark.createDataFrame(rows, SCHEMA))
    assert [r["template"] for r in page_text._templates(pages).collect()] == [[0, 2], [0, 2]]
    assert texts(spark, [r[:3] for r in rows]) == {1: "story 1", 2: "story 2"}
