"""Ranked lexical search against SQL, and on odd rows."""

import pytest

from cdnlens.llm import lexical_search
from tests.compare import assert_same_rows, duck_rows, spark_rows


@pytest.mark.parametrize("folder", ["odd", "sf0.001"])
def test_search_agrees_with_sql(spark, data_root, folder):
    found = spark_rows(lexical_search.search_report(spark, f"{data_root}/{folder}"))
    assert_same_rows(found, duck_rows(f"{data_root}/{folder}", lexical_search.SEARCH_REPORT_SQL))


def test_odd_rows(spark):
    schema = "doc_id bigint, text string, score string"
    rows = [(3, "Red fox", "x"), (2, "red FOX", "x"), (None, "red fox", "x"), (1, "red fox", "x"),
            (1, "red fox", "x"), (4, None, "x"), (5, "", "x"), (6, "..;", "x"), (7, "hen " * 9000, "x")]
    queries = spark.createDataFrame(
        [(1, "fox, fox!"), (1, "fox"), (2, None), (3, "hen"), (4, "absent")], "item_id int, text string"
    )
    found = lexical_search.ranked(spark.createDataFrame(rows, schema), queries, k=4).collect()
    by_item = {(r["item_id"], r["rank"]): r["doc_id"] for r in found}
    # Rows repeated with their id are two documents, and two items of one id each find their own.
    assert len(found) == 9 and {i for i, _ in by_item} == {1, 3}
    assert [by_item[1, k] for k in (1, 2, 3, 4)] == [1, 1, 2, 3] and by_item[3, 1] == 7
    empty = spark.createDataFrame([], schema)
    assert lexical_search.ranked(empty, queries).count() == 0
    assert lexical_search.ranked(spark.createDataFrame(rows, schema), queries.limit(0)).count() == 0
