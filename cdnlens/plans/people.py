"""People examples over JSON Lines and delimited text sources.

``person_json`` holds one JSON object per line, ``person_text`` one
``id,name,age`` record per line. The JSON jobs read only ``name`` and
``age``; ``json_inferred_schema`` reports every key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cdnlens.operators import tables as TB
from cdnlens.operators.json_schema import inferred_json_schema
from cdnlens.sources.tables import read_table
from cdnlens.sources.workspace import scratch_path


def _people(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.people_from_json_lines(read_table(spark, data_dir, "person_json"))


def people_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return _people(spark, data_dir).select("name")


PEOPLE_VIEW = "result"


def people_names_sql(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the people as the view ``result``, then select names in SQL."""
    _people(spark, data_dir).createOrReplaceTempView(PEOPLE_VIEW)
    return spark.sql(f"SELECT name FROM {PEOPLE_VIEW}")


def people_age_offset(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.people_with_offset(_people(spark, data_dir), 10)


def people_older_than(spark: SparkSession, data_dir: str, min_age: float = 22) -> DataFrame:
    return _people(spark, data_dir).where(F.col("age") > F.lit(min_age))


def people_age_equals_filter(
    spark: SparkSession, data_dir: str, predicate: str = "age=23"
) -> DataFrame:
    """Keep the people for which a SQL predicate text is true."""
    return _people(spark, data_dir).where(predicate)


def people_count_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return _people(spark, data_dir).groupBy("age").agg(F.count(F.lit(1)).alias("count"))


def people_sorted_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """People by age; file order among equal ages, so that a common age can be split over tasks."""
    people = TB.people_from_json_lines(read_table(spark, data_dir, "person_json"), ["line_id"])
    return people.orderBy(F.col("age").asc_nulls_first(), "line_id").select("name", "age")


def people_first_row(spark: SparkSession, data_dir: str, n: int = 1) -> DataFrame:
    return _people(spark, data_dir).limit(n)


def people_self_join_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.people_self_join(_people(spark, data_dir), "age")


def people_age_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return TB.same_key_pair_counts(_people(spark, data_dir), "age")


def json_inferred_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """``position, column_name, data_type`` of the schema that all of ``person_json`` fits into."""
    fields = inferred_json_schema(read_table(spark, data_dir, "person_json")).fields
    # The field list is metadata of bounded size, built on the driver.
    rows = [(i + 1, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
    return spark.createDataFrame(rows, "position int, column_name string, data_type string")


def people_json_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The walkthrough of the JSON people source, with the rows of every step.

    Returns ``step``, ``title`` and ``row`` (JSON), in the order of a printed
    report: the schema, names, ages less ten, people older than 22, people aged
    23, counts per age, people by age, and how many pairs of people share an
    age. All steps about single people come from one pass over the lines.
    """
    people = TB.people_from_json_lines(read_table(spark, data_dir, "person_json"), ["line_id"])
    age = F.col("age")

    def entry(step: int, title: str, row: Column, when: Column = F.lit(True), order: Column = F.lit(None)) -> Column:
        made = F.struct(
            F.lit(step).alias("step"),
            F.lit(title).alias("title"),
            F.to_json(row, {"ignoreNullFields": "false"}).alias("row"),
            order.cast("double").alias("order"),
        )
        return F.when(when, made)

    person = F.struct("name", "age")
    single = people.select(
        "line_id",
        F.explode(
            F.array(
                entry(2, "names", F.struct("name")),
                entry(3, "age_offset", F.struct("name", "age", (age - 10).alias("num"))),
                entry(4, "older_than_22", person, age > 22),
                entry(5, "age_equals_23", person, age == 23),
                entry(7, "sorted_by_age", person, order=age),
            )
        ).alias("entry"),
    ).where("entry IS NOT NULL")
    ages = people.groupBy("age").agg(F.count(F.lit(1)).alias("count"))
    pairs = F.struct("age", (F.col("count") * F.col("count")).alias("pairs"))
    counted = ages.select(
        F.lit(None).cast("bigint").alias("line_id"),
        F.explode(
            F.array(
                entry(6, "count_by_age", F.struct("age", "count"), order=age),
                entry(8, "pairs_of_one_age", pairs, age.isNotNull(), age),
            )
        ).alias("entry"),
    ).where("entry IS NOT NULL")
    schema = json_inferred_schema(spark, data_dir).select(
        F.lit(None).cast("bigint").alias("line_id"),
        entry(1, "schema", F.struct("column_name", "data_type"), order=F.col("position")).alias("entry"),
    )
    report = schema.unionByName(single).unionByName(counted).select("entry.*", "line_id")
    return report.orderBy("step", F.col("order").asc_nulls_first(), "line_id").select(
        "step", "title", "row"
    )


def young_people_from_text(
    spark: SparkSession,
    data_dir: str,
    max_age_exclusive: int = 23,
    on_error: str = "quarantine",
    quarantine: str | None = None,
) -> DataFrame:
    """``id, name, age`` of well-formed ``person_text`` lines with age below 23.

    Malformed lines are written to the ``quarantine`` folder with their
    reason, or stop the job with ``on_error='fail'``.
    """
    lines = read_table(spark, data_dir, "person_text")
    records, rejects = TB.people_from_delimited(lines, on_error)
    if rejects is not None:
        rejects.write.parquet(quarantine or scratch_path(spark, "people-quarantine"))
    return records.where(F.col("age") < F.lit(max_age_exclusive))


# --- the same results in SQL, over tables named like the data files ------------

_PEOPLE_CTE = """
people AS (
  SELECT CASE WHEN ok THEN try(json_extract_string(value, '$.name')) END AS name,
         CASE WHEN ok AND try(json_type(value, '$.age')) IN ('BIGINT', 'UBIGINT', 'DOUBLE')
              THEN try(CAST(json_extract(value, '$.age') AS DOUBLE)) END AS age
  FROM (SELECT value, coalesce(json_valid(value) AND try(json_type(value)) = 'OBJECT', false) AS ok
        FROM person_json))
"""

PEOPLE_NAMES_SQL = "WITH " + _PEOPLE_CTE + "SELECT name FROM people"
PEOPLE_AGE_OFFSET_SQL = "WITH " + _PEOPLE_CTE + "SELECT name, age, age - 10 AS num FROM people"
PEOPLE_OLDER_THAN_SQL = "WITH " + _PEOPLE_CTE + "SELECT name, age FROM people WHERE age > 22"
PEOPLE_AGE_EQUALS_FILTER_SQL = "WITH " + _PEOPLE_CTE + "SELECT name, age FROM people WHERE age = 23"
PEOPLE_COUNT_BY_AGE_SQL = "WITH " + _PEOPLE_CTE + "SELECT age, count(*) AS count FROM people GROUP BY age"
PEOPLE_SORTED_BY_AGE_SQL = (
    "WITH " + _PEOPLE_CTE + "SELECT name, age FROM people ORDER BY age ASC NULLS FIRST"
)
PEOPLE_SELF_JOIN_BY_AGE_SQL = "WITH " + _PEOPLE_CTE + """
SELECT l.name AS l_name, l.age AS l_age, r.name AS r_name, r.age AS r_age
FROM people l JOIN people r ON l.age = r.age
"""
PEOPLE_AGE_PAIR_COUNTS_SQL = "WITH " + _PEOPLE_CTE + """
SELECT age, count(*) AS people, count(*) * count(*) AS pairs
FROM people WHERE age IS NOT NULL GROUP BY age
"""

YOUNG_PEOPLE_FROM_TEXT_SQL = r"""
WITH p AS (
  SELECT CASE WHEN value = '' THEN ['']
              WHEN rtrim(value, ',') = '' THEN []::VARCHAR[]
              ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM person_text)
SELECT CAST(f[1] AS INTEGER) AS id, f[2] AS name, CAST(f[3] AS INTEGER) AS age
FROM p
WHERE len(f) >= 3
  AND regexp_full_match(f[1], '[+-]?[0-9]+') AND TRY_CAST(f[1] AS INTEGER) IS NOT NULL
  AND regexp_full_match(f[3], '[+-]?[0-9]+') AND TRY_CAST(f[3] AS INTEGER) IS NOT NULL
  AND CAST(f[3] AS INTEGER) < 23
"""
