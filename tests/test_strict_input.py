"""Input rules on made-up lines: what counts as an object, a number or a sensor name."""

import glob
import os

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Observation

from cdnlens.plans import people, sensors_words, storage
from cdnlens.sources.workspace import usable_by_all


def write_lines(folder, name, values):
    os.makedirs(folder, exist_ok=True)
    table = pa.table({"line_id": pa.array(range(len(values)), pa.int64()), "value": values})
    pq.write_table(table, f"{folder}/{name}.parquet")
    return folder


def test_json_lines_hold_one_object_and_real_numbers(spark, workdir):
    values = ['{"name":"A","age":"NaN"}', '{"name":"B","age":1} xyz', '{"name":"C"} {"age":2}',
              '{"name":"} {","age":3} ', "[1]", ""]
    data_dir = write_lines(f"{workdir}/d", "person_json", values)
    found = [tuple(r) for r in people.people_age_offset(spark, data_dir).select("name", "age").collect()]
    nothing = (None, None)
    assert found == [("A", None), nothing, nothing, ("} {", 3.0), nothing, nothing]


def test_people_of_one_age_come_in_file_order(spark, workdir):
    values = [f'{{"name":"p{i}","age":{i % 3}}}' for i in range(300)]
    data_dir = write_lines(f"{workdir}/d", "person_json", values)
    found = [r["name"] for r in people.people_sorted_by_age(spark, data_dir).collect()]
    assert found == [f"p{i}" for k in range(3) for i in range(k, 300, 3)]


def test_malformed_people_are_set_aside_with_their_reason(spark, workdir):
    data_dir = write_lines(f"{workdir}/d", "person_text", ["1,A,22", "2,B,22\r", "3", "4,D,n/a"])
    aside = f"{workdir}/aside"
    kept = people.young_people_from_text(spark, data_dir, quarantine=aside).collect()
    assert [tuple(r) for r in kept] == [(1, "A", 22)]
    reasons = {r["line_id"]: r["reason"] for r in spark.read.parquet(aside).collect()}
    assert reasons == {1: "bad_integer", 2: "too_few_fields", 3: "bad_integer"}


def test_sensor_names_stay_text_and_the_total_is_reported(spark, workdir):
    lines = [sensors_words.SENSOR_HEADER] + [f"{i},2025-03-01 10:00:00,{s},1.5,C"
                                             for i, s in enumerate(["007", "7", "7"])]
    data_dir = write_lines(f"{workdir}/d", "sensor_csv", lines)
    types = dict(sensors_words.sensor_readings(spark, data_dir).dtypes)
    assert types == {"reading_id": "bigint", "ts": "timestamp", "sensor": "string",
                     "value": "double", "unit": "string"}
    total = Observation()
    counts = sensors_words.sensor_counts(spark, data_dir, total).collect()
    assert {r["sensor"]: r["count"] for r in counts} == {"007": 1, "7": 2}
    assert total.get["readings"] == 3


def test_a_local_folder_is_refused_on_a_cluster():
    assert usable_by_all("file:/data/warehouse", "local[4]")
    assert not usable_by_all("file:/data/warehouse", "yarn")
    assert not usable_by_all("/data/warehouse", "spark://host:7077")
    assert usable_by_all("hdfs://store/warehouse", "yarn")


def test_compacting_again_replaces_the_whole_folder(spark, data_root, workdir):
    from cdnlens.sources.files import write_day_partitions

    access = spark.read.parquet(f"{data_root}/sf0.001/access_log.parquet")
    write_day_partitions(access, f"{workdir}/stored")
    target = f"{workdir}/compacted"
    for _ in range(2):
        found = storage.compact_day_files(spark, f"{workdir}/stored", target, 2)
        assert found.count() == access.count()
    assert len(glob.glob(f"{workdir}/.compacted-*")) == 1
