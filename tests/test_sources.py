"""Readers and writers: round trips through files, ZIP archives and a JDBC database."""

from __future__ import annotations

import io
import json
import os
import tempfile
import uuid
import zipfile

import pytest
from pyspark.sql import functions as F

from quarry.operators.relational import (
    all_of, group_extreme_rows, last_rows, recode, sql_over_views)
from quarry.sources.archive import read_zip_lines, zip_member_lines
from quarry.sources.files import (
    read_delimited, read_delimited_inferred, read_json_array, read_json_lines, read_text_lines,
    with_number_types)
from quarry.sources.sinks import gathered, publish_table, write_delimited, write_text_lines


@pytest.fixture()
def folder():
    return tempfile.mkdtemp(prefix="quarry-test-")


def test_delimited_round_trip_keeps_leading_zeros(spark, folder):
    df = spark.createDataFrame([("000123", "A B", 1.5), ("724017", None, None)],
                               "usaf string, name string, x double")
    write_delimited(df, f"{folder}/t", sep="\t")
    back = read_delimited(spark, f"{folder}/t", "usaf string, name string, x double", sep="\t")
    assert sorted(back.collect()) == sorted(df.collect())
    inferred = read_delimited_inferred(spark, f"{folder}/t", sep="\t")
    assert dict(inferred.dtypes)["usaf"] == "int"


def test_single_file_export_is_ordered(spark, folder):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(8)
    write_delimited(df, f"{folder}/o", order_by=["k"], single_file=True)
    files = [f for f in os.listdir(f"{folder}/o") if f.endswith(".csv")]
    assert len(files) == 1
    with open(f"{folder}/o/{files[0]}") as fh:
        lines = fh.read().splitlines()
    assert lines[0] == "k" and [int(x) for x in lines[1:]] == list(range(1000))


def test_rows_for_a_single_file_are_not_sorted_in_one_task(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(8)
    one = gathered(df, ["k"])
    assert one.rdd.getNumPartitions() == 1 and [r.k for r in one.collect()] == list(range(1000))
    assert "Sort" not in one._jdf.queryExecution().executedPlan().toString()


def test_text_lines_and_json(spark, folder):
    lines = spark.createDataFrame([("('US', 3)",), ("('BR', 1)",)], "line string")
    write_text_lines(lines, f"{folder}/txt")
    assert sorted(r.value for r in read_text_lines(spark, f"{folder}/txt").collect()) == [
        "('BR', 1)", "('US', 3)"]
    with open(f"{folder}/docs.json", "w") as fh:
        fh.write(json.dumps({"id": 1676018990226341888, "user": {"n": 5}, "x": [1]}) + "\n\n")
        fh.write(json.dumps({"id": 2, "user": None}) + "\n")
    rows = read_json_lines(spark, f"{folder}/docs.json", "id bigint, user struct<n: bigint>")
    assert sorted((r.id, r.user.n if r.user else None) for r in rows.collect()) == [
        (2, None), (1676018990226341888, 5)]
    with open(f"{folder}/names.json", "w") as fh:
        json.dump(["Ann", "Bo", "Élan"], fh)
    assert [r.value for r in read_json_array(spark, f"{folder}/names.json").collect()] == [
        "Ann", "Bo", "Élan"]


def test_zip_members_are_read_in_parallel_with_line_numbers(spark, folder):
    # A made-up archive for the test.
    with zipfile.ZipFile(f"{folder}/a.zip", "w") as z:
        z.writestr("day/day_00:00", '{"a": 1}\n\n{"a": 2}\n')
        z.writestr("day/day_01:00", '{"a": 3}\n')
        z.writestr("other.txt", "skip\n")
    df = read_zip_lines(spark, folder, member_glob="day/*")
    assert df.rdd.getNumPartitions() == 2
    assert sorted(tuple(r) for r in df.collect()) == [
        ("day/day_00:00", 1, '{"a": 1}'), ("day/day_00:00", 2, ""),
        ("day/day_00:00", 3, '{"a": 2}'), ("day/day_01:00", 1, '{"a": 3}')]


def test_publish_checks_the_key(spark, folder):
    good = spark.createDataFrame([(1, "a"), (1, "a"), (2, "b")], "k long, v string")
    publish_table(good, f"{folder}/p", key="k", partition_by=["v"], sort_by=["k"],
                  bloom_filter_columns=["k"])
    assert spark.read.parquet(f"{folder}/p").count() == 2
    bad = spark.createDataFrame([(1, "a"), (1, "b")], "k long, v string")
    with pytest.raises(ValueError):
        publish_table(bad, f"{folder}/q", key="k")
    assert not os.path.exists(f"{folder}/q")


def test_relational_helpers(spark):
    df = spark.createDataFrame([("a", 1, 5.0), ("a", 2, 5.0), ("a", 3, 1.0), ("b", 1, None),
                                (None, 1, 9.0)], "g string, m int, v double")
    top = sorted((r.g, r.m) for r in group_extreme_rows(df, ["g"], "v").collect())
    assert top == [("a", 1), ("a", 2)]
    low = [(r.g, r.m) for r in group_extreme_rows(df, ["g"], "v", largest=False).collect()]
    assert low == [("a", 3)]
    assert df.where(all_of([None, F.col("m") > 1])).count() == 2
    assert df.where(all_of([])).count() == 5
    codes = [r[0] for r in df.select(recode("m", {1: "one", 2: "two"}, "many")).collect()]
    assert codes == ["one", "two", "many", "one", "one"]
    tail = [r.m for r in last_rows(df.where(F.col("g") == "a"), 2, ["m"]).collect()]
    assert tail == [2, 3]
    got = sql_over_views(spark, "SELECT g, COUNT(*) AS n FROM t WHERE g IS NOT NULL GROUP BY g",
                         t=df)
    assert sorted(tuple(r) for r in got.collect()) == [("a", 3), ("b", 1)]


def test_key_violations_allow_copies_with_nulls(spark):
    from quarry.sources.sinks import key_violations

    df = spark.createDataFrame([(1, None), (1, None), (2, "a"), (2, "b"), (None, "c"), (3, "d")],
                               "k long, v string")
    assert sorted((r.k is None, r.k) for r in key_violations(df, "k").collect()) == [
        (False, 2), (True, None)]


def test_package_is_shipped_once_per_application(spark):
    import zipfile as zf

    from pyspark import SparkFiles

    from quarry.sources.tables import ship_package

    ship_package(spark)
    ship_package(spark)
    names = zf.ZipFile(SparkFiles.get("quarry.zip")).namelist()
    assert "quarry/__init__.py" in names and "quarry/operators/frequent.py" in names


def test_delimited_text_keeps_every_character(spark, folder):
    # Made-up texts with everything that delimited files treat specially.
    texts = ["a,b", 'say "hi"', "back\\slash\\", "two\nlines", "dos\r\nlines", "\rcr", " both ends ", "", None,
             '"', '\\"', "\tTab", "&amp; \U0001F600 \u0645", "#x", "null"]
    rows = spark.createDataFrame(list(enumerate(texts)), "k int, t string")
    write_delimited(rows, f"{folder}/kept", header=False)
    back = read_delimited(spark, f"{folder}/kept", "k int, t string", header=False, multiline=True)
    assert [r.t for r in back.orderBy("k").collect()] == texts


def test_lines_of_archives_held_in_a_table(spark):
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as z:
        z.writestr("b", "one\n\nthree\u2028still three")
        z.writestr("a/empty", "")
    archives = spark.createDataFrame([(7, buffer.getvalue()), (8, None)], "archive_id long, content binary")
    assert sorted(tuple(r) for r in zip_member_lines(archives).collect()) == [
        (7, "b", 1, "one"), (7, "b", 2, ""), (7, "b", 3, "three\u2028still three")]


def test_numbers_are_found_by_their_values(spark):
    rows = spark.createDataFrame([("007", "1", "3000000000", "1.5", "1", None, "1"), ("010", None, "2", "-2e3", "x", None, "2")],
                                 "id string, a string, b string, c string, d string, e string, f string")
    got = with_number_types(rows, ["id"], {"e": "double", "f": "double"})
    assert [t for _, t in got.dtypes] == ["string", "int", "bigint", "double", "string", "double", "double"]
    assert got.collect()[0] == ("007", 1, 3000000000, 1.5, "1", None, 1.0)
