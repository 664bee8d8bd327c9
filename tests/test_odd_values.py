"""Odd values in single rows, made up for the test, change no other row and stop no job."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from quarry.functions.scalar import capitalize_first, lower_each
from quarry.functions.text import clean_text
from quarry.plans import posts, students, weather
from quarry.sources.sinks import write_delimited
from quarry.sources.tables import fresh_path
from quarry.streaming.snapshots import latest_snapshot, snapshot_path

NAMES = "sid bigint, sex tinyint, lname string, llname string, fname string, lfname string, dob date"
GRADES = "sid bigint, cid string, credit_hour int, grade_point decimal(3,2)"


def person(sid, lname="Bo"):
    return (sid, 1, lname, lname.lower(), "Al", "al", dt.date(1990, 1, 2))


def test_a_line_is_one_json_object_or_is_set_aside(spark):
    good = ['{"id":1}', ' {"id":2} ']
    bad = ['{"id":3} {"id":4}', '{"id":5} junk}', '{"id":6},{"id":7}', '{"id":8},"end of line"', "[1]", '{"id":']
    lines = spark.createDataFrame([("m", i, v) for i, v in enumerate(good + bad)],
                                  "member string, line_no bigint, value string")
    assert [r.id for r in posts.parse_posts(lines).orderBy("line_no").collect()] == [1, 2]
    assert [r.value for r in posts.quarantined_lines(lines).orderBy("line_no").collect()] == bad
    status = {r.value: r.status for r in posts.classified_lines(lines).collect()}
    assert status == {**dict.fromkeys(good, "ok"), **dict.fromkeys(bad, "bad")}


def test_no_credits_give_no_gpa(spark):
    names = spark.createDataFrame([person(1), person(2)], NAMES)
    grades = spark.createDataFrame([(1, "a", 0, Decimal("4.00")), (2, "b", 2, Decimal("3.67"))], GRADES)
    assert {r.sid: r.gpa for r in students.student_gpa(names, grades).collect()} == {1: None, 2: 3.67}
    table = students.student_table_rows(names, grades)
    assert {r.sid: r.gpa for r in table.collect()} == {1: None, 2: Decimal("3.67")}


def test_student_table_needs_ids_and_keeps_types(spark):
    paths = [fresh_path(spark, "students") for _ in range(2)]
    grades = spark.createDataFrame([(1, "a", 1, Decimal("4.00"))], GRADES)
    with pytest.raises(ValueError):
        students.publish_student_table(spark.createDataFrame([person(1), person(None)], NAMES), grades, *paths)
    students.publish_student_table(spark.createDataFrame([person(1)], NAMES), grades, *paths)
    assert students.read_student_table(spark, paths[0]).dtypes == students.TABLE_SCHEMA


def test_delimited_files_keep_outer_spaces(spark):
    folder = fresh_path(spark, "delimited")
    write_delimited(spark.createDataFrame([(" B ",)], "name string"), folder)
    assert spark.read.csv(folder, header=True).collect()[0].name == " B "


def test_results_outlive_later_jobs(spark, tables_small):
    jobs = [students.run_student_table_load, posts.run_parse_posts, weather.run_temperature_stability]
    first = [job(spark, tables_small) for job in jobs]
    second = [job(spark, tables_small) for job in jobs]
    for a, b in zip(first, second):
        assert sorted(map(str, a.collect())) == sorted(map(str, b.collect()))


def test_newest_complete_snapshot_counts_even_if_empty(spark):
    path = fresh_path(spark, "snapshots")
    rows = spark.createDataFrame([("a", 1)], "k string, n long")
    rows.write.parquet(snapshot_path(path, 0))
    rows.limit(0).write.parquet(snapshot_path(path, 1))
    rows.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(snapshot_path(path, 2))
    assert latest_snapshot(spark, path, "k string, n long").count() == 0


def test_bad_times_huge_rain_and_wide_spaces(spark):
    rows = spark.createDataFrame([("Tue Jul 04 13:22:01 +0000 2023",), ("Tue nonsense",)], "created_at string")
    assert [r[0] is None for r in rows.select(posts.creation_time()).collect()] == [False, True]
    readings = spark.createDataFrame([("1", 1, Decimal("5.0"), 1e12), ("1", 1, Decimal("7.0"), 0.5)],
                                     "usaf string, month int, temp decimal(6,1), prcp double")
    stations = spark.createDataFrame([("1", "US", "CO")], "usaf string, ctry string, state string")
    assert weather.state_month_totals(readings, stations).collect()[0].n == 2
    text = spark.createDataFrame([("@ann great day",)], "t string").select(clean_text("t")).collect()
    assert text[0][0] == "great day"


def test_capital_sigma_at_the_end_of_a_name(spark):
    row = spark.createDataFrame([("ΝΙΚΟΣ",)], "n string").select(capitalize_first("n"), lower_each("n")).first()
    assert tuple(row) == ("Νικοσ", "νικοσ")
