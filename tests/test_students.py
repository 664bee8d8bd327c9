"""GPA, the published table, searches and refresh on small hand-made registers."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from quarry.functions.scalar import age_years, capitalize_first
from quarry.plans import students

NAMES = "sid bigint, sex tinyint, lname string, llname string, fname string, lfname string, dob date"
GRADES = "sid bigint, cid string, credit_hour int, grade_point decimal(3,2)"


def person(sid, fname="Ann", lname="Lee", sex=0, dob=dt.date(2000, 1, 1)):
    # A made-up student for the test.
    return (sid, sex, lname, lname.lower(), fname, fname.lower(), dob)


def grade(sid, cid, credit, gp):
    return (sid, cid, credit, None if gp is None else Decimal(gp))


def table_for(spark, people, grades):
    names = spark.createDataFrame(people, NAMES)
    enrol = spark.createDataFrame(grades, GRADES)
    return students.student_table_rows(names, students.enrolment_rows(enrol))


def gpa_of(spark, grades):
    names = spark.createDataFrame([person(1)], NAMES)
    enrol = spark.createDataFrame(grades, GRADES)
    exact = students.student_gpa(names, enrol).collect()[0].gpa
    stored = students.student_table_rows(names, students.enrolment_rows(enrol)).collect()[0].gpa
    return exact, float(stored)


def test_gpa_is_credit_weighted(spark):
    assert gpa_of(spark, [grade(1, "a", 4, "4.00"), grade(1, "b", 1, "2.00")]) == (3.6, 3.6)


def test_null_grade_counts_its_credits(spark):
    assert gpa_of(spark, [grade(1, "a", 2, "4.00"), grade(1, "b", 2, None)]) == (2.0, 2.0)


def test_stored_gpa_rounds_half_up(spark):
    exact, stored = gpa_of(spark, [grade(1, "a", 1, "3.33"), grade(1, "b", 1, "3.66")])
    assert exact == pytest.approx(3.495) and stored == 3.5


def test_repeated_enrolments_count_once_and_students_without_grades_vanish(spark):
    rows = table_for(spark, [person(1), person(1), person(2)],
                     [grade(1, "a", 3, "3.00"), grade(1, "a", 3, "3.00"), grade(9, "z", 1, "1.00")])
    assert [(r.sid, float(r.gpa)) for r in rows.collect()] == [(1, 3.0)]


def test_age_counts_completed_years(spark):
    df = spark.createDataFrame([(dt.date(2000, 2, 29), dt.date(2001, 2, 28)),
                                (dt.date(2000, 2, 29), dt.date(2001, 3, 1))], "d date, a date")
    assert [r[0] for r in df.select(age_years("d", "a")).collect()] == [0, 1]


def test_capitalize_first_only(spark):
    df = spark.createDataFrame([("DE LA CRUZ",), ("O'DUNMAR",), ("élan",)], "n string")
    assert [r[0] for r in df.select(capitalize_first("n")).collect()] == [
        "De la cruz", "O'dunmar", "Élan"]


@pytest.fixture(scope="module")
def register(spark):
    people = [person(1, "Tom", "Baker"), person(2, "Tommy", "Brown"),
              person(3, "tom", "Cole", sex=1), person(4, "Ann", "Dunn", dob=dt.date(1990, 6, 1)),
              person(5, "Eve", "Abel")]
    grades = [grade(1, "a", 1, "3.50"), grade(2, "b", 1, "3.49"), grade(3, "c", 1, "0.00"),
              grade(4, "d", 1, "2.00"), grade(5, "e", 1, "3.50")]
    return table_for(spark, people, grades).cache()


def test_search_defaults_sort_by_last_name_descending(spark, register):
    rows = students.search_students(register).collect()
    assert [(r.no, r.lname) for r in rows] == [(1, "Dunn"), (2, "Cole"), (3, "Brown"),
                                               (4, "Baker"), (5, "Abel")]


def test_search_name_match_is_whole_value_and_case_blind(spark, register):
    rows = students.search_students(register, fname="tOm").collect()
    assert sorted(r.lname for r in rows) == ["Baker", "Cole"]


def test_search_filters_and_options(spark, register):
    rows = students.search_students(register, fname="tOm", sex="f", min_gpa=3.5, order="age",
                                    asc=True, limit=50).collect()
    assert [(r.lname, r.sex, float(r.gpa)) for r in rows] == [("Baker", "F", 3.5)]
    zero = students.search_students(register, max_gpa=0).collect()
    assert [r.lname for r in zero] == ["Cole"]
    by_gpa = students.search_students(register, order="gpa", asc=False, limit=2).collect()
    assert [r.lname for r in by_gpa] == ["Baker", "Abel"]


def test_name_range_search(spark, register):
    rows = students.search_students(register, lname_range=("B", "bz")).collect()
    assert [r.lname for r in rows] == ["Brown", "Baker"]


def test_average_age_rounds_half_to_even(spark):
    df = spark.createDataFrame([(dt.date(2003, 6, 1),), (dt.date(2002, 6, 1),)], "dob date")
    assert students.average_age(df, dt.date(2024, 1, 1)).collect()[0].avg_age == 20


def test_publish_rejects_a_sid_with_two_rows(spark):
    names = spark.createDataFrame([person(1, "A"), person(1, "B")], NAMES)
    grades = spark.createDataFrame([grade(1, "a", 1, "1.00")], GRADES)
    root = tempfile.mkdtemp(prefix="quarry-test-")
    with pytest.raises(ValueError):
        students.publish_student_table(names, grades, f"{root}/t", f"{root}/e")
    assert not os.path.exists(f"{root}/t")


def _files(table):
    out = {}
    for sex in os.listdir(table):
        if sex.startswith("sex="):
            for bucket in os.listdir(os.path.join(table, sex)):
                out[(sex, bucket)] = sorted(os.listdir(os.path.join(table, sex, bucket)))
    return out


def test_refresh_equals_full_publish_and_repeats_are_no_ops(spark):
    people = [person(i, f"F{i}", f"L{i}", sex=i % 2) for i in range(1, 41)]
    grades = [grade(i, f"{i:02d}{j}", 1 + j % 4, ["1.00", "2.00", "3.33", "4.00"][j % 4])
              for i in range(1, 41) for j in range(3)]
    names = spark.createDataFrame(people, NAMES)
    enrol = spark.createDataFrame(grades, GRADES)
    first = F.col("sid") <= 30
    root = tempfile.mkdtemp(prefix="quarry-test-")
    table, applied = f"{root}/table", f"{root}/enrol"
    students.publish_student_table(names, enrol.where(first), table, applied, buckets=8)
    before = _files(table)
    batch = enrol.where(F.col("sid") == 35)
    assert students.refresh_student_table(spark, names, batch, table, applied, buckets=8) == 3
    assert students.refresh_student_table(spark, names, batch, table, applied, buckets=8) == 0
    bucket = spark.range(35, 36).withColumnRenamed("id", "sid").select(
        students.sid_bucket(8)).collect()[0][0]
    after = _files(table)
    for folder, files in before.items():
        if folder[1] != f"sid_bucket={bucket}":
            assert after[folder] == files
    students.refresh_student_table(spark, names, enrol.where(~first), table, applied, buckets=8)
    got = sorted(tuple(r) for r in students.read_student_table(spark, table).collect())
    want = sorted(tuple(r) for r in table_for(spark, people, grades).collect())
    assert got == want


def test_refresh_leaves_students_without_new_enrolments_as_they_are(spark):
    people = [person(i, f"F{i}", f"L{i}") for i in (1, 2)]
    enrol = spark.createDataFrame([grade(1, "a", 1, "4.00"), grade(2, "b", 1, "2.00")], GRADES)
    root = tempfile.mkdtemp(prefix="quarry-test-")
    table, applied = f"{root}/table", f"{root}/enrol"
    students.publish_student_table(spark.createDataFrame(people, NAMES), enrol, table, applied, buckets=1)
    renamed = spark.createDataFrame([person(i, "New", "Name") for i in (1, 2)], NAMES)
    batch = spark.createDataFrame([grade(2, "c", 1, "4.00")], GRADES)
    students.refresh_student_table(spark, renamed, batch, table, applied, buckets=1)
    got = {r.sid: (r.fname, str(r.gpa)) for r in students.read_student_table(spark, table).collect()}
    assert got == {1: ("F1", "4.00"), 2: ("New", "3.00")}


def test_requests_are_answered_like_single_searches(spark, tables_small):
    table = students.current_students(spark, tables_small).persist()
    name = table.first()
    asked = [  # Made-up search forms.
        (1, None, None, None, None, None, None, None, None), (2, name.fname.upper(), "", "x", None, None, "age", True, 5),
        (3, None, name.lname, None, None, None, "fname", False, 5), (4, None, None, "f", 2.0, 3.5, "gpa", False, 3),
        (5, None, None, "m", None, 3.0, "gpa", True, 50), (6, name.fname, name.lname, None, None, None, "dob", True, 1),
        (7, "nobody", None, None, None, None, None, None, None), (8, None, None, None, None, None, None, None, 0)]
    requests = spark.createDataFrame(
        asked, "request_id long, fname string, lname string, sex string, min_gpa double, max_gpa double, "
               "order_by string, ascending boolean, max_rows int")
    got = {}
    for r in students.answer_searches(table, requests).orderBy("request_id", "no").collect():
        got.setdefault(r.request_id, []).append(tuple(r)[1:])
    for id_, fname, lname, sex, lo, hi, order, up, limit in asked:
        want = students.search_students(table, fname, lname, sex, lo, hi, order or "lname", bool(up),
                                        20 if limit is None else limit).orderBy("no").collect()
        assert got.get(id_, []) == [tuple(r) for r in want]
    table.unpersist()


def test_range_searches_skip_most_of_the_table(spark, tmp_path):
    # A made-up register in which GPA and birth date don't depend on each other.
    rows = spark.range(20_000).select(
        F.col("id").alias("sid"), F.lit(0).cast("tinyint").alias("sex"), *(
            F.lit("x").alias(c) for c in ("lname", "llname", "fname", "lfname")),
        F.date_add(F.lit("1970-01-01"), F.pmod(F.xxhash64("id"), F.lit(12_000)).cast("int")).alias("dob"),
        F.when(F.col("id") % 50 > 0, F.pmod(F.xxhash64("id", "id"), F.lit(401)) / 100).cast("decimal(3,2)").alias("gpa"))
    path = str(tmp_path / "table")
    students.publish_range_table(rows, path)
    groups = [pq.read_metadata(f).row_group(i) for f in (tmp_path / "table").glob("*.parquet")
              for i in range(pq.read_metadata(f).num_row_groups)]
    columns = {g.column(i).path_in_schema: i for g in groups[:1] for i in range(g.num_columns)}

    def share_read(**ranges):
        """Share of rows in row groups whose statistics don't rule out the ranges."""
        kept = [g.num_rows for g in groups if all(
            (s := g.column(columns[c]).statistics) and s.has_min_max and s.min <= high and s.max >= low
            for c, (low, high) in ranges.items())]
        return sum(kept) / 20_000

    gpa, born = (Decimal("3.00"), Decimal("3.10")), (dt.date(1990, 1, 1), dt.date(1990, 12, 31))
    assert len(groups) >= 32
    assert share_read(gpa=gpa) < 0.35 and share_read(dob=born) < 0.35 and share_read(gpa=gpa, dob=born) < 0.1

    table = students.read_student_table(spark, path)
    found = students.students_in_ranges(table, *gpa, *born)
    assert "GreaterThanOrEqual(gpa,3.00)" in found._jdf.queryExecution().executedPlan().toString()
    want = [r for r in rows.collect() if r.gpa is not None and gpa[0] <= r.gpa <= gpa[1] and born[0] <= r.dob <= born[1]]
    assert sorted(found.collect()) == sorted(want) and want
    assert students.students_in_ranges(table).count() == 20_000
    assert students.students_in_ranges(table, min_gpa="0").count() == 19_600


def test_gpa_rows_come_back_in_order(spark, tables_small):
    sids = [r.sid for r in students.run_student_gpa(spark, tables_small).collect()]
    assert sids == sorted(sids) and len(sids) > 1


def test_suggestions_count_edits_in_characters(spark):
    table = spark.createDataFrame([("ann", "o\u0301"), ("anne", "o\u0301"), ("nan", "zz")], "lfname string, llname string")
    asked = spark.createDataFrame([(1, "ANN", ""), (2, None, "x"), (3, "x" * 40, "O")],
                                  "request_id long, fname string, lname string")
    got = students.name_suggestions(table, asked)
    assert sorted(map(tuple, got.collect())) == [
        (1, "fname", "ann", 0, 1), (1, "fname", "anne", 1, 1), (1, "fname", "nan", 2, 1),
        (2, "lname", "o\u0301", 2, 2), (2, "lname", "zz", 2, 1), (3, "lname", "o\u0301", 1, 2),
        (3, "lname", "zz", 2, 1)]
