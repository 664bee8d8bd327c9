"""Generated tables and shuffles: exact counts, ranges, and independence from partitioning."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from quarry.operators.generate import generate_grades, generate_people

POOL = "name_id bigint, kind string, name string"


def pool(spark):
    rows = [(i, "female", f"Fa{i}") for i in range(1, 6)]
    rows += [(10 + i, "male", f"Ma{i}") for i in range(1, 4)]
    rows += [(20, "surname", "DE LA CRUZ"), (21, "surname", "O'DUNMAR"), (22, "surname", "LEE"),
             (23, "surname", "LEE")]
    return spark.createDataFrame(rows, POOL)


def test_people_have_exact_counts_and_valid_fields(spark):
    people = generate_people(spark, pool(spark), n_female=3, n_male=5, seed=1).collect()
    assert sorted(r.sid for r in people) == list(range(1, 9))
    assert sum(r.sex == 0 for r in people) == 3
    for r in people:
        assert r.fname.startswith("Fa" if r.sex == 0 else "Ma")
        assert r.lname in {"De la cruz", "O'dunmar", "Lee"} and r.llname == r.lname.lower()
        assert dt.date(1970, 1, 1) <= r.dob <= dt.date(2003, 12, 30)


def test_people_do_not_depend_on_partitioning(spark):
    a = sorted(tuple(r) for r in generate_people(spark, pool(spark), 50, 70, seed=5).collect())
    b = sorted(tuple(r) for r in generate_people(spark, pool(spark).repartition(5), 50, 70,
                                                 seed=5).collect())
    c = sorted(tuple(r) for r in generate_people(spark, pool(spark), 50, 70, seed=6).collect())
    assert a == b and a != c


def test_grades_ranges_and_uniqueness(spark):
    students = spark.range(1, 301).withColumnRenamed("id", "sid")
    g = generate_grades(students, lo=4, hi=48, seed=3)
    per = {r.sid: r.n for r in g.groupBy("sid").agg(F.count("*").alias("n")).collect()}
    assert len(per) == 300 and min(per.values()) >= 4 and max(per.values()) <= 48
    rows = g.collect()
    assert len({r.cid for r in rows}) == len(rows)
    assert all(len(r.cid) == 32 and 1 <= r.credit_hour <= 4 for r in rows)
    again = sorted(tuple(r) for r in generate_grades(students.repartition(3), seed=3).collect())
    assert again == sorted(tuple(r) for r in rows)


def test_people_distribution_bounds(spark, tables_small):
    import os
    from collections import Counter

    pool_df = spark.read.parquet(os.path.join(tables_small, "name_pool.parquet"))
    people = generate_people(spark, pool_df, 10_000, 10_000, seed=11).collect()
    assert len(people) == 20_000 and sum(r.sex == 0 for r in people) == 10_000
    first, last = dt.date(1970, 1, 1), dt.date(2003, 12, 30)
    total_days = (last - first).days + 1
    years = Counter(r.dob.year for r in people)
    for year in range(1970, 2004):
        days = ((min(dt.date(year, 12, 31), last) - dt.date(year, 1, 1)).days + 1)
        assert abs(years[year] / 20_000 - days / total_days) <= 0.01
    # Names may repeat within a list, so a name's expected count is its number of
    # entries times the per-entry expectation.
    entries = Counter((r.kind, r.name) for r in pool_df.collect())
    sizes = Counter(r.kind for r in pool_df.collect())
    firsts = Counter(("female" if r.sex == 0 else "male", r.fname) for r in people)
    for (kind, name), n in firsts.items():
        expected = entries[(kind, name)] * 10_000 / sizes[kind]
        assert n <= 2 * expected + 10


def test_grades_distribution_bounds(spark):
    from collections import Counter

    from quarry.operators.generate import GRADE_POINTS, GRADE_WEIGHTS

    students = spark.range(1, 4001).withColumnRenamed("id", "sid")
    rows = generate_grades(students, lo=4, hi=48, seed=9).collect()
    assert len(rows) >= 100_000
    grades = Counter(str(r.grade_point) for r in rows)
    total = sum(GRADE_WEIGHTS)
    for g, w in zip(GRADE_POINTS, GRADE_WEIGHTS):
        assert abs(grades[g] / len(rows) - w / total) <= 0.01
    credits = Counter(r.credit_hour for r in rows)
    assert all(abs(credits[c] / len(rows) - 0.25) <= 0.01 for c in range(1, 5))
    assert abs(len(rows) / 4000 - 26) <= 1
