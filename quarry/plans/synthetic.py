"""Table generation and repeatable shuffling jobs.

``generate_people`` and ``generate_grades`` produce a student register and its graded
enrolments of any size from a seed; ``shuffle_courses`` puts enrolment rows in a
seeded random order and exports them as one CSV file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quarry.operators.generate import generate_grades, generate_people
from quarry.operators.ordering import shuffled_positions
from quarry.sources.sinks import write_delimited
from quarry.sources.tables import fresh_path, read_table

SEED = 42
COURSE_COLUMNS = "position bigint, sid bigint, cid string, credit_hour int, grade_point decimal(3,2)"


def run_generate_people(spark: SparkSession, tables_dir: str, n_female: int = 10_000,
                        n_male: int = 10_000, seed: int = SEED) -> DataFrame:
    return generate_people(spark, read_table(spark, tables_dir, "name_pool"),
                           n_female, n_male, seed)


def run_generate_grades(spark: SparkSession, tables_dir: str, seed: int = SEED) -> DataFrame:
    return generate_grades(read_table(spark, tables_dir, "student_names"), seed=seed)


def shuffle_courses(grades: DataFrame, seed: int = SEED) -> DataFrame:
    """All enrolment rows, repeats kept, with 1-based positions in a seeded random order."""
    return shuffled_positions(grades.select("sid", "cid", "credit_hour", "grade_point"), seed)


def run_shuffle_courses(spark: SparkSession, tables_dir: str, seed: int = SEED,
                        out_dir: str | None = None) -> DataFrame:
    """Shuffle the enrolments, export them as one CSV file in position order, and return
    the exported rows."""
    out_dir = out_dir or fresh_path(spark, "students", "shuffled_courses")
    rows = shuffle_courses(read_table(spark, tables_dir, "course_grades"), seed)
    write_delimited(rows, out_dir, sep=",", order_by=["position"], single_file=True)
    return spark.read.schema(COURSE_COLUMNS).csv(out_dir, header=True)
