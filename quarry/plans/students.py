"""Student register jobs: credit-weighted GPA, a published student table laid out for
lookups, searches over it, summary statistics, and incremental refresh.

Plan shape:

* Enrolments are reduced to per-student totals (numerator in grade hundredths,
  credit hours) *before* joining the register; the partial aggregate runs
  map-side, so one student with a very large number of rows costs nothing extra.
* GPA is exact: the unrounded value is a ratio of exact sums, and the stored
  two-decimal value is rounded half up in integer arithmetic.
* The published table is partitioned by ``sex`` and by a hash bucket of ``sid``,
  sorted by ``llname`` within files (Parquet min/max statistics skip row groups),
  and carries bloom filters on ``lfname`` and ``dob`` for equality lookups; ``gpa``
  and ``dob`` ranges use the row-group statistics. A refresh rewrites only the
  buckets whose students it touches.
* Searches are ``ORDER BY ... LIMIT`` (each task keeps ``limit`` rows) followed by
  numbering of at most ``limit`` rows.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import age_years, capitalize_first, lower_each
from quarry.operators.relational import all_of
from quarry.sources.files import read_delimited, read_json_array
from quarry.sources.sinks import key_violations, publish_table, write_delimited
from quarry.sources.tables import fresh_path, read_table, work_dir

REGISTER_COLUMNS = ["sid", "sex", "lname", "llname", "fname", "lfname", "dob"]
TABLE_SCHEMA = [("sid", "bigint"), ("sex", "tinyint"), ("lname", "string"),
                ("llname", "string"), ("fname", "string"), ("lfname", "string"),
                ("dob", "date"), ("gpa", "decimal(3,2)")]
REGISTER_SCHEMA = ", ".join(f"{c} {t}" for c, t in TABLE_SCHEMA[:-1])
DEFAULT_AS_OF = dt.date(2024, 1, 1)
# Sort keys a search may ask for; anything else sorts by lower-case last name.
SEARCH_ORDERS = {"fname": "lfname", "age": "age", "gpa": "gpa"}
SID_BUCKETS = 16
# Files of the table laid out for range searches; each holds one region of GPA and birth date.
RANGE_FILES = 64


def sid_bucket(buckets: int = SID_BUCKETS):
    """Hash bucket of ``sid``; the unit that a table refresh rewrites."""
    return F.pmod(F.xxhash64("sid"), F.lit(buckets)).cast("int")


def register_rows(names: DataFrame) -> DataFrame:
    """Register rows with exact repeats kept once."""
    return names.select(*REGISTER_COLUMNS).dropDuplicates()


def enrolment_rows(grades: DataFrame) -> DataFrame:
    """Enrolment rows with exact repeats kept once (one row per ``cid``)."""
    return grades.select("sid", "cid", "credit_hour", "grade_point").dropDuplicates()


def gpa_totals(enrolments: DataFrame) -> DataFrame:
    """Per sid: ``points`` = sum of credit x grade in hundredths, ``credits`` = sum of credit.

    A null grade adds its credit hours to ``credits`` and nothing to ``points``.
    """
    hundredths = (F.col("grade_point") * 100).cast("bigint")
    return enrolments.groupBy("sid").agg(
        F.coalesce(F.sum(F.col("credit_hour") * hundredths), F.lit(0)).cast("bigint")
        .alias("points"),
        F.sum("credit_hour").cast("bigint").alias("credits"))


def exact_gpa(points: str = "points", credits: str = "credits"):
    """Unrounded GPA as a double: points / (100 * credits); null without credits."""
    return F.try_divide(F.col(points).cast("double"), (F.col(credits) * 100).cast("double"))


def stored_gpa(points: str = "points", credits: str = "credits"):
    """GPA rounded to two decimals, halves up, as decimal(3,2).

    round(p / (100 c), 2) in hundredths is floor((2p + c) / (2c)), computed in
    integers so that 3.495 becomes 3.50 exactly. Null without credits.
    """
    hundredths = F.expr(f"(2 * {points} + {credits}) div nullif(2 * {credits}, 0)")
    return (hundredths.cast("decimal(5,0)") / 100).cast("decimal(3,2)")


def student_gpa(names: DataFrame, grades: DataFrame) -> DataFrame:
    """Register columns plus the unrounded cumulative GPA, for students with enrolments."""
    totals = gpa_totals(enrolment_rows(grades))
    return (register_rows(names).join(totals, "sid")
            .select(*REGISTER_COLUMNS, exact_gpa().alias("gpa")))


def student_table_rows(names: DataFrame, enrolments: DataFrame) -> DataFrame:
    """Rows of the published table: register columns plus the stored two-decimal GPA."""
    totals = gpa_totals(enrolments)
    rows = register_rows(names).join(totals, "sid").select(
        *REGISTER_COLUMNS, stored_gpa().alias("gpa"))
    return rows.select(*[F.col(c).cast(t).alias(c) for c, t in TABLE_SCHEMA])


def _overwrite_mode(only_present_buckets: bool) -> str:
    # "dynamic" replaces only the partition folders present in the new rows;
    # "static" replaces the whole table.
    return "dynamic" if only_present_buckets else "static"


def _write_student_table(rows: DataFrame, path: str, buckets: int,
                         only_present_buckets: bool) -> None:
    layout = rows.withColumn("sid_bucket", sid_bucket(buckets))
    # Range partitioning over the folder columns and the sort key spreads the write
    # over many tasks, each writing sorted files into one or a few folders.
    keys = ["sex", "sid_bucket", "llname", "sid"]
    (layout.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .write.mode("overwrite")
     .option("partitionOverwriteMode", _overwrite_mode(only_present_buckets))
     .option("parquet.bloom.filter.enabled#lfname", "true")
     .option("parquet.bloom.filter.enabled#dob", "true")
     .partitionBy("sex", "sid_bucket").parquet(path))


def _write_enrolments(enrolments: DataFrame, path: str, buckets: int,
                      only_present_buckets: bool) -> None:
    (enrolments.withColumn("sid_bucket", sid_bucket(buckets))
     .repartitionByRange("sid_bucket", "sid", "cid").write.mode("overwrite")
     .option("partitionOverwriteMode", _overwrite_mode(only_present_buckets))
     .partitionBy("sid_bucket").parquet(path))


def publish_student_table(names: DataFrame, grades: DataFrame, table_path: str,
                          enrolments_path: str, buckets: int = SID_BUCKETS) -> None:
    """Replace the student table and its applied-enrolments table.

    Fails before writing anything when a sid is null or held by two different
    register rows.
    """
    if names.where("sid is null").head(1):
        raise ValueError("the register holds a row without a sid")
    # The rows feed both the key check and the write; keep them instead of
    # recomputing the aggregation and join (lost blocks are recomputed).
    rows = student_table_rows(names, enrolment_rows(grades)).persist(
        StorageLevel.MEMORY_AND_DISK)
    try:
        bad = key_violations(rows, "sid").limit(1).collect()
        if bad:
            raise ValueError(f"sid is not a key of the student table: {bad[0].asDict()}")
        _write_student_table(rows, table_path, buckets, only_present_buckets=False)
    finally:
        rows.unpersist()
    _write_enrolments(enrolment_rows(grades), enrolments_path, buckets,
                      only_present_buckets=False)


def read_student_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The published table with its declared columns, in declared order."""
    return spark.read.parquet(table_path).select(*[F.col(c).cast(t).alias(c) for c, t in TABLE_SCHEMA])


def refresh_student_table(spark: SparkSession, names: DataFrame, batch: DataFrame,
                          table_path: str, enrolments_path: str,
                          buckets: int = SID_BUCKETS) -> int:
    """Merge a batch of enrolments into the published table; returns the new enrolments.

    Enrolments are identified by ``cid``: rows already applied change nothing, so a
    repeated batch is a no-op. Only the sid buckets holding students of the batch
    are read and rewritten (dynamic partition overwrite); other buckets are not
    touched, and students without new enrolments keep the row they have. The student
    table is written before the enrolments, so a run that stops in between is completed
    by running the same batch again.
    """
    work_dir(spark)
    fresh = enrolment_rows(batch).withColumn("sid_bucket", sid_bucket(buckets))
    touched = [r[0] for r in fresh.select("sid_bucket").distinct().collect()]
    if not touched:
        return 0
    applied = (spark.read.parquet(enrolments_path)
               .where(F.col("sid_bucket").isin(touched)))
    new = fresh.join(applied.select("cid"), "cid", "left_anti")
    # Materialise before overwriting the folders that are read here.
    new = new.checkpoint()
    n_new = new.count()
    if n_new == 0:
        return 0
    enrolments = applied.unionByName(new.select(*applied.columns)).checkpoint()
    changed = new.select("sid").distinct()
    rows = student_table_rows(names.join(changed, "sid", "left_semi"),
                              enrolments.drop("sid_bucket").join(changed, "sid", "left_semi"))
    published = spark.read.parquet(table_path).where(F.col("sid_bucket").isin(touched))
    others = published.join(changed, "sid", "left_anti").select(*[F.col(c).cast(t) for c, t in TABLE_SCHEMA])
    rows = rows.unionByName(others).checkpoint()
    bad = key_violations(rows, "sid").limit(1).collect()
    if bad:
        raise ValueError(f"sid is not a key of the student table: {bad[0].asDict()}")
    _write_student_table(rows, table_path, buckets, only_present_buckets=True)
    _write_enrolments(enrolments.drop("sid_bucket"), enrolments_path, buckets,
                      only_present_buckets=True)
    return n_new


def search_students(table: DataFrame, fname: str | None = None, lname: str | None = None,
                    sex: str | None = None, min_gpa: float | None = None,
                    max_gpa: float | None = None, order: str = "lname",
                    asc: bool = False, limit: int = 20,
                    as_of: dt.date | str = DEFAULT_AS_OF,
                    lname_range: tuple[str | None, str | None] | None = None) -> DataFrame:
    """Optional filters, a chosen sort key and direction, a limit, and 1-based numbering.

    Names match whole lower-cased values; ``sex`` 'f' or 'm' filters, anything else
    does not; GPA bounds are inclusive and 0 is a bound. ``lname_range`` keeps
    last names between two optional inclusive bounds, ignoring case. Equal sort keys
    are ordered by sid.
    """
    cond = F.lit(True)
    if fname:
        cond &= F.col("lfname") == F.lower(F.lit(fname))
    if lname:
        cond &= F.col("llname") == F.lower(F.lit(lname))
    if sex in ("f", "m"):
        cond &= F.col("sex") == (0 if sex == "f" else 1)
    if min_gpa is not None:
        cond &= F.col("gpa") >= F.lit(Decimal(str(min_gpa)))
    if max_gpa is not None:
        cond &= F.col("gpa") <= F.lit(Decimal(str(max_gpa)))
    if lname_range is not None:
        lo, hi = lname_range
        if lo:
            cond &= F.col("llname") >= F.lower(F.lit(lo))
        if hi:
            cond &= F.col("llname") <= F.lower(F.lit(hi))
    key = SEARCH_ORDERS.get(order, "llname")
    rows = table.where(cond).withColumn("age", age_years("dob", F.lit(as_of).cast("date")))
    ordering = [F.asc(key) if asc else F.desc(key), F.asc("sid")]
    top = rows.orderBy(*ordering).limit(limit)
    return top.select(
        F.row_number().over(Window.orderBy(*ordering)).cast("int").alias("no"),
        "fname", "lname", F.when(F.col("sex") == 0, "F").otherwise("M").alias("sex"),
        "age", "gpa")


def answer_searches(table: DataFrame, requests: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Every search of ``requests`` over the student table, each numbered from 1.

    A request holds request_id and the options of ``search_students``: fname, lname, sex,
    min_gpa, max_gpa, order_by, ascending and max_rows; a null option takes its default.
    Students meet only requests for their own names or for any name: each student is listed
    under the four ways to ask for a name pair, and requests join on theirs. The largest limit
    lets every task drop rows that no answer can hold before they are exchanged.
    """
    def name(column: str):
        return F.nullif(F.lower(column), F.lit(""))

    asked = requests.select(
        "request_id", name("fname").alias("asked_fname"), name("lname").alias("asked_lname"),
        F.when(F.col("sex") == "f", 0).when(F.col("sex") == "m", 1).alias("asked_sex"),
        "min_gpa", "max_gpa", "order_by", F.coalesce("ascending", F.lit(False)).alias("up"),
        F.coalesce("max_rows", F.lit(20)).alias("max_rows"))
    longest = asked.agg(F.max("max_rows")).first()[0] or 0
    both = F.array(*(F.struct(f.alias("by_fname"), l.alias("by_lname"))
                     for f in (F.col("lfname"), F.lit(None).cast("string"))
                     for l in (F.col("llname"), F.lit(None).cast("string"))))
    listed = (table.withColumn("age", age_years("dob", F.lit(as_of).cast("date")))
              .select("sid", "fname", "lname", "lfname", "llname", "sex", "age", "gpa", F.inline(both)))
    found = listed.join(asked, F.col("by_fname").eqNullSafe(F.col("asked_fname"))
                        & F.col("by_lname").eqNullSafe(F.col("asked_lname"))).where(
        (F.col("asked_sex").isNull() | (F.col("sex") == F.col("asked_sex")))
        & (F.col("min_gpa").isNull() | (F.col("gpa") >= F.col("min_gpa")))
        & (F.col("max_gpa").isNull() | (F.col("gpa") <= F.col("max_gpa"))))
    number = F.when(F.col("order_by") == "age", F.col("age").cast("decimal(12,2)")).when(
        F.col("order_by") == "gpa", F.col("gpa").cast("decimal(12,2)"))
    text = F.when(F.col("order_by") == "fname", F.col("lfname")).when(
        F.coalesce("order_by", F.lit("")).isin("age", "gpa"), None).otherwise(F.col("llname"))
    ordering = [key for value in (number, text)
                for key in (F.when(F.col("up"), value).asc(), F.when(~F.col("up"), value).desc())]
    place = F.row_number().over(Window.partitionBy("request_id").orderBy(*ordering, "sid"))
    return (found.withColumn("no", place).where(F.col("no") <= longest).where("no <= max_rows")
            .select("request_id", "no", "fname", "lname",
                    F.when(F.col("sex") == 0, "F").otherwise("M").alias("sex"), "age", "gpa"))


def publish_range_table(rows: DataFrame, path: str, files: int = RANGE_FILES) -> None:
    """Replace the table at ``path`` with ``rows``, laid out for searches by GPA, by birth date
    or by both: rows close in both stand together, so such a search skips most of the table."""
    rows = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish_table(rows, path, "sid", near_by=["gpa", "dob"], files=files)
    finally:
        rows.unpersist()


def students_in_ranges(table: DataFrame, min_gpa: Decimal | str | None = None,
                       max_gpa: Decimal | str | None = None, born_from: dt.date | None = None,
                       born_to: dt.date | None = None) -> DataFrame:
    """All students whose stored GPA and birth date lie within the given bounds, bounds
    included. A bound left out limits nothing; a null GPA meets no bound."""
    def bound(value, type_: str):
        return None if value is None else F.lit(str(value)).cast(type_)

    low, high = (bound(x, "decimal(3,2)") for x in (min_gpa, max_gpa))
    first, last = (bound(x, "date") for x in (born_from, born_to))
    return table.where(all_of([
        None if low is None else F.col("gpa") >= low, None if high is None else F.col("gpa") <= high,
        None if first is None else F.col("dob") >= first, None if last is None else F.col("dob") <= last]))


def name_suggestions(table: DataFrame, requests: DataFrame, edits: int = 2) -> DataFrame:
    """Registered names within so many ``edits`` of the names asked for in ``requests``.

    An edit inserts, deletes or replaces one character. Two names that close are equal after at
    most so many deletions from each, so both sides are listed under what deletions leave of
    them, joined on that, and the pairs found are measured. Each different name is compared
    once, however many students bear it or requests ask for it.
    """
    def leftovers(name: str):
        def shorten(texts: Column) -> Column:
            return F.array_distinct(F.flatten(F.transform(texts, lambda text: F.concat(F.array(text), F.transform(
                F.filter(F.sequence(F.lit(0), F.length(text)), lambda i: i < F.length(text)),
                lambda i: F.concat(F.substring(text, F.lit(1), i), F.substr(text, i + 2)))))))
        texts = F.array(name)
        for _ in range(edits):
            texts = shorten(texts)
        return F.explode(texts).alias("left")

    def by_field(rows: DataFrame, fname: str, lname: str, *kept: str) -> DataFrame:
        return rows.select(*kept, F.inline(F.array(
            F.struct(F.lit("fname").alias("field"), F.col(fname).alias("name")),
            F.struct(F.lit("lname").alias("field"), F.col(lname).alias("name")))))

    asked = (by_field(requests, "fname", "lname", "request_id").where("name <> ''")
             .select("request_id", "field", F.lower("name").alias("asked")))
    borne = by_field(table, "lfname", "llname").groupBy("field", "name").agg(F.count("*").alias("n_students"))
    distance = F.levenshtein("asked", "name").alias("n_edits")
    near = (asked.select("field", "asked").distinct().select("*", leftovers("asked"))
            .join(borne.select("*", leftovers("name")), ["field", "left"])
            .select("field", "asked", "name", "n_students").distinct()
            .select("*", distance).where(F.col("n_edits") <= edits))
    return asked.join(near, ["field", "asked"]).select("request_id", "field", "name", "n_edits", "n_students")


def students_by_sex(table: DataFrame) -> DataFrame:
    return table.groupBy("sex").agg(F.count(F.lit(1)).alias("n"))


def average_age(table: DataFrame, as_of: dt.date | str = DEFAULT_AS_OF) -> DataFrame:
    """Mean whole-year age rounded to an integer, halves to even, in exact integer arithmetic."""
    ages = table.select(age_years("dob", F.lit(as_of).cast("date")).cast("bigint").alias("a"))
    s = ages.agg(F.sum("a").alias("s"), F.count(F.lit(1)).alias("n"))
    q = F.expr("s div n")
    r2 = (F.col("s") - q * F.col("n")) * 2
    rounded = (F.when(r2 > F.col("n"), q + 1)
               .when((r2 == F.col("n")) & (F.pmod(q, F.lit(2)) == 1), q + 1)
               .otherwise(q))
    return s.select(rounded.cast("bigint").alias("avg_age"))


def gpa_statistics(table: DataFrame) -> DataFrame:
    """Minimum, maximum and mean of the stored two-decimal GPA."""
    return table.agg(
        F.min("gpa").alias("min_gpa"), F.max("gpa").alias("max_gpa"),
        (F.sum("gpa").cast("double") / F.count("gpa")).alias("avg_gpa"))


def course_credit_sum(grades: DataFrame) -> DataFrame:
    """Row count and total credit hours over every enrolment row, repeats included."""
    return grades.agg(F.count(F.lit(1)).alias("n_rows"),
                      F.sum("credit_hour").cast("bigint").alias("total_credit_hours"))


def import_name_pool(spark: SparkSession, female: str, male: str, surnames: str) -> DataFrame:
    """(kind, name) for every name of the delivered lists, repeats included.

    First names come from two files that each hold one JSON list and stay as they are.
    Surnames stand in the first column of a CSV file with a header line, in capitals, and get
    their display form.
    """
    first = [read_json_array(spark, path).select(F.lit(kind).alias("kind"), F.col("value").alias("name"))
             for kind, path in (("female", female), ("male", male))]
    rows = read_delimited(spark, surnames, multiline=True)
    last = rows.withColumnRenamed(rows.columns[0], "name").select(F.lit("surname"), capitalize_first("name"))
    return first[0].union(first[1]).union(last).where("name is not null")


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return (read_table(spark, tables_dir, "student_names"),
            read_table(spark, tables_dir, "course_grades"))


def run_student_gpa(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    ) -> DataFrame:
    """Compute GPAs, export them as one tab-separated file ordered by sid, and return the
    exported rows in that order."""
    out_dir = out_dir or fresh_path(spark, "students", "gpa_export")
    result = student_gpa(*_inputs(spark, tables_dir))
    write_delimited(result, out_dir, sep="\t", order_by=["sid"], single_file=True)
    return read_delimited(spark, out_dir, REGISTER_SCHEMA + ", gpa double", sep="\t", multiline=True)


def publish_from_tables(spark: SparkSession, tables_dir: str) -> str:
    """Publish the student table for ``tables_dir`` and return its path."""
    table_path = fresh_path(spark, "students", "table")
    publish_student_table(*_inputs(spark, tables_dir), table_path,
                          fresh_path(spark, "students", "enrolments"))
    return table_path


def current_students(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The rows of the student table as they follow from the register and enrolments now."""
    names, grades = _inputs(spark, tables_dir)
    return student_table_rows(names, enrolment_rows(grades))


def run_student_table_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_student_table(spark, publish_from_tables(spark, tables_dir))


def run_student_search(spark: SparkSession, tables_dir: str, **options) -> DataFrame:
    """Search with the options of ``search_students``."""
    return search_students(current_students(spark, tables_dir), **options)


def run_student_name_range_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    table = current_students(spark, tables_dir)
    return search_students(table, lname_range=("b", "dz"))


def run_range_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the students for range searches and find those born in the 1990s with a GPA of
    at least 3."""
    path = fresh_path(spark, "students", "ranges")
    publish_range_table(current_students(spark, tables_dir), path)
    return students_in_ranges(read_student_table(spark, path), min_gpa="3.00",
                              born_from=dt.date(1990, 1, 1), born_to=dt.date(1999, 12, 31))


def run_name_suggestions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_suggestions(current_students(spark, tables_dir), read_table(spark, tables_dir, "search_requests"))


def run_answer_searches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return answer_searches(current_students(spark, tables_dir), read_table(spark, tables_dir, "search_requests"))


def run_students_by_sex(spark: SparkSession, tables_dir: str) -> DataFrame:
    return students_by_sex(current_students(spark, tables_dir))


def run_student_average_age(spark: SparkSession, tables_dir: str) -> DataFrame:
    return average_age(current_students(spark, tables_dir))


def run_gpa_statistics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return gpa_statistics(current_students(spark, tables_dir))


def run_course_credit_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    return course_credit_sum(read_table(spark, tables_dir, "course_grades"))


def run_normalize_surnames(spark: SparkSession, tables_dir: str) -> DataFrame:
    pool = read_table(spark, tables_dir, "name_pool")
    return pool.where(F.col("kind") == "surname").select(
        "name_id", "name", capitalize_first("name").alias("display"),
        lower_each("name").alias("search_key"))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over tables registered as views.
# ---------------------------------------------------------------------------

_TOTALS_CTE = """
names AS (SELECT DISTINCT sid, sex, lname, llname, fname, lfname, dob FROM student_names),
enrol AS (SELECT DISTINCT sid, cid, credit_hour, grade_point FROM course_grades),
totals AS (
  SELECT sid,
         COALESCE(SUM(credit_hour * CAST(grade_point * 100 AS BIGINT)), 0) AS points,
         SUM(credit_hour) AS credits
  FROM enrol GROUP BY sid)
"""

STUDENT_GPA_SQL = f"""
WITH {_TOTALS_CTE}
SELECT n.sid, n.sex, n.lname, n.llname, n.fname, n.lfname, n.dob,
       CAST(t.points AS DOUBLE) / CAST(t.credits * 100 AS DOUBLE) AS gpa
FROM names n JOIN totals t ON n.sid = t.sid ORDER BY n.sid
"""

STUDENT_TABLE_SQL = f"""
WITH {_TOTALS_CTE}
SELECT n.sid, n.sex, n.lname, n.llname, n.fname, n.lfname, n.dob,
       CAST(CAST((2 * t.points + t.credits) // (2 * t.credits) AS DECIMAL(5,0)) / 100
            AS DECIMAL(3,2)) AS gpa
FROM names n JOIN totals t ON n.sid = t.sid
"""

STUDENT_RANGE_SEARCH_SQL = f"""
WITH t AS ({STUDENT_TABLE_SQL})
SELECT * FROM t WHERE gpa >= 3.00 AND dob BETWEEN DATE '1990-01-01' AND DATE '1999-12-31'
"""

# Every asked name against every registered one.
NAME_SUGGESTIONS_SQL = f"""
WITH t AS ({STUDENT_TABLE_SQL}),
borne AS (
  SELECT 'fname' AS field, lfname AS name, COUNT(*) AS n FROM t GROUP BY lfname
  UNION ALL SELECT 'lname', llname, COUNT(*) FROM t GROUP BY llname),
asked AS (
  SELECT request_id, 'fname' AS field, lower(fname) AS asked FROM search_requests WHERE fname <> ''
  UNION ALL SELECT request_id, 'lname', lower(lname) FROM search_requests WHERE lname <> ''),
-- One symbol per character, since DuckDB measures distances in bytes.
letters AS (
  SELECT letter, chr(CAST(32 + ROW_NUMBER() OVER (ORDER BY letter) AS INTEGER)) AS symbol
  FROM (SELECT DISTINCT unnest(string_split(name, '')) AS letter
        FROM (SELECT name FROM borne UNION ALL SELECT asked FROM asked))),
plain AS (
  SELECT name, string_agg(symbol, '' ORDER BY place) AS symbols
  FROM (SELECT name, unnest(string_split(name, '')) AS letter, generate_subscripts(string_split(name, ''), 1) AS place
        FROM (SELECT name FROM borne UNION SELECT asked FROM asked)) JOIN letters USING (letter)
  GROUP BY name)
SELECT request_id, a.field, b.name, CAST(levenshtein(p.symbols, q.symbols) AS INTEGER) AS n_edits, b.n AS n_students
FROM asked a JOIN borne b ON a.field = b.field
JOIN plain p ON p.name = a.asked JOIN plain q ON q.name = b.name
WHERE levenshtein(p.symbols, q.symbols) <= 2
"""

_AGE_SQL = """(year(DATE '2024-01-01') - year(dob)
  - CASE WHEN month(DATE '2024-01-01') < month(dob)
           OR (month(DATE '2024-01-01') = month(dob) AND day(DATE '2024-01-01') < day(dob))
         THEN 1 ELSE 0 END)"""


def _search_sql(where: str, order: str) -> str:
    return f"""
WITH t AS ({STUDENT_TABLE_SQL}),
r AS (SELECT *, CAST({_AGE_SQL} AS INTEGER) AS age FROM t WHERE {where}
      ORDER BY {order}, sid LIMIT 20)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY {order}, sid) AS INTEGER) AS no, fname, lname,
       CASE WHEN sex = 0 THEN 'F' ELSE 'M' END AS sex, age, gpa FROM r
"""


STUDENT_SEARCH_SQL = _search_sql("TRUE", "llname DESC")
STUDENT_NAME_RANGE_SEARCH_SQL = _search_sql("llname >= 'b' AND llname <= 'dz'", "llname DESC")

STUDENTS_BY_SEX_SQL = f"WITH t AS ({STUDENT_TABLE_SQL}) SELECT sex, COUNT(*) AS n FROM t GROUP BY sex"

STUDENT_AVERAGE_AGE_SQL = f"""
WITH t AS ({STUDENT_TABLE_SQL})
SELECT CAST(round_even(AVG({_AGE_SQL}), 0) AS BIGINT) AS avg_age FROM t
"""

GPA_STATISTICS_SQL = f"""
WITH t AS ({STUDENT_TABLE_SQL})
SELECT MIN(gpa) AS min_gpa, MAX(gpa) AS max_gpa,
       CAST(SUM(gpa) AS DOUBLE) / COUNT(gpa) AS avg_gpa FROM t
"""

COURSE_CREDIT_SUM_SQL = """
SELECT COUNT(*) AS n_rows, CAST(SUM(credit_hour) AS BIGINT) AS total_credit_hours
FROM course_grades
"""

NORMALIZE_SURNAMES_SQL = """
SELECT name_id, name, upper(substr(name, 1, 1)) || lower(substr(name, 2)) AS display,
       lower(name) AS search_key
FROM name_pool WHERE kind = 'surname'
"""
