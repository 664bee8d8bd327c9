"""Repeatable synthetic tables generated by Spark jobs.

Every random draw is a hash of the seed, the row's key and the purpose of the
draw, so a table depends only on its parameters, never on partitioning or on the
order in which tasks run, and it can be of any size.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import capitalize_first
from quarry.operators.ordering import dense_index, seeded_hash, uniform

# Grade points and their relative weights; the weights are normalised by their sum.
GRADE_POINTS = ["0.00", "0.67", "1.00", "1.33", "1.67", "2.00", "2.33", "2.67", "3.00",
                "3.33", "3.67", "4.00"]
GRADE_WEIGHTS = [5.8, 1.49, 1.49, 4.32, 4.32, 4.32, 10.36, 10.36, 10.36, 15.23, 15.23, 15.23]

FIRST_BIRTH_DATE = dt.date(1970, 1, 1)
LAST_BIRTH_DATE = dt.date(2003, 12, 30)


def _coprime_step(n: int, seed: int) -> int:
    """A multiplier coprime to n, so i -> (a i + b) mod n permutes 0..n-1."""
    a = max(1, (seed * 2654435761) % max(n, 1)) | 1
    while math.gcd(a, n) != 1:
        a += 1
    return a % max(n, 1) or 1


def indexed_pool(pool: DataFrame) -> tuple[DataFrame, dict[str, tuple[int, int]]]:
    """Name entries with a dense global index in (kind, name_id) order, and per kind
    the first index and the number of entries (one small row per kind)."""
    indexed = dense_index(pool.select("kind", "name_id", "name"), ["kind", "name_id"], "g")
    spans = {r["kind"]: (r["start"], r["n"]) for r in indexed.groupBy("kind").agg(
        F.min("g").alias("start"), F.count(F.lit(1)).alias("n")).collect()}
    return indexed, spans


def _pick(seed: int, purpose: str, span: tuple[int, int]) -> Column:
    start, n = span
    return F.lit(start) + F.pmod(seeded_hash(seed, "sid", F.lit(purpose)), F.lit(n))


def generate_people(spark: SparkSession, pool: DataFrame, n_female: int = 10_000,
                    n_male: int = 10_000, seed: int = 42) -> DataFrame:
    """A student register with sids 1..n_female+n_male and exactly n_female with sex 0.

    Sex is assigned through a seeded permutation of the sid, first names are drawn
    uniformly (with replacement) from the entries of the matching kind, surnames
    from the 'surname' entries in display form, and birth dates uniformly from
    1970-01-01 to 2003-12-30.
    """
    n = n_female + n_male
    a = _coprime_step(n, seed)
    b = (seed * 40503) % max(n, 1)
    sid = F.col("id")
    slot = F.pmod((sid - 1).cast("decimal(38,0)") * a + b, F.lit(n)).cast("bigint")
    indexed, spans = indexed_pool(pool)
    missing = {"female", "male", "surname"} - spans.keys()
    if missing:
        raise ValueError(f"name pool has no entries of kind {sorted(missing)}")
    names = indexed.select("g", "name")
    people = spark.range(1, n + 1).select(
        sid.alias("sid"), F.when(slot < n_female, 0).otherwise(1).cast("tinyint").alias("sex"))
    first = F.when(F.col("sex") == 0, _pick(seed, "fname", spans["female"])).otherwise(
        _pick(seed, "fname", spans["male"]))
    drawn = people.select("sid", "sex", first.alias("gf"),
                          _pick(seed, "lname", spans["surname"]).alias("gl"))
    with_names = (drawn.join(names.withColumnRenamed("g", "gf").withColumnRenamed("name", "fname"),
                             "gf")
                  .join(names.withColumnRenamed("g", "gl").withColumnRenamed("name", "surname"),
                        "gl"))
    days = (LAST_BIRTH_DATE - FIRST_BIRTH_DATE).days + 1
    dob = F.date_add(F.lit(FIRST_BIRTH_DATE),
                     F.pmod(seeded_hash(seed, "sid", F.lit("dob")), F.lit(days)).cast("int"))
    lname = capitalize_first("surname")
    return with_names.select(
        "sid", "sex", lname.alias("lname"), F.lower(lname).alias("llname"),
        "fname", F.lower("fname").alias("lfname"), dob.alias("dob"))


def weighted_choice(u: Column, values: list[str], weights: list[float]) -> Column:
    """The value whose cumulative-weight interval holds the uniform draw ``u``."""
    total = sum(weights)
    out = F.lit(values[-1])
    cumulative = 0.0
    bounds = []
    for value, w in zip(values, weights):
        cumulative += w / total
        bounds.append((cumulative, value))
    for bound, value in reversed(bounds[:-1]):
        out = F.when(u < bound, F.lit(value)).otherwise(out)
    return out


def generate_grades(students: DataFrame, lo: int = 4, hi: int = 48, seed: int = 42,
                    ) -> DataFrame:
    """Graded enrolments: lo..hi rows per student (uniform), credit 1..4, weighted grade.

    ``cid`` is the MD5 of seed, sid and the row's ordinal, 32 lower-case hex digits.
    Rows are produced by exploding a per-student sequence, a narrow step with no
    shuffle.
    """
    sids = students.select("sid").distinct()
    count = F.lit(lo) + F.pmod(seeded_hash(seed, "sid", F.lit("n")), F.lit(hi - lo + 1))
    rows = sids.select("sid", F.explode(F.sequence(F.lit(1), count.cast("int"))).alias("j"))
    cid = F.md5(F.concat_ws(":", F.lit(str(seed)), F.col("sid").cast("string"),
                            F.col("j").cast("string")))
    credit = F.lit(1) + F.pmod(seeded_hash(seed, "sid", "j", F.lit("credit")), F.lit(4))
    grade = weighted_choice(uniform(seed, "sid", "j", F.lit("grade")), GRADE_POINTS,
                            GRADE_WEIGHTS)
    return rows.select("sid", cid.alias("cid"), credit.cast("int").alias("credit_hour"),
                       grade.cast("decimal(3,2)").alias("grade_point"))
