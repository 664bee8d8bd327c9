"""Nearest vectors against all inner products."""

from __future__ import annotations

import math
import random

from pyspark.sql import functions as F

from quarry.llm.vector_search import dealt, nearest, run_vector_search


def brute_force(vectors, asks, k):
    want = set()
    for q, a in vectors.items():
        if asks(q):
            scores = sorted((-sum(x * y for x, y in zip(a, b)), c) for c, b in vectors.items()
                            if c != q and len(a) == len(b))
            want |= {(q, i, c, -s) for i, (s, c) in enumerate(scores[:k], 1)}
    return want


def test_ties_tiles_and_odd_rows(spark):
    rng = random.Random(2)
    good = {i: [float(rng.randint(-3, 3)) for _ in range(3 if i % 9 else 2)] for i in range(1, 300)}
    good[300] = [2.0**40] * 3
    odd = [(301, None), (302, [1.0, None, 0.0]), (303, [math.nan] * 3), (304, [math.inf] * 3),
           (None, [1.0, 1.0, 1.0])]
    rows = spark.createDataFrame([*good.items(), *odd, *list(good.items())[:20]],
                                 "vec_id long, vector array<double>").withColumn("rank", F.lit("x"))
    got = nearest(rows.repartition(4), F.col("vec_id") % 10 == 0, k=7, tile=16).collect()
    assert {tuple(r) for r in got} == brute_force(good, lambda q: q % 10 == 0, 7)
    assert len(got) == len(set(got))


def test_lists_merged_in_several_rounds(spark):
    rng = random.Random(3)
    vectors = {i: [float(rng.randint(-9, 9)) for _ in range(4)] for i in range(1, 400)}
    rows = spark.createDataFrame([*vectors.items()], "vec_id long, vector array<double>")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        got = nearest(rows.repartition(8), F.col("vec_id") % 2 == 0, k=5, tile=5).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert {tuple(r) for r in got} == brute_force(vectors, lambda q: q % 2 == 0, 5)
    assert len(got) == len(set(got))


def test_partitions_are_alike_when_one_vector_is_common(spark):
    rows = spark.range(6_000).selectExpr(
        "id AS vec_id", "IF(id % 5 = 0, array(1D, 1D), array(double(id), 2D)) AS vector", "id % 10 = 0 AS asks")
    placed = dealt(rows, 2, 4).withColumn("part", F.spark_partition_id()).cache()
    sizes = placed.groupBy("part").agg(F.count_if("asks").alias("asked"), F.count_if(~F.col("asks")).alias("found"))
    asked, found = zip(*((r.asked, r.found) for r in sizes.collect()))
    assert len(asked) == 8 and sum(asked) == 4 * 600 and sum(found) == 2 * 6_000
    assert max(asked) < 1.3 * min(asked) and max(found) < 1.3 * min(found)
    queries, candidates = placed.where("asks"), placed.where("not asks")
    met = queries.select("part", F.col("vec_id").alias("query_id")).join(candidates, "part")
    assert met.count() == met.select("query_id", "vec_id").distinct().count() == 600 * 6_000


def test_ids_with_several_vectors_have_a_list_for_each_width(spark):
    rows = spark.createDataFrame(
        [(10, [1.0, 0.0]), (10, [0.0, 2.0]), (10, [3.0]), (1, [1.0, 1.0]), (2, [4.0, 0.0]), (3, [5.0]),
         (3, [5.0]), (4, [5.0]), (4, [6.0])], "vec_id long, vector array<double>").coalesce(1)
    got = nearest(rows, F.col("vec_id") == 10, k=3).collect()
    assert sorted(map(tuple, got)) == [(10, 1, 2, 4), (10, 1, 4, 18), (10, 2, 1, 2), (10, 2, 3, 15),
                                       (10, 3, 1, 1), (10, 3, 4, 15)]


def test_lists_are_sorted_once(spark):
    rows = spark.createDataFrame([(20, [1.0]), (3, [2.0])], "vec_id long, vector array<double>")
    plan = nearest(rows, F.col("vec_id") == 20)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Sort [query_id") == 1
    assert plan.find("Sort [query_id") < plan.find("Exchange hashpartitioning(query_id")


def test_few_or_no_vectors(spark):
    rows = spark.createDataFrame([(20, [1.0]), (3, [2.0])], "vec_id long, vector array<double>")
    assert [tuple(r) for r in nearest(rows, F.col("vec_id") == 20).collect()] == [(20, 1, 3, 2)]
    assert nearest(rows.limit(0), F.col("vec_id") == 20).count() == 0


def test_embeddings_table(spark, tables_small):
    vectors = {r.vec_id: [math.floor(64 * x) for x in r.embedding] for r in
               spark.read.parquet(f"{tables_small}/embeddings.parquet").collect()}
    got = {tuple(r) for r in run_vector_search(spark, tables_small).collect()}
    assert got == brute_force(vectors, lambda q: q % 20 == 0, 20)


def test_embeddings_that_are_not_finite_take_no_part(spark, tmp_path):
    rng = random.Random(5)
    good = {i: [rng.uniform(-1, 1) for _ in range(4)] for i in range(1, 101)}
    # Broken rows made up for the test, among them one that would ask.
    odd = [(101, [math.inf, 0.0, 0.0, 0.0]), (102, [0.5, -math.inf, 0.5, 0.5]),
           (103, [math.nan, 1.0, 1.0, 1.0]), (104, [None, 1.0, 1.0, 1.0]), (120, [math.nan] * 4), (105, None)]
    spark.createDataFrame([*good.items(), *odd], "vec_id long, embedding array<float>").write.parquet(
        f"{tmp_path}/embeddings.parquet")
    held = {r.vec_id: r.embedding for r in spark.read.parquet(f"{tmp_path}/embeddings.parquet").collect()}
    vectors = {i: [math.floor(64 * x) for x in held[i]] for i in good}
    got = {tuple(r) for r in run_vector_search(spark, str(tmp_path)).collect()}
    assert got == brute_force(vectors, lambda q: q % 20 == 0, 20)
