"""Filters of hashes: no key is missed, and few others pass."""

from __future__ import annotations

import numpy as np
from pyspark.sql import functions as F

from quarry.llm.key_filter import KeyFilter


def passing(spark, n, **limits):
    """Shares of n keys and of 100,000 other hashes that pass a filter of the n keys."""
    keys = spark.range(n).select(F.xxhash64("id").alias("key"))
    others = spark.range(10**6, 10**6 + 10**5).select(F.xxhash64("id").alias("key"))
    held = KeyFilter(keys, **limits)
    by_column = keys.where(held.column("key")).count()
    shares = [held.passes(rows.toPandas()["key"].to_numpy()).mean() for rows in (keys, others)]
    assert by_column == n
    return shares


def test_keys_pass_and_few_others_do(spark):
    mine, others = passing(spark, 30_000)
    assert mine == 1 and others < 0.001


def test_a_full_filter_still_misses_no_key(spark):
    mine, others = passing(spark, 30_000, most_groups=1)
    assert mine == 1 and 0.001 < others < 1


def test_no_keys(spark):
    held = KeyFilter(spark.range(0).select(F.col("id").alias("key")))
    assert not held.passes(np.array([0, 1, -1])).any()
