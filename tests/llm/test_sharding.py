"""Sharding: exact sizes, every row once, and a uniform shuffle."""

from __future__ import annotations

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from quarry.llm import sharding
from quarry.llm.sharding import Matrix, run_sharding, shuffle_into_shards
from samples import ODD_TEXTS, documents


def test_counts_have_exact_sums_and_the_right_mean():
    sent, places = [5, 0, 12, 3], np.array([7, 7, 6])
    total = np.zeros((4, 3))
    for seed in range(2000):
        rows = np.array([Matrix(sent, places, seed).row(p) for p in range(4)])
        assert rows.sum(1).tolist() == sent and rows.sum(0).tolist() == places.tolist()
        total += rows
    assert np.allclose(total / 2000, np.outer(sent, places) / 20, atol=0.15)


def test_shards_are_even_and_slots_have_no_gap(spark):
    rows = spark.range(1003).selectExpr("id", "if(id % 3 = 0, null, id % 5) as slot").repartition(6)
    rows = rows.unionByName(rows.where("id < 4"))
    got = shuffle_into_shards(rows.withColumnRenamed("slot", "other"), 8, seed=4, block_rows=50).collect()
    assert Counter(r.id for r in got) == Counter([*range(1003), *range(4)])
    sizes = Counter(r.shard for r in got)
    assert set(sizes) == set(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    assert sorted((r.shard, r.slot) for r in got) == [(s, i) for s in range(8) for i in range(sizes[s])]


def test_every_row_reaches_every_place(spark):
    seen = Counter()
    for seed in range(60):
        rows = spark.range(0, 6, 1, 2)
        seen.update((r.id, r.shard, r.slot) for r in shuffle_into_shards(rows, 2, seed * 2).collect())
    assert len(seen) == 36 and max(seen.values()) < 28


def test_documents(spark, tables_small):
    texts = {r.doc_id: (r.text or "").encode() for r in
             spark.read.parquet(f"{tables_small}/documents.parquet").collect()}
    got = run_sharding(spark, tables_small).collect()
    assert {r.doc_id: (r.size, r.text_crc32) for r in got} == {
        i: (len(t) + 8, zlib.crc32(t)) for i, t in texts.items()}
    assert len(got) == len(texts)


def test_odd_and_missing_rows(spark):
    assert shuffle_into_shards(documents(spark, ODD_TEXTS), 24).count() == len(ODD_TEXTS)
    assert shuffle_into_shards(documents(spark, []), 3).count() == 0


@pytest.mark.parametrize("good, bad, drawn", [(20, 10**10, 4 * 10**9), (5, 3, 6), (40, 10**13, 10**13 - 7), (7, 0, 3)])
def test_counts_from_large_populations_have_exact_chances(good, bad, drawn):
    ways = [math.comb(drawn, k) * math.comb(good + bad - drawn, good - k) for k in range(good + 1)]
    upto = 0.0
    for k, w in enumerate(ways):
        chance = w / sum(ways)
        if chance > 1e-9:
            assert sharding.count_at(upto + chance * 1e-3, good, bad, drawn) == k
            assert sharding.count_at(upto + chance * (1 - 1e-3), good, bad, drawn) == k
        upto += chance


def test_rows_beyond_a_billion_are_dealt_completely():
    sent, places = [3 * 10**9, 5, 2 * 10**9], np.array([10**9 + 5, 4 * 10**9])
    rows = np.array([sharding.Matrix(sent, places, 3).row(i) for i in range(3)])
    assert rows.sum(1).tolist() == sent and rows.sum(0).tolist() == places.tolist()
