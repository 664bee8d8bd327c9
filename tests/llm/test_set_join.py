"""The set join against all pairs of n-gram sets."""

from __future__ import annotations

import random

import pytest

from quarry.llm.set_join import join_similar_sets
from samples import ODD_TEXTS, documents
from test_near_duplicates import edited, groups


@pytest.mark.parametrize("size, percent", [(5, 80), (3, 60)])
def test_chains_crowds_and_shared_passages(spark, size, percent):
    rng = random.Random(size)
    texts = list(ODD_TEXTS) + ["The same text\nof copies " * 3] * 40 + ["the  same TEXT of copies " * 3]
    base = [f"v{rng.randint(0, 3000)}" for _ in range(150)]
    texts += [" ".join(edited(rng, base, rng.choice([0.005, 0.02, 0.05]))) for _ in range(150)]
    passage = " ".join(f"p{i}" for i in range(60))
    for i in range(60):  # one template, each page with enough text of its own to stay apart, or nearly
        texts.append(passage + " " + " ".join(f"q{i}-{j}" for j in range(3 + i % 9)))
    for _ in range(12):  # each copy is made from the one before, some cut short
        base = edited(rng, base, 0.02)[:rng.choice([150, 140])]
        texts.append(" ".join(base))
    docs = documents(spark, texts).withColumnRenamed("lang", "member")
    got = join_similar_sets(docs.repartition(4), size, percent).collect()
    want = groups(dict(enumerate(texts, 1)), size, percent)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert len(got) == len(texts)


def test_rows_without_ids_and_an_empty_table(spark):
    schema = "doc_id long, text string"
    text = "a b c d e f g"
    docs = spark.createDataFrame([(None, text), (5, text), (5, text), (5, "other"), (3, None), (9, text)], schema)
    assert sorted(map(tuple, join_similar_sets(docs).collect()), key=str) == sorted(
        [(None, 3, None), (5, 3, 5), (5, 3, 5), (5, 1, 5), (3, 0, 3), (9, 3, 5)], key=str)
    assert join_similar_sets(docs.limit(0)).count() == 0
