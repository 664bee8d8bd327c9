"""Near-duplicate groups against all pairs of shingle sets."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.near_duplicates import meetings, near_duplicates, run_near_duplicates
from samples import ODD_TEXTS, documents


def shingles(text, size):
    words = re.findall("[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    if 0 < len(words) < size:
        return {tuple(words)}
    return {tuple(words[i:i + size]) for i in range(len(words) - size + 1)}


def groups(texts, size, percent=80):
    """(n_shingles, component) of each id, by comparing all pairs."""
    sets = {i: shingles(t, size) for i, t in texts.items()}
    root = {i: i for i in sets}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {i: (len(s), find(i)) for i, s in sets.items()}


def edited(rng, words, share):
    return [rng.choice(["xx", "yy", f"w{rng.random()}"]) if rng.random() < share else w for w in words]


@pytest.mark.parametrize("size", [4, 5])
def test_chains_and_crowds_of_copies(spark, size):
    rng = random.Random(size)
    texts = list(ODD_TEXTS) + ["The same text\nof copies " * 3] * 40 + ["the  same TEXT of copies " * 3]
    base = [f"v{rng.randint(0, 3000)}" for _ in range(150)]
    texts += [" ".join(edited(rng, base, rng.choice([0.005, 0.02, 0.05]))) for _ in range(150)]
    for _ in range(12):  # each copy is made from the one before
        base = edited(rng, base, 0.02)
        texts.append(" ".join(base))
    docs = documents(spark, texts).withColumnRenamed("lang", "bands")
    got = near_duplicates(docs.repartition(4), size).collect()
    want = groups(dict(enumerate(texts, 1)), size)
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == want
    assert all(r.kept == (r.doc_id == r.component_id) for r in got) and len(got) == len(texts)


def test_pages_of_one_template(spark):
    rng = random.Random(8)
    template = [f"t{i}" for i in range(300)]
    # Made-up pages with own words at the end, from well above the limit to well under it.
    texts = [" ".join(template + [f"p{i}w{k}" for k in range(rng.choice([20, 30, 37, 38, 39, 45, 60]))])
             for i in range(120)]
    got = near_duplicates(documents(spark, texts).repartition(4)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(dict(enumerate(texts, 1)), 5)


def test_pages_just_too_different_do_not_meet(spark):
    # 1,000 pages of 1,000 shingles: 112 are the page's own, the template's follow them.
    rare = spark.range(1000).selectExpr("id member", "id part", "1000L n", "true outside",
                                        "explode(sequence(113, 201)) place").selectExpr("*", "place shingle")
    assert meetings(rare, 80).count() == 0
    assert meetings(rare.where("member < 10").withColumn("place", F.col("place") - 1), 80).count() == 100


def test_documents_table(spark, tables_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_small}/documents.parquet").collect()}
    got = run_near_duplicates(spark, tables_small).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == groups(texts, 4)


def test_missing_ids_repeated_rows_and_no_rows(spark):
    docs = documents(spark, ["one two three four five six"] * 3)
    nameless = docs.limit(1).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars")
    got = near_duplicates(docs.union(docs).union(nameless)).collect()
    assert sorted((r.doc_id or 0, r.component_id, r.kept) for r in got) == [
        (0, None, True), (1, 1, True), (1, 1, True), (2, 1, False), (2, 1, False), (3, 1, False),
        (3, 1, False)]
    assert near_duplicates(documents(spark, [])).count() == 0


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(10, 60)] + [(5, 2), (2, 2)], "a long, b long")
    got = {tuple(r) for r in connected_components(links).collect()}
    assert got == {(i, 10) for i in range(10, 61)} | {(5, 2), (2, 2)}
