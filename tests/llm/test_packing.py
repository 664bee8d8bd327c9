"""Packing: every token placed once, and few sequences."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm.packing import pack, pack_documents, plan_bins, run_packing
from samples import ODD_TEXTS, documents


def check_full(rows, capacity):
    """Pieces of each sequence follow one another from 0 and fit; returns how many there are."""
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(sequences)


def fewest_bins(lengths, capacity):
    """Least number of bins, by trying every way to fill them."""
    best = len(lengths)

    def go(i, gaps):
        nonlocal best
        if len(gaps) >= best:
            return
        if i == len(lengths):
            best = len(gaps)
            return
        for g in set(gaps):
            if g >= lengths[i]:
                rest = list(gaps)
                rest.remove(g)
                go(i + 1, [*rest, g - lengths[i]])
        go(i + 1, [*gaps, capacity - lengths[i]])

    lengths = sorted(lengths, reverse=True)
    go(0, [])
    return best


def test_plans_are_close_to_the_fewest_bins():
    rng = random.Random(3)
    extra = 0
    for _ in range(150):
        lengths = [rng.randint(1, 20) for _ in range(rng.randint(1, 9))]
        plan = plan_bins({n: lengths.count(n) for n in set(lengths)}, 20)
        held = sorted(n for b in plan for n, t in b.contents for _ in range(b.count * t))
        assert held == sorted(lengths)
        assert all(sum(n * t for n, t in b.contents) <= 20 for b in plan)
        extra += sum(b.count for b in plan) - fewest_bins(lengths, 20)
    assert extra <= 5


@pytest.mark.parametrize("seed", [1, 2])
def test_pack_places_every_row_and_wastes_little(spark, seed):
    rng = random.Random(seed)
    rows = [(i, rng.choice([100, 100, rng.randint(1, 100)]), "x") for i in range(3000)]
    pieces = spark.createDataFrame(rows + rows[:50], "id int, length int, offset string").repartition(7)
    got = pack(pieces, 100).collect()
    assert sorted((r.id, r.length) for r in got) == sorted((a, b) for a, b, _ in rows + rows[:50])
    assert check_full(got, 100) <= 1.02 * sum(r.length for r in got) / 100 + 1


def test_documents_are_cut_only_when_too_long(spark, tables_small):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    docs = spark.read.parquet(f"{tables_small}/documents.parquet")
    texts = {r.doc_id: r.text or "" for r in docs.collect()}
    got = sorted(run_packing(spark, tables_small).collect())
    check_full(got, 2048)
    want = []
    for i in sorted(texts):
        ids = [*tokenizer.encode(texts[i], add_special_tokens=False).ids, 0]
        for k, at in enumerate(range(0, len(ids), 2048)):
            part = np.array(ids[at:at + 2048], "<u4")
            want.append((i, k, at, len(part), zlib.crc32(part.tobytes())))
    assert [tuple(r)[:5] for r in got] == want


def test_odd_and_missing_documents(spark):
    got = pack_documents(documents(spark, ODD_TEXTS)).collect()
    assert {r.doc_id for r in got} == set(range(1, len(ODD_TEXTS) + 1))
    assert next(r for r in got if r.doc_id == 2).length == 1
    assert pack_documents(documents(spark, [])).count() == 0
