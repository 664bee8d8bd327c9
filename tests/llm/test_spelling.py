"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from collections import Counter

from quarry.llm import spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:i] + b[i + 1:] == a for i in range(len(b))) if len(b) == len(a) + 1 else False


def by_hand(words: list[str | None], least_length: int, least_uses: int, ratio: int) -> set[tuple]:
    n = {w: c for w, c in Counter(words).items() if w is not None and len(w) >= least_length and c >= least_uses}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(near[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best is not None and n[best] >= ratio * n[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(near[w]), n.get(form[w])) for w in n}


def test_variants_match_a_comparison_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(spelling, "TILE_WORDS", 3)
    rng = random.Random(11)
    words: list[str | None] = [None, "", "ab", "x" * 9000, "x" * 9000, "x" * 9001, "x" * 9001]
    for _ in range(400):  # made-up words of few letters, so that many are near each other
        word = "".join(rng.choices("abcdéÿÀ\U0001f600", [6, 6, 4, 2, 1, 1, 1, 1], k=rng.randint(4, 7)))
        words += [word] * rng.choice([1, 2, 3, 9, 30, 90, 300])
    words += ["zzzzz"] * 2 + ["zzzzzy"] * 10 + ["zzzzzyx"] * 40  # a form that has a form
    rng.shuffle(words)
    df = spark.createDataFrame([(w, i) for i, w in enumerate(words)], "word string, n long").repartition(5)
    got = spelling.spelling_variants(df, least_length=5, least_uses=2, ratio=3)
    want = by_hand(words, 5, 2, 3)
    assert {tuple(r) for r in got.collect()} == want
    assert any(root not in (word, form) for word, form, root, *_ in want)


def test_no_words(spark):
    assert spelling.spelling_variants(spark.createDataFrame([(None,)], "word string")).count() == 0


def test_letter_runs_lower_only_plain_capitals(spark):
    docs = spark.createDataFrame([(1, "Él ÀB-Cd x\nDon't ×"), (2, None), (3, "")], "doc_id long, text string")
    assert [tuple(r) for r in spelling.letter_runs(docs).collect()] == [
        (1, w) for w in ("Él", "Àb", "cd", "x", "don", "t", "×")]
