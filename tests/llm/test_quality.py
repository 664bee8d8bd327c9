"""Text statistics counted the plain way, and outliers among documents made up for the test."""

from __future__ import annotations

import random
import re

from quarry.llm.quality import judge_quality, run_quality
from samples import ODD_TEXTS, SCHEMA, documents, mixed_texts


def plain_counts(text):
    text = text or ""
    words = re.findall("[^\x20\x09-\x0D]+", text)
    places = {}
    for i in range(len(words) - 4):
        places.setdefault(tuple(words[i:i + 5]), []).append(i)
    again = {i + k for at in places.values() if len(at) > 1 for i in at for k in range(5)}
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    return (len(words), sum(map(len, words)), len(re.findall("[#*$%&|<>]", text)),
            len(lines) - len(set(lines)), len(again))


def check(rows, texts):
    for r in rows:
        counts = plain_counts(texts[r.doc_id])
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == counts
        assert r.base_failed == (counts[0] < 10 or 100 * counts[4] > 20 * counts[0])
        assert r.kept is not None and not (r.kept and r.base_failed)
    assert len(rows) == len(texts)


def test_odd_texts(spark):
    texts = ODD_TEXTS + mixed_texts(200) + ["a b c d e f g " * 3, "x y\nx y\n\nx y", "ab " * 5000]
    docs = documents(spark, texts).withColumnRenamed("n_chars", "distance")
    check(judge_quality(docs.repartition(3)).collect(), dict(enumerate(texts, 1)))
    assert judge_quality(documents(spark, [])).count() == 0


def test_junk_is_an_outlier_and_prose_is_not(spark):
    rng = random.Random(4)
    prose = [" ".join("".join(rng.choices("etaoin srhl", k=6)).strip() or "a" for _ in range(rng.randint(20, 400)))
             for _ in range(900)]
    junk = [" ".join(w + "%%%$$$" for w in t.split()) for t in prose[:60]]
    got = judge_quality(documents(spark, prose + junk)).collect()
    kept = {r.doc_id for r in got if r.kept}
    assert len(kept & set(range(1, 901))) >= 895 and not kept & set(range(901, 961))


def test_junk_is_rejected_where_it_is_nearly_half_of_a_source(spark):
    rng = random.Random(6)
    prose = [" ".join("".join(rng.choices("etaoinsrhl", k=rng.randint(2, 9))) for _ in range(rng.randint(20, 400)))
             for _ in range(1400)]
    rows = []
    for source, (first, junk) in {"clean": (0, 0), "some": (350, 30), "much": (700, 120), "most": (1050, 155)}.items():
        for i in range(first, first + 350):
            bad = i < first + junk
            text = " ".join(w + "%%%$$$" for w in prose[i].split()) if bad else prose[i]
            rows.append((-i - 1 if bad else i + 1, text, "en", source, len(text)))
    got = judge_quality(spark.createDataFrame(rows, SCHEMA)).collect()
    assert not [r.doc_id for r in got if r.kept and r.doc_id < 0]
    assert sum(r.kept for r in got) >= 1090


def test_documents_table(spark, tables_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_small}/documents.parquet").collect()}
    check(run_quality(spark, tables_small).collect(), texts)
