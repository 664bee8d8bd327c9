"""Repeated lines against a comparison of all lines."""

from __future__ import annotations

import random
import re

from quarry.llm import line_dedup
from quarry.llm.line_dedup import drop_repeated_lines, run_line_dedup
from quarry.sources.tables import stored
from samples import ODD_TEXTS, documents


def edits(a, b):
    """Edit distance between two lists of words, by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def without_repeats(texts):
    """Each text, in order of id, without lines that repeat any earlier line."""
    seen, out = [], {}
    for i in sorted(texts):
        keep = []
        for line in (texts[i] or "").split("\n"):
            words = re.findall("[^\x20\x09-\x0D]+", line)
            near = lambda w: abs(len(w) - len(words)) < 2 and min(len(w), len(words)) >= 8
            if not words or not any(w == words or near(w) and edits(w, words) < 2 for w in seen):
                keep.append(line)
            if words:
                seen.append(words)
        out[i] = texts[i] and "\n".join(keep)
    return out


def test_lines_one_edit_apart(spark):
    rng = random.Random(6)
    lines = [[f"w{rng.randint(0, 4)}" for _ in range(rng.randint(1, 34))] for _ in range(40)]
    for _ in range(260):
        line = list(rng.choice(lines))
        for _ in range(rng.choice([0, 1, 1, 2])):
            at = rng.randrange(len(line) + 1)
            line[at:at + rng.randint(0, 1)] = ["new"] * rng.randint(0, 1)
        lines.append(line or ["new"])
    texts = list(ODD_TEXTS)
    while lines:
        texts.append(rng.choice(["\n", " \n\n"]).join(" ".join(lines.pop()) for _ in range(min(3, len(lines)))))
    docs = documents(spark, texts).withColumnRenamed("lang", "key").withColumnRenamed("source", "gone")
    got = drop_repeated_lines(docs.repartition(5)).collect()
    want = without_repeats(dict(enumerate(texts, 1)))
    assert {r.doc_id: r.text for r in got} == want and len(got) == len(texts)
    assert all((r.n_removed > 0) == (r.text != texts[r.doc_id - 1]) for r in got)


def test_documents_table(spark, tables_small):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{tables_small}/documents.parquet").collect()}
    texts = {i: t for i, t in texts.items() if i < 60}
    docs = spark.read.parquet(f"{tables_small}/documents.parquet").where("doc_id < 60")
    assert {r.doc_id: r.text for r in drop_repeated_lines(docs).collect()} == without_repeats(texts)
    assert run_line_dedup(spark, tables_small).count() == 200


def test_missing_ids_repeated_rows_and_no_rows(spark):
    docs = documents(spark, ["a\nb", "b\nc"])
    nameless = docs.limit(1).selectExpr("cast(null as long) doc_id", "text", "lang", "source", "n_chars")
    got = drop_repeated_lines(docs.union(docs).union(nameless)).collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == [
        (0, "a\nb"), (1, "a\nb"), (1, "a\nb"), (2, "c"), (2, "c")]
    assert drop_repeated_lines(documents(spark, [])).count() == 0


def test_finding_lines_to_compare_shuffles_no_text(spark, monkeypatch):
    plans = {}

    def noted(rows, name):
        plans[name] = rows._jdf.queryExecution().executedPlan().toString()
        return stored(rows, name)

    monkeypatch.setattr(line_dedup, "stored", noted)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        line = "one two three four five six seven eight"
        got = drop_repeated_lines(documents(spark, [line, f"{line} nine", "ten"])).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r.doc_id: r.text for r in got} == {1: line, 2: "", 3: "ten"}
    assert "Exchange" not in plans["line_variants"] and "Exchange" not in plans["meeting_variants"]
