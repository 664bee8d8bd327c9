"""Text cleaning, labels, profiles, TF-IDF, the repeatable split and the classifier."""

from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from quarry.functions.text import clean_text, stop_words_with_fragments
from quarry.operators.ml import (
    assign_split, classification_report, term_counts_in_row, tf_idf, tokenize, vocabulary)
from quarry.operators.profile import nan_profile
from quarry.plans import sentiment

LABELLED = "target int, id bigint, date string, flag string, user string, text string"


def cleaned(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    return [r[0] for r in df.select(clean_text("t")).collect()]


def test_cleaning_examples(spark):
    # Made-up posts with a mention and a link.
    assert cleaned(spark, ["@ann Great day! http://x.example/a", "thanks @ann", "Café time",
                           None, "good good the day", "didn't   do it...ok"]) == [
        "great day", "thanks ann", "caf time", "", "good good day", "ok"]


def test_stop_list_adds_apostrophe_fragments():
    words = stop_words_with_fragments()
    assert {"didn", "t", "ll", "m"} <= set(words) and len(words) == len(set(words))


def test_empty_text_gives_one_empty_token(spark):
    df = spark.createDataFrame([("",), ("a b",)], "t string")
    assert [r[0] for r in df.select(tokenize("t")).collect()] == [[""], ["a", "b"]]


def test_labels_and_repeats(spark):
    rows = [(0, 1, "d", "f", "u", "x"), (2, 2, "d", "f", "u", "y"), (4, 3, "d", "f", "u", "z"),
            (None, 4, "d", "f", "u", None), (None, 4, "d", "f", "u", None),
            (4, 3, "d", "f", "u2", "z")]
    df = spark.createDataFrame(rows, LABELLED)
    counts = sentiment.row_counts(df).collect()[0]
    assert (counts.n_rows, counts.n_distinct_rows, counts.n_columns) == (6, 5, 6)
    labels = sorted((r.id, r.label) for r in sentiment.prepared(df).collect())
    assert labels == [(1, 0.0), (2, 0.0), (3, 1.0), (3, 1.0), (4, 0.0)]


def test_nan_profile(spark):
    df = spark.createDataFrame([(1.0, "nan"), (float("nan"), " NaN "), (None, None),
                                (2.0, "banana")], "x double, s string")
    assert tuple(nan_profile(df).collect()[0]) == (1, 2)
    assert tuple(nan_profile(df, include_null=True).collect()[0]) == (2, 3)


def test_split_depends_only_on_row_values(spark):
    rows = [(i % 2 * 4, i, "d", "f", f"u{i}", f"text {i}") for i in range(4000)]
    df = spark.createDataFrame(rows, LABELLED)
    cols = ["target", "id", "date", "flag", "user", "text"]
    a = {r.id: r.split for r in assign_split(df, cols).collect()}
    b = {r.id: r.split for r in assign_split(df.repartition(7), cols).collect()}
    assert a == b and set(a.values()) == {"train", "test"}
    share = sum(v == "test" for v in a.values()) / len(a)
    assert abs(share - 0.3) < 0.03
    other = {r.id: r.split for r in assign_split(df, cols, seed=7).collect()}
    assert other != a


def test_tfidf_matches_a_direct_computation(spark):
    docs = [["a", "b", "a"], ["b", "c"], [""], ["a"]]
    df = spark.createDataFrame([(i, d) for i, d in enumerate(docs)], "id long, tokens array<string>")
    got = {(r.id, r.term): (r.tf, r.tfidf) for r in tf_idf(df, "tokens", ["id"]).collect()}
    n = len(docs)
    dfreq = Counter(t for d in docs for t in set(d))
    for i, d in enumerate(docs):
        for t, tf in Counter(d).items():
            assert got[(i, t)][0] == tf
            assert got[(i, t)][1] == pytest.approx(tf * math.log((n + 1) / (dfreq[t] + 1)))
    assert len(got) == sum(len(set(d)) for d in docs)


def test_bigrams_stay_within_rows(spark):
    df = spark.createDataFrame([(1.0, ["a", "b", "c"]), (1.0, ["d"]), (0.0, [])],
                               "label double, tokens array<string>")
    rows = sentiment.top_bigrams_by_label(df).collect()
    assert sorted((r.bigram, r.n, r.rank) for r in rows) == [("a b", 1, 1), ("b c", 1, 2)]


def test_report_from_rule_based_predictions(spark):
    # 3 true positives, 1 false negative, 1 false positive, 5 true negatives.
    pairs = [(1.0, 1.0)] * 3 + [(1.0, 0.0)] + [(0.0, 1.0)] + [(0.0, 0.0)] * 5
    pred = spark.createDataFrame(pairs, "label double, prediction double")
    rep = {r.row_name: r for r in classification_report(pred).collect()}
    assert rep["1.0"].precision == pytest.approx(0.75) and rep["1.0"].recall == pytest.approx(0.75)
    assert rep["0.0"].precision == pytest.approx(5 / 6) and rep["0.0"].support == 6
    assert rep["accuracy"].f1 == pytest.approx(0.8) and rep["accuracy"].precision is None
    assert rep["macro avg"].recall == pytest.approx((0.75 + 5 / 6) / 2)
    assert rep["weighted avg"].support == 10


def test_classifier_learns_separable_text(spark):
    rng = random.Random(3)
    good, bad = ["great", "love", "happy", "nice"], ["awful", "hate", "sad", "bad"]
    filler = ["the", "day", "movie", "food", "time"]
    rows = []
    for i in range(600):
        positive = i % 2 == 0
        words = rng.sample(good if positive else bad, 2) + rng.sample(filler, 3)
        rows.append((4 if positive else 0, i, "d", "NO_QUERY", f"u{i}", " ".join(words)))
    prepared = sentiment.prepared(spark.createDataFrame(rows, LABELLED))
    model = sentiment.train_model(prepared)
    pred = sentiment.test_predictions(prepared, model)
    acc = pred.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).collect()[0][0]
    assert acc > 0.95
    p = pred.collect()
    assert all(abs(r.p0 + r.p1 - 1) < 1e-9 and (r.prediction == (1.0 if r.p1 > 0.5 else 0.0))
               for r in p)


def test_stemmed_text_keeps_order_repeats_and_empty_texts(spark):
    rows = spark.createDataFrame([(1, 4, 1.0, "cried happy cried"), (2, 0, 0.0, "")],
                                 "id long, target int, label double, text_cleaned string")
    got = {r.id: r.text_cleaned for r in sentiment.stemmed_text(rows).collect()}
    assert got == {1: "cri happi cri", 2: ""}


def test_weights_without_test_rows(spark):
    rows = spark.createDataFrame(
        [(1, 4, 1.0, "train", ["good", "day"]), (2, 0, 0.0, "train", ["day"]), (3, 0, 0.0, "test", ["day", "rain"])],
        "id long, target int, label double, split string, tokens array<string>")
    got = {(r.id, r.term): (r.tfidf, r.tfidf_train)
           for r in sentiment.weights_with_and_without_test_rows(rows).collect()}
    assert len(got) == 5
    assert got[1, "good"] == pytest.approx((math.log(4 / 2), math.log(3 / 2)))
    assert got[3, "day"] == pytest.approx((0, 0))
    assert got[3, "rain"][1] is None


def test_saved_model_scores_like_the_fitted_one(spark):
    import tempfile

    rng = random.Random(5)
    rows = []
    for i in range(300):
        positive = i % 2 == 0
        # Made-up short posts for the test.
        words = rng.sample(["great", "love", "nice"] if positive else ["awful", "hate", "bad"], 2)
        rows.append((4 if positive else 0, i, "d", "NO_QUERY", f"u{i}", " ".join(words + ["day"])))
    labelled = spark.createDataFrame(rows, LABELLED)
    path = tempfile.mkdtemp(prefix="quarry-test-") + "/model"
    model = sentiment.train_model(sentiment.prepared(labelled), model_dir=path)
    again = sentiment.load_model(path)
    a = {r.id: (r.prediction, r.p1) for r in sentiment.score_texts(model, labelled).collect()}
    b = {r.id: (r.prediction, r.p1) for r in sentiment.score_texts(again, labelled).collect()}
    assert a == b and len(a) == 300


def test_term_counts_of_one_row(spark):
    rows = [["b", "a", "b", "", "b"], ["a"], [], None]
    df = spark.createDataFrame([(i, r) for i, r in enumerate(rows)], "i int, t array<string>")
    got = {r.i: r.c and [tuple(x) for x in r.c] for r in df.select("i", term_counts_in_row("t").alias("c")).collect()}
    assert got[0] == [("", 1), ("a", 1), ("b", 3)] and got[1] == [("a", 1)]
    assert not got[2] and not got[3]


def test_vocabulary_breaks_ties_by_term(spark):
    df = spark.createDataFrame([(["d", "c", "b"],), (["a", "b"],)], "tokens array<string>").repartition(2)
    assert vocabulary(df, size=3) == ["b", "a", "c"]
