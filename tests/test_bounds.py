"""Approximate, model and sampling jobs checked against exact answers on the real tables."""

from __future__ import annotations

import os
from collections import Counter

import pytest
from pyspark.sql import functions as F

from helpers import DATA_DIR, duck_over
from quarry.plans import posts, sentiment, weather


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approximate_post_counts_meet_their_bounds(spark, folder):
    tables_dir = os.path.join(DATA_DIR, folder)
    con = duck_over(tables_dir)
    exact = dict(con.execute(posts.COUNTRY_COUNTS_SQL).fetchall())
    n = sum(exact.values())
    got = {r.country_code: r.n_posts_est
           for r in posts.run_approx_top_countries(spark, tables_dir).collect()}
    assert len(got) <= 5
    for code, c in exact.items():
        if c > n / 5:
            assert code in got
    for code, est in got.items():
        assert exact[code] - 0.001 * n <= est <= exact[code] + 0.001 * n
    distinct = dict(con.execute(posts.DISTINCT_POSTERS_BY_COUNTRY_SQL).fetchall())
    est = {r.country_code: r.n_users_est
           for r in posts.run_approx_distinct_posters_by_country(spark, tables_dir).collect()}
    assert est.keys() == distinct.keys()
    for code, d in distinct.items():
        assert est[code] == d if d < 100 else abs(est[code] - d) <= 0.15 * d


def test_approximate_words_meet_their_bounds(spark):
    tables_dir = os.path.join(DATA_DIR, "sf0.01")
    words = Counter(r.word for r in posts.post_words(posts.load_posts(spark, tables_dir))
                    .collect())
    w = sum(words.values())
    got = {r.word: r.n_est for r in posts.run_approx_top_post_words(spark, tables_dir).collect()}
    for word, c in words.items():
        if c > w / 200:
            assert word in got
    for word, est in got.items():
        assert abs(est - words[word]) <= 0.001 * w


def test_median_rank_is_within_bounds(spark):
    tables_dir = os.path.join(DATA_DIR, "sf0.01")
    readings = weather.load_readings(spark, tables_dir)
    stations = weather.load_stations(spark, tables_dir)
    catalog = weather.us_stations(stations).select("usaf", F.col("state").alias("STATE"))
    temps = {}
    for r in readings.join(catalog, "usaf").collect():
        temps.setdefault((r.STATE, r.month), []).append(float(r.temp))
    for r in weather.state_month_median_temp(readings, stations).collect():
        values = sorted(temps[(r.STATE, r.MONTH)])
        n = len(values)
        assert r.n_readings == n
        ranks = [i + 1 for i, v in enumerate(values) if v == r.MEDIAN_TEMP]
        assert ranks and min(abs(k - n / 2) for k in ranks) <= max(1, 0.01 * n)


def test_classifier_reaches_the_accuracy_floor(spark):
    tables_dir = os.path.join(DATA_DIR, "sf0.01")
    report = {r.row_name: r for r in sentiment.run_model_train(spark, tables_dir).collect()}
    assert report["accuracy"].f1 >= 0.75
    assert report["0.0"].support + report["1.0"].support == report["accuracy"].support
    leaky = {r.row_name: r for r in
             sentiment.run_model_features_fitted_on_all_rows(spark, tables_dir).collect()}
    assert leaky["accuracy"].f1 >= 0.75
    pred = sentiment.run_predictions(spark, tables_dir)
    bad = pred.where((F.abs(F.col("p0") + F.col("p1") - 1) > 1e-9)
                     | (F.abs(F.col("p1") - 1 / (1 + F.exp(-F.col("margin")))) > 1e-9)
                     | (F.col("prediction") != F.when(F.col("p1") > 0.5, 1.0).otherwise(0.0)))
    assert bad.count() == 0


def test_split_shares_per_label(spark):
    tables_dir = os.path.join(DATA_DIR, "sf0.1")
    rows = sentiment.run_split(spark, tables_dir)
    assert rows.count() >= 10_000
    shares = rows.groupBy("label").agg(F.avg((F.col("split") == "test").cast("double"))).collect()
    assert all(abs(s[1] - 0.3) <= 0.01 for s in shares)
    balance = {r.label: r.n for r in sentiment.run_class_balance(spark, tables_dir).collect()}
    train = {r.label: r.n for r in sentiment.run_train_label_counts(spark, tables_dir).collect()}
    for label, n in balance.items():
        assert abs(train[label] - 0.7 * n) <= 0.01 * n


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_canonical_json_round_trips_every_line(spark, folder):
    import json

    tables_dir = os.path.join(DATA_DIR, folder)
    raw = {(r.member, r.line_no): r.value for r in posts.load_lines(spark, tables_dir).collect()}
    rows = posts.run_post_json_canonical(spark, tables_dir).collect()
    accepted = 0
    for r in rows:
        assert json.loads(r.canonical) == json.loads(raw[(r.member, r.line_no)])
        keys = [k for k in json.loads(r.canonical)]
        assert keys == sorted(keys)
        accepted += 1
    parsed = duck_over(tables_dir).execute(
        f"SELECT COUNT(*) FROM ({posts.PARSED_POSTS_SQL})").fetchall()[0][0]
    assert accepted == parsed


def test_shuffled_export_holds_every_row_once(spark):
    from quarry.plans import synthetic
    from quarry.sources.tables import fresh_path

    tables_dir = os.path.join(DATA_DIR, "sf0.001")
    folder = fresh_path(spark, "shuffled_courses")
    out = synthetic.run_shuffle_courses(spark, tables_dir, seed=5, out_dir=folder).collect()
    original = spark.read.parquet(os.path.join(tables_dir, "course_grades.parquet")).collect()
    assert sorted(r.position for r in out) == list(range(1, len(original) + 1))
    assert sorted(tuple(r)[1:] for r in out) == sorted(tuple(r) for r in original)
    files = [f for f in os.listdir(folder) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(folder, files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0].startswith("position,") and [int(x.split(",")[0]) for x in lines[1:]] == \
        list(range(1, len(original) + 1))
