"""Post parsing, arg-max and mode tie rules, canonical JSON and approximate counters."""

from __future__ import annotations

import io
import zipfile
import json
import random
from collections import Counter


from quarry.operators.frequent import heavy_hitters
from quarry.plans import posts


def post(i, code=None, fav=1, user=1, text="hello world", place=True):
    # A made-up post for the test.
    doc = {"id": 1676018990226341888 + i, "created_at": "Tue Jul 04 13:22:01 +0000 2023",
           "text": text, "lang": "en",
           "user": {"id": user, "screen_name": f"u{user}", "favourites_count": fav},
           "place": ({"country_code": code, "attributes": {}} if place else None)}
    return json.dumps(doc)


def lines_df(spark, values, member="m_00:00"):
    rows = [(member, i + 1, v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "member string, line_no bigint, value string")


def test_lines_are_classified(spark):
    # Deliberately broken lines, made up for the test.
    values = ["", '{"id": 1', "[1, 2]", '{"id": 1} x', post(0), "  " + post(1) + " "]
    got = [r.status for r in posts.classify_lines(lines_df(spark, values)).orderBy("line_no")
           .collect()]
    assert got == ["empty", "bad", "bad", "bad", "ok", "ok"]


def test_ids_stay_exact_and_text_is_unescaped(spark):
    raw = post(5, text="café ❤")
    escaped = raw.replace("café", "caf\\u00e9")
    rows = posts.parse_posts(lines_df(spark, [raw, escaped])).collect()
    assert {r.id for r in rows} == {1676018990226341893}
    assert rows[0].text == rows[1].text == "café ❤"


def test_mode_prefers_the_code_seen_first_and_top_k_breaks_ties_by_code(spark):
    codes = ["BR", "US", "US", "BR", "", None]
    values = [post(i, c) for i, c in enumerate(codes)] + [post(9, place=False)]
    p = posts.parsed_posts(lines_df(spark, values))
    assert [tuple(r) for r in posts.most_frequent_country(p).collect()] == [("BR", 2)]
    top = [(r.rank, r.country_code) for r in posts.top_countries(p).collect()]
    assert top == [(1, "US"), (2, "BR")]


def test_top_favourites_keeps_the_earliest_of_equal_counts(spark):
    a = lines_df(spark, [post(1, fav=5), post(2, fav=9)], member="m_00:00")
    b = lines_df(spark, [post(3, fav=9), post(4, fav=None)], member="m_01:00")
    best = posts.top_favourites_post(posts.parsed_posts(a.unionByName(b))).collect()
    assert [(r.member, r.line_no, r.favourites_count) for r in best] == [("m_00:00", 2, 9)]


def test_canonical_json_sorts_keys_and_keeps_the_value(spark):
    raw = '{"b": 1, "a": {"z": null, "c": [], "d": {}}, "id": 1676018990226341888}'
    row = posts.canonical_json(lines_df(spark, [raw])).collect()[0]
    assert json.loads(row.canonical) == json.loads(raw)
    assert row.canonical.index('"a"') < row.canonical.index('"b"') < row.canonical.index('"id"')
    assert row.canonical.index('"c"') < row.canonical.index('"d"') < row.canonical.index('"z"')


def test_word_frequencies_drop_stop_words(spark):
    values = [post(1, text="The cat's hat, the CAT!"), post(2, text="a cat x")]
    rows = posts.post_word_frequencies(posts.parsed_posts(lines_df(spark, values))).collect()
    assert [(r.word, r.n, r.weight) for r in rows] == [("cat", 2, 1.0), ("cat's", 1, 0.5),
                                                        ("hat", 1, 0.5)]


def test_term_search_ignores_case(spark):
    p = posts.parsed_posts(lines_df(spark, [post(1, text="I LOVE it"), post(2, text="lovely"),
                                            post(3, text="no")]))
    assert posts.posts_mentioning_term(p, "Love").collect()[0].n_posts == 2


def test_heavy_hitters_match_exact_counts_within_the_bound(spark):
    rng = random.Random(7)
    # Made-up skewed values: one holds about a third of all rows.
    values = ["hot"] * 3000 + [f"w{rng.randint(0, 400)}" for _ in range(6000)]
    rng.shuffle(values)
    df = spark.createDataFrame([(v,) for v in values], "w string").repartition(6)
    exact = Counter(values)
    n = len(values)
    got = {r.w: r.n_est for r in heavy_hitters(df, "w", k=5, eps=0.001).collect()}
    assert "hot" in got
    for w, est in got.items():
        assert exact[w] - 0.001 * n <= est <= exact[w]
    for w, c in exact.items():
        if c > n / 5:
            assert w in got


def test_distinct_posters_exact_when_small(spark):
    values = [post(i, "AA", user=i % 40) for i in range(200)]
    values += [post(1000 + i, "BB", user=i) for i in range(3000)]
    p = posts.parsed_posts(lines_df(spark, values))
    got = {r.country_code: r.n_users_est for r in posts.approx_distinct_posters(p).collect()}
    assert got["AA"] == 40.0
    assert abs(got["BB"] - 3000) <= 0.15 * 3000


def test_one_pass_write_splits_posts_and_quarantine(spark):
    import tempfile

    path = tempfile.mkdtemp(prefix="quarry-test-") + "/parsed"
    # Deliberately broken lines, made up for the test.
    values = ["", '{"id": 1', post(1, "US"), "[1]", post(2, "BR")]
    posts.write_parsed(lines_df(spark, values), path)
    table = spark.read.parquet(path)
    ok = sorted(r.line_no for r in table.where("status = 'ok'").collect())
    bad = sorted((r.line_no, r.value) for r in table.where("status = 'bad'").collect())
    assert ok == [3, 5] and bad == [(2, '{"id": 1'), (4, "[1]")]


def test_commonest_country_in_archives(spark):
    def archive(**members):
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as z:
            for name, codes in members.items():
                z.writestr(name, "\n".join(c and json.dumps({"place": {"country_code": c}}) for c in codes))
        return buffer.getvalue()

    # Made-up archives; FR and US are equally common, and FR is in the earlier member.
    table = spark.createDataFrame([(2, archive(a=["US"])), (1, archive(b=["US"], a=["", "FR", "FR"]))],
                                  "archive_id long, content binary")
    assert tuple(posts.archive_most_frequent_country(table).first()) == ("FR", 2, 1, "a", 2)


def test_the_last_value_of_a_repeated_key_counts(spark):
    raw = '{"id": 1, "user": {"id": 5, "id": 6}, "text": "a", "id": 1676018990226341893}'
    lines = lines_df(spark, [raw, '{"id": 1, "id": '])
    assert [(r.id, r.user_id, r.text) for r in posts.parse_posts(lines).collect()] == [(1676018990226341893, 6, "a")]
    assert [r.status for r in posts.classify_lines(lines).orderBy("line_no").collect()] == ["ok", "bad"]
    assert json.loads(posts.canonical_json(lines).collect()[0].canonical) == json.loads(raw)


def test_media_of_posts_with_missing_parts(spark, tmp_path):
    # Made-up posts, one a line, with an empty line between them.
    rows = ['{"id": 1676018990226341893, "entities": {"media": [{"id": 7, "type": "photo", "indices": [3, 9]}, {}]}}',
            "", '{"id": 2, "entities": {"media": []}}', '{"id": 3, "entities": {}}', '{"id": 4}',
            '{"id": 5, "entities": {"media": null}, "quoted_status": {"entities": {"media": [{"id": 1}]}}}']
    (tmp_path / "posts.json").write_text("\n".join(rows), encoding="utf-8")
    got = posts.import_media(spark, str(tmp_path)).collect()
    assert sorted(map(tuple, got), key=str) == [
        (1676018990226341893, 1, 7, "photo", 3, 9), (1676018990226341893, 2, None, None, None, None)]
