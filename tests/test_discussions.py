"""Author sessions and quote threads on made-up posts."""

from __future__ import annotations

import random

from quarry.plans import discussions, posts

SCHEMA = "member string, line_no long, id long, quoted_id long, user_id long, created_at string"


def walk(links: dict[int, int], start: int) -> tuple[int | None, int | None]:
    at, n, seen = start, 0, set()
    while at in links:
        if at in seen:
            return None, None
        seen.add(at)
        at, n = links[at], n + 1
    return at, n


def test_threads_match_a_walk_along_each_chain(spark):
    rng = random.Random(5)
    links = {i: i - 1 for i in range(1, 100)}  # one long chain
    links |= {i: rng.choice([5, 50, 1000, i - 3]) for i in range(200, 400)}
    links |= {500: 501, 501: 502, 502: 500, 503: 500, 504: 504, 505: 503}  # circles and ways into them
    rows = [("m", i, post, quoted, 1, None) for i, (post, quoted) in enumerate(links.items())]
    rows += [("m", 9999, 1, 77, 1, None), ("m", 9998, None, 5, 1, None), ("a", 0, 600, None, 1, None),
             ("b", 0, 600, 5, 1, None), ("a", 1, 601, 600, 1, None)]
    links |= {601: 600}
    got = discussions.quote_threads(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {r.id: (r.root_id, r.n_links) for r in got} == {i: walk(links, i) for i in links}


def test_threads_of_the_archive(spark, tables_small):
    archive = discussions.load_posts(spark, tables_small)
    links = {}
    for r in posts.parse_posts(archive.select("member", "line_no", "value")).orderBy("member", "line_no").collect():
        if r.id is not None:
            links.setdefault(r.id, r.quoted_id)
    links = {i: q for i, q in links.items() if q is not None}
    got = discussions.quote_threads(archive).collect()
    assert len(got) == len(links) > 0
    assert {r.id: (r.root_id, r.n_links) for r in got} == {i: walk(links, i) for i in links}


def test_sessions_end_after_a_longer_pause_and_run_across_hours(spark):
    def at(hour, minute, second=0):
        return f"Tue Jul 04 {hour:02}:{minute:02}:{second:02} +0000 2023"

    rows = [(1, at(9, 50)), (2, at(10, 20)), (2, at(10, 20)), (3, at(10, 50, 1)), (4, at(11, 5)), (5, at(23, 59)),
            (6, None), (7, "soon"), (None, at(10, 0))]
    df = spark.createDataFrame([("m", i, post, None, 8, t) for i, (post, t) in enumerate(rows)], SCHEMA)
    got = discussions.author_sessions(df).orderBy("first_at").collect()
    assert [(f"{r.first_at:%H:%M:%S}", f"{r.last_at:%H:%M:%S}", r.n_posts) for r in got] == [
        ("09:50:00", "10:20:00", 2), ("10:50:01", "11:05:00", 2), ("23:59:00", "23:59:00", 1)]
