"""How posts hang together: the sessions and countries of their authors, and threads of quotes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.plans.posts import PARSED_POSTS_SQL, counted_countries, creation_time, load_posts
from quarry.sources.tables import stored


def author_sessions(posts: DataFrame, pause_minutes: int = 30) -> DataFrame:
    """user_id, first_at, last_at and n_posts of every session: posts of one author without a
    pause of more than ``pause_minutes`` between them.

    Sessions are first found within each author's hour, then joined across hours. So an author
    with very many posts spreads over many tasks, and only one row per hour and session meets
    in the task that holds all of them. A post delivered twice counts once; posts without an
    id, an author or a valid time are left out.
    """
    def begins(time: str, previous: str, window):
        """The time that opened the run which each row belongs to."""
        pause = F.col(time).cast("double") - F.lag(previous).over(window).cast("double")
        return F.when(pause.isNull() | (pause > 60 * pause_minutes), F.col(time))

    rows = posts.select("user_id", "id", creation_time().alias("at")).dropna().distinct()
    rows = rows.withColumn("hour", F.date_trunc("hour", "at"))
    hourly = Window.partitionBy("user_id", "hour").orderBy("at")
    placed = stored(rows.withColumn("opened", begins("at", "at", hourly)).withColumn(
        "opened", F.last("opened", ignorenulls=True).over(hourly)), "author_sessions")
    overall = Window.partitionBy("user_id").orderBy("opened")
    runs = (placed.groupBy("user_id", "hour", "opened").agg(F.max("at").alias("closed"))
            .withColumn("first_at", begins("opened", "closed", overall))
            .withColumn("first_at", F.last("first_at", ignorenulls=True).over(overall)).drop("closed"))
    return placed.join(runs, ["user_id", "hour", "opened"]).groupBy("user_id", "first_at").agg(
        F.max("at").alias("last_at"), F.count_distinct("id").alias("n_posts"))


def quote_threads(posts: DataFrame) -> DataFrame:
    """For every post that quotes another: the post that its chain of quotes leads back to.

    ``n_links`` quotes lie between them. If several lines have the same id, the first one in
    archive order counts. Chains that run in a circle have no root. Every round doubles the
    distance that each post has looked ahead, so the number of rounds grows with the logarithm
    of the longest chain. A round in which nobody finds a root leaves only circles.
    """
    quoted = F.min(F.struct("member", "line_no", "quoted_id"))["quoted_id"]
    state = stored(posts.where("id is not null").groupBy("id").agg(quoted.alias("ahead"))
                   .where("ahead is not null").select("id", "ahead", F.lit(1).cast("long").alias("n_links"),
                                                      F.lit(True).alias("open")), "quote_threads")
    left, before = state.count(), None
    while left and left != before:
        further = state.select(F.col("id").alias("ahead"), F.col("ahead").alias("next"),
                               F.col("n_links").alias("more"), F.col("open").alias("still"))
        moved = state.where("open").join(further, "ahead", "left").select(
            "id", F.coalesce("next", "ahead").alias("ahead"),
            (F.col("n_links") + F.coalesce("more", F.lit(0))).alias("n_links"),
            F.coalesce("still", F.lit(False)).alias("open"))
        state = stored(state.where("not open").union(moved), "quote_threads")
        left, before = state.where("open").count(), left
    found = ~F.col("open")
    return state.select("id", F.when(found, F.col("ahead")).alias("root_id"),
                        F.when(found, F.col("n_links").cast("int")).alias("n_links"))


def shared_authors(posts: DataFrame) -> DataFrame:
    """For each pair of country codes: the authors who posted from both, and their share of all
    who posted from either. Pairs that share nobody have no row.

    Posts are first reduced to one row per author and country. An author's countries are then
    paired, and there are no more of them than country codes.
    """
    places = stored(counted_countries(posts).where("user_id is not null").select("user_id", "country_code").distinct(),
                    "author_countries")
    codes = places.groupBy("user_id").agg(F.array_sort(F.collect_set("country_code")).alias("codes")).where(
        F.size("codes") > 1)
    later = F.filter("codes", lambda code: code > F.col("country_a"))
    shared = (codes.select("codes", F.explode("codes").alias("country_a"))
              .select("country_a", F.explode(later).alias("country_b"))
              .groupBy("country_a", "country_b").agg(F.count("*").alias("n_authors")))
    sizes = places.groupBy("country_code").agg(F.count("*").alias("n"))
    for side in "ab":
        shared = shared.join(sizes.select(F.col("country_code").alias(f"country_{side}"), F.col("n").alias(f"n_{side}")),
                             f"country_{side}")
    return shared.select("country_a", "country_b", "n_authors",
                         (F.col("n_authors") / (F.col("n_a") + F.col("n_b") - F.col("n_authors"))).alias("share"))


def run_shared_authors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return shared_authors(load_posts(spark, tables_dir))


def run_author_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return author_sessions(load_posts(spark, tables_dir))


def run_quote_threads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quote_threads(load_posts(spark, tables_dir))


AUTHOR_SESSIONS_SQL = f"""
WITH timed AS (
  SELECT DISTINCT user_id, id, try_strptime(created_at, '%a %b %d %H:%M:%S %z %Y') AS moment
  FROM ({PARSED_POSTS_SQL}) WHERE id IS NOT NULL AND user_id IS NOT NULL),
marked AS (
  SELECT *, moment - lag(moment) OVER (PARTITION BY user_id ORDER BY moment) > INTERVAL 30 MINUTE AS opens
  FROM timed WHERE moment IS NOT NULL),
numbered AS (
  SELECT *, SUM(CAST(COALESCE(opens, TRUE) AS INTEGER)) OVER (
    PARTITION BY user_id ORDER BY moment RANGE UNBOUNDED PRECEDING) AS session FROM marked)
SELECT user_id, timezone('UTC', MIN(moment)) AS first_at, timezone('UTC', MAX(moment)) AS last_at,
       COUNT(DISTINCT id) AS n_posts
FROM numbered GROUP BY user_id, session
"""

SHARED_AUTHORS_SQL = f"""
WITH places AS (SELECT DISTINCT user_id, country_code AS code FROM ({PARSED_POSTS_SQL})
                WHERE user_id IS NOT NULL AND country_code <> ''),
sizes AS (SELECT code, COUNT(*) AS n FROM places GROUP BY code),
shared AS (SELECT a.code AS country_a, b.code AS country_b, COUNT(*) AS n_authors
           FROM places a JOIN places b ON a.user_id = b.user_id AND a.code < b.code GROUP BY ALL)
SELECT s.*, n_authors / (a.n + b.n - n_authors) AS share
FROM shared s JOIN sizes a ON a.code = country_a JOIN sizes b ON b.code = country_b
"""
