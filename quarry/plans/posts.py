"""Post archive jobs: parse hourly JSON lines, pick the top record, count countries and
words, and rewrite posts as canonical JSON.

Lines are ``(member, line_no, value)``; archive order is member, then line_no.
Each line is parsed once into Spark's semi-structured ``variant`` value, and fields
are read from it by path, so 64-bit ids stay exact and any field layout parses.
Every count is a grouped aggregate with map-side combining; hot country codes or
words are reduced inside each task before any exchange. Arg-max and top-k steps
keep only k rows per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.functions.text import ENGLISH_STOP_WORDS
from quarry.operators.frequent import heavy_hitters, top_k_frequent
from quarry.sources.archive import zip_member_lines
from quarry.sources.files import read_json_lines
from quarry.sources.sinks import write_text_lines
from quarry.sources.tables import fresh_path, read_table

ARCHIVE_ORDER = ["member", "line_no"]

# A word: a letter, digit or underscore followed by one or more letters, digits,
# underscores or apostrophes (Unicode letters and decimal digits included).
WORD_PATTERN = r"[\p{L}\p{Nd}_][\p{L}\p{Nd}_']+"

END_MARK = "end of line"

# created_at looks like 'Tue Jul 04 13:22:01 +0000 2023'; the weekday is skipped.
CREATED_AT_FORMAT = "MMM dd HH:mm:ss Z yyyy"

POST_COLUMNS = ["member", "line_no", "id", "created_at", "lang", "text", "user_id",
                "screen_name", "favourites_count", "country_code", "quoted_id"]


def _field(v: Column, path: str, type_: str) -> Column:
    return F.try_variant_get(v, path, type_)


def accept_repeated_keys(spark: SparkSession) -> None:
    """Let this session parse JSON objects in which a key occurs twice; the last value counts,
    as in most JSON readers. Otherwise Spark's parser rejects the whole text."""
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", True)


def _whole_object(v: Column) -> Column:
    """Non-empty text that opens with '{' and closes with '}' apart from white space."""
    return (v != "") & v.rlike(r"^\s*\{") & v.rlike(r"\}\s*$")


def _only_value(v: Column) -> Column:
    """Array of the JSON value that makes up the whole text, or of null.

    The parser ignores what follows a complete value, so the text is read as the first
    element of a list of two that ends in a mark: anything else in the text moves the mark.
    """
    listed = F.try_parse_json(F.concat(F.lit("["), v, F.lit(f',"{END_MARK}"]')))
    return F.transform(F.array(listed), lambda x: F.when(
        (F.size(_field(x, "$", "array<variant>")) == 2) & (_field(x, "$[1]", "string") == END_MARK),
        _field(x, "$[0]", "variant")))


def classify_lines(lines: DataFrame) -> DataFrame:
    """Adds ``status``: 'empty', 'ok' (exactly one complete JSON object) or 'bad'."""
    accept_repeated_keys(lines.sparkSession)
    v = F.col("value")
    ok = _whole_object(v) & _only_value(v)[0].isNotNull()
    return lines.withColumn(
        "status", F.when(v == "", "empty").when(ok, "ok").otherwise("bad"))


def _post_fields(d: Column) -> Column:
    return F.struct(
        _field(d, "$.id", "bigint").alias("id"),
        _field(d, "$.created_at", "string").alias("created_at"),
        _field(d, "$.lang", "string").alias("lang"),
        _field(d, "$.text", "string").alias("text"),
        _field(d, "$.user.id", "bigint").alias("user_id"),
        _field(d, "$.user.screen_name", "string").alias("screen_name"),
        _field(d, "$.user.favourites_count", "bigint").alias("favourites_count"),
        _field(d, "$.place.country_code", "string").alias("country_code"),
        _field(d, "$.quoted_status.id", "bigint").alias("quoted_id"),
        d.alias("doc"))


def parsed_posts(lines: DataFrame) -> DataFrame:
    """Post records of the lines holding one complete JSON object, keeping the raw
    ``value`` and the parsed ``doc``.

    Each line becomes an array of zero or one parsed posts that is exploded, so the
    JSON is parsed once per line; as a filter plus projection, Catalyst would copy
    the parse into every predicate that later steps push down. If an object repeats a key, its
    last value counts.
    """
    accept_repeated_keys(lines.sparkSession)
    v = F.col("value")
    one = F.filter(F.transform(_only_value(v), _post_fields),
                   lambda p: p["doc"].isNotNull())
    return (lines.select("member", "line_no", "value",
                         F.explode(F.when(_whole_object(v), one)).alias("p"))
            .select("member", "line_no", "p.*", "value"))


def parse_posts(lines: DataFrame) -> DataFrame:
    """Typed post records; empty lines give nothing and unparsable lines are left out."""
    return parsed_posts(lines).select(*POST_COLUMNS)


def classified_lines(lines: DataFrame) -> DataFrame:
    """Every non-empty line once, with ``status`` 'ok' (post fields filled) or 'bad'
    (fields null), parsing each line once."""
    accept_repeated_keys(lines.sparkSession)
    v = F.col("value")

    def with_status(d: Column) -> Column:
        ok = _whole_object(v) & d.isNotNull()
        fields = _post_fields(d)
        return F.struct(*[F.when(ok, fields[c]).alias(c) for c in POST_COLUMNS[2:]],
                        F.when(ok, "ok").otherwise("bad").alias("status"))

    one = F.transform(_only_value(v), with_status)
    return (lines.where(v != "")
            .select("member", "line_no", "value", F.explode(one).alias("p"))
            .select("member", "line_no", "p.*", "value"))


def write_parsed(lines: DataFrame, path: str) -> None:
    """Replace ``path`` with the parsed lines in one pass, partitioned by status:
    ``status=ok`` holds the posts and ``status=bad`` the quarantined lines."""
    classified_lines(lines).write.mode("overwrite").partitionBy("status").parquet(path)


def quarantined_lines(lines: DataFrame) -> DataFrame:
    """Lines that are neither empty nor one complete JSON object, with their position."""
    return classify_lines(lines).where(F.col("status") == "bad").select(
        "member", "line_no", "value")


def creation_time(created_at: str = "created_at") -> Column:
    """The creation instant parsed from text such as 'Tue Jul 04 13:22:01 +0000 2023'."""
    return F.try_to_timestamp(F.substring(F.col(created_at), 5, 64), F.lit(CREATED_AT_FORMAT))


def counted_countries(posts: DataFrame) -> DataFrame:
    """Posts whose country code is present and non-empty (compared exactly)."""
    return posts.where(F.col("country_code").isNotNull() & (F.col("country_code") != ""))


def top_favourites_post(posts: DataFrame) -> DataFrame:
    """The post whose author has the largest favourites count; the first in archive
    order wins among equal counts. Returns member, line_no, id, favourites_count, value."""
    return (posts.where(F.col("favourites_count").isNotNull())
            .orderBy(F.desc("favourites_count"), *ARCHIVE_ORDER).limit(1)
            .select("member", "line_no", "id", "favourites_count", "value"))


def country_counts(posts: DataFrame) -> DataFrame:
    """Posts per country code, with the archive position of each code's first post."""
    return counted_countries(posts).groupBy("country_code").agg(
        F.count(F.lit(1)).alias("n_posts"),
        F.min(F.struct(*ARCHIVE_ORDER)).alias("first_seen"))


def most_frequent_country(posts: DataFrame) -> DataFrame:
    """The commonest country code and its count; the code seen first wins a tie."""
    return (country_counts(posts).orderBy(F.desc("n_posts"), "first_seen").limit(1)
            .select("country_code", "n_posts"))


def top_countries(posts: DataFrame, k: int = 5) -> DataFrame:
    """The k commonest country codes; equal counts are ordered by code, descending."""
    top = top_k_frequent(counted_countries(posts), "country_code", k, count_name="n_posts")
    return top.select("rank", "country_code", "n_posts")


def quoted_posts(posts: DataFrame) -> DataFrame:
    """Per quoted post: how many posts and authors quote it, and who wrote it.

    A post delivered twice counts once. The author comes from the first archive line that
    holds the quoted post itself, and is null if no line does. Each post is sent out under
    the id it quotes and under its own, so posts are parsed and exchanged once.
    """
    own = F.struct(*ARCHIVE_ORDER, "user_id")
    sides = posts.select(F.inline(F.array(
        F.struct(F.col("quoted_id"), F.col("id").alias("quote"), F.col("user_id").alias("quoter"),
                 F.lit(True).alias("quotes"), F.when(F.lit(False), own).alias("own")),
        F.struct(F.col("id").alias("quoted_id"), F.lit(None).cast("bigint").alias("quote"),
                 F.lit(None).cast("bigint").alias("quoter"), F.lit(False).alias("quotes"),
                 own.alias("own")))))
    return (sides.where(F.col("quoted_id").isNotNull()).groupBy("quoted_id")
            .agg(F.count_distinct("quote").alias("n_quotes"), F.count_distinct("quoter").alias("n_authors"),
                 F.min("own")["user_id"].alias("author_id"), F.bool_or("quotes").alias("quoted"))
            .where("quoted").drop("quoted"))


def archive_most_frequent_country(archives: DataFrame) -> DataFrame:
    """The commonest country code in ZIP archives ``(archive_id, content)`` and where its
    first post stands; among equal counts, the code seen first wins."""
    lines = zip_member_lines(archives).select(
        F.struct("archive_id", "member").alias("member"), "line_no", "value")
    top = country_counts(parsed_posts(lines)).orderBy(F.desc("n_posts"), "first_seen").limit(1)
    return top.select("country_code", "n_posts", "first_seen.member.archive_id",
                      "first_seen.member.member", "first_seen.line_no")


def country_count_lines(posts: DataFrame) -> DataFrame:
    """One text line per country code, written as ('US', 1234)."""
    counts = counted_countries(posts).groupBy("country_code").agg(F.count(F.lit(1)).alias("n"))
    return counts.select(
        F.concat(F.lit("('"), "country_code", F.lit("', "), F.col("n").cast("string"),
                 F.lit(")")).alias("line"))


def post_words(posts: DataFrame, stop_words: list[str] | None = None) -> DataFrame:
    """Lower-cased words of every post text, stop words removed; one row per occurrence."""
    stop = ENGLISH_STOP_WORDS if stop_words is None else stop_words
    words = posts.select(F.explode(F.regexp_extract_all("text", F.lit(WORD_PATTERN), 0))
                         .alias("w"))
    return words.select(F.lower("w").alias("word")).where(~F.col("word").isin(stop))


def post_word_frequencies(posts: DataFrame, k: int = 200,
                          stop_words: list[str] | None = None) -> DataFrame:
    """The k commonest words (ties by word ascending) with weights relative to the top word."""
    top = top_k_frequent(post_words(posts, stop_words), "word", k, ascending_value=True)
    return top.select("word", "n",
                      (F.col("n") / F.max("n").over(Window.partitionBy())).alias("weight"))


def posts_mentioning_term(posts: DataFrame, term: str = "love") -> DataFrame:
    """Number of posts whose lower-cased text contains the lower-cased term."""
    hit = F.lower("text").contains(F.lower(F.lit(term)))
    return posts.agg(F.count_if(hit).alias("n_posts")).select(
        F.lit(term).alias("term"), "n_posts")


def canonical_json(lines: DataFrame) -> DataFrame:
    """Each accepted line rewritten as JSON with object keys in ascending code-point order.

    A variant stores object fields sorted by key, so writing it back as JSON sorts
    the keys at every level while keeping nulls, empty objects and arrays, and exact
    64-bit integers.
    """
    return parsed_posts(lines).select("member", "line_no", F.to_json("doc").alias("canonical"))


def approx_top_countries(posts: DataFrame, k: int = 5, eps: float = 0.001) -> DataFrame:
    """Commonest country codes with approximate counts from bounded-size summaries."""
    return heavy_hitters(counted_countries(posts), "country_code", k, eps, "n_posts_est")


def approx_top_words(posts: DataFrame, k: int = 200, eps: float = 0.001,
                     stop_words: list[str] | None = None) -> DataFrame:
    """Commonest post words with approximate counts from bounded-size summaries."""
    return heavy_hitters(post_words(posts, stop_words), "word", k, eps, "n_est")


def approx_distinct_posters(posts: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Estimated distinct authors per country code.

    Uses HyperLogLog sketches (relative standard error about 1.6% with 2^12
    buckets). Below a few hundred distinct values the sketch keeps a plain list
    of hashed values, so small counts come out exact.
    """
    return counted_countries(posts).groupBy("country_code").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_config_k))
        .cast("double").alias("n_users_est"))


def import_media(spark: SparkSession, path: str) -> DataFrame:
    """Every photo or video attached to the posts of JSON files with one post a line.

    ``pos`` counts a post's attachments from 1; ``text_from`` and ``text_to`` say which part of
    the text shows the link. Only the declared fields are read; one that is missing is null.
    """
    posts = read_json_lines(spark, path, "id bigint, entities struct<media: array<"
                                         "struct<id: bigint, type: string, indices: array<int>>>>")
    media = posts.select(F.col("id").alias("post_id"), F.posexplode("entities.media").alias("place", "item"))
    return media.select("post_id", (F.col("place") + 1).alias("pos"), F.col("item.id").alias("media_id"),
                        "item.type", F.get("item.indices", F.lit(0)).alias("text_from"),
                        F.get("item.indices", F.lit(1)).alias("text_to"))


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def load_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "post_lines")


def load_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parsed_posts(load_lines(spark, tables_dir))


def run_parse_posts(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                    ) -> DataFrame:
    """Parse the archive once into a table whose ``status=bad`` folder quarantines the
    unparsable lines (with member and line_no), and return the posts."""
    out_dir = out_dir or fresh_path(spark, "posts", "parsed")
    write_parsed(load_lines(spark, tables_dir), out_dir)
    return spark.read.parquet(out_dir).where(F.col("status") == "ok").select(*POST_COLUMNS)


def quarantine_counts(parsed: DataFrame) -> DataFrame:
    """Quarantined (unparsable, non-empty) lines per archive member, from a table
    written by ``write_parsed``; members without such lines are absent."""
    return (parsed.where(F.col("status") == "bad").groupBy("member")
            .agg(F.count(F.lit(1)).alias("n_quarantined")))


def run_posts_quarantine_counts(spark: SparkSession, tables_dir: str,
                                out_dir: str | None = None) -> DataFrame:
    """Parse the archive in one pass and count the quarantined lines per member."""
    out_dir = out_dir or fresh_path(spark, "posts", "parsed")
    write_parsed(load_lines(spark, tables_dir), out_dir)
    return quarantine_counts(spark.read.parquet(out_dir))


def run_top_favourites_post(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_favourites_post(load_posts(spark, tables_dir))


def run_most_frequent_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return most_frequent_country(load_posts(spark, tables_dir))


def run_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_countries(load_posts(spark, tables_dir))


def run_country_counts_export(spark: SparkSession, tables_dir: str,
                              out_dir: str | None = None) -> DataFrame:
    """Write one line per country code to ``out_dir`` (replaced) and return the lines."""
    out_dir = out_dir or fresh_path(spark, "posts", "country_counts")
    write_text_lines(country_count_lines(load_posts(spark, tables_dir)), out_dir)
    return spark.read.text(out_dir).withColumnRenamed("value", "line")


def run_quoted_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quoted_posts(load_posts(spark, tables_dir))


def run_archive_most_frequent_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return archive_most_frequent_country(read_table(spark, tables_dir, "post_archive"))


def run_post_word_frequencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    return post_word_frequencies(load_posts(spark, tables_dir))


def run_posts_mentioning_term(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts_mentioning_term(load_posts(spark, tables_dir))


def run_post_json_canonical(spark: SparkSession, tables_dir: str) -> DataFrame:
    return canonical_json(load_lines(spark, tables_dir))


def run_approx_top_countries(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_countries(load_posts(spark, tables_dir))


def run_approx_top_post_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_top_words(load_posts(spark, tables_dir))


def run_approx_distinct_posters_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approx_distinct_posters(load_posts(spark, tables_dir))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over tables registered as views.
# ---------------------------------------------------------------------------

_STOP_LIST_SQL = ", ".join("'" + w.replace("'", "''") + "'" for w in ENGLISH_STOP_WORDS)

# Lines that are not valid JSON become NULL before any JSON function reads them.
_VALID_LINES_SQL = """
SELECT member, line_no, CASE WHEN value <> '' AND json_valid(value) THEN value END AS v
FROM post_lines
"""

PARSED_POSTS_SQL = f"""
SELECT member, line_no,
       CAST(json_extract(v, '$.id') AS BIGINT) AS id,
       json_extract_string(v, '$.created_at') AS created_at,
       json_extract_string(v, '$.lang') AS lang,
       json_extract_string(v, '$.text') AS text,
       CAST(json_extract(v, '$.user.id') AS BIGINT) AS user_id,
       json_extract_string(v, '$.user.screen_name') AS screen_name,
       CAST(json_extract(v, '$.user.favourites_count') AS BIGINT) AS favourites_count,
       json_extract_string(v, '$.place.country_code') AS country_code,
       CAST(json_extract(v, '$.quoted_status.id') AS BIGINT) AS quoted_id
FROM ({_VALID_LINES_SQL})
WHERE v IS NOT NULL AND json_type(v) = 'OBJECT'
"""

_COUNTED_CTE = f"""
posts AS ({PARSED_POSTS_SQL}),
counted AS (SELECT * FROM posts WHERE country_code IS NOT NULL AND country_code <> '')
"""

TOP_FAVOURITES_POST_SQL = f"""
WITH posts AS ({PARSED_POSTS_SQL})
SELECT p.member, p.line_no, p.id, p.favourites_count, l.value
FROM posts p JOIN post_lines l ON l.member = p.member AND l.line_no = p.line_no
WHERE p.favourites_count IS NOT NULL
ORDER BY p.favourites_count DESC, p.member, p.line_no LIMIT 1
"""

MOST_FREQUENT_COUNTRY_SQL = f"""
WITH {_COUNTED_CTE},
c AS (SELECT country_code, COUNT(*) AS n_posts, MIN(member) AS first_member FROM counted
      GROUP BY country_code),
f AS (SELECT c.country_code, c.n_posts, c.first_member,
             (SELECT MIN(line_no) FROM counted x WHERE x.country_code = c.country_code
                AND x.member = c.first_member) AS first_line FROM c)
SELECT country_code, n_posts FROM f ORDER BY n_posts DESC, first_member, first_line LIMIT 1
"""

TOP_COUNTRIES_SQL = f"""
WITH {_COUNTED_CTE},
c AS (SELECT country_code, COUNT(*) AS n_posts FROM counted GROUP BY country_code)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY n_posts DESC, country_code DESC) AS INTEGER) AS rank,
       country_code, n_posts
FROM c ORDER BY n_posts DESC, country_code DESC LIMIT 5
"""

COUNTRY_COUNTS_EXPORT_SQL = f"""
WITH {_COUNTED_CTE}
SELECT '(''' || country_code || ''', ' || CAST(COUNT(*) AS VARCHAR) || ')' AS line
FROM counted GROUP BY country_code
"""

QUOTED_POSTS_SQL = f"""
WITH posts AS ({PARSED_POSTS_SQL}),
authors AS (SELECT id, user_id FROM posts
            QUALIFY ROW_NUMBER() OVER (PARTITION BY id ORDER BY member, line_no) = 1)
SELECT q.quoted_id, COUNT(DISTINCT q.id) AS n_quotes, COUNT(DISTINCT q.user_id) AS n_authors,
       ANY_VALUE(a.user_id) AS author_id
FROM posts q LEFT JOIN authors a ON a.id = q.quoted_id
WHERE q.quoted_id IS NOT NULL GROUP BY q.quoted_id
"""

POST_WORD_FREQUENCIES_SQL = f"""
WITH posts AS ({PARSED_POSTS_SQL}),
w AS (SELECT lower(unnest(regexp_extract_all(text, '[\\pL\\p{{Nd}}_][\\pL\\p{{Nd}}_'']+'))) AS word
      FROM posts),
c AS (SELECT word, COUNT(*) AS n FROM w WHERE word NOT IN ({_STOP_LIST_SQL}) GROUP BY word),
t AS (SELECT word, n FROM c ORDER BY n DESC, word LIMIT 200)
SELECT word, n, n / MAX(n) OVER () AS weight FROM t
"""

POSTS_MENTIONING_TERM_SQL = f"""
WITH posts AS ({PARSED_POSTS_SQL})
SELECT 'love' AS term, COUNT(*) FILTER (WHERE contains(lower(text), 'love')) AS n_posts
FROM posts
"""

DISTINCT_POSTERS_BY_COUNTRY_SQL = f"""
WITH {_COUNTED_CTE}
SELECT country_code, CAST(COUNT(DISTINCT user_id) AS DOUBLE) AS n_users
FROM counted GROUP BY country_code
"""

POSTS_QUARANTINE_COUNTS_SQL = f"""
SELECT l.member, COUNT(*) AS n_quarantined
FROM post_lines l LEFT JOIN ({PARSED_POSTS_SQL}) p
  ON p.member = l.member AND p.line_no = l.line_no
WHERE l.value <> '' AND p.line_no IS NULL
GROUP BY l.member
"""

COUNTRY_COUNTS_SQL = f"""
WITH {_COUNTED_CTE}
SELECT country_code, COUNT(*) AS n_posts FROM counted GROUP BY country_code
"""
