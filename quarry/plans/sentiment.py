"""Sentiment jobs over labelled short posts: profile and de-duplicate the rows, clean
and tokenise the text, count terms per label, build TF-IDF features, split
repeatably, train a logistic-regression classifier and report its quality.

Cleaning and tokenising are native column expressions (regex replace, split and
array filter), so the text never leaves the JVM. The split is a hash of each row's
own values and so does not depend on partitioning. Term counts per label keep k
rows per label and task before the exchange.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.functions.scalar import let
from quarry.functions.stemming import stem_words
from quarry.functions.text import (
    CLEANING_PATTERN, clean_text, stop_words_with_fragments)
from quarry.functions.udf import python_udf
from quarry.operators.ml import (
    accuracy, assign_split, classification_report, confusion_matrix,
    fit_features_then_classifier, scored, term_rows, term_weights, tf_idf, tokenize,
    top_k_per_group)
from quarry.operators.profile import nan_profile
from quarry.operators.relational import last_rows, numbered
from quarry.plans.posts import parse_posts
from quarry.sources.files import read_delimited
from quarry.sources.tables import fresh_path, read_table, ship_package

LABELLED_COLUMNS = ["target", "id", "date", "flag", "user", "text"]
LABELLED_SCHEMA = "target int, id bigint, date string, flag string, user string, text string"
TEST_SHARE = 0.3
SPLIT_SEED = 42
TOP_K = 800


def binary_label(target: str = "target") -> Column:
    """1.0 for target 4 (positive); 0.0 for everything else, null included."""
    return F.when(F.col(target) == 4, 1.0).otherwise(0.0)


def distinct_rows(labelled: DataFrame) -> DataFrame:
    """Rows with exact repeats (all six columns, nulls equal) kept once."""
    return labelled.select(*LABELLED_COLUMNS).dropDuplicates()


def last_labelled(labelled: DataFrame, k: int = 5) -> DataFrame:
    """The last ``k`` posts by id, label and text, numbered in that order, to look at the labels."""
    order = ["id", "label", "text"]
    rows = distinct_rows(labelled).select("id", binary_label().alias("label"), "text")
    return numbered(last_rows(rows, k, order), order).select("no", *order)


def prepared(labelled: DataFrame, stop_words: list[str] | None = None,
             test_share: float = TEST_SHARE, seed: int = SPLIT_SEED) -> DataFrame:
    """De-duplicated rows with label, cleaned text, tokens and train/test split.

    The split hashes the six original columns, so equal cleaned texts from distinct
    rows draw independently.
    """
    rows = assign_split(distinct_rows(labelled), LABELLED_COLUMNS, test_share, seed)
    cleaned = rows.select("id", "target", binary_label().alias("label"),
                          clean_text("text", stop_words).alias("text_cleaned"), "split")
    return cleaned.withColumn("tokens", tokenize("text_cleaned"))


def row_counts(labelled: DataFrame) -> DataFrame:
    """Rows before and after removing exact repeats, and the number of columns.

    One grouping by all columns gives both counts: the group sizes add up to the
    row count and the number of groups is the distinct row count.
    """
    groups = labelled.groupBy(*LABELLED_COLUMNS).agg(F.count(F.lit(1)).alias("k"))
    return groups.agg(F.sum("k").alias("n_rows"),
                      F.count(F.lit(1)).alias("n_distinct_rows")).select(
        F.coalesce("n_rows", F.lit(0)).cast("bigint").alias("n_rows"), "n_distinct_rows",
        F.lit(len(LABELLED_COLUMNS)).alias("n_columns"))


def class_balance(rows: DataFrame) -> DataFrame:
    return rows.groupBy("label").agg(F.count(F.lit(1)).alias("n"))


def non_empty_tokens(rows: DataFrame) -> Column:
    return F.filter("tokens", lambda t: t != "")


def top_terms_by_label(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k commonest tokens per label (ties by term), every occurrence counted."""
    terms = rows.select("label", F.explode(non_empty_tokens(rows)).alias("term"))
    counts = terms.groupBy("label", "term").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, "label", "term", "n", k).select("label", "rank", "term", "n")


def bigrams(tokens: Column) -> Column:
    """Adjacent token pairs of one row, written 'first second'."""
    return F.transform(
        F.slice(tokens, 1, F.greatest(F.size(tokens) - 1, F.lit(0))),
        lambda x, i: F.concat(x, F.lit(" "), F.get(tokens, i + 1)))


def top_bigrams_by_label(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k commonest adjacent-word pairs per label (ties by pair), empty tokens ignored."""
    pairs = rows.select("label", F.explode(let(non_empty_tokens(rows), bigrams)).alias("bigram"))
    counts = pairs.groupBy("label", "bigram").agg(F.count(F.lit(1)).alias("n"))
    return top_k_per_group(counts, "label", "bigram", "n", k).select(
        "label", "rank", "bigram", "n")


def stemmed_text(rows: DataFrame) -> DataFrame:
    """The rows with each word of the cleaned text replaced by its English stem.

    Stems are looked up word by word in Arrow batches; each worker remembers the words it
    has seen.
    """
    ship_package(rows.sparkSession)
    stems = python_udf(stem_words)("text_cleaned")
    return rows.select("id", "target", "label", stems.alias("text_cleaned"))


def weights_with_and_without_test_rows(rows: DataFrame) -> DataFrame:
    """Word weights fitted on all rows beside weights fitted on the training rows.

    Their difference in test rows shows how far test texts leak into the features. The second
    weight is null for terms outside the training rows' vocabulary.
    """
    keep = ["id", "target", "label", "split"]
    terms = term_rows(rows, "tokens", keep)
    train = term_weights(terms.where(F.col("split") == "train"), "idf_train")
    return (terms.join(F.broadcast(term_weights(terms, "idf")), "term")
            .join(F.broadcast(train), "term", "left")
            .select(*keep, "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf"),
                    (F.col("tf") * F.col("idf_train")).alias("tfidf_train")))


def train_model(rows: DataFrame, fit_features_on_all: bool = False,
                model_dir: str | None = None) -> PipelineModel:
    """Fit vocabulary and IDF on the training rows (or on all rows), then the classifier
    on the training rows; optionally save the fitted model for later scoring."""
    train = rows.where(F.col("split") == "train")
    model = fit_features_then_classifier(rows if fit_features_on_all else train, train)
    if model_dir:
        model.write().overwrite().save(model_dir)
    return model


def load_model(path: str) -> PipelineModel:
    """A model saved by ``train_model``, for scoring new rows later."""
    return PipelineModel.load(path)


def score_texts(model: PipelineModel, labelled: DataFrame,
                stop_words: list[str] | None = None) -> DataFrame:
    """Scores rows shaped like the labelled posts with a fitted model: id, label,
    margin, class probabilities and prediction; rows are cleaned the same way."""
    return scored(model, prepared(labelled, stop_words), ["id", "label"])


def score_posts(model: PipelineModel, posts: DataFrame) -> DataFrame:
    """Scores archive posts with a fitted model; their text is cleaned like labelled text,
    and a null text scores as an empty one."""
    rows = posts.select("member", "line_no", "id", tokenize(clean_text("text")).alias("tokens"))
    return scored(model, rows, ["member", "line_no", "id"])


def test_predictions(rows: DataFrame, model: PipelineModel) -> DataFrame:
    return scored(model, rows.where(F.col("split") == "test"), ["id", "label"])


# ---------------------------------------------------------------------------
# Jobs over a folder of tables
# ---------------------------------------------------------------------------

def load_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "labelled_posts")


def load_prepared(spark: SparkSession, tables_dir: str) -> DataFrame:
    return prepared(load_labelled(spark, tables_dir))


def run_missing_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return nan_profile(load_labelled(spark, tables_dir))


def run_row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return row_counts(load_labelled(spark, tables_dir))


def run_last_labelled(spark: SparkSession, tables_dir: str) -> DataFrame:
    return last_labelled(load_labelled(spark, tables_dir))


def run_class_balance(spark: SparkSession, tables_dir: str) -> DataFrame:
    return class_balance(load_prepared(spark, tables_dir))


def run_clean_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_prepared(spark, tables_dir).select("id", "target", "label", "text_cleaned")


def run_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_prepared(spark, tables_dir).select("id", "label", "tokens")


def run_top_terms_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_terms_by_label(load_prepared(spark, tables_dir))


def run_top_bigrams_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    return top_bigrams_by_label(load_prepared(spark, tables_dir))


def run_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    return tf_idf(load_prepared(spark, tables_dir), "tokens", keep=["id", "label"])


def run_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_prepared(spark, tables_dir).select("id", "target", "label", "split")


def run_train_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = load_prepared(spark, tables_dir).where(F.col("split") == "train")
    return class_balance(rows)


def _trained(spark: SparkSession, tables_dir: str, fit_features_on_all: bool = False,
             model_dir: str | None = None) -> tuple[DataFrame, PipelineModel]:
    """Prepared rows and the model: loaded from ``model_dir``, or else fitted and saved.

    The rows are kept in memory or on disk only while the model is fitted, which
    reads them once per optimisation step; the results returned afterwards
    recompute the test rows from the tables.
    """
    rows = load_prepared(spark, tables_dir)
    if model_dir:
        return rows, load_model(model_dir)
    kept = rows.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        name = "model_all_rows_features" if fit_features_on_all else "model"
        model = train_model(kept, fit_features_on_all, fresh_path(spark, "sentiment", name))
    finally:
        kept.unpersist()
    return rows, model


def saved_or_new_model(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> PipelineModel:
    """The model in ``model_dir``, or one fitted on the labelled posts of ``tables_dir``."""
    return load_model(model_dir) if model_dir else _trained(spark, tables_dir)[1]


def run_model_train(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, model = _trained(spark, tables_dir)
    return classification_report(test_predictions(rows, model))


def run_model_features_fitted_on_all_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows, model = _trained(spark, tables_dir, fit_features_on_all=True)
    return classification_report(test_predictions(rows, model))


def run_predictions(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Score the test rows, with the model saved in ``model_dir`` if one is named."""
    rows, model = _trained(spark, tables_dir, model_dir=model_dir)
    return test_predictions(rows, model)


def run_confusion_matrix(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Count the test rows by label and prediction."""
    rows, model = _trained(spark, tables_dir, model_dir=model_dir)
    return confusion_matrix(test_predictions(rows, model))


def run_accuracy(spark: SparkSession, tables_dir: str, model_dir: str | None = None) -> DataFrame:
    """Share of the test rows predicted right."""
    rows, model = _trained(spark, tables_dir, model_dir=model_dir)
    return accuracy(test_predictions(rows, model))


def run_post_scores(spark: SparkSession, tables_dir: str, model_dir: str) -> DataFrame:
    """Score every post of the archive with the model saved in ``model_dir``."""
    return score_posts(load_model(model_dir), parse_posts(read_table(spark, tables_dir, "post_lines")))


def run_weights_with_and_without_test_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return weights_with_and_without_test_rows(load_prepared(spark, tables_dir))


def import_labelled_posts(spark: SparkSession, path: str) -> DataFrame:
    """Labelled posts from CSV files without a header line, every character kept.

    Quotes inside a value are doubled. A value left out is null, and ``""`` is an empty text.
    """
    return read_delimited(spark, path, LABELLED_SCHEMA, header=False, multiline=True)


def run_stemmed_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stemmed_text(load_prepared(spark, tables_dir))


# ---------------------------------------------------------------------------
# Expected results as DuckDB SQL over tables registered as views.
# ---------------------------------------------------------------------------

def _sql_list(words: list[str]) -> str:
    return "[" + ", ".join("'" + w.replace("'", "''") + "'" for w in words) + "]"


_PATTERN_SQL = CLEANING_PATTERN.replace("'", "''")

PREPARED_SQL = f"""
SELECT id, target, CAST(CASE WHEN target = 4 THEN 1.0 ELSE 0.0 END AS DOUBLE) AS label,
       array_to_string(list_filter(
         string_split(trim(regexp_replace(lower(coalesce(text, '')), '{_PATTERN_SQL}', ' ', 'g')), ' '),
         lambda x: x <> '' AND NOT list_contains({_sql_list(stop_words_with_fragments())}, x)), ' ')
         AS text_cleaned,
       CASE WHEN CAST('0x' || substr(md5(concat_ws(chr(31), '{SPLIT_SEED}',
              coalesce(CAST(target AS VARCHAR), chr(1)), coalesce(CAST(id AS VARCHAR), chr(1)),
              coalesce(date, chr(1)), coalesce(flag, chr(1)), coalesce("user", chr(1)),
              coalesce(text, chr(1)))), 1, 8) AS BIGINT) / 4294967296.0 < {TEST_SHARE}
            THEN 'test' ELSE 'train' END AS split
FROM (SELECT DISTINCT target, id, date, flag, "user", text FROM labelled_posts)
"""

ROW_COUNTS_SQL = """
SELECT (SELECT COUNT(*) FROM labelled_posts) AS n_rows,
       (SELECT COUNT(*) FROM (SELECT DISTINCT * FROM labelled_posts)) AS n_distinct_rows,
       CAST(6 AS INTEGER) AS n_columns
"""

MISSING_PROFILE_SQL = """
SELECT CAST(0 AS BIGINT) AS target, CAST(0 AS BIGINT) AS id,
       COUNT(*) FILTER (WHERE regexp_full_match(date, '\\s*[nN][aA][nN]\\s*')) AS date,
       COUNT(*) FILTER (WHERE regexp_full_match(flag, '\\s*[nN][aA][nN]\\s*')) AS flag,
       COUNT(*) FILTER (WHERE regexp_full_match("user", '\\s*[nN][aA][nN]\\s*')) AS "user",
       COUNT(*) FILTER (WHERE regexp_full_match(text, '\\s*[nN][aA][nN]\\s*')) AS text
FROM labelled_posts
"""

CLASS_BALANCE_SQL = f"SELECT label, COUNT(*) AS n FROM ({PREPARED_SQL}) GROUP BY label"

LAST_LABELLED_SQL = """
WITH r AS (SELECT id, CASE WHEN target = 4 THEN 1.0 ELSE 0.0 END AS label, text FROM (SELECT DISTINCT * FROM labelled_posts)
           ORDER BY id DESC, label DESC, text DESC NULLS LAST LIMIT 5)
SELECT CAST(ROW_NUMBER() OVER (ORDER BY id, label, text NULLS FIRST) AS INTEGER) AS no, * FROM r
"""

CLEAN_TEXT_SQL = f"SELECT id, target, label, text_cleaned FROM ({PREPARED_SQL})"

TOKENS_SQL = f"SELECT id, label, string_split(text_cleaned, ' ') AS tokens FROM ({PREPARED_SQL})"

SPLIT_SQL = f"SELECT id, target, label, split FROM ({PREPARED_SQL})"

TRAIN_LABEL_COUNTS_SQL = f"""
SELECT label, COUNT(*) AS n FROM ({PREPARED_SQL}) WHERE split = 'train' GROUP BY label
"""

TOP_TERMS_BY_LABEL_SQL = f"""
WITH t AS (SELECT label, unnest(string_split(text_cleaned, ' ')) AS term FROM ({PREPARED_SQL})),
c AS (SELECT label, term, COUNT(*) AS n FROM t WHERE term <> '' GROUP BY label, term),
r AS (SELECT label, CAST(ROW_NUMBER() OVER (PARTITION BY label ORDER BY n DESC, term)
             AS INTEGER) AS rank, term, n FROM c)
SELECT * FROM r WHERE rank <= {TOP_K}
"""

TOP_BIGRAMS_BY_LABEL_SQL = f"""
WITH t AS (SELECT label, list_filter(string_split(text_cleaned, ' '), lambda x: x <> '') AS w
           FROM ({PREPARED_SQL})),
p AS (SELECT label, unnest(list_transform(range(1, len(w)), lambda i: w[i] || ' ' || w[i + 1]))
             AS bigram FROM t),
c AS (SELECT label, bigram, COUNT(*) AS n FROM p GROUP BY label, bigram),
r AS (SELECT label, CAST(ROW_NUMBER() OVER (PARTITION BY label ORDER BY n DESC, bigram)
             AS INTEGER) AS rank, bigram, n FROM c)
SELECT * FROM r WHERE rank <= {TOP_K}
"""

TFIDF_SQL = f"""
WITH d AS (SELECT ROW_NUMBER() OVER () AS doc, id, label,
                  string_split(text_cleaned, ' ') AS tokens FROM ({PREPARED_SQL})),
o AS (SELECT doc, id, label, unnest(tokens) AS term FROM d),
tf AS (SELECT doc, id, label, term, COUNT(*) AS tf FROM o GROUP BY doc, id, label, term),
st AS (SELECT term, COUNT(*) AS df, SUM(tf) AS total FROM tf GROUP BY term),
v AS (SELECT term, df FROM st ORDER BY total DESC, term LIMIT 262144)
SELECT tf.id, tf.label, tf.term, tf.tf,
       tf.tf * ln((CAST((SELECT COUNT(*) FROM d) AS DOUBLE) + 1) / (v.df + 1)) AS tfidf
FROM tf JOIN v ON tf.term = v.term
"""
