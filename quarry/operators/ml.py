"""Text features, repeatable splits, a logistic-regression text classifier and its metrics.

Term statistics are computed relationally (explode, group, join) so they scale with
the corpus; the classifier uses Spark ML's CountVectorizerModel, IDF and
LogisticRegression, whose fitted state (vocabulary, weights, coefficients) is the
only thing that reaches the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import IDF, CountVectorizerModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.scalar import let
from quarry.sources.tables import work_dir

VOCAB_SIZE = 262144


def tokenize(c: str | Column) -> Column:
    """Split at single spaces; an empty text gives one empty token."""
    return F.split(F.col(c) if isinstance(c, str) else c, " ")


def term_counts_in_row(tokens: str | Column) -> Column:
    """Array of (term, tf) for each distinct term of one row's token array, in term order.

    In the sorted tokens a term's count is the distance between the ends of its run and
    of the run before, so the work grows in step with the sort.
    """
    def runs(t: Column) -> Column:
        ends = F.filter(F.sequence(F.lit(0), F.size(t)),
                        lambda i: (i > 0) & ~F.get(t, i).eqNullSafe(F.get(t, i - 1)))
        return let(ends, lambda e: F.transform(e, lambda end, i: F.struct(
            F.get(t, end - 1).alias("term"),
            (end - F.coalesce(F.get(e, i - 1), F.lit(0))).cast("bigint").alias("tf"))))

    return let(F.array_sort(F.col(tokens) if isinstance(tokens, str) else tokens), runs)


def term_rows(docs: DataFrame, tokens: str, keep: Sequence[str]) -> DataFrame:
    """One row per document and distinct term: ``keep`` columns, pos, term and tf.

    Term frequencies are counted inside each row, so no per-document key or shuffle of tokens
    is needed. ``pos`` is 0 or null in exactly one row of each document. Several steps read
    these rows, so they are checkpointed once instead of being recomputed from the documents.
    """
    work_dir(docs.sparkSession)
    exploded = docs.select(*keep, F.posexplode_outer(term_counts_in_row(tokens)))
    return exploded.select(*keep, F.col("pos"), F.col("col.term").alias("term"),
                           F.col("col.tf").alias("tf")).checkpoint()


def term_weights(rows: DataFrame, name: str = "idf", vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """Term and its weight ln((N + 1) / (df + 1)) over ``term_rows``.

    df counts the documents with the term and N all documents. The vocabulary is the
    ``vocab_size`` terms of highest total count, ties by term, which bounds the result.
    """
    n_docs = rows.where(F.col("pos").isNull() | (F.col("pos") == 0)).count()
    stats = rows.where(F.col("term").isNotNull()).groupBy("term").agg(
        F.count(F.lit(1)).alias("df"), F.sum("tf").alias("total"))
    top = stats.orderBy(F.desc("total"), F.asc("term")).limit(vocab_size)
    return top.select("term", F.log(F.lit(float(n_docs + 1)) / (F.col("df") + 1)).alias(name))


def tf_idf(docs: DataFrame, tokens: str, keep: Sequence[str],
           vocab_size: int = VOCAB_SIZE) -> DataFrame:
    """One row per document and vocabulary term: ``keep`` columns, term, tf and
    tfidf = tf * ln((N + 1) / (df + 1))."""
    rows = term_rows(docs, tokens, keep)
    # The vocabulary holds at most vocab_size rows, which bounds the broadcast.
    weights = F.broadcast(term_weights(rows, "idf", vocab_size))
    return rows.join(weights, "term").select(
        *keep, "term", "tf", (F.col("tf") * F.col("idf")).alias("tfidf"))


def uniform_from_values(cols: Sequence[str], seed: int) -> Column:
    """A number in [0, 1) that depends only on the row's values and the seed.

    It is the first 32 bits of an MD5 over the seed and the values written as text,
    so it is the same on every run and for any partitioning.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(c).cast("string"), F.lit("\u0001"))
                                  for c in cols]
    digest = F.md5(F.concat_ws("\u001f", *parts))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(2.0 ** 32)


def assign_split(df: DataFrame, cols: Sequence[str], test_share: float = 0.3,
                 seed: int = 42) -> DataFrame:
    """Adds ``split`` = 'test' for about ``test_share`` of rows, else 'train'."""
    return df.withColumn(
        "split", F.when(uniform_from_values(cols, seed) < test_share, "test").otherwise("train"))


def vocabulary(rows: DataFrame, tokens: str = "tokens", size: int = VOCAB_SIZE) -> list[str]:
    """The ``size`` commonest terms, ties by term."""
    counts = rows.select(F.explode(tokens).alias("term")).groupBy("term").agg(F.count(F.lit(1)).alias("n"))
    return [r.term for r in counts.orderBy(F.desc("n"), "term").limit(size).collect()]


def fit_features_then_classifier(fit_rows: DataFrame, train_rows: DataFrame,
                                 tokens: str = "tokens", label: str = "label",
                                 max_iter: int = 10) -> PipelineModel:
    """Vocabulary and IDF fitted on ``fit_rows``, then binary logistic regression without
    regularisation on ``train_rows``."""
    counts = CountVectorizerModel.from_vocabulary(vocabulary(fit_rows, tokens), inputCol=tokens, outputCol="tf")
    idf = IDF(inputCol="tf", outputCol="features", minDocFreq=0).fit(counts.transform(fit_rows))
    features = PipelineModel(stages=[counts, idf])
    classifier = LogisticRegression(featuresCol="features", labelCol=label, maxIter=max_iter,
                                    regParam=0.0, elasticNetParam=0.0, threshold=0.5)
    return PipelineModel(stages=[*features.stages, classifier.fit(features.transform(train_rows))])


def scored(model: PipelineModel, rows: DataFrame, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus margin, p0, p1 and prediction for each row."""
    out = model.transform(rows)
    raw = vector_to_array("rawPrediction")
    prob = vector_to_array("probability")
    return out.select(*keep, raw[1].alias("margin"), prob[0].alias("p0"),
                      prob[1].alias("p1"), F.col("prediction"))


def confusion_matrix(pred: DataFrame, label: str = "label",
                     prediction: str = "prediction") -> DataFrame:
    """Rows per (label, prediction) pair that occurs."""
    return pred.groupBy(label, prediction).agg(F.count(F.lit(1)).alias("n"))


def accuracy(pred: DataFrame, label: str = "label", prediction: str = "prediction",
             ) -> DataFrame:
    """n_test, n_correct and the percentage correct."""
    return pred.agg(F.count(F.lit(1)).alias("n_test"),
                    F.count_if(F.col(label) == F.col(prediction)).alias("n_correct")
                    ).withColumn("accuracy_pct",
                                 F.lit(100.0) * F.col("n_correct") / F.col("n_test"))


def classification_report(pred: DataFrame, classes: Sequence[float] = (0.0, 1.0),
                          label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Precision, recall, F1 and support per class, then accuracy, macro and weighted means.

    Computed from the confusion counts (at most one row per label and prediction);
    a zero denominator gives 0.
    """
    cm = confusion_matrix(pred, label, prediction)
    aggs = [F.sum("n").alias("total")]
    for i, c in enumerate(classes):
        aggs += [F.sum(F.when((F.col(label) == c) & (F.col(prediction) == c), F.col("n"))
                       .otherwise(0)).alias(f"tp{i}"),
                 F.sum(F.when(F.col(label) == c, F.col("n")).otherwise(0)).alias(f"sup{i}"),
                 F.sum(F.when(F.col(prediction) == c, F.col("n")).otherwise(0)).alias(f"pred{i}")]
    t = cm.agg(*aggs)

    def ratio(a: Column, b: Column) -> Column:
        return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))

    per_class = []
    for i, c in enumerate(classes):
        p = ratio(F.col(f"tp{i}"), F.col(f"pred{i}"))
        r = ratio(F.col(f"tp{i}"), F.col(f"sup{i}"))
        per_class.append((str(c), p, r, ratio(2 * p * r, p + r), F.col(f"sup{i}")))
    total = F.coalesce(F.col("total"), F.lit(0)).cast("bigint")
    correct = sum((F.col(f"tp{i}") for i in range(len(classes))), F.lit(0))
    k = float(len(classes))
    macro = [sum((row[j] for row in per_class), F.lit(0.0)) / k for j in (1, 2, 3)]
    weighted = [ratio(sum((row[j] * row[4] for row in per_class), F.lit(0.0)), total)
                for j in (1, 2, 3)]
    null = F.lit(None).cast("double")
    rows = [F.struct(F.lit(name).alias("row_name"), p.alias("precision"), r.alias("recall"),
                     f.alias("f1"), s.cast("bigint").alias("support"))
            for name, p, r, f, s in per_class]
    rows.append(F.struct(F.lit("accuracy").alias("row_name"), null.alias("precision"),
                         null.alias("recall"), ratio(correct, total).alias("f1"),
                         total.alias("support")))
    rows.append(F.struct(F.lit("macro avg").alias("row_name"), macro[0].alias("precision"),
                         macro[1].alias("recall"), macro[2].alias("f1"), total.alias("support")))
    rows.append(F.struct(F.lit("weighted avg").alias("row_name"),
                         weighted[0].alias("precision"), weighted[1].alias("recall"),
                         weighted[2].alias("f1"), total.alias("support")))
    return t.select(F.inline(F.array(*rows)))


def top_k_per_group(counts: DataFrame, group: str, item: str, count: str, k: int,
                    ) -> DataFrame:
    """The k items with the highest count in each group, ties by item; adds 1-based rank.

    ``row_number() <= k`` lets Spark keep only k rows per group inside each task
    before the exchange (a partial window group limit), so the shuffle carries at
    most k rows per group and task.
    """
    w = Window.partitionBy(group).orderBy(F.desc(count), F.asc(item))
    return (counts.withColumn("rank", F.row_number().over(w).cast("int"))
            .where(F.col("rank") <= k))
