"""Keep documents whose text statistics look like those of their language and source.

Fixed rules reject what is too short or repeats itself. The others are judged together:
their statistics form a vector, and each language and source gets a robust centre and
covariance, the minimum covariance determinant. It rests on the half of the documents that
lie closest together, so junk cannot widen it while it is the smaller part. Vectors too far
from their centre, by Mahalanobis distance, are rejected.

The estimate repeats one step over the whole table: measure distances, keep the closest
share of each group, take mean and covariance of those. Each step lowers the determinant.
Then it is made anew from all documents within the limit, and distances are measured against
the median of those. So the limit hardly depends on the share of junk in a group.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.flat_text import (IS_SPACE, Slice, SpanHashes, lines, mix, per_text, slices, windows,
                                  words)
from quarry.sources.tables import read_table, ship_package, stored, work_dir

REPEAT_WINDOW = 5
SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>"))
CAPITALS = np.isin(np.arange(256), np.arange(ord("A"), ord("Z") + 1))
SHOUTS = np.isin(np.arange(256), list(b"!?"))
#: First bytes of UTF-8 characters other than white space.
LETTERS = (np.arange(256) & 0xC0 != 0x80) & ~IS_SPACE
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines",
          "n_capitals", "n_shouts"]

#: Share of a group that its estimate rests on, and the fewest documents that make a group.
COVERAGE, LEAST_GROUP = 0.5, 200
#: Squared distances beyond this multiple of the median of the group's inliers are outliers.
LIMIT = 40.0
#: Most steps to the closest share, and estimates made from all inliers after it.
STEPS, REFINEMENTS = 8, 2


def text_statistics(part: Slice) -> dict[str, np.ndarray]:
    """Counts of each text, under the names in COUNTS.

    Words are runs of other characters than ASCII white space. ``n_dup_lines`` counts lines
    with a word that equal an earlier line, ``n_repeat_words`` the words that lie in a
    five-word window found twice or more, and ``n_lines`` the lines with a word.
    """
    n = len(part.starts)

    def total(flags: np.ndarray) -> np.ndarray:
        upto = np.concatenate([[0], np.cumsum(flags)])
        return upto[part.ends] - upto[part.starts]

    spans, hashes = words(part), SpanHashes(part.data)
    window, first = windows(hashes.of(spans.start, spans.end), spans.text, REPEAT_WINDOW)
    again = repeated(window, spans.text[first])
    cover = np.zeros(len(spans.start) + 1, np.int64)
    np.add.at(cover, first[again], 1)
    np.add.at(cover, first[again] + REPEAT_WINDOW, -1)
    rows = lines(part)
    worded = np.searchsorted(spans.start, rows.end) > np.searchsorted(spans.start, rows.start)
    start, end, text = (x[worded] for x in rows)
    line = np.unique(hashes.of(start, end) + mix(text.astype(np.uint64)), return_index=True)[1]
    n_lines = per_text(text, n)
    return {"n_words": per_text(spans.text, n), "word_chars": total(LETTERS[part.data]),
            "n_symbols": total(SYMBOLS[part.data]), "n_dup_lines": n_lines - per_text(text[line], n),
            "n_repeat_words": per_text(spans.text[np.cumsum(cover[:-1]) > 0], n), "n_lines": n_lines,
            "n_capitals": total(CAPITALS[part.data]), "n_shouts": total(SHOUTS[part.data])}


def repeated(hashes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Which hashes occur more than once in their text."""
    keys = hashes + mix(text.astype(np.uint64))
    order = np.argsort(keys)
    same = keys[order[1:]] == keys[order[:-1]]
    found = np.zeros(len(keys), bool)
    found[order[1:][same]] = found[order[:-1][same]] = True
    return found


def measured(docs: DataFrame) -> DataFrame:
    """doc_id, lang, source and the counts of each row's text; null is empty."""
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                mine = batch.slice(part.first, len(part.starts)).select(["doc_id", "lang", "source"])
                counts = text_statistics(part)
                yield pa.RecordBatch.from_arrays(
                    mine.columns + [pa.array(counts[c]) for c in COUNTS], mine.schema.names + COUNTS)

    return docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"),
                       F.col("source").cast("string"), "text").mapInArrow(
        measure, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def vector() -> dict[str, tuple[Column, float]]:
    """Transformed statistics, near normal for prose, and the least spread each is given.

    The least spread keeps a statistic that hardly varies from ruling out small departures.
    """
    share = lambda part, whole: F.sqrt(F.col(part) / F.greatest(F.col(whole), F.lit(1)))
    return {"length": (F.log1p("n_words"), 0.5),
            "word_length": (F.log1p(F.col("word_chars") / F.greatest("n_words", F.lit(1))), 0.1),
            "symbols": (share("n_symbols", "word_chars"), 0.05),
            "dup_lines": (share("n_dup_lines", "n_lines"), 0.2),
            "repeats": (share("n_repeat_words", "n_words"), 0.2),
            "capitals": (share("n_capitals", "word_chars"), 0.07),
            "shouts": (share("n_shouts", "word_chars"), 0.07)}


def per_group(rows: DataFrame, *values: Column) -> DataFrame:
    """One row per ``group`` with the given aggregates, stored.

    Their size is then known before they are joined, so Spark copies them to the documents
    rather than bring all documents of a large group to one task.
    """
    return stored(rows.groupBy("group").agg(*values), "quality_groups")


def grouped(rows: DataFrame) -> DataFrame:
    """Add ``group``: the language and source, or a wider pool where those have few rows."""
    levels = [F.to_json(F.struct("lang", "source")), F.to_json(F.struct("lang")), F.lit("all")]
    rows = rows.withColumn("group", levels[0])
    for wider in levels[1:]:
        few = per_group(rows, (F.count("*") < LEAST_GROUP).alias("few"))
        rows = rows.join(few, "group").withColumn(
            "group", F.when(F.col("few"), wider).otherwise(F.col("group"))).drop("few")
    return rows


def robust_distances(rows: DataFrame, columns: dict[str, float]) -> DataFrame:
    """Add ``distance``: squared Mahalanobis distance from the robust centre of ``group``, as
    a multiple of the median of the group's inliers. ``columns`` are the statistics with their least spreads.
    """
    names = list(columns)
    middle = per_group(rows, *(F.percentile_approx(c, 0.5).alias(f"mean_{c}") for c in names))
    spread = per_group(rows.join(middle, "group"), *(
        F.greatest(1.4826 * F.percentile_approx(F.abs(F.col(c) - F.col(f"mean_{c}")), 0.5),
                   F.lit(columns[c])).alias(f"spread_{c}") for c in names))
    weights = [F.when(F.lit(i == j), F.pow(f"spread_{a}", F.lit(-2.0))).otherwise(0.0)
               for i, a in enumerate(names) for j, _ in enumerate(names)]
    estimate = stored(middle.join(spread, "group").select(
        "group", F.array(*(f"mean_{c}" for c in names)).alias("centre"),
        F.array(*weights).alias("weight"), F.lit(0.0).alias("size")), "quality_estimates")
    least = np.diag([x * x for x in columns.values()])
    n = len(names)

    @F.pandas_udf("weight array<double>, size double")
    def inverse(covariance: pd.Series) -> pd.DataFrame:
        """Inverse, and logarithm of the determinant."""
        matrix = np.stack(covariance).reshape(-1, n, n) + least
        return pd.DataFrame({"weight": list(np.linalg.inv(matrix).reshape(-1, n * n)),
                             "size": np.linalg.slogdet(matrix)[1]})

    def distances(rows: DataFrame, estimate: DataFrame) -> DataFrame:
        away = [F.col(c) - F.col("centre")[i] for i, c in enumerate(names)]
        terms = [(1 if i == j else 2) * F.col("weight")[i * n + j] * away[i] * away[j]
                 for i in range(n) for j in range(i, n)]
        return rows.join(estimate, "group").withColumn("distance", sum(terms[1:], terms[0]))

    def estimated(close: DataFrame) -> DataFrame:
        moments = close.groupBy("group").agg(
            F.first("size").alias("before"),
            F.array(*(F.avg(c) for c in names)).alias("centre"),
            F.array(*(F.covar_pop(a, b) for a in names for b in names)).alias("covariance"))
        return stored(moments.withColumn("made", inverse("covariance"))
                      .select("group", "centre", "before", "made.*"), "quality_estimates")

    def quantile(far: DataFrame, share: float) -> DataFrame:
        return per_group(far, F.greatest(F.percentile_approx("distance", share), F.lit(1e-9)).alias("median"))

    for _ in range(STEPS):
        far = distances(rows, estimate)
        cut = per_group(far, F.percentile_approx("distance", COVERAGE).alias("cut"))
        estimate = estimated(far.join(cut, "group").where("distance <= cut"))
        if not estimate.where(F.abs(F.col("size") - F.col("before")) > 0.01).head(1):
            break
    median = quantile(distances(rows, estimate), COVERAGE / 2)
    for _ in range(REFINEMENTS):
        inliers = distances(rows, estimate).join(median, "group").where(F.col("distance") <= LIMIT * F.col("median"))
        estimate = estimated(inliers)
        median = quantile(distances(inliers.select(rows.columns), estimate), 0.5)
    return distances(rows, estimate).join(median, "group").withColumn(
        "distance", F.col("distance") / F.col("median")).select(*rows.columns, "distance")


def judge_quality(docs: DataFrame) -> DataFrame:
    """doc_id, the text counts, base_failed, distance and kept for each row of ``docs``.

    ``base_failed`` marks texts under 10 words, or with over a fifth of their words in
    repeated windows. ``distance`` is null for them, as they are not part of any estimate.
    A null text is empty; a null language or source is a value like any other. Groups of
    fewer than 200 documents are pooled by language, and small pools together. Repeated rows
    are judged alike, and an empty table stays empty.
    """
    ship_package(docs.sparkSession)
    work_dir(docs.sparkSession)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    rows = measured(docs).withColumn("base_failed", failed).checkpoint()
    columns = vector()
    sound = grouped(rows.where("not base_failed").withColumns({c: x for c, (x, _) in columns.items()}))
    judged = robust_distances(sound.checkpoint(), {c: least for c, (_, least) in columns.items()})
    out = ["doc_id", *COUNTS, "base_failed", "distance"]
    return judged.select(out).unionByName(
        rows.where("base_failed").withColumn("distance", F.lit(None).cast("double")).select(out)
    ).withColumn("kept", ~F.col("base_failed") & (F.col("distance") <= LIMIT))


def run_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge all documents."""
    return judge_quality(read_table(spark, tables_dir, "documents"))
