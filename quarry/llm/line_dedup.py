"""Remove lines that repeat an earlier line, exactly or but for one word.

Two lines are one edit apart if a word is added, dropped or replaced. Dropping each word of
a line in turn gives its deletion neighbourhood; one edit apart means that the
neighbourhoods meet. The variants are joined as hashes, and each match is then checked on
the words themselves.

Variants are only made where they can meet: one edit leaves the beginning or the end of a
line as it was, so a line that shares neither with any other line needs none. The lines that
need some are told by a filter where the texts are read, so no text is shuffled for them. The
filter lets a few other lines pass; what they meet is checked on the words as well.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.flat_text import Slice, SpanHashes, lines, mix, powers, slices, words
from quarry.llm.key_filter import KeyFilter
from quarry.sources.tables import read_table, ship_package, stored, work_dir

#: Shorter lines are repeated only if they are equal: one word in few changes what they say.
LEAST_WORDS = 8
_BASE = 0xD6E8FEB86659FD93
_BACK = pow(_BASE, -1, 2**64)


class Runs:
    """Hashes of runs of words, with or without one word, from prefix sums."""

    def __init__(self, part: Slice):
        self.words = words(part)
        hashes = SpanHashes(part.data).of(self.words.start, self.words.end)
        n = len(hashes)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * powers(_BASE, n)[:n], dtype=np.uint64, out=self.sums[1:])
        self.inverse = powers(_BACK, n + 1)

    def of(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """Hash of the words from ``first`` up to but without ``last``."""
        return mix((self.sums[last] - self.sums[first]) * self.inverse[first])

    def without(self, first: np.ndarray, last: np.ndarray, gone: np.ndarray) -> np.ndarray:
        """The same, as if word ``gone`` were not there."""
        after = (self.sums[last] - self.sums[gone + 1]) * np.uint64(_BACK)
        return mix((self.sums[gone] - self.sums[first] + after) * self.inverse[first])


def worded_lines(part: Slice, runs: Runs) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text, number in the text, first word and word after the last of each line with a word."""
    rows = lines(part)
    number = np.arange(len(rows.text)) - np.searchsorted(rows.text, rows.text)
    first = np.searchsorted(runs.words.start, rows.start)
    last = np.searchsorted(runs.words.start, rows.end)
    full = last > first
    return rows.text[full], number[full], first[full], last[full]


def half(count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words in the beginning and the end that are compared, and whether half as many count too.

    At most half of a line, by powers of two, so that lines of about the same length have it
    alike; where the power changes, both lengths count.
    """
    reach = 1 << (np.log2(np.maximum(count, 2)).astype(np.int64) - 1)
    return reach, (count == 2 * reach) & (count > LEAST_WORDS)


def line_keys(docs: DataFrame) -> DataFrame:
    """doc_id, line, hash of the words, and hashes of the line's beginning and end."""
    def keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                runs = Runs(part)
                text, number, first, last = worded_lines(part, runs)
                count = last - first
                long = count >= LEAST_WORDS
                full, border = half(count)
                columns = {}
                for name, reach, valid in (("", full, long), ("short_", full // 2, border)):
                    reach = np.where(valid, reach, 0)
                    for side, a, b in (("begin", first, first + reach), ("end", last - reach, last)):
                        key = runs.of(a, b) ^ (reach * 2 + (side == "end")).astype(np.uint64)
                        columns[name + side] = pa.array(key.view(np.int64), mask=~valid)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(part.first + text)),
                    "line": pa.array(number), "whole": pa.array(runs.of(first, last).view(np.int64)),
                    **columns})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        keys, "doc_id long, line long, whole long, begin long, end long, short_begin long, short_end long")


def line_hash(doc_id: np.ndarray, line: np.ndarray, side: int) -> np.ndarray:
    """Hash that names the beginning (``side`` 0) or the end (1) of a line of a document."""
    return mix(mix(doc_id.view(np.uint64)) + (2 * line + side).astype(np.uint64))


def lines_in_question(keyed: DataFrame, shared: KeyFilter) -> DataFrame:
    """``line_hash`` of each side of the lines of ``keyed`` that another line may share."""
    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_id, line = batch["doc_id"].to_numpy(), batch["line"].to_numpy()
            for side, names in enumerate((("begin", "short_begin"), ("end", "short_end"))):
                found = np.zeros(len(line), bool)
                for name in names:
                    there = batch[name].is_valid().to_numpy(zero_copy_only=False)
                    found[there] |= shared.passes(batch[name].drop_null().to_numpy())
                key = line_hash(doc_id[found], line[found], side)
                yield pa.RecordBatch.from_pydict({"key": pa.array(key.view(np.int64))})

    return keyed.select("doc_id", "line", "begin", "end", "short_begin", "short_end").mapInArrow(sides, "key long")


def cut(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> pa.Array:
    """The given spans of ``data`` as strings."""
    offsets = np.append(0, np.cumsum(end - start))
    at = np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], end - start)
    return pa.StringArray.from_buffers(
        len(start), pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data[at]))


def neighbourhoods(docs: DataFrame, asked: KeyFilter) -> DataFrame:
    """Variants of the lines of ``docs`` that have a side (see ``line_hash``) in ``asked``.

    No word of a side that is shared is dropped. Returns doc_id, line, key (hash of the words
    left) and place of the dropped word, -1 for the whole line, which alone carries its text,
    from the first word to the last.
    """
    def variants(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                runs = Runs(part)
                text, number, first, last = worded_lines(part, runs)
                doc_id = batch["doc_id"].to_numpy()[part.first + text]
                long = last - first >= LEAST_WORDS
                begin, end = (long & asked.passes(line_hash(doc_id, number, side)) for side in (0, 1))
                pick = begin | end
                text, number, first, last, begin, end = (
                    x[pick] for x in (text, number, first, last, begin, end))
                count = last - first
                reach, border = half(count)
                reach = np.where(border, reach // 2, reach)
                row = np.repeat(np.arange(len(text)), count)
                place = np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
                free = begin[row] & (place >= reach[row]) | end[row] & (place < (count - reach)[row])
                row, place = row[free], place[free]
                key = np.concatenate([runs.of(first, last),
                                      runs.without(first[row], last[row], first[row] + place)])
                which = np.concatenate([np.arange(len(text)), row])
                written = cut(part.data, runs.words.start[first], runs.words.end[last - 1])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"].take(pa.array(part.first + text[which])),
                    "line": pa.array(number[which]), "key": pa.array(key.view(np.int64)),
                    "place": pa.array(np.concatenate([np.full(len(text), -1), place])),
                    "text": pa.concat_arrays([written, pa.nulls(len(row), pa.string())])})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        variants, "doc_id long, line long, key long, place long, text string")


def one_edit_apart(a: list[str], b: list[str]) -> bool:
    """Whether adding, dropping or replacing at most one word turns ``a`` into ``b``."""
    if len(a) > len(b):
        a, b = b, a
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return len(b) - len(a) < 2 and a[same + (len(a) == len(b)):] == b[same + 1:]


def repeated_keys(rows: DataFrame, name: str) -> DataFrame:
    """Every ``key`` that occurs more than once, stored as ``name``."""
    return stored(rows.groupBy("key").count().where("count > 1").select("key"), name)


def repeated_lines(docs: DataFrame) -> DataFrame:
    """doc_id and line (from 0) of every line that repeats an earlier one.

    Lines are in order of doc_id and place. The earlier line counts even if it repeats
    another itself.
    """
    spark = docs.sparkSession
    docs = docs.where("doc_id is not null and text is not null")
    keyed = stored(line_keys(docs), "line_keys")
    at = F.struct("doc_id", "line")
    # Most lines occur once, so only the others' first places are brought to the lines.
    first = keyed.groupBy("whole").agg(F.min(at).alias("first"), F.count("*").alias("n")).where("n > 1")
    ranked = stored(keyed.join(stored(first.drop("n"), "first_lines"), "whole", "left")
                    .withColumn("again", F.coalesce(at > F.col("first"), F.lit(False)))
                    .drop("whole", "first"), "ranked_lines")
    equal = ranked.where("again").select("doc_id", "line")

    fresh = ranked.where("not again and begin is not null")
    ends = fresh.select(F.explode(F.array("begin", "end", "short_begin", "short_end")).alias("key"))
    shared = KeyFilter(repeated_keys(ends.where("key is not null"), "shared_ends"))
    asked = KeyFilter(stored(lines_in_question(fresh, shared), "asked_lines"))
    variants = stored(neighbourhoods(docs, asked), "line_variants")
    meeting = KeyFilter(repeated_keys(variants, "shared_variants"))
    near = stored(variants.drop("text").where(meeting.column("key")), "meeting_variants")
    # The earliest line stands for all: each line asks only whether a match came before it.
    whole, less = near.where("place < 0"), near.where("place >= 0")
    pairs = None
    for held, matches, on in ((whole, less, ["key"]), (less, whole, ["key"]), (less, less, ["key", "place"])):
        earliest = matches.groupBy(*on).agg(F.min(at).alias("match"))
        found = held.join(earliest, on).where(F.col("match") < at).select("doc_id", "line", "match")
        pairs = pairs.union(found) if pairs else found
    pairs = pairs.groupBy("doc_id", "line").agg(F.min("match").alias("match"))
    return equal.union(verified(pairs, variants.where("place < 0").select("doc_id", "line", "text")))


def verified(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """doc_id and line of the ``pairs`` whose lines are one edit from their match.

    ``texts`` holds doc_id, line and text of every line in question.
    """
    @F.pandas_udf("boolean")
    def close(a: pd.Series, b: pd.Series) -> pd.Series:
        return pd.Series([one_edit_apart(list(x), list(y)) for x, y in zip(a, b)], dtype=bool)

    texts = texts.withColumn("words", F.split("text", r"[ \t-\r]+")).drop("text")
    theirs = texts.select(F.struct("doc_id", "line").alias("match"), F.col("words").alias("earlier"))
    return (pairs.join(texts, ["doc_id", "line"]).join(theirs, "match")
            .where(close("words", "earlier")).select("doc_id", "line"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` without the lines that repeat an earlier one, and ``n_removed``, their number.

    Lines are in order of doc_id and place. A line repeats another if its words are the same,
    or if both have 8 words or more and differ by one. Blank lines stay. Documents that lose
    every line stay with an empty text. A null text or doc_id leaves the row as it is. Rows
    that share an id count as one document and lose the same lines. Other columns are kept,
    but for one named ``n_removed``.
    """
    ship_package(docs.sparkSession)
    work_dir(docs.sparkSession)
    removed = (repeated_lines(docs.select("doc_id", "text")).groupBy("doc_id")
               .agg(F.collect_set(F.col("line").cast("int")).alias("gone"))
               .select(F.col("doc_id").alias("key"), "gone"))
    rows = docs.select(F.struct(*(c for c in docs.columns if c not in ("text", "n_removed"))).alias("row"),
                       F.col("doc_id").cast("long").alias("key"), "text").join(removed, "key", "left")
    pieces = F.split("text", "\n")
    left = F.array_except(F.sequence(F.lit(0), F.size(pieces) - 1), "gone")
    text = F.when(F.col("gone").isNull(), F.col("text")).otherwise(
        F.array_join(F.transform(left, lambda i: pieces[i]), "\n"))
    return rows.select("row.*", text.alias("text"),
                       F.coalesce(F.size("gone"), F.lit(0)).alias("n_removed"))


def run_line_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every document without lines seen before."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return drop_repeated_lines(docs)
