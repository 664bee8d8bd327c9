"""Groups of documents that share most of their word shingles.

A document is the set of its shingles, runs of a few words. Hashing the set with one random
permutation yields two signature values, the least and the greatest hash, so half as many
permutations are needed as with minima alone. Signatures are cut into bands; documents that
agree in a band are compared on their whole sets.

Groups can be huge, so not all pairs are compared. Documents with equal sets count once.
Each band's documents are first compared with one of them; what that leaves in different
groups although a band is shared is then compared across the groups only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quarry.llm.components import connected_components
from quarry.llm.flat_text import (CASELESS, Slice, SpanHashes, mix, per_text, powers, slices, windows,
                                  words)
from quarry.sources.tables import read_table, ship_package, work_dir

#: Bands of 5 values each: of pairs at a similarity of 0.8, all but 1 in 30,000 share a band.
BANDS, BAND_VALUES = 26, 5
PERMUTATIONS = BANDS * BAND_VALUES // 2


def shingle_sets(part: Slice, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's different shingles, sorted within the text, and their counts.

    Words are compared without regard to the case of A-Z. A text of fewer than ``size``
    words has its whole word sequence as one shingle, and none without words.
    """
    spans = words(part)
    hashes = SpanHashes(part.data, CASELESS).of(spans.start, spans.end)
    shingle, first = windows(hashes, spans.text, size)
    n_words = per_text(spans.text, len(part.starts))
    begin = np.cumsum(n_words) - n_words
    short = np.flatnonzero((n_words > 0) & (n_words < size))
    factors = powers(3, size)
    whole = np.zeros(len(short), np.uint64)
    for i in range(size - 1):
        here = n_words[short] > i
        whole[here] += hashes[begin[short[here]] + i] * factors[i]
    n_shingles = np.maximum(n_words - size + 1, 0)
    shingle = np.insert(shingle, np.cumsum(n_shingles)[short], mix(whole + n_words[short].astype(np.uint64)))
    n_shingles[short] = 1
    sets = [np.unique(x) for x in np.split(shingle, np.cumsum(n_shingles)[:-1])]
    return np.concatenate(sets), np.fromiter(map(len, sets), np.int64, len(sets))


def band_keys(shingles: np.ndarray, begins: np.ndarray) -> np.ndarray:
    """A row of band keys for each set; the sets start at ``begins`` and none is empty."""
    rng = np.random.default_rng(7)
    factor, offset = rng.integers(1, 2**63, (2, PERMUTATIONS), dtype=np.uint64)
    lowest, highest = np.empty((2, PERMUTATIONS, len(begins)), np.uint64)
    for i in range(PERMUTATIONS):
        permuted = (shingles ^ offset[i]) * (factor[i] | np.uint64(1))
        lowest[i] = np.minimum.reduceat(permuted, begins)
        highest[i] = np.maximum.reduceat(permuted, begins)
    values = np.concatenate([lowest, highest]).reshape(BANDS, BAND_VALUES, len(begins))
    keys = np.arange(BANDS, dtype=np.uint64)[:, None]
    for i in range(BAND_VALUES):
        keys = mix(keys * np.uint64(31) + values[:, i])
    return keys.T


def sketches(docs: DataFrame, size: int) -> DataFrame:
    """doc_id, n_shingles, two hashes of the whole set, and band keys (none for no words)."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                shingles, counts = shingle_sets(part, size)
                full = counts > 0
                begins = (np.cumsum(counts) - counts)[full]
                whole = np.zeros((2, len(counts)), np.uint64)
                keys = np.empty((0, BANDS), np.uint64)
                if len(begins):
                    for i in range(2):
                        whole[i, full] = np.add.reduceat(mix(shingles + np.uint64(i)), begins)
                    keys = band_keys(shingles, begins)
                upto = np.concatenate([[0], np.cumsum(full * BANDS)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][part.first:part.first + len(counts)], pa.array(counts),
                    pa.array(whole[0].view(np.int64)), pa.array(whole[1].view(np.int64)),
                    pa.ListArray.from_arrays(pa.array(upto), pa.array(keys.ravel().view(np.int64))),
                ], ["doc_id", "n_shingles", "set_1", "set_2", "bands"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        sketch, "doc_id long, n_shingles long, set_1 long, set_2 long, bands array<long>")


def confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose whole shingle sets overlap by ``percent`` of their union."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def sets(column: pa.Array) -> Iterator[np.ndarray]:
            for part in slices(column):
                shingles, counts = shingle_sets(part, size)
                yield from np.split(shingles, np.cumsum(counts)[:-1])

        for batch in batches:
            linked = []
            for x, y in zip(sets(batch["text_a"]), sets(batch["text_b"])):
                shared = len(np.intersect1d(x, y, assume_unique=True))
                linked.append(100 * shared >= percent * (len(x) + len(y) - shared))
            yield batch.select(["a", "b"]).filter(pa.array(linked, pa.bool_()))

    left, right = (texts.select(F.col("doc_id").alias(x), F.col("text").alias(f"text_{x}"))
                   for x in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "text_a", "text_b").mapInArrow(
        compare, "a long, b long")


def meetings(rare: DataFrame, percent: int) -> DataFrame:
    """Pairs of rows of ``rare`` with a shingle in common, one of them ``outside``.

    ``rare`` has shingle, member, part, n (size of the set), place (of the shingle in it, rarest
    first) and outside; the sides are told apart by _a and _b. At most n - overlap shingles of a
    set come before the first shared one. The overlap must be largest where the other set is no
    smaller, so the smaller set, a, meets others only in fewer places. Pages of one template that
    are just too different thus don't meet in the template.
    """
    left, right = (rare.select("shingle", *(F.col(c).alias(f"{c}_{x}") for c in
                                            ("member", "part", "n", "place", "outside"))) for x in "ab")
    left = left.where((100 + percent) * (F.col("n_a") - F.col("place_a") + 1) >= 2 * percent * F.col("n_a"))
    return left.where("outside_a").join(right, "shingle").union(
        left.where("not outside_a").join(right.where("outside_b"), "shingle"))


def possible_pairs(members: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs (a, b) of different ``part`` that can still be linked, for members of bands that
    hold several parts.

    Sets that are alike enough must share one of their rarest shingles: of n shingles all but
    so many are shared that the first few, rarest first, cannot all be missing. An edited copy
    that is too far from its original is rare in just these places, so it meets only copies
    with the same edits, not the whole group. In each band one side is outside its largest part.
    """
    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch["text"]):
                shingles, counts = shingle_sets(part, size)
                ids = batch["doc_id"][part.first:part.first + len(counts)].to_numpy(False)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(ids, counts)), pa.array(shingles.view(np.int64)),
                     pa.array(np.repeat(counts, counts))], ["member", "shingle", "n"])

    largest = (members.groupBy("band", "part").count().groupBy("band")
               .agg(F.max(F.struct("count", "part"))["part"].alias("largest")))
    mixed = (members.join(largest, "band").groupBy("member", "part")
             .agg(F.max(F.col("part") != F.col("largest")).alias("outside")).checkpoint())
    shingles = (texts.join(mixed.select(F.col("member").alias("doc_id")), "doc_id", "left_semi")
                .mapInArrow(explode, "member long, shingle long, n long").checkpoint())
    rarity = Window.partitionBy("member").orderBy("uses", "shingle")
    rare = (shingles.join(shingles.groupBy("shingle").agg(F.count("*").alias("uses")), "shingle")
            .withColumn("place", F.row_number().over(rarity))
            .where((100 * (F.col("place") - 1) <= (100 - percent) * F.col("n")) & (F.col("uses") > 1))
            .join(mixed, "member").checkpoint())
    within = (F.col("n_a") <= F.col("n_b")) & (100 * F.col("n_a") >= percent * F.col("n_b"))
    for x in "ab":  # what is left of each set can still hold the overlap
        within &= (100 + percent) * (F.col(f"n_{x}") - F.col(f"place_{x}") + 1) >= (
            percent * (F.col("n_a") + F.col("n_b")))
    return (meetings(rare, percent).where(within & (F.col("part_a") != F.col("part_b")))
            .select(F.least("member_a", "member_b").alias("a"), F.greatest("member_a", "member_b").alias("b"))
            .distinct())


def near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for each row of ``docs``.

    Two documents are linked if their sets of ``size``-word shingles share at least
    ``percent`` of their union. ``component_id`` is the smallest id that links reach, the
    document's own if none do, and only that document is ``kept``. Documents without words
    are linked with nothing. Rows that share an id count as one document and stay or go
    together; a row without an id is kept and has no component.
    """
    spark = docs.sparkSession
    ship_package(spark)
    work_dir(spark)
    sketched = sketches(docs, size).checkpoint()
    same = ["n_shingles", "set_1", "set_2"]
    classes = (sketched.where("n_shingles > 0 and doc_id is not null").groupBy(*same)
               .agg(F.min("doc_id").alias("member"), F.first("bands").alias("bands")).checkpoint())

    def alike(x: str, y: str):
        return 100 * F.least(x, y) >= percent * F.greatest(x, y)

    banded = classes.select("member", "n_shingles", F.explode("bands").alias("band"))
    crowded = (banded.groupBy("band")
               .agg(F.min(F.struct("member", "n_shingles")).alias("first"), F.max("member").alias("last"))
               .where("first.member < last").select("band", "first").checkpoint())
    members = banded.join(crowded, "band").checkpoint()
    texts = (docs.select(F.col("doc_id").cast("long"), "text")
             .join(members.select(F.col("member").alias("doc_id")).distinct(), "doc_id", "left_semi")
             .checkpoint())
    with_first = (members.where(F.col("member") > F.col("first.member"))
                  .where(alike("n_shingles", "first.n_shingles"))
                  .select(F.col("first.member").alias("a"), F.col("member").alias("b")).distinct())
    links = confirmed(with_first, texts, size, percent).checkpoint()

    grouped = (members.join(connected_components(links), F.col("member") == F.col("node"), "left")
               .select("band", "member", "n_shingles", F.coalesce("component", "member").alias("part")))
    split = (grouped.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"))
             .where("low < high").select("band"))
    rest = grouped.join(split, "band")
    across = (possible_pairs(rest, texts, size, percent)
              .join(with_first, ["a", "b"], "left_anti"))
    links = links.union(confirmed(across, texts, size, percent))
    found = connected_components(links)
    reached = (classes.join(found, F.col("member") == F.col("node"), "left")
               .select(*same, F.coalesce("component", "member").alias("component")).checkpoint())
    component = F.when(F.col("doc_id").isNotNull(), F.coalesce("component", "doc_id"))
    return sketched.join(reached, same, "left").select(
        "doc_id", "n_shingles", component.alias("component_id"),
        F.col("doc_id").eqNullSafe(component).alias("kept"))


def run_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents by four-word shingles."""
    return near_duplicates(read_table(spark, tables_dir, "documents"), size=4)
