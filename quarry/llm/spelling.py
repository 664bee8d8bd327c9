"""Spelling variants: words of a corpus that are one edit away from a far commoner word.

A word is a row of letter counts. One edit changes the counts by a squared distance of at
most two, and matrix products give these distances for many words at once. Only pairs that
near are compared letter by letter.

Words meet in blocks of equal length and equal numbers of letters of each of a few classes.
An edit moves a word to one of a fixed number of neighbouring blocks, so no pair is missed.
Large blocks are cut into tiles, so no task holds more than a tile and a batch of its guests.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.llm.flat_text import SpanHashes, mix
from quarry.sources.tables import ship_package, stored

#: Letters are counted by code point modulo 32; sharing a count only lets more pairs through.
LETTERS, CLASSES = 32, 5
#: Words of a block that stay in memory while those of its neighbours pass by.
TILE_WORDS = 1024
#: Letters or distances compared at once.
CHUNK = 4_000_000

_WEIGHTS = mix(np.arange(1, CLASSES + 1, dtype=np.uint64))
#: What an edit adds to the number of a block: nothing (a letter of the same class), one letter
#: more, or another class. The opposite edits are found from the other block.
_MOVES = np.array([0, *_WEIGHTS.tolist(), *((a - b) % 2**64 for a, b in combinations(_WEIGHTS.tolist(), 2))],
                  np.uint64)
HOST, OWN_BLOCK, OTHER_BLOCK = range(3)


class Words:
    """Letters, letter counts and hashed halves of a column of words."""

    def __init__(self, column: pa.Array):
        self.names = column
        self.length = pc.utf8_length(column).to_numpy(False).astype(np.int64)
        self.begin = np.cumsum(self.length) - self.length
        self.points = np.frombuffer("".join(column.to_pylist()).encode("utf-32-le", "surrogatepass"), np.uint32)
        owner = np.repeat(np.arange(len(column)), self.length)
        self.counts = np.bincount(owner * LETTERS + self.points % LETTERS, minlength=len(column) * LETTERS
                                  ).reshape(-1, LETTERS)

    def blocks(self) -> np.ndarray:
        """Number of each word's block: a weighted sum of its letters per class."""
        classes = np.arange(LETTERS) % CLASSES
        totals = np.stack([self.counts[:, classes == c].sum(1) for c in range(CLASSES)], 1)
        return (totals.astype(np.uint64) * _WEIGHTS).sum(1, dtype=np.uint64)

    def prepare(self) -> Words:
        """Add what comparisons need."""
        # Sums of squares beyond 2^24 are not exact in 32 bits.
        counts = self.counts.astype(np.float32 if self.length.max(initial=0) < 4096 else np.float64)
        half = -(counts ** 2).sum(1, keepdims=True) / 2
        one = np.ones_like(half)
        self.left, self.right = np.hstack([counts, half, one]), np.hstack([counts, one, half])
        hashes = SpanHashes((self.points % 256).astype(np.uint8))
        end = self.begin + self.length
        self.halves = []
        for shorter in (self.length, np.maximum(self.length - 1, 0)):
            head = shorter // 2
            self.halves.append((hashes.of(self.begin, self.begin + head), hashes.of(end - (shorter - head), end)))
        return self

    def letters(self, which: np.ndarray, length: int) -> np.ndarray:
        return self.points[self.begin[which][:, None] + np.arange(length)]


def one_edit_apart(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Whether rows of letters differ by exactly one inserted, deleted or replaced letter."""
    if a.shape[1] > b.shape[1]:
        a, b = b, a
    n = a.shape[1]
    if b.shape[1] == n:
        return (a != b).sum(1) == 1
    ahead = np.cumprod(a == b[:, :n], 1, dtype=np.int8).sum(1, dtype=np.int64)
    behind = np.cumprod((a == b[:, 1:])[:, ::-1], 1, dtype=np.int8).sum(1, dtype=np.int64)
    return ahead + behind >= n


def near_pairs(x: Words, hosts: slice, y: Words, guests: slice) -> tuple[np.ndarray, np.ndarray]:
    """Positions (in ``x``, in ``y``) of the words that are one edit apart."""
    pairs = []
    step = max(1, CHUNK // (hosts.stop - hosts.start))
    for first in range(guests.start, guests.stop, step):
        other = y.right[first:min(first + step, guests.stop)]
        # The product is minus half the squared distance of the letter counts.
        near = np.flatnonzero(x.left[hosts] @ other.T >= -1)
        a, b = near // len(other) + hosts.start, near % len(other) + first
        # One edit leaves the first or the second half of the shorter word as it is.
        longer = y.length[b] - x.length[a]
        for more in (-1, 0, 1):
            here = longer == more
            i, j = a[here], b[here]
            own, guest = x.halves[more < 0], y.halves[more > 0]
            same = (own[0][i] == guest[0][j]) | (own[1][i] == guest[1][j])
            pairs.append((i[same], j[same]))
    a, b = (np.concatenate(side) for side in zip(*pairs))
    kept = [np.empty(0, np.int64)]
    for n in np.unique(x.length[a]):
        for more in (-1, 0, 1):
            here = np.flatnonzero((x.length[a] == n) & (y.length[b] == n + more))
            for part in np.array_split(here, 1 + len(here) * int(n) // CHUNK):
                kept.append(part[one_edit_apart(x.letters(a[part], n), y.letters(b[part], n + more))])
    chosen = np.concatenate(kept)
    return a[chosen], b[chosen]


def placed_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add each word's block and the blocks that one edit can lead to."""
    for batch in batches:
        block = Words(batch["word"]).blocks()
        near = (block[:, None] + _MOVES).ravel().view(np.int64)
        upto = np.arange(0, len(near) + 1, len(_MOVES), dtype=np.int32)
        yield pa.RecordBatch.from_arrays(
            [batch["word"], batch["n"], pa.array(block.view(np.int64)), pa.ListArray.from_arrays(upto, near)],
            ["word", "n", "block", "near"])


def best_of(own: Words, n: np.ndarray, a: np.ndarray, other: Words, b: np.ndarray) -> pa.RecordBatch:
    """Per word at positions ``a`` of ``own``: its near words at ``b`` of ``other``, counted, and
    the commonest by their numbers ``n``."""
    rank = np.empty(len(b), np.int64)
    rank[pc.sort_indices(other.names.take(pa.array(b))).to_numpy()] = np.arange(len(b))
    order = np.lexsort((rank, -n[b], a))
    a, b = a[order], b[order]
    first = np.flatnonzero(np.diff(a, prepend=-1))
    return pa.RecordBatch.from_arrays(
        [own.names.take(pa.array(a[first])), pa.array(np.diff(first, append=len(a))),
         pa.array(n[b[first]]), other.names.take(pa.array(b[first]))], ["word", "n_near", "form_n", "form"])


def best_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For words that are near another one of their tile: how many, and the commonest.

    Rows come in order of tile, its own words before its guests. One batch of guests is
    compared at a time. Guests from the same block are hosts elsewhere and get nothing here.
    """
    tile, hosts = None, []
    for batch in batches:
        tiles, role = batch["tile"].to_numpy(), batch["role"].to_numpy()
        words, n = Words(batch["word"]).prepare(), batch["n"].to_numpy()
        cuts = [0, *(np.flatnonzero(np.diff(tiles)) + 1), len(tiles)]
        for begin, end in zip(cuts[:-1], cuts[1:]):
            own, near = (begin + int(x) for x in np.searchsorted(role[begin:end], [OWN_BLOCK, OTHER_BLOCK]))
            if tiles[begin] != tile:
                tile, hosts = tiles[begin], []
            if own > begin:
                hosts.append((words, n, slice(begin, own)))
            if own == end:
                continue
            for host, host_n, where in hosts:
                a, b = near_pairs(host, where, words, slice(own, end))
                if len(a):
                    yield best_of(host, n, a, words, b)
                    if (lent := b >= near).any():
                        yield best_of(words, host_n, b[lent], host, a[lent])


def spelling_variants(words: DataFrame, least_length: int = 7, least_uses: int = 2,
                      ratio: int = 10) -> DataFrame:
    """word, form, root, n, n_near and form_n for each different ``word`` of the rows.

    Words of at least ``least_length`` code points and ``least_uses`` rows (n) take part;
    null is no word. ``n_near`` others differ from the word by one inserted, deleted or
    replaced code point. The commonest of them, the first by code points if several are, is
    its ``form`` if it is at least ``ratio`` times as common as the word, else there is none.
    ``root`` follows forms to the last one; it is the word itself if it has no form.
    """
    ship_package(words.sparkSession)
    vocabulary = stored(words.where(F.length("word") >= least_length).groupBy("word")
                        .agg(F.count("*").alias("n")).where(F.col("n") >= least_uses)
                        .mapInArrow(placed_words, "word string, n long, block long, near array<long>"),
                        "spelling")
    tiles = vocabulary.groupBy("block").agg(F.ceil(F.count("*") / TILE_WORDS).alias("tiles"))
    hosts = vocabulary.join(tiles, "block").select(
        "block", F.expr("pmod(xxhash64(word), tiles)").alias("part"), F.lit(HOST).alias("role"), "word", "n")
    role = F.when(F.col("move") == 0, OWN_BLOCK).otherwise(OTHER_BLOCK)
    guests = vocabulary.select("word", "n", F.posexplode("near").alias("move", "block")).join(tiles, "block").select(
        "block", F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("part"), role.alias("role"), "word", "n")
    meetings = hosts.union(guests).select(F.xxhash64("block", "part").alias("tile"), "role", "word", "n")
    # A fixed number keeps Spark from merging partitions that are small but take long.
    parts = int(words.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    met = (meetings.repartition(parts, "tile").sortWithinPartitions("tile", "role")
           .mapInArrow(best_neighbours, "word string, n_near long, form_n long, form string"))
    best = met.groupBy("word").agg(F.sum("n_near").alias("n_near"),
                                   F.min(F.struct(-F.col("form_n"), "form")).alias("best"))
    linked = F.col("form_n") >= ratio * F.col("n")
    judged = stored(
        vocabulary.select("word", "n").join(best, "word", "left")
        .select("word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.col("best.form").alias("form"),
                (-F.col("best.col1")).alias("form_n"))
        .withColumns({"form": F.when(linked, F.col("form")), "form_n": F.when(linked, F.col("form_n"))}),
        "spelling")
    # Each form is at least ``ratio`` times as common, which bounds the length of a chain.
    most = judged.agg(F.max("form_n")).first()[0] or 1
    chain = math.ceil(math.log(most, ratio)) + 1 if ratio > 1 else most
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(math.ceil(math.log2(chain + 1))):
        later = roots.select(F.col("word").alias("root"), F.col("root").alias("later"))
        roots = stored(roots.join(later, "root", "left").select(
            "word", F.coalesce("later", "root").alias("root")), "spelling")
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def letter_runs(docs: DataFrame, least_length: int = 1) -> DataFrame:
    """(doc_id, word) for every run of at least so many Latin letters, with A-Z in lower case."""
    word = F.explode(F.regexp_extract_all("text", F.lit(rf"[A-Za-zÀ-ÿ]{{{least_length},}}"), F.lit(0)))
    # ``lower`` is fast but would also change accented capitals.
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    lowered = F.when(F.octet_length("word") == F.length("word"), F.lower("word")).otherwise(
        F.translate("word", capitals, capitals.lower()))
    return docs.select("doc_id", word.alias("word")).select("doc_id", lowered.alias("word"))
