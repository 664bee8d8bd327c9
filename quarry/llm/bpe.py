"""Byte-pair encoding and decoding in batched array rounds.

The symbols of many words lie in one flat array. Each round finds every word's
lowest-ranked pair by binary search over the sorted pair keys, merges it wherever it
occurs in that word, and drops words that have no pair left.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import PieceEncoder, tokenizer_file
from quarry.llm.flat_text import words
from quarry.sources.tables import read_table, ship_package

NO_RANK = np.int64(2**62)


class PairMerger:
    """Merge rules of a vocabulary as sorted arrays."""

    def __init__(self, vocabulary: dict[str, int], merges: list[tuple[str, str]], suffix: str):
        self.size = max(vocabulary.values()) + 1
        key = np.array([vocabulary[a] * self.size + vocabulary[b] for a, b in merges], np.int64)
        order = np.argsort(key, kind="stable")
        self.key, self.rank = key[order], order.astype(np.int64)
        made = np.array([vocabulary[a + b] for a, b in merges], np.int64)
        self.made = made[order]
        letters = [x for x in vocabulary if len(x) == 1]
        self.inner = np.zeros(max(map(ord, letters)) + 1, np.int64)
        self.final = self.inner.copy()
        for x in letters:
            self.inner[ord(x)] = vocabulary[x]
            self.final[ord(x)] = vocabulary[x + suffix]

    def encode(self, spelled: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of non-empty words in order, flat, and the number of ids of each word."""
        length = np.fromiter(map(len, spelled), np.int64, len(spelled))
        letters = np.frombuffer("".join(spelled).encode("utf-32-le"), "<u4")
        symbol, word = self.inner[letters], np.repeat(np.arange(len(spelled)), length)
        last = np.cumsum(length) - 1
        symbol[last] = self.final[letters[last]]
        done = []
        while len(symbol):
            rank, at = self._ranks(symbol, word)
            begins = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            lowest = np.minimum.reduceat(rank, begins)
            size = np.diff(np.append(begins, len(word)))
            ended = np.repeat(lowest == NO_RANK, size)
            done.append((word[ended], symbol[ended]))
            merge = (rank == np.repeat(lowest, size)) & ~ended
            # In a run of one repeated symbol only every second pair can merge.
            places = np.flatnonzero(merge)
            fresh = np.append(True, np.diff(places) != 1)[:len(places)]
            nth = np.arange(len(places)) - np.flatnonzero(fresh)[np.cumsum(fresh) - 1]
            places = places[nth % 2 == 0]
            symbol[places] = self.made[at[places]]
            keep = ~ended
            keep[places + 1] = False
            symbol, word = symbol[keep], word[keep]
        if not done:
            return np.empty(0, np.uint32), length
        word, ids = (np.concatenate(x) for x in zip(*done))
        order = np.argsort(word, kind="stable")
        return ids[order].astype(np.uint32), np.bincount(word, minlength=len(spelled))

    def _ranks(self, symbol: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rank of each symbol's pair with the next one, and its place in the rules."""
        pair = symbol[:-1] * self.size + symbol[1:]
        at = np.minimum(np.searchsorted(self.key, pair), len(self.key) - 1)
        found = (self.key[at] == pair) & (word[:-1] == word[1:])
        return np.append(np.where(found, self.rank[at], NO_RANK), NO_RANK), np.append(at, 0)


class WordEncoder:
    """Encode and decode with a vocabulary file that marks word ends and drops white space.

    The file's own normalization and split rules turn a text into words; the merges are
    done here. Strings of special tokens in a text become those tokens.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        with open(path, encoding="utf-8") as file:
            rules = json.load(file)
        model = rules["model"]
        library = Tokenizer.from_file(path)
        self.normalize = library.normalizer.normalize_str
        self.split = library.pre_tokenizer.pre_tokenize_str
        self.special = {x["content"]: x["id"] for x in rules["added_tokens"]}
        self.specials = re.compile("(" + "|".join(map(re.escape, self.special)) + ")")
        self.merger = PairMerger(model["vocab"], [tuple(x) for x in model["merges"]],
                                 model["end_of_word_suffix"])
        names = {i: x for x, i in [*model["vocab"].items(), *self.special.items()]}
        self.names = [names.get(i, "") for i in range(max(names) + 1)]
        self.texts = PieceEncoder(words, self.encode_pieces).texts

    def encode_pieces(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        spelled: list[str] = []
        owner: list[int] = []
        fixed: list[tuple[int, int]] = []  # position among the words, id of a special token
        for i, piece in enumerate(pieces):
            if piece.isascii() and piece.isalpha():
                spelled.append(piece.lower())
                owner.append(i)
                continue
            for part in self.specials.split(piece):
                if part in self.special:
                    fixed.append((len(spelled), self.special[part]))
                    found = ["a"]  # holds the place until its id is put in
                else:
                    found = [x for x, _ in self.split(self.normalize(part))] if part else []
                spelled += found
                owner += [i] * len(found)
        ids, counts = self.merger.encode(spelled)
        if fixed:
            place, special = np.array(fixed).T
            ids[(np.cumsum(counts) - counts)[place]] = special
        return ids, np.bincount(owner, counts, len(pieces)).astype(np.int64)

    def decode(self, ids: np.ndarray) -> str:
        """Token strings joined by single spaces, special tokens included."""
        return " ".join(map(self.names.__getitem__, ids.tolist()))


_LOADED: dict[str, WordEncoder] = {}


def word_encoder(path: str) -> WordEncoder:
    if path not in _LOADED:
        _LOADED[path] = WordEncoder(path)
    return _LOADED[path]


def encode_and_decode(docs: DataFrame, vocabulary: str) -> DataFrame:
    """doc_id, ids (binary, 32-bit little-endian unsigned) and decoded text of each row.

    A null or blank text has no ids and decodes to an empty text. Rows are handled one by
    one: repeated rows give repeated results, and other columns play no part.
    """
    ship_package(docs.sparkSession)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = word_encoder(vocabulary)
        for batch in batches:
            for first, (ids, bounds) in encoder.texts(batch["text"]):
                n = len(bounds) - 1
                yield pa.RecordBatch.from_arrays([
                    batch["doc_id"][first:first + n],
                    pa.Array.from_buffers(pa.large_binary(), n, [
                        None, pa.py_buffer(bounds * 4), pa.py_buffer(ids.astype("<u4"))]),
                    pa.array([encoder.decode(ids[a:b]) for a, b in zip(bounds, bounds[1:])],
                             pa.large_string()),
                ], ["doc_id", "ids", "decoded"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        encode, "doc_id long, ids binary, decoded string")


def run_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Digests of every document's ids and decoded text."""
    return encode_and_decode(read_table(spark, tables_dir, "documents"),
                             tokenizer_file("word_bpe_49k.json")).select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))
