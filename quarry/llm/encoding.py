"""Token ids of whole texts from a tokenizer file, encoding each distinct word once.

The splitting rules of both supported kinds of vocabulary never let a token reach across
the start of a run of white space, so a text's ids are the ids of its pieces in turn.
Prose repeats its words, so a worker encodes each distinct piece once and copies ids.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from quarry.llm.flat_text import IS_SPACE, Slice, Spans, SpanHashes, slices, text_of, words

#: Distinct pieces a worker remembers; those met later are encoded for each slice anew.
MAX_REMEMBERED = 1_000_000
#: Bytes of text encoded at once; more of it repeats more pieces.
TEXT_AT_ONCE = 2_000_000
#: Pieces handed to the library as the words of one text; bounds the objects it makes.
ENCODED_AT_ONCE = 1_000


class Ids(NamedTuple):
    """Token ids of consecutive texts in one array; text i has ids[bounds[i]:bounds[i+1]]."""

    ids: np.ndarray
    bounds: np.ndarray


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a vocabulary file in ``folder``, by default the one TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def spaced_pieces(part: Slice) -> Spans:
    """Cut texts before every run of white space that follows another character."""
    data = part.data
    space = IS_SPACE[data]
    cut = np.flatnonzero(space[1:] & ~space[:-1]) + 1
    one, two, three = (data[np.maximum(cut - k, 0)] for k in (1, 2, 3))
    # White space beyond ASCII belongs to the run: U+0085, U+00A0, U+1680, U+2000 to U+200A,
    # U+2028, U+2029, U+202F, U+205F, U+3000.
    wide = ((two == 0xC2) & ((one == 0x85) | (one == 0xA0))
            | (three == 0xE1) & (two == 0x9A) & (one == 0x80)
            | (three == 0xE2) & (two == 0x80) & ((one <= 0x8A) | (one == 0xA8) | (one == 0xA9)
                                                 | (one == 0xAF)) & (one >= 0x80)
            | (three == 0xE2) & (two == 0x81) & (one == 0x9F)
            | (three == 0xE3) & (two == 0x80) & (one == 0x80))
    begins = np.zeros(len(data), bool)
    begins[cut[~wide]] = True
    begins[part.starts[part.ends > part.starts]] = True
    start = np.flatnonzero(begins)
    text = text_of(part, start)
    end = np.append(start[1:], len(data)) if len(start) else start
    return Spans(start, np.minimum(end, part.ends[text]), text)


class PieceEncoder:
    """Encode texts piece by piece.

    ``pieces`` cuts a slice of texts so that a text's ids are those of its pieces in turn.
    ``encode`` returns the ids of many pieces as a flat array with their counts.
    """

    def __init__(self, pieces: Callable[[Slice], Spans],
                 encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]]):
        self.pieces, self.encode = pieces, encode
        # Sorted hashes of the remembered pieces and their rows in ``bounds``. The largest key
        # stands for an empty piece, so every hash has a place before or at it.
        self.keys = np.array([2**64 - 1], np.uint64)
        self.rows = np.zeros(1, np.int64)
        self.ids = np.empty(1 << 16, np.uint32)
        self.bounds = np.zeros(2, np.int64)

    def _learn(self, data: np.ndarray, spans: Spans, keys: np.ndarray) -> np.ndarray:
        """Rows of the pieces with these sorted hashes, after encoding those not met before."""
        at = np.searchsorted(self.keys, keys)
        rows = self.rows[at]
        new = np.flatnonzero(self.keys[at] != keys)
        if len(new):
            raw = data.tobytes()
            ids, counts = self.encode([raw[a:b].decode() for a, b in zip(
                spans.start[new].tolist(), spans.end[new].tolist())])
            used = self.bounds[-1]
            if used + len(ids) > len(self.ids):
                self.ids = np.concatenate(
                    [self.ids[:used], np.empty(used + 2 * len(ids), np.uint32)])
            self.ids[used:used + len(ids)] = ids
            rows[new] = np.arange(len(new)) + len(self.bounds) - 1
            self.bounds = np.concatenate([self.bounds, used + np.cumsum(counts)])
            if len(self.keys) < MAX_REMEMBERED:
                self.keys = np.insert(self.keys, at[new], keys[new])
                self.rows = np.insert(self.rows, at[new], rows[new])
        return rows

    def slice_ids(self, part: Slice) -> Ids:
        spans = self.pieces(part)
        if not len(spans.start):
            return Ids(np.empty(0, np.uint32), np.zeros(len(part.starts) + 1, np.int64))
        hashes = SpanHashes(part.data).of(spans.start, spans.end)
        keys, first, which = np.unique(hashes, return_index=True, return_inverse=True)
        rows = self._learn(part.data, Spans(*(x[first] for x in spans)), keys)[which]
        begin = self.bounds[rows]
        length = self.bounds[rows + 1] - begin
        done = np.concatenate([[0], np.cumsum(length)])
        at = np.repeat(begin - done[:-1], length)
        at += np.arange(done[-1])
        self.bounds = self.bounds[:len(self.keys) + 1]
        upto = np.searchsorted(spans.text, np.arange(len(part.starts) + 1))
        return Ids(self.ids[at], done[upto])

    def texts(self, column: pa.Array):
        """Yield (first row, Ids) for runs of rows of a string column; null is empty."""
        for part in slices(column, TEXT_AT_ONCE):
            yield part.first, self.slice_ids(part)


_LOADED: dict[str, PieceEncoder] = {}


def library_encoder(path: str) -> PieceEncoder:
    """Encoder over the ``tokenizers`` library for a vocabulary file (one per worker).

    Fits vocabularies that drop white space, and byte-level ones that join a single space
    to the word after it. Strings of special tokens become those tokens.
    """
    if path not in _LOADED:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        tokenizer.no_truncation()
        tokenizer.no_padding()

        def encode(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
            # As words of one text, pieces are still encoded one by one, but at less cost.
            ids, owners = [np.empty(0, np.uint32)], [np.empty(0, np.int64)]
            for i in range(0, len(pieces), ENCODED_AT_ONCE):
                found = tokenizer.encode(pieces[i:i + ENCODED_AT_ONCE], is_pretokenized=True,
                                         add_special_tokens=False)
                ids.append(np.array(found.ids, np.uint32))
                owners.append(np.array(found.word_ids, np.int64) + i)
            return np.concatenate(ids), np.bincount(np.concatenate(owners), minlength=len(pieces))

        drops_space = not tokenizer.encode(" \n ", add_special_tokens=False).ids
        _LOADED[path] = PieceEncoder(words if drops_space else spaced_pieces, encode)
    return _LOADED[path]
