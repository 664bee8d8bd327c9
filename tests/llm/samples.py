"""Small made-up tables and texts for the tests of this folder."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"

#: Made-up texts with white space, case, marks and special strings in odd places.
ODD_TEXTS = [
    "", None, " ", "\n\n  a  b\t\tc ", "a  b  \n c　 d 　", "It's  I'LL we'd é",
    "x <|endoftext|> y<|endoftext|>z  <|startoftext|>", "́a  É ΑΣ Σ.",
    "1234 56.78 ... !!", "\x1c \x1f a\x85 b \x85\n", "aaaaaaa aaaa " + "ab" * 700, "one", "one\n\n",
]


def mixed_texts(count: int, seed: int = 5) -> list[str]:
    """Made-up texts of random pieces, many of them odd."""
    rng = random.Random(seed)
    pieces = [" ", "\n", "  ", "\t", " ", " ", "́", "a", "B", "'s", "é", "1", ".", "<|endoftext|>",
              "the", "and", "ß", "İ", "\x85", "\x1d", "語", "\U0001f600"]
    return ["".join(rng.choices(pieces, k=rng.randint(1, 40))) for _ in range(count)]


def documents(spark, texts):
    """A documents table whose ids count from 1; every column but the id can be null."""
    return spark.createDataFrame(
        [(i, t, None if i % 5 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}",
          None if t is None else len(t)) for i, t in enumerate(texts, 1)], SCHEMA)
