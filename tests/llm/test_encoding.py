"""Token files and byte-pair encoding against the tokenizers library, text by text."""

from __future__ import annotations

import hashlib
import os
import zlib

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from quarry.llm import bpe, encoding, flat_text, token_files
from quarry.sources.tables import fresh_path
from samples import ODD_TEXTS, SCHEMA, documents, mixed_texts

TEXTS = ODD_TEXTS + mixed_texts(600) + ["same text"] * 3


def library(name):
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))


def expected(name):
    return [x.ids for x in library(name).encode_batch([t or "" for t in TEXTS],
                                                      add_special_tokens=False)]


@pytest.mark.parametrize("wide", [False, True])
def test_token_files_hold_every_document_in_order(spark, wide):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = fresh_path(spark, "token_files")
    docs = documents(spark, TEXTS).withColumnRenamed("n_chars", "start").repartition(5)
    token_files.write_token_files(docs, folder, path, end_id=2, wide=wide)
    got = {r.doc_id: r for r in token_files.read_token_files(spark, folder).collect()}
    start = 0
    for i, ids in enumerate(expected("byte_bpe_50k.json"), 1):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == [*ids, 2]
        assert got[i].start == start
        start += len(ids) + 1
    assert len(got) == len(TEXTS)


def test_token_files_of_null_ids_and_of_no_documents(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    for rows, want in (([], []), ([(None, "a", None, None, None), (3, None, None, None, None)],
                                  [(None, 0), (3, 2)])):
        folder = fresh_path(spark, "token_files")
        token_files.write_token_files(spark.createDataFrame(rows, SCHEMA), folder, path, 2)
        got = token_files.read_token_files(spark, folder).collect()
        assert sorted(((r.doc_id, r.start) for r in got), key=str, reverse=True) == want


def test_words_of_a_large_vocabulary_are_encoded_once():
    handed = []

    def lengths(pieces):
        handed.append(len(pieces))
        sizes = np.fromiter(map(len, pieces), np.int64, len(pieces))
        return np.repeat(sizes, sizes).astype(np.uint32), sizes

    encoder = encoding.PieceEncoder(flat_text.words, lengths)
    # Made-up words, each different.
    texts = pa.array([" ".join(f"w{i:06}" for i in range(a, a + 1000)) for a in range(0, 800_000, 1000)])
    for _ in range(2):
        assert sum(len(ids) for _, (ids, _) in encoder.texts(texts)) == 7 * 800_000
    assert sum(handed) == 800_000


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_ids_stay_right_when_no_more_words_are_remembered(monkeypatch, name):
    monkeypatch.setattr(encoding, "_LOADED", {})
    monkeypatch.setattr(encoding, "MAX_REMEMBERED", 50)
    monkeypatch.setattr(encoding, "TEXT_AT_ONCE", 300)
    monkeypatch.setattr(encoding, "ENCODED_AT_ONCE", 7)
    encoder = encoding.library_encoder(encoding.tokenizer_file(name))
    got = [ids[a:b].tolist() for _, (ids, bounds) in encoder.texts(pa.array(TEXTS))
           for a, b in zip(bounds, bounds[1:])]
    assert got == expected(name)


def test_merge_rounds_equal_the_library(spark):
    tokenizer = library("word_bpe_49k.json")
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    got = {r.doc_id: r for r in bpe.encode_and_decode(documents(spark, TEXTS), path).collect()}
    for i, ids in enumerate(expected("word_bpe_49k.json"), 1):
        assert np.frombuffer(got[i].ids, "<u4").tolist() == ids, TEXTS[i - 1]
        assert got[i].decoded == tokenizer.decode(ids, skip_special_tokens=False)
    assert len(got) == len(TEXTS)


def test_digests_on_the_documents_table(spark, tables_small):
    docs = {r.doc_id: r.text or "" for r in
            spark.read.parquet(f"{tables_small}/documents.parquet").collect()}
    words, spaced = library("word_bpe_49k.json"), library("byte_bpe_50k.json")
    for r in bpe.run_round_trip(spark, tables_small).collect():
        ids = words.encode(docs[r.doc_id], add_special_tokens=False).ids
        text = words.decode(ids, skip_special_tokens=False)
        assert tuple(r)[1:] == (len(ids), hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest(),
                                hashlib.sha256(text.encode()).hexdigest())
    start = 0
    for r in sorted(token_files.run_token_files(spark, tables_small).collect()):
        ids = [*spaced.encode(docs[r.doc_id], add_special_tokens=False).ids, 2]
        assert tuple(r)[1:] == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
