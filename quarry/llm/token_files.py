"""Token ids of a corpus in flat binary files that training jobs map into memory.

A folder holds, for each part of the corpus in document order:

* ``<part>.tokens``    -- unsigned little-endian ids, 16 bits wide if the vocabulary allows
  it, else 32 (``index.json`` says which);
* ``<part>.offsets``   -- 64-bit offsets of its documents in that file, in ids, and the end;
* ``<part>.documents`` -- the 64-bit document ids (the least value stands for null);

and ``index.json``, which lists the parts with the number of ids before each.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.encoding import library_encoder, tokenizer_file
from quarry.sources.tables import fresh_path, read_table, ship_package

NO_ID = np.iinfo(np.int64).min
#: Ids handed over at once when files are read.
READ_IDS = 4_000_000


def write_token_files(docs: DataFrame, folder: str, vocabulary: str, end_id: int,
                      wide: bool = False) -> None:
    """Encode ``text`` of every document, end each with ``end_id``, and write ``folder``.

    Documents are stored in ascending order of ``doc_id`` (null first; rows that share an id
    in any order). A null text is empty and leaves only its end id. An empty table leaves an
    index without parts. ``wide`` writes 32-bit ids, as vocabularies over 65,536 need.
    Each attempt of a task writes files of its own and the index names those of the
    attempt that counted, so lost executors leave nothing wrong behind.
    """
    ship_package(docs.sparkSession)
    width = "<u4" if wide else "<u2"

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        encoder = library_encoder(vocabulary)
        name = uuid.uuid4().hex
        n_ids = n_docs = 0
        paths = [f"{root}/{name}.{kind}" for kind in ("tokens", "offsets", "documents")]
        with (store.open_output_stream(paths[0]) as tokens,
              store.open_output_stream(paths[1]) as offsets,
              store.open_output_stream(paths[2]) as documents):
            for batch in batches:
                documents.write(batch["doc_id"].fill_null(NO_ID).to_numpy(False)
                                .astype("<i8").tobytes())
                for _, (ids, bounds) in encoder.texts(batch["text"]):
                    n = len(bounds) - 1
                    offsets.write((n_ids + bounds[:-1] + np.arange(n)).astype("<u8").tobytes())
                    tokens.write(np.insert(ids, bounds[1:], end_id).astype(width).tobytes())
                    n_ids, n_docs = n_ids + len(ids) + n, n_docs + n
            offsets.write(np.array([n_ids], "<u8").tobytes())
        yield pa.RecordBatch.from_pydict({"place": [TaskContext.get().partitionId()],
                                          "name": [name], "n_docs": [n_docs], "n_ids": [n_ids]})

    store, root = fs.FileSystem.from_uri(folder)
    store.create_dir(root)
    parts = [row.asDict() for row in sorted(
        docs.select(F.col("doc_id").cast("long"), "text")
        .repartitionByRange("doc_id").sortWithinPartitions("doc_id")
        .mapInArrow(write, "place long, name string, n_docs long, n_ids long")
        .collect()) if row.n_docs]
    for part, base in zip(parts, accumulate((p["n_ids"] for p in parts), initial=0)):
        part["base"] = base
        del part["place"]
    with store.open_output_stream(f"{root}/index.json") as out:
        out.write(json.dumps({"ids": width, "parts": parts}).encode())


def map_file(store: fs.FileSystem, path: str, kind: str, count: int) -> np.ndarray:
    """The numbers of a flat file: mapped into memory from a mounted folder, else read."""
    if not count:
        return np.empty(0, kind)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(path, kind, "r", shape=(count,))
    with store.open_input_file(path) as file:
        return np.frombuffer(file.read(), kind)


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per stored document: doc_id, start (ids of all documents before it) and ids
    (binary, 32-bit little-endian unsigned)."""
    ship_package(spark)
    store, root = fs.FileSystem.from_uri(folder)
    with store.open_input_file(f"{root}/index.json") as file:
        index = json.loads(file.read())
    parts, width = index["parts"], index["ids"]

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, root = fs.FileSystem.from_uri(folder)
        for part in (parts[i] for batch in batches for i in batch["id"].to_pylist()):
            path, n = f"{root}/{part['name']}", part["n_docs"]
            tokens = map_file(store, f"{path}.tokens", width, part["n_ids"])
            offsets = map_file(store, f"{path}.offsets", "<u8", n + 1).astype(np.int64)
            documents = map_file(store, f"{path}.documents", "<i8", n)
            first = 0
            while first < n:
                last = int(np.searchsorted(offsets, offsets[first] + READ_IDS, "right")) - 1
                last = min(max(last, first + 1), n)
                cut = offsets[first:last + 1]
                ids = tokens[cut[0]:cut[-1]].astype("<u4")
                key = documents[first:last]
                yield pa.RecordBatch.from_arrays([
                    pa.array(key, mask=key == NO_ID),
                    pa.array(part["base"] + cut[:-1]),
                    pa.Array.from_buffers(pa.large_binary(), last - first, [
                        None, pa.py_buffer((cut - cut[0]) * 4), pa.py_buffer(ids)]),
                ], ["doc_id", "start", "ids"])
                first = last

    return spark.range(0, len(parts), 1, max(1, len(parts))).mapInArrow(
        read, "doc_id long, start long, ids binary")


def run_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and describe each document."""
    folder = fresh_path(spark, "token_files")
    write_token_files(read_table(spark, tables_dir, "documents"), folder,
                      tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return read_token_files(spark, folder).select(
        "doc_id", "start", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.crc32("ids").alias("ids_crc32"))
