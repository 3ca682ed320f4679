"""Token ids of documents in binary files, and reading them back.

A file is a run of blocks. A block starts with four unsigned 32-bit numbers, the counts of its
documents, ids, different ids and data bytes. Then follow, all little-endian: the documents'
ids (64-bit, the smallest one for a missing id), their numbers of token ids (32-bit), the
different token ids by falling frequency (32-bit), the control bytes and the data bytes.

A token id is stored as its rank by frequency in the block, in one to four bytes without the
leading zero bytes. A control byte holds the byte counts, less one, of four ranks, the first in
its lowest two bits. So frequent ids take one byte, and a block can be read on its own.
"""

from __future__ import annotations

import os
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulmetrics.llm.common import written
from haulmetrics.llm.word_memo import WordMemo

BLOCK_IDS = 1 << 20
NO_ID = -(1 << 63)
HEADER = struct.Struct("<4I")
# The four byte counts that each control byte stands for.
SIZES = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6])) & 3) + 1


def pack(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different ids by falling frequency, the control bytes and the data bytes of some ids."""
    coded = pa.array(ids).dictionary_encode()
    first_seen, different = coded.indices.to_numpy(), coded.dictionary.to_numpy()
    order = np.argsort(-np.bincount(first_seen, minlength=len(different)), kind="stable")
    place = np.empty(len(order), "<u4")
    place[order] = np.arange(len(order))
    ranks = place[first_seen]
    more = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    data = ranks.view(np.uint8).reshape(-1, 4)[np.arange(4) <= more[:, None]]
    more = np.concatenate([more, np.zeros(-len(more) % 4, np.uint8)]).reshape(-1, 4)
    control = (more << np.array([0, 2, 4, 6], np.uint8)).sum(axis=1).astype(np.uint8)
    return different[order].astype("<u4"), control, data


def unpack(n: int, table: np.ndarray, control: np.ndarray, data: np.ndarray) -> np.ndarray:
    """The ids that ``pack`` took."""
    sizes = SIZES[control].ravel()[:n]
    starts = np.cumsum(sizes) - sizes
    ranks = data[starts].astype(np.uint32)
    for k in (1, 2, 3):
        longer = np.flatnonzero(sizes > k)
        ranks[longer] |= data[starts[longer] + k].astype(np.uint32) << np.uint32(8 * k)
    return table[ranks]


def write_block(out, doc_ids: list[int | None], rows: list[np.ndarray]) -> None:
    ids = np.concatenate(rows)
    table, control, data = pack(ids)
    out.write(HEADER.pack(len(rows), len(ids), len(table), len(data)))
    out.write(np.array([NO_ID if x is None else x for x in doc_ids], "<i8").tobytes())
    out.write(np.array([len(x) for x in rows], "<u4").tobytes())
    for part in (table, control, data):
        out.write(part.tobytes())


def read_blocks(source) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Document ids, their numbers of token ids, and all token ids of each block."""
    while head := source.read(HEADER.size):
        n_docs, n_ids, n_table, n_data = HEADER.unpack(head)
        part = lambda n, kind: np.frombuffer(source.read(n * np.dtype(kind).itemsize), kind)
        docs, sizes, table = part(n_docs, "<i8"), part(n_docs, "<u4"), part(n_table, "<u4")
        yield docs, sizes, unpack(n_ids, table, part(-(-n_ids // 4), "u1"), part(n_data, "u1"))


def _storage(folder: str) -> tuple[fs.FileSystem, str]:
    """The file system that a folder's address names; a plain path is local or mounted."""
    if folder.startswith("file:"):
        folder = "/" + folder[len("file:"):].lstrip("/")
    return fs.FileSystem.from_uri(folder)


@lru_cache(maxsize=1)
def _memo(tokenizer_file: str) -> WordMemo:
    """One memory of word ids for all tasks of a Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer
    return WordMemo(Tokenizer.from_file(tokenizer_file))


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, *, id_col: str = "doc_id",
                      text_col: str = "text") -> DataFrame:
    """Encodes every text, adds ``end_id`` and writes the files, in ascending id order over all files.

    Returns one row per file: ``file``, ``first_id``, ``n_docs`` and ``n_ids``. ``folder`` must be
    storage that all executors share. A file's name is new for every attempt of a task, so what
    a lost executor left is never read.

    The tokenizer must lower-case text, drop white space and keep letters and signs apart; what
    stands between blanks is then encoded once per worker. Null and empty texts have the
    end id alone. Missing ids come first.
    """
    def write(batches):
        memo = _memo(tokenizer_file)
        storage, path = _storage(folder)
        name = f"{path}/{uuid.uuid4().hex}.ids"
        out, doc_ids, rows, held, first, n_docs, n_ids = None, [], [], 0, None, 0, 0
        for batch in batches:
            for doc_id, ids in zip(batch["doc_id"].to_pylist(), memo.ids(batch["text"])):
                if out is None:
                    out, first = storage.open_output_stream(name), doc_id
                doc_ids.append(doc_id)
                rows.append(np.append(ids, np.uint32(end_id)))
                held += len(rows[-1])
                if held >= BLOCK_IDS:
                    write_block(out, doc_ids, rows)
                    n_docs, n_ids = n_docs + len(rows), n_ids + held
                    doc_ids, rows, held = [], [], 0
        if out is None:
            return
        if rows:
            write_block(out, doc_ids, rows)
        out.close()
        yield pa.RecordBatch.from_pydict({"file": [name], "first_id": pa.array([first], pa.int64()),
                                          "n_docs": [n_docs + len(rows)], "n_ids": [n_ids + held]})

    ordered = (docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    return written(ordered.mapInArrow(write, "file string, first_id long, n_docs long, n_ids long"), "token-files")


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """One row per document of the files: ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``start`` counts the ids of all documents before it in all files; ``ids_crc32`` is the
    checksum of the ids as little-endian unsigned 32-bit numbers.
    """
    before = Window.orderBy(F.col("first_id").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
    placed = files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))

    def read(batches):
        storage, _ = _storage(folder)
        for batch in batches:
            for name, start in zip(batch["file"].to_pylist(), batch["start"].to_pylist()):
                with storage.open_input_stream(name) as source:
                    for docs, sizes, ids in read_blocks(source):
                        ends = np.cumsum(sizes, dtype=np.int64)
                        raw = memoryview(ids.astype("<u4", copy=False)).cast("B")
                        sums = [zlib.crc32(raw[4 * (e - n): 4 * e]) for e, n in zip(ends.tolist(), sizes.tolist())]
                        yield pa.RecordBatch.from_pydict({
                            "doc_id": pa.array(docs, pa.int64(), mask=docs == NO_ID), "start": start + ends - sizes,
                            "n_tokens": sizes.astype(np.int64), "ids_crc32": pa.array(sums, pa.int64())})
                        start += int(ends[-1])

    # As many tasks as there are files, so that they are read side by side.
    return placed.repartitionByRange(max(1, files.count()), "start").mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")
