"""Near-duplicate documents by SimHash fingerprints, with pigeonring filtering of the candidates.

A document's fingerprint has 64 bits; a bit is set if more than half of the 64-bit hashes of
its word shingles have it set. Fingerprints that differ in few bits are linked, and documents
whose fingerprints are connected by links form a group.

Candidates come from rings. Cut the 64 bits into four segments on a ring: if two fingerprints
differ in at most ``t`` bits, then some segment starts a chain whose first l segments differ
in at most ``l * t / 4`` bits, for every l. For t up to 3 its first segment is equal, and the
same holds once more for the other 48 bits cut into four parts. So two fingerprints within
three bits share 16 + 12 bits at one of 16 places, which are the buckets; the budgets of both
chains prune a bucket's pairs before the full comparison.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmetrics.llm.buckets import in_blocks, linked_rows, whole_units
from haulmetrics.llm.common import free_names, word_slices, written
from haulmetrics.llm.components import connected_components

SEGMENTS = 4
HASH_SEED = 42


def fingerprint(text: bytes | None, shingle_words: int = 3) -> int:
    """The SimHash of a UTF-8 text, A-Z lower-cased, as an unsigned integer; 0 without words.

    The shingles are all runs of ``shingle_words`` words, repeats included, joined by single
    spaces; a text with fewer words is one shingle.
    """
    ones, n, held = np.zeros(64, np.int64), 0, []
    for words in word_slices((text or b"").lower()):
        words = held + words
        if len(words) >= shingle_words:
            shingles = map(b" ".join, zip(*(words[k:] for k in range(shingle_words))))
            hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
            bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
            ones += bits.sum(axis=0, dtype=np.int64)
            n += len(hashes)
        held = words[max(0, len(words) - shingle_words + 1):] if shingle_words > 1 else []
    if not n:
        return xxhash.xxh64_intdigest(b" ".join(held), HASH_SEED) if held else 0
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``bits`` (the fingerprint's 64 bits as a signed long) of every row."""
    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint(x.as_py(), shingle_words) for x in texts), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return docs.select(F.col(id_col).cast("long").alias("doc_id"), of(F.col(text_col).cast("binary")).alias("bits"))


def _buckets(prints: DataFrame) -> DataFrame:
    """A row per fingerprint and place: the place, its equal 16 bits and 12 of the others, in one long."""
    places = []
    for i in range(SEGMENTS):
        start = F.col("bits") if i == 0 else (
            F.shiftrightunsigned("bits", 16 * i).bitwiseOR(F.shiftleft("bits", 64 - 16 * i)))
        rest = F.shiftrightunsigned(start, 16)
        for j in range(SEGMENTS):
            part = F.shiftrightunsigned(rest, 12 * j).bitwiseAND(F.lit(0xFFF))
            places.append(F.lit((i * SEGMENTS + j) << 28).bitwiseOR(F.shiftleft(part, 16))
                          .bitwiseOR(start.bitwiseAND(F.lit(0xFFFF))))
    return prints.withColumn("bucket", F.explode(F.array(*places)))


def _ring_links(max_bits: int):
    """Arrow batches of bucketed fingerprints to links between ids."""
    def chain(differ: np.ndarray, first: np.ndarray, width: int, ring: int) -> np.ndarray:
        """Whether the chain of segments from ``first`` on keeps to its budgets, the full ring left out."""
        keeps = np.ones(len(differ), bool)
        spent = np.zeros(len(differ), np.int64)
        for length in range(1, SEGMENTS):
            at = (first + length - 1) % SEGMENTS * width
            segment = (differ >> at.astype(np.uint64)) & np.uint64((1 << width) - 1)
            spent += np.bitwise_count(segment)
            keeps &= spent <= length * ring // SEGMENTS
        return keeps

    def links(batches):
        for table, ends in whole_units(batches):
            ids, block, unit, bucket = (table[c].to_numpy() for c in ("node", "block", "unit", "bucket"))
            bits = table["bits"].to_numpy().view(np.uint64)
            place = bucket >> 28
            outer, inner = place // SEGMENTS, place % SEGMENTS

            def linked(i, j):
                differ = bits[i] ^ bits[j]
                keeps = chain(differ, outer[i], 16, max_bits)
                turn = (16 * outer[i]).astype(np.uint64)
                turned = np.where(turn == 0, differ, (differ >> turn) | (differ << (np.uint64(64) - turn) % np.uint64(64)))
                keeps &= chain(turned >> np.uint64(16), inner[i], 12, max_bits)
                keeps[keeps] = np.bitwise_count(differ[keeps]) <= max_bits
                return keeps

            top = linked_rows(ends, block, unit, linked)
            moved = np.flatnonzero(top != np.arange(len(top)))
            yield pa.RecordBatch.from_arrays([pa.array(ids[moved]), pa.array(ids[top[moved]])], ["a", "b"])

    return links


def simhash_groups(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = 3,
                   max_bits: int = 3) -> DataFrame:
    """One row per document: ``doc_id``, ``bits`` and ``component_id``, the smallest id of its group.

    Documents with one fingerprint are one row in the search, so copies cost nothing there.
    Texts that are null, empty or blank have fingerprint 0 and are grouped like any other. A
    repeated row comes back each time; a null id stays null and takes part with its text only
    if another document has the same fingerprint. An empty table gives an empty result.
    """
    if not 0 <= max_bits < SEGMENTS:
        raise ValueError(f"max_bits must be 0 to {SEGMENTS - 1}")
    prints = written(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    classes = written(prints.groupBy("bits").agg(F.min("doc_id").alias("node")).where("node IS NOT NULL"),
                      "fingerprint-classes")
    links = in_blocks(_buckets(classes), "node").mapInArrow(_ring_links(max_bits), "a long, b long")
    merged = connected_components(links)
    groups = written(classes.join(merged, "node", "left")
                     .select("bits", F.coalesce("component", "node").alias("component_id")), "fingerprint-groups")
    return prints.join(groups, "bits", "left").select("doc_id", "bits", "component_id")


def one_per_group(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """``docs`` with one document of every near-duplicate group: the one with the smallest id.

    Rows that repeat both id and text count as one document. Rows without an id can't be told
    apart by it and stay, once for each text. Options are those of ``simhash_groups``.
    """
    groups = simhash_groups(docs, id_col=id_col, text_col=text_col, **options)
    first = free_names(docs, "group_first")[0]
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(first)).distinct()
    rows = docs.join(kept, F.col(id_col).cast("long") == F.col(first), "left")
    return (rows.where(F.col(first).isNotNull() | F.col(id_col).isNull()).drop(first)
            .dropDuplicates([id_col, text_col]))
