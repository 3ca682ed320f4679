"""Language-model scores of documents by stupid backoff over the whole corpus.

A word pair seen often enough scores its count relative to its first word's; any other pair
backs off to the second word's share of all words, at a discount. Every word and every pair of
the corpus is counted, however rare.

Words and pairs are known by 64-bit hashes. Documents are dealt to chunks. A chunk sends each
of its distinct hashes once, with its own count, to the range the hash lies in. The range sums
them up and sends the totals back in the order of the hashes, so a frequent pair costs one
number per chunk and no table of words has to fit in one place.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmetrics.llm.common import word_slices, written

BACKOFF = 0.4
CHUNK_BYTES = 8 << 20
# Odd, so that pairs with the same second word differ whenever their first words do.
FIRST = np.uint64(0x9E3779B97F4A7C15)


class _Hashes(dict):
    """Hashes of words, each computed once."""

    def __missing__(self, word: bytes) -> int:
        value = self[word] = xxhash.xxh64_intdigest(word)
        return value


def _hashed(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words of some texts, then of all pairs; places of the pairs' second words; number of words by text.

    The first word of a text has none before it and makes no pair.
    """
    hashes, parts, sizes = _Hashes(), [np.zeros(0, np.uint64)], np.zeros(len(texts), np.int64)
    for k, text in enumerate(texts):
        for words in word_slices((text.as_py() or b"").lower()):
            parts.append(np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words)))
            sizes[k] += len(words)
    words = np.concatenate(parts)
    inside = np.ones(len(words), bool)
    inside[(np.cumsum(sizes) - sizes)[sizes > 0]] = False
    second = np.flatnonzero(inside)
    return np.concatenate([words, words[second - 1] * FIRST + words[second]]), second, sizes


def backoff_scores(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", least_count: int = 2) -> DataFrame:
    """One row per document: ``doc_id``, ``n_pairs`` and ``score``, the mean log score of its word pairs.

    Words are separated by blanks, A-Z lower-cased. Pairs with a count below ``least_count``
    back off: a pair seen once is known only from the text that is scored, which would make
    texts of words found nowhere else look perfectly predicted. Documents with fewer than two
    words have no pairs and a null score. Rows that repeat an id are scored together, rows
    without an id as one document; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    n_chunks = -(-(texts.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // CHUNK_BYTES)
    rows = texts.select(F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_chunks)).alias("chunk"), "doc_id", "text").repartition("chunk")
    # There are as many ranges of hashes as chunks; these are the lowest hashes of all but the first.
    borders = np.array([(k << 64) // n_chunks for k in range(1, n_chunks)], np.uint64)

    def own_counts(chunk: pa.Table) -> pa.Table:
        keys, n = np.unique(_hashed(chunk["text"])[0], return_counts=True)
        cuts = np.searchsorted(keys, borders)
        return pa.table({"part": pa.array(np.arange(n_chunks)),
                         "chunk": pa.array(np.full(n_chunks, chunk["chunk"][0].as_py(), np.int64)),
                         "keys": pa.array([x.tobytes() for x in np.split(keys, cuts)], pa.binary()),
                         "n": pa.array([x.tobytes() for x in np.split(n, cuts)], pa.binary())})

    def totals(part: pa.Table) -> pa.Table:
        keys = [np.frombuffer(x.as_py(), np.uint64) for x in part["keys"]]
        n = np.concatenate([np.frombuffer(x.as_py(), np.int64) for x in part["n"]])
        distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
        total = np.zeros(len(distinct), np.int64)
        np.add.at(total, at, n)
        back = np.split(total[at], np.cumsum([len(x) for x in keys])[:-1])
        return pa.table({"chunk": part["chunk"], "part": part["part"], "n": pa.array([x.tobytes() for x in back], pa.binary())})

    def sums(chunk: pa.Table, answers: pa.Table) -> pa.Table:
        """For each text its words, the log scores of its known pairs, and the others with their second words' logs."""
        hashes, second, sizes = _hashed(chunk["text"])
        _, at = np.unique(hashes, return_inverse=True)
        n = np.frombuffer(b"".join(answers.sort_by("part")["n"].to_pylist()), np.int64)[at]
        single, pair = np.split(n, [len(hashes) - len(second)])
        n_pairs = np.maximum(sizes - 1, 0)
        owner = np.repeat(np.arange(len(sizes)), n_pairs)
        known = pair >= least_count
        log = np.where(known, np.log(pair / single[second - 1]), np.log(BACKOFF * single[second]))
        return pa.table({"doc_id": chunk["doc_id"], "n_words": pa.array(sizes), "n_pairs": pa.array(n_pairs),
                         "n_backed": pa.array(np.bincount(owner[~known], minlength=len(sizes))),
                         "log_sum": pa.array(np.bincount(owner, log, len(sizes)))})

    counted = (rows.groupBy("chunk").applyInArrow(own_counts, "part long, chunk long, keys binary, n binary")
               .groupBy("part").applyInArrow(totals, "chunk long, part long, n binary"))
    scored = written(rows.groupBy("chunk").cogroup(counted.groupBy("chunk")).applyInArrow(
        sums, "doc_id long, n_words long, n_pairs long, n_backed long, log_sum double"), "document-sums")
    # What backs off is divided by the number of all words, which is known only now.
    all_words = float(np.log(max(scored.agg(F.sum("n_words")).first()[0] or 0, 1)))
    log_sum = F.sum("log_sum") - F.sum("n_backed") * all_words
    return scored.groupBy("doc_id").agg(F.sum("n_pairs").alias("n_pairs"), log_sum.alias("log_sum")).select(
        "doc_id", "n_pairs", F.when(F.col("n_pairs") > 0, F.col("log_sum") / F.col("n_pairs")).alias("score"))
