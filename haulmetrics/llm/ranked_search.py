"""The best documents for each of a set of query texts, by the weight of the terms they share.

Documents are indexed in segments, each small enough for one task. A segment has a posting list
per query term: the documents that hold it, in segment order, with their impacts. A sparse table
over each list gives the posting of greatest impact in any range of documents at once.

A query starts with one interval, the whole segment. The sum of its terms' greatest impacts
bounds every score in an interval. The search goes on with the intervals of the highest bounds: it
scores the document where a term has its greatest impact, and splits the interval there. It
ends when no bound reaches the k-th best score. So the result is exact, ties included, and
documents with the same leading term lie side by side to keep the bounds close.
"""

from __future__ import annotations

import math
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from haulmetrics.llm.common import word_slices, written

SEGMENT_POSTINGS = 1 << 20
INTERVALS_AT_ONCE = 256
# Queries that are searched for in one pass over the documents, by the size of their texts.
PASS_BYTES = 4 << 20
# A-Z becomes lower case, and every other ASCII byte that is no letter or digit a blank.
TERM_BYTES = bytes(ord(chr(c).lower()) if c > 127 or chr(c).isalnum() else 32 for c in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes | None):
    """The terms of a text, in lists of bounded size."""
    return word_slices((text or b"").translate(TERM_BYTES))


class Segment:
    """Posting lists of some documents, with a sparse table for the greatest impact in any range.

    ``terms``, ``impacts`` and ``sizes`` hold the postings of one document after the other.
    """

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, impacts: np.ndarray, n_terms: int):
        first = np.cumsum(sizes) - sizes
        leading = np.maximum.reduceat(impacts * n_terms + terms, first) % n_terms
        order = np.argsort(leading, kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.ids, n = ids[order], len(ids)
        self.n_docs = n
        keys = terms.astype(np.int64) * n + np.repeat(place, sizes)
        by_term = np.argsort(keys)
        self.keys, self.impacts = keys[by_term], impacts[by_term]
        self.docs = self.keys % n
        self.borders = np.searchsorted(self.keys, np.arange(n_terms + 1) * n)
        table = [np.arange(len(keys), dtype=np.int32)]
        for level in range(int(np.diff(self.borders).max()).bit_length() - 1):
            left, right = table[-1].copy(), table[-1][1 << level:]
            better = self.impacts[right] > self.impacts[left[: len(right)]]
            left[: len(right)][better] = right[better]
            table.append(left)
        self.table = np.array(table)

    def greatest(self, start: np.ndarray, end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The posting of greatest impact in each range of postings, and this impact (0 for no postings)."""
        size = end - start
        level = np.frexp(np.maximum(size, 1))[1] - 1
        a = self.table[level, np.minimum(start, len(self.keys) - 1)]
        b = self.table[level, np.maximum(end - (1 << level), 0)]
        best = np.where(self.impacts[a] >= self.impacts[b], a, b)
        return best, np.where(size > 0, self.impacts[best], 0)

    def search(self, terms: np.ndarray, weights: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of the ``k`` best documents with a score above 0, ties to smaller ids."""
        start, end = self.borders[terms][None], self.borders[terms + 1][None]
        peak, impact = self.greatest(start, end)
        bound = impact @ weights
        ids, scores, floor = np.zeros(0, np.int64), np.zeros(0, np.int64), 1
        while True:
            open_ = bound >= floor
            if not open_.all():
                start, end, peak, impact, bound = (x[open_] for x in (start, end, peak, impact, bound))
            if not len(bound):
                return ids, scores
            now = np.zeros(len(bound), bool)
            now[np.argpartition(-bound, INTERVALS_AT_ONCE)[:INTERVALS_AT_ONCE] if len(bound) > INTERVALS_AT_ONCE else slice(None)] = True
            s, e, p = start[now], end[now], peak[now]
            split = self.docs[p[np.arange(len(p)), (impact[now] * weights).argmax(axis=1)]]
            at = np.searchsorted(self.keys, terms * self.n_docs + split[:, None])
            held = (at < e) & (self.keys[np.minimum(at, len(self.keys) - 1)] == terms * self.n_docs + split[:, None])
            score = np.where(held, self.impacts[np.minimum(at, len(self.keys) - 1)], 0) @ weights
            ids, scores = np.concatenate([ids, self.ids[split]]), np.concatenate([scores, score])
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            if len(ids) == k:
                floor = max(1, int(scores[-1]))
            new_start, new_end = np.concatenate([s, at + held]), np.concatenate([at, e])
            new_peak, new_impact = self.greatest(new_start, new_end)
            start, end, peak, impact, bound = (np.concatenate([x[~now], y]) for x, y in (
                (start, new_start), (end, new_end), (peak, new_peak), (impact, new_impact), (bound, new_impact @ weights)))


def _search_pass(docs: DataFrame, queries: list[tuple[int | None, bytes]], k: int) -> DataFrame:
    """The best documents for queries whose terms fit in every task."""
    counted = [(query, Counter(term for terms in terms_of(text) for term in terms)) for query, text in queries]
    number = {term: n for n, term in enumerate(sorted(set().union(*(c for _, c in counted))))}

    def count(batches):
        for batch in batches:
            sizes, terms, counts = [], [], []
            for text in batch["text"]:
                n, found = 0, Counter()
                for words in terms_of(text.as_py()):
                    n += len(words)
                    found.update(map(number.get, words))
                found.pop(None, None)
                sizes.append(n)
                terms.append(list(found))
                counts.append(list(found.values()))
            yield pa.RecordBatch.from_pydict({"doc_id": batch["doc_id"], "n": pa.array(sizes, pa.int64()),
                                              "terms": pa.array(terms, pa.list_(pa.int32())),
                                              "counts": pa.array(counts, pa.list_(pa.int32()))})

    postings = written(docs.mapInArrow(count, "doc_id long, n long, terms array<int>, counts array<int>").where("n > 0"), "term-counts")
    total = postings.agg(F.count(F.lit(1)).alias("docs"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    n_docs, n_terms = total["docs"], max(total["terms"], 1)
    held = np.zeros(len(number))
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[row["term"]] = row["count"]
    weight = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held], np.int64)
    wanted = []
    for query, terms in counted:
        at = np.array([number[t] for t in terms], np.int64)
        if len(at):
            wanted.append((query, at, weight[at] * np.array(list(terms.values()), np.int64)))

    def results(parts):
        ids, n, sizes, terms, counts = (np.concatenate(x) for x in zip(*parts))
        length = 100 - 25 + 25 * n * n_docs // n_terms
        impacts = 1_000_000_000 * counts // (1000 * counts + 12 * np.repeat(length, sizes))
        segment = Segment(ids, sizes, terms, impacts, len(number))
        for query, at, weights in wanted:
            found, scores = segment.search(at, weights, k)
            yield pa.RecordBatch.from_pydict({"item_id": pa.array([query] * len(found), pa.int64()),
                                              "doc_id": found, "score": scores})

    def search(batches):
        parts, size = [], 0
        for batch in batches:
            lists = [batch[c].flatten().to_numpy().astype(np.int64) for c in ("terms", "counts")]
            parts.append((batch["doc_id"].to_numpy(), batch["n"].to_numpy(), batch["terms"].value_lengths().to_numpy(), *lists))
            size += len(lists[0])
            if size >= SEGMENT_POSTINGS:
                yield from results(parts)
                parts, size = [], 0
        if parts:
            yield from results(parts)

    return postings.where((F.size("terms") > 0) & F.col("doc_id").isNotNull()).mapInArrow(
        search, "item_id long, doc_id long, score long")


def ranked_search(docs: DataFrame, items: DataFrame, *, k: int = 20, id_col: str = "doc_id", text_col: str = "text",
                  item_id_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for every item: ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.

    Terms are runs of letters and digits, A-Z lower-cased; bytes outside ASCII are letters. A
    rare term weighs more than a frequent one, its repeats in a document count less and less, and
    long documents need more of them. Scores are whole numbers, ties go to the smaller id.

    Null and empty texts have no terms: such documents are no results, such items have none.
    Repeated documents are results each; documents without an id are counted, but aren't
    results. Repeated items count once, and the texts of one item id are one query.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    asked = items.select(F.col(item_id_col).cast("long").alias("item_id"), F.col(item_text_col).cast("string").alias("text"))
    asked = written(asked.where(F.col("text").isNotNull()).distinct().groupBy("item_id")
                    .agg(F.array_join(F.array_sort(F.collect_list("text")), "\n").cast("binary").alias("text")), "queries")
    passes = -(-(asked.agg(F.sum(F.octet_length("text"))).first()[0] or 1) // PASS_BYTES)
    found = []
    for n in range(passes):
        queries = asked.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == n).orderBy("item_id").collect()
        found.append(_search_pass(texts, [(r["item_id"], bytes(r["text"])) for r in queries], k))
    best = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return (reduce(DataFrame.unionByName, found).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("item_id", "rank", "doc_id", "score"))
