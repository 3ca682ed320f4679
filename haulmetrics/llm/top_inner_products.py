"""Exact top-k search by inner product, columnar branch and bound over whole-number vectors.

Vectors are compared as whole numbers, so scores are exact and ties are real. Queries and
candidates meet in blocks: every block of queries with every block of candidates, each pair a
unit of work of its own. In a unit the candidates lie in vertical layout, one run of memory per
dimension. Scores grow by a few dimensions at a time; what the other dimensions can still add is
at most the product of the remaining lengths of both vectors. Pairs that can't reach the
query's k-th best score so far are dropped, and the rest are packed together before the next
dimensions.

Vectors with such large components that a product could pass 64 bits are rare. Pairs with one of
them are compared in blocks of their own, with Python's whole numbers.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Callable
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulmetrics.llm.common import written
from haulmetrics.llm.vectors import matrix, usable

QUERY_BLOCK = 2048
CANDIDATE_BLOCK = 16_384
TILE = 2048
DIMENSIONS_AT_ONCE = 16
MANY_LEFT = 1 / 50
# Squared lengths below this keep every inner product within 64 bits.
MOST_SQUARED_LENGTH = float(2 ** 62)


def best_in_block(queries: np.ndarray, query_ids: np.ndarray, candidates: np.ndarray, ids: np.ndarray,
                  k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Query row, id and score of the k best candidates of each query, ties to smaller ids, never itself.

    Both matrices hold whole numbers (int64), a row per vector.
    """
    order = np.argsort(ids, kind="stable")
    columns, ids = np.ascontiguousarray(candidates[order].T), ids[order]
    cuts = list(range(0, queries.shape[1], DIMENSIONS_AT_ONCE)) + [queries.shape[1]]
    # Lengths of what is left from each cut on, a little too large, so that no bound is too small.
    rest_q, rest_c = (np.array([np.sqrt((x[:, c:].astype(float) ** 2).sum(axis=1)) for c in cuts]) * (1 + 1e-9)
                      for x in (queries, columns.T))
    # Products of doubles are exact as long as no sum can pass 2^53.
    kind = np.float64 if rest_q[0].max() * rest_c[0].max() < 2 ** 52 else np.int64
    queries, columns = queries.astype(kind), columns.astype(kind)
    floor = np.full(len(queries), -np.inf)
    kept = (np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64))
    for start in range(0, len(ids), TILE):
        tile = slice(start, start + TILE)
        score = queries[:, : cuts[1]] @ columns[: cuts[1], tile]
        can = score + rest_q[1][:, None] * rest_c[1][tile] >= floor[:, None]
        done = 1
        # While many pairs are left, a matrix product of all costs less than picking them out.
        while done < len(cuts) - 1 and np.count_nonzero(can) > MANY_LEFT * can.size:
            score += queries[:, cuts[done]: cuts[done + 1]] @ columns[cuts[done]: cuts[done + 1], tile]
            done += 1
            can = score + rest_q[done][:, None] * rest_c[done][tile] >= floor[:, None]
        q, c = np.nonzero(can & (query_ids[:, None] != ids[tile]))
        score, c = score[q, c], c + start
        for n in range(done, len(cuts) - 1):
            for d in range(cuts[n], cuts[n + 1]):
                score = score + queries[q, d] * columns[d, c]
            can = score + rest_q[n + 1][q] * rest_c[n + 1][c] >= floor[q]
            q, c, score = q[can], c[can], score[can]
        q, c, score = (np.concatenate(x) for x in zip(kept, (q, c, score.astype(np.int64))))
        order = np.lexsort((c, -score, q))
        q, c, score = q[order], c[order], score[order]
        first = np.searchsorted(q, q)
        best = np.arange(len(q)) - first < k
        kept = q, c, score = q[best], c[best], score[best]
        last = np.flatnonzero(np.arange(len(q)) - np.searchsorted(q, q) == k - 1)
        floor[q[last]] = score[last]
    q, c, score = kept
    return q, ids[c], score


def _whole_numbers(vector: list[float], scale: float) -> list[int]:
    """floor(scale * x) of every component, exact for any finite one."""
    return [math.floor(Fraction(scale) * Fraction(x)) for x in vector]


def _meet(queries: DataFrame, candidates: DataFrame, sizes: tuple[int, int], counts: tuple[int, int],
          search: Callable[[pa.Table, pa.Table], tuple]) -> DataFrame:
    """Every block of queries with every block of candidates, of about ``sizes`` rows each, as units of their own."""
    n_queries, n_candidates = (-(-n // size) or 1 for n, size in zip(counts, sizes))

    def blocks(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long")))

    size, seed = F.size("vector").alias("dims"), F.xxhash64("vec_id", F.monotonically_increasing_id())
    asked = queries.select(size, F.pmod(F.xxhash64("vec_id"), F.lit(n_queries)).alias("query_block"),
                           blocks(n_candidates).alias("block"), "vec_id", "vector")
    offered = candidates.select(size, blocks(n_queries).alias("query_block"),
                                F.pmod(seed, F.lit(n_candidates)).alias("block"), "vec_id", "vector")
    unit = ["dims", "query_block", "block"]

    def results(asked: pa.Table, offered: pa.Table) -> pa.Table:
        found = search(asked, offered) if asked.num_rows and offered.num_rows else ([], [], [])
        return pa.table([pa.array(x, pa.int64()) for x in found], names=["query_id", "vec_id", "score"])

    return asked.groupBy(*unit).cogroup(offered.groupBy(*unit)).applyInArrow(results, "query_id long, vec_id long, score long")


def top_inner_products(vectors: DataFrame, is_query: Column, *, k: int = 5, scale: float = 256.0,
                       id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``k`` best rows for every row that ``is_query`` holds for: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``is_query`` is a condition on ``vec_id``. A component x counts as floor(scale * x). Scores
    are inner products; ties go to the smaller id; a query isn't its own candidate. A query with
    fewer than ``k`` candidates returns all, and one without any returns nothing.

    Vectors that are null, empty, or hold null or non-finite components take no part, nor do rows
    without an id. Vectors are compared with those of the same number of dimensions. Repeated
    rows are candidates each. A pair whose score doesn't fit in 64 bits can't be returned and is
    left out.
    """
    squared = F.aggregate(F.transform("vector", lambda x: F.pow(F.abs(F.lit(scale) * x) + 1, F.lit(2.0))),
                          F.lit(0.0), lambda a, b: a + b)
    fits = F.forall("vector", lambda x: F.abs(F.lit(scale) * x) < 2.0 ** 31) & (squared < MOST_SQUARED_LENGTH)
    whole = written(usable(vectors, id_col, vector_col).select("vec_id", "vector", is_query.alias("is_query"), fits.alias("fits")),
                    "whole-vectors")
    n = whole.agg(F.count_if("fits").alias("n"), F.count_if(F.col("fits") & F.col("is_query")).alias("queries"),
                  F.count_if(~F.col("fits")).alias("large"), F.count_if(~F.col("fits") & F.col("is_query")).alias("large_queries")).first()

    def search(asked: pa.Table, offered: pa.Table) -> tuple:
        dims = asked["dims"][0].as_py()
        query_ids = asked["vec_id"].to_numpy()
        q, ids, score = best_in_block(matrix(asked["vector"], dims), query_ids,
                                      matrix(offered["vector"], dims), offered["vec_id"].to_numpy(), k)
        return query_ids[q], ids, score

    def search_large(asked: pa.Table, offered: pa.Table) -> tuple:
        others = [(i, _whole_numbers(v, scale)) for i, v in zip(offered["vec_id"].to_pylist(), offered["vector"].to_pylist())]
        found = []
        for query_id, vector in zip(asked["vec_id"].to_pylist(), asked["vector"].to_pylist()):
            query = _whole_numbers(vector, scale)
            scores = ((-sum(map(int.__mul__, query, other)), i) for i, other in others if i != query_id)
            found += [(query_id, i, -s) for s, i in heapq.nsmallest(k, (x for x in scores if -(2 ** 63) < x[0] <= 2 ** 63 - 1))]
        return tuple(zip(*found)) or ([], [], [])

    small = whole.where("fits").select("vec_id", "is_query", F.transform("vector", lambda x: F.floor(F.lit(scale) * x)).alias("vector"))
    parts = [_meet(small.where("is_query"), small, (QUERY_BLOCK, CANDIDATE_BLOCK), (n["queries"], n["n"]), search)]
    if n["large"]:
        large = whole.where(~F.col("fits"))
        sizes = (TILE // 32, CANDIDATE_BLOCK)
        parts += [_meet(large.where("is_query"), whole, sizes, (n["large_queries"], n["n"] + n["large"]), search_large),
                  _meet(whole.where("fits AND is_query"), large, sizes, (n["queries"], n["large"]), search_large)]
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (reduce(DataFrame.unionByName, parts).withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
