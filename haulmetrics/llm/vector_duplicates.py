"""Near-duplicate embeddings: random hyperplanes, exact cosine checks and connected components.

A hyperplane through the origin gives a vector a bit, the side it lies on. Vectors with a high
cosine differ in few bits. Several tables each take some bits as a bucket; vectors that share a
bucket in any table are compared exactly. The bits per table follow the number of vectors, so
that buckets stay small, and the number of tables follows from the bits, so that a pair at the
threshold shares a bucket with the wanted probability. Equal vectors are searched once.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmetrics.llm.buckets import in_blocks, linked_rows, whole_units
from haulmetrics.llm.common import written
from haulmetrics.llm.components import connected_components
from haulmetrics.llm.vectors import matrix, usable

BUCKET_VECTORS = 256
LEAST_BITS = 4


def tables_and_bits(n: int, least_cosine: float, recall: float) -> tuple[int, int]:
    """How many tables of how many bits find a pair at the threshold with probability ``recall``."""
    bits = max(LEAST_BITS, math.ceil(math.log2(max(1, n) / BUCKET_VECTORS)))
    shared = (1 - math.acos(least_cosine) / math.pi) ** bits
    return math.ceil(math.log(1 - recall) / math.log(1 - shared)), bits


def vector_groups(vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                  least_cosine: float = 0.95, recall: float = 0.9999, seed: int = 11) -> DataFrame:
    """One row per row of ``vectors``: ``vec_id``, ``n_links``, ``component_id``, ``kept``.

    ``n_links`` counts the other vectors with a cosine of ``least_cosine`` or more, copies of the
    vector included. ``component_id`` is the smallest id that links lead to, ``kept`` tells
    whether it is the row's own. A pair at the threshold is missed with probability
    ``1 - recall``, a closer one less often; no link is below the threshold.

    Vectors that are null, empty, zero or hold null or non-finite components link with nothing,
    nor do vectors of different lengths. Rows that repeat an id count as vectors of their own.
    A row without an id comes back with no links and null for the rest.
    """
    plain = usable(vectors, id_col, vector_col).where(F.exists("vector", lambda x: x != 0))
    # One row for each different vector, with its smallest id and its number of copies.
    classes = written(plain.groupBy("vector").agg(F.min("vec_id").alias("node"), F.count(F.lit(1)).alias("copies"))
                      .withColumn("dims", F.size("vector")), "vector-classes")
    n_tables, bits = tables_and_bits(classes.count(), least_cosine, recall)

    def planes(dims: int) -> np.ndarray:
        return np.random.default_rng([seed, dims]).standard_normal((dims, n_tables * bits))

    @F.arrow_udf("array<long>")
    def codes(rows: pa.Array, dims: pa.Array) -> pa.Array:
        dims = dims.to_numpy()
        out = np.zeros((len(rows), n_tables), np.int64)
        for size in np.unique(dims):
            at = np.flatnonzero(dims == size)
            sides = matrix(rows.take(pa.array(at)), size) @ planes(size) > 0
            out[at] = sides.reshape(len(at), n_tables, bits) @ (1 << np.arange(bits))
        return pa.ListArray.from_arrays(pa.array(np.arange(0, out.size + 1, n_tables), pa.int32()), pa.array(out.ravel()))

    coded = written(classes.withColumn("codes", codes("vector", "dims")), "vector-codes")
    bucketed = coded.select("node", "copies", "dims", "vector", "codes", F.posexplode("codes").alias("table", "code")) \
        .withColumn("bucket", F.xxhash64("dims", "table", "code"))

    def compare(batches):
        for table, ends in whole_units(batches):
            node, copies, dims, number, code, block, unit = (
                table[c].to_numpy() for c in ("node", "copies", "dims", "table", "code", "block", "unit"))
            all_codes = matrix(table["codes"], n_tables)
            vector = np.zeros((len(node), dims.max()))
            for size in np.unique(dims):
                at = np.flatnonzero(dims == size)
                rows = matrix(table["vector"].combine_chunks().take(pa.array(at)), size)
                rows = rows / np.abs(rows).max(axis=1, keepdims=True)
                vector[at, :size] = rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))
            earlier = np.arange(n_tables)
            n_links = np.zeros(len(node), np.int64)

            def linked(i, j):
                hit = np.einsum("ij,ij->i", vector[i], vector[j]) >= least_cosine
                hit &= (dims[i] == dims[j]) & (number[i] == number[j]) & (code[i] == code[j])
                # A pair counts in the first table in which it shares a bucket.
                at = np.flatnonzero(hit)
                before = earlier < number[i[at]][:, None]
                hit[at] = ~((all_codes[i[at]] == all_codes[j[at]]) & before).any(axis=1)
                return hit

            def count(i, j):
                np.add.at(n_links, i, copies[j])
                np.add.at(n_links, j, copies[i])

            top = linked_rows(ends, block, unit, linked, count)
            told = np.flatnonzero(n_links)
            yield pa.RecordBatch.from_arrays([pa.array(node[told]), pa.array(node[top[told]]), pa.array(n_links[told])],
                                             ["a", "b", "n_links"])

    found = written(in_blocks(bucketed, "node").mapInArrow(compare, "a long, b long, n_links long"), "vector-links")
    merged = connected_components(found.select("a", "b"))
    counts = found.groupBy(F.col("a").alias("node")).agg(F.sum("n_links").alias("others"))
    groups = written(classes.join(counts, "node", "left").join(merged, "node", "left").select(
        "vector", (F.coalesce("others", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        F.coalesce("component", "node").alias("component_id")), "vector-groups")
    rows = vectors.select(F.col(id_col).cast("long").alias("vec_id"),
                          F.col(vector_col).cast("array<double>").alias("vector"))
    component = F.when(F.col("vec_id").isNotNull(), F.coalesce("component_id", "vec_id"))
    return (rows.join(groups, "vector", "left")
            .select("vec_id", F.when(F.col("vec_id").isNull(), 0).otherwise(F.coalesce("n_links", F.lit(0))).cast("long").alias("n_links"),
                    component.alias("component_id"), (F.col("vec_id") == component).alias("kept")))
