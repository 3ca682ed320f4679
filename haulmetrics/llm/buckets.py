"""Comparing all rows that share a bucket, in blocks of bounded size, without writing out the pairs.

Near-duplicate searches put every row into several buckets and compare the rows of a bucket.
A bucket can hold any part of all rows. Here it is cut into blocks, each pair of blocks is a
unit of work of its own, and a unit returns one link per row at most: to the first row of the
group that the row is linked with inside the unit.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BLOCK_ROWS = 1024
PAIRS_HELD = 1 << 20


def in_blocks(rows: DataFrame, id_col: str, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``rows`` (with a long column ``bucket``) dealt to units of work and sorted by them.

    Added columns: ``unit`` (two block numbers in one long) and ``block`` (the row's own). A
    row of a bucket with k blocks goes to k units. Rows of one unit follow one another.
    """
    large = (rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > block_rows)
             .select("bucket", F.ceil(F.col("n") / block_rows).alias("n_blocks")))
    own = rows.join(large, "bucket", "left").withColumn("n_blocks", F.coalesce("n_blocks", F.lit(1)))
    own = own.withColumn("block", F.pmod(F.xxhash64(id_col), F.col("n_blocks")))
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("n_blocks") - 1))
    units = own.withColumn("other", other).withColumn(
        "unit", F.shiftleft(F.least("block", "other"), 32) + F.greatest("block", "other")).drop("other", "n_blocks")
    return units.repartition("bucket", "unit").sortWithinPartitions("bucket", "unit")


def whole_units(batches: Iterator[pa.RecordBatch], least_rows: int = 4096) -> Iterator[tuple[pa.Table, np.ndarray]]:
    """Tables of whole units from sorted batches, with the end (exclusive) of each row's unit."""
    held: list[pa.RecordBatch] = []
    n = 0

    def cut(last: bool):
        table = pa.Table.from_batches(held).combine_chunks()
        bucket, unit = (table[c].to_numpy() for c in ("bucket", "unit"))
        new = np.flatnonzero((bucket[1:] != bucket[:-1]) | (unit[1:] != unit[:-1])) + 1
        starts = np.concatenate(([0], new, [len(bucket)]))
        end = len(bucket) if last else starts[-2]
        ends = np.repeat(starts[1:], np.diff(starts))[:end]
        return table.slice(0, end), ends, table.slice(end)

    for batch in batches:
        if batch.num_rows:
            held.append(batch)
            n += batch.num_rows
        if n >= least_rows:
            done, ends, rest = cut(False)
            if done.num_rows:
                yield done, ends
            held, n = rest.to_batches(), 0
    if held:
        done, ends, _ = cut(True)
        yield done, ends


def tops(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The first row that each of n rows is connected with by the links a-b, itself included."""
    top = np.arange(n)
    while True:
        least = np.minimum(top[a], top[b])
        new = top.copy()
        np.minimum.at(new, top[a], least)
        np.minimum.at(new, top[b], least)
        new = new[new]
        if (new == top).all():
            return top
        top = new


def linked_rows(ends: np.ndarray, block: np.ndarray, unit: np.ndarray,
                linked: Callable[[np.ndarray, np.ndarray], np.ndarray],
                on_link: Callable[[np.ndarray, np.ndarray], None] = lambda i, j: None) -> np.ndarray:
    """Compares the rows of every unit and returns the first row of each row's group.

    ``linked(i, j)`` tells for arrays of row numbers which pairs are links; ``on_link`` gets
    those that are. Pairs inside a block belong to that block's own unit. Row i is compared
    with i + 1, then all with i + 2 and so on, as far as units reach, so the memory taken
    follows the rows and not the pairs.
    """
    n = len(ends)
    top = np.arange(n)
    rows = np.arange(n)
    within = (unit >> 32) == (unit & 0xFFFFFFFF)
    found: list[tuple[np.ndarray, np.ndarray]] = []
    held = 0
    step = 1
    while True:
        rows = rows[rows + step < ends[rows]]
        if not len(rows):
            break
        i = rows[within[rows] | (block[rows] != block[rows + step])]
        j = i + step
        hit = linked(i, j) if len(i) else np.zeros(0, bool)
        if hit.any():
            i, j = i[hit], j[hit]
            on_link(i, j)
            found.append((i, j))
            held += len(i)
        if held > PAIRS_HELD:
            found.append((np.arange(n), top))
            top = tops(n, *map(np.concatenate, zip(*found)))
            found, held = [], 0
        step += 1
    found.append((np.arange(n), top))
    return tops(n, *map(np.concatenate, zip(*found)))
