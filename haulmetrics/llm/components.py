"""Connected components of a link table, as Spark joins over written tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulmetrics.llm.common import written


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest reachable id of every linked id that isn't itself the smallest.

    ``links`` has two long columns ``a`` and ``b``, in any order and with repeats; loops and
    nulls link nothing. Returned columns: ``node`` and ``component``. Ids that are missing are
    their own component.

    Every round points each id at its smallest smaller neighbour, follows the pointers to
    their ends by doubling, and keeps only links between different ends. At least half of the
    ids that still have links go in a round, so the rounds grow with the logarithm of the
    largest component, and chains need no more than others. Ids are grouped by the larger end
    of a link, so the small id at the centre of a large group is no key that one task gathers.
    """
    def oriented(df, x, y):
        return (df.where(F.col(x) != F.col(y))
                .select(F.greatest(x, y).alias("a"), F.least(x, y).alias("b")).distinct())

    edges = written(oriented(links, "a", "b"), "links")
    found = None
    while not edges.isEmpty():
        up = written(edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("top")), "pointers")
        while True:
            higher = up.select(F.col("node").alias("via"), F.col("top").alias("higher"))
            up = written(up.join(higher, up["top"] == higher["via"], "left")
                         .select("node", F.coalesce("higher", "top").alias("top"),
                                 F.col("higher").isNotNull().alias("moved")), "pointers")
            moved = not up.where("moved").isEmpty()
            up = up.drop("moved")
            if not moved:
                break
        ends = up.select(F.col("node").alias("via"), F.col("top").alias("end"))
        if found is None:
            found = up
        else:
            found = written(found.join(ends, found["top"] == ends["via"], "left")
                            .select("node", F.coalesce("end", "top").alias("top")).unionByName(up), "components")
        one = edges.join(ends, edges["a"] == ends["via"]).select(F.col("end").alias("a"), "b")
        both = one.join(ends, one["b"] == ends["via"], "left").select("a", F.coalesce("end", "b").alias("b"))
        edges = written(oriented(both, "a", "b"), "links")
    if found is None:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return found.select("node", F.col("top").alias("component"))
