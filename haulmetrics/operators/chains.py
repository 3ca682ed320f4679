"""Resolving re-booking chains with pointer jumping: a few self-joins instead of a per-row walk.

Each re-booked order points at the booking it replaces. Following those pointers one hop at a
time would take as many passes as the longest chain; pointer jumping doubles the distance
covered by every pass, so chains of length ``L`` resolve in about ``log2(L)`` joins. Orders whose
root is found leave the loop, so every pass moves fewer of them. Lineage is cut after every pass
with a reliable checkpoint, so a lost executor only recomputes the current pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def resolve_chains(orders: DataFrame) -> DataFrame:
    """``order_id, root_order_id, depth, root_status`` for every order with a reference.

    A chain is followed while the referenced id exists and has a reference of its own; the
    last id reached is the root (it may be missing from ``orders``), ``depth`` counts the
    references followed. Orders whose chain never ends (a cycle) get null root and depth.
    """
    edges = (orders.filter(F.col("reference_order_id").isNotNull())
             .select(F.col("id").alias("x"), F.col("reference_order_id").alias("t"), F.lit(1).cast("long").alias("d")))
    goes_on = edges.select(F.col("x").alias("t"), F.lit(True).alias("_on")).distinct()
    first = edges.join(goes_on, "t", "left").select("x", "t", "d", F.col("_on").isNull().alias("ended")).checkpoint()
    ended, going = first.filter("ended"), first.filter("NOT ended")
    while not going.isEmpty():
        a, b = going.alias("a"), ended.unionAll(going).alias("b")
        moved = (a.join(b, F.col("a.t") == F.col("b.x"))
                 .select("a.x", "b.t", (F.col("a.d") + F.col("b.d")).alias("d"), "b.ended").checkpoint())
        found = moved.filter("ended")
        # A chain with an end has orders at every distance from it, so each pass finds the end of some.
        # If a pass finds none, all that is left runs into a cycle.
        if found.isEmpty():
            break
        ended, going = ended.unionAll(found), moved.filter("NOT ended")
    endless = going.select("x", F.lit(None).cast("long").alias("root_order_id"), F.lit(None).cast("int").alias("depth"))
    resolved = ended.select("x", F.col("t").alias("root_order_id"), F.col("d").cast("int").alias("depth")).unionAll(endless)
    status = orders.select(F.col("id").alias("root_order_id"), F.col("status").alias("root_status"))
    return (resolved.join(status, "root_order_id", "left")
            .select(F.col("x").alias("order_id"), "root_order_id", "depth", "root_status"))
