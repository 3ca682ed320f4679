"""Data-quality audits of the marketplace tables: rule violations, dangling references, the completions list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import epoch_to_date

ADDRESS_LIMIT = 1023
YEAR_SECONDS = 31536000


def order_rule_flags(orders: DataFrame, regions: DataFrame) -> DataFrame:
    """Orders with one boolean column per quality rule (true = the row breaks it).

    Nulls never break a rule unless the rule is about the null itself.
    """
    known = regions.select(F.col("geo_region_id").alias("_known_region")).distinct()
    # Most orders carry no reference; only the distinct referenced ids take part in the
    # shuffle against all ids, so rows with a null reference never pile up in one task.
    referenced = orders.select(F.col("reference_order_id").alias("_ref")).filter(F.col("_ref").isNotNull()).distinct()
    missing = referenced.join(orders.select(F.col("id").alias("_ref")), "_ref", "left_anti") \
        .select(F.col("_ref").alias("_missing_ref"))
    has_ref = F.col("reference_order_id").isNotNull()
    with_ref = orders.filter(has_ref).join(missing, F.col("reference_order_id") == F.col("_missing_ref"), "left")
    without_ref = orders.filter(~has_ref).withColumn("_missing_ref", F.lit(None).cast("long"))
    flagged = with_ref.unionByName(without_ref).join(known, F.col("geo_region_id") == known["_known_region"], "left")
    completed = F.col("status") == 4
    rules = {
        "null_region": F.col("geo_region_id").isNull(),
        "unknown_region": F.col("geo_region_id").isNotNull() & F.col("_known_region").isNull(),
        "completed_no_driver": completed & F.col("driver_id").isNull(),
        "completed_no_end": completed & F.col("trip_ended_time").isNull(),
        "end_before_pickup": F.col("trip_ended_time") < F.col("pickup_time"),
        "completed_no_fare": completed & F.col("customer_fare_without_previous_due").isNull(),
        "arrival_over_year": (F.col("trip_start_entry_timestamp") - F.col("pickup_time")) >= YEAR_SECONDS,
        "address_over_limit": F.char_length("from_address") > ADDRESS_LIMIT,
        "rebook_missing": F.col("_missing_ref").isNotNull(),
    }
    return flagged.select(*orders.columns, *[F.coalesce(c, F.lit(False)).alias(n) for n, c in rules.items()])


RULES = ["null_region", "unknown_region", "completed_no_driver", "completed_no_end", "end_before_pickup",
         "completed_no_fare", "arrival_over_year", "address_over_limit", "rebook_missing"]


def rule_counts(flagged: DataFrame) -> DataFrame:
    """One row per rule, present even at zero: violations and their share of all rows."""
    counts = flagged.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(r)).alias(r) for r in RULES])
    stacked = counts.select("_rows", F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(r).alias("violations")) for r in RULES])).alias("s"))
    return stacked.select("s.rule", "s.violations",
                          F.coalesce(F.try_divide(F.col("s.violations"), F.col("_rows")), F.lit(0.0))
                          .cast("double").alias("share"))


def violating_rows(flagged: DataFrame) -> DataFrame:
    """Each order breaking a rule, once per rule it breaks, with the rule's name."""
    names = F.array_compact(F.array(*[F.when(F.col(r), F.lit(r)) for r in RULES]))
    return flagged.select(F.explode(names).alias("rule"), *[c for c in flagged.columns if c not in RULES])


def orphan_references(children: list[tuple[str, DataFrame, list[tuple[str, str]]]],
                      parents: list[tuple[DataFrame, str, list[str]]]) -> DataFrame:
    """``reference, child_rows, orphan_rows, orphan_keys`` for many references in one join.

    ``children`` lists (table name, table, [(column, reference name)]); every child table is
    scanned once and its set keys are counted per distinct (reference, key) before the shuffle,
    so a key used by millions of rows travels as one row. ``parents`` lists (table, key column,
    [reference names it serves]); their distinct keys are tagged with each reference. One join
    on (reference, key) then marks the keys that point at nothing.
    """
    child_keys = None
    for _, table, columns in children:
        tagged = table.select(F.explode(F.array(*[
            F.struct(F.lit(ref).alias("reference"), F.col(col).alias("_k")) for col, ref in columns])).alias("c"))
        part = tagged.select("c.reference", "c._k").filter(F.col("_k").isNotNull())
        child_keys = part if child_keys is None else child_keys.unionByName(part)
    counted = child_keys.groupBy("reference", "_k").agg(F.count(F.lit(1)).alias("_n"))
    parent_keys = None
    for table, key, refs in parents:
        tagged = table.select(F.col(key).alias("_k")).distinct().select(
            F.explode(F.array(*[F.lit(r) for r in refs])).alias("reference"), "_k")
        parent_keys = tagged if parent_keys is None else parent_keys.unionByName(tagged)
    marked = counted.join(parent_keys.withColumn("_hit", F.lit(True)), ["reference", "_k"], "left")
    orphan = F.col("_hit").isNull()
    return marked.groupBy("reference").agg(
        F.sum("_n").alias("child_rows"),
        F.coalesce(F.sum(F.when(orphan, F.col("_n"))), F.lit(0)).alias("orphan_rows"),
        F.count_if(orphan).alias("orphan_keys"))


def completions_issues(completions: DataFrame, orders: DataFrame, zone: str = "UTC") -> DataFrame:
    """One row per (order_id, issue) found in the completed-orders list, with times listed."""
    facts = orders.select(F.col("id").alias("order_id"), "status",
                          epoch_to_date(F.col("trip_ended_time"), zone).alias("_end_date"),
                          F.lit(True).alias("_exists"))
    listed = completions.join(facts, "order_id", "left")
    per_id = listed.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("listings"),
        F.max("_exists").alias("_exists"), F.max("status").alias("status"),
        F.count_if(F.col("order_date") != F.col("_end_date")).alias("_mismatch"))
    issue = F.array(
        F.when(F.col("listings") > 1, F.lit("repeated")),
        F.when(F.col("_exists").isNull(), F.lit("no_order")),
        F.when(F.col("_exists") & (F.col("status") != 4), F.lit("not_completed")),
        F.when(F.col("_mismatch") > 0, F.lit("date_mismatch")))
    found = per_id.select("order_id", F.explode(F.array_compact(issue)).alias("issue"), "listings")
    unlisted = (orders.filter((F.col("status") == 4) & F.col("trip_ended_time").isNotNull())
                .select(F.col("id").alias("order_id"))
                .join(completions.select("order_id"), "order_id", "left_anti")
                .select("order_id", F.lit("unlisted").alias("issue"), F.lit(0).cast("long").alias("listings")))
    return found.unionByName(unlisted)
