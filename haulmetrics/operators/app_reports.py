"""What drivers' apps report of the orders they carry out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _text(details: Column, key: str) -> Column:
    """The text under a key of a JSON object; null if it is absent or no text."""
    found = F.try_variant_get(details, f"$.{key}", "variant")
    return F.when(F.schema_of_variant(found) == "STRING", F.try_variant_get(details, f"$.{key}", "string"))


def last_order_states(events: DataFrame) -> DataFrame:
    """``order_id``, ``app_state``, ``reported_at`` and ``app_driver_id`` of each order's last state change.

    Orders are named like ``CRN123`` there; all other names are left out. Among reports of one
    time, the last to arrive counts, then the greatest driver and state. The reports of an order
    are reduced in every task before they are shuffled, and repeated ones change nothing.
    """
    details = F.try_parse_json("attributes")
    order_id = F.regexp_extract(_text(details, "order_id"), r"\ACRN(0|[1-9][0-9]*)\z", 1).try_cast("long")
    reports = events.where(F.col("event_type") == "order_state_change").select(
        order_id.alias("order_id"),
        F.struct("event_timestamp", "arrival_timestamp", "driver_id", _text(details, "state").alias("state")).alias("report"))
    return (reports.where(F.col("order_id").isNotNull() & F.col("report.state").isNotNull())
            .groupBy("order_id").agg(F.max("report").alias("last"))
            .select("order_id", F.col("last.state").alias("app_state"), F.col("last.event_timestamp").alias("reported_at"),
                    F.col("last.driver_id").alias("app_driver_id")))
