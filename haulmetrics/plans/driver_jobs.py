"""Driver jobs: time spent on trips, the app's state when orders were accepted, and what it reported of them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..operators.context import ReportContext
from ..operators.app_reports import last_order_states
from ..operators.driver_time import online_and_busy, with_app_state
from ..operators.orders import in_known_region
from ..sources import Tables


def driver_utilization(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per city and day, the drivers' logged-in seconds and how many of them a trip covers.

    A trip runs from acceptance to its end, in any city. One whose driver reached pickup a year or
    more late by its times is a recording error, as in the delay metrics.
    """
    tables = Tables(spark, base)
    logins = in_known_region(tables.driver_logins, ReportContext(tables, cfg).regions)
    slots = logins.select("driver_id", "geo_region_id", "login_date", F.col("start_interval").alias("start"),
                          F.col("end_interval").alias("stop"))
    most_late = max(high for _, _, _, high in cfg.delay_buckets)
    late = F.coalesce(F.col("trip_start_entry_timestamp") - F.col("pickup_time") >= most_late, F.lit(False))
    trips = tables.spot_orders.where(
        (F.col("status") == cfg.status_completed) & (F.col("order_type") == cfg.reported_order_type)
        & F.col("deleted_at").isNull() & ~late & F.col("driver_id").isNotNull()
    ).select("driver_id", F.col("trip_accepted_time").alias("start"), F.col("trip_ended_time").alias("stop"))
    return online_and_busy(slots, trips).groupBy("geo_region_id", "login_date").agg(
        F.count(F.lit(1)).alias("drivers"), F.sum("online_seconds").alias("online_seconds"),
        F.sum("busy_seconds").alias("busy_seconds"),
    ).withColumn("utilization", F.col("busy_seconds") / F.col("online_seconds"))


def order_acceptance_context(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The app version and online state that a driver had last reported when each order was accepted."""
    tables = Tables(spark, base)
    orders = tables.spot_orders.where(
        (F.col("order_type") == cfg.reported_order_type) & F.col("deleted_at").isNull()
        & F.col("driver_id").isNotNull() & F.col("trip_accepted_time").isNotNull()
    ).select("id", "driver_id", F.col("trip_accepted_time").alias("at"))
    return with_app_state(orders, tables.driver_app_events).select(
        F.col("id").alias("order_id"), "driver_id", F.col("version.value").alias("app_version"),
        F.col("version.seen_at").alias("version_seen_at"), (~F.col("offline.value")).alias("is_online"),
        F.col("offline.seen_at").alias("online_seen_at"))


def app_order_reconciliation(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Bookings whose last state reported by a driver's app contradicts their own status or driver.

    A report is right about the state if ``completed`` and ``cancelled`` stand for the booking's
    own status and any other state for a booking that is still open.
    """
    tables = Tables(spark, base)
    ends = {"completed": cfg.status_completed, "cancelled": cfg.status_cancelled}
    expected = F.create_map(*[F.lit(x) for pair in ends.items() for x in pair])[F.col("app_state")]
    status = F.col("status")
    status_conflict = F.coalesce(status != expected, status.isin(*ends.values()), F.lit(False))
    driver_conflict = ~F.coalesce(F.col("driver_id") == F.col("app_driver_id"), F.lit(False))
    orders = tables.spot_orders.select(F.col("id").alias("order_id"), "status", "driver_id")
    return (last_order_states(tables.driver_app_events).join(orders, "order_id")
            .select("order_id", "app_state", "status", "reported_at", "app_driver_id", "driver_id",
                    status_conflict.alias("status_conflict"), driver_conflict.alias("driver_conflict"))
            .where("status_conflict OR driver_conflict"))
