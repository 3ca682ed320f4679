"""Driver-side relations of a report date: eligibility, city shifts, in-shift logins and driver orders."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions import time_of_day
from .context import ReportContext


def eligible_drivers(drivers: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Active, city-only drivers of an eligible engagement type on a recent app (null version fails).

    Columns: ``driver_id, home_region, date_of_join``.
    """
    return (drivers.filter(
        (F.col("active_status") == cfg.eligible_active_status)
        & (F.col("intercity_flag") == cfg.eligible_intercity_flag)
        & F.col("engagement_type").isin(*cfg.eligible_engagement_types)
        & (F.col("app_version") >= cfg.min_app_version))
        .select(F.col("id").alias("driver_id"), F.col("geo_region_id").alias("home_region"), "date_of_join"))


def latest_region_shifts(shift_timings: DataFrame, cfg: ReportConfig) -> DataFrame:
    """The current shift window of every city: its newest trip-based shift row.

    Newest is the greatest ``created_at`` with nulls last; ties go to the earlier start, then the
    earlier end. A max-by over a sort key aggregates partially per task before the shuffle.
    Columns: ``geo_region_id, created_at, shift_start, shift_end, is_overnight``.
    """
    start = time_of_day("engagement_start_hour", "engagement_start_minutes")
    end = time_of_day("engagement_end_hour", "engagement_end_minutes")
    rows = (shift_timings.filter(F.col("engagement_type") == cfg.shift_engagement_type)
            .select("geo_region_id", "created_at", start.alias("shift_start"), end.alias("shift_end")))
    order = F.struct(F.col("created_at").isNotNull(), F.col("created_at"), -F.col("shift_start"),
                     -F.col("shift_end"))
    latest = rows.groupBy("geo_region_id").agg(
        F.max_by(F.struct("created_at", "shift_start", "shift_end"), order).alias("s"))
    return latest.select(
        "geo_region_id", F.col("s.created_at").alias("created_at"), F.col("s.shift_start").alias("shift_start"),
        F.col("s.shift_end").alias("shift_end"), (F.col("s.shift_end") < F.col("s.shift_start")).alias("is_overnight"))


def day_logins(ctx: ReportContext, keep_null_drivers: bool = False) -> DataFrame:
    """Login slots of the covered dates."""
    logins = ctx.tables.driver_logins.filter(ctx.date_in_range("login_date"))
    return logins if keep_null_drivers else logins.filter(F.col("driver_id").isNotNull())


def in_shift(logins: DataFrame, shifts: DataFrame) -> DataFrame:
    """Slots that lie wholly inside their city's shift window; partly outside slots are dropped.

    An equi-join on the city plus a containment test. Overnight windows (end before start)
    contain no slot; a city without a shift keeps none.
    """
    s = shifts.select("geo_region_id", "shift_start", "shift_end")
    inside = (F.col("start_interval").between(F.col("shift_start"), F.col("shift_end"))
              & F.col("end_interval").between(F.col("shift_start"), F.col("shift_end")))
    return logins.join(s, "geo_region_id", "inner").filter(inside).drop("shift_start", "shift_end")


def login_hours(ctx: ReportContext) -> DataFrame:
    """In-shift hours ``h`` per (date, login city, driver); every stored slot row counts."""
    slots = in_shift(day_logins(ctx), ctx.shifts)
    return (slots.groupBy(F.col("login_date").alias("report_date"), "geo_region_id", "driver_id")
            .agg(F.sum("total_login").alias("h")))


def valid_logins(ctx: ReportContext) -> DataFrame:
    """Login rows with at least the minimum in-shift minutes."""
    return login_hours(ctx).filter(F.col("h") * 60 >= ctx.cfg.min_login_minutes)


def driver_order_counts(completed: DataFrame) -> DataFrame:
    """Completed orders ``n`` per (date, order city, driver); orders without a driver are left out."""
    return (completed.filter(F.col("driver_id").isNotNull())
            .groupBy("report_date", "geo_region_id", "driver_id").agg(F.count(F.lit(1)).alias("n")))


def with_driver_flags(rows: DataFrame, ctx: ReportContext, completed: DataFrame) -> DataFrame:
    """Adds ``is_eligible`` and ``is_idle`` (eligible, and no completed order that date in any city)."""
    eligible = eligible_drivers(ctx.tables.drivers, ctx.cfg).select("driver_id", F.lit(True).alias("_eligible"))
    busy = (completed.filter(F.col("driver_id").isNotNull()).select("report_date", "driver_id").distinct()
            .withColumn("_busy", F.lit(True)))
    flagged = rows.join(eligible, "driver_id", "left").join(busy, ["report_date", "driver_id"], "left")
    is_eligible = F.coalesce(F.col("_eligible"), F.lit(False))
    return (flagged.withColumn("is_eligible", is_eligible)
            .withColumn("is_idle", is_eligible & F.col("_busy").isNull())
            .drop("_eligible", "_busy"))


def idle_tier(h, tiers=(8, 6, 4)):
    """``'8h'``/``'6h'``/``'4h'`` for more than that many hours, else ``'under_4h'``."""
    expr = F.lit("under_4h")
    for t in sorted(tiers):
        expr = F.when(h > t, F.lit(f"{t}h")).otherwise(expr)
    return expr
