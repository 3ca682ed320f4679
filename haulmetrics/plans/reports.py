"""Daily demand and supply reports and their building blocks, as functions of (spark, tables folder).

Every function reads the tables under ``base`` with declared schemas and returns a DataFrame;
nothing is collected. Demand reports with fares or first-time users first write the few keys of
their dates, by which the tables of all history are filtered. ``report_date`` is the one date parameter: it drives every
filter and the date stamp.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..functions import round2, sum_terms_or_zero
from ..operators.context import ReportContext, as_date
from ..operators.demand import DEMAND_COLUMNS, demand_raw, finish_demand
from ..operators.drivers import (day_logins, driver_order_counts, idle_tier, in_shift, latest_region_shifts,
                                 login_hours, valid_logins, with_driver_flags)
from ..operators.orders import (DAY_ORDER_COLUMNS, completed_orders, current_final_fares, day_orders as _day_orders,
                                first_app_orders as _first_app_orders, region_day_orders, with_customer_flags)
from ..operators.supply import SUPPLY_COLUMNS, finish_supply, supply_raw
from ..sources import Tables


def context(spark: SparkSession, base: str, report_date=None, cfg: ReportConfig = DEFAULT,
            last=None) -> ReportContext:
    """Inputs for one report date, or for the range ``report_date .. last``."""
    cfg = cfg.with_date(report_date) if report_date is not None else cfg
    return ReportContext(Tables(spark, base), cfg, cfg.report_date, as_date(last) if last else None)


# ---------------------------------------------------------------- order relations

def day_orders(spark: SparkSession, base: str, report_date=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The report date's orders with the fourteen report columns."""
    ctx = context(spark, base, report_date, cfg)
    return _day_orders(ctx.tables.spot_orders, ctx.cfg, ctx.lo, ctx.hi).select(*DAY_ORDER_COLUMNS)


def first_app_orders(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Earliest completed app order date and app order count of each customer in each city."""
    return _first_app_orders(Tables(spark, base).spot_orders, cfg)


def completed_order_customer_flags(spark: SparkSession, base: str, report_date=None,
                                   cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Each completed order of the date flagged ``is_new`` / ``is_old`` by its customer."""
    ctx = context(spark, base, report_date, cfg)
    done = completed_orders(ctx).select("id", "geo_region_id", "customer_id", "report_date")
    return with_customer_flags(done, ctx).select(
        F.col("id").alias("order_id"), "geo_region_id", "customer_id", "is_new", "is_old")


def delayed_trips(spark: SparkSession, base: str, report_date=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Completed trips whose driver was slow to leave the acceptance area, with lateness and bucket."""
    ctx = context(spark, base, report_date, cfg)
    c = ctx.cfg
    late = (F.col("trip_start_entry_timestamp") - F.col("pickup_time"))
    bucket = F.lit(None).cast("string")
    for _name, label, lo, hi in reversed(c.delay_buckets):
        bucket = F.when((late >= lo) & (late < hi), F.lit(label)).otherwise(bucket)
    return (completed_orders(ctx).drop("report_date")
            .filter((F.col("accept_vicinity_timestamp") - F.col("trip_accepted_time")) >= c.slow_departure_seconds)
            .select(F.col("id").alias("order_id"), "geo_region_id", late.alias("late_seconds"),
                    bucket.alias("bucket")))


def order_gross_fares(spark: SparkSession, base: str, report_date=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Current final fare rows of the date's completed orders with the net fare and the gross fare."""
    ctx = context(spark, base, report_date, cfg)
    done = completed_orders(ctx).select(F.col("id").alias("order_id"), "geo_region_id",
                                        F.col("customer_fare_without_previous_due").alias("fare"))
    fares = current_final_fares(ctx.tables.order_fares)
    gross = sum_terms_or_zero(F.col("fare"), F.col("premium_discount"), F.col("return_discount"),
                              F.col("referral_discount"), F.col("coupon_discount"))
    return (done.join(fares, "order_id", "inner")
            .select("order_id", F.col("id").alias("fare_id"), "geo_region_id", "fare",
                    gross.cast("decimal(23,2)").alias("gross_fare")))


def cancellations_by_reason(spark: SparkSession, base: str, report_date=None,
                            cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Cancelled orders of the date per city and reason, with the reason's name and fault flag."""
    ctx = context(spark, base, report_date, cfg)
    cancelled = region_day_orders(ctx).filter(F.col("status") == ctx.cfg.status_cancelled)
    counts = cancelled.groupBy("geo_region_id", "cancel_reason_id").agg(F.count(F.lit(1)).alias("cancelled"))
    flag = F.when(F.col("platform_accountable") == "t", True).when(F.col("platform_accountable") == "f", False)
    return (counts.join(ctx.reasons, "cancel_reason_id", "left")
            .select("geo_region_id", "cancel_reason_id", "reason_name",
                    flag.cast("boolean").alias("platform_at_fault"),
                    (F.col("reason_status") == ctx.cfg.counted_reason_status).alias("reason_counted"),
                    "cancelled"))


# ---------------------------------------------------------------- demand metrics

ORDER_COUNT_COLUMNS = ["completed", "cancelled", "platform_cancellations", "cancellation_percentage", "cc_orders",
                       "app_orders", "fos_customer_orders", "organic_customer_orders"]
CUSTOMER_COLUMNS = ["by_old_customer", "by_new_customer", "unfulfilled_new_customers", "unique_customers",
                    "first_time_app_users"]
REVENUE_COLUMNS = ["net_revenue", "gross_revenue", "avg_ticket_size", "avg_trip_distance", "avg_dry_run",
                   "avg_trip_duration"]
DELAY_COLUMNS = ["delayed_0_15_mins", "delayed_15_30_mins", "delayed_30_60_mins", "delayed_by_1_hour"]


def demand_order_counts(spark: SparkSession, base: str, report_date=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Completed and cancelled orders, fault cancellations, cancellation rate and channels per city."""
    ctx = context(spark, base, report_date, cfg)
    raw = demand_raw(ctx, customers=False, fault=True, fares=False, locations=False, first_app=False)
    return finish_demand(raw, ctx, ORDER_COUNT_COLUMNS)


def demand_customer_counts(spark: SparkSession, base: str, report_date=None,
                           cfg: ReportConfig = DEFAULT) -> DataFrame:
    """New and returning customers' orders, unique customers and first-time app users per city."""
    ctx = context(spark, base, report_date, cfg)
    raw = demand_raw(ctx, customers=True, fault=False, fares=False, locations=False, first_app=True)
    out = finish_demand(raw, ctx, CUSTOMER_COLUMNS)
    nonzero = F.lit(False)
    for name in CUSTOMER_COLUMNS:
        nonzero = nonzero | (F.col(name) != 0)
    return out.filter(nonzero)


def demand_revenue_and_trip(spark: SparkSession, base: str, report_date=None,
                            cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Net and gross revenue, mean fare, trip distance and duration, and approach distance per city."""
    ctx = context(spark, base, report_date, cfg)
    raw = demand_raw(ctx, customers=False, fault=False, fares=True, locations=True, first_app=False)
    return finish_demand(raw.filter(F.col("completed") > 0), ctx, REVENUE_COLUMNS)


def demand_delay_buckets(spark: SparkSession, base: str, report_date=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Slow-departure trips per city, bucketed by how late the driver reached pickup."""
    ctx = context(spark, base, report_date, cfg)
    raw = demand_raw(ctx, customers=False, fault=False, fares=False, locations=False, first_app=False)
    return finish_demand(raw.filter(F.col("completed") > 0), ctx, DELAY_COLUMNS)


def daily_demand_report(spark: SparkSession, base: str, report_date=None, cfg: ReportConfig = DEFAULT,
                        ctx: ReportContext | None = None) -> DataFrame:
    """The 23-metric demand report per city for the date."""
    ctx = ctx or context(spark, base, report_date, cfg)
    return finish_demand(demand_raw(ctx), ctx, DEMAND_COLUMNS)


# ---------------------------------------------------------------- supply metrics

def latest_region_shifts_query(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The current trip-based shift window of every city."""
    return latest_region_shifts(Tables(spark, base).shift_timings, cfg)


def in_shift_logins(spark: SparkSession, base: str, report_date=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Login slots of the date lying wholly inside their city's current shift (null drivers kept)."""
    ctx = context(spark, base, report_date, cfg)
    logins = day_logins(ctx, keep_null_drivers=True)
    return in_shift(logins, ctx.shifts).select(
        "geo_region_id", "driver_id", "login_date", "start_interval", "end_interval", "total_login")


def supply_driver_orders(spark: SparkSession, base: str, report_date=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Drivers on completed orders, new eligible drivers and eligible drivers by order count per city."""
    ctx = context(spark, base, report_date, cfg)
    raw = supply_raw(ctx, orders=True, joined=True, logins=False)
    return finish_supply(raw, ctx, ["unique_drivers_on_orders", "new_drivers", "with_1_order", "with_2_orders",
                                    "with_3_and_more_orders"])


def supply_login_tiers(spark: SparkSession, base: str, report_date=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """In-shift logins, mean hours, hour tiers and idle-driver tiers per city."""
    ctx = context(spark, base, report_date, cfg)
    raw = supply_raw(ctx, orders=False, joined=False, logins=True)
    return finish_supply(raw, ctx, SUPPLY_COLUMNS[5:])


def daily_supply_report(spark: SparkSession, base: str, report_date=None, cfg: ReportConfig = DEFAULT,
                        ctx: ReportContext | None = None) -> DataFrame:
    """The 13-metric supply report per city for the date."""
    ctx = ctx or context(spark, base, report_date, cfg)
    return finish_supply(supply_raw(ctx), ctx, SUPPLY_COLUMNS)


def eligible_idle_drivers(spark: SparkSession, base: str, report_date=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Eligible drivers with a valid in-shift login and no completed order anywhere, with hour tier."""
    ctx = context(spark, base, report_date, cfg)
    rows = with_driver_flags(valid_logins(ctx), ctx, completed_orders(ctx)).filter("is_idle")
    return rows.select("geo_region_id", "driver_id", round2(F.col("h")).alias("login_hours"),
                       idle_tier(F.col("h"), ctx.cfg.idle_tiers).alias("tier"))


def driver_daily_activity(spark: SparkSession, base: str, report_date=None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per (city, driver) with an order or a counted login: orders, in-shift hours, eligibility, idleness."""
    ctx = context(spark, base, report_date, cfg)
    completed = completed_orders(ctx)
    activity = driver_order_counts(completed).join(login_hours(ctx), ["report_date", "geo_region_id", "driver_id"],
                                                   "full")
    flagged = with_driver_flags(activity, ctx, completed)
    return flagged.select(
        "geo_region_id", "driver_id", F.coalesce("n", F.lit(0)).cast("long").alias("completed_orders"),
        F.coalesce(round2(F.col("h")), F.lit(0.0)).alias("login_hours"), "is_eligible", "is_idle")
