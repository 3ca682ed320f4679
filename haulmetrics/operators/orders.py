"""Order-side relations of the covered report dates: day orders, completions, customer flags, fares, locations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions import epoch_to_date, in_day
from .context import ReportContext

# The fourteen order columns the reports read.
DAY_ORDER_COLUMNS = [
    "id", "geo_region_id", "status", "trip_ended_time", "cancel_reason_id", "source", "fos_id",
    "customer_fare_without_previous_due", "driver_id", "accept_vicinity_timestamp", "trip_accepted_time",
    "trip_start_entry_timestamp", "pickup_time", "customer_id",
]


def day_orders(orders: DataFrame, cfg: ReportConfig, lo: int, hi: int) -> DataFrame:
    """Reported, live orders picked up or ended in ``[lo, hi)``.

    An order spanning midnight belongs to both days. Both ranges and the type and delete checks
    reach the Parquet scan as pushed filters.
    """
    return (orders
            .filter((F.col("order_type") == cfg.reported_order_type) & F.col("deleted_at").isNull()
                    & (in_day(F.col("pickup_time"), lo, hi) | in_day(F.col("trip_ended_time"), lo, hi)))
            .select(*DAY_ORDER_COLUMNS))


def dated_orders(orders: DataFrame, cfg: ReportConfig, lo: int, hi: int) -> DataFrame:
    """Day orders of every date in ``[lo, hi)``, with ``report_date``.

    An order picked up on one day and ended on the next is a row of each day.
    """
    pickup, ended = F.col("pickup_time"), F.col("trip_ended_time")
    dates = F.array_distinct(F.array_compact(
        F.array(F.when(in_day(pickup, lo, hi), epoch_to_date(pickup, cfg.zone)),
                F.when(in_day(ended, lo, hi), epoch_to_date(ended, cfg.zone)))))
    return day_orders(orders, cfg, lo, hi).withColumn("report_date", F.explode(dates))


def in_known_region(df: DataFrame, regions: DataFrame) -> DataFrame:
    """Rows whose ``geo_region_id`` is a known city (a semi join; no columns are added)."""
    return df.join(regions.select("geo_region_id"), "geo_region_id", "left_semi")


def completion_keys(ctx: ReportContext) -> DataFrame:
    """Distinct ``(order_id, order_date)`` listings with a date in the covered range."""
    return (ctx.tables.completions.filter(ctx.date_in_range("order_date"))
            .select("order_id", "order_date").distinct())


def completed_ids(ctx: ReportContext) -> DataFrame:
    """Distinct ids of the orders completed on some covered date."""
    return completed_orders(ctx.materialize_day_orders()).select(F.col("id").alias("order_id")).distinct()


def region_day_orders(ctx: ReportContext) -> DataFrame:
    """Day orders of known cities with ``report_date`` and ``is_completed``.

    An order is completed on a date when the completions list names it for that date; the list
    may repeat a listing, which is made distinct first, so each order counts once. Order status
    is not checked: being listed is what makes an order completed. A context whose day orders
    were materialized returns the written table.
    """
    if ctx.day_orders_table is not None:
        return ctx.day_orders_table
    orders = in_known_region(dated_orders(ctx.tables.spot_orders, ctx.cfg, ctx.lo, ctx.hi), ctx.regions)
    listed = completion_keys(ctx).withColumn("is_completed", F.lit(True))
    cond = (orders["id"] == listed["order_id"]) & (orders["report_date"] == listed["order_date"])
    return (orders.join(listed, cond, "left")
            .drop("order_id", "order_date")
            .withColumn("is_completed", F.coalesce("is_completed", F.lit(False))))


def completed_orders(ctx: ReportContext) -> DataFrame:
    """Completed orders per covered date, one row per (order, date), in known cities."""
    return region_day_orders(ctx).filter("is_completed").drop("is_completed")


def new_customers(customers: DataFrame, lo: int, hi: int, zone: str = "UTC") -> DataFrame:
    """Customers whose first order falls in ``[lo, hi)``: ``customer_id, new_date, new_home_region``."""
    return (customers.filter(in_day(F.col("first_order_time"), lo, hi))
            .select(F.col("id").alias("customer_id"), epoch_to_date(F.col("first_order_time"), zone).alias("new_date"),
                    F.col("geo_region_id").alias("new_home_region")))


def with_customer_flags(orders: DataFrame, ctx: ReportContext) -> DataFrame:
    """Adds ``is_new`` (new customer on the row's date) and ``is_old`` (not new in the order's city).

    A new customer ordering away from home is both. Customer ids are unique, so one left join
    on the id answers both questions without multiplying rows.
    """
    fresh = new_customers(ctx.tables.customers, ctx.lo, ctx.hi, ctx.cfg.zone)
    joined = orders.join(fresh, "customer_id", "left")
    is_new = F.coalesce(F.col("new_date") == F.col("report_date"), F.lit(False))
    same_city = is_new & F.col("new_home_region").eqNullSafe(F.col("geo_region_id"))
    return (joined.withColumn("is_new", is_new).withColumn("is_old", ~same_city)
            .drop("new_date", "new_home_region"))


def with_fault_flag(orders: DataFrame, ctx: ReportContext) -> DataFrame:
    """Adds ``is_platform_fault``: the cancel reason counts and the platform was accountable."""
    reasons = ctx.reasons.filter(
        (F.col("reason_status") == ctx.cfg.counted_reason_status)
        & (F.col("platform_accountable") == ctx.cfg.platform_fault_flag)
    ).select("cancel_reason_id", F.lit(True).alias("is_platform_fault"))
    return (orders.join(reasons, "cancel_reason_id", "left")
            .withColumn("is_platform_fault", F.coalesce("is_platform_fault", F.lit(False))))


def current_final_fares(order_fares: DataFrame) -> DataFrame:
    """Fare rows of type 2 (final) that are current; a null flag is not current."""
    return order_fares.filter((F.col("fare_type") == 2) & F.coalesce(F.col("is_current"), F.lit(False)))


DISCOUNTS = ["premium_discount", "return_discount", "referral_discount", "coupon_discount"]


def fare_totals(ctx: ReportContext) -> DataFrame:
    """Per completed order of the covered dates, totals over its current final fare rows.

    ``fare_rows``, ``full_rows`` (no null discount), ``discount_total`` over full rows, and sums
    and counts of distance and duration. Pre-aggregating per order keeps the later join one row
    per order, so an order with two current fares does not inflate the other metrics.
    """
    listed = completed_ids(ctx)
    fares = current_final_fares(ctx.tables.order_fares).join(listed, "order_id", "left_semi")
    full = F.lit(True)
    for d in DISCOUNTS:
        full = full & F.col(d).isNotNull()
    discount_sum = sum((F.col(d) for d in DISCOUNTS[1:]), F.col(DISCOUNTS[0]))
    return fares.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("fare_rows"),
        F.count_if(full).alias("full_rows"),
        F.sum(F.when(full, discount_sum)).alias("discount_total"),
        F.sum("travel_distance").alias("distance_total"),
        F.count("travel_distance").alias("distance_rows"),
        F.sum("travel_duration").alias("duration_total"),
        F.count("travel_duration").alias("duration_rows"),
    )


def location_totals(ctx: ReportContext) -> DataFrame:
    """Per completed order of the covered dates: sum and count of non-null approach distances."""
    listed = completed_ids(ctx)
    locations = ctx.tables.order_locations.join(listed, "order_id", "left_semi")
    return locations.groupBy("order_id").agg(
        F.sum("accept_start_trip_distance").alias("dry_run_total"),
        F.count("accept_start_trip_distance").alias("dry_run_rows"),
    )


def app_completed_orders(orders: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Completed, live, reported orders placed in the app without a phone agent, over all history."""
    return orders.filter(
        (F.col("status") == cfg.status_completed) & (F.col("order_type") == cfg.reported_order_type)
        & F.col("deleted_at").isNull() & F.col("tele_agent_id").isNull()
        & F.col("source").isin(*cfg.app_sources))


def first_app_orders(orders: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Earliest app-order pickup date and app-order count per (customer, city), null city kept."""
    return (app_completed_orders(orders, cfg)
            .groupBy("customer_id", "geo_region_id")
            .agg(F.min(epoch_to_date(F.col("pickup_time"), cfg.zone)).alias("first_app_order_date"),
                 F.count(F.lit(1)).alias("orders")))


def first_time_app_pairs(ctx: ReportContext) -> DataFrame:
    """(customer, city, report_date) of pairs whose first app order was picked up on a covered date.

    These are the pairs with an app order in the range and none before it. The few pairs of the
    range are written first; of all earlier orders only theirs are then shuffled, as distinct pairs.
    """
    keys = ["customer_id", "geo_region_id"]
    app = app_completed_orders(ctx.tables.spot_orders, ctx.cfg).select(*keys, "pickup_time")
    in_range = ctx.written(
        app.filter(in_day(F.col("pickup_time"), ctx.lo, ctx.hi)).groupBy(*keys)
        .agg(F.min(epoch_to_date(F.col("pickup_time"), ctx.cfg.zone)).alias("report_date")), "app-pairs")
    earlier = app.filter(F.col("pickup_time") < ctx.lo).join(in_range, keys, "left_semi").select(*keys).distinct()
    return in_range.join(earlier, keys, "left_anti")
