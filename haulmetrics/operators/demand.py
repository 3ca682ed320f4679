"""Demand metrics per city: each metric is defined once, over one row per order of the day.

All metrics of the demand report are computed by a single ``groupBy(report_date, geo_region_id)``
over the day's completed and cancelled orders, each order carrying its flags and its fare and
location totals. Aggregation is partial map-side first, so a city holding a third of all rows
does not concentrate raw rows in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import count_when, mean_of, percentage, round2
from .context import ReportContext
from .orders import fare_totals, first_time_app_pairs, location_totals, region_day_orders, with_customer_flags, \
    with_fault_flag

COUNT_METRICS = [
    "completed", "cancelled", "platform_cancellations", "cc_orders", "app_orders", "fos_customer_orders",
    "organic_customer_orders", "by_old_customer", "by_new_customer", "unfulfilled_new_customers",
    "delayed_0_15_mins", "delayed_15_30_mins", "delayed_30_60_mins", "delayed_by_1_hour",
    "unique_customers", "first_time_app_users",
]

# Output column order of the demand report, after geo_region_id, city_name, report_date.
DEMAND_COLUMNS = [
    "completed", "cancelled", "platform_cancellations", "cancellation_percentage", "cc_orders", "app_orders",
    "fos_customer_orders", "organic_customer_orders", "by_old_customer", "by_new_customer",
    "unfulfilled_new_customers", "net_revenue", "gross_revenue", "avg_ticket_size", "avg_trip_distance",
    "avg_dry_run", "avg_trip_duration", "delayed_0_15_mins", "delayed_15_30_mins", "delayed_30_60_mins",
    "delayed_by_1_hour", "unique_customers", "first_time_app_users",
]


def demand_base(ctx: ReportContext, customers: bool = True, fault: bool = True, fares: bool = True,
                locations: bool = True) -> DataFrame:
    """Completed or cancelled day orders of known cities, one row per order, with what metrics need."""
    cfg = ctx.cfg
    base = region_day_orders(ctx).filter(F.col("is_completed") | (F.col("status") == cfg.status_cancelled))
    if customers:
        base = with_customer_flags(base, ctx)
    if fault:
        base = with_fault_flag(base, ctx)
    if fares:
        base = base.join(fare_totals(ctx).withColumnRenamed("order_id", "id"), "id", "left")
    if locations:
        base = base.join(location_totals(ctx).withColumnRenamed("order_id", "id"), "id", "left")
    return base


def _order_metrics(ctx: ReportContext, customers: bool, fault: bool, fares: bool, locations: bool) -> list[Column]:
    cfg = ctx.cfg
    done = F.col("is_completed")
    cancelled = F.col("status") == cfg.status_cancelled
    fare = F.col("customer_fare_without_previous_due")
    with_driver = done & F.col("driver_id").isNotNull()
    slow = (F.col("accept_vicinity_timestamp") - F.col("trip_accepted_time")) >= cfg.slow_departure_seconds
    late = F.col("trip_start_entry_timestamp") - F.col("pickup_time")
    aggs = [
        count_when(done).alias("completed"),
        count_when(cancelled).alias("cancelled"),
        count_when(done & (F.col("source") == cfg.source_customer_care)).alias("cc_orders"),
        count_when(done & F.col("source").isin(*cfg.app_sources)).alias("app_orders"),
        count_when(done & F.col("fos_id").isNotNull()).alias("fos_customer_orders"),
        count_when(done & F.col("fos_id").isNull()).alias("organic_customer_orders"),
        F.sum(F.when(done, fare)).alias("_fare_total"),
        F.count(F.when(done, fare)).alias("_fare_rows"),
    ]
    for name, _label, lo, hi in cfg.delay_buckets:
        aggs.append(count_when(done & slow & (late >= lo) & (late < hi)).alias(name))
    if fault:
        aggs.append(count_when(cancelled & F.col("is_platform_fault")).alias("platform_cancellations"))
    if customers:
        aggs += [
            count_when(done & F.col("is_old")).alias("by_old_customer"),
            count_when(done & F.col("is_new")).alias("by_new_customer"),
            count_when(cancelled & F.col("is_new")).alias("unfulfilled_new_customers"),
            F.count_distinct(F.when(done, F.col("customer_id"))).alias("unique_customers"),
        ]
    if fares:
        order_gross = F.when(fare.isNull() | (F.col("full_rows") == 0), F.lit(0)).otherwise(
            fare * F.col("full_rows") + F.col("discount_total"))
        aggs += [
            F.sum(F.when(done, order_gross)).alias("_gross_total"),
            F.sum(F.when(with_driver, F.col("distance_total"))).alias("_distance_total"),
            F.sum(F.when(with_driver, F.col("distance_rows"))).alias("_distance_rows"),
            F.sum(F.when(with_driver, F.col("duration_total"))).alias("_duration_total"),
            F.sum(F.when(with_driver, F.col("duration_rows"))).alias("_duration_rows"),
        ]
    if locations:
        aggs += [
            F.sum(F.when(with_driver, F.col("dry_run_total"))).alias("_dry_run_total"),
            F.sum(F.when(with_driver, F.col("dry_run_rows"))).alias("_dry_run_rows"),
        ]
    return aggs


def demand_raw(ctx: ReportContext, customers: bool = True, fault: bool = True, fares: bool = True,
               locations: bool = True, first_app: bool = True) -> DataFrame:
    """Per report date and city: counts and exact sums behind the demand metrics.

    A (date, city) is present when it has a completed or cancelled order, or (with
    ``first_app``) a first-time app user.
    """
    if fares or locations:
        ctx.materialize_day_orders()
    base = demand_base(ctx, customers, fault, fares, locations)
    keys = ["report_date", "geo_region_id"]
    raw = base.groupBy(*keys).agg(*_order_metrics(ctx, customers, fault, fares, locations))
    if first_app:
        firsts = first_time_app_pairs(ctx).groupBy(*keys).agg(F.count(F.lit(1)).alias("first_time_app_users"))
        raw = raw.join(firsts, keys, "full")
    return raw


def _money(name: str) -> Column:
    return F.coalesce(F.col(name), F.lit(0)).cast("double")


def finish_demand(raw: DataFrame, ctx: ReportContext, columns: list[str]) -> DataFrame:
    """Names, date stamp, zero-filled counts, ratios and rounding, in the requested column order."""
    named = raw.join(ctx.regions, "geo_region_id", "inner")
    c = {name: F.coalesce(F.col(name), F.lit(0)).cast("long") for name in COUNT_METRICS if name in raw.columns}
    finals = dict(c)
    if "completed" in c:
        finals["cancellation_percentage"] = round2(F.when(
            c["completed"] > 0, percentage(c["cancelled"], c["cancelled"] + c["completed"])).otherwise(0.0))
        finals["net_revenue"] = round2(_money("_fare_total"))
        finals["avg_ticket_size"] = round2(mean_of(F.col("_fare_total"), F.col("_fare_rows")))
    if "_gross_total" in raw.columns:
        finals["gross_revenue"] = round2(_money("_gross_total"))
        finals["avg_trip_distance"] = round2(mean_of(F.col("_distance_total"), F.col("_distance_rows")))
        finals["avg_trip_duration"] = round2(mean_of(F.col("_duration_total"), F.col("_duration_rows")))
    if "_dry_run_total" in raw.columns:
        finals["avg_dry_run"] = round2(mean_of(F.col("_dry_run_total"), F.col("_dry_run_rows")))
    head = [F.col("geo_region_id"), F.col("city_name"), F.col("report_date")]
    return named.select(*head, *[finals[name].alias(name) for name in columns])
