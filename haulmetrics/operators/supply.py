"""Supply metrics per city: drivers on orders, new drivers, order tiers, login tiers and idle drivers.

Three region-level aggregates (driver orders, new drivers, valid logins) are computed, each from
one row per (city, driver), then outer-joined on the city; every join before that is keyed on
the driver id.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import count_when, mean_of, round2
from .context import ReportContext
from .drivers import driver_order_counts, eligible_drivers, valid_logins, with_driver_flags
from .orders import completed_orders

SUPPLY_COLUMNS = [
    "unique_drivers_on_orders", "new_drivers", "with_1_order", "with_2_orders", "with_3_and_more_orders",
    "avg_login_hrs", "logged_in_drivers", "logged_in_4hours", "logged_in_6hours", "logged_in_8hours",
    "loggedin4hrs_zero_orders", "loggedin6hrs_zero_orders", "loggedin8hrs_zero_orders",
]

ORDER_COUNTS = ["unique_drivers_on_orders", "with_1_order", "with_2_orders", "with_3_and_more_orders"]
LOGIN_COUNTS = ["logged_in_drivers", "logged_in_4hours", "logged_in_6hours", "logged_in_8hours",
                "loggedin4hrs_zero_orders", "loggedin6hrs_zero_orders", "loggedin8hrs_zero_orders"]


def order_tiers(ctx: ReportContext, completed: DataFrame | None = None) -> DataFrame:
    """Per order city: drivers on completed orders (eligible or not) and eligible drivers by order count."""
    completed = completed if completed is not None else completed_orders(ctx)
    per_driver = with_driver_flags(driver_order_counts(completed), ctx, completed)
    elig = F.col("is_eligible")
    n = F.col("n")
    return per_driver.groupBy("report_date", "geo_region_id").agg(
        F.count(F.lit(1)).alias("unique_drivers_on_orders"),
        count_when(elig & (n == 1)).alias("with_1_order"),
        count_when(elig & (n == 2)).alias("with_2_orders"),
        count_when(elig & (n >= 3)).alias("with_3_and_more_orders"),
    )


def new_drivers(ctx: ReportContext) -> DataFrame:
    """Per join date and home city: eligible drivers who joined on a covered date."""
    joined = eligible_drivers(ctx.tables.drivers, ctx.cfg).filter(ctx.date_in_range("date_of_join"))
    return (joined.groupBy(F.col("date_of_join").alias("report_date"), F.col("home_region").alias("geo_region_id"))
            .agg(F.count_distinct("driver_id").alias("new_drivers")))


def login_tiers(ctx: ReportContext, completed: DataFrame | None = None) -> DataFrame:
    """Per login city: valid logins, their mean hours (exact sum and count), hour tiers and idle tiers.

    Login tiers count ``h >= t``; idle tiers count ``h > t``.
    """
    completed = completed if completed is not None else completed_orders(ctx)
    rows = with_driver_flags(valid_logins(ctx), ctx, completed)
    h = F.col("h")
    aggs = [F.sum(h).alias("_hours_total"), F.count(F.lit(1)).alias("logged_in_drivers")]
    aggs += [count_when(h >= t).alias(f"logged_in_{t}hours") for t in ctx.cfg.login_tiers]
    aggs += [count_when(F.col("is_idle") & (h > t)).alias(f"loggedin{t}hrs_zero_orders") for t in ctx.cfg.idle_tiers]
    return rows.groupBy("report_date", "geo_region_id").agg(*aggs)


def finish_supply(raw: DataFrame, ctx: ReportContext, columns: list[str]) -> DataFrame:
    """Names, date stamp, zero-filled counts and the rounded mean, in the requested column order."""
    named = raw.join(ctx.regions, "geo_region_id", "inner")
    finals = {name: F.coalesce(F.col(name), F.lit(0)).cast("long")
              for name in ORDER_COUNTS + ["new_drivers"] + LOGIN_COUNTS if name in raw.columns}
    if "_hours_total" in raw.columns:
        finals["avg_login_hrs"] = round2(mean_of(F.col("_hours_total"), F.col("logged_in_drivers")))
    head = [F.col("geo_region_id"), F.col("city_name"), F.col("report_date")]
    return named.select(*head, *[finals[name].alias(name) for name in columns])


def supply_raw(ctx: ReportContext, orders: bool = True, joined: bool = True, logins: bool = True) -> DataFrame:
    """Outer join on (report_date, city) of the requested supply aggregates."""
    completed = completed_orders(ctx) if (orders or logins) else None
    parts = []
    if orders:
        parts.append(order_tiers(ctx, completed))
    if joined:
        parts.append(new_drivers(ctx))
    if logins:
        parts.append(login_tiers(ctx, completed))
    raw = parts[0]
    for part in parts[1:]:
        raw = raw.join(part, ["report_date", "geo_region_id"], "full")
    return raw
