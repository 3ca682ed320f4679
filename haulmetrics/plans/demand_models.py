"""Models of demand: tomorrow's completed orders per city, and bookings likely to be cancelled."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..operators.cancellation_risk import booking_facts, risk_bands, train, with_risk
from ..operators.context import ReportContext
from ..operators.forecast import daily_series, smoothed_forecast
from ..operators.orders import completed_orders
from ..session import work_dir
from ..sources import Tables


def daily_demand_forecast(spark: SparkSession, base: str, held_out_days: int = 14) -> DataFrame:
    """Completed orders expected in every city on the day after the last one, beside errors on the last days.

    Counts are those of the daily report. ``same_weekday_error`` is what repeating the count of a
    week earlier would have missed by. The history ends with the last day that has bookings: a
    few trips carry an end long after it by mistake.
    """
    tables = Tables(spark, base)
    booked_on = F.to_date("created_at")
    span = tables.spot_orders.agg(F.min(booked_on), F.max(booked_on)).first()
    ctx = ReportContext(tables, first=span[0] or DEFAULT.report_date, last=span[1] or DEFAULT.report_date)
    counts = completed_orders(ctx).groupBy("geo_region_id", "report_date").agg(F.count(F.lit(1)).alias("orders"))
    series = daily_series(counts, "geo_region_id", "report_date", "orders", least_days=held_out_days + 21)
    found = smoothed_forecast(series, "geo_region_id", held_out_days)
    return found.join(ctx.regions, "geo_region_id").select(
        "geo_region_id", "city_name", "forecast_date", F.col("forecast").alias("completed_orders"), "mean_error", "same_weekday_error")


def cancellation_risk_model(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The cancellation risk of every open booking, with what became of past bookings of like risk.

    The model learns from the first three quarters of the time that bookings span. Those made later
    tell how far its risks can be trusted: ``past_orders`` of them had a risk in the same band,
    and ``past_cancelled_share`` were cancelled.
    """
    tables = Tables(spark, base)
    path = f"{work_dir(spark, 'booking-facts')}/facts"
    booking_facts(tables.spot_orders, tables.customers, tables.drivers, cfg).write.parquet(path)
    facts = spark.read.parquet(path)
    span = facts.where("cancelled IS NOT NULL").agg(F.min("booked_on"), F.max("booked_on"), F.count_distinct("cancelled")).first()
    if span[2] < 2:
        return spark.createDataFrame([], "order_id long, geo_region_id long, customer_id long, pickup_time long, risk double, "
                                         "past_orders long, past_cancelled_share double")
    until = span[0] + dt.timedelta(days=(span[1] - span[0]).days * 3 // 4)
    model = train(facts, until)
    bands = risk_bands(with_risk(model, facts.where((F.col("booked_on") > F.lit(until)) & F.col("cancelled").isNotNull())))
    # One row with ten bands at most; a risk below all of them belongs to the lowest.
    found = bands.agg(F.array_sort(F.collect_list(F.struct("least_risk", "orders", "cancelled_share"))).alias("bands"))
    scored = with_risk(model, facts.where("cancelled IS NULL")).join(F.broadcast(found))
    reached = F.size(F.filter("bands", lambda b: b["least_risk"] <= F.col("risk")))
    own = F.try_element_at("bands", F.greatest(reached, F.lit(1)))
    return scored.select("order_id", "geo_region_id", "customer_id", "pickup_time", "risk", own["orders"].alias("past_orders"),
                         own["cancelled_share"].alias("past_cancelled_share"))
