"""Stored reports against the present tables, and redoing the dates that differ."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import functions as F

from haulmetrics.plans import drift
from haulmetrics.sources import Tables

from conftest import sf_dir

BASE = sf_dir("0.001")


def test_a_corrected_fare_drifts_and_is_redone(spark, scratch):
    for name in os.listdir(BASE):
        if name != "order_corrections.parquet":
            os.symlink(os.path.join(BASE, name), os.path.join(scratch, name))
    tables = Tables(spark, BASE)
    listed = tables.completions.groupBy("order_id").agg(F.min("order_date").alias("order_date"), F.count("*").alias("n"))
    regions = tables.geo_regions.where("name IS NOT NULL").select(F.col("id").alias("geo_region_id")).distinct()
    order = (tables.spot_orders.join(listed.where("n = 1"), F.col("id") == F.col("order_id")).join(regions, "geo_region_id")
             .where("status = 4 AND order_type = 0 AND deleted_at IS NULL AND customer_fare_without_previous_due > 0")
             .where(F.to_date(F.timestamp_seconds("trip_ended_time")) == F.col("order_date")).orderBy("id").first())
    # Made up for the test: the order was 100 dearer until April 3; the second row came before the reports were stored.
    fare = order.customer_fare_without_previous_due
    coupon = tables.order_fares.where((F.col("order_id") == order.id) & (F.col("fare_type") == 2) & F.col("is_current")).first()
    coupon = coupon.coupon_discount if coupon else None
    rows = [(order.id, dt.datetime(2024, 4, 3), 4, fare + 100, order.order_date, coupon),
            (order.id, dt.datetime(2024, 3, 31), 5, fare + 900, None, None),
            (-5, dt.datetime(2024, 4, 3), 4, fare, order.order_date, None)]
    schema = tables.order_corrections.schema
    spark.createDataFrame(rows, schema).write.parquet(os.path.join(scratch, "order_corrections.parquet"))

    found = drift.report_history_drift(spark, scratch).collect()
    assert {(r.report, r.geo_region_id, r.report_date) for r in found} == {("demand", order.geo_region_id, order.order_date)}
    values = {r.metric: round(r.stored_value - r.fresh_value, 2) for r in found}
    assert values["net_revenue"] == 100 and set(values) <= {"net_revenue", "gross_revenue", "avg_ticket_size"}

    redone = {(r.report, r.report_date): r.regions_changed for r in drift.report_history_redo(spark, scratch).collect()}
    assert redone == {("demand", order.order_date): 1, ("supply", order.order_date): 0}
