"""JDBC helpers that need no database: the day query pushed to the store and declared column types."""

from __future__ import annotations

import datetime as dt

from haulmetrics.functions import day_bounds
from haulmetrics.sinks.jdbc import column_types
from haulmetrics.sources.jdbc import DAY_ORDER_QUERY


def test_day_query_carries_the_day_bounds():
    lo, hi = day_bounds(dt.date(2024, 3, 15))
    query = DAY_ORDER_QUERY.format(table="spot_orders", order_type=0, lo=lo, hi=hi)
    assert f"pickup_time >= {lo} AND pickup_time < {hi}" in query
    assert f"trip_ended_time >= {lo} AND trip_ended_time < {hi}" in query
    assert "deleted_at IS NULL" in query and "order_type = 0" in query


def test_declared_column_types(spark):
    df = spark.createDataFrame([], "geo_region_id bigint, report_date date, net_revenue double, city_name string")
    assert column_types(df) == ("geo_region_id BIGINT, report_date DATE, net_revenue DOUBLE PRECISION, "
                                "city_name VARCHAR(255)")
