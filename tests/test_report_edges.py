"""Report semantics on small hand-built tables (all rows below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
import os
from decimal import Decimal

import pytest

from haulmetrics.functions import day_bounds
from haulmetrics.plans import reports as R
from haulmetrics.sources.tables import SCHEMAS

D = dt.date(2024, 3, 15)
LO, HI = day_bounds(D)
NOON = LO + 12 * 3600

ORDER = dict(id=None, geo_region_id=1, customer_id=100, driver_id=None, status=1, order_type=0, source=2, fos_id=None,
             tele_agent_id=None, cancel_reason_id=None, customer_fare_without_previous_due=None, pickup_time=NOON,
             trip_accepted_time=None, accept_vicinity_timestamp=None, trip_start_entry_timestamp=None,
             trip_ended_time=None, deleted_at=None, reference_order_id=None, from_address="a",
             created_at=dt.datetime(2024, 3, 1), updated_at=dt.datetime(2024, 3, 1))
DRIVER = dict(id=None, geo_region_id=1, active_status=0, intercity_flag=0, engagement_type=3, app_version=20,
              date_of_join=dt.date(2023, 1, 1))
SHIFT = dict(geo_region_id=1, engagement_type=3, created_at=dt.datetime(2024, 1, 1), engagement_start_hour=8,
             engagement_start_minutes=0, engagement_end_hour=20, engagement_end_minutes=0)
LOGIN = dict(geo_region_id=1, driver_id=None, login_date=D, start_interval=9 * 3600, end_interval=10 * 3600,
             total_login=Decimal("1.00"))


def write_tables(spark, folder, **tables):
    """Write every declared table under ``folder``; tables not given are empty."""
    defaults = {"geo_regions": [dict(id=1, name="One"), dict(id=2, name="Two")]}
    for name, ddl in SCHEMAS.items():
        rows = tables.get(name, defaults.get(name, []))
        cols = spark.createDataFrame([], ddl).columns
        data = [tuple(r.get(c) for c in cols) for r in rows]
        spark.createDataFrame(data, ddl).coalesce(1).write.mode("overwrite").parquet(
            os.path.join(folder, f"{name}.parquet"))
    return folder


def order(**kw):
    return {**ORDER, **kw}


def by_region(df, *cols):
    return {r.geo_region_id: tuple(r[c] for c in cols) for r in df.collect()}


@pytest.fixture
def folder(scratch):
    return os.path.join(scratch, "tables")


def test_day_bounds_and_live_orders(spark, folder):
    rows = [order(id=1, pickup_time=LO - 1), order(id=2, pickup_time=LO), order(id=3, pickup_time=HI - 1),
            order(id=4, pickup_time=HI), order(id=5, pickup_time=LO - 5000, trip_ended_time=LO + 10),
            order(id=6, pickup_time=LO - 5000, trip_ended_time=LO + 10, deleted_at=dt.datetime(2024, 3, 15)),
            order(id=7, order_type=1)]
    base = write_tables(spark, folder, spot_orders=rows)
    assert sorted(r.id for r in R.day_orders(spark, base, D).collect()) == [2, 3, 5]
    assert day_bounds(dt.date(2021, 9, 17)) == (1631836800, 1631923200)
    assert day_bounds(dt.date(2021, 9, 17), "Asia/Kolkata")[0] == 1631817000


def test_completed_means_listed_once(spark, folder):
    rows = [order(id=1, status=4), order(id=2, status=4)]
    base = write_tables(spark, folder, spot_orders=rows,
                        completions=[dict(order_id=2, order_date=D), dict(order_id=2, order_date=D),
                                     dict(order_id=99, order_date=D)])
    assert by_region(R.demand_order_counts(spark, base, D), "completed") == {1: (1,)}


def test_new_customer_away_from_home_is_new_and_old(spark, folder):
    base = write_tables(spark, folder, spot_orders=[order(id=1, status=4, geo_region_id=2, customer_id=7)],
                        completions=[dict(order_id=1, order_date=D)],
                        customers=[dict(id=7, geo_region_id=1, first_order_time=NOON,
                                        created_at=dt.datetime(2024, 1, 1))])
    got = by_region(R.demand_customer_counts(spark, base, D), "by_new_customer", "by_old_customer")
    assert got == {2: (1, 1)}


def test_cancellation_rate(spark, folder):
    rows = [order(id=1, status=5), order(id=2, status=5),
            order(id=3, status=5, geo_region_id=2), order(id=4, status=4, geo_region_id=2),
            order(id=5, status=4, geo_region_id=2)]
    base = write_tables(spark, folder, spot_orders=rows,
                        completions=[dict(order_id=4, order_date=D), dict(order_id=5, order_date=D)])
    got = by_region(R.demand_order_counts(spark, base, D), "cancellation_percentage")
    assert got == {1: (0.0,), 2: (33.33,)}


def test_gross_revenue_zeroes_rows_with_a_null_term(spark, folder):
    rows = [order(id=1, status=4, customer_fare_without_previous_due=Decimal("100.00")),
            order(id=2, status=4, customer_fare_without_previous_due=Decimal("100.00"))]
    fare = dict(fare_type=2, is_current=True, premium_discount=Decimal(1), return_discount=Decimal(2),
                referral_discount=Decimal(3), coupon_discount=Decimal(4), travel_distance=Decimal(1),
                travel_duration=Decimal(1), created_at=dt.datetime(2024, 3, 15))
    fares = [dict(fare, id=10, order_id=1), dict(fare, id=11, order_id=2, coupon_discount=None)]
    base = write_tables(spark, folder, spot_orders=rows, order_fares=fares,
                        completions=[dict(order_id=1, order_date=D), dict(order_id=2, order_date=D)])
    got = by_region(R.demand_revenue_and_trip(spark, base, D), "net_revenue", "gross_revenue")
    assert got == {1: (200.0, 110.0)}


def test_delay_buckets_are_half_open(spark, folder):
    lates = [-1, 0, 899, 900, 1800, 3600, 31536000]
    rows = [order(id=i + 1, status=4, trip_accepted_time=NOON - 2000, accept_vicinity_timestamp=NOON - 1400,
                  trip_start_entry_timestamp=NOON + late) for i, late in enumerate(lates)]
    rows.append(order(id=50, status=4, trip_accepted_time=NOON - 2000, accept_vicinity_timestamp=NOON - 1401,
                      trip_start_entry_timestamp=NOON))
    base = write_tables(spark, folder, spot_orders=rows, completions=[dict(order_id=r["id"], order_date=D) for r in rows])
    got = by_region(R.demand_delay_buckets(spark, base, D), "delayed_0_15_mins", "delayed_15_30_mins",
                    "delayed_30_60_mins", "delayed_by_1_hour")
    assert got == {1: (2, 1, 1, 1)}


def test_rounding_ties_to_even(spark):
    from pyspark.sql import functions as F

    from haulmetrics.functions import round2
    values = [0.125, 0.375, 1.015, 2.675, 33.333333]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r.y for r in df.select(round2(F.col("x")).alias("y")).collect()]
    assert got[:3] == [0.12, 0.38, 1.01]
    assert got == [round(v * 100) / 100 for v in values]


def test_slots_wholly_inside_the_shift(spark, folder):
    logins = [dict(LOGIN, driver_id=1, start_interval=8 * 3600, end_interval=9 * 3600),
              dict(LOGIN, driver_id=1, start_interval=19 * 3600, end_interval=20 * 3600),
              dict(LOGIN, driver_id=1, start_interval=7 * 3600 + 1800, end_interval=8 * 3600 + 1800),
              dict(LOGIN, driver_id=2, geo_region_id=2, start_interval=23 * 3600, end_interval=86400)]
    shifts = [SHIFT, dict(SHIFT, geo_region_id=2, engagement_start_hour=22, engagement_end_hour=6)]
    base = write_tables(spark, folder, driver_logins=logins, shift_timings=shifts)
    kept = sorted(r.start_interval for r in R.in_shift_logins(spark, base, D).collect())
    assert kept == [8 * 3600, 19 * 3600]


def test_login_and_idle_tiers(spark, folder):
    hours = [Decimal("0.49"), Decimal("0.50"), Decimal("4.00"), Decimal("4.50")]
    drivers = [dict(DRIVER, id=i + 1) for i in range(4)]
    logins = [dict(LOGIN, driver_id=i + 1, total_login=h) for i, h in enumerate(hours)]
    base = write_tables(spark, folder, drivers=drivers, driver_logins=logins, shift_timings=[SHIFT])
    row = R.supply_login_tiers(spark, base, D).collect()[0]
    assert (row.logged_in_drivers, row.logged_in_4hours, row.loggedin4hrs_zero_orders, row.avg_login_hrs) == \
        (3, 2, 1, 3.0)


def test_eligibility_limits_only_some_metrics(spark, folder):
    base = write_tables(spark, folder, drivers=[dict(DRIVER, id=1, app_version=16)],
                        spot_orders=[order(id=1, status=4, driver_id=1)], completions=[dict(order_id=1, order_date=D)],
                        driver_logins=[dict(LOGIN, driver_id=1, total_login=Decimal("5.00"))], shift_timings=[SHIFT])
    got = by_region(R.daily_supply_report(spark, base, D), "unique_drivers_on_orders", "with_1_order",
                    "logged_in_4hours", "loggedin4hrs_zero_orders")
    assert got == {1: (1, 0, 1, 0)}


def test_quiet_regions_absent_and_new_driver_only_region_present(spark, folder):
    base = write_tables(spark, folder, spot_orders=[order(id=1, status=1, geo_region_id=1)],
                        drivers=[dict(DRIVER, id=5, geo_region_id=2, date_of_join=D)])
    assert R.daily_demand_report(spark, base, D).count() == 0
    assert by_region(R.daily_supply_report(spark, base, D), "new_drivers") == {2: (1,)}


def test_null_keys(spark, folder):
    base = write_tables(spark, folder, geo_regions=[dict(id=1, name=None)],
                        spot_orders=[order(id=1, status=4)], completions=[dict(order_id=1, order_date=D)],
                        driver_logins=[dict(LOGIN, driver_id=None)], shift_timings=[SHIFT])
    assert by_region(R.daily_demand_report(spark, base, D), "city_name", "completed") == {1: (None, 1)}
    assert R.supply_login_tiers(spark, base, D).count() == 0


def test_latest_shift_ties(spark, folder):
    shifts = [dict(SHIFT, engagement_start_hour=9), dict(SHIFT, engagement_start_hour=7),
              dict(SHIFT, engagement_type=0, created_at=dt.datetime(2024, 2, 1), engagement_start_hour=1),
              dict(SHIFT, created_at=None, engagement_start_hour=5)]
    base = write_tables(spark, folder, shift_timings=shifts)
    (row,) = R.latest_region_shifts_query(spark, base).collect()
    assert (row.shift_start, row.shift_end, row.is_overnight) == (7 * 3600, 20 * 3600, False)


def test_empty_inputs_give_empty_reports_with_schemas(spark, folder):
    base = write_tables(spark, folder)
    demand = R.daily_demand_report(spark, base, D)
    supply = R.daily_supply_report(spark, base, D)
    assert demand.count() == 0 and supply.count() == 0
    assert len(demand.columns) == 26 and len(supply.columns) == 16
    assert dict(demand.dtypes)["completed"] == "bigint" and dict(demand.dtypes)["net_revenue"] == "double"


def test_epoch_dates_in_other_zones(spark):
    from pyspark.sql import functions as F

    from haulmetrics.functions import epoch_to_date
    lo = day_bounds(dt.date(2021, 9, 17), "Asia/Kolkata")[0]
    df = spark.createDataFrame([(lo - 1,), (lo,)], "t long")
    got = [r.d for r in df.select(epoch_to_date(F.col("t"), "Asia/Kolkata").alias("d")).collect()]
    assert got == [dt.date(2021, 9, 16), dt.date(2021, 9, 17)]


def test_time_of_day_display(spark):
    from haulmetrics.functions import time_of_day, time_of_day_text
    df = spark.createDataFrame([(8, 30), (24, 0), (0, 5)], "h int, m int")
    got = [(r.s, r.t) for r in df.select(time_of_day("h", "m").alias("s"),
                                         time_of_day_text(time_of_day("h", "m")).alias("t")).collect()]
    assert got == [(30600, "08:30:00"), (86400, "24:00:00"), (300, "00:05:00")]
