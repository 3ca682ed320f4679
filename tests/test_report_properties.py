"""Both reports against their DuckDB versions on randomly generated tables (all rows are made up).

Values cluster around the report day's bounds, the lateness buckets and the login tiers, with
nulls and repeated rows, so that boundary cases come up often.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from haulmetrics.functions import day_bounds
from haulmetrics.plans import reports as R
from haulmetrics.plans.sql import sql_text

from conftest import assert_matches_sql
from test_report_edges import write_tables

D = dt.date(2024, 3, 15)
LO, HI = day_bounds(D)

maybe = st.none() | st.just(None)
region = st.sampled_from([1, 2, 3, None, 99])
epoch = st.sampled_from([LO - 86400, LO - 1, LO, LO + 3600, HI - 1, HI, HI + 5000]) | st.integers(LO - 200000, HI + 200000)
money = st.none() | st.decimals(min_value=0, max_value=999, places=2, allow_nan=False, allow_infinity=False)

order = st.fixed_dictionaries({
    "geo_region_id": region, "customer_id": st.integers(1, 8), "driver_id": st.none() | st.integers(1, 6),
    "status": st.sampled_from([1, 4, 4, 5, 5]), "order_type": st.sampled_from([0, 0, 0, 1]),
    "source": st.integers(0, 3), "fos_id": st.none() | st.integers(0, 2), "tele_agent_id": st.none() | st.just(1),
    "cancel_reason_id": st.none() | st.integers(1, 4), "customer_fare_without_previous_due": money,
    "pickup_time": epoch, "trip_ended_time": st.none() | epoch,
    "trip_accepted_time": st.just(0), "accept_vicinity_timestamp": st.sampled_from([599, 600, 900]),
    "trip_start_entry_delay": st.sampled_from([-1, 0, 899, 900, 1800, 3600, 31536000]) | st.none(),
    "deleted": st.sampled_from([False, False, False, True]),
})
fare = st.fixed_dictionaries({
    "order": st.integers(0, 11), "fare_type": st.sampled_from([1, 2, 2]), "is_current": st.none() | st.booleans(),
    "premium_discount": money, "return_discount": money, "referral_discount": money, "coupon_discount": money,
    "travel_distance": st.none() | st.decimals(0, 50, places=3), "travel_duration": st.none() | st.decimals(0, 90, places=2),
})
login = st.fixed_dictionaries({
    "geo_region_id": st.sampled_from([1, 2, 3]), "driver_id": st.none() | st.integers(1, 6),
    "login_date": st.sampled_from([D, D, D - dt.timedelta(days=1)]),
    "start_hour": st.integers(6, 22), "total_login": st.sampled_from([Decimal("0.25"), Decimal("0.5"), Decimal("1.00"),
                                                                      Decimal("2.00"), Decimal("4.00")]),
})


def build(spark, folder, orders, fares, logins, drivers, new_customers):
    spot = []
    for i, o in enumerate(orders):
        start_delay = o.pop("trip_start_entry_delay")
        deleted = o.pop("deleted")
        spot.append({**o, "id": i, "trip_start_entry_timestamp": None if start_delay is None
                     else o["pickup_time"] + start_delay, "deleted_at": dt.datetime(2024, 3, 1) if deleted else None,
                     "reference_order_id": None, "from_address": "a", "created_at": dt.datetime(2024, 3, 1),
                     "updated_at": dt.datetime(2024, 3, 1)})
    completions = [{"order_id": o["id"], "order_date": D} for o in spot if o["status"] == 4]
    completions += completions[:2]
    fare_rows = [{**f, "id": 100 + j, "order_id": f.pop("order"), "created_at": dt.datetime(2024, 3, 1)}
                 for j, f in enumerate(fares)]
    login_rows = [{"geo_region_id": g["geo_region_id"], "driver_id": g["driver_id"], "login_date": g["login_date"],
                   "start_interval": g["start_hour"] * 3600, "end_interval": (g["start_hour"] + 1) * 3600,
                   "total_login": g["total_login"]} for g in logins]
    customers = [{"id": c, "geo_region_id": (c % 3) + 1, "created_at": dt.datetime(2024, 1, 1),
                  "first_order_time": LO + 10 if c in new_customers else LO - 86400 * 10} for c in range(1, 9)]
    driver_rows = [{"id": d, "geo_region_id": (d % 3) + 1, "active_status": 0, "intercity_flag": 0,
                    "engagement_type": 3 if d in drivers else 1, "app_version": 20,
                    "date_of_join": D if d == 1 else dt.date(2023, 1, 1)} for d in range(1, 7)]
    shifts = [{"geo_region_id": r, "engagement_type": 3, "created_at": dt.datetime(2024, 1, 1),
               "engagement_start_hour": 8, "engagement_start_minutes": 0, "engagement_end_hour": 20,
               "engagement_end_minutes": 0} for r in (1, 2)]
    return write_tables(
        spark, folder, spot_orders=spot, completions=completions, order_fares=fare_rows, driver_logins=login_rows,
        customers=customers, drivers=driver_rows, shift_timings=shifts,
        order_locations=[{"id": 500 + o["id"], "order_id": o["id"],
                          "accept_start_trip_distance": None if o["id"] % 4 == 0 else Decimal(o["id"]) / 4}
                         for o in spot],
        geo_regions=[{"id": 1, "name": "One"}, {"id": 2, "name": None}, {"id": 3, "name": "Three"},
                     {"id": 3, "name": "Three"}],
        cancel_reasons=[{"id": r, "name": f"r{r}", "status": r % 2, "platform_accountable": "t" if r < 3 else "f"}
                        for r in range(1, 5)])


@settings(max_examples=6, deadline=None, derandomize=True, suppress_health_check=list(HealthCheck))
@given(orders=st.lists(order, min_size=1, max_size=12), fares=st.lists(fare, max_size=10),
       logins=st.lists(login, max_size=10), drivers=st.sets(st.integers(1, 6)),
       new_customers=st.sets(st.integers(1, 8)))
def test_reports_match_sql_on_generated_tables(spark, orders, fares, logins, drivers, new_customers):
    folder = os.path.join("/tmp", f"run-prop-{uuid.uuid4().hex[:10]}")
    base = build(spark, folder, orders, fares, logins, drivers, new_customers)
    assert_matches_sql(R.daily_demand_report(spark, base, D), sql_text("daily_demand_report"), base)
    assert_matches_sql(R.daily_supply_report(spark, base, D), sql_text("daily_supply_report"), base)
