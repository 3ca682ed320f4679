"""Driver time, app reports, kept customer figures and near places against plain versions on small rows."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import json
import math
import os
import random

from pyspark.sql import functions as F

from haulmetrics.operators.app_reports import last_order_states
from haulmetrics.operators.customers import weekly_retention, with_next_pickup
from haulmetrics.operators.driver_time import online_and_busy, with_app_state
from haulmetrics.operators.places import near_each_other, place_of
from haulmetrics.plans import customer_jobs as C
from haulmetrics.plans import driver_jobs as D
from haulmetrics.plans import layer_jobs as L
from haulmetrics.plans.reports import first_app_orders
from haulmetrics.sources import Tables

from conftest import canonical, sf_dir

RNG = random.Random(6)
DAY = dt.date(2024, 1, 10)
MIDNIGHT = 1_704_844_800


def test_online_and_busy_match_a_count_of_seconds(spark):
    """Made-up slots and trips that overlap, repeat, touch, cross midnight and end before they start."""
    slots, trips = [], []
    for _ in range(60):
        start = RNG.randrange(0, 86_400, 700)
        slots.append((RNG.randint(1, 4), RNG.randint(1, 2), DAY + dt.timedelta(RNG.randint(0, 2)), start,
                      min(start + RNG.randrange(-900, 9_000), 86_400)))
        begin = MIDNIGHT + RNG.randrange(-90_000, 270_000)
        trips.append((RNG.randint(1, 4), begin, begin + RNG.choice([-5, 0, 1, 4_000, 90_000])))
    slots += slots[:5] + [(None, 1, DAY, 0, 50), (1, 1, DAY, None, 50)]
    trips += trips[:5] + [(1, None, MIDNIGHT), (1, MIDNIGHT, None), (9, MIDNIGHT, MIDNIGHT + 9)]
    online, busy = {}, {}
    for driver, city, day, start, stop in slots:
        if driver and start is not None:
            seconds = online.setdefault((driver, city, day), set())
            seconds |= set(range(start, stop))
    for driver, start, stop in trips:
        if start is not None and stop is not None:
            busy.setdefault(driver, set()).update(range(start, stop))
    want = []
    for (driver, city, day), seconds in online.items():
        offset = MIDNIGHT + (day - DAY).days * 86_400
        if seconds:
            want.append((driver, city, day, len(seconds), sum(s + offset in busy.get(driver, ()) for s in seconds)))
    got = online_and_busy(spark.createDataFrame(slots, "driver_id long, geo_region_id long, login_date date, start int, stop int"),
                          spark.createDataFrame(trips, "driver_id long, start long, stop long"))
    assert canonical(got.collect()) == canonical(want)


def test_app_state_is_carried_over_buckets(spark):
    """Made-up reports, some without a version or state, some of the same second."""
    start = dt.datetime(2024, 1, 10)
    events = []
    for _ in range(150):
        at = start + dt.timedelta(seconds=RNG.randrange(20_000), microseconds=RNG.choice([0, 500_000]))
        state = RNG.choice([None, "{", '{"is_online": "true"}', '{"is_online": "false"}', '{"is_online": "TRUE"}', '{"x": "true"}'])
        events.append((RNG.randint(1, 3), at, at + dt.timedelta(seconds=RNG.randint(0, 1)), RNG.choice([None, "5.9", "5.10"]), state))
    moments = [(k, RNG.randint(1, 4), MIDNIGHT + RNG.randrange(-10, 25_000)) for k in range(120)]
    want = []
    for k, driver, at in moments:
        seen = [e for e in events if e[0] == driver and e[1] <= start + dt.timedelta(seconds=at - MIDNIGHT)]
        version = max(((e[1], e[2], e[3]) for e in seen if e[3]), default=(None,) * 3)
        states = [(e[1], e[2], "false" in e[4]) for e in seen if e[4] in ('{"is_online": "true"}', '{"is_online": "false"}')]
        want.append((k, version[0], version[2], *((m := max(states, default=(None,) * 3))[0], m[2])))
    got = with_app_state(
        spark.createDataFrame(moments, "id long, driver_id long, at long"),
        spark.createDataFrame(events + events[:9], "driver_id long, event_timestamp timestamp_ntz, arrival_timestamp timestamp_ntz, "
                                                   "application_version_name string, attributes string"), bucket_seconds=600)
    got = got.select("id", "version.seen_at", "version.value", F.col("offline.seen_at").alias("o"), F.col("offline.value").alias("v"))
    assert canonical(got.collect()) == canonical(want)


def test_kept_first_app_orders_equal_the_full_query_in_any_order(spark, scratch):
    orders = Tables(spark, sf_dir("0.001")).spot_orders
    kept = C.FirstAppOrders(spark, os.path.join(scratch, "kept"))
    day = F.to_date("updated_at")
    late, early = orders.where(day > F.lit(dt.date(2024, 2, 10))), orders.where(day <= F.lit(dt.date(2024, 2, 10)))
    changes = kept.apply(late).collect() + kept.apply(early).collect()
    want = canonical(first_app_orders(spark, sf_dir("0.001")).collect())
    assert canonical(kept.table().select("customer_id", "geo_region_id", "first_app_order_date", "orders").collect()) == want
    assert sum(r.pairs_added for r in changes) == len(want) and sum(r.pairs_earlier for r in changes) > 0
    again = kept.apply(late)
    assert again.agg(F.sum("pairs_added") + F.sum("pairs_earlier")).first()[0] == 0
    assert canonical(kept.table().collect()) == want


def _metres(a, b):
    (lon_a, lat_a), (lon_b, lat_b) = (map(math.radians, p) for p in (a, b))
    half = math.sin((lat_b - lat_a) / 2) ** 2 + math.cos(lat_a) * math.cos(lat_b) * math.sin((lon_b - lon_a) / 2) ** 2
    return 2 * 6_371_000 * math.asin(math.sqrt(min(half, 1)))


def test_near_places_match_all_pairs(spark):
    """Clusters around a city, the 180th meridian and a pole, with repeated places."""
    places = {}
    for k in range(240):
        lon, lat = RNG.choice([(77.5, 12.9), (180.0, -16.0), (20.0, 89.99)])
        lon, lat = lon + RNG.gauss(0, 0.02), min(90.0, lat + RNG.gauss(0, 0.01))
        places[k] = (0.0 if lat == 90 else lon - 360 if lon > 180 else lon, lat)
    for k in range(240, 260):
        places[k] = places[k - 235]
    got = near_each_other(spark.createDataFrame([(k, p) for k, p in places.items()], "id long, place struct<lon:double,lat:double>"))
    rows = {r["id"]: r for r in got.collect()}
    assert rows.keys() == places.keys()
    for k, place in places.items():
        near = sorted((round(_metres(place, other), 6), j) for j, other in places.items() if j != k and _metres(place, other) <= 2000)
        r = rows[k]
        assert r["neighbours"] == len(near)
        assert (r["nearest_id"], r["nearest_metres"] and round(r["nearest_metres"], 6)) == ((near[0][1], near[0][0]) if near else (None, None))


def _plan(df):
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain()
    return out.getvalue().splitlines()


def test_pairs_of_near_places_are_not_sorted(spark):
    """Pairs outnumber places by far, so they are reduced as they come."""
    rows = spark.createDataFrame([(1, (77.5, 12.9)), (2, (77.5, 12.91))], "id long, place struct<lon:double,lat:double>")
    counting = [line for line in _plan(near_each_other(rows)) if "partial_sum(n#" in line]
    assert counting and all("HashAggregate" in line for line in counting)


def test_app_events_are_never_gathered_by_driver(spark):
    """One driver may have a large part of all events; only their narrow reports are shuffled, by time as well."""
    conf = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(conf)
    spark.conf.set(conf, "-1")
    try:
        plan = _plan(D.order_acceptance_context(spark, sf_dir("0.01")))
    finally:
        spark.conf.set(conf, before)
    assert plan and not [line for line in plan if "LeftSemi" in line]


def test_app_events_are_shuffled_once_for_acceptance_states(spark):
    """What was reported inside an hour and before it comes from the same shuffled rows, read from the tables once."""
    df = D.order_acceptance_context(spark, sf_dir("0.01"))
    df.collect()
    ran = "\n".join(_plan(df)).split("== Initial Plan ==")[0]
    assert ran.count("FileScan") == 2 and "ReusedExchange" in ran


def test_app_state_of_odd_moments_and_reports(spark):
    """Made-up reports: late, repeated, tied, without a driver, time or value; moments repeat and may lack a driver or time."""
    def at(second, micro=0):
        return dt.datetime(2024, 1, 10, 9) + dt.timedelta(seconds=second, microseconds=micro)

    start = int(at(0).replace(tzinfo=dt.timezone.utc).timestamp())
    events = [(1, at(0), at(9), "1.0", '{"is_online": "true"}'), (1, at(0), at(9), "1.1", '{"is_online": "false"}'),
              (1, at(5), at(5), None, '{"is_online": true'), (1, at(7, 1), at(8), "2.0", None),
              (1, at(3600), at(3600), None, '{"is_online": "true"}'), (None, at(0), at(0), "9.0", '{"is_online": "true"}'),
              (1, None, at(0), "9.1", '{"is_online": "true"}'), (3, at(0), at(0), "9.2", None)]
    reports = spark.createDataFrame(events + events[:4], "driver_id long, event_timestamp timestamp_ntz, arrival_timestamp timestamp_ntz, "
                                                         "application_version_name string, attributes string")
    moments = [(10, 1, start - 1), (11, 1, start), (12, 1, start + 7), (13, 1, start + 8), (14, 1, start + 9000),
               (14, 1, start + 9000), (15, 2, start), (16, None, start), (17, 1, None)]
    got = with_app_state(spark.createDataFrame(moments, "id long, driver_id long, at long"), reports).select(
        "id", "driver_id", "version.value", "version.seen_at", "offline.value", "offline.seen_at")
    timeless, first, last = ("9.1", None, False, None), ("1.1", at(0), True, at(0)), ("2.0", at(7, 1), False, at(3600))
    assert canonical(got.collect()) == canonical([
        (10, 1, *timeless), (11, 1, *first), (12, 1, *first), (13, 1, "2.0", at(7, 1), True, at(0)), (14, 1, *last), (14, 1, *last),
        (15, 2, None, None, None, None)])


def test_places_are_read_from_records(spark):
    good = [{"type": "Point", "coordinates": [77.5, 12]}, "POINT(77.5 12)", " point ( 77.50   12. ) "]
    bad = [None, 7, "77.5 12", {"type": "Line", "coordinates": [77.5, 12]}, {"type": "Point", "coordinates": ["77.5", "12"]},
           {"type": "Point", "coordinates": [77.5]}, "POINT(12 91)", "POINT(181 1)"]
    rows = spark.createDataFrame([(k, json.dumps({"p": v})) for k, v in enumerate(good + bad)], "k int, t string")
    got = rows.select("k", place_of(F.variant_get(F.parse_json("t"), "$.p", "variant")).alias("p")).orderBy("k").collect()
    assert [r.p and tuple(r.p) for r in got] == [(77.5, 12.0)] * 3 + [None] * len(bad)


def test_nearby_orders_take_the_newest_version_of_each(spark):
    rows = L.nearby_completed_orders(spark, sf_dir("0.01"))
    assert rows.count() == rows.select("order_id").distinct().count() > 0
    assert rows.where("(neighbours = 0) != (nearest_order_id IS NULL)").isEmpty()


def test_next_pickup_matches_a_search_of_all_bookings(spark):
    """Made-up bookings of few customers within few hours, with equal times and repeated rows."""
    start = dt.datetime(2024, 1, 10, 22, 30)
    rows = [(RNG.choice([1, 2, 3, None]), start + dt.timedelta(minutes=15 * RNG.randint(0, 30)), RNG.randint(0, 50), RNG.random() < 0.4)
            for _ in range(200)]
    rows += rows[:9]
    want = [(c, at, pickup, done, min((p for k, t, p, d in rows if d and c and k == c and t >= at), default=None))
            for c, at, pickup, done in rows]
    df = spark.createDataFrame(rows, "customer_id long, created_at timestamp_ntz, pickup_time long, completed boolean")
    assert canonical(with_next_pickup(df).collect()) == canonical(want)
    assert with_next_pickup(df.limit(0)).collect() == []


def test_weekly_retention_counts_whole_cohorts(spark):
    monday = dt.date(2024, 1, 8)
    customers = spark.createDataFrame([(1, 5, monday), (2, 5, monday + dt.timedelta(6)), (3, None, monday), (4, 5, None)],
                                      "id long, geo_region_id long, first_day date")
    orders = spark.createDataFrame([(1, monday), (1, monday + dt.timedelta(6)), (1, monday + dt.timedelta(7)), (1, monday - dt.timedelta(1)),
                                    (3, monday + dt.timedelta(14)), (4, monday), (9, monday)], "customer_id long, day date")
    assert canonical(weekly_retention(customers, orders).collect()) == canonical([
        (5, monday, 0, 2, 1, 2, 0.5), (5, monday, 1, 2, 1, 1, 0.5), (None, monday, 2, 1, 1, 1, 1.0)])


def test_last_order_state_takes_only_text_and_plain_names(spark):
    """Made-up reports: the last one counts; numbers, leading zeros and broken JSON don't."""
    at = dt.datetime(2024, 1, 10, 9)
    later = at + dt.timedelta(hours=1)
    rows = [("order_state_change", at, at, 1, '{"order_id": "CRN7", "state": "completed"}'),
            ("order_state_change", at, later, 1, '{"order_id": "CRN7", "state": "accepted"}'),
            ("order_state_change", at, later, 2, '{"order_id": "CRN7", "state": "started"}'),
            ("order_state_change", later, later, 3, '{"order_id": "CRN7", "state": 4}'),
            ("order_state_change", later, later, 3, '{"order_id": "CRN07", "state": "completed"}'),
            ("order_state_change", later, later, 3, '{"order_id": "CRN7\\n", "state": "completed"}'),
            ("order_state_change", later, later, 3, '{"order_id": "CRN7", "state": "comp'),
            ("location_ping", later, later, 3, '{"order_id": "CRN7", "state": "completed"}'),
            ("order_state_change", later, later, 3, None)]
    df = spark.createDataFrame(rows + rows, "event_type string, event_timestamp timestamp_ntz, arrival_timestamp timestamp_ntz, "
                                            "driver_id long, attributes string")
    assert [tuple(r) for r in last_order_states(df).collect()] == [(7, "started", at, 2)]
