"""Forecasts and cancellation risks on made-up histories whose pattern is known."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import functions as F

from haulmetrics.config import DEFAULT
from haulmetrics.operators import cancellation_risk as risk
from haulmetrics.operators.forecast import LEVEL_RATES, SEASON_RATES, daily_series, smoothed_forecast
from haulmetrics.plans import demand_models as M
from haulmetrics.sources.tables import SCHEMAS

from conftest import sf_dir

RNG = random.Random(8)
START = dt.date(2024, 1, 1)


def _plain_forecast(series, held_out):
    """The same smoothing as a loop, for every pair of rates."""
    tries = []
    for a in LEVEL_RATES:
        for b in SEASON_RATES:
            level = sum(series[:7]) / 7
            season = [x - level for x in series[:7]]
            fit = held = 0.0
            for day in range(7, len(series)):
                expected = level + season[day % 7]
                error, miss = abs(series[day] - max(expected, 0)), series[day] - expected
                held += error if day >= len(series) - held_out else 0
                fit += error if 14 <= day < len(series) - held_out else 0
                level += a * miss
                season[day % 7] += b * miss
            tries.append((fit, a, b, max(0.0, level + season[len(series) % 7]), held / held_out))
    return min(tries)[3:]


def test_forecast_matches_a_plain_loop_and_beats_last_week(spark):
    """A weekly pattern with noise; one city starts late, one has days without orders."""
    week = [20, 22, 25, 24, 30, 44, 38]
    rows = [(city, START + dt.timedelta(k), max(0, round(week[k % 7] * city + RNG.gauss(0, 6))))
            for city in (1, 2, 3) for k in range(90) if (city < 3 or k > 40) and (city != 2 or k % 11)]
    series = daily_series(spark.createDataFrame(rows, "city int, day date, orders long"), "city", "day", "orders", 35)
    by_city = {r["city"]: r["series"] for r in series.collect()}
    assert all(by_city[c] == [next((n for d, day, n in rows if d == c and day == START + dt.timedelta(k)), 0) for k in range(90)]
               for c in (1, 2, 3))
    got = {r["city"]: r for r in smoothed_forecast(series, "city").collect()}
    for city, values in by_city.items():
        forecast, error = _plain_forecast(values, 14)
        assert got[city]["forecast"] == pytest.approx(forecast) and got[city]["mean_error"] == pytest.approx(error)
        assert got[city]["same_weekday_error"] == pytest.approx(sum(abs(values[k] - values[k - 7]) for k in range(76, 90)) / 14)
        assert got[city]["forecast_date"] == START + dt.timedelta(90)
    assert got[1]["mean_error"] < got[1]["same_weekday_error"]


def test_forecast_of_a_short_history(spark):
    one = daily_series(spark.createDataFrame([(1, START, 5)], "city int, day date, orders long"), "city", "day", "orders", 35)
    assert one.first()["series"] == [0.0] * 34 + [5.0]
    assert smoothed_forecast(one, "city").first()["forecast"] >= 0
    assert M.daily_demand_forecast(spark, sf_dir("0.001")).where("completed_orders < 0").isEmpty()


def _orders(n):
    """Bookings of which agents' are cancelled in four of five cases, others in one of ten."""
    out = []
    for k in range(n):
        booked = dt.datetime(2024, 1, 1) + dt.timedelta(minutes=30 * k)
        agent = RNG.random() < 0.4
        status = RNG.choice([0, 1]) if k % 20 == 0 else 5 if RNG.random() < (0.8 if agent else 0.1) else 4
        epoch = int((booked - dt.datetime(1970, 1, 1)).total_seconds())
        out.append({"id": k, "geo_region_id": RNG.choice([1, 2, None]), "customer_id": RNG.randint(1, 50), "status": status, "order_type": 0,
                    "source": 2, "tele_agent_id": 1 if agent else None, "pickup_time": epoch + 3600, "created_at": booked,
                    "updated_at": booked + dt.timedelta(hours=2), "driver_id": 1 if status == 4 else None})
    return out


def test_cancellation_risk_ranks_and_is_calibrated_on_later_bookings(spark):
    orders = spark.createDataFrame(_orders(4000), SCHEMAS["spot_orders"])
    customers = spark.createDataFrame([{"id": k, "created_at": dt.datetime(2023, 5, 1), "geo_region_id": 1} for k in range(1, 40)],
                                      SCHEMAS["customers"])
    drivers = spark.createDataFrame([{"id": k, "geo_region_id": 1, "date_of_join": dt.date(2024, 1, k)} for k in range(1, 9)], SCHEMAS["drivers"])
    facts = risk.booking_facts(orders, customers, drivers, DEFAULT)
    assert facts.count() == 4000
    until = dt.date(2024, 2, 20)
    later = risk.with_risk(risk.train(facts, until), facts.where((F.col("booked_on") > F.lit(until)) & F.col("cancelled").isNotNull()))
    assert BinaryClassificationEvaluator(labelCol="cancelled", rawPredictionCol="risk").evaluate(later) > 0.8
    bands = risk.risk_bands(later, bands=2).collect()
    assert all(abs(b["mean_risk"] - b["cancelled_share"]) < 0.08 for b in bands)


def test_booking_facts_ignore_what_happens_later(spark):
    """What an order came to, and everything settled on or after its day, leaves its facts as they are."""
    rows = _orders(300)
    changed = [r | ({"status": 5, "driver_id": 9, "trip_accepted_time": 1, "cancel_reason_id": 3} if r["created_at"].day > 4 else {}) for r in rows]
    people = spark.createDataFrame([], SCHEMAS["customers"]), spark.createDataFrame([], SCHEMAS["drivers"])
    known = ["order_id", *risk.KINDS, *risk.NUMBERS]
    first, second = (risk.booking_facts(spark.createDataFrame(x, SCHEMAS["spot_orders"]), *people, DEFAULT)
                     .where(F.dayofmonth("booked_on") <= 5).select(known) for x in (rows, changed))
    assert first.exceptAll(second).isEmpty() and first.count() == second.count() > 0
