"""Next-day forecasts of daily counts by exponential smoothing with a weekly season."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Smoothing rates that are tried: of the level, and of the weekday's difference from it.
LEVEL_RATES = (0.05, 0.1, 0.2, 0.4)
SEASON_RATES = (0.0, 0.05, 0.1, 0.3)
WEEK = 7


def daily_series(counts: DataFrame, key: str, day: str, value: str, least_days: int) -> DataFrame:
    """``key``, ``last_day`` and ``series``: one number per day up to the latest day of all, 0 where there is none."""
    span = counts.agg(F.min(day).alias("first"), F.max(day).alias("last")).select(
        F.least("first", F.date_sub("last", least_days - 1)).alias("first"), F.col("last").alias("last_day"))
    by_day = counts.join(span).groupBy(key, "first", "last_day").agg(
        F.map_from_entries(F.collect_list(F.struct(F.date_diff(day, "first").alias("day"), F.col(value).cast("double").alias("value")))).alias("days"))
    series = F.transform(F.sequence(F.lit(0), F.date_diff("last_day", "first")),
                         lambda k: F.coalesce(F.try_element_at("days", k), F.lit(0.0)))
    return by_day.select(key, "last_day", series.alias("series"))


def smoothed_forecast(series: DataFrame, key: str, held_out_days: int = 14) -> DataFrame:
    """The next day's value for each ``key`` of (key, last_day, series), with errors on the last days.

    The series is folded in order: every day is forecast from those before it as the level plus
    its weekday's difference, then both move towards what came. The rates with the least error
    before the held-out days are used. ``mean_error`` is the forecasts' mean absolute error on
    the held-out days, ``same_weekday_error`` that of taking the value of a week earlier. Series
    must be at least two weeks longer than the held-out days.
    """
    rates = F.explode(F.array(*[F.struct(F.lit(a).alias("level"), F.lit(b).alias("season"))
                                for a in LEVEL_RATES for b in SEASON_RATES]))
    n = F.size("series")
    first_week = F.slice("series", 1, WEEK)
    mean = F.aggregate(first_week, F.lit(0.0), lambda a, x: a + x) / WEEK
    start = F.struct(mean.alias("level"), F.transform(first_week, lambda x: x - mean).alias("season"),
                     F.lit(0.0).alias("fit_error"), F.lit(0.0).alias("held_out_error"))

    def expected(state, day):
        return state["level"] + F.element_at(state["season"], day % WEEK + 1)

    def step(state, x):
        miss = x["value"] - expected(state, x["day"])
        error = F.abs(x["value"] - F.greatest(expected(state, x["day"]), F.lit(0.0)))
        held_out = x["day"] >= F.col("n") - held_out_days
        return F.struct(
            (state["level"] + F.col("rates.level") * miss).alias("level"),
            F.transform(state["season"], lambda v, k: F.when(k == x["day"] % WEEK, v + F.col("rates.season") * miss).otherwise(v)).alias("season"),
            (state["fit_error"] + F.when(held_out | (x["day"] < 2 * WEEK), 0.0).otherwise(error)).alias("fit_error"),
            (state["held_out_error"] + F.when(held_out, error).otherwise(0.0)).alias("held_out_error"))

    days = F.slice(F.transform("series", lambda v, k: F.struct(k.alias("day"), v.alias("value"))), WEEK + 1, n)
    fitted = (series.withColumn("n", n).withColumn("start", start).withColumn("days", days).withColumn("rates", rates)
              .withColumn("state", F.aggregate("days", F.col("start"), step)))
    week_ago = F.zip_with(F.slice("series", F.col("n") - held_out_days + 1, F.lit(held_out_days)),
                          F.slice("series", F.col("n") - held_out_days - WEEK + 1, F.lit(held_out_days)), lambda a, b: F.abs(a - b))
    result = fitted.select(
        key, F.date_add("last_day", 1).alias("forecast_date"), "rates", F.col("state.fit_error").alias("fit_error"),
        F.greatest(expected(F.col("state"), F.col("n")), F.lit(0.0)).alias("forecast"),
        (F.col("state.held_out_error") / held_out_days).alias("mean_error"),
        (F.aggregate(week_ago, F.lit(0.0), lambda a, x: a + x) / held_out_days).alias("same_weekday_error"))
    best = F.min_by(F.struct("forecast_date", "forecast", "mean_error", "same_weekday_error", "rates"), F.struct("fit_error", "rates"))
    return result.groupBy(key).agg(best.alias("best")).select(key, "best.*")
