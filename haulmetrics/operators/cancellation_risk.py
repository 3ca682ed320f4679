"""A model of which bookings get cancelled, from facts that are known when an order is booked."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import OneHotEncoder, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..config import ReportConfig
from ..functions import ntz_micros
from ..functions.columns import SECONDS_PER_DAY

KINDS = ["city", "channel", "weekday", "daypart"]
NUMBERS = ["hours_ahead", "by_agent", "rebooked", "away_from_home", "known_days", "returning", "drivers_in_city",
           "settled_orders", "cancelled_share"]


def _settled_before(orders: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Per customer and booking day, the orders settled on earlier days and how many of them were cancelled.

    Orders are added up by day first, so a customer with a large part of all orders has one row a day.
    """
    settled = orders.where(F.col("status").isin(cfg.status_completed, cfg.status_cancelled)).groupBy(
        "customer_id", F.to_date("updated_at").alias("day")).agg(
        F.count(F.lit(1)).alias("settled"), F.count_if(F.col("status") == cfg.status_cancelled).alias("cancelled"))
    booked = orders.select("customer_id", F.to_date("created_at").alias("day")).distinct()
    before = Window.partitionBy("customer_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    return booked.join(settled, ["customer_id", "day"], "full").select(
        "customer_id", F.col("day").alias("booked_on"), F.coalesce(F.sum("settled").over(before), F.lit(0)).alias("settled_orders"),
        F.coalesce(F.sum("cancelled").over(before), F.lit(0)).alias("cancelled_orders"))


def booking_facts(orders: DataFrame, customers: DataFrame, drivers: DataFrame, cfg: ReportConfig) -> DataFrame:
    """Every reported order with the facts of its booking, ``cancelled`` (null while open) and its times.

    Nothing that happens after the booking is used: no driver, arrival, fare or reason, and of
    the customer only what was settled on earlier days.
    """
    orders = orders.where((F.col("order_type") == cfg.reported_order_type) & F.col("deleted_at").isNull())
    booked_at = F.floor(ntz_micros("created_at") / 1_000_000)
    people = customers.select(F.col("id").alias("customer_id"), F.col("geo_region_id").alias("home"), "first_order_time",
                              F.floor(ntz_micros("created_at") / 1_000_000).alias("joined_at"))
    # Drivers who had joined by each day: their number per city and joining day, added up.
    joined = drivers.where("geo_region_id IS NOT NULL").groupBy("geo_region_id", F.col("date_of_join").alias("day")).agg(
        F.count(F.lit(1)).alias("n"))
    days = orders.select("geo_region_id", F.to_date("created_at").alias("day")).distinct()
    so_far = Window.partitionBy("geo_region_id").orderBy("day")
    supply = days.join(joined, ["geo_region_id", "day"], "full").select(
        "geo_region_id", F.col("day").alias("booked_on"), F.coalesce(F.sum("n").over(so_far), F.lit(0)).alias("drivers_in_city"))
    hour = F.floor(F.col("pickup_time") % SECONDS_PER_DAY / 3600)
    share = (F.col("cancelled_orders") + 1) / (F.col("settled_orders") + 4)
    return (orders.withColumn("booked_on", F.to_date("created_at")).withColumn("booked_at", booked_at)
            .join(people, "customer_id", "left").join(supply, ["geo_region_id", "booked_on"], "left")
            .join(_settled_before(orders, cfg), ["customer_id", "booked_on"], "left").select(
                F.col("id").alias("order_id"), "geo_region_id", "customer_id", "pickup_time", "booked_on",
                F.to_date("updated_at").alias("settled_on"),
                F.when(F.col("status") == cfg.status_cancelled, 1.0).when(F.col("status") == cfg.status_completed, 0.0).alias("cancelled"),
                F.coalesce(F.col("geo_region_id").cast("string"), F.lit("none")).alias("city"), F.col("source").cast("string").alias("channel"),
                F.floor(F.col("pickup_time") / SECONDS_PER_DAY % 7).cast("string").alias("weekday"), F.floor(hour / 3).cast("string").alias("daypart"),
                F.log1p(F.greatest(F.col("pickup_time") - F.col("booked_at"), F.lit(0)) / 3600.0).alias("hours_ahead"),
                (F.col("tele_agent_id").isNotNull() | F.col("fos_id").isNotNull()).cast("double").alias("by_agent"),
                F.col("reference_order_id").isNotNull().cast("double").alias("rebooked"),
                (~F.col("home").eqNullSafe(F.col("geo_region_id"))).cast("double").alias("away_from_home"),
                F.log1p(F.greatest(F.coalesce(F.col("booked_at") - F.col("joined_at"), F.lit(0)), F.lit(0)) / float(SECONDS_PER_DAY)).alias("known_days"),
                F.coalesce(F.col("first_order_time") < F.col("booked_at"), F.lit(False)).cast("double").alias("returning"),
                F.log1p(F.coalesce(F.col("drivers_in_city"), F.lit(0)).cast("double")).alias("drivers_in_city"),
                F.log1p(F.coalesce(F.col("settled_orders"), F.lit(0)).cast("double")).alias("settled_orders"),
                F.coalesce(share, F.lit(0.25)).alias("cancelled_share")))


def train(facts: DataFrame, until) -> PipelineModel:
    """A logistic regression on the orders that were booked and settled by ``until``."""
    known = facts.where(F.col("cancelled").isNotNull() & (F.col("settled_on") <= F.lit(until)) & (F.col("booked_on") <= F.lit(until)))
    return Pipeline(stages=[
        StringIndexer(inputCols=KINDS, outputCols=[f"{k}_number" for k in KINDS], handleInvalid="keep"),
        OneHotEncoder(inputCols=[f"{k}_number" for k in KINDS], outputCols=[f"{k}_vector" for k in KINDS]),
        VectorAssembler(inputCols=[*NUMBERS, *[f"{k}_vector" for k in KINDS]], outputCol="features"),
        LogisticRegression(labelCol="cancelled", regParam=1e-3, maxIter=50),
    ]).fit(known)


def with_risk(model: PipelineModel, facts: DataFrame) -> DataFrame:
    """``facts`` with ``risk``, the probability that the order gets cancelled."""
    return model.transform(facts).withColumn("risk", vector_to_array("probability")[1]).select(*facts.columns, "risk")


def risk_bands(scored: DataFrame, bands: int = 10) -> DataFrame:
    """``band``, its least risk, orders, mean risk and the share really cancelled, in bands of about equal size.

    ``scored`` are settled orders that the model wasn't trained on.
    """
    parts = [k / bands for k in range(1, bands)]
    cuts = scored.agg(F.percentile_approx("risk", parts, 10_000).alias("cuts"))
    band = F.size(F.filter("cuts", lambda c: c < F.col("risk")))
    return scored.join(F.broadcast(cuts)).groupBy(band.alias("band")).agg(
        F.min("risk").alias("least_risk"), F.count(F.lit(1)).alias("orders"), F.avg("risk").alias("mean_risk"),
        F.avg("cancelled").alias("cancelled_share"))
