"""Customer figures: first app orders and active customers kept up to date day by day, and who comes back."""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..functions import epoch_to_date
from ..operators.customers import weekly_retention, with_next_pickup
from ..operators.orders import app_completed_orders
from ..session import work_dir
from ..sources import Tables
from .order_jobs import completed_live_orders

PAIR = ["customer_id", "geo_region_id"]


class FirstAppOrders:
    """Every customer's first app order date and number of app orders per city, kept under ``path``.

    A load is the orders last changed on one date. Its share of the figures, one row per
    customer and city, is the partition of that date, so a load that comes again replaces itself,
    and loads may come in any order. The figures are the least date and the sum over all shares.
    """

    SCHEMA = "customer_id long, geo_region_id long, first_app_order_date date, orders long, load_date date"

    def __init__(self, spark: SparkSession, path: str, cfg: ReportConfig = DEFAULT):
        self.spark, self.path, self.cfg = spark, path, cfg

    def _shares(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.SCHEMA).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.SCHEMA)

    def table(self) -> DataFrame:
        """One row per customer and city; orders without a city make up a group of their own."""
        return self._shares().groupBy(*PAIR).agg(F.min("first_app_order_date").alias("first_app_order_date"),
                                                 F.sum("orders").alias("orders"))

    def apply(self, orders: DataFrame) -> DataFrame:
        """Add the loads that ``orders`` holds whole; one row per load, as if applied by ascending date.

        ``orders`` counts its app orders, ``pairs_added`` the customers and cities new to the
        table, ``pairs_earlier`` those whose first date moved back. Only pairs of these loads are
        looked up in the table.
        """
        work = work_dir(self.spark, "app-order-loads")
        dated = orders.withColumn("load_date", F.to_date("updated_at"))
        day = epoch_to_date(F.col("pickup_time"), self.cfg.zone)
        (app_completed_orders(dated, self.cfg).groupBy(*PAIR, "load_date")
         .agg(F.min(day).alias("first_app_order_date"), F.count(F.lit(1)).alias("orders")).write.parquet(f"{work}/shares"))
        shares = self.spark.read.schema(self.SCHEMA).parquet(f"{work}/shares")
        pairs = shares.select(*[F.col(c).alias(f"new_{c}") for c in PAIR]).distinct()
        same = [F.col(c).eqNullSafe(F.col(f"new_{c}")) for c in PAIR]
        known = (self._shares().join(pairs, same, "left_semi").groupBy(*PAIR)
                 .agg(F.min("first_app_order_date").alias("first_app_order_date")))
        rows = shares.unionByName(known, allowMissingColumns=True)
        before = Window.partitionBy(*PAIR).orderBy(F.col("load_date").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)
        first = F.min("first_app_order_date").over(before)
        changes = rows.withColumn("earlier", first).where("load_date IS NOT NULL").groupBy("load_date").agg(
            F.sum("orders").alias("orders"), F.count_if(F.col("earlier").isNull()).alias("pairs_added"),
            F.count_if(F.col("first_app_order_date") < F.col("earlier")).alias("pairs_earlier"))
        loads = dated.select("load_date").distinct().join(changes, "load_date", "left")
        (loads.select("load_date", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("orders", "pairs_added", "pairs_earlier")])
         .write.parquet(f"{work}/changes"))
        shares.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("load_date").parquet(self.path)
        return self.spark.read.parquet(f"{work}/changes")


def first_app_orders_upkeep(spark: SparkSession, base: str, root: str | None = None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Bring the table of first app orders up to date with all loads; what each of them changed."""
    kept = FirstAppOrders(spark, f"{root or work_dir(spark, 'first-app-orders')}/table", cfg)
    return kept.apply(Tables(spark, base).spot_orders)


# Estimates from sketches of this size are within 5% at six standard errors; small counts are exact.
SKETCH_BITS = 14


def store_active_customers(orders: DataFrame, path: str, cfg: ReportConfig = DEFAULT) -> None:
    """One stored summary per city and day of the customers with a completed order, as a mergeable sketch.

    The days in ``orders`` replace their own summaries and leave all others.
    """
    (completed_live_orders(orders, cfg).groupBy("geo_region_id", epoch_to_date(F.col("pickup_time"), cfg.zone).alias("day"))
     .agg(F.hll_sketch_agg("customer_id", F.lit(SKETCH_BITS)).alias("customers"))
     .repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def active_customers(summaries: DataFrame, first, last) -> DataFrame:
    """Customers active in each city from ``first`` to ``last``, from the summaries alone."""
    return (summaries.where(F.col("day").between(F.lit(first), F.lit(last))).groupBy("geo_region_id")
            .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers")))


def rolling_active_customers(spark: SparkSession, base: str, root: str | None = None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Customers active in the last 7 and 28 days, per city and day, from one stored summary per city and day."""
    path = f"{root or work_dir(spark, 'active-customers')}/summaries"
    store_active_customers(Tables(spark, base).spot_orders, path, cfg)
    summaries = spark.read.schema("geo_region_id long, customers binary, day date").parquet(path)
    latest = summaries.agg(F.max("day").alias("latest"))
    later = summaries.select("geo_region_id", "customers", "day", F.explode(F.sequence(F.lit(0), F.lit(27))).alias("age"))
    windows = (later.select("geo_region_id", F.date_add("day", F.col("age")).alias("day"), "age", "customers")
               .join(F.broadcast(latest), F.col("day") <= F.col("latest")))

    def estimate(days):
        return F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(F.when(F.col("age") < days, F.col("customers")))), F.lit(0))

    return windows.groupBy("geo_region_id", "day").agg(estimate(7).alias("active_7_days"), estimate(28).alias("active_28_days"))


def customer_retention_cohorts(spark: SparkSession, base: str, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per home city and week of first order, how many customers complete orders in each later week."""
    tables = Tables(spark, base)
    customers = tables.customers.select("id", "geo_region_id", epoch_to_date("first_order_time", cfg.zone).alias("first_day"))
    orders = completed_live_orders(tables.spot_orders, cfg).select("customer_id", epoch_to_date("pickup_time", cfg.zone).alias("day"))
    return weekly_retention(customers, orders)


def lost_bookings(spark: SparkSession, base: str, hours: int = 24, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Per city and cancel reason, how many cancelled bookings were replaced within ``hours``, later or never.

    A booking is replaced by any completed one that the customer made at the same time or later
    and whose pickup is at most ``hours`` after its own.
    """
    done, cancelled = F.col("status") == cfg.status_completed, F.col("status") == cfg.status_cancelled
    bookings = Tables(spark, base).spot_orders.where(
        (F.col("order_type") == cfg.reported_order_type) & F.col("deleted_at").isNull() & (done | cancelled)
    ).select("customer_id", "created_at", "pickup_time", "geo_region_id", "cancel_reason_id", done.alias("completed"))
    never = F.col("next_pickup").isNull()
    replaced = F.coalesce(F.col("next_pickup") <= F.col("pickup_time") + hours * 3600, F.lit(False))
    return with_next_pickup(bookings).where("NOT completed").groupBy("geo_region_id", "cancel_reason_id").agg(
        F.count(F.lit(1)).alias("cancelled"), F.count_if(replaced).alias("replaced"),
        F.count_if(~never & ~replaced).alias("returned_later"), F.count_if(never).alias("never_returned"),
        F.count_distinct(F.when(never, F.col("customer_id"))).alias("customers_lost"))
