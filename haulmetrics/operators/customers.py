"""Whether customers come back: after a cancelled booking, and week by week after their first order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_next_pickup(bookings: DataFrame) -> DataFrame:
    """``bookings`` (customer_id, created_at, pickup_time, completed) with ``next_pickup``.

    That is the earliest pickup of the customer's completed bookings made at the same time or later;
    null if there are none or the customer isn't known.

    A business account may make a good part of all bookings. So its hours are reduced to one row
    each, the windows over them tell what the later hours hold, and only the bookings of one
    hour are ever sorted together.
    """
    hour = F.date_trunc("hour", "created_at")
    pickup = F.when(F.col("completed") & F.col("customer_id").isNotNull(), F.col("pickup_time"))
    rows = bookings.withColumn("_hour", hour).withColumn("_pickup", pickup)
    later = Window.partitionBy("customer_id").orderBy(F.col("_hour").desc()).rowsBetween(Window.unboundedPreceding, -1)
    hours = (rows.groupBy("customer_id", "_hour").agg(F.min("_pickup").alias("_first"))
             .select("customer_id", "_hour", F.min("_first").over(later).alias("_later")))
    same_hour = Window.partitionBy("customer_id", "_hour").orderBy(F.col("created_at").desc()) \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    return (rows.join(hours, ["customer_id", "_hour"], "left")
            .withColumn("next_pickup", F.least("_later", F.min("_pickup").over(same_hour)))
            .drop("_hour", "_pickup", "_later"))


def weekly_retention(customers: DataFrame, orders: DataFrame) -> DataFrame:
    """Active customers per city, week of the first order and weeks since.

    ``customers`` holds id, geo_region_id and first_day, ``orders`` customer_id and day, a row for
    each order. Orders are counted per customer and week before they meet the customers, so
    an account with very many orders sends one row a week.
    """
    cohort = ["geo_region_id", "cohort_week"]
    members = customers.where("first_day IS NOT NULL").select("id", "geo_region_id", F.to_date(F.date_trunc("week", "first_day")).alias("cohort_week"))
    sizes = members.groupBy(*cohort).agg(F.count(F.lit(1)).alias("customers"))
    weekly = orders.groupBy("customer_id", F.to_date(F.date_trunc("week", "day")).alias("week")).agg(F.count(F.lit(1)).alias("orders"))
    since = F.floor(F.date_diff("week", "cohort_week") / 7)
    active = (weekly.join(members, F.col("customer_id") == F.col("id")).where(F.col("week") >= F.col("cohort_week"))
              .groupBy(*cohort, since.alias("weeks_since"))
              .agg(F.count(F.lit(1)).alias("active"), F.sum("orders").alias("orders")))
    a, s = active.alias("a"), sizes.alias("s")
    return (a.join(s, F.col("a.geo_region_id").eqNullSafe(F.col("s.geo_region_id")) & (F.col("a.cohort_week") == F.col("s.cohort_week")))
            .select("a.geo_region_id", "a.cohort_week", "weeks_since", "customers", "active", "orders",
                    (F.col("active") / F.col("customers")).alias("retention")))
