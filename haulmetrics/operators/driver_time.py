"""Drivers' time: how long they were online and on trips, and what their app reported when."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions import ntz_micros
from ..functions.columns import SECONDS_PER_DAY


def online_and_busy(slots: DataFrame, trips: DataFrame) -> DataFrame:
    """Online and busy seconds per ``driver_id``, ``geo_region_id`` and ``login_date``.

    ``slots`` (driver_id, geo_region_id, login_date, start, stop in seconds of the day) may
    overlap and repeat, and so may ``trips`` (driver_id, start, stop in epoch seconds), which may
    span days and cities. A second counts once. Stops are exclusive.

    A sweep over the ends of all spans: each end changes how many slots or trips are open, ends
    at the same second are added up first, and running sums tell what is open until the next end.
    So a window never holds more rows than a day has seconds, however often spans repeat.
    """
    keys = ["driver_id", "geo_region_id", "day"]
    open_slots = slots.where(F.col("start") < F.col("stop")).select(
        "driver_id", "geo_region_id", F.unix_date("login_date").cast("long").alias("day"),
        F.greatest("start", F.lit(0)).cast("long").alias("start"), F.least("stop", F.lit(SECONDS_PER_DAY)).cast("long").alias("stop"),
    ).where(F.col("driver_id").isNotNull() & (F.col("start") < F.col("stop"))).distinct()
    # A trip is cut at midnight, into days between the driver's first and last login only.
    span = open_slots.groupBy("driver_id").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    first_day = F.greatest(F.floor(F.col("start") / SECONDS_PER_DAY), "first")
    last_day = F.least(F.floor((F.col("stop") - 1) / SECONDS_PER_DAY), "last")
    pieces = (trips.where(F.col("start") < F.col("stop")).join(span, "driver_id")
              .withColumn("day", F.explode(F.when(first_day <= last_day, F.sequence(first_day, last_day))))
              .join(open_slots.select(*keys).distinct(), ["driver_id", "day"])
              .select(*keys, F.greatest(F.col("start") - F.col("day") * SECONDS_PER_DAY, F.lit(0)).alias("start"),
                      F.least(F.col("stop") - F.col("day") * SECONDS_PER_DAY, F.lit(SECONDS_PER_DAY)).alias("stop")))

    def ends(spans, online, busy):
        both = F.array(*[F.struct(F.col(c).cast("long").alias("second"), F.lit(sign * online).alias("online"),
                                  F.lit(sign * busy).alias("busy")) for c, sign in (("start", 1), ("stop", -1))])
        return spans.select(*keys, F.inline(both))

    changes = (ends(open_slots, 1, 0).unionByName(ends(pieces, 0, 1))
               .groupBy(*keys, "second").agg(F.sum("online").alias("online"), F.sum("busy").alias("busy")))
    in_order = Window.partitionBy(*keys).orderBy("second")
    until = F.coalesce(F.lead("second").over(in_order), F.col("second")) - F.col("second")
    spans = changes.select(*keys, until.alias("seconds"), (F.sum("online").over(in_order) > 0).alias("online"),
                           (F.sum("busy").over(in_order) > 0).alias("busy"))
    return spans.groupBy(*keys).agg(
        F.sum(F.when(F.col("online"), F.col("seconds")).otherwise(0)).alias("online_seconds"),
        F.sum(F.when(F.col("online") & F.col("busy"), F.col("seconds")).otherwise(0)).alias("busy_seconds"),
    ).select("driver_id", "geo_region_id", F.date_from_unix_date(F.col("day").cast("int")).alias("login_date"),
             "online_seconds", "busy_seconds")


def app_reports(events: DataFrame) -> DataFrame:
    """Per event, the app version and the online state that it reports, null where it reports none.

    ``at`` is the first whole epoch second that isn't before the event.
    """
    state = F.try_variant_get(F.try_parse_json("attributes"), "$.is_online", "string")
    return events.select(
        "driver_id", F.ceil(ntz_micros("event_timestamp") / 1_000_000).alias("at"), F.col("event_timestamp").alias("seen_at"),
        F.col("arrival_timestamp").alias("arrived_at"), F.col("application_version_name").alias("version"),
        F.when(state.isin("true", "false"), state == "false").alias("offline"))


def with_app_state(moments: DataFrame, events: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """``moments`` (id, driver_id, at) with the latest ``version`` and ``offline`` report up to each of them.

    Both values carry the times that decide which is latest; ties go to the greater version text
    and to offline.

    Time is cut into buckets per driver. A running maximum over a bucket's reports and moments
    answers what was reported inside it; what the buckets before had reported last is carried
    over. A driver with a large part of all events is so spread over many tasks. Events of drivers
    without moments come along: finding them would gather each driver's whole events in one task.

    Reports and moments are shuffled once, by bucket. Both steps read that shuffle, so they must
    use the same columns of it. After it only one row per bucket moves.
    """
    values = ("version", "offline")
    # Reports without a time count as the earliest.
    bucket_of = F.coalesce(F.floor(F.col("at") / bucket_seconds), F.lit(-(2 ** 63)))
    mixed = (app_reports(events).withColumn("id", F.lit(None).cast("long"))
             .unionByName(moments.where(F.col("at").isNotNull()).select("id", "driver_id", "at"), allowMissingColumns=True)
             .where(F.col("driver_id").isNotNull()).repartition("driver_id", bucket_of))
    timeline = mixed.select("driver_id", bucket_of.alias("bucket"), "at", "id", *[
        F.when(F.col(c).isNotNull(), F.struct("seen_at", "arrived_at", F.col(c).alias("value"))).alias(c) for c in values])
    bucket = ["driver_id", "bucket"]
    # Reports of the same second come first: their id is null.
    so_far = Window.partitionBy(*bucket).orderBy("at", F.col("id").asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    inside = timeline.select(*bucket, "id", *[F.max(c).over(so_far).alias(c) for c in values]).where("id IS NOT NULL")
    before = Window.partitionBy("driver_id").orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    carried = (timeline.groupBy(*bucket).agg(F.count("id").alias("moments"), *[F.max(c).alias(c) for c in values])
               .select(*bucket, "moments", *[F.max(c).over(before).alias(f"earlier_{c}") for c in values])
               .where("moments > 0"))
    return inside.join(carried, bucket).select(
        "id", "driver_id", *[F.coalesce(c, f"earlier_{c}").alias(c) for c in values])
