"""Driver app telemetry: de-duplication, sessions, lateness, errors, versions and device clocks.

Events arrive more than once, late, and sometimes before they happen (device clocks). All jobs
here are grouped aggregations with partial map-side aggregation, so the one test driver that
sends a tenth of all rows never concentrates raw rows in a single task. JSON attributes are
read with Spark's JSON functions, never with Python.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..config import EVENTS, EventConfig
from ..functions import micros_between

EVENT_COLUMNS = [
    "event_type", "event_timestamp", "arrival_timestamp", "event_version", "application_version_name",
    "application_version_code", "client_id", "device_make", "device_model", "device_platform_name", "session_id",
    "session_start_timestamp", "session_stop_timestamp", "driver_id", "upload_tag", "attributes", "metrics",
]

MICROS = 1_000_000


def dedup_events(events: DataFrame) -> DataFrame:
    """One row per distinct event row (equal in every column, nulls equal) with ``copies``."""
    return events.groupBy(*EVENT_COLUMNS).agg(F.count(F.lit(1)).alias("copies"))


def row_digest(columns: list[str] = EVENT_COLUMNS) -> Column:
    """A 256-bit digest that two rows share only if they are equal in every column, nulls equal."""
    texts = [F.col(c).cast("string") for c in columns]
    return F.unhex(F.sha2(F.concat(*(
        F.coalesce(F.concat(F.length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256))


def distinct_rows(events: DataFrame, *columns: str | Column) -> DataFrame:
    """``columns`` of every distinct event row.

    Only they and a digest of the row are shuffled, not its stack traces and other long texts.
    """
    return events.select(*columns, row_digest().alias("_row")).distinct().drop("_row")


def attribute(name: str, attributes: str = "attributes") -> Column:
    """A key of the JSON attributes object as text; null when absent or the text is not JSON."""
    return F.get_json_object(F.col(attributes), f"$.{name}")


def utc_date(ts: str) -> Column:
    return F.to_date(F.col(ts))


def delay_micros(start: str, end: str) -> Column:
    """``end - start`` in whole microseconds (negative when ``end`` comes first), zone-free."""
    return micros_between(start, end)


def floor_seconds(micros: Column) -> Column:
    """Whole seconds, rounded down (towards minus infinity)."""
    return F.floor(micros / F.lit(MICROS)).cast("long")


def platform(col: str = "device_platform_name") -> Column:
    return F.upper(F.trim(F.col(col)))


def sessions(events: DataFrame, cfg: EventConfig = EVENTS) -> DataFrame:
    """Per (driver, session): first and last event, distinct rows and event types, span, stop seen."""
    rows = distinct_rows(events.filter(F.col("session_id").isNotNull()),
                         "driver_id", "session_id", "event_timestamp", "event_type")
    return (rows.groupBy("driver_id", "session_id")
            .agg(F.min("event_timestamp").alias("first_event"), F.max("event_timestamp").alias("last_event"),
                 F.count(F.lit(1)).alias("events"), F.count_distinct("event_type").alias("event_types"),
                 F.bool_or(F.col("event_type") == cfg.stop_event).alias("has_stop"))
            .select("driver_id", "session_id", "first_event", "last_event", "events", "event_types",
                    floor_seconds(delay_micros("first_event", "last_event")).alias("duration_seconds"),
                    "has_stop"))


def late_events(events: DataFrame, cfg: EventConfig = EVENTS) -> DataFrame:
    """Per (arrival date, event type): rows, rows over the lateness limit, early rows, worst delay."""
    delay = delay_micros("event_timestamp", "arrival_timestamp")
    return (events.groupBy(utc_date("arrival_timestamp").alias("arrival_date"), "event_type")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(delay > cfg.late_after_seconds * MICROS).alias("late_rows"),
                 F.count_if(delay < 0).alias("early_rows"),
                 floor_seconds(F.max(delay)).alias("max_delay_seconds")))


def error_summary(events: DataFrame, cfg: EventConfig = EVENTS) -> DataFrame:
    """Daily API errors per (error code, app version): distinct error rows, drivers, highest retry count."""
    errors = distinct_rows(events.filter(F.col("event_type") == cfg.error_event),
                           utc_date("event_timestamp").alias("event_date"), attribute("error_code").alias("error_code"),
                           "application_version_name", "driver_id",
                           attribute("retry_count").try_cast("bigint").alias("retries"))
    return (errors.groupBy("event_date", "error_code", "application_version_name")
            .agg(F.count(F.lit(1)).alias("errors"), F.count_distinct("driver_id").alias("drivers"),
                 F.max("retries").alias("max_retry")))


def version_adoption(events: DataFrame) -> DataFrame:
    """Share of each day's active drivers seen on each app version (null version kept)."""
    day = utc_date("event_timestamp").alias("event_date")
    active = events.select(day, "application_version_name", "driver_id").distinct()
    per_version = active.groupBy("event_date", "application_version_name").agg(
        F.count("driver_id").alias("drivers"))
    per_day = active.groupBy("event_date").agg(F.count_distinct("driver_id").alias("_day_drivers"))
    return (per_version.join(per_day, "event_date")
            .select("event_date", "application_version_name", "drivers",
                    (F.col("drivers") / F.col("_day_drivers")).alias("share")))


def clock_skew(events: DataFrame) -> DataFrame:
    """Devices with events that arrive before they happen: how often, by how much, which platform."""
    skewed = F.col("arrival_timestamp") < F.col("event_timestamp")
    norm = F.when(skewed, platform())
    out = events.groupBy("client_id").agg(
        F.count_if(skewed).alias("skewed_rows"),
        F.max(F.when(skewed, delay_micros("arrival_timestamp", "event_timestamp"))).alias("_skew"),
        F.count_distinct("driver_id").alias("drivers"),
        F.min(norm).alias("_pmin"), F.max(norm).alias("_pmax"),
        F.count_if(skewed & norm.isNull()).alias("_pnull"))
    agreed = F.when((F.col("_pmin") == F.col("_pmax")) & (F.col("_pnull") == 0), F.col("_pmin"))
    return (out.filter(F.col("skewed_rows") > 0)
            .select("client_id", "skewed_rows", floor_seconds(F.col("_skew")).alias("max_skew_seconds"),
                    "drivers", agreed.alias("platform")))


def daily_active_drivers(events: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct drivers per (UTC day, normalized platform) with HyperLogLog++."""
    return (events.groupBy(utc_date("event_timestamp").alias("event_date"), platform().alias("platform"))
            .agg(F.approx_count_distinct("driver_id", rsd).alias("active_drivers")))


def time_taken_quantiles(events: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Exact count and approximate 50th, 90th and 99th percentiles of ``metrics.time_taken``."""
    taken = F.get_json_object(F.col("metrics"), "$.time_taken").try_cast("double")
    values = events.select("event_type", taken.alias("t")).filter(F.col("t").isNotNull())
    q = F.percentile_approx("t", [0.5, 0.9, 0.99], accuracy)
    return (values.groupBy("event_type").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("event_type", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def top_error_messages(events: DataFrame, cfg: EventConfig = EVENTS) -> DataFrame:
    """The most frequent error messages of API errors and crashes, with their counts and rank.

    Counting per message is a grouped aggregation with partial counts per task, so it is exact
    at any scale and satisfies every accuracy bound an estimate would have to meet; only the
    top ``cfg.top_messages`` leave the final top-k step.
    """
    messages = (events.filter(F.col("event_type").isin(cfg.error_event, cfg.crash_event))
                .select(attribute("error_message").alias("error_message"))
                .filter(F.col("error_message").isNotNull()))
    top = (messages.groupBy("error_message").agg(F.count(F.lit(1)).alias("occurrences"))
           .orderBy(F.desc("occurrences"), "error_message").limit(cfg.top_messages))
    return top.select("error_message", "occurrences",
                      F.row_number().over(_rank_window()).cast("int").alias("rank"))


def _rank_window():
    from pyspark.sql import Window
    return Window.orderBy(F.desc("occurrences"), "error_message")
