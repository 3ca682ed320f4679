"""Driver app telemetry jobs, as functions of (spark, tables folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..operators import events as E
from ..sources import Tables


def _events(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).driver_app_events


def app_event_dedup(spark: SparkSession, base: str) -> DataFrame:
    """One copy of each repeatedly delivered app event, with how many copies arrived."""
    return E.dedup_events(_events(spark, base))


def app_sessions(spark: SparkSession, base: str) -> DataFrame:
    """Per app session: span, distinct events and event types, and whether a stop was seen."""
    return E.sessions(_events(spark, base))


def late_event_audit(spark: SparkSession, base: str) -> DataFrame:
    """Per arrival day and event type: late and early arrivals and the worst delay."""
    return E.late_events(_events(spark, base))


def app_error_summary(spark: SparkSession, base: str) -> DataFrame:
    """Daily API errors by error code and app version, with the drivers affected."""
    return E.error_summary(_events(spark, base))


def app_version_adoption(spark: SparkSession, base: str) -> DataFrame:
    """Share of each day's active drivers on each app version."""
    return E.version_adoption(_events(spark, base))


def clock_skew_devices(spark: SparkSession, base: str) -> DataFrame:
    """Devices whose events arrive before they happen."""
    return E.clock_skew(_events(spark, base))


def approx_daily_active_drivers(spark: SparkSession, base: str) -> DataFrame:
    """Estimated distinct active drivers per day and platform."""
    return E.daily_active_drivers(_events(spark, base))


def approx_time_taken_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of request time per event type."""
    return E.time_taken_quantiles(_events(spark, base))


def approx_top_error_messages(spark: SparkSession, base: str) -> DataFrame:
    """The most frequent error messages across API errors and crashes."""
    return E.top_error_messages(_events(spark, base))
