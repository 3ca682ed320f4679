"""Business codes and thresholds of the daily report, with their production values as defaults."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field


@dataclass(frozen=True)
class ReportConfig:
    """Everything that decides which rows a metric counts.

    One report date drives every filter and the date stamp of the output rows.
    """

    report_date: dt.date = dt.date(2024, 3, 15)
    zone: str = "UTC"
    # spot_orders.status
    status_completed: int = 4
    status_cancelled: int = 5
    # spot_orders.order_type that the reports cover
    reported_order_type: int = 0
    # spot_orders.source: customer care, and the two app channels
    source_customer_care: int = 0
    app_sources: tuple = (2, 3)
    # cancel_reasons.status that counts, and the text flag for "platform at fault"
    counted_reason_status: int = 0
    platform_fault_flag: str = "t"
    # a trip is "delayed" when the driver needed this long to leave the acceptance area
    slow_departure_seconds: int = 600
    # lateness buckets: metric name, trip label, half-open [lo, hi) in seconds
    delay_buckets: tuple = (
        ("delayed_0_15_mins", "0_15", 0, 900),
        ("delayed_15_30_mins", "15_30", 900, 1800),
        ("delayed_30_60_mins", "30_60", 1800, 3600),
        ("delayed_by_1_hour", "1_hour", 3600, 31536000),
    )
    # driver eligibility
    eligible_active_status: int = 0
    eligible_intercity_flag: int = 0
    eligible_engagement_types: tuple = (0, 3)
    min_app_version: int = 17
    # shift_timings.engagement_type whose latest row is the city's shift
    shift_engagement_type: int = 3
    # a login counts when its in-shift hours are at least this many minutes
    min_login_minutes: int = 30
    login_tiers: tuple = (4, 6, 8)
    idle_tiers: tuple = (4, 6, 8)

    def with_date(self, report_date) -> "ReportConfig":
        if isinstance(report_date, str):
            report_date = dt.date.fromisoformat(report_date)
        return ReportConfig(**{**self.__dict__, "report_date": report_date})


DEFAULT = ReportConfig()


@dataclass(frozen=True)
class EventConfig:
    """Thresholds of the driver app telemetry jobs."""

    late_after_seconds: int = 3600
    stream_lateness: str = "2 hours"
    top_messages: int = 20
    error_event: str = "api_error"
    crash_event: str = "app_crash"
    stop_event: str = "_session.stop"
    extra: dict = field(default_factory=dict)


EVENTS = EventConfig()
