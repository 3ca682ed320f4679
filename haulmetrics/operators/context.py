"""The inputs of a report run: tables, settings, the covered dates and the checked dimensions."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..functions import day_bounds, unique_by
from ..session import work_dir
from ..sources import Tables


def as_date(value) -> dt.date:
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


class ReportContext:
    """Shared, lazily built inputs of the demand and supply reports for a range of report dates.

    A single report date is the range ``[D, D]``. Every metric is grouped by
    ``(report_date, geo_region_id)``, so a whole range is computed by one job instead of one
    job per date, and ``[lo, hi)`` are the epoch bounds of the entire range.
    """

    def __init__(self, tables: Tables, cfg: ReportConfig = DEFAULT, first=None, last=None):
        self.tables = tables
        self.cfg = cfg
        self.first = as_date(first) if first is not None else cfg.report_date
        self.last = as_date(last) if last is not None else self.first
        if self.last < self.first:
            raise ValueError(f"empty date range {self.first}..{self.last}")
        self.lo, _ = day_bounds(self.first, cfg.zone)
        _, self.hi = day_bounds(self.last, cfg.zone)

    day_orders_table: DataFrame | None = None

    def written(self, df: DataFrame, name: str) -> DataFrame:
        """The rows of ``df``, written once to the work folder and read back.

        Spark then knows their size and can filter the tables of all history by a day's few keys
        before it shuffles them.
        """
        path = f"{work_dir(self.spark, name)}/{name}"
        df.write.parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def materialize_day_orders(self) -> "ReportContext":
        """Write this range's day orders (with their completion flag) once, if that isn't done yet.

        All parts of the reports then share one scan and join of orders and completions.
        """
        from .orders import region_day_orders
        if self.day_orders_table is None:
            self.day_orders_table = self.written(region_day_orders(self), "day-orders")
        return self

    def for_range(self, first, last) -> "ReportContext":
        """The same inputs over another date range, reusing the already checked dimensions."""
        other = ReportContext(self.tables, self.cfg.with_date(as_date(first)), first, last)
        for name in ("regions", "reasons", "shifts"):
            if name in self.__dict__:
                other.__dict__[name] = self.__dict__[name]
        return other

    @property
    def spark(self):
        return self.tables.spark

    def date_in_range(self, col) -> F.Column:
        return F.col(col).between(F.lit(self.first), F.lit(self.last)) if isinstance(col, str) else \
            col.between(F.lit(self.first), F.lit(self.last))

    @cached_property
    def regions(self) -> DataFrame:
        """``geo_region_id, city_name``: one row per known city (repeated rows are copies)."""
        regions = unique_by(self.tables.geo_regions, "id").select(
            F.col("id").alias("geo_region_id"), F.col("name").alias("city_name"))
        return regions

    @cached_property
    def reasons(self) -> DataFrame:
        """``cancel_reason_id, reason_name, reason_status, platform_accountable``, one row per reason."""
        reasons = unique_by(self.tables.cancel_reasons, "id").select(
            F.col("id").alias("cancel_reason_id"), F.col("name").alias("reason_name"),
            F.col("status").alias("reason_status"), "platform_accountable")
        return reasons

    @cached_property
    def shifts(self) -> DataFrame:
        from .drivers import latest_region_shifts
        return latest_region_shifts(self.tables.shift_timings, self.cfg)
