"""Finding and redoing report dates whose orders, completions or fares changed after they were stored."""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..operators.context import ReportContext
from ..operators.demand import DEMAND_COLUMNS
from ..operators.supply import SUPPLY_COLUMNS
from ..session import work_dir
from ..sources import Tables
from .daily_run import DEFAULT_FIRST, DEFAULT_LAST, ReportHistory, backfill, fill_dates
from .reports import daily_demand_report, daily_supply_report

STORED_AT = dt.datetime(2024, 4, 1)
METRICS = {"demand": DEMAND_COLUMNS, "supply": SUPPLY_COLUMNS}


class EarlierTables(Tables):
    """The tables as they stood at ``moment``, before the corrections that came later.

    Until its next correction an order had the values that this correction recorded.
    """

    def __init__(self, spark: SparkSession, base: str, moment: dt.datetime):
        super().__init__(spark, base)
        self.moment = moment

    @cached_property
    def _states(self) -> DataFrame:
        """``order_id`` and ``was``, one row per known order that was corrected later."""
        values = F.struct("status", "customer_fare_without_previous_due", "order_date", "coupon_discount")
        later = F.col("changed_at") > F.lit(self.moment.isoformat(sep=" ")).cast("timestamp_ntz")
        orders = super().__getattr__("spot_orders").select(F.col("id").alias("order_id"))
        states = (super().__getattr__("order_corrections").where(later).groupBy("order_id")
                  .agg(F.min_by(values, "changed_at").alias("was")).join(orders, "order_id", "left_semi"))
        path = f"{work_dir(self.spark, 'earlier-states')}/states"
        states.write.parquet(path)
        return self.spark.read.parquet(path)

    def _with_states(self, table: str, key: str) -> DataFrame:
        states = self._states.withColumnRenamed("order_id", "_order")
        rows = super().__getattr__(table)
        return rows.join(states, rows[key] == states["_order"], "left")

    @property
    def spot_orders(self) -> DataFrame:
        rows = self._with_states("spot_orders", "id")
        for name in ("status", "customer_fare_without_previous_due"):
            rows = rows.withColumn(name, F.when(F.col("was").isNotNull(), F.col("was")[name]).otherwise(F.col(name)))
        return rows.drop("was", "_order")

    @property
    def completions(self) -> DataFrame:
        kept = super().__getattr__("completions").join(self._states, "order_id", "left_anti")
        was = self._states.select("order_id", F.col("was.order_date").alias("order_date"))
        return kept.select("order_id", "order_date").unionByName(was.where("order_date IS NOT NULL"))

    @property
    def order_fares(self) -> DataFrame:
        replaced = F.col("was").isNotNull() & (F.col("fare_type") == 2) & F.col("is_current")
        return (self._with_states("order_fares", "order_id")
                .withColumn("coupon_discount", F.when(replaced, F.col("was.coupon_discount")).otherwise(F.col("coupon_discount")))
                .drop("was", "_order"))


def _stored(spark: SparkSession, base: str, moment: dt.datetime, cfg: ReportConfig) -> ReportHistory:
    """Both histories as a backfill filled them at ``moment``."""
    root = f"{work_dir(spark, 'stored-reports')}/history"
    return backfill(spark, base, DEFAULT_FIRST, DEFAULT_LAST, root, cfg, tables=EarlierTables(spark, base, moment))


def history_drift(history: ReportHistory, fresh: dict[str, DataFrame]) -> DataFrame:
    """Metrics whose stored value differs from the one in ``fresh``, the reports by name.

    A value is null where that side has no row for the city and date.
    """
    keys = ["geo_region_id", "report_date"]
    sides = []
    for report, metrics in METRICS.items():
        for side, rows in (("stored_value", getattr(history, report).read()), ("fresh_value", fresh[report])):
            doubles = rows.select(*keys, *(F.col(m).cast("double").alias(m) for m in metrics))
            sides.append(doubles.unpivot(keys, metrics, "metric", "value")
                         .select(F.lit(report).alias("report"), *keys, "metric", F.lit(side).alias("side"), "value"))
    rows = sides[0]
    for more in sides[1:]:
        rows = rows.unionByName(more)
    return (rows.groupBy("report", *keys, "metric")
            .agg(*(F.max(F.when(F.col("side") == s, F.col("value"))).alias(s) for s in ("stored_value", "fresh_value")))
            .where(~F.col("stored_value").eqNullSafe(F.col("fresh_value"))))


def _drift(spark: SparkSession, base: str, history: ReportHistory, cfg: ReportConfig) -> DataFrame:
    ctx = ReportContext(Tables(spark, base), cfg, DEFAULT_FIRST, DEFAULT_LAST).materialize_day_orders()
    return history_drift(history, {"demand": daily_demand_report(spark, base, ctx=ctx),
                                   "supply": daily_supply_report(spark, base, ctx=ctx)})


def report_history_drift(spark: SparkSession, base: str, stored_at: dt.datetime = STORED_AT,
                         cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Report metrics whose stored history differs from the present tables, so that their dates can be redone."""
    return _drift(spark, base, _stored(spark, base, stored_at, cfg), cfg)


def redo_dates(spark: SparkSession, base: str, history: ReportHistory, dates: list[dt.date],
               cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Compute ``dates`` again, finished or not, and replace them in both histories.

    Returns per report and date the rows now stored and the number of cities whose row changed.
    """
    def rows_of(side: str) -> DataFrame:
        parts = [getattr(history, report).read().where(F.col("report_date").isin(dates)).select(
            F.lit(report).alias("report"), "report_date", "geo_region_id", F.lit(side).alias("side"),
            F.to_json(F.struct("city_name", *metrics)).alias("row")) for report, metrics in METRICS.items()]
        return parts[0].unionByName(parts[1])

    path = f"{work_dir(spark, 'redone-dates')}/before"
    rows_of("before").write.parquet(path)
    fill_dates(spark, base, history, dates, cfg)
    both = spark.read.parquet(path).unionByName(rows_of("after"))
    cities = both.groupBy("report", "report_date", "geo_region_id").agg(
        *(F.max(F.when(F.col("side") == s, F.col("row"))).alias(s) for s in ("before", "after")))
    counts = cities.groupBy("report", "report_date").agg(
        F.count("after").alias("rows"), F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias("regions_changed"))
    asked = spark.createDataFrame([(report, day) for report in METRICS for day in dates], "report string, report_date date")
    return asked.join(counts, ["report", "report_date"], "left").na.fill(0)


def report_history_redo(spark: SparkSession, base: str, dates: list[dt.date] | None = None,
                        stored_at: dt.datetime = STORED_AT, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Replace changed dates in both stored histories; by default all whose metrics drifted."""
    history = _stored(spark, base, stored_at, cfg)
    if dates is None:
        # At most one entry for every day of the histories.
        dates = [r[0] for r in _drift(spark, base, history, cfg).select("report_date").distinct().collect()]
    return redo_dates(spark, base, history, sorted(dates), cfg)
