"""The daily run and the history backfill: build reports, replace dates in history, export CSV.

``run_day`` (job ``daily_report_run``) is the entry point for one date. ``backfill`` fills a date
range in chunks of consecutive days, each chunk one Spark job per report, and records finished
dates in a ledger so that a stopped run resumes at the first unfinished date. Re-running a
date replaces it whole, so repeating any step never duplicates rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..config import DEFAULT, ReportConfig
from ..operators.context import ReportContext, as_date
from ..operators.demand import DEMAND_COLUMNS
from ..operators.supply import SUPPLY_COLUMNS
from ..session import work_dir
from ..sinks.csv import export_csv
from ..sinks.history import HistoryTable
from ..sinks.labels import DEMAND_LABELS, SUPPLY_LABELS, with_display_labels
from ..sources import Tables
from ..sources.csv import read_typed_csv
from .reports import daily_demand_report, daily_supply_report

HEAD_TYPES = [("geo_region_id", "bigint"), ("city_name", "string"), ("report_date", "date")]
DOUBLE_METRICS = {"cancellation_percentage", "net_revenue", "gross_revenue", "avg_ticket_size", "avg_trip_distance",
                  "avg_dry_run", "avg_trip_duration", "avg_login_hrs"}
DEMAND_TYPES = HEAD_TYPES + [(c, "double" if c in DOUBLE_METRICS else "bigint") for c in DEMAND_COLUMNS]
SUPPLY_TYPES = HEAD_TYPES + [(c, "double" if c in DOUBLE_METRICS else "bigint") for c in SUPPLY_COLUMNS]

DEFAULT_FIRST = dt.date(2024, 1, 1)
DEFAULT_LAST = dt.date(2024, 3, 31)


def schema_ddl(types: list[tuple[str, str]]) -> str:
    return ", ".join(f"{c} {t}" for c, t in types)


class ReportHistory:
    """The demand and supply history tables and the backfill ledger under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.demand = HistoryTable(spark, f"{self.root}/demand", DEMAND_TYPES, "demand")
        self.supply = HistoryTable(spark, f"{self.root}/supply", SUPPLY_TYPES, "supply")
        self.ledger_path = f"{self.root}/_ledger"

    def finished_dates(self) -> set[dt.date]:
        """Dates whose demand and supply reports were both written by a backfill."""
        try:
            ledger = self.spark.read.schema("report_date date, finished_at timestamp").parquet(self.ledger_path)
            return {r[0] for r in ledger.select("report_date").distinct().collect()}
        except AnalysisException:
            return set()

    def mark_finished(self, dates: list[dt.date]) -> None:
        rows = [(d,) for d in dates]
        (self.spark.createDataFrame(rows, "report_date date")
         .withColumn("finished_at", F.current_timestamp())
         .write.mode("append").parquet(self.ledger_path))

    def export(self, export_root: str, day: dt.date, labelled: bool = False) -> tuple[str, str]:
        """Write both whole histories as header CSV to ``<export_root>/<day>/{demand,supply}``.

        Headers are the column names; ``labelled`` writes the reader-facing labels instead.
        """
        folder = f"{export_root.rstrip('/')}/{day.isoformat()}"
        demand, supply = self.demand.read(), self.supply.read()
        if labelled:
            demand, supply = with_display_labels(demand, DEMAND_LABELS), with_display_labels(supply, SUPPLY_LABELS)
        return export_csv(demand, f"{folder}/demand"), export_csv(supply, f"{folder}/supply")

    def rows_per_date(self) -> DataFrame:
        demand = self.demand.rows_per_date().select(F.lit("demand").alias("report"), "report_date", "rows")
        supply = self.supply.rows_per_date().select(F.lit("supply").alias("report"), "report_date", "rows")
        return demand.unionByName(supply)


def run_day(spark: SparkSession, base: str, report_date, history_root: str, export_root: str,
            cfg: ReportConfig = DEFAULT) -> ReportHistory:
    """Build both reports for one date, replace that date in both histories, export both histories."""
    day = as_date(report_date)
    ctx = ReportContext(Tables(spark, base), cfg.with_date(day))
    history = ReportHistory(spark, history_root)
    ctx.materialize_day_orders()
    history.demand.replace_day(daily_demand_report(spark, base, ctx=ctx), day)
    history.supply.replace_day(daily_supply_report(spark, base, ctx=ctx), day)
    history.export(export_root, day)
    return history


def date_chunks(dates: list[dt.date], days_per_job: int) -> list[tuple[dt.date, dt.date]]:
    """Consecutive runs of at most ``days_per_job`` days, in date order."""
    chunks, start, prev = [], None, None
    for d in sorted(dates):
        if start is None:
            start = prev = d
        elif (d - prev).days == 1 and (d - start).days < days_per_job:
            prev = d
        else:
            chunks.append((start, prev))
            start = prev = d
    if start is not None:
        chunks.append((start, prev))
    return chunks


def fill_dates(spark: SparkSession, base: str, history: ReportHistory, dates: list[dt.date], cfg: ReportConfig = DEFAULT,
               days_per_job: int = 92, stop_after_chunks: int | None = None, tables: Tables | None = None) -> None:
    """Compute both reports for ``dates``, replace these dates in the histories and record them as finished."""
    if not dates:
        return
    shared = ReportContext(tables or Tables(spark, base), cfg.with_date(min(dates)), min(dates), max(dates))
    for lo, hi in date_chunks(dates, days_per_job)[:stop_after_chunks]:
        ctx = shared.for_range(lo, hi)
        ctx.materialize_day_orders()
        history.demand.replace_range(daily_demand_report(spark, base, ctx=ctx), lo, hi)
        history.supply.replace_range(daily_supply_report(spark, base, ctx=ctx), lo, hi)
        history.mark_finished([lo + dt.timedelta(days=i) for i in range((hi - lo).days + 1)])


def backfill(spark: SparkSession, base: str, first, last, history_root: str, cfg: ReportConfig = DEFAULT,
             days_per_job: int = 92, stop_after_chunks: int | None = None, redo: bool = False,
             tables: Tables | None = None) -> ReportHistory:
    """Fill both histories for every date of ``first .. last``, resuming after finished dates.

    Each chunk of consecutive unfinished dates is computed as one range plan per report and
    written by one dynamic partition overwrite, then recorded in the ledger. A stop between
    the writes and the ledger entry only means the chunk is redone, replacing the same dates.
    ``stop_after_chunks`` ends the run early, as an interrupted run would. ``redo`` computes
    finished dates again as well, for orders completed late or fares corrected since. ``tables``
    are those under ``base`` if not given.
    """
    first, last = as_date(first), as_date(last)
    history = ReportHistory(spark, history_root)
    done = set() if redo else history.finished_dates()
    pending = [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]
    pending = [d for d in pending if d not in done]
    fill_dates(spark, base, history, pending, cfg, days_per_job, stop_after_chunks, tables)
    return history


# ---------------------------------------------------------------- query entry points

def labelled_report_export(spark: SparkSession, base: str, report_date=None, root: str | None = None,
                           cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Append one date's reports to a history of runs and export it for readers, with display labels.

    Every run stays in this history, so a date that is run twice is in it twice. Returned is what
    the exported files hold: one row per report, line, and labelled figure.
    """
    day = as_date(report_date) if report_date else cfg.report_date
    root = root or work_dir(spark, "labelled-export")
    ctx = ReportContext(Tables(spark, base), cfg.with_date(day)).materialize_day_orders()
    history = ReportHistory(spark, f"{root}/history")
    history.demand.append(daily_demand_report(spark, base, ctx=ctx))
    history.supply.append(daily_supply_report(spark, base, ctx=ctx))
    parts = []
    for report, path in zip(("demand", "supply"), history.export(f"{root}/exports", day, labelled=True)):
        lines = spark.read.option("header", True).csv(path)
        keys = lines.columns[:3]
        long = lines.unpivot(keys, lines.columns[3:], "label", "value")
        parts.append(long.select(F.lit(report).alias("report"), *[F.col(f"`{c}`").alias(n) for c, n in zip(keys, ("city_id", "city", "report_date"))],
                                 "label", "value"))
    return parts[0].unionByName(parts[1])


def daily_report_run(spark: SparkSession, base: str, report_date=None, history_root: str | None = None,
                     export_root: str | None = None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Run one date end to end; rows per (report, report_date) stored after the run."""
    day = as_date(report_date) if report_date is not None else cfg.report_date
    root = work_dir(spark, "daily-report-run")
    history = run_day(spark, base, day, history_root or f"{root}/history", export_root or f"{root}/export", cfg)
    return history.rows_per_date()


def report_history_backfill(spark: SparkSession, base: str, first=DEFAULT_FIRST, last=DEFAULT_LAST,
                            history_root: str | None = None, cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Backfill both histories over a date range; the demand history afterwards."""
    root = history_root or f"{work_dir(spark, 'report-backfill')}/history"
    return backfill(spark, base, first, last, root, cfg).demand.read()


def history_csv_export(spark: SparkSession, base: str, report_date=None, first=DEFAULT_FIRST, last=DEFAULT_LAST,
                       cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Backfill, export both histories to a folder named for the date, and read the demand CSV back."""
    day = as_date(report_date) if report_date is not None else cfg.report_date
    root = work_dir(spark, "history-export")
    history = backfill(spark, base, first, last, f"{root}/history", cfg)
    demand_path, _ = history.export(f"{root}/export", day)
    parsed, _ = read_typed_csv(spark, demand_path, schema_ddl(DEMAND_TYPES), f"{root}/parsed")
    return parsed


def csv_history_reload(spark: SparkSession, base: str, report_date=None, first=DEFAULT_FIRST, last=DEFAULT_LAST,
                       cfg: ReportConfig = DEFAULT) -> DataFrame:
    """Reload an exported demand history CSV into a typed table; unparsable lines are quarantined."""
    day = as_date(report_date) if report_date is not None else cfg.report_date
    root = work_dir(spark, "history-reload")
    history = backfill(spark, base, first, last, f"{root}/history", cfg)
    demand_path, _ = history.export(f"{root}/export", day)
    parsed, quarantined = read_typed_csv(spark, demand_path, schema_ddl(DEMAND_TYPES), f"{root}/parsed")
    quarantined.write.mode("overwrite").parquet(f"{root}/quarantine")
    return parsed
