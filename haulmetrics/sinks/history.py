"""Report history tables: Parquet tables partitioned by ``report_date``.

A daily run replaces exactly one date: ``INSERT OVERWRITE ... PARTITION (report_date = D)``
rewrites that partition and leaves every other date untouched, and an empty report leaves the
date empty. A range is replaced in one job by a dynamic partition overwrite. ``append`` adds rows
as they come, for callers that keep every run (a date run twice then holds two copies).
"""

from __future__ import annotations

import datetime as dt
import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def recover_partitions(spark: SparkSession, table: str) -> None:
    """Register the partitions already on storage (a new table has none yet)."""
    try:
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")
    except Exception as err:
        if "does not exist" not in str(err) and "FileNotFound" not in str(err):
            raise


class HistoryTable:
    """A partitioned history table stored at ``path`` and registered in the session catalog."""

    def __init__(self, spark: SparkSession, path: str, columns: list[tuple[str, str]], kind: str = "report"):
        self.spark = spark
        self.path = path
        self.columns = [c for c, _ in columns]
        self.value_columns = [c for c in self.columns if c != "report_date"]
        digest = hashlib.sha1(path.encode()).hexdigest()[:10]
        self.name = f"{kind}_history_{digest}"
        types = dict(columns)
        ddl = ", ".join(f"`{c}` {types[c]}" for c in self.value_columns + ["report_date"])
        spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({ddl}) USING parquet "
                  f"PARTITIONED BY (report_date) LOCATION '{path}'")
        self.recover_partitions()

    def recover_partitions(self) -> None:
        recover_partitions(self.spark, self.name)

    def read(self) -> DataFrame:
        """The whole history, in report column order."""
        return self.spark.table(self.name).select(*self.columns)

    def _view(self, df: DataFrame) -> str:
        view = f"_history_input_{uuid.uuid4().hex[:10]}"
        df.createOrReplaceTempView(view)
        return view

    def replace_day(self, report: DataFrame, day: dt.date) -> None:
        """Replace the rows of one date with ``report`` (which holds only that date)."""
        view = self._view(report.filter(F.col("report_date") == F.lit(day)))
        cols = ", ".join(f"`{c}`" for c in self.value_columns)
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (report_date = DATE '{day.isoformat()}') "
                           f"SELECT {cols} FROM {view}")
        finally:
            self.spark.catalog.dropTempView(view)

    def existing_dates(self, first: dt.date, last: dt.date) -> set[dt.date]:
        """Dates of ``first .. last`` that hold a partition (catalog metadata, no data scan)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        dates = {dt.date.fromisoformat(r[0].split("=", 1)[1]) for r in rows}
        return {d for d in dates if first <= d <= last}

    def replace_range(self, report: DataFrame, first: dt.date, last: dt.date) -> None:
        """Replace every date in ``first .. last`` with the rows of ``report`` for it.

        The report is written once to a work folder, which fixes its content and cuts its
        lineage; one dynamic partition overwrite then replaces every date that has rows, and
        dates of the range that held rows before but have none now are emptied one by one.
        """
        from ..session import work_dir

        staged_path = f"{work_dir(self.spark, 'history-range')}/report"
        report.filter(F.col("report_date").between(F.lit(first), F.lit(last))) \
            .select(*self.value_columns, "report_date").write.mode("overwrite").parquet(staged_path)
        staged = self.spark.read.parquet(staged_path)
        present = {r[0] for r in staged.select("report_date").distinct().collect()}
        stale = self.existing_dates(first, last) - present
        view = self._view(staged)
        cols = ", ".join(f"`{c}`" for c in self.value_columns + ["report_date"])
        previous = self.spark.conf.get("spark.sql.sources.partitionOverwriteMode")
        self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
        try:
            self.spark.sql(f"INSERT OVERWRITE TABLE {self.name} PARTITION (report_date) SELECT {cols} FROM {view}")
        finally:
            self.spark.conf.set("spark.sql.sources.partitionOverwriteMode", previous)
            self.spark.catalog.dropTempView(view)
        for day in sorted(stale):
            self.replace_day(staged.limit(0), day)
        self.recover_partitions()

    def append(self, report: DataFrame) -> None:
        """Append rows as they are; running a date twice doubles its rows."""
        report.select(*self.value_columns, "report_date").write.insertInto(self.name)

    def rows_per_date(self) -> DataFrame:
        return self.read().groupBy("report_date").agg(F.count(F.lit(1)).alias("rows"))
