"""The newest row of every key, and stream results kept as updates.

``newest_versions`` reduces rows to one per key (the row with the greatest ordering columns,
nulls lowest); the reduction is order-free and idempotent, so applying the same rows twice or
in another order gives the same table. ``ChangelogTable`` appends updates per micro-batch and
reduces on read.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def version_order(*cols: str):
    """A sort key that ranks nulls lowest, column by column."""
    parts = []
    for c in cols:
        parts += [F.col(c).isNotNull(), F.col(c)]
    return F.struct(*parts)


def newest_versions(rows: DataFrame, keys, order_columns: list[str]) -> DataFrame:
    """One row per key: the row with the greatest ``order_columns`` (nulls lowest).

    A max-by aggregation, partial per task before the shuffle, so a key with many versions
    never gathers all of them in one place.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    cols = rows.columns
    best = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), version_order(*order_columns)).alias("_row"))
    return best.select(*[F.col(f"_row.{c}").alias(c) for c in cols])


class ChangelogTable:
    """A keyed result kept as an append-only log of updates, one folder per micro-batch.

    Writing costs only the rows a micro-batch changed, however large the result grows; a
    replayed micro-batch replaces its own folder, so replays never duplicate. Reading reduces
    the log to the newest row per key (greatest ``_epoch``) with one partial aggregation. Every
    ``compact_every`` batches the newest rows so far are written as a snapshot, and readers
    start from the latest snapshot, so a long-running stream's reads stay proportional to the
    result plus the recent batches rather than to its whole history.

    With ``summed``, the batches hold parts of a total: that column is added up over all rows of
    a key, in snapshots and on reading, instead of taking the newest row.
    """

    def __init__(self, spark: SparkSession, root: str, keys, order_columns: list[str] | None = None,
                 schema=None, compact_every: int = 100, summed: str | None = None):
        self.spark = spark
        self.summed = summed
        self.root = root.rstrip("/")
        self.keys = [keys] if isinstance(keys, str) else list(keys)
        self.order_columns = order_columns or ["_epoch"]
        self.schema = schema
        self.compact_every = compact_every

    def write_batch(self, rows: DataFrame, epoch_id: int) -> None:
        rows.withColumn("_epoch", F.lit(epoch_id).cast("long")) \
            .write.mode("overwrite").parquet(f"{self.root}/log/batch={epoch_id}")
        if self.compact_every and epoch_id > 0 and epoch_id % self.compact_every == 0:
            self.compact(epoch_id)

    def _latest_snapshot(self) -> int | None:
        try:
            marks = self.spark.read.schema("upto long").parquet(f"{self.root}/_snapshots")
        except AnalysisException:
            return None
        return marks.agg(F.max("upto")).first()[0]

    def _empty(self) -> DataFrame:
        if self.schema is None:
            raise ValueError(f"no rows written under {self.root} yet and no row schema given")
        return self.spark.createDataFrame([], self.schema).withColumn("_epoch", F.lit(None).cast("long"))

    def _rows(self, upto: int | None = None) -> DataFrame:
        """Snapshot rows plus logged rows after it (up to ``upto`` when given), before reduction."""
        snap = self._latest_snapshot()
        try:
            log = self.spark.read.parquet(f"{self.root}/log")
        except AnalysisException:
            log = None
        parts = []
        if snap is not None:
            parts.append(self.spark.read.parquet(f"{self.root}/snapshot/upto={snap}"))
        if log is not None:
            recent = log if snap is None else log.filter(F.col("batch") > snap)
            if upto is not None:
                recent = recent.filter(F.col("batch") <= upto)
            parts.append(recent.drop("batch"))
        if not parts:
            return self._empty()
        rows = parts[0]
        for part in parts[1:]:
            rows = rows.unionByName(part)
        return rows

    def _reduced(self, rows: DataFrame) -> DataFrame:
        if self.summed is None:
            return newest_versions(rows, self.keys, self.order_columns)
        return rows.groupBy(*self.keys).agg(F.sum(self.summed).alias(self.summed), F.max("_epoch").alias("_epoch"))

    def compact(self, upto: int) -> None:
        """Write the reduced rows of batches up to ``upto`` as a snapshot and mark it readable.

        A snapshot that is marked already stays as it is: readers, and this call when a
        micro-batch is replayed, start from its files.
        """
        if (self._latest_snapshot() or 0) >= upto:
            return
        self._reduced(self._rows(upto)) \
            .write.mode("overwrite").parquet(f"{self.root}/snapshot/upto={upto}")
        self.spark.createDataFrame([(upto,)], "upto long").write.mode("append").parquet(f"{self.root}/_snapshots")

    def read(self) -> DataFrame:
        """One row per key; empty (with the row schema given at creation) before any batch."""
        return self._reduced(self._rows())
