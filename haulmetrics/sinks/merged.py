"""Catalog tables that hold only the newest row of every key.

``newest_versions`` reduces rows to one per key: the row with the greatest ordering columns. The
reduction doesn't depend on order, and merging the same rows twice changes nothing.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import work_dir
from .history import recover_partitions
from .versioned import newest_versions


class MergedTable:
    """A Parquet table in the session catalog, partitioned by a hash of the key.

    A merge writes the newest rows of the partitions that its keys fall in to a work folder, then
    replaces these partitions with them; all others stay as they are. A merge that was stopped
    is run again: whatever it had replaced already comes out the same.
    """

    def __init__(self, spark: SparkSession, root: str, key: str, order_columns: list[str], buckets: int = 64):
        self.spark, self.root, self.key, self.order_columns, self.buckets = spark, root, key, order_columns, buckets
        self.name = f"merged_{hashlib.sha1(root.encode()).hexdigest()[:10]}"

    def _create(self, rows: DataFrame) -> None:
        columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema)
        self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name} ({columns}, bucket int) USING parquet "
                       f"PARTITIONED BY (bucket) LOCATION '{self.root}'")
        recover_partitions(self.spark, self.name)

    def merge(self, incoming: DataFrame) -> DataFrame:
        """Afterwards each key has its newest row of all merged so far; returns the whole table."""
        self._create(incoming)
        kept = self.spark.table(self.name)
        rows = incoming.withColumn("bucket", F.pmod(F.xxhash64(self.key), F.lit(self.buckets)).cast("int"))
        # There are no more bucket numbers than ``buckets``.
        touched = [r["bucket"] for r in rows.select("bucket").distinct().collect()]
        newest = newest_versions(kept.where(F.col("bucket").isin(touched)).unionByName(rows), self.key, self.order_columns)
        path = f"{work_dir(self.spark, 'merge')}/rows"
        newest.write.parquet(path)
        mode = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(mode)
        self.spark.conf.set(mode, "dynamic")
        try:
            self.spark.read.schema(newest.schema).parquet(path).select(*kept.columns).write.insertInto(self.name, overwrite=True)
        finally:
            self.spark.conf.set(mode, before)
        return self.read()

    def read(self) -> DataFrame:
        """The newest row of every key; there must have been a merge."""
        return self.spark.table(self.name).drop("bucket")
