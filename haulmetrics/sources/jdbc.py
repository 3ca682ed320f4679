"""Reading operational databases over JDBC in parallel key ranges.

Spark splits a JDBC read into ``num_partitions`` queries on ``partition_column`` strides between
the bounds: the first range also takes values below the lower bound and nulls, the last takes
everything above the upper bound, so no row is lost or read twice at a boundary. The filter
travels inside the query, so the database returns only the rows asked for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..config import DEFAULT, ReportConfig
from ..functions import day_bounds

DAY_ORDER_QUERY = (
    "SELECT id, geo_region_id, status, pickup_time, trip_ended_time, customer_id, driver_id FROM {table} "
    "WHERE order_type = {order_type} AND deleted_at IS NULL "
    "AND ((pickup_time >= {lo} AND pickup_time < {hi}) OR (trip_ended_time >= {lo} AND trip_ended_time < {hi}))"
)


def key_bounds(spark: SparkSession, url: str, query: str, column: str, properties: dict) -> tuple[int, int] | None:
    """Smallest and largest ``column`` value of the query's rows (one tiny query), or None if empty."""
    row = spark.read.jdbc(url, f"(SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM ({query}) q) b",
                          properties=properties).first()
    return None if row is None or row[0] is None else (int(row[0]), int(row[1]))


def read_partitioned(spark: SparkSession, url: str, query: str, column: str, num_partitions: int,
                     properties: dict | None = None, fetch_size: int = 10000) -> DataFrame:
    """Read ``query`` in ``num_partitions`` parallel ranges of ``column``."""
    props = dict(properties or {})
    props.setdefault("fetchsize", str(fetch_size))
    bounds = key_bounds(spark, url, query, column, props)
    table = f"({query}) rows"
    if bounds is None:
        return spark.read.jdbc(url, table, properties=props)
    lo, hi = bounds
    return spark.read.jdbc(url, table, column=column, lowerBound=lo, upperBound=hi + 1,
                           numPartitions=max(1, num_partitions), properties=props)


def day_orders_jdbc(spark: SparkSession, url: str, report_date=None, table: str = "spot_orders",
                    num_partitions: int = 8, properties: dict | None = None,
                    cfg: ReportConfig = DEFAULT) -> DataFrame:
    """The report date's orders (seven columns) read from an operational database by id ranges."""
    cfg = cfg.with_date(report_date) if report_date is not None else cfg
    lo, hi = day_bounds(cfg.report_date, cfg.zone)
    query = DAY_ORDER_QUERY.format(table=table, order_type=cfg.reported_order_type, lo=lo, hi=hi)
    return read_partitioned(spark, url, query, "id", num_partitions, properties)
