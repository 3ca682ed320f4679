"""Typed readers for the marketplace tables.

Every table is read with a declared schema, so a scan never infers types and Catalyst can
prune columns and push filters into the Parquet reader. A table lives at
``<base>/<name>.parquet`` (a file or a folder of part files).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Input schemas of the report and telemetry tables, as Spark DDL.
SCHEMAS = {
    "geo_regions": "id long, name string",
    "cancel_reasons": "id long, name string, status long, platform_accountable string",
    "shift_timings": (
        "geo_region_id long, engagement_type long, created_at timestamp_ntz, "
        "engagement_start_hour int, engagement_start_minutes int, "
        "engagement_end_hour int, engagement_end_minutes int"
    ),
    "customers": "id long, geo_region_id long, first_order_time long, mobile string, created_at timestamp_ntz",
    "spot_orders": (
        "id long, geo_region_id long, customer_id long, driver_id long, status long, order_type long, "
        "source long, fos_id long, tele_agent_id long, cancel_reason_id long, "
        "customer_fare_without_previous_due decimal(18,2), pickup_time long, trip_accepted_time long, "
        "accept_vicinity_timestamp long, trip_start_entry_timestamp long, trip_ended_time long, "
        "deleted_at timestamp_ntz, reference_order_id long, from_address string, "
        "created_at timestamp_ntz, updated_at timestamp_ntz"
    ),
    "completions": "order_id long, order_date date",
    "order_fares": (
        "id long, order_id long, fare_type long, is_current boolean, premium_discount decimal(18,2), "
        "return_discount decimal(18,2), referral_discount decimal(18,2), coupon_discount decimal(18,2), "
        "travel_distance decimal(18,3), travel_duration decimal(18,2), created_at timestamp_ntz"
    ),
    "order_corrections": (
        "order_id long, changed_at timestamp_ntz, status long, customer_fare_without_previous_due decimal(18,2), "
        "order_date date, coupon_discount decimal(18,2)"
    ),
    "order_locations": "id long, order_id long, accept_start_trip_distance decimal(18,3)",
    "drivers": (
        "id long, geo_region_id long, active_status long, intercity_flag long, engagement_type long, "
        "app_version long, date_of_join date"
    ),
    "driver_logins": (
        "geo_region_id long, driver_id long, login_date date, start_interval int, end_interval int, "
        "total_login decimal(10,2)"
    ),
    "driver_app_events": (
        "event_type string, event_timestamp timestamp_ntz, arrival_timestamp timestamp_ntz, "
        "event_version string, application_version_name string, application_version_code string, "
        "client_id string, device_make string, device_model string, device_platform_name string, "
        "session_id string, session_start_timestamp timestamp_ntz, session_stop_timestamp timestamp_ntz, "
        "driver_id long, upload_tag string, attributes string, metrics string"
    ),
    "raw_payloads": (
        "entity string, raw_data string, _etl_batch_id string, "
        "_etl_insert_date_time timestamp_ntz, _etl_update_date_time timestamp_ntz"
    ),
}


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one marketplace table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def stream_table(spark: SparkSession, base: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read a table as a stream of Parquet files with the declared schema.

    A table stored as a folder streams its part files as they arrive; a table stored as a
    single local file streams that file through its folder with a file-name filter.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    path = table_path(base, name)
    local = path[len("file:"):] if path.startswith("file:") else path
    if "://" not in local and os.path.isfile(local):
        return reader.option("pathGlobFilter", os.path.basename(local)).parquet(os.path.dirname(local))
    return reader.parquet(path)


class Tables:
    """Lazy, named access to the tables under one base folder."""

    def __init__(self, spark: SparkSession, base: str):
        self.spark = spark
        self.base = base

    def __getattr__(self, name: str) -> DataFrame:
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        raise AttributeError(name)

    def __getitem__(self, name: str) -> DataFrame:
        """A declared table with its schema, or any other Parquet table under the folder as stored."""
        if name in SCHEMAS:
            return read_table(self.spark, self.base, name)
        return self.spark.read.parquet(table_path(self.base, name))
