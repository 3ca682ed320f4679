"""Raw landing, staging and curated loads of the operational-system records.

``raw_payloads`` holds one JSON document per row, tagged with its source entity. Landing keeps
each document whole as a ``VARIANT`` in a per-entity raw table (text that is not a JSON object
goes to quarantine). Curating types the documents against the entity's contract: accepted rows
go to the staging table and are published unchanged to the curated table; refused rows go to
a rejects table with every reason. Everything below works on whole tables in a few jobs; the
typed staging result is written once and re-read, so documents are parsed a single time.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .contracts import (ACCOUNT_HISTORIES, ADMINISTRATORS, AWARD_RUNS, BANNERS, COMPLETED_SPOT_ORDERS, CONTRACTS,
                        ORDER_VALUE_SOURCE_COLUMNS, PUBLIC_METADATA, VP_METADATA, EntityContract)
from .staging import PAYLOAD, REASONS, accepted, rejected, stage, with_payload

AUDIT = ["_etl_batch_id", "_etl_insert_date_time", "_etl_update_date_time"]


def load_clock() -> dt.datetime:
    """The load's own time, stamped on every row it writes (UTC, no zone)."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None, microsecond=0)


def entity_rows(raw_payloads: DataFrame, entity: str) -> DataFrame:
    """The raw rows of one entity; the entity text must match exactly."""
    return raw_payloads.filter(F.col("entity") == entity)


# ---------------------------------------------------------------- raw landing

def land_raw(raw_payloads: DataFrame, root: str) -> DataFrame:
    """Land every row in its entity's raw table, or in quarantine when it is not a JSON object.

    One folder per entity under ``<root>/raw`` holds ``raw_data`` as a variant plus the three
    audit columns; repeated rows are landed each time. Returns per entity the landed and
    quarantined row counts and the number of distinct batches, counted from what was written.
    """
    rows = with_payload(raw_payloads)
    (rows.filter(F.col(PAYLOAD).isNotNull())
     .select("entity", F.col(PAYLOAD).alias("raw_data"), *AUDIT)
     .write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("entity").parquet(f"{root}/raw"))
    (rows.filter(F.col(PAYLOAD).isNull()).select("entity", "raw_data", *AUDIT)
     .write.mode("overwrite").parquet(f"{root}/raw_quarantine"))
    spark = raw_payloads.sparkSession
    landed = spark.read.schema("raw_data variant, _etl_batch_id string, _etl_insert_date_time timestamp_ntz, "
                               "_etl_update_date_time timestamp_ntz, entity string").parquet(f"{root}/raw")
    quarantined = spark.read.schema("entity string, raw_data string, _etl_batch_id string, "
                                    "_etl_insert_date_time timestamp_ntz, _etl_update_date_time timestamp_ntz") \
        .parquet(f"{root}/raw_quarantine")
    both = (landed.select("entity", "_etl_batch_id", F.lit(1).alias("_l"), F.lit(0).alias("_q"))
            .unionByName(quarantined.select("entity", "_etl_batch_id", F.lit(0).alias("_l"), F.lit(1).alias("_q"))))
    return both.groupBy("entity").agg(F.sum("_l").cast("long").alias("landed"), F.sum("_q").cast("long").alias("quarantined"),
                                      F.count_distinct("_etl_batch_id").alias("batches"))


# ---------------------------------------------------------------- curated loads

@dataclass
class CuratedLoad:
    """Where one entity's load wrote its tables."""

    contract: EntityContract
    staged_path: str
    staging_path: str
    curated_path: str
    rejects_path: str

    def curated(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.curated_path)

    def rejects(self, spark: SparkSession) -> DataFrame:
        return spark.read.parquet(self.rejects_path)

    def staged(self, spark: SparkSession) -> DataFrame:
        """Every typed row with its reasons and raw ordering columns."""
        return spark.read.parquet(self.staged_path)


def curate(spark: SparkSession, raw_payloads: DataFrame, contract: EntityContract, root: str,
           load_time: dt.datetime | None = None) -> CuratedLoad:
    """Type one entity's raw rows; write staging, curated and rejects tables under ``root``."""
    load_time = load_time or load_clock()
    paths = CuratedLoad(contract, f"{root}/staged/{contract.table}", f"{root}/staging/{contract.table}",
                        f"{root}/curated/{contract.table}", f"{root}/rejects/{contract.table}")
    stage(entity_rows(raw_payloads, contract.entity), contract, load_time) \
        .write.mode("overwrite").parquet(paths.staged_path)
    staged = spark.read.parquet(paths.staged_path)
    accepted(staged, contract).write.mode("overwrite").parquet(paths.staging_path)
    rejected(staged).write.mode("overwrite").parquet(paths.rejects_path)
    spark.read.parquet(paths.staging_path).select(*contract.names, *AUDIT) \
        .write.mode("overwrite").parquet(paths.curated_path)
    return paths


def order_value_sources(completed_orders: DataFrame) -> DataFrame:
    """Curated completed orders narrowed to the columns lifetime order and value figures read."""
    return completed_orders.select(*ORDER_VALUE_SOURCE_COLUMNS, *AUDIT)


def metadata_tables(spark: SparkSession, raw_payloads: DataFrame, root: str,
                    load_time: dt.datetime | None = None) -> DataFrame:
    """Both schemas' key/value metadata, each in its own curated table, with ``schema_name``."""
    parts = []
    for contract, schema in ((PUBLIC_METADATA, "public"), (VP_METADATA, "vp")):
        load = curate(spark, raw_payloads, contract, root, load_time)
        parts.append(load.curated(spark).select(F.lit(schema).alias("schema_name"), "*"))
    return parts[0].unionByName(parts[1])


REJECT_SOURCES = [ADMINISTRATORS, ACCOUNT_HISTORIES, BANNERS, AWARD_RUNS, COMPLETED_SPOT_ORDERS, PUBLIC_METADATA,
                  VP_METADATA]


def land_parsed(raw_payloads: DataFrame, path: str) -> DataFrame:
    """Parse every raw row once and write it partitioned by entity, text and payload side by side.

    Later per-entity loads read only their entity's partition, so the raw table is scanned and
    parsed a single time however many entities are loaded from it.
    """
    parsed = with_payload(raw_payloads)
    parsed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("entity").parquet(path)
    return raw_payloads.sparkSession.read.schema(parsed.schema).parquet(path)


def all_rejects(spark: SparkSession, raw_payloads: DataFrame, root: str,
                load_time: dt.datetime | None = None) -> DataFrame:
    """Every refused raw row of the curated loads, as one quarantine table with its reasons.

    The raw rows are parsed and landed by entity once; each entity is then typed exactly as its
    curated load types it, reading only its own partition, and the refused rows of all
    entities are written by a single job.
    """
    load_time = load_time or load_clock()
    landed = land_parsed(raw_payloads.filter(F.col("entity").isin(*[c.entity for c in REJECT_SOURCES])),
                         f"{root}/landed")
    parts = [rejected(stage(entity_rows(landed, c.entity), c, load_time)) for c in REJECT_SOURCES]
    union = parts[0]
    for part in parts[1:]:
        union = union.unionByName(part)
    union.write.mode("overwrite").parquet(f"{root}/quarantine")
    return spark.read.parquet(f"{root}/quarantine")


def flatten_app_events(events: DataFrame, contract: EntityContract, load_time) -> DataFrame:
    """App events with their JSON attributes and measures spread into typed columns, plus ``reasons``.

    Each JSON field is parsed once per row into a map; ``a_<key>`` takes the attribute's text and
    ``m_<key>`` the measure cast to the column type. A row missing a required column, or whose
    attribute or measure does not convert, is refused with its reasons.
    """
    rows = events.select("*", F.from_json("attributes", "map<string,string>").alias("_a"),
                         F.from_json("metrics", "map<string,string>").alias("_m"))
    values, checks = [], []
    for spec in contract.columns:
        if spec.name.startswith(("a_", "m_")):
            text = F.element_at(F.col("_a" if spec.name.startswith("a_") else "_m"), spec.name[2:])
            value = text.try_cast(spec.spark_type) if spec.spark_type != "string" else text
            checks.append(F.when(text.isNotNull() & value.isNull(), F.lit(f"type:{spec.name}")))
        elif spec.name in events.columns:
            value = F.col(spec.name).cast(spec.spark_type)
        else:
            value = F.lit(None).cast(spec.spark_type)
        if spec.required:
            checks.append(F.when(value.isNull(), F.lit(f"required:{spec.name}")))
        values.append(value.alias(spec.name))
    stamp = F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz")
    reasons = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    return rows.select(*values, F.lit(None).cast("string").alias("_etl_batch_id"),
                       stamp.alias("_etl_insert_date_time"), stamp.alias("_etl_update_date_time"),
                       reasons.alias(REASONS))


# ---------------------------------------------------------------- newest version per key

ADMIN_VERSION_ORDER = ["updated_at", "_raw_update_date_time", "_etl_batch_id"]


def accepted_versions(load: CuratedLoad, spark: SparkSession) -> DataFrame:
    """Accepted rows with the raw row's update time kept for ordering versions."""
    staged = load.staged(spark).filter(F.size(REASONS) == 0)
    return staged.select(*load.contract.names, *AUDIT, "_raw_update_date_time")


def contract_for(entity: str) -> EntityContract:
    return CONTRACTS[entity]
