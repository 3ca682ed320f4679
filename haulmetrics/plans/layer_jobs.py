"""Layered-load jobs over ``raw_payloads``, as functions of (spark, tables folder).

Each job writes its tables under a fresh folder below the session's checkpoint root (or a
``root`` given by the caller) and returns the written table read back, so the result no longer
depends on the parse that produced it.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..layers.catalog import register_tables
from ..layers.contracts import ACCOUNT_HISTORIES, ADMINISTRATORS, APP_EVENT_COLUMNS, AWARD_RUNS, BANNERS, \
    COMPLETED_SPOT_ORDERS, CONTRACTS, EntityContract
from ..layers.loads import (ADMIN_VERSION_ORDER, AUDIT, accepted_versions, all_rejects, curate, entity_rows,
                            flatten_app_events, land_parsed, land_raw, load_clock, metadata_tables,
                            order_value_sources)
from ..layers.schema_drift import schema_drift
from ..layers.staging import PAYLOAD, REASONS, stage, typed_value, with_payload
from ..operators.places import near_each_other, place_of
from ..session import work_dir
from ..sinks.merged import MergedTable
from ..sinks.versioned import newest_versions
from ..sources import Tables


def _raw(spark: SparkSession, base: str) -> DataFrame:
    return Tables(spark, base).raw_payloads


def _root(spark: SparkSession, name: str, root: str | None) -> str:
    return root or work_dir(spark, name)


def raw_landing(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Land raw JSON into per-entity raw tables; counts of landed and quarantined rows per entity."""
    return land_raw(_raw(spark, base), _root(spark, "raw-landing", root))


def layer_table_columns(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Create all tables of the three layers, land the raw records in them, and list their columns."""
    root = _root(spark, "layer-tables", root)
    landed = land_parsed(_raw(spark, base), f"{root}/landed")
    return register_tables(spark, landed, root)


def raw_schema_drift(spark: SparkSession, base: str) -> DataFrame:
    """New, missing and retyped fields of each entity's raw records against its curated columns."""
    return schema_drift(_raw(spark, base))


def _curated(spark, base, contract: EntityContract, name: str, root) -> DataFrame:
    return curate(spark, _raw(spark, base), contract, _root(spark, name, root)).curated(spark)


def curate_administrators(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Typed staging and curated administrator tables, with defaults, required fields and limits."""
    return _curated(spark, base, ADMINISTRATORS, "curate-administrators", root)


def curate_account_histories(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Typed staging and curated account field-change history tables."""
    return _curated(spark, base, ACCOUNT_HISTORIES, "curate-account-histories", root)


def curate_banners(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Typed banner tables; zoned creation and update times kept as instants."""
    return _curated(spark, base, BANNERS, "curate-banners", root)


def curate_award_runs(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Typed driver award run tables with a fifteen-digit multiplier and validity dates."""
    return _curated(spark, base, AWARD_RUNS, "curate-award-runs", root)


def curate_completed_spot_orders(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Typed curated completed orders (arrays, a variant, points and wide decimals)."""
    return _curated(spark, base, COMPLETED_SPOT_ORDERS, "curate-completed-orders", root)


def curate_order_value_sources(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Curated completed orders narrowed to lifetime order and value columns, written as a table."""
    root = _root(spark, "curate-order-value-sources", root)
    completed = curate(spark, _raw(spark, base), COMPLETED_SPOT_ORDERS, root).curated(spark)
    order_value_sources(completed).write.mode("overwrite").parquet(f"{root}/intermediate/order_value_sources")
    return spark.read.parquet(f"{root}/intermediate/order_value_sources")


def curate_driver_app_events(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Curated driver app events with attribute and measure columns; refused rows kept with reasons."""
    root = _root(spark, "curate-app-events", root)
    flat = flatten_app_events(Tables(spark, base).driver_app_events, APP_EVENT_COLUMNS, load_clock())
    flat.write.mode("overwrite").parquet(f"{root}/staged/driver_app_events")
    staged = spark.read.parquet(f"{root}/staged/driver_app_events")
    names = APP_EVENT_COLUMNS.names + AUDIT
    staged.filter(F.size(REASONS) == 0).select(*names).write.mode("overwrite") \
        .parquet(f"{root}/curated/driver_app_events")
    staged.filter(F.size(REASONS) > 0).write.mode("overwrite").parquet(f"{root}/rejects/driver_app_events")
    return spark.read.parquet(f"{root}/curated/driver_app_events")


def curate_ar_internal_metadata(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Key/value metadata of the two schemas, each in its own table, with ``schema_name``."""
    return metadata_tables(spark, _raw(spark, base), _root(spark, "curate-metadata", root))


def layer_rejects(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Every raw record refused by the curated loads, with all its reasons."""
    return all_rejects(spark, _raw(spark, base), _root(spark, "layer-rejects", root))


def curated_merge_administrators(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Upsert accepted administrators into a table holding only the newest version of each id."""
    root = _root(spark, "merge-administrators", root)
    load = curate(spark, _raw(spark, base), ADMINISTRATORS, root)
    merged = MergedTable(spark, f"{root}/merged/administrators", "id", ADMIN_VERSION_ORDER)
    return merged.merge(accepted_versions(load, spark)).select(*ADMINISTRATORS.names, *AUDIT)


def driver_award_totals(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Per driver and award type: runs, wallet total, top multiplier and last end date of the newest runs."""
    root = _root(spark, "award-totals", root)
    load = curate(spark, _raw(spark, base), AWARD_RUNS, root)
    runs = newest_versions(accepted_versions(load, spark), "id", ADMIN_VERSION_ORDER)
    return runs.groupBy("driver_id", "type").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("wallet_amount").cast("decimal(38,0)").alias("wallet_total"),
        F.max("multiplier_value").alias("max_multiplier"),
        F.max("end_date").alias("last_end_date"))


def nearby_completed_orders(spark: SparkSession, base: str, metres: float = 2000.0) -> DataFrame:
    """For every completed order, how many others were accepted near by, and the nearest of them.

    Orders come from the raw records, in their newest version each, whether or not the curated load accepts
    them: an order takes part if its id is a whole number and its driver's place is known.
    """
    records = with_payload(entity_rows(_raw(spark, base), COMPLETED_SPOT_ORDERS.entity))

    def field(name):
        return F.variant_get(PAYLOAD, f"$.{name}", "variant")

    updated_at = next(c for c in COMPLETED_SPOT_ORDERS.columns if c.name == "updated_at")
    id_text = F.try_variant_get(field("id"), "$", "string")
    whole = id_text.rlike(r"^-?[0-9]{1,38}(\\.0*)?$") & ~F.schema_of_variant(field("id")).isin("BOOLEAN")
    orders = records.where(whole).select(
        id_text.cast("decimal(38,0)").alias("id"), place_of(field("driver_acceptance_location")).alias("place"),
        typed_value(updated_at, field("updated_at")).alias("updated_at"), F.col("_etl_update_date_time").alias("_raw_update_date_time"),
        "_etl_batch_id")
    newest = newest_versions(orders, "id", ADMIN_VERSION_ORDER).where("place IS NOT NULL").select("id", "place")
    return near_each_other(newest, metres).select(
        F.col("id").alias("order_id"), "neighbours", F.col("nearest_id").alias("nearest_order_id"), "nearest_metres")


def account_field_history_asof(spark: SparkSession, base: str, asof="2024-03-01 00:00:00",
                               root: str | None = None) -> DataFrame:
    """Value of every tracked account field as of ``asof``, from the newest version of each change."""
    asof = dt.datetime.fromisoformat(asof) if isinstance(asof, str) else asof
    root = _root(spark, "account-history-asof", root)
    load = curate(spark, _raw(spark, base), ACCOUNT_HISTORIES, root)
    changes = newest_versions(accepted_versions(load, spark).select("id", "account_salesforce_id", "field",
                                                                     "new_value", "created_date", "updated_at"),
                              "id", ["updated_at"])
    upto = changes.filter(F.col("created_date") <= F.lit(asof.isoformat(sep=" ")).cast("timestamp_ntz"))
    latest = F.max_by(F.struct(F.col("new_value").alias("value"), F.col("created_date").alias("changed_at")),
                      F.struct("created_date", "id"))
    return (upto.groupBy("account_salesforce_id", "field")
            .agg(latest.alias("_c"), F.count(F.lit(1)).alias("changes"))
            .select("account_salesforce_id", "field", "_c.value", "_c.changed_at", "changes"))


# ---------------------------------------------------------------- incremental batches

INCREMENTAL_CONTRACTS = [ADMINISTRATORS, ACCOUNT_HISTORIES, BANNERS, AWARD_RUNS, COMPLETED_SPOT_ORDERS,
                         CONTRACTS["commons_public.ar_internal_metadata"], CONTRACTS["commons_vp.ar_internal_metadata"]]


class BatchLedger:
    """The (entity, batch) pairs already curated and the run that wrote them, append-only."""

    SCHEMA = "entity string, _etl_batch_id string, run_id string, finished_at timestamp"

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path

    def entries(self) -> DataFrame:
        try:
            return self.spark.read.schema(self.SCHEMA).parquet(self.path)
        except AnalysisException:
            return self.spark.createDataFrame([], self.SCHEMA)

    def finished(self) -> DataFrame:
        return self.entries().select("entity", "_etl_batch_id").distinct()

    def committed_runs(self) -> DataFrame:
        """Runs whose output is visible, as ``run``."""
        return self.entries().select(F.col("run_id").alias("run")).distinct()

    def record(self, batches: DataFrame, run_id: str) -> None:
        (batches.select("entity", "_etl_batch_id").distinct()
         .withColumn("run_id", F.lit(run_id)).withColumn("finished_at", F.current_timestamp())
         .write.mode("append").parquet(self.path))


# Batches of every entity that are loaded and committed together.
BATCHES_PER_COMMIT = 100


def _same_batch(left: str, right: str) -> Column:
    """Whether two rows belong to one entity's batch; rows without a batch id make up a batch too."""
    return ((F.col(f"{left}.entity") == F.col(f"{right}.entity"))
            & F.col(f"{left}._etl_batch_id").eqNullSafe(F.col(f"{right}._etl_batch_id")))


def load_pending_batches(spark: SparkSession, raw_payloads: DataFrame, root: str, max_batches: int | None = None,
                         contracts: list[EntityContract] = INCREMENTAL_CONTRACTS) -> int:
    """Curate every (entity, batch) not yet in the ledger; returns how many batches were loaded.

    The pending raw rows are found with one anti join against the ledger, parsed once and
    landed by entity; each entity is typed from its own partition and written to a folder
    named for this run. Recording the run's batches in the ledger is the commit: readers see
    only committed runs, so a run stopped before recording leaves no visible rows and its
    batches are simply loaded again by the next run. ``max_batches`` bounds the batches taken
    per entity in this call (oldest first).
    """
    ledger = BatchLedger(spark, f"{root}/_batches")
    entities = [c.entity for c in contracts]
    pending = (raw_payloads.filter(F.col("entity").isin(*entities)).alias("raw")
               .join(ledger.finished().alias("done"), _same_batch("raw", "done"), "left_anti"))
    if max_batches is not None:
        firsts = pending.groupBy("entity", "_etl_batch_id").agg(F.min("_etl_insert_date_time").alias("_t"))
        order = Window.partitionBy("entity").orderBy("_t", "_etl_batch_id")
        chosen = firsts.withColumn("_n", F.row_number().over(order)).filter(F.col("_n") <= max_batches)
        pending = pending.alias("raw").join(chosen.alias("chosen"), _same_batch("raw", "chosen"), "left_semi")
    # The letter in front keeps Spark from reading an id as a number.
    run_id = f"r{uuid.uuid4().hex}"
    landed = land_parsed(pending, f"{root}/incoming/run={run_id}")
    batches = landed.select("entity", "_etl_batch_id").distinct()
    loaded = batches.count()
    if loaded == 0:
        return 0
    stamp = load_clock()
    for contract in contracts:
        staged = stage(landed.filter(F.col("entity") == contract.entity), contract, stamp)
        (staged.select(*contract.names, "_etl_batch_id", "_etl_insert_date_time", "_etl_update_date_time", REASONS,
                       "raw_data", "entity", (F.size(REASONS) > 0).alias("refused"))
         .write.partitionBy("refused").parquet(f"{root}/loaded/{contract.table}/run={run_id}"))
    ledger.record(batches, run_id)
    return loaded


def loaded_rows(spark: SparkSession, root: str, contract: EntityContract) -> DataFrame | None:
    """Every committed row loaded for one entity (rows of uncommitted runs are not visible).

    Accepted and refused rows lie in folders of their own, told apart by ``refused``.
    """
    try:
        rows = spark.read.parquet(f"{root}/loaded/{contract.table}")
    except AnalysisException:
        return None
    return rows.join(BatchLedger(spark, f"{root}/_batches").committed_runs(), "run", "left_semi").drop("run")


def curated_rows(spark: SparkSession, root: str, contract: EntityContract) -> DataFrame | None:
    """The curated table of one entity: the accepted rows of every committed batch."""
    loaded = loaded_rows(spark, root, contract)
    return None if loaded is None else loaded.where("NOT refused").select(*contract.names, *AUDIT)


def batch_counts(spark: SparkSession, root: str, contracts: list[EntityContract] = INCREMENTAL_CONTRACTS) -> DataFrame:
    """Accepted and refused rows per (entity, batch) over everything committed so far."""
    parts = []
    for contract in contracts:
        loaded = loaded_rows(spark, root, contract)
        if loaded is None:
            continue
        parts.append(loaded.groupBy("entity", "_etl_batch_id").agg(
            F.count_if(~F.col("refused")).alias("accepted"), F.count_if("refused").alias("rejected")))
    if not parts:
        return spark.createDataFrame([], "entity string, _etl_batch_id string, accepted long, rejected long")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def incremental_layer_load(spark: SparkSession, base: str, root: str | None = None,
                           max_batches: int = BATCHES_PER_COMMIT) -> DataFrame:
    """Curate raw batches not yet loaded until none remain; counts per (entity, batch).

    Every ``max_batches`` batches are committed, so a run that was stopped goes on from there.
    """
    root = _root(spark, "incremental-load", root)
    raw = _raw(spark, base)
    while load_pending_batches(spark, raw, root, max_batches) > 0:
        pass
    return batch_counts(spark, root)
