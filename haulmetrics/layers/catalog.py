"""The raw, staging and curated tables of the layered loads as catalog tables.

Each table's columns, length limits and defaults come from its contract and are part of the
table definition, so any writer that leaves out a column gets the declared default. File tables
don't refuse nulls: the loads check required columns before they insert.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .contracts import AUDIT_COLUMNS, CONTRACTS, ColumnSpec, EntityContract
from .staging import PAYLOAD

LAYERS = ("raw", "staging", "curated")
REGISTER_SCHEMA = ("layer string, table_name string, position int, column_name string, data_type string, "
                   "required boolean, column_default string, records long")


def database_name(root: str) -> str:
    """The database that holds the tables kept under ``root``."""
    return f"layers_{hashlib.sha1(root.encode()).hexdigest()[:10]}"


def default_sql(spec: ColumnSpec) -> str | None:
    """The column's default as SQL, None for a column without one."""
    if not spec.has_default:
        return None
    if isinstance(spec.default, str):
        return "'" + spec.default.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return str(spec.default).lower()


def column_definitions(contract: EntityContract, layer: str) -> list[tuple[str, str, bool, str | None]]:
    """Name, type, whether required, and default of a table's columns.

    Raw tables hold whole records; staging and curated tables share the contract's columns.
    """
    audit = [(name, kind, False, None) for name, kind in AUDIT_COLUMNS]
    if layer == "raw":
        return [("raw_data", "variant", False, None), *audit]
    return [(c.name, c.type if c.max_length is not None else c.spark_type, c.required, default_sql(c))
            for c in contract.columns] + audit


def create_layer_tables(spark: SparkSession, contract: EntityContract, root: str) -> dict[str, str]:
    """Create the entity's three tables if they aren't there yet; returns their names by layer.

    Their files lie under ``root``. Tables that hold rows already keep them.
    """
    database = database_name(root)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database} LOCATION '{root}/database'")
    names = {layer: f"{database}.{layer}_{contract.table}" for layer in LAYERS}
    for layer, name in names.items():
        columns = ", ".join(f"`{column}` {kind}" + (f" DEFAULT {default}" if default else "")
                            for column, kind, _, default in column_definitions(contract, layer))
        spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({columns}) USING parquet "
                  f"LOCATION '{root}/tables/{layer}/{contract.table}'")
    return names


def insert_by_name(rows: DataFrame, table: str) -> None:
    """Append rows to a catalog table; its columns that ``rows`` lacks take their defaults."""
    columns = ", ".join(f"`{c}`" for c in rows.columns)
    rows.sparkSession.sql(f"INSERT INTO {table} ({columns}) SELECT {columns} FROM {{rows}}", rows=rows)


def register_tables(spark: SparkSession, landed: DataFrame, root: str) -> DataFrame:
    """Create every entity's tables, add its landed records to the raw table, and list all columns.

    ``landed`` holds raw rows with their parsed record. One row per table and column: its type,
    whether the loads require it, its default as the catalog holds it, and the table's records.
    """
    register = []
    for contract in CONTRACTS.values():
        names = create_layer_tables(spark, contract, root)
        records = landed.where((F.col("entity") == contract.entity) & F.col(PAYLOAD).isNotNull())
        insert_by_name(records.select(F.col(PAYLOAD).alias("raw_data"), *[c for c, _ in AUDIT_COLUMNS]), names["raw"])
        for layer, name in names.items():
            table = spark.table(name)
            records = table.count()
            for place, (field, column) in enumerate(zip(table.schema, column_definitions(contract, layer)), 1):
                kind = field.metadata.get("__CHAR_VARCHAR_TYPE_STRING", field.dataType.simpleString())
                register.append((layer, name.split(".")[1], place, field.name, kind, column[2],
                                 field.metadata.get("CURRENT_DEFAULT"), records))
    return spark.createDataFrame(register, REGISTER_SCHEMA)
