"""Writing report tables to a database over JDBC, appending or replacing, in batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

DOUBLE_SQL = "DOUBLE PRECISION"


def column_types(df: DataFrame) -> str:
    """``createTableColumnTypes`` declaring every column with a portable SQL type."""
    sql = {"bigint": "BIGINT", "int": "INTEGER", "double": DOUBLE_SQL, "date": "DATE", "string": "VARCHAR(255)",
           "boolean": "BOOLEAN", "timestamp": "TIMESTAMP", "timestamp_ntz": "TIMESTAMP"}
    parts = []
    for name, dtype in df.dtypes:
        parts.append(f"{name} {sql.get(dtype, dtype.upper())}")
    return ", ".join(parts)


def write_table(df: DataFrame, url: str, table: str, mode: str = "append", batch_size: int = 1000,
                properties: dict | None = None, declared_types: str | None = None) -> None:
    """Append to or replace ``table``, inserting ``batch_size`` rows per round trip.

    ``mode`` is ``append`` or ``replace``. Replacing truncates an existing table and keeps its
    declared column types; a new table is created with ``declared_types`` (by default, types
    derived from the DataFrame schema). Each task writes its own partition in its own
    connection, so the write is as parallel as the DataFrame.
    """
    if mode not in ("append", "replace"):
        raise ValueError(f"mode must be append or replace, not {mode!r}")
    writer = (df.write.format("jdbc").option("url", url).option("dbtable", table)
              .option("batchsize", batch_size)
              .option("createTableColumnTypes", declared_types or column_types(df)))
    if mode == "replace":
        writer = writer.option("truncate", "true").mode("overwrite")
    else:
        writer = writer.mode("append")
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.save()
