"""Typing semi-structured records against a table contract, with every refusal reason kept.

A raw record is JSON text. It is parsed once into a ``VARIANT``; each contract column then
takes the top-level key of its name. The rules:

* an absent key takes the column default (or null); a JSON null stays null;
* a present, non-null value that does not convert to the column type is a ``type:`` failure;
* numbers may come as text in plain digits (``-12.50``, not ``1e3``, ``1,200`` or with blanks), and
  are rounded half up to the column's decimals, as a cast does: 1.5 is 2 in a whole-number column;
* a required column left null (and not already a type failure) is a ``required:`` failure;
* a string longer than its limit is a ``length:`` failure;
* text that is not a JSON object is ``malformed`` and gets no other reason.

All of it is column expressions over one projection, so typing runs inside whole-stage code
generation with no Python on the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .contracts import ColumnSpec, EntityContract

PAYLOAD = "_payload"
REASONS = "reasons"
# Accepted text forms: 'yyyy-MM-dd HH:mm:ss' with up to six fraction digits, and 'yyyy-MM-dd'.
TIMESTAMP_TEXT = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}(\.\d{1,6})?$"
# Zoned times are ISO 8601 text with date, time and an offset or Z.
ZONED_TEXT = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d{1,6})?(Z|[+-]\d{2}:?\d{2})$"
# Numbers as text.
NUMBER_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
DATE_TEXT = r"^\d{4}-\d{2}-\d{2}$"
_WKT_POINT = r"^\s*POINT\s*\(\s*(-?[0-9]+(?:\.[0-9]+)?)\s+(-?[0-9]+(?:\.[0-9]+)?)\s*\)\s*$"


def with_payload(raw: DataFrame) -> DataFrame:
    """Adds ``_payload``: the parsed record when ``raw_data`` is a JSON object, else null.

    The parser stops after the first value, so text behind an object would go unseen. Inside a
    list and inside another object such text breaks the syntax or shows as a second member.
    """
    text = F.col("raw_data")
    listed = F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))
    held = F.try_parse_json(F.concat(F.lit('{"r":'), text, F.lit("}")))
    alone = (listed.isNotNull() & held.isNotNull() & F.variant_get(listed, "$[1]", "variant").isNull()
             & text.rlike(r"^\s*\{"))
    return raw.withColumn(PAYLOAD, F.when(alone, F.variant_get(listed, "$[0]", "variant")))


def _path(name: str) -> str:
    return f"$['{name}']"


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def typed_value(spec: ColumnSpec, v: Column) -> Column:
    """The value ``v`` (the column's part of the record) converted to its type, null when it does not convert."""
    if spec.type == "timestamp_ntz":
        text = F.try_variant_get(v, "$", "string")
        return F.when(text.rlike(TIMESTAMP_TEXT), F.try_variant_get(v, "$", "timestamp_ntz"))
    if spec.type == "timestamp":
        text = F.when(_kind(v) == "STRING", F.try_variant_get(v, "$", "string"))
        return F.when(text.rlike(ZONED_TEXT), F.try_variant_get(v, "$", "timestamp"))
    if spec.type == "date":
        text = F.try_variant_get(v, "$", "string")
        return F.when(text.rlike(DATE_TEXT), F.try_variant_get(v, "$", "date"))
    if spec.type == "boolean":
        return F.when(_kind(v) == "BOOLEAN", F.try_variant_get(v, "$", "boolean"))
    if spec.type.startswith("decimal") or spec.type == "bigint":
        plain = (_kind(v) != "STRING") | F.try_variant_get(v, "$", "string").rlike(NUMBER_TEXT)
        return F.when((_kind(v) != "BOOLEAN") & plain, F.try_variant_get(v, "$", spec.type))
    if spec.type == "point":
        coords = F.try_variant_get(v, "$.coordinates", "array<double>")
        geojson = F.when((F.try_variant_get(v, "$.type", "string") == "Point") & (F.size(coords) == 2),
                         F.struct(coords[0].alias("lon"), coords[1].alias("lat")))
        text = F.try_variant_get(v, "$", "string")
        wkt = F.when(text.rlike(_WKT_POINT), F.struct(
            F.regexp_extract(text, _WKT_POINT, 1).cast("double").alias("lon"),
            F.regexp_extract(text, _WKT_POINT, 2).cast("double").alias("lat")))
        return F.when(_kind(v).startswith("OBJECT"), geojson).otherwise(wkt)
    return F.try_variant_get(v, "$", spec.spark_type)


def stage(raw: DataFrame, contract: EntityContract, load_time) -> DataFrame:
    """Type the raw rows of one entity: contract columns, audit columns and ``reasons``.

    ``reasons`` is the sorted list of distinct refusal codes, empty for an accepted row. The
    batch id is copied from the raw row; both audit times are the load's own ``load_time``.
    The raw row's text and times are kept as ``raw_data``, ``_raw_insert_date_time`` and
    ``_raw_update_date_time`` for quarantine and version ordering.

    Three projections: each column's part of the record is looked up once; then converted and
    checked; then the reasons are gathered. Rows that already carry the parsed ``_payload``
    (landed rows) are not parsed again.
    """
    keep = [F.col("_etl_batch_id"), F.col("entity"), F.col("raw_data"),
            F.col("_etl_insert_date_time").alias("_raw_insert_date_time"),
            F.col("_etl_update_date_time").alias("_raw_update_date_time")]
    payload = F.col(PAYLOAD)
    rows = raw if PAYLOAD in raw.columns else with_payload(raw)
    parts = rows.select(
        *keep, payload, *[F.variant_get(payload, _path(c.name), "variant").alias(f"_v{i}")
                          for i, c in enumerate(contract.columns)])
    values, flags = [], []
    for i, spec in enumerate(contract.columns):
        v = F.col(f"_v{i}")
        present = v.isNotNull()
        json_null = F.coalesce(F.is_variant_null(v), F.lit(False))
        typed = typed_value(spec, v)
        default = F.lit(spec.default if spec.has_default else None).cast(spec.spark_type)
        values.append(F.when(present, typed).otherwise(default).alias(spec.name))
        flags.append((present & ~json_null & typed.isNull()).alias(f"_t{i}"))
    typed_rows = parts.select(*[c for c in parts.columns if not c.startswith("_v")], *values, *flags)
    checks = []
    for i, spec in enumerate(contract.columns):
        type_fail = F.col(f"_t{i}")
        checks.append(F.when(type_fail, F.lit(f"type:{spec.name}")))
        if spec.required:
            checks.append(F.when(F.col(spec.name).isNull() & ~type_fail, F.lit(f"required:{spec.name}")))
        if spec.max_length is not None:
            checks.append(F.when(F.char_length(spec.name) > spec.max_length, F.lit(f"length:{spec.name}")))
    found = F.array_sort(F.array_distinct(F.array_compact(F.array(*checks))))
    reasons = F.when(payload.isNull(), F.array(F.lit("malformed"))).otherwise(found)
    stamp = F.lit(load_time.isoformat(sep=" ")).cast("timestamp_ntz")
    return typed_rows.select(
        *contract.names,
        F.col("_etl_batch_id"), stamp.alias("_etl_insert_date_time"), stamp.alias("_etl_update_date_time"),
        reasons.alias(REASONS), "entity", "raw_data", "_raw_insert_date_time", "_raw_update_date_time")


def accepted(staged: DataFrame, contract: EntityContract) -> DataFrame:
    """Rows with no refusal reason, in contract column order plus the audit columns."""
    return staged.filter(F.size(REASONS) == 0).select(
        *contract.names, "_etl_batch_id", "_etl_insert_date_time", "_etl_update_date_time")


def rejected(staged: DataFrame) -> DataFrame:
    """Refused rows as the raw row plus its reasons."""
    return staged.filter(F.size(REASONS) > 0).select("entity", "_etl_batch_id", "raw_data", REASONS)
