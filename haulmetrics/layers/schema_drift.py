"""The keys that raw records really have, beside the columns their curated tables declare."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .contracts import CONTRACTS
from .staging import PAYLOAD, with_payload


def value_kind(value):
    """``array``, ``boolean``, ``number``, ``object`` or ``string``; null for a JSON null."""
    kind = F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0)
    return (F.when(kind == "VOID", F.lit(None)).when(kind.isin("ARRAY", "BOOLEAN", "OBJECT", "STRING"), F.lower(kind))
            .otherwise("number"))


def schema_drift(raw_payloads: DataFrame) -> DataFrame:
    """One row per entity and key, for keys found in records and for columns of the curated table.

    ``declared`` tells a curated column, ``records`` counts the entity's records, ``present``
    those with the key, ``nulls`` those where it is a JSON null, and ``kinds`` lists the kinds of
    its other values. Text that isn't a JSON object is no record. Each record's keys become
    rows through a table function, and are counted before anything is shuffled.
    """
    spark = raw_payloads.sparkSession
    records = with_payload(raw_payloads).where(F.col(PAYLOAD).isNotNull()).select("entity", PAYLOAD)
    totals = records.groupBy("entity").agg(F.count(F.lit(1)).alias("records"))
    kind = value_kind(F.col("value"))
    found = (records.lateralJoin(spark.tvf.variant_explode(F.col(PAYLOAD).outer())).groupBy("entity", "key")
             .agg(F.count(F.lit(1)).alias("present"), F.count_if(kind.isNull()).alias("nulls"),
                  F.array_sort(F.collect_set(kind)).alias("kinds")))
    declared = spark.createDataFrame([(c.entity, name, True) for c in CONTRACTS.values() for name in c.names],
                                     "entity string, key string, declared boolean")
    return (found.join(declared, ["entity", "key"], "full").join(totals, "entity").select(
        "entity", "key", F.coalesce("declared", F.lit(False)).alias("declared"), "records",
        F.coalesce("present", F.lit(0)).cast("long").alias("present"), F.coalesce("nulls", F.lit(0)).cast("long").alias("nulls"),
        F.coalesce("kinds", F.array().cast("array<string>")).alias("kinds")))
