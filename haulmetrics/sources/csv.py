"""Loading CSV files with a header into a typed table, with unparsable lines quarantined."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CORRUPT = "_corrupt_record"


def read_typed_csv(spark: SparkSession, path: str, schema_ddl: str, staging_path: str) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantined)`` rows of the header CSV files under ``path``.

    The header must name the declared columns exactly. A line with the wrong number of fields
    or a value that does not parse to its declared type is kept whole, as text, in
    ``quarantined`` (``line``, ``source_file``, then whatever fields did parse) instead of being
    dropped or nulled. The parse is written once to ``staging_path`` and both results read
    from there, so the files are parsed a single time whatever is asked of the results.
    """
    reader = (spark.read.schema(f"{schema_ddl}, {CORRUPT} string")
              .option("header", True)
              .option("enforceSchema", False)
              .option("mode", "PERMISSIVE")
              .option("columnNameOfCorruptRecord", CORRUPT)
              .option("dateFormat", "yyyy-MM-dd")
              .option("ignoreLeadingWhiteSpace", False)
              .option("ignoreTrailingWhiteSpace", False))
    reader.csv(path).withColumn("source_file", F.input_file_name()).write.mode("overwrite").parquet(staging_path)
    rows = spark.read.parquet(staging_path)
    names = [f.name for f in rows.schema.fields if f.name not in (CORRUPT, "source_file")]
    parsed = rows.filter(F.col(CORRUPT).isNull()).select(*names)
    quarantined = rows.filter(F.col(CORRUPT).isNotNull()).select(F.col(CORRUPT).alias("line"), "source_file", *names)
    return parsed, quarantined


def read_csv(spark: SparkSession, path: str, schema_ddl: str | None = None) -> DataFrame:
    """Header CSV files as a table: with the declared schema when given, else with inferred types.

    Inference reads the data an extra time to guess types; declare the schema for large inputs.
    """
    reader = spark.read.option("header", True)
    reader = reader.schema(schema_ddl) if schema_ddl else reader.option("inferSchema", True)
    return reader.csv(path)
