"""CSV export of report tables: header row, no compression, the target folder replaced."""

from __future__ import annotations

from pyspark.sql import DataFrame


def export_csv(df: DataFrame, path: str) -> str:
    """Write ``df`` as uncompressed CSV with a header to ``path``, replacing the folder.

    Dates print as ``yyyy-MM-dd``; doubles print their (already rounded) value; text keeps its
    leading and trailing blanks.
    """
    (df.write.mode("overwrite")
     .option("header", True)
     .option("compression", "none")
     .option("dateFormat", "yyyy-MM-dd")
     .option("ignoreLeadingWhiteSpace", False)
     .option("ignoreTrailingWhiteSpace", False)
     .csv(path))
    return path
