"""Dimension tables with repeated rows."""

from __future__ import annotations

from pyspark.sql import DataFrame


def unique_by(dim: DataFrame, *keys: str) -> DataFrame:
    """One row per key of a dimension whose repeated keys are exact copies."""
    return dim.dropDuplicates(list(keys))
