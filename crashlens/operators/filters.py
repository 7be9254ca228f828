"""Filters on label columns read as numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.functions.labels import lenient_int


def keep_level_above(df: DataFrame, label: str, threshold: int, level_name: str = "level") -> DataFrame:
    """Rows whose ``label`` reads as a bare number above ``threshold``, with that number added.

    Labels that are not bare numbers, NULL included, read as NULL and never pass.
    """
    return df.withColumn(level_name, lenient_int(label)).filter(F.col(level_name) > threshold)
