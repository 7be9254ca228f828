"""Latest version per key, for feeds that send amendments of earlier records.

The latest row of each key is found with one aggregate over
``max(struct(version, row))``.  Spark runs it sort-based (a struct buffer is
not hash-aggregatable) but with map-side partial aggregation, so each
partition sends at most one row per key to the shuffle: a key with many
versions, or a partition full of one hot key, is never gathered in one task
as a window over the key would be, and the sorts spill to disk as needed.
Rows equal in (key, version) must be identical, which makes the choice among
them immaterial.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_version(df: DataFrame, key: str = "CRASH_ID", version: str = "RPT_VERSION") -> DataFrame:
    """One row per ``key``: the row with the highest ``version``, columns unchanged."""
    others = [c for c in df.columns if c not in (key, version)]
    best = df.groupBy(key).agg(F.max(F.struct(F.col(version).alias("__v"),
                                              *[F.col(c) for c in others])).alias("__r"))
    return best.select(key, F.col("__r.__v").alias(version), *[F.col(f"__r.{c}").alias(c) for c in others]) \
        .select(*df.columns)


def merge_latest(current: DataFrame, batch: DataFrame, key: str = "CRASH_ID",
                 version: str = "RPT_VERSION") -> DataFrame:
    """Merge a batch into a current table: per key the higher version wins.

    Merging the same batch again, or any subset of rows already merged, leaves
    the result unchanged, and arrival order does not matter.
    """
    return latest_version(current.unionByName(batch.select(*current.columns)), key, version)
