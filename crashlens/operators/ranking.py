"""Top-k groups, rank slices, per-group winners and top-k filters.

Ties are never left to chance: every ordering is by the measure descending
(NULL last) and then by the group keys ascending (NULL last), so results do
not depend on row order or partitioning.

Scale notes: counts and sums are hash aggregates with map-side partial
aggregation, so a hot key costs one row per partition before the shuffle.
Top-k is planned as ``TakeOrderedAndProject`` (a per-partition top-k, then a
merge of at most k rows per partition), never a full sort.  Per-group winners
use a ``min(struct)`` aggregate over the already-counted (group, value) rows
instead of a window; it is sort-based with map-side partial aggregation, so no
group is ever gathered whole in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def _order(measure: str, keys: list[str]) -> list[Column]:
    return [F.col(measure).desc_nulls_last()] + [F.col(k).asc_nulls_last() for k in keys]


def count_groups(df: DataFrame, keys, name: str = "row_count") -> DataFrame:
    """Rows per group; NULL is a group of its own; repeats count each time."""
    keys = _as_list(keys)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def top_by(df: DataFrame, measure: str, keys, k: int) -> DataFrame:
    """The k rows of an aggregated frame with the largest ``measure`` (ties by keys)."""
    return df.orderBy(*_order(measure, _as_list(keys))).limit(k)


def top_groups(df: DataFrame, keys, k: int, name: str = "row_count") -> DataFrame:
    """The k groups with the most rows, ties by key ascending with NULL last."""
    keys = _as_list(keys)
    return top_by(count_groups(df, keys, name), name, keys, k)


def sort_groups(df: DataFrame, measure: str, keys) -> DataFrame:
    """All groups, measure descending (NULL last), ties by keys ascending (NULL last)."""
    return df.orderBy(*_order(measure, _as_list(keys)))


def rank_slice(df: DataFrame, keys, measure: Column, first: int, last: int,
               name: str = "total", rank_name: str = "rank") -> DataFrame:
    """Groups ranked ``first`` to ``last`` (inclusive) by the sum of ``measure``.

    The sum skips NULL terms and is NULL when all terms are NULL; NULL sums rank
    last.  Ranks start at 1, with no gaps and no shared ranks.  Only the top
    ``last`` groups are ever ranked, so the final window sees at most ``last`` rows.
    """
    keys = _as_list(keys)
    sums = df.groupBy(*keys).agg(F.sum(measure).alias(name))
    top = top_by(sums, name, keys, last)
    ranked = top.withColumn(rank_name, F.row_number().over(Window.orderBy(*_order(name, keys))))
    return ranked.filter(F.col(rank_name) >= first)


def top_per_group(df: DataFrame, group, value: str, n: int = 1, count_name: str | None = None,
                  drop_null_values: bool = True, rank_name: str | None = None) -> DataFrame:
    """The ``n`` most frequent values of ``value`` within each group.

    Counts rows per (group, value); ties go to the smaller value.  For n = 1
    the winner is a ``min(struct(-count, value))`` hash aggregate.  For larger n
    a ranked window is used, which Spark limits per group before sorting.
    ``rank_name`` adds each value's rank (1 for the most frequent).
    """
    group = _as_list(group)
    rows = df.filter(F.col(value).isNotNull()) if drop_null_values else df
    counts = rows.groupBy(*group, value).agg(F.count(F.lit(1)).alias("__n"))
    if n == 1:
        best = counts.groupBy(*group).agg(
            F.min(F.struct((-F.col("__n")).alias("neg"), F.col(value).isNull().alias("null_last"),
                           F.col(value).alias("v"))).alias("__best"))
        out = best.select(*group, F.col("__best.v").alias(value),
                          (-F.col("__best.neg")).alias("__n"), F.lit(1).alias("__r"))
    else:
        w = Window.partitionBy(*group).orderBy(F.col("__n").desc(), F.col(value).asc_nulls_last())
        out = counts.withColumn("__r", F.row_number().over(w)).filter(F.col("__r") <= n)
    out = out.withColumnRenamed("__r", rank_name) if rank_name else out.drop("__r")
    if count_name:
        return out.withColumnRenamed("__n", count_name)
    return out.drop("__n")


def most_frequent_values(df: DataFrame, column: str, k: int) -> DataFrame:
    """The k most frequent non-NULL values of ``column``, ties ascending (one column)."""
    counts = df.filter(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("__n"))
    return top_by(counts, "__n", [column], k).select(column)


def keep_most_frequent(df: DataFrame, column: str, k: int, ranked_from: DataFrame | None = None,
                       values: DataFrame | None = None) -> DataFrame:
    """Rows of ``df`` whose ``column`` is among the k most frequent values.

    Frequencies come from ``ranked_from`` (``df`` itself by default); NULL never
    qualifies.  The value list has at most k rows, so it is broadcast into a
    left-semi join: a bounded broadcast, with no list brought to the driver.
    """
    if values is None:
        values = most_frequent_values(ranked_from if ranked_from is not None else df, column, k)
    return df.join(F.broadcast(values), column, "left_semi").select(*df.columns)
