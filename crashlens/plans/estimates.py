"""Approximate aggregates and repeatable samples of the vehicle and person tables.

Distinct crash counts use mergeable HyperLogLog sketches (Spark's built-in
DataSketches HLL), so per-group sketches can also be stored and unioned
across days or partitions.  Quantiles use Spark's Greenwald-Khanna
``percentile_approx`` with a rank error well under one percent.  Heavy
hitters are counted exactly: the per-make counts are a hash aggregate whose
map-side partial aggregation already reduces every partition to one row per
make, which is cheaper than a sketch when makes number in the thousands.
Samples are Bernoulli draws keyed by a seeded hash of each row, so they are
repeatable whatever the partitioning and never need a per-stratum sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.common import tables

# log2 of the number of HLL buckets; 12 gives about 1.6% relative error with
# 4 KB per group and partition.
HLL_LG_K = 12
# percentile_approx accuracy; the rank error is at most 1 / accuracy.
QUANTILE_ACCURACY = 10_000


def distinct_crash_sketches(units: DataFrame, group: str = "VEH_MAKE_ID") -> DataFrame:
    """One mergeable HLL sketch of CRASH_ID per group."""
    return units.groupBy(group).agg(F.hll_sketch_agg("CRASH_ID", HLL_LG_K).alias("crash_sketch"))


def approx_distinct_crashes_by_make(units: DataFrame) -> DataFrame:
    """Estimated distinct crashes per make (at least 1)."""
    sketches = distinct_crash_sketches(units)
    est = F.greatest(F.hll_sketch_estimate("crash_sketch"), F.lit(1)).cast("bigint")
    return sketches.select("VEH_MAKE_ID", est.alias("est_crashes"))


def approx_age_quantiles(person: DataFrame) -> DataFrame:
    """Approximate median and 90th percentile of age per injury severity."""
    q = F.percentile_approx("PRSN_AGE", [0.5, 0.9], QUANTILE_ACCURACY)
    out = person.groupBy("PRSN_INJRY_SEV_ID").agg(q.alias("q"))
    return out.select("PRSN_INJRY_SEV_ID", F.col("q")[0].cast("int").alias("median_age"),
                      F.col("q")[1].cast("int").alias("p90_age"))


def heavy_hitter_makes(units: DataFrame, share: float = 0.01) -> DataFrame:
    """Makes holding at least ``share`` of all units rows, with their row counts."""
    counts = units.filter(F.col("VEH_MAKE_ID").isNotNull()) \
        .groupBy("VEH_MAKE_ID").agg(F.count(F.lit(1)).alias("est_units"))
    total = units.select(F.count(F.lit(1))).scalar()
    return counts.filter(F.col("est_units") >= total * F.lit(share))


def stratified_sample(df: DataFrame, stratum: str, fraction: float, seed: int,
                      columns: list[str] | None = None) -> DataFrame:
    """A repeatable Bernoulli sample of ``fraction`` of the rows in every stratum.

    Each row is kept when a seeded 64-bit hash of its content falls in the
    lowest ``fraction`` of the hash range, so the same seed and input give the
    same sample however the data is partitioned, and every stratum (NULL
    included) is sampled at the same rate without grouping it.
    """
    cols = columns or df.columns
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in df.columns])
    unit = (F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53))
    return df.filter(unit < fraction).select(*cols)


# ---------------------------------------------------------------- jobs

def approx_distinct_crashes_by_make_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct crashes per make."""
    return approx_distinct_crashes_by_make(tables(spark, data_dir).units)


def approx_age_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate age quantiles per injury severity."""
    return approx_age_quantiles(tables(spark, data_dir).primary_person)


def approx_top_makes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Makes with at least one percent of units rows."""
    return heavy_hitter_makes(tables(spark, data_dir).units)


def stratified_unit_sample_job(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """A repeatable one-percent sample of vehicles from every body style."""
    units = tables(spark, data_dir).units
    return stratified_sample(units, "VEH_BODY_STYL_ID", 0.01, seed,
                             ["CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID"])
