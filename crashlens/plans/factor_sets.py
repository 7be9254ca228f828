"""Combinations of factors and conditions that recur in severe crashes (frequent item sets)."""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import clean_label
from crashlens.plans.common import store, tables
from crashlens.plans.crashes import FATAL, SERIOUS, current_crashes

CONDITIONS = {"light": "LIGHT_COND_ID", "weather": "WTHR_COND_ID", "surface": "SURF_COND_ID"}
NO_FACTOR = ["", "NONE", "NA", "UNKNOWN"]


def crash_factors(current: DataFrame, conditions: DataFrame, units: DataFrame) -> DataFrame:
    """(severe, factors, crashes): crashes with exactly the same factors, counted once."""
    listed = F.explode(F.array("CONTRIB_FACTR_1_ID", "CONTRIB_FACTR_2_ID"))
    found = units.select("CRASH_ID", F.lit("factor").alias("kind"), listed.alias("label"))
    latest = conditions.join(current.select("CRASH_ID", "RPT_VERSION"), ["CRASH_ID", "RPT_VERSION"])
    pairs = F.explode(F.array(*(F.struct(F.lit(kind).alias("kind"), F.col(c).alias("label")) for kind, c in CONDITIONS.items()))).alias("p")
    found = found.union(latest.select("CRASH_ID", pairs).select("CRASH_ID", "p.*"))
    items = found.select("CRASH_ID", "kind", clean_label("label").alias("label")).filter(~F.col("label").isin(NO_FACTOR)) \
        .groupBy("CRASH_ID").agg(F.array_sort(F.collect_set(F.concat("kind", F.lit("="), "label"))).alias("factors"))
    severe = F.coalesce(F.col("CRASH_SEV_ID").isin(FATAL, SERIOUS), F.lit(False)).alias("severe")
    return current.select("CRASH_ID", severe).join(items, "CRASH_ID", "left") \
        .groupBy("severe", F.coalesce("factors", F.array().cast("array<string>")).alias("factors")).agg(F.count(F.lit(1)).alias("crashes"))


def severe_factor_sets(counted: DataFrame, least: int = 20, least_share: float = 0.01) -> DataFrame:
    """Sets of two or more factors found together in ``least`` severe crashes and ``least_share`` of them.

    ``lift`` is how much more often crashes with the whole set are severe than crashes as a whole.
    """
    severe, every = counted.agg(F.coalesce(F.sum(F.when(F.col("severe"), F.col("crashes"))), F.lit(0)), F.coalesce(F.sum("crashes"), F.lit(0))).first()
    schema = "factors string, severe_crashes bigint, crashes bigint, lift double"
    if severe < least:
        return counted.sparkSession.createDataFrame([], schema)
    baskets = counted.filter("severe AND size(factors) > 1").select("factors", F.explode(F.expr("sequence(1, crashes)"))).select("factors")
    n = baskets.count()
    if not n:
        return counted.sparkSession.createDataFrame([], schema)
    needed = max(least, least_share * severe)
    # Slightly below the bound, against rounding; the exact one follows.
    found = FPGrowth(itemsCol="factors", minSupport=min(1.0, (needed - 0.5) / n)).fit(baskets).freqItemsets
    sets = found.filter((F.size("items") > 1) & (F.col("freq") >= needed)).select(F.array_sort("items").alias("items"))
    # A set is compared only with combinations that hold its first factor.
    held = counted.select("severe", "crashes", "factors", F.explode("factors").alias("first"))
    counts = sets.withColumn("first", F.col("items")[0]).join(held, "first").filter(F.size(F.array_except("items", "factors")) == 0) \
        .groupBy("items").agg(F.sum(F.when(F.col("severe"), F.col("crashes"))).alias("severe_crashes"), F.sum("crashes").alias("crashes"))
    lift = F.col("severe_crashes") / F.col("crashes") / F.lit(severe / every)
    return counts.select(F.array_join("items", " + ").alias("factors"), "severe_crashes", "crashes", lift.alias("lift"))


def severe_crash_factor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combinations of driver factors, light, weather and surface that recur in severe crashes."""
    t = tables(spark, data_dir)
    current = current_crashes(t.crashes.select("CRASH_ID", "RPT_VERSION", "CRASH_SEV_ID"))
    counted = crash_factors(current, t.table("crash_conditions").distinct(), t.units)
    return severe_factor_sets(spark.read.parquet(store(spark, "crash_factors", counted)))
