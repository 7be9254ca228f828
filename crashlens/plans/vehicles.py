"""Vehicles across crashes: numbers that were mistyped or cut short, and the time to the next crash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.labels import clean_vin, valid_vin
from crashlens.plans.common import store, tables
from crashlens.plans.crashes import current_crashes

SHORTEST, LONGEST = 11, 17


def _swapped(a: str, b: str) -> Column:
    """Whether swapping two neighbouring characters of ``a`` gives ``b``."""
    part = lambda start, length: F.substring(F.col(a), start, length)
    return F.exists(F.sequence(F.lit(1), F.length(a) - 1), lambda i: F.concat(
        part(F.lit(1), i - 1), part(i + 1, F.lit(1)), part(i, F.lit(1)), part(i + 2, F.lit(LONGEST))) == F.col(b))


def near_pairs(vins: DataFrame) -> DataFrame:
    """(vin_a, vin_b, kind) for all different ``vin`` texts one typing error apart, or of which one begins the other.

    Texts one error apart are equal after leaving out at most one character of each.  So each
    text is listed under itself and under every text with one character less, and only texts
    listed together are compared: at most a few hundred per entry, as there are no more.
    """
    shorter = F.transform(F.sequence(F.lit(1), F.length("vin")), lambda i: F.concat(
        F.substring(F.col("vin"), F.lit(1), i - 1), F.substring(F.col("vin"), i + 1, F.lit(LONGEST))))
    listed = vins.select("vin", F.explode(F.array_distinct(F.array_append(shorter, F.col("vin")))).alias("entry"))
    together = listed.select("entry", F.col("vin").alias("vin_a")).join(listed.select("entry", F.col("vin").alias("vin_b")).hint("merge"), "entry") \
        .filter("vin_a < vin_b").select("vin_a", "vin_b").distinct()
    edits = F.levenshtein("vin_a", "vin_b")
    typo = together.filter(~F.col("vin_b").startswith(F.col("vin_a"))
                           & ((edits == 1) | ((edits == 2) & (F.length("vin_a") == F.length("vin_b")) & _swapped("vin_a", "vin_b"))))
    beginnings = F.transform(F.sequence(F.lit(SHORTEST), F.length("vin") - 1), lambda n: F.substring(F.col("vin"), F.lit(1), n))
    cut = vins.filter(F.length("vin") > SHORTEST).select(F.col("vin").alias("vin_b"), F.explode(beginnings).alias("vin_a")) \
        .join(vins.select(F.col("vin").alias("vin_a")).hint("merge"), "vin_a")
    return typo.select("vin_a", "vin_b", F.lit("typo").alias("kind")).union(cut.select("vin_a", "vin_b", F.lit("cut").alias("kind")))


def vin_misspelling_links(units: DataFrame) -> DataFrame:
    """Pairs of vehicle numbers that probably mean one vehicle, with the crashes that either occurs in.

    ``ambiguous`` pairs have a number that is near others too.
    """
    seen = units.select(clean_vin("VIN").alias("vin"), "CRASH_ID") \
        .filter(F.col("vin").rlike(rf"^[A-Z0-9]{{{SHORTEST},{LONGEST}}}\z") & ~F.col("vin").rlike(r"^(.)\1*$")).distinct()
    # Stored, as they are read three times.
    pairs = units.sparkSession.read.parquet(store(units.sparkSession, "near_vins", near_pairs(seen.select("vin").distinct())))
    sides = pairs.select("vin_a", "vin_b", F.explode(F.array("vin_a", "vin_b")).alias("vin"))
    partners = sides.groupBy("vin").agg(F.count(F.lit(1)).alias("partners"))
    return sides.join(partners.hint("merge"), "vin").join(seen.hint("merge"), "vin").groupBy("vin_a", "vin_b").agg(
        F.countDistinct("CRASH_ID").alias("crash_count"), (F.max("partners") > 1).alias("ambiguous")) \
        .join(pairs.hint("merge"), ["vin_a", "vin_b"]).select("vin_a", "vin_b", "kind", "crash_count", "ambiguous")


def next_crash_survival(units: DataFrame, current: DataFrame) -> DataFrame:
    """The share of vehicles without another crash, by full days since their first.

    Vehicles that have not crashed again count as at risk for as long as they have been
    watched, up to the latest crash of all (the Kaplan-Meier estimate).
    """
    timed = current.filter(F.col("CRASH_TS").isNotNull()).select("CRASH_ID", F.unix_micros("CRASH_TS").alias("at"))
    seen = units.select(clean_vin("VIN").alias("vin"), "CRASH_ID").filter(valid_vin("vin")).distinct().join(timed, "CRASH_ID")
    place = F.row_number().over(Window.partitionBy("vin").orderBy("at"))
    first = seen.withColumn("place", place).filter("place <= 2").groupBy("vin").agg(
        F.min("at").alias("first"), F.max(F.when(F.col("place") == 2, F.col("at"))).alias("next"))
    end = F.coalesce("next", timed.agg(F.max("at")).scalar())
    waits = first.select(F.floor((end - F.col("first")) / 86_400_000_000).alias("days"), F.col("next").isNotNull().cast("long").alias("crashed")) \
        .groupBy("days").agg(F.count(F.lit(1)).alias("waits"), F.sum("crashed").alias("next_crashes"))
    # One row for each length in days from here on.
    at_risk = F.sum("waits").over(Window.orderBy(F.desc("days")))
    ended = waits.withColumn("at_risk", at_risk).filter("next_crashes > 0")
    survival = F.product(1 - F.col("next_crashes") / F.col("at_risk")).over(Window.orderBy("days").rowsBetween(Window.unboundedPreceding, 0))
    return ended.select("days", "at_risk", "next_crashes", survival.alias("survival"))


# ---------------------------------------------------------------- jobs

def vin_misspelling_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicle numbers that were mistyped or cut short, linked to the ones they probably stand for."""
    return vin_misspelling_links(tables(spark, data_dir).units)


def vehicle_next_crash_survival_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long vehicles go without another crash after their first."""
    t = tables(spark, data_dir)
    return next_crash_survival(t.units, current_crashes(t.crashes.select("CRASH_ID", "RPT_VERSION", "CRASH_TS")))
