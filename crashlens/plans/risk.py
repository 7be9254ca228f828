"""Reports for prevention work: where crashes rise, in which conditions they kill, who reoffends, what breaks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.labels import clean_label
from crashlens.functions.times import utc_month_start
from crashlens.plans.common import tables
from crashlens.plans.crashes import FATAL, SERIOUS, current_crashes
from crashlens.plans.outcomes import PERSON_KEY, charge_category

MICROS_PER_DAY = 86_400_000_000


def county_hotspot_trend(current: DataFrame) -> DataFrame:
    """Crashes per county and month beside the month before, with a flag for changes beyond chance.

    Every county has all months after the first one up to the last.  Crash counts are taken as
    Poisson, so a change is significant if it exceeds 1.96 times the root of both counts' sum.
    """
    per_month = current.filter(F.col("CRASH_TS").isNotNull()) \
        .groupBy("CNTY_NAME", utc_month_start("CRASH_TS").alias("month")).agg(F.count(F.lit(1)).alias("n"))
    first, last = per_month.agg(F.min("month")).scalar(), per_month.agg(F.max("month")).scalar()
    none = F.lit(0).cast("bigint")
    # Each count stands for its own month and, as the previous one, for the next.
    seen = F.array(F.struct("month", F.col("n").alias("now"), none.alias("before")),
                   F.struct(F.add_months("month", 1).alias("month"), none.alias("now"), F.col("n").alias("before")))
    calendar = per_month.select("CNTY_NAME").distinct() \
        .select("CNTY_NAME", F.explode(F.sequence(first, last, F.expr("INTERVAL 1 MONTH"))).alias("month"), none.alias("now"), none.alias("before"))
    rows = per_month.select("CNTY_NAME", F.explode(seen).alias("s")).select("CNTY_NAME", "s.*").unionByName(calendar)
    out = rows.groupBy("CNTY_NAME", "month").agg(F.sum("now").alias("crashes"), F.sum("before").alias("previous_crashes")) \
        .filter((F.col("month") > first) & (F.col("month") <= last)) \
        .withColumn("change", F.col("crashes") - F.col("previous_crashes"))
    # 1.96 squared is 2401 / 625.
    return out.withColumn("significant", 625 * F.col("change") * F.col("change") > 2401 * (F.col("crashes") + F.col("previous_crashes")))


def fatal_crash_rate_by_light_and_weather(current: DataFrame, conditions: DataFrame) -> DataFrame:
    """Crashes with the share of fatal and serious ones per light and weather of the latest report."""
    key = ["CRASH_ID", "RPT_VERSION"]
    known = conditions.select(*key, clean_label("LIGHT_COND_ID").alias("light"), clean_label("WTHR_COND_ID").alias("weather")).dropDuplicates(key)
    out = current.join(known, key, "left").groupBy("light", "weather").agg(
        F.count(F.lit(1)).alias("crashes"), F.count_if(F.col("CRASH_SEV_ID") == FATAL).alias("fatal_crashes"),
        F.count_if(F.col("CRASH_SEV_ID") == SERIOUS).alias("serious_crashes"))
    return out.withColumns({"fatal_rate": F.col("fatal_crashes") / F.col("crashes"), "serious_rate": F.col("serious_crashes") / F.col("crashes")})


def identified_drivers(licences: DataFrame) -> DataFrame:
    """People with a valid licence number, trimmed and in upper case; one number is one driver."""
    return licences.select(*PERSON_KEY, clean_label("DRVR_LIC_NBR").alias("DRVR_LIC_NBR")).distinct() \
        .filter(F.col("DRVR_LIC_NBR").rlike(r"^[A-Z][0-9]{11}\z") & ~F.col("DRVR_LIC_NBR").endswith("0" * 11))


def repeat_offender_drivers(charges: DataFrame, licences: DataFrame, min_crashes: int = 2) -> DataFrame:
    """Drivers, by valid licence number, charged in ``min_crashes`` crashes or more, with their charges' categories."""
    drivers = identified_drivers(licences)
    rows = charges.distinct().withColumn("category", charge_category(F.col("CHARGE"))).join(drivers, PERSON_KEY)
    return rows.groupBy("DRVR_LIC_NBR").agg(
        F.countDistinct("CRASH_ID").alias("crash_count"), F.count(F.lit(1)).alias("charge_count"),
        F.array_join(F.array_sort(F.collect_set("category")), ",").alias("categories")).filter(F.col("crash_count") >= min_crashes)


def driver_history_at_crash(licences: DataFrame, current: DataFrame, charges: DataFrame, days: int = 365) -> DataFrame:
    """Each driver's record at the moment of each of their crashes, from earlier crashes alone.

    ``prior_crashes`` and ``prior_charges`` look back ``days`` periods of 24 hours; ``days_since_last`` counts
    the full ones since the last earlier crash, however long ago.  Crashes at the same moment are not earlier
    than each other, and crashes without a time take no part.
    """
    charged = charges.repartition(*PERSON_KEY).distinct().groupBy(*PERSON_KEY).agg(F.count(F.lit(1)).alias("charged"))
    timed = current.filter(F.col("CRASH_TS").isNotNull()).select("CRASH_ID", "CRASH_TS", F.unix_micros("CRASH_TS").alias("at"))
    crashes = identified_drivers(licences.repartition(*PERSON_KEY)).join(charged, PERSON_KEY, "left").groupBy("DRVR_LIC_NBR", "CRASH_ID") \
        .agg(F.coalesce(F.sum("charged"), F.lit(0)).alias("charged")).join(timed, "CRASH_ID")
    by_time = Window.partitionBy("DRVR_LIC_NBR").orderBy("at")
    recent, earlier = by_time.rangeBetween(-days * MICROS_PER_DAY, -1), by_time.rangeBetween(Window.unboundedPreceding, -1)
    return crashes.select(
        "DRVR_LIC_NBR", "CRASH_ID", "CRASH_TS", F.count(F.lit(1)).over(recent).alias("prior_crashes"),
        F.coalesce(F.sum("charged").over(recent), F.lit(0)).alias("prior_charges"),
        F.floor((F.col("at") - F.max("at").over(earlier)) / MICROS_PER_DAY).alias("days_since_last"))


def unit_damage_cost_bands(damages: DataFrame) -> DataFrame:
    """Damaged property by item, with its number of cases per length in feet, a stand-in for repair cost.

    'Fence 40 ft' is the item FENCE of 40 feet: the item ends before the first digit, comma or ' AT '.
    """
    rows = damages.select("CRASH_ID", "DAMAGED_PROPERTY").distinct().select("CRASH_ID", clean_label("DAMAGED_PROPERTY").alias("text")) \
        .filter(~F.col("text").isin("", "NONE"))
    feet = F.regexp_extract("text", r"(?:^| )([0-9]{1,9}) +FT\z", 1).try_cast("int")
    sized = rows.select("CRASH_ID", F.trim(F.regexp_extract("text", r"(?s)^(.*?)(?:[0-9,]| AT |\z)", 1)).alias("item"), feet.alias("feet"))
    return sized.groupBy("item").agg(
        F.count(F.lit(1)).alias("damages"), F.countDistinct("CRASH_ID").alias("crashes"), F.count_if(F.col("feet").isNull()).alias("unsized"),
        F.count_if(F.col("feet") < 50).alias("under_50_ft"), F.count_if(F.col("feet").between(50, 99)).alias("from_50_to_99_ft"),
        F.count_if(F.col("feet") >= 100).alias("from_100_ft"))


# ---------------------------------------------------------------- jobs

def county_hotspot_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-over-month change of crashes per county."""
    return county_hotspot_trend(current_crashes(tables(spark, data_dir).crashes.select("CRASH_ID", "RPT_VERSION", "CRASH_TS", "CNTY_NAME")))


def fatal_crash_rate_by_light_and_weather_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fatal and serious crash rates per light and weather."""
    t = tables(spark, data_dir)
    return fatal_crash_rate_by_light_and_weather(current_crashes(t.crashes.select("CRASH_ID", "RPT_VERSION", "CRASH_SEV_ID")), t["crash_conditions"])


def repeat_offender_drivers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drivers charged in more than one crash."""
    t = tables(spark, data_dir)
    return repeat_offender_drivers(t["charges"], t["driver_licences"])


def driver_history_at_crash_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The record each driver already had at the moment of each crash."""
    t = tables(spark, data_dir)
    return driver_history_at_crash(t["driver_licences"], current_crashes(t.crashes.select("CRASH_ID", "RPT_VERSION", "CRASH_TS")), t["charges"])


def unit_damage_cost_bands_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damaged property by item and length."""
    return unit_damage_cost_bands(tables(spark, data_dir)["damages"])
