"""Monthly crash forecasts per county, for staffing.

Three simple forecasts are computed for every county: the mean of all months, the mean of the last six,
and the mean of all months scaled by how busy that calendar month usually is in all counties together.
Which one is used is decided by how well each would have forecast the last months before the
forecast starts, so nothing that is forecast, or later, takes part.

Everything after the first count is one row per county and month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.times import utc_month_start
from crashlens.plans.common import store, tables
from crashlens.plans.crashes import current_crashes

AHEAD = 3
RECENT = 6
METHODS = ["mean", "recent", "seasonal"]


def month_number(day) -> Column:
    """Months since year 0."""
    return F.year(day) * 12 + F.month(day) - 1


def month_start(number) -> Column:
    return F.make_date((F.col(number) / 12).cast("int"), F.col(number) % 12 + 1, F.lit(1))


def monthly_counts(current: DataFrame) -> DataFrame:
    """(CNTY_NAME, m, crashes): crashes per county and month number, without the months that had none."""
    rows = current.filter(F.col("CRASH_TS").isNotNull() & F.col("CNTY_NAME").isNotNull())
    return rows.groupBy("CNTY_NAME", month_number(utc_month_start("CRASH_TS")).alias("m")).agg(F.count(F.lit(1)).alias("crashes"))


def all_methods(counts: DataFrame, earliest: int, start: int) -> DataFrame:
    """Each method's forecast of the ``AHEAD`` months from ``start`` on, from the months before it."""
    months, past = max(start - earliest, 1), counts.filter(F.col("m") < start)
    levels = past.groupBy("CNTY_NAME").agg(
        (F.sum("crashes") / months).alias("mean"),
        (F.coalesce(F.sum(F.when(F.col("m") >= start - RECENT, F.col("crashes"))), F.lit(0)) / min(months, RECENT)).alias("recent"))
    overall = past.agg(F.sum("crashes")).first()[0] or 0
    # How often each calendar month lies in the past; months not seen yet count as usual ones.
    times = {(start + i) % 12: len(range(start + i - 12, earliest - 1, -12)) for i in range(AHEAD)}
    busy = {r.c: r.n for r in past.groupBy((F.col("m") % 12).alias("c")).agg(F.sum("crashes").alias("n")).collect()}
    share = [busy.get((start + i) % 12, 0) / times[(start + i) % 12] * months / overall
             if overall and times[(start + i) % 12] else 1.0 for i in range(AHEAD)]
    ahead = F.explode(F.array(*(F.struct(F.lit(start + i).alias("m"), F.lit(float(s)).alias("share")) for i, s in enumerate(share)))).alias("t")
    return counts.select("CNTY_NAME").distinct().join(levels, "CNTY_NAME", "left").fillna(0.0).select("*", ahead) \
        .select("CNTY_NAME", "t.m", "mean", "recent", (F.col("mean") * F.col("t.share")).alias("seasonal"))


def with_actual(forecasts: DataFrame, counts: DataFrame) -> DataFrame:
    return forecasts.join(counts, ["CNTY_NAME", "m"], "left").withColumn("crashes", F.coalesce("crashes", F.lit(0)).cast("bigint"))


def county_forecast(counts: DataFrame, earliest: int, start: int) -> DataFrame:
    """(CNTY_NAME, m, forecast) for the ``AHEAD`` months from ``start`` on, by the method that did best just before."""
    best, trials = "mean", range(max(earliest + RECENT, start - 2 * AHEAD), start - AHEAD + 1)
    errors = {m: 0.0 for m in METHODS}
    for trial in trials:
        row = with_actual(all_methods(counts.filter(F.col("m") < start), earliest, trial), counts.filter(F.col("m") < start)) \
            .agg(*(F.sum(F.abs(F.col(m) - F.col("crashes"))).alias(m) for m in METHODS)).first()
        errors = {m: errors[m] + (row[m] or 0.0) for m in METHODS}
    best = min(METHODS, key=lambda m: (errors[m], METHODS.index(m)))
    return all_methods(counts, earliest, start).select("CNTY_NAME", "m", F.col(best).alias("forecast"))


def county_crash_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the last three months from those before them; store a forecast of the three to come."""
    current = current_crashes(tables(spark, data_dir).crashes.select("CRASH_ID", "RPT_VERSION", "CRASH_TS", "CNTY_NAME"))
    counts = spark.read.parquet(store(spark, "county_month_counts", monthly_counts(current)))
    earliest, latest = counts.agg(F.min("m"), F.max("m")).first()
    if latest is None:
        return spark.createDataFrame([], "CNTY_NAME string, month date, crashes bigint, forecast double")
    store(spark, "county_crash_forecast", county_forecast(counts, earliest, latest + 1).select("CNTY_NAME", month_start("m").alias("month"), "forecast"))
    tested = with_actual(county_forecast(counts, earliest, latest - AHEAD + 1), counts)
    return tested.select("CNTY_NAME", month_start("m").alias("month"), "crashes", "forecast")
