"""How many crashes a recent month will have once its late reports are in.

Earlier months show how fast reports come in: for each delay, by which factor the number of known
crashes grew in the month after it (the chain-ladder method).  A recent month's count is raised by all
the factors still ahead of it.  The factors use only what was known at the cut-off.

The feed is reduced to one count per crash month and delay; all else works on those counts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.functions.times import utc_month_start
from crashlens.plans.common import store, tables
from crashlens.plans.forecast import month_number

CUT_OFF = dt.date(2025, 1, 1)


def report_delays(crashes: DataFrame) -> DataFrame:
    """(month, m, delay, n): crashes per month, with its number, and months until their first report, at least 0.

    A crash whose first report has no time is left out.
    """
    first = crashes.groupBy("CRASH_ID").agg(F.min(F.struct("RPT_RECEIVED_TS", "RPT_VERSION", "CRASH_TS")).alias("r")).filter("r.CRASH_TS IS NOT NULL")
    month = utc_month_start(F.col("r.CRASH_TS"))
    delay = month_number(utc_month_start(F.col("r.RPT_RECEIVED_TS"))) - month_number(month)
    return first.select(month.alias("month"), month_number(month).alias("m"), F.greatest(delay, F.lit(0)).alias("delay")) \
        .groupBy("month", "m", "delay").agg(F.count(F.lit(1)).alias("n"))


def growth_ahead(known: DataFrame, end: int) -> DataFrame:
    """(age, growth): by how much a month known for ``age`` months will still grow.

    ``known`` holds the counts reported before month number ``end``.  From one delay to the next, only months
    old enough to show both are compared: a count with delay k takes part from k up to its month's age, and
    adds to the growth from k - 1 to k.
    """
    step = lambda age, base, grown: F.struct(age.alias("age"), base.alias("base"), grown.alias("grown"))
    n, none = F.col("n"), F.lit(0).cast("bigint")
    steps = F.array(step(F.col("delay"), n, none), step(end - 1 - F.col("m"), -n, none), step(F.col("delay") - 1, none, n))
    by_age = known.select(F.explode(steps).alias("s")).groupBy("s.age").agg(F.sum("s.base").alias("base"), F.sum("s.grown").alias("grown"))
    # At most one row per month of history from here on.
    base = F.sum("base").over(Window.orderBy("age"))
    factor = by_age.withColumn("base", base).select("age", F.when(F.col("base") > 0, 1 + F.col("grown") / F.col("base")).otherwise(1.0).alias("factor"))
    return factor.filter("age >= 0").select("age", F.product("factor").over(Window.orderBy(F.desc("age"))).alias("growth"))


def provisional_crash_estimates(delays: DataFrame, cut_off: dt.date) -> DataFrame:
    """Per month before ``cut_off`` (the first day of a month): crashes reported by then, the estimate, and all crashes."""
    end = cut_off.year * 12 + cut_off.month - 1
    past = delays.filter(F.col("m") < end)
    in_time = F.col("m") + F.col("delay") < end
    months = past.groupBy("month", "m").agg(F.sum(F.when(in_time, F.col("n")).otherwise(0)).alias("reported_crashes"), F.sum("n").alias("final_crashes"))
    return months.withColumn("age", end - 1 - F.col("m")).join(growth_ahead(past.filter(in_time), end), "age", "left") \
        .select("month", "reported_crashes", (F.col("reported_crashes") * F.coalesce("growth", F.lit(1.0))).alias("estimated_crashes"), "final_crashes")


# ---------------------------------------------------------------- jobs

def provisional_crash_estimates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final number of crashes of every month up to the end of 2024."""
    crashes = tables(spark, data_dir).crashes.select("CRASH_ID", "RPT_VERSION", "CRASH_TS", "RPT_RECEIVED_TS")
    delays = spark.read.parquet(store(spark, "report_delays", report_delays(crashes)))
    return provisional_crash_estimates(delays, CUT_OFF)
