"""Crash-level reports from the crash report feed.

The feed holds report versions: amendments arrive later and may change a
crash's severity, and some reports are sent twice.  Every report here first
reduces the feed to the current table, the latest version of each crash
(``crashlens.operators.versions.latest_version``), unless it audits the feed
itself.  Times are read in UTC.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from crashlens.functions.times import utc_date, utc_hour, utc_month_start, utc_month_text, utc_weekday
from crashlens.operators.sessions import gap_sessions
from crashlens.operators.versions import latest_version
from crashlens.plans.common import store, tables
from crashlens.session import new_run_dir
from crashlens.sources.sinks import path_exists
from crashlens.sources.tables import table_schema

FATAL = "FATAL"
SERIOUS = "SUSPECTED SERIOUS INJURY"

# Keywords searched for in officer narratives.
NARRATIVE_KEYWORDS = ["ALCOHOL", "SPEEDING", "FLED", "WET", "PARKED"]


def current_crashes(crashes: DataFrame) -> DataFrame:
    """The latest report version of each crash."""
    return latest_version(crashes, "CRASH_ID", "RPT_VERSION")


def _flag_count(cond) -> "F.Column":
    return F.count(F.when(cond, F.lit(1)))


def _utc_month(ts: str = "CRASH_TS"):
    return utc_month_start(ts)


def county_monthly_severity(current: DataFrame) -> DataFrame:
    """Crashes per county and month, with fatal and serious-injury crashes."""
    rows = current.filter(F.col("CRASH_TS").isNotNull())
    return rows.groupBy("CNTY_NAME", _utc_month().alias("month")).agg(
        F.count(F.lit(1)).alias("crashes"),
        _flag_count(F.col("CRASH_SEV_ID") == FATAL).alias("fatal_crashes"),
        _flag_count(F.col("CRASH_SEV_ID") == SERIOUS).alias("serious_crashes"))


def daily_crash_trend(current: DataFrame, days: int = 7) -> DataFrame:
    """Crashes per day, every day from first to last, with a trailing ``days``-day mean.

    The trailing sum is built by letting each day's count also count towards
    the next ``days - 1`` days and summing per target day: a hash aggregate,
    not a window over all days in one partition.
    """
    per_day = current.filter(F.col("CRASH_TS").isNotNull()) \
        .groupBy(utc_date("CRASH_TS").alias("day")).agg(F.count(F.lit(1)).alias("crashes"))
    bounds = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = bounds.select(F.explode(F.sequence("lo", "hi")).alias("day"))
    spread = per_day.select(F.explode(F.sequence(F.col("day"), F.date_add("day", days - 1))).alias("day"),
                            "crashes")
    trailing = spread.groupBy("day").agg(F.sum("crashes").alias("__sum"))
    out = calendar.join(per_day, "day", "left").join(trailing, "day", "left")
    return out.select("day", F.coalesce("crashes", F.lit(0)).cast("bigint").alias("crashes"),
                      (F.coalesce("__sum", F.lit(0)) / F.lit(float(days))).alias("avg_7d"))


def hour_weekday_profile(current: DataFrame) -> DataFrame:
    """Crashes and fatal crashes by ISO weekday (1 = Monday) and hour."""
    rows = current.filter(F.col("CRASH_TS").isNotNull())
    return rows.groupBy(utc_weekday("CRASH_TS").alias("weekday"), utc_hour("CRASH_TS").alias("hour")).agg(
        F.count(F.lit(1)).alias("crashes"),
        _flag_count(F.col("CRASH_SEV_ID") == FATAL).alias("fatal_crashes"))


def speed_limit_outcomes(current: DataFrame) -> DataFrame:
    """Crashes and fatal crashes per posted speed limit (-1, not recorded, is its own value)."""
    return current.groupBy("CRASH_SPEED_LIMIT").agg(
        F.count(F.lit(1)).alias("crashes"),
        _flag_count(F.col("CRASH_SEV_ID") == FATAL).alias("fatal_crashes"))


def narrative_keyword_counts(current: DataFrame, keywords=NARRATIVE_KEYWORDS) -> DataFrame:
    """Crashes whose narrative mentions each keyword (ignoring case), zero counts included.

    One pass over the crashes computes every keyword's count as a conditional
    count, and a ``stack`` turns the one row into one row per keyword.
    """
    upper = F.upper(F.col("NARRATIVE"))
    counts = current.agg(*[_flag_count(upper.contains(k.upper())).alias(f"k{i}")
                           for i, k in enumerate(keywords)])
    pairs = ", ".join(f"'{k}', k{i}" for i, k in enumerate(keywords))
    return counts.selectExpr(f"stack({len(keywords)}, {pairs}) AS (keyword, crashes)") \
        .select("keyword", F.col("crashes").cast("bigint"))


def late_report_audit(crashes: DataFrame, late_days: int = 30) -> DataFrame:
    """Reports per crash month, and those received more than ``late_days`` days after the crash."""
    rows = crashes.distinct()
    late = F.col("RPT_RECEIVED_TS") > F.col("CRASH_TS") + F.expr(f"INTERVAL {late_days * 24} HOURS")
    return rows.groupBy(_utc_month().alias("month")).agg(
        F.count(F.lit(1)).alias("reports"),
        _flag_count(late).alias("late_reports"),
        F.countDistinct("CRASH_ID").alias("crashes"))


def severity_consistency(current: DataFrame, person: DataFrame) -> DataFrame:
    """Per current crash: reported_fatal and has_killed flags."""
    killed = person.filter(F.col("PRSN_INJRY_SEV_ID") == "KILLED").select("CRASH_ID").distinct() \
        .withColumn("has_killed", F.lit(True))
    flags = current.select("CRASH_ID", F.coalesce(F.col("CRASH_SEV_ID") == FATAL, F.lit(False))
                           .alias("reported_fatal"))
    return flags.join(killed, "CRASH_ID", "left") \
        .select("CRASH_ID", "reported_fatal", F.coalesce("has_killed", F.lit(False)).alias("has_killed"))


def severity_consistency_summary(flags: DataFrame) -> DataFrame:
    """Current crashes per (reported_fatal, has_killed)."""
    return flags.groupBy("reported_fatal", "has_killed").agg(F.count(F.lit(1)).alias("crashes"))


def hit_and_run_by_county(current: DataFrame, units: DataFrame) -> DataFrame:
    """Share of distinct vehicles that left the scene, per county of the crash."""
    per_unit = units.groupBy("CRASH_ID", "UNIT_NBR").agg(
        F.max(F.coalesce(F.col("VEH_HNR_FL") == "Y", F.lit(False)).cast("int")).alias("hnr"))
    joined = per_unit.join(current.select("CRASH_ID", "CNTY_NAME"), "CRASH_ID", "inner")
    out = joined.groupBy("CNTY_NAME").agg(F.count(F.lit(1)).alias("units"),
                                          F.sum("hnr").cast("bigint").alias("hit_and_run_units"))
    return out.withColumn("hit_and_run_rate", F.col("hit_and_run_units") / F.col("units"))


def secondary_crash_sessions(current: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Crashes in runs within one county where each follows the previous within the gap."""
    rows = current.filter(F.col("CRASH_TS").isNotNull() & F.col("CNTY_NAME").isNotNull()) \
        .select("CRASH_ID", "CNTY_NAME", "CRASH_TS")
    ev = gap_sessions(rows, "CNTY_NAME", "CRASH_TS", gap_minutes * 60, id_col="CRASH_ID")
    sizes = ev.groupBy("CNTY_NAME", "session_start").agg(
        F.min("CRASH_ID").alias("session_id"), F.count(F.lit(1)).alias("session_size"))
    return ev.join(sizes.filter(F.col("session_size") >= 2), ["CNTY_NAME", "session_start"], "inner") \
        .select("CRASH_ID", "session_id", "session_start", "session_size")


def export_by_month(current: DataFrame, folder: str, writers_per_month: int = 8,
                    rows_per_file: int = 5_000_000) -> None:
    """Write the current table partitioned by crash month ('yyyy-MM', NULL for no time).

    Rows are shuffled on (month, a hash of CRASH_ID modulo ``writers_per_month``),
    so each month is written by up to that many tasks instead of one, and no
    file holds more than ``rows_per_file`` rows.  With dynamic partition
    overwrite, rewriting a month replaces only that month's folder.
    """
    out = current.withColumn("month", utc_month_text("CRASH_TS"))
    salt = F.pmod(F.xxhash64("CRASH_ID"), F.lit(writers_per_month))
    out.repartition(F.col("month"), salt).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").option("maxRecordsPerFile", rows_per_file) \
        .partitionBy("month").parquet(folder)


def read_current_table(spark: SparkSession, folder: str) -> DataFrame:
    """The current crash table in ``folder``; empty before the first merge."""
    schema = table_schema("crashes")
    if not path_exists(spark, folder):
        return spark.createDataFrame([], schema)
    return _buckets(spark, folder).drop("bucket")


def _buckets(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(table_schema("crashes").add("bucket", IntegerType())).parquet(folder)


def merge_current_table(spark: SparkSession, folder: str, batch: DataFrame, buckets: int = 32) -> None:
    """Merge report versions into the current crash table in ``folder``: per crash the higher version wins.

    The table is Parquet, partitioned by a hash of ``CRASH_ID``, and only the
    buckets that the batch touches are read and replaced.  Choose ``buckets``, once for a
    table, so that one of them suits a task.  Merging rows again changes nothing, so
    a merge that failed is mended by repeating it, unless it failed while Spark was moving
    finished buckets into place; then the feed must be merged anew.
    """
    rows = batch.select(*table_schema("crashes").names).withColumn("bucket", F.pmod(F.xxhash64("CRASH_ID"), F.lit(buckets)).cast("int"))
    touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
    if path_exists(spark, folder):
        rows = rows.unionByName(_buckets(spark, folder).filter(F.col("bucket").isin(touched)))
    latest_version(rows, "CRASH_ID", "RPT_VERSION").repartition("bucket").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("bucket").parquet(folder)


def crash_report_history(crashes: DataFrame) -> DataFrame:
    """Every report version that was ever current, with the period in which it was.

    A version is current from when it is received until any higher one is.  One received
    together with a higher version, or after it, never was.
    """
    versions = crashes.dropDuplicates(["CRASH_ID", "RPT_VERSION"])
    higher = Window.partitionBy("CRASH_ID").orderBy(F.desc("RPT_VERSION")).rowsBetween(Window.unboundedPreceding, -1)
    periods = versions.withColumnRenamed("RPT_RECEIVED_TS", "valid_from").withColumn("valid_to", F.min("valid_from").over(higher))
    return periods.filter(F.col("valid_to").isNull() | (F.col("valid_from") < F.col("valid_to"))) \
        .select(*[c for c in crashes.columns if c != "RPT_RECEIVED_TS"], "valid_from", "valid_to")


# ---------------------------------------------------------------- jobs

def _current(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current crashes without their long narratives, which then are not even read."""
    return current_crashes(tables(spark, data_dir).crashes.drop("NARRATIVE"))


def crash_report_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the crash report feed into a new current table, then merge it again.

    The second merge of the same feed changes nothing; the current table is
    returned.
    """
    feed = tables(spark, data_dir).crashes
    folder = new_run_dir(spark, "crash_report_upsert")
    merge_current_table(spark, folder, feed)
    merge_current_table(spark, folder, feed)
    return read_current_table(spark, folder)


def crash_report_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history of report versions."""
    return spark.read.parquet(store(spark, "crash_report_history", crash_report_history(tables(spark, data_dir).crashes)))


def county_monthly_severity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per county and month with fatal and serious crashes."""
    return county_monthly_severity(_current(spark, data_dir))


def daily_crash_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily crashes with a trailing seven-day mean."""
    return daily_crash_trend(_current(spark, data_dir))


def hour_weekday_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes by weekday and hour."""
    return hour_weekday_profile(_current(spark, data_dir))


def speed_limit_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes and fatal crashes per speed limit."""
    return speed_limit_outcomes(_current(spark, data_dir))


def narrative_keyword_counts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Crashes per narrative keyword."""
    return narrative_keyword_counts(current_crashes(tables(spark, data_dir).crashes))


def late_report_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late reports per crash month."""
    return late_report_audit(tables(spark, data_dir).crashes)


def severity_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare reported severity with people's outcomes; store mismatched crash ids for review."""
    t = tables(spark, data_dir)
    flags = severity_consistency(current_crashes(t.crashes.drop("NARRATIVE")), t.primary_person)
    store(spark, "severity_consistency_review",
          flags.filter(F.col("reported_fatal") != F.col("has_killed")).select("CRASH_ID"))
    return severity_consistency_summary(flags)


def hit_and_run_by_county_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of vehicles that left the scene, per county."""
    t = tables(spark, data_dir)
    return hit_and_run_by_county(current_crashes(t.crashes.drop("NARRATIVE")), t.units)


def secondary_crash_sessions_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chains of crashes within thirty minutes in one county."""
    return secondary_crash_sessions(_current(spark, data_dir))


def crash_month_partitioned_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the current table by crash month and report each partition's size."""
    folder = new_run_dir(spark, "crash_month_partitioned_export")
    export_by_month(current_crashes(tables(spark, data_dir).crashes), folder)
    back = spark.read.option("basePath", folder).parquet(folder)
    return back.groupBy(F.col("month").cast("string").alias("month")) \
        .agg(F.count(F.lit(1)).alias("crashes"))
