"""Crash-feed reports against SQL statements, and the latest-version and session operators."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from crashlens.operators.sessions import gap_sessions
from crashlens.operators.versions import latest_version, merge_latest
from crashlens.plans import crashes
from crashlens.plans.common import tables
from crashlens.plans.sql import load
from tests.oracle import assert_same, rows_of

JOBS = {
    "crash_report_upsert": crashes.crash_report_upsert,
    "crash_report_history": crashes.crash_report_history_job,
    "county_monthly_severity": crashes.county_monthly_severity_job,
    "daily_crash_trend": crashes.daily_crash_trend_job,
    "hour_weekday_profile": crashes.hour_weekday_profile_job,
    "speed_limit_outcomes": crashes.speed_limit_outcomes_job,
    "narrative_keyword_counts": crashes.narrative_keyword_counts_job,
    "late_report_audit": crashes.late_report_audit_job,
    "severity_consistency_check": crashes.severity_consistency_check,
    "hit_and_run_by_county": crashes.hit_and_run_by_county_job,
    "secondary_crash_sessions": crashes.secondary_crash_sessions_job,
    "crash_month_partitioned_export": crashes.crash_month_partitioned_export,
}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_crash_report_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, data_dir), data_dir, load(name))


def test_merge_is_order_free_and_idempotent(spark):
    schema = "CRASH_ID bigint, RPT_VERSION int, CRASH_SEV_ID string"
    a = spark.createDataFrame([(1, 1, "MINOR"), (2, 1, "FATAL")], schema)
    b = spark.createDataFrame([(1, 2, "FATAL"), (1, 2, "FATAL")], schema)
    late = spark.createDataFrame([(1, 1, "MINOR")], schema)
    one = merge_latest(merge_latest(a, b), late)
    two = merge_latest(merge_latest(b, late), a)
    assert rows_of(one) == rows_of(two) == [(1, 2, "FATAL"), (2, 1, "FATAL")]
    assert rows_of(merge_latest(one, b)) == rows_of(one)
    assert rows_of(latest_version(a.limit(0))) == []


def test_sessions_cross_bucket_boundaries(spark):
    t0 = dt.datetime(2024, 1, 1, 0, 0)
    # Events 20 minutes apart that straddle one-hour buckets, then a break.
    rows = [(i, "A", t0 + dt.timedelta(minutes=20 * i)) for i in range(7)]
    rows += [(10, "A", t0 + dt.timedelta(hours=5)), (11, "B", t0 + dt.timedelta(minutes=10))]
    df = spark.createDataFrame(rows, "id int, k string, ts timestamp")
    out = {r.id: r.session_start for r in gap_sessions(df, "k", "ts", 30 * 60, bucket_seconds=3600).collect()}
    assert all(out[i] == t0 for i in range(7))
    assert out[10] == t0 + dt.timedelta(hours=5)
    assert out[11] == t0 + dt.timedelta(minutes=10)


@pytest.mark.parametrize("name", ["county_monthly_severity", "daily_crash_trend", "hour_weekday_profile",
                                  "late_report_audit", "crash_month_partitioned_export"])
def test_calendar_fields_are_utc_in_any_session_zone(spark, odd, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        assert_same(JOBS[name](spark, odd), odd, load(name))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_current_table_merges_batches_in_any_order(spark, odd, tmp_path):
    feed = tables(spark, odd).crashes
    cut = feed.agg(F.percentile_approx("CRASH_ID", 0.5)).first()[0]
    early, later = feed.filter(F.col("RPT_VERSION") == 1), feed.filter(F.col("RPT_VERSION") > 1)
    folder = str(tmp_path / "current")
    assert crashes.read_current_table(spark, folder).count() == 0
    for batch in (later.filter(F.col("CRASH_ID") <= cut), early, later):
        crashes.merge_current_table(spark, folder, batch, buckets=4)
    want = rows_of(latest_version(feed))
    assert rows_of(crashes.read_current_table(spark, folder)) == want
    crashes.merge_current_table(spark, folder, early, buckets=4)
    assert rows_of(crashes.read_current_table(spark, folder)) == want


def test_merge_replaces_only_touched_buckets(spark, odd, tmp_path):
    feed, folder = tables(spark, odd).crashes, tmp_path / "current"
    files = lambda: {p.parent.name: p.name for p in folder.glob("bucket=*/part-*")}
    crashes.merge_current_table(spark, str(folder), feed, buckets=8)
    before, want = files(), rows_of(crashes.read_current_table(spark, str(folder)))
    crashes.merge_current_table(spark, str(folder), feed.limit(1), buckets=8)
    assert sum(before[b] != name for b, name in files().items()) == 1 and len(before) == 8
    crashes.merge_current_table(spark, str(folder), feed.limit(0), buckets=8)
    assert rows_of(crashes.read_current_table(spark, str(folder))) == want


def test_history_reproduces_past_tables(spark, odd):
    feed = tables(spark, odd).crashes
    history = crashes.crash_report_history(feed).cache()
    for share in (0.2, 0.7, 1.0):
        moment = feed.agg(F.percentile_approx(F.unix_micros("RPT_RECEIVED_TS"), share)).first()[0]
        at = F.timestamp_micros(F.lit(moment))
        valid = history.filter((F.col("valid_from") <= at) & (F.col("valid_to").isNull() | (F.col("valid_to") > at)))
        past = latest_version(feed.filter(F.col("RPT_RECEIVED_TS") <= at))
        assert rows_of(valid.select("CRASH_ID", "RPT_VERSION", "CRASH_SEV_ID")) == rows_of(past.select("CRASH_ID", "RPT_VERSION", "CRASH_SEV_ID"))
