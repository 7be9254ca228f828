"""Streaming jobs on small built feeds, run twice from one checkpoint."""

import datetime as dt

from crashlens.sources.tables import table_schema
from crashlens.streaming import feed


def _feed_rows():
    # Made-up crash reports: versions, a repeat, a late report and a missing crash time.
    t0 = dt.datetime(2024, 1, 1, 8, 0)
    day = dt.timedelta(days=1)
    rows = []
    for i in range(6):
        ts = t0 + i * day
        rows.append((100 + i, 1, ts, ts + dt.timedelta(hours=5), "C", None, "MINOR", 30, None))
    rows.append((100, 2, t0, t0 + 2 * day, "C", None, "FATAL", 30, None))
    rows.append((100, 2, t0, t0 + 2 * day, "C", None, "FATAL", 30, None))
    rows.append((200, 1, t0 + 2 * day, t0 + 60 * day, "C", None, "FATAL", 30, None))
    rows.append((201, 1, None, t0 + 3 * day, "C", None, "MINOR", 30, None))
    return rows


def _land(spark, rows, folder):
    spark.createDataFrame(rows, table_schema("crashes")).coalesce(1).write.mode("append").parquet(folder)


def test_stream_jobs_across_a_restart(spark, tmp_path):
    rows = _feed_rows()
    landing, work = str(tmp_path / "landing"), str(tmp_path / "work")
    # The second fatal report of crash 100 arrives again on its own.
    for part in (rows[:5], rows[5:], [rows[7]]):
        _land(spark, part, landing)
        for q in feed.start_daily_counts(spark, landing, f"{work}/keys", f"{work}/late", f"{work}/cp_days"):
            q.awaitTermination()
        feed.start_current_table(spark, landing, f"{work}/log", f"{work}/cp_cur").awaitTermination()
        feed.start_fatal_alerts(spark, landing, f"{work}/alerts", f"{work}/cp_alert").awaitTermination()
    counts = {r.day: r.crashes for r in feed.read_daily_counts(spark, f"{work}/keys").collect()}
    assert counts == {dt.date(2024, 1, 1) + dt.timedelta(days=i): 1 for i in range(6)}
    late = spark.read.parquet(f"{work}/late")
    assert sorted(r.CRASH_ID for r in late.collect()) == [200, 201]
    per_day = {r.day: r.late_reports for r in feed.read_late_reports(spark, f"{work}/late").collect()}
    assert per_day == {dt.date(2024, 1, 3): 1, None: 1}
    current = {r.CRASH_ID: (r.RPT_VERSION, r.CRASH_SEV_ID) for r in feed.read_current_table(spark, f"{work}/log").collect()}
    assert current[100] == (2, "FATAL") and len(current) == 8
    alerts = feed.read_fatal_alerts(spark, f"{work}/alerts").orderBy("CRASH_ID").collect()
    assert [(r.CRASH_ID, r.RPT_VERSION) for r in alerts] == [(100, 2), (200, 1)]
    assert spark.read.parquet(f"{work}/alerts").count() == 2


def test_an_earlier_fatal_report_corrects_the_alert(spark, tmp_path):
    # Made-up reports of one crash: the later-received one arrives first.
    t0, hour = dt.datetime(2024, 1, 1, 8, 0), dt.timedelta(hours=1)
    late, early = ((7, v, t0, t0 + v * hour, "C", None, "FATAL", 30, None) for v in (2, 1))
    for part in ([late], [early], [late, early]):
        _land(spark, part, str(tmp_path / "landing"))
        feed.start_fatal_alerts(spark, str(tmp_path / "landing"), str(tmp_path / "alerts"), str(tmp_path / "cp")).awaitTermination()
    stored = spark.read.parquet(str(tmp_path / "alerts")).orderBy("batch_id").collect()
    assert [r.RPT_VERSION for r in stored] == [2, 1]
    assert [r.RPT_VERSION for r in feed.read_fatal_alerts(spark, str(tmp_path / "alerts")).collect()] == [1]
