"""Estimates of late reports against SQL, and that nothing after the cut-off takes part."""

import datetime as dt

import pytest

from crashlens.plans import late_reports
from crashlens.plans.sql import load
from tests.oracle import assert_same, rows_of


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    assert_same(late_reports.provisional_crash_estimates_job(spark, data_dir), data_dir, load("provisional_crash_estimates"))


def test_late_reports_of_small_months(spark):
    # (crash, version, crash month, month of the report) of 2024, made up; month 13 is after the cut-off.
    reports = [(1, 1, 1, 1), (1, 2, 3, 4), (2, 1, 1, 2), (3, 1, 11, 11), (4, 1, 11, 12), (5, 1, 12, 12), (6, 1, 12, 11), (7, 1, None, 3)]
    late = [(8, 1, 12, 13), (9, 1, 10, 13)]

    def day(month):
        return month and dt.datetime(2024 + (month - 1) // 12, (month - 1) % 12 + 1, 5)

    def estimates(rows):
        crashes = spark.createDataFrame([(c, v, day(m), day(r)) for c, v, m, r in rows], "CRASH_ID bigint, RPT_VERSION int, CRASH_TS timestamp, RPT_RECEIVED_TS timestamp")
        return {r[0].month: r[1:] for r in rows_of(late_reports.provisional_crash_estimates(late_reports.report_delays(crashes), late_reports.CUT_OFF))}

    # Both older months doubled after their first one, so December's two become four.
    assert estimates(reports) == {1: (2, 2.0, 2), 11: (2, 2.0, 2), 12: (2, 4.0, 2)}
    assert estimates(reports + late) == {1: (2, 2.0, 2), 10: (0, 0.0, 1), 11: (2, 2.0, 2), 12: (2, 4.0, 3)}
    assert estimates([]) == {}
