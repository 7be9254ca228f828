"""Forecasts against their quality bound, and factor sets against counting every combination."""

import datetime as dt
from collections import Counter
from itertools import combinations

import pytest

from crashlens.plans import factor_sets, forecast
from tests.oracle import duck

LATEST = """
WITH latest AS (SELECT * FROM crashes QUALIFY row_number() OVER (PARTITION BY CRASH_ID ORDER BY RPT_VERSION DESC) = 1)
"""


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_forecast_is_about_as_good_as_the_mean_or_better(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = {(c, m): n for c, m, n in duck(data_dir).execute(LATEST + """
        SELECT CNTY_NAME, CAST(date_trunc('month', timezone('UTC', CRASH_TS)) AS DATE), count(*) FROM latest
        WHERE CRASH_TS IS NOT NULL AND CNTY_NAME IS NOT NULL GROUP BY ALL""").fetchall()}
    months, counties = sorted({m for _, m in actual}), {c for c, _ in actual}
    rows = forecast.county_crash_forecast(spark, data_dir).collect()
    assert {(r.CNTY_NAME, r.month) for r in rows} == {(c, m) for c in counties for m in months[-3:]} and len(rows) == 3 * len(counties)
    mean = {c: sum(actual.get((c, m), 0) for m in months[:-3]) / (len(months) - 3) for c in counties}
    assert all(r.crashes == actual.get((r.CNTY_NAME, r.month), 0) and r.forecast >= 0 for r in rows)
    assert sum(abs(r.forecast - r.crashes) for r in rows) <= 1.1 * sum(abs(mean[r.CNTY_NAME] - r.crashes) for r in rows)


def test_forecast_ignores_the_months_it_forecasts(spark):
    def counts(last):
        return spark.createDataFrame([("A", m, 10 + m % 12 if m < 20 else last) for m in range(24)], "CNTY_NAME string, m int, crashes long")
    assert forecast.county_forecast(counts(0), 0, 20).collect() == forecast.county_forecast(counts(999), 0, 20).collect()


def test_forecast_of_short_and_empty_histories(spark, tmp_path):
    # Made-up reports of one month.
    day = dt.datetime(2024, 5, 3)
    rows = [(1, 1, day, day, "C", None, "FATAL", 30, None)]
    from crashlens.sources.tables import table_schema
    for name, some in (("one", rows), ("none", [])):
        spark.createDataFrame(some, table_schema("crashes")).write.parquet(f"{tmp_path}/{name}/crashes.parquet")
    got = forecast.county_crash_forecast(spark, f"{tmp_path}/one").orderBy("month").collect()
    assert [(r.month.month, r.crashes, r.forecast) for r in got] == [(3, 0, 0.0), (4, 0, 0.0), (5, 1, 0.0)]
    assert forecast.county_crash_forecast(spark, f"{tmp_path}/none").collect() == []


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_factor_sets_match_counting(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    severe = {c: s in ("FATAL", "SUSPECTED SERIOUS INJURY") for c, s in con.execute(LATEST + "SELECT CRASH_ID, CRASH_SEV_ID FROM latest").fetchall()}
    found = con.execute(LATEST + """
        SELECT CRASH_ID, 'factor', CONTRIB_FACTR_1_ID FROM units UNION SELECT CRASH_ID, 'factor', CONTRIB_FACTR_2_ID FROM units
        UNION SELECT CRASH_ID, k, l FROM (SELECT CRASH_ID, unnest(['light', 'weather', 'surface']) AS k,
            unnest([LIGHT_COND_ID, WTHR_COND_ID, SURF_COND_ID]) AS l FROM crash_conditions JOIN latest USING (CRASH_ID, RPT_VERSION))""").fetchall()
    factors = {c: set() for c in severe}
    for c, kind, label in found:
        label = (label or "").strip(" ").upper()
        if c in factors and label not in ("", "NONE", "NA", "UNKNOWN"):
            factors[c].add(f"{kind}={label}")
    n = Counter((severe[c], s) for c, own in factors.items() for k in range(2, len(own) + 1) for s in combinations(sorted(own), k))
    total = sum(severe.values())
    expected = {" + ".join(s): (k, k + n[False, s]) for (is_severe, s), k in n.items() if is_severe and k >= 20 and 100 * k >= total}
    rows = factor_sets.severe_crash_factor_sets(spark, data_dir).collect()
    assert {r.factors: (r.severe_crashes, r.crashes) for r in rows} == expected and len(rows) == len(expected) > 0
    for r in rows:
        assert r.lift == pytest.approx(r.severe_crashes / r.crashes / (total / len(severe)))
