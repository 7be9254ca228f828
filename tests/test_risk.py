"""Prevention reports against SQL statements."""

import datetime as dt

import pytest

from crashlens.plans import risk
from crashlens.plans.sql import load
from tests.oracle import assert_same

NAMES = ["county_hotspot_trend", "driver_history_at_crash", "fatal_crash_rate_by_light_and_weather", "repeat_offender_drivers", "unit_damage_cost_bands"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_report_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(risk, f"{name}_job")(spark, data_dir), data_dir, load(name))


def test_damaged_items_and_sizes(spark):
    rows = [(1, "Fence 40 ft "), (2, "FENCE, 120 FT"), (3, "fence at gate"), (4, "FENCE 40FT"), (4, "FENCE 40FT"), (5, "NONE"), (6, None)]
    found = risk.unit_damage_cost_bands(spark.createDataFrame(rows, "CRASH_ID bigint, DAMAGED_PROPERTY string")).collect()
    assert [tuple(r) for r in found] == [("FENCE", 4, 4, 2, 1, 0, 1)]


def test_driver_history_looks_back_only(spark):
    # Made-up licence numbers; the last two are not valid.
    t0, year = dt.datetime(2024, 1, 1), dt.timedelta(days=365)
    times = {1: t0, 2: t0 + year, 3: t0 + year, 4: t0 + year + dt.timedelta(microseconds=1), 5: None}
    numbers = [(c, 1, 1, "k40213377815 " if c % 2 else "K40213377815") for c in times] + [(1, 1, 1, "K40213377815"), (1, 2, 1, "A00000000000"), (1, 3, 1, None)]
    licences = spark.createDataFrame(numbers, "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, DRVR_LIC_NBR string")
    current = spark.createDataFrame(list(times.items()), "CRASH_ID bigint, CRASH_TS timestamp")
    charges = spark.createDataFrame([(1, 1, 1, "A"), (1, 1, 1, "A"), (1, 1, 1, "B"), (1, 2, 1, "C"), (2, 1, 1, None)], "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, CHARGE string")
    found = {r.CRASH_ID: tuple(r)[3:] for r in risk.driver_history_at_crash(licences, current, charges).collect()}
    assert found == {1: (0, 0, None), 2: (1, 2, 365), 3: (1, 2, 365), 4: (2, 1, 0)}
    before = risk.driver_history_at_crash(licences, current.filter("CRASH_ID < 4"), charges)
    assert {r.CRASH_ID: tuple(r)[3:] for r in before.collect()} == {c: found[c] for c in (1, 2, 3)}
