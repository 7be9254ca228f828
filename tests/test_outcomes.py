"""Outcome reports against SQL statements."""

import pytest

from crashlens.plans import outcomes
from crashlens.plans.sql import load
from tests.oracle import assert_same

NAMES = ["crash_summary", "age_band_injury_rates", "motorcycle_helmet_fatality", "charge_category_counts",
         "repeat_vehicle_crashes", "endorsement_charge_rates", "restriction_alcohol_rates",
         "make_model_year_casualties", "airbag_outcomes", "alcohol_positive_by_age", "make_state_rollup",
         "severity_by_body_pivot", "units_per_crash_histogram", "contributing_factor_ranking",
         "out_of_state_drivers", "top_makes_per_plate_state", "pedestrian_casualties_by_county"]


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_outcome_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(getattr(outcomes, f"{name}_job")(spark, data_dir), data_dir, load(name))


def test_rollup_laws(spark, odd):
    from crashlens.plans.common import tables
    rows = outcomes.make_state_rollup_job(spark, odd).collect()
    total = [r.vehicles for r in rows if r.level == 0]
    assert total == [tables(spark, odd).units.distinct().count()]
    assert sum(r.vehicles for r in rows if r.level == 1) == total[0]
    assert sum(r.vehicles for r in rows if r.level == 2) == total[0]


def test_crash_summary_takes_more_tasks_for_more_rows(spark, monkeypatch):
    monkeypatch.setattr(outcomes, "ROWS_PER_TASK", 50)
    # 100 crashes of two vehicles and one person each; every row comes twice.
    units = spark.range(400).selectExpr("id % 100 AS CRASH_ID", "int(id DIV 100 % 2) AS UNIT_NBR", "'Y' AS VEH_HNR_FL")
    person = spark.range(200).selectExpr("id % 100 AS CRASH_ID", "0 AS UNIT_NBR", "1 AS PRSN_NBR", "'KILLED' AS PRSN_INJRY_SEV_ID")
    charges = spark.range(400).selectExpr("id % 200 AS CRASH_ID", "0 AS UNIT_NBR", "1 AS PRSN_NBR", "string(nullif(id DIV 200, 2)) AS CHARGE")
    summary = outcomes.crash_summary(units, person, charges)
    assert summary.rdd.getNumPartitions() == 21
    assert sorted(map(tuple, summary.collect())) == [(i, 2, 1, 1, 0, 2, True) for i in range(100)]
