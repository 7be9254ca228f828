import pytest

from crashlens.plans import vehicles
from crashlens.plans.sql import load
from tests.oracle import assert_same

JOBS = {"vehicle_next_crash_survival": vehicles.vehicle_next_crash_survival_job, "vin_misspelling_links": vehicles.vin_misspelling_links_job}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, data_dir), data_dir, load(name))


def test_kinds_of_near_numbers(spark):
    # Made-up vehicle numbers: each is one error away from the first, or none of them.
    whole = "1A2B3C4D5E6F7G8H9"
    near = {"cut": [whole[:11], whole[:16]], "typo": ["1A2B3C4D5E6F7G8H0", "A12B3C4D5E6F7G8H9", "1A2B3C4DE6F7G8H9", "1A2B3C4D5E6F7G89H"]}
    far = ["1A2B3C4D5E", "2A1B3C4D5E6F7G8H9", "A2B3C4D5E6F7G8H91", "1A2B3C4D5E6F7G8900"]
    units = spark.createDataFrame([(v, i) for i, v in enumerate([f" {whole.lower()} ", *near["cut"], *near["typo"], *far, None])], "VIN string, CRASH_ID long")
    links = [r for r in vehicles.vin_misspelling_links(units).collect() if whole in (r.vin_a, r.vin_b)]
    assert {(r.kind, *{r.vin_a, r.vin_b} - {whole}) for r in links} == {(k, v) for k, vs in near.items() for v in vs}
    assert all(r.crash_count == 2 and r.ambiguous for r in links)


def test_numbers_are_compared_without_sending_them_to_every_task(spark):
    # Made-up vehicle numbers: the second is the first cut short, the third has a wrong last character.
    units = spark.range(3).selectExpr("element_at(array('1A2B3C4D5E6F7G8H9', '1A2B3C4D5E6F', '1A2B3C4D5E6F7G8H0'), int(id + 1)) AS VIN", "id AS CRASH_ID")
    for found in (vehicles.near_pairs(units.select(units.VIN.alias("vin"))), vehicles.vin_misspelling_links(units)):
        assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
        assert sorted(r.kind for r in found.collect()) == ["cut", "cut", "typo"]
