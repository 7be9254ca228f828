import pytest

from crashlens.plans import warehouse
from crashlens.plans.common import tables
from crashlens.plans.sql import load
from tests.oracle import assert_same, rows_of

JOBS = {"crash_warehouse_build": warehouse.crash_warehouse_build, "public_person_release": warehouse.public_person_release_job}


@pytest.mark.parametrize("name", sorted(JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(JOBS[name](spark, data_dir), data_dir, load(name))


def test_building_again_loads_every_row(spark, odd, tmp_path):
    t, names = tables(spark, odd), [name for step in warehouse.BUILD_STEPS for name in step]
    first = warehouse.build_warehouse({n: t.table(n) for n in names}, str(tmp_path / "1")).collect()
    clean = {n: warehouse.loaded_table(spark, str(tmp_path / "1"), n) for n in names}
    for r in first:
        assert r.input_rows == r.repeated_rows + r.superseded_rows + r.orphan_rows + r.loaded_rows
        assert clean[r.table_name].columns == t.table(r.table_name).columns and clean[r.table_name].count() == r.loaded_rows
    again = warehouse.build_warehouse(clean, str(tmp_path / "2"))
    assert rows_of(again) == sorted((r.table_name, r.loaded_rows, 0, 0, 0, r.loaded_rows) for r in first)


def test_children_of_orphans_are_orphans(spark, odd, tmp_path):
    t = tables(spark, odd)
    frames = {name: t.table(name) for step in warehouse.BUILD_STEPS for name in step}
    frames["crashes"] = frames["crashes"].limit(0)
    for r in warehouse.build_warehouse(frames, str(tmp_path)).collect():
        assert r.loaded_rows == r.superseded_rows == 0 and r.orphan_rows == r.input_rows - r.repeated_rows


def test_released_groups_are_large_enough(spark, sf001):
    released = warehouse.public_person_release_job(spark, sf001)
    assert released.groupBy(*warehouse.GROUP).count().agg({"count": "min"}).first()[0] >= 10


def test_rows_are_moved_once_to_find_their_fate(spark):
    rows = spark.range(8).selectExpr("id DIV 2 AS CRASH_ID", "'x' AS DAMAGED_PROPERTY")
    found = warehouse.with_fate(rows, None, spark.range(3).withColumnRenamed("id", "CRASH_ID"), ["CRASH_ID"])
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "Broadcast" not in plan and plan.count("Exchange hashpartitioning") == 2  # the rows and the parents' keys
    assert sorted((r.CRASH_ID, r.fate) for r in found.collect()) == [(0, "loaded"), (1, "loaded"), (2, "loaded"), (3, "orphan")]
