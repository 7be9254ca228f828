"""Case files against SQL over the tables, and their odd rows."""

import datetime as dt

import pytest

from crashlens.plans import case_files
from crashlens.plans.common import tables
from crashlens.plans.sql import load
from crashlens.sources.tables import table_schema
from tests.oracle import norm, sql_rows


@pytest.mark.parametrize("folder", ["sf0001", "odd"])
def test_matches_sql(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = case_files.crash_case_files(spark, data_dir)
    assert {r.CRASH_ID: norm(r) for r in found.collect()} == {r[0]: r for r in sql_rows(data_dir, load("crash_case_files"))}


def test_lists_keep_nulls_and_order(spark, odd):
    t, at = tables(spark, odd), dt.datetime(2024, 2, 3, 4, 5, 6, 789012)
    current = spark.createDataFrame([(i, 1, at, at, None, None, None, None, None) for i in (1, 2)], table_schema("crashes"))
    parts = {table: t.table(table).limit(0) for table, _ in case_files.PARTS.values()}
    parts["damages"] = spark.createDataFrame([(1, "b"), (1, None), (1, "B"), (1, "b"), (3, "x")], "CRASH_ID bigint, DAMAGED_PROPERTY string")
    found = {r.CRASH_ID: r for r in case_files.case_files(current, parts).collect()}
    assert found.keys() == {1, 2} and found[1].CRASH_TS == at
    assert found[1].damages == [None, "B", "b"] and found[2].damages == found[2].units == found[1].persons == found[1].charges == []
