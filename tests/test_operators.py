"""Reusable operators on general tables, against SQL, plus edge cases on built rows."""

import pytest
from pyspark.sql import functions as F

from crashlens.functions.labels import first_digits_int, lenient_int, valid_vin, clean_label
from crashlens.operators import examples
from crashlens.operators.ranking import rank_slice, top_groups, top_per_group
from crashlens.operators.sql import load
from tests.oracle import assert_same

EXAMPLES = {
    "top_groups": examples.top_suppliers,
    "rank_slice": examples.brand_size_ranks,
    "top_per_group": examples.top_event_type_per_user,
    "keep_most_frequent": examples.orders_of_top_customers,
    "join_count": examples.order_line_pairs,
    "any_contains": examples.parts_containing,
    "exclude_labels": examples.specified_priority_orders,
}


@pytest.mark.parametrize("name", sorted(EXAMPLES))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_example_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(EXAMPLES[name](spark, data_dir), data_dir, load(name))


def test_lenient_int_edges(spark):
    labels = ["5", " 5 ", "+7", "-3", "5.7", "5.", ".5", "DAMAGED 5", "NA", None, "99999999999", "4 2"]
    df = spark.createDataFrame([(x,) for x in labels], "s string")
    got = [r[0] for r in df.select(lenient_int("s")).collect()]
    assert got == [5, 5, 7, -3, 5, None, None, None, None, None, None, None]


def test_first_digits_edges(spark):
    labels = ["DAMAGED 7 HIGHEST", "6", "NO DAMAGE", None, "DAMAGED 4 ", "x12y3"]
    df = spark.createDataFrame([(x,) for x in labels], "s string")
    assert [r[0] for r in df.select(first_digits_int("s")).collect()] == [7, 6, None, None, 4, 12]


def test_valid_vin_and_clean_label(spark):
    # Made-up vehicle identification numbers for the test.
    vins = ["1HGCM82633A004352", " 1hgcm82633a004352 ", "00000000000000000", "1HGCM82633A00435",
            "1HGCM82633A00435I", None]
    df = spark.createDataFrame([(x,) for x in vins], "v string")
    got = [r[0] for r in df.select(valid_vin(F.upper(F.trim("v")))).collect()]
    assert got == [True, True, False, False, False, None]
    df = spark.createDataFrame([("  car, 4-door  ",), ("éa",), ("A  B",)], "s string")
    assert [r[0] for r in df.select(clean_label("s")).collect()] == ["CAR, 4-DOOR", "ÉA", "A  B"]


def test_top_groups_ties_and_nulls(spark):
    rows = [(k,) for k in ["f", "e", "d", "c", "b", "a", None]]
    df = spark.createDataFrame(rows, "k string")
    assert [r[0] for r in top_groups(df, "k", 5).collect()] == ["a", "b", "c", "d", "e"]


def test_rank_slice_null_sums_last(spark):
    rows = [("V", 9), ("W", 8), ("X", None), ("Y", 2), ("Z", 1)]
    df = spark.createDataFrame(rows, "m string, v int")
    got = [tuple(r) for r in rank_slice(df, "m", F.col("v").cast("bigint"), 3, 5).collect()]
    assert got == [("Y", 2, 3), ("Z", 1, 4), ("X", None, 5)]
    assert rank_slice(df.limit(2), "m", F.col("v"), 3, 5).count() == 0


def test_top_per_group_more_than_one(spark):
    rows = [(1, "a"), (1, "b"), (1, "b"), (1, "c"), (2, None), (2, "z")]
    df = spark.createDataFrame(rows, "g int, v string")
    got = sorted(tuple(r) for r in top_per_group(df, "g", "v", 2).collect())
    assert got == [(1, "a"), (1, "b"), (2, "z")]


def test_top_per_group_null_values_lose_ties(spark):
    rows = [(1, None), (1, "b"), (2, None), (2, None), (2, "a")]
    df = spark.createDataFrame(rows, "g int, v string")
    one = sorted(map(tuple, top_per_group(df, "g", "v", 1, drop_null_values=False).collect()))
    two = sorted(map(tuple, top_per_group(df, "g", "v", 2, drop_null_values=False, rank_name="r")
                     .filter("r = 1").drop("r").collect()), key=repr)
    assert one == [(1, "b"), (2, None)]
    assert sorted(one, key=repr) == two


def test_line_breaks_are_not_trimmed_spaces(spark):
    df = spark.createDataFrame([("5\n", "1HGCM82633A004352\n", "a b  \n")], "n string, v string, s string")
    got = df.select(lenient_int("n"), valid_vin("v"), clean_label("s")).first()
    assert tuple(got) == (None, False, "A B  \n")


def test_reports_do_not_read_narratives(spark, sf001):
    from crashlens.plans import crashes

    plan = crashes.hour_weekday_profile_job(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "CRASH_ID" in plan and "NARRATIVE" not in plan
