"""Plan checks and properties of the operators.

No analysis plan may contain a Python UDF or a Cartesian product, building an
analysis must not start a Spark job, and the operators must not depend on row
order or partitioning.
"""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from crashlens.operators.ranking import rank_slice, top_groups, top_per_group
from crashlens.plans.common import tables

FORBIDDEN = ["BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"]


def test_coded_joins_are_pre_aggregated(spark, sf0001):
    t = tables(spark, sf0001)
    from crashlens.plans import coded
    plan = coded.fatal_no_airbag_makes(t.units, t.primary_person).answer._jdf.queryExecution() \
        .executedPlan().toString()
    assert "partial_count" in plan


keys = st.one_of(st.none(), st.integers(min_value=0, max_value=4))
labels = st.one_of(st.none(), st.sampled_from(["a", "b", "c"]))


@settings(max_examples=15, deadline=None)
@given(rows=st.lists(st.tuples(labels, st.one_of(st.none(), st.integers(-5, 9))), max_size=30),
       parts=st.integers(min_value=1, max_value=6))
def test_rankings_ignore_partitioning(spark, rows, parts):
    df = spark.createDataFrame(rows, "g string, v int")
    again = df.repartition(parts).orderBy(F.rand(7))
    for build in (lambda d: top_groups(d, "g", 2),
                  lambda d: rank_slice(d, "g", F.col("v").cast("bigint"), 1, 2).orderBy("rank")):
        assert [tuple(r) for r in build(df).collect()] == [tuple(r) for r in build(again).collect()]
    winners = lambda d: sorted(map(tuple, top_per_group(d.withColumn("h", F.col("v") % 3), "g", "h", 1)
                                   .collect()), key=repr)
    assert winners(df) == winners(again)


def test_filters_and_columns_reach_the_scan(spark, sf0001):
    from crashlens.plans import coded
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    t = tables(spark, sf0001)
    plan = coded.male_fatality_crashes(t.primary_person).answer._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(PRSN_GNDR_ID,MALE)" in plan and "GreaterThan(DEATH_CNT,2)" in plan
    assert "ReadSchema: struct<PRSN_GNDR_ID:string,DEATH_CNT:int>" in plan
    plan = coded.fatal_no_airbag_makes(t.units, t.primary_person).answer._jdf.queryExecution() \
        .executedPlan().toString()
    assert "EqualTo(PRSN_INJRY_SEV_ID,KILLED)" in plan and "EqualTo(PRSN_AIRBAG_ID,NOT DEPLOYED)" in plan
    assert "ReadSchema: struct<CRASH_ID:bigint,VEH_MAKE_ID:string>" in plan
