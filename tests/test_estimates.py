"""Approximate aggregates, samples, components and learned models against exact brute force."""

import math
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from crashlens.plans import estimates, outcomes
from crashlens.plans.common import tables


@pytest.fixture(scope="module", params=["sf001", "odd"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_distinct_crash_estimates_within_bound(spark, data_dir):
    units = tables(spark, data_dir).units
    exact = {r[0]: r[1] for r in units.groupBy("VEH_MAKE_ID").agg(F.countDistinct("CRASH_ID")).collect()}
    got = {r.VEH_MAKE_ID: r.est_crashes for r in estimates.approx_distinct_crashes_by_make_job(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for make, n in exact.items():
        assert got[make] >= 1
        assert abs(got[make] - n) <= (2 if n < 20 else 0.1 * n)


def test_age_quantiles_rank_error(spark, data_dir):
    person = tables(spark, data_dir).primary_person.select("PRSN_INJRY_SEV_ID", "PRSN_AGE").toPandas()
    got = {r.PRSN_INJRY_SEV_ID: r for r in estimates.approx_age_quantiles_job(spark, data_dir).collect()}
    for sev, grp in person.groupby("PRSN_INJRY_SEV_ID", dropna=False):
        key = None if (isinstance(sev, float) and math.isnan(sev)) else sev
        ages = grp["PRSN_AGE"].dropna().astype(int).values
        row = got[key]
        if len(ages) == 0:
            assert row.median_age is None and row.p90_age is None
            continue
        for q, v in [(0.5, row.median_age), (0.9, row.p90_age)]:
            assert v in set(ages)
            assert (ages <= v).sum() >= (q - 0.01) * len(ages)
            assert (ages < v).sum() <= (q + 0.01) * len(ages)


def test_heavy_hitters(spark, data_dir):
    units = tables(spark, data_dir).units.select("VEH_MAKE_ID").toPandas()
    n = len(units)
    counts = Counter(units["VEH_MAKE_ID"].dropna())
    got = {r.VEH_MAKE_ID: r.est_units for r in estimates.approx_top_makes_job(spark, data_dir).collect()}
    for make, c in counts.items():
        if c >= 0.01 * n:
            assert make in got
        if c < 0.005 * n:
            assert make not in got
    for make, est in got.items():
        assert abs(est - counts[make]) <= 0.0025 * n


def test_stratified_sample_bounds_and_repeatable(spark, data_dir):
    units = tables(spark, data_dir).units
    a = estimates.stratified_unit_sample_job(spark, data_dir, seed=7)
    b = estimates.stratified_unit_sample_job(spark, data_dir, seed=7)
    assert sorted(map(tuple, a.collect()), key=repr) == sorted(map(tuple, b.repartition(3).collect()), key=repr)
    sizes = Counter(r.VEH_BODY_STYL_ID for r in a.collect())
    strata = Counter(r.VEH_BODY_STYL_ID for r in units.select("VEH_BODY_STYL_ID").collect())
    for s, n in strata.items():
        assert abs(sizes.get(s, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2
    source = Counter(tuple(r) for r in units.select("CRASH_ID", "UNIT_NBR", "VEH_BODY_STYL_ID").collect())
    for row, k in Counter(tuple(r) for r in a.collect()).items():
        assert k <= source[row]


def _union_find_components(pairs):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_vin = defaultdict(list)
    for crash, vin in pairs:
        by_vin[vin].append(crash)
        find(crash)
    for crashes in by_vin.values():
        for c in crashes[1:]:
            parent[find(c)] = find(crashes[0])
    groups = defaultdict(list)
    for c in parent:
        groups[find(c)].append(c)
    return {c: (min(g), len(g)) for g in groups.values() if len(g) >= 2 for c in g}


def test_vin_components_brute_force(spark, data_dir):
    units = tables(spark, data_dir).units.select("CRASH_ID", "VIN").collect()
    pairs = []
    for r in units:
        if r.VIN is None:
            continue
        v = r.VIN.strip().upper()
        if len(v) == 17 and all(ch.isdigit() or ("A" <= ch <= "Z" and ch not in "IOQ") for ch in v) and len(set(v)) > 1:
            pairs.append((r.CRASH_ID, v))
    want = _union_find_components(set(pairs))
    got = {r.CRASH_ID: (r.component_id, r.component_size) for r in outcomes.vin_crash_components_job(spark, data_dir).collect()}
    assert got == want


def _auc(y, s):
    ranks = pd.Series(s).rank(method="average").values
    y = np.asarray(y)
    n1 = y.sum()
    n0 = len(y) - n1
    return (ranks[y == 1].sum() - n1 * (n1 + 1) / 2) / (n1 * n0)


def test_components_on_a_long_chain(spark):
    from crashlens.operators.graph import connected_components
    # A chain of 200 crashes, each sharing a vehicle with the next, plus a separate pair.
    edges = [(i, f"V{i}") for i in range(200)] + [(i + 1, f"V{i}") for i in range(199)]
    edges += [(1000, "W"), (1001, "W"), (1002, "X")]
    df = spark.createDataFrame(edges, "CRASH_ID long, VIN string")
    got = {r.CRASH_ID: (r.component_id, r.component_size) for r in connected_components(df, "CRASH_ID", "VIN").collect()}
    assert all(got[i] == (0, 200) for i in range(200))
    assert got[1000] == got[1001] == (1000, 2)
    assert got[1002] == (1002, 1)
