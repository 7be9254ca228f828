"""Data-quality jobs against SQL statements and brute-force checks."""

import pytest
from pyspark.sql import functions as F

from crashlens.plans import quality
from crashlens.plans.common import tables
from crashlens.plans.sql import load
from tests.oracle import assert_same, rows_of

SQL_JOBS = {
    "exact_duplicate_removal": quality.exact_duplicate_removal,
    "orphan_references": quality.orphan_references,
    "damage_level_parse": quality.damage_level_parse_job,
}


@pytest.mark.parametrize("name", sorted(SQL_JOBS))
@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_quality_matches_sql(spark, request, folder, name):
    data_dir = request.getfixturevalue(folder)
    assert_same(SQL_JOBS[name](spark, data_dir), data_dir, load(name))


def _brute_bad_values(data_dir):
    """Every (table, column, value) the dictionary lacks, counted row by row in SQL."""
    con_tables = ["crashes", "units", "primary_person", "endorsements", "restrictions"]
    want = []
    from tests.oracle import duck
    con = duck(data_dir)
    fields = {r[0] for r in con.execute("SELECT DISTINCT FIELD_NAME FROM code_book").fetchall()}
    for t in con_tables:
        cols = [r[0] for r in con.execute(f"DESCRIBE {t}").fetchall() if r[1] == "VARCHAR" and r[0] in fields]
        for c in cols:
            want += con.execute(f"""
                SELECT '{t}', '{c}', {c}, count(*) FROM {t}
                WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT CODE_LABEL FROM code_book WHERE FIELD_NAME = '{c}')
                GROUP BY {c}""").fetchall()
    con.close()
    return sorted(want, key=repr)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_label_validation_against_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = sorted((tuple(r) for r in quality.label_validation_quarantine(spark, data_dir).collect()), key=repr)
    assert got == _brute_bad_values(data_dir)


def test_sentinel_profile_brute_force(spark, odd):
    t = tables(spark, odd)
    got = {(r.table_name, r.column_name): r for r in quality.sentinel_profile_job(spark, odd).collect()}
    for name in ["units", "primary_person"]:
        rows = t.table(name).collect()
        for c, typ in t.table(name).dtypes:
            if typ != "string":
                continue
            vals = [r[c] for r in rows]
            r = got[(name, c)]
            assert r.row_count == len(vals)
            assert r.null_count == sum(v is None for v in vals)
            assert r.na_count == sum(v == "NA" for v in vals)
            assert r.unknown_count == sum(v == "UNKNOWN" for v in vals)
            assert r.blank_count == sum(v is not None and v.strip(" ") == "" for v in vals)


def test_normalization_map_brute_force(spark, odd):
    t = tables(spark, odd)
    book = {(r.FIELD_NAME, r.CODE_LABEL) for r in t.code_book.collect()}
    fields = {f for f, _ in book}
    got = {(r.table_name, r.column_name, r.raw_value): r for r in quality.label_normalization_map_job(spark, odd).collect()}
    expected = {}
    for name in ["units", "primary_person"]:
        for row in t.table(name).collect():
            for c in row.asDict():
                v = row[c]
                if c in fields and isinstance(v, str):
                    expected[(name, c, v)] = expected.get((name, c, v), 0) + 1
    assert set(got) == set(expected)
    for k, n in expected.items():
        clean = k[2].strip(" ").upper()
        assert got[k].rows == n and got[k].clean_value == clean
        assert got[k].in_code_book == ((k[1], clean) in book)
        assert clean.strip(" ").upper() == clean


def test_quarantine_and_clean_tables_split_rows(spark, odd, tmp_path):
    t = tables(spark, odd)
    quality.validate_labels({"units": t.units}, t.code_book, str(tmp_path))
    clean, quarantine = (quality.validated_rows(t.units, str(tmp_path), "units", valid) for valid in (True, False))
    assert clean.columns == t.units.columns and clean.count() + quarantine.count() == t.units.count()
    assert quarantine.filter("failed_columns IS NULL OR size(failed_columns) = 0").count() == 0
    assert rows_of(clean.unionByName(quarantine.drop("failed_columns"))) == rows_of(t.units)


def test_duplicate_removal_of_empty_tables(spark, tmp_path):
    empty = {n: spark.createDataFrame([], "CRASH_ID bigint, NAME string") for n in ("a", "b", "c")}
    assert quality.remove_exact_duplicates(empty, str(tmp_path / "out")) == [(n, 0, 0, 0) for n in empty]


def test_orphans_are_found_without_sending_parents_to_every_task(spark):
    child = spark.range(6).selectExpr("nullif(id DIV 2, 2) AS CRASH_ID", "id AS place")
    found = quality.orphans(child, spark.range(1).selectExpr("id AS CRASH_ID", "'x' AS CNTY_NAME"), ["CRASH_ID"])
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    assert sorted(r.place for r in found.collect()) == [2, 3, 4, 5]
