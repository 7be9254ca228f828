"""Loading, previews, CSV round trip, the five sinks and the batch report."""

import json
import os

import pytest
from pyspark.sql import functions as F
from crashlens.sources.tables import MissingColumnError, load_table
from tests.oracle import rows_of


def test_missing_known_column_is_named(spark, odd, tmp_path):
    path = str(tmp_path / "damages")
    spark.read.parquet(f"{odd}/damages.parquet").drop("DAMAGED_PROPERTY").write.parquet(path)
    with pytest.raises(MissingColumnError, match="DAMAGED_PROPERTY"):
        load_table(spark, path, "damages")


def test_csv_roundtrip_odd_text(spark, tmp_path):
    # Made-up charge texts with spaces, quotes, commas, accents, empty and NULL values.
    rows = [(1, 1, 1, "  SPEEDING 74/55 ", "C1"), (1, 1, 2, 'SAID "NO", LEFT', ""),
            (2, 1, 1, "CONDUCCIÓN", None), (2, 1, 1, None, "x"), (3, 1, 1, "", "line\nbreak")]
    df = spark.createDataFrame(rows, "CRASH_ID bigint, UNIT_NBR int, PRSN_NBR int, CHARGE string, CITATION_NBR string")
    from crashlens.sources.csv import read_csv, write_csv
    from crashlens.sources.tables import table_schema
    write_csv(df, str(tmp_path / "c"))
    assert rows_of(read_csv(spark, str(tmp_path / "c"), schema=table_schema("charges"))) == rows_of(df)


def test_load_csv_switches(spark, tmp_path):
    from crashlens.sources.csv import load_csv
    path = tmp_path / "z.csv"
    # Made-up rows: a ZIP code with a leading zero, the text NA and an empty field.
    path.write_text("DRVR_ZIP,DEATH_CNT,NOTE\n01234,1,NA\n75001,,x\n")
    text = load_csv(spark, str(path))
    assert text.dtypes == [("DRVR_ZIP", "string"), ("DEATH_CNT", "string"), ("NOTE", "string")]
    assert [tuple(r) for r in text.collect()] == [("01234", "1", "NA"), ("75001", None, "x")]
    inferred = load_csv(spark, str(path), infer_schema=True)
    assert dict(inferred.dtypes)["DEATH_CNT"] == "int"
    assert load_csv(spark, str(path), header=False).count() == 3


def test_declared_schema_rejects_a_reordered_header(spark, tmp_path):
    from crashlens.sources.csv import read_csv, write_csv
    from crashlens.sources.tables import table_schema
    # Made-up charge rows written with the columns in another order.
    df = spark.createDataFrame([("X", 1, 1, 10, "C1")], "CHARGE string, UNIT_NBR int, PRSN_NBR int, "
                                                        "CRASH_ID bigint, CITATION_NBR string")
    write_csv(df, str(tmp_path / "c"))
    with pytest.raises(Exception, match="(?i)header|CSV"):
        read_csv(spark, str(tmp_path / "c"), schema=table_schema("charges")).collect()
