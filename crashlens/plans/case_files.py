"""Case files: one document per crash with everything known about it, for investigators and document stores.

Every table is brought together by crash once, its repeated rows are dropped there, and its rows are
gathered into one list per crash.  The joins then find all lists where they need them, so each
table is shuffled a single time.  The lists are as long as a crash is large: dozens of entries in a pile-up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.plans.common import tables
from crashlens.plans.crashes import current_crashes
from crashlens.session import new_run_dir

# Each list of a case file with the table it comes from and the fields of its entries.
PARTS = {
    "units": ("units", ["UNIT_NBR", "UNIT_DESC_ID", "VEH_MAKE_ID", "VEH_BODY_STYL_ID", "VIN", "VEH_HNR_FL"]),
    "persons": ("primary_person", ["UNIT_NBR", "PRSN_NBR", "PRSN_TYPE_ID", "PRSN_AGE", "PRSN_INJRY_SEV_ID"]),
    "charges": ("charges", ["UNIT_NBR", "PRSN_NBR", "CHARGE", "CITATION_NBR"]),
    "damages": ("damages", ["DAMAGED_PROPERTY"]),
}

# JSON keeps times to the microsecond, in UTC, whatever the session's time zone.
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "timeZone": "UTC"}


def entries(rows: DataFrame, fields: list[str], name: str) -> DataFrame:
    """(CRASH_ID, ``name``): the different rows of each crash as a list in order of ``fields``, NULL first.

    Rows that differ only in other columns all stay.  Entries of one field are plain values.
    """
    different = rows.repartition("CRASH_ID").distinct()
    # Structs, as a list of plain values would lose its NULLs.
    gathered = F.sort_array(F.collect_list(F.struct(*fields)))
    return different.groupBy("CRASH_ID").agg(
        (F.transform(gathered, lambda e: e[fields[0]]) if len(fields) == 1 else gathered).alias(name))


def case_files(current: DataFrame, parts: dict[str, DataFrame]) -> DataFrame:
    """One row per crash of ``current`` with its ``parts``; a crash without rows in a table has an empty list."""
    out = current.select("CRASH_ID", "CRASH_TS", "CNTY_NAME", "CRASH_SEV_ID", "NARRATIVE")
    for name, (table, fields) in PARTS.items():
        out = out.join(entries(parts[table], fields, name), "CRASH_ID", "left").withColumn(name, F.coalesce(name, F.array()))
    return out


# ---------------------------------------------------------------- jobs

def crash_case_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the case files as JSON Lines, one document per crash, and return them as stored."""
    t = tables(spark, data_dir)
    current = current_crashes(t.crashes.select("CRASH_ID", "RPT_VERSION", "CRASH_TS", "CNTY_NAME", "CRASH_SEV_ID", "NARRATIVE"))
    files, folder = case_files(current, {table: t.table(table) for table, _ in PARTS.values()}), new_run_dir(spark, "crash_case_files")
    files.write.options(**JSON_OPTIONS).json(folder)
    return spark.read.schema(files.schema).options(**JSON_OPTIONS).json(folder)
