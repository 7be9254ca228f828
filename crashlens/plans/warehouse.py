"""Tables made for others to use: a consistent set of crash tables, and person records fit for publication.

The build gives each input row one fate and keeps them all: a table's folder is partitioned by
``fate``, so ``<table>/fate=loaded`` is the clean table and ``<table>/fate=orphan`` its quarantine.
Parents are built first, and children look for their keys among the parent rows that were
loaded, so the children of an orphan are orphans too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from crashlens.functions.labels import age_band
from crashlens.functions.times import utc_date
from crashlens.plans.common import run_concurrently, store, tables
from crashlens.plans.crashes import current_crashes
from crashlens.session import new_run_dir

UNIT, PERSON = ["CRASH_ID", "UNIT_NBR"], ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]

# Each table with its parent and their common key; tables of one step do not depend on each other.
BUILD_STEPS = [
    {"crashes": (None, [])},
    {"crash_conditions": ("crashes", ["CRASH_ID", "RPT_VERSION"]), "units": ("crashes", ["CRASH_ID"]), "damages": ("crashes", ["CRASH_ID"])},
    {"primary_person": ("units", UNIT), "endorsements": ("units", UNIT), "restrictions": ("units", UNIT)},
    {"charges": ("primary_person", PERSON), "driver_licences": ("primary_person", PERSON)},
]

# Tables that keep only the rows of each crash's latest report.
VERSIONED = ["crashes", "crash_conditions"]


def with_fate(rows: DataFrame, versions: DataFrame | None, parent: DataFrame | None, key: list[str]) -> DataFrame:
    """Each different row once, with its ``fate``: superseded, orphan or loaded.

    ``versions`` holds the highest ``RPT_VERSION`` per crash, ``parent`` the rows loaded into the parent table.
    Rows are dealt out by ``key``, which brings equal rows together too, so whole rows are moved only once.
    Keys take little room in a file and are many, so they are merged and never sent to every task.
    """
    out, fate = rows.repartition(*(key or ["CRASH_ID"])).distinct(), F.lit("loaded")
    if parent is not None:
        known = parent.select(*key).distinct().withColumn("__known", F.lit(True)).hint("merge")
        out, fate = out.join(known, key, "left"), F.when(F.col("__known").isNull(), "orphan").otherwise(fate)
    if versions is not None:
        out = out.join(versions.select("CRASH_ID", F.col("RPT_VERSION").alias("__latest")).hint("merge"), "CRASH_ID", "left")
        fate = F.when(F.col("RPT_VERSION") < F.col("__latest"), "superseded").otherwise(fate)
    return out.select(*rows.columns, fate.alias("fate"))


def build_warehouse(frames: dict[str, DataFrame], out_dir: str) -> DataFrame:
    """Write every table to ``out_dir`` with the fate of its rows; returns how many rows met which."""
    spark = frames["crashes"].sparkSession
    versions = frames["crashes"].groupBy("CRASH_ID").agg(F.max("RPT_VERSION").alias("RPT_VERSION"))

    def stored(name: str) -> DataFrame:
        return spark.read.schema(StructType([*frames[name].schema, StructField("fate", StringType())])).parquet(f"{out_dir}/{name}")

    def build(name: str, parent: str | None, key: list[str]):
        def task():
            above = stored(parent).filter("fate = 'loaded'") if parent else None
            with_fate(frames[name], versions if name in VERSIONED else None, above, key) \
                .write.partitionBy("fate").parquet(f"{out_dir}/{name}")
            n, kept = frames[name].count(), {r.fate: r["count"] for r in stored(name).groupBy("fate").count().collect()}
            return name, n, n - sum(kept.values()), *(kept.get(fate, 0) for fate in ("superseded", "orphan", "loaded"))
        return task

    report = []
    for step in BUILD_STEPS:
        report += run_concurrently([build(name, *above) for name, above in step.items()])
    return spark.createDataFrame(report, "table_name string, input_rows bigint, repeated_rows bigint, superseded_rows bigint, "
                                         "orphan_rows bigint, loaded_rows bigint")


def loaded_table(spark: SparkSession, out_dir: str, name: str) -> DataFrame:
    """The clean rows of a built table, with its own columns."""
    return spark.read.parquet(f"{out_dir}/{name}").filter("fate = 'loaded'").drop("fate")


GROUP = ["CNTY_NAME", "crash_year", "age_band", "PRSN_GNDR_ID"]


def _with_group_size(records: DataFrame) -> DataFrame:
    """Records with the number of different people among those equal to them in ``GROUP``, NULL equal to NULL."""
    sizes = records.groupBy(*[F.col(c).alias(f"__{c}") for c in GROUP]).agg(F.countDistinct(*PERSON).alias("people"))
    same = F.lit(True)
    for c in GROUP:
        same = same & F.col(c).eqNullSafe(F.col(f"__{c}"))
    return records.join(sizes, same).drop(*[f"__{c}" for c in GROUP])


def public_person_release(person: DataFrame, current: DataFrame, smallest: int = 10) -> DataFrame:
    """Person records in which county, year, age band and gender never single out fewer than ``smallest`` people.

    Records of smaller groups first lose their county and are grouped again; what is still too
    small is left out.  Nothing but the group and the injury is released.
    """
    crash = current.select("CRASH_ID", "CNTY_NAME", F.year(utc_date("CRASH_TS")).alias("crash_year"))
    records = person.distinct().join(crash, "CRASH_ID").select(
        *PERSON, "CNTY_NAME", "crash_year", age_band("PRSN_AGE").alias("age_band"), "PRSN_GNDR_ID", "PRSN_INJRY_SEV_ID")
    coarser = _with_group_size(records).withColumn("CNTY_NAME", F.when(F.col("people") >= smallest, F.col("CNTY_NAME"))).drop("people")
    return _with_group_size(coarser).filter(F.col("people") >= smallest).select(*GROUP, "PRSN_INJRY_SEV_ID")


# ---------------------------------------------------------------- jobs

def crash_warehouse_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the nine crash tables that reports should run on, and account for every input row."""
    t = tables(spark, data_dir)
    return build_warehouse({name: t.table(name) for step in BUILD_STEPS for name in step}, new_run_dir(spark, "crash_warehouse"))


def public_person_release_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the person records for open publication."""
    t = tables(spark, data_dir)
    released = public_person_release(t.primary_person, current_crashes(t.crashes.drop("NARRATIVE")))
    return spark.read.parquet(store(spark, "public_person_release", released))
