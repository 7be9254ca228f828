"""Data-quality jobs: duplicates, orphans, dictionary validation and label profiles.

Counts that accompany a write are taken from the stored Parquet files, whose
footers hold them.  Spark chooses by size how the
data dictionary is joined.  Which columns are checked is
decided from the dictionary's distinct field names (at most one per column
of a table) before the plan is built.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BooleanType, StringType, StructField, StructType

from crashlens.functions.labels import clean_label, first_digits_int, lenient_int
from crashlens.plans.common import run_concurrently, tables
from crashlens.session import new_run_dir
from crashlens.sources.tables import CRASH_TABLES

# Relations checked for orphans: (name, child, parent, key).
RELATIONS = [
    ("units->crashes", "units", "crashes", ["CRASH_ID"]),
    ("primary_person->units", "primary_person", "units", ["CRASH_ID", "UNIT_NBR"]),
    ("charges->primary_person", "charges", "primary_person", ["CRASH_ID", "UNIT_NBR", "PRSN_NBR"]),
    ("damages->crashes", "damages", "crashes", ["CRASH_ID"]),
    ("endorsements->units", "endorsements", "units", ["CRASH_ID", "UNIT_NBR"]),
    ("restrictions->units", "restrictions", "units", ["CRASH_ID", "UNIT_NBR"]),
]

# Tables whose coded columns are validated against the dictionary.
VALIDATED_TABLES = ["crashes", "units", "primary_person", "endorsements", "restrictions"]


def remove_exact_duplicates(frames: dict[str, DataFrame], out_dir: str) -> list[tuple]:
    """Write one copy of each distinct row of every table to ``out_dir/<table>``.

    Returns (table_name, row_count, distinct_rows, removed_rows) per table.
    """
    def copy(name: str, df: DataFrame):
        def task():
            df.distinct().write.mode("errorifexists").parquet(f"{out_dir}/{name}")
            n_in, n_out = df.count(), df.sparkSession.read.parquet(f"{out_dir}/{name}").count()
            return name, n_in, n_out, n_in - n_out
        return task

    return run_concurrently([copy(n, df) for n, df in frames.items()])


def orphans(child: DataFrame, parent: DataFrame, key: list[str]) -> DataFrame:
    """Child rows with no parent row of equal key; a NULL key part never matches.

    Both sides are sorted and merged: keys take little room in a file, so Spark would take
    millions of them for a table small enough to pass through the driver.
    """
    return child.join(parent.select(*key).hint("merge"), key, "left_anti")


def code_book_fields(code_book: DataFrame, columns: list[str]) -> list[str]:
    """The columns among ``columns`` that the dictionary describes."""
    names = code_book.select("FIELD_NAME").distinct() \
        .filter(F.col("FIELD_NAME").isin(columns)).collect()
    present = {r.FIELD_NAME for r in names}
    return [c for c in columns if c in present]


def dictionary_labels(code_book: DataFrame) -> DataFrame:
    """The distinct (FIELD_NAME, CODE_LABEL) pairs."""
    return code_book.select("FIELD_NAME", "CODE_LABEL").distinct()


def flag_invalid_labels(df: DataFrame, labels: DataFrame, checked: list[str]) -> DataFrame:
    """Add ``failed_columns``: the checked columns whose non-NULL value ``labels`` lacks.

    ``labels`` holds (FIELD_NAME, CODE_LABEL) pairs, see ``dictionary_labels``.
    """
    out = df
    for i, col in enumerate(checked):
        valid = labels.filter(F.col("FIELD_NAME") == col) \
            .select(F.col("CODE_LABEL").alias(f"__v{i}"), F.lit(True).alias(f"__ok{i}"))
        out = out.join(valid, F.col(col) == F.col(f"__v{i}"), "left").drop(f"__v{i}")
    bad = [F.when(F.col(c).isNotNull() & F.col(f"__ok{i}").isNull(), F.lit(c)) for i, c in enumerate(checked)]
    out = out.withColumn("failed_columns", F.array_compact(F.array(*bad)) if bad else F.array().cast("array<string>"))
    return out.drop(*[f"__ok{i}" for i in range(len(checked))])


def bad_label_counts(flagged: DataFrame, table: str, checked: list[str]) -> DataFrame:
    """(table_name, column_name, bad_value, bad_rows) over rows flagged by ``flag_invalid_labels``."""
    if not checked:
        return flagged.sparkSession.createDataFrame(
            [], "table_name string, column_name string, bad_value string, bad_rows bigint")
    pairs = F.array_compact(F.array(*[
        F.when(F.array_contains("failed_columns", c),
               F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("bad_value")))
        for c in checked]))
    exploded = flagged.select(F.explode(pairs).alias("p")).select("p.*")
    return exploded.groupBy("column_name", "bad_value").agg(F.count(F.lit(1)).alias("bad_rows")) \
        .select(F.lit(table).alias("table_name"), "column_name", "bad_value", "bad_rows")


def validate_labels(frames: dict[str, DataFrame], code_book: DataFrame, out_dir: str) -> DataFrame:
    """Quarantine rows with labels the dictionary lacks, apart from the rest.

    Each table is written once, to ``out_dir/<table>``, partitioned by ``valid``: rows with an
    unknown label and their ``failed_columns`` lie in ``valid=false``, all others in ``valid=true``.
    Returns the bad values with their row counts, read from the quarantined rows.
    """
    labels = dictionary_labels(code_book)
    described = set(code_book_fields(code_book, sorted({c for df in frames.values() for c in df.columns})))
    checked = {name: [c for c, t in df.dtypes if t == "string" and c in described] for name, df in frames.items()}

    def write(name: str):
        def task():
            valid = F.size("failed_columns") == 0
            flag_invalid_labels(frames[name], labels, checked[name]).withColumn("valid", valid) \
                .withColumn("failed_columns", F.when(~valid, F.col("failed_columns"))) \
                .write.mode("errorifexists").partitionBy("valid").parquet(f"{out_dir}/{name}")
        return task

    run_concurrently([write(name) for name in frames])
    return reduce(DataFrame.unionByName, [
        bad_label_counts(validated_rows(df, out_dir, name, valid=False), name, checked[name]) for name, df in frames.items()])


def validated_rows(df: DataFrame, out_dir: str, name: str, valid: bool) -> DataFrame:
    """The valid rows of a validated table, as they were in ``df``, or those in quarantine with their ``failed_columns``."""
    schema = StructType([*df.schema, StructField("failed_columns", ArrayType(StringType())), StructField("valid", BooleanType())])
    rows = df.sparkSession.read.schema(schema).parquet(f"{out_dir}/{name}").filter(F.col("valid") == valid)
    return rows.drop("valid", "failed_columns") if valid else rows.drop("valid")


def sentinel_profile(df: DataFrame, table: str) -> DataFrame:
    """NULL, 'NA', 'UNKNOWN' and blank counts of every string column, in one pass."""
    cols = [c for c, t in df.dtypes if t == "string"]
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for i, c in enumerate(cols):
        v = F.col(c)
        aggs += [F.count(F.when(v.isNull(), 1)).alias(f"n{i}"), F.count(F.when(v == "NA", 1)).alias(f"a{i}"),
                 F.count(F.when(v == "UNKNOWN", 1)).alias(f"u{i}"),
                 F.count(F.when(F.trim(v) == "", 1)).alias(f"b{i}")]
    one = df.agg(*aggs)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                                        F.col(f"a{i}").alias("na_count"), F.col(f"u{i}").alias("unknown_count"),
                                        F.col(f"b{i}").alias("blank_count")) for i, c in enumerate(cols)]))
    return one.select(F.col("__rows").alias("row_count"), rows.alias("r")).select(
        F.lit(table).alias("table_name"), "r.column_name", "row_count", "r.null_count", "r.na_count",
        "r.unknown_count", "r.blank_count")


def damage_level_parse(units: DataFrame) -> DataFrame:
    """Each damage label with its bare-number level, first-digits level and occurrences."""
    labels = units.select(F.explode(F.array("VEH_DMAG_SCL_1_ID", "VEH_DMAG_SCL_2_ID")).alias("damage_label"))
    counts = labels.groupBy("damage_label").agg(F.count(F.lit(1)).alias("label_rows"))
    return counts.select("damage_label", lenient_int("damage_label").alias("coded_level"),
                         first_digits_int("damage_label").alias("stated_level"), "label_rows")


def label_normalization_map(frames: dict[str, DataFrame], code_book: DataFrame) -> DataFrame:
    """Raw labels of dictionary columns, their trimmed upper-case form and whether it is known."""
    parts = []
    for name, df in frames.items():
        checked = code_book_fields(code_book, [c for c, t in df.dtypes if t == "string"])
        if not checked:
            continue
        pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value"))
                                    for c in checked]))
        values = df.select(pairs.alias("p")).select("p.*").filter(F.col("raw_value").isNotNull())
        counts = values.groupBy("column_name", "raw_value").agg(F.count(F.lit(1)).alias("rows"))
        parts.append(counts.select(F.lit(name).alias("table_name"), "*"))
    raw = reduce(DataFrame.unionByName, parts).withColumn("clean_value", clean_label("raw_value"))
    known = code_book.select(F.col("FIELD_NAME").alias("column_name"),
                             F.col("CODE_LABEL").alias("clean_value")).distinct() \
        .withColumn("in_code_book", F.lit(True))
    out = raw.join(known, ["column_name", "clean_value"], "left")
    return out.select("table_name", "column_name", "raw_value", "clean_value", "rows",
                      F.coalesce("in_code_book", F.lit(False)).alias("in_code_book"))


# ---------------------------------------------------------------- jobs

def exact_duplicate_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write clean copies of the seven crash tables and report rows removed."""
    t = tables(spark, data_dir)
    report = remove_exact_duplicates({n: t.table(n) for n in CRASH_TABLES},
                                     new_run_dir(spark, "exact_duplicate_removal"))
    return spark.createDataFrame(report, "table_name string, row_count bigint, distinct_rows bigint, "
                                         "removed_rows bigint")


def orphan_references(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and quarantine child rows whose parent crash, unit or person is missing."""
    t = tables(spark, data_dir)
    out_dir = new_run_dir(spark, "orphan_references")

    def check(relation: str, child: str, parent: str, key: list[str]):
        def task():
            path = f"{out_dir}/{child}_to_{parent}"
            orphans(t.table(child), t.table(parent), key).write.mode("errorifexists").parquet(path)
            return relation, t.table(child).count(), spark.read.parquet(path).count()
        return task

    for name in {n for _, c, p, _ in RELATIONS for n in (c, p)}:
        t.table(name)
    report = run_concurrently([check(*rel) for rel in RELATIONS])
    return spark.createDataFrame(report, "relation string, child_rows bigint, orphan_rows bigint")


def label_validation_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate coded labels against the dictionary; quarantine rows with unknown labels."""
    t = tables(spark, data_dir)
    return validate_labels({n: t.table(n) for n in VALIDATED_TABLES}, t.code_book,
                           new_run_dir(spark, "label_validation_quarantine"))


def sentinel_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing-value markers per string column of units and primary_person."""
    t = tables(spark, data_dir)
    return sentinel_profile(t.units, "units").unionByName(sentinel_profile(t.primary_person, "primary_person"))


def damage_level_parse_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each damage label reads as a level under both rules."""
    return damage_level_parse(tables(spark, data_dir).units)


def label_normalization_map_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map raw vehicle and person labels to their clean form."""
    t = tables(spark, data_dir)
    return label_normalization_map({"units": t.units, "primary_person": t.primary_person}, t.code_book)
