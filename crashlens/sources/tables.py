"""The crash tables: their known columns, typed loading and a lazy table set.

Known columns are cast by name to their declared types; every other column
passes through unchanged.  Labels stay text exactly as delivered: ``'NA'``,
``'UNKNOWN'``, empty or space-led values are values, not NULL.  Loading
never runs an inference pass, so it starts no job.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

BIGINT, INT, STRING, TIMESTAMP, DOUBLE = "bigint", "int", "string", "timestamp", "double"

# Declared types of the known columns of each crash table, in file order.
KNOWN_COLUMNS: dict[str, list[tuple[str, str]]] = {
    "crashes": [
        ("CRASH_ID", BIGINT), ("RPT_VERSION", INT), ("CRASH_TS", TIMESTAMP),
        ("RPT_RECEIVED_TS", TIMESTAMP), ("CNTY_NAME", STRING), ("CITY_NAME", STRING),
        ("CRASH_SEV_ID", STRING), ("CRASH_SPEED_LIMIT", INT), ("NARRATIVE", STRING),
    ],
    "units": [
        ("CRASH_ID", BIGINT), ("UNIT_NBR", INT), ("UNIT_DESC_ID", STRING), ("VEH_PARKED_FL", STRING),
        ("VEH_HNR_FL", STRING), ("VEH_LIC_STATE_ID", STRING), ("VIN", STRING), ("VEH_MOD_YEAR", INT),
        ("VEH_COLOR_ID", STRING), ("VEH_MAKE_ID", STRING), ("VEH_MOD_ID", STRING),
        ("VEH_BODY_STYL_ID", STRING), ("OWNR_ZIP", STRING), ("FIN_RESP_TYPE_ID", STRING),
        ("VEH_DMAG_SCL_1_ID", STRING), ("VEH_DMAG_SCL_2_ID", STRING), ("CONTRIB_FACTR_1_ID", STRING),
        ("CONTRIB_FACTR_2_ID", STRING), ("TOT_INJRY_CNT", INT), ("DEATH_CNT", INT),
    ],
    "primary_person": [
        ("CRASH_ID", BIGINT), ("UNIT_NBR", INT), ("PRSN_NBR", INT), ("PRSN_TYPE_ID", STRING),
        ("PRSN_OCCPNT_POS_ID", STRING), ("PRSN_INJRY_SEV_ID", STRING), ("PRSN_AGE", INT),
        ("PRSN_ETHNICITY_ID", STRING), ("PRSN_GNDR_ID", STRING), ("PRSN_REST_ID", STRING),
        ("PRSN_AIRBAG_ID", STRING), ("PRSN_HELMET_ID", STRING), ("PRSN_ALC_RSLT_ID", STRING),
        ("PRSN_BAC_TEST_RSLT", DOUBLE), ("PRSN_DEATH_TIME", STRING), ("TOT_INJRY_CNT", INT),
        ("DEATH_CNT", INT), ("DRVR_LIC_TYPE_ID", STRING), ("DRVR_LIC_STATE_ID", STRING),
        ("DRVR_LIC_CLS_ID", STRING), ("DRVR_ZIP", STRING),
    ],
    "charges": [
        ("CRASH_ID", BIGINT), ("UNIT_NBR", INT), ("PRSN_NBR", INT), ("CHARGE", STRING),
        ("CITATION_NBR", STRING),
    ],
    "damages": [("CRASH_ID", BIGINT), ("DAMAGED_PROPERTY", STRING)],
    "endorsements": [("CRASH_ID", BIGINT), ("UNIT_NBR", INT), ("DRVR_LIC_ENDORS_ID", STRING)],
    "restrictions": [("CRASH_ID", BIGINT), ("UNIT_NBR", INT), ("DRVR_LIC_RESTRIC_ID", STRING)],
    "crash_conditions": [
        ("CRASH_ID", BIGINT), ("RPT_VERSION", INT), ("LIGHT_COND_ID", STRING), ("WTHR_COND_ID", STRING),
        ("SURF_COND_ID", STRING),
    ],
    "driver_licences": [("CRASH_ID", BIGINT), ("UNIT_NBR", INT), ("PRSN_NBR", INT), ("DRVR_LIC_NBR", STRING)],
    "code_book": [("FIELD_NAME", STRING), ("CODE_LABEL", STRING), ("CODE_CLASS", STRING)],
}

# The six tables the batch report reads, in the order the report loads them.
REPORT_TABLES = ["units", "primary_person", "charges", "damages", "endorsements", "restrictions"]

# All crash tables (the six report tables plus the crash report feed).
CRASH_TABLES = ["crashes"] + REPORT_TABLES


_SPARK_TYPES = {
    BIGINT: T.LongType(), INT: T.IntegerType(), STRING: T.StringType(),
    TIMESTAMP: T.TimestampType(), DOUBLE: T.DoubleType(),
}


class MissingColumnError(ValueError):
    """A table lacks a column that a job needs."""


def table_schema(name: str) -> T.StructType:
    """The declared schema of a crash table's known columns."""
    return T.StructType([
        T.StructField(col, _SPARK_TYPES[typ], True) for col, typ in KNOWN_COLUMNS[name]
    ])


def require_columns(df: DataFrame, columns, table: str = "table") -> None:
    """Fail with the column's name when ``df`` lacks any of ``columns``."""
    present = set(df.columns)
    missing = [c for c in columns if c not in present]
    if missing:
        raise MissingColumnError(f"{table} is missing required column(s): {', '.join(missing)}")


def apply_known_types(df: DataFrame, name: str, required=None, lenient: bool = False) -> DataFrame:
    """Cast the known columns of table ``name`` by name; other columns pass through.

    ``required`` lists the columns that must be present (all known columns by
    default).  ``lenient`` reads text that does not parse as NULL, as a
    permissive CSV reader does; otherwise a bad value fails the job.
    """
    known = dict(KNOWN_COLUMNS[name])
    require_columns(df, list(known) if required is None else required, name)
    types = dict(df.dtypes)
    exprs = []
    for col in df.columns:
        want = known.get(col)
        if want is None or types[col] == want:
            exprs.append(F.col(col))
        elif lenient and types[col] == "string":
            exprs.append(F.col(col).try_cast(want).alias(col))
        else:
            exprs.append(F.col(col).cast(want).alias(col))
    return df.select(*exprs)


def load_table(spark: SparkSession, path: str, name: str, fmt: str = "parquet",
               required=None, options: dict | None = None) -> DataFrame:
    """Load one crash table from ``path`` with its known columns typed by name.

    ``fmt`` is any Spark file format.  CSV is read with its header as text
    (no inference pass) and then cast by name, because a CSV schema binds by
    position and the files may hold columns we do not know.
    """
    reader = spark.read.format(fmt)
    if fmt == "csv":
        from crashlens.sources.csv import CSV_READ_OPTIONS
        reader = reader.options(**CSV_READ_OPTIONS)
    if options:
        reader = reader.options(**options)
    df = reader.load(path)
    return apply_known_types(df, name, required=required, lenient=(fmt == "csv"))


def table_path(data_dir: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives in a folder of one file (or folder) per table."""
    return f"{data_dir.rstrip('/')}/{name}.{fmt}"


class CrashTables:
    """The crash tables of one folder, each loaded on first use.

    ``paths`` may map table names to explicit locations (as a job
    configuration does); other tables are found as ``<data_dir>/<name>.<fmt>``.
    """

    def __init__(self, spark: SparkSession, data_dir: str | None = None, fmt: str = "parquet",
                 paths: dict[str, str] | None = None, required: dict[str, list[str]] | None = None):
        self.spark = spark
        self.data_dir = data_dir
        self.fmt = fmt
        self.paths = dict(paths or {})
        self.required = dict(required or {})
        self._frames: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        if name in self.paths:
            return self.paths[name]
        if self.data_dir is None:
            raise ValueError(f"no location given for table {name}")
        return table_path(self.data_dir, name, self.fmt)

    def table(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = load_table(self.spark, self.path(name), name, self.fmt,
                                            required=self.required.get(name))
        return self._frames[name]

    def __getitem__(self, name: str) -> DataFrame:
        return self.table(name)

    @property
    def crashes(self) -> DataFrame:
        return self.table("crashes")

    @property
    def units(self) -> DataFrame:
        return self.table("units")

    @property
    def primary_person(self) -> DataFrame:
        return self.table("primary_person")

    @property
    def charges(self) -> DataFrame:
        return self.table("charges")

    @property
    def damages(self) -> DataFrame:
        return self.table("damages")

    @property
    def endorsements(self) -> DataFrame:
        return self.table("endorsements")

    @property
    def restrictions(self) -> DataFrame:
        return self.table("restrictions")

    @property
    def code_book(self) -> DataFrame:
        return self.table("code_book")
