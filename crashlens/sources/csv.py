"""Comma-separated files with a header, read and written without losing text.

Spark's CSV defaults trim spaces on write and cannot tell NULL from an empty
string on a round trip.  These options keep leading and trailing spaces,
escape quotes by doubling them and allow line breaks inside quoted fields.

Result files follow the common convention (NULL is an empty field).  Table
copies that must survive a round trip exactly write NULL as ``\\N`` instead,
so that the empty string (written as ``""``) reads back as itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from crashlens.sources.tables import apply_known_types

CSV_COMMON_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "emptyValue": '""',
    "encoding": "UTF-8",
}

CSV_WRITE_OPTIONS = dict(CSV_COMMON_OPTIONS, ignoreLeadingWhiteSpace="false",
                         ignoreTrailingWhiteSpace="false")

# Reading keeps each file splittable (one line per record), so a large input
# file is read by many tasks; ``multiline`` readers below opt into quoted line
# breaks, which makes each file one task.
CSV_READ_OPTIONS = dict(CSV_COMMON_OPTIONS, ignoreLeadingWhiteSpace="false",
                        ignoreTrailingWhiteSpace="false", inferSchema="false",
                        multiLine="false", mode="PERMISSIVE")
# Reading maps a quoted empty field back to the empty string.
CSV_READ_OPTIONS["emptyValue"] = ""


# The NULL marker of exact table copies.
NULL_MARKER = "\\N"


def write_csv(df: DataFrame, path: str, mode: str = "errorifexists", null_value: str = NULL_MARKER) -> None:
    """Write ``df`` as headered CSV files, one per partition, NULL as ``null_value``."""
    df.write.mode(mode).options(**CSV_WRITE_OPTIONS).option("nullValue", null_value).csv(path)


def read_csv(spark: SparkSession, path: str, schema: T.StructType | None = None,
             table: str | None = None, null_value: str = NULL_MARKER, multiline: bool = True) -> DataFrame:
    """Read headered CSV files written with ``null_value`` as the NULL marker.

    With ``schema`` the header must name exactly those columns (checked by
    name, not position).  With ``table`` the text columns are cast by name to
    that crash table's declared types.  Without either, all columns are text.
    ``multiline`` allows line breaks inside quoted fields; each file is then
    read by one task, which suits folders of many part files as ``write_csv``
    leaves them.
    """
    reader = spark.read.options(**CSV_READ_OPTIONS).option("nullValue", null_value) \
        .option("multiLine", str(multiline).lower())
    if schema is not None:
        return reader.option("enforceSchema", "false").schema(schema).csv(path)
    df = reader.csv(path)
    if table is not None:
        return apply_known_types(df, table, lenient=True)
    return df


def load_csv(spark: SparkSession, path: str, header: bool = True, infer_schema: bool = False,
             multiline: bool = False) -> DataFrame:
    """Read CSV files as delivered: NULL is an empty field, 'NA' stays text.

    ``header`` takes column names from the first line; ``infer_schema`` runs
    Spark's extra inference pass over the data (off by default: crash tables
    are better read as text and cast by name, see ``tables.load_table``, since
    inference turns ZIP codes such as 01234 into numbers).
    """
    return spark.read.options(**CSV_READ_OPTIONS).option("nullValue", "") \
        .option("header", str(header).lower()).option("inferSchema", str(infer_schema).lower()) \
        .option("multiLine", str(multiline).lower()).csv(path)
