"""The reusable operators applied to general business tables.

Each function takes a Spark session and a folder of Parquet tables and shows
one operator on the order, line-item, part and event tables, so the operators
can be checked on data that has nothing to do with crashes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.functions.labels import any_contains as any_contains_expr
from crashlens.operators.joins import exclude_labels as exclude_labels_op
from crashlens.operators.joins import join_count as join_count_op
from crashlens.operators.ranking import keep_most_frequent as keep_most_frequent_op
from crashlens.operators.ranking import rank_slice as rank_slice_op
from crashlens.operators.ranking import top_groups as top_groups_op
from crashlens.operators.ranking import top_per_group as top_per_group_op


def _read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def top_suppliers(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """The five suppliers with the most line items."""
    return top_groups_op(_read(spark, data_dir, "lineitem"), "l_suppkey", k)


def brand_size_ranks(spark: SparkSession, data_dir: str, first: int = 3, last: int = 5) -> DataFrame:
    """Part brands ranked third to fifth by total size."""
    part = _read(spark, data_dir, "part")
    return rank_slice_op(part, "p_brand", F.col("p_size").cast("bigint"), first, last, name="total_size")


def top_event_type_per_user(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most common event type of each user."""
    return top_per_group_op(_read(spark, data_dir, "events"), "user_id", "event_type", 1)


def orders_of_top_customers(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    """Orders of the ten customers with the most orders."""
    return keep_most_frequent_op(_read(spark, data_dir, "orders"), "o_custkey", k)


def order_line_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Line item and order pairs per order priority and return flag."""
    lineitem = _read(spark, data_dir, "lineitem").select("l_orderkey", "l_returnflag")
    orders = _read(spark, data_dir, "orders").select("o_orderkey", "o_orderpriority")
    return join_count_op([lineitem, orders], [["l_orderkey"], ["o_orderkey"]],
                         by=["o_orderpriority", "l_returnflag"], name="pair_count")


def parts_containing(spark: SparkSession, data_dir: str, text: str = "ring") -> DataFrame:
    """Parts whose name or type contains a text (case-sensitive)."""
    part = _read(spark, data_dir, "part")
    return part.filter(any_contains_expr(["p_name", "p_type"], text)).select("p_partkey", "p_name", "p_type")


def specified_priority_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders whose priority is known and not '4-NOT SPECIFIED'."""
    return exclude_labels_op(_read(spark, data_dir, "orders"), {"o_orderpriority": ["4-NOT SPECIFIED"]})
