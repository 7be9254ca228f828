"""Connected components by hooking and pointer jumping.

Every node carries a label, at first its own id.  In each round a node takes the
smallest label found among its neighbours, passes it on to the node its own label
names, and then takes the label of its label.  Passing labels on merges whole
groups at once, so rounds grow with the logarithm of the longest chain of links,
whatever the order of the ids.

A round is hash aggregates, which reduce a node with very many links map-side, and
joins that Spark can split where one side is skewed.  Labels are checkpointed each
round to the session's shared checkpoint folder, so plans stay short and a lost
executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crashlens.session import ensure_checkpoint_dir


def link_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """(node, component) for every node that a link names; component is the smallest node reachable.

    ``links`` holds pairs of node ids of one type.  Repeats and links of a node to
    itself are harmless; pairs with a NULL are ignored.
    """
    ensure_checkpoint_dir(links.sparkSession)
    pairs = links.select(F.col(left).alias("node"), F.col(right).alias("other")).where("node IS NOT NULL AND other IS NOT NULL")
    both = pairs.union(pairs.select("other", "node")).distinct().checkpoint()
    labels = both.groupBy("node").agg(F.least("node", F.min("other")).alias("label")).checkpoint()
    while True:
        near = both.join(labels.select(F.col("node").alias("other"), "label"), "other") \
            .groupBy("node").agg(F.min("label").alias("near"))
        known = labels.join(near, "node")
        hooked = known.select("node", F.least("label", "near").alias("label"), F.col("label").alias("old")) \
            .union(known.where("near < label").select("label", "near", F.lit(None))) \
            .groupBy("node").agg(F.min("label").alias("label"), F.min("old").alias("old"))
        jump = hooked.select(F.col("node").alias("label"), F.col("label").alias("next"))
        settled = hooked.join(jump, "label").select("node", F.col("next").alias("label"), "old").checkpoint()
        labels = settled.select("node", "label")
        if settled.where("label <> old").isEmpty():
            return labels.select("node", F.col("label").alias("component"))


def connected_components(edges: DataFrame, node: str, via: str) -> DataFrame:
    """(node, component_id, component_size) for every node in ``edges``.

    ``edges`` holds (node, via) pairs: nodes of one kind, such as crashes, linked
    through things they share, such as vehicles.  Each of those links all its nodes
    to the smallest one, which keeps as many links as there are pairs.
    """
    pairs = edges.select(F.col(node).alias("node"), F.col(via).alias("via")).distinct()
    first = pairs.groupBy("via").agg(F.min("node").alias("first"))
    found = link_components(pairs.join(first, "via"), "node", "first")
    sizes = found.groupBy("component").agg(F.count(F.lit(1)).alias("component_size"))
    return found.join(sizes, "component").select(F.col("node").alias(node), F.col("component").alias("component_id"), "component_size")
