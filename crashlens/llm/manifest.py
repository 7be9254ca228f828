"""A Merkle manifest: one digest for a whole table, and for each row a proof that it belongs to it.

Rows are leaves of one tree for each group, in order.  As long as a tree has several nodes, every
eight consecutive ones become the digest of their digests; what remains is the group's subroot, and
the subroots are the leaves of a last tree, whose root stands for the table.  A proof lists the other
nodes of each run on the way up, so a row can be checked against the root without the rest.

Trees are worked through in superblocks, whole subtrees of 4,096 leaves.  Going up, each
superblock gives one node of the layer above, which is dealt into superblocks again.  Going down, the
nodes of a superblock are cogrouped with the part of the proof that lies above it, and the same task
finishes the reduction, joins both parts of each proof and folds the rows back to the root.  So a
group of any size is spread over tasks, and no task holds more than one superblock.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.words import ascii_lower
from crashlens.session import new_run_dir

FAN = 8
LAYER = "tree string, name string, pos long, size long, node string"
ABOVE = "tree string, block long, above array<string>, subroot string"


def digest(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def leaf(*values: Column) -> Column:
    """The digest of a row: each value as its length in bytes, a colon and its text, or ``-`` for NULL."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*(F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts)), 256)


def numbered(nodes: DataFrame, *order: str) -> DataFrame:
    """``nodes`` with their place ``pos`` among the ``size`` nodes of their ``tree``, from 0, by ``order``.

    Rows are dealt by range, so one large tree is sorted and numbered by many tasks.
    """
    path = new_run_dir(nodes.sparkSession, "manifest_order")
    nodes.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order) \
        .withColumn("at", F.monotonically_increasing_id()).write.parquet(path)
    stored = nodes.sparkSession.read.parquet(path).withColumn("task", F.shiftright("at", 33))
    # One row for each task and tree in it.
    runs = stored.groupBy("tree", "task").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("n"))
    tree = Window.partitionBy("tree")
    before = F.sum("n").over(tree.orderBy("task")) - F.col("n")
    runs = runs.select("tree", "task", (before - F.col("first")).alias("shift"), F.sum("n").over(tree).alias("size"))
    return stored.join(runs, ["tree", "task"]).withColumn("pos", F.col("at") + F.col("shift")).drop("at", "task", "shift")


def _levels(nodes: list[str], size: int, height: int) -> Iterator[list[str]]:
    """The nodes of one superblock, level by level, up to its single node; its tree has ``size`` nodes."""
    yield nodes
    for _ in range(height):
        if size == 1:
            return
        nodes = [digest("".join(nodes[i:i + FAN])) for i in range(0, len(nodes), FAN)]
        size = -(-size // FAN)
        yield nodes


def _siblings(levels: list[list[str]], i: int) -> list[str]:
    """The nodes before and after the one at ``i`` in its run, for each level below the top one."""
    out = []
    for nodes in levels[:-1]:
        first = i - i % FAN
        out += "".join(nodes[first:i]), "".join(nodes[i + 1:first + FAN])
        i //= FAN
    return out


def fold(node: str, proof: list[str]) -> str:
    """The root that a leaf and its proof lead to."""
    for before, after in zip(proof[::2], proof[1::2]):
        node = digest(before + node + after)
    return node


def _reduced(layer: DataFrame, height: int) -> DataFrame:
    """The layer above: one node for each superblock."""
    block = FAN ** height

    def reduce(rows: pd.DataFrame) -> pd.DataFrame:
        rows, first = rows.sort_values("pos"), rows.iloc[0]
        *_, top = _levels(rows["node"].tolist(), int(first["size"]), height)
        return pd.DataFrame({"tree": [first["tree"]], "name": [first["name"]], "pos": [first["pos"] // block],
                             "size": [-(-first["size"] // block)], "node": top})

    return layer.select("tree", "name", "pos", "size", "node").groupBy("tree", (F.col("pos") / block).cast("long")).applyInPandas(reduce, LAYER)


def _layers(leaves: DataFrame, height: int) -> list[DataFrame]:
    """All layers from the numbered ``leaves`` to the one that has a single node for each tree, stored as they are made."""
    block, layers, size = FAN ** height, [leaves], leaves.agg(F.max("size")).first()[0]
    while size:
        path = new_run_dir(leaves.sparkSession, "manifest_layer")
        _reduced(layers[-1], height).write.parquet(path)
        layers.append(leaves.sparkSession.read.parquet(path))
        size = 0 if size <= block else -(-size // block)
    return layers


def _cogrouped(layer: DataFrame, above: DataFrame, height: int, finish, schema: str) -> DataFrame:
    """``finish`` applied to the nodes of each superblock, with their proofs up to the root and the subroot."""

    def join(rows: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("pos")
        levels = list(_levels(rows["node"].tolist(), int(rows["size"].iloc[0]), height))
        rest = list(outer["above"].iloc[0])
        return finish(rows, [_siblings(levels, i) + rest for i in range(len(rows))], outer["subroot"].iloc[0])

    return layer.withColumn("block", (F.col("pos") / FAN ** height).cast("long")).groupBy("tree", "block") \
        .cogroup(above.groupBy("tree", "block")).applyInPandas(join, schema)


def _next_above(rows: pd.DataFrame, proofs: list[list[str]], subroot: str | None) -> pd.DataFrame:
    return pd.DataFrame({"tree": rows["tree"], "block": rows["pos"], "above": proofs, "subroot": subroot})


def _subroots_above(rows: pd.DataFrame, proofs: list[list[str]], _: str | None) -> pd.DataFrame:
    return pd.DataFrame({"tree": rows["name"], "block": 0, "above": proofs, "subroot": rows["node"]})


def prove(leaves: DataFrame, keep_proofs: bool = False, height: int = 4) -> DataFrame:
    """Proofs for ``leaves``: ``doc_id``, ``lang``, ``leaf`` and ``altered``, the digest of a changed row or NULL.

    There is one tree for each ``lang``, NULL among them and first, ordered by ``doc_id``; rows without
    an id come first, rows with equal ids follow their digests.  Returns ``doc_id``, ``leaf``,
    ``subroot``, ``root``, ``proof_sha256`` (the digest of all nodes in the proof) and ``folded_root``,
    where the altered leaf, or else the leaf, leads to.  ``keep_proofs`` adds ``proof``: for each level
    the digests before and those after the row's own, joined.  A superblock has ``height`` levels.  A table without rows has no root and
    gives no rows.
    """
    spark, stored = leaves.sparkSession, new_run_dir(leaves.sparkSession, "manifest_leaves")
    # No name is NULL, and names keep the order of the languages.
    name = F.coalesce(F.concat(F.lit("1"), "lang"), F.lit("0"))
    leaves.select(name.alias("tree"), name.alias("name"), "doc_id", F.col("leaf").alias("node"), "altered").write.parquet(stored)
    lower = _layers(numbered(spark.read.parquet(stored), "doc_id", "node"), height)
    upper = _layers(numbered(lower[-1].select(F.lit("").alias("tree"), "name", "node"), "name"), height)
    schema, top = RESULT + ", proof array<string>" * keep_proofs, upper[-1].first()
    if top is None:
        return spark.createDataFrame([], schema)
    root = top.node

    above = spark.createDataFrame([("", 0, [], None)], ABOVE)
    for layer in upper[-2:0:-1]:
        above = _cogrouped(layer, above, height, _next_above, ABOVE)
    above = _cogrouped(upper[0], above, height, _subroots_above, ABOVE)
    for layer in lower[-2:0:-1]:
        above = _cogrouped(layer, above, height, _next_above, ABOVE)

    def verdict(rows: pd.DataFrame, proofs: list[list[str]], subroot: str | None) -> pd.DataFrame:
        carried = rows["altered"].where(rows["altered"].notna(), rows["node"])
        out = pd.DataFrame({"doc_id": rows["doc_id"], "leaf": rows["node"], "subroot": subroot, "root": root,
                            "proof_sha256": [digest("".join(p)) for p in proofs], "folded_root": list(map(fold, carried, proofs))})
        return out.assign(proof=proofs) if keep_proofs else out

    return _cogrouped(lower[0], above, height, verdict, schema)


RESULT = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def document_leaves(docs: DataFrame) -> DataFrame:
    """The leaves of ``documents``; where 3 divides the CRC-32 of the id, ``altered`` has the text's A-Z in lower case."""
    parts = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    changed = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 3 == 0
    return docs.select("doc_id", "lang", leaf(*parts, F.col("text")).alias("leaf"),
                       F.when(changed, leaf(*parts, ascii_lower(F.col("text")))).alias("altered"))


def manifest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prove each document, and test the proofs: a third of the documents are held against a lower-cased text."""
    leaves = document_leaves(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return prove(leaves).withColumn("verified", F.col("folded_root") == F.col("root"))
