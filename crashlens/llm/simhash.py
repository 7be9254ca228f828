"""Near-duplicate groups by SimHash fingerprints.

A document's fingerprint is the bitwise majority of the hashes of its word shingles.
Documents link if their fingerprints differ in few bits, and groups are the connected
components of those links.

To find the links without comparing all pairs, a fingerprint is embedded as the bit
counts of its 32 two-bit segments.  The Manhattan distance between two embeddings never
exceeds the number of differing bits.  The segments fall into ``distance + 3`` bands;
a pair within ``distance`` bits differs in at most ``distance`` bands and so has equal
counts in at least three.  Each choice of three bands is a grid over their counts, and
only fingerprints in one cell are compared: first the Manhattan distance of their embeddings,
then, if that is small enough, the fingerprints themselves.

Equal fingerprints are joined before the search.  Within a cell, members are linked to
their group's first document, never pair by pair.  A cell above ``CELL_LIMIT`` members is
dealt out as pairs of blocks, so that no task holds more than two blocks of it.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.batches import text_blocks
from crashlens.operators.graph import link_components
from crashlens.session import new_run_dir

SEGMENTS = 32
CELL_LIMIT = 20_000
SMALL_CELL = 12


def fingerprint(words: list[bytes], shingle: int) -> int:
    """Bit majority over the XXH64 hashes (seed 42) of all word shingles; 0 without words."""
    if not words:
        return 0
    digest = partial(xxhash.xxh64_intdigest, seed=42)
    runs = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(digest, map(b" ".join, runs)), np.uint64)
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        bits = np.unpackbits(hashes[part:part + (1 << 16)].astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(0, dtype=np.uint32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """(doc_id, fingerprint) of every row, the fingerprint as a signed 64-bit integer."""

    def prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            found = np.array([fingerprint(t.lower().split(), shingle) for t in texts], np.uint64)
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "fingerprint": pa.array(found.view(np.int64))})

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(prints, "doc_id long, fingerprint long")


def embedding(prints: np.ndarray) -> np.ndarray:
    """The number of set bits in each two-bit segment, written as 00, 01 or 11.

    Two counts differ by as much as their notations have differing bits, so the Manhattan
    distance of two embeddings is the number of bits in which they differ.
    """
    odd, one = np.uint64(0x5555555555555555), np.uint64(1)
    right, left = prints & odd, (prints >> one) & odd
    return right | left | ((right & left) << one)


def cells(nodes: DataFrame, distance: int) -> DataFrame:
    """(cell, doc_id, fingerprint): every fingerprint in each grid cell it belongs to."""
    edges = np.linspace(0, SEGMENTS, distance + 4).round().astype(int)
    bands = [sum(3 << (2 * s) for s in range(a, b)) for a, b in zip(edges, edges[1:])]
    masks = np.array([sum(c) for c in combinations(bands, 3)], np.uint64)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, prints = (batch.column(c).to_numpy() for c in ("doc_id", "fingerprint"))
            counts = embedding(prints.view(np.uint64))
            for k, mask in enumerate(masks):
                # Odd multipliers keep the map from counts to cells one to one; the grid's number tells grids apart.
                cell = (counts & mask) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(k)
                yield pa.RecordBatch.from_pydict({"cell": cell.view(np.int64), "doc_id": ids, "fingerprint": prints})

    return nodes.mapInArrow(place, "cell long, doc_id long, fingerprint long")


def _near(prints: np.ndarray, points: np.ndarray, a: np.ndarray, b: np.ndarray | int, distance: int) -> np.ndarray:
    """Which pairs of places differ in at most ``distance`` bits; ``points`` are the embeddings of ``prints``."""
    near = np.bitwise_count(points[a] ^ points[b]) <= distance
    some = np.flatnonzero(near)
    near[some] = np.bitwise_count(prints[a[some]] ^ prints[b if np.isscalar(b) else b[some]]) <= distance
    return near


def _group_links(ids: np.ndarray, prints: np.ndarray, points: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links that connect each group of one cell: every member with the group's smallest id."""
    out, rest = [], np.arange(len(ids))
    while len(rest):
        group, ahead, rest = [rest[:1]], [rest[0]], rest[1:]
        while ahead and len(rest):
            near = _near(prints, points, rest, ahead.pop(), distance)
            if near.any():
                group.append(rest[near])
                ahead.extend(rest[near])
                rest = rest[~near]
        members = np.concatenate(group)
        if len(members) > 1:
            own = ids[members]
            out.append((own, np.full(len(own), own.min())))
    return out


def _cell_links(cell: np.ndarray, ids: np.ndarray, prints: np.ndarray, distance: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Links within cells; rows are sorted by cell."""
    starts = np.flatnonzero(np.r_[True, cell[1:] != cell[:-1]])
    sizes = np.diff(np.r_[starts, len(cell)])
    out, points = [], embedding(prints)
    for start, size in zip(starts[sizes > SMALL_CELL], sizes[sizes > SMALL_CELL]):
        out += _group_links(*(rows[start:start + size] for rows in (ids, prints, points)), distance)
    left = np.repeat(starts + sizes, sizes)
    at = np.flatnonzero(np.repeat(sizes <= SMALL_CELL, sizes))
    for step in range(1, SMALL_CELL):
        at = at[at + step < left[at]]
        near = at[_near(prints, points, at, at + step, distance)]
        out.append((ids[near], ids[near + step]))
    return out


def near_links(nodes: DataFrame, distance: int) -> DataFrame:
    """(a, b) links that connect all fingerprints within ``distance`` bits of each other.

    ``nodes`` holds distinct fingerprints, each with one ``doc_id``.
    """
    placed = cells(nodes, distance)
    large = placed.groupBy("cell").count().where(F.col("count") > CELL_LIMIT) \
        .select("cell", F.ceil(F.col("count") / (CELL_LIMIT // 2)).cast("int").alias("blocks"))
    block = F.pmod(F.xxhash64("fingerprint"), F.col("blocks")).cast("int")
    turns = F.when(F.col("blocks").isNull(), F.array(F.lit(0))).otherwise(
        F.transform(F.sequence(F.lit(0), F.col("blocks") - 1),
                    lambda i: F.least(i, block) * F.col("blocks") + F.greatest(i, block)))
    dealt = placed.join(large, "cell", "left").select("cell", F.explode(turns).alias("turn"), "doc_id", "fingerprint")

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.int64)] * 4

        def found(rows: list[np.ndarray]) -> pa.RecordBatch:
            cell, turn, ids, prints = rows
            key = np.cumsum(np.r_[0, (cell[1:] != cell[:-1]) | (turn[1:] != turn[:-1])])
            links = _cell_links(key, ids, prints.view(np.uint64), distance)
            return pa.RecordBatch.from_pydict({"a": np.concatenate([a for a, _ in links]), "b": np.concatenate([b for _, b in links])})

        for batch in batches:
            rows = [np.concatenate([h, batch.column(c).to_numpy().astype(np.int64)])
                    for h, c in zip(held, ("cell", "turn", "doc_id", "fingerprint"))]
            # The last cell may go on in the next batch.
            last = np.flatnonzero((rows[0] != rows[0][-1]) | (rows[1] != rows[1][-1])) if len(rows[0]) else []
            cut = last[-1] + 1 if len(last) else 0
            held = [r[cut:] for r in rows]
            if cut:
                yield found([r[:cut] for r in rows])
        if len(held[0]):
            yield found(held)

    return dealt.repartition("cell", "turn").sortWithinPartitions("cell", "turn") \
        .mapInArrow(link, "a long, b long").where("a <> b").distinct()


def near_duplicate_groups(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """(doc_id, fingerprint, component_id) of every row of ``documents`` (``doc_id``, ``text``).

    ``fingerprint`` is 16 hexadecimal digits; ``component_id`` is the smallest ``doc_id``
    reachable over links.  Texts without words, NULL included, have fingerprint zero and
    link like others.  Rows without an id get the component of their fingerprint, which is
    NULL if no row with an id has that fingerprint.  Repeated ids give repeated rows.
    """
    spark = documents.sparkSession
    path = new_run_dir(spark, "fingerprints")
    fingerprints(documents, shingle).write.parquet(path)
    prints = spark.read.parquet(path)
    nodes = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("doc_id")).where("doc_id IS NOT NULL")
    found = link_components(near_links(nodes.select("doc_id", "fingerprint"), distance), "a", "b")
    named = nodes.join(found, nodes["doc_id"] == found["node"], "left") \
        .select("fingerprint", F.coalesce("component", "doc_id").alias("component_id"))
    return prints.join(named, "fingerprint", "left") \
        .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all documents whose fingerprints over four-word shingles link at four or fewer bits."""
    return near_duplicate_groups(spark.read.parquet(f"{data_dir}/documents.parquet"), shingle=4, distance=4)
