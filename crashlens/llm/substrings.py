"""Remove byte strings that repeat earlier text, with a column-wise Burrows-Wheeler construction.

A whole corpus is too long to sort suffix by suffix, and only strings of ``size`` bytes matter.
So the work is cut into short fragments that can hold a repeat, and those are sorted together:

1. Each window of ``size`` bytes names an anchor, the smallest hash among the shorter strings
   inside it.  Equal windows have equal anchors at equal places.  Runs of windows with one anchor
   are counted by Spark; a run whose anchor occurs once in the corpus cannot repeat.
2. The other runs are cut out of their texts as fragments and lined up at their anchors.
3. Fragments are inserted into a collection Burrows-Wheeler transform column by column, from the
   right: each round puts one more byte in front of every fragment, sorts the suffixes stably by that
   byte, and updates the common prefix of neighbours.  Neighbours that share ``size`` bytes hold the
   same window; all but the earliest are removed.

Rounds depend on ``size``, not on the length of the texts.  The fragments pass from step to step
through Spark's shuffle files, in order, a bounded number at a time.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crashlens.llm.batches import pack_texts, text_blocks
from crashlens.llm.passages import covered, keyed, settled_apart
from crashlens.llm.rolling import BYTE_VALUES, Rolling, runs, sliding_min

FRAGMENT = "anchor long, doc_id long, row long, start int, back int, n int, bytes binary"
PLACE_BITS = 30
BLOCK_BYTES = 1 << 20
FRAGMENTS = 1 << 16


def inner_size(size: int) -> int:
    """The length of the strings that serve as anchors."""
    return max(1, size // 3)


def anchor_runs(rows: np.ndarray, texts: list[bytes], size: int) -> Iterator[pa.RecordBatch]:
    """(anchor, row, run, more): runs of windows of one text that have one anchor.

    ``run`` packs the place of the anchor, how far before it the first window starts, and the
    number of windows.  An anchor with several runs in these texts comes once, with row and run
    of the others one after the other in ``more``.
    """
    joined = np.frombuffer(b"".join(texts), np.uint8)
    if len(joined) < size:
        return
    inner = inner_size(size)
    hashes = Rolling(BYTE_VALUES[joined]).windows(inner)
    places = np.arange(len(hashes), dtype=np.uint64)
    # The smallest hash and, among equal ones, the first place.
    low = sliding_min((hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | places, size - inner + 1)
    at = (low & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    ends = np.cumsum([len(t) for t in texts])
    begin = runs(at)
    # A run ends with its text: cut at the first and after the last window of each.
    cuts = np.r_[0, ends[:-1], np.maximum(ends - size + 1, 0)]
    begin = np.union1d(begin, cuts[cuts < len(at)])
    count = np.diff(np.r_[begin, len(at)])
    doc = np.searchsorted(ends, begin, side="right")
    inside = begin + size <= ends[doc]
    begin, count, doc = begin[inside], count[inside], doc[inside]
    first = ends[doc] - np.array([len(t) for t in texts])[doc]
    anchor = at[begin]
    run = ((anchor - first) << 24) | ((anchor - begin) << 12) | count
    order = np.argsort(hashes[anchor], kind="stable")
    own, pairs = hashes[anchor][order].view(np.int64), np.stack([rows[doc], run], 1)[order]
    first = runs(own)
    others = np.ones(len(own), bool)
    others[first] = False
    ends = np.r_[0, np.cumsum(np.diff(np.r_[first, len(own)]) - 1) * 2].astype(np.int32)
    yield pa.RecordBatch.from_pydict({"anchor": own[first], "row": pairs[first, 0], "run": pairs[first, 1],
                                      "more": pa.ListArray.from_arrays(pa.array(ends), pa.array(pairs[others].ravel()))})


def cut_fragments(batch: pa.RecordBatch, texts: list[bytes], size: int) -> pa.RecordBatch:
    """Rows of ``FRAGMENT`` for the runs listed with each text.

    A fragment that equals an earlier one of the batch comes without bytes: all its windows repeat.
    Rows that are alike in id and text count as one.
    """
    ids, rows, listed = (batch.column(c).to_pylist() for c in ("doc_id", "row", "runs"))
    seen, out = {}, []
    for i in sorted(range(len(ids)), key=ids.__getitem__):
        for r in sorted(listed[i], key=lambda r: (r["run"] >> 24) - (r["run"] >> 12 & 4095)):
            back, n = r["run"] >> 12 & 4095, r["run"] & 4095
            start = (r["run"] >> 24) - back
            data = texts[i][start:start + n + size - 1]
            new = seen.setdefault((back, data), (rows[i], start)) == (rows[i], start)
            before = out[-1] if out else None
            if not new and before and before[6] is None and before[2] == rows[i] and before[3] + before[5] == start:
                out[-1] = (*before[:5], before[5] + n, None)  # one row for a stretch that repeats
            else:
                out.append((r["anchor"], ids[i], rows[i], start, back, n, data if new else None))
    kinds = (pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.binary())
    names = [f.split()[0] for f in FRAGMENT.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(list(zip(*out)) or [()] * 7, kinds)], names)


def least_between(values: np.ndarray, first: np.ndarray, last: np.ndarray) -> np.ndarray:
    """The minimum of ``values[first:last + 1]`` for each pair, from minima over powers of two."""
    length = last - first + 1
    level = np.frexp(length)[1] - 1
    table = np.full((int(level.max(initial=0)) + 1, len(values)), 0, values.dtype)
    table[0] = values
    for k in range(1, len(table)):
        half = 1 << (k - 1)
        table[k, :len(values) - 2 * half + 1] = np.minimum(table[k - 1, :len(values) - 2 * half + 1], table[k - 1, half:len(values) - half + 1])
    return np.minimum(table[level, first], table[level, last - (1 << level) + 1])


def repeats(back: np.ndarray, n: np.ndarray, data: list[bytes], size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """(fragment, window, earliest): windows whose bytes an earlier fragment has at the same place, and which.

    ``back`` says how far before the common column each fragment starts.  Fragments are in order of
    precedence.
    """
    reach = size - inner_size(size)
    width = reach + size + 1
    grid = np.zeros((width + reach, len(data)), np.uint8)
    begin = reach - back
    for length in np.unique(n):
        for b in np.unique(begin[n == length]):
            own = np.flatnonzero((n == length) & (begin == b))
            grid[b:b + length + size - 1, own] = np.frombuffer(b"".join(data[i] for i in own), np.uint8).reshape(len(own), -1).T
    order = np.arange(len(data))
    common = np.zeros(len(data), np.int32)  # of each suffix with the one sorted before it
    for column in range(len(grid) - 1, -1, -1):
        symbols = grid[column, order]
        moved = np.argsort(symbols, kind="stable")
        same = np.r_[False, symbols[moved[1:]] == symbols[moved[:-1]]]
        fresh = np.zeros(len(data), np.int32)
        follow = np.flatnonzero(same)
        if len(follow):
            fresh[follow] = 1 + least_between(common, moved[follow - 1] + 1, moved[follow])
        order, common = order[moved], fresh
        if column > reach:
            continue
        valid = (begin <= column) & (column < begin + n)
        if valid.any():
            starts = np.flatnonzero(common < size)
            group = np.cumsum(common < size) - 1
            earliest = np.minimum.reduceat(np.where(valid[order], order, len(data)), starts)
            again = valid[order] & (order > earliest[group])
            yield order[again], column - begin[order[again]], earliest[group[again]]


def repeated_fragments(batches: Iterator[pa.RecordBatch], size: int, most: int) -> Iterator[pa.RecordBatch]:
    """Intervals of window starts to remove, from rows of ``FRAGMENT`` sorted by anchor and place."""
    names = ("anchor", "doc_id", "row", "start", "back", "n")
    held, data, old = [np.zeros(0, np.int64)] * 6, [], 0

    def settle(last: bool) -> pa.RecordBatch:
        nonlocal held, data, old
        found = list(repeats(held[4], held[5], data, size)) if data else []
        at, window, first = (np.concatenate(x) for x in zip(*found)) if found else (np.zeros(0, np.int64),) * 3
        other = (held[2][at] != held[2][first]) | (held[3][at] + held[4][at] != held[3][first] + held[4][first])
        at, window = at[other], window[other]
        gone = np.bincount(at, minlength=len(data))
        # What the last anchor has shown so far counts for the fragments still to come.
        stay = np.flatnonzero((held[0] == held[0][-1]) & (gone < held[5])) if data and not last else np.zeros(0, np.int64)
        order = np.lexsort((window, at))
        at, window = at[order], window[order]
        new = at >= old
        at, window = at[new], window[new]
        begin = runs(at, window - np.arange(len(window)))
        count = np.diff(np.r_[begin, len(at)])
        start = held[3][at[begin]] + window[begin]
        out = {"doc_id": held[1][at[begin]], "row": held[2][at[begin]], "start": start.astype(np.int32), "stop": (start + count).astype(np.int32)}
        held, data, old = [h[stay] for h in held], [data[i] for i in stay], len(stay)
        return pa.RecordBatch.from_pydict(out)

    for batch in batches:
        columns = [batch.column(c).to_numpy().astype(np.int64) for c in names]
        texts = batch.column("bytes").to_pylist()
        whole = np.array([t is None for t in texts], bool)
        yield pa.RecordBatch.from_pydict({"doc_id": columns[1][whole], "row": columns[2][whole], "start": columns[3][whole].astype(np.int32),
                                          "stop": (columns[3] + columns[5])[whole].astype(np.int32)})
        held = [np.r_[h, c[~whole]] for h, c in zip(held, columns)]
        data += [t for t in texts if t is not None]
        if len(data) - old >= most:
            yield settle(False)
    yield settle(True)


def remove_substrings(documents: DataFrame, size: int = 100) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept) for each row of ``documents`` (``doc_id``, ``text``).

    Removes every byte in a string of ``size`` bytes that also starts earlier: in a document with a
    smaller id, or before it in the same one.  ``n_spans`` counts the maximal removed runs and
    ``kept`` holds the other bytes.  A NULL text is empty.  Rows without an id lose nothing and take
    nothing from others.  Of rows that share an id, the order of their hashes decides which is
    earlier, and identical rows count as one.
    """
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, block_bytes=BLOCK_BYTES):
            yield from anchor_runs(batch.column("row").to_numpy(), texts, size)

    def fragments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, block_bytes=BLOCK_BYTES, packed=True):
            yield cut_fragments(batch, texts, size)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches, packed=True):
            gone, spans, kept = [], [], []
            for text, found in zip(texts, batch.column("spans").to_pylist()):
                away = covered(found, size, len(text)) if found else np.zeros(0, bool)
                gone.append(int(away.sum()))
                spans.append(int(away[:1].sum() + (away[1:] & ~away[:-1]).sum()))
                kept.append(np.frombuffer(text, np.uint8)[~away].tobytes() if found else text)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_bytes": pa.array([len(t) for t in texts], pa.int64()),
                "n_removed": pa.array(gone, pa.int64()), "n_spans": pa.array(spans, pa.int64()), "kept": pa.array(kept, pa.binary())})

    most, texts = FRAGMENTS, keyed(documents)
    counted = texts.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(anchors, "anchor long, row long, run long, more array<bigint>") \
        .withColumn("times", F.sum(F.size("more") + 2).over(Window.partitionBy("anchor")))
    every = F.array_append(F.transform(F.filter("more", lambda _, i: i % 2 == 0), lambda row, i: F.struct(
        row.alias("row"), F.get("more", 2 * i + 1).alias("run"))), F.struct("row", "run"))
    listed = counted.where("times > 2").select("anchor", F.explode(every).alias("r")) \
        .groupBy("r.row").agg(F.collect_list(F.struct("anchor", "r.run")).alias("runs"))
    # The filter drops nothing; with it, both joins below can read one shuffle of the texts.
    packed = texts.mapInArrow(pack_texts, "doc_id long, row long, text binary").where("row IS NOT NULL")
    spans = packed.join(listed, "row").select("doc_id", "row", "text", "runs").mapInArrow(fragments, FRAGMENT) \
        .repartition("anchor", settled_apart("bytes")).sortWithinPartitions("anchor", "doc_id", "row", "start") \
        .mapInArrow(lambda batches: repeated_fragments(batches, size, most), "doc_id long, row long, start int, stop int") \
        .groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return packed.join(spans, "row", "left").select("doc_id", "text", "spans") \
        .mapInArrow(remove, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def substrings_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the hundred-byte strings that occur earlier."""
    found = remove_substrings(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
