"""Remove passages that repeat an earlier document, by hashes of all fixed-length word windows.

Every window of ``size`` words gets a Rabin-Karp hash.  Two windows are compared only if they
can be equal: each window names an anchor, the smallest hash among the shorter word runs inside
it, which equal windows share.  Neighbouring windows mostly share theirs too, so their hashes
travel together, a few bytes each, and Spark shuffles one row per anchor and document rather than
one per word.  Sorted by anchor and document, the first document with a window keeps it, and the
windows of later ones join into maximal intervals to remove.

Repeats within one block of documents are settled before the shuffle, so a passage that very many
documents share sends one row per block instead of one per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.batches import text_blocks
from crashlens.llm.rolling import Rolling, runs, sliding_min, word_hashes

RUN = "anchor long, doc_id long, row long, start int, stop int, hashes binary"
HASH_BYTES = 6


def window_runs(ids: np.ndarray, rows: np.ndarray, texts: list[bytes], size: int) -> Iterator[pa.RecordBatch]:
    """Rows of ``RUN``: consecutive windows of one document with one anchor and their hashes.

    Windows that a smaller id in ``ids`` has as well come without hashes: they are to be removed.
    """
    order = np.argsort(ids, kind="stable")
    ids, rows, texts = ids[order], rows[order], [texts[i] for i in order]
    words, at = word_hashes(np.frombuffer(b"\n".join(texts), np.uint8))
    ends = np.cumsum([len(t) + 1 for t in texts])
    firsts = np.searchsorted(at, np.r_[0, ends])
    rolled, inner = Rolling(words), max(1, 2 * size // 5)
    if len(words) < size:
        return
    anchors = sliding_min(rolled.windows(inner), size - inner + 1)
    hashes = rolled.windows(size)
    doc = np.repeat(np.arange(len(texts)), np.diff(firsts))
    inside = np.flatnonzero(doc[:len(hashes)] == doc[size - 1:])
    anchors, hashes, doc = anchors[inside], hashes[inside], doc[inside]
    if not len(inside):
        return
    _, first, back = np.unique(hashes, return_index=True, return_inverse=True)
    repeat = ids[doc] > ids[doc[first[back]]]
    begin = runs(doc, np.where(repeat, np.uint64(0), anchors), repeat)
    length = np.diff(np.r_[begin, len(doc)])
    start = inside[begin] - firsts[doc[begin]]
    kept = ~repeat
    sizes = np.where(repeat[begin], 0, length) * HASH_BYTES
    packed = np.ascontiguousarray(hashes[kept].astype("<u8").view(np.uint8).reshape(-1, 8)[:, :HASH_BYTES])
    offsets = np.r_[0, np.cumsum(sizes)].astype(np.int32)
    yield pa.RecordBatch.from_pydict({
        "anchor": anchors[begin].view(np.int64), "doc_id": ids[doc[begin]], "row": rows[doc[begin]],
        "start": start.astype(np.int32), "stop": (start + length).astype(np.int32),
        "hashes": pa.BinaryArray.from_buffers(pa.binary(), len(begin), [None, pa.py_buffer(offsets), pa.py_buffer(packed)])})


def repeated_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Intervals of window starts to remove, from rows of ``RUN`` sorted by anchor and document."""
    open_anchor, open_keys, open_ids = None, np.zeros(0, np.uint64), np.zeros(0, np.int64)
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, ids, rows, start, stop = (batch.column(c).to_numpy() for c in ("anchor", "doc_id", "row", "start", "stop"))
        data = batch.column("hashes").to_pylist()
        length = np.array([len(d) for d in data]) // HASH_BYTES
        settled = length == 0
        raw = np.zeros((int(length.sum()), 8), np.uint8)
        raw[:, :HASH_BYTES] = np.frombuffer(b"".join(data), np.uint8).reshape(-1, HASH_BYTES)
        at = np.repeat(np.arange(len(ids)), length)
        # The anchor tells apart what the shortened hashes may not.
        keys = raw.view("<u8").ravel() ^ (anchor.view(np.uint64)[at] * np.uint64(0xD6E8FEB86659FD93))
        earlier = len(open_keys) if open_anchor == anchor[0] else 0
        all_keys, all_ids = np.r_[open_keys[:earlier], keys], np.r_[open_ids[:earlier], ids[at]]
        _, first, back = np.unique(all_keys, return_index=True, return_inverse=True)
        repeat = (all_ids > all_ids[first[back]])[earlier:]
        # What the last anchor has shown so far counts for the next batch too.
        seen = first[np.r_[np.full(earlier, anchor[0]), anchor[at]][first] == anchor[-1]]
        open_anchor, open_keys, open_ids = anchor[-1], all_keys[seen], all_ids[seen]

        word = start[at] + np.arange(len(at)) - (np.cumsum(length) - length)[at]
        at, word = at[repeat], word[repeat]
        begin = runs(at, word - np.arange(len(word)))
        count = np.diff(np.r_[begin, len(at)])
        yield pa.RecordBatch.from_pydict({
            "doc_id": np.r_[ids[settled], ids[at[begin]]], "row": np.r_[rows[settled], rows[at[begin]]],
            "start": np.r_[start[settled], word[begin]].astype(np.int32),
            "stop": np.r_[stop[settled], word[begin] + count].astype(np.int32)})


def covered(spans: list[dict] | None, size: int, length: int) -> np.ndarray:
    """Which of ``length`` places the windows of ``size`` that start within ``spans`` cover."""
    edge = np.zeros(length + 1, np.int32)
    for s in spans or ():
        edge[s["start"]] += 1
        edge[s["stop"] + size - 1] -= 1
    return np.cumsum(edge[:-1]) > 0


def keyed(documents: DataFrame) -> DataFrame:
    """(doc_id, row, text); ``row`` tells rows with one ``doc_id`` apart by their text."""
    return documents.select(F.col("doc_id").cast("long"), F.xxhash64("doc_id", "text").alias("row"), "text")


def settled_apart(content: str) -> Column:
    """Spreads the rows of an anchor that come without ``content``: they only pass through, so any task will do."""
    return F.when(F.coalesce(F.octet_length(content), F.lit(0)) == 0, F.col("row"))


def remove_passages(documents: DataFrame, size: int = 50) -> DataFrame:
    """(doc_id, n_words, n_removed, kept) for each row of ``documents`` (``doc_id``, ``text``).

    Removes every word in a window of ``size`` words that also occurs in a document with a smaller
    id.  ``kept`` holds the other words, joined by single spaces.  A NULL text has no words.  Rows
    without an id lose nothing and take nothing from others; rows that share an id do not count
    as earlier than each other.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            yield from window_runs(batch.column("doc_id").to_numpy(), batch.column("row").to_numpy(), texts, size)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in text_blocks(batches):
            n, gone, kept = [], [], []
            for text, spans in zip(texts, batch.column("spans").to_pylist()):
                words = text.split()
                n.append(len(words))
                if spans:
                    words = [w for w, c in zip(words, covered(spans, size, len(words)).tolist()) if not c]
                gone.append(n[-1] - len(words))
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column("doc_id"), "n_words": pa.array(n, pa.int64()),
                                              "n_removed": pa.array(gone, pa.int64()), "kept": pa.array(kept, pa.binary()).cast(pa.string())})

    texts = keyed(documents)
    spans = texts.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(spread, RUN) \
        .repartition("anchor", settled_apart("hashes")).sortWithinPartitions("anchor", "doc_id") \
        .mapInArrow(repeated_windows, "doc_id long, row long, start int, stop int") \
        .groupBy("doc_id", "row").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))
    return texts.join(spans, ["doc_id", "row"], "left").select("doc_id", "text", "spans") \
        .mapInArrow(remove, "doc_id long, n_words long, n_removed long, kept string")


def passages_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of every document without the fifty-word passages of earlier ones."""
    found = remove_passages(spark.read.parquet(f"{data_dir}/documents.parquet"))
    return found.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
