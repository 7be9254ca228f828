"""Pack documents into training sequences without changing their order.

The token ids of the documents follow one another in the order in which the table is read, and are
cut into sequences of at most ``length`` ids.  A cut at a document's end costs nothing, one at the end
of a sentence as much as padding a 256th of a sequence, and one inside a sentence as much as a 64th.  Dynamic programming finds the cheapest cuts: the best way to end a sequence at a place
follows from the best ways to start it within the last ``length`` ids, of which a monotone queue
always has the cheapest in front.

Sequences are padded to ``length``, except those whose own length is a power of two, which are
trained on as they are.  What is left at the end of a task is cut into such lengths if that is cheaper
than padding.  Cuts are found for ``PACKED_BYTES`` of text at a time; the sequence still open goes on
with the next texts.  Nothing is shuffled.
"""

from __future__ import annotations

import os
import re
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.batches import text_blocks
from crashlens.llm.token_files import word_encoder

PACKED_BYTES = 8 << 20
PIECE = pa.struct([("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()), ("doc_tokens", pa.int64()), ("offset", pa.int64())])
SEQUENCES = "sequence_id long, ids binary, pieces array<struct<doc_id long, start long, length long, doc_tokens long, offset long>>"


@lru_cache(maxsize=2)
def sentence_marks(tokenizer_file: str) -> np.ndarray:
    """For each id of the vocabulary, whether it stands for marks that end a sentence."""
    encoder = word_encoder(tokenizer_file)
    ends = np.zeros(1 << encoder.bits, bool)
    ends[[i for token, i in encoder.tokenizer.get_vocab().items() if re.fullmatch(r"[\"')]*[.!?][.!?\"')]*(</w>)?", token)]] = True
    return ends


def cut_costs(length: int) -> tuple[int, int]:
    """What a cut at a sentence's end and one inside a sentence cost, in ids of padding."""
    return max(1, length // 256), max(1, length // 64)


def possible_cuts(doc_ends: np.ndarray, sentence_ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Places where a sequence may end, ascending from 0, and what a cut there costs.

    A sentence may be cut inside only where padding up to its start could cost more.
    """
    at_sentence, inside = cut_costs(length)
    places = np.union1d(doc_ends, sentence_ends)
    gaps = np.diff(places, prepend=0)
    long = np.flatnonzero(gaps > inside)
    steps = (gaps[long] - 1) // at_sentence
    within = np.arange(steps.sum()) - np.repeat(np.cumsum(steps) - steps, steps) + 1
    inner = np.repeat(places[long] - gaps[long], steps) + within * at_sentence
    places = np.union1d(np.r_[0, places], inner)
    costs = np.full(len(places), inside)
    costs[np.searchsorted(places, sentence_ends)] = at_sentence
    costs[np.searchsorted(places, doc_ends)] = 0
    costs[0] = 0
    return places, costs


def cheapest_cuts(places: np.ndarray, costs: np.ndarray, length: int) -> list[int]:
    """The starts of the sequences that reach the last place at the lowest cost, from 0.

    ``places`` never lie more than ``length`` apart.
    """
    best_start = [0] * len(places)
    at, costs = places.tolist(), costs.tolist()
    # Padding adds up to what sequences could hold less what they do, so a start is as good as the
    # cost of reaching it, plus its place.
    queue = deque([(0, 0, 0)])
    for j in range(1, len(at)):
        place = at[j]
        while queue[0][1] < place - length:
            queue.popleft()
        worth, _, best_start[j] = queue[0]
        worth += length + costs[j]
        while queue and queue[-1][0] >= worth:
            queue.pop()
        queue.append((worth, place, j))
    starts, j = [], len(at) - 1
    while j:
        j = best_start[j]
        starts.append(at[j])
    return starts[::-1]


def closing_lengths(left: int, length: int) -> list[int]:
    """The lengths of the last sequences of a task, which has ``left`` ids over."""
    powers = [1 << b for b in range(left.bit_length() - 1, -1, -1) if left >> b & 1]
    return powers if (len(powers) - 1) * cut_costs(length)[1] < length - left else [left]


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, length: int = 2048) -> DataFrame:
    """Sequences of the ids of ``documents`` (``doc_id``, ``text``): ``sequence_id``, ``ids`` and ``pieces``.

    ``ids`` are little-endian 32-bit integers.  A piece is a part of one document: its ``length`` ids
    from ``start`` of the document's ``doc_tokens``, at ``offset`` in the sequence.  ``end_id`` closes
    each document; a NULL or empty text is just that id.  Rows with equal ids, or none, are documents of
    their own, and other columns are ignored.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, closes = word_encoder(tokenizer_file), sentence_marks(tokenizer_file)
        end, number = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId() << 40
        # The open sequence: its ids, and for each document in it the id, ids before, ids in all, and its end.
        ids, docs = np.zeros(0, "<u4"), np.zeros((0, 4), np.int64)
        names: list[int | None] = []

        def sequences(bounds: np.ndarray) -> pa.RecordBatch:
            """The ids between ``bounds`` as one row each."""
            ends = docs[:, 2]
            edges = np.union1d(bounds, ends[ends < bounds[-1]])
            starts, sizes = edges[:-1], np.diff(edges)
            doc, own = np.searchsorted(ends, starts, "right"), np.searchsorted(bounds, starts, "right") - 1
            pieces = pa.StructArray.from_arrays([
                pa.array([names[d] for d in doc.tolist()], pa.int64()), pa.array(docs[doc, 0] + starts - docs[doc, 3]),
                pa.array(sizes), pa.array(docs[doc, 1]), pa.array(starts - bounds[own])], fields=list(PIECE))
            offsets = np.searchsorted(own, np.arange(len(bounds))).astype(np.int32)
            raw = pa.Array.from_buffers(pa.binary(), len(bounds) - 1, [None, pa.py_buffer((bounds * 4).astype(np.int32)), pa.py_buffer(ids)])
            return pa.RecordBatch.from_arrays([pa.array(number + np.arange(len(bounds) - 1)), raw, pa.ListArray.from_arrays(pa.array(offsets), pieces)],
                                              ["sequence_id", "ids", "pieces"])

        for batch, texts in text_blocks(batches, block_bytes=PACKED_BYTES):
            parts = [i + end for i in encoder.encode(texts)]
            sizes = np.array([len(p) // 4 for p in parts])
            ends = len(ids) + np.cumsum(sizes)
            docs = np.r_[docs, np.stack([np.zeros_like(sizes), sizes, ends, ends - sizes], 1)]
            names += batch.column("doc_id").to_pylist()
            ids = np.r_[ids, np.frombuffer(b"".join(parts), "<u4")]
            starts = cheapest_cuts(*possible_cuts(docs[:, 2], np.flatnonzero(closes[ids]) + 1, length), length)
            if len(starts) > 1:
                yield sequences(np.array(starts))
                number += len(starts) - 1
                kept, cut = int((docs[:, 2] <= starts[-1]).sum()), starts[-1]
                ids, docs, names = ids[cut:], docs[kept:] - [0, 0, cut, cut], names[kept:]
        if len(ids):
            yield sequences(np.cumsum([0, *closing_lengths(len(ids), length)]))

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(pack, SEQUENCES)


def packing_job(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Pack every document into sequences of at most 2,048 ids: one row for each piece, with the CRC-32 of its ids."""
    tokenizer_file = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    packed = pack_documents(spark.read.parquet(f"{data_dir}/documents.parquet"), tokenizer_file, end_id=1)
    own_ids = lambda p: F.substring("ids", p.offset.cast("int") * 4 + 1, p.length.cast("int") * 4)
    return packed.select("sequence_id", F.inline(F.transform("pieces", lambda p: F.struct(
        p.doc_id.alias("doc_id"), p.start.alias("start"), p.length.alias("length"), F.crc32(own_ids(p)).alias("ids_crc32"),
        p.doc_tokens.alias("doc_tokens"), p.offset.alias("offset"))))) \
        .select("doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset")
