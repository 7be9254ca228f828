"""A hidden Markov language model: latent states trained by Baum-Welch, exact sequence likelihood.

A text is a sequence of words and a closing end.  A hidden state before each word picks the next
state, which picks a class, which picks the word.  The ``OWN`` most frequent words are classes of
their own; other words fall into ``ENDINGS`` classes by their last letters, and within a class a
word's chance follows its count plus one, with one share left for words never seen.

Word counts cover all training texts and stay in Spark.  The driver holds the counts of at most
``HEAD`` frequent words; those of rarer ones are joined per document.  Texts are stored once as
sequences of classes.  A guess fitted to about ``START_TEXTS`` of them is where training starts; from
there each round adds up the expected counts of all training texts across partitions, until their
likelihood stops rising.

Texts of very different lengths run side by side as pieces of ``PIECE`` words.  A longer text is not
broken: the recursion over each of its pieces is first kept as a matrix, and the products of these
give the exact state before and after every piece.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.batches import text_blocks
from crashlens.llm.language_id import in_fold
from crashlens.llm.rolling import SPACE, word_hashes
from crashlens.session import new_run_dir

STATES = 6
OWN = 4096
ENDINGS = 2048
HEAD = 1 << 18
START_TEXTS = 800
START_WORDS = 4096
PIECE = 1024
BLOCK_WORDS = 1 << 20
#: Training ends with the first round that raises the log likelihood of all texts by less than this share.
LEAST_RISE = 1e-4
END = np.uint64(1)


def tokens(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, each text closed by ``END``; their endings; the texts' lengths in tokens."""
    # A white-space byte, a word of one byte and white space again stand for each end.
    joined = np.frombuffer(b"".join(t.lower() + b"\n\0\n" for t in texts), np.uint8)
    words, starts = word_hashes(joined)
    closing = np.cumsum([len(t) + 3 for t in texts]) - 2
    at = np.searchsorted(starts, closing)
    stops = np.r_[starts[1:], len(joined)]
    stops = _word_ends(joined, starts, stops)
    last = joined[stops - 1].astype(np.int64) * 961 + joined[np.maximum(stops - 2, starts)].astype(np.int64) * 31 + joined[np.maximum(stops - 3, starts)]
    words[at] = END
    return words, last % ENDINGS, np.diff(np.r_[-1, at])


def _word_ends(joined: np.ndarray, starts: np.ndarray, following: np.ndarray) -> np.ndarray:
    """Where each word ends, before the white space that follows it."""
    space = np.flatnonzero(SPACE[joined])
    return np.minimum(space[np.searchsorted(space, starts)], following)


def word_counts(documents: DataFrame) -> DataFrame:
    """(word, ending, n) over all texts, words by their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)]
        for _, texts in text_blocks(batches):
            words, endings, _ = tokens(texts)
            own, first, n = np.unique(words, return_index=True, return_counts=True)
            every = np.r_[held[0], own]
            held[0], first_of, back = np.unique(every, return_index=True, return_inverse=True)
            held[1], held[2] = np.r_[held[1], endings[first]][first_of], np.bincount(back, np.r_[held[2], n]).astype(np.int64)
        yield pa.RecordBatch.from_pydict({"word": held[0].view(np.int64), "ending": held[1].astype(np.int32), "n": held[2]})

    return documents.select("text").mapInArrow(count, "word long, ending int, n long").groupBy("word", "ending").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class Vocabulary:
    """``words`` (sorted hashes) with ``counts`` and ``classes``, ``own`` of them classes of their own.

    ``base`` has for each ending the tokens and distinct words that share its class, and one.
    """

    words: np.ndarray
    counts: np.ndarray
    classes: np.ndarray
    own: int
    base: np.ndarray
    total: int
    distinct: int

    def look_up(self, words: np.ndarray, endings: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The class of each word, and its count or -1 where the driver does not hold it."""
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        found = self.words[at] == words
        own = np.where(found, self.classes[at], -1)
        return np.where(own >= 0, own, self.own + endings), np.where(found, self.counts[at], -1)


def vocabulary(counts: DataFrame) -> Vocabulary:
    """What the driver holds of the word counts."""
    end = F.col("word") == int(END)
    total, distinct, ends = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum(F.when(end, F.col("n"))), F.lit(0))).first()
    # The lowest count held is read from how many words there are in each of a few hundred bands of counts.
    band, words, least = F.floor(F.log2("n") * 8), 0, None
    for r in sorted(counts.where(~end).groupBy(band.alias("band")).count().collect(), reverse=True):
        words += r["count"]
        if words > HEAD:
            break
        least = r.band
    head = counts.where(~end & (band >= (least if least is not None else 1 << 20))).select("word", "n").toPandas().sort_values(["n", "word"], ascending=[False, True])
    own = min(OWN, len(head)) + 1
    words = np.r_[head["word"].to_numpy(np.int64), np.int64(END)].view(np.uint64)
    classes = np.full(len(words), -1)
    classes[:own - 1], classes[-1] = np.arange(own - 1), own - 1
    alone = counts.sparkSession.createDataFrame([(int(w),) for w in words[classes >= 0].view(np.int64)], "word long")
    base = np.ones(ENDINGS)
    for r in counts.join(F.broadcast(alone), "word", "left_anti").groupBy("ending").agg((F.sum("n") + F.count(F.lit(1))).alias("n")).collect():
        base[r.ending] += r.n
    order = np.argsort(words)
    return Vocabulary(words[order], np.r_[head["n"].to_numpy(np.int64), ends][order], classes[order], own, base, total, distinct)


def as_classes(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """``documents`` (``doc_id``, ``text``) as sequences of classes, stored, with what scoring needs of their words.

    ``classes`` are 16-bit integers.  ``logs`` adds up the logarithms of the words' counts plus one,
    ``within`` the chances of words within their classes; ``rare`` lists words whose counts must be joined.
    """
    spark = documents.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        v, row = shared.value, TaskContext.get().partitionId() << 32
        for batch, texts in text_blocks(batches):
            words, endings, lengths = tokens(texts)
            classes, n = v.look_up(words, endings)
            starts = np.cumsum(lengths) - lengths
            per_text = lambda x: np.add.reduceat(x.astype(np.float64), starts)
            logs, grouped = np.log10(np.maximum(n, 0) + 1), classes >= v.own
            within = np.where(grouped, logs - np.log10(v.base[np.where(grouped, endings, 0)]), 0)
            rare = np.flatnonzero(n < 0)
            offsets = np.searchsorted(rare, np.r_[starts, len(words)]).astype(np.int32)
            ends = np.r_[0, np.cumsum(lengths) * 2].astype(np.int32)
            yield pa.RecordBatch.from_pydict({
                "row": row + np.arange(len(texts)), "doc_id": batch.column("doc_id"), "n_tokens": lengths,
                "n_known": per_text(n > 0).astype(np.int64), "logs": per_text(logs), "within": per_text(within),
                "rare": pa.ListArray.from_arrays(pa.array(offsets), pa.array(words[rare].view(np.int64))),
                "classes": pa.Array.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(ends), pa.py_buffer(classes.astype("<u2"))])})
            row += len(texts)

    path = new_run_dir(spark, "markov_classes")
    documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measure, "row long, doc_id long, n_tokens long, n_known long, logs double, within double, rare array<bigint>, classes binary").write.parquet(path)
    return spark.read.parquet(path)


def _class_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Rows with their classes in a row and the lengths of their texts, ``BLOCK_WORDS`` or one text at a time."""
    for batch in batches:
        lengths = pc.binary_length(batch.column("classes")).to_numpy().astype(np.int64) // 2
        block = (np.cumsum(lengths) - 1) // BLOCK_WORDS
        for own in np.split(np.arange(len(lengths)), np.flatnonzero(np.diff(block)) + 1):
            if len(own):
                part = batch.slice(own[0], len(own))
                yield part, np.frombuffer(b"".join(part.column("classes").to_pylist()), "<u2"), lengths[own]


@dataclass(frozen=True)
class MarkovModel:
    """Chances of the first state, of the next ``step`` (from, to), and of each class by state (state, class)."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


class _Pieces:
    """Pieces of texts, longest first, so that those still running after some steps come first."""

    def __init__(self, lengths: np.ndarray):
        self.per = -(-lengths // PIECE)
        self.first = np.cumsum(self.per) - self.per
        self.text = np.repeat(np.arange(len(lengths)), self.per)
        number = np.arange(len(self.text)) - self.first[self.text]
        size = np.minimum(lengths[self.text] - number * PIECE, PIECE)
        order = np.argsort(-size, kind="stable")
        self.place = np.empty_like(order)
        self.place[order] = np.arange(len(order))
        self.begin, self.text, self.opens = ((np.cumsum(lengths) - lengths)[self.text] + number * PIECE)[order], self.text[order], number[order] == 0
        self.active = np.searchsorted(-size[order], -np.arange(int(size.max(initial=0)))).tolist()


def _around(model: MarkovModel, classes: np.ndarray, pieces: _Pieces) -> tuple[np.ndarray, np.ndarray]:
    """For each piece the chances of the state before it, and those of all that follows it by its last state."""
    k, n = len(model.start), len(pieces.begin)
    before, after = np.repeat(model.start[:, None], n, 1), np.ones((k, n))
    split = np.flatnonzero(pieces.per > 1)
    if not len(split):
        return before, after
    # Pieces of texts that have several: how each state before leads to each state after.
    own = np.flatnonzero(pieces.per[pieces.text] > 1)
    through = np.repeat(np.eye(k)[:, :, None], len(own), 2)  # to, from, piece
    for t, m in enumerate(np.searchsorted(own, pieces.active).tolist()):
        now = (model.step.T @ through[:, :, :m].reshape(k, -1)).reshape(k, k, m) * model.emit[:, classes[pieces.begin[own[:m]] + t]][:, None]
        through[:, :, :m] = now / now.sum((0, 1))
    for j in range(1, int(pieces.per.max())):
        on = split[pieces.per[split] > j]
        last, here = pieces.place[pieces.first[on] + j - 1], pieces.place[pieces.first[on] + j]
        state = np.einsum("tfn,fn->tn", through[:, :, np.searchsorted(own, last)], before[:, last])
        before[:, here] = state / state.sum(0)
    for j in range(int(pieces.per.max()) - 1, 0, -1):
        on = split[pieces.per[split] > j]
        last, here = pieces.place[pieces.first[on] + j - 1], pieces.place[pieces.first[on] + j]
        rest = np.einsum("tfn,tn->fn", through[:, :, np.searchsorted(own, here)], after[:, here])
        after[:, last] = rest / rest.sum(0)
    return before, after


def _ahead(model: MarkovModel, classes: np.ndarray, pieces: _Pieces, state: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The scaled forward recursion: at each step the chances of the state, of the classes, and the scale."""
    for t, m in enumerate(pieces.active):
        emit = model.emit[:, classes[pieces.begin[:m] + t]]
        state = (model.step.T @ state[:, :m]) * emit
        scale = state.sum(0)
        state /= scale
        yield state, emit, scale


def expected_counts(model: MarkovModel, classes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, float]:
    """Baum-Welch's expected uses of each start, step and emission, flattened, and the log likelihood of all texts."""
    k, pieces = len(model.start), _Pieces(lengths)
    before, behind = _around(model, classes, pieces)
    run = list(_ahead(model, classes, pieces, before))
    likelihood = float(sum(np.log(scale).sum() for _, _, scale in run))
    last = np.empty_like(before)
    for state, _, _ in run:
        last[:, :state.shape[1]] = state
    behind /= (last * behind).sum(0)
    steps, uses = np.zeros((k, k)), []
    for t in range(len(run) - 1, -1, -1):
        state, emit, scale = run[t]
        m = len(scale)
        uses.append(state * behind[:, :m])
        onward = emit * behind[:, :m] / scale
        steps += (run[t - 1][0] if t else before)[:, :m] @ onward.T
        behind[:, :m] = model.step @ onward
    used = np.concatenate([classes[pieces.begin[:m] + t] for t, m in enumerate(pieces.active)][::-1])
    uses = np.concatenate(uses, 1)
    emitted = [np.bincount(used, u, minlength=model.emit.shape[1]) for u in uses]
    return np.concatenate([(before * behind)[:, pieces.opens].sum(1), (steps * model.step).ravel(), *emitted]), likelihood


def updated(model: MarkovModel, counts: np.ndarray) -> MarkovModel:
    """The model that the expected counts imply; every choice keeps a small chance."""
    k = len(model.start)
    start, step, emit = counts[:k] + 0.1, counts[k:k + k * k].reshape(k, k) + 0.1, counts[k + k * k:].reshape(k, -1) + 0.01
    return MarkovModel(start / start.sum(), step / step.sum(1, keepdims=True), emit / emit.sum(1, keepdims=True))


def log_likelihoods(model: MarkovModel, classes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Natural log probability of each text's whole sequence of classes, by the scaled forward recursion."""
    pieces = _Pieces(lengths)
    scales = np.zeros(len(pieces.begin))
    for _, _, scale in _ahead(model, classes, pieces, _around(model, classes, pieces)[0]):
        scales[:len(scale)] += np.log(scale)
    return np.bincount(pieces.text, scales, minlength=len(lengths))


def train(texts: DataFrame, classes: int, seed: int = 11) -> MarkovModel:
    """A model of the stored sequences of ``classes`` classes in ``texts``; without texts, a guess."""
    rng = np.random.default_rng(seed)
    emit = rng.uniform(0.5, 1.5, (STATES, classes))
    model = MarkovModel(np.full(STATES, 1 / STATES), np.full((STATES, STATES), 0.3 / STATES) + np.eye(STATES) * 0.7, emit / emit.sum(1, keepdims=True))
    short = texts.where(F.col("n_tokens") <= START_WORDS)
    chosen = F.pmod(F.xxhash64("row"), F.lit(max(short.count(), 1))) < START_TEXTS
    first = short.where(chosen).select("row", "classes").toPandas().sort_values("row")["classes"].tolist()
    if first:
        known, lengths = np.frombuffer(b"".join(first), "<u2"), np.array([len(c) // 2 for c in first])
        for _ in range(15):
            model = updated(model, expected_counts(model, known, lengths)[0])
    before = -np.inf
    while True:
        counts, likelihood = _gathered(texts, model)
        if not likelihood - before > LEAST_RISE * abs(likelihood):
            return model
        model, before = updated(model, counts), likelihood


def _gathered(texts: DataFrame, model: MarkovModel) -> tuple[np.ndarray, float]:
    """The expected counts and the log likelihood of all texts, added up across partitions."""
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for _, classes, lengths in _class_blocks(batches):
            total = total + np.append(*expected_counts(shared.value, classes, lengths))
        if not isinstance(total, int):
            cells = np.flatnonzero(total)
            yield pa.RecordBatch.from_pydict({"cell": cells.astype(np.int32), "n": total[cells]})

    rows = texts.select("classes").mapInArrow(expect, "cell int, n double").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    k = len(model.start)
    out = np.zeros(k + k * k + model.emit.size + 1)
    out[rows["cell"]] = rows["n"]
    return out[:-1], float(out[-1])


def score(texts: DataFrame, counts: DataFrame, vocabulary: Vocabulary, model: MarkovModel) -> DataFrame:
    """(doc_id, n_tokens, n_known, base_score, score) for each row of ``texts``, the result of ``as_classes``.

    ``score`` is the model's log10 probability of the whole text, ``base_score`` that of independent
    words by their counts plus one.  ``n_known`` counts tokens seen in training.  A NULL text is empty
    and consists of its end alone.  Rows with equal ids are scored apart.
    """
    shared = texts.sparkSession.sparkContext.broadcast(model)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, classes, lengths in _class_blocks(batches):
            scores = log_likelihoods(shared.value, classes, lengths) / np.log(10)
            yield batch.drop_columns(["classes"]).append_column("sequence", pa.array(scores))

    known = ["row", "doc_id", "n_tokens", "n_known", "logs", "within"]
    rows = texts.select(*known, "classes").mapInArrow(
        measure, "row long, doc_id long, n_tokens long, n_known long, logs double, within double, sequence double")
    joined = texts.select("row", F.explode("rare").alias("word")).join(counts.select("word", "n"), "word") \
        .groupBy("row").agg(F.count(F.lit(1)).alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("more_logs"))
    more, more_logs = F.coalesce("more", F.lit(0)), F.coalesce("more_logs", F.lit(0.0))
    flat = float(np.log10(vocabulary.total + vocabulary.distinct + 1))
    return rows.join(joined, "row", "left").select(
        "doc_id", "n_tokens", (F.col("n_known") + more).alias("n_known"),
        (F.col("logs") + more_logs - F.col("n_tokens") * F.lit(flat)).alias("base_score"),
        (F.col("sequence") + F.col("within") + more_logs).alias("score"))


def markov_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a model of those outside a held-out seventh."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    held_out, path = in_fold("doc_id", 7, 2), new_run_dir(spark, "word_counts")
    word_counts(documents.where(~held_out)).write.parquet(path)
    counts = spark.read.parquet(path)
    held = vocabulary(counts)
    texts = as_classes(documents, held)
    model = train(texts.where(~held_out), held.own + ENDINGS)
    return score(texts, counts, held, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", F.lit(int(held.total)).cast("long").alias("train_tokens"), "base_score", "score")
