"""Quality rules: text statistics and a decision list learned from labelled documents.

The list is learned by sequential covering.  Each rule is a conjunction of thresholds on
text statistics.  It is grown on two thirds of the labelled rows, one condition at a time,
towards the most information gained about low quality; conditions that do not help on the
other third are pruned again.  A rule that is precise enough there joins the list, what it
covers is set aside, and the search goes on.  The result is an ordered list that a person can
read and that runs as one Spark conditional expression.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import text_of, words

FEATURES = ("n_words", "word_length", "symbol_share", "dup_line_share", "repeat_share")
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
SYMBOLS = "#*$%&|<>"
TRAINING_ROWS = 20_000


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` without ``text``, with the statistics of each text added.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``, ``n_lines`` (with a word),
    ``n_dup_lines`` (those equal to an earlier one) and ``n_repeat_words`` (words in three-word
    windows that occur twice or more).  A NULL text counts as empty.
    """
    others = [F.col(f"`{c}`") for c in documents.columns if c not in ("text", "n_lines", *STATISTICS)]
    split = documents.select(*others, text_of("text").alias("__text")).select(
        *others, words(F.col("__text")).alias("__words"),
        (F.char_length("__text") - F.char_length(F.translate("__text", SYMBOLS, ""))).alias("__symbols"),
        F.filter(F.split("__text", "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("__lines"))
    last = F.greatest(F.size("__words") - 2, F.lit(0))
    windows = F.transform(F.slice("__words", F.lit(1), last),
                          lambda w, i: F.xxhash64(w, F.get("__words", i + 1), F.get("__words", i + 2)))
    counted = split.select("*", windows.alias("__windows"))

    # Sorted with their places, equal windows are neighbours.  The one-element array gives the sorted one a name.
    ordered = F.array_sort(F.transform("__windows", lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    repeated = F.flatten(F.transform(F.array(ordered), lambda s: F.filter(
        s, lambda x, i: F.coalesce(F.get(s, i - 1)["h"] == x["h"], F.lit(False)) | F.coalesce(F.get(s, i + 1)["h"] == x["h"], F.lit(False)))))
    covered = F.aggregate(
        F.array_sort(F.transform(repeated, lambda x: x["i"])), F.struct(F.lit(0).alias("end"), F.lit(0).alias("n")),
        lambda done, i: F.struct((i + 3).alias("end"), (done["n"] + F.least(F.lit(3), i + 3 - done["end"])).alias("n")),
        lambda done: done["n"])
    some = F.size(F.array_distinct("__windows")) < F.size("__windows")
    return counted.select(
        *others, F.size("__words").cast("long").alias("n_words"),
        F.char_length(F.array_join("__words", "")).cast("long").alias("word_chars"),
        F.col("__symbols").cast("long").alias("n_symbols"), F.size("__lines").cast("long").alias("n_lines"),
        (F.size("__lines") - F.size(F.array_distinct("__lines"))).cast("long").alias("n_dup_lines"),
        F.when(some, covered).otherwise(0).cast("long").alias("n_repeat_words"))


def features() -> dict[str, Column]:
    """What rules may test, by name, as expressions over the statistics."""
    per = lambda a, b: F.col(a) / F.greatest(F.col(b), F.lit(1))
    return {"n_words": F.col("n_words").cast("double"), "word_length": per("word_chars", "n_words"),
            "symbol_share": per("n_symbols", "word_chars"), "dup_line_share": per("n_dup_lines", "n_lines"),
            "repeat_share": per("n_repeat_words", "n_words")}


@dataclass(frozen=True)
class Condition:
    feature: str
    above: bool
    threshold: float

    def holds(self, row: dict) -> bool:
        return (row[self.feature] > self.threshold) == self.above

    def column(self) -> Column:
        value = features()[self.feature]
        return value > self.threshold if self.above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:g}"


Rule = tuple[Condition, ...]


def _count(rule: Rule, rows: list[dict]) -> tuple[int, int]:
    """Low-quality and good rows that a rule covers."""
    covered = [r["low"] for r in rows if all(c.holds(r) for c in rule)]
    return sum(covered), len(covered) - sum(covered)


def _grow(rows: list[dict], thresholds: int) -> Rule:
    """Add conditions by the largest information gain while good rows remain covered."""
    rule: Rule = ()
    while True:
        low, good = sum(r["low"] for r in rows), sum(not r["low"] for r in rows)
        if not low or not good:
            return rule
        before, best = math.log2(low / (low + good)), (0.0, None)
        for feature in FEATURES:
            ranked = sorted((r[feature], r["low"]) for r in rows)
            below_low = below = 0
            cuts = {len(ranked) * k // thresholds for k in range(1, thresholds)} | {good, low}
            for i, ((value, is_low), (following, _)) in enumerate(zip(ranked, ranked[1:]), 1):
                below, below_low = i, below_low + is_low
                if value == following or not (i in cuts or is_low != ranked[i][1]):
                    continue
                for above, p, n in ((False, below_low, below), (True, low - below_low, len(ranked) - below)):
                    if p and (gain := p * (math.log2(p / n) - before)) > best[0]:
                        best = gain, Condition(feature, above, (value + following) / 2)
        if best[1] is None:
            return rule
        rule += (best[1],)
        rows = [r for r in rows if best[1].holds(r)]


def _prune(rule: Rule, rows: list[dict]) -> Rule:
    """The leading conditions that separate the pruning rows best; the shorter of equals."""
    def worth(k: int) -> float:
        low, good = _count(rule[:k], rows)
        return (low - good) / (low + good) if low + good else -1.0
    return rule[:max(range(1, len(rule) + 1), key=lambda k: (worth(k), -k))] if rule else rule


def learn_rules(labelled: DataFrame, most_rules: int = 12, precision: float = 0.95, thresholds: int = 32,
                training_rows: int = TRAINING_ROWS) -> list[Rule]:
    """An ordered list of rules for low quality from (doc_id, statistics, ``quality`` 0 or 1).

    Learns from at most ``training_rows`` labelled rows, picked by a hash of their id; rows
    without a label are left out.  A rule needs ``precision`` on rows it was not grown on.  The list
    ends with the first rule that falls short, or after ``most_rules``, so that people can read it.
    Without low-quality rows the list is empty.
    """
    picked = labelled.where("quality IS NOT NULL").orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    values = [c.alias(name) for name, c in features().items()]
    rows = [r.asDict() for r in picked.select(*values, (F.col("quality") == 0).alias("low")).collect()]
    grow, prune, rules = [r for i, r in enumerate(rows) if i % 3], rows[::3], []
    while len(rules) < most_rules:
        rule = _prune(_grow(grow, thresholds), prune)
        low, good = _count(rule, prune) if rule else (0, 0)
        if not low or low / (low + good) < precision:
            break
        rules.append(rule)
        grow, prune = ([r for r in part if not all(c.holds(r) for c in rule)] for part in (grow, prune))
    return rules


def rejected(rules: list[Rule]) -> Column:
    """The decision list as a Spark expression over the statistics: the first rule that holds decides."""
    verdict = F.lit(False)
    for rule in reversed(rules):
        holds = F.lit(True)
        for condition in rule:
            holds = holds & condition.column()
        verdict = F.when(holds, True).otherwise(verdict)
    return verdict


def base_failed() -> Column:
    """Too short, or more than half of the words in repeated windows."""
    return (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)


def learn_from(documents: DataFrame, labels: DataFrame) -> list[Rule]:
    """Rules from the ``labels`` (``doc_id``, ``quality``) of ``documents``, within the bound on training rows."""
    picked = labels.where("quality IS NOT NULL AND doc_id IS NOT NULL").select("doc_id", "quality") \
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    return learn_rules(text_statistics(documents.select("doc_id", "text").join(F.broadcast(picked), "doc_id")))


def judge(documents: DataFrame, rules: list[Rule]) -> DataFrame:
    """``doc_id`` of every row with its statistics, ``base_failed`` and ``kept``."""
    stats = text_statistics(documents.select("doc_id", "text"))
    return stats.select("doc_id", *STATISTICS, base_failed().alias("base_failed"), (~base_failed() & ~rejected(rules)).alias("kept"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of every document, with rules learned from the labels table."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return judge(documents, learn_from(documents, spark.read.parquet(f"{data_dir}/labels.parquet")))
