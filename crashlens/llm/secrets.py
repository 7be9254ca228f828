"""Secret scans with an incremental ledger of text versions.

A text version is addressed by its content, its SHA-256.  The ledger is a Parquet folder
with one row for each version and rule that has been scanned, with the spans found.  A scan
reads only the versions that the ledger lacks for the current version of a rule, appends what
it finds, and joins the ledger back to every row that holds the text.  Copies of a text, in one
table or in later snapshots, are therefore scanned once.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from crashlens.llm.words import text_of
from crashlens.session import new_run_dir

SPAN = "struct<start:bigint,stop:bigint>"


@dataclass(frozen=True)
class Rule:
    """A kind of secret: a Java pattern, and how long its group ``group`` must be.

    ``hint`` is a cheaper pattern that every match contains.  Raise ``version`` whenever
    a rule changes, so that texts are scanned again for it.
    """

    kind: str
    pattern: str
    min_length: int
    hint: str
    group: int = 0
    version: int = 1


RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""", 6,
         r"(?i:passw|secret|token|api_?key)", group=2),
    Rule("access", r"(AKIA[A-Z0-9]+)", 20, r"AKIA[A-Z0-9]{16}", group=1),
    Rule("hex", r"([0-9a-f]{24,})", 24, r"[0-9a-f]{24}", group=1),
)


def match_spans(text: Column, rule: Rule) -> Column:
    """The places of a rule's matches in code points, leftmost first and not overlapping.

    The pieces that ``split`` leaves between the matches give the positions.
    """
    gaps = F.split(text, rule.pattern, -1)
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(1))
    checked = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    steps = F.arrays_zip(F.transform(gaps, F.char_length).alias("gap"), F.transform(found, F.char_length).alias("size"),
                         F.transform(checked, F.char_length).alias("checked"))
    empty = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, s: Column) -> Column:
        start = done["at"] + s["gap"]
        stop = start + F.coalesce(s["size"], F.lit(0))
        span = F.struct(start.alias("start"), stop.alias("stop"))
        return F.struct(stop.alias("at"), F.when(s["checked"] >= rule.min_length, F.concat(done["spans"], F.array(span)))
                        .otherwise(done["spans"]).alias("spans"))

    return F.when(text.rlike(rule.hint), F.aggregate(steps, empty, step, lambda done: done["spans"])) \
        .otherwise(F.array().cast(f"array<{SPAN}>"))


def read_ledger(spark: SparkSession, ledger: str) -> DataFrame:
    """(blob, kind, version, spans) of everything scanned so far; a repeated append counts once."""
    schema = f"blob string, kind string, version int, spans array<{SPAN}>"
    return spark.read.schema(schema).parquet(ledger).dropDuplicates(["blob", "kind", "version"])


def scan_new(texts: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> None:
    """Scan the texts that the ledger lacks, for the rules it lacks, and append the spans.

    ``texts`` has a column ``text``; NULL is the empty text.  A ledger that does not exist
    yet is started.
    """
    spark = texts.sparkSession
    spark.createDataFrame([], f"blob string, kind string, version int, spans array<{SPAN}>").write.mode("append").parquet(ledger)
    current = F.array(*(F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version")) for r in rules))
    done = read_ledger(spark, ledger).where(F.array_contains(current, F.struct("kind", "version"))) \
        .groupBy("blob").agg(F.collect_set("kind").alias("done"))
    blobs = texts.select(text_of("text").alias("text")).select(F.sha2(F.col("text").cast("binary"), 256).alias("blob"), "text") \
        .groupBy("blob").agg(F.first("text").alias("text"))
    open_kinds = blobs.join(done, "blob", "left").withColumn("done", F.coalesce("done", F.array().cast("array<string>"))) \
        .where(F.size("done") < len(rules))
    findings = F.array(*(
        F.when(~F.array_contains("done", r.kind), F.struct(F.lit(r.kind).alias("kind"), F.lit(r.version).alias("version"),
                                                            match_spans(F.col("text"), r).alias("spans"))) for r in rules))
    open_kinds.select("blob", F.explode(F.filter(findings, lambda f: f.isNotNull())).alias("f")).select("blob", "f.*") \
        .write.mode("append").parquet(ledger)


def secret_spans(documents: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``doc_id`` of every row with ``found``, one array of spans per rule, in the order of ``rules``.

    Scans what the ledger lacks first.  Spans are in code points, the end exclusive.  Repeated
    rows and ids each give a row; a NULL text has no spans.  Other columns are ignored.
    """
    scan_new(documents, ledger, rules)
    pick = [F.max(F.when((F.col("kind") == r.kind) & (F.col("version") == r.version), F.col("spans"))).alias(r.kind) for r in rules]
    known = read_ledger(documents.sparkSession, ledger).where(F.size("spans") > 0).groupBy("blob").agg(*pick)
    rows = documents.select("doc_id", F.sha2(text_of("text").cast("binary"), 256).alias("blob"))
    none = F.array().cast(f"array<{SPAN}>")
    return rows.join(known, "blob", "left").select("doc_id", F.array(*(F.coalesce(r.kind, none) for r in rules)).alias("found"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find secrets in all documents with a new ledger; report counts and places per document."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    found = secret_spans(documents, new_run_dir(spark, "secret_ledger"))

    def places(i: int, kind: str) -> Column:
        return F.transform(F.col("found")[i], lambda s: F.struct(
            s["start"].alias("start"), F.lit(i).alias("rule"), F.concat_ws(":", F.lit(kind), s["start"], s["stop"]).alias("said")))

    placed = F.flatten(F.array(*(places(i, r.kind) for i, r in enumerate(RULES))))
    spans = F.array_join(F.transform(F.array_sort(placed), lambda p: p["said"]), ",")
    return found.withColumn("spans", spans).select(
        "doc_id", *(F.size(F.col("found")[i]).cast("long").alias(f"n_{r.kind}") for i, r in enumerate(RULES)),
        F.sha2(F.col("spans").cast("binary"), 256).alias("base_sha256"), "spans")
