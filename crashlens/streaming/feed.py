"""Streaming jobs over the crash report feed and over vehicle files landing in a folder.

Every job reads a landing folder as a file stream with a declared schema.
Appending jobs write to a Parquet file sink; jobs that must know what came
before (latest versions, alerts sent) compare each micro-batch with their own
stored table.  The checkpoint records which files each micro-batch took, and a
batch repeated after a failure changes nothing, so a job stopped at any point
and restarted with the same checkpoint neither loses nor repeats a batch.

Each ``start_*`` function starts one query and returns it (or, for the daily
counts, both of its queries); each ``read_*`` function reads the result
table.  ``available_now=True`` processes what has landed and stops, which is
how a scheduled job is run; otherwise the query keeps running.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StructType

from crashlens.functions.times import utc_date
from crashlens.plans.crashes import FATAL, SERIOUS, merge_current_table, read_current_table
from crashlens.sources.sinks import path_exists
from crashlens.sources.tables import table_schema

# The lateness bound of the daily counts.
LATE_DAYS = 30


def _source(spark: SparkSession, landing: str, table: str, files_per_batch: int | None) -> DataFrame:
    reader = spark.readStream.schema(table_schema(table))
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def _sink(df: DataFrame, out: str, checkpoint: str, available_now: bool, name: str | None = None,
          mode: str = "append") -> StreamingQuery:
    writer = df.writeStream.format("parquet").outputMode(mode) \
        .option("path", out).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def _each_batch(df: DataFrame, write, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


# ---------------------------------------------------------------- current crash table

def start_current_table(spark: SparkSession, landing: str, table: str, checkpoint: str,
                        available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Merge each batch of the crash feed into the current crash table at ``table``.

    Per crash the higher report version wins, so the table itself is all the
    state there is: a batch merged again after a failure, an older version or a
    repeated report changes nothing.
    """
    def merge(batch: DataFrame, batch_id: int) -> None:
        merge_current_table(batch.sparkSession, table, batch)

    return _each_batch(_source(spark, landing, "crashes", files_per_batch), merge, checkpoint, available_now)


# ---------------------------------------------------------------- daily counts

def on_time(late_days: int = LATE_DAYS):
    """True for a report with a crash time received at most ``late_days`` days after the crash."""
    bound = F.col("CRASH_TS") + F.expr(f"INTERVAL {late_days * 24} HOURS")
    return F.col("CRASH_TS").isNotNull() & (F.col("RPT_RECEIVED_TS") <= bound)


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, spilled and checkpointed) unless set otherwise."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(key, None) or "HDFSBackedStateStoreProvider" in spark.conf.get(key):
        spark.conf.set(key, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def start_daily_counts(spark: SparkSession, landing: str, out: str, late_out: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int | None = None,
                       late_days: int = LATE_DAYS) -> tuple[StreamingQuery, StreamingQuery]:
    """New (day, crash) keys of on-time reports, and the late reports as a side output.

    Whether a report is on time depends only on its own two timestamps, so the
    filter is exact in any arrival order.  The feed does not arrive in crash
    time order (amendments and late reports come much later), so no watermark
    can bound the deduplication state without dropping on-time reports; the
    (day, crash) keys seen so far are kept in the checkpointed state store
    instead, one small entry per crash day.
    """
    use_rocksdb_state(spark)
    feed = _source(spark, landing, "crashes", files_per_batch)
    keys = feed.filter(on_time(late_days)) \
        .select(utc_date("CRASH_TS").alias("day"), "CRASH_ID").dropDuplicates(["day", "CRASH_ID"])
    late = feed.filter(~F.coalesce(on_time(late_days), F.lit(False)))
    q1 = _sink(keys, out, f"{checkpoint}/keys", available_now)
    q2 = _sink(late, late_out, f"{checkpoint}/late", available_now)
    return q1, q2


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Distinct crashes per day among on-time reports."""
    keys = spark.read.schema("day date, CRASH_ID bigint").parquet(out)
    return keys.groupBy("day").agg(F.countDistinct("CRASH_ID").alias("crashes"))


def read_late_reports(spark: SparkSession, late_out: str) -> DataFrame:
    """Reports left out of the daily counts, per UTC crash day (NULL for reports without a crash time)."""
    late = spark.read.schema(table_schema("crashes")).parquet(late_out)
    return late.groupBy(utc_date("CRASH_TS").alias("day")).agg(F.count(F.lit(1)).alias("late_reports"))


# ---------------------------------------------------------------- fatal alerts

ALERT_SCHEMA = "CRASH_ID bigint, RPT_VERSION int, alert_received_ts timestamp"


def start_fatal_alerts(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Write one alert per crash when its first FATAL report arrives.

    Each batch stores the earliest FATAL report, by received time and version,
    of every crash that has no stored alert as early.  So a crash gets a second
    row only as a correction, when a report received before the alerted one
    arrives after it; repeats and later reports write nothing.  A batch has a
    folder of its own and is compared with those before it, so a batch repeated
    after a failure stores the same rows once.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        first = _earliest(batch.select("CRASH_ID", "RPT_VERSION", F.col("RPT_RECEIVED_TS").alias("alert_received_ts")))
        if path_exists(batch.sparkSession, out):
            sent = batch.sparkSession.read.schema(f"{ALERT_SCHEMA}, batch_id bigint").parquet(out) \
                .filter(F.col("batch_id") < batch_id)
            known = _earliest(sent).select(F.col("CRASH_ID").alias("sent_id"),
                                           F.struct("alert_received_ts", "RPT_VERSION").alias("sent"))
            first = first.join(known, (F.col("CRASH_ID") == F.col("sent_id"))
                               & (F.col("sent") <= F.struct("alert_received_ts", "RPT_VERSION")), "left_anti")
        first.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    feed = _source(spark, landing, "crashes", files_per_batch).filter(F.col("CRASH_SEV_ID") == "FATAL")
    return _each_batch(feed, write, checkpoint, available_now)


def _earliest(alerts: DataFrame) -> DataFrame:
    """The first row of each crash by received time, then version."""
    best = alerts.groupBy("CRASH_ID").agg(F.min(F.struct("alert_received_ts", "RPT_VERSION")).alias("b"))
    return best.select("CRASH_ID", "b.RPT_VERSION", "b.alert_received_ts")


def read_fatal_alerts(spark: SparkSession, out: str) -> DataFrame:
    """One alert per crash: its earliest fatal report by receive time, then version."""
    return _earliest(spark.read.schema(ALERT_SCHEMA).parquet(out))


# ---------------------------------------------------------------- lookout notices

FLED_VEHICLE = ["CRASH_ID", "UNIT_NBR", "VEH_MAKE_ID", "VEH_MOD_ID", "VEH_COLOR_ID", "VEH_BODY_STYL_ID", "VEH_LIC_STATE_ID"]
_REPORT = ["RPT_VERSION", "CNTY_NAME", "CRASH_TS"]


def start_lookout_notices(spark: SparkSession, crash_landing: str, unit_landing: str, out: str, checkpoint: str,
                          available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Write a notice for each vehicle that fled a fatal or serious crash, once both feeds have told of it.

    The feeds are joined as streams, in whatever order their rows arrive.  One side may come any
    time after the other, so no watermark may drop state; it holds severe reports and fled
    vehicles alone.  A vehicle gets a second notice only as a correction, when a lower severe
    version of its crash's report arrives after the one in its notice.
    """
    use_rocksdb_state(spark)
    severe = _source(spark, crash_landing, "crashes", files_per_batch) \
        .filter(F.col("CRASH_SEV_ID").isin(FATAL, SERIOUS)).select("CRASH_ID", *_REPORT)
    fled = _source(spark, unit_landing, "units", files_per_batch).filter(F.col("VEH_HNR_FL") == "Y").select(*FLED_VEHICLE)

    def write(batch: DataFrame, batch_id: int) -> None:
        notices = _first_notices(batch)
        if path_exists(batch.sparkSession, out):
            sent = _first_notices(_notices(batch.sparkSession, out).filter(F.col("batch_id") < batch_id)).alias("sent")
            same = reduce(and_, [F.col(f"new.{c}").eqNullSafe(F.col(f"sent.{c}")) for c in FLED_VEHICLE])
            notices = notices.alias("new").join(sent, same & (F.col("sent.RPT_VERSION") <= F.col("new.RPT_VERSION")), "left_anti")
        notices.write.mode("overwrite").parquet(f"{out}/batch_id={batch_id}")

    return _each_batch(fled.join(severe, "CRASH_ID"), write, checkpoint, available_now)


def _first_notices(pairs: DataFrame) -> DataFrame:
    """One row per vehicle, with its crash's lowest report version."""
    return pairs.groupBy(*FLED_VEHICLE).agg(F.min(F.struct(*_REPORT)).alias("r")).select(*FLED_VEHICLE, "r.*")


def _notices(spark: SparkSession, out: str) -> DataFrame:
    units, crashes = table_schema("units"), table_schema("crashes")
    fields = [units[c] for c in FLED_VEHICLE] + [crashes[c] for c in _REPORT]
    return spark.read.schema(StructType(fields).add("batch_id", LongType())).parquet(out)


def read_lookout_notices(spark: SparkSession, out: str) -> DataFrame:
    """The notices in force: one per vehicle, with corrections applied."""
    return _first_notices(_notices(spark, out)).drop("RPT_VERSION")


# ---------------------------------------------------------------- file ingest

def start_units_ingest(spark: SparkSession, landing: str, out: str, checkpoint: str,
                       available_now: bool = True, files_per_batch: int | None = None) -> StreamingQuery:
    """Append every vehicle file that lands in ``landing`` to the table at ``out``, once."""
    return _sink(_source(spark, landing, "units", files_per_batch), out, checkpoint, available_now)


def read_units_table(spark: SparkSession, out: str) -> DataFrame:
    """The ingested vehicle table."""
    return spark.read.schema(table_schema("units")).parquet(out)
