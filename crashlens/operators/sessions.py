"""Gap-based sessions within a partition key, without one task per key.

A session is a maximal run of events, ordered by time within a key, in which
each event follows the previous one within ``gap``.  A plain window over the
key would send every event of a key to one task, which fails when one key
holds a third of all rows.  Here events are first split into time buckets
per key (a bucket is much longer than the gap), so the ordered windows run
per (key, bucket).  Only the small per-bucket summaries (last event time,
last session start) are ordered per key to carry a session across bucket
boundaries.  Every step is a window over bounded partitions or a hash
aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _as_list(cols) -> list[str]:
    return [cols] if isinstance(cols, str) else list(cols)


def gap_sessions(df: DataFrame, keys, ts: str, gap_seconds: int, bucket_seconds: int = 3600,
                 id_col: str | None = None) -> DataFrame:
    """Add ``session_start`` (time of the session's first event) to every event.

    ``keys`` partition the events (rows with NULL ``ts`` should be removed
    first).  Events exactly ``gap_seconds`` apart stay in one session.  With
    ``id_col`` the events are ordered by (ts, id_col) so equal times are
    deterministic; equal times never split a session either way.
    """
    keys = _as_list(keys)
    secs = F.unix_micros(F.col(ts))
    gap = gap_seconds * 1_000_000
    bucket_len = bucket_seconds * 1_000_000
    ev = df.withColumn("__t", secs).withColumn("__b", F.floor(F.col("__t") / bucket_len))
    order = [F.col("__t")] + ([F.col(id_col)] if id_col else [])
    w = Window.partitionBy(*keys, "__b").orderBy(*order)
    ev = ev.withColumn("__prev", F.lag("__t").over(w))
    # The last event time of each bucket, carried to the next non-empty bucket of the key.
    buckets = ev.groupBy(*keys, "__b").agg(F.max("__t").alias("__last"), F.min("__t").alias("__first"))
    wb = Window.partitionBy(*keys).orderBy("__b")
    buckets = buckets.withColumn("__prev_last", F.lag("__last").over(wb))
    ev = ev.join(buckets.select(*keys, "__b", "__prev_last"), keys + ["__b"], "inner")
    prev = F.coalesce(F.col("__prev"), F.col("__prev_last"))
    ev = ev.withColumn("__start", F.when(prev.isNull() | (F.col("__t") - prev > gap), F.col("__t")))
    # Session start: the latest start at or before the event, within the bucket ...
    wrun = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ev = ev.withColumn("__s", F.max("__start").over(wrun))
    # ... or, before the bucket's first start, the last start of earlier buckets.
    starts = ev.groupBy(*keys, "__b").agg(F.max("__start").alias("__bs"))
    starts = starts.withColumn(
        "__carry", F.max("__bs").over(wb.rowsBetween(Window.unboundedPreceding, -1)))
    ev = ev.join(starts.select(*keys, "__b", "__carry"), keys + ["__b"], "inner")
    start = F.coalesce(F.col("__s"), F.col("__carry"))
    out = ev.withColumn("session_start", F.timestamp_micros(start))
    return out.drop("__t", "__b", "__prev", "__prev_last", "__start", "__s", "__carry")
