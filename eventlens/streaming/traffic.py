"""Hourly page views and unique visitors on a stream of behaviour events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventlens.functions.predicates import is_exactly
from eventlens.functions.text import SLOT_BITS, SLOT_SEED, slot_hash
from eventlens.functions.time import duration_micros, event_time_seconds
from eventlens.sources.keyed import KeyedTable
from eventlens.streaming.core import arrivals, start_batches, start_files

WATERMARK_DELAY = "3 hours"

HOURLY_COUNT = StructType(
    [
        StructField("url", StringType()),
        StructField("window_end", TimestampType()),
        StructField("cnt", LongType()),
    ]
)


def stream_views(behavior: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Views (behaviour exactly ``pv``) with ``ts``, watermarked and one per ``seq``."""
    timed = behavior.where(is_exactly("behavior", "pv")).withColumn(
        "ts", event_time_seconds("epoch_s")
    )
    return arrivals(timed, "ts", delay)


def page_views_stream(
    behavior: DataFrame,
    path: str,
    checkpoint: str,
    size: str = "1 hour",
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Site views per tumbling window, one final row per window: ``url, window_end, cnt``.

    Append mode emits a window once the watermark passes its end; the count
    is a partial-then-final aggregate, so a hot item costs nothing extra.
    """
    counts = stream_views(behavior, delay).groupBy(F.window("ts", size)).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    rows = counts.select(F.lit("pv").alias("url"), F.col("window.end").alias("window_end"), "cnt")
    return start_files(rows, path, checkpoint, trigger=trigger)


def unique_visitors_stream(
    behavior: DataFrame,
    path: str,
    checkpoint: str,
    size: str = "1 hour",
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Exact distinct viewing users per tumbling window: ``url, window_end, cnt``.

    Streams have no distinct count, so two aggregates are chained: one row
    per (window, user), then a count of those rows per window.  Both close
    with the watermark, and the first is spread over every user key.
    """
    views = behavior.where(is_exactly("behavior", "pv")).withColumn(
        "ts", event_time_seconds("epoch_s")
    ).withWatermark("ts", delay)
    per_user = views.groupBy(F.window("ts", size), "user_id").agg(F.count(F.lit(1)).alias("_n"))
    per_window = per_user.groupBy(F.window(F.window_time("window"), size).alias("w")).agg(
        F.count(F.lit(1)).alias("cnt")
    )
    rows = per_window.select(
        F.lit("uv").alias("url"), F.col("w.end").alias("window_end"), "cnt"
    )
    return start_files(rows, path, checkpoint, trigger=trigger)


def visitor_slots(
    behavior: DataFrame,
    size: str = "1 hour",
    delay: str = WATERMARK_DELAY,
    seed: int = SLOT_SEED,
    bits: int = SLOT_BITS,
) -> DataFrame:
    """The first view of each (window, bitmap slot): ``window_start, slot``.

    The watermark is stamped on the window start, which is part of the
    dedupe key, so the set of seen slots of a window is dropped once the
    watermark has passed it.  A view is up to ``size`` after its window's
    start, so that much is added to the ``delay`` allowed.
    """
    behind = (duration_micros(delay) + duration_micros(size)) // 1_000_000
    views = behavior.where(is_exactly("behavior", "pv")).select(
        F.window(event_time_seconds("epoch_s"), size).start.alias("window_start"),
        slot_hash("user_id", seed, bits).alias("slot"),
    )
    return views.withWatermark("window_start", f"{behind} seconds").dropDuplicates(["window_start", "slot"])


def unique_visitors_bitmap_stream(
    behavior: DataFrame,
    path: str,
    checkpoint: str,
    size: str = "1 hour",
    delay: str = WATERMARK_DELAY,
    seed: int = SLOT_SEED,
    bits: int = SLOT_BITS,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Distinct bitmap slots per window so far, upserted after every micro-batch.

    New (window, slot) pairs are counted in update mode, so a micro-batch
    yields the new running count of each window it touched.  Those rows go
    update a keyed table, which ``read_latest_counts`` returns.  It also holds
    the last batch taken up, so a replayed batch changes nothing, and it is
    merged now and then, so reading it does not slow down.
    """
    size_us = duration_micros(size)
    counts = visitor_slots(behavior, size, delay, seed, bits).groupBy("window_start").agg(
        F.count(F.lit(1)).alias("cnt")
    )
    rows = counts.select(
        F.lit("uv").alias("url"),
        F.timestamp_micros(F.unix_micros("window_start") + F.lit(size_us)).alias("window_end"),
        "cnt",
    )

    def handle(batch: DataFrame, batch_id: int) -> None:
        latest_counts(batch.sparkSession, path).upsert(batch, checkpoint, batch_id)

    return start_batches(rows, handle, checkpoint, output_mode="update", trigger=trigger)


def latest_counts(spark: SparkSession, path: str) -> KeyedTable:
    return KeyedTable(spark, path, HOURLY_COUNT, ["window_end"])


def read_latest_counts(spark: SparkSession, path: str) -> DataFrame:
    """The upserted table of ``unique_visitors_bitmap_stream``: latest count per window."""
    return latest_counts(spark, path).read()
