"""App promotion counts over wide sliding windows on a stream of marketing events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, LongType, StringType, StructField, StructType, TimestampType

from eventlens.functions.predicates import is_not_exactly
from eventlens.functions.time import event_time_millis, utc_text
from eventlens.streaming.core import BatchTable, arrivals, start_batches
from eventlens.streaming.panes import PaneWindows

WATERMARK_DELAY = "3 hours"


def promotion_stream(marketing: DataFrame, delay: str, exclude: str = "UNINSTALL") -> DataFrame:
    """Actions other than an exact ``exclude``, watermarked, one per ``seq``."""
    kept = marketing.where(is_not_exactly("behavior", exclude)).withColumn(
        "ts", event_time_millis("epoch_ms")
    )
    return arrivals(kept, "ts", delay)


def pane_window_stream(
    events: DataFrame,
    keys: Sequence[tuple[str, DataType]],
    path: str,
    checkpoint: str,
    size: str,
    slide: str,
    delay: str,
    finish,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Sliding-window counts of a timed, deduplicated stream, each window written once.

    ``finish`` turns the finalised ``keys..., window_end, cnt`` rows into the
    output rows.  Pane and mark state lives below ``{path}/state`` and the
    output below ``{path}/windows``.
    """
    panes = PaneWindows(f"{path}/state", keys, size, slide, delay)
    out = None

    def handle(batch: DataFrame, batch_id: int) -> None:
        nonlocal out
        rows = finish(panes.windows(batch, batch_id))
        if out is None:
            out = BatchTable(f"{path}/windows", rows.schema)
        out.write(rows, batch_id)

    return start_batches(events, handle, checkpoint, trigger=trigger)


MARKETING_KEYS = [("channel", StringType()), ("behavior", StringType())]


def _rendered(counts: DataFrame) -> DataFrame:
    return counts.select(
        "channel", "behavior", "window_end", utc_text("window_end").alias("window_end_text"), "cnt"
    )


def marketing_by_channel_stream(
    marketing: DataFrame,
    path: str,
    checkpoint: str,
    size: str = "1 hour",
    slide: str = "5 seconds",
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Actions per (channel, behaviour) per sliding window, each window written once.

    Columns ``channel, behavior, window_end, window_end_text, cnt``; spellings
    are kept and NULL is a group of its own.  Read with ``read_windows``.
    """
    events = promotion_stream(marketing, delay).select("ts", "channel", "behavior")
    return pane_window_stream(
        events, MARKETING_KEYS, path, checkpoint, size, slide, delay, _rendered, trigger
    )


def marketing_total_stream(
    marketing: DataFrame,
    path: str,
    checkpoint: str,
    size: str = "1 hour",
    slide: str = "5 seconds",
    delay: str = WATERMARK_DELAY,
    label: str = "total",
    trigger: dict | None = None,
) -> StreamingQuery:
    """All actions but uninstalls per sliding window, labelled ``total``."""
    events = promotion_stream(marketing, delay).select(
        "ts", F.lit(label).alias("channel"), F.lit(label).alias("behavior")
    )
    return pane_window_stream(
        events, MARKETING_KEYS, path, checkpoint, size, slide, delay, _rendered, trigger
    )


WINDOW_ROWS = StructType(
    [
        StructField("channel", StringType()),
        StructField("behavior", StringType()),
        StructField("window_end", TimestampType()),
        StructField("window_end_text", StringType()),
        StructField("cnt", LongType()),
    ]
)


def read_windows(spark, path: str) -> DataFrame:
    """Every window a marketing stream has finalised."""
    return BatchTable(f"{path}/windows", WINDOW_ROWS).rows(spark)
