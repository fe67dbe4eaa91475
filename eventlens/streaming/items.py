"""Trending items on streams: closed-window rankings, the topic feed and ranking changes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    BooleanType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventlens.functions.predicates import is_exactly
from eventlens.sources.feed import decode_behavior
from eventlens.streaming.core import BatchTable, arrivals, start_batches, start_files
from eventlens.streaming.panes import PaneWindows
from eventlens.streaming.traffic import WATERMARK_DELAY, stream_views

TOPIC_KEY = ["topic", "partition_no", "msg_offset"]


def ranking_schema(key: str, key_type=LongType()) -> StructType:
    return StructType(
        [
            StructField("window_end", TimestampType()),
            StructField("rank", LongType()),
            StructField(key, key_type),
            StructField("cnt", LongType()),
        ]
    )


def change_schema(key: str, key_type=LongType()) -> StructType:
    return StructType(
        [StructField("is_add", BooleanType()), *ranking_schema(key, key_type).fields]
    )


def closed_window_ranking(
    events: DataFrame,
    key: str,
    path: str,
    checkpoint: str,
    n: int,
    size: str,
    slide: str,
    delay: str,
    key_type=LongType(),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Rank the events of each window by ``key`` as it closes, top ``n`` per window.

    Each micro-batch adds its pane counts to a table next to the output and
    ranks the windows whose end the watermark has passed with it, so each
    window is ranked once and completely.
    """
    table = BatchTable(path, ranking_schema(key, key_type))
    panes = PaneWindows(f"{path}/_panes", [(key, key_type)], size, slide, delay)

    def rank(batch: DataFrame, batch_id: int) -> None:
        table.write(panes.closed_ranking(batch, batch_id, n), batch_id)

    return start_batches(events.select(key, "ts"), rank, checkpoint, trigger=trigger)


def hot_items_stream(
    behavior: DataFrame,
    path: str,
    checkpoint: str,
    n: int = 5,
    size: str = "1 hour",
    slide: str = "5 minutes",
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Top ``n`` items per sliding window, written once when the window closes.

    Output rows ``window_end, rank, item_id, cnt`` in a ``BatchTable``.
    """
    views = stream_views(behavior, delay)
    return closed_window_ranking(views, "item_id", path, checkpoint, n, size, slide, delay, trigger=trigger)


def read_ranking(spark: SparkSession, path: str, key: str = "item_id", key_type=LongType()) -> DataFrame:
    """Every ranking row a closed-window ranking stream has written."""
    return BatchTable(path, ranking_schema(key, key_type)).rows(spark)


QUARANTINE = StructType(
    [
        StructField("topic", StringType()),
        StructField("partition_no", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("broker_ts", TimestampType()),
        StructField("payload", StringType()),
    ]
)


def hot_items_feed_stream(
    records: DataFrame,
    path: str,
    quarantine_path: str,
    checkpoint: str,
    n: int = 5,
    size: str = "1 hour",
    slide: str = "5 minutes",
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> list[StreamingQuery]:
    """Hot items from topic records of CSV behaviour events, plus the quarantine.

    ``records`` has the topic record columns (``sources.topic`` maps a Kafka
    stream to them); its progress through the topic is the query's stored
    offsets.  A redelivered position counts once.  Two queries run on the
    same records: the ranking, and the quarantine of payloads that do not
    parse.  It remembers their positions for good, so none is too late.
    """
    decoded = records.withColumn("_event", decode_behavior(F.col("payload")))
    events = decoded.where(F.col("_event").isNotNull()).select(
        *TOPIC_KEY,
        F.col("_event.item_id").alias("item_id"),
        F.col("_event.behavior").alias("behavior"),
        F.timestamp_seconds("_event.epoch_s").alias("ts"),
    )
    views = arrivals(events, "ts", delay, TOPIC_KEY).where(is_exactly("behavior", "pv"))
    ranking = closed_window_ranking(
        views, "item_id", path, f"{checkpoint}/ranking", n, size, slide, delay, trigger=trigger
    )
    malformed = decoded.where(F.col("_event").isNull()).select(*QUARANTINE.fieldNames())
    quarantine = start_files(
        malformed.dropDuplicates(TOPIC_KEY),
        quarantine_path,
        f"{checkpoint}/quarantine",
        trigger=trigger,
    )
    return [ranking, quarantine]


def ranking_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """The rows of ``before`` that no longer hold, and those of ``after`` that are new."""
    gone = before.exceptAll(after).withColumn("is_add", F.lit(False))
    new = after.exceptAll(before).withColumn("is_add", F.lit(True))
    return gone.unionByName(new).select("is_add", *after.columns)


WINDOW_HOUR = "window_hour"
HOUR_US = 3_600_000_000


def _window_hour(col: str = "window_end"):
    return F.floor(F.unix_micros(F.col(col)) / F.lit(HOUR_US)).cast("long")


def ranking_change_stream(
    events: DataFrame,
    key: str,
    path: str,
    checkpoint: str,
    n: int,
    size: str,
    slide: str,
    delay: str,
    key_type=LongType(),
    trigger: dict | None = None,
) -> StreamingQuery:
    """Retractions and additions of ranking rows after every micro-batch.

    Each micro-batch adds its pane counts to ``{path}/panes`` and ranks the
    open windows it changes.  The current ranking lives in ``{path}/ranking``
    (an upsert table: per window, the rows of the last batch that ranked it)
    and the changes in ``{path}/changes``; all are replay-safe ``BatchTable``
    folders.  The ranking is partitioned by window-end hour, and a micro-batch
    reads back only the hours it ranks, so its work is bounded by the span
    of open windows, not by the age of the stream.
    """
    schema = ranking_schema(key, key_type)
    panes = PaneWindows(f"{path}/panes", [(key, key_type)], size, slide, delay)
    ranking = BatchTable(
        f"{path}/ranking", StructType([*schema.fields, StructField(WINDOW_HOUR, LongType())])
    )
    changes = BatchTable(f"{path}/changes", change_schema(key, key_type))

    def revise(batch: DataFrame, batch_id: int) -> None:
        after, span = panes.open_ranking(batch, batch_id, n)
        after = after.persist()
        first, last = span or (0, -1)
        touched = F.col(WINDOW_HOUR).between(first // HOUR_US, last // HOUR_US) & F.unix_micros(
            "window_end"
        ).between(first, last)
        previous = ranking.latest(batch.sparkSession, ["window_end"], before=batch_id, where=touched)
        diff = ranking_changes(previous.select(*schema.fieldNames()), after)
        ranking.write(after.withColumn(WINDOW_HOUR, _window_hour()), batch_id, partition_by=[WINDOW_HOUR])
        changes.write(diff, batch_id)
        after.unpersist()

    return start_batches(events.select(key, "ts"), revise, checkpoint, trigger=trigger)


def read_changes(spark: SparkSession, path: str, key: str = "item_id", key_type=LongType()) -> DataFrame:
    """The ranking changes with their ``batch_id``."""
    return BatchTable(f"{path}/changes", change_schema(key, key_type)).read(spark)


def read_current_ranking(
    spark: SparkSession, path: str, key: str = "item_id", key_type=LongType()
) -> DataFrame:
    """The ranking after the last micro-batch."""
    schema = ranking_schema(key, key_type)
    stored = StructType([*schema.fields, StructField(WINDOW_HOUR, LongType())])
    latest = BatchTable(f"{path}/ranking", stored).latest(spark, ["window_end"])
    return latest.select(*schema.fieldNames())


def hot_items_changes(
    behavior: DataFrame,
    path: str,
    checkpoint: str,
    n: int = 5,
    size: str = "1 hour",
    slide: str = "5 minutes",
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Hot-item ranking changes per micro-batch: ``is_add, window_end, rank, item_id, cnt``.

    Unlike ``hot_items_stream`` this reports rankings while windows are still
    open, retracting a row whenever a later micro-batch changes it.
    """
    views = stream_views(behavior, delay)
    return ranking_change_stream(views, "item_id", path, checkpoint, n, size, slide, delay, trigger=trigger)
