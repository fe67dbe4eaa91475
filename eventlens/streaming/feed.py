"""Ingesting behaviour events from a message topic as a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from eventlens.sources.feed import malformed_records, parsed_events
from eventlens.streaming.core import BatchTable, start_batches

TOPIC_KEY = ["topic", "partition_no", "msg_offset"]
POSITION = ["partition_no", "msg_offset"]

EVENTS = StructType(
    [
        StructField("partition_no", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("user_id", LongType()),
        StructField("item_id", LongType()),
        StructField("category_id", IntegerType()),
        StructField("behavior", StringType()),
        StructField("ts", TimestampType()),
        StructField("broker_ts", TimestampType()),
    ]
)

REJECTS = StructType(
    [
        StructField("partition_no", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("payload", StringType()),
    ]
)


def feed_ingest_stream(
    records: DataFrame,
    path: str,
    checkpoint: str,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Parse topic records into ``{path}/events`` and quarantine the rest in ``{path}/rejects``.

    The query's checkpoint holds the topic offsets it has committed, so a
    restart resumes after the last committed micro-batch, and a replayed
    micro-batch rewrites its own output folder.  No record is too late, however
    far its partition lags.  A record redelivered in a later micro-batch is
    stored again, and the readers below return each position once.
    """
    events = BatchTable(f"{path}/events", EVENTS)
    rejects = BatchTable(f"{path}/rejects", REJECTS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.dropDuplicates(TOPIC_KEY).persist()
        events.write(parsed_events(batch), batch_id)
        rejects.write(malformed_records(batch), batch_id)
        batch.unpersist()

    return start_batches(records, handle, checkpoint, trigger=trigger)


def once(rows: DataFrame) -> DataFrame:
    """One row per topic position."""
    first = rows.groupBy(*POSITION).agg(F.first(F.struct(*rows.columns)).alias("_row"))
    return first.select("_row.*")


def read_events(spark: SparkSession, path: str) -> DataFrame:
    return once(BatchTable(f"{path}/events", EVENTS).rows(spark))


def read_rejects(spark: SparkSession, path: str) -> DataFrame:
    return once(BatchTable(f"{path}/rejects", REJECTS).rows(spark))
