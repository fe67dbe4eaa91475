"""Shared pieces of the streaming jobs: arrivals, sinks and query control."""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Iterator, Sequence

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import LongType, StringType, StructField, StructType
from pyspark.sql.utils import AnalysisException

BATCH_COL = "batch_id"
RUN_TO_END = {"availableNow": True}


def arrivals(df: DataFrame, ts: str, delay: str, key: Sequence[str] = ("seq",)) -> DataFrame:
    """Stamp the watermark on ``ts`` and collapse redelivered copies of ``key``.

    Copies carry the same event time, so a copy is recognised as long as it
    arrives before the watermark passes the first one; later ones are behind
    the watermark and dropped as late anyway.  The dedupe state is evicted by
    the watermark, so it stays bounded.
    """
    return df.withWatermark(ts, delay).dropDuplicatesWithinWatermark(list(key))


def start_files(
    df: DataFrame,
    path: str,
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Append a stream to a Parquet folder through the exactly-once file sink."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**(trigger or RUN_TO_END))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def start_batches(
    df: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    trigger: dict | None = None,
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handler(batch, batch_id)`` for every micro-batch of a stream."""
    writer = (
        df.writeStream.foreachBatch(handler)
        .option("checkpointLocation", checkpoint)
        .outputMode(output_mode)
        .trigger(**(trigger or RUN_TO_END))
    )
    if name:
        writer = writer.queryName(name)
    return writer.start()


def await_all(queries: Iterable[StreamingQuery]) -> None:
    """Wait for every query to finish, re-raising the first failure."""
    for query in queries:
        query.awaitTermination()
        error = query.exception()
        if error is not None:
            raise error


#: Groups of keys that ``step_keys`` hands to Python, each with one state.
KEY_GROUPS = 512


def step_keys(
    events: DataFrame,
    key: str,
    step: Callable[[int, object, list[tuple], int], tuple[list[tuple], object, int | None]],
    schema: StructType,
    timers: bool = True,
) -> DataFrame:
    """Run ``step`` for every key with new events, many keys per Python call.

    ``step(key, saved, rows, watermark_ms)`` gets what was saved for the key
    (None at first) and its new rows without the key, all whole numbers.  It
    returns output rows, what to save (None to forget the key), and the time
    in milliseconds at which to call it again without rows, if any.  Keys are
    hashed into ``KEY_GROUPS`` groups, so the cost of a call and of a state
    row is not paid for each key.
    """
    columns = [c for c in events.columns if c not in (key, "ts")]
    grouped = events.withColumn("_group", F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS)))

    def run(_: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
        saved = {k: (value, wake) for k, value, wake in json.loads(state.get[0])} if state.exists else {}
        watermark = state.getCurrentWatermarkMs() if timers else 0
        rows: dict[int, list[tuple]] = {}
        if not state.hasTimedOut:
            for batch in batches:
                for k, *row in zip(batch[key].tolist(), *(batch[c].tolist() for c in columns)):
                    rows.setdefault(k, []).append(tuple(row))
        due = [k for k, (_, wake) in saved.items() if wake is not None and wake < watermark and k not in rows]
        out = []
        for k in [*rows, *due]:
            found, value, wake = step(k, saved.pop(k, (None, None))[0], rows.get(k, []), watermark)
            out += found
            if value is not None:
                saved[k] = (value, wake)
        if saved:
            state.update((json.dumps([[k, *v] for k, v in saved.items()]),))
            wakes = [wake for _, wake in saved.values() if wake is not None]
            if wakes:
                state.setTimeoutTimestamp(max(min(wakes), watermark + 1))
        elif state.exists:
            state.remove()
        if out:
            yield pd.DataFrame(out, columns=schema.fieldNames())

    timeout = GroupStateTimeout.EventTimeTimeout if timers else GroupStateTimeout.NoTimeout
    saved_keys = StructType([StructField("keys", StringType())])
    return grouped.groupBy("_group").applyInPandasWithState(run, schema, saved_keys, "append", timeout)


class BatchTable:
    """A Parquet folder written one micro-batch at a time, safe to replay.

    Batch ``n`` lands in ``{path}/batch_id=n`` with overwrite, so a replayed
    batch replaces its own earlier attempt and never adds rows twice.  Batch
    ids are a partition column, so reading the batches before ``n`` prunes
    the folder listing.
    """

    def __init__(self, path: str, schema: StructType):
        self.path = path.rstrip("/")
        self.schema = schema

    def write(
        self, rows: DataFrame, batch_id: int, partition_by: Sequence[str] = ()
    ) -> None:
        writer = rows.select(*self.schema.fieldNames()).write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{self.path}/{BATCH_COL}={int(batch_id)}")

    def read(self, spark: SparkSession, before: int | None = None) -> DataFrame:
        """All rows with their ``batch_id``; only batches below ``before`` if given."""
        stored = StructType([*self.schema.fields, StructField(BATCH_COL, LongType())])
        try:
            rows = spark.read.schema(stored).parquet(self.path)
        except AnalysisException:
            rows = spark.createDataFrame([], stored)
        if before is not None:
            rows = rows.where(F.col(BATCH_COL) < F.lit(int(before)))
        return rows

    def rows(self, spark: SparkSession) -> DataFrame:
        """Every row written, without the batch id."""
        return self.read(spark).select(*self.schema.fieldNames())

    def latest(
        self,
        spark: SparkSession,
        keys: Sequence[str],
        before: int | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Per key, the rows of the last batch that wrote the key (an upsert view).

        ``where`` filters before the per-key window, so a condition on a
        partition column prunes the folders read.
        """
        rows = self.read(spark, before)
        if where is not None:
            rows = rows.where(where)
        last = F.max(BATCH_COL).over(Window.partitionBy(*keys))
        return (
            rows.withColumn("_last", last)
            .where(F.col(BATCH_COL) == F.col("_last"))
            .select(*self.schema.fieldNames())
        )
