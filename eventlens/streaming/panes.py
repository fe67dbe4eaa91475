"""Wide sliding windows on a stream, finalised from a table of pane counts.

A 1 hour window sliding by 5 seconds holds each event in 720 windows.
Spark's streaming ``window()`` expands every row into all of them and keeps a
state row per open window, which is both slow and, at this fan-out, beyond
its code generator.  Here each micro-batch instead:

1. counts its rows per (key, pane) with an ordinary partial aggregate and
   appends the counts to a pane table (partitioned by batch and pane hour);
2. records its first pane and largest event time in a small marks table,
   so the watermark, ``max - delay``, is known from the earlier batches;
3. finalises every window whose end the watermark passed in this batch:
   the panes those windows need are read back (pruned by pane hour) and
   summed with the pane-delta running sum of ``operators.windows``.

Rankings read the same table: of the windows a batch closes, or of the open
windows it changes.  Counts of long-tail keys then never become state.

Each window is written once, by the batch whose watermark passed its end.
Rows behind the watermark are dropped before the batch by the upstream
dedupe, so a finalised window never changes.  All three tables are
``BatchTable`` folders, so replaying a batch rewrites the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, LongType, StructField, StructType, TimestampType

from eventlens.functions.time import duration_micros
from eventlens.operators.windows import end_timestamp, interval_sums, top_spans
from eventlens.streaming.core import BATCH_COL, BatchTable

PANE_HOUR = "pane_hour"
HOUR_US = 3_600_000_000


class PaneWindows:
    """Finalise sliding-window counts per key from micro-batches of timed rows."""

    def __init__(
        self,
        path: str,
        keys: Sequence[tuple[str, DataType]],
        size: str,
        slide: str,
        delay: str,
    ):
        self.keys = [name for name, _ in keys]
        self.size_us, self.slide_us = duration_micros(size), duration_micros(slide)
        if self.size_us % self.slide_us:
            raise ValueError("window size must be a multiple of the slide")
        self.fanout = self.size_us // self.slide_us
        self.delay_us = duration_micros(delay)
        key_fields = [StructField(name, dtype) for name, dtype in keys]
        self.panes = BatchTable(
            f"{path}/panes",
            StructType(
                [*key_fields, StructField("pane", LongType()), StructField("c", LongType()),
                 StructField(PANE_HOUR, LongType())]
            ),
        )
        self.marks = BatchTable(
            f"{path}/marks",
            StructType([StructField("lo_pane", LongType()), StructField("hi_us", LongType())]),
        )
        self.out_schema = StructType(
            [*key_fields, StructField("window_end", TimestampType()), StructField("cnt", LongType())]
        )

    def _previous_mark(self, spark: SparkSession, batch_id: int) -> tuple[int | None, int | None]:
        row = self.marks.read(spark, before=batch_id).agg(
            F.min("lo_pane").alias("lo"), F.max("hi_us").alias("hi")
        ).first()
        return row["lo"], row["hi"]

    def _store(self, rows: DataFrame, batch_id: int, ts: str) -> tuple[int | None, int | None, int | None, int | None]:
        """Store this batch's panes; its first and last pane, and the latest event time before and with it."""
        spark = rows.sparkSession
        us = F.unix_micros(F.col(ts))
        counts = (
            rows.groupBy(*self.keys, F.floor(us / F.lit(self.slide_us)).alias("pane"))
            .agg(F.count(F.lit(1)).alias("c"), F.max(us).alias("_max"))
            .withColumn(PANE_HOUR, F.floor(F.col("pane") * F.lit(self.slide_us) / F.lit(HOUR_US)))
            .persist()
        )
        self.panes.write(counts, batch_id, partition_by=[PANE_HOUR])
        span = counts.agg(F.min("pane").alias("lo"), F.max("_max").alias("hi")).first()
        counts.unpersist()
        _, hi_prev = self._previous_mark(spark, batch_id)
        marks = [] if span["lo"] is None else [(span["lo"], span["hi"])]
        self.marks.write(spark.createDataFrame(marks, self.marks.schema), batch_id)
        last = None if span["hi"] is None else span["hi"] // self.slide_us
        latest = max((v for v in (hi_prev, span["hi"]) if v is not None), default=None)
        return span["lo"], last, hi_prev, latest

    def _closed(self, latest: int) -> int:
        """The last window end that the watermark has passed."""
        return (latest - self.delay_us) // self.slide_us

    def _closing(self, rows: DataFrame, batch_id: int, ts: str) -> DataFrame | None:
        """Pane counts over the windows that this batch finalises."""
        lo, _, hi_prev, latest = self._store(rows, batch_id, ts)
        if latest is None:
            return None
        first_end = lo + 1 if hi_prev is None else self._closed(hi_prev) + 1
        return self._spans(rows.sparkSession, batch_id, first_end, self._closed(latest))

    def _spans(self, spark: SparkSession, batch_id: int, first_end: int, last_end: int) -> DataFrame | None:
        """Stored pane counts with the windows they fall into, from ``first_end`` to ``last_end``."""
        if last_end < first_end:
            return None
        first_pane, last_pane = first_end - self.fanout, last_end - 1
        wanted = self.panes.read(spark).where(
            F.col(PANE_HOUR).between(
                first_pane * self.slide_us // HOUR_US, last_pane * self.slide_us // HOUR_US
            )
            & F.col("pane").between(first_pane, last_pane)
            & (F.col(BATCH_COL) <= F.lit(int(batch_id)))
        )
        return (
            wanted.select(
                *self.keys,
                F.greatest(F.col("pane") + 1, F.lit(first_end)).alias("_lo"),
                F.least(F.col("pane") + self.fanout, F.lit(last_end)).alias("_hi"),
                "c",
            )
            .where(F.col("_lo") <= F.col("_hi"))
            .groupBy(*self.keys, "_lo", "_hi")
            .agg(F.sum("c").alias("_c"))
        )

    def windows(self, rows: DataFrame, batch_id: int, ts: str = "ts") -> DataFrame:
        """Store this batch's panes and return the windows it finalises.

        Output columns ``keys..., window_end, cnt``.
        """
        spans = self._closing(rows, batch_id, ts)
        if spans is None:
            return rows.sparkSession.createDataFrame([], self.out_schema)
        ends = interval_sums(spans, self.keys, count_col="cnt")
        return ends.select(
            *self.keys, end_timestamp(F.col("_end"), self.slide_us).alias("window_end"), "cnt"
        )

    def _ranked(self, spans: DataFrame | None, spark: SparkSession, n: int) -> DataFrame:
        (key,) = self.keys
        columns = ["window_end", "rank", key, "cnt"]
        if spans is None:
            return spark.createDataFrame([], self.out_schema).withColumn("rank", F.lit(0).cast("long")).select(*columns)
        top = top_spans(spans, key, n, self.fanout)
        return top.withColumn("window_end", end_timestamp(F.col("_end"), self.slide_us)).select(*columns)

    def closed_ranking(self, rows: DataFrame, batch_id: int, n: int, ts: str = "ts") -> DataFrame:
        """Store this batch's panes and rank the windows it finalises: ``window_end, rank, key, cnt``."""
        return self._ranked(self._closing(rows, batch_id, ts), rows.sparkSession, n)

    def open_ranking(
        self, rows: DataFrame, batch_id: int, n: int, ts: str = "ts"
    ) -> tuple[DataFrame, tuple[int, int] | None]:
        """Store this batch's panes and rank the open windows from the first to the last one it changes.

        Also returns the first and last of these window ends in microseconds.
        """
        lo, last, hi_prev, _ = self._store(rows, batch_id, ts)
        spark = rows.sparkSession
        if lo is None:
            return self._ranked(None, spark, n), None
        first_end = lo + 1 if hi_prev is None else max(lo, self._closed(hi_prev)) + 1
        last_end = last + self.fanout
        spans = self._spans(spark, batch_id, first_end, last_end)
        return self._ranked(spans, spark, n), (first_end * self.slide_us, last_end * self.slide_us)
