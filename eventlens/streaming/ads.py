"""The click-fraud cap and capped province counts on a stream of ad clicks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventlens.functions.time import SECONDS_PER_DAY, utc_text
from eventlens.plans.ads import warning_text
from eventlens.streaming.core import BatchTable, start_batches
from eventlens.streaming.panes import PaneWindows

WATERMARK_DELAY = "3 hours"

CLICK = ["seq", "user_id", "ad_id", "province", "city", "epoch_s"]

PASSED = StructType(
    [
        StructField("seq", LongType()),
        StructField("user_id", LongType()),
        StructField("ad_id", LongType()),
        StructField("province", StringType()),
        StructField("city", StringType()),
        StructField("ts", TimestampType()),
    ]
)

BLACKLIST = StructType(
    [
        StructField("seq", LongType()),
        StructField("user_id", LongType()),
        StructField("ad_id", LongType()),
        StructField("warning_msg", StringType()),
    ]
)

PROVINCE_COUNTS = StructType(
    [
        StructField("province", StringType()),
        StructField("window_end", TimestampType()),
        StructField("window_end_text", StringType()),
        StructField("cnt", LongType()),
    ]
)

COUNTED = StructType(
    [
        StructField("user_id", LongType()),
        StructField("ad_id", LongType()),
        StructField("clicks", LongType()),
        StructField("last_seq", LongType()),
        StructField("local_day", LongType()),
    ]
)

COUNTER = ["user_id", "ad_id", "local_day"]


class ClickCounters:
    """Clicks so far per (user, ad, local day), carried from one micro-batch to the next.

    Each micro-batch stores how many clicks it added per counter, and a later
    one reads back only the days that its own clicks fall on.  Counters are
    kept for good, so a click counts however late it is.
    """

    def __init__(self, path: str, cap: int, utc_offset_hours: int):
        self.table = BatchTable(path, COUNTED)
        self.cap, self.offset_s = cap, utc_offset_hours * 3600

    def capped(self, clicks: DataFrame, batch_id: int) -> DataFrame:
        """The clicks of a micro-batch with ``passed``: whether each is among the first of its day.

        Clicks are counted in arrival (``seq``) order; a copy (``seq`` not
        above the last counted) is left out.  The result is persisted.
        """
        day = F.floor((F.col("epoch_s") + F.lit(self.offset_s)) / F.lit(SECONDS_PER_DAY))
        timed = clicks.select(*CLICK, day.alias("local_day"))
        days = [row[0] for row in timed.select("local_day").distinct().collect()]
        before = self.table.read(clicks.sparkSession, before=batch_id).where(F.col("local_day").isin(days))
        # Earlier counts have no seq, so they sort before the new clicks of their counter.
        in_order = Window.partitionBy(*COUNTER).orderBy(F.col("seq").asc_nulls_first())
        is_new = F.col("seq") > F.greatest(F.coalesce("_counted", F.lit(-1 << 63)), F.coalesce("_previous", F.lit(-1 << 63)))
        rows = (
            timed.withColumn("clicks", F.lit(1).cast("long"))
            .unionByName(before.select(*COUNTER, "clicks", "last_seq"), allowMissingColumns=True)
            .withColumn("_counted", F.max("last_seq").over(in_order))
            .withColumn("_previous", F.lag("seq").over(in_order))
            .where(F.col("seq").isNull() | is_new)
            .withColumn("_position", F.sum("clicks").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .where(F.col("seq").isNotNull())
            .select(*CLICK, "local_day", (F.col("_position") <= self.cap).alias("passed"))
            .persist()
        )
        added = rows.groupBy(*COUNTER).agg(F.count(F.lit(1)).alias("clicks"), F.max("seq").alias("last_seq"))
        self.table.write(added, batch_id, partition_by=["local_day"])
        return rows


def _split(batch: DataFrame, cap: int) -> tuple[DataFrame, DataFrame]:
    passed = batch.where("passed").select(
        "seq", "user_id", "ad_id", "province", "city", F.timestamp_seconds("epoch_s").alias("ts")
    )
    blocked = batch.where(~F.col("passed")).select(
        "seq", "user_id", "ad_id", F.lit(warning_text(cap)).alias("warning_msg")
    )
    return passed, blocked


def ad_click_cap_stream(
    clicks: DataFrame,
    path: str,
    checkpoint: str,
    cap: int = 100,
    utc_offset_hours: int = 8,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Passed clicks to ``{path}/passed`` and one warning per blocked click to ``{path}/blacklist``."""
    passed_table = BatchTable(f"{path}/passed", PASSED)
    blacklist = BatchTable(f"{path}/blacklist", BLACKLIST)
    counters = ClickCounters(f"{path}/counters", cap, utc_offset_hours)

    def handle(clicks: DataFrame, batch_id: int) -> None:
        batch = counters.capped(clicks, batch_id)
        passed, blocked = _split(batch, cap)
        passed_table.write(passed, batch_id)
        blacklist.write(blocked, batch_id)
        batch.unpersist()

    return start_batches(clicks, handle, checkpoint, trigger=trigger)


def ad_clicks_by_province_stream(
    clicks: DataFrame,
    path: str,
    checkpoint: str,
    cap: int = 100,
    size: str = "1 hour",
    slide: str = "5 minutes",
    utc_offset_hours: int = 8,
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Passed clicks per province per sliding window, written once per window.

    The cap counts on from the stored counters; its passed clicks feed a pane table
    in the same micro-batch, so no second stream is needed and each window
    is finalised when the watermark passes its end.  Blocked clicks go to
    ``{path}/blacklist``, windows to ``{path}/windows``.
    """
    panes = PaneWindows(f"{path}/state", [("province", StringType())], size, slide, delay)
    windows = BatchTable(f"{path}/windows", PROVINCE_COUNTS)
    blacklist = BatchTable(f"{path}/blacklist", BLACKLIST)
    counters = ClickCounters(f"{path}/counters", cap, utc_offset_hours)

    def handle(clicks: DataFrame, batch_id: int) -> None:
        batch = counters.capped(clicks, batch_id)
        passed, blocked = _split(batch, cap)
        blacklist.write(blocked, batch_id)
        counts = panes.windows(passed, batch_id)
        windows.write(
            counts.select(
                "province", "window_end", utc_text("window_end").alias("window_end_text"), "cnt"
            ),
            batch_id,
        )
        batch.unpersist()

    return start_batches(clicks, handle, checkpoint, trigger=trigger)


def read_passed(spark: SparkSession, path: str) -> DataFrame:
    return BatchTable(f"{path}/passed", PASSED).rows(spark)


def read_blacklist(spark: SparkSession, path: str) -> DataFrame:
    return BatchTable(f"{path}/blacklist", BLACKLIST).rows(spark)


def read_province_counts(spark: SparkSession, path: str) -> DataFrame:
    return BatchTable(f"{path}/windows", PROVINCE_COUNTS).rows(spark)
