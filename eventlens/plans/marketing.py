"""App promotion: actions per channel and in total over sliding windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_not_exactly
from eventlens.functions.time import event_time_millis, utc_text
from eventlens.operators.dedupe import one_per_key
from eventlens.operators.windows import sliding_counts
from eventlens.sources.tables import read_marketing


def promotion_actions(marketing: DataFrame, columns: list[str], exclude: str = "UNINSTALL") -> DataFrame:
    """Actions other than an exact ``exclude``, one per arrival number, with ``ts``."""
    kept = marketing.where(is_not_exactly("behavior", exclude)).select("seq", *columns, "epoch_ms")
    return one_per_key(kept).withColumn("ts", event_time_millis("epoch_ms"))


def marketing_by_channel(
    spark: SparkSession, data_dir: str, size: str = "1 hour", slide: str = "5 seconds"
) -> DataFrame:
    """Actions per (channel, behaviour) per sliding window, uninstalls dropped.

    Groups keep the stored spelling; NULL is a group of its own.  With 720
    windows per event the counts use the pane-delta strategy.
    """
    events = promotion_actions(read_marketing(spark, data_dir), ["channel", "behavior"])
    counts = sliding_counts(events, ["channel", "behavior"], "ts", size, slide)
    return counts.select(
        "channel", "behavior", "window_end", utc_text("window_end").alias("window_end_text"), "cnt"
    )


def marketing_total(
    spark: SparkSession,
    data_dir: str,
    size: str = "1 hour",
    slide: str = "5 seconds",
    label: str = "total",
) -> DataFrame:
    """All actions but uninstalls per sliding window, labelled ``total``."""
    events = promotion_actions(read_marketing(spark, data_dir), [])
    counts = sliding_counts(events, [], "ts", size, slide)
    return counts.select(
        F.lit(label).alias("channel"),
        F.lit(label).alias("behavior"),
        "window_end",
        utc_text("window_end").alias("window_end_text"),
        "cnt",
    )
