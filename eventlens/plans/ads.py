"""Ad clicks: the daily click-fraud cap, its blacklist output and province counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import event_time_seconds, utc_date, utc_text
from eventlens.operators.dedupe import one_per_key
from eventlens.operators.sequence import position_in_group, time_bucket
from eventlens.operators.windows import sliding_counts
from eventlens.sources.tables import read_ad_clicks

CAP_GROUP = ["user_id", "ad_id", "local_day"]


def warning_text(cap: int) -> str:
    """The blacklist message, e.g. ``click over 100times.``."""
    return f"click over {cap}times."


def ranked_clicks(
    spark: SparkSession,
    data_dir: str,
    utc_offset_hours: int = 8,
    bucket_seconds: int = 60,
    reset: str | None = "day",
) -> DataFrame:
    """Clicks with ``pos``: their place within (user, ad, local day) by (time, seq).

    The local day starts at midnight at ``utc_offset_hours`` (16:00 UTC for
    UTC+8).  A fraud pair can hold a large share of all clicks, so positions
    are computed per minute bucket and offset by the earlier buckets.
    With ``reset=None`` the count never resets: positions run over the
    pair's whole history, a lifetime cap.
    """
    if reset not in ("day", None):
        raise ValueError("reset is 'day' or None")
    clicks = one_per_key(read_ad_clicks(spark, data_dir)).withColumn(
        "local_day", utc_date("epoch_s", utc_offset_hours)
    )
    group = CAP_GROUP if reset else ["user_id", "ad_id"]
    return position_in_group(
        clicks, group, ["epoch_s", "seq"], time_bucket("epoch_s", bucket_seconds)
    )


def click_cap(
    spark: SparkSession, data_dir: str, cap: int = 100, reset: str | None = "day"
) -> DataFrame:
    """Clicks that pass the cap: the first ``cap`` per user, ad and local day.

    ``reset=None`` applies the cap over the pair's whole history instead.
    """
    ranked = ranked_clicks(spark, data_dir, reset=reset)
    return ranked.where(F.col("pos") <= cap).select(
        "seq", "user_id", "ad_id", "province", "city", event_time_seconds("epoch_s").alias("ts")
    )


def blacklist_warnings(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """One warning per blocked click, the side output of the cap."""
    ranked = ranked_clicks(spark, data_dir)
    return ranked.where(F.col("pos") > cap).select(
        "seq", "user_id", "ad_id", F.lit(warning_text(cap)).alias("warning_msg")
    )


def blacklist_first_warnings(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """One warning per user, ad and local day, at the first blocked click."""
    ranked = ranked_clicks(spark, data_dir)
    return ranked.where(F.col("pos") == cap + 1).select(
        "seq", "user_id", "ad_id", "local_day", F.lit(warning_text(cap)).alias("warning_msg")
    )


def blacklist_daily(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """Per user, ad and local day over the cap: clicks, blocked clicks, first block time."""
    ranked = ranked_clicks(spark, data_dir)
    per_day = ranked.groupBy(*CAP_GROUP).agg(
        F.count(F.lit(1)).alias("clicks"),
        F.min(F.when(F.col("pos") == cap + 1, F.col("epoch_s"))).alias("_first"),
    )
    return per_day.where(F.col("clicks") > cap).select(
        *CAP_GROUP,
        "clicks",
        (F.col("clicks") - cap).alias("blocked"),
        event_time_seconds("_first").alias("first_blocked"),
    )


def ad_clicks_by_province(
    spark: SparkSession,
    data_dir: str,
    cap: int = 100,
    size: str = "1 hour",
    slide: str = "5 minutes",
) -> DataFrame:
    """Passed clicks per province per sliding window; NULL is its own province."""
    passed = click_cap(spark, data_dir, cap)
    counts = sliding_counts(passed, ["province"], "ts", size, slide)
    return counts.select(
        "province", "window_end", utc_text("window_end").alias("window_end_text"), "cnt"
    )
