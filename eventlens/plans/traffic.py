"""Site traffic: hourly page views and unique visitors, exact and bounded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_exactly
from eventlens.functions.text import SLOT_BITS, SLOT_SEED, slot_hash
from eventlens.functions.time import duration_micros, utc_date
from eventlens.operators.distinct import bitmap_distinct, running_first_seen
from eventlens.operators.windows import end_timestamp, tumbling_counts
from eventlens.plans.common import views
from eventlens.sources.tables import read_behavior


def _hour_end(size_us: int):
    return F.floor(F.unix_micros("ts") / F.lit(size_us)) + 1


def page_views(
    spark: SparkSession, data_dir: str, size: str = "1 hour", salts: int | None = None
) -> DataFrame:
    """Site-wide views per tumbling window, labelled ``pv``.

    One global key per window: the partial aggregate leaves one row per
    window per task, so hot items or crawler users cost nothing extra.
    With ``salts`` the count runs in two stages, first per (window, hash of
    the arrival number modulo ``salts``) and then summed per window, which
    spreads a window over ``salts`` reducers; the totals are the same.
    """
    events = views(read_behavior(spark, data_dir), [])
    if salts:
        salted = events.withColumn("_salt", F.pmod(F.xxhash64("seq"), F.lit(int(salts))))
        partial = tumbling_counts(salted, ["_salt"], "ts", size)
        counts = partial.groupBy("window_end").agg(F.sum("cnt").alias("cnt"))
    else:
        counts = tumbling_counts(events, [], "ts", size)
    return counts.select(F.lit("pv").alias("url"), "window_end", "cnt")


def unique_visitors(spark: SparkSession, data_dir: str, size: str = "1 hour") -> DataFrame:
    """Exact distinct viewing users per tumbling window, labelled ``uv``.

    Copies of an event carry the same user, so no dedupe is needed; the
    distinct count is planned as a partial aggregate on (window, user).
    """
    size_us = duration_micros(size)
    events = read_behavior(spark, data_dir).where(F.col("behavior") == "pv").withColumn(
        "ts", F.timestamp_seconds("epoch_s")
    )
    counts = events.groupBy(_hour_end(size_us).alias("_end")).agg(
        F.count_distinct("user_id").alias("cnt")
    )
    return counts.select(
        F.lit("uv").alias("url"), end_timestamp(F.col("_end"), size_us).alias("window_end"), "cnt"
    )


def unique_visitors_approx(
    spark: SparkSession, data_dir: str, size: str = "1 hour", rsd: float = 0.005
) -> DataFrame:
    """Approximate distinct viewing users per window with a HyperLogLog++ sketch.

    The sketch has a fixed number of registers per window (about 64 KiB at
    ``rsd=0.005``), independent of the number of users.
    """
    size_us = duration_micros(size)
    events = read_behavior(spark, data_dir).where(F.col("behavior") == "pv").withColumn(
        "ts", F.timestamp_seconds("epoch_s")
    )
    counts = events.groupBy(_hour_end(size_us).alias("_end")).agg(
        F.approx_count_distinct("user_id", rsd).alias("cnt")
    )
    return counts.select(
        F.lit("uv").alias("url"), end_timestamp(F.col("_end"), size_us).alias("window_end"), "cnt"
    )


def user_slot_hash(
    spark: SparkSession, data_dir: str, seed: int = SLOT_SEED, bits: int = SLOT_BITS
) -> DataFrame:
    """The bitmap slot of every distinct user id: ``user_id, slot``."""
    users = read_behavior(spark, data_dir).select("user_id").distinct()
    return users.select("user_id", slot_hash("user_id", seed, bits).alias("slot"))


def unique_visitors_bitmap(
    spark: SparkSession,
    data_dir: str,
    size: str = "1 hour",
    seed: int = SLOT_SEED,
    bits: int = SLOT_BITS,
    method: str = "pairs",
) -> DataFrame:
    """Distinct hashed slots of a ``bits``-bit bitmap per window, labelled ``uv``.

    Users sharing a slot count once, so the count never exceeds the exact
    one.  ``pairs`` (the default) collapses (window, slot) pairs with a
    map-side partial aggregate and counts them: each task ships 16 bytes per
    distinct slot it saw.  ``bitmap`` ORs 32768-bit chunk bitmaps instead,
    4 KB per chunk a task touches, which only pays off when a single task
    sees thousands of slots per chunk (millions of visitors per window).
    """
    size_us = duration_micros(size)
    events = read_behavior(spark, data_dir).where(F.col("behavior") == "pv").select(
        (F.floor(F.col("epoch_s") * F.lit(1_000_000) / F.lit(size_us)) + 1).alias("_end"),
        slot_hash("user_id", seed, bits).alias("slot"),
    )
    if method == "pairs":
        counts = events.distinct().groupBy("_end").agg(F.count(F.lit(1)).alias("cnt"))
    elif method == "bitmap":
        counts = bitmap_distinct(events, ["_end"], "slot", "cnt")
    else:
        raise ValueError(f"unknown method {method!r}")
    return counts.select(
        F.lit("uv").alias("url"), end_timestamp(F.col("_end"), size_us).alias("window_end"), "cnt"
    )


def running_unique_visitors(
    spark: SparkSession,
    data_dir: str,
    size: str = "1 hour",
    seed: int = SLOT_SEED,
    bits: int = SLOT_BITS,
    arrival_bucket: int = 1 << 16,
) -> DataFrame:
    """The bitmap visitor count so far, emitted by each view that sets a new slot.

    Views are taken in arrival order per window.  Copies share their
    arrival number and user, so they need no dedupe.  The first view of each
    (window, slot) emits, and its count is its position among the window's
    emitting views.  Columns ``window_end, seq, user_id, cnt``.
    """
    size_us = duration_micros(size)
    events = read_behavior(spark, data_dir).where(F.col("behavior") == "pv").select(
        "seq",
        "user_id",
        (F.floor(F.col("epoch_s") * F.lit(1_000_000) / F.lit(size_us)) + 1).alias("_end"),
        slot_hash("user_id", seed, bits).alias("slot"),
    )
    firsts = running_first_seen(events, ["_end"], "slot", "seq", ["user_id"], arrival_bucket)
    return firsts.select(
        end_timestamp(F.col("_end"), size_us).alias("window_end"), "seq", "user_id", "cnt"
    )


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many of each day's new visitors view pages on later days.

    Columns ``first_day, day, new_visitors, visitors, retention``.  Views are
    first reduced to one row per user and UTC day.
    """
    views = read_behavior(spark, data_dir).where(is_exactly("behavior", "pv"))
    days = views.select("user_id", utc_date("epoch_s").alias("day")).distinct()
    first = days.groupBy("user_id").agg(F.min("day").alias("first_day"))
    groups = days.join(first, "user_id").groupBy("first_day", "day").agg(F.count(F.lit(1)).alias("visitors"))
    new = first.groupBy("first_day").agg(F.count(F.lit(1)).alias("new_visitors"))
    return groups.join(new, "first_day").select(
        "first_day", "day", "new_visitors", "visitors", (F.col("visitors") / F.col("new_visitors")).alias("retention")
    )
