"""Unique visitors per hour from bitmaps that are kept between runs.

Each window has one bitmap of hashed visitors, stored in chunks.  A run reads
only the events that arrived since the last one, adds their bits to the chunks
they touch, and revises the counts of those windows.  The bitmaps also tell
which views bring a new visitor, so the running count goes on where it stopped.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StringType, StructField, StructType, TimestampType

from eventlens.functions.predicates import is_exactly
from eventlens.functions.text import SLOT_BITS, SLOT_SEED, slot_hash
from eventlens.functions.time import duration_micros
from eventlens.operators.sequence import position_in_group
from eventlens.operators.windows import end_timestamp
from eventlens.sources import versions
from eventlens.sources.keyed import KeyedTable
from eventlens.sources.tables import read_behavior

WINDOW_END = StructField("window_end", TimestampType())
CHUNKS = StructType([WINDOW_END, StructField("chunk", LongType()), StructField("bits", BinaryType())])
RUNNING = StructType(
    [WINDOW_END, StructField("seq", LongType()), StructField("user_id", LongType()), StructField("cnt", LongType())]
)
COUNTS = StructType([StructField("url", StringType()), WINDOW_END, StructField("cnt", LongType())])


def counts(spark: SparkSession, out: str) -> KeyedTable:
    """The latest visitor count of each window, labelled ``uv``."""
    return KeyedTable(spark, f"{out}/latest", COUNTS, ["url", "window_end"])


def stored_bitmaps(spark: SparkSession, out: str) -> KeyedTable:
    """The chunks of each window's bitmap."""
    return KeyedTable(spark, f"{out}/bitmaps", CHUNKS, ["window_end", "chunk"])


def new_views(
    spark: SparkSession, data_dir: str, bitmaps: KeyedTable, size: str, seed: int, bits: int
) -> tuple[DataFrame, int | None]:
    """``seq, user_id, window_end, slot`` of the views not yet taken up, and the last arrival number.

    Arrival numbers only grow, so the largest one taken up says where to go on.
    """
    behavior = read_behavior(spark, data_dir)
    done = bitmaps.mark("behavior_log")
    if done is not None:
        behavior = behavior.where(F.col("seq") > done)
    last = behavior.agg(F.max("seq")).first()[0]
    size_us = duration_micros(size)
    window = F.floor(F.col("epoch_s") * F.lit(1_000_000) / F.lit(size_us)) + 1
    views = behavior.where((F.col("seq") <= last) & is_exactly("behavior", "pv")).select(
        "seq", "user_id", end_timestamp(window, size_us).alias("window_end"),
        slot_hash("user_id", seed, bits).alias("slot"),
    )
    return views, last


def add_views(bitmaps: KeyedTable, views: DataFrame, last: int) -> None:
    """Set the bits of new views.

    The last arrival number is stored together with the bitmaps: a run that
    fails is repeated as a whole, and one without new events changes nothing.
    """
    new = views.groupBy("window_end", F.bitmap_bucket_number("slot").alias("chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")
    )
    touched = bitmaps.read().join(new.select("window_end", "chunk"), ["window_end", "chunk"], "left_semi")
    merged = new.unionByName(touched).groupBy("window_end", "chunk").agg(F.bitmap_or_agg("bits").alias("bits"))
    bitmaps.upsert(merged, "behavior_log", last)


def visitors_by_window(bitmaps: KeyedTable) -> DataFrame:
    return bitmaps.read().groupBy("window_end").agg(F.sum(F.bitmap_count("bits")).cast("long").alias("cnt"))


def update(
    spark: SparkSession, data_dir: str, out: str, size: str = "1 hour", seed: int = SLOT_SEED, bits: int = SLOT_BITS
) -> DataFrame:
    """Take up the views that arrived since the last run and return the latest counts."""
    bitmaps = stored_bitmaps(spark, out)
    views, last = new_views(spark, data_dir, bitmaps, size, seed, bits)
    if last is not None:
        add_views(bitmaps, views, last)
    return counts(spark, out).upsert(visitors_by_window(bitmaps).select(F.lit("uv").alias("url"), "window_end", "cnt"))


def is_set(bits: Column, position: Column) -> Column:
    """Whether a bitmap has the bit at ``position``."""
    byte = F.conv(F.hex(F.substring(bits, F.floor(position / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("long")
    return F.getbit(byte, (position % 8).cast("int")) == 1


def follow(
    spark: SparkSession,
    data_dir: str,
    out: str,
    size: str = "1 hour",
    seed: int = SLOT_SEED,
    bits: int = SLOT_BITS,
    arrival_bucket: int = 1 << 16,
) -> DataFrame:
    """``window_end, seq, user_id, cnt``: each view that brought a new visitor, and the count with it.

    Views are judged against the bitmaps of earlier runs, and numbered from the
    visitors counted there, so that many short runs give what one long run
    gives.  Each run adds a part, named by where it started.  If a run fails
    before its bitmaps are stored, the next one replaces that part.
    """
    bitmaps, folder = stored_bitmaps(spark, out), f"{out}/running"
    start = str(bitmaps.mark("behavior_log"))
    views, last = new_views(spark, data_dir, bitmaps, size, seed, bits)
    parts = versions.current(spark, folder) or {}
    if last is not None:
        first = views.where("slot is not null").groupBy("window_end", "slot").agg(
            F.min(F.struct("seq", "user_id")).alias("view")
        ).select(
            "window_end", "view.*", F.bitmap_bucket_number("slot").alias("chunk"),
            F.bitmap_bit_position("slot").alias("position"),
        )
        new = first.join(bitmaps.read(), ["window_end", "chunk"], "left").where(
            F.col("bits").isNull() | ~is_set(F.col("bits"), F.col("position"))
        ).select("window_end", "seq", "user_id")
        numbered = position_in_group(new, ["window_end"], ["seq"], F.floor(F.col("seq") / arrival_bucket), "nth")
        before = visitors_by_window(bitmaps)
        name = uuid.uuid4().hex
        numbered.join(before, "window_end", "left").select(
            "window_end", "seq", "user_id", (F.col("nth") + F.coalesce("cnt", F.lit(0))).cast("long").alias("cnt")
        ).write.parquet(f"{folder}/{name}")
        parts[start] = name
        versions.replace(spark, folder, parts)
        add_views(bitmaps, views, last)
        latest = visitors_by_window(bitmaps).select(F.lit("uv").alias("url"), "window_end", "cnt")
        counts(spark, out).upsert(latest)
    if not parts:
        return spark.createDataFrame([], RUNNING)
    return spark.read.schema(RUNNING).parquet(*(f"{folder}/{name}" for name in parts.values()))
