"""Distinct counts: hashed bitmaps and first sightings in arrival order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.operators.sequence import position_in_group


def bitmap_distinct(
    df: DataFrame, keys: Sequence[str], slot_col: str, count_col: str = "cnt"
) -> DataFrame:
    """Number of distinct non-negative integer slots per key, via bitmaps.

    Slots are split into fixed 32768-bit chunks (``bitmap_bucket_number``);
    each chunk is an OR-mergeable bitmap aggregated map-side, and the count
    per key is the sum of the chunk popcounts.  Memory per key is bounded by
    the bitmap size, not the number of rows.
    """
    chunks = df.groupBy(*keys, F.bitmap_bucket_number(slot_col).alias("_chunk")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(slot_col)).alias("_bits")
    )
    return chunks.groupBy(*keys).agg(
        F.sum(F.bitmap_count("_bits")).cast("long").alias(count_col)
    )


def running_first_seen(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    order_col: str,
    carry: Sequence[str] = (),
    order_bucket: int = 1 << 16,
) -> DataFrame:
    """Rows that are the first sighting of their value within a key.

    ``cnt`` is the running number of distinct values seen so far in the
    key's ``order_col`` order.  First sightings come from a min aggregate per
    (key, value); their running count is a position that is split into
    ranges of ``order_col``, so one hot key does not become one task.
    """
    first = df.groupBy(*keys, value_col).agg(
        F.min(F.struct(order_col, *carry)).alias("_first")
    )
    rows = first.select(*keys, value_col, *[F.col(f"_first.{c}").alias(c) for c in [order_col, *carry]])
    bucket = F.floor(F.col(order_col) / F.lit(order_bucket))
    return position_in_group(rows, keys, [order_col], bucket, "cnt")
