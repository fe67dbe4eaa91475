"""Ordered per-group operators that stay parallel when one group is huge.

Patterns such as "the previous login of this user", "the 101st click of this
user on this ad today" or "the next payment after this order's creation" are
window functions over a group sorted by time.  A plain
``Window.partitionBy(group)`` sends a whole group to one task, so a key that
holds a third of the data would become one task the size of a third of the
data.

Each helper here instead partitions by ``(group, bucket)``, where the bucket
is a coarse, order-preserving slice of the sort key (a minute of event time,
a range of arrival numbers).  Work inside a bucket is an ordinary window.
What crosses a bucket boundary is summarised per bucket (a row count, the
last ``k`` rows, the first matching row), the summaries are combined over the
buckets of a group (one row per bucket, so small even for a hot group) and
joined back on ``(group, bucket)``.  That join keeps the big side's
partitioning, so only the summary table moves.

Group columns must not be NULL and the sort key must be unique within a
group (collapse copies first).  The bucket column must never decrease along
the sort order within a group.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BUCKET = "_bucket"


def _cols(names: Sequence[str | Column]) -> list[Column]:
    return [F.col(c) if isinstance(c, str) else c for c in names]


def time_bucket(epoch_seconds: str, width_seconds: int = 60) -> Column:
    """Order-preserving bucket of an epoch-second column."""
    return F.floor(F.col(epoch_seconds) / F.lit(width_seconds))


def position_in_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str | Column],
    bucket: Column,
    pos_col: str = "pos",
) -> DataFrame:
    """Add the 1-based position of each row within its group's order.

    Position = rows of earlier buckets of the group + row number inside the
    bucket.  The per-bucket sizes come from the already-partitioned window
    output, so they need no extra shuffle of the rows.
    """
    within = Window.partitionBy(*group, BUCKET).orderBy(*_cols(order))
    ranked = df.withColumn(BUCKET, bucket).withColumn("_rn", F.row_number().over(within))
    sizes = ranked.groupBy(*group, BUCKET).agg(F.max("_rn").alias("_n"))
    before = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(
        *group, BUCKET, F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off")
    )
    return (
        ranked.join(offsets, on=[*group, BUCKET], how="inner")
        .withColumn(pos_col, (F.col("_rn") + F.col("_off")).cast("long"))
        .drop("_rn", "_off", BUCKET)
    )


def previous_rows(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    k: int,
    fields: Sequence[str],
    prefix: str = "prev",
) -> DataFrame:
    """Add ``prev1 .. prev{k}``: the rows directly before each row in its group.

    Each is a struct of the order columns followed by ``fields``, or NULL when
    the group has fewer earlier rows.  Inside a bucket ``lag`` does the work;
    the first rows of a bucket take their predecessors from the last ``k``
    rows of the preceding buckets.
    """
    event = F.struct(*[F.col(c) for c in dict.fromkeys([*order, *fields])])
    within = Window.partitionBy(*group, BUCKET).orderBy(*_cols(order))
    newest_first = Window.partitionBy(*group, BUCKET).orderBy(*[F.col(c).desc() for c in order])
    rows = (
        df.withColumn(BUCKET, bucket)
        .withColumn("_ev", event)
        .withColumn("_rn", F.row_number().over(within))
    )
    for j in range(1, k + 1):
        rows = rows.withColumn(f"_in{j}", F.lag("_ev", j).over(within))
    rows = rows.withColumn("_rr", F.row_number().over(newest_first))

    tails = (
        rows.groupBy(*group, BUCKET)
        .agg(F.collect_list(F.when(F.col("_rr") <= k, F.col("_ev"))).alias("_tail"))
    )
    earlier = Window.partitionBy(*group).orderBy(BUCKET).rowsBetween(-k, -1)
    gathered = F.array_sort(F.flatten(F.collect_list("_tail").over(earlier)))
    carry = tails.select(
        *group,
        BUCKET,
        F.slice(gathered, F.greatest(F.size(gathered) - k + 1, F.lit(1)), k).alias("_carry"),
    )
    out = rows.join(carry, on=[*group, BUCKET], how="inner")
    m = F.size("_carry")
    for j in range(1, k + 1):
        idx = m - j + F.col("_rn")
        from_carry = F.when(idx >= 1, F.element_at("_carry", idx.cast("int")))
        out = out.withColumn(
            f"{prefix}{j}", F.when(F.col("_rn") > j, F.col(f"_in{j}")).otherwise(from_carry)
        )
    return out.drop("_ev", "_rn", "_rr", "_carry", BUCKET, *[f"_in{j}" for j in range(1, k + 1)])


def next_match(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    bucket: Column,
    is_target: Column,
    fields: Sequence[str],
    out_col: str = "next",
) -> DataFrame:
    """Add the first later row of the group that satisfies ``is_target``.

    The result is a struct of the order columns and ``fields``, or NULL.  The
    scan runs newest-first with a running ``min`` so each bucket is one pass;
    buckets without a later match in themselves take the earliest match of
    the following buckets.
    """
    event = F.struct(*[F.col(c) for c in dict.fromkeys([*order, *fields])])
    newest_first = (
        Window.partitionBy(*group, BUCKET)
        .orderBy(*[F.col(c).desc() for c in order])
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    rows = (
        df.withColumn(BUCKET, bucket)
        .withColumn("_tgt", F.when(is_target, event))
        .withColumn("_in_next", F.min("_tgt").over(newest_first))
    )
    heads = rows.groupBy(*group, BUCKET).agg(F.min("_tgt").alias("_head"))
    later = Window.partitionBy(*group).orderBy(F.col(BUCKET).desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    carry = heads.select(*group, BUCKET, F.min("_head").over(later).alias("_carry"))
    return (
        rows.join(carry, on=[*group, BUCKET], how="inner")
        .withColumn(out_col, F.coalesce("_in_next", "_carry"))
        .drop("_tgt", "_in_next", "_carry", BUCKET)
    )


def prior_max(
    df: DataFrame,
    order_col: str,
    value_col: str,
    bucket_width: int = 1 << 20,
    out_col: str = "prior_max",
) -> DataFrame:
    """Add the largest ``value_col`` among rows with a smaller ``order_col``.

    This is a running maximum over the whole table in arrival order, such as
    an event-time high-water mark.  Rows are bucketed by ranges of
    ``order_col``; each bucket runs its own running max, and the maxima of
    all earlier buckets (one row per bucket) are folded in by a join.  NULL
    for the first row.  ``order_col`` values must be unique.
    """
    bucket = F.floor(F.col(order_col) / F.lit(bucket_width))
    running = Window.partitionBy(BUCKET).orderBy(order_col).rowsBetween(Window.unboundedPreceding, -1)
    rows = df.withColumn(BUCKET, bucket).withColumn("_in_max", F.max(value_col).over(running))
    maxima = rows.groupBy(BUCKET).agg(F.max(value_col).alias("_bmax"))
    earlier = Window.orderBy(BUCKET).rowsBetween(Window.unboundedPreceding, -1)
    carry = maxima.select(BUCKET, F.max("_bmax").over(earlier).alias("_carry"))
    return (
        rows.join(carry, on=[BUCKET], how="inner")
        .withColumn(out_col, F.greatest("_in_max", "_carry"))
        .drop("_in_max", "_carry", BUCKET)
    )


def previous_match(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    width: int,
    is_target: Column,
    fields: Sequence[str],
    out_col: str = "previous",
) -> DataFrame:
    """Add the last earlier row of the group that satisfies ``is_target``, as a struct of ``fields``.

    It is ``next_match`` on the reversed order, so ``order`` holds numeric
    columns.  Buckets are ``width`` units of the first one.
    """
    reverse = [f"_back{n}" for n in range(len(order))]
    turned = df.select("*", *[(-F.col(c)).alias(name) for c, name in zip(order, reverse, strict=True)])
    found = next_match(turned, group, reverse, time_bucket(reverse[0], width), is_target, fields, out_col)
    picked = F.struct(*[F.col(f"{out_col}.{name}").alias(name) for name in fields])
    return found.withColumn(out_col, F.when(F.col(out_col).isNotNull(), picked)).drop(*reverse)
