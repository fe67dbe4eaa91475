"""Tumbling and sliding event-time window counts.

Window ends are multiples of the slide since the epoch and a window
``[end - size, end)`` holds the rows with ``end - size <= ts < end``.  Only
windows with at least one row appear.

Sliding windows are computed from slide-sized panes.  A row in pane ``p``
belongs to the windows whose end index lies in ``[p + 1, p + n]``, with
``n = size / slide``.  Two strategies give the same counts:

* ``explode`` emits each row once per window and counts with a map-side
  partial aggregate.  One shuffle; the right choice for a small ``n``.
* ``delta`` first counts rows per (key, pane), turns each pane into a +c/-c
  pair at the ends of its interval, emits every covered window end exactly
  once and takes a running sum per key.  Work per key is bounded by the
  number of windows, not ``n`` times the rows, which is what makes a 1 hour
  window sliding by 5 seconds (720 windows per row) affordable.
  Histories are cut into blocks of window ends, each summed on its own.
* ``gather`` also counts rows per (key, pane) first, and then lists the panes
  of a key and block together and counts each window from that list.  Only
  panes are shuffled and held, never a row per window, so a task's memory
  follows the input and not the fan-out.  The work per key and block is at most
  the square of the fan-out, so very wide windows take ``hybrid``.
* ``hybrid`` decides per key and block.  A key whose panes are dense (on average more
  than ``DENSE_PANES`` panes per window it covers) takes the delta route;
  a sparse key, such as a long-tail URL seen a few times, has little
  overlap to save and takes the cheaper pane-weighted explode.  The density
  comes from a window over the key, the same partitioning the delta route
  sorts by, so the choice adds no shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventlens.functions.time import duration_micros

EXPLODE_MAX_FANOUT = 24
GATHER_MAX_FANOUT = 240
DENSE_PANES = 4
#: Running sums restart after this many window lengths, so that one key's
#: history spreads over many tasks.
BLOCK_WINDOWS = 8
#: Keys of a block that are counted first, for each place of a ranking.
LEADERS = 2
#: Slots that (block, key) pairs are hashed into to tell which are counted.  The set
#: of slots is sent to every task, so this bounds its size.
KEY_SLOTS = 1 << 20


def _micros(ts: str | Column) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def end_timestamp(index: Column, slide_us: int) -> Column:
    """Window-end index to its timestamp."""
    return F.timestamp_micros(index * F.lit(slide_us))


def tumbling_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    size: str | int = "1 hour",
    window_col: str = "window_end",
    count_col: str = "cnt",
) -> DataFrame:
    """Rows per key per tumbling window, as ``keys..., window_end, cnt``."""
    size_us = duration_micros(size)
    idx = F.floor(_micros(ts) / F.lit(size_us)) + 1
    return (
        df.groupBy(*keys, idx.alias("_end"))
        .agg(F.count(F.lit(1)).alias(count_col))
        .select(*keys, end_timestamp(F.col("_end"), size_us).alias(window_col), count_col)
    )


def sliding_window_ends(
    ts: str | Column, size: str | int, slide: str | int, earliest_end: Column | None = None
) -> tuple[Column, Column, int, int]:
    """First and last window-end index holding ``ts``, plus slide and fan-out.

    ``earliest_end`` optionally raises the first index per row, for rows that
    may only count in later windows (late arrivals under a watermark).
    """
    size_us, slide_us = duration_micros(size), duration_micros(slide)
    if size_us % slide_us:
        raise ValueError("window size must be a multiple of the slide")
    fanout = size_us // slide_us
    pane = F.floor(_micros(ts) / F.lit(slide_us))
    lo = pane + 1
    if earliest_end is not None:
        lo = F.greatest(lo, earliest_end)
    return lo, pane + fanout, slide_us, fanout


def sliding_counts(
    df: DataFrame,
    keys: Sequence[str],
    ts: str = "ts",
    size: str | int = "1 hour",
    slide: str | int = "5 minutes",
    earliest_end: Column | None = None,
    strategy: str = "auto",
    window_col: str = "window_end",
    count_col: str = "cnt",
) -> DataFrame:
    """Rows per key per sliding window, as ``keys..., window_end, cnt``."""
    lo, hi, slide_us, fanout = sliding_window_ends(ts, size, slide, earliest_end)
    if strategy == "auto":
        if keys:
            strategy = "gather" if fanout <= GATHER_MAX_FANOUT else "hybrid"
        else:
            strategy = "explode" if fanout <= EXPLODE_MAX_FANOUT else "delta"
    spans = df.select(*keys, lo.alias("_lo"), hi.alias("_hi"))
    if earliest_end is not None:
        spans = spans.where(F.col("_lo") <= F.col("_hi"))
    if strategy == "explode":
        ends = (
            spans.select(*keys, F.explode(F.sequence("_lo", "_hi")).alias("_end"))
            .groupBy(*keys, "_end")
            .agg(F.count(F.lit(1)).alias(count_col))
        )
    elif strategy == "panes":
        weighted = spans.groupBy(*keys, "_lo", "_hi").agg(F.count(F.lit(1)).alias("_c"))
        ends = (
            weighted.select(*keys, "_c", F.explode(F.sequence("_lo", "_hi")).alias("_end"))
            .groupBy(*keys, "_end")
            .agg(F.sum("_c").alias(count_col))
        )
    elif strategy == "gather":
        weighted = spans.groupBy(*keys, "_lo", "_hi").agg(F.count(F.lit(1)).alias("_c"))
        ends = gathered_sums(weighted, keys, fanout, count_col)
    elif strategy == "delta":
        weighted = spans.groupBy(*keys, "_lo", "_hi").agg(F.count(F.lit(1)).alias("_c"))
        ends = interval_sums(in_blocks(weighted, fanout), [*keys, BLOCK], count_col=count_col)
    elif strategy == "hybrid":
        weighted = spans.groupBy(*keys, "_lo", "_hi").agg(F.count(F.lit(1)).alias("_c"))
        ends = hybrid_sums(weighted, keys, fanout, count_col)
    else:
        raise ValueError(f"unknown strategy {strategy!r}")
    return ends.select(*keys, end_timestamp(F.col("_end"), slide_us).alias(window_col), count_col)


BLOCK = "_block"


def in_blocks(spans: DataFrame, fanout: int, windows: int = BLOCK_WINDOWS) -> DataFrame:
    """Cut the intervals ``[_lo, _hi]`` at fixed blocks of window ends.

    An interval is no longer than ``fanout``, so it falls into two blocks at
    most.  Every window end lies in one block, and no count passes from one
    block to the next.
    """
    width = F.lit(windows * fanout)
    blocks = F.sequence(F.floor(F.col("_lo") / width), F.floor(F.col("_hi") / width))
    return (
        spans.withColumn(BLOCK, F.explode(blocks))
        .withColumn("_lo", F.greatest("_lo", F.col(BLOCK) * width))
        .withColumn("_hi", F.least("_hi", (F.col(BLOCK) + 1) * width - 1))
    )


def interval_sums(
    spans: DataFrame, keys: Sequence[str], count_col: str = "cnt"
) -> DataFrame:
    """Sum weights ``_c`` over integer intervals ``[_lo, _hi]`` per key.

    Returns ``keys..., _end, count`` for every index covered by at least one
    interval.  Each covered index is generated once: an interval emits only
    the indexes past the highest end of the intervals sorted before it.
    """
    by_start = Window.partitionBy(*keys).orderBy("_lo", "_hi")
    spans = spans.withColumn(
        "_covered", F.max("_hi").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    )
    first_new = F.greatest(F.col("_lo"), F.coalesce(F.col("_covered") + 1, F.col("_lo")))
    stop = F.col("_hi") + 1
    # Element 0 carries +c at the interval start; the fresh ends follow, and
    # the last one, hi + 1, carries -c.  A start that an earlier interval
    # already emitted appears twice, which the sum below absorbs.
    marks = F.concat(F.array(F.col("_lo")), F.sequence(F.least(first_new, stop), stop))
    exploded = spans.select(*keys, "_lo", "_c", "_hi", F.posexplode(marks).alias("_pos", "_end"))
    delta = (
        F.when(F.col("_pos") == 0, F.col("_c"))
        .when(F.col("_end") == F.col("_hi") + 1, -F.col("_c"))
        .otherwise(F.lit(0).cast("long"))
    )
    deltas = exploded.groupBy(*keys, "_end").agg(F.sum(delta).alias("_d"))
    running = Window.partitionBy(*keys).orderBy("_end").rowsBetween(Window.unboundedPreceding, 0)
    return (
        deltas.withColumn(count_col, F.sum("_d").over(running))
        .where(F.col(count_col) > 0)
        .select(*keys, "_end", count_col)
    )


def gathered_sums(weighted: DataFrame, keys: Sequence[str], fanout: int, count_col: str = "cnt") -> DataFrame:
    """Window counts from weighted pane spans, each from the list of its key's spans in a block.

    A block is as long as a window, so a list has two spans for each pane of a
    window at most, unless late rows start later.
    """
    lists = in_blocks(weighted, fanout, windows=1).groupBy(*keys, BLOCK).agg(
        F.collect_list(F.struct("_lo", "_hi", "_c")).alias("_spans"),
        F.min("_lo").alias("_first"),
        F.max("_hi").alias("_last"),
    )

    def counted(end: Column) -> Column:
        def add(total: Column, span: Column) -> Column:
            return total + F.when(end.between(span["_lo"], span["_hi"]), span["_c"]).otherwise(F.lit(0))

        count = F.aggregate("_spans", F.lit(0).cast("long"), add)
        return F.struct(end.alias("_end"), count.alias(count_col))

    ends = F.transform(F.sequence("_first", "_last"), counted)
    return lists.select(*keys, F.inline(ends)).where(F.col(count_col) > 0)


def hybrid_sums(weighted: DataFrame, keys: Sequence[str], fanout: int, count_col: str = "cnt") -> DataFrame:
    """Window counts from weighted pane spans, choosing delta or explode per key and block."""
    columns = [*keys, "_end", count_col]
    weighted, keys = in_blocks(weighted, fanout), [*keys, BLOCK]
    per_key = Window.partitionBy(*keys)
    covered = F.max("_hi").over(per_key) - F.min("_lo").over(per_key) + 1
    dense = F.count(F.lit(1)).over(per_key) * F.lit(fanout) > F.lit(DENSE_PANES) * covered
    flagged = weighted.withColumn("_dense", dense)
    dense_ends = interval_sums(flagged.where("_dense").drop("_dense"), keys, count_col=count_col)
    sparse_ends = (
        flagged.where(~F.col("_dense"))
        .select(*keys, "_c", F.explode(F.sequence("_lo", "_hi")).alias("_end"))
        .groupBy(*keys, "_end")
        .agg(F.sum("_c").alias(count_col))
    )
    return dense_ends.unionByName(sparse_ends).select(*columns)


def sliding_top_n(
    df: DataFrame,
    key: str,
    n: int,
    ts: str = "ts",
    size: str | int = "10 minutes",
    slide: str | int = "5 seconds",
    earliest_end: Column | None = None,
    min_total: int = 5,
    window_col: str = "window_end",
    count_col: str = "cnt",
    rank_col: str = "rank",
    copy_key: Sequence[str] = (),
) -> DataFrame:
    """The ``n`` keys with the most rows per sliding window, ties by key ascending.

    Same result as ranking ``sliding_counts``, without counting keys where
    they cannot be ranked (``top_spans``).  Columns ``window_end, rank, key, cnt``.
    With ``copy_key``, rows that share it are copies of one row and count once.
    """
    lo, hi, slide_us, fanout = sliding_window_ends(ts, size, slide, earliest_end)
    spans = df.select(*copy_key, key, lo.alias("_lo"), hi.alias("_hi"))
    if earliest_end is not None:
        spans = spans.where(F.col("_lo") <= F.col("_hi"))
    if copy_key:
        weighted = spans.withColumn("_c", F.lit(1).cast("long"))
    else:
        weighted = spans.groupBy(key, "_lo", "_hi").agg(F.count(F.lit(1)).alias("_c"))
    ranked = top_spans(weighted, key, n, fanout, min_total, count_col, rank_col, copies=bool(copy_key))
    return ranked.select(
        end_timestamp(F.col("_end"), slide_us).alias(window_col), rank_col, key, count_col
    )


def top_spans(
    weighted: DataFrame,
    key: str,
    n: int,
    fanout: int,
    min_total: int = 5,
    count_col: str = "cnt",
    rank_col: str = "rank",
    copies: bool = False,
) -> DataFrame:
    """The ``n`` keys with the largest sum of ``_c`` per window end: ``_end, rank, key, cnt``.

    ``weighted`` has intervals ``[_lo, _hi]`` of at most ``fanout`` window
    ends, any number per key.  Each belongs to the block of ``fanout`` ends that
    its last end lies in, so a count is made up of two blocks' intervals at most.
    The keys with the largest totals of a block, ``min_total`` at least, are
    counted first.  Their ``n``-th place at an end is a count that every ranked
    key reaches, so a ranked key has half of it in one block.  Other keys are
    never expanded into windows.  With ``copies``, equal rows count once; only
    rows of keys that are counted are compared for it.
    """
    from eventlens.operators.ranking import top_n

    placed = weighted.withColumn(BLOCK, F.floor(F.col("_hi") / F.lit(fanout)))
    totals = placed.groupBy(BLOCK, key).agg(
        F.sum("_c").alias("_total"), F.min("_lo").alias("_first"), F.max("_hi").alias("_last")
    )
    # Of equal totals, one that spans more ends is likelier to have a place at each.
    most = [F.col("_total").desc(), (F.col("_last") - F.col("_first")).desc(), F.col(key).asc()]
    leaders = top_n(totals.where(F.col("_total") >= min_total), [BLOCK], LEADERS * n, most, "_place")
    order = [F.col(count_col).desc(), F.col(key).asc()]

    def slot(block: Column) -> Column:
        return F.xxhash64(key, block).bitwiseAND(F.lit(KEY_SLOTS - 1))

    def ranked(keys: DataFrame, rank: str) -> DataFrame:
        """The first ``n`` of the given (block, key) pairs at each window end.

        Pairs that share a slot with them are counted too, which changes no rank.
        A semi join would be moved below the counts in ``weighted``, which then
        were made anew each time.
        """
        around = F.array(*[slot(F.col(BLOCK) + F.lit(step).cast("long")) for step in (-1, 0, 1)])
        slots = keys.select(F.explode(around).alias("_slot")).distinct()
        spans = placed.withColumn("_slot", slot(F.col(BLOCK))).join(F.broadcast(slots), "_slot")
        if copies:
            spans = spans.distinct().groupBy(key, "_lo", "_hi").agg(F.sum("_c").alias("_c"))
        if fanout > EXPLODE_MAX_FANOUT:
            ends = interval_sums(in_blocks(spans.select(key, "_lo", "_hi", "_c"), fanout, windows=1), [key, BLOCK], count_col)
        else:
            ends = (
                spans.select(key, "_c", F.explode(F.sequence("_lo", "_hi")).alias("_end"))
                .groupBy(key, "_end")
                .agg(F.sum("_c").alias(count_col))
            )
        return top_n(ends.select("_end", key, count_col), ["_end"], n, order, rank)

    # What the last place takes at the ends that a block's intervals reach: its own and those of the block before.
    block = F.floor(F.col("_end") / F.lit(fanout))
    bounds = (
        ranked(leaders, "_place")
        .where(F.col("_place") == n)
        .select("_end", count_col, F.explode(F.array(block, block + 1)).alias(BLOCK))
        .groupBy(BLOCK)
        .agg(
            F.min(count_col).alias("_least"),
            F.min("_end").alias("_from"),
            F.max("_end").alias("_to"),
            F.count(F.lit(1)).alias("_ends"),
        )
        .where(F.col("_ends") == F.col("_to") - F.col("_from") + 1)
        .drop("_ends")
    )
    # A key with ends beyond them is counted whatever its total.
    beaten = (
        (F.col("_total") * 2 < F.col("_least"))
        & (F.col("_first") >= F.col("_from"))
        & (F.col("_last") <= F.col("_to"))
    )
    able = totals.join(F.broadcast(bounds), BLOCK, "left").where(~F.coalesce(beaten, F.lit(False)))
    return ranked(able, rank_col)
