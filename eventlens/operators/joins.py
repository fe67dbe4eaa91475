"""Key-equal joins bounded by a time interval."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def interval_join(
    left: DataFrame,
    right: DataFrame,
    left_key: str,
    right_key: str,
    left_time: str,
    right_time: str,
    lower: int,
    upper: int,
) -> DataFrame:
    """Pairs with equal keys and ``left_time + lower <= right_time <= left_time + upper``.

    Times are integers (epoch seconds).  Both sides are also keyed by a time
    bucket as wide as the interval: a right row sits in one bucket and a
    left row is copied to the at most two buckets its interval touches, so
    each qualifying pair meets exactly once.  A key with many rows spread
    over time therefore never produces all pairs of that key, only those of
    nearby buckets.  Apart from the keys, column names must differ.
    """
    width = max(upper - lower, 1)
    lt = F.col(left_time)
    left_b = left.withColumn(
        "_jbl",
        F.explode(F.sequence(F.floor((lt + lower) / width), F.floor((lt + upper) / width))),
    )
    right_b = right.withColumn("_jbr", F.floor(F.col(right_time) / width))
    ltime, rtime = left_b[left_time], right_b[right_time]
    cond = (
        (left_b[left_key] == right_b[right_key])
        & (left_b["_jbl"] == right_b["_jbr"])
        & (rtime >= ltime + lower)
        & (rtime <= ltime + upper)
    )
    return left_b.join(right_b, cond, "inner").drop("_jbl", "_jbr")
