"""Collapsing redelivered copies of an event."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame


def one_per_key(
    df: DataFrame, keys: Sequence[str] = ("seq",), copies_identical: bool = True
) -> DataFrame:
    """Keep one row per key, for tables where rows sharing the key are copies.

    Call it after filtering and projecting, so that the shuffle moves only
    the columns and rows a job needs.  When rows sharing a key are exact
    copies, a ``distinct`` over the projected columns is the same result and
    plans as a hash aggregate with a map-side partial step, so copies inside
    one input split never cross the network.  Otherwise the first row per
    key is kept, which needs a sort-based aggregate for string columns.
    """
    if copies_identical:
        return df.distinct()
    return df.dropDuplicates(list(keys))
