"""Event selections shared by several jobs."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_exactly
from eventlens.functions.time import event_time_seconds
from eventlens.operators.dedupe import one_per_key


def views(behavior: DataFrame, columns: Sequence[str], behavior_value: str = "pv") -> DataFrame:
    """Page-view events, one per arrival number, with ``ts`` added.

    Only an exact ``pv`` is a view: ``PV``, ``pv `` and NULL are not.  The
    filter is pushed into the scan and the copies are collapsed after
    projecting, so the dedupe shuffle carries only ``columns``.
    """
    wanted = list(dict.fromkeys(["seq", *columns, "epoch_s"]))
    picked = behavior.where(is_exactly("behavior", behavior_value)).select(*wanted)
    return one_per_key(picked).withColumn("ts", event_time_seconds("epoch_s"))
