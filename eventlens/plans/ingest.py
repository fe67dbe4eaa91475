"""Loading raw behaviour and order events into typed tables keyed by arrival number."""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.time import event_time_seconds
from eventlens.session import job_folder
from eventlens.sources.ingest import merge_by_key
from eventlens.sources.tables import read_behavior, read_orders, table_path


def default_target(spark: SparkSession, data_dir: str, table: str) -> str:
    """A target folder below the checkpoint root, one per input table."""
    digest = hashlib.sha1(table_path(data_dir, table).encode()).hexdigest()[:12]
    return job_folder(spark, "tables", f"{table}_{digest}")


def typed_behavior(behavior: DataFrame) -> DataFrame:
    return behavior.select(
        "seq", "user_id", "item_id", "category_id", "behavior",
        event_time_seconds("epoch_s").alias("ts"),
    )


def typed_orders(orders: DataFrame) -> DataFrame:
    tx_id = F.when(F.col("tx_id") != "", F.col("tx_id"))
    return orders.select(
        "seq", "order_id", "event_type", tx_id.alias("tx_id"),
        event_time_seconds("epoch_s").alias("ts"),
    )


def behavior_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge behaviour events into the events table; one row per ``seq``.

    Values are kept as stored (NULLs and spellings included); ``ts`` is the
    UTC event time.  Rerunning on the same or a grown input adds each
    arrival number once.
    """
    target = target or default_target(spark, data_dir, "behavior_log")
    return merge_by_key(spark, typed_behavior(read_behavior(spark, data_dir)), target)


def order_ingest(spark: SparkSession, data_dir: str, target: str | None = None) -> DataFrame:
    """Merge order events into the orders table; empty tx ids become NULL."""
    target = target or default_target(spark, data_dir, "order_log")
    return merge_by_key(spark, typed_orders(read_orders(spark, data_dir)), target)
