"""Behaviour events as headerless CSV lines on a message topic.

Encoding joins ``user_id, item_id, category_id, behavior, epoch_s`` with
commas, writes integers as plain decimals and a NULL as an empty field, and
never quotes.  Decoding splits on every comma, keeps empty fields, and
accepts a payload with at least five fields whose numeric fields are plain
signed decimals that fit their types; the fourth field is taken verbatim.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventlens.functions.time import event_time_seconds

CSV_FIELDS = ("user_id", "item_id", "category_id", "behavior", "epoch_s")
_INTEGER = r"^[+-]?[0-9]+\z"


def encode_behavior(events: DataFrame) -> Column:
    """The CSV payload of a behaviour event."""
    return F.concat_ws(
        ",", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in CSV_FIELDS]
    )


def _integer(field: Column, dtype: str) -> Column:
    return F.when(field.rlike(_INTEGER), field.try_cast(dtype))


def decode_behavior(payload: Column) -> Column:
    """Struct of the decoded fields, or NULL when the payload does not parse."""
    parts = F.split(payload, ",", -1)
    user_id = _integer(F.get(parts, 0), "bigint")
    item_id = _integer(F.get(parts, 1), "bigint")
    category_id = _integer(F.get(parts, 2), "int")
    epoch_s = _integer(F.get(parts, 4), "bigint")
    ok = (
        (F.size(parts) >= 5)
        & user_id.isNotNull()
        & item_id.isNotNull()
        & category_id.isNotNull()
        & epoch_s.isNotNull()
    )
    return F.when(
        ok,
        F.struct(
            user_id.alias("user_id"),
            item_id.alias("item_id"),
            category_id.alias("category_id"),
            F.get(parts, 3).alias("behavior"),
            epoch_s.alias("epoch_s"),
        ),
    )


def decoded_records(records: DataFrame) -> DataFrame:
    """Records with a ``_event`` struct column (NULL when malformed)."""
    return records.withColumn("_event", decode_behavior(F.col("payload")))


def parsed_events(records: DataFrame) -> DataFrame:
    """Parsed behaviour events with their topic position and broker time."""
    return (
        decoded_records(records)
        .where(F.col("_event").isNotNull())
        .select(
            "partition_no",
            "msg_offset",
            "_event.user_id",
            "_event.item_id",
            "_event.category_id",
            "_event.behavior",
            event_time_seconds("_event.epoch_s").alias("ts"),
            "broker_ts",
        )
    )


def malformed_records(records: DataFrame) -> DataFrame:
    """The quarantine: records whose payload does not parse, unchanged."""
    return (
        decoded_records(records)
        .where(F.col("_event").isNull())
        .select("partition_no", "msg_offset", "payload")
    )
