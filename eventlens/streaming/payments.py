"""Payment-to-receipt matching on two event streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventlens.functions.predicates import has_tx_id
from eventlens.functions.time import duration_seconds
from eventlens.streaming.core import BatchTable, arrivals, start_batches, start_files

WATERMARK_DELAY = "10 minutes"

RECONCILED = StructType(
    [
        StructField("status", StringType()),
        StructField("tx_id", StringType()),
        StructField("pay_seq", LongType()),
        StructField("order_id", LongType()),
        StructField("pay_time", TimestampType()),
        StructField("receipt_seq", LongType()),
        StructField("receipt_time", TimestampType()),
        StructField("pay_channel", StringType()),
    ]
)

OUTPUTS = ("matched", "unmatched_pay", "unmatched_receipt")


def payment_stream(orders: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Order events with a transaction id, watermarked, one per arrival number."""
    pays = orders.where(has_tx_id("tx_id")).select(
        F.col("seq").alias("pay_seq"),
        "order_id",
        "tx_id",
        F.timestamp_seconds("epoch_s").alias("pay_time"),
    )
    return arrivals(pays, "pay_time", delay, ["pay_seq"])


def receipt_stream(receipts: DataFrame, delay: str = WATERMARK_DELAY) -> DataFrame:
    """Provider receipts, watermarked, one per arrival number."""
    rows = receipts.select(
        F.col("seq").alias("receipt_seq"),
        F.col("tx_id").alias("r_tx_id"),
        "pay_channel",
        F.timestamp_seconds("epoch_s").alias("receipt_time"),
    )
    return arrivals(rows, "receipt_time", delay, ["receipt_seq"])


def _between(before_s: int, after_s: int):
    # Literal intervals let the planner derive from the watermarks when a
    # side's row can no longer match and may leave the join state.
    return (
        (F.col("tx_id") == F.col("r_tx_id"))
        & (F.col("receipt_time") >= F.col("pay_time") - F.expr(f"INTERVAL {int(before_s)} SECONDS"))
        & (F.col("receipt_time") <= F.col("pay_time") + F.expr(f"INTERVAL {int(after_s)} SECONDS"))
    )


def tx_match_join_stream(
    orders: DataFrame,
    receipts: DataFrame,
    path: str,
    checkpoint: str,
    before: str = "3 seconds",
    after: str = "5 seconds",
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Every payment-receipt pair of a transaction with ``pay - before <= receipt <= pay + after``.

    A stream-stream inner join on the transaction id with a time range; the
    range and both watermarks bound how long either side stays in the join
    state.  Columns ``pay_seq, receipt_seq, order_id, tx_id, pay_time,
    receipt_time, pay_channel``.
    """
    pays, recs = payment_stream(orders, delay), receipt_stream(receipts, delay)
    pairs = pays.join(
        recs, _between(duration_seconds(before), duration_seconds(after)), "inner"
    ).select(
        "pay_seq", "receipt_seq", "order_id", "tx_id", "pay_time", "receipt_time", "pay_channel"
    )
    return start_files(pairs, path, checkpoint, trigger=trigger)


def tx_reconcile_stream(
    orders: DataFrame,
    receipts: DataFrame,
    path: str,
    checkpoint: str,
    tolerance: str = "5 seconds",
    delay: str = WATERMARK_DELAY,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Payments and receipts reconciled within ``tolerance`` either way, with leftovers.

    A full outer stream-stream join: a pair within the tolerance is emitted
    at once as ``matched``; a side's row is emitted as ``unmatched_pay`` or
    ``unmatched_receipt`` once the watermark passes its time plus the
    tolerance without a match.  Each status goes to its own output,
    ``{path}/{status}``.
    """
    limit = duration_seconds(tolerance)
    pays, recs = payment_stream(orders, delay), receipt_stream(receipts, delay)
    joined = pays.join(recs, _between(limit, limit), "full_outer")
    status = (
        F.when(F.col("pay_seq").isNotNull() & F.col("receipt_seq").isNotNull(), F.lit("matched"))
        .when(F.col("pay_seq").isNotNull(), F.lit("unmatched_pay"))
        .otherwise(F.lit("unmatched_receipt"))
    )
    rows = joined.select(
        status.alias("status"),
        F.coalesce("tx_id", "r_tx_id").alias("tx_id"),
        "pay_seq", "order_id", "pay_time", "receipt_seq", "receipt_time", "pay_channel",
    )
    tables = {name: BatchTable(f"{path}/{name}", RECONCILED) for name in OUTPUTS}

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        for name, table in tables.items():
            table.write(batch.where(F.col("status") == name), batch_id)
        batch.unpersist()

    return start_batches(rows, handle, checkpoint, trigger=trigger)


def read_reconciliation(spark: SparkSession, path: str) -> DataFrame:
    """All three outputs of ``tx_reconcile_stream`` together."""
    parts = [BatchTable(f"{path}/{name}", RECONCILED).rows(spark) for name in OUTPUTS]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])
