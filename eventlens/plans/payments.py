"""Payment-to-receipt matching and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.predicates import has_tx_id
from eventlens.functions.time import duration_seconds, event_time_seconds
from eventlens.operators.dedupe import one_per_key
from eventlens.operators.joins import interval_join
from eventlens.sources.tables import read_orders, read_receipts

PAY_COLUMNS = ["pay_seq", "order_id", "tx_id", "pay_s"]
RECEIPT_COLUMNS = ["receipt_seq", "r_tx_id", "pay_channel", "receipt_s"]
RECONCILE_COLUMNS = [
    "status", "tx_id", "pay_seq", "order_id", "pay_time",
    "receipt_seq", "receipt_time", "pay_channel",
]


def payments(orders: DataFrame) -> DataFrame:
    """Order events carrying a transaction id, of any type, one per arrival number."""
    pays = orders.where(has_tx_id("tx_id")).select("seq", "order_id", "tx_id", "epoch_s")
    return one_per_key(pays).select(
        F.col("seq").alias("pay_seq"), "order_id", "tx_id", F.col("epoch_s").alias("pay_s")
    )


def receipts(receipt_log: DataFrame) -> DataFrame:
    """Provider receipts, one per arrival number."""
    rows = one_per_key(receipt_log.select("seq", "tx_id", "pay_channel", "epoch_s"))
    return rows.select(
        F.col("seq").alias("receipt_seq"),
        F.col("tx_id").alias("r_tx_id"),
        "pay_channel",
        F.col("epoch_s").alias("receipt_s"),
    )


def _inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    return payments(read_orders(spark, data_dir)), receipts(read_receipts(spark, data_dir))


def matched_pairs(pays: DataFrame, recs: DataFrame, before: int, after: int) -> DataFrame:
    """Pairs with equal tx id and ``pay - before <= receipt <= pay + after``."""
    return interval_join(pays, recs, "tx_id", "r_tx_id", "pay_s", "receipt_s", -before, after).drop(
        "r_tx_id"
    )


def tx_match_join(
    spark: SparkSession, data_dir: str, before: str = "3 seconds", after: str = "5 seconds"
) -> DataFrame:
    """Every payment-receipt pair of a transaction within [-3 s, +5 s] of the pay."""
    pays, recs = _inputs(spark, data_dir)
    pairs = matched_pairs(pays, recs, duration_seconds(before), duration_seconds(after))
    return pairs.select(
        "pay_seq",
        "receipt_seq",
        "order_id",
        "tx_id",
        event_time_seconds("pay_s").alias("pay_time"),
        event_time_seconds("receipt_s").alias("receipt_time"),
        "pay_channel",
    )


def _unmatched_pays(pays: DataFrame, pairs: DataFrame) -> DataFrame:
    return pays.join(pairs.select("pay_seq"), "pay_seq", "left_anti")


def _unmatched_receipts(recs: DataFrame, pairs: DataFrame) -> DataFrame:
    return recs.join(pairs.select("receipt_seq"), "receipt_seq", "left_anti")


def tx_reconcile(spark: SparkSession, data_dir: str, tolerance: str | None = "5 seconds") -> DataFrame:
    """Matched pairs within ``tolerance`` either way, plus each side's leftovers.

    ``status`` is ``matched``, ``unmatched_pay`` (receipt columns NULL) or
    ``unmatched_receipt`` (payment columns NULL).  The leftovers are anti
    joins on the arrival numbers of the matched pairs.  With ``tolerance=None``
    payments and receipts match on the transaction id alone, however far apart.
    """
    pays, recs = _inputs(spark, data_dir)
    if tolerance is None:
        pairs = pays.join(recs, F.col("tx_id") == F.col("r_tx_id")).drop("r_tx_id")
    else:
        limit = duration_seconds(tolerance)
        pairs = matched_pairs(pays, recs, limit, limit)
    null_long, null_ts, null_str = (F.lit(None).cast(t) for t in ("long", "timestamp", "string"))
    matched = pairs.select(
        F.lit("matched").alias("status"),
        "tx_id", "pay_seq", "order_id",
        event_time_seconds("pay_s").alias("pay_time"),
        "receipt_seq",
        event_time_seconds("receipt_s").alias("receipt_time"),
        "pay_channel",
    )
    lone_pays = _unmatched_pays(pays, pairs).select(
        F.lit("unmatched_pay").alias("status"),
        "tx_id", "pay_seq", "order_id",
        event_time_seconds("pay_s").alias("pay_time"),
        null_long.alias("receipt_seq"), null_ts.alias("receipt_time"), null_str.alias("pay_channel"),
    )
    lone_receipts = _unmatched_receipts(recs, pairs).select(
        F.lit("unmatched_receipt").alias("status"),
        F.col("r_tx_id").alias("tx_id"),
        null_long.alias("pay_seq"), null_long.alias("order_id"), null_ts.alias("pay_time"),
        "receipt_seq",
        event_time_seconds("receipt_s").alias("receipt_time"),
        "pay_channel",
    )
    return matched.unionByName(lone_pays).unionByName(lone_receipts)


def split_reconciliation(result: DataFrame) -> dict[str, DataFrame]:
    """The reconciliation split into its three outputs by status."""
    return {
        status: result.where(F.col("status") == status)
        for status in ("matched", "unmatched_pay", "unmatched_receipt")
    }


def unmatched_payments(spark: SparkSession, data_dir: str, tolerance: str = "5 seconds") -> DataFrame:
    """Payments with no receipt of their transaction within ``tolerance`` either way."""
    limit = duration_seconds(tolerance)
    pays, recs = _inputs(spark, data_dir)
    pairs = matched_pairs(pays, recs, limit, limit)
    return _unmatched_pays(pays, pairs).select(
        "pay_seq", "order_id", "tx_id", event_time_seconds("pay_s").alias("pay_time")
    )


def unmatched_receipts(spark: SparkSession, data_dir: str, tolerance: str = "5 seconds") -> DataFrame:
    """Receipts with no payment of their transaction within ``tolerance`` either way."""
    limit = duration_seconds(tolerance)
    pays, recs = _inputs(spark, data_dir)
    pairs = matched_pairs(pays, recs, limit, limit)
    return _unmatched_receipts(recs, pairs).select(
        "receipt_seq",
        F.col("r_tx_id").alias("tx_id"),
        event_time_seconds("receipt_s").alias("receipt_time"),
        "pay_channel",
    )


def receipt_lag_by_channel(spark: SparkSession, data_dir: str, near: str = "5 seconds") -> DataFrame:
    """Receipt lag behind payment per receipt channel, over all same-id pairs.

    Every (payment, receipt) pair sharing a tx id counts, whatever the gap,
    but no pair is materialised: counts, sums and extremes per (tx id,
    channel) combine into the pair statistics, and the pairs within
    ``near`` are counted from per-second tallies joined over a bounded
    interval.  Columns ``pay_channel, pairs, min_lag, max_lag, avg_lag,
    within_5s``.
    """
    limit = duration_seconds(near)
    pays, recs = _inputs(spark, data_dir)
    pay_stats = pays.groupBy("tx_id").agg(
        F.count(F.lit(1)).alias("n_p"),
        F.sum("pay_s").alias("sum_p"),
        F.min("pay_s").alias("min_p"),
        F.max("pay_s").alias("max_p"),
    )
    rec_stats = recs.groupBy(F.col("r_tx_id").alias("tx_id"), "pay_channel").agg(
        F.count(F.lit(1)).alias("n_r"),
        F.sum("receipt_s").alias("sum_r"),
        F.min("receipt_s").alias("min_r"),
        F.max("receipt_s").alias("max_r"),
    )
    per_tx = rec_stats.join(pay_stats, "tx_id").select(
        "pay_channel",
        (F.col("n_p") * F.col("n_r")).alias("pairs"),
        # Counted from the first payment, so that a busy id does not overflow.
        (
            F.col("n_p") * (F.col("sum_r") - F.col("n_r") * F.col("min_p"))
            - F.col("n_r") * (F.col("sum_p") - F.col("n_p") * F.col("min_p"))
        ).alias("lag_sum"),
        (F.col("min_r") - F.col("max_p")).alias("min_lag"),
        (F.col("max_r") - F.col("min_p")).alias("max_lag"),
    )
    overall = per_tx.groupBy("pay_channel").agg(
        F.sum("pairs").alias("pairs"),
        F.min("min_lag").alias("min_lag"),
        F.max("max_lag").alias("max_lag"),
        (F.sum("lag_sum") / F.sum("pairs")).alias("avg_lag"),
    )
    pay_seconds = pays.groupBy("tx_id", "pay_s").agg(F.count(F.lit(1)).alias("np"))
    rec_seconds = recs.groupBy("r_tx_id", "pay_channel", "receipt_s").agg(
        F.count(F.lit(1)).alias("nr")
    )
    near_pairs = interval_join(
        pay_seconds, rec_seconds, "tx_id", "r_tx_id", "pay_s", "receipt_s", -limit, limit
    )
    within = near_pairs.groupBy("pay_channel").agg(
        F.sum(F.col("np") * F.col("nr")).alias("within_5s")
    )
    return overall.join(within, overall["pay_channel"].eqNullSafe(within["pay_channel"]), "left").select(
        overall["pay_channel"],
        overall["pairs"].cast("long").alias("pairs"),
        overall["min_lag"].cast("long").alias("min_lag"),
        overall["max_lag"].cast("long").alias("max_lag"),
        overall["avg_lag"].cast("double").alias("avg_lag"),
        F.coalesce(within["within_5s"], F.lit(0)).cast("long").alias("within_5s"),
    )
