"""Order payment timeouts: state per order, create-then-pay matches, hourly states."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_exactly
from eventlens.functions.time import duration_seconds, event_time_seconds
from eventlens.operators.dedupe import one_per_key
from eventlens.operators.sequence import next_match, time_bucket
from eventlens.sources.tables import read_orders

# Order states, spelled as the downstream reports expect them.
PAID = "payed successfully"
PAID_LATE = "payed but already timeout"
PAID_NO_CREATE = "payed but not found created log"
TIMED_OUT = "timeout"


def order_pay_timeout(spark: SparkSession, data_dir: str, timeout: str = "15 minutes") -> DataFrame:
    """Classify each order from its earliest create and earliest pay.

    A pay before ``create + timeout`` (a pay before its create included) is
    in time.  Other event types are ignored.  Copies do not change a minimum,
    so no dedupe shuffle is needed; the aggregate is partial per task.
    Columns ``order_id, result_state, create_time, pay_time``.
    """
    limit = duration_seconds(timeout)
    orders = read_orders(spark, data_dir).where(F.col("event_type").isin("create", "pay"))
    firsts = orders.groupBy("order_id").agg(
        F.min(F.when(F.col("event_type") == "create", F.col("epoch_s"))).alias("_c"),
        F.min(F.when(F.col("event_type") == "pay", F.col("epoch_s"))).alias("_p"),
    )
    c, p = F.col("_c"), F.col("_p")
    state = (
        F.when(c.isNotNull() & p.isNotNull() & (p < c + limit), F.lit(PAID))
        .when(c.isNotNull() & p.isNotNull(), F.lit(PAID_LATE))
        .when(p.isNotNull(), F.lit(PAID_NO_CREATE))
        .otherwise(F.lit(TIMED_OUT))
    )
    return firsts.select(
        "order_id",
        state.alias("result_state"),
        event_time_seconds("_c").alias("create_time"),
        event_time_seconds("_p").alias("pay_time"),
    )


def order_exceptions(states: DataFrame) -> DataFrame:
    """Every order whose state is not a payment in time."""
    return states.where(F.col("result_state") != PAID)


def order_pay_pattern(
    spark: SparkSession, data_dir: str, within: str = "15 minutes", bucket_seconds: int = 60
) -> DataFrame:
    """For each create, the next pay of the order in (time, seq) order.

    ``payed`` if it comes strictly within ``within``, else ``timeout`` and the
    deadline in epoch milliseconds.  A pay with no earlier create gives no
    row.  Columns ``order_id, create_seq, result_state``.
    """
    limit = duration_seconds(within)
    events = one_per_key(
        read_orders(spark, data_dir).select("seq", "order_id", "event_type", "epoch_s")
    )
    matched = next_match(
        events,
        ["order_id"],
        ["epoch_s", "seq"],
        time_bucket("epoch_s", bucket_seconds),
        is_exactly("event_type", "pay"),
        [],
    )
    creates = matched.where(is_exactly("event_type", "create"))
    in_time = F.col("next").isNotNull() & (F.col("next.epoch_s") - F.col("epoch_s") < limit)
    deadline = (F.col("epoch_s") * 1000 + limit * 1000).cast("string")
    return creates.select(
        "order_id",
        F.col("seq").alias("create_seq"),
        F.when(in_time, F.lit("payed")).otherwise(F.concat(F.lit("timeout "), deadline)).alias(
            "result_state"
        ),
    )


def order_pay_timeouts(matches: DataFrame) -> DataFrame:
    """The timeout side output of the create-then-pay match."""
    return matches.where(F.col("result_state") != "payed")


def order_status_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders per (UTC hour, state); an order's hour holds its create, else its pay."""
    states = order_pay_timeout(spark, data_dir)
    moment = F.coalesce("create_time", "pay_time")
    hour = F.timestamp_seconds(F.floor(F.unix_seconds(moment) / 3600) * 3600)
    return states.groupBy(hour.alias("hour"), "result_state").agg(
        F.count(F.lit(1)).alias("orders")
    )
