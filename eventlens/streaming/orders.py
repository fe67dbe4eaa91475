"""Order payment timeouts on a stream of order events."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from eventlens.functions.time import duration_seconds
from eventlens.plans.orders import PAID, PAID_LATE, PAID_NO_CREATE, TIMED_OUT
from eventlens.streaming.core import BatchTable, start_batches, step_keys
from eventlens.streaming.logins import release_in_order

PATTERN_ROWS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("create_seq", LongType()),
        StructField("result_state", StringType()),
    ]
)

STATUS_ROWS = StructType(
    [
        StructField("order_id", LongType()),
        StructField("result_state", StringType()),
        StructField("create_time", TimestampType()),
        StructField("pay_time", TimestampType()),
    ]
)

CREATE, PAY, OTHER = 1, 2, 0


def _typed(orders: DataFrame, delay: str) -> DataFrame:
    kind = (
        F.when(F.col("event_type") == "create", F.lit(CREATE))
        .when(F.col("event_type") == "pay", F.lit(PAY))
        .otherwise(F.lit(OTHER))
    )
    return orders.select(
        "order_id", "epoch_s", "seq", kind.cast("long").alias("kind"),
        F.timestamp_seconds("epoch_s").alias("ts"),
    ).withWatermark("ts", delay)


def order_pay_pattern_stream(
    orders: DataFrame,
    path: str,
    checkpoint: str,
    within: str = "15 minutes",
    delay: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """For each create, the next pay in (time, seq) order: ``payed`` or a timeout.

    An order's events wait in state until the watermark passes them and are
    then replayed in order: a create waits for a pay, a pay settles every
    waiting create.  A waiting create is settled as ``timeout {deadline ms}``
    once the watermark reaches its deadline, since any later pay comes too
    late.  Rows go to ``{path}/payed`` and ``{path}/timeouts``.
    """
    limit = duration_seconds(within)

    def step(order_id: int, saved: dict | None, rows: list[tuple], watermark: int) -> tuple:
        saved = saved or {"wait": [], "open": [], "last": None}
        ready, waiting = release_in_order(saved["wait"], rows, watermark, saved["last"])
        open_creates, out = saved["open"], []
        for epoch_s, seq, kind in ready:
            if kind == PAY:
                for c_epoch, c_seq in open_creates:
                    state_text = (
                        "payed" if epoch_s - c_epoch < limit
                        else f"timeout {(c_epoch + limit) * 1000}"
                    )
                    out.append((order_id, c_seq, state_text))
                open_creates = []
            elif kind == CREATE:
                open_creates.append([epoch_s, seq])
        still_open = []
        for c_epoch, c_seq in open_creates:
            if (c_epoch + limit) * 1000 <= watermark:
                out.append((order_id, c_seq, f"timeout {(c_epoch + limit) * 1000}"))
            else:
                still_open.append([c_epoch, c_seq])
        last = ready[-1][:2] if ready else saved["last"]
        wakes = [e[0] * 1000 for e in waiting[:1]] + [(c[0] + limit) * 1000 for c in still_open[:1]]
        if not wakes:
            return out, None, None
        return out, {"wait": waiting, "open": still_open, "last": last}, min(wakes)

    events = _typed(orders, delay).select("order_id", "epoch_s", "seq", "kind", "ts")
    matches = step_keys(events, "order_id", step, PATTERN_ROWS)
    payed = BatchTable(f"{path}/payed", PATTERN_ROWS)
    timeouts = BatchTable(f"{path}/timeouts", PATTERN_ROWS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        payed.write(batch.where(F.col("result_state") == "payed"), batch_id)
        timeouts.write(batch.where(F.col("result_state") != "payed"), batch_id)
        batch.unpersist()

    return start_batches(matches, handle, checkpoint, trigger=trigger)


def read_pattern(spark: SparkSession, path: str) -> DataFrame:
    """Both outputs of ``order_pay_pattern_stream``."""
    return BatchTable(f"{path}/payed", PATTERN_ROWS).rows(spark).unionByName(
        BatchTable(f"{path}/timeouts", PATTERN_ROWS).rows(spark)
    )


def order_timeout_stream(
    orders: DataFrame,
    path: str,
    checkpoint: str,
    timeout: str = "15 minutes",
    delay: str = "10 minutes",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Payment state of each order, settled by a timer 15 minutes after its create.

    Per order the state holds the first create and pay times seen.  A pay
    with a create settles the order at once (in time or late); a create
    alone arms a timer at ``create + timeout`` and becomes ``timeout`` when
    the watermark passes it; a pay alone waits until the watermark reaches
    its own time and becomes ``payed but not found created log``.  The
    times are cleared when the order is settled, so a pay arriving after its
    order timed out is reported again as a pay without a create.  The arrival
    numbers of an order's events are kept, so that copies delivered later
    change nothing.  Every
    settled order goes to ``{path}/orders``, the exceptions also to
    ``{path}/exceptions``.
    """
    limit = duration_seconds(timeout)

    def settle(order_id: int, saved: list | None, rows: list[tuple], watermark: int) -> tuple:
        create_s, pay_s, seen = saved or (None, None, [])
        if not rows:
            result = TIMED_OUT if create_s is not None else PAID_NO_CREATE
            return [_status(order_id, result, create_s, pay_s)], [None, None, seen], None
        known = set(seen)
        for epoch_s, seq, kind in sorted(rows):
            if seq in known or kind not in (CREATE, PAY):
                continue
            if kind == CREATE and create_s is None:
                create_s = epoch_s
            elif kind == PAY and pay_s is None:
                pay_s = epoch_s
        seen = sorted(known.union(seq for _, seq, kind in rows if kind in (CREATE, PAY)))
        if create_s is not None and pay_s is not None:
            result = PAID if pay_s < create_s + limit else PAID_LATE
            return [_status(order_id, result, create_s, pay_s)], [None, None, seen], None
        if create_s is None and pay_s is None:
            return [], [None, None, seen], None
        wake = (create_s + limit) * 1000 if create_s is not None else pay_s * 1000
        return [], [create_s, pay_s, seen], max(wake, watermark + 1)

    events = _typed(orders, delay).select("order_id", "epoch_s", "seq", "kind", "ts")
    states = step_keys(events, "order_id", settle, STATUS_ROWS)
    settled = BatchTable(f"{path}/orders", STATUS_ROWS)
    exceptions = BatchTable(f"{path}/exceptions", STATUS_ROWS)

    def handle(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        settled.write(batch, batch_id)
        exceptions.write(batch.where(F.col("result_state") != PAID), batch_id)
        batch.unpersist()

    return start_batches(states, handle, checkpoint, trigger=trigger)


def _status(order_id: int, result: str, create_s: int | None, pay_s: int | None) -> tuple:
    create, pay = (pd.NaT if v is None else pd.Timestamp(v, unit="s") for v in (create_s, pay_s))
    return order_id, result, create, pay


def read_order_states(spark: SparkSession, path: str) -> DataFrame:
    """Every settled order of ``order_timeout_stream``."""
    return BatchTable(f"{path}/orders", STATUS_ROWS).rows(spark)
