"""Repeated login failures on a stream of login events."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType

from eventlens.functions.time import duration_seconds
from eventlens.streaming.core import start_files, step_keys

PAIR_WARNING = StructType(
    [
        StructField("user_id", LongType()),
        StructField("first_fail_time", LongType()),
        StructField("last_fail_time", LongType()),
        StructField("warning_msg", StringType()),
        StructField("seq", LongType()),
    ]
)

RUN_WARNING = StructType(
    [
        StructField("user_id", LongType()),
        StructField("first_fail_time", LongType()),
        StructField("last_fail_time", LongType()),
        StructField("warning_msg", StringType()),
        StructField("first_seq", LongType()),
    ]
)


def _events(logins: DataFrame) -> DataFrame:
    return logins.select(
        "user_id",
        "seq",
        "epoch_s",
        F.coalesce(F.col("login_state") == "fail", F.lit(False)).cast("long").alias("failed"),
        F.timestamp_seconds("epoch_s").alias("ts"),
    )


def _timed(logins: DataFrame, delay: str) -> DataFrame:
    return _events(logins).withWatermark("ts", delay)


def login_fail_stream(
    logins: DataFrame,
    path: str,
    checkpoint: str,
    within: str = "2 seconds",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Warn when a failure follows the user's previous arrival, also a failure, closely.

    Events are taken in arrival (``seq``) order per user; the state is the
    user's last event.  A copy or an older arrival (``seq`` not above the
    last one) is skipped.  No event is too late, so a user's last event is
    kept for good.  Output
    ``user_id, first_fail_time, last_fail_time, warning_msg, seq``.
    """
    limit = duration_seconds(within)
    message = f"login fail 2 times in {limit}s"

    def step(user_id: int, last: list | None, rows: list[tuple], _: int) -> tuple:
        out = []
        for seq, epoch_s, failed in sorted(rows):
            if last is not None and seq <= last[0]:
                continue
            if failed and last is not None and last[2] and abs(epoch_s - last[1]) <= limit:
                out.append((user_id, last[1], epoch_s, message, seq))
            last = [seq, epoch_s, failed]
        return out, last, None

    events = _events(logins).select("user_id", "seq", "epoch_s", "failed")
    warnings = step_keys(events, "user_id", step, PAIR_WARNING, timers=False)
    return start_files(warnings, path, checkpoint, trigger=trigger)


def release_in_order(
    buffered: list[list[int]], incoming: list[tuple], watermark_ms: int, released: list[int] | None
) -> tuple[list[list[int]], list[list[int]]]:
    """Split buffered plus incoming ``[epoch_s, seq, ...]`` events at the watermark.

    Returns the events the watermark has passed, sorted by (time, seq), and
    the rest, still buffered.  Copies (an arrival number already held) and
    events at or before the last released (time, seq) are dropped.
    """
    held = {e[1]: e for e in buffered}
    for event in map(list, incoming):
        if released is not None and (event[0], event[1]) <= (released[0], released[1]):
            continue
        held.setdefault(event[1], event)
    events = sorted(held.values(), key=lambda e: (e[0], e[1]))
    ready = [e for e in events if e[0] * 1000 <= watermark_ms]
    waiting = [e for e in events if e[0] * 1000 > watermark_ms]
    return ready, waiting


def login_fail_runs_stream(
    logins: DataFrame,
    path: str,
    checkpoint: str,
    times: int = 3,
    within: str = "3 seconds",
    delay: str = "1 minute",
    trigger: dict | None = None,
) -> StreamingQuery:
    """Warn on ``times`` consecutive failures spanning under ``within``, in event-time order.

    Each user's events wait in state until the watermark passes them, then
    are matched in (time, seq) order together with the last ``times - 1``
    released events, so runs that straddle micro-batches are found and
    matches overlap.  A timer at the earliest waiting event drains idle
    users; the state is dropped once no waiting event is left and the kept
    tail is too old to start a run.  Output ``user_id, first_fail_time,
    last_fail_time, warning_msg, first_seq``.
    """
    limit = duration_seconds(within)
    keep = times - 1

    def step(user_id: int, saved: dict | None, rows: list[tuple], watermark: int) -> tuple:
        saved = saved or {"wait": [], "tail": []}
        tail = saved["tail"]
        ready, waiting = release_in_order(saved["wait"], rows, watermark, tail[-1] if tail else None)
        out = []
        for event in ready:
            tail = (tail + [event])[-times:]
            if len(tail) == times and all(e[2] for e in tail):
                span = tail[-1][0] - tail[0][0]
                if span < limit:
                    out.append(
                        (user_id, tail[0][0], tail[-1][0],
                         f"login fail for {times} times in {span + 1}s", tail[0][1])
                    )
        tail = tail[-keep:] if keep else []
        if waiting:
            wake = waiting[0][0] * 1000
        elif tail:
            wake = (tail[-1][0] + limit) * 1000
        else:
            wake = None
        if wake is None or (not waiting and wake < watermark):
            return out, None, None
        return out, {"wait": waiting, "tail": tail}, wake

    events = _timed(logins, delay).select("user_id", "epoch_s", "seq", "failed", "ts")
    warnings = step_keys(events, "user_id", step, RUN_WARNING)
    return start_files(warnings, path, checkpoint, trigger=trigger)
