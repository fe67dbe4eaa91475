"""Repeated login failures per user."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_exactly
from eventlens.functions.time import duration_seconds
from eventlens.operators.dedupe import one_per_key
from eventlens.operators.sequence import previous_rows, time_bucket
from eventlens.sources.tables import read_logins


def login_events(spark: SparkSession, data_dir: str) -> DataFrame:
    logins = read_logins(spark, data_dir).select("seq", "user_id", "login_state", "epoch_s")
    return one_per_key(logins)


def _with_previous(events: DataFrame, k: int, bucket_seconds: int) -> DataFrame:
    return previous_rows(
        events,
        ["user_id"],
        ["epoch_s", "seq"],
        time_bucket("epoch_s", bucket_seconds),
        k,
        ["login_state"],
    )


def login_fail_pairs(
    spark: SparkSession, data_dir: str, within: str = "2 seconds", bucket_seconds: int = 60
) -> DataFrame:
    """Warn when a failure directly follows another failure at most ``within`` earlier.

    Events of a user are ordered by (time, seq); any other state between two
    failures resets.  Pairs overlap, so three quick failures warn twice.
    """
    limit = duration_seconds(within)
    rows = _with_previous(login_events(spark, data_dir), 1, bucket_seconds)
    fail = is_exactly("login_state", "fail")
    prev_fail = F.coalesce(F.col("prev1.login_state") == "fail", F.lit(False))
    close = F.abs(F.col("epoch_s") - F.col("prev1.epoch_s")) <= limit
    return rows.where(fail & prev_fail & close).select(
        "user_id",
        F.col("prev1.epoch_s").alias("first_fail_time"),
        F.col("epoch_s").alias("last_fail_time"),
        F.lit(f"login fail 2 times in {limit}s").alias("warning_msg"),
        "seq",
    )


def login_fail_runs(
    spark: SparkSession,
    data_dir: str,
    times: int = 3,
    within: str = "3 seconds",
    bucket_seconds: int = 60,
) -> DataFrame:
    """Warn on ``times`` directly consecutive failures spanning under ``within``.

    Matches overlap: four quick failures give two.  The message counts the
    span inclusively, e.g. ``login fail for 3 times in 3s``.
    """
    limit = duration_seconds(within)
    k = times - 1
    rows = _with_previous(login_events(spark, data_dir), k, bucket_seconds)
    all_fail = reduce(
        lambda acc, j: acc & F.coalesce(F.col(f"prev{j}.login_state") == "fail", F.lit(False)),
        range(1, k + 1),
        is_exactly("login_state", "fail"),
    )
    first = F.col(f"prev{k}")
    span = F.col("epoch_s") - first["epoch_s"]
    return rows.where(all_fail & (span < limit)).select(
        "user_id",
        first["epoch_s"].alias("first_fail_time"),
        F.col("epoch_s").alias("last_fail_time"),
        F.concat(
            F.lit(f"login fail for {times} times in "), (span + 1).cast("string"), F.lit("s")
        ).alias("warning_msg"),
        first["seq"].alias("first_seq"),
    )
