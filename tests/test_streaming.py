"""Streaming jobs on small hand-made streams: planted cases, replays and restarts.

Each test writes its micro-batches as Parquet files with rising modification
times, so a file-source stream reading one file per trigger sees them in
order.  A last row far in the future closes every window and timer, as the
end of a bounded input would.  All rows are made up for the tests.
"""

import datetime as dt
import glob
import os
import time

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from eventlens import schemas
from eventlens.operators.windows import sliding_counts
from eventlens.sources.feed import decode_behavior
from eventlens.sources.topic import topic_records
from eventlens.streaming import ads, logins, marketing, orders
from eventlens.streaming.core import BatchTable, await_all, start_files, step_keys
from eventlens.streaming.panes import PaneWindows

FAR = 4_102_444_800  # 2100-01-01, past every window and timer
T0 = 1_770_000_000  # 2026-02-02 02:40:00 UTC


def arrivals(spark, folder, schema, batches):
    """Write ``batches`` (lists of tuples) as one file each; return the stream."""
    drop = os.path.join(folder, "arrivals")
    os.makedirs(drop, exist_ok=True)
    start = time.time() - 10 * len(batches)
    for i, rows in enumerate(batches):
        out = os.path.join(folder, f"batch{i}")
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(out)
        (part,) = glob.glob(f"{out}/part-*.parquet")
        target = os.path.join(drop, f"{i:05d}.parquet")
        os.link(part, target)
        os.utime(target, (start + i, start + i))
    return spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(drop)


def test_batch_table_replay_rewrites_the_same_rows(spark, tmp_path):
    table = BatchTable(str(tmp_path / "t"), schemas.LOGINS)
    rows = spark.createDataFrame([(1, "a", "fail", T0, 7)], schemas.LOGINS)
    table.write(rows, 0)
    table.write(rows, 0)
    table.write(rows.withColumn("login_state", F.lit("success")), 1)
    assert table.rows(spark).count() == 2
    latest = table.latest(spark, ["user_id"]).collect()
    assert [r.login_state for r in latest] == ["success"]


def test_login_runs_across_micro_batches(spark, tmp_path):
    # User 1: four quick failures split over two micro-batches (two overlapping
    # runs); user 2: a success between failures; user 3: a failure arriving
    # late into the middle of two others.
    batches = [
        [(1, None, "fail", T0, 1), (1, None, "fail", T0 + 1, 2), (2, None, "fail", T0, 3),
         (2, None, "success", T0 + 1, 4), (3, None, "fail", T0, 5), (3, None, "fail", T0 + 2, 6)],
        [(1, None, "fail", T0 + 1, 7), (1, None, "fail", T0 + 2, 8), (2, None, "fail", T0 + 2, 9),
         (3, None, "fail", T0 + 1, 10), (1, None, "fail", T0 + 2, 8)],
        [(99, None, "success", FAR, 11)],
    ]
    stream = arrivals(spark, str(tmp_path), schemas.LOGINS, batches)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    await_all([logins.login_fail_runs_stream(stream, out, ck)])
    got = sorted(
        (r.user_id, r.first_seq, r.first_fail_time - T0, r.last_fail_time - T0, r.warning_msg)
        for r in spark.read.parquet(out).collect()
    )
    assert got == [
        (1, 1, 0, 1, "login fail for 3 times in 2s"),
        (1, 2, 1, 2, "login fail for 3 times in 2s"),
        (3, 5, 0, 2, "login fail for 3 times in 3s"),
    ]


def test_login_pairs_keep_the_last_event_across_a_restart(spark, tmp_path):
    first = [[(5, None, "fail", T0, 1)]]
    stream = arrivals(spark, str(tmp_path / "a"), schemas.LOGINS, first)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    await_all([logins.login_fail_stream(stream, out, ck)])
    assert spark.read.parquet(out).count() == 0
    drop = str(tmp_path / "a" / "arrivals")
    later = spark.createDataFrame(
        [(5, None, "fail", T0 + 2, 2), (5, None, "FAIL", T0 + 3, 3)], schemas.LOGINS
    )
    later.coalesce(1).write.parquet(str(tmp_path / "later"))
    (part,) = glob.glob(str(tmp_path / "later" / "part-*.parquet"))
    os.link(part, f"{drop}/00001.parquet")
    resumed = spark.readStream.schema(schemas.LOGINS).option("maxFilesPerTrigger", 1).parquet(drop)
    await_all([logins.login_fail_stream(resumed, out, ck)])
    rows = spark.read.parquet(out).collect()
    assert [(r.seq, r.first_fail_time - T0, r.last_fail_time - T0) for r in rows] == [(2, 0, 2)]


def test_pane_windows_equal_sliding_counts(spark, tmp_path):
    rows = [
        (1, "CLICK", "app_store", (T0 + s) * 1000, s) for s in (0, 3, 4, 9, 40, 61, 65)
    ] + [(2, "INSTALL", None, (T0 + 7) * 1000, 100), (3, "UNINSTALL", "app_store", (T0 + 8) * 1000, 101)]
    batches = [rows[:4], rows[4:], [rows[1]], [(9, "CLICK", "app_store", FAR * 1000, 200)]]
    stream = arrivals(spark, str(tmp_path), schemas.MARKETING, batches)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    await_all([
        marketing.marketing_by_channel_stream(stream, out, ck, size="20 seconds", slide="5 seconds", delay="30 seconds")
    ])
    got = marketing.read_windows(spark, out).where(F.col("window_end") < F.timestamp_seconds(F.lit(FAR)))
    events = spark.createDataFrame(rows, schemas.MARKETING).where(F.col("behavior") != "UNINSTALL")
    events = events.withColumn("ts", F.timestamp_millis("epoch_ms"))
    expected = sliding_counts(events, ["channel", "behavior"], "ts", "20 seconds", "5 seconds")
    expected = expected.select("channel", "behavior", "window_end", "cnt")
    as_rows = lambda df: sorted((tuple(r) for r in df.collect()), key=str)
    assert as_rows(got.drop("window_end_text")) == as_rows(expected)


def test_pane_windows_reject_a_size_that_is_not_a_multiple_of_the_slide(tmp_path):
    with pytest.raises(ValueError):
        PaneWindows(str(tmp_path), [], "7 seconds", "5 seconds", "1 second")


def test_order_pattern_settles_in_event_time_order(spark, tmp_path):
    # Order 1 paid in time; order 2 paid after 900 s; order 3's pay arrives
    # before its create; order 4 is never paid.
    batches = [
        [(1, "create", "", T0, 1), (2, "create", "", T0, 2), (3, "pay", "t3", T0 + 100, 3)],
        [(1, "pay", "t1", T0 + 899, 4), (2, "pay", "t2", T0 + 900, 5),
         (3, "create", "", T0 + 10, 6), (4, "create", None, T0 + 20, 7)],
        [(99, "create", "", FAR, 8)],
    ]
    stream = arrivals(spark, str(tmp_path), schemas.ORDERS, batches)
    out, ck = str(tmp_path / "out"), str(tmp_path / "ck")
    await_all([orders.order_pay_pattern_stream(stream, out, ck)])
    got = sorted(tuple(r) for r in orders.read_pattern(spark, out).collect())
    deadline = lambda s: f"timeout {(T0 + s + 900) * 1000}"
    assert got == [(1, 1, "payed"), (2, 2, deadline(0)), (3, 6, "payed"), (4, 7, deadline(20))]


def test_topic_records_decode_like_the_dump(spark):
    kafka = spark.createDataFrame(
        [("user-behavior", 2, 41, dt.datetime(2026, 2, 2, 1, 0), bytearray(b"7,8,9,pv,1770000000"))],
        "topic string, partition int, offset long, timestamp timestamp, value binary",
    )
    record = topic_records(kafka).withColumn("e", decode_behavior(F.col("payload"))).first()
    assert (record.partition_no, record.msg_offset) == (2, 41)
    assert (record.e.user_id, record.e.item_id, record.e.behavior) == (7, 8, "pv")


def test_click_counters_count_on_without_a_call_per_counter(spark, tmp_path):
    counters = ads.ClickCounters(str(tmp_path / "counters"), cap=2, utc_offset_hours=8)
    columns = "user_id long, ad_id long, province string, city string, epoch_s long, seq long"
    first = spark.createDataFrame([(1, 9, "a", None, T0, 1), (1, 9, "a", None, T0, 1), (2, 9, None, None, T0, 2)], columns)
    second = spark.createDataFrame([(1, 9, "a", None, T0, 1), (1, 9, "a", None, T0, 4), (1, 9, "a", None, T0, 3)], columns)
    capped = [counters.capped(clicks, i) for i, clicks in enumerate([first, second])]
    assert [sorted((r.seq, r.passed) for r in rows.collect()) for rows in capped] == [
        [(1, True), (2, True)], [(3, True), (4, False)]
    ]
    assert "Pandas" not in capped[1]._jdf.queryExecution().toString()


def test_keys_of_a_stream_share_python_calls_and_keep_their_own_state(spark, tmp_path):
    def step(user_id, saved, rows, watermark_ms):
        total = (saved or 0) + len(rows)
        return [(user_id, total)], total, None

    counted = StructType([StructField("user_id", LongType()), StructField("n", LongType())])
    batches = [[(u, None, None, T0, u) for u in range(2000)], [(7, None, None, T0, 2001)]]
    stream = arrivals(spark, str(tmp_path), schemas.LOGINS, batches).select("user_id", "seq")
    out = str(tmp_path / "out")
    await_all([start_files(step_keys(stream, "user_id", step, counted, timers=False), out, str(tmp_path / "ck"))])
    assert sorted(r.n for r in spark.read.parquet(out).where("user_id = 7").collect()) == [1, 2]
    assert spark.read.parquet(out).count() == 2001
