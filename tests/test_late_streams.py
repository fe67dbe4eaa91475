"""Streams keep what arrives long after the newest event, on made-up rows."""

import pytest

from eventlens import schemas
from eventlens.streaming import ads, feed, logins, orders
from eventlens.streaming.core import await_all

DAY = 86_400


def replay(spark, folder, name, columns, batches):
    kinds = {f.name: f.dataType for f in schemas.TABLES[name]}
    for rows in batches:
        frame = spark.createDataFrame(rows, columns)
        frame.select(*(frame[c].cast(kinds[c]) for c in columns)).coalesce(1).write.mode("append").parquet(f"{folder}/in")
        yield spark.readStream.schema(schemas.TABLES[name]).parquet(f"{folder}/in")


def test_late_failures_still_warn(spark, tmp_path):
    batches = [[(1, "fail", 10 * DAY, 1)], [(2, "fail", 10 * DAY, 2)], [(3, "fail", 100, 3), (3, "fail", 101, 4)]]
    for stream in replay(spark, tmp_path, "login_log", ["user_id", "login_state", "epoch_s", "seq"], batches):
        await_all([logins.login_fail_stream(stream, f"{tmp_path}/out", f"{tmp_path}/ck")])
    assert [(r.user_id, r.seq) for r in spark.read.parquet(f"{tmp_path}/out").collect()] == [(3, 4)]


def test_late_clicks_still_count(spark, tmp_path):
    batches = [[(1, 1, 10 * DAY, 1)], [(1, 1, 10 * DAY, 2)], [(2, 1, 100, 3), (2, 1, 101, 4)]]
    for stream in replay(spark, tmp_path, "ad_click_log", ["user_id", "ad_id", "epoch_s", "seq"], batches):
        await_all([ads.ad_click_cap_stream(stream, f"{tmp_path}/out", f"{tmp_path}/ck", cap=1)])
    table = lambda name, kind: {r.seq for r in ads.BatchTable(f"{tmp_path}/out/{name}", kind).rows(spark).collect()}
    assert table("passed", ads.PASSED) == {1, 3} and table("blacklist", ads.BLACKLIST) == {2, 4}


@pytest.mark.parametrize("payload, kept", [("1,2,3,pv,1770000000", "events"), ("1,2,3,pv,1770000000\r", "rejects")])
def test_lagging_partition_is_kept_once(spark, tmp_path, payload, kept):
    late, new = "2026-02-02 00:00:00", "2026-02-02 09:00:00"
    columns = ["topic", "partition_no", "msg_offset", "broker_ts", "payload"]
    batches = [[("t", 0, 1, new, "x")], [("t", 0, 2, new, "x")], [("t", 1, 1, late, payload)], [("t", 1, 1, late, payload)]]
    for stream in replay(spark, tmp_path, "feed_records", columns, batches):
        await_all([feed.feed_ingest_stream(stream, f"{tmp_path}/out", f"{tmp_path}/ck")])
    read = {"events": feed.read_events, "rejects": feed.read_rejects}[kept]
    assert read(spark, f"{tmp_path}/out").where("partition_no = 1").count() == 1


def test_redelivered_order_events_change_nothing(spark, tmp_path):
    create, pay = (1, "create", 1000, 1), (1, "pay", 1060, 2)
    alone = (2, "create", 1000, 3)
    newer = [(9, "other", DAY, 4)]
    batches = [[create, pay, alone], newer, [create, pay, alone], [(9, "other", 2 * DAY, 5)], [create, pay]]
    for stream in replay(spark, tmp_path, "order_log", ["order_id", "event_type", "epoch_s", "seq"], batches):
        await_all([orders.order_timeout_stream(stream, f"{tmp_path}/out", f"{tmp_path}/ck")])
    found = sorted((r.order_id, r.result_state) for r in orders.read_order_states(spark, f"{tmp_path}/out").collect())
    assert found == [(1, orders.PAID), (2, orders.TIMED_OUT)]
