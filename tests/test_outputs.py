"""Keyed tables, side outputs and the stores that grow from run to run."""

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens import jobs
from eventlens.functions.time import log_time
from eventlens.plans import payments, store, traffic, visitors
from eventlens.sources import outputs, versions
from eventlens.sources.keyed import KeyedTable
from eventlens.sources.tables import read_table
from tests.conftest import RAW_TABLES, scale_dir


def rows_of(df) -> list[tuple]:
    return sorted((tuple(row) for row in df.collect()), key=str)


@pytest.fixture(scope="module")
def halves(spark, tmp_path_factory):
    """The odd tables as they were at half time, and as they are now."""
    half = str(tmp_path_factory.mktemp("half"))
    for name in RAW_TABLES:
        table = read_table(spark, scale_dir("odd"), name)
        order = "msg_offset" if name == "feed_records" else "seq"
        middle = table.agg(F.percentile_approx(order, 0.5)).first()[0]
        table.where(F.col(order) <= middle).write.parquet(f"{half}/{name}.parquet")
    return half, scale_dir("odd")


def test_keyed_table_keeps_the_latest_row_of_each_key(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), StructType.fromDDL("k long, v string"), ["k"], most_changes=3)
    assert table.read().count() == 0
    expected = {}
    for n in range(9):
        new = {k: None if k == 2 and n == 4 else f"{n}" for k in range(n % 3, 12, 2 + n % 2)}
        expected |= new
        table.upsert(spark.createDataFrame(list(new.items()), "k long, v string"))
        assert dict(rows_of(table.read())) == expected
        assert len(versions.current(spark, str(tmp_path))["changes"]) <= 3


def test_keyed_table_ignores_what_it_has(spark, tmp_path):
    table = KeyedTable(spark, str(tmp_path), StructType.fromDDL("k long, v string"), ["k"])
    rows = spark.createDataFrame([(1, "a"), (2, None)], "k long, v string")
    table.upsert(rows, "stream", 0)
    before = versions.current(spark, str(tmp_path))
    table.upsert(rows)
    table.upsert(spark.createDataFrame([(1, "replayed")], "k long, v string"), "stream", 0)
    assert versions.current(spark, str(tmp_path)) == before
    assert table.mark("stream") == 0
    table.upsert(rows, "stream", 1)
    assert (table.mark("stream"), rows_of(table.read())) == (1, [(1, "a"), (2, None)])


def test_outputs_of_a_run_are_valid_together(spark, tmp_path):
    folder = str(tmp_path)
    assert outputs.read(spark, folder) == {}
    first, second = (spark.range(n).withColumn("even", F.col("id") % 2 == 0) for n in (4, 6))
    outputs.write(folder, first, {"odd": "not even", "none": "id > 100"}, {"other": spark.range(1)})
    found = outputs.read(spark, folder)
    assert {name: rows.count() for name, rows in found.items()} == {"result": 4, "odd": 2, "none": 0, "other": 1}

    def broken(n):
        raise ValueError("made up for the test")

    with pytest.raises(Exception, match="made up for the test"):
        outputs.write(folder, second, {"odd": "not even"}, {"other": second.select(F.udf(broken, "long")("id"))})
    assert outputs.read(spark, folder)["result"].count() == 4
    outputs.write(folder, second.limit(0), {"odd": "not even"})
    assert {name: rows.count() for name, rows in outputs.read(spark, folder).items()} == {"result": 0, "odd": 0}


def test_hourly_report_follows_the_logs(spark, tmp_path, halves):
    out = str(tmp_path)
    for data_dir in halves:
        found = jobs.run(spark, "site_hourly_report", data_dir, out)["result"]
        assert rows_of(found) == rows_of(jobs.JOBS["site_hourly_report"].plan(spark, data_dir))
    before = versions.current(spark, f"{out}/latest")
    jobs.run(spark, "site_hourly_report", halves[1], out)
    assert versions.current(spark, f"{out}/latest") == before


def test_visitor_bitmaps_take_up_new_views_only(spark, tmp_path, halves):
    out = str(tmp_path)
    for data_dir in halves:
        assert rows_of(visitors.update(spark, data_dir, out)) == rows_of(traffic.unique_visitors_bitmap(spark, data_dir))
    before = [versions.current(spark, f"{out}/{name}") for name in ("bitmaps", "latest")]
    visitors.update(spark, halves[1], out)
    assert [versions.current(spark, f"{out}/{name}") for name in ("bitmaps", "latest")] == before


def test_running_visitors_go_on_where_they_stopped(spark, tmp_path, halves):
    """Two half runs give what one full run gives, also if the second had to be repeated."""
    out = str(tmp_path)
    for data_dir in halves:
        found = rows_of(visitors.follow(spark, data_dir, out, arrival_bucket=64))
        assert found and found == rows_of(traffic.running_unique_visitors(spark, data_dir))
        if data_dir == halves[0]:
            bitmaps = versions.current(spark, f"{out}/bitmaps")
    assert rows_of(visitors.counts(spark, out).read()) == rows_of(traffic.unique_visitors_bitmap(spark, halves[1]))
    # As if the run had ended before its bitmaps were stored.
    versions.replace(spark, f"{out}/bitmaps", bitmaps)
    assert rows_of(visitors.follow(spark, halves[1], out)) == found
    parts = versions.current(spark, f"{out}/running")
    assert rows_of(visitors.follow(spark, halves[1], out)) == found
    assert versions.current(spark, f"{out}/running") == parts and len(parts) == 2


def test_event_store_adds_each_event_once(spark, tmp_path, halves):
    out = str(tmp_path)
    for data_dir in (*halves, halves[1]):
        account = {row.source: row for row in store.load(spark, data_dir, out).collect()}
        assert set(account) == set(RAW_TABLES)
        for name, row in account.items():
            assert row.raw_rows == read_table(spark, data_dir, name).count() == row.repeats + row.rejected + row.events
            events = store.read(spark, out, name)
            assert (events.count(), *events.agg(F.min("ts"), F.max("ts")).first()) == (
                row.events, row.first_time, row.last_time)
        for name, plan in (("weblog_lines", jobs.weblog.weblog_rejects), ("feed_records", jobs.feed.feed_rejects)):
            rejects = store.read(spark, out, f"{name}_rejects").count()
            assert rejects == account[name].rejected == plan(spark, data_dir).count() > 0


def test_empty_logs_are_accounted_for(spark, tmp_path):
    for name in RAW_TABLES:
        read_table(spark, scale_dir("odd"), name).limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    rows = store.event_store_load(spark, str(tmp_path)).collect()
    assert {tuple(row)[1:] for row in rows} == {(0, 0, 0, 0, None, None)}
    assert len(rows) == len(RAW_TABLES)
    assert store.watermark_delays(spark, str(tmp_path)).count() == 0


def test_reconciliation_on_the_id_alone(spark):
    found = payments.tx_reconcile(spark, scale_dir("odd"), tolerance=None)
    counts = {row.status: row["count"] for row in found.groupBy("status").count().collect()}
    near = {row.status: row["count"] for row in payments.tx_reconcile(spark, scale_dir("odd")).groupBy("status").count().collect()}
    assert counts["matched"] > near["matched"]
    assert found.where("status = 'unmatched_pay'").join(
        found.where("receipt_seq is not null").select("tx_id"), "tx_id", "left_semi").count() == 0


def test_topic_is_read_on_from_its_offsets(spark, tmp_path, halves):
    out = str(tmp_path)
    for data_dir in (*halves, halves[1]):
        found = jobs.run(spark, "feed_ingest", data_dir, out)
        assert rows_of(found["events"]) == rows_of(jobs.feed.feed_ingest(spark, data_dir))
        assert rows_of(found["rejects"]) == rows_of(jobs.feed.feed_rejects(spark, data_dir))
    assert len(versions.current(spark, out)["parts"]) == 2


def test_each_event_is_published_once(spark, tmp_path, halves):
    out, sent = str(tmp_path), []

    def unreachable(messages):
        raise ConnectionError("made up for the test")

    with pytest.raises(ConnectionError):
        jobs.feed.publish_new(spark, halves[0], out, unreachable)
    for data_dir in (*halves, halves[1]):
        jobs.feed.publish_new(spark, data_dir, out, lambda messages: sent.extend(messages.collect()))
    assert sorted(map(tuple, sent)) == sorted(map(tuple, jobs.feed.feed_publish(spark, halves[1]).collect()))


def test_log_time_ends_with_its_seconds(spark):
    times = spark.createDataFrame([(f"02/02/2026:10:00:00{end}",) for end in ("", "\n", "\r", " ")], "t string")
    assert [row[0] is not None for row in times.select(log_time("t")).collect()] == [True, False, False, False]
