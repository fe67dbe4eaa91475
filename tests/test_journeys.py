"""Jobs across several logs, on rows worked out by hand."""

from eventlens import jobs, schemas
from eventlens.functions.predicates import not_static_asset
from eventlens.plans import journeys, payments


def save(spark, folder, name, columns, rows):
    frame = spark.createDataFrame(rows, columns)
    kinds = {f.name: f.dataType for f in schemas.TABLES[name]}
    frame.select(*(frame[c].cast(kinds[c]) for c in frame.columns)).write.parquet(f"{folder}/{name}.parquet")


def test_settlement_and_its_side_outputs(spark, tmp_path):
    save(spark, tmp_path, "order_log", ["order_id", "event_type", "tx_id", "epoch_s", "seq"], [
        (1, "create", "", 100, 1), (1, "pay", "a", 200, 2), (1, "pay", "a", 200, 2), (1, "pay", "a", 210, 3),
        (2, "create", None, 100, 4), (2, "pay", "b", 1000, 5), (3, "create", "", 100, 6)])
    save(spark, tmp_path, "receipt_log", ["tx_id", "pay_channel", "epoch_s", "seq"],
         [("a", "card", 205, 1), ("c", "card", 300, 2), ("", "card", 301, 3)])
    out = jobs.run(spark, "tx_settlement", str(tmp_path), f"{tmp_path}/tx")
    assert {(r.tx_id, r.payments, r.receipts, r.matched) for r in out["result"].collect()} == {
        ("a", 2, 1, 1), ("b", 1, 0, 0), ("c", 0, 1, 0)}
    assert {r.tx_id for r in out["unmatched_payments"].collect()} == {"a", "b"}
    assert [r.tx_id for r in out["unmatched_receipts"].collect()] == ["c"]
    out = jobs.run(spark, "order_to_cash", str(tmp_path), f"{tmp_path}/cash")
    assert {r.order_id: (r.transactions, r.received, r.settled) for r in out["result"].collect()} == {
        1: (1, 1, True), 2: (1, 0, False), 3: (0, 0, False)}
    assert {r.order_id for r in out["exceptions"].collect()} == {2, 3}
    assert [r.order_id for r in out["unsettled"].collect()] == [2]


def test_visits_and_funnel(spark, tmp_path):
    save(spark, tmp_path, "behavior_log", ["user_id", "item_id", "category_id", "behavior", "epoch_s", "seq"], [
        (1, 7, 0, "buy", 50, 1), (1, 7, 0, "pv", 100, 2), (1, 7, 0, "cart", 1899, 3), (1, 8, 0, None, 3699, 4),
        (2, 7, 0, "pv", 100, 5), (2, 7, 0, "buy", 100, 6), (2, 7, 0, "buy", 100, 6), (3, 9, 0, "PV", 100, 7)])
    visits = journeys.visit_sessions(spark, str(tmp_path)).collect()
    assert sorted((r.user_id, r.events, r.page_views, r.items, r.purchases) for r in visits) == [
        (1, 1, 0, 0, 0), (1, 3, 1, 1, 1), (2, 2, 1, 1, 1), (3, 1, 0, 0, 0)]
    assert [tuple(r) for r in journeys.purchase_funnel(spark, str(tmp_path)).collect()] == [(7, 2, 1, 1, 0.5)]


def test_install_goes_to_the_last_click_before_it(spark, tmp_path):
    save(spark, tmp_path, "app_marketing", ["user_id", "behavior", "channel", "epoch_ms", "seq"], [
        (-1, "CLICK", "a", 10, 1), (-1, "CLICK", None, 20, 2), (-1, "INSTALL", "b", 20, 3), (-1, "CLICK", "c", 20, 4),
        (5, "Click", "a", 1, 5), (5, "INSTALL", "a", 9, 6)])
    rows = {r.seq: (r.click_seq, r.click_channel) for r in journeys.install_attribution(spark, str(tmp_path)).collect()}
    assert rows == {3: (2, None), 6: (None, None)}


def test_busy_transaction_and_trailing_return(spark, tmp_path):
    ids = spark.range(80_000)
    ids.selectExpr("id order_id", "'pay' event_type", "'x' tx_id", "1770000000 + id % 3 epoch_s", "id seq").write.parquet(f"{tmp_path}/order_log.parquet")
    ids.selectExpr("'x' tx_id", "'card' pay_channel", "1770000001L + id % 3 epoch_s", "id seq").write.parquet(f"{tmp_path}/receipt_log.parquet")
    row = payments.receipt_lag_by_channel(spark, str(tmp_path)).first()
    assert (row.pairs, row.min_lag, row.max_lag, row.avg_lag) == (6_400_000_000, -1, 3, 1.0)
    urls = spark.createDataFrame([("/a.css",), ("/a.css\r",), ("/a.css\n",)], "url string")
    assert urls.where(not_static_asset()).count() == 2


def test_visits_run_on_through_many_half_hours(spark, tmp_path):
    """A visit goes on while pauses stay under 1,800 s, wherever a half hour ends."""
    times = [1799, 1800, 3599, 5398, 7198, 7198, 9000]
    save(spark, tmp_path, "behavior_log", ["user_id", "item_id", "category_id", "behavior", "epoch_s", "seq"],
         [(1, n, 0, "pv", t, n) for n, t in enumerate(times)] * 2)
    out = journeys.visit_sessions(spark, str(tmp_path))
    assert sorted((r.visit_start.timestamp(), r.visit_end.timestamp(), r.events, r.items) for r in out.collect()) == [
        (1799, 5398, 4, 4), (7198, 7198, 2, 2), (9000, 9000, 1, 1)]
