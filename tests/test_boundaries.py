"""Edge cases of each job on tiny tables whose rows are made up for the test."""

import datetime as dt

import pytest

from eventlens import schemas
from eventlens.plans import ads, logins, orders, payments
from eventlens.sources.tables import table_path

T0 = 1_770_000_000  # an arbitrary epoch second, 2026-02-02 02:40:00 UTC


@pytest.fixture
def write(spark, tmp_path):
    def _write(name, rows):
        spark.createDataFrame(rows, schemas.TABLES[name]).write.parquet(
            table_path(str(tmp_path), name)
        )
        return str(tmp_path)

    return _write


def logins_rows(events):
    return [(7, "192.0.2.1", state, t, seq) for seq, (state, t) in enumerate(events, 1)]


def test_login_pairs_gap_and_reset(spark, write):
    data = write(
        "login_log",
        logins_rows(
            [("fail", T0), ("fail", T0 + 2), ("fail", T0 + 5), ("success", T0 + 6), ("fail", T0 + 6)]
            + [("fail", T0 + 7), ("FAIL", T0 + 8), ("fail", T0 + 8)]
        ),
    )
    rows = {(r.first_fail_time - T0, r.last_fail_time - T0) for r in logins.login_fail_pairs(spark, data).collect()}
    assert rows == {(0, 2), (6, 7)}


def test_login_runs_span_and_overlap(spark, write):
    quick = [("fail", T0), ("fail", T0 + 1), ("fail", T0 + 2), ("fail", T0 + 2)]
    slow = [("success", T0 + 100), ("fail", T0 + 100), ("fail", T0 + 101), ("fail", T0 + 103)]
    data = write("login_log", logins_rows(quick + slow))
    rows = logins.login_fail_runs(spark, data).collect()
    assert sorted((r.first_fail_time - T0, r.last_fail_time - T0) for r in rows) == [(0, 2), (1, 2)]
    assert {r.warning_msg for r in rows} == {"login fail for 3 times in 3s", "login fail for 3 times in 2s"}


def test_click_cap_boundary_and_daily_reset(spark, write):
    day_start = 1_770_048_000  # 2026-02-02 16:00:00 UTC, midnight at UTC+8
    rows = [(1, 90000, "p", "c", day_start - 200 + i, i) for i in range(101)]
    rows += [(1, 90000, "p", "c", day_start + i, 1000 + i) for i in range(3)]
    data = write("ad_click_log", rows)
    passed = {r.seq for r in ads.click_cap(spark, data).collect()}
    assert 99 in passed and 100 not in passed and {1000, 1001, 1002} <= passed
    warnings = ads.blacklist_warnings(spark, data).collect()
    assert [r.seq for r in warnings] == [100]
    assert warnings[0].warning_msg == "click over 100times."
    daily = ads.blacklist_daily(spark, data).collect()
    assert [(r.clicks, r.blocked) for r in daily] == [(101, 1)]
    assert daily[0].local_day == dt.date(2026, 2, 2)


def order_rows(events):
    return [(oid, kind, tx, t, seq) for seq, (oid, kind, tx, t) in enumerate(events, 1)]


def test_order_states_at_the_limit(spark, write):
    data = write(
        "order_log",
        order_rows(
            [
                (1, "create", "", T0), (1, "pay", "a", T0 + 899),
                (2, "create", "", T0), (2, "pay", "b", T0 + 900),
                (3, "pay", "c", T0), (3, "create", "", T0 + 10),
                (4, "pay", "d", T0),
                (5, "create", None, T0), (5, "cancel", "", T0 + 1),
            ]
        ),
    )
    states = {r.order_id: r.result_state for r in orders.order_pay_timeout(spark, data).collect()}
    assert states == {
        1: "payed successfully",
        2: "payed but already timeout",
        3: "payed successfully",
        4: "payed but not found created log",
        5: "timeout",
    }
    pattern = {r.order_id: r.result_state for r in orders.order_pay_pattern(spark, data).collect()}
    assert pattern == {
        1: "payed",
        2: f"timeout {(T0 + 900) * 1000}",
        3: f"timeout {(T0 + 910) * 1000}",
        5: f"timeout {(T0 + 900) * 1000}",
    }


def test_interval_join_and_reconcile_edges(spark, tmp_path, write):
    write(
        "order_log",
        order_rows([(i, "pay", f"tx{i}", T0 + 100 * i) for i in range(1, 7)] + [(9, "pay", "", T0)]),
    )
    offsets = {1: -3, 2: 5, 3: -4, 4: 6, 5: -5, 6: 0}
    receipts = [(f"tx{i}", "card", T0 + 100 * i + d, 10 + i) for i, d in offsets.items()]
    data = write("receipt_log", receipts + [("nope", None, T0, 99)])
    joined = {r.order_id for r in payments.tx_match_join(spark, data).collect()}
    assert joined == {1, 2, 6}
    result = payments.tx_reconcile(spark, data).collect()
    matched = {r.order_id for r in result if r.status == "matched"}
    assert matched == {1, 2, 3, 5, 6}
    lone_pays = {r.order_id for r in result if r.status == "unmatched_pay"}
    lone_receipts = {r.tx_id for r in result if r.status == "unmatched_receipt"}
    assert lone_pays == {4} and lone_receipts == {"tx4", "nope"}


def test_lifetime_cap_does_not_reset_at_midnight(spark, tmp_path):
    import os

    from eventlens import schemas
    from eventlens.plans import ads

    # Made-up clicks: 3 before and 3 after the UTC+8 midnight (16:00 UTC).
    day_end = 1_770_048_000
    rows = [(1, 90000, "P", "C", day_end - 10 + i, i) for i in range(3)]
    rows += [(1, 90000, "P", "C", day_end + 10 + i, 10 + i) for i in range(3)]
    folder = str(tmp_path)
    spark.createDataFrame(rows, schemas.AD_CLICKS).write.parquet(os.path.join(folder, "ad_click_log.parquet"))
    assert ads.click_cap(spark, folder, cap=2).count() == 4
    assert ads.click_cap(spark, folder, cap=2, reset=None).count() == 2
