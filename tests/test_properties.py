"""Ordered per-key jobs against short row-at-a-time models, on generated events.

Hypothesis draws small event sets (a few keys, close times, repeated
copies, dirty states) and each job's result must equal a plain Python loop
over the events sorted by (time, seq).  Tiny time buckets make the jobs
carry state across bucket boundaries, which is where the split plans differ
from a single window over the key.
"""

import itertools
import os

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from eventlens import schemas
from eventlens.plans import ads, logins, orders

T0 = 1_770_000_000
RUNS = itertools.count()
SETTINGS = settings(
    max_examples=10,
    deadline=None,
    suppress_health_check=[HealthCheck.function_scoped_fixture, HealthCheck.too_slow],
)


def write_table(spark, tmp_path, table, rows):
    folder = str(tmp_path / f"run{next(RUNS)}")
    spark.createDataFrame(rows, schemas.TABLES[table]).write.parquet(os.path.join(folder, f"{table}.parquet"))
    return folder


def with_copies(rows, copies):
    return rows + [rows[i % len(rows)] for i in copies] if rows else rows


login_events = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["fail", "fail", "success", "FAIL", None]), st.integers(0, 12)),
    min_size=1,
    max_size=25,
)


def login_rows(events, copies):
    rows = [(u, None, state, T0 + t, seq) for seq, (u, state, t) in enumerate(events)]
    return with_copies(rows, copies)


def by_user(rows):
    users = {}
    for row in sorted(set(rows), key=lambda r: (r[3], r[4])):
        users.setdefault(row[0], []).append(row)
    return users


@SETTINGS
@given(login_events, st.lists(st.integers(0, 30), max_size=4))
def test_login_pairs_match_the_model(spark, tmp_path, events, copies):
    rows = login_rows(events, copies)
    expected = set()
    for user, seq_rows in by_user(rows).items():
        for prev, cur in zip(seq_rows, seq_rows[1:]):
            if cur[2] == "fail" and prev[2] == "fail" and abs(cur[3] - prev[3]) <= 2:
                expected.add((user, prev[3], cur[3], "login fail 2 times in 2s", cur[4]))
    folder = write_table(spark, tmp_path, "login_log", rows)
    got = {tuple(r) for r in logins.login_fail_pairs(spark, folder, bucket_seconds=3).collect()}
    assert got == expected


@SETTINGS
@given(login_events, st.lists(st.integers(0, 30), max_size=4))
def test_login_runs_match_the_model(spark, tmp_path, events, copies):
    rows = login_rows(events, copies)
    expected = set()
    for user, seq_rows in by_user(rows).items():
        for a, b, c in zip(seq_rows, seq_rows[1:], seq_rows[2:]):
            span = c[3] - a[3]
            if all(r[2] == "fail" for r in (a, b, c)) and span < 3:
                expected.add((user, a[3], c[3], f"login fail for 3 times in {span + 1}s", a[4]))
    folder = write_table(spark, tmp_path, "login_log", rows)
    got = {tuple(r) for r in logins.login_fail_runs(spark, folder, bucket_seconds=2).collect()}
    assert got == expected


order_events = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["create", "pay", "cancel", "pay"]), st.integers(0, 2000)),
    min_size=1,
    max_size=20,
)


@SETTINGS
@given(order_events, st.lists(st.integers(0, 30), max_size=3))
def test_order_pattern_matches_the_model(spark, tmp_path, events, copies):
    rows = [(o, kind, "t" if kind == "pay" else "", T0 + t, seq) for seq, (o, kind, t) in enumerate(events)]
    rows = with_copies(rows, copies)
    expected = set()
    per_order = {}
    for row in sorted(set(rows), key=lambda r: (r[3], r[4])):
        per_order.setdefault(row[0], []).append(row)
    for order_id, seq_rows in per_order.items():
        for i, row in enumerate(seq_rows):
            if row[1] != "create":
                continue
            pay = next((r for r in seq_rows[i + 1:] if r[1] == "pay"), None)
            if pay is not None and pay[3] - row[3] < 900:
                state = "payed"
            else:
                state = f"timeout {(row[3] + 900) * 1000}"
            expected.add((order_id, row[4], state))
    folder = write_table(spark, tmp_path, "order_log", rows)
    got = {tuple(r) for r in orders.order_pay_pattern(spark, folder, bucket_seconds=300).collect()}
    assert got == expected


click_events = st.lists(
    st.tuples(st.integers(1, 2), st.integers(90000, 90001), st.integers(-30, 30)),
    min_size=1,
    max_size=30,
)


@SETTINGS
@given(click_events, st.lists(st.integers(0, 40), max_size=4))
def test_click_cap_matches_the_model(spark, tmp_path, events, copies):
    midnight = 1_770_048_000  # 00:00 at UTC+8
    rows = [(u, ad, "P", "C", midnight + t, seq) for seq, (u, ad, t) in enumerate(events)]
    rows = with_copies(rows, copies)
    cap, seen, expected = 3, {}, set()
    for row in sorted(set(rows), key=lambda r: (r[4], r[5])):
        day = (row[4] + 8 * 3600) // 86400
        key = (row[0], row[1], day)
        seen[key] = seen.get(key, 0) + 1
        if seen[key] <= cap:
            expected.add(row[5])
    folder = write_table(spark, tmp_path, "ad_click_log", rows)
    got = {r.seq for r in ads.click_cap(spark, folder, cap=cap).collect()}
    assert got == expected
