"""Operators against brute-force versions on small random tables made up for the test."""

import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from eventlens.operators.sequence import next_match, position_in_group, previous_rows, prior_max
from eventlens.operators.windows import BLOCK, in_blocks, sliding_counts, tumbling_counts


def random_events(n, keys=3, span=200, seed=7):
    rng = random.Random(seed)
    rows = []
    for seq in range(n):
        rows.append(
            (
                rng.choice([None, "a", "b", "c"][: keys + 1]),
                rng.randrange(span),
                seq,
                rng.choice(["fail", "fail", "success", "pay", "create"]),
            )
        )
    return rows


@pytest.fixture(scope="module")
def events(spark):
    return spark.createDataFrame(random_events(400), "k string, t long, seq long, state string")


def brute_windows(rows, size, slide, key_index=0):
    out = {}
    for row in rows:
        t = row[1]
        first = t // slide + 1
        for e in range(first, first + size // slide):
            key = (row[key_index], e * slide)
            out[key] = out.get(key, 0) + 1
    return out


@pytest.mark.parametrize("strategy", ["explode", "panes", "delta", "hybrid"])
def test_sliding_counts_match_brute_force(spark, events, strategy):
    timed = events.withColumn("ts", F.timestamp_seconds("t"))
    got = sliding_counts(timed, ["k"], "ts", "30 seconds", "5 seconds", strategy=strategy)
    actual = {(r.k, int(r.window_end.timestamp())): r.cnt for r in got.collect()}
    assert actual == brute_windows(random_events(400), 30, 5)


def test_sliding_counts_without_keys(spark, events):
    timed = events.withColumn("ts", F.timestamp_seconds("t"))
    got = sliding_counts(timed, [], "ts", "20 seconds", "4 seconds", strategy="delta")
    expected = {}
    for (_, end), c in brute_windows(random_events(400), 20, 4).items():
        expected[end] = expected.get(end, 0) + c
    assert {int(r.window_end.timestamp()): r.cnt for r in got.collect()} == expected


def test_window_end_boundaries(spark):
    df = spark.createDataFrame([(0,), (3599,), (3600,)], "t long").withColumn(
        "ts", F.timestamp_seconds("t")
    )
    hourly = {int(r.window_end.timestamp()): r.cnt for r in tumbling_counts(df, [], "ts").collect()}
    assert hourly == {3600: 2, 7200: 1}
    sliding = sliding_counts(df, [], "ts", "1 hour", "30 minutes").collect()
    by_end = {int(r.window_end.timestamp()): r.cnt for r in sliding}
    assert by_end == {1800: 1, 3600: 2, 5400: 2, 7200: 1}


def frame(rows):
    return pd.DataFrame(rows, columns=["k", "t", "seq", "state"]).dropna(subset=["k"])


@pytest.mark.parametrize("width", [1, 7, 1000])
def test_position_in_group(spark, events, width):
    data = events.where(F.col("k").isNotNull())
    got = position_in_group(data, ["k"], ["t", "seq"], F.floor(F.col("t") / width))
    actual = {r.seq: r.pos for r in got.collect()}
    pdf = frame(random_events(400)).sort_values(["k", "t", "seq"])
    pdf["pos"] = pdf.groupby("k").cumcount() + 1
    assert actual == dict(zip(pdf.seq, pdf.pos))


@pytest.mark.parametrize("width", [1, 13, 1000])
def test_previous_rows(spark, events, width):
    data = events.where(F.col("k").isNotNull())
    got = previous_rows(data, ["k"], ["t", "seq"], F.floor(F.col("t") / width), 2, ["state"])
    actual = {
        r.seq: (r.prev1 and r.prev1.seq, r.prev2 and r.prev2.seq, r.prev1 and r.prev1.state)
        for r in got.collect()
    }
    pdf = frame(random_events(400)).sort_values(["k", "t", "seq"])
    g = pdf.groupby("k")
    pdf["p1"], pdf["p2"], pdf["s1"] = g.seq.shift(1), g.seq.shift(2), g.state.shift(1)
    expected = {
        row.seq: (
            None if pd.isna(row.p1) else int(row.p1),
            None if pd.isna(row.p2) else int(row.p2),
            None if pd.isna(row.s1) else row.s1,
        )
        for row in pdf.itertuples()
    }
    assert actual == expected


@pytest.mark.parametrize("width", [1, 11, 1000])
def test_next_match(spark, events, width):
    data = events.where(F.col("k").isNotNull())
    got = next_match(
        data, ["k"], ["t", "seq"], F.floor(F.col("t") / width), F.col("state") == "pay", []
    )
    actual = {r.seq: (r.next and r.next.seq) for r in got.collect()}
    pdf = frame(random_events(400)).sort_values(["k", "t", "seq"])
    expected = {}
    for _, group in pdf.groupby("k"):
        rows = list(group.itertuples())
        for i, row in enumerate(rows):
            later = [r.seq for r in rows[i + 1:] if r.state == "pay"]
            expected[row.seq] = later[0] if later else None
    assert actual == expected


@pytest.mark.parametrize("width", [1, 16, 1 << 20])
def test_prior_max(spark, events, width):
    got = prior_max(events, "seq", "t", width)
    actual = {r.seq: r.prior_max for r in got.collect()}
    best, expected = None, {}
    for k, t, seq, state in random_events(400):
        expected[seq] = best
        best = t if best is None else max(best, t)
    assert actual == expected


def test_hybrid_counts_mix_dense_and_sparse_keys(spark):
    # One key with an event every second (dense), a few keys seen once or
    # twice far apart (sparse), and a NULL key.
    rows = [("hot", t) for t in range(0, 400)]
    rows += [(f"tail{i}", 37 * i) for i in range(10)] + [("tail3", 390), (None, 5), (None, 200)]
    df = spark.createDataFrame(rows, "k string, t long").withColumn("ts", F.timestamp_seconds("t"))
    hybrid = sliding_counts(df, ["k"], "ts", "60 seconds", "2 seconds", strategy="hybrid")
    explode = sliding_counts(df, ["k"], "ts", "60 seconds", "2 seconds", strategy="explode")
    assert hybrid.count() == explode.count()
    assert hybrid.exceptAll(explode).count() == 0


def test_top_n_moves_no_intervals_of_keys_that_cannot_be_ranked(spark):
    """Keys are chosen where the rows lie, however large the tables are thought to be."""
    from eventlens.operators.windows import top_spans

    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        spans = spark.range(1000).selectExpr("id % 50 AS k", "id AS _lo", "id + 11 AS _hi", "1L AS _c")
        text = spark._jvm.PythonSQLUtils.explainString(top_spans(spans, "k", 2, 12)._jdf.queryExecution(), "formatted")
    finally:
        spark.conf.set(limit, before)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text


def test_long_histories_of_one_key_spread_over_blocks(spark):
    """A single key's windows are counted in several blocks, with the counts of the plain plan."""
    events = spark.range(0, 400).select(F.timestamp_seconds(F.col("id") * 7 % 900 * 3).alias("ts"))
    by_block, plain = (
        {(r.window_end, r.cnt) for r in sliding_counts(events, [], "ts", "100 seconds", "1 second", strategy=s).collect()}
        for s in ("delta", "explode")
    )
    assert by_block == plain
    spans = spark.createDataFrame([(n, n + 99, 1) for n in range(-50, 3000, 50)], "_lo long, _hi long, _c long")
    cut = in_blocks(spans, 100)
    assert cut.select(BLOCK).distinct().count() > 3
    assert cut.agg(F.sum(F.expr("_hi - _lo + 1"))).first()[0] == 100 * spans.count()
