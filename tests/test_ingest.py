import os

from pyspark.sql import functions as F

from eventlens.plans import ingest, statement
from eventlens.sources.tables import read_behavior, read_orders, table_path
from tests.conftest import assert_same_rows, duck, scale_dir, spark_rows


def test_behavior_ingest_is_idempotent_and_grows(spark, tmp_path):
    source = scale_dir("odd")
    full = read_behavior(spark, source)
    half_dir = str(tmp_path / "half")
    full.where(F.col("seq") < 2_500_000).write.parquet(table_path(half_dir, "behavior_log"))
    target = str(tmp_path / "events")

    first = ingest.behavior_ingest(spark, half_dir, target).count()
    again = ingest.behavior_ingest(spark, half_dir, target).count()
    assert first == again == full.where(F.col("seq") < 2_500_000).select("seq").distinct().count()

    grown = ingest.behavior_ingest(spark, source, target)
    assert grown.count() == grown.select("seq").distinct().count() == full.select("seq").distinct().count()
    assert_same_rows(spark_rows(grown), duck(source, statement("behavior_ingest")))
    assert ingest.behavior_ingest(spark, source, target).count() == grown.count()


def test_order_ingest_matches_statement(spark, tmp_path):
    source = scale_dir("odd")
    merged = ingest.order_ingest(spark, source, str(tmp_path / "orders"))
    assert_same_rows(spark_rows(merged), duck(source, statement("order_ingest")))
    assert merged.where(F.col("tx_id") == "").count() == 0


def test_csv_round_trip_keeps_rows_and_line_order(spark, tmp_path):
    from pyspark.sql import Window
    from pyspark.sql import functions as F

    from eventlens.sources.files import read_events_csv, write_events_csv
    from eventlens.sources.tables import read_table
    from tests.conftest import scale_dir

    for kind in ("behavior_log", "order_log", "receipt_log", "login_log", "ad_click_log", "app_marketing"):
        table = read_table(spark, scale_dir("odd"), kind)
        out = str(tmp_path / kind)
        write_events_csv(table.orderBy("seq").coalesce(1), out, kind, with_seq=False)
        columns = [c for c in table.columns if c != "seq"]

        def blank_as_null(df):
            return df.select(
                "seq",
                *[
                    F.when(F.col(c).cast("string") != "", F.col(c)).alias(c)
                    if dict(df.dtypes)[c] == "string" else F.col(c)
                    for c in columns
                ],
            )

        table = blank_as_null(table)
        back = blank_as_null(read_events_csv(spark, out, kind))
        assert back.select(columns).exceptAll(table.select(columns)).count() == 0
        assert table.select(columns).exceptAll(back.select(columns)).count() == 0
        # Line order survives as arrival order: ranking both by seq gives the same rows.
        rank = F.row_number().over(Window.orderBy("seq"))
        a = table.orderBy("seq").withColumn("r", rank).select("r", *columns)
        b = back.withColumn("r", rank).select("r", *columns)
        assert a.exceptAll(b).count() == 0


def test_csv_modes_fail_drop_or_keep_bad_lines(spark, tmp_path):
    import pytest

    from eventlens.sources.files import CORRUPT, read_events_csv

    path = tmp_path / "logins.csv"
    # Made-up login lines; the second has a non-numeric time.
    path.write_text("1,10.0.0.1,fail,1770000000\n2,10.0.0.2,fail,soon\n")
    assert len(read_events_csv(spark, str(path), "login_log", "DROPMALFORMED").collect()) == 1
    kept = read_events_csv(spark, str(path), "login_log", "PERMISSIVE").collect()
    assert [r[CORRUPT] for r in kept if r[CORRUPT] is not None] == ["2,10.0.0.2,fail,soon"]
    with pytest.raises(Exception):
        read_events_csv(spark, str(path), "login_log").collect()
