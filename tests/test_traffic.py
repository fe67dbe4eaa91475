import pytest

from eventlens.plans import marketing, statement, traffic
from tests.conftest import assert_same_rows, duck, scale_dir, spark_rows

JOBS = {
    "page_views": traffic.page_views,
    "unique_visitors": traffic.unique_visitors,
    "user_slot_hash": traffic.user_slot_hash,
    "unique_visitors_bitmap": traffic.unique_visitors_bitmap,
    "running_unique_visitors": traffic.running_unique_visitors,
    "marketing_by_channel": marketing.marketing_by_channel,
    "marketing_total": marketing.marketing_total,
}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_statement(spark, name, scale):
    data_dir = scale_dir(scale)
    actual = spark_rows(JOBS[name](spark, data_dir))
    expected = duck(data_dir, statement(name))
    assert_same_rows(actual, expected)


def test_bitmap_never_exceeds_exact(spark):
    data_dir = scale_dir("sf0.01")
    small = traffic.unique_visitors_bitmap(spark, data_dir, bits=64).withColumnRenamed("cnt", "b")
    exact = traffic.unique_visitors(spark, data_dir).withColumnRenamed("cnt", "x")
    joined = small.join(exact, ["url", "window_end"]).collect()
    assert joined and all(r.b <= r.x and r.b <= 64 for r in joined)
    assert any(r.b < r.x for r in joined)


def test_running_visitors_maximum_is_bitmap_count(spark):
    from pyspark.sql import functions as F

    data_dir = scale_dir("sf0.001")
    running = traffic.running_unique_visitors(spark, data_dir, arrival_bucket=64)
    peak = running.groupBy("window_end").agg(F.max("cnt").alias("cnt"))
    bitmap = traffic.unique_visitors_bitmap(spark, data_dir).select("window_end", "cnt")
    assert sorted(peak.collect()) == sorted(bitmap.collect())
    expected = duck(data_dir, statement("running_unique_visitors"))
    assert_same_rows(spark_rows(running), expected)


def test_unique_visitors_approx_bounds(spark):
    data_dir = scale_dir("sf0.1")
    approx = traffic.unique_visitors_approx(spark, data_dir).withColumnRenamed("cnt", "a")
    exact = traffic.unique_visitors(spark, data_dir).withColumnRenamed("cnt", "x")
    rows = approx.join(exact, ["url", "window_end"], "full_outer").collect()
    assert rows
    for r in rows:
        assert r.a is not None and r.x is not None
        assert abs(r.a - r.x) <= max(1, 0.03 * r.x)


def test_salted_page_views_equal_the_plain_count(spark):
    from eventlens.plans import traffic
    from tests.conftest import scale_dir

    for scale in ("sf0.001", "odd"):
        plain = traffic.page_views(spark, scale_dir(scale))
        salted = traffic.page_views(spark, scale_dir(scale), salts=10)
        assert salted.columns == plain.columns
        assert sorted(salted.collect()) == sorted(plain.collect())


def test_bitmap_visitors_agree_across_methods(spark):
    from eventlens.plans import traffic
    from tests.conftest import scale_dir

    for scale in ("sf0.001", "odd"):
        pairs = traffic.unique_visitors_bitmap(spark, scale_dir(scale))
        bitmap = traffic.unique_visitors_bitmap(spark, scale_dir(scale), method="bitmap")
        assert sorted(pairs.collect()) == sorted(bitmap.collect())
