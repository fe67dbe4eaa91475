"""The shop's hourly figures from all its logs."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.functions.predicates import is_exactly
from eventlens.operators.dedupe import one_per_key
from eventlens.plans.ads import ranked_clicks
from eventlens.plans.logins import login_fail_pairs
from eventlens.plans.orders import order_pay_timeout
from eventlens.plans.traffic import page_views, unique_visitors
from eventlens.plans.weblog import page_requests, weblog_parse
from eventlens.sources.tables import read_marketing

FIGURES = (
    "page_views", "visitors", "page_requests", "ad_clicks", "blocked_clicks",
    "promotions", "login_warnings", "orders_created", "orders_paid",
)


def hour_of(seconds: Column) -> Column:
    return F.timestamp_seconds(F.floor(seconds / 3600) * 3600)


def site_hourly_report(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """One row per UTC hour with any activity: ``hour`` and the figures, 0 where there is none.

    Every log is counted per hour on its own, so only a row per hour and task
    leaves it, and the counts are then added up.
    """

    def counted(rows: DataFrame, hour: Column, **figures: Column) -> DataFrame:
        return rows.groupBy(hour.alias("hour")).agg(*[figures[name].alias(name) for name in figures])

    one, start = F.count(F.lit(1)), F.col("window_end") - F.expr("interval 1 hour")
    promotions = one_per_key(
        read_marketing(spark, data_dir).where(~is_exactly("behavior", "UNINSTALL")).select("seq", "epoch_ms")
    )
    requests = page_requests(weblog_parse(spark, data_dir))
    clicks, orders = ranked_clicks(spark, data_dir), order_pay_timeout(spark, data_dir)
    parts = [
        page_views(spark, data_dir).select(start.alias("hour"), F.col("cnt").alias("page_views")),
        unique_visitors(spark, data_dir).select(start.alias("hour"), F.col("cnt").alias("visitors")),
        counted(requests, hour_of(F.unix_seconds("ts")), page_requests=one),
        counted(
            clicks, hour_of(F.col("epoch_s")),
            ad_clicks=F.count_if(F.col("pos") <= cap), blocked_clicks=F.count_if(F.col("pos") > cap),
        ),
        counted(promotions, hour_of(F.floor(F.col("epoch_ms") / 1000)), promotions=one),
        counted(login_fail_pairs(spark, data_dir), hour_of(F.col("last_fail_time")), login_warnings=one),
        counted(orders.where("create_time is not null"), hour_of(F.unix_seconds("create_time")), orders_created=one),
        counted(orders.where("pay_time is not null"), hour_of(F.unix_seconds("pay_time")), orders_paid=one),
    ]
    rows = reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)
    return rows.groupBy("hour").agg(
        *[F.coalesce(F.sum(name), F.lit(0)).cast("long").alias(name) for name in FIGURES]
    )
