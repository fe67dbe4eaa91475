"""Jobs that follow a customer, an order or a transaction across several logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventlens.functions.predicates import has_tx_id, is_exactly
from eventlens.functions.time import duration_seconds, event_time_seconds
from eventlens.operators.dedupe import one_per_key
from eventlens.operators.sequence import position_in_group, previous_match, previous_rows, time_bucket
from eventlens.plans.ads import ranked_clicks
from eventlens.plans.logins import login_fail_pairs
from eventlens.plans.orders import order_pay_timeout
from eventlens.sources.tables import read_behavior, read_logins, read_marketing, read_orders, read_receipts


def purchase_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item: distinct viewers, and how many of them then carted and bought it.

    Only what follows a user's first view counts.  Copies of an event change
    neither the first view nor the last purchase, so none are collapsed.
    """
    events = read_behavior(spark, data_dir).where(F.col("behavior").isin("pv", "cart", "buy"))

    def time_of(pick, behavior: str):
        return pick(F.when(F.col("behavior") == behavior, F.col("epoch_s")))

    pairs = events.groupBy("item_id", "user_id").agg(
        time_of(F.min, "pv").alias("viewed"),
        time_of(F.max, "cart").alias("carted"),
        time_of(F.max, "buy").alias("bought"),
    ).where("viewed is not null")
    return pairs.groupBy("item_id").agg(
        F.count("*").alias("viewers"),
        F.count_if(F.col("carted") >= F.col("viewed")).alias("carted"),
        F.count_if(F.col("bought") >= F.col("viewed")).alias("bought"),
    ).withColumn("conversion", F.col("bought") / F.col("viewers"))


def install_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Credit each app install to the user's last click before it, by time and arrival."""
    events = one_per_key(
        read_marketing(spark, data_dir)
        .where(F.col("behavior").isin("CLICK", "INSTALL"))
        .select("seq", "user_id", "behavior", "channel", "epoch_ms")
    ).withColumn("click_seq", F.col("seq")).withColumn("click_ms", F.col("epoch_ms"))
    credited = previous_match(
        events, ["user_id"], ["epoch_ms", "seq"], 3_600_000, F.col("behavior") == "CLICK",
        ["click_seq", "click_ms", "channel"], "click",
    )
    return credited.where("behavior = 'INSTALL'").select(
        "seq", "user_id",
        F.timestamp_millis("epoch_ms").alias("install_time"),
        F.col("channel").alias("install_channel"),
        F.col("click.click_seq").alias("click_seq"),
        F.timestamp_millis("click.click_ms").alias("click_time"),
        F.col("click.channel").alias("click_channel"),
    )


def tx_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Settle payments against receipts on the transaction id alone, one to one."""
    def side(events: DataFrame, name: str, time: str) -> DataFrame:
        one = one_per_key(events.where(has_tx_id()).select("seq", "tx_id", "epoch_s"))
        return one.groupBy("tx_id").agg(F.count("*").alias(name), F.min("epoch_s").alias(time))

    both = side(read_orders(spark, data_dir), "payments", "_paid").join(
        side(read_receipts(spark, data_dir), "receipts", "_received"), "tx_id", "full_outer"
    ).na.fill(0, ["payments", "receipts"])
    matched = F.least("payments", "receipts")
    return both.select(
        "tx_id", "payments", "receipts", matched.alias("matched"),
        (F.col("payments") - matched).alias("unmatched_pays"),
        (F.col("receipts") - matched).alias("unmatched_receipts"),
        event_time_seconds("_paid").alias("first_pay_time"),
        event_time_seconds("_received").alias("first_receipt_time"),
    )


def order_to_cash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each order's payment state, and whether all its transactions were received."""
    transactions = read_orders(spark, data_dir).where(has_tx_id()).select("order_id", "tx_id").distinct()
    received = read_receipts(spark, data_dir).where(has_tx_id()).groupBy("tx_id").agg(
        F.min("epoch_s").alias("received_s")
    )
    cash = transactions.join(received, "tx_id", "left").groupBy("order_id").agg(
        F.count("*").alias("transactions"), F.count("received_s").alias("received"),
        F.min("received_s").alias("_received"),
    )
    orders = order_pay_timeout(spark, data_dir).join(cash, "order_id", "left")
    return orders.na.fill(0, ["transactions", "received"]).select(
        "order_id", "result_state", "create_time", "pay_time", "transactions", "received",
        event_time_seconds("_received").alias("receipt_time"),
        ((F.col("transactions") >= 1) & (F.col("received") == F.col("transactions"))).alias("settled"),
    )


def suspicious_users(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """Users with blocked ad clicks or login warnings, and their views and purchases."""
    clicks = ranked_clicks(spark, data_dir).where(F.col("pos") > cap).groupBy("user_id", "ad_id").agg(
        F.count("*").alias("clicks"), F.min("epoch_s").alias("first"), F.max("epoch_s").alias("last")
    ).select("user_id", "clicks", F.lit(1).alias("ads"), F.lit(0).alias("warnings"), "first", "last")
    logins = login_fail_pairs(spark, data_dir).select(
        "user_id", F.lit(0).alias("clicks"), F.lit(0).alias("ads"), F.lit(1).alias("warnings"),
        F.col("last_fail_time").alias("first"), F.col("last_fail_time").alias("last"),
    )
    users = clicks.unionByName(logins).groupBy("user_id").agg(
        F.sum("clicks").alias("blocked_clicks"), F.sum("ads").alias("blocked_ads"),
        F.sum("warnings").alias("login_warnings"),
        event_time_seconds(F.min("first")).alias("first_time"),
        event_time_seconds(F.max("last")).alias("last_time"),
    )
    events = one_per_key(
        read_behavior(spark, data_dir).where(F.col("behavior").isin("pv", "buy")).select("seq", "user_id", "behavior")
    )
    added = events.groupBy("user_id").agg(
        F.count_if(F.col("behavior") == "pv").alias("page_views"),
        F.count_if(F.col("behavior") == "buy").alias("purchases"),
    )
    return users.join(added, "user_id", "left").na.fill(0, ["page_views", "purchases"])


def visits(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """Behaviour events with ``visit``, the arrival number of the first event of their visit.

    A pause of ``gap_seconds`` starts a new visit.  Time is cut into slots of
    that length.  Events of a user in one slot always share a visit, so the
    first and last event of each slot decide where visits start, and the events
    themselves are moved once.
    """
    events = (
        read_behavior(spark, data_dir)
        .select("seq", "user_id", "item_id", "behavior", "epoch_s", time_bucket("epoch_s", gap_seconds).alias("slot"))
        .repartition("user_id", "slot")
    )
    events = one_per_key(events)
    by_time = Window.partitionBy("user_id").orderBy("slot")
    slots = (
        events.groupBy("user_id", "slot")
        .agg(F.min(F.struct("epoch_s", "seq")).alias("_first"), F.max("epoch_s").alias("_last"))
        .withColumn("_before", F.lag("_last").over(by_time))
    )
    starts = F.coalesce(F.col("_first.epoch_s") - F.col("_before") >= gap_seconds, F.lit(True))
    started = slots.select("user_id", "slot", F.when(starts, F.col("_first.seq")).alias("_start"))
    found = started.select("user_id", "slot", F.last("_start", ignorenulls=True).over(by_time).alias("visit"))
    return events.join(found, ["user_id", "slot"])


def visit_sessions(spark: SparkSession, data_dir: str, gap_seconds: int = 1800) -> DataFrame:
    """One row per visit: its span, events, page views, items seen and purchases."""
    viewed = F.col("behavior").eqNullSafe("pv")
    return visits(spark, data_dir, gap_seconds).groupBy("user_id", "visit").agg(
        event_time_seconds(F.min("epoch_s")).alias("visit_start"),
        event_time_seconds(F.max("epoch_s")).alias("visit_end"),
        F.count("*").alias("events"),
        F.count_if(viewed).alias("page_views"),
        F.count_distinct(F.when(viewed, F.col("item_id"))).alias("items"),
        F.count_if(F.col("behavior").eqNullSafe("buy")).alias("purchases"),
    ).drop("visit")


def purchases_after(spark: SparkSession, data_dir: str, marks: DataFrame, fields: list[str]) -> DataFrame:
    """Each purchase with the user's last mark at or before it: ``user_id`` and the mark's ``fields``.

    ``marks`` has ``user_id, epoch_s, seq`` and ``fields``.  Purchases without
    an earlier mark are left out.
    """
    buys = one_per_key(
        read_behavior(spark, data_dir).where(is_exactly("behavior", "buy")).select("seq", "user_id", "epoch_s")
    )
    events = marks.select("user_id", "epoch_s", "seq", *fields, F.lit(0).alias("_buy")).unionByName(
        buys.withColumn("_buy", F.lit(1)), allowMissingColumns=True
    )
    found = previous_match(events, ["user_id"], ["epoch_s", "_buy", "seq"], 3600, F.col("_buy") == 0, fields, "_mark")
    return found.where("_buy = 1 and _mark is not null").select("user_id", "_mark.*")


def ad_performance(spark: SparkSession, data_dir: str, cap: int = 100) -> DataFrame:
    """Per ad: clicks within the fraud cap, people reached, and the purchases that followed.

    A purchase is credited to the user's last such click on any ad before it.
    """
    ranked = ranked_clicks(spark, data_dir).select("seq", "user_id", "ad_id", "epoch_s", "pos")
    passed = F.col("pos") <= cap
    clicks = ranked.groupBy("ad_id").agg(
        F.count_if(passed).alias("clicks"), F.count_if(~passed).alias("blocked_clicks"),
        F.count_distinct(F.when(passed, F.col("user_id"))).alias("clickers"),
    )
    marks = ranked.where(passed).withColumn("clicked_ad", F.col("ad_id"))
    bought = purchases_after(spark, data_dir, marks, ["clicked_ad"]).groupBy(F.col("clicked_ad").alias("ad_id")).agg(
        F.count(F.lit(1)).alias("purchases"), F.count_distinct("user_id").alias("buyers")
    )
    return clicks.join(bought, "ad_id", "left").na.fill(0, ["purchases", "buyers"]).withColumn(
        "conversion", F.coalesce(F.try_divide("buyers", "clickers"), F.lit(0.0))
    )


def account_takeovers(
    spark: SparkSession, data_dir: str, within: str = "2 seconds", bucket_seconds: int = 60
) -> DataFrame:
    """Logins that succeed right after a warning of repeated failures.

    ``fails`` counts the failures directly before, ``new_ip`` says whether the
    user never logged in from the address before, and ``purchases`` counts what
    was bought before the user's next login.
    """
    limit, order = duration_seconds(within), ["epoch_s", "seq"]
    logins = one_per_key(read_logins(spark, data_dir).select("seq", "user_id", "ip", "login_state", "epoch_s"))
    failed = is_exactly("login_state", "fail")
    placed = position_in_group(logins, ["user_id"], order, time_bucket("epoch_s", bucket_seconds))
    before = previous_rows(
        placed, ["user_id"], order, time_bucket("epoch_s", bucket_seconds), 2, ["login_state"]
    )
    broken = previous_match(before, ["user_id"], order, bucket_seconds, ~failed, ["pos"], "_other")
    after_warning = (
        is_exactly("login_state", "success") & (F.col("prev1.login_state") == "fail")
        & (F.col("prev2.login_state") == "fail") & (F.col("prev1.epoch_s") - F.col("prev2.epoch_s") <= limit)
    )
    taken = broken.where(after_warning).select(
        "seq", "user_id", "ip", "epoch_s",
        (F.col("pos") - 1 - F.coalesce(F.col("_other.pos"), F.lit(0))).alias("fails"),
    )
    known = logins.where(is_exactly("login_state", "success") & F.col("ip").isNotNull()).groupBy("user_id", "ip").agg(
        F.min(F.struct("epoch_s", "seq")).alias("_first")
    )
    bought = purchases_after(
        spark, data_dir, logins.withColumn("login_seq", F.col("seq")), ["login_seq"]
    ).groupBy(F.col("login_seq").alias("seq")).agg(F.count(F.lit(1)).alias("purchases"))
    return taken.join(known, ["user_id", "ip"], "left").join(bought, "seq", "left").select(
        "seq", "user_id", event_time_seconds("epoch_s").alias("login_time"), "ip", "fails",
        (F.col("_first.seq") == F.col("seq")).alias("new_ip"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
    )


def next_items(spark: SparkSession, data_dir: str, size: int = 5, gap_seconds: int = 1800) -> DataFrame:
    """For each item, the ``size`` items that most users view directly after it in the same visit."""
    order, bucket = ["epoch_s", "seq"], F.col("slot")
    views = visits(spark, data_dir, gap_seconds).where(is_exactly("behavior", "pv"))
    steps = previous_rows(views, ["user_id"], order, bucket, 1, ["item_id", "visit"], "from").where(
        (F.col("from1.visit") == F.col("visit")) & (F.col("from1.item_id") != F.col("item_id"))
    ).select(F.col("from1.item_id").alias("item_id"), F.col("item_id").alias("next_item_id"), "user_id").distinct()
    users = steps.groupBy("item_id", "next_item_id").agg(F.count(F.lit(1)).alias("users"))
    best = Window.partitionBy("item_id").orderBy(F.desc("users"), "next_item_id")
    return users.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= size).select(
        "item_id", F.col("rank").cast("long").alias("rank"), "next_item_id", "users"
    )
