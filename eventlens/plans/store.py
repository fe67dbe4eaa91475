"""The event store: every raw log as a typed table of distinct events."""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from eventlens.functions.time import event_time_seconds
from eventlens.operators.dedupe import one_per_key
from eventlens.operators.sequence import prior_max
from eventlens.plans.feed import TOPIC_KEY
from eventlens.plans.ingest import typed_behavior, typed_orders
from eventlens.sources import versions
from eventlens.sources.feed import decode_behavior
from eventlens.sources.tables import read_table
from eventlens.sources.weblog import parsed_requests, rejected_lines

#: Parts of a table that are read one by one before a load puts them together.
MOST_PARTS = 16


@dataclass(frozen=True)
class Log:
    """One raw log: its rows, its distinct events with their time ``ts``, and what does not parse."""

    keys: list[str]
    raw: DataFrame
    events: DataFrame
    rejects: DataFrame | None = None


def logs(spark: SparkSession, data_dir: str) -> dict[str, Log]:
    """All raw logs by table name."""

    def raw(name: str) -> DataFrame:
        return read_table(spark, data_dir, name)

    def timed(name: str, time: Column) -> DataFrame:
        rows = raw(name)
        return rows.select(*[c for c in rows.columns if not c.startswith("epoch_")], time.alias("ts"))

    found = {
        "behavior_log": typed_behavior(raw("behavior_log")),
        "ad_click_log": timed("ad_click_log", event_time_seconds("epoch_s")),
        "app_marketing": timed("app_marketing", F.timestamp_millis("epoch_ms")),
        "login_log": timed("login_log", event_time_seconds("epoch_s")),
        "order_log": typed_orders(raw("order_log")),
        "receipt_log": timed("receipt_log", event_time_seconds("epoch_s")),
    }
    made = {name: Log(["seq"], raw(name), one_per_key(rows)) for name, rows in found.items()}
    lines = raw("weblog_lines")
    made["weblog_lines"] = Log(
        ["seq"], lines, one_per_key(parsed_requests(lines)), one_per_key(rejected_lines(lines))
    )
    records = raw("feed_records")
    decoded = one_per_key(records, TOPIC_KEY).withColumn("_event", decode_behavior(F.col("payload")))
    made["feed_records"] = Log(
        TOPIC_KEY, records,
        decoded.where("_event is not null").select(
            *TOPIC_KEY, "broker_ts", "_event.user_id", "_event.item_id", "_event.category_id", "_event.behavior",
            event_time_seconds("_event.epoch_s").alias("ts"),
        ),
        decoded.where("_event is null").select(*records.columns),
    )
    return made


def event_store_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a load makes of each raw log: its rows, repeats, rejects and events, and their time span.

    One row per log, also for an empty one, with
    ``raw_rows = repeats + rejected + events``.
    """
    none, one = F.lit(0).cast("long"), F.count(F.lit(1))
    parts = []
    for name, log in logs(spark, data_dir).items():
        counted = [(log.raw, one, none, none, None), (log.events, none, none, one, F.col("ts"))]
        if log.rejects is not None:
            counted.append((log.rejects, none, one, none, None))
        for rows, total, rejected, events, time in counted:
            time = F.lit(None).cast("timestamp") if time is None else time
            parts.append(rows.agg(
                F.lit(name).alias("source"), total.alias("raw_rows"), rejected.alias("rejected"),
                events.alias("events"), F.min(time).alias("first_time"), F.max(time).alias("last_time"),
            ))
    rows = reduce(DataFrame.unionByName, parts).groupBy("source").agg(
        *[F.sum(name).alias(name) for name in ("raw_rows", "rejected", "events")],
        F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"),
    )
    repeats = F.col("raw_rows") - F.col("rejected") - F.col("events")
    return rows.select("source", "raw_rows", repeats.alias("repeats"), "rejected", "events", "first_time", "last_time")


def load(spark: SparkSession, data_dir: str, out: str) -> DataFrame:
    """Add the events of all logs that ``out`` doesn't have yet, and return the account of the input.

    Each table and each quarantine gets one new part.  The parts of a run become
    valid together, when the pointer file names them, so a failed run leaves
    the store as it was and can be repeated.
    """
    state = versions.current(spark, out) or {"tables": {}}
    run, tables = uuid.uuid4().hex, dict(state["tables"])
    for name, log in logs(spark, data_dir).items():
        for table, rows in ((name, log.events), (f"{name}_rejects", log.rejects)):
            if rows is None:
                continue
            known = tables.get(table, {"parts": []})
            part = f"{run}/{table}"
            if known["parts"]:
                stored = read(spark, out, table)
                rows = rows.join(stored.select(*log.keys), log.keys, "left_anti").select(*stored.columns)
                if len(known["parts"]) >= MOST_PARTS:
                    known, rows = {"parts": []}, stored.unionByName(rows)
            rows.write.parquet(f"{out}/{part}")
            tables[table] = {"parts": [*known["parts"], part], "schema": rows.schema.json()}
    versions.replace(spark, out, {"tables": tables})
    return event_store_load(spark, data_dir)


def read(spark: SparkSession, out: str, table: str) -> DataFrame:
    """A table of the store, or the quarantine ``<table>_rejects``."""
    stored = versions.current(spark, out)["tables"][table]
    schema = StructType.fromJson(json.loads(stored["schema"]))
    return spark.read.schema(schema).parquet(*(f"{out}/{part}" for part in stored["parts"]))


def watermark_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each log's events arrive behind newer ones, and the delay that keeps 99 %, 99.9 % or all.

    An event's lag is the largest event time among earlier arrivals minus its
    own.  The lags are counted before they are ranked, so a log sends one row
    per different lag to the ranking.
    """
    parts = []
    for name, log in logs(spark, data_dir).items():
        if name == "feed_records":
            continue
        timed = log.events.select("seq", F.unix_millis("ts").alias("_ms"))
        lag = F.greatest(F.coalesce(F.col("prior_max") - F.col("_ms"), F.lit(0)), F.lit(0))
        lags = prior_max(timed, "seq", "_ms").groupBy(lag.alias("lag")).agg(F.count(F.lit(1)).alias("n"))
        parts.append(lags.select(F.lit(name).alias("source"), "lag", "n"))
    source = Window.partitionBy("source")
    so_far = F.sum("n").over(source.orderBy("lag"))
    ranked = reduce(DataFrame.unionByName, parts).select(
        "source", "lag", "n", so_far.alias("so_far"), F.sum("n").over(source).alias("events")
    )

    def delay(kept: int) -> Column:
        return F.min(F.when(F.col("so_far") * 1000 >= F.col("events") * kept, F.col("lag")))

    return ranked.groupBy("source").agg(
        F.max("events").alias("events"),
        F.coalesce(F.sum(F.when(F.col("lag") > 0, F.col("n"))), F.lit(0)).alias("behind"),
        delay(990).alias("delay_99_ms"), delay(999).alias("delay_999_ms"), F.max("lag").alias("delay_all_ms"),
    )
