"""The behaviour message topic: publishing, ingesting and the quarantine."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventlens.operators.dedupe import one_per_key
from eventlens.sources import versions
from eventlens.sources.feed import encode_behavior, malformed_records, parsed_events
from eventlens.sources.tables import read_behavior, read_feed_records

TOPIC_KEY = ["topic", "partition_no", "msg_offset"]


def feed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """One unkeyed CSV message per behaviour event: ``seq, payload``.

    ``sources.topic.write_topic`` publishes the same lines as message values.
    """
    events = one_per_key(read_behavior(spark, data_dir))
    return events.select("seq", encode_behavior(events).alias("payload"))


def feed_records_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Topic records with redeliveries of the same position collapsed."""
    return one_per_key(read_feed_records(spark, data_dir), TOPIC_KEY)


def feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed behaviour events from the topic dump, malformed payloads set aside."""
    return parsed_events(feed_records_once(spark, data_dir))


def feed_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quarantine of payloads that do not parse: ``partition_no, msg_offset, payload``."""
    return malformed_records(feed_records_once(spark, data_dir))


def publish_new(
    spark: SparkSession, data_dir: str, out: str, send: Callable[[DataFrame], None] | None = None
) -> DataFrame:
    """Publish the events that arrived since the last run, and return their messages.

    The messages of each run are stored below ``out`` first, and ``send`` takes
    them from there to the topic.  The largest arrival number is recorded
    after that, so a run that fails is repeated with the same events and a
    complete one is not.
    """
    state = versions.current(spark, out) or {"published": None, "parts": []}
    messages = feed_publish(spark, data_dir)
    if state["published"] is not None:
        messages = messages.where(F.col("seq") > state["published"])
    part = f"{out}/{uuid.uuid4().hex}"
    messages.write.parquet(part)
    messages = spark.read.schema(messages.schema).parquet(part)
    last = messages.agg(F.max("seq")).first()[0]
    if last is not None:
        if send:
            send(messages)
        versions.replace(spark, out, {"published": last, "parts": [*state["parts"], part]})
    return messages


def ingest_new(spark: SparkSession, data_dir: str, out: str) -> dict[str, DataFrame]:
    """Take up the topic records after the stored offsets; return all events and rejects so far.

    Each partition's offset is stored in the same file that names the parts
    written, so both change together: a run stopped half way leaves neither,
    and the next one starts where the last complete one ended.
    """
    state = versions.current(spark, out) or {"offsets": [], "parts": []}
    records = read_feed_records(spark, data_dir)
    for topic, partition, offset in state["offsets"]:
        here = (F.col("topic") == topic) & (F.col("partition_no") == partition)
        records = records.where(~here | (F.col("msg_offset") > offset))
    reached = records.groupBy("topic", "partition_no").agg(F.max("msg_offset")).collect()
    once = one_per_key(records, TOPIC_KEY)
    outputs = {"events": parsed_events(once), "rejects": malformed_records(once)}
    if reached:
        part = f"{out}/{uuid.uuid4().hex}"
        for name, rows in outputs.items():
            rows.write.parquet(f"{part}/{name}")
        offsets = {(topic, partition): offset for topic, partition, offset in [*state["offsets"], *reached]}
        state = {"offsets": [[*place, offset] for place, offset in offsets.items()], "parts": [*state["parts"], part]}
        versions.replace(spark, out, state)
    return {
        name: spark.read.schema(rows.schema).parquet(*(f"{part}/{name}" for part in state["parts"]))
        if state["parts"] else rows
        for name, rows in outputs.items()
    }
