"""Message topics: reading behaviour records from Kafka and publishing CSV events.

The Kafka connector is a separate Spark package
(``org.apache.spark:spark-sql-kafka-0-10``); these functions need it on the
session's classpath.  Without it, the mapping helpers still work on any
DataFrame with Kafka's column layout, which is what the topic dump table
``feed_records`` holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from eventlens.sources.feed import encode_behavior


def topic_records(kafka: DataFrame) -> DataFrame:
    """Kafka source rows as topic records: ``topic, partition_no, msg_offset, broker_ts, payload``."""
    return kafka.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("broker_ts"),
        F.col("value").cast("string").alias("payload"),
    )


def read_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
) -> DataFrame:
    """A topic as a stream of records; progress is kept in the query's checkpoint.

    ``starting_offsets`` only applies to a query's first run: a restarted
    query resumes from the offsets stored in its checkpoint.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", int(max_offsets_per_trigger))
    return topic_records(reader.load())


def topic_messages(events: DataFrame) -> DataFrame:
    """One unkeyed message per behaviour event, its value the CSV line."""
    return events.select(encode_behavior(events).alias("value"))


def write_topic(events: DataFrame, servers: str, topic: str) -> None:
    """Publish a table of behaviour events, one message per event."""
    (
        topic_messages(events)
        .write.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .save()
    )


def publish_stream(
    events: DataFrame, servers: str, topic: str, checkpoint: str, trigger: dict | None = None
) -> StreamingQuery:
    """Publish a stream of behaviour events, one message per event."""
    return (
        topic_messages(events)
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .trigger(**(trigger or {"processingTime": "1 second"}))
        .start()
    )
