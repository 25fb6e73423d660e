"""Read Kafka topics into the message schema used by the topic jobs. Requires Spark's Kafka connector."""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.temporal import MICROS_PER_SECOND, from_epoch_seconds


def parse_topic_uri(uri: str) -> tuple[str, str, str] | None:
    """Parse ``kafka://SERVERS/TOPIC[?group=NAME]`` into (servers, topic, consumer group), or None for other schemes."""
    if not uri.startswith("kafka://"):
        return None
    uri_match = re.fullmatch(r"kafka://([^/]+)/([\w.-]+)(?:\?group=(.+))?", uri)
    if uri_match is None:
        raise ValueError(f"expected kafka://SERVERS/TOPIC[?group=NAME], got {uri}")
    return uri_match[1], uri_match[2], uri_match[3] or "wakeline"


def build_consumer_options(
    servers: str, topic: str, group_id: str, from_latest: bool = False
) -> dict[str, str]:
    """Build options for Spark's Kafka source. ``from_latest`` applies only until offsets have been checkpointed."""
    return {
        "kafka.bootstrap.servers": servers,
        "kafka.group.id": group_id,
        "kafka.isolation.level": "read_committed",
        "subscribe": topic,
        "startingOffsets": "latest" if from_latest else "earliest",
    }


def to_topic_messages(df: DataFrame) -> DataFrame:
    """Map Kafka source records to the ``topic_messages`` schema, with timestamps in UTC."""
    epoch_seconds = F.unix_micros("timestamp").cast("decimal(20,0)") / MICROS_PER_SECOND
    return df.select(
        "topic",
        F.col("partition").alias("partition_no"),
        F.col("offset").alias("msg_offset"),
        from_epoch_seconds(epoch_seconds).alias("msg_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("msg_value"),
    )


def stream_topic(
    spark: SparkSession,
    servers: str,
    topic: str,
    group_id: str,
    from_latest: bool = False,
) -> DataFrame:
    options = build_consumer_options(servers, topic, group_id, from_latest)
    return to_topic_messages(spark.readStream.format("kafka").options(**options).load())
