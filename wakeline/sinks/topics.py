"""Sinks for published messages: a Kafka cluster or a file-based substitute."""

from __future__ import annotations

from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class Broker(Protocol):
    """A sink for records with ``topic``, ``msg_key`` and ``msg_value``. ``BatchFolder`` satisfies this protocol."""

    def write(self, df: DataFrame, batch_id: int) -> None: ...


def to_kafka_records(df: DataFrame) -> DataFrame:
    """Map columns to the schema of Spark's Kafka sink. ``event_id``, if present, becomes a message header."""
    columns = [
        "topic",
        F.col("msg_key").alias("key"),
        F.col("msg_value").alias("value"),
    ]
    if "event_id" in df.columns:
        header = F.struct(
            F.lit("event_id").alias("key"),
            F.col("event_id").cast("binary").alias("value"),
        )
        columns.append(F.array(header).alias("headers"))
    return df.select(*columns)


class KafkaBroker:
    """Publishes through Spark's Kafka connector.

    The sink is not transactional, so delivery is at-least-once: a batch retried after a failure is sent again.
    Consumers that need each event exactly once should deduplicate on the ``event_id`` header.
    """

    def __init__(self, servers: str):
        self.options = {
            "kafka.bootstrap.servers": servers,
            "kafka.enable.idempotence": "true",
            "kafka.acks": "all",
        }

    def write(self, df: DataFrame, batch_id: int) -> None:
        to_kafka_records(df).write.format("kafka").options(**self.options).save()
