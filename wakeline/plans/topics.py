"""Plans for consuming from and publishing to change topics."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.json_values import json_record
from wakeline.functions.temporal import moment
from wakeline.operators.capture import get_listed_databases, with_listed_flag
from wakeline.operators.messages import DEFAULT_TOPIC, compute_consumer_lag
from wakeline.operators.typed_changes import to_typed_writes
from wakeline.sources.replay import compute_split_times, replay_log
from wakeline.sources.tables import (
    INVOICE_KEY,
    read_table,
    stream_files,
    stream_table,
    table_path,
)
from wakeline.streaming import topic_jobs
from wakeline.workspace import resolve_output_location

PRICE_TOPIC = "price_changes"
PRICE_FIELDS = {"sku": "string", "title": "string", "price": "decimal(12,2)"}
TABLE_START = datetime(2024, 3, 8)


def _stream_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_table(spark, data_dir, "topic_messages")


def _stream_change_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return stream_files(spark, table_path(data_dir, "topic_messages"), "topic_messages")


def consume_topic_as_strings(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = PRICE_TOPIC,
    group: str = "sync",
) -> DataFrame:
    """Consume a topic as strings, resuming from the consumer group's committed offsets."""
    offsets_df = read_table(spark, data_dir, "consumer_offsets")
    job = topic_jobs.StringConsumerJob(
        topic, group, offsets_df, resolve_output_location(spark, output, "consumer")
    )
    messages_df = job.run(_stream_messages(spark, data_dir)).received.read()
    return messages_df.select(
        "partition_no", "msg_offset", "msg_time", "content", "bad_encoding"
    )


def register_topic_table(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    start: datetime = TABLE_START,
    name: str = PRICE_TOPIC,
) -> DataFrame:
    """Register the price topic as the typed SQL table ``name``, reading from the latest offsets as of ``start``."""
    existing_messages_df = read_table(spark, data_dir, "topic_messages").filter(
        F.col("msg_time") < moment(start)
    )
    job = topic_jobs.JsonTableJob(
        PRICE_TOPIC, PRICE_FIELDS, resolve_output_location(spark, output, "topic-table")
    )
    return (
        job.start_after(existing_messages_df)
        .run(_stream_change_messages(spark, data_dir))
        .register(name)
    )


def replicate_topic(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Maintain a replica of the price table from a topic whose producer resends old messages at later offsets."""
    output_dir = resolve_output_location(spark, output, "topic-replica")
    job = topic_jobs.TopicReplicaJob(
        PRICE_TOPIC, "price", "sku", PRICE_FIELDS, output_dir
    )
    replica_df = job.run(_stream_change_messages(spark, data_dir)).replica.read()
    return replica_df.filter(~F.col("is_deleted")).select(
        "db", "sku", "last_pos", "title", "price"
    )


def publish_log_to_topic(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    topic: str = DEFAULT_TOPIC,
) -> DataFrame:
    """Forward the raw log to a topic as plain strings."""
    job = topic_jobs.StringProducerJob(
        topic, resolve_output_location(spark, output, "string-topic")
    )
    return job.run(stream_table(spark, data_dir, "change_log")).broker.read()


def topic_keyed_sink(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish invoice writes as keyed messages, injecting a failure to show that consumers see each exactly once.

    Each listed database has its own topic. Deletes are tombstones (null values), so log compaction removes the key.
    """
    listed_databases = get_listed_databases(read_table(spark, data_dir, "sync_config"))

    def serialize_changes(changes_df: DataFrame) -> DataFrame:
        return with_listed_flag(
            to_typed_writes(changes_df, INVOICE_KEY), listed_databases
        ).select(
            "seq",
            F.concat_ws("|", "db", INVOICE_KEY).alias("key"),
            F.when(
                ~F.col("is_delete"), json_record(F.struct(INVOICE_KEY, "row.*"))
            ).alias("value"),
            F.when(F.col("is_listed"), F.concat(F.lit("invoice_"), "db")).alias(
                "topic"
            ),
        )

    log_df = read_table(spark, data_dir, "invoice_changes")
    output_dir = resolve_output_location(spark, output, "keyed-topics")
    replay_streams = replay_log(
        log_df, output_dir / "inbox", compute_split_times(log_df, 2)
    )
    topic_jobs.KeyedProducerJob(serialize_changes, output_dir).run_and_fail(
        next(replay_streams)
    )
    published_df = (
        topic_jobs.KeyedProducerJob(serialize_changes, output_dir)
        .run(next(replay_streams))
        .published.read()
    )
    key = F.col("msg_key").cast("string")
    value = F.col("msg_value").cast("string")
    return published_df.select(
        "event_id", "topic", key, value.isNull().alias("is_delete"), value
    )


def compute_refresh_runs(
    spark: SparkSession, data_dir: str, output: str | None = None, gap_seconds: int = 60
) -> DataFrame:
    """Debounce change notifications into one downstream refresh per table and burst."""
    job = topic_jobs.RefreshRunJob(
        resolve_output_location(spark, output, "refresh-runs"), gap_seconds=gap_seconds
    )
    return job.run(_stream_messages(spark, data_dir)).bursts()


def topic_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each consumer group's lag per partition."""
    return compute_consumer_lag(
        read_table(spark, data_dir, "topic_messages"),
        read_table(spark, data_dir, "consumer_offsets"),
    )
