"""Plans for configuring change capture and for routing, decoding and storing the raw log."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import capture
from wakeline.operators.batching import aggregate_with_seq_range
from wakeline.operators.envelopes import (
    MERGE_TYPES,
    encode_envelope,
    merge_type,
    row_changes,
    parse_typed_envelope,
)
from wakeline.operators.images import extract_typed_fields
from wakeline.operators.writes import get_keyed_changes
from wakeline.sinks.folders import BatchFolder
from wakeline.sources.control import read_control_table
from wakeline.sources.replay import compute_split_times, replay_log
from wakeline.sources.tables import read_log, read_table, stream_log, table_path
from wakeline.streaming.log_jobs import DedupeJob, FanoutJob, RouteJob
from wakeline.workspace import resolve_output_location

TABLE_PATTERNS = ("purchase", "wallet*", "stock*")
WALLET_FIELDS = {
    "id": "bigint",
    "balance": "decimal(26,6)",
    "rate": "decimal(12,8)",
    "credit": "decimal(12,2)",
    "reserve": "string",
    "badge": "string",
}


def get_capture_lists(
    spark: SparkSession, data_dir: str, control_table: str = "sync_config"
) -> DataFrame:
    """Build the connector's database and table-pattern include lists from the control table."""
    return capture.build_connector_include_lists(
        read_control_table(spark, table_path(data_dir, control_table))
    )


def capture_filter(
    spark: SparkSession,
    data_dir: str,
    patterns: Sequence[str] = TABLE_PATTERNS,
    schema_events: bool = False,
) -> DataFrame:
    """Filter the raw log to the listed databases and the tables matching ``patterns``."""
    listed_dbs = capture.get_listed_databases(
        read_table(spark, data_dir, "sync_config")
    )
    return capture.filter_captured_lines(
        read_log(spark, data_dir), listed_dbs, patterns, schema_events
    ).drop("shape")


def schema_event_capture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture the row changes and schema events needed to sync all tables in the listed databases."""
    listed_dbs = capture.get_listed_databases(
        read_table(spark, data_dir, "sync_config")
    )
    return capture.filter_captured_lines(
        read_log(spark, data_dir), listed_dbs, ["*"], schema_events=True
    ).drop("op")


def find_capture_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find databases whose changes are not captured and control table entries that match no changes."""
    return capture.coverage(
        read_table(spark, data_dir, "sync_config"), read_log(spark, data_dir)
    )


def route_events(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the raw log into directories for row changes, schema changes, excluded column renames and rejects."""
    job = RouteJob(resolve_output_location(spark, output, "routes")).run(
        stream_log(spark, data_dir)
    )
    return job.routes.read().select("seq", "route", "reason")


def decode_row_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated row changes of all tables, with merge type, upsert flag, row keys and image."""
    op = F.col("op")
    decoded = get_keyed_changes(read_log(spark, data_dir)).select(
        "seq",
        "db",
        "tbl",
        "op",
        "ts_ms",
        merge_type(op).alias("merge_type"),
        (op != "d").alias("is_upsert"),
        "row_key",
        "old_row_key",
        F.size("cells").alias("field_count"),
        F.col("image_json").alias("image"),
    )
    return decoded.dropDuplicates(["seq"])


def extract_typed_table(
    spark: SparkSession,
    data_dir: str,
    table: str = "wallet",
    field_types: Mapping[str, str] = WALLET_FIELDS,
) -> DataFrame:
    """Extract one table's changes from the multi-table log into typed columns, preserving decimal precision."""
    changes = row_changes(read_log(spark, data_dir), [table])
    return changes.select(
        "seq", "db", "op", *extract_typed_fields(field_types)
    ).dropDuplicates(["seq"])


def fan_out_tables(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the multi-table log into one append-only directory per listed table and return per-table statistics."""
    job = FanoutJob(
        read_table(spark, data_dir, "sync_config"),
        resolve_output_location(spark, output, "fanout"),
    )
    counts = {
        f"{type_name.lower()}_rows": F.count_if(F.col("merge_type") == type_name)
        for type_name in MERGE_TYPES
    }
    return aggregate_with_seq_range(
        job.run(stream_log(spark, data_dir)).tables.read(), ["db", "tbl"], **counts
    )


def dedupe_change_stream(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Store the at-least-once log deduplicated by position, restarting between batches, and count redeliveries."""
    log = read_table(spark, data_dir, "change_log")
    output_dir = resolve_output_location(spark, output, "dedupe")
    for stream in replay_log(
        log, output_dir / "inbox", compute_split_times(log, batches)
    ):
        job = DedupeJob(output_dir).run(stream)
    return job.redeliveries()


def encode_envelopes(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Export the typed invoice log as JSON Lines envelopes and read them back to show the round trip is lossless."""
    changes = read_table(spark, data_dir, "invoice_changes").dropDuplicates(["seq"])
    sink = BatchFolder(
        resolve_output_location(spark, output, "envelopes"), file_format="text"
    )
    lines = sink.publish(changes.select(encode_envelope("invoice").alias("envelope")))
    return lines.withColumn(
        "parsed",
        parse_typed_envelope(F.col("envelope"), changes.schema["after_row"].dataType),
    ).select(
        F.col("parsed.source.pos").alias("seq"),
        "envelope",
        "parsed.op",
        "parsed.ts_ms",
        F.col("parsed.before.amount").alias("before_amount"),
        F.col("parsed.after.amount").alias("after_amount"),
        F.col("parsed.after.memo").alias("after_memo"),
        F.col("parsed.after.settled_ns").alias("after_settled_ns"),
    )
