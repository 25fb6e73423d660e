"""Plans for chunking and normalizing the invoice snapshot, and for reconciling the replica against it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wakeline.operators import snapshots
from wakeline.operators.normalize import declare_logical_types, normalize_columns
from wakeline.sinks.folders import BatchFolder
from wakeline.sources.tables import INVOICE_KEY, read_table
from wakeline.workspace import materialize, resolve_output_location

LOGICAL_TYPES = {
    "due_day": "Date",
    "created_ms": "Timestamp",
    "updated_us": "MicroTimestamp",
    "settled_ns": "NanoTimestamp",
}
COLUMN_RENAMES = {
    "due_day": "due_date",
    "created_ms": "created_at",
    "updated_us": "updated_at",
    "settled_ns": "settled_at",
}


def snapshot_scan(
    spark: SparkSession, data_dir: str, output: str | None = None, chunk_size: int = 100
) -> DataFrame:
    """Write the table's existing rows as snapshot-read events, split into key-ordered chunks."""
    events_df = snapshots.to_snapshot_events(
        read_table(spark, data_dir, "invoice_snapshot"),
        "invoice",
        INVOICE_KEY,
        chunk_size,
    )
    return BatchFolder(
        resolve_output_location(spark, output, "snapshot-events")
    ).publish(events_df)


def snapshot_split_points(
    spark: SparkSession, data_dir: str, ranges: int = 10
) -> DataFrame:
    """Compute the boundary keys that split each database's table into even ranges for parallel reads."""
    return snapshots.compute_split_points(
        read_table(spark, data_dir, "invoice_snapshot"), INVOICE_KEY, ranges
    )


def normalize_table(
    spark: SparkSession, data_dir: str, zone_offset: int = 8
) -> DataFrame:
    """Convert the snapshot's epoch day, millisecond, microsecond and nanosecond columns to ISO strings."""
    snapshot_df = declare_logical_types(
        read_table(spark, data_dir, "invoice_snapshot").distinct(), LOGICAL_TYPES
    )
    return (
        normalize_columns(snapshot_df, zone_offset)
        .withColumnsRenamed(COLUMN_RENAMES)
        .select(
            "db",
            INVOICE_KEY,
            "read_seq",
            "buyer_id",
            "pay_status",
            "amount",
            "memo",
            *COLUMN_RENAMES.values(),
        )
    )


def replica_reconcile(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare the replica and snapshot row by row, and write repairs for differences not explained by timing."""
    input_dfs = (
        read_table(spark, data_dir, name)
        for name in ("invoice_snapshot", "invoice_replica", "invoice_changes")
    )
    diff_df = materialize(snapshots.diff_snapshot(*input_dfs, INVOICE_KEY))
    BatchFolder(resolve_output_location(spark, output, "repairs")).publish(
        snapshots.repairs(diff_df, INVOICE_KEY)
    )
    return diff_df.select(
        "db", INVOICE_KEY, "problem", "differing_columns", "timing_explains"
    )


def replica_range_checksums(
    spark: SparkSession, data_dir: str, width: int = 20
) -> DataFrame:
    """Compare replica and snapshot checksums by key range, so only mismatched ranges need to be reloaded."""
    snapshot_df, replica_df = (
        read_table(spark, data_dir, name)
        for name in ("invoice_snapshot", "invoice_replica")
    )
    return snapshots.compare_range_checksums(
        snapshot_df, replica_df, INVOICE_KEY, width
    )
