"""Plans for maintaining the typed invoice replica: bootstrap, merge, backfill, restore and compaction."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.temporal import moment
from wakeline.operators.capture import get_listed_databases
from wakeline.operators.snapshots import diff_snapshot, repairs
from wakeline.operators.typed_changes import live, restore, get_value_columns
from wakeline.sinks.folders import BatchFolder
from wakeline.sinks.keyed import DEFAULT_BUCKETS
from wakeline.sinks.typed_replica import TypedReplica
from wakeline.sources.replay import compute_split_times, replay_log
from wakeline.sources.tables import INVOICE_KEY, read_table, stream_table
from wakeline.streaming.replica_jobs import LateChangeJob, LiveTotalsJob, ReplicaJob
from wakeline.workspace import materialize, resolve_output_location

RESTORE_TIMESTAMP = datetime(2024, 3, 11)
TOMBSTONE_CUTOFF = datetime(2024, 3, 8)


def _create_working_copy(
    spark: SparkSession, data_dir: str, output: str | None, buckets: int
) -> TypedReplica:
    replica = TypedReplica(
        resolve_output_location(spark, output, "replica"), INVOICE_KEY, buckets
    )
    return replica.create_from(read_table(spark, data_dir, "invoice_replica"))


def snapshot_then_tail(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Bootstrap a replica from a snapshot taken during concurrent source writes, then tail the log."""
    changes = stream_table(spark, data_dir, "invoice_changes")
    job = ReplicaJob(
        INVOICE_KEY, resolve_output_location(spark, output, "snapshot-then-tail")
    )
    rows = live(
        job.load_snapshot(read_table(spark, data_dir, "invoice_snapshot"))
        .run(changes)
        .replica.read()
    )
    return rows.select(
        "db",
        INVOICE_KEY,
        "last_seq",
        "origin",
        *get_value_columns(changes, INVOICE_KEY),
    )


def replica_apply(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Merge the log into a working copy of the replica, ignoring stale changes."""
    return _create_working_copy(spark, data_dir, output, buckets).merge(
        read_table(spark, data_dir, "invoice_changes")
    )


def new_table_backfill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Backfill newly listed databases into a working copy of the replica, leaving existing ones unchanged."""
    listed_dbs = get_listed_databases(read_table(spark, data_dir, "sync_config"))
    snapshot, changes = (
        read_table(spark, data_dir, name)
        for name in ("invoice_snapshot", "invoice_changes")
    )
    return live(
        _create_working_copy(spark, data_dir, output, DEFAULT_BUCKETS).backfill(
            listed_dbs, snapshot, changes
        )
    )


def repair_replica(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Overwrite rows that have drifted from the snapshot in a working copy of the replica.

    Rows that only lag or lead the snapshot are left for the log to reconcile. Returns the repaired replica's live rows.
    """
    snapshot, changes = (
        read_table(spark, data_dir, name)
        for name in ("invoice_snapshot", "invoice_changes")
    )
    replica = _create_working_copy(spark, data_dir, output, DEFAULT_BUCKETS)
    diff = diff_snapshot(snapshot, replica.table.read(), changes, INVOICE_KEY)
    replica.repair(materialize(repairs(diff, INVOICE_KEY)))
    return live(replica.table.read()).drop("applied_at")


def compact_replica(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cutoff: datetime = TOMBSTONE_CUTOFF,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Rewrite the replica, purging expired tombstones that are not needed to reject late-arriving changes."""
    compacted = TypedReplica(
        resolve_output_location(spark, output, "replica"), INVOICE_KEY, buckets
    )
    stored, changes = (
        read_table(spark, data_dir, name)
        for name in ("invoice_replica", "invoice_changes")
    )
    return compacted.compact(stored, changes, moment(cutoff))


def restore_to_point_in_time(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    at: datetime = RESTORE_TIMESTAMP,
) -> DataFrame:
    """Restore the table as of ``at`` from the snapshot and the log, and write the result."""
    snapshot, changes = (
        read_table(spark, data_dir, name)
        for name in ("invoice_snapshot", "invoice_changes")
    )
    restored = restore(snapshot, changes, INVOICE_KEY, moment(at))
    return BatchFolder(resolve_output_location(spark, output, "restore")).publish(
        restored
    )


def late_changes(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Stream the log into a replica in arrival order, handling late and duplicate changes."""
    changes = read_table(spark, data_dir, "invoice_changes")
    output_dir = resolve_output_location(spark, output, "late-changes")
    job = LateChangeJob(INVOICE_KEY, output_dir)
    for stream in replay_log(
        changes, output_dir / "inbox", compute_split_times(changes, batches)
    ):
        job.run(stream)
    state_columns = (
        "last_seq",
        "is_deleted",
        "stale_writes",
        *get_value_columns(changes, INVOICE_KEY),
    )
    return job.replica_with_stale_writes().select("db", INVOICE_KEY, *state_columns)


def maintain_status_totals(
    spark: SparkSession, data_dir: str, output: str | None = None, batches: int = 3
) -> DataFrame:
    """Incrementally maintain counts and sums per status from the stream, retracting updated or deleted rows."""
    changes = read_table(spark, data_dir, "invoice_changes")
    output_dir = resolve_output_location(spark, output, "status-totals")
    job = LiveTotalsJob(INVOICE_KEY, "pay_status", "amount", output_dir)
    for stream in replay_log(
        changes, output_dir / "inbox", compute_split_times(changes, batches)
    ):
        job.run(stream)
    return job.totals().withColumnsRenamed(
        {"rows": "invoices", "sum": "amount_sum", "max": "amount_max"}
    )
