"""Plans for syncing all listed databases: streaming, recovery, batch rebuilds and typed table publishing."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.location import Location
from wakeline.operators.batching import MAX_BATCH_BYTES
from wakeline.operators.capture import (
    get_listed_databases,
    filter_listed_databases,
    with_listed_flag,
)
from wakeline.operators.catalog import (
    build_catalog_history,
    get_catalog_tables,
    get_name_bindings,
)
from wakeline.operators.envelopes import decode_lines, row_changes
from wakeline.operators.images import with_images
from wakeline.operators.messages import to_raw_log
from wakeline.operators.replication import (
    bind_changes,
    bind_lines,
    fold_rows,
    classify_line_outcomes,
    to_replica_writes,
)
from wakeline.operators.schema_events import table_changes
from wakeline.sinks.folders import BatchFolder
from wakeline.sinks.replicas import ReplicaSet
from wakeline.sinks.typed_tables import TypedTables
from wakeline.sources.archive import read_archive, write_archive
from wakeline.sources.control import read_control_table
from wakeline.sources.kafka import stream_topic, parse_topic_uri
from wakeline.sources.replay import compute_split_times, replay_log
from wakeline.sources.tables import (
    read_log,
    read_table,
    stream_files,
    stream_log,
    table_path,
)
from wakeline.streaming.load_jobs import LoadNotificationJob, RowLoadJob
from wakeline.streaming.log_jobs import StatementJob
from wakeline.streaming.sync import SyncJob
from wakeline.streaming.target_sync import TargetSyncJob
from wakeline.workspace import materialize, resolve_output_location


def open_sync(
    spark: SparkSession,
    control: str | None,
    source: str,
    output: str,
    progress: str,
    *,
    control_format: str = "parquet",
    control_options: Mapping[str, str] | None = None,
    job_type: type[SyncJob] = SyncJob,
    **job_options: Any,
) -> tuple[SyncJob, DataFrame]:
    """Return a sync job and its input stream. The job writes to ``output`` and resumes from ``progress``.

    The control table is read from the path ``control``, or located by ``control_options`` for formats like ``jdbc``.
    ``source`` is a raw log file or directory, or a topic URI of the form ``kafka://SERVERS/TOPIC``.
    """
    control_table = read_control_table(
        spark, control, control_format, **(control_options or {})
    )
    job = job_type(
        control_table, Location(spark, output), Location(spark, progress), **job_options
    )
    kafka_source = parse_topic_uri(source)
    return job, (
        to_raw_log(stream_topic(spark, *kafka_source))
        if kafka_source
        else stream_files(spark, source, "change_log")
    )


def rebuild_replicas(
    spark: SparkSession, control: DataFrame, archive_path: str, output: str
) -> DataFrame:
    """Rebuild all replicas from archived log files, replacing any earlier rebuild, and return each line's outcome."""
    log_df = read_archive(Location(spark, archive_path))
    output_dir = Location(spark, output)
    listed_databases = get_listed_databases(control)
    replicas = ReplicaSet(output_dir / "replicas")
    run_id = replicas.next_batch_id()
    history_df = replicas.store_history(
        build_catalog_history(
            filter_listed_databases(table_changes(log_df), listed_databases)
        ),
        run_id,
    )
    lines_df = with_listed_flag(with_images(decode_lines(log_df)), listed_databases)
    bound_lines_df = materialize(
        bind_lines(lines_df, get_name_bindings(history_df)).dropDuplicates(["seq"])
    )
    reasons_df = bound_lines_df.select(
        "seq", F.col("unapplied").alias("reason"), "payload"
    )
    quarantined_df = reasons_df.filter(
        F.col("reason").isin("malformed", "no_table", "no_key")
    )
    BatchFolder(output_dir / "quarantine").write(quarantined_df, run_id)
    replica_df = replicas.replace(fold_rows(to_replica_writes(bound_lines_df)), run_id)
    _, tables_df = replicas.read()
    return classify_line_outcomes(bound_lines_df, replica_df, tables_df)


def sync_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the raw log into a replica per listed table, and return one row per column of each non-deleted row."""
    control_path = table_path(data_dir, "sync_config")
    log_path = table_path(data_dir, "change_log")
    output_path = resolve_output_location(spark, output, "sync").path
    job, stream_df = open_sync(
        spark, control_path, log_path, output_path, f"{output_path}/progress"
    )
    return job.run(stream_df).replicas.cells()


def sync_to_target(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Sync the raw log to a target using ordered DDL statements and size-limited loads of the latest writes.

    Returns the delivered output: one row per statement, plus the last row sent for each key.
    """
    control_path = table_path(data_dir, "sync_config")
    log_path = table_path(data_dir, "change_log")
    output_path = resolve_output_location(spark, output, "target-sync").path
    job, stream_df = open_sync(
        spark,
        control_path,
        log_path,
        output_path,
        f"{output_path}/progress",
        job_type=TargetSyncJob,
        max_bytes=max_bytes,
    )
    return job.run(stream_df).standing()


def run_sync_recovery_drill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Test recovery by stopping the sync midway, injecting a failure before it checkpoints, and resuming it.

    Returns each table's row and write counts, which expose any lost or duplicated changes.
    """
    control_df = read_table(spark, data_dir, "sync_config")
    log_df = read_log(spark, data_dir)
    output_dir = resolve_output_location(spark, output, "sync-drill")
    replay_streams = replay_log(
        log_df, output_dir / "inbox", compute_split_times(log_df, 2)
    )
    SyncJob(control_df, output_dir).run(next(replay_streams))
    stream_df = next(replay_streams)
    SyncJob(control_df, output_dir).run_and_fail(stream_df)
    return SyncJob(control_df, output_dir).run(stream_df).replicas.counts()


def sync_row_loads(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the raw log into one bulk-load request per one-second window, merge type and listed table."""
    job = RowLoadJob(
        read_table(spark, data_dir, "sync_config"),
        resolve_output_location(spark, output, "row-loads"),
    )
    requests_df = job.run(stream_log(spark, data_dir)).requests.read()
    return requests_df.select(
        "window_start",
        "merge_type",
        "db",
        "tbl",
        "row_count",
        "first_seq",
        "last_seq",
        "path",
        "body",
        "load_label",
    )


def sync_schema_statements(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the raw log's schema changes into a journal of DDL statements for the target database."""
    job = StatementJob(
        read_table(spark, data_dir, "sync_config"),
        resolve_output_location(spark, output, "statements"),
    )
    return job.run(stream_log(spark, data_dir)).in_order()


def sync_notifications(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the raw log into load notifications per table and one-second window, so downstream jobs can refresh."""
    job = LoadNotificationJob(
        read_table(spark, data_dir, "sync_config"),
        resolve_output_location(spark, output, "notices"),
    )
    notifications_df = job.run(stream_log(spark, data_dir)).notices.read()
    message = F.col("msg_value").cast("string").alias("message")
    return notifications_df.select(
        "window_start", "db", "tbl", "topic", message, "last_seq"
    )


def sync_rebuild_from_files(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Archive the raw log as JSON Lines, rebuild replicas from the archive alone, and return each line's outcome."""
    output_dir = resolve_output_location(spark, output, "rebuild")
    archive_root = output_dir / "archives"
    archive_dir = archive_root / str(len(archive_root.names()))
    write_archive(read_log(spark, data_dir), archive_dir)
    return rebuild_replicas(
        spark,
        read_table(spark, data_dir, "sync_config"),
        archive_dir.path,
        output_dir.path,
    )


def sync_typed_replicas(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Publish each listed replica as a typed Parquet table, casting stored values through each type change.

    Returns one row per published column with its type, its values and the number of failed casts.
    """
    log_df = read_log(spark, data_dir)
    listed_databases = get_listed_databases(read_table(spark, data_dir, "sync_config"))
    history_df = materialize(
        build_catalog_history(
            filter_listed_databases(table_changes(log_df), listed_databases)
        )
    )
    replica_df = fold_rows(
        to_replica_writes(
            bind_changes(
                filter_listed_databases(row_changes(log_df), listed_databases),
                get_name_bindings(history_df),
            )
        )
    )
    typed_tables = TypedTables(resolve_output_location(spark, output, "typed-replicas"))
    typed_tables.publish(replica_df, get_catalog_tables(history_df))
    return typed_tables.columns()
