"""Plans for building, delivering and replaying load batches and auditing their delivery."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.temporal import floor_time, moment
from wakeline.operators import batching, spool
from wakeline.operators.batching import MAX_BATCH_BYTES
from wakeline.operators.capture import get_listed_databases, filter_listed_databases
from wakeline.operators.envelopes import extract_change_headers, row_changes
from wakeline.operators.images import extract_typed_fields
from wakeline.sinks.folders import BatchFolder
from wakeline.sinks.outbox import BulkLoader
from wakeline.sources.tables import INVOICE_KEY, read_log, read_table, stream_log
from wakeline.streaming.load_jobs import CommitBatchJob
from wakeline.workspace import materialize, resolve_output_location

REPLAYED_FIELDS = {"state": "string", "remark": "string", "total": "decimal(14,4)"}
TEST_START = datetime(2024, 3, 12)


def _read_spool_and_attempts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "load_spool"), read_table(
        spark, data_dir, "load_attempts"
    )


def tumbling_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Batch the log stream into one-second tumbling windows on commit time, so replays produce the same batches."""
    job = CommitBatchJob(resolve_output_location(spark, output, "commit-batches")).run(
        stream_log(spark, data_dir)
    )
    return job.batches().select(
        "window_start_ms",
        *batching.BATCH_KEY,
        F.size("rows").cast("bigint").alias("row_count"),
        F.array_join(F.col("rows.seq").cast("array<string>"), ",").alias("seq_list"),
        F.col("rows.image").alias("images"),
    )


def write_compacted_load_batches(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write one-second batches compacted to the latest write per key, so they can be loaded in any order."""
    batches = batching.compacted_batches(
        read_table(spark, data_dir, "invoice_changes"), INVOICE_KEY
    )
    stored = BatchFolder(
        resolve_output_location(spark, output, "compacted-batches")
    ).publish(batches)
    invoice_ids = F.array_join(
        F.col("rows")[INVOICE_KEY].cast("array<string>"), ","
    ).alias("invoice_ids")
    return stored.select(
        "window_start",
        "db",
        "merge_type",
        "row_count",
        invoice_ids,
        "last_seq",
        "folded_writes",
    )


def size_bounded_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Write a backlog as ordered, size-bounded chunks to avoid oversized requests for high-volume tables."""
    payload_size = F.octet_length("payload").cast("bigint").alias("size")
    chunk_key = ["db", "tbl", "chunk_no"]
    changes = extract_change_headers(read_log(spark, data_dir)).select(
        "seq", "db", "tbl", "payload", payload_size
    )
    chunked = batching.chunk_by_size(changes, ["db", "tbl"], max_bytes).repartition(
        *chunk_key
    )
    stored = BatchFolder(resolve_output_location(spark, output, "chunks")).publish(
        chunked.sortWithinPartitions(*chunk_key, "seq")
    )
    return batching.aggregate_with_seq_range(
        stored, chunk_key, row_count=F.count("*"), byte_count=F.sum("size")
    )


def spool_batches(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    max_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Spool the listed databases' row changes as delimited batches that the bulk loader can split losslessly."""
    listed_dbs = get_listed_databases(read_table(spark, data_dir, "sync_config"))
    changes = filter_listed_databases(
        row_changes(read_log(spark, data_dir)), listed_dbs
    )
    rows = batching.to_load_rows(
        changes, floor_time(F.col("received_at")).alias("window_start")
    )
    return BatchFolder(resolve_output_location(spark, output, "spool")).publish(
        spool.build_spool_batches(rows, max_bytes)
    )


def bulk_load_job(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Deliver each pending spooled batch as one labelled JSON-array request, skipping malformed rows."""
    requests = BulkLoader(resolve_output_location(spark, output, "bulk-load")).run(
        *_read_spool_and_attempts(spark, data_dir)
    )
    return requests.select(
        "batch_id",
        "path",
        "merge_type",
        "row_count",
        "skipped_count",
        "body",
        "load_label",
    )


def unbatch_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split spooled batches into individual rows and flag whether each is valid JSON."""
    fragments = spool.validate_fragments(read_table(spark, data_dir, "load_spool"))
    return fragments.select(
        "batch_id", "piece_no", *batching.BATCH_KEY, "piece", "is_valid"
    )


def spool_replay(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rebuild and write the purchase table from its spooled batches, quarantining invalid fragments."""
    output_dir = resolve_output_location(spark, output, "spool-replay")
    reason = F.col("reason")
    fragments = spool.get_table_fragments(
        read_table(spark, data_dir, "load_spool"), "purchase", "id"
    )
    fragments = materialize(
        fragments.select("*", *extract_typed_fields(REPLAYED_FIELDS)).drop(
            "image", "cells"
        )
    )
    invalid_fragments = fragments.filter(reason.isNotNull()).select(
        "batch_id", "piece_no", "db", "reason", "piece"
    )
    BatchFolder(output_dir / "quarantine").publish(invalid_fragments)
    rows = spool.replay_fragments(
        fragments.filter(reason.isNull()).drop("piece", "reason", "tbl")
    )
    return BatchFolder(output_dir / "table").publish(
        rows.select("db", "row_id", "batch_id", *REPLAYED_FIELDS)
    )


def load_label_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch was loaded exactly once, never loaded, or reloaded under a new label."""
    return spool.audit_load_labels(*_read_spool_and_attempts(spark, data_dir))


def load_order_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find batches that were loaded after a newer batch for the same table and may have overwritten newer rows."""
    return spool.find_out_of_order_batches(*_read_spool_and_attempts(spark, data_dir))


def load_watermarks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the second through which each table is fully loaded, so downstream jobs do not read past a gap."""
    return spool.compute_load_watermarks(*_read_spool_and_attempts(spark, data_dir))


def load_time_model(
    spark: SparkSession, data_dir: str, test_from: datetime = TEST_START
) -> DataFrame:
    """Estimate fixed and per-kilobyte load time for each merge type, for tuning batch sizes and timeouts."""
    return spool.fit_load_time_regression(
        *_read_spool_and_attempts(spark, data_dir), moment(test_from)
    )
