"""Test that stored outputs survive failed writes and that job reruns are idempotent."""

from __future__ import annotations

import shutil
from collections import Counter
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tests.expected import history as expected_history
from tests.expected import loads as expected_loads
from tests.support.compare import assert_same_rows, collect_rows, settings
from tests.support.tables import (
    START,
    control_rows,
    make_log_rows,
    row_line,
    schema_line,
    write_dataset,
    write_rows,
)
from wakeline.operators.ordered import HOT_ROWS_SETTING, get_latest_by_key
from wakeline.operators.snapshots import diff_snapshot, repairs
from wakeline.plans import history, loads, replicas, schemas, snapshots, sync
from wakeline.sinks.folders import BatchFolder
from wakeline.sinks.journal import Journal, TableLogs
from wakeline.sinks.keyed import PART_BYTES_SETTING, KeyedTable, PartitionLayout
from wakeline.sinks.outbox import BulkLoader
from wakeline.sinks.typed_replica import TypedReplica
from wakeline.sources.tables import BATCH_BYTES_SETTING, INVOICE_KEY, read_table


def get_file_mtimes(location):
    return {
        path: path.stat().st_mtime_ns
        for path in Path(location.path).rglob("*")
        if path.is_file()
    }


def make_row_versions(spark, num_keys, seq):
    return spark.range(num_keys).withColumn("seq", F.lit(seq))


def newest(rows):
    return get_latest_by_key(rows, ["id"], "seq")


def positions(spark, *seqs):
    return spark.createDataFrame(
        [(seq, "shop", f"t{seq % 2}") for seq in seqs],
        "seq bigint, db string, tbl string",
    )


def test_failed_merge_leaves_previous_state_readable(spark, folder):
    table = KeyedTable(folder, newest, PartitionLayout(["id"]))
    table.merge(make_row_versions(spark, 3, 1), 0)
    with pytest.raises(SparkRuntimeException):
        table.merge(
            make_row_versions(spark, 3, 2).filter(
                F.assert_true(F.col("id") < 2).isNull()
            ),
            1,
        )
    assert_same_rows(table.read(), [(0, 1), (1, 1), (2, 1)])
    table.merge(make_row_versions(spark, 2, 2), 1)
    assert_same_rows(table.read(), [(0, 2), (1, 2), (2, 1)])


def test_merge_splits_large_table_and_rewrites_only_affected_partitions(spark, folder):
    table = KeyedTable(folder, newest, PartitionLayout(["id"]))
    with settings(spark, {PART_BYTES_SETTING: "60000"}):
        for batch_id, num_keys in enumerate([50_000, 2, 1, 1]):
            table.merge(make_row_versions(spark, num_keys, batch_id), batch_id)
    partitions_written = [
        len((folder / f"batch={batch_id}").subfolders(1)) for batch_id in range(4)
    ]
    assert (
        partitions_written == [1, len(table.parts()), 1, 1] and len(table.parts()) > 4
    )
    assert_same_rows(table.read().groupBy("seq").count(), [(0, 49_998), (1, 1), (3, 1)])
    assert_same_rows(table.read(as_of=1).groupBy("seq").count(), [(0, 49_998), (1, 2)])
    assert table.read_parts_of(make_row_versions(spark, 1, 0)).count() < 50_000 / 4


def test_table_is_readable_after_deleting_superseded_folders(spark, folder):
    table = KeyedTable(folder, newest, PartitionLayout(["id"]))
    for batch_id in range(5):
        table.merge(make_row_versions(spark, 5 - batch_id, batch_id), batch_id)
    assert table.superseded()
    for superseded_folder in table.superseded():
        shutil.rmtree(superseded_folder.path)
    assert_same_rows(table.read(), [(key, 4 - key) for key in range(5)])
    assert table.read(as_of=3).count() == 5


def test_folder_lists_names_with_special_characters(folder):
    names = ["a b", "a,b", "{c}", "é%20"]
    assert folder.names() == []
    for name in names:
        (folder / name).make_folder()
    assert folder.names() == names and (folder / "a,b").names() == []


def test_journal_drops_late_duplicates_across_batches(spark, folder):
    for batch_id, seqs in enumerate([(1, 2, 2), (10, 11), (20,)]):
        Journal(folder).add(positions(spark, *seqs), batch_id)
    for _ in range(2):
        assert_same_rows(
            Journal(folder).add(positions(spark, 1, 5, 20, 21), 3).select("seq"),
            [(5,), (21,)],
        )


def test_table_logs_complete_batch_that_failed_after_append(spark, folder, monkeypatch):
    def fail_write(*_):
        raise OSError("made-up failure")

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Journal, "write", fail_write)
        TableLogs(folder).add(positions(spark, 1, 2), 0)
    TableLogs(folder).add(positions(spark, 1, 2, 3), 0)
    assert_same_rows(
        TableLogs(folder).read().select("seq", "table"),
        [(1, "t1"), (2, "t0"), (3, "t1")],
    )


@pytest.mark.parametrize(
    "plan",
    [
        replicas.replica_apply,
        replicas.new_table_backfill,
        schemas.schema_apply,
        loads.bulk_load_job,
    ],
)
def test_rerun_leaves_output_files_unchanged(spark, sample, folder, plan):
    plan(spark, sample.path, folder.path)
    original_mtimes = get_file_mtimes(folder)
    plan(spark, sample.path, folder.path)
    assert get_file_mtimes(folder) == original_mtimes


def test_merged_replica_is_bucketed_and_retains_tombstones(spark, awkward, folder):
    result_df = replicas.replica_apply(spark, awkward.path, folder.path, buckets=3)
    replica = TypedReplica(folder, INVOICE_KEY, 3)
    state_cols = ["db", INVOICE_KEY, "last_seq", "is_deleted"]
    assert_same_rows(
        replica.table.read().select(state_cols),
        collect_rows(result_df.select(state_cols)),
    )
    latest_bucket_paths = {
        path.name: str(path) for path in sorted(Path(folder.path).rglob("bucket=*"))
    }
    assert list(latest_bucket_paths) == ["bucket=0", "bucket=1", "bucket=2"]
    parquet_df = spark.read.parquet(
        *latest_bucket_paths.values(), recursiveFileLookup=True
    )
    assert_same_rows(
        parquet_df.select(state_cols), collect_rows(result_df.select(state_cols))
    )
    assert {row.reason for row in replica.quarantine.latest().collect()} == {
        "bad_op",
        "no_image",
        "no_key",
    }


def test_compaction_summary_matches_stored_row_count(spark, sample, folder):
    summary_df = replicas.compact_replica(spark, sample.path, folder.path)
    stored_df = TypedReplica(folder, INVOICE_KEY).table.read()
    assert stored_df.columns[:2] == ["db", INVOICE_KEY]
    assert stored_df.count() == sum(
        row.live_rows + row.kept_tombstones for row in summary_df.collect()
    )


def test_repaired_replica_needs_no_further_repairs(spark, sample, folder):
    replicas.repair_replica(spark, sample.path, folder.path)
    snapshot, changes = (
        read_table(spark, sample.path, name)
        for name in ("invoice_snapshot", "invoice_changes")
    )
    repaired_df = TypedReplica(folder, INVOICE_KEY).table.read()
    assert repairs(
        diff_snapshot(snapshot, repaired_df, changes, INVOICE_KEY), INVOICE_KEY
    ).isEmpty()


def test_reexport_overwrites_only_requested_day(spark, sample, empty, folder):
    day = date(2024, 3, 9)
    history.export_daily_net_changes(spark, sample.path, folder.path)
    exported_df = history.export_daily_net_changes(
        spark, empty.path, folder.path, days=[day]
    )
    assert_same_rows(
        exported_df,
        [row for row in expected_history.daily_net_changes(sample) if row[0] != day],
    )


def test_bulk_loader_does_not_redeliver_requests(spark, awkward, folder):
    first_run = loads.bulk_load_job(spark, awkward.path, folder.path).collect()
    assert loads.bulk_load_job(spark, awkward.path, folder.path).isEmpty()
    loader = BulkLoader(folder)
    stored_df = loader.requests.read().select(
        "batch_id", "body", "headers.label", "headers.merge_type"
    )
    assert_same_rows(
        stored_df,
        [(row.batch_id, row.body, row.load_label, row.merge_type) for row in first_run],
    )
    assert loader.quarantine.read().count() == sum(
        row.skipped_count for row in first_run
    )


def test_chunks_respect_size_limit_and_are_stored_in_log_order(spark, awkward, folder):
    with settings(
        spark,
        {
            HOT_ROWS_SETTING: "3",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        chunks_df = loads.size_bounded_batches(
            spark, awkward.path, folder.path, max_bytes=1000
        )
    assert_same_rows(chunks_df, expected_loads.size_bounded_batches(awkward, 1000))
    files_per_chunk = Counter()
    for path in Path(folder.path).rglob("*.parquet"):
        stored_rows = collect_rows(
            spark.read.parquet(str(path)).select("db", "tbl", "chunk_no", "seq")
        )
        assert stored_rows == sorted(stored_rows)
        files_per_chunk.update({row[:3] for row in stored_rows})
    assert set(files_per_chunk.values()) == {1}


@pytest.mark.parametrize("plan", [sync.sync_row_loads, sync.sync_notifications])
def test_deliveries_are_independent_of_batch_size(spark, tmp_path, plan):
    write_rows(tmp_path / "sync_config.parquet", "sync_config", control_rows("shop"))
    for seq in range(3):
        row = {
            "seq": seq,
            "received_at": START,
            "payload": row_line("c", "t", {"id": seq}),
        }
        write_rows(
            tmp_path / "change_log.parquet" / f"part-{seq}.parquet", "change_log", [row]
        )
    single_batch_rows = collect_rows(plan(spark, str(tmp_path)))
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        assert (
            collect_rows(plan(spark, str(tmp_path))) == single_batch_rows
            and len(single_batch_rows) == 1
        )


def test_failed_cast_report_is_stored(spark, awkward, folder):
    failed_casts = collect_rows(
        schemas.modify_column_casts(spark, awkward.path, folder.path).filter("failed")
    )
    assert failed_casts
    assert_same_rows(BatchFolder(folder).latest(), failed_casts)


def test_rejected_schema_changes_are_stored_with_payloads(spark, awkward, folder):
    rejected_df = schemas.ddl_rejects(spark, awkward.path, folder.path)
    payloads_by_seq = {r.seq: r.payload for r, _ in awkward.lines}
    stored_df = BatchFolder(folder).latest().select("seq", "payload")
    assert_same_rows(
        stored_df,
        [(row.seq, payloads_by_seq[row.seq]) for row in rejected_df.collect()],
    )


def test_skipped_schema_changes_are_stored_with_reasons(spark, folder, tmp_path):
    reasons_by_ddl = {
        "CREATE TABLE t": None,
        "CREATE TABLE  t": "table_exists",
        "ALTER TABLE t ADD COLUMN id INT": "column_exists",
        "ALTER TABLE t DROP COLUMN fee": "no_column",
        "ALTER TABLE t DROP COLUMN id": "key_column",
        "ALTER TABLE t ADD INDEX (id)": "not_translated",
    }
    log = make_log_rows(
        [schema_line(ddl, "t", {"id": "INT"}) for ddl in reasons_by_ddl]
    )
    schemas.schema_apply(
        spark,
        write_dataset(tmp_path, sync_config=control_rows("shop"), change_log=log).path,
        folder.path,
    )
    skipped_df = BatchFolder(folder / "skipped").latest().select("seq", "reason")
    assert_same_rows(skipped_df, list(enumerate(reasons_by_ddl.values(), 1))[1:])


def test_spool_replay_quarantines_invalid_fragments(spark, folder, tmp_path):
    # The truncated fragment is synthetic test data.
    fragments = ['{"id":1}', '{"id":', '{"state":"new"}']
    batch = {
        "batch_id": 1,
        "window_start": START,
        "merge_type": "APPEND",
        "db": "shop",
        "tbl": "purchase",
    }
    data = write_dataset(
        tmp_path, load_spool=[batch | {"row_data": "=-=-=".join(fragments)}]
    )
    assert loads.spool_replay(spark, data.path, folder.path).count() == 1
    quarantined = (
        BatchFolder(folder / "quarantine").latest().orderBy("piece_no").collect()
    )
    assert [row.piece for row in quarantined] == fragments[1:] and len(
        {row.reason for row in quarantined}
    ) == 2


def test_reconciliation_stores_repairs_for_drift_not_explained_by_timing(
    spark, sample, folder
):
    drifted_df = snapshots.replica_reconcile(spark, sample.path, folder.path).filter(
        "NOT timing_explains"
    )
    keys = collect_rows(drifted_df.select("db", INVOICE_KEY))
    assert keys
    assert_same_rows(BatchFolder(folder).latest().select("db", INVOICE_KEY), keys)


@pytest.mark.parametrize(
    ("plan", "parameter"),
    [
        (snapshots.snapshot_scan, "chunk_size"),
        (snapshots.snapshot_split_points, "ranges"),
        (snapshots.replica_range_checksums, "width"),
        (loads.size_bounded_batches, "max_bytes"),
        (sync.sync_to_target, "max_bytes"),
        (replicas.replica_apply, "buckets"),
        (replicas.late_changes, "batches"),
    ],
)
def test_rejects_size_parameters_below_one(spark, empty, plan, parameter):
    with pytest.raises(ValueError, match="at least"):
        plan(spark, empty.path, **{parameter: 0})
