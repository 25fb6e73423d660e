"""Test the sync's replicas, quarantine and notifications on small, hand-written change logs."""

from __future__ import annotations

import os
import time
from decimal import Decimal

import pytest

from tests.support.compare import assert_same_rows, settings
from tests.support.streams import FileStreamSource
from tests.support.tables import (
    control_rows,
    make_log_rows,
    row_line,
    schema_line,
    write_dataset,
)
from wakeline.plans.sync import rebuild_replicas, sync_typed_replicas
from wakeline.sinks.folders import BatchFolder
from wakeline.sinks.replicas import ReplicaSet
from wakeline.sinks.typed_tables import TypedTables
from wakeline.sources.archive import write_archive
from wakeline.sources.tables import BATCH_BYTES_SETTING, SCHEMAS, read_table
from wakeline.streaming.log_jobs import DedupeJob
from wakeline.streaming.sync import SyncJob

COLUMNS = {"fee": "TEXT", "id": "INT"}
CREATE = schema_line("CREATE TABLE student", "student", COLUMNS)


def insert(key, fee, tbl="student"):
    return row_line("c", tbl, {"id": key, "fee": fee})


@pytest.fixture
def control(spark):
    return spark.createDataFrame(control_rows("shop"), SCHEMAS["sync_config"])


@pytest.fixture
def inbox(spark, tmp_path):
    return FileStreamSource(spark, tmp_path / "inbox", "change_log")


def test_dropped_and_readded_column_is_null_for_existing_rows(control, inbox, folder):
    SyncJob(control, folder).run(
        inbox.deliver(make_log_rows([CREATE, insert(1, "old")]))
    )
    second_batch = {
        3: schema_line("ALTER TABLE student DROP COLUMN fee", "student", {"id": "INT"}),
        4: schema_line("ALTER TABLE student ADD COLUMN fee TEXT", "student", COLUMNS),
        5: schema_line("RENAME TABLE student TO pupil", "pupil", COLUMNS),
        6: insert(2, "new", "pupil"),
    }
    replicas = (
        SyncJob(control, folder)
        .run(inbox.deliver(make_log_rows(second_batch)))
        .replicas
    )
    assert replicas.table("shop", "pupil").columns == ["id", "fee"]
    assert_same_rows(replicas.table("shop", "pupil"), [("1", None), ("2", "new")])
    with pytest.raises(LookupError):
        replicas.table("shop", "student")

    stored_df = folder.spark.read.parquet(
        f"{folder.path}/replicas/rows/batch=1/database=shop/table=pupil"
    )
    assert_same_rows(
        stored_df.select("row_key", "cells.fee"), [("1", None), ("2", "new")]
    )


def test_late_rename_restores_values_dropped_from_wrong_table(control, inbox, folder):
    drop = schema_line("ALTER TABLE student DROP COLUMN fee", "student", {"id": "INT"})
    SyncJob(control, folder).run(
        inbox.deliver(
            make_log_rows({1: CREATE, 2: insert(1, "kept"), 4: CREATE, 5: drop})
        )
    )
    late_events = {3: schema_line("RENAME TABLE student TO pupil", "pupil", COLUMNS)}
    replicas = (
        SyncJob(control, folder).run(inbox.deliver(make_log_rows(late_events))).replicas
    )
    assert_same_rows(replicas.table("shop", "pupil"), [("1", "kept")])
    assert_same_rows(
        replicas.counts().select("tbl", "upserts"), [("pupil", 1), ("student", 0)]
    )


def test_quarantines_invalid_events_and_notifies_only_on_loads(control, inbox, folder):
    # Synthetic log with one line per failure mode.
    expected_reasons = {
        CREATE: None,
        insert(1, "paid"): None,
        row_line("c", "student", {"id": 1}, db="unlisted"): None,
        '{"op":': "not_object",
        row_line("x", "student", {"id": 1}): "bad_op",
        insert(1, "paid", "teacher"): "no_table",
        insert(None, "paid"): "no_key",
        schema_line(
            "ALTER TABLE student CHANGE COLUMN fee cost TEXT", "student", COLUMNS
        ): "change_column",
        schema_line(
            "ALTER TABLE student DROP COLUMN id", "student", COLUMNS
        ): "key_column",
    }
    job = SyncJob(control, folder).run(
        inbox.deliver(make_log_rows(list(expected_reasons)))
    )
    assert_same_rows(
        job.quarantine.read().select("payload", "reason"),
        [x for x in expected_reasons.items() if x[1]],
    )
    notices_df = job.notices.read().selectExpr("topic", "string(msg_value)")
    assert_same_rows(notices_df, [("sync_table", '{"db":"shop","table":"student"}')])


def test_processes_backlog_in_bounded_batches(spark, control, inbox, folder):
    inbox.deliver(make_log_rows({2: insert(1, "ahead of its table")}))
    with settings(spark, {BATCH_BYTES_SETTING: "1"}):
        job = SyncJob(control, folder).run(inbox.deliver(make_log_rows({1: CREATE})))
    assert job.quarantine.batch_ids() == [0, 1]
    assert_same_rows(
        job.replicas.table("shop", "student"), [("1", "ahead of its table")]
    )


def test_late_file_with_old_modification_time_is_not_skipped(inbox, folder):
    DedupeJob(folder).run(inbox.deliver(make_log_rows({2: "new"})))
    stream = inbox.deliver(make_log_rows({1: "old"}))
    os.utime(inbox.path / "part-2.parquet", (1, 1))
    assert_same_rows(
        DedupeJob(folder).run(stream).log.read().select("payload"), [("new",), ("old",)]
    )


def test_running_sync_picks_up_new_files(control, inbox, folder):
    job = SyncJob(control, folder)
    query = job.start(inbox.deliver(make_log_rows([CREATE])))
    try:
        query.processAllAvailable()
        inbox.deliver(make_log_rows({2: insert(1, "paid")}))
        deadline = time.monotonic() + 120
        while not job.notices.has(1) and time.monotonic() < deadline:
            query.processAllAvailable()
    finally:
        query.stop()
    assert_same_rows(job.replicas.table("shop", "student"), [("1", "paid")])


def test_rejects_mismatched_output_and_checkpoint(control, inbox, folder):
    stream = inbox.deliver(make_log_rows([CREATE]))
    SyncJob(control, folder / "output", folder / "progress").run(stream)
    for output, checkpoint in (("output", "new progress"), ("new output", "progress")):
        with pytest.raises(ValueError, match="do not belong together"):
            SyncJob(control, folder / output, folder / checkpoint).run(stream)


def test_rebuild_overwrites_previous_output(spark, control, folder, tmp_path):
    for name, lines in (
        ("first", [CREATE, insert(1, "a"), None]),
        ("second", [CREATE, insert(2, "b")]),
    ):
        dataset = write_dataset(tmp_path / name, change_log=make_log_rows(lines))
        write_archive(read_table(spark, dataset.path, "change_log"), folder / name)
        rebuild_replicas(
            spark, control, (folder / name).path, (folder / "rebuilt").path
        )
    assert_same_rows(
        ReplicaSet(folder / "rebuilt" / "replicas").table("shop", "student"),
        [("2", "b")],
    )
    assert BatchFolder(folder / "rebuilt" / "quarantine").latest().isEmpty()


def test_typed_tables_apply_type_changes_in_order(spark, folder, tmp_path):
    def modify_fee_type(column_type):
        return schema_line(
            "ALTER TABLE student MODIFY COLUMN fee x",
            "student",
            COLUMNS | {"fee": column_type},
        )

    lines = [
        CREATE,
        insert(1, " 007.55"),
        insert(2, "free"),
        modify_fee_type(("DECIMAL", 3, 1)),
        modify_fee_type(("DECIMAL", 9, 3)),
    ]
    lines += [
        insert(3, 7.55),
        schema_line(
            "CREATE TABLE `no rows`", "no rows", {"id": "BIGINT", "ID": "TINYINT"}
        ),
    ]
    dataset = write_dataset(
        tmp_path, sync_config=control_rows("shop"), change_log=make_log_rows(lines)
    )
    sync_typed_replicas(spark, dataset.path, (folder / "typed tables").path)

    published = TypedTables(folder / "typed tables")
    assert published.table("shop", "student").dtypes == [
        ("id", "int"),
        ("fee", "decimal(9,3)"),
    ]
    assert_same_rows(
        published.table("shop", "student"),
        [(1, Decimal("7.6")), (2, None), (3, Decimal("7.55"))],
    )
    assert_same_rows(
        published.failures().select("row_key", "column_name", "lost_text"),
        [("2", "fee", "free")],
    )
    assert published.table("shop", "no rows").dtypes == [
        ("id", "bigint"),
        ("ID#2", "tinyint"),
    ]
    assert published.table("shop", "no rows").isEmpty()
