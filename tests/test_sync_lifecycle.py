"""Test the sync lifecycle: adding and removing databases, snapshots, target delivery and per-database updates."""

from __future__ import annotations

import json
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark import TaskContext

from tests.support.compare import assert_same_rows, settings
from tests.support.parallel import get_selected_params, run_concurrently
from tests.support.streams import FileStreamSource
from tests.support.tables import (
    START,
    control_rows,
    make_log_rows,
    row_line,
    schema_line,
)
from wakeline.location import Location
from wakeline.operators.initial_load import to_snapshot_rows
from wakeline.operators.schema_events import COLUMNS_TYPE
from wakeline.sources.tables import INVOICE_KEY, SCHEMAS
from wakeline.streaming.ordered_log import LINE_COLUMNS, OrderedLog
from wakeline.streaming.purchase_view import PurchaseViewJob
from wakeline.streaming.replica_jobs import LiveTotalsJob
from wakeline.streaming.sync import SyncJob
from wakeline.streaming.target_sync import TargetSyncJob

COLUMNS = {"id": "INT", "fee": "TEXT"}


def create(db, tbl="t"):
    return schema_line(f"CREATE TABLE {tbl}", tbl, COLUMNS, db=db)


def insert(db, key, fee="paid", tbl="t"):
    return row_line("c", tbl, {"id": key, "fee": fee}, db=db)


class SyncTestHarness:
    """A file stream source and an output folder for one test scenario."""

    def __init__(self, spark, path, table="change_log"):
        self.spark, self.path = spark, path
        self.inbox = FileStreamSource(spark, path / "inbox", table)
        self.folder = Location(spark, str(path / "output"))

    def job(self, *dbs, kind=SyncJob, **options):
        return kind(
            self.spark.createDataFrame(control_rows(*dbs), SCHEMAS["sync_config"]),
            self.folder,
            **options,
        )

    def deliver(self, lines):
        return self.inbox.deliver(make_log_rows(lines))

    def spoil(self, db):
        """Corrupt a database's Parquet files so that any read fails. Return a function that restores them."""
        files = {
            path: path.read_bytes()
            for path in Path(self.folder.path).glob(f"**/database={db}/**/*.parquet")
        }
        assert files
        for path, content in files.items():
            path.write_bytes(b"x" * len(content))

        def restore():
            assert set(
                Path(self.folder.path).glob(f"**/database={db}/**/*.parquet")
            ) == set(files)
            for path, content in files.items():
                path.write_bytes(content)

        return restore


def check_new_member_is_backfilled_without_new_events(harness):
    stream = harness.deliver([create("a"), create("b"), insert("a", 1), insert("b", 1)])
    assert_same_rows(
        harness.job("a").run(stream).replicas.counts().select("db"), [("a",)]
    )
    restore = harness.spoil("a")
    job = harness.job("a", "b").run(stream)
    restore()
    assert_same_rows(job.notices.latest().select("db", "tbl"), [("b", "t")])
    replicas = harness.job("a", "b").run(harness.deliver({5: insert("b", 2)})).replicas
    assert_same_rows(
        replicas.counts(), [("a", "t", 1, 1, 0, 3), ("b", "t", 2, 2, 0, 5)]
    )


def check_new_member_with_new_events_is_written_once(harness):
    # Synthetic invalid lines: null payload, malformed JSON, missing key and missing database.
    invalid = [None, '{"op":', insert("b", None), insert(None, 1)]
    harness.job("a", None).run(
        harness.deliver(
            [create("a"), create("b"), insert("a", 1), insert("b", 1), *invalid]
        )
    )
    job = harness.job("b", None).run(
        harness.deliver(
            {4: insert("b", 1), 9: insert("b", 2, None), 10: insert("a", 2)}
        )
    )
    assert len(list(Path(harness.folder.path).glob("replicas/rows/*/database=b"))) == 1
    assert_same_rows(
        job.replicas.counts(), [("a", "t", 1, 1, 0, 3), ("b", "t", 2, 2, 0, 9)]
    )
    assert_same_rows(
        job.replicas.contents(),
        [("a", "t", "fee,id", 1, 2, 5, 3), ("b", "t", "fee,id", 2, 3, 6, 9)],
    )
    assert_same_rows(
        job.quarantine.read().select("seq", "reason"),
        [(5, "not_object"), (6, "not_object"), (7, "no_key"), (8, "no_source")],
    )
    assert_same_rows(job.notices.latest().select("db", "tbl"), [("b", "t")])


def check_new_member_syncs_to_target_on_replayed_batch(harness):
    stream = harness.deliver([create("b"), insert("b", 1)])
    harness.job("a", kind=TargetSyncJob).run_and_fail(stream)
    job = harness.job("b", kind=TargetSyncJob).run(stream)
    assert_same_rows(
        job.standing().select("seq", "action"), [(1, "create"), (2, "APPEND")]
    )


def check_new_member_syncs_to_target_without_new_events(harness):
    stream = harness.deliver([create("b"), insert("b", 1)])
    harness.job("a", kind=TargetSyncJob).run(stream)
    job = harness.job("b", kind=TargetSyncJob).run(stream)
    assert_same_rows(
        job.standing().select("seq", "action"), [(1, "create"), (2, "APPEND")]
    )


def check_unlisted_database_events_are_not_reread(harness):
    db_names = ["a", "unlisted", "", "a/b", "not/listed"]
    lines = [
        (seq, "row", db, "t", "c", insert(db, 1)) for seq, db in enumerate(db_names)
    ]
    log = OrderedLog(harness.folder)
    log.add(harness.spark.createDataFrame(lines, list(LINE_COLUMNS)), 0)
    harness.spoil("unlisted")
    assert_same_rows(
        log.due(0).lines_of(["a", "", "a/b"]).select("seq"), [(0,), (2,), (3,)]
    )
    assert log.due(0).lines_of([]).isEmpty()


def check_removed_member_pauses_and_resumes_without_data_loss(harness):
    harness.job("b").run(harness.deliver([create("b"), insert("b", 1)]))
    rename = schema_line("RENAME TABLE t TO u", "u", COLUMNS, db="b")
    stream = harness.deliver({3: rename, 4: insert("b", 2, tbl="u")})
    paused_job = harness.job()
    paused_job.run_and_fail(stream)
    assert_same_rows(paused_job.replicas.counts(), [("b", "t", 1, 1, 0, 2)])
    assert_same_rows(
        harness.job("b").run(stream).replicas.counts(), [("b", "u", 2, 2, 0, 4)]
    )


def check_adding_member_fails_without_retained_history(harness):
    stream = harness.deliver([create("b"), insert("b", 1)])
    harness.job("a", retain_unlisted=False).run(stream)
    assert not list(Path(harness.folder.path).rglob("database=b"))
    with pytest.raises(ValueError, match="history of b"):
        harness.job("a", "b").run(stream)


def check_snapshot_loads_once_and_applies_later_changes(harness):
    columns = [(name, "TEXT", None, None) for name in ("depot", "sku", "fee")]
    schema = f"db string, tbl string, key_columns array<string>, columns {COLUMNS_TYPE}"
    tables_df = harness.spark.createDataFrame(
        [("a", tbl, ["depot", "sku"], columns) for tbl in ("t", "empty")], schema
    )
    source_df = harness.spark.createDataFrame(
        [("x|", 1, "old"), ("y", 2, "old")], "depot string, sku int, fee string"
    )
    keys = ("depot", "sku")
    remaining_columns = {"depot": "TEXT", "sku": "INT"}
    lines = {
        10: row_line("c", "t", {"depot": "before the snapshot", "sku": 0}, db="a"),
        11: row_line("d", "t", before={"depot": "y", "sku": 2}, db="a"),
        12: schema_line(
            "ALTER TABLE t DROP COLUMN fee", "t", remaining_columns, keys, db="a"
        ),
        14: row_line("c", "t", {"depot": "after the rename", "sku": 3}, db="a"),
    }
    harness.job("a").load_snapshot(
        tables_df, to_snapshot_rows(source_df, "a", "t"), 10
    ).run(harness.deliver(lines))
    late_stream = harness.deliver(
        {13: schema_line("RENAME TABLE t TO u", "u", remaining_columns, keys, db="a")}
    )
    job = (
        harness.job("a")
        .load_snapshot(tables_df, to_snapshot_rows(source_df.limit(0), "a", "t"), 99)
        .run(late_stream)
    )
    assert job.hand_over() == 10
    assert_same_rows(
        job.replicas.cells(),
        [("a", "u", r"x\||1", *cell, 10) for cell in (("depot", "x|"), ("sku", "1"))],
    )
    assert job.replicas.table("a", "empty").columns == ["depot", "sku", "fee"]


def check_late_rename_and_create_rewrite_only_affected_database(harness):
    harness.job("a", "b").run(
        harness.deliver(
            {
                1: create("a"),
                2: create("b"),
                3: insert("a", 1),
                5: insert("a", 2),
                6: insert("b", 1),
            }
        )
    )
    restore = harness.spoil("b")
    late_events = {
        4: schema_line("RENAME TABLE t TO u", "u", COLUMNS, db="a"),
        7: create("a", "v"),
        8: insert("a", 3, tbl="v"),
    }
    job = harness.job("a", "b").run(harness.deliver(late_events))
    restore()
    assert_same_rows(
        job.replicas.counts().select("tbl", "last_seq"), [("u", 3), ("v", 8), ("t", 6)]
    )
    for tbl, key in (("u", "1"), ("v", "3")):
        stored_df = harness.spark.read.parquet(
            f"{harness.folder.path}/replicas/rows/batch=1/database=a/table={tbl}"
        )
        assert_same_rows(stored_df.select("row_key"), [(key,)])


def check_new_buyer_updates_view_only_for_affected_database(harness):
    lines = [create(db, tbl) for db in "ab" for tbl in ("purchase", "buyer")]
    lines += [row_line("c", "purchase", {"id": 1, "buyer_id": 7}, db=db) for db in "ab"]
    PurchaseViewJob(harness.folder).run(harness.deliver(lines))
    restore = harness.spoil("b")
    job = PurchaseViewJob(harness.folder).run(
        harness.deliver({9: row_line("c", "buyer", {"id": 7, "name": "n"}, db="a")})
    )
    restore()
    assert_same_rows(job.view().select("db", "buyer_name"), [("a", "n"), ("b", None)])


def check_retracted_max_recomputes_totals_only_for_affected_database(harness):
    def make_change(seq, db, key, amount):
        row = {INVOICE_KEY: key, "amount": amount}
        return {
            "seq": seq,
            "db": db,
            "op": "c",
            "committed_at": START,
            "received_at": START,
            "after_row": row,
        }

    source = FileStreamSource(harness.spark, harness.path / "typed", "invoice_changes")
    job = LiveTotalsJob(INVOICE_KEY, "pay_status", "amount", harness.folder)
    job.run(
        source.deliver(
            [
                make_change(1, "a", 1, 9),
                make_change(2, "a", 2, 5),
                make_change(3, "b", 1, 4),
            ]
        )
    )
    restore = harness.spoil("b")
    job.run(source.deliver([make_change(4, "a", 1, 1)]))
    restore()
    assert_same_rows(job.totals(), [("a", None, 2, 6, 5), ("b", None, 1, 4, 4)])


def check_target_receives_ddl_first_and_only_latest_writes(harness):
    call_log = harness.path / "calls"

    def record_call(call):
        with open(call_log, "a") as file:
            print(call, file=file)

    def connect():
        cursor = SimpleNamespace(
            execute=lambda sql: sql.startswith("USE") or record_call(sql[:11]),
            close=list,
        )
        return SimpleNamespace(
            cursor=lambda: cursor, commit=list, rollback=list, close=list
        )

    def send(path, headers, body):
        record_call(f"{headers['merge_type']} {json.loads(body)}")

    def sync_and_get_calls(lines):
        call_log.write_text("")
        stream = harness.deliver(lines)
        for _ in range(2):
            harness.job("a", kind=TargetSyncJob, connect=connect, send=send).run(stream)
        return call_log.read_text().splitlines()

    harness.path.mkdir()
    reinsert = {
        2: insert("a", 1),
        4: row_line("d", "t", before={"id": 1}, db="a"),
        5: insert("a", 1, "again"),
    }
    key_change = {
        6: insert("a", 2),
        8: row_line("u", "t", {"id": 3, "tip": 1}, {"id": 2}, db="a"),
    }
    statement, *loads = sync_and_get_calls({1: create("a"), **reinsert, **key_change})
    assert statement == "CREATE TABL"
    assert sorted(loads) == [
        "APPEND [{'id': 1, 'fee': 'again'}]",
        "DELETE [{'id': 2}]",
        "MERGE [{'id': 3, 'tip': 1}]",
    ]

    late_add_column = schema_line(
        "ALTER TABLE t ADD COLUMN tip INT", "t", COLUMNS | {"tip": "INT"}, db="a"
    )
    statement, *loads = sync_and_get_calls(
        {3: insert("a", 1, "stale"), 7: late_add_column}
    )
    assert (statement, sorted(loads)) == (
        "ALTER TABLE",
        ["DELETE [{'id': 2}]", "MERGE [{'id': 3, 'tip': 1}]"],
    )


CHECKS = {
    name.removeprefix("check_"): check
    for name, check in dict(globals()).items()
    if name.startswith("check_")
}


@pytest.fixture(scope="module")
def outcomes(request, spark, tmp_path_factory):
    names = [case["name"] for case in get_selected_params(request, test_sync)]
    tmp_dir = tmp_path_factory.mktemp("lifecycle")
    return run_concurrently(
        lambda name: CHECKS[name](SyncTestHarness(spark, tmp_dir / name)), names
    )


@pytest.mark.parametrize("name", CHECKS)
def test_sync(outcomes, name):
    outcomes[name].result()


def test_hot_table_writes_are_distributed_across_tasks(spark, tmp_path):
    def send(path, headers, body):
        (
            tmp_path / f"sent-{TaskContext.get().partitionId()}-{headers['label']}"
        ).write_bytes(body)

    harness = SyncTestHarness(spark, tmp_path)
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        job = harness.job("a", kind=TargetSyncJob, max_bytes=60, send=send)
        job.run(
            harness.deliver([create("a"), *(insert("a", key) for key in range(1500))])
        )
    requests = list(tmp_path.glob("sent-*"))
    assert sorted(
        row["id"] for request in requests for row in json.loads(request.read_bytes())
    ) == list(range(1500))
    assert len({request.name.split("-")[1] for request in requests}) > 2
