"""Test that a sync does not re-read its output for information that was available at write time."""

from __future__ import annotations

from types import SimpleNamespace

import pytest

from tests.support.compare import assert_same_rows
from tests.support.streams import FileStreamSource
from tests.support.tables import (
    control_rows,
    make_log_rows,
    row_line,
    schema_line,
    write_dataset,
)
from wakeline.location import Location
from wakeline.plans.sync import sync_rebuild_from_files
from wakeline.sinks.folders import BatchFolder
from wakeline.sinks.journal import Journal, SeqRange
from wakeline.sinks.replicas import ReplicaSet
from wakeline.sources.tables import SCHEMAS
from wakeline.streaming.ordered_log import OrderedLog
from wakeline.streaming.target_sync import TargetSyncJob

# Synthetic change log. The last lines are intentionally keyless, unlisted, malformed or null.
LINES = [
    *(schema_line(f"CREATE TABLE {tbl}", tbl, {"id": "INT"}) for tbl in ("t", "idle")),
    row_line("c", "t", {"id": 1}),
    row_line("u", "t", {"id": 2}, {"id": 1}),
    row_line("c", "idle", {"id": None}),
    row_line("c", "t", {"id": 1}, db="unlisted"),
    row_line("c", "unknown", {"id": 1}),
    '{"op":',
    None,
]


@pytest.fixture
def control(spark):
    return spark.createDataFrame(
        control_rows("shop", "shop", None), SCHEMAS["sync_config"]
    )


def make_decoded_lines(spark, seqs):
    seq_df = spark.createDataFrame([(seq,) for seq in seqs], "seq bigint")
    return seq_df.selectExpr(
        "seq",
        "'row' AS shape",
        "'shop' AS db",
        "'t' AS tbl",
        "'c' AS op",
        "'{}' AS payload",
    )


@pytest.mark.parametrize("mounted", [True, False])
def test_first_batch_seq_range_is_computed_without_rereading(
    spark, tmp_path, monkeypatch, mounted
):
    if not mounted:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.journals.link./root", tmp_path.as_uri()
        )
    folder = Location(
        spark, f"{tmp_path if mounted else 'viewfs://journals/root'}/journal"
    )
    monkeypatch.delattr(SeqRange, "of")
    OrderedLog(folder).add(make_decoded_lines(spark, [7, 3, 7, None]), 0)
    assert Journal(folder / "lines").span(0) == SeqRange(3, 7)

    OrderedLog(folder).add(make_decoded_lines(spark, [3, 5, 7]), 1)
    assert_same_rows(OrderedLog(folder).lines(1).select("seq"), [(5,)])


@pytest.mark.parametrize("seqs", [[], [None]])
def test_first_batch_without_seqs_has_empty_seq_range(spark, folder, seqs):
    OrderedLog(folder).add(make_decoded_lines(spark, seqs), 0)
    assert Journal(folder / "lines").span(0) == SeqRange(0, -1)


def test_requests_are_reread_for_notifications_only_after_restart(
    spark, control, folder, tmp_path
):
    def fail_write(notifications_df, batch_id):
        assert not notifications_df.inputFiles()
        assert_same_rows(notifications_df.select("db", "tbl"), [("shop", "t")])
        raise ConnectionError("made-up failure")

    stream = FileStreamSource(spark, tmp_path / "inbox", "change_log").deliver(
        make_log_rows(LINES) * 2
    )
    job = TargetSyncJob(control, folder)
    job.notices = SimpleNamespace(write=fail_write)
    with pytest.raises(ConnectionError, match="made-up failure"):
        job.run(stream)
    assert_same_rows(
        TargetSyncJob(control, folder).run(stream).notices.read().select("db", "tbl"),
        [("shop", "t")],
    )


def test_rebuild_reports_line_outcomes_in_one_pass_without_reading_replicas(
    spark, folder, tmp_path, capsys
):
    data = write_dataset(
        tmp_path,
        sync_config=control_rows("shop", "shop", None),
        change_log=make_log_rows(LINES) * 2,
    )
    outcomes_df = sync_rebuild_from_files(spark, data.path, folder.path)
    unapplied = {
        1: "schema",
        2: "schema",
        5: "no_key",
        6: "unlisted",
        7: "no_table",
        8: "malformed",
        9: "malformed",
    }
    assert_same_rows(
        outcomes_df,
        [
            (3, "spent", "t"),
            (4, "current", "t"),
            *((*line, None) for line in unapplied.items()),
        ],
    )
    assert_same_rows(
        ReplicaSet(folder / "replicas").counts(),
        [("shop", "t", 1, 2, 1, 4), ("shop", "idle", 0, 0, 0, None)],
    )
    assert_same_rows(
        BatchFolder(folder / "quarantine").latest().select("seq"),
        [(5,), (7,), (8,), (9,)],
    )

    outcomes_df.explain()
    scans = [
        line
        for line in capsys.readouterr().out.split("Initial Plan")[-1].splitlines()
        if "Scan " in line
    ]
    assert (
        sum("unapplied" in scan for scan in scans) == 1 and not outcomes_df.inputFiles()
    )
