"""Tests for the CLI, run in the shared test SparkSession."""

from __future__ import annotations

import pytest

from tests.expected import capture, sync, tail
from tests.support.compare import assert_same_rows
from tests.support.tables import make_log_rows, row_line, schema_line, write_rows
from wakeline.cli import main
from wakeline.plans import get_all_plans
from wakeline.sinks.folders import BatchFolder
from wakeline.sinks.replicas import ReplicaSet
from wakeline.sinks.typed_tables import TypedTables
from wakeline.sources.archive import write_archive
from wakeline.sources.tables import read_table, table_path


@pytest.fixture
def folders(folder):
    return [
        "--output",
        f"{folder.path}/output",
        "--progress",
        f"{folder.path}/progress",
    ]


def test_help_lists_every_plan(capsys):
    with pytest.raises(SystemExit):
        main(["run", "--help"])
    assert set(get_all_plans()) <= set(capsys.readouterr().out.split())


def test_run_accepts_plan_parameters_as_options(spark, sample, folder):
    main(
        [
            "run",
            "capture_filter",
            sample.path,
            "--patterns",
            "wallet",
            "--result",
            folder.path,
        ]
    )
    expected = [row for row in capture.capture_filter(sample) if row[2] == "wallet"]
    assert_same_rows(spark.read.parquet(folder.path), expected)


def test_sync_and_publish(sample, folder, folders):
    control_path, log_path = (
        table_path(sample.path, name) for name in ("sync_config", "change_log")
    )
    main(["sync", "--control", control_path, "--input", log_path, *folders])
    assert_same_rows(
        ReplicaSet(folder / "output" / "replicas").counts(),
        sync.sync_job_restart(sample),
    )
    main(
        [
            "publish",
            "--input",
            f"{folder.path}/output",
            "--output",
            f"{folder.path}/typed",
        ]
    )
    assert_same_rows(
        TypedTables(folder / "typed").columns(), sync.sync_typed_replicas(sample)
    )


def test_sync_reads_csv_control_table_and_delivers_to_target(folder, folders, tmp_path):
    (tmp_path / "members.csv").write_text("member_id,sync_table\nshop,t\n")
    lines = [
        schema_line("CREATE TABLE t", "t", {"id": "INT"}),
        row_line("c", "t", {"id": 1}),
    ]
    write_rows(tmp_path / "log.parquet", "change_log", make_log_rows(lines))
    control_args = [
        "--control",
        f"{tmp_path}/members.csv",
        "--control-format",
        "csv",
        "--control-options",
        '{"header": true}',
    ]
    main(
        [
            "sync",
            *control_args,
            "--input",
            f"{tmp_path}/log.parquet",
            "--deliver",
            *folders,
        ]
    )
    requests = BatchFolder(
        folder / "output" / "target" / "requests", file_format="json"
    ).read()
    assert_same_rows(
        requests.select("path", "body"), [("/api/shop/t/_stream_load", '[{"id": 1}]')]
    )


def test_rebuild_produces_same_replicas_as_sync(spark, sample, folder):
    archive = folder / "archive"
    control_path = table_path(sample.path, "sync_config")
    write_archive(read_table(spark, sample.path, "change_log"), archive)
    main(
        [
            "rebuild",
            "--control",
            control_path,
            "--archive",
            archive.path,
            "--output",
            folder.path,
        ]
    )
    assert_same_rows(ReplicaSet(folder / "replicas").cells(), sync.sync_job(sample))


def test_tail_prints_each_change_once_across_runs(sample, folders, capsys):
    source_args = [
        "--input",
        table_path(sample.path, "tail_records"),
        "--db",
        "campus",
        "--tables",
        "source",
        "student",
    ]
    for _ in range(2):
        main(["tail", *source_args, "--start", "2024-03-08", "--console", *folders])
    printed = [
        line
        for line in capsys.readouterr().err.split("\n")
        if line.startswith("------>")
    ]
    assert printed == [
        f"------> ({str(flag).lower()},{row})"
        for _, _, flag, row in tail.tail_job(sample)
    ]
