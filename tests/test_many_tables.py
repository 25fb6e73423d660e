"""Tests that sync cost scales with row count rather than with the number of databases and tables."""

from __future__ import annotations

from contextlib import contextmanager

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, settings
from tests.support.streams import FileStreamSource
from tests.support.tables import control_rows, make_log_rows, row_line, schema_line
from wakeline.functions.binding import is_among
from wakeline.location import Location
from wakeline.operators.ordered import get_latest_by_key
from wakeline.sinks.journal import Journal
from wakeline.sinks.keyed import PART_BYTES_SETTING, KeyedTable, build_database_layout
from wakeline.sources.tables import SCHEMAS
from wakeline.streaming.ordered_log import OrderedLog
from wakeline.streaming.sync import SyncJob
from wakeline.streaming.target_sync import TargetSyncJob


@pytest.fixture
def many(spark):
    return max(200, 8 * spark.sparkContext.defaultParallelism)


@contextmanager
def stages_narrower_than(spark, tasks):
    def get_next_stage_id():
        return (
            spark.sparkContext.parallelize([0], 1)
            .map(lambda _: TaskContext.get().stageId())
            .first()
        )

    first_stage_id = get_next_stage_id()
    yield
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    stages = map(
        spark.sparkContext.statusTracker().getStageInfo,
        range(first_stage_id, get_next_stage_id()),
    )
    assert max(stage.numTasks for stage in stages if stage) < tasks


def make_keyed_table(folder):
    return KeyedTable(
        folder,
        lambda df: get_latest_by_key(df, ["db", "id"], "seq"),
        build_database_layout("id"),
    )


def make_row_changes(spark, num_rows, db_expr, seq_expr="id"):
    columns = (
        "'row' AS shape",
        "'t' AS tbl",
        "'c' AS op",
        "'{}' AS payload",
        "string(id) AS read_key",
    )
    return spark.range(num_rows).selectExpr(
        f"{seq_expr} AS seq", f"{db_expr} AS db", *columns
    )


def test_keyed_table_avoids_one_task_per_partition_directory(spark, folder, many):
    table = make_keyed_table(folder)
    df = spark.range(many).selectExpr("concat('db', id) AS db", "id")
    original_conf = spark.conf.getAll
    with stages_narrower_than(spark, many / 2):
        for batch_id in range(2):
            table.merge(df.withColumn("seq", F.lit(batch_id)), batch_id)
        assert_same_rows(table.read(), [(f"db{key}", key, 1) for key in range(many)])
    assert table.read().sparkSession is spark and spark.conf.getAll == original_conf


@pytest.mark.parametrize("mounted", [True, False])
def test_handles_special_names_and_splits_large_partitions_on_any_filesystem(
    spark, tmp_path, mounted
):
    if not mounted:
        spark._jsc.hadoopConfiguration().set(
            "fs.viewfs.mounttable.tables.link./root", tmp_path.as_uri()
        )
    table = make_keyed_table(
        Location(spark, f"{tmp_path if mounted else 'viewfs://tables/root'}/two words")
    )
    edge_cases = [(db, 0, 0) for db in (None, "", "a/b", "007", "é")]
    large_df = spark.range(20_000).selectExpr(
        "'large' AS db", "id", "xxhash64(id) AS seq"
    )
    with settings(spark, {PART_BYTES_SETTING: "60000"}):
        table.merge(large_df, 0)
        table.merge(
            spark.createDataFrame(edge_cases, "db string, id bigint, seq bigint"), 1
        )
    assert (
        sum(part.startswith("database=large/") for part in table.parts())
        == len(table.parts()) - len(edge_cases)
        > 4
    )
    assert_same_rows(table.read(), [*edge_cases, *map(tuple, large_df.collect())])


def test_databases_to_rebuild_are_filtered_with_inset(spark, folder, many, capsys):
    log = OrderedLog(folder)
    log.add(make_row_changes(spark, many, "concat('db ', id)"), 0)
    log.add(make_row_changes(spark, 2, "concat('db ', id)", f"id + {many}"), 1)
    pending_df = log.due(
        1, spoiled=[f"db {index}" for index in range(0, many, 2)]
    ).lines
    assert_same_rows(
        pending_df.select("seq"),
        [(seq,) for seq in (*range(0, many, 2), many, many + 1)],
    )
    pending_df.explain("formatted")
    plan = capsys.readouterr().out
    assert "INSET" in plan and "RLIKE" not in plan


def test_is_among_handles_special_characters(spark):
    names = ["plain", "it's", "back\\slash", "${env:HOME}", "é", ""]
    df = spark.createDataFrame(
        [(name,) for name in (*names, "other", None)], "db string"
    )
    assert_same_rows(df.filter(is_among("db", names)), [(name,) for name in names])
    assert df.filter(~is_among("db", [])).count() == len(names) + 2


def test_deduplicates_across_batches_without_shuffle(spark, folder, many, capsys):
    journal = Journal(folder, ["db"], dealt_by="seq")
    journal.add(make_row_changes(spark, many, "string(id % 3)"), 0)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        unseen_df = journal.unseen(
            make_row_changes(spark, many + 2, "string(id % 3)"), 1
        )
        unseen_df.explain()
        assert_same_rows(unseen_df.select("seq"), [(many,), (many + 1,)])
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_large_database_snapshot_is_written_by_multiple_tasks(spark, folder):
    log = OrderedLog(folder)
    log.add_snapshot(make_row_changes(spark, 8000, "'large'", "10L"), spark.range(0), 0)
    rows_per_file = [
        spark.read.parquet(file).count() for file in log.lines(0).inputFiles()
    ]
    assert sum(rows_per_file) == 8000 and max(rows_per_file) < 2000


def run_sync_job(job_cls, folder, tmp_path, lines):
    control = folder.spark.createDataFrame(control_rows("shop"), SCHEMAS["sync_config"])
    return job_cls(control, folder).run(
        FileStreamSource(folder.spark, tmp_path / "inbox", "change_log").deliver(
            make_log_rows(lines)
        )
    )


def test_target_sync_retains_before_image_only_to_delete_old_key(folder, tmp_path):
    lines = [
        schema_line("CREATE TABLE t", "t", {"id": "INT", "fee": "INT"}),
        row_line("u", "t", {"id": 1, "fee": 6}, {"id": 1, "fee": 5}),
        row_line("u", "t", {"id": 3}, {"id": 2}),
    ]
    job = run_sync_job(TargetSyncJob, folder, tmp_path, lines)
    assert_same_rows(
        job.replicas.rows.read().filter("row_key = '1'").select("logged.old_image"),
        [(None,)],
    )
    assert_same_rows(
        job.standing().filter("entry_no = 0").select("action", "row_json"),
        [
            ("MERGE", '{"id": 1, "fee": 6}'),
            ("DELETE", '{"id": 2}'),
            ("MERGE", '{"id": 3}'),
        ],
    )


def test_sync_of_mixed_size_events_uses_fewer_tasks_than_tables(
    spark, folder, tmp_path, many
):
    notes = {f"t{index}": "x" * (800 + index) for index in range(many)}
    lines = [
        schema_line(f"CREATE TABLE {tbl}", tbl, {"id": "INT", "note": "TEXT"})
        for tbl in notes
    ]
    lines += [
        row_line("c", tbl, {"id": 1, "note": note}) for tbl, note in notes.items()
    ]
    with stages_narrower_than(spark, many / 2):
        cells = run_sync_job(SyncJob, folder, tmp_path, lines).replicas.cells()
        assert_same_rows(
            cells.filter("column_name = 'note'").select("tbl", "cell"),
            list(notes.items()),
        )
