"""Test scalability: hot key distribution, broadcast size limits, column pruning and predicate pushdown."""

from __future__ import annotations

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support.compare import assert_same_rows, settings
from wakeline.operators.chains import resolve_chains
from wakeline.operators.envelopes import extract_change_headers
from wakeline.operators.ordered import (
    HOT_ROWS_SETTING,
    min_fold,
    nearest,
    with_running_aggregates,
    total,
)
from wakeline.operators.sizing import BROADCAST_BYTES_SETTING, prepare_lookup_side
from wakeline.plans import capture, loads, members, monitoring, snapshots
from wakeline.sinks.folders import with_table_partitions
from wakeline.sources.tables import read_table
from wakeline.workspace import materialize, get_shared_folder

NUM_ROWS = 90_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame where a third of the rows have a null key and tie in pairs on the ordering column."""
    key = F.when(F.col("id") % 3 > 0, F.col("id") % 1000)
    df = spark.range(NUM_ROWS).select(
        key.alias("key"), F.expr("id div 6").alias("at"), F.hash("id").alias("value")
    )
    with settings(
        spark,
        {
            HOT_ROWS_SETTING: "5000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        },
    ):
        yield df


def test_hot_key_is_distributed_across_partitions(skewed):
    summed_df = with_running_aggregates(
        skewed, ["key"], "at", before={"sum": total(F.col("value"))}
    )
    tagged_df = materialize(summed_df.withColumn("task", F.spark_partition_id()))
    partition_counts = [
        row["count"]
        for row in tagged_df.where("key IS NULL").groupBy("task").count().collect()
    ]
    assert (
        sum(partition_counts) == NUM_ROWS / 3 and max(partition_counts) < NUM_ROWS / 9
    )


def test_hot_table_is_written_by_multiple_tasks(skewed):
    df = skewed.selectExpr("'shop' AS db", "coalesce(string(key), 'hot') AS tbl", "at")
    partition_counts_df = (
        with_table_partitions(df, "at").groupBy(F.spark_partition_id()).count()
    )
    assert max(row["count"] for row in partition_counts_df.collect()) < NUM_ROWS / 5


def test_running_aggregates_match_window_functions(skewed):
    value, order_col = F.col("value"), F.col("at")
    asc_window = (
        Window.partitionBy("key")
        .orderBy("at")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    desc_window = (
        Window.partitionBy("key")
        .orderBy(order_col.desc())
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    expected_cols = (
        F.zeroifnull(F.sum(value).over(asc_window)),
        F.max(order_col).over(asc_window),
        F.min(value).over(desc_window),
    )
    result_df = with_running_aggregates(
        skewed,
        ["key"],
        "at",
        {"sum": total(value), "last": nearest(order_col)},
        {"least": min_fold(value)},
    )
    assert (
        result_df.count() == NUM_ROWS
        and result_df.exceptAll(skewed.select("*", *expected_cols)).isEmpty()
    )


def test_long_chain_is_fully_resolved(spark):
    edges_df = spark.range(500).selectExpr(
        "id AS node", "id + 1 AS next", "1 AS weight", "id AS label"
    )
    assert_same_rows(
        resolve_chains(edges_df), [(node, 500 - node, 499) for node in range(500)]
    )


@pytest.mark.parametrize(
    ("limit", "join"), [("100000", "BroadcastHashJoin"), ("1000", "SortMergeJoin")]
)
def test_lookup_side_is_broadcast_only_within_size_limit(spark, plan_of, limit, join):
    with settings(spark, {BROADCAST_BYTES_SETTING: limit}):
        assert join in plan_of(
            spark.range(10).join(prepare_lookup_side(spark.range(1000)), "id")
        )


def test_log_line_is_parsed_once(spark, sample, plan_of):
    """The second parse in the query plan is a fallback on the payload outline and runs only if the first fails."""
    headers_df = extract_change_headers(read_table(spark, sample.path, "change_log"))
    assert (
        plan_of(headers_df.where("db = 'shop_1' AND ts_ms > 0")).count("parseJson") == 2
    )


@pytest.mark.parametrize(
    "plan",
    [
        members.replica_totals,
        capture.decode_row_changes,
        snapshots.normalize_table,
        loads.unbatch_rows,
    ],
)
def test_plan_avoids_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, sample, plan_of, plan
):
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop",
        plan_of(plan(spark, sample.path)),
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample, plan_of):
    assert "row_data" not in plan_of(loads.load_label_audit(spark, sample.path))
    assert "stream_key" not in plan_of(
        monitoring.replication_lag_percentiles(spark, sample.path)
    )
    assert 'StringContains(payload,"wallet")' in plan_of(
        capture.extract_typed_table(spark, sample.path)
    )


def test_checkpoints_use_configured_directory(spark):
    materialize(spark.range(1))
    assert (
        spark.conf.get("spark.checkpoint.dir") in spark.sparkContext.getCheckpointDir()
    )


def test_cluster_requires_shared_checkpoint_directory():
    cluster_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master="yarn", getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(cluster_session)
