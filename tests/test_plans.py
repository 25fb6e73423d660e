"""Compare every plan with its brute-force reference implementation on sample, edge-case and empty datasets."""

from __future__ import annotations

import inspect
import json
from bisect import bisect_left, bisect_right
from datetime import datetime, timedelta
from importlib import import_module
from pathlib import Path

import duckdb
import pytest

from tests.expected import loads as expected_loads
from tests.expected import monitoring as expected_monitoring
from tests.expected.sync import arrival_batches, sync_job
from tests.expected.terms import (
    EPOCH,
    canonical,
    canonical_text,
    group_by,
    to_epoch_millis,
)
from tests.support.compare import assert_same_rows, column_types, collect_rows, settings
from tests.support.parallel import get_selected_params, run_concurrently
from tests.support.tables import (
    control_rows,
    make_log_rows,
    row_line,
    schema_line,
    write_dataset,
)
from tests.support.target import check_deliveries
from wakeline.operators.as_of import PROBED_VERSIONS_SETTING
from wakeline.operators.ordered import HOT_ROWS_SETTING
from wakeline.operators.sizing import BROADCAST_BYTES_SETTING
from wakeline.operators.spool import validate_fragments
from wakeline.plans import get_all_plans, loads, monitoring
from wakeline.plans.sql import list_sql_plans, build_plan_sql
from wakeline.sources.tables import SCHEMAS, table_path
from wakeline.workspace import materialize

PLANS = get_all_plans()
COLUMN_TYPES = (
    (Path(__file__).parent / "expected" / "column_types.txt").read_text().splitlines()
)

# JSON columns with unspecified formatting, followed by columns whose values are implementation-defined.
JSON_COLUMNS = {
    "sync_row_loads": ["body"],
    "decode_row_changes": ["image"],
    "encode_envelopes": ["envelope"],
    "latest_per_key": ["image"],
    "recover_undefined_rows": ["image"],
    "tumbling_batches": ["images"],
    "topic_keyed_sink": ["msg_value"],
}
NON_COMPARABLE_COLUMNS = ("load_label", "source_checksum", "replica_checksum")

APPROXIMATE_PLANS = ["column_profile", "distinct_changed_keys"]
IMPLEMENTATION_DEFINED_PLANS = ["spool_batches", "sync_to_target"]
INEXACT_PLANS = {
    *APPROXIMATE_PLANS,
    *IMPLEMENTATION_DEFINED_PLANS,
    "replication_lag_percentiles",
    "load_time_model",
    "change_volume_forecast",
}
EXACT_PLANS = [name for name in PLANS if name not in INEXACT_PLANS]

# Low thresholds force small datasets through the code paths for large and skewed data.
LARGE_SCALE_CONF = {
    HOT_ROWS_SETTING: "3",
    PROBED_VERSIONS_SETTING: "1",
    BROADCAST_BYTES_SETTING: "-1",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}

# Plans that run their own ordered scan or as-of join, so their execution strategy depends on data size and skew.
ADAPTIVE_PLANS = [
    "sync_job",
    "sync_rebuild_from_files",
    "modify_column_casts",
    "column_history",
    "table_rename_lineage",
    "target_type_overflow",
    "latest_per_key",
    "purchase_buyer_as_of",
    "late_changes",
    "new_table_backfill",
    "snapshot_scan",
    "snapshot_split_points",
    "replica_reconcile",
    "row_history",
    "key_change_lineage",
    "lost_change_detection",
    "retraction_stream",
    "size_bounded_batches",
    "load_order_violations",
    "load_watermarks",
    "capture_backlog",
    "arrival_disorder",
]


def expected_rows(name, data):
    module_name = inspect.getmodule(PLANS[name]).__name__.rpartition(".")[2]
    return list(getattr(import_module(f"tests.expected.{module_name}"), name)(data))


def check_result(result_df, name, data):
    assert_same_rows(
        result_df.drop(*NON_COMPARABLE_COLUMNS),
        expected_rows(name, data),
        JSON_COLUMNS.get(name, ()),
    )


@pytest.fixture(scope="module")
def result_of(request, spark):
    """Return a function that gets a plan's result for a dataset.

    Plans selected for the brute-force comparison run concurrently up front, and their results are cached.
    """
    cases = get_selected_params(request, test_plan_matches_brute_force)
    plan_dataset_pairs = [
        (case["name"], request.getfixturevalue(case["data"])) for case in cases
    ]

    def run_plan(pair):
        return materialize(PLANS[pair[0]](spark, pair[1].path))

    futures = run_concurrently(run_plan, plan_dataset_pairs)
    return lambda *pair: futures[pair].result() if pair in futures else run_plan(pair)


@pytest.fixture(scope="module")
def checks_as_if_large(request, spark, awkward):
    names = [
        case["name"]
        for case in get_selected_params(
            request, test_plan_is_unchanged_by_the_strategies_for_large_data
        )
    ]
    with settings(spark, LARGE_SCALE_CONF):
        return run_concurrently(
            lambda name: check_result(PLANS[name](spark, awkward.path), name, awkward),
            names,
        )


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_plan_matches_brute_force(result_of, data, name):
    check_result(result_of(name, data), name, data)


@pytest.mark.parametrize("name", PLANS)
def test_plan_has_expected_column_types(result_of, empty, name):
    assert f"{name}: {column_types(result_of(name, empty))}" in COLUMN_TYPES


def test_target_deliveries_reproduce_sync_replicas(result_of, data):
    check_deliveries(result_of("sync_to_target", data).collect(), data)


@pytest.mark.parametrize("name", list_sql_plans())
def test_plan_matches_its_sql(result_of, sample, name):
    with duckdb.connect() as conn:
        for table in SCHEMAS:
            conn.read_parquet(table_path(sample.path, table)).create_view(table)
        expected = conn.sql(build_plan_sql(name))
        result_df = result_of(name, sample)
        assert result_df.columns == expected.columns
        assert_same_rows(result_df, expected.fetchall())


@pytest.mark.parametrize("name", ["sync_row_loads", "bulk_load_job"])
def test_load_labels_are_unique_and_deterministic(spark, result_of, awkward, name):
    first_run_rows = collect_rows(result_of(name, awkward))
    assert len({row[-1] for row in first_run_rows}) == len(first_run_rows)
    assert_same_rows(PLANS[name](spark, awkward.path), first_run_rows)


def test_sync_of_captured_lines_matches_sync_of_full_log(spark, awkward, tmp_path):
    event_without_source = json.dumps(
        {
            "historyRecord": json.loads(
                schema_line("CREATE TABLE t", "t", {"id": "INT"})
            )["historyRecord"]
        }
    )
    max_seq = max(row.seq for row in awkward.rows("change_log"))
    extra_rows = [
        {"seq": max_seq + n, "payload": line}
        for n, line in enumerate(
            [event_without_source, row_line("c", "t", {"id": 1})], 1
        )
    ]
    config_rows = control_rows("shop", *awkward.listed)
    log_rows = [*map(vars, awkward.rows("change_log")), *extra_rows]
    full_dataset = write_dataset(
        tmp_path / "whole", sync_config=config_rows, change_log=log_rows
    )
    captured_rows = [
        row.asDict()
        for row in PLANS["schema_event_capture"](spark, full_dataset.path).collect()
    ]
    captured_dataset = write_dataset(
        tmp_path / "captured", sync_config=config_rows, change_log=captured_rows
    )
    assert (
        list(sync_job(captured_dataset))
        == list(sync_job(full_dataset))
        != list(sync_job(awkward))
    )


def test_undo_restores_previous_row_state(result_of, sample):
    undo_rows = result_of("undo_changes", sample).collect()
    first_undone_seq = min(row.first_seq for row in undo_rows)
    state = {key: writes[-1].values for key, writes in sample.invoice_writes.items()}
    state |= {row[:2]: row[5:] if row.action == "upsert" else None for row in undo_rows}
    for key, writes in sample.invoice_writes.items():
        assert all(
            state[key] == write.values
            for write in [write for write in writes if write.seq < first_undone_seq][
                -1:
            ]
        )


def test_schema_repair_does_not_drop_renamed_column(spark, tmp_path):
    lines = [
        schema_line("CREATE TABLE t", "t", {"id": "INT", "fee": "INT"}),
        schema_line(
            "ALTER TABLE t CHANGE COLUMN `fee` `cost` INT",
            "t",
            {"id": "INT", "cost": "INT"},
        ),
        schema_line("RENAME TABLE t TO u", "u", {"id": "INT", "cost": "INT"}),
        schema_line(
            "ALTER TABLE u CHANGE COLUMN cost price TEXT",
            "u",
            {"id": "INT", "price": "TEXT"},
        ),
    ]
    data = write_dataset(
        tmp_path, sync_config=control_rows("shop"), change_log=make_log_rows(lines)
    )
    assert_same_rows(
        PLANS["schema_repair_statements"](spark, data.path).select(
            "step_no", "target_sql"
        ),
        [
            (1, "ALTER TABLE shop.u RENAME COLUMN fee price"),
            (2, "ALTER TABLE shop.u MODIFY COLUMN price STRING"),
        ],
    )


def test_checksums_match_iff_ranges_are_in_sync(result_of, data):
    ranges = result_of("replica_range_checksums", data).collect()
    assert all(
        (row.source_checksum == row.replica_checksum) == row.in_sync for row in ranges
    )


@pytest.mark.parametrize("name", ADAPTIVE_PLANS)
def test_plan_is_unchanged_by_the_strategies_for_large_data(checks_as_if_large, name):
    checks_as_if_large[name].result()


@pytest.mark.parametrize("name", EXACT_PLANS)
def test_expected_results_are_not_empty(sample, awkward, name):
    assert expected_rows(name, sample) and expected_rows(name, awkward)


@pytest.mark.parametrize("name", APPROXIMATE_PLANS)
def test_approx_distinct_counts_are_within_tolerance(spark, data, name):
    estimates = {
        row[:-1]: row[-1] for row in collect_rows(PLANS[name](spark, data.path))
    }
    assert estimates == pytest.approx(
        {row[:-1]: row[-1] for row in expected_rows(name, data)}, rel=0.05, abs=2
    )


def test_lag_percentiles_are_observed_values_within_rank_tolerance(spark, data):
    lags_by_group = expected_monitoring.compute_replication_lags(data)
    rows = collect_rows(monitoring.replication_lag_percentiles(spark, data.path))
    assert sorted(row[:4] for row in rows) == sorted(
        (*key, len(lags), lags[-1]) for key, lags in lags_by_group.items()
    )
    for row in rows:
        lags = lags_by_group[row[:2]]
        assert list(row[4:]) == sorted(row[4:])
        for quantile, lag in zip((0.5, 0.95, 0.99), row[4:]):
            assert lag in lags
            assert bisect_right(lags, lag) >= (quantile - 0.005) * len(lags)
            assert bisect_left(lags, lag) <= (quantile + 0.005) * len(lags)


def test_load_time_model_matches_least_squares_fit(spark, data):
    def approx_tuple(values):
        return tuple(
            None if value is None else pytest.approx(value, rel=1e-9, abs=1e-6)
            for value in values
        )

    fits = {
        row[:3]: row[3:]
        for row in collect_rows(loads.load_time_model(spark, data.path))
    }
    assert fits == {
        row[:3]: approx_tuple(row[3:]) for row in expected_loads.load_time_model(data)
    }


def collect_forecast_rows(spark, data):
    """Check the forecast's keys and actuals, then return (actual, forecast, six-day mean for that hour) per row."""
    volume = expected_monitoring.hourly_volume(data)
    first_hour = (datetime(2024, 3, 13) - EPOCH) // timedelta(hours=1)
    known_dbs = {db for db, hour in volume if first_hour - 6 * 24 <= hour < first_hour}
    rows = collect_rows(monitoring.change_volume_forecast(spark, data.path))
    db_hours = [(db, (start - EPOCH) // timedelta(hours=1)) for db, start, _, _ in rows]
    assert sorted(db_hours) == sorted(
        (db, first_hour + hour) for db in known_dbs for hour in range(24)
    )
    assert [row[2] for row in rows] == [volume[key] for key in db_hours]
    means = (
        sum(volume[db, hour - 24 * days_ago] for days_ago in range(1, 7)) / 6
        for db, hour in db_hours
    )
    return [(*row[2:], mean) for row, mean in zip(rows, means)]


def test_forecast_covers_every_hour_of_every_known_database(spark, data):
    assert all(
        0 <= forecast < float("inf")
        for _, forecast, _ in collect_forecast_rows(spark, data)
    )


def test_forecast_is_no_worse_than_hourly_mean_on_holdout_day(spark, sample):
    rows = collect_forecast_rows(spark, sample)
    baseline_error = sum((actual - mean) ** 2 for actual, _, mean in rows)
    assert (
        sum((actual - forecast) ** 2 for actual, forecast, _ in rows) <= baseline_error
    )


@pytest.mark.parametrize("max_bytes", [200, 65_536])
def test_spooled_batches_round_trip_to_original_rows(spark, data, max_bytes):
    fragments = validate_fragments(
        loads.spool_batches(spark, data.path, max_bytes=max_bytes)
    )
    fragments = fragments.orderBy("batch_id", "piece_no").collect()
    fragments_by_key = group_by(
        fragments, lambda row: (row.window_start, row.merge_type, row.db, row.tbl)
    )
    assert {
        key: [canonical_text(row.piece) for row in rows]
        for key, rows in fragments_by_key.items()
    } == {
        key: [canonical(change.image) for change in changes]
        for key, changes in arrival_batches(data).items()
    }
    for batch in group_by(fragments, lambda row: row.batch_id).values():
        assert sum(len(row.piece.encode()) for row in batch[:-1]) < max_bytes


def test_forecast_preserves_per_database_seasonality(spark, tmp_path):
    def make_insert_line(db, day, hour):
        commit_ms = to_epoch_millis(datetime(2024, 3, day, hour))
        return row_line("c", "t", {}, db=db).replace(
            '"ts_ms": 0', f'"ts_ms": {commit_ms}'
        )

    lines = [
        make_insert_line(db, day, hour)
        for db, hour in (("a", 12), ("b", 12), ("night", 3))
        for day in range(7, 14)
    ]
    rows = collect_forecast_rows(
        spark, write_dataset(tmp_path, change_log=make_log_rows(lines))
    )
    assert [forecast for _, forecast, _ in rows] == [actual for actual, _, _ in rows]
