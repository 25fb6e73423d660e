"""Streaming results must not depend on arrival order, batch boundaries, restarts or failures."""

from __future__ import annotations

from datetime import datetime
from functools import partial

import pytest
from pyspark.sql import functions as F

from tests.expected import (
    capture,
    loads,
    members,
    monitoring,
    replicas,
    sync,
    tail,
    topics,
)
from tests.support.compare import assert_same_rows, collect_rows
from tests.support.parallel import get_selected_params, run_concurrently
from tests.support.streams import (
    StreamTestHarness,
    run_with_restarts,
    split_into_random_batches,
)
from tests.support.target import check_deliveries, check_delivery_replay
from wakeline.functions.temporal import moment
from wakeline.operators.batching import BATCH_KEY
from wakeline.operators.typed_changes import live
from wakeline.plans.topics import PRICE_FIELDS, PRICE_TOPIC
from wakeline.sources.tables import INVOICE_KEY
from wakeline.streaming import (
    load_jobs,
    log_jobs,
    monitor_jobs,
    replica_jobs,
    topic_jobs,
)
from wakeline.streaming.purchase_view import PurchaseViewJob
from wakeline.streaming.sync import SyncJob
from wakeline.streaming.tail import TailJob
from wakeline.streaming.target_sync import TargetSyncJob

START = datetime(2024, 3, 8)
SCENARIOS = {}


def scenario(check):
    SCENARIOS[check.__name__.removeprefix("check_")] = check
    return check


@scenario
def check_sync(rig):
    job = rig.run("change_log", lambda: SyncJob(rig.table("sync_config"), rig.folder))
    assert_same_rows(job.replicas.cells(), sync.sync_job(rig.data))
    assert_same_rows(job.replicas.counts(), sync.sync_job_restart(rig.data))


@scenario
def check_target_sync(rig):
    job = rig.run(
        "change_log",
        lambda: TargetSyncJob(rig.table("sync_config"), rig.folder, max_bytes=500),
    )
    check_deliveries(job.standing().collect(), rig.data, 500)
    check_delivery_replay(job, rig.data)


@scenario
def check_purchase_view(rig):
    job = rig.run("change_log", lambda: PurchaseViewJob(rig.folder))
    assert_same_rows(job.view(), members.purchase_wide_view(rig.data))


@scenario
def check_purchase_view_when_only_rows_are_late(rig):
    log_rows = rig.data.rows("change_log")
    schema_events = [vars(row) for row in log_rows if row.seq in rig.data.schema_events]
    row_batches = split_into_random_batches(
        [row for row in log_rows if row.seq not in rig.data.schema_events], 12
    )
    batches = [sum(row_batches[4:], schema_events), *row_batches[:4]]
    job = run_with_restarts(
        lambda: PurchaseViewJob(rig.folder), rig.inbox("change_log"), batches
    )
    assert_same_rows(job.view(), members.purchase_wide_view(rig.data))


@scenario
def check_row_loads_deliver_every_row_once(rig):
    job = rig.run(
        "change_log", lambda: load_jobs.RowLoadJob(rig.table("sync_config"), rig.folder)
    )
    merged_requests_df = job.whole_requests().drop("load_label", "headers")
    assert_same_rows(
        merged_requests_df, sync.sync_row_loads(rig.data), as_json=["body"]
    )

    delivered = job.requests.read().collect()
    assert sum(request.row_count for request in delivered) == len(
        rig.data.listed_changes
    )
    assert len({request.load_label for request in delivered}) == len(delivered)
    static_headers = {"format": "json", "strip_outer_array": "true"}
    assert all(
        r.headers
        == {"label": r.load_label, "merge_type": r.merge_type, **static_headers}
        for r in delivered
    )

    rejected = [
        (seq, reason)
        for seq, route, reason in capture.route_events(rig.data)
        if route == "rejected"
    ]
    assert_same_rows(job.quarantine().select("seq", "reason"), rejected)


@scenario
def check_notices(rig):
    notifications_df = rig.run(
        "change_log",
        lambda: load_jobs.LoadNotificationJob(rig.table("sync_config"), rig.folder),
    ).notices.read()
    per_load_df = notifications_df.groupBy(
        "window_start", "db", "tbl", "topic", F.col("msg_value").cast("string")
    ).max("last_seq")
    assert_same_rows(per_load_df, sync.sync_notifications(rig.data))


@scenario
def check_commit_batches(rig):
    batches_df = rig.run(
        "change_log", lambda: load_jobs.CommitBatchJob(rig.folder)
    ).batches()
    expected = [(*row[:4], row[-1]) for row in loads.tumbling_batches(rig.data)]
    assert_same_rows(
        batches_df.select("window_start_ms", *BATCH_KEY, "rows.image"),
        expected,
        as_json=["image"],
    )


@scenario
def check_statements(rig):
    job = rig.run(
        "change_log",
        lambda: log_jobs.StatementJob(rig.table("sync_config"), rig.folder),
    )
    assert_same_rows(job.statements.read(), sync.sync_schema_statements(rig.data))
    assert {"unreadable", "change_column", "no_key"} <= {
        row.reason for row in job.quarantine.read().collect()
    }


@scenario
def check_routes(rig):
    routes_df = rig.run(
        "change_log", lambda: log_jobs.RouteJob(rig.folder)
    ).routes.read()
    assert_same_rows(
        routes_df.select("seq", "route", "reason"), capture.route_events(rig.data)
    )
    assert_same_rows(
        routes_df.select("seq", "payload"),
        [(row.seq, row.payload) for row, _ in rig.data.lines],
    )


@scenario
def check_fanout(rig):
    output_df = rig.run(
        "change_log", lambda: log_jobs.FanoutJob(rig.table("sync_config"), rig.folder)
    ).tables.read()
    decoded = capture.decode_row_changes(rig.data)
    expected = [
        (*row[:3], row[5], row[-1]) for row in decoded if row[1] in rig.data.listed
    ]
    assert_same_rows(
        output_df.select("seq", "db", "tbl", "merge_type", "image"),
        expected,
        as_json=["image"],
    )


@scenario
def check_dedupe(rig):
    job = rig.run("change_log", lambda: log_jobs.DedupeJob(rig.folder))
    assert_same_rows(job.redeliveries(), capture.dedupe_change_stream(rig.data))
    assert_same_rows(
        job.log.read(), [tuple(vars(row).values()) for row, _ in rig.data.lines]
    )


@scenario
def check_change_rates(rig):
    job = rig.run("change_log", lambda: monitor_jobs.ChangeRateJob(rig.folder))
    assert_same_rows(job.windows(), monitoring.change_rate_windows(rig.data))


@scenario
def check_freshness(rig):
    job = rig.run(
        "change_log",
        lambda: monitor_jobs.FreshnessJob(rig.table("sync_config"), rig.folder),
    )
    assert_same_rows(job.board(), monitoring.table_freshness(rig.data))


@scenario
def check_tail(rig):
    existing_records_df = rig.table("tail_records").filter(
        F.col("received_at") < moment(START)
    )
    job = rig.run(
        "tail_records",
        lambda: TailJob("campus", ["source", "student"], 8, rig.folder).begin(
            existing_records_df
        ),
    )
    assert_same_rows(
        job.delivered.read().select("seq", "tbl", "is_upsert", "row_json"),
        tail.tail_job(rig.data),
    )
    reasons = {row.reason for row in job.quarantine.read().collect()}
    assert reasons == {"bad_op", "bad_fields", "no_image", "wrong_width"}


@scenario
def check_snapshot_then_tail(rig):
    snapshot_df = rig.table("invoice_snapshot")
    job = rig.run(
        "invoice_changes",
        lambda: replica_jobs.ReplicaJob(INVOICE_KEY, rig.folder).load_snapshot(
            snapshot_df
        ),
    )
    replica_df = live(job.replica.read())
    state_columns = ["db", INVOICE_KEY, "last_seq", "origin"]
    assert_same_rows(
        replica_df.select(*state_columns, *replica_df.drop(*state_columns).columns),
        replicas.snapshot_then_tail(rig.data),
    )
    assert {row.reason for row in job.quarantine.read().collect()} == {
        "bad_op",
        "no_image",
        "no_key",
    }


@scenario
def check_late_changes(rig):
    job = rig.run(
        "invoice_changes", lambda: replica_jobs.LateChangeJob(INVOICE_KEY, rig.folder)
    )
    replica_df = job.replica_with_stale_writes()
    state_columns = ["db", INVOICE_KEY, "last_seq", "is_deleted", "stale_writes"]
    assert_same_rows(
        replica_df.select(*state_columns, *replica_df.drop(*state_columns).columns),
        replicas.late_changes(rig.data),
    )


@scenario
def check_live_totals(rig):
    job_factory = partial(
        replica_jobs.LiveTotalsJob, INVOICE_KEY, "pay_status", "amount", rig.folder
    )
    job = rig.run("invoice_changes", job_factory)
    assert_same_rows(job.totals(), replicas.live_status_totals(rig.data))


@scenario
def check_json_table(rig):
    existing_messages_df = rig.table("topic_messages").filter(
        F.col("msg_time") < moment(START)
    )
    job_factory = partial(
        topic_jobs.JsonTableJob, PRICE_TOPIC, PRICE_FIELDS, rig.folder
    )
    job = rig.run(
        "topic_messages", lambda: job_factory().start_after(existing_messages_df)
    )
    job.register("scrambled_prices")
    assert_same_rows(
        rig.folder.spark.sql("SELECT * FROM scrambled_prices"),
        topics.topic_json_table(rig.data),
    )
    assert {"bad_encoding", "not_object"} <= {
        row.reason for row in job.quarantine.read().collect()
    }


@scenario
def check_topic_replica(rig):
    job_factory = partial(
        topic_jobs.TopicReplicaJob,
        PRICE_TOPIC,
        "price",
        "sku",
        PRICE_FIELDS,
        rig.folder,
    )
    job = rig.run("topic_messages", job_factory)
    replica_df = live(job.replica.read()).select(
        "db", "sku", "last_pos", "title", "price"
    )
    assert_same_rows(replica_df, topics.topic_to_replica(rig.data))


@scenario
def check_refresh_runs(rig):
    job = rig.run("topic_messages", lambda: topic_jobs.RefreshRunJob(rig.folder))
    assert_same_rows(job.bursts(), topics.notification_refresh_runs(rig.data))


@scenario
def check_string_producer(rig):
    job = rig.run(
        "change_log",
        lambda: topic_jobs.StringProducerJob("CDC_DEFAULT_TOPIC", rig.folder),
    )
    assert_same_rows(job.broker.read(), topics.topic_string_sink(rig.data))


@scenario
def check_consumer_stores_offsets_from_which_nothing_is_received_again(rig):
    messages_in_offset_order = [vars(row) for row in rig.data.rows("topic_messages")]
    inbox = rig.inbox("topic_messages")
    consumer_factory = partial(topic_jobs.StringConsumerJob, PRICE_TOPIC, "sync")
    batches = [
        messages_in_offset_order[:200],
        messages_in_offset_order[200:400],
        messages_in_offset_order[400:],
    ]
    job = run_with_restarts(
        lambda: consumer_factory(rig.table("consumer_offsets"), rig.folder / "first"),
        inbox,
        batches,
    )
    assert_same_rows(
        job.received.read().drop("topic"), topics.topic_string_source(rig.data)
    )

    resumed_job = consumer_factory(job.offsets.read(), rig.folder / "second").run(
        inbox.deliver([])
    )
    assert collect_rows(resumed_job.received.read()) == []


@scenario
def check_consumer_takes_files_that_are_out_of_offset_order(rig):
    committed_offsets_df = rig.table("consumer_offsets")
    job = rig.run(
        "topic_messages",
        lambda: topic_jobs.StringConsumerJob(
            PRICE_TOPIC, "sync", committed_offsets_df, rig.folder
        ),
    )
    assert_same_rows(
        job.received.read().drop("topic"), topics.topic_string_source(rig.data)
    )


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward, tmp_path_factory):
    names = [case["name"] for case in get_selected_params(request, test_stream)]
    temp_dir = tmp_path_factory.mktemp("streams")
    return run_concurrently(
        lambda name: SCENARIOS[name](
            StreamTestHarness(spark, awkward, temp_dir / name)
        ),
        names,
    )


@pytest.mark.parametrize("name", SCENARIOS)
def test_stream(outcomes, name):
    outcomes[name].result()
