"""Jobs must produce correct results after a restart, even if they fail before any one of their writes is committed."""

from __future__ import annotations

from contextlib import suppress

import pytest
from pyspark.errors import StreamingQueryException

from tests.expected import capture, loads, members, monitoring, replicas, sync
from tests.support.compare import assert_same_rows
from tests.support.parallel import get_selected_params, run_concurrently
from tests.support.streams import StreamTestHarness, split_into_random_batches
from tests.support.target import check_delivery_replay
from wakeline.location import Location
from wakeline.sinks.outbox import BulkLoader
from wakeline.sources.tables import INVOICE_KEY
from wakeline.streaming.log_jobs import DedupeJob, FanoutJob
from wakeline.streaming.monitor_jobs import ChangeRateJob
from wakeline.streaming.purchase_view import PurchaseViewJob
from wakeline.streaming.replica_jobs import LiveTotalsJob
from wakeline.streaming.sync import SyncJob
from wakeline.streaming.target_sync import TargetSyncJob

MAX_RESTARTS = 20


def retry_until_success(run_job):
    with pytest.raises(
        (ConnectionError, StreamingQueryException), match="made-up failure"
    ):
        run_job()
    for _ in range(MAX_RESTARTS):
        with suppress(ConnectionError, StreamingQueryException):
            return run_job()
    return run_job()


def run_stream_with_retries(rig, table, job_factory):
    inbox = rig.inbox(table)

    def run_to_completion(stream):
        return retry_until_success(lambda: job_factory().run(stream))

    return [
        run_to_completion(inbox.deliver(batch))
        for batch in split_into_random_batches(rig.data.rows(table), 2)
    ][-1]


def check_sync(rig):
    job = run_stream_with_retries(
        rig, "change_log", lambda: SyncJob(rig.table("sync_config"), rig.folder)
    )
    assert_same_rows(job.replicas.counts(), sync.sync_job_restart(rig.data))
    assert_same_rows(job.replicas.cells(), sync.sync_job(rig.data))


def check_target_sync(rig):
    job = run_stream_with_retries(
        rig, "change_log", lambda: TargetSyncJob(rig.table("sync_config"), rig.folder)
    )
    check_delivery_replay(job, rig.data)


def check_purchase_view(rig):
    job = run_stream_with_retries(
        rig, "change_log", lambda: PurchaseViewJob(rig.folder)
    )
    assert_same_rows(job.view(), members.purchase_wide_view(rig.data))


def check_live_totals(rig):
    totals_columns = (INVOICE_KEY, "pay_status", "amount")
    job = run_stream_with_retries(
        rig, "invoice_changes", lambda: LiveTotalsJob(*totals_columns, rig.folder)
    )
    assert_same_rows(job.totals(), replicas.live_status_totals(rig.data))


def check_fanout(rig):
    job = run_stream_with_retries(
        rig, "change_log", lambda: FanoutJob(rig.table("sync_config"), rig.folder)
    )
    assert_same_rows(
        job.tables.read().select("seq"),
        [(change.seq,) for change in rig.data.listed_changes],
    )


def check_dedupe(rig):
    job = run_stream_with_retries(rig, "change_log", lambda: DedupeJob(rig.folder))
    assert_same_rows(job.redeliveries(), capture.dedupe_change_stream(rig.data))


def check_change_rates(rig):
    job = run_stream_with_retries(rig, "change_log", lambda: ChangeRateJob(rig.folder))
    assert_same_rows(job.windows(), monitoring.change_rate_windows(rig.data))


def check_bulk_loader(rig):
    loader = BulkLoader(rig.folder)
    retry_until_success(
        lambda: loader.run(rig.table("load_spool"), rig.table("load_attempts"))
    )
    expected = [(row[0], row[-1]) for row in loads.bulk_load_job(rig.data)]
    assert_same_rows(loader.requests.read().select("batch_id", "body"), expected)


CHECKS = [
    check_sync,
    check_target_sync,
    check_purchase_view,
    check_live_totals,
    check_fanout,
    check_dedupe,
    check_change_rates,
    check_bulk_loader,
]


@pytest.fixture(scope="module")
def outcomes(request, spark, awkward, tmp_path_factory):
    """Run the checks with a failure injected into the first attempt to publish each file or directory."""
    original_publish = Location.publish_as
    failed_paths = set()
    temp_dir = tmp_path_factory.mktemp("failures")

    def fail_once(staging, target):
        if target.path not in failed_paths and "_draft-" not in target.path:
            failed_paths.add(target.path)
            raise ConnectionError(f"made-up failure before {target.path}")
        original_publish(staging, target)

    checks = [
        case["check"]
        for case in get_selected_params(
            request, test_job_survives_a_failure_at_every_write
        )
    ]
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "publish_as", fail_once)
        return run_concurrently(
            lambda check: check(
                StreamTestHarness(spark, awkward, temp_dir / check.__name__)
            ),
            checks,
        )


@pytest.mark.parametrize("check", CHECKS)
def test_job_survives_a_failure_at_every_write(outcomes, check):
    outcomes[check].result()
