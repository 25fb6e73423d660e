"""Bulk loader that converts spooled batches into load requests and delivers each one once."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.location import Location
from wakeline.operators.spool import build_spool_requests, find_pending_batches
from wakeline.sinks.folders import (
    TABLE_PARTITION_COLUMNS,
    BatchFolder,
    with_table_partitions,
)
from wakeline.sinks.target import RequestSender, send_requests
from wakeline.workspace import materialize


class BulkLoader:
    """Writes ``requests`` as UTF-8 JSON Lines, partitioned by database and table.

    Skipped records go to ``quarantine``, and the labels of completed loads to ``finished``.
    """

    def __init__(self, location: Location, send: RequestSender | None = None):
        self.requests = BatchFolder(
            location / "requests", TABLE_PARTITION_COLUMNS, "json"
        )
        self.quarantine = BatchFolder(location / "quarantine")
        self.finished = BatchFolder(location / "finished")
        self._prepared = BatchFolder(location / "prepared")
        self._send = send

    def run(self, spool_df: DataFrame, attempts_df: DataFrame) -> DataFrame:
        """Deliver the batches not yet completed by the target or an earlier run, and return their requests.

        If the previous run was interrupted, its requests are delivered first. After the first run, nothing is written
        unless there is pending work.
        """
        next_run_id = self._prepared.next_batch_id()
        pending_df = find_pending_batches(spool_df, attempts_df)
        if next_run_id > 0:
            pending_df = materialize(
                pending_df.join(self._prepared.read(), "load_label", "left_anti")
            )
        if next_run_id == 0 or not pending_df.isEmpty():
            self._prepared.write(build_spool_requests(pending_df), next_run_id)
        pending_run_ids = range(
            self.finished.next_batch_id(), self._prepared.next_batch_id()
        )
        for run_id in pending_run_ids:
            self._deliver(run_id)
        delivered_df = (
            self._prepared.read(pending_run_ids)
            if pending_run_ids
            else self._prepared.latest().filter(F.lit(False))
        )
        return delivered_df.drop("skipped")

    def _deliver(self, run_id: int) -> None:
        prepared_df = self._prepared.read([run_id])
        requests_df = prepared_df.drop("skipped")
        self.quarantine.write(
            prepared_df.select("batch_id", "db", "tbl", F.inline("skipped")).drop(
                "is_valid"
            ),
            run_id,
        )
        self.requests.write(with_table_partitions(requests_df, "batch_id"), run_id)
        if self._send is not None:
            send_requests(requests_df, self._send, order=["window_start", "batch_id"])
        self.finished.write(requests_df.select("load_label"), run_id)
