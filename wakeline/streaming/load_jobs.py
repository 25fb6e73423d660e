"""Jobs that batch raw log row changes into one-second windows, load them and publish load notifications."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.temporal import floor_time, floor_to_multiple
from wakeline.location import Location
from wakeline.operators.batching import (
    group_into_batches,
    to_load_rows,
    window_requests,
)
from wakeline.operators.capture import get_listed_databases, with_listed_flag
from wakeline.operators.envelopes import SCHEMA, decode_lines, is_malformed, row_changes
from wakeline.operators.images import with_images
from wakeline.operators.messages import build_notification_records
from wakeline.sinks.folders import BatchFolder
from wakeline.sinks.journal import Journal
from wakeline.sinks.topics import Broker
from wakeline.streaming.job import StreamJob

_REJECT_COLUMNS = {"reason": "shape", "payload": "payload"}


class _ArrivalLoadJob(StreamJob):
    """Stores row changes from listed databases in one-second arrival windows and quarantines malformed lines.

    Arrival time is used instead of processing time, which would produce different batches on every replay.
    """

    def __init__(self, control: DataFrame, output: Location, progress: Location | None):
        super().__init__(output, progress)
        self._lines = Journal(output / "lines", partition_by=["outcome"])
        self._listed = get_listed_databases(control)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        lines = with_images(decode_lines(stream_df)).filter(F.col("shape") != SCHEMA)
        window = floor_time(F.col("received_at")).alias("window_start")
        reject_cols = (
            F.when(is_malformed(), F.col(source)).alias(name)
            for name, source in _REJECT_COLUMNS.items()
        )
        outcome = (
            F.when(is_malformed(), "quarantine").otherwise("rows").alias("outcome")
        )
        return to_load_rows(lines, window, outcome, *reject_cols)

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        filtered_df = with_listed_flag(batch_df, self._listed).filter(
            F.col("is_listed") | F.col("reason").isNotNull()
        )
        self._lines.add(filtered_df.drop("is_listed"), batch_id)

    def _deliver(
        self, sink: BatchFolder, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Apply ``transform`` to all rows stored since the sink's last batch and write the result."""
        pending_ids = range(sink.next_batch_id(), self._lines.next_batch_id())
        if pending_ids:
            sink.write(
                transform(self._only_rows(self._lines.read(pending_ids))),
                pending_ids[-1],
            )

    @staticmethod
    def _only_rows(lines: DataFrame) -> DataFrame:
        return lines.filter(F.col("outcome") == "rows").drop(
            "outcome", *_REJECT_COLUMNS
        )

    def rows(self) -> DataFrame:
        return self._only_rows(self._lines.read())

    def quarantine(self) -> DataFrame:
        """Return the malformed lines with their rejection reasons and payloads."""
        return (
            self._lines.read()
            .filter(F.col("outcome") == "quarantine")
            .select("seq", *_REJECT_COLUMNS)
        )


class RowLoadJob(_ArrivalLoadJob):
    """Writes one bulk-load request per one-second window, merge type and table.

    Rows that arrive after their window's request was written go into a follow-up request with a different label.
    Requests contain every change, so the target must order them itself. For a last-write-wins target, use
    :class:`wakeline.streaming.target_sync.TargetSyncJob`.
    """

    def __init__(
        self, control: DataFrame, output: Location, progress: Location | None = None
    ):
        super().__init__(control, output, progress)
        self.requests = BatchFolder(output / "requests", file_format="json")

    def flush(self) -> None:
        self._deliver(self.requests, window_requests)

    def whole_requests(self) -> DataFrame:
        """Return all load requests, with follow-up requests merged into the first request of their window."""
        return window_requests(self.rows())


class LoadNotificationJob(_ArrivalLoadJob):
    """Writes a load notification per table and second once the rows are stored, and sends it to ``broker`` if set."""

    def __init__(
        self,
        control: DataFrame,
        output: Location,
        progress: Location | None = None,
        broker: Broker | None = None,
    ):
        super().__init__(control, output, progress)
        self.notices = BatchFolder(output / "notices")
        self._broker = broker

    def flush(self) -> None:
        def build_notifications(df: DataFrame) -> DataFrame:
            return build_notification_records(
                df.groupBy("window_start", "db", "tbl").agg(
                    F.max("seq").alias("last_seq")
                )
            )

        self._pass_on()
        self._deliver(self.notices, build_notifications)
        self._pass_on()

    def _pass_on(self) -> None:
        """Publish the latest notification batch to the broker unless it is already marked as delivered."""
        for batch_id in (
            self.notices.batch_ids()[-1:] if self._broker is not None else ()
        ):
            if not self.notices.batch(batch_id).read_note("delivered"):
                self._broker.write(self.notices.read([batch_id]), batch_id)
                self.notices.batch(batch_id).write_note("delivered", True)


class CommitBatchJob(StreamJob):
    """Stores load rows by commit time, so each change is assigned to the correct window however late it arrives."""

    def __init__(
        self, output: Location, progress: Location | None = None, window_ms: int = 1000
    ):
        super().__init__(output, progress)
        if window_ms < 1:
            raise ValueError(f"a window must last at least 1 ms, got {window_ms}")
        self.rows = Journal(output / "rows")
        self._window_ms = window_ms

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        window = floor_to_multiple(F.col("ts_ms"), self._window_ms).alias(
            "window_start_ms"
        )
        return to_load_rows(
            row_changes(stream_df).filter(F.col("ts_ms").isNotNull()), window
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        self.rows.add(batch_df, batch_id)

    def batches(self) -> DataFrame:
        return group_into_batches(self.rows.read(), "window_start_ms")
