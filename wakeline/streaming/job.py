"""Base class for streaming jobs."""

from __future__ import annotations

import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable
from typing import Self

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from wakeline.location import Location


class DrillFailure(RuntimeError):
    """Raised deliberately to test failure recovery."""


class StreamJob(ABC):
    """Processes a stream in micro-batches, writing to ``output`` and checkpointing to ``progress``.

    Spark retries a batch that fails before it is committed to the checkpoint. Every step of :meth:`process` is
    therefore idempotent: it is keyed by batch ID and skipped if already complete. No job sets a watermark, so
    late data is never dropped.
    """

    def __init__(self, output: Location, progress: Location | None = None):
        self.output = output
        self.progress = progress or output / "progress"

    @abstractmethod
    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        """Process one micro-batch."""

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply row-level transforms before :meth:`process`. Predicate pushdown and column pruning only work here."""
        return stream_df

    def resume(self) -> None:
        """Run startup work on every start, even if there is no batch to process."""

    def flush(self) -> None:
        """Publish the data staged by the batches processed so far.

        A catch-up run flushes once, at the end, so that its output is independent of batch size.
        """

    def start(self, stream_df: DataFrame, interval: str = "1 second") -> StreamingQuery:
        """Process the backlog, then keep streaming until the returned query is stopped."""

        def process_and_flush(batch_df: DataFrame, batch_id: int) -> None:
            self.process(batch_df, batch_id)
            self.flush()

        return self.run(stream_df)._start(
            stream_df, process_and_flush, processingTime=interval
        )

    def run(self, stream_df: DataFrame) -> Self:
        """Process all data available since the last checkpoint, then stop."""
        self._start(stream_df, self.process, availableNow=True).awaitTermination()
        self.flush()
        return self

    def run_and_fail(self, stream_df: DataFrame) -> None:
        """Process one batch, then inject a failure just before the checkpoint commit to test worst-case recovery."""

        def process_then_fail(batch_df: DataFrame, batch_id: int) -> None:
            self.process(batch_df, batch_id)
            raise DrillFailure(
                f"batch {batch_id} is written but its position is not saved"
            )

        try:
            self._start(
                stream_df, process_then_fail, availableNow=True
            ).awaitTermination()
        except StreamingQueryException as error:
            if f"{DrillFailure.__name__}: batch" not in str(error):
                raise

    def _start(
        self, stream_df: DataFrame, handler: Callable[[DataFrame, int], None], **trigger
    ) -> StreamingQuery:
        self._pair_folders()
        self.resume()
        writer = (
            self.prepare(stream_df).writeStream.foreachBatch(handler).trigger(**trigger)
        )
        return writer.option(
            "checkpointLocation", (self.progress / "offsets").path
        ).start()

    def _pair_folders(self) -> None:
        """Reject output written with a different checkpoint, since its batch IDs would refer to different rows."""
        checkpoint_token = self.progress.read_note("stream")
        output_token = self.output.read_note("stream")
        if checkpoint_token is None and output_token is None:
            checkpoint_token = uuid.uuid4().hex
            self.progress.write_note("stream", checkpoint_token)
        if output_token is None and not (self.progress / "offsets").exists():
            self.output.write_note("stream", checkpoint_token)
        elif output_token != checkpoint_token:
            raise ValueError(
                f"{self.output.path} and the progress in {self.progress.path} do not belong together"
            )
