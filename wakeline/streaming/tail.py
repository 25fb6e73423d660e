"""Tail selected tables from the latest log position, emitting each change as an upsert flag and a JSON row."""

from __future__ import annotations

from collections.abc import Sequence
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.temporal import format_zone_offset
from wakeline.location import Location
from wakeline.operators.records import record_defect, to_upsert_stream
from wakeline.sinks.console import print_upserts
from wakeline.sinks.journal import Journal
from wakeline.streaming.job import StreamJob


class TailJob(StreamJob):
    """Delivers each self-describing record of ``tables`` in ``db`` exactly once, without an initial snapshot.

    Call :meth:`begin` before each run. If ``console`` is true, changes are also printed to standard error.
    """

    def __init__(
        self,
        db: str,
        tables: Sequence[str],
        zone_offset: int,
        output: Location,
        progress: Location | None = None,
        console: bool = False,
    ):
        super().__init__(output, progress)
        format_zone_offset(zone_offset)
        self.delivered = Journal(output / "delivered")
        self.quarantine = Journal(output / "quarantine")
        self._followed = (F.col("db") == db) & F.col("tbl").isin(list(tables))
        self._zone_offset = zone_offset
        self._console = console
        self._run_no = 0

    def begin(self, existing_records: DataFrame) -> Self:
        """Start a run. The first run saves the highest ``seq`` in ``existing_records`` as the start position.

        Later runs reuse that position, since resetting to the latest would skip changes made while the job was down.
        """
        if self.progress.read_note("start") is None:
            self.progress.write_note(
                "start", {"after_seq": existing_records.agg(F.max("seq")).first()[0]}
            )
        runs_dir = self.progress / "runs"
        self._run_no = len(runs_dir.names()) + 1
        (runs_dir / str(self._run_no)).make_folder()
        return self

    def prepare(self, stream: DataFrame) -> DataFrame:
        if not self._run_no:
            raise RuntimeError("call begin() before running the tail")
        after_seq = self.progress.read_note("start")["after_seq"]
        filtered_stream = stream.filter(self._followed)
        return (
            filtered_stream
            if after_seq is None
            else filtered_stream.filter(F.col("seq") > after_seq)
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        self.quarantine.add(
            batch.withColumn("reason", record_defect()).filter(
                F.col("reason").isNotNull()
            ),
            batch_id,
        )
        upserts = to_upsert_stream(batch, self._zone_offset).withColumn(
            "run_no", F.lit(self._run_no)
        )
        new_upserts = self.delivered.add(upserts, batch_id)
        if self._console:
            print_upserts(new_upserts)
