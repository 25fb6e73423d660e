"""Jobs that maintain small monitoring tables from the raw change log."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.functions.temporal import (
    MICROS_PER_SECOND,
    epoch_micros,
    floor_div,
    floor_time,
)
from wakeline.location import Location
from wakeline.operators.capture import get_listed_databases, with_listed_flag
from wakeline.operators.envelopes import ROW, extract_change_headers, decode_lines
from wakeline.sinks.journal import Journal
from wakeline.sinks.keyed import KeyedTable, PartitionLayout
from wakeline.streaming.job import StreamJob

_OP_COUNTS = {"snapshot_reads": "r", "inserts": "c", "updates": "u", "deletes": "d"}
_RATE_MEASURES = (*_OP_COUNTS, "payload_bytes")


def _sum_rates(rates: DataFrame) -> DataFrame:
    return rates.groupBy("db", "window_start").agg(
        *(F.sum(name).alias(name) for name in _RATE_MEASURES)
    )


class ChangeRateJob(StreamJob):
    """Counts changes per database over sliding arrival-time windows.

    Counts are pre-aggregated per slide interval and summed on read, to avoid duplicating each change per window.
    """

    def __init__(
        self,
        output: Location,
        progress: Location | None = None,
        slide_minutes: int = 15,
        slides: int = 4,
    ):
        super().__init__(output, progress)
        if slide_minutes < 1 or slides < 1:
            raise ValueError("a window needs at least one slide of at least one minute")
        self._changes = Journal(output / "changes")
        self._counts = KeyedTable(
            output / "counts", _sum_rates, PartitionLayout(["window_start"])
        )
        self._slide_minutes = slide_minutes
        self._slides = slides

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        slide_start = floor_time(F.col("received_at"), 60 * self._slide_minutes).alias(
            "window_start"
        )
        return extract_change_headers(stream_df).select(
            "seq",
            "db",
            "op",
            slide_start,
            F.octet_length("payload").alias("payload_bytes"),
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        op_indicators = {
            name: (F.col("op") == op).cast("bigint") for name, op in _OP_COUNTS.items()
        }
        new_changes = self._changes.add(batch_df, batch_id).withColumns(op_indicators)
        self._counts.merge(
            new_changes.select("db", "window_start", *_RATE_MEASURES), batch_id
        )

    def windows(self) -> DataFrame:
        slide_minutes = self._slide_minutes
        window = F.window(
            "window_start",
            f"{self._slides * slide_minutes} minutes",
            f"{slide_minutes} minutes",
        )
        windowed_counts = self._counts.read().select(
            "db", window.alias("window"), *_RATE_MEASURES
        )
        return _sum_rates(
            windowed_counts.withColumn("window_start", F.col("window.start"))
        )


def _aggregate_freshness(entries: DataFrame) -> DataFrame:
    return entries.groupBy("db", "tbl").agg(
        F.max("last_seq").alias("last_seq"),
        F.max_by("last_commit_ms", "last_seq").alias("last_commit_ms"),
        F.max("last_received_at").alias("last_received_at"),
    )


class FreshnessJob(StreamJob):
    """Tracks the latest log position and arrival time of each captured table.

    Idle time is measured against the latest arrival time of any line, not the wall clock. To track that time,
    lines outside the captured tables are aggregated into one entry with null ``db`` and ``tbl``.
    """

    def __init__(
        self, control: DataFrame, output: Location, progress: Location | None = None
    ):
        super().__init__(output, progress)
        self._entries = KeyedTable(
            output / "board", _aggregate_freshness, PartitionLayout(["db", "tbl"])
        )
        self._listed = get_listed_databases(control)

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return decode_lines(stream_df).select(
            "seq", "received_at", "shape", "db", "tbl", "ts_ms"
        )

    def process(self, batch_df: DataFrame, batch_id: int) -> None:
        is_captured = F.col("is_listed") & (F.col("shape") == ROW)
        entries = with_listed_flag(batch_df, self._listed).select(
            *(F.when(is_captured, F.col(name)).alias(name) for name in ("db", "tbl")),
            F.col("seq").alias("last_seq"),
            F.col("ts_ms").alias("last_commit_ms"),
            F.col("received_at").alias("last_received_at"),
        )
        self._entries.merge(entries, batch_id)

    def board(self) -> DataFrame:
        entries = self._entries.read()
        latest_arrival = entries.agg(F.max("last_received_at")).scalar()
        idle_micros = epoch_micros(latest_arrival) - epoch_micros(
            F.col("last_received_at")
        )
        captured_tables = entries.filter(F.col("db").isNotNull())
        return captured_tables.withColumn(
            "silent_seconds", floor_div(idle_micros, MICROS_PER_SECOND)
        )
