"""Plans for tailing changes to selected tables on the second server."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.temporal import moment
from wakeline.location import Location
from wakeline.operators.records import to_upsert_stream
from wakeline.sinks.console import DEFAULT_PREFIX, format_console_lines
from wakeline.sources.replay import replay_log
from wakeline.sources.tables import SCHEMAS, read_table, stream_files, table_path
from wakeline.streaming.tail import TailJob
from wakeline.workspace import resolve_output_location

DATABASE = "campus"
TABLES = ("source", "student")
ZONE_OFFSET = 8
FIRST_START_TIME = datetime(2024, 3, 8)
STOP_TIME = datetime(2024, 3, 10)
RESTART_TIME = datetime(2024, 3, 12)


def _filter_received_before(
    records_df: DataFrame, cutoff: datetime | None
) -> DataFrame:
    return (
        records_df
        if cutoff is None
        else records_df.filter(F.col("received_at") < moment(cutoff))
    )


def open_tail(
    spark: SparkSession,
    source: str,
    db: str,
    tables: Sequence[str],
    zone_offset: int,
    output: str,
    progress: str,
    start: datetime | None = None,
    console: bool = False,
) -> tuple[TailJob, DataFrame]:
    """Return a tail job and its input stream for the record files in ``source``.

    The first run skips records received before ``start``, or all existing records if ``start`` is omitted.
    """
    job = TailJob(
        db,
        tables,
        zone_offset,
        Location(spark, output),
        Location(spark, progress),
        console,
    )
    job.begin(
        _filter_received_before(
            spark.read.schema(SCHEMAS["tail_records"]).parquet(source), start
        )
    )
    return job, stream_files(spark, source, "tail_records")


def run_tail_job(
    spark: SparkSession, data_dir: str, output: str | None = None, console: bool = False
) -> DataFrame:
    """Tail two tables from the latest position, returning each change as an upsert flag and a JSON row."""
    output_path = resolve_output_location(spark, output, "tail").path
    source_args = (table_path(data_dir, "tail_records"), DATABASE, TABLES, ZONE_OFFSET)
    job, stream_df = open_tail(
        spark,
        *source_args,
        output_path,
        f"{output_path}/progress",
        FIRST_START_TIME,
        console,
    )
    return (
        job.run(stream_df)
        .delivered.read()
        .select("seq", "tbl", "is_upsert", "row_json")
    )


def format_console_output(
    spark: SparkSession, data_dir: str, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Return the console line for each parseable record across all tables, so past output can be searched."""
    upserts_df = to_upsert_stream(
        read_table(spark, data_dir, "tail_records"), ZONE_OFFSET
    )
    return format_console_lines(upserts_df, prefix).dropDuplicates(["seq"])


def run_tail_recovery_drill(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Simulate a two-day outage to show that the restarted tail job delivers missed records exactly once."""
    records_df = read_table(spark, data_dir, "tail_records")
    output_dir = resolve_output_location(spark, output, "tail-drill")
    for started_at, stream_df in zip(
        (FIRST_START_TIME, RESTART_TIME),
        replay_log(records_df, output_dir / "inbox", [moment(STOP_TIME)]),
    ):
        job = (
            TailJob(DATABASE, TABLES, ZONE_OFFSET, output_dir)
            .begin(_filter_received_before(records_df, started_at))
            .run(stream_df)
        )
    return job.delivered.read().select("seq", "tbl", "is_upsert", "row_id", "run_no")
