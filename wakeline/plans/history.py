"""Plans that derive the invoice table's history from its typed change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from wakeline.functions.temporal import moment
from wakeline.operators import history
from wakeline.sinks.folders import BatchFolder, DailyFolder
from wakeline.sources.tables import INVOICE_KEY, read_table
from wakeline.workspace import resolve_output_location

ROLLBACK_SINCE = datetime(2024, 3, 11)


def _changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "invoice_changes")


def row_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write an SCD Type 2 history table with a validity interval for each row version."""
    versions = history.build_row_versions(_changes(spark, data_dir), INVOICE_KEY)
    return BatchFolder(resolve_output_location(spark, output, "row-history")).publish(
        versions
    )


def export_daily_net_changes(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    days: Sequence[date] | None = None,
) -> DataFrame:
    """Export daily net changes per row, partitioned by date. If ``days`` is given, rewrite only those partitions."""
    sink = DailyFolder(
        resolve_output_location(spark, output, "daily-changes"), "change_date"
    )
    sink.publish(
        history.compute_daily_net_changes(_changes(spark, data_dir), INVOICE_KEY, days),
        days,
    )
    return sink.read()


def compute_daily_closing_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the end-of-day row count and total amount for each database."""
    return history.compute_closing_totals(
        _changes(spark, data_dir), INVOICE_KEY, "amount"
    )


def key_change_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each live row through any number of primary key changes back to its original ID."""
    return history.trace_key_lineage(_changes(spark, data_dir), INVOICE_KEY)


def lost_change_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find changes that are inconsistent with the previous change to the same row, indicating a lost event."""
    return history.find_change_gaps(_changes(spark, data_dir), INVOICE_KEY)


def retraction_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the log to a +1/-1 retract stream so consumers can maintain sums and counts without storing the table."""
    return history.to_retract_stream(_changes(spark, data_dir), INVOICE_KEY)


def undo_changes(
    spark: SparkSession, data_dir: str, since: datetime = ROLLBACK_SINCE
) -> DataFrame:
    """Build the upserts and deletes that roll a replica back to ``since``, using only the change log."""
    return history.build_undo_writes(
        _changes(spark, data_dir), INVOICE_KEY, moment(since)
    )
