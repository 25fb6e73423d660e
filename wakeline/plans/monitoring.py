"""Plans for monitoring change capture: lag, backlog, change rates, freshness, hot keys and volume forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import monitoring
from wakeline.operators.writes import WRITE_KEY
from wakeline.sources.tables import read_log, read_table, stream_log
from wakeline.streaming.monitor_jobs import ChangeRateJob, FreshnessJob
from wakeline.workspace import resolve_output_location

FORECAST_DAY = date(2024, 3, 13)


def replication_lag_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute commit-to-arrival lag percentiles per database and day."""
    return monitoring.compute_lag_percentiles(read_log(spark, data_dir))


def capture_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count changes committed but not yet received at each minute, to show outages and recovery."""
    return monitoring.compute_backlog_by_minute(read_log(spark, data_dir))


def arrival_disorder(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order each stream's records arrive, which determines the minimum tombstone retention."""
    return monitoring.summarize_out_of_order_by_day(
        read_table(spark, data_dir, "change_log")
    )


def distinct_changed_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct changed keys per table, daily and overall, for sizing merges and state."""
    return monitoring.estimate_changed_keys(read_log(spark, data_dir))


def hot_row_keys(
    spark: SparkSession, data_dir: str, min_percent: float = 1
) -> DataFrame:
    """Find hot keys that receive a disproportionate share of their database's writes and skew its loads."""
    hot_keys = monitoring.find_hot_keys(read_log(spark, data_dir), min_percent)
    return hot_keys.select(
        *WRITE_KEY, "db_writes", F.col("writes").alias("write_estimate")
    )


def compute_change_rates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Count streamed changes per database over a one-hour sliding window to detect bursts and mass deletes."""
    return (
        ChangeRateJob(resolve_output_location(spark, output, "change-rates"))
        .run(stream_log(spark, data_dir))
        .windows()
    )


def track_table_freshness(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the log into a freshness report with each captured table's latest log position and idle time."""
    job = FreshnessJob(
        read_table(spark, data_dir, "sync_config"),
        resolve_output_location(spark, output, "freshness"),
    )
    return job.run(stream_log(spark, data_dir)).board()


def change_volume_forecast(
    spark: SparkSession, data_dir: str, day: date = FORECAST_DAY, training_days: int = 6
) -> DataFrame:
    """Forecast each database's hourly change volume for ``day`` from the preceding days, alongside the actuals."""
    return monitoring.forecast_hourly_changes(
        read_log(spark, data_dir), day, training_days
    )
