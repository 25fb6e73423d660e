"""CDC monitoring metrics: lag, backlog, hot keys and volume forecasts."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions.temporal import (
    epoch_millis,
    floor_div,
    floor_to_multiple,
    from_epoch_seconds,
)
from wakeline.operators.audits import SKETCH_BITS
from wakeline.operators.envelopes import extract_change_headers
from wakeline.operators.ordered import min_fold, with_running_aggregates, total
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.operators.writes import WRITE_KEY, to_writes, get_keyed_changes
from wakeline.workspace import materialize

_MINUTE_MS = 60_000
_HOUR_MS = 3_600_000
_PERCENTILES = (50, 95, 99)


def _get_timestamped_changes(log: DataFrame) -> DataFrame:
    """Return the distinct row changes that have a commit timestamp."""
    timestamped = extract_change_headers(log).filter(F.col("ts_ms").isNotNull())
    return timestamped.select("seq", "db", "op", "ts_ms", "received_at").distinct()


def compute_lag_percentiles(log: DataFrame) -> DataFrame:
    """Compute commit-to-arrival lag per database and day. Percentiles have a rank error of at most 0.01%."""
    lag_ms = F.try_subtract(epoch_millis(F.col("received_at")), F.col("ts_ms"))
    lags = _get_timestamped_changes(log).select(
        "db",
        F.col("received_at").cast("date").alias("received_date"),
        lag_ms.alias("lag"),
    )
    percentiles = F.percentile_approx(
        "lag", [percent / 100 for percent in _PERCENTILES], 10_000
    )
    return lags.groupBy("db", "received_date").agg(
        F.count("*").alias("row_changes"),
        F.max("lag").alias("max_lag_ms"),
        *(
            percentiles[index].alias(f"p{percent}_ms")
            for index, percent in enumerate(_PERCENTILES)
        ),
    )


def compute_backlog_by_minute(log: DataFrame) -> DataFrame:
    """Count committed, arrived and in-flight changes for each minute with a commit or an arrival."""
    commit_minute = floor_to_multiple(F.col("ts_ms"), _MINUTE_MS)
    arrival_minute = F.greatest(
        floor_to_multiple(epoch_millis(F.col("received_at")), _MINUTE_MS), commit_minute
    )
    events = _get_timestamped_changes(log).select(
        F.posexplode(F.array(commit_minute, arrival_minute)).alias(
            "is_arrival", "minute_ms"
        )
    )
    minute_counts = events.groupBy("minute_ms").agg(
        F.sum(1 - F.col("is_arrival")).alias("committed"),
        F.sum("is_arrival").alias("arrived"),
    )
    backlog_delta = F.col("committed") - F.col("arrived")
    timeline = materialize(minute_counts.withColumn("series", F.lit(0)))
    running_totals = with_running_aggregates(
        timeline, ["series"], "minute_ms", before={"carried": total(backlog_delta)}
    )
    return running_totals.select(
        "minute_ms",
        "committed",
        "arrived",
        (F.col("carried") + backlog_delta).alias("backlog"),
    )


def summarize_out_of_order_by_day(log: DataFrame) -> DataFrame:
    """Count lines that arrived after one with a higher position, with their max delay, per ``stream_key`` and day."""
    lines = materialize(log.select("stream_key", "seq", "received_at").distinct())
    windowed = with_running_aggregates(
        lines,
        ["stream_key"],
        "seq",
        after={"overtaken_at": min_fold(F.col("received_at"))},
    )
    received_at = F.col("received_at")
    overtaken_at = F.col("overtaken_at")
    delay_ms = F.when(
        overtaken_at < received_at,
        epoch_millis(received_at) - epoch_millis(overtaken_at),
    )
    return windowed.groupBy(
        "stream_key", received_at.cast("date").alias("received_date")
    ).agg(
        F.count("*").alias("lines"),
        F.count(delay_ms).alias("late_lines"),
        F.max(delay_ms).alias("max_delay_ms"),
    )


def estimate_changed_keys(log: DataFrame) -> DataFrame:
    """Count writes and estimate distinct keys per table and day. The ``all`` period merges the daily HLL sketches."""
    writes = to_writes(
        get_keyed_changes(log),
        F.col("received_at").cast("date").alias("day"),
        distinct=True,
    )
    daily_sketches = writes.groupBy("tbl", "day").agg(
        F.count("*").alias("writes"),
        F.hll_sketch_agg(F.xxhash64("db", "row_key"), SKETCH_BITS).alias("sketch"),
    )
    period_sketches = daily_sketches.withColumn(
        "period", F.explode(F.array(F.col("day").cast("string"), F.lit("all")))
    )
    return period_sketches.groupBy("tbl", "period").agg(
        F.sum("writes").alias("write_count"),
        F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("key_estimate"),
    )


def find_hot_keys(log: DataFrame, min_percent: float) -> DataFrame:
    """Find keys that account for at least ``min_percent`` of their database's writes, with exact counts."""
    writes = to_writes(get_keyed_changes(log), distinct=True)
    key_counts = materialize(
        writes.groupBy(*WRITE_KEY).agg(F.count("*").alias("writes"))
    )
    db_totals = prepare_lookup_side(
        key_counts.groupBy("db").agg(F.sum("writes").alias("db_writes"))
    )
    return key_counts.join(db_totals, "db").filter(
        F.col("writes") * 100 >= F.col("db_writes") * min_percent
    )


def _compute_hourly_stats(
    log: DataFrame, start_epoch_hour: int, training_days: int
) -> DataFrame:
    """Compute the training ``mean``, its variance (``noise``) and the ``actual`` count per database and ``hour``."""
    hour_offset = F.col("offset")
    count = F.col("count")
    changes = _get_timestamped_changes(log).withColumn(
        "offset", floor_div(F.col("ts_ms"), _HOUR_MS) - start_epoch_hour
    )
    changes_in_range = changes.filter(
        (F.col("op") != "r") & hour_offset.between(-24 * training_days, 23)
    )
    training_count = F.when(hour_offset < 0, count.cast("double")).otherwise(0.0)
    mean = F.sum(training_count) / training_days
    variance_of_mean = (
        F.sum(training_count * training_count) / training_days - mean * mean
    ) / (training_days - 1)
    by_hour = (
        changes_in_range.groupBy("db", "offset")
        .count()
        .groupBy("db", F.pmod(hour_offset, F.lit(24)).alias("hour"))
    )
    return by_hour.agg(
        mean.alias("mean"),
        variance_of_mean.alias("noise"),
        F.sum(F.when(hour_offset >= 0, count)).alias("actual"),
    )


def forecast_hourly_changes(
    log: DataFrame, forecast_date: date, training_days: int
) -> DataFrame:
    """Forecast each database's hourly inserts, updates and deletes on ``forecast_date`` from the preceding days.

    A database's hourly means are based on few samples, so they are shrunk towards the average hourly profile across
    databases, by the fraction of their deviation from that profile that noise explains (James-Stein
    shrinkage). A database with its own distinct seasonality retains it.
    """
    if training_days < 2:
        raise ValueError(f"at least two training days are needed, got {training_days}")
    start_epoch_hour = (forecast_date - date(1970, 1, 1)).days * 24
    mean = F.col("mean")
    baseline = F.col("share") * F.col("daily")
    db_window = Window.partitionBy("db")
    hourly_stats = materialize(
        _compute_hourly_stats(log, start_epoch_hour, training_days)
    )
    daily_means = (
        hourly_stats.groupBy("db")
        .agg(F.sum(mean).alias("daily"))
        .filter(F.col("daily") > 0)
    )
    hour_spine = daily_means.withColumn(
        "hour", F.explode(F.sequence(F.lit(0), F.lit(23)))
    )
    filled_stats = hour_spine.join(hourly_stats, ["db", "hour"], "left").fillna(0)
    hourly_profile = filled_stats.groupBy("hour").agg(
        F.avg(mean / F.col("daily")).alias("share")
    )
    noise_ratio = F.try_divide(
        F.sum("noise").over(db_window), F.sum((mean - baseline) ** 2).over(db_window)
    )
    shrinkage = F.greatest(F.least(noise_ratio, F.lit(1.0)), F.lit(0.0))
    return filled_stats.join(F.broadcast(hourly_profile), "hour").select(
        "db",
        from_epoch_seconds(
            (F.col("hour").cast("bigint") + start_epoch_hour) * 3600
        ).alias("hour_start"),
        F.col("actual").alias("actual_changes"),
        ((1 - shrinkage) * mean + shrinkage * baseline).alias("forecast_changes"),
    )
