"""Replay a stored change log as a stream, in arrival order."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.temporal import (
    MICROS_PER_SECOND,
    epoch_micros,
    from_epoch_seconds,
)
from wakeline.location import Location
from wakeline.sources.tables import create_stream_reader


def compute_split_times(log_df: DataFrame, num_segments: int) -> list[Column]:
    """Return the arrival times that split the log into segments of roughly equal size."""
    if num_segments < 1:
        raise ValueError(f"a replay needs at least one part, got {num_segments}")
    probabilities = [index / num_segments for index in range(1, num_segments)]
    arrivals_df = log_df.select(
        (epoch_micros(F.col("received_at")) / MICROS_PER_SECOND).alias("second")
    )
    quantiles = arrivals_df.approxQuantile("second", probabilities, 0.01) or [0] * len(
        probabilities
    )
    return [from_epoch_seconds(F.lit(int(quantile))) for quantile in quantiles]


def replay_log(
    log_df: DataFrame, landing_dir: Location, split_times: Sequence[Column]
) -> Iterator[DataFrame]:
    """Replay the log into a new ``landing_dir`` one segment at a time, split at the given arrival times.

    The log is staged in one pass, and each segment is published with a rename. The streaming DataFrame is yielded
    after each segment, so the caller controls when its job runs, stops and restarts.
    """
    if landing_dir.exists():
        raise FileExistsError(
            f"{landing_dir.path} has had a replay already; a second one would deliver every row twice"
        )
    segment_index = sum(
        (
            (F.col("received_at") >= split_time).cast("int")
            for split_time in split_times
        ),
        F.lit(0),
    )
    staging_dir = landing_dir / "waiting"
    source_dir = landing_dir / "arrived"
    log_df.withColumn("stretch", segment_index).write.partitionBy("stretch").parquet(
        staging_dir.path
    )
    source_dir.make_folder()
    for index in range(len(split_times) + 1):
        segment_dir = staging_dir / f"stretch={index}"
        if not segment_dir.exists():
            log_df.filter(F.lit(False)).write.parquet(segment_dir.path)
        segment_dir.publish_as(source_dir / str(index))
        yield create_stream_reader(log_df.sparkSession, log_df.schema).parquet(
            source_dir.path, recursiveFileLookup=True
        )
