"""Choose between a broadcast join and a shuffle join based on measured data size."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.workspace import materialize

BROADCAST_BYTES_SETTING = "spark.wakeline.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024


def estimate_row_bytes() -> Column:
    """Estimate a row's uncompressed size in bytes from its JSON serialization."""
    return F.octet_length(F.to_json(F.struct("*")))


def apply_join_hint(df: DataFrame, measured_bytes: int) -> DataFrame:
    """Broadcast ``df`` if it is within the threshold; otherwise hint a sort-merge join, which can spill to disk."""
    threshold = int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )
    return F.broadcast(df) if measured_bytes <= threshold else df.hint("merge")


def prepare_lookup_side(df: DataFrame) -> DataFrame:
    """Materialize and measure the smaller side of a join, and broadcast it only if it is within the threshold.

    Deciding before the join avoids a shuffle of the large side that adaptive query execution (AQE) would already
    have started. Above the threshold both sides use plain shuffles, which lets AQE split skewed partitions.
    """
    materialized = materialize(df)
    return apply_join_hint(
        materialized, materialized.agg(F.sum(estimate_row_bytes())).first()[0] or 0
    )
