"""As-of joins: match each event to the latest version of its key that strictly precedes it."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.ordered import nearest, with_running_aggregates
from wakeline.operators.sizing import apply_join_hint, estimate_row_bytes
from wakeline.workspace import materialize

# Up to this many versions per key, a range join that checks each version is cheaper than sorting the events.
PROBED_VERSIONS_SETTING = "spark.wakeline.probedVersions"
DEFAULT_PROBED_VERSIONS = 512

AsOfLookup = Callable[[DataFrame], DataFrame]


def merge_as_of(
    events: DataFrame, versions: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``value_column`` from the version with the same join keys and the highest ``seq`` below the event's.

    Both sides are unioned and sorted, so no event is ever paired with more than one version, and hot
    keys are supported on both sides. ``versions`` must have one row per key and ``seq``.
    """
    tagged_versions = versions.select(
        *keys, "seq", F.struct(value_column).alias("_version")
    )
    timeline = materialize(
        events.unionByName(tagged_versions, allowMissingColumns=True)
    )
    filled = with_running_aggregates(
        timeline, keys, "seq", before={"_in_force": nearest(F.col("_version"))}
    )
    return filled.filter(F.col("_version").isNull()).select(
        *events.columns, F.col("_in_force")[value_column].alias(value_column)
    )


def lookup_as_of(
    events: DataFrame, versions: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Like :func:`merge_as_of`, but for versions that are small relative to the events, such as table definitions.

    Ties on ``seq`` are broken by ``entry_no``. Statistics on the versions determine the join strategy:
    small inputs are broadcast to avoid shuffling the events, and the join falls back to
    :func:`merge_as_of` if any key has too many versions.
    """
    return prepare_as_of(versions, keys, value_column)(events)


def prepare_as_of(
    versions: DataFrame, keys: Sequence[str], value_column: str
) -> AsOfLookup:
    """Return a reusable :func:`lookup_as_of` function, so that a stream computes version statistics only once."""
    versions = materialize(versions.select(*keys, "seq", "entry_no", value_column))
    key_stats = versions.groupBy(*keys).agg(
        F.count("*").alias("depth"), F.sum(estimate_row_bytes()).alias("size")
    )
    max_versions, total_bytes = key_stats.agg(
        F.zeroifnull(F.max("depth")), F.zeroifnull(F.sum("size"))
    ).first()
    if max_versions > int(
        versions.sparkSession.conf.get(
            PROBED_VERSIONS_SETTING, str(DEFAULT_PROBED_VERSIONS)
        )
    ):
        latest_entries = versions.groupBy(*keys, "seq").agg(
            F.max_by(value_column, "entry_no").alias(value_column)
        )
        return lambda events: merge_as_of(events, latest_entries, keys, value_column)

    valid_to = F.lead("seq").over(Window.partitionBy(*keys).orderBy("seq", "entry_no"))
    intervals = versions.withColumn("until", valid_to).select(
        F.struct(*keys, "seq", "until", value_column).alias("_span")
    )
    interval, seq = F.col("_span"), F.col("seq")
    in_range = [
        interval["seq"] < seq,
        interval["until"].isNull() | (seq <= interval["until"]),
    ]

    def join_versions(events: DataFrame) -> DataFrame:
        joined = events.join(
            apply_join_hint(intervals, total_bytes),
            [F.col(key) == interval[key] for key in keys] + in_range,
            "left",
        )
        return joined.select(
            *events.columns, interval[value_column].alias(value_column)
        )

    return join_versions
