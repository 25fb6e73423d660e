"""Running aggregates that stay parallel under key skew.

A window function sends all rows of a key to one task. To avoid this, hot keys are first detected by sampling.
Their rows are range-partitioned into blocks on the order column, each block is windowed independently, and
the contribution of the other blocks is joined in from a small table of partial aggregates. Sampling only affects
partitioning: results are always exact.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from wakeline.operators.sizing import prepare_lookup_side

HOT_ROWS_SETTING = "spark.wakeline.hotGroupRows"
DEFAULT_HOT_ROWS = 50_000

_SAMPLED_PER_HOT_GROUP = 200


@dataclass(frozen=True)
class Fold:
    """An aggregate of ``value`` that can be computed by merging partial results.

    ``over_rows`` aggregates an ordered window, ``over_group`` aggregates an unordered group given the order column,
    and ``combine`` merges the partial results of a nearer and a farther range, either of which may be null.
    """

    value: Column
    over_rows: Callable[[Column], Column]
    over_group: Callable[[Column, Column], Column]
    combine: Callable[[Column, Column], Column]


def total(value: Column) -> Fold:
    """Build a fold that returns the sum of the values, or 0 if there are none."""
    return Fold(
        value,
        F.sum,
        lambda v, _: F.sum(v),
        lambda near, far: F.zeroifnull(near) + F.zeroifnull(far),
    )


def min_fold(value: Column) -> Fold:
    """Build a fold that returns the minimum value, or null if there is none."""
    return Fold(value, F.min, lambda v, _: F.min(v), F.least)


def nearest(value: Column) -> Fold:
    """Build a fold that returns the non-null value closest to the current row, or null if there is none."""
    return Fold(
        value,
        lambda v: F.last(v, ignorenulls=True),
        lambda v, order_col: F.max_by(v, F.when(v.isNotNull(), order_col)),
        F.coalesce,
    )


@dataclass(frozen=True)
class _Scan:
    """A running aggregate: its output column, its fold, and whether it covers preceding or following rows."""

    name: str
    fold: Fold
    looks_back: bool

    def direction(self, order_col: str) -> Column:
        # Reverse the order to keep the window frame growing; Spark recomputes a shrinking frame for every row.
        return F.col(order_col) if self.looks_back else F.bitwise_not(order_col)

    def frame(self, keys: Sequence[str], order_col: str) -> WindowSpec:
        window = Window.partitionBy(*reversed(keys)).orderBy(
            F.asc(order_col) if self.looks_back else F.desc(order_col)
        )
        return window.rangeBetween(Window.unboundedPreceding, -1)

    def result(
        self, keys: Sequence[str], order_col: str, block_carry: Column
    ) -> Column:
        return self.fold.combine(
            self.fold.over_rows(self.fold.value).over(self.frame(keys, order_col)),
            block_carry,
        )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_col: str,
    before: Mapping[str, Fold] | None = None,
    after: Mapping[str, Fold] | None = None,
) -> DataFrame:
    """Add aggregates over the rows with the same key that are strictly ``before`` or ``after`` each row.

    ``order_col`` must name a non-null integer column. ``df`` is read more than once, so materialize it first
    if it is expensive to compute.
    """
    scans = [_Scan(name, fold, True) for name, fold in (before or {}).items()]
    scans += [_Scan(name, fold, False) for name, fold in (after or {}).items()]
    df_with_blocks = _with_blocks(df, keys, order_col)
    if df_with_blocks is None:
        return df.withColumns(
            {scan.name: scan.result(keys, order_col, F.lit(None)) for scan in scans}
        )
    block_keys = [*keys, "_block"]
    df_with_carries = _join_as_struct(
        df_with_blocks,
        _compute_block_carries(df_with_blocks, keys, order_col, scans),
        block_keys,
        "_carried",
    )
    result_cols = {
        scan.name: scan.result(block_keys, order_col, F.col("_carried")[scan.name])
        for scan in scans
    }
    return df_with_carries.withColumns(result_cols).drop("_block", "_carried")


def _with_blocks(
    df: DataFrame, keys: Sequence[str], order_col: str
) -> DataFrame | None:
    """Add a ``_block`` index, which is null except for hot keys. Return None if there are no hot keys."""
    conf = df.sparkSession.conf
    hot_key_threshold = int(conf.get(HOT_ROWS_SETTING, str(DEFAULT_HOT_ROWS)))
    num_blocks = 4 * int(conf.get("spark.sql.shuffle.partitions"))
    fraction = min(1.0, _SAMPLED_PER_HOT_GROUP / hot_key_threshold)
    sample = df.select(*keys, order_col).sample(fraction, seed=0)
    # A key excluded by the limit has fewer rows than an average block, so it does not need splitting.
    hot_keys = (
        sample.groupBy(*keys)
        .count()
        .filter(F.col("count") > hot_key_threshold * fraction)
    )
    hot_keys = hot_keys.orderBy(F.desc("count")).limit(num_blocks)
    if not hot_keys.take(1):
        return None
    boundaries = sample.approxQuantile(
        order_col, [i / num_blocks for i in range(1, num_blocks)], 0.25 / num_blocks
    )
    block_index = _count_at_or_below(
        sorted(set(boundaries)), F.col(order_col).cast("double")
    )
    joined = _join_as_struct(df, hot_keys, keys, "_hot")
    return joined.withColumn(
        "_block", F.when(F.col("_hot").isNotNull(), block_index)
    ).drop("_hot")


def _count_at_or_below(boundaries: Sequence[float], value: Column) -> Column:
    """Count the sorted ``boundaries`` at or below ``value`` using binary search."""
    boundary_array = F.from_json(F.lit(str(list(boundaries))), "array<double>")
    strides = F.array(
        *(F.lit(1 << bit) for bit in reversed(range(len(boundaries).bit_length() + 1)))
    )

    def advance(count: Column, stride: Column) -> Column:
        return F.when(
            F.get(boundary_array, count + stride - 1) <= value, count + stride
        ).otherwise(count)

    return F.aggregate(strides, F.lit(0), advance)


def _compute_block_carries(
    df_with_blocks: DataFrame,
    keys: Sequence[str],
    order_col: str,
    scans: Sequence[_Scan],
) -> DataFrame:
    """For each block of a hot key, compute every fold over the preceding or following blocks."""
    partial_aggs = (
        df_with_blocks.filter(F.col("_block").isNotNull())
        .groupBy(*keys, "_block")
        .agg(
            *(
                scan.fold.over_group(scan.fold.value, scan.direction(order_col)).alias(
                    scan.name
                )
                for scan in scans
            )
        )
    )
    return partial_aggs.withColumns(
        {
            scan.name: scan.fold.over_rows(F.col(scan.name)).over(
                scan.frame(keys, "_block")
            )
            for scan in scans
        }
    )


def _join_as_struct(
    df: DataFrame, lookup: DataFrame, join_keys: Sequence[str], output_col: str
) -> DataFrame:
    """Left join the matching ``lookup`` row as a struct. The join is null-safe, consistent with window partitioning."""
    lookup_side = prepare_lookup_side(lookup.select(F.struct("*").alias(output_col)))
    return df.join(
        lookup_side,
        reduce(
            and_, (F.col(key).eqNullSafe(F.col(output_col)[key]) for key in join_keys)
        ),
        "left",
    )


def get_latest_by_key(
    df: DataFrame, keys: Sequence[str], order_col: Column | str, **extra_aggs: Column
) -> DataFrame:
    """Return the row with the highest ``order_col`` for each key, plus any named aggregates in ``extra_aggs``.

    This uses an aggregation rather than a window, so a hot key is reduced to one row per task before the shuffle.
    Pass ``keys`` from coarsest to finest. Spark sorts fastest by the finest key, so they are grouped in reverse.
    """
    value_cols = [
        name for name in df.columns if name not in keys and name not in extra_aggs
    ]
    aggregates = (aggregate.alias(name) for name, aggregate in extra_aggs.items())
    latest = df.groupBy(*reversed(keys)).agg(
        F.max_by(F.struct(*value_cols), order_col).alias("_latest"), *aggregates
    )
    return latest.select(*keys, "_latest.*", *extra_aggs)
