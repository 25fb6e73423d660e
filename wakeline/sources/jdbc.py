"""Parallel reads from a source database. Its JDBC driver jar must be on Spark's classpath."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession

DEFAULT_FETCH_SIZE = 1024


def build_scan_options(
    url: str, table: str, fetch_size: int = DEFAULT_FETCH_SIZE, **properties: str
) -> dict[str, str]:
    """Build Spark JDBC source options. ``properties`` holds connection settings such as ``user`` and ``password``."""
    if not url.startswith("jdbc:"):
        raise ValueError("the URL must start with jdbc:")
    if not table.strip():
        raise ValueError("a table name is required")
    if fetch_size < 1:
        raise ValueError(f"the fetch size must be at least 1, got {fetch_size}")
    return {"url": url, "dbtable": table, "fetchsize": str(fetch_size), **properties}


def build_range_predicates(key: str, split_points: Sequence[int]) -> list[str]:
    """Build disjoint predicates covering all values of an integer key. Split points are inclusive upper bounds."""
    if not key.isidentifier():
        raise ValueError(f"not a plain column name: {key!r}")
    bounds = sorted({int(point) for point in split_points})
    if not bounds:
        return ["1 = 1"]
    inner_predicates = [
        f"{key} > {low} AND {key} <= {high}" for low, high in pairwise(bounds)
    ]
    return [
        f"{key} <= {bounds[0]} OR {key} IS NULL",
        *inner_predicates,
        f"{key} > {bounds[-1]}",
    ]


def read_in_ranges(
    spark: SparkSession,
    options: Mapping[str, str],
    key: str,
    split_points: Sequence[int],
) -> DataFrame:
    """Read a table with one task per key range.

    Ranges from :func:`wakeline.operators.snapshots.compute_split_points` have equal row counts, whereas Spark's
    built-in equal-width ranges produce skewed partitions when the keys have large gaps.
    """
    properties = {
        name: value for name, value in options.items() if name not in ("url", "dbtable")
    }
    predicates = build_range_predicates(key, split_points)
    return spark.read.jdbc(
        options["url"], options["dbtable"], predicates=predicates, properties=properties
    )
