"""Change data capture on Spark: turn snapshots and change logs into current, queryable tables."""

__version__ = "0.1.0"
