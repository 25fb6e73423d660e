"""SparkSession defaults for the CLI. The library itself works with any session."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Split skewed join partitions even if that requires an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Decoding a compressed log costs far more than opening it, so split files across tasks even for small batches.
    "spark.sql.files.openCostInBytes": "512k",
    # A long-running stream would otherwise keep every batch's checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Each micro-batch builds and compiles the same plans, so skip call-site capture and cache compiled code.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    app_name: str = "wakeline", settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. ``settings`` take precedence over the defaults."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map={**_DEFAULTS, **(settings or {})})
        .getOrCreate()
    )
