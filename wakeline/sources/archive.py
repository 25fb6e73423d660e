"""Archive of the raw change log as JSON Lines files, one object per log row."""

from __future__ import annotations

from pyspark.sql import DataFrame

from wakeline.location import Location
from wakeline.sinks.folders import JSON_OPTIONS
from wakeline.sources.tables import SCHEMAS


def write_archive(log_df: DataFrame, location: Location) -> None:
    """Append change log rows to the archive unchanged."""
    log_df.write.mode("append").options(**JSON_OPTIONS).json(location.path)


def read_archive(location: Location) -> DataFrame:
    """Read the archived change log. Payloads are not validated, but a corrupt archive file raises an error."""
    return (
        location.spark.read.schema(SCHEMAS["change_log"])
        .options(**JSON_OPTIONS)
        .json(location.path, mode="FAILFAST")
    )
