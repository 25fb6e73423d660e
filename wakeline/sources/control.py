"""Reader for the control table, which lists the members whose databases are synced."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

CONTROL_COLUMNS = ("member_id", "sync_table")


def read_control_table(
    spark: SparkSession,
    path: str | None = None,
    source_format: str = "parquet",
    **options: str,
) -> DataFrame:
    """Read the two control columns from any Spark source.

    For a database, pass ``source_format="jdbc"`` and the result of :func:`wakeline.sources.jdbc.build_scan_options`.
    """
    control_df = spark.read.load(path, source_format, **options)
    missing_columns = [
        name
        for name in CONTROL_COLUMNS
        if name not in map(str.lower, control_df.columns)
    ]
    if missing_columns:
        source = path or options.get("dbtable", source_format)
        raise ValueError(
            f"control table {source} lacks {' and '.join(missing_columns)}; it has {control_df.columns}"
        )
    return control_df.select(
        *(control_df[name].cast("string").alias(name) for name in CONTROL_COLUMNS)
    )
