"""Plans for decoding, translating and applying schema changes, and for detecting schema drift."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.functions.ddl import to_single_line
from wakeline.operators import audits, schema_history
from wakeline.operators.capture import get_listed_databases, filter_listed_databases
from wakeline.operators.catalog import (
    get_catalog_columns,
    build_catalog_history,
    get_skipped_changes,
)
from wakeline.operators.envelopes import extract_change_headers
from wakeline.operators.schema_events import (
    build_column_mappings,
    schema_entries,
    table_changes,
    find_untranslatable_entries,
)
from wakeline.sinks.folders import BatchFolder
from wakeline.sources.tables import read_log, read_table
from wakeline.workspace import materialize, resolve_output_location


def _read_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return table_changes(read_table(spark, data_dir, "change_log"))


def _read_listed_schema_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_listed_databases(
        _read_schema_changes(spark, data_dir),
        get_listed_databases(read_table(spark, data_dir, "sync_config")),
    )


def decode_schema_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode and classify each schema change in the log, normalizing table, key and column names."""
    return _read_schema_changes(spark, data_dir).select(
        "seq",
        "entry_no",
        "db",
        "tbl",
        "change_type",
        "kind",
        "subject",
        F.array_join("key_columns", ",").alias("key_columns"),
        F.size("columns").alias("column_count"),
        to_single_line(F.col("ddl")).alias("ddl"),
    )


def map_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each source column to its target type, replica type and ordinal position (key columns first)."""
    return build_column_mappings(_read_schema_changes(spark, data_dir))


def create_current_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate the DDL to initialize a new target with the current schema of every listed table."""
    return schema_history.build_create_statements(
        _read_listed_schema_changes(spark, data_dir)
    )


def ddl_rejects(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write untranslatable schema changes with their payloads so they can be applied manually."""
    rejected_df = find_untranslatable_entries(
        schema_entries(read_table(spark, data_dir, "change_log"))
    )
    return (
        BatchFolder(resolve_output_location(spark, output, "ddl-rejects"))
        .publish(rejected_df)
        .drop("payload")
    )


def schema_apply(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Apply the listed databases' schema changes in order, then write the catalog and the skipped changes."""
    output_dir = resolve_output_location(spark, output, "catalog")
    history_df = materialize(
        build_catalog_history(_read_listed_schema_changes(spark, data_dir))
    )
    BatchFolder(output_dir / "skipped").publish_if_changed(
        get_skipped_changes(history_df)
    )
    return BatchFolder(output_dir / "columns").publish_if_changed(
        get_catalog_columns(history_df)
    )


def modify_column_casts(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Cast the stored values of each column whose type changed, and write a report of failed casts."""
    casts_df = materialize(audits.audit_type_conversions(read_log(spark, data_dir)))
    BatchFolder(resolve_output_location(spark, output, "failed-casts")).publish(
        casts_df.filter("failed")
    )
    return casts_df


def column_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report when each source column was added, changed type or was dropped."""
    return schema_history.diff_columns(_read_schema_changes(spark, data_dir))


def table_rename_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute row changes logged under previous table names to each table's final name."""
    changes_df = (
        extract_change_headers(read_log(spark, data_dir))
        .select("seq", "db", "tbl")
        .distinct()
    )
    return schema_history.build_rename_lineage(
        changes_df, _read_schema_changes(spark, data_dir)
    )


def detect_member_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report where a member database's table schema differs from the majority schema."""
    return schema_history.detect_schema_drift(_read_schema_changes(spark, data_dir))


def find_unsynced_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find columns that differ between source and target because schema changes were excluded, rejected or lost."""
    return schema_history.find_unmatched_columns(
        _read_listed_schema_changes(spark, data_dir)
    )


def schema_repair_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate DDL to reconcile the target schema with the source, for manual review and execution."""
    return schema_history.build_repair_statements(
        _read_listed_schema_changes(spark, data_dir)
    )


def check_row_schema_conformance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check row images against the schema in effect. Extra or missing fields indicate lost schema events."""
    return audits.find_schema_mismatches(read_log(spark, data_dir))


def target_type_overflow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source values that overflow their mapped target types before a load rejects or truncates them."""
    return audits.find_type_overflows(read_log(spark, data_dir))
