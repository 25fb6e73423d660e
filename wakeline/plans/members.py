"""Plans over member tables replayed from the raw log: current rows, totals, joins and audits."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators import audits
from wakeline.operators.capture import get_listed_databases, filter_listed_databases
from wakeline.operators.images import field, extract_typed_fields
from wakeline.operators.relations import (
    ForeignKey,
    join_inserts_to_parent,
    find_orphans,
)
from wakeline.operators.writes import (
    WRITE_KEY,
    to_writes,
    get_latest_writes_with_counts,
    get_keyed_changes,
    live_rows,
    find_rows_without_definition,
)
from wakeline.sinks.folders import BatchFolder
from wakeline.sources.tables import read_log, read_table, stream_log
from wakeline.streaming.purchase_view import PurchaseViewJob
from wakeline.workspace import resolve_output_location

LINE_TO_PURCHASE = ForeignKey("purchase_line", "purchase_id", "purchase")
PURCHASE_TO_BUYER = ForeignKey("purchase", "buyer_id", "buyer")
PURCHASE_FIELDS = {
    "buyer_id": "bigint",
    "total": "decimal(14,4)",
    "placed_at": "bigint",
    "state": "string",
    "remark": "string",
    "coupon": "string",
    "channel": "string",
}


def replica_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the purchase count and total amount per database after replaying the log."""
    total = field("total", PURCHASE_FIELDS["total"]).alias("total")
    purchases = live_rows(
        to_writes(get_keyed_changes(read_log(spark, data_dir), ["purchase"]), total)
    )
    return purchases.groupBy("db").agg(
        F.count("*").alias("purchases"), F.sum("total").alias("total_amount")
    )


def latest_per_key(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compact the log of all tables to the latest write per primary key, keeping deletes as tombstones."""
    writes = to_writes(
        get_keyed_changes(read_log(spark, data_dir)), F.col("image_json").alias("image")
    )
    compacted = get_latest_writes_with_counts(writes).select(
        *WRITE_KEY,
        F.col("seq").alias("last_seq"),
        F.col("is_delete").alias("is_deleted"),
        "write_count",
        F.when(~F.col("is_delete"), F.col("image")).alias("image"),
    )
    return BatchFolder(resolve_output_location(spark, output, "compacted-log")).publish(
        compacted
    )


def recover_undefined_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Recover live rows that had no key because their table's CREATE event was lost, and stage them for loading."""
    rows = find_rows_without_definition(read_log(spark, data_dir)).withColumnRenamed(
        "seq", "last_seq"
    )
    return BatchFolder(
        resolve_output_location(spark, output, "recovered-rows")
    ).publish(rows)


def merge_member_tables(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    table: str = "purchase",
    field_types: Mapping[str, str] = PURCHASE_FIELDS,
) -> DataFrame:
    """Consolidate one table from all listed databases into a typed table. Fields missing from a member are null."""
    listed_dbs = get_listed_databases(read_table(spark, data_dir, "sync_config"))
    changes = filter_listed_databases(
        get_keyed_changes(read_log(spark, data_dir), [table]), listed_dbs
    )
    rows = live_rows(
        to_writes(changes, F.struct(*extract_typed_fields(field_types)).alias("row"))
    )
    merged = rows.select("db", "row_key", F.col("seq").alias("last_seq"), "row.*")
    return BatchFolder(resolve_output_location(spark, output, "merged-table")).publish(
        merged
    )


def find_orphan_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find purchase lines with no purchase and purchases with no buyer, e.g. after unlogged cascading changes."""
    return find_orphans(
        read_log(spark, data_dir), [LINE_TO_PURCHASE, PURCHASE_TO_BUYER]
    )


def build_purchase_wide_view(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Stream the log into a materialized view of purchases with their buyer and line totals."""
    return (
        PurchaseViewJob(resolve_output_location(spark, output, "purchase-view"))
        .run(stream_log(spark, data_dir))
        .view()
    )


def purchase_buyer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each inserted purchase to its buyer as of the insert's log position."""
    buyer_fields = {"buyer_name": "name", "buyer_tier": "tier"}
    enriched = join_inserts_to_parent(
        read_log(spark, data_dir), PURCHASE_TO_BUYER, buyer_fields
    )
    return enriched.withColumnsRenamed(
        {"parent_key": "buyer_key", "parent_seq": "buyer_seq"}
    )


def audit_column_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an audit trail with the old and new value of every field changed by an update."""
    return audits.find_changed_fields(read_log(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile every field of every table to help choose target types and keys."""
    return audits.profile_fields(read_log(spark, data_dir))
