"""Order DDL statements and bulk loads for a target with last-write-wins semantics per key.

A *delivery* moves the target from one replica state to the next. Within each database, its statements run first,
one per step and in log order. The final step loads the latest write of every changed key under the table's current
name. Keys are unique within that step, so its requests can be sent in any order and from any number of tasks.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.functions import ddl
from wakeline.functions.binding import built_once, let
from wakeline.functions.json_tokens import extract_raw_members
from wakeline.functions.json_values import json_string
from wakeline.functions.temporal import floor_div
from wakeline.operators.batching import BATCH_KEY, load_label, with_load_request
from wakeline.operators.envelopes import merge_type
from wakeline.operators.ordered import get_latest_by_key
from wakeline.operators.schema_events import (
    get_referenced_table_names,
    build_target_statements,
)
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.workspace import materialize

# The action of a statement that drops a table ahead of a full reload of its database.
RESET = "reset"

_STEPS_PER_DELIVERY = 1 << 32
_REQUESTS_PER_BUCKET = 64


class LoadPlan(NamedTuple):
    """A delivery's load ``requests`` and the ``tables`` (``db``, ``tbl``) they write to."""

    requests: DataFrame
    tables: DataFrame


def find_out_of_order_changes(
    delivered_changes: DataFrame, new_changes: DataFrame
) -> DataFrame:
    """Return the ``db`` of each new table change that precedes an already delivered change to the same table name."""

    def explode_table_refs(changes: DataFrame) -> DataFrame:
        translated = changes.filter(F.col("kind").isin(*ddl.TRANSLATED_KINDS))
        return translated.select(
            "db", "seq", F.explode(get_referenced_table_names()).alias("name")
        )

    latest = (
        explode_table_refs(delivered_changes)
        .groupBy("db", "name")
        .agg(F.max("seq").alias("latest"))
    )
    return (
        explode_table_refs(new_changes)
        .join(latest, ["db", "name"])
        .filter(F.col("seq") < F.col("latest"))
        .select("db")
    )


def build_statement_steps(
    changes: DataFrame, removed_tables: DataFrame, delivery_no: int
) -> DataFrame:
    """Build DROP statements for ``removed_tables``, then the DDL for the table changes, each with a ``step_no``."""
    drop_sql = F.format_string(ddl.DROP_TABLE, "db", "tbl").alias("target_sql")
    resets = removed_tables.select("db", "tbl", F.lit(RESET).alias("kind"), drop_sql)
    step_offset = (
        F.row_number()
        .over(Window.partitionBy("db").orderBy("seq", "entry_no", "tbl"))
        .cast("bigint")
    )
    statements = build_target_statements(changes).unionByName(
        resets, allowMissingColumns=True
    )
    return statements.withColumn(
        "step_no", delivery_no * _STEPS_PER_DELIVERY + step_offset
    )


@built_once
def _build_row_json() -> Column:
    """Build a write's JSON image, omitting fields that would wrongly populate columns added after the write."""
    logged = F.col("logged")
    newer_columns = F.filter(
        "columns", lambda column: column["types"][0]["seq"] > F.col("seq")
    )["name"]
    valid_fields = F.filter(
        F.map_entries(extract_raw_members(logged["image"])),
        lambda field: ~F.array_contains(newer_columns, field["key"]),
    )
    json_fields = F.transform(
        valid_fields,
        lambda field: F.concat(json_string(field["key"]), F.lit(":"), field["value"]),
    )
    return (
        F.when(F.col("is_delete"), F.coalesce(logged["old_image"], logged["image"]))
        .when(
            F.size(newer_columns) > 0,
            F.concat(F.lit("{"), F.array_join(json_fields, ","), F.lit("}")),
        )
        .otherwise(logged["image"])
    )


def build_load_requests(
    replica_rows: DataFrame, tables: DataFrame, delivery_no: int, max_bytes: int
) -> LoadPlan:
    """Build load requests from replica rows that have a ``logged`` column.

    A table's rows are hash-partitioned by key into as many buckets as its size requires, and each bucket is chunked
    independently. A request's rows total less than ``max_bytes``, excluding the last one. ``writes`` records the
    source write and byte range of each row in the request body.
    """
    merge_type_col = (
        F.when(F.col("is_delete"), "DELETE")
        .otherwise(merge_type(F.col("logged.op")))
        .alias("merge_type")
    )
    writes = replica_rows.join(
        prepare_lookup_side(tables.select("table_id", "columns")), "table_id"
    ).select(
        *(merge_type_col, "db", "tbl", "table_id", "row_key", "seq"),
        F.col("logged.tbl").alias("logged_tbl"),
        _build_row_json().alias("json"),
    )
    writes = materialize(writes.withColumn("size", F.octet_length("json")))
    num_buckets = F.ceil(F.sum("size") / (_REQUESTS_PER_BUCKET * max_bytes))
    bucket_counts = prepare_lookup_side(
        writes.groupBy(*BATCH_KEY).agg(num_buckets.alias("lanes"))
    )
    bucket_window = Window.partitionBy(*BATCH_KEY, "lane").orderBy("row_key")
    request_window = Window.partitionBy(*BATCH_KEY, "lane", "chunk").orderBy("row_key")
    row_struct = F.struct("row_key", "seq", "logged_tbl", "offset", "size", "json")
    batches = (
        writes.join(bucket_counts, list(BATCH_KEY))
        .withColumn("lane", F.pmod(F.xxhash64("row_key"), "lanes"))
        .withColumn(
            "chunk",
            floor_div(F.sum("size").over(bucket_window) - F.col("size"), max_bytes),
        )
        .withColumn(
            "offset", F.sum(F.col("size") + 1).over(request_window) - F.col("size")
        )
        .groupBy(*BATCH_KEY, "lane", "chunk", "table_id")
        .agg(F.sort_array(F.collect_list(row_struct)).alias("rows"))
        .withColumn("writes", F.transform("rows", lambda row: row.dropFields("json")))
        .withColumn("step_no", F.lit((delivery_no + 1) * _STEPS_PER_DELIVERY - 1))
    )
    requests = with_load_request(
        batches, F.col("rows.json"), load_label("step_no", *BATCH_KEY, "writes")
    )
    return LoadPlan(
        requests.drop("lane", "chunk", "rows"),
        bucket_counts.select("db", "tbl").distinct(),
    )


def get_effective_deliveries(statements: DataFrame, requests: DataFrame) -> DataFrame:
    """Return every statement and the latest row sent per key since each database's last reset."""
    resets = (
        statements.filter(F.col("kind") == RESET)
        .groupBy("db")
        .agg(F.max("step_no").alias("reset_at"))
    )

    def split_body(body: Column) -> Column:
        def with_row_json(write: Column) -> Column:
            return write.withField(
                "row_json",
                F.substring(body, write["offset"].cast("int") + 1, write["size"]).cast(
                    "string"
                ),
            )

        return F.transform("writes", with_row_json)

    writes = F.inline(let(F.col("body").cast("binary"), split_body))
    sent_rows = requests.select(
        "db", "table_id", "merge_type", "step_no", "path", "load_label", writes
    )
    latest_rows = get_latest_by_key(
        sent_rows, ["table_id", "row_key"], "step_no"
    ).withColumn("entry_no", F.lit(0))
    latest_rows = latest_rows.withColumnsRenamed(
        {"logged_tbl": "tbl", "merge_type": "kind"}
    )
    statements = get_latest_by_key(
        statements.filter(F.col("kind") != RESET), ["entry_no", "seq"], "step_no"
    )
    combined = statements.unionByName(latest_rows, allowMissingColumns=True).join(
        prepare_lookup_side(resets), "db", "left"
    )
    return combined.filter(F.col("step_no") > F.coalesce("reset_at", F.lit(-1))).select(
        *(
            "seq",
            "entry_no",
            F.coalesce("row_key", F.lit("")).alias("row_key"),
            "db",
            "tbl",
        ),
        *(
            F.col("kind").alias("action"),
            "target_sql",
            "step_no",
            "path",
            "load_label",
            "row_json",
        ),
    )
