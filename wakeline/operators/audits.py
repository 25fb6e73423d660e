"""Validate and profile the row images of a raw change log across all tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import ddl
from wakeline.functions.binding import let, with_pushdown_barrier
from wakeline.functions.column_types import can_overflow, convert_text, overflows_target
from wakeline.functions.json_values import may_contain_string
from wakeline.operators.as_of import lookup_as_of
from wakeline.operators.envelopes import row_changes
from wakeline.operators.images import is_numeric_field
from wakeline.operators.ordered import nearest, with_running_aggregates, total
from wakeline.operators.schema_events import filter_table_definitions, table_changes
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.operators.writes import WRITE_KEY, to_writes, with_keys_from_definitions
from wakeline.workspace import materialize

# 2**15 HyperLogLog registers give a standard error of about 0.6%.
SKETCH_BITS = 15
_TABLE = ["db", "tbl"]


def _with_definition_columns(log: DataFrame, columns: Column) -> DataFrame:
    """Return row changes with ``columns`` evaluated on their as-of table definition, or null if there is none."""
    definitions = filter_table_definitions(table_changes(log)).withColumn(
        "columns", columns
    )
    return lookup_as_of(row_changes(log), definitions, _TABLE, "columns")


def _explode_distinct_findings(changes: DataFrame, findings: Column) -> DataFrame:
    """Explode each change's findings. Changes with none are filtered out before the deduplication shuffle."""
    flagged_changes = with_pushdown_barrier(changes, findings=findings).filter(
        F.size("findings") > 0
    )
    return flagged_changes.dropDuplicates(["seq"]).select(
        "seq", *_TABLE, F.inline("findings")
    )


def find_changed_fields(log: DataFrame) -> DataFrame:
    """Return the old and new text of every field changed by an update. Missing fields are treated as null."""
    pairs = F.map_zip_with(
        "old_cells",
        "cells",
        lambda name, old, new: F.struct(
            name.alias("column_name"), old.alias("old_text"), new.alias("new_text")
        ),
    )
    changed = F.filter(
        F.map_values(pairs), lambda pair: ~pair["old_text"].eqNullSafe(pair["new_text"])
    )
    updates = row_changes(log.filter(may_contain_string(F.col("payload"), "u"))).filter(
        F.col("op") == "u"
    )
    return _explode_distinct_findings(updates, changed).select(
        "seq", "column_name", *_TABLE, "old_text", "new_text"
    )


def find_schema_mismatches(log: DataFrame) -> DataFrame:
    """Find unknown or missing image fields against the as-of table definition. These indicate a lost schema event."""
    expected = F.col("columns")
    actual = F.map_keys("cells")

    def build_findings(problem: str, names: Column) -> Column:
        return F.transform(
            names,
            lambda name: F.struct(
                F.lit(problem).alias("problem"), name.alias("column_name")
            ),
        )

    differences = F.concat(
        build_findings("unknown_field", F.array_except(actual, expected)),
        build_findings("missing_field", F.array_except(expected, actual)),
    )
    # Cells are already sorted by name, so one array comparison confirms that an image matches the schema.
    findings = F.when(
        expected.isNull(), build_findings("no_definition", F.lit([""]))
    ).when(expected != actual, differences)
    return (
        _explode_distinct_findings(
            _with_definition_columns(log, F.sort_array("columns.name")), findings
        )
        .groupBy(*_TABLE, "problem", "column_name")
        .agg(
            F.count("*").alias("row_changes"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def find_type_overflows(log: DataFrame) -> DataFrame:
    """Find columns whose values overflow the target type, with the earliest example for each."""

    def build_finding(column: Column) -> Column:
        def check_overflow(text: Column) -> Column:
            finding = F.struct(
                column["name"].alias("column_name"),
                column["type_name"],
                text.alias("text"),
            )
            return F.when(
                overflows_target(text, is_numeric_field(column["name"]), column),
                finding,
            )

        return let(F.col("cells")[column["name"]], check_overflow)

    changes = _with_definition_columns(log, F.filter("columns", can_overflow))
    first_example = (
        F.min("seq").alias("first_seq"),
        F.min_by("text", "seq").alias("first_text"),
    )
    return (
        _explode_distinct_findings(
            changes, F.array_compact(F.transform("columns", build_finding))
        )
        .groupBy(*_TABLE, "column_name", "type_name")
        .agg(F.count("*").alias("overflows"), *first_example)
    )


def profile_fields(log: DataFrame) -> DataFrame:
    """Compute counts, maximum size and approximate distinct count per table and field, across all databases."""
    images = row_changes(log).select("seq", "tbl", "cells").dropDuplicates(["seq"])
    text = F.col("text")
    # Hash the values first, because the HLL sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.when(text.isNotNull(), F.xxhash64(text)), SKETCH_BITS)
    return (
        images.select("tbl", F.explode("cells").alias("column_name", "text"))
        .groupBy("tbl", "column_name")
        .agg(
            F.count("*").alias("present_count"),
            F.count_if(text.isNull()).alias("null_count"),
            F.max(F.octet_length(text)).cast("bigint").alias("max_bytes"),
            F.hll_sketch_estimate(sketch).alias("distinct_estimate"),
        )
    )


def audit_type_conversions(log: DataFrame) -> DataFrame:
    """For every MODIFY COLUMN, the stored value of each row then live, before and after conversion.

    A table's retypes are numbered, and each write learns how many came before it. An upsert is live for
    exactly the retypes between its own number and its successor's, so no other pair is ever formed.
    """
    changes = materialize(table_changes(log).drop("ddl"))
    type_changes = changes.filter(F.col("kind") == "modify")
    entry = F.struct(
        "entry_no", ddl.find_column(F.col("columns"), F.col("subject")).alias("column")
    )
    events = type_changes.groupBy(*_TABLE, "seq").agg(
        F.collect_list(entry).alias("entries")
    )
    events = materialize(
        with_running_aggregates(
            events, _TABLE, "seq", before={"event_no": total(F.lit(1))}
        )
    )

    event_counts = prepare_lookup_side(
        events.groupBy(*_TABLE).agg(F.count("*").alias("event_count"))
    )
    running_counts = events.select(
        *_TABLE,
        "seq",
        F.lit(0).alias("entry_no"),
        (F.col("event_no") + 1).alias("passed"),
    )
    keyed_changes = with_keys_from_definitions(
        row_changes(log).join(event_counts, _TABLE), changes
    )
    extra_columns = ("event_count", F.zeroifnull("passed").alias("passed"), "cells")
    writes = materialize(
        to_writes(
            lookup_as_of(keyed_changes, running_counts, _TABLE, "passed"),
            *extra_columns,
            distinct=True,
        )
    )

    intervals = with_running_aggregates(
        writes, WRITE_KEY, "seq", after={"until": nearest(F.col("passed"))}
    )
    valid_until = F.coalesce("until", "event_count")
    live_rows = intervals.filter(~F.col("is_delete") & (F.col("passed") < valid_until))
    live_rows = live_rows.select(
        *WRITE_KEY,
        "cells",
        F.explode(F.sequence("passed", valid_until - 1)).alias("event_no"),
    )
    values = live_rows.join(events, [*_TABLE, "event_no"]).select(
        "seq", *WRITE_KEY, "cells", F.inline("entries")
    )

    old_text = F.col("cells")[F.col("column.name")]
    converted = with_pushdown_barrier(
        values, old_text=old_text, new_text=convert_text(old_text, F.col("column"))
    )
    return converted.select(
        "seq",
        "entry_no",
        "row_key",
        *_TABLE,
        F.col("column.name").alias("column_name"),
        "old_text",
        "new_text",
        (F.col("old_text").isNotNull() & F.col("new_text").isNull()).alias("failed"),
    )
