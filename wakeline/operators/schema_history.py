"""Track source schema evolution, and detect schema drift between member databases and against the target."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions import ddl
from wakeline.functions.binding import with_pushdown_barrier
from wakeline.functions.column_types import signature, target_type
from wakeline.operators.as_of import lookup_as_of, merge_as_of
from wakeline.operators.catalog import build_catalog_history, get_catalog_tables
from wakeline.operators.chains import resolve_chains
from wakeline.operators.ordered import get_latest_by_key
from wakeline.operators.schema_events import (
    filter_table_definitions,
    get_referenced_table_names,
)
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.workspace import materialize

ABSENT = "absent"
_TABLE = ["db", "tbl"]


def _filter_renames(changes: DataFrame) -> DataFrame:
    return changes.filter(F.col("kind") == "rename")


def _build_signature_map(columns: Column) -> Column:
    return F.map_from_arrays(columns["name"], F.transform(columns, signature))


def _with_previous_version(
    entries: DataFrame, versions: DataFrame, value_column: str
) -> DataFrame:
    """Add ``value_column`` from the table's last version before each entry, in (``seq``, ``entry_no``) order.

    Uses an earlier entry of the same event if there is one, otherwise the last entry of an earlier event.
    """
    events = versions.groupBy(*_TABLE, "seq").agg(
        F.collect_list(F.struct("entry_no", value_column)).alias("_entries")
    )
    last_entries = events.select(
        *_TABLE, "seq", F.array_max("_entries")[value_column].alias(value_column)
    )
    sibling_value = F.array_max(
        F.filter("_entries", lambda entry: entry["entry_no"] < F.col("entry_no"))
    )[value_column]
    with_siblings = entries.join(events, [*_TABLE, "seq"], "left").select(
        *entries.columns, sibling_value.alias("_sibling")
    )
    joined = merge_as_of(with_siblings, last_entries, _TABLE, value_column)
    return joined.withColumn(value_column, F.coalesce("_sibling", value_column)).drop(
        "_sibling"
    )


def current_tables(changes: DataFrame) -> DataFrame:
    """Return the latest definition for each table name that has not since been dropped or renamed."""
    names = F.posexplode(get_referenced_table_names()).alias("role", "tbl")
    references = changes.select(
        "db", "seq", "entry_no", "key_columns", "columns", names
    )
    latest = get_latest_by_key(
        references, _TABLE, F.struct("seq", "entry_no", -F.col("role"))
    )
    return filter_table_definitions(latest.filter(F.col("role") == 0)).drop("role")


def build_create_statements(changes: DataFrame) -> DataFrame:
    """Build a CREATE statement for every current table that has a usable key."""
    columns = F.col("columns")
    key_columns = F.col("key_columns")
    statement = ddl.build_create_statement(
        F.col("db"), F.col("tbl"), columns, key_columns
    )
    keyed_tables = current_tables(changes).filter(
        ddl.has_usable_key(columns, key_columns)
    )
    return keyed_tables.select(
        "db", "tbl", F.col("seq").alias("definition_seq"), statement.alias("target_sql")
    )


def diff_columns(changes: DataFrame) -> DataFrame:
    """Return the columns that each definition adds, drops or retypes, based on column lists rather than the DDL."""
    definitions = materialize(
        filter_table_definitions(changes).select(
            *_TABLE, "seq", "entry_no", "kind", "subject", "columns"
        )
    )
    previous_name = F.when(F.col("kind") == "rename", F.col("subject")).otherwise(
        F.col("tbl")
    )
    entries = definitions.select(
        "db",
        previous_name.alias("tbl"),
        "seq",
        "entry_no",
        F.col("tbl").alias("name"),
        "columns",
    )
    with_previous = _with_previous_version(
        entries, definitions.withColumnRenamed("columns", "old_columns"), "old_columns"
    )
    signature_pairs = F.map_zip_with(
        _build_signature_map(F.coalesce("old_columns", F.array())),
        _build_signature_map(F.col("columns")),
        lambda _, old, new: F.struct(
            old.alias("old_signature"), new.alias("new_signature")
        ),
    )
    old = F.col("pair.old_signature")
    new = F.col("pair.new_signature")
    difference = (
        F.when(old.isNull(), "added").when(new.isNull(), "dropped").otherwise("retyped")
    )
    return (
        with_previous.select(
            "seq",
            "entry_no",
            "db",
            F.col("name").alias("tbl"),
            F.explode(signature_pairs).alias("column_name", "pair"),
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "seq",
            "entry_no",
            "column_name",
            "db",
            "tbl",
            difference.alias("difference"),
            "pair.*",
        )
    )


def with_final_names(rows: DataFrame, changes: DataFrame) -> DataFrame:
    """Add ``final_tbl``, each row's table name after all later renames, and the number of ``renames``."""
    # Reversing the log order turns "the first later rename" into "the last earlier one", an as-of join.
    reversed_order = {"seq": F.bitwise_not("seq"), "entry_no": -F.col("entry_no")}
    renames = (
        _filter_renames(changes)
        .select(*_TABLE, "subject", "seq", "entry_no")
        .withColumns(reversed_order)
    )
    renames = materialize(
        renames.withColumn(
            "node", F.struct("db", F.col("subject").alias("tbl"), "seq", "entry_no")
        )
    )
    edges = _with_previous_version(
        renames, renames.select("node.*", F.col("node").alias("next")), "next"
    )
    resolved_chains = resolve_chains(
        edges.withColumns({"weight": F.lit(1), "label": F.col("tbl")})
    )
    final_names = resolved_chains.select(
        "node.*", F.struct("label", "weight").alias("outcome")
    )
    joined = lookup_as_of(
        rows.withColumn("seq", reversed_order["seq"]), final_names, _TABLE, "outcome"
    )
    output_columns = {
        "final_tbl": F.coalesce("outcome.label", "tbl"),
        "renames": F.zeroifnull("outcome.weight"),
    }
    return joined.withColumns({"seq": reversed_order["seq"], **output_columns}).drop(
        "outcome"
    )


def build_rename_lineage(row_changes: DataFrame, changes: DataFrame) -> DataFrame:
    """Aggregate deduplicated row changes by their table's original name and its name after all later renames."""
    return (
        with_final_names(row_changes, changes)
        .groupBy(*_TABLE, "final_tbl", "renames")
        .agg(
            F.count("*").alias("row_changes"),
            F.min("seq").alias("first_seq"),
            F.max("seq").alias("last_seq"),
        )
    )


def detect_schema_drift(changes: DataFrame) -> DataFrame:
    """Find columns whose signature differs from the most common one among current tables of the same name.

    A table is compared only on its own columns and those that are usually present, not on the union of
    all its peers' columns.
    """
    peers = materialize(
        current_tables(changes).select(
            *_TABLE, _build_signature_map(F.col("columns")).alias("signatures")
        )
    )
    baseline = prepare_lookup_side(_get_most_common_signatures(peers))
    actual = peers.select(
        *_TABLE, F.explode("signatures").alias("column_name", "signature")
    )
    mismatched = actual.join(baseline, ["tbl", "column_name"]).filter(
        F.col("signature") != F.col("usual_signature")
    )
    expected = peers.join(baseline.filter(F.col("usual_signature") != ABSENT), "tbl")
    missing = expected.filter(
        ~F.map_contains_key("signatures", F.col("column_name"))
    ).drop("signatures")
    drift = mismatched.unionByName(missing.withColumn("signature", F.lit(ABSENT)))
    return drift.select(
        *_TABLE,
        "column_name",
        "signature",
        "usual_signature",
        "usual_peers",
        "peer_count",
    )


def _get_most_common_signatures(peers: DataFrame) -> DataFrame:
    signatures = peers.select(
        "tbl", F.explode("signatures").alias("column_name", "signature")
    )
    signature_counts = signatures.groupBy("tbl", "column_name", "signature").count()

    def build_sort_key(table_count: Column, column_signature: Column) -> Column:
        return F.struct(
            (-table_count).alias("rank"), column_signature.alias("signature")
        )

    column_stats = signature_counts.groupBy("tbl", "column_name").agg(
        F.min(build_sort_key(F.col("count"), F.col("signature"))).alias("leader"),
        F.sum("count").alias("holders"),
    )
    with_peer_counts = column_stats.join(
        peers.groupBy("tbl").agg(F.count("*").alias("peer_count")), "tbl"
    )
    most_common = F.least(
        "leader", build_sort_key(F.col("peer_count") - F.col("holders"), F.lit(ABSENT))
    )
    return with_peer_counts.select(
        "tbl",
        "column_name",
        most_common["signature"].alias("usual_signature"),
        (-most_common["rank"]).alias("usual_peers"),
        "peer_count",
    )


def _join_source_and_target_schemas(
    changes: DataFrame, history: DataFrame
) -> DataFrame:
    """Join each table's ``source`` columns and ``key_columns`` to its ``target`` columns. A missing side is null."""
    source = current_tables(changes).select(
        *_TABLE, "key_columns", F.col("columns").alias("source")
    )
    target = get_catalog_tables(history).select(
        *_TABLE, "table_id", F.col("columns").alias("target")
    )
    return source.join(target, _TABLE, "full")


def find_unmatched_columns(changes: DataFrame) -> DataFrame:
    """Find columns that exist only in the source or only in the target after all supported changes are applied."""

    def find_columns_only_in(side: str, other_side: str) -> Column:
        names = F.array_except(
            F.coalesce(f"{side}.name", F.array()),
            F.coalesce(f"{other_side}.name", F.array()),
        )
        side_fields = (
            F.lit(side).alias("only_in"),
            F.col(other_side).isNull().alias("whole_table"),
        )
        return F.transform(
            names, lambda name: F.struct(name.alias("column_name"), *side_fields)
        )

    unmatched = F.concat(
        find_columns_only_in("source", "target"),
        find_columns_only_in("target", "source"),
    )
    changes = materialize(changes.drop("ddl"))
    return _join_source_and_target_schemas(
        changes, build_catalog_history(changes)
    ).select(*_TABLE, F.inline(unmatched))


def _collect_column_renames(changes: DataFrame, history: DataFrame) -> DataFrame:
    """Collect the column ``renames`` per ``table_id`` in log order, each with the ``old`` and ``new`` name."""
    new_names = changes.filter(F.col("kind") == "change").select(
        "seq", "entry_no", ddl.new_column_name(F.col("ddl")).alias("new")
    )
    rename = F.struct("seq", "entry_no", F.col("subject").alias("old"), "new")
    return (
        history.join(new_names, ["seq", "entry_no"])
        .groupBy("table_id")
        .agg(F.sort_array(F.collect_list(rename)).alias("renames"))
    )


def _with_source_names(target: Column) -> Column:
    """Rename the target's columns to their current source names, keeping each target name in ``held_as``.

    A column counts as renamed only if its old name is no longer in the source and its new name is unused in the target.
    """

    def resolve_final_name(column: Column) -> Column:
        def apply_rename(name: Column, rename: Column) -> Column:
            applies = (rename["old"] == name) & (
                rename["seq"] > column["types"][0]["seq"]
            )
            return F.when(applies, rename["new"]).otherwise(name)

        return F.aggregate(
            F.coalesce("renames", F.array()), column["name"], apply_rename
        )

    def get_candidate_name(column: Column) -> Column:
        return F.when(
            ~F.array_contains("source.name", column["name"]), resolve_final_name(column)
        )

    def rename_column(column: Column, index: Column) -> Column:
        name = get_candidate_name(column)
        is_available = F.array_contains("source.name", name) & ~F.array_contains(
            target["name"], name
        )
        is_first = (
            F.array_position(F.transform(target, get_candidate_name), name) == index + 1
        )
        new_name = F.when(is_available & is_first, name).otherwise(column["name"])
        return column.withField("held_as", column["name"]).withField("name", new_name)

    return F.transform(target, rename_column)


def build_repair_statements(changes: DataFrame) -> DataFrame:
    """Build numbered DDL statements that align each target table's columns and types with the current source schema.

    A missing table is created if it has a usable key. Tables and key columns that exist only in the target are kept.
    A column renamed in the source is also renamed in the target, to preserve its values.
    """
    db, tbl, source, target, key_columns = map(
        F.col, ("db", "tbl", "source", "target", "key_columns")
    )

    def build_step(action: str, name: Column, statement: Column) -> Column:
        return F.struct(
            F.lit(action).alias("action"),
            name.alias("column_name"),
            statement.alias("target_sql"),
        )

    def build_alter_step(action: str, column: Column) -> Column:
        return build_step(
            action,
            column["name"],
            ddl.build_alter_column_statement(db, tbl, F.lit(action), column),
        )

    def build_add_or_modify_step(column: Column) -> Column:
        target_column = ddl.find_column(target, column["name"])
        is_retyped = target_type(
            F.element_at(target_column["types"], -1)
        ) != target_type(column)
        return F.when(target_column.isNull(), build_alter_step("add", column)).when(
            is_retyped, build_alter_step("modify", column)
        )

    def build_drop_step(column: Column) -> Column:
        should_drop = ~column["is_key"] & ~F.array_contains(
            source["name"], column["name"]
        )
        return F.when(
            should_drop,
            build_step(
                "drop",
                column["name"],
                ddl.build_drop_column_statement(db, tbl, column["name"]),
            ),
        )

    def build_rename_step(column: Column) -> Column:
        statement = F.format_string(
            ddl.RENAME_COLUMN, db, tbl, column["held_as"], column["name"]
        )
        return F.when(
            column["held_as"] != column["name"],
            build_step("rename", column["name"], statement),
        )

    create_step = build_step(
        "create",
        F.lit(None).cast("string"),
        ddl.build_create_statement(db, tbl, source, key_columns),
    )
    alter_steps = F.array_compact(
        F.concat(
            F.transform(target, build_rename_step),
            F.transform(source, build_add_or_modify_step),
            F.transform(target, build_drop_step),
        )
    )
    steps = F.when(target.isNotNull(), alter_steps).when(
        ddl.has_usable_key(source, key_columns), F.array(create_step)
    )
    changes = materialize(changes)
    history = materialize(build_catalog_history(changes))
    tables = _join_source_and_target_schemas(changes, history).join(
        _collect_column_renames(changes, history), "table_id", "left"
    )
    tables = with_pushdown_barrier(
        tables.withColumnRenamed("target", "held"),
        target=_with_source_names(F.col("held")),
    )
    numbered_steps = tables.select(*_TABLE, F.posexplode(steps).alias("index", "step"))
    return numbered_steps.select(
        *_TABLE, (F.col("index") + 1).alias("step_no"), "step.*"
    )
