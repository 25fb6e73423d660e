"""Derive the row history of a table from the writes in its typed change log."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wakeline.operators.chains import resolve_chains
from wakeline.operators.ordered import (
    get_latest_by_key,
    min_fold,
    nearest,
    with_running_aggregates,
    total,
)
from wakeline.operators.typed_changes import get_distinct_writes, to_typed_writes
from wakeline.workspace import materialize


def build_row_versions(changes: DataFrame, key: str) -> DataFrame:
    """Build SCD Type 2 history: one version per upsert, valid until the next write to the same key."""
    writes = materialize(
        get_distinct_writes(changes, key).select(
            "db", key, "seq", "committed_at", "is_delete", "row"
        )
    )
    is_upsert = ~F.col("is_delete")
    next_write = F.col("following")
    writes_with_next = with_running_aggregates(
        writes,
        ["db", key],
        "seq",
        before={"earlier_versions": total(is_upsert.cast("bigint"))},
        after={"following": nearest(F.struct("seq", "committed_at", "is_delete"))},
    )
    return writes_with_next.filter(is_upsert).select(
        "db",
        key,
        F.col("seq").alias("from_seq"),
        next_write["seq"].alias("to_seq"),
        F.col("committed_at").alias("valid_from"),
        next_write["committed_at"].alias("valid_to"),
        (F.col("earlier_versions") + 1).alias("version_no"),
        F.when(next_write["is_delete"], "delete")
        .when(next_write.isNotNull(), "upsert")
        .alias("ended_by"),
        "row.*",
    )


def to_retract_stream(changes: DataFrame, key: str) -> DataFrame:
    """Convert the log to a retract stream: each write retracts the live version, and an upsert adds a new one.

    Retractions use the previous write rather than the ``before`` image, so the signs for a key always sum
    to 1 or 0, even if changes were lost.
    """
    writes = materialize(
        get_distinct_writes(changes, key).select("db", key, "seq", "row")
    )
    writes_with_prev = with_running_aggregates(
        writes, ["db", key], "seq", before={"previous": nearest(F.struct("row"))}
    )
    exploded = writes_with_prev.select(
        "seq",
        "db",
        key,
        F.posexplode(F.array("previous.row", "row")).alias("is_added", "row"),
    )
    sign = (2 * F.col("is_added") - 1).alias("sign")
    return exploded.filter(F.col("row").isNotNull()).select(
        "seq", "db", key, sign, "row.*"
    )


def build_undo_writes(changes: DataFrame, key: str, rollback_time: Column) -> DataFrame:
    """Build one write per key to undo all changes from the first position committed at or after ``rollback_time``.

    Each key is restored to its last write before that position. If the log has none, ``action`` is inferred from the
    first undone change: delete if it created the row, upsert if its ``before`` image is known, and manual otherwise.
    """
    rollback_seq = (
        changes.filter(F.col("committed_at") >= rollback_time)
        .agg(F.min("seq"))
        .scalar()
    )
    writes = get_distinct_writes(changes, key).withColumn(
        "is_undone", F.col("seq") >= rollback_seq
    )
    is_undone = F.col("is_undone")
    is_snapshot_read = F.col("op") == "r"

    # A snapshot read changes nothing, so a row first seen in a snapshot already existed with the same values.
    inferred_undo = (
        F.when(is_snapshot_read, _build_undo_struct("upsert", F.col("row")))
        .when(_creates_row(), _build_undo_struct("delete"))
        .when(F.col("prior_key").isNull(), _build_undo_struct("manual"))
        .otherwise(_build_undo_struct("upsert", F.col("prior_row")))
    )
    logged_undo = F.when(F.col("is_delete"), _build_undo_struct("delete")).otherwise(
        _build_undo_struct("upsert", F.col("row"))
    )
    undone_seq = F.when(is_undone, F.col("seq"))
    undo_by_key = writes.groupBy("db", key).agg(
        F.coalesce(
            F.max_by(logged_undo, F.when(~is_undone, F.col("seq"))),
            F.min_by(inferred_undo, undone_seq),
        ).alias("undo"),
        F.min(undone_seq).alias("first_seq"),
        F.count(undone_seq).alias("undone_writes"),
    )
    affected_keys = undo_by_key.filter(F.col("undone_writes") > 0)
    return affected_keys.select(
        "db", key, "undo.action", "first_seq", "undone_writes", "undo.row.*"
    )


def _build_undo_struct(action: str, row: Column | None = None) -> Column:
    return F.struct(
        F.lit(action).alias("action"),
        (F.lit(None) if row is None else row).alias("row"),
    )


def _creates_row() -> Column:
    return ~F.col("is_delete") & (F.col("op").isin("c", "r") | F.col("is_key_change"))


def compute_daily_net_changes(
    changes: DataFrame, key: str, commit_dates: Sequence[date] | None = None
) -> DataFrame:
    """Return each row's net insert, update or delete per commit date (default: all), omitting transient rows."""
    if commit_dates is not None:
        changes = changes.filter(
            F.col("committed_at").cast("date").isin(list(commit_dates))
        )
    writes = get_distinct_writes(changes, key).select(
        F.col("committed_at").cast("date").alias("change_date"),
        "db",
        key,
        "seq",
        "row",
        _creates_row().alias("is_new"),
    )
    daily_latest = get_latest_by_key(
        writes,
        ["change_date", "db", key],
        "seq",
        is_new=F.min_by("is_new", "seq"),
        writes=F.count("*"),
    )
    existed_before = ~F.col("is_new")
    exists_after = F.col("row").isNotNull()
    return daily_latest.filter(existed_before | exists_after).select(
        "change_date",
        "db",
        key,
        F.when(~existed_before, "insert")
        .when(exists_after, "update")
        .otherwise("delete")
        .alias("net_op"),
        F.col("writes").alias("write_count"),
        F.col("seq").alias("last_seq"),
        "row.*",
    )


def find_change_gaps(changes: DataFrame, key: str) -> DataFrame:
    """Find changes that are inconsistent with the previous write to the same row, indicating a lost change."""
    op, prev_write = F.col("op"), F.col("previous")
    should_check = (op == "c") | (
        op.isin("u", "d") & (F.col("prior_key") == F.col(key))
    )
    writes = get_distinct_writes(changes, key).withColumn("checked", should_check)
    writes = writes.select("db", key, "seq", "op", "row", "prior_row", "checked")
    writes_with_prev = with_running_aggregates(
        materialize(writes),
        ["db", key],
        "seq",
        before={"previous": nearest(F.struct("seq", "row"))},
    )
    was_live = prev_write["row"].isNotNull()
    problem = (
        F.when(op == "c", F.when(was_live, "double_insert"))
        .when(~was_live, "missing_insert")
        .when(F.col("prior_row") != prev_write["row"], "stale_before")
    )
    gaps = writes_with_prev.filter(
        F.col("checked") & prev_write.isNotNull() & problem.isNotNull()
    )
    return gaps.select(
        "seq",
        "db",
        key,
        prev_write["seq"].alias("previous_seq"),
        problem.alias("problem"),
    )


def _build_key_intervals(changes: DataFrame, key: str) -> DataFrame:
    """Return the intervals during which a row had one key, each covering an initial write and its non-key updates.

    ``moved_in`` and ``moved_out`` flag intervals opened and closed by a key change. ``ended_at`` is null while open.
    """
    seq = F.col("seq")
    is_delete = F.col("is_delete")
    is_key_change = F.col("is_key_change")
    writes = get_distinct_writes(changes, key).select(
        "db", key, "seq", "op", "is_delete", "is_key_change", "prior_key"
    )
    is_boundary = (F.col("op") != "u") | is_key_change
    writes_with_boundary = with_running_aggregates(
        materialize(writes),
        ["db", key],
        "seq",
        before={"last_break": nearest(F.when(is_boundary, seq))},
    )

    # A boundary write belongs to two intervals: it closes the previous one and opens the next.
    is_end = F.col("ends")
    exploded = writes_with_boundary.withColumn(
        "ends",
        F.explode(F.when(is_boundary, F.lit([True, False])).otherwise(F.lit([False]))),
    )
    first_key = F.when(is_key_change, F.col("prior_key")).otherwise(F.col(key))
    start = F.struct(
        seq.alias("first_seq"),
        first_key.alias("first_key"),
        is_key_change.alias("moved_in"),
    )
    intervals = exploded.groupBy(
        "db", key, F.when(is_boundary & ~is_end, seq).otherwise(F.col("last_break"))
    ).agg(
        F.min(F.when(~is_end & ~is_delete, start)).alias("start"),
        F.max(F.when(is_end, seq)).alias("ended_at"),
        F.bool_or(is_end & is_key_change & is_delete).alias("moved_out"),
    )
    return intervals.filter(F.col("start").isNotNull()).select(
        "db", key, "start.*", "ended_at", "moved_out"
    )


def trace_key_lineage(changes: DataFrame, key: str) -> DataFrame:
    """Trace each live row back through its updates to its first change and original key.

    Only key intervals are linked, each to the interval closed by its key change, so chain length depends on the
    number of key changes rather than updates. Rows that reuse a key at different times are unrelated.
    """

    def build_node_id(live_key: Column, key_change_seq: Column) -> Column:
        return F.struct("db", live_key.alias(key), key_change_seq.alias("moved_at"))

    is_live = F.col("ended_at").isNull()
    has_predecessor = F.col("moved_in")
    null_key = F.lit(None).cast(changes.schema["after_row"].dataType[key].dataType)
    edges = (
        _build_key_intervals(changes, key)
        .filter(is_live | F.col("moved_out"))
        .select(
            build_node_id(F.when(is_live, F.col(key)), F.col("ended_at")).alias("node"),
            F.when(has_predecessor, build_node_id(null_key, F.col("first_seq"))).alias(
                "next"
            ),
            has_predecessor.cast("bigint").alias("weight"),
            F.struct(F.col("first_key").alias(f"first_{key}"), "first_seq").alias(
                "label"
            ),
        )
    )
    origins = resolve_chains(edges).filter(F.col("node.moved_at").isNull())
    return origins.select(
        "node.db",
        F.col("node")[key].alias(key),
        "label.*",
        F.col("weight").alias("key_changes"),
    )


def count_stale_writes(arrivals: DataFrame, key: str) -> DataFrame:
    """Count ``stale_writes`` per key: writes that arrived strictly after a write with a higher position."""
    deduplicated = materialize(
        arrivals.select("db", key, "seq", "received_at").distinct()
    )
    windowed = with_running_aggregates(
        deduplicated,
        ["db", key],
        "seq",
        after={"overtaken_at": min_fold(F.col("received_at"))},
    )
    is_stale = F.col("overtaken_at") < F.col("received_at")
    return windowed.groupBy("db", key).agg(F.count_if(is_stale).alias("stale_writes"))


def compute_closing_totals(changes: DataFrame, key: str, amount_col: str) -> DataFrame:
    """Compute each database's end-of-day live row count and sum of ``amount_col`` for every date with any commit.

    Writes are first reduced to one per key and day, so no window partition has more rows than there are days. Each
    write then contributes only its delta from the key's previous state, instead of being forward-filled every day.
    """
    closing_date = F.col("committed_at").cast("date").alias("closing_date")
    writes = to_typed_writes(changes, key).select(
        "db",
        key,
        closing_date,
        "seq",
        (~F.col("is_delete")).cast("bigint").alias("rows"),
        F.col("row")[amount_col].alias("amount"),
    )
    prior_days_window = (
        Window.partitionBy("db", key)
        .orderBy("closing_date")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    daily_latest = get_latest_by_key(writes, ["db", key, "closing_date"], "seq")
    daily_latest = daily_latest.withColumn(
        "earlier", F.max(F.struct("seq", "rows", "amount")).over(prior_days_window)
    )
    prev_state = F.col("earlier")
    is_newer = prev_state.isNull() | (prev_state["seq"] < F.col("seq"))

    def sum_deltas(measure: str) -> Column:
        delta = F.coalesce(measure, F.lit(0)) - F.coalesce(
            prev_state[measure], F.lit(0)
        )
        return F.sum(F.when(is_newer, delta)).alias(measure)

    daily_deltas = materialize(
        daily_latest.groupBy("db", "closing_date").agg(
            sum_deltas("rows"), sum_deltas("amount")
        )
    )
    dates = daily_deltas.agg(F.collect_set("closing_date")).scalar()
    databases = daily_deltas.select("db").distinct().withColumn("dates", dates)
    date_spine = databases.select("db", F.explode("dates").alias("closing_date"))
    cumulative_window = Window.partitionBy("db").orderBy("closing_date")
    sum_type = writes.agg(F.sum("amount")).schema[0].dataType
    return date_spine.join(daily_deltas, ["db", "closing_date"], "left").select(
        "db",
        "closing_date",
        F.zeroifnull(F.sum("rows").over(cumulative_window)).alias("live_rows"),
        F.zeroifnull(F.sum("amount").over(cumulative_window))
        .cast(sum_type)
        .alias("amount_sum"),
    )
