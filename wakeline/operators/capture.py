"""Select the databases and tables to capture."""

from __future__ import annotations

import re
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wakeline.operators.envelopes import (
    ROW,
    SCHEMA,
    extract_change_headers,
    decode_lines,
)
from wakeline.operators.schema_events import explode_affected_tables
from wakeline.operators.sizing import apply_join_hint, prepare_lookup_side

_UPPER_CASE = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def _count_member_rows(control: DataFrame) -> DataFrame:
    members = control.filter(F.col("member_id").isNotNull())
    return members.groupBy(F.col("member_id").alias("db")).agg(
        F.count("*").alias("control_rows")
    )


def get_listed_databases(control: DataFrame) -> DataFrame:
    """Return a lookup of the distinct ``db`` names in the control table. A member's id is its database name."""
    return prepare_lookup_side(_count_member_rows(control).select("db"))


def create_database_lookup(spark: SparkSession, names: Iterable[str]) -> DataFrame:
    """Build a lookup like :func:`get_listed_databases` from in-memory database names."""
    table = pa.table({"db": pa.array(sorted(names), pa.string())})
    return apply_join_hint(spark.createDataFrame(table), table.nbytes)


def filter_listed_databases(df: DataFrame, listed_dbs: DataFrame) -> DataFrame:
    return df.join(listed_dbs, "db", "left_semi").select(*df.columns)


def with_listed_flag(df: DataFrame, listed_dbs: DataFrame) -> DataFrame:
    flagged = df.join(listed_dbs.withColumn("is_listed", F.lit(True)), "db", "left")
    return flagged.select(
        *df.columns, F.col("is_listed").isNotNull().alias("is_listed")
    )


def matches_any(name: Column, patterns: Sequence[str]) -> Column:
    """Check whether any case-sensitive pattern matches the full name. ``*`` matches zero or more characters."""
    matched = F.lit(False)
    for pattern in patterns:
        matched = matched | name.like(
            re.sub(r"[\\%_]", r"\\\g<0>", pattern).replace("*", "%")
        )
    return matched


def filter_captured_lines(
    log: DataFrame, listed_dbs: DataFrame, patterns: Sequence[str], schema_events: bool
) -> DataFrame:
    """Return distinct row changes, and optionally schema events, for tables in listed databases that match a pattern.

    A schema event is kept if any affected table qualifies, regardless of its source. If it affects no table, it is
    filtered by its source, and passes the pattern check if that names no table. The output ``db`` and ``tbl`` come
    from the source.
    """
    lines = decode_lines(log).filter(
        F.col("shape").isin(ROW, SCHEMA) if schema_events else F.col("shape") == ROW
    )
    lines = (
        explode_affected_tables(lines)
        if schema_events
        else lines.withColumn("concerned", F.struct("db", "tbl"))
    )
    table_name = F.col("concerned.tbl")
    matching = lines.filter(table_name.isNull() | matches_any(table_name, patterns))
    captured = matching.join(
        listed_dbs.toDF("listed"), F.col("concerned.db") == F.col("listed"), "left_semi"
    )
    return captured.select("seq", "db", "tbl", "shape", "op", "payload").dropDuplicates(
        ["seq"]
    )


def build_connector_include_lists(control: DataFrame) -> DataFrame:
    """Return one row with the connector's comma-separated database and table include lists.

    Entries are sorted and duplicates are preserved. Members are pre-aggregated to counts, so each is shuffled once.
    """
    members = F.sort_array(F.collect_list(F.struct("db", "control_rows")))

    def build_include_list(suffix: str) -> Column:
        def repeat_entry(member: Column) -> Column:
            entry = F.concat(member["db"], F.lit(suffix))
            return F.array_join(
                F.array_repeat(entry, member["control_rows"].cast("int")), ","
            )

        return F.array_join(F.transform(members, repeat_entry), ",")

    return _count_member_rows(control).agg(
        build_include_list("").alias("database_list"),
        build_include_list(".*").alias("table_list"),
        F.zeroifnull(F.sum("control_rows")).alias("entry_count"),
        F.count("*").alias("database_count"),
    )


def coverage(control: DataFrame, log: DataFrame) -> DataFrame:
    """Classify every database in the control table or the log as captured, idle, misspelt or unlisted."""
    members = _count_member_rows(control)
    tables = (
        extract_change_headers(log).dropDuplicates(["seq"]).groupBy("db", "tbl").count()
    )
    activity = tables.groupBy("db").agg(
        F.sum("count").alias("row_changes"), F.count("*").alias("table_count")
    )
    normalized_name = F.translate(F.trim("db"), _UPPER_CASE, _UPPER_CASE.lower()).alias(
        "loose_name"
    )
    normalized_members = members.select(
        normalized_name, F.lit(True).alias("has_lookalike")
    ).distinct()
    all_dbs = members.join(activity, "db", "full").fillna(0)
    flagged_dbs = all_dbs.select("*", normalized_name).join(
        normalized_members, "loose_name", "left"
    )
    is_listed = F.col("control_rows") > 0
    status = (
        F.when(is_listed & (F.col("row_changes") > 0), "captured")
        .when(is_listed, "idle")
        .when(F.col("has_lookalike"), "misspelt")
        .otherwise("unlisted")
    )
    return flagged_dbs.select(
        "db", "control_rows", "row_changes", "table_count", status.alias("coverage")
    )
