"""Resolve foreign keys between the replicated tables of a database."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.operators.as_of import merge_as_of
from wakeline.operators.envelopes import row_changes
from wakeline.operators.images import field
from wakeline.operators.ordered import get_latest_by_key
from wakeline.operators.writes import WRITE_KEY, to_writes, get_keyed_changes
from wakeline.workspace import materialize


class ForeignKey(NamedTuple):
    """A field of the ``child`` table that references a row key in the ``parent`` table."""

    child: str
    field: str
    parent: str


def find_orphans(log: DataFrame, foreign_keys: Sequence[ForeignKey]) -> DataFrame:
    """Find live rows that reference a missing or deleted parent, with the position of the delete if there is one."""
    references = F.array_compact(
        F.array(
            *(
                F.when(
                    F.col("tbl") == fk.child,
                    F.struct(
                        F.lit(fk.parent).alias("parent"),
                        field(fk.field).alias("parent_key"),
                    ),
                )
                for fk in foreign_keys
            )
        )
    )
    tables = sorted({table for fk in foreign_keys for table in (fk.child, fk.parent)})
    writes = to_writes(get_keyed_changes(log, tables), references.alias("references"))
    latest_writes = materialize(get_latest_by_key(writes, WRITE_KEY, "seq"))
    children = latest_writes.filter(~F.col("is_delete")).select(
        *WRITE_KEY, F.inline("references")
    )
    parents = latest_writes.filter(
        F.col("tbl").isin([fk.parent for fk in foreign_keys])
    ).select(
        "db",
        F.col("tbl").alias("parent"),
        F.col("row_key").alias("parent_key"),
        "seq",
        "is_delete",
    )
    joined = children.filter(F.col("parent_key").isNotNull()).join(
        parents, ["db", "parent", "parent_key"], "left"
    )
    orphans = joined.filter(F.coalesce("is_delete", F.lit(True)))
    return orphans.select(
        *WRITE_KEY, "parent_key", F.col("seq").alias("parent_deleted_seq")
    )


def join_inserts_to_parent(
    log: DataFrame, foreign_key: ForeignKey, parent_fields: Mapping[str, str]
) -> DataFrame:
    """As-of join each child table insert to the parent version that was live at its position.

    Returns ``seq``, ``db``, ``parent_key``, ``parent_seq`` and ``parent_fields`` (output name to source field).
    """
    inserts = row_changes(log, [foreign_key.child]).filter(F.col("op") == "c")
    inserts = inserts.select(
        "seq", "db", field(foreign_key.field).alias("row_key")
    ).dropDuplicates(["seq"])
    parent_struct = F.struct(
        F.col("seq").alias("parent_seq"),
        *(
            field(source_field).alias(name)
            for name, source_field in parent_fields.items()
        ),
    )
    parent_versions = to_writes(
        get_keyed_changes(log, [foreign_key.parent]),
        parent_struct.alias("parent"),
        distinct=True,
    )
    parent_versions = parent_versions.withColumn(
        "parent", F.when(~F.col("is_delete"), F.col("parent"))
    )
    enriched = merge_as_of(inserts, parent_versions, ["db", "row_key"], "parent")
    return enriched.select(
        "seq", "db", F.col("row_key").alias("parent_key"), "parent.*"
    )
