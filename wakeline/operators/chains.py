"""Resolve chains of linked rows to their terminal nodes."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wakeline.workspace import materialize


def resolve_chains(links: DataFrame) -> DataFrame:
    """For each ``node``, return the ``label`` of its terminal node and the total ``weight`` along the path.

    ``links`` must be acyclic and have one row per ``node`` with ``next``, ``weight`` and a non-null ``label``.
    A chain ends where ``next`` is null or references a missing node. Each iteration points every node at its
    target's target (pointer jumping), so a chain of length n takes about log2(n) joins and is never collected
    in one place.
    """
    has_next = F.col("next").isNotNull()
    target = F.col("target")
    links = materialize(links.select("node", "next", "weight", "label"))
    pending = links.filter(has_next)
    terminals = links.filter(~has_next)
    resolved = []
    # Most nodes are isolated. Exclude them so the cost of each iteration depends only on the longer chains.
    linked_terminals = materialize(
        terminals.join(pending.select(F.col("next").alias("node")), "node", "left_semi")
    )
    while not pending.isEmpty():
        targets = reduce(
            DataFrame.union, [pending, linked_terminals, *resolved]
        ).select(F.struct("*").alias("target"))
        updated_links = pending.join(
            targets, F.col("next") == target["node"], "left"
        ).select(
            "node",
            target["next"].alias("next"),
            (F.col("weight") + F.zeroifnull(target["weight"])).alias("weight"),
            F.coalesce(target["label"], "label").alias("label"),
        )
        updated_links = materialize(updated_links)
        pending = updated_links.filter(has_next)
        resolved.append(updated_links.filter(~has_next))
    return reduce(DataFrame.union, [terminals, *resolved]).drop("next")
