"""Helpers for building compact column expressions that evaluate expensive subexpressions only once."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable, Mapping
from functools import lru_cache, wraps
from itertools import chain

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def built_once[Built](build: Callable[..., Built]) -> Callable[..., Built]:
    """Memoize the expressions returned by ``build``, keyed by its arguments and the active SparkContext.

    Building a large expression takes hundreds of JVM calls, which a stream would repeat for every micro-batch.
    """
    cached_build = lru_cache(lambda _context, *args: build(*args))

    @wraps(build)
    def wrapper(*args):
        return cached_build(SparkContext.getOrCreate(), *args)

    return wrapper


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply ``body`` to ``value`` without inlining the value's expression at every reference."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def look_up(mapping: Mapping[str, object], key: Column) -> Column:
    """Look up ``key`` in a map literal built from ``mapping``, returning null if the key is missing."""
    return F.try_element_at(
        F.create_map(*map(F.lit, chain.from_iterable(mapping.items()))), key
    )


def is_among(column: str, values: Iterable[str]) -> Column:
    """Check whether a column, cast to string, is in ``values``. Unlike ``isin``, this avoids a JVM call per value."""

    def to_sql_literal(value: str) -> str:
        return (
            f"'{value}'"
            if re.fullmatch(r"[\w.~-]*", value, re.ASCII)
            else f"string(X'{value.encode().hex()}')"
        )

    literals = ", ".join(map(to_sql_literal, values))
    return F.expr(f"string(`{column}`) IN ({literals})" if literals else "false")


def with_pushdown_barrier(rows: DataFrame, **columns: Column) -> DataFrame:
    """Add columns behind a predicate pushdown barrier so downstream filters do not recompute them.

    Catalyst pushes a filter below a projection by inlining the projected expression, which would parse
    the same JSON once per predicate. It cannot do that through a generator, so this uses a single-row generator.
    """
    record = F.struct(*(column.alias(name) for name, column in columns.items()))
    return rows.select("*", F.inline(F.array(record)))
