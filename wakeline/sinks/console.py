"""Console sink for monitoring an upsert stream."""

from __future__ import annotations

import sys
from typing import TextIO

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DEFAULT_PREFIX = "------>"


def format_console_lines(
    upserts_df: DataFrame, prefix: str = DEFAULT_PREFIX
) -> DataFrame:
    """Each change's ``seq`` and its ``line``, such as ``------> (true,{"id":1})``."""
    return upserts_df.select(
        "seq",
        F.format_string("%s (%s,%s)", F.lit(prefix), "is_upsert", "row_json").alias(
            "line"
        ),
    )


def print_upserts(
    upserts_df: DataFrame, prefix: str = DEFAULT_PREFIX, stream: TextIO | None = None
) -> None:
    """Print every change in log order, to standard error by default, fetching one partition at a time."""
    for row in (
        format_console_lines(upserts_df, prefix).orderBy("seq").toLocalIterator()
    ):
        print(row.line, file=stream or sys.stderr)
