"""Send load requests and DDL to the target database from the executors.

The caller supplies the client, so credentials and transport stay outside the library.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import closing
from typing import Any

import pandas as pd
from pyspark.sql import DataFrame, Row

from wakeline.workspace import materialize

RequestSender = Callable[[str, Mapping[str, str], bytes], None]
ConnectionFactory = Callable[[], Any]


def send_requests(
    requests_df: DataFrame, send: RequestSender, order: Sequence[str] = ()
) -> None:
    """Call ``send(path, headers, body)`` for every request, with the body encoded as UTF-8.

    A retried task resends its requests, and the target ignores labels it has already loaded. If the target
    uses last-write-wins semantics per key, pass the ``order`` columns: each table's requests are then sent
    sequentially, and only different tables load in parallel.
    """

    def send_partition(rows: Iterable[Row]) -> None:
        for row in rows:
            send(row.path, row.headers, row.body.encode())

    if order:
        requests_df = requests_df.repartition("path").sortWithinPartitions(
            "path", *order
        )
    requests_df.select("path", "headers", "body").foreachPartition(send_partition)


def run_statements(statements_df: DataFrame, connect: ConnectionFactory) -> DataFrame:
    """Execute and commit each ``target_sql`` on a DB-API connection, in log order within each database.

    A statement that the target rejects is rolled back and execution continues. Returns the statements with
    an ``error`` column, which is null on success. A failure to connect fails the job instead.
    """
    selected_df = statements_df.select("seq", "entry_no", "db", "tbl", "target_sql")

    def try_execute(connection: Any, db: str, sql: str) -> str | None:
        try:
            with closing(connection.cursor()) as cursor:
                # Renames and column drops use unqualified table names.
                cursor.execute(f"USE `{db.replace('`', '``')}`")
                cursor.execute(sql)
            connection.commit()
        except Exception as error:
            connection.rollback()
            return str(error)
        return None

    def execute_partition(chunks: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in chunks:
            with closing(connect()) as connection:
                yield chunk.assign(
                    error=[
                        try_execute(connection, *pair)
                        for pair in zip(chunk["db"], chunk["target_sql"])
                    ]
                )

    sorted_df = selected_df.repartition("db").sortWithinPartitions(
        "db", "seq", "entry_no"
    )
    return materialize(
        sorted_df.mapInPandas(
            execute_partition,
            f"{selected_df.schema.toNullable().toDDL()}, error string",
        )
    )
