"""Write small test datasets and build their change log events. All data is synthetic."""

from __future__ import annotations

import json
from datetime import datetime, timedelta

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tests.expected.terms import Dataset
from wakeline.sources.tables import SCHEMAS

START = datetime(2024, 3, 7)


def write_rows(path, table, rows):
    """Write row dicts to a single Parquet file using the schema of ``table``."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(
            list(rows), to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))
        ),
        path,
    )


def write_dataset(folder, **tables):
    """Write the given tables to ``folder`` and return the ``Dataset``. Omitted tables are written empty."""
    for table in SCHEMAS:
        write_rows(folder / f"{table}.parquet", table, tables.get(table, []))
    return Dataset(folder)


def control_rows(*member_ids):
    return [
        {"member_id": member_id, "sync_table": "ignored"} for member_id in member_ids
    ]


def make_log_rows(payloads):
    """Build change log rows from a list of payloads or a dict keyed by ``seq``, advancing one second per ``seq``."""
    seq_payloads = (
        payloads.items() if isinstance(payloads, dict) else enumerate(payloads, 1)
    )
    return [
        {"seq": seq, "received_at": START + timedelta(seconds=seq), "payload": line}
        for seq, line in seq_payloads
    ]


def row_line(op, tbl, after=None, before=None, db="shop"):
    return json.dumps(
        {
            "op": op,
            "ts_ms": 0,
            "before": before,
            "after": after,
            "source": {"db": db, "table": tbl},
        }
    )


def schema_line(ddl, tbl, columns, primary_keys=("id",), db="shop"):
    """Build a schema change event for ``ddl``. ``columns`` maps each name to a type or a (type, length, scale) tuple."""
    column_specs = (
        (name, *((dtype,) if isinstance(dtype, str) else dtype))
        for name, dtype in columns.items()
    )
    table = {
        "primaryKeyColumnNames": list(primary_keys),
        "columns": [
            dict(zip(("name", "typeName", "length", "scale"), column))
            for column in column_specs
        ],
    }
    entry = {
        "type": "CREATE" if ddl.startswith("CREATE") else "ALTER",
        "id": f'"{db}"."{tbl}"',
        "table": table,
    }
    record = json.dumps({"ddl": ddl, "tableChanges": [entry]})
    return json.dumps({"source": {"db": db, "table": tbl}, "historyRecord": record})
