"""Write multiple tables with different schemas from a single Spark task.

This module is pickled by value for the executors and must not import the rest of the package.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from itertools import chain, groupby, pairwise

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyarrow.fs import FileSystem
from pyspark import TaskContext

FILE_SCHEMA = "folder string, file string, row_count bigint, value_counts array<bigint>"

_ARROW_TYPES = {
    "tinyint": "int8",
    "smallint": "int16",
    "int": "int32",
    "bigint": "int64",
    "string": "string",
}


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3a:", "s3:", uri))


def check_reachable(uri: str) -> None:
    """Fail fast if PyArrow cannot access ``uri``. It does not share Spark's connectors or credentials."""
    try:
        filesystem, path = _resolve_filesystem(uri)
        filesystem.get_file_info(path)
    except (OSError, ValueError) as error:
        raise ValueError(
            f"typed tables are written with PyArrow, which cannot reach {uri}"
        ) from error


def write_tables(
    root_uri: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one Parquet file per folder from rows of ``folder``, ``layout`` and ``texts``, sorted by folder.

    Each file is named after its Spark partition and moved into place when complete, so a retried task
    overwrites its own files. Yields one ``FILE_SCHEMA`` row per file.
    """
    filesystem, root = _resolve_filesystem(root_uri)
    task_context = TaskContext.get()
    file_name = f"part-{task_context.partitionId():05d}.parquet"
    for folder, chunks in groupby(
        _split_by_folder(batches), lambda chunk: chunk["folder"][0].as_py()
    ):
        filesystem.create_dir(f"{root}/{folder}")
        temp_path = f"{root}/{folder}/_attempt-{task_context.taskAttemptId()}"
        counts = _write_file(filesystem, temp_path, chunks)
        filesystem.move(temp_path, f"{root}/{folder}/{file_name}")
        yield pa.RecordBatch.from_pylist(
            [{"folder": folder, "file": file_name, **counts}]
        )


def _split_by_folder(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(
            [0, *pc.run_end_encode(batch["folder"]).run_ends.to_pylist()]
        ):
            yield batch[start:end]


def _write_file(files: FileSystem, path: str, chunks: Iterator[pa.RecordBatch]) -> dict:
    first_chunk = next(chunks)
    layout = json.loads(first_chunk["layout"][0].as_py())
    schema = pa.schema(
        {column["name"]: _to_arrow_type(column["type"]) for column in layout}
    )
    row_count, value_counts = 0, [0] * len(schema)
    with pq.ParquetWriter(path, schema, filesystem=files) as writer:
        for chunk in chain([first_chunk], chunks):
            texts = chunk["texts"].drop_null()
            columns = [
                pc.list_element(texts, index).cast(arrow_type)
                for index, arrow_type in enumerate(schema.types)
            ]
            if len(texts):
                writer.write_batch(pa.record_batch(columns, schema=schema))
            row_count += len(texts)
            value_counts = [
                count + len(column) - column.null_count
                for count, column in zip(value_counts, columns)
            ]
    return {"row_count": row_count, "value_counts": value_counts}


def _to_arrow_type(spark_type: str) -> pa.DataType:
    if spark_type in _ARROW_TYPES:
        return pa.type_for_alias(_ARROW_TYPES[spark_type])
    return pa.decimal128(*map(int, re.findall(r"\d+", spark_type)))
