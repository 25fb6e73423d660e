"""I/O helpers for Parquet outputs partitioned by database or table, which have thousands of mostly small files.

With Spark's defaults, per-file overhead dominates: a task to list each file, part of a task to read it and, on a
mounted file system without Hadoop's native library, a ``chmod`` process for the file, its checksum and each folder.
"""

from __future__ import annotations

import os
from collections.abc import Iterator, Sequence
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def create_read_session(spark: SparkSession) -> SparkSession:
    """Clone the session, tuned to run partition discovery in a few tasks and pack files into partitions by size."""
    session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": str(
            spark.sparkContext.defaultParallelism
        ),
        "spark.sql.sources.partitionColumnTypeInference.enabled": "false",
        "spark.sql.files.openCostInBytes": "32k",
        "spark.sql.files.maxPartitionBytes": "8m",
    }
    for name, value in settings.items():
        session.conf.set(name, value)
    return session


def bind_to_session(df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a DataFrame from another session so that downstream operations use the configuration of ``spark``."""
    return spark.createDataFrame([], df.schema).limit(0).union(df)


def _build_partition_segment(name: str) -> Column:
    return F.concat(
        F.lit(f"{name}="),
        F.coalesce(F.col(name).cast("string"), F.lit(_NULL_PARTITION)),
    )


def write_to_shared_mount(
    df: DataFrame, root: str, partition_by: Sequence[str]
) -> dict[str, int]:
    """Write ``df`` in the ``partitionBy`` layout to a new folder mounted on all executors.

    The ``partition_by`` values must be valid folder names. A retried task overwrites the same files, so ``df`` must be
    partitioned by key. Returns the bytes written per subfolder.
    """
    schema = to_arrow_schema(df.drop(*partition_by).schema.toNullable())

    def split_by_folder(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[str, pa.Table]]:
        for batch in batches:
            folders = pc.run_end_encode(batch["_folder"])
            data = batch.select(schema.names)
            data = pa.Table.from_batches([data]).cast(schema)
            run_ends = folders.run_ends.to_pylist()
            for folder, start, end in zip(
                folders.values.to_pylist(), [0, *run_ends], run_ends
            ):
                yield folder, data.slice(start, end - start)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task_context, sizes = TaskContext.get(), {}
        for folder, chunks in groupby(split_by_folder(batches), itemgetter(0)):
            os.makedirs(f"{root}/{folder}", exist_ok=True)
            temp_path = f"{root}/{folder}/_attempt-{task_context.taskAttemptId()}"
            with pa.OSFile(temp_path, "wb") as file:
                with pq.ParquetWriter(file, schema, store_schema=False) as writer:
                    for _, chunk in chunks:
                        writer.write_table(chunk)
                sizes[folder] = file.tell()
            os.replace(
                temp_path,
                f"{root}/{folder}/part-{task_context.partitionId():05d}.parquet",
            )
        if sizes:
            yield pa.RecordBatch.from_pydict(
                {"folder": list(sizes), "size": list(sizes.values())}
            )

    with_folder_df = df.withColumn(
        "_folder", F.concat_ws("/", *map(_build_partition_segment, partition_by))
    ).drop(*partition_by)
    # Folder names share a common prefix, so sorting by their hash first is much faster.
    sorted_df = with_folder_df.sortWithinPartitions(F.xxhash64("_folder"), "_folder")
    file_sizes = sorted_df.mapInArrow(
        write_partition, "folder string, size bigint"
    ).toArrow()
    folder_sizes = file_sizes.group_by("folder").aggregate([("size", "sum")])
    return dict(
        zip(folder_sizes["folder"].to_pylist(), folder_sizes["size_sum"].to_pylist())
    )
