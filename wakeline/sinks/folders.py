"""File sinks that commit batches atomically and never overwrite them.

Each write goes to a hidden staging directory that is then renamed to ``batch=N``. Failed writes leave no visible
output, retries of committed batches are skipped, and any Spark reader can read the directory directly.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping, Sequence
from datetime import date
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from wakeline.functions.binding import is_among
from wakeline.location import Location
from wakeline.sinks.small_files import (
    bind_to_session,
    create_read_session,
    write_to_shared_mount,
)
from wakeline.workspace import materialize

TABLE_PARTITION_COLUMNS = ("database", "table")

# Spark's defaults would truncate timestamps to milliseconds and reject strings over 20 MB.
JSON_OPTIONS = {
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    "maxStringLen": str(2**31 - 1),
}

# Receives the fully written staging directory and the size in bytes of each leaf partition.
MetadataCallback = Callable[[Location, Mapping[str, int]], None]


def safe_folder_name(name: Column) -> Column:
    """Return ``name`` if it is safe on all file systems, otherwise its MD5 hash prefixed with ``~``."""
    return F.when(name.rlike(r"\A[A-Za-z0-9][\w.-]{0,99}\z"), name).otherwise(
        F.concat(F.lit("~"), F.md5(name))
    )


def build_folder_filter(column: str, names: Iterable[str]) -> Column:
    """Build a partition filter matching ``names`` plus every name hashed by :func:`safe_folder_name`."""
    return is_among(column, names) | F.col(column).startswith("~")


def build_table_partition_columns() -> dict[str, Column]:
    """Build the ``TABLE_PARTITION_COLUMNS`` expressions from ``db`` and ``tbl``."""
    return dict(
        zip(
            TABLE_PARTITION_COLUMNS,
            (safe_folder_name(F.col("db")), safe_folder_name(F.col("tbl"))),
        )
    )


def repartition_for_write(df: DataFrame, *range_columns: str) -> DataFrame:
    """Range-partition by the output partition columns plus a final column, so a small partition gets one file.

    The partition count is explicit because adaptive query execution coalesces by size alone and would assign
    hundreds of small output partitions to a single task.
    """
    return df.repartitionByRange(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *range_columns
    )


def with_table_partitions(df: DataFrame, range_column: str) -> DataFrame:
    """Add the ``TABLE_PARTITION_COLUMNS`` and repartition by table, splitting large tables on ``range_column``."""
    return repartition_for_write(df, "db", "tbl", range_column).withColumns(
        build_table_partition_columns()
    )


def collect_distinct_names(df: DataFrame, column: Column | str) -> list[str]:
    """Collect the sorted, distinct partition or database names. The result is only as large as a directory listing."""
    return sorted(
        df.select(column).toDF("name").dropna().distinct().toArrow()["name"].to_pylist()
    )


def _list_batch_ids(directory: Location) -> list[int]:
    return sorted(
        int(name.removeprefix("batch="))
        for name in directory.names()
        if name.startswith("batch=")
    )


class BatchFolder:
    """A directory of numbered batches: the micro-batches of a stream or successive results of a batch job.

    Set ``dealt_by`` to extra range-partitioning columns if ``partition_by`` has high cardinality, so that tasks do not
    all write to every partition. ``small_files`` is for Parquet data repartitioned by key, with partition values
    that are numeric or come from :func:`safe_folder_name`; see :mod:`wakeline.sinks.small_files`.
    """

    def __init__(
        self,
        location: Location,
        partition_by: Sequence[str] = (),
        file_format: str = "parquet",
        dealt_by: str | Sequence[str] = (),
        small_files: bool = False,
    ):
        self.location = location
        self._small_files = small_files
        self._dealt_by = (dealt_by,) if isinstance(dealt_by, str) else dealt_by
        self._partition_by = tuple(partition_by)
        self._format = file_format
        self._options = JSON_OPTIONS if file_format == "json" else {}
        self._schemas: dict[int, StructType] = {}

    def batch(self, batch_id: int) -> Location:
        return self.location / f"batch={batch_id}"

    def has(self, batch_id: int) -> bool:
        return self.batch(batch_id).exists()

    def batch_ids(self) -> list[int]:
        return _list_batch_ids(self.location)

    def next_batch_id(self) -> int:
        return max(self.batch_ids(), default=-1) + 1

    def write(
        self,
        df: DataFrame,
        batch_id: int,
        metadata_callback: MetadataCallback | None = None,
    ) -> None:
        """Write ``df`` unless the batch already exists. ``metadata_callback`` can add metadata before the commit."""
        if self.has(batch_id):
            return
        if self._dealt_by:
            df = repartition_for_write(df, *self._partition_by, *self._dealt_by)
        staging_dir = self.location.draft()
        partition_sizes = None
        if self._small_files and (mounted_path := staging_dir.mounted_path()):
            partition_sizes = write_to_shared_mount(
                df, mounted_path, self._partition_by
            )
        else:
            df.write.save(
                staging_dir.path,
                self._format,
                partitionBy=list(self._partition_by),
                **self._options,
            )
        staging_dir.write_note("schema", df.schema.jsonValue())
        if metadata_callback is not None:
            metadata_callback(
                staging_dir,
                (
                    self._sizes(staging_dir)
                    if partition_sizes is None
                    else partition_sizes
                ),
            )
        staging_dir.publish_as(self.batch(batch_id))
        self._schemas[batch_id] = df.schema

    def _sizes(self, staging_dir: Location) -> dict[str, int]:
        depth = len(self._partition_by)
        if not self._small_files:
            return {
                name: (staging_dir / name).size()
                for name in staging_dir.subfolders(depth)
            }
        files_df = self._reading_session.read.load(
            staging_dir.path, "binaryFile", recursiveFileLookup=True
        )
        partition_path = F.array_join(
            F.slice(F.split("path", "/"), -depth - 1, depth), "/"
        )
        return dict(files_df.groupBy(partition_path).agg(F.sum("length")).collect())

    @cached_property
    def _reading_session(self) -> SparkSession:
        return (
            create_read_session(self.location.spark)
            if self._small_files
            else self.location.spark
        )

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches (all by default) using the stored schema of the latest among them."""
        batch_ids = self.batch_ids() if batch_ids is None else batch_ids
        if not batch_ids:
            raise FileNotFoundError(f"nothing has been written to {self.location.path}")
        return self._load(
            [self.batch(batch_id).path for batch_id in batch_ids], max(batch_ids)
        )

    def read_subfolders(
        self, batch_id_by_partition: Mapping[str, int], schema_batch_id: int
    ) -> DataFrame:
        """Read each partition from its mapped batch, using the schema of batch ``schema_batch_id``."""
        return self._load(
            [
                f"{self.batch(batch_id).path}/{name}"
                for name, batch_id in batch_id_by_partition.items()
            ],
            schema_batch_id,
        )

    def _load(self, paths: list[str], schema_batch_id: int) -> DataFrame:
        schema = self._schemas.get(schema_batch_id) or StructType.fromJson(
            self.batch(schema_batch_id).read_note("schema")
        )
        reader = self._reading_session.read.options(
            basePath=self.location.path, **self._options
        )
        df = reader.load(paths, self._format, schema).drop("batch")
        return bind_to_session(df, self.location.spark) if self._small_files else df

    def latest(self) -> DataFrame:
        return self.read(self.batch_ids()[-1:])

    def publish(self, df: DataFrame) -> DataFrame:
        """Write ``df`` as the next batch and read it back. It supersedes earlier batches for :meth:`latest`."""
        batch_id = self.next_batch_id()
        self.write(df, batch_id)
        return self.read([batch_id])

    def publish_if_changed(self, df: DataFrame) -> DataFrame:
        """Like :meth:`publish`, but skip the write if the latest batch contains exactly the same rows."""
        if self.batch_ids():
            df, existing_df = materialize(df), self.latest()
            if df.exceptAll(existing_df).union(existing_df.exceptAll(df)).isEmpty():
                return existing_df
        return self.publish(df)


class DailyFolder:
    """A directory partitioned by day. Each export adds a batch to the day's partition, and reads use the latest."""

    def __init__(self, location: Location, day_column: str):
        self.location = location
        self._day_column = day_column

    def _days_in(self, directory: Location) -> list[str]:
        return [
            name
            for name in directory.names()
            if name.startswith(f"{self._day_column}=")
        ]

    def publish(self, df: DataFrame, days: Sequence[date] | None = None) -> None:
        """Replace the partitions for ``days`` (all by default). A day with no remaining rows gets an empty batch."""
        if days is None:
            partitions_to_replace = self._days_in(self.location)
        else:
            partitions_to_replace = [
                f"{self._day_column}={day.isoformat()}" for day in days
            ]
            df = df.filter(F.col(self._day_column).isin(list(days)))
        staging_dir = self.location.draft()
        df.write.partitionBy(self._day_column).parquet(staging_dir.path)
        if self.location.read_note("schema") is None:
            self.location.write_note("schema", df.schema.jsonValue())
        for name in sorted({*partitions_to_replace, *self._days_in(staging_dir)}):
            staged_day_dir = staging_dir / name
            day_dir = self.location / name
            staged_day_dir.make_folder()
            day_dir.make_folder()
            staged_day_dir.publish_as(
                day_dir / f"batch={max(_list_batch_ids(day_dir), default=-1) + 1}"
            )

    def read(self) -> DataFrame:
        spark = self.location.spark
        schema = StructType.fromJson(self.location.read_note("schema"))
        day_dirs = (self.location / name for name in self._days_in(self.location))
        paths = [
            f"{day_dir.path}/batch={latest_batch_id}"
            for day_dir in day_dirs
            for latest_batch_id in _list_batch_ids(day_dir)[-1:]
        ]
        if not paths:
            return spark.createDataFrame([], schema)
        return (
            spark.read.schema(schema)
            .option("basePath", self.location.path)
            .parquet(*paths)
            .select(*schema.names)
        )
