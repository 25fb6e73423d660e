"""Publish each replica as a Parquet table with its own typed columns."""

from __future__ import annotations

from functools import partial

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.binding import with_pushdown_barrier
from wakeline.functions.column_types import replica_type
from wakeline.location import Location
from wakeline.operators.replication import converted_cell, get_live_rows_with_schema
from wakeline.operators.sizing import prepare_lookup_side
from wakeline.sinks import table_files
from wakeline.sinks.folders import BatchFolder, safe_folder_name
from wakeline.workspace import materialize

# Pickle the module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(table_files)


def _layout() -> Column:
    """Return a catalog table's columns as (name, Spark type). Case-insensitive duplicates get a numeric suffix."""
    columns = F.col("columns")
    lowercase_names = F.transform(columns["name"], F.lower)

    def build_field(column: Column, index: Column) -> Column:
        is_first = (
            F.array_position(lowercase_names, F.lower(column["name"])) == index + 1
        )
        name = F.when(is_first, column["name"]).otherwise(
            F.format_string("%s#%d", column["name"], index + 1)
        )
        return F.struct(
            name.alias("name"),
            replica_type(F.element_at(column["types"], -1)).alias("type"),
        )

    return F.transform(columns, build_field)


def _convert_rows(rows_df: DataFrame, tables_df: DataFrame) -> DataFrame:
    """Return each live row's ``texts`` in column order, ready to cast, along with its conversion ``failures``."""

    def build_failure(cell: Column, index: Column) -> Column:
        name = F.col("columns")[index]["name"]
        return (
            cell["failure"]
            .withField("column_no", index + 1)
            .withField("column_name", name)
        )

    live_df = get_live_rows_with_schema(rows_df, tables_df, "folder")
    return with_pushdown_barrier(
        live_df, converted=F.transform("columns", converted_cell)
    ).select(
        *("db", "tbl", "row_key", "folder"),
        F.col("converted.text").alias("texts"),
        F.array_compact(F.transform("converted", build_failure)).alias("failures"),
    )


class TypedTables:
    """Versioned releases of typed tables. Each contains ``tables/DB/TABLE``, ``catalog``, ``files`` and ``failures``.

    A Spark write supports only one schema, but each member's table schemas evolve independently. Instead of
    running a Spark job per table, a single job groups the rows by table and its tasks write the files with Arrow.
    PyArrow on the executors must therefore have access to ``location``.
    """

    def __init__(self, location: Location):
        self._releases = BatchFolder(location)
        self._spark = location.spark

    def publish(self, rows_df: DataFrame, tables_df: DataFrame) -> None:
        """Atomically publish a new release from the rows and tables of a ``ReplicaSet``."""
        staging_dir = self._releases.location.draft()
        root = staging_dir / "tables"
        root.make_folder()
        table_files.check_reachable(root.uri())

        folder = F.concat_ws(
            "/", safe_folder_name(F.col("db")), safe_folder_name(F.col("tbl"))
        )
        tables_df = materialize(
            tables_df.withColumns({"folder": folder, "typed_columns": _layout()})
        )
        converted_df = materialize(_convert_rows(rows_df, tables_df))

        # Add a placeholder row with null texts per table so that empty tables also get a file.
        padded_df = converted_df.select("folder", "texts").unionByName(
            tables_df.select("folder"), allowMissingColumns=True
        )
        schemas_df = prepare_lookup_side(
            tables_df.select("folder", F.to_json("typed_columns").alias("layout"))
        )
        sorted_df = (
            padded_df.hint("rebalance", "folder")
            .join(schemas_df, "folder")
            .sortWithinPartitions("folder")
        )
        write_partition = partial(table_files.write_tables, root.uri())
        outputs = {
            "files": sorted_df.mapInArrow(write_partition, table_files.FILE_SCHEMA),
            "catalog": tables_df.select("db", "tbl", "folder", "typed_columns"),
            "failures": converted_df.select(
                "db", "tbl", "row_key", F.inline("failures")
            ),
        }
        for name, output_df in outputs.items():
            output_df.write.parquet((staging_dir / name).path)
        staging_dir.publish_as(self._releases.batch(self._releases.next_batch_id()))

    def _read(self, name: str) -> DataFrame:
        return self._spark.read.parquet(
            (self._releases.batch(self._releases.next_batch_id() - 1) / name).path
        )

    def catalog(self) -> DataFrame:
        """Return ``db``, ``tbl``, ``folder`` and ``typed_columns`` for every table in the latest release."""
        return self._read("catalog")

    def failures(self) -> DataFrame:
        """Return the values written as null because conversion failed, with the type they failed to convert to."""
        return self._read("failures")

    def columns(self) -> DataFrame:
        """Return every column in the latest release with its type and its row, non-null and failure counts."""
        column_no = (F.col("index") + 1).alias("column_no")
        file_counts_df = self._read("files").select(
            "*", F.posexplode("value_counts").alias("index", "values")
        )
        totals_df = file_counts_df.groupBy("folder", column_no).agg(
            F.sum("row_count").alias("row_count"), F.sum("values").alias("value_count")
        )
        failure_counts_df = (
            self.failures()
            .groupBy("db", "tbl", "column_no")
            .agg(F.count("*").alias("failed_count"))
        )
        columns_df = self.catalog().select(
            "*", F.posexplode("typed_columns").alias("index", "column")
        )
        stats_df = columns_df.select("*", column_no).join(
            totals_df, ["folder", "column_no"]
        )
        return stats_df.join(
            failure_counts_df, ["db", "tbl", "column_no"], "left"
        ).select(
            "db",
            "tbl",
            "column_no",
            F.col("column.name").alias("column_name"),
            F.col("column.type").alias("replica_type"),
            "row_count",
            "value_count",
            F.zeroifnull("failed_count").alias("failed_count"),
        )

    def table(self, db: str, tbl: str) -> DataFrame:
        """Read one table from the latest release."""
        entry = (
            self.catalog().filter((F.col("db") == db) & (F.col("tbl") == tbl)).first()
        )
        if entry is None:
            raise LookupError(f"no table {db}.{tbl} has been published")
        return self._read(f"tables/{entry.folder}")
