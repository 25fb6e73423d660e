"""Unique-key tables on plain Parquet."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wakeline.functions.binding import look_up
from wakeline.location import Location
from wakeline.sinks.folders import (
    TABLE_PARTITION_COLUMNS,
    BatchFolder,
    repartition_for_write,
    collect_distinct_names,
    safe_folder_name,
)
from wakeline.workspace import materialize

DEFAULT_BUCKETS = 10

# A folder is split into more parts once any of its parts exceeds this size. This only affects the physical layout.
PART_BYTES_SETTING = "spark.wakeline.partBytes"
DEFAULT_PART_BYTES = 128 * 1024 * 1024

Transform = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class PartitionLayout:
    """Partitions rows into nested ``folders`` derived from the key, then into parts by the hash of ``spread``."""

    spread: Sequence[str]
    folders: Mapping[str, Column] = field(default_factory=dict)


def build_hash_layout(
    keys: Sequence[str], buckets: int = DEFAULT_BUCKETS
) -> PartitionLayout:
    if buckets < 1:
        raise ValueError(f"a table needs at least one bucket, got {buckets}")
    return PartitionLayout(keys, {"bucket": F.pmod(F.xxhash64(*keys), F.lit(buckets))})


def build_database_layout(*hash_columns: str) -> PartitionLayout:
    return PartitionLayout(
        hash_columns, {TABLE_PARTITION_COLUMNS[0]: safe_folder_name(F.col("db"))}
    )


def _get_parent_folder(part: str) -> str:
    return part.rpartition("/")[0]


class KeyedTable:
    """A copy-on-write table with one row per key, updated by merging batches.

    ``reduce_by_key`` reduces rows to one per key and must be associative and commutative, like a sum or keeping the
    row with the highest log position. A merge reads and rewrites only the parts that contain its keys, writing each
    new version to ``batch=N/FOLDER/part=P``. The latest version of a part therefore always holds its current rows for
    any Parquet reader, and upserting a key rewrites one part regardless of table size. A manifest in each batch
    records the latest version of every part.
    """

    def __init__(
        self, location: Location, reduce_by_key: Transform, layout: PartitionLayout
    ):
        self._fold = reduce_by_key
        self._layout = layout
        self._placement = [*layout.folders, "part"]
        self._batches = BatchFolder(
            location, self._placement, small_files=bool(layout.folders)
        )

    def last_batch_id(self) -> int | None:
        """Return the ID of the last merged batch, or None if the table does not exist yet."""
        return max(self._batches.batch_ids(), default=None)

    def next_batch_id(self) -> int:
        return self._batches.next_batch_id()

    def _is_merged(self, batch_id: int) -> bool:
        last_id = self.last_batch_id()
        return last_id is not None and batch_id <= last_id

    def _note(self, as_of: int | None = None) -> dict:
        """Read the manifest as of a batch, or the latest one by default.

        ``copies`` maps each part to its latest batch ID. ``counts`` holds the current part count per folder, and
        ``outgrown`` the target count for folders that the next merge will split.
        """
        batch_ids = [
            batch_id
            for batch_id in self._batches.batch_ids()
            if as_of is None or batch_id <= as_of
        ]
        if not batch_ids:
            raise FileNotFoundError(
                f"nothing has been written to {self._batches.location.path}"
            )
        return self._batches.batch(batch_ids[-1]).read_note("parts")

    def _folder(self) -> Column:
        return F.concat_ws(
            "/",
            *(
                F.concat(F.lit(f"{name}="), value)
                for name, value in self._layout.folders.items()
            ),
        )

    def _part_no(self, part_counts: Mapping[str, int]) -> Column:
        num_parts = (
            F.coalesce(look_up(part_counts, self._folder()), F.lit(1))
            if part_counts
            else F.lit(1)
        )
        return F.pmod(F.hash(*self._layout.spread), num_parts)

    def _part(self, part_counts: Mapping[str, int]) -> Column:
        return F.ltrim(
            F.concat(self._folder(), F.lit("/part="), self._part_no(part_counts)),
            F.lit("/"),
        )

    def _parts_in_folders_of(self, df: DataFrame, manifest: dict) -> set[str]:
        folders = set(collect_distinct_names(df, self._folder()))
        return {
            part for part in manifest["copies"] if _get_parent_folder(part) in folders
        }

    def _read(self, manifest: dict, parts: Iterable[str]) -> DataFrame:
        versions = {
            part: manifest["copies"][part]
            for part in parts
            if part in manifest["copies"]
        }
        return self._batches.read_subfolders(versions, manifest["batch"]).drop(
            *self._placement
        )

    def _write(
        self,
        df: DataFrame,
        batch_id: int,
        unchanged: Mapping[str, int],
        part_counts: Mapping[str, int],
        one_part: bool = False,
    ) -> None:
        def write_manifest(staging_dir: Location, sizes: Mapping[str, int]) -> None:
            written_parts, target_counts = sorted(sizes), {}
            max_bytes = int(
                df.sparkSession.conf.get(PART_BYTES_SETTING, str(DEFAULT_PART_BYTES))
            )
            for part in written_parts:
                if (size := sizes[part]) > max_bytes:
                    target_counts[_get_parent_folder(part)] = part_counts.get(
                        _get_parent_folder(part), 1
                    ) * math.ceil(2 * size / max_bytes)
            versions = {**unchanged, **dict.fromkeys(written_parts, batch_id)}
            staging_dir.write_note(
                "parts",
                {
                    "batch": batch_id,
                    "copies": versions,
                    "counts": part_counts,
                    "outgrown": target_counts,
                },
            )

        partitioned_df = df.withColumns(
            {**self._layout.folders, "part": self._part_no(part_counts)}
        )
        if (self._layout.folders or part_counts) and not one_part:
            partitioned_df = repartition_for_write(
                partitioned_df, *self._placement, *self._layout.spread
            )
        self._batches.write(partitioned_df, batch_id, write_manifest)

    def replace(self, df: DataFrame, batch_id: int) -> None:
        """Overwrite the table with ``df``, which must have one row per key. The old data stays readable meanwhile."""
        if not self._is_merged(batch_id):
            self._write(
                df,
                batch_id,
                {},
                {} if self.last_batch_id() is None else self._note()["counts"],
            )

    def merge(
        self,
        df: DataFrame,
        batch_id: int,
        pre_merge: Transform | None = None,
        affected_df: DataFrame | None = None,
        rereadable: bool = False,
    ) -> None:
        """Merge a batch into the table, skipping it if it was already merged.

        ``pre_merge`` may update, move or delete existing rows first. It receives all rows of every folder that a row
        of ``affected_df`` maps to. ``df`` is read twice, so it is materialized first unless ``rereadable`` is set.
        """
        if self._is_merged(batch_id):
            return
        if self.last_batch_id() is None:
            self.replace(self._fold(df), batch_id)
            return
        manifest = self._note()
        part_counts, stale_parts = manifest["counts"] | manifest["outgrown"], set(
            manifest["copies"]
        )
        if self._layout.folders or part_counts:
            df = df if rereadable else materialize(df)
            stale_parts = {
                part
                for part in stale_parts
                if _get_parent_folder(part) in manifest["outgrown"]
            }
            stale_parts.update(collect_distinct_names(df, self._part(part_counts)))
            stale_parts.update(
                ()
                if affected_df is None
                else self._parts_in_folders_of(affected_df, manifest)
            )
        existing_df = self._read(manifest, stale_parts)
        merged_df = self._fold(
            (pre_merge(existing_df) if pre_merge else existing_df)
            .select(*df.columns)
            .union(df)
        )
        unchanged = {
            part: version
            for part, version in manifest["copies"].items()
            if part not in stale_parts
        }
        self._write(
            merged_df, batch_id, unchanged, part_counts, one_part=len(stale_parts) <= 1
        )

    def read(self, as_of: int | None = None) -> DataFrame:
        """Read the table as of batch ``as_of``, or its latest state by default."""
        manifest = self._note(as_of)
        return self._read(manifest, manifest["copies"])

    def read_parts_of(self, keys_df: DataFrame) -> DataFrame:
        """Read all rows of the parts that the keys in ``keys_df`` map to."""
        manifest = self._note()
        return self._read(
            manifest, collect_distinct_names(keys_df, self._part(manifest["counts"]))
        )

    def read_folders_of(self, df: DataFrame, as_of: int | None = None) -> DataFrame:
        """Read all rows of the partition folders that the rows of ``df`` map to."""
        manifest = self._note(as_of)
        return self._read(manifest, self._parts_in_folders_of(df, manifest))

    def read_rewritten(self, after_batch_id: int, as_of: int) -> DataFrame:
        """Read all rows of the parts written after ``after_batch_id``, adding the part name as a ``part`` column."""
        manifest = self._note(as_of)
        df = self._read(
            manifest,
            (
                part
                for part, batch_id in manifest["copies"].items()
                if batch_id > after_batch_id
            ),
        )
        return df.withColumn("part", self._part(manifest["counts"]))

    def parts(self, as_of: int | None = None) -> dict[str, Location]:
        """Return the location of the latest version of each part."""
        return {
            part: self._batches.batch(version) / part
            for part, version in self._note(as_of)["copies"].items()
        }

    def superseded(self) -> list[Location]:
        """List the part versions an operator can expire: no new reader or retry of the last batch needs them."""
        batch_ids = self._batches.batch_ids()
        retained_versions = (
            self._note(batch_ids[-2])["copies"] if len(batch_ids) > 1 else {}
        )
        return [
            self._batches.batch(batch_id) / part
            for batch_id in batch_ids[:-2]
            for part in self._batches.batch(batch_id).subfolders(len(self._placement))
            if retained_versions.get(part) != batch_id
        ]
