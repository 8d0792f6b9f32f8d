"""Versioned Parquet tables with atomic, idempotent loads.

Spark's overwrite mode deletes before it writes, and its append mode duplicates rows on retry.
Here each load is written to a hidden staging folder and then renamed to the table's next version,
together with a small manifest of the active folders and the loads applied so far. Readers therefore
never see a partial load, and a replayed load is detected and skipped.

A table supports one writer at a time and requires a file system with atomic folder renames. Files
are never deleted; ``superseded_folders`` lists what a retention job may remove.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any, NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketflow.operators.joins import join_lookup, filter_by_keys
from marketflow.sources.folders import Folder
from marketflow.sources.layouts import PartitionLayout
from marketflow.sources.reductions import REVISION, STANDS, MergeSpec
from marketflow.workspace import create_empty_df

# An append first compacts any partition that would otherwise exceed this many folders.
MAX_FOLDERS = 8

_PARTITION_COLUMN = "part"
_DEFAULT_PARTITION = "all"
_MANIFEST_FILE = "_manifest.json"
# File streams ignore folders with this name, so they never reprocess compacted rows.
_COMPACTED = "_compacted"


class LoadId(NamedTuple):
    """Idempotency key for a load. Load numbers increase monotonically per writer."""

    writer: str
    number: int = 0


@dataclass
class _Manifest:
    version: int = 0
    latest_load: int = 0
    schema: dict | None = None
    layout: dict | None = None
    reduction: dict | None = None
    parts: dict[str, list[str]] = field(default_factory=dict)
    loads: dict[str, int] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)


def _version_folder(version: int) -> str:
    return f"v{version:010d}"


class StoredTable:
    """A versioned table at ``path``. It retains the ``layout`` and, if keyed, the ``reduction`` of its first write.

    Rows with the same key must map to the same partition.
    """

    shuffles_new_rows = True

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: PartitionLayout | None = None,
        reduction: MergeSpec | None = None,
    ) -> None:
        self.spark = spark
        self._folder = Folder(spark, path)
        self.path = self._folder.path
        self._newest = _Manifest(
            layout=layout and asdict(layout.sized_for(spark)),
            reduction=reduction and asdict(reduction),
        )

    @property
    def _manifest(self) -> _Manifest:
        """The latest manifest, refreshed on every access so that readers see a concurrent writer's commits."""
        version, stride = self._newest.version, 1
        while stride:
            if self._folder.exists(_version_folder(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        if version != self._newest.version:
            self._newest = _Manifest(
                **json.loads(
                    self._folder.read_text(
                        f"{_version_folder(version)}/{_MANIFEST_FILE}"
                    )
                )
            )
        return self._newest

    @property
    def layout(self) -> PartitionLayout | None:
        """The partition layout, or None for an unpartitioned table."""
        config = self._manifest.layout
        return PartitionLayout(**config) if config else None

    @property
    def reduction(self) -> MergeSpec | None:
        """The merge spec for rows with the same key, or None for an unkeyed table."""
        config = self._manifest.reduction
        return MergeSpec(**config) if config else None

    @property
    def notes(self) -> dict[str, Any]:
        """Small metadata values that a writer committed together with its rows."""
        return self._manifest.notes

    def latest_load(self) -> int:
        """Return the table version of the latest load. Compaction changes no rows and does not count as a load."""
        return self._manifest.latest_load

    def exists(self) -> bool:
        """Return whether any load, even an empty one, has been committed."""
        return self._manifest.version > 0

    def has(self, load_id: LoadId | None) -> bool:
        """Return whether the given load has already been committed."""
        return (
            load_id is not None
            and self._manifest.loads.get(load_id.writer, load_id.number - 1)
            >= load_id.number
        )

    def parts(self) -> set[str]:
        """Return the names of the partitions that contain rows."""
        return set(self._manifest.parts)

    def parts_of(self, rows: DataFrame) -> set[str]:
        """Return the names of the partitions that ``rows`` map to."""
        layout = self.layout
        if layout is None:
            return {_DEFAULT_PARTITION}
        return {name for (name,) in rows.select(layout.part()).distinct().collect()}

    def folders(self, parts: Collection[str] | None = None) -> list[str]:
        """List the active data folders of the given partitions (all by default), oldest first within each."""
        active_folders = self._manifest.parts
        partitions = (
            active_folders if parts is None else sorted(active_folders.keys() & parts)
        )
        return [
            f"{self.path}/{name}"
            for partition in partitions
            for name in active_folders[partition]
        ]

    def superseded_folders(self) -> list[str]:
        """List the data folders replaced by later loads. A lagging stream may still need them."""
        versions = [
            _version_folder(version) for version in range(1, self._manifest.version)
        ]
        written = {
            f"{self.path}/{version}/{name}"
            for version in versions
            for name in self._parts_in(version).values()
        }
        return sorted(written - set(self.folders()))

    def read(
        self,
        parts: Collection[str] | None = None,
        keys: DataFrame | None = None,
        without: Collection[str] = (),
    ) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later loads.

        ``parts`` prunes to the named partitions, ``keys`` keeps rows that match one of its distinct
        rows, and ``without`` drops columns. All three apply before a keyed table's rows are merged.
        """
        folders = self.folders(parts)
        rows = self._read(folders).drop(*without)
        if keys is not None and folders:
            rows = filter_by_keys(rows, keys)
        # Active rows are already unique by key within a single folder.
        if self.reduction and len(folders) > len(
            {folder.rpartition("/")[2] for folder in folders}
        ):
            rows = self.reduction.apply(rows)
        return _drop_soft_deleted(rows)

    def read_latest(self) -> DataFrame:
        """Return the rows inserted by the latest load."""
        return self.latest_change()[1]

    def latest_change(self) -> tuple[DataFrame, DataFrame]:
        """Return the rows that the latest load soft-deleted through ``revise``, and the rows it inserted."""
        version = _version_folder(self.latest_load())
        rows = self._read(
            [
                f"{self.path}/{version}/{name}"
                for name in self._parts_in(version).values()
            ]
        )
        deleted_df = (
            rows.filter(~F.col(STANDS)).drop(REVISION, STANDS)
            if STANDS in rows.columns
            else rows.limit(0)
        )
        return deleted_df, _drop_soft_deleted(rows)

    def _read(self, folders: Sequence[str]) -> DataFrame:
        if not self.exists():
            raise FileNotFoundError(f"No table has been written at {self.path}.")
        schema = StructType.fromJson(self._manifest.schema)
        return (
            self.spark.read.schema(schema).parquet(*folders)
            if folders
            else create_empty_df(self.spark, schema)
        )

    def lookup(self, value: Any) -> DataFrame:
        """Return the rows whose layout column equals ``value``, scanning only that value's partition."""
        column = self.layout.column
        lookup_value = F.lit(value).cast(self.read(parts=()).schema[column].dataType)
        partitions = self.parts_of(
            self.spark.range(1).select(lookup_value.alias(column))
        )
        return self.read(partitions).filter(F.col(column).eqNullSafe(lookup_value))

    def append(
        self,
        rows: DataFrame,
        load_id: LoadId | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Append rows. For a keyed table, ``rows`` must contain at most one row per key."""
        if not self.has(load_id):
            self.compact(MAX_FOLDERS - 1)
            self._commit(rows, load_id, notes=notes)

    def replace(
        self,
        rows: DataFrame,
        load_id: LoadId | None = None,
        parts: Collection[str] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table, with ``rows``."""
        self._commit(rows, load_id, dropped=self.folders(parts))

    def merge(self, rows: DataFrame, load_id: LoadId | None = None) -> None:
        """Merge rows into a keyed table, at a cost proportional to the new rows only."""
        if not self.has(load_id):
            self.append(self.reduction.apply(rows), load_id)

    def revise(
        self,
        old_df: DataFrame | None,
        new_df: DataFrame,
        load_id: LoadId | None = None,
        notes: dict[str, Any] | None = None,
    ) -> None:
        """Replace stored rows ``old_df`` with ``new_df`` in a ``latest_revision_by_key`` table, writing only the diff."""
        if old_df is not None:
            union_df = old_df.withColumn(STANDS, F.lit(False)).unionByName(
                new_df.withColumn(STANDS, F.lit(True))
            )
            counts_df = union_df.groupBy(*new_df.columns).agg(
                F.bool_and(STANDS).alias(STANDS), F.count("*").alias("_sides")
            )
            new_df = counts_df.filter(F.col("_sides") == 1).drop("_sides")
        self.append(new_df, load_id, notes)

    def delete(self, keys: DataFrame) -> DataFrame:
        """Delete the rows matching ``keys`` by rewriting the affected partitions, and return the deleted rows."""
        deleted_df = join_lookup(self.read(), keys, keys.columns, "left_semi")
        if not deleted_df.isEmpty():
            partitions = self.parts_of(deleted_df)
            remaining_df = join_lookup(
                self.read(partitions), keys, keys.columns, "left_anti"
            )
            self.replace(
                remaining_df.select(self.read(parts=()).columns), parts=partitions
            )
        return deleted_df

    def compact(self, most_folders: int = 1) -> None:
        """Compact each partition to at most ``most_folders`` folders, adding buckets if they have grown too large."""
        layout, sizes = self.layout, {}
        for partition, names in self._manifest.parts.items():
            if len(names) > most_folders:
                sizes[partition] = [self._folder.size(name) for name in names]
        if not sizes:
            return
        start_indices = {
            partition: _find_compaction_start(sizes[partition], most_folders)
            for partition in sizes
        }
        new_layout = layout and layout.grown_for(sum(map(sum, sizes.values())))
        if new_layout != layout:
            start_indices = dict.fromkeys(self.parts(), 0)
        to_compact = [
            folder
            for partition, start in start_indices.items()
            for folder in self.folders([partition])[start:]
        ]
        rows = (
            self.reduction.apply(self._read(to_compact))
            if self.reduction
            else self._read(to_compact)
        )
        if STANDS in rows.columns:
            # A tombstone is only needed while an older folder may still contain the row.
            partition = layout.part() if layout else F.lit(_DEFAULT_PARTITION)
            rows = rows.filter(
                F.col(STANDS)
                | partition.isin(
                    [name for name, start in start_indices.items() if start]
                )
            )
        self._commit(
            rows.hint("rebalance"),
            None,
            dropped=to_compact,
            layout=new_layout,
            compacting=True,
        )

    def _commit(
        self,
        rows: DataFrame,
        load_id: LoadId | None,
        dropped: Collection[str] = (),
        notes: dict[str, Any] | None = None,
        layout: PartitionLayout | None = None,
        compacting: bool = False,
    ) -> None:
        if self.has(load_id):
            return
        manifest = self._manifest
        layout = layout or self.layout
        if self.reduction and REVISION in self.reduction.order:
            metadata_columns = {
                STANDS: F.lit(True),
                REVISION: F.lit(manifest.version + 1),
            }
            rows = rows.withColumns(
                {
                    name: expr
                    for name, expr in metadata_columns.items()
                    if name not in rows.columns
                }
            )
        staging_dir = f"_pending-{uuid.uuid4().hex}"
        version = _version_folder(manifest.version + 1)
        target_path = (
            f"{self.path}/{staging_dir}/{_COMPACTED}"
            if compacting
            else f"{self.path}/{staging_dir}"
        )
        _write_partitioned(
            rows, target_path, layout, shuffle=self.shuffles_new_rows or bool(dropped)
        )

        dropped_names = {folder.removeprefix(f"{self.path}/") for folder in dropped}
        partitions = {
            p: [name for name in names if name not in dropped_names]
            for p, names in manifest.parts.items()
        }
        for partition, name in self._parts_in(staging_dir).items():
            partitions.setdefault(partition, []).append(f"{version}/{name}")
        new_manifest = _Manifest(
            version=manifest.version + 1,
            latest_load=manifest.latest_load if compacting else manifest.version + 1,
            schema=rows.schema.jsonValue(),
            layout=layout and asdict(layout),
            reduction=manifest.reduction,
            parts={
                partition: names for partition, names in partitions.items() if names
            },
            loads=manifest.loads
            | ({load_id.writer: load_id.number} if load_id else {}),
            notes=manifest.notes | (notes or {}),
        )
        self._folder.write_text(
            f"{staging_dir}/{_MANIFEST_FILE}", json.dumps(asdict(new_manifest))
        )
        self._folder.rename(staging_dir, version)
        self._newest = new_manifest

    def _parts_in(self, folder: str) -> dict[str, str]:
        """Map each partition written by one load to its folder name."""
        names = self._folder.children(folder)
        if _COMPACTED in names:
            names = [
                f"{_COMPACTED}/{name}"
                for name in self._folder.children(f"{folder}/{_COMPACTED}")
            ]
        return {
            unquote(name.partition(f"{_PARTITION_COLUMN}=")[2]): name
            for name in names
            if f"{_PARTITION_COLUMN}=" in name
        }


def _drop_soft_deleted(rows: DataFrame) -> DataFrame:
    return (
        rows.filter(STANDS).drop(REVISION, STANDS) if STANDS in rows.columns else rows
    )


def _find_compaction_start(sizes: Sequence[int], most_folders: int) -> int:
    """Return the index of the oldest folder to compact; all newer folders are compacted with it.

    An older folder is included only once the newer ones total half its size, so each row is rewritten
    a logarithmic number of times rather than on every batch.
    """
    start = most_folders - 1
    while start and sizes[start - 1] <= 2 * sum(sizes[start:]):
        start -= 1
    return start


def _write_partitioned(
    rows: DataFrame, path: str, layout: PartitionLayout | None, shuffle: bool
) -> None:
    if layout is None:
        rows.write.parquet(f"{path}/{_PARTITION_COLUMN}={_DEFAULT_PARTITION}")
        return
    rows = rows.withColumn(_PARTITION_COLUMN, layout.part())
    if shuffle:
        # Rebalance to coalesce small partitions into a few files and split large ones across many tasks.
        rows = (
            rows.withColumn("_lane", layout.lane())
            .hint("rebalance", _PARTITION_COLUMN, "_lane")
            .drop("_lane")
        )
    rows.sortWithinPartitions(
        _PARTITION_COLUMN, *layout.file_order()
    ).write.partitionBy(_PARTITION_COLUMN).parquet(path)


def save_table(
    rows: DataFrame, path: str, layout: PartitionLayout | None = None
) -> DataFrame:
    """Overwrite the table at ``path`` with ``rows`` and return the stored result."""
    table = StoredTable(rows.sparkSession, path, layout)
    table.replace(rows)
    return table.read()
