"""Snapshot manifests: named lists of a table's data files.

Snapshots do not copy data. Each referenced file is either still in the table or in the retired
directory, where jobs move it before overwriting its partition.
"""

import functools
import json
import re
import time
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame

from stationlake.functions.partitions import Partition
from stationlake.operators.frames import create_local_dataframe
from stationlake.sources.storage import Folder, OwnedFolder, escape_glob
from stationlake.table.catalog import Table
from stationlake.table.files import collect_file_names, retired_folder

_FILES_SCHEMA = "file string, length bigint"
_SNAPSHOT_NAME_PATTERN = re.compile(r"[A-Za-z0-9][A-Za-z0-9_.-]{0,99}")
_FACTS, _EXPIRED = "_snapshot.json", "_EXPIRED"


@dataclass(frozen=True)
class Manifest:
    """The persisted file list and metadata of one snapshot."""

    name: str
    folder: Folder

    def files(self) -> DataFrame:
        """Return the `file` and `length` of each data file."""
        return self.folder.spark.read.schema(_FILES_SCHEMA).parquet(
            escape_glob(self.folder.path)
        )

    def partitions(self) -> set[Partition]:
        """Return the partitions registered in the catalog when the snapshot was taken."""
        return set(map(tuple, self._facts()["partitions"]))

    def taken_at(self) -> float:
        """Return the snapshot's creation time in epoch seconds."""
        return self._facts()["taken_at"]

    def is_expired(self) -> bool:
        return self.folder.exists(_EXPIRED)

    def expire(self) -> None:
        self.folder.create(_EXPIRED)

    def _facts(self) -> dict:
        return json.loads(self.folder.read_text(_FACTS))


def write_manifest(
    table: Table, name: str, files_df: DataFrame, partitions: Collection[Partition]
) -> Manifest:
    """Write a manifest for `files_df`. The snapshot is visible only once fully written."""
    if not _SNAPSHOT_NAME_PATTERN.fullmatch(name):
        raise ValueError(
            f"A snapshot's name takes letters, digits, '_', '.' and '-', not {name!r}"
        )
    folder = OwnedFolder(table.spark, table.state("snapshots").path, name)
    files_df.select("file", "length").hint("rebalance").write.parquet(folder.path)
    folder.write_text(
        _FACTS, json.dumps({"taken_at": time.time(), "partitions": list(partitions)})
    )
    return Manifest(name, folder)


def list_manifests(table: Table) -> list[Manifest]:
    """List all snapshot manifests, including expired ones. At most one per name is unexpired."""
    snapshots_dir = table.state("snapshots")
    committed = (
        entry
        for entry in snapshots_dir.names()
        if snapshots_dir.exists(f"{entry}/{_FACTS}")
    )
    return [
        Manifest(entry.rpartition("-")[0], snapshots_dir.subfolder(entry))
        for entry in committed
    ]


def get_live_manifests(table: Table) -> dict[str, Manifest]:
    """Return the unexpired manifests, keyed by snapshot name."""
    return {
        manifest.name: manifest
        for manifest in list_manifests(table)
        if not manifest.is_expired()
    }


def get_referenced_files(table: Table) -> DataFrame:
    """Return the files referenced by live snapshots, with one row per file per snapshot."""
    manifest_dfs = (manifest.files() for manifest in get_live_manifests(table).values())
    return functools.reduce(
        DataFrame.union,
        manifest_dfs,
        create_local_dataframe(table.spark, [], _FILES_SCHEMA),
    )


def retain_snapshot_files(table: Table, files: Collection[str]) -> None:
    """Move any `files` referenced by a snapshot to the retired directory before an overwrite."""
    if files and get_live_manifests(table):
        candidates_df = create_local_dataframe(
            table.spark, ((file,) for file in files), "file string"
        )
        referenced_files = collect_file_names(
            get_referenced_files(table).join(candidates_df, "file", "left_semi")
        )
        Folder(table.spark, table.location).hand_over(
            referenced_files, retired_folder(table)
        )
