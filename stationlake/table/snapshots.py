"""Named table snapshots that can be read, diffed or restored after subsequent writes.

Taking, restoring and expiring snapshots only list and rename files; no rows are read or copied.
"""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.frames import create_local_dataframe
from stationlake.table.catalog import Table
from stationlake.table.file_swap import stage_swap
from stationlake.table.files import (
    collect_file_names,
    list_data_files,
    retired_folder,
    scan_files,
)
from stationlake.table.manifests import (
    Manifest,
    get_live_manifests,
    get_referenced_files,
    list_manifests,
    write_manifest,
)
from stationlake.table.partitions import (
    list_partition_files,
    parse_partition_path,
    register_partitions,
    get_registered_partitions,
    unregister_partitions,
)
from stationlake.table.rewrite import writes_table


class SnapshotError(RuntimeError):
    """Raised when snapshot files are missing because an overwrite did not retain them."""


@writes_table
def take_snapshot(table: Table, name: str) -> None:
    """Record the table's files and registered partitions under a name no live snapshot uses."""
    if name in get_live_manifests(table):
        raise ValueError(f"{table.name} already has a snapshot {name!r}")
    write_manifest(
        table, name, list_data_files(table), get_registered_partitions(table)
    )


def list_snapshots(table: Table) -> DataFrame:
    """Return the live snapshots with their creation time, file count and size in bytes."""
    size_exprs = "count(*)", "coalesce(sum(length), 0)"
    rows = (
        (name, manifest.taken_at(), *manifest.files().selectExpr(*size_exprs).first())
        for name, manifest in get_live_manifests(table).items()
    )
    schema = "snapshot string, taken_at double, n_files bigint, n_bytes bigint"
    snapshots_df = create_local_dataframe(table.spark, rows, schema)
    return snapshots_df.withColumn("taken_at", F.timestamp_seconds("taken_at"))


def read_snapshot(table: Table, name: str) -> DataFrame:
    """Read the table as of the given snapshot, without modifying it.

    File paths are resolved eagerly, so consume the result before a later write retires any of them.
    """
    return _read_snapshot_files(
        table, name, _get_manifest(table, name).files(), list_data_files(table)
    )


def diff_snapshot(
    table: Table, name: str, end_snapshot: str | None = None
) -> DataFrame:
    """Diff snapshot `name` against `end_snapshot` or, by default, the current table. Read-only.

    Returns each distinct row whose count differs, with `change` ('added' or 'removed') and the
    difference as `n_copies`. These are the changes a restore would undo, or that would bring a copy
    of the snapshot up to date. Files shared by both versions are not opened, and rows only moved by
    compaction cancel out. The comparison is null-safe and treats NaNs as equal.
    """
    current_files_df = list_data_files(table)
    before_df = _get_manifest(table, name).files()
    after_df = (
        _get_manifest(table, end_snapshot).files()
        if end_snapshot
        else current_files_df.select(*before_df.columns)
    )
    removed_df = _read_snapshot_files(
        table, name, before_df.join(after_df, "file", "left_anti"), current_files_df
    )
    added_df = _read_snapshot_files(
        table,
        end_snapshot or name,
        after_df.join(before_df, "file", "left_anti"),
        current_files_df,
    )
    return (
        removed_df.withColumn("_gain", F.lit(-1))
        .union(added_df.withColumn("_gain", F.lit(1)))
        .groupBy(*table.schema.names)
        .agg(F.sum("_gain").alias("_gain"))
        .filter("_gain <> 0")
        .selectExpr(
            "*", "if(_gain > 0, 'added', 'removed') AS change", "abs(_gain) AS n_copies"
        )
        .drop("_gain")
    )


@writes_table
def restore_snapshot(table: Table, name: str) -> DataFrame:
    """Roll the table back to the snapshot's exact set of files, undoing all later writes.

    Newer files are retired, so later snapshots can still be restored. Partitions created since the
    snapshot are dropped. Restoring is idempotent: rerun an interrupted restore to complete it.
    Returns `n_retired` and `n_recalled`, the numbers of files retired and restored.
    """
    manifest = _get_manifest(table, name)
    current_files_df = list_data_files(table)
    files_to_restore = _require_retired_files(
        table, name, manifest.files().join(current_files_df, "file", "left_anti")
    )
    files_to_retire = collect_file_names(
        current_files_df.join(manifest.files(), "file", "left_anti")
    )
    if files_to_retire or files_to_restore:
        stage_swap(table, retired=files_to_retire, recalled=files_to_restore).swap_in()

    registered_partitions = get_registered_partitions(table)
    snapshot_partitions = manifest.partitions()
    extra_partitions = registered_partitions - snapshot_partitions
    partitions_with_files = {
        parse_partition_path(table, file)
        for file in list_partition_files(table, extra_partitions)
    }
    unregister_partitions(table, extra_partitions - partitions_with_files)
    register_partitions(table, snapshot_partitions - registered_partitions)
    file_counts = [(len(files_to_retire), len(files_to_restore))]
    return create_local_dataframe(
        table.spark, file_counts, "n_retired bigint, n_recalled bigint"
    )


@writes_table
def expire_snapshots(table: Table, names: Collection[str]) -> DataFrame:
    """Permanently expire the snapshots and return `unneeded_files`. Safe to call repeatedly."""
    manifests = [
        manifest for manifest in list_manifests(table) if manifest.name in names
    ]
    if unknown_names := set(names) - {manifest.name for manifest in manifests}:
        raise LookupError(
            f"{table.name} never had the snapshots {sorted(unknown_names)}"
        )
    for manifest in manifests:
        manifest.expire()
    return unneeded_files(table)


@writes_table
def unneeded_files(table: Table) -> DataFrame:
    """Return the `path`, partition and `length` of retired files no live snapshot references.

    No job will need these files again, so they are safe to delete at any time. Deletion is left to
    the caller: this library never deletes files created by an earlier run.
    """
    retired_dir = retired_folder(table)
    unreferenced_df = list_data_files(table, retired_dir).join(
        get_referenced_files(table), "file", "left_anti"
    )
    path = F.concat(F.lit(f"{retired_dir.path}/"), "file").alias("path")
    return unreferenced_df.select(path, *table.partition_keys, "length")


def _get_manifest(table: Table, name: str) -> Manifest:
    if manifest := get_live_manifests(table).get(name):
        return manifest
    raise LookupError(f"{table.name} has no snapshot {name!r}, or it has expired")


def _read_snapshot_files(
    table: Table, name: str, files_df: DataFrame, current_files_df: DataFrame
) -> DataFrame:
    """Read the snapshot files in `files_df`, each of which must be either current or retired."""
    active_files = collect_file_names(
        files_df.join(current_files_df, "file", "left_semi")
    )
    retired_files = _require_retired_files(
        table, name, files_df.join(current_files_df, "file", "left_anti")
    )
    df = scan_files(table, active_files).union(
        scan_files(table, retired_files, retired_folder(table).path)
    )
    return df.select(*table.schema.names)


def _require_retired_files(table: Table, name: str, files_df: DataFrame) -> set[str]:
    """Return the names in `files_df`, raising unless each is a retired file of the expected size."""
    retired_df = list_data_files(table, retired_folder(table)).select(
        "file", "length", "modified"
    )
    file_rows = files_df.join(retired_df, ["file", "length"], "left").collect()
    if missing := sorted(row.file for row in file_rows if row.modified is None):
        raise SnapshotError(
            f"{len(missing)} files of the snapshot {name!r} are gone: {missing[:3]}"
        )
    return {row.file for row in file_rows}
