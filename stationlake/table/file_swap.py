"""Add and remove individual table files without losing data if interrupted at any point.

New rows are written once to a hidden staging directory, which is then sealed by writing a plan.
The remaining steps are renames: outgoing files are retired rather than deleted, and new or restored
files replace them. Each rename can succeed only once, so the next writer can resume an interrupted
swap, and a stalled writer that resumes mid-swap has nothing left to move.
"""

import json
from collections.abc import Collection, Iterator
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame

from stationlake.functions.partitions import Partition
from stationlake.sources.storage import Folder, OwnedFolder
from stationlake.table.catalog import Table
from stationlake.table.files import RETIRED_DIR, retired_folder, scan_files
from stationlake.table.index_entries import index_files
from stationlake.table.lease import leased
from stationlake.table.partitions import (
    list_partition_files,
    parse_partition_path,
    register_partitions,
    unregister_partitions,
)
from stationlake.table.writes import append_balanced, conform_to_schema

_SWAPS, _NEW_FILES = "_swaps", "files"
_PLAN, _CLOSED = "_plan.json", "_CLOSED"


@dataclass(frozen=True)
class SwapPlan:
    """The files a swap moves and the completion marker (`receipt`) it writes when done."""

    added: list[str]
    retired: list[str]
    recalled: list[str]
    receipt: str | None
    recalled_from: str = RETIRED_DIR


@dataclass(frozen=True)
class FileSwap:
    """A persisted swap, which may outlive the run that created it."""

    table: Table
    folder: Folder

    def is_sealed(self) -> bool:
        return self.folder.exists(_PLAN)

    def close(self) -> None:
        """Prevent any job from applying the swap, even if its plan is written later."""
        self.folder.create(_CLOSED)

    def partitions(self) -> set[Partition]:
        plan = self._plan()
        return self._partitions_of([*plan.added, *plan.retired, *plan.recalled])

    def rows(self) -> DataFrame:
        """Return the post-swap rows of the affected partitions, regardless of swap progress."""
        table, plan = self.table, self._plan()
        live_files = list_partition_files(table, self.partitions()) - set(plan.retired)
        staged_df = scan_files(
            table, set(plan.added) - live_files, self.folder / _NEW_FILES
        )
        restore_dir = table.state(plan.recalled_from)
        restored_df = scan_files(
            table, set(plan.recalled) - live_files, restore_dir.path
        )
        return conform_to_schema(
            table, scan_files(table, live_files).union(staged_df).union(restored_df)
        )

    def swap_in(self) -> None:
        """Apply the remaining steps of the plan and drop any partitions left empty."""
        table = self.table
        table_dir = Folder(table.spark, table.location)
        retired_dir = retired_folder(table)
        with leased(table) as lease:
            if self.folder.exists(_CLOSED):
                return
            plan = self._plan()
            target_partitions = self._partitions_of([*plan.added, *plan.recalled])
            table_dir.hand_over(plan.retired, retired_dir)
            table.state(plan.recalled_from).hand_over(plan.recalled, table_dir)
            if plan.added:
                staging_path = (self.folder / _NEW_FILES).removeprefix(
                    f"{table_dir.path}/"
                )
                table_dir.adopt(staging_path, table_dir.data_files(staging_path))

            drop_candidates = self._partitions_of(plan.retired) - target_partitions
            empty_partitions = drop_candidates - self._partitions_of(
                list_partition_files(table, drop_candidates)
            )
            lease.renew()
            unregister_partitions(table, empty_partitions)
            register_partitions(table, target_partitions)
            if plan.receipt:
                table.state("receipts").create(plan.receipt)
            self.close()
            if isinstance(self.folder, OwnedFolder):
                self.folder.remove()

    def _plan(self) -> SwapPlan:
        return SwapPlan(**json.loads(self.folder.read_text(_PLAN)))

    def _partitions_of(self, files: Collection[str]) -> set[Partition]:
        return {parse_partition_path(self.table, file) for file in files}


def stage_swap(
    table: Table,
    rows: DataFrame | None = None,
    retired: Collection[str] = (),
    recalled: Collection[str] = (),
    receipt: str | None = None,
    recalled_from: str = RETIRED_DIR,
) -> FileSwap:
    """Stage a swap that adds `rows`, removes the `retired` files and restores the `recalled` files.

    The table is unchanged until `swap_in` is called. For idempotency, pass a `receipt` and check
    `has_receipt` after a restart. `recalled_from` is the table state subdirectory containing the
    files to restore.
    """
    swap_dir = OwnedFolder(table.spark, f"{table.location}/{_SWAPS}", "swap")
    with leased(table) as lease:
        swap_dir.create(_NEW_FILES)
        try:
            if rows is not None:
                append_balanced(
                    conform_to_schema(table, rows),
                    swap_dir / _NEW_FILES,
                    table.partition_keys,
                )
            added_files = swap_dir.data_files(_NEW_FILES)
            lease.renew()
            index_files(table, added_files, swap_dir / _NEW_FILES)
            index_files(table, recalled, table.state(recalled_from).path)
            lease.renew()
        except BaseException:
            swap_dir.remove()
            raise
        plan = SwapPlan(
            added_files, sorted(retired), sorted(recalled), receipt, recalled_from
        )
        swap_dir.write_text(_PLAN, json.dumps(asdict(plan)))
    return FileSwap(table, swap_dir)


def list_pending_swaps(table: Table) -> Iterator[FileSwap]:
    """Yield the table's swaps that were started but not closed."""
    swaps_dir = Folder(table.spark, f"{table.location}/{_SWAPS}")
    for name in swaps_dir.names():
        if not swaps_dir.exists(f"{name}/{_CLOSED}"):
            yield FileSwap(table, swaps_dir.subfolder(name))


def has_receipt(table: Table, receipt: str) -> bool:
    """Return whether any job has completed a swap with this receipt."""
    return table.state("receipts").exists(receipt)
