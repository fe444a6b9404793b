"""Crash-safe partition rewrites: a failure at any point loses no data.

A plain Parquet overwrite deletes the old files before renaming the new ones, so new rows are first
written to a staging table, which is then sealed by writing a swap plan. Once sealed, the swap can
be retried until the table's row counts match the plan, and only then is the staging table dropped.
Every writer in this package first completes any sealed rewrite it finds.

Jobs hold the table's lease while writing and renew it before each modification. A rewrite aborts
before the swap if it detects files from a writer that bypassed the lease. The plan lists the files
being replaced, so recovery can detect newer files as well.
"""

import functools
import json
import logging
import uuid
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Concatenate
from urllib.parse import unquote

from pyspark.sql import DataFrame

from stationlake.functions.partitions import Partition, in_partitions
from stationlake.operators.frames import null_safe_join
from stationlake.sources.storage import Folder, escape_glob, input_files
from stationlake.table.catalog import (
    Table,
    database_location,
    qualified_name,
    scan_storage,
    with_current_columns,
)
from stationlake.table.file_swap import list_pending_swaps, stage_swap
from stationlake.table.index_entries import index_files
from stationlake.table.lease import leased
from stationlake.table.manifests import retain_snapshot_files
from stationlake.table.partitions import (
    drop_partitions,
    list_partition_files,
    parse_partition_path,
    register_partitions,
    get_registered_partitions,
    to_relative_paths,
    rows_per_partition,
    scan_partitions,
)
from stationlake.table.writes import (
    conform_to_schema,
    target_file_counts,
    overwrite_partitions,
    repartition_for_write,
)

log = logging.getLogger(__name__)

_PLAN_FILE = "_plan.json"
_APPLIED = "_APPLIED"


class RewriteError(RuntimeError):
    """Raised when a rewrite is aborted to prevent data loss."""


@dataclass(frozen=True)
class StagingTable:
    """A staging table, which may outlive the run that created it."""

    table: Table
    short_name: str
    folder: Folder

    def rows(self) -> DataFrame:
        reader = self.table.spark.read.schema(self.table.schema)
        return reader.parquet(escape_glob(self.folder.path))

    def partitions(self) -> set[Partition]:
        return set(self._plan()[0])

    def is_sealed(self) -> bool:
        return self.folder.exists(_PLAN_FILE)

    def is_pending(self) -> bool:
        return self.is_sealed() and not self.folder.exists(_APPLIED)

    def seal(
        self,
        row_counts: Mapping[Partition, int],
        files: Mapping[Partition, int],
        replaced: Collection[str],
    ) -> None:
        plan = [
            {"partition": key, "rows": n, "files": files[key]}
            for key, n in row_counts.items()
        ]
        self.folder.write_text(
            _PLAN_FILE, json.dumps({"steps": plan, "replaced": sorted(replaced)})
        )

    def resume(self) -> dict[Partition, int]:
        """Retry an interrupted `swap_in`, unless the partitions have since been written to.

        A conflicting write makes the staged data stale. It is discarded if all the original files
        are still present. Otherwise, `RewriteError` is raised and nothing is modified.
        """
        plan, replaced_files = self._plan()
        current_files = list_partition_files(self.table, plan)
        swap_files = {
            path
            for path in current_files
            if path.rpartition("/")[2].startswith(self._file_prefix)
        }
        conflicting_files = current_files - replaced_files - swap_files
        if not _have_rows(self.table, conflicting_files):
            return self.swap_in()
        if not replaced_files <= current_files:
            raise RewriteError(
                f"{self.table.name} was written to during a swap. Move {sorted(conflicting_files)} aside, let "
                f"{self.folder.path} be swapped in, and move them back"
            )
        log.warning(
            "Giving up a rewrite of %s, which was written to since", self.table.name
        )
        self.close()
        self.drop()
        return {}

    def swap_in(self) -> dict[Partition, int]:
        """Apply the plan, drop the staging table and return the new row count per partition."""
        table = self.table
        keys = self.table.partition_keys
        with leased(table) as lease:
            if not self.is_pending():
                raise RewriteError(f"Another job has dealt with {self.folder.path}")
            plan, replaced_files = self._plan()
            row_counts = {
                key: step["rows"] for key, step in plan.items() if step["rows"]
            }
            file_counts = {key: plan[key]["files"] for key in row_counts}
            repartitioned_df = repartition_for_write(
                self.rows(), row_counts, file_counts, keys
            )

            retain_snapshot_files(table, replaced_files)
            lease.renew()
            overwrite_partitions(table, repartitioned_df, self._file_prefix)
            register_partitions(table, row_counts)
            if empty_partitions := [key for key in plan if key not in row_counts]:
                drop_partitions(table, empty_partitions)

            written_df = scan_partitions(table, plan)
            if rows_per_partition(written_df, keys) != row_counts:
                raise RewriteError(
                    f"{table.name} does not match its copy {self.folder.path}"
                )
            index_files(table, to_relative_paths(table, input_files(written_df)))
            lease.renew()
            self.close()
            self.drop()
        return {key: step["rows"] for key, step in plan.items()}

    def close(self) -> None:
        """Prevent the staging table from being swapped in, even if it is sealed later."""
        if not self.folder.exists(_APPLIED):
            self.folder.write_text(_APPLIED, "")

    def drop(self) -> None:
        name = qualified_name(self.table.database, self.short_name)
        if self.table.spark.catalog.tableExists(name):
            self.table.spark.sql(f"DROP TABLE {name}")
        else:
            log.warning(
                "%s is unknown to this catalog and can be removed", self.folder.path
            )

    @property
    def _file_prefix(self) -> str:
        """Prefix that distinguishes files of earlier swap attempts from those of other writers."""
        return f"part-{self.short_name.rpartition('_')[2]}"

    def _plan(self) -> tuple[dict[Partition, dict], set[str]]:
        plan = json.loads(self.folder.read_text(_PLAN_FILE))
        return {tuple(step["partition"]): step for step in plan["steps"]}, set(
            plan["replaced"]
        )


class Rewrite:
    """A single rewrite of partitions, with new data derived from `stored` or `rows_of`."""

    def __init__(self, table: Table):
        self.table = with_current_columns(table)
        finish_interrupted_rewrite(self.table)
        self._stored: DataFrame | None = None
        self._partitions_read: set[Partition] = set()
        self._files_read: set[str] = set()

    @property
    def stored(self) -> DataFrame:
        """The full table contents as of the first access."""
        if self._stored is None:
            self._stored = scan_storage(self.table)
        return self._stored

    def rows_of(self, partitions: Collection[Partition]) -> DataFrame:
        """Read the given partitions without listing or reading any other directory."""
        if self._stored is not None:
            return self.within(self._stored, partitions)
        df = scan_partitions(self.table, partitions)
        self._partitions_read.update(partitions)
        self._files_read |= to_relative_paths(self.table, input_files(df))
        return df

    def files_of(self, partitions: Collection[Partition]) -> set[str]:
        """Return the files in `stored` that contain rows of the given partitions."""
        paths_df = (
            self.within(self.stored, partitions)
            .select("_metadata.file_path")
            .distinct()
        )
        return to_relative_paths(
            self.table, (unquote(row.file_path) for row in paths_df.collect())
        )

    def within(self, rows: DataFrame, partitions: Collection[Partition]) -> DataFrame:
        return rows.filter(in_partitions(self.table.partition_keys, partitions))

    def replace(
        self, rows: DataFrame, partitions: Collection[Partition] | None = None
    ) -> dict[Partition, int]:
        """Overwrite `partitions` with `rows`, defaulting to the partitions present in `rows`.

        Partitions left empty are dropped. Returns the new row count per partition.
        """
        if partitions is not None and not partitions:
            return {}
        return self.stage_rows(rows, partitions).swap_in()

    def stage_rows(
        self,
        rows: DataFrame,
        partitions: Collection[Partition] | None = None,
        files: Mapping[Partition, int] | None = None,
        keeps_all_rows: bool = False,
    ) -> StagingTable:
        """Run the staging phase of `replace` without modifying the target table.

        With `keeps_all_rows`, the staged data is rejected unless each partition's row count matches
        the count in the Parquet footers of its existing files.
        """
        table = self.table
        short_name = _staging_prefix(table) + uuid.uuid4().hex[:12]
        name = qualified_name(table.database, short_name)
        conform_to_schema(table, rows).write.format("parquet").saveAsTable(name)
        staged = _get_staging_table(
            table, database_location(table.spark, table.database), short_name
        )
        try:
            row_counts = rows_per_partition(staged.rows(), table.partition_keys)
            if partitions is not None:
                if unexpected_partitions := row_counts.keys() - set(partitions):
                    raise RewriteError(
                        f"Rows fall outside the partitions to replace: {unexpected_partitions}"
                    )
                row_counts = {key: row_counts.get(key, 0) for key in partitions}
            replaced_files = self._unchanged_files(row_counts)
            if keeps_all_rows:
                self._check_nothing_lost(row_counts)
        except BaseException:
            staged.drop()
            raise
        with leased(table):
            staged.seal(
                row_counts, files or target_file_counts(row_counts), replaced_files
            )
        return staged

    def _check_nothing_lost(self, staged_counts: Mapping[Partition, int]) -> None:
        table = self.table
        stored_counts = rows_per_partition(
            scan_partitions(table, staged_counts), table.partition_keys
        )
        if stored_counts != {
            partition: n_rows for partition, n_rows in staged_counts.items() if n_rows
        }:
            raise RewriteError(
                f"The staged copy of {table.name} doesn't have all of its rows"
            )

    def _unchanged_files(self, partitions: Collection[Partition]) -> set[str]:
        """Return the partitions' current files, raising if they changed since they were read."""
        table = self.table
        current_files = list_partition_files(self.table, partitions)
        if self._stored is None:
            files_read, partitions_read = self._files_read, self._partitions_read & set(
                partitions
            )
        else:
            files_read, partitions_read = self.files_of(partitions), set(partitions)
        changed_files = {
            path
            for path in files_read ^ current_files
            if parse_partition_path(table, path) in partitions_read
        }
        if changed_files - current_files or _have_rows(table, changed_files):
            raise RewriteError(f"Another job wrote to {table.name} during the rewrite")
        return current_files


def list_staging_tables(table: Table) -> Iterator[StagingTable]:
    """Yield the table's staging tables from storage, since they can outlive the catalog."""
    location = database_location(table.spark, table.database)
    for name in Folder(table.spark, location).names():
        if name.startswith(_staging_prefix(table)):
            yield _get_staging_table(table, location, name)


def finish_interrupted_rewrite(table: Table) -> dict[Partition, int]:
    """Acquire the lease and complete any rewrite or file swap interrupted after sealing.

    The staged data may be the only remaining copy. Unsealed work belongs to a writer that has lost
    the lease, and is closed in case that writer resumes and seals it.
    """
    row_counts: dict[Partition, int] = {}
    with leased(table):
        for swap in list_pending_swaps(table):
            if swap.is_sealed():
                log.warning("Finishing an interrupted swap of files of %s", table.name)
                swap.swap_in()
            else:
                swap.close()
        for staged in list_staging_tables(with_current_columns(table)):
            if staged.is_pending():
                log.warning("Finishing an interrupted rewrite of %s", table.name)
                row_counts.update(staged.resume())
            elif staged.is_sealed():
                staged.drop()
            else:
                staged.close()
                log.warning(
                    "%s was never sealed and can be removed", staged.folder.path
                )
    return row_counts


def rows_after_pending_swap(table: Table) -> DataFrame | None:
    """Read the table as if its pending sealed swap had completed; return None if there is none."""
    staging_tables = (
        staged for staged in list_staging_tables(table) if staged.is_pending()
    )
    swaps = (swap for swap in list_pending_swaps(table) if swap.is_sealed())
    if not (pending := next(staging_tables, None) or next(swaps, None)):
        return None
    unaffected_partitions = get_registered_partitions(table) - pending.partitions()
    return scan_partitions(table, unaffected_partitions).unionByName(pending.rows())


@contextmanager
def sole_writer(table: Table) -> Iterator[Table]:
    """Hold the lease, recover interrupted rewrites and yield the table with its current schema."""
    with leased(table):
        finish_interrupted_rewrite(table)
        yield with_current_columns(table)


def writes_table[**P, R](
    job: Callable[Concatenate[Table, P], R],
) -> Callable[Concatenate[Table, P], R]:
    """Decorate a job to run as the `sole_writer` of the table passed as its first argument."""

    @functools.wraps(job)
    def wrapper(table: Table, *args: P.args, **kwargs: P.kwargs) -> R:
        with sole_writer(table) as current_table:
            return job(current_table, *args, **kwargs)

    return wrapper


@writes_table
def append_rows(table: Table, rows: DataFrame) -> None:
    """Append all of `rows` or none, and register their partitions. Does not deduplicate."""
    stage_swap(table, rows).swap_in()


@writes_table
def upsert(table: Table, rows: DataFrame, keys: Sequence[str]) -> None:
    """Replaces the stored rows of every key that occurs in `rows`, which are read several times.

    The key must decide the partition. Only the partitions that get rows are read and rewritten.
    """
    rewrite = Rewrite(table)
    partitions = rows_per_partition(rows, table.partition_keys)
    unchanged_df = null_safe_join(
        rewrite.rows_of(partitions), rows.select(*keys), keys, "left_anti"
    )
    rewrite.replace(unchanged_df.unionByName(rows), partitions)


def _have_rows(table: Table, files: Collection[str]) -> bool:
    """Return whether any file has rows. Truncation can leave empty files, which are safe to lose."""
    paths = [escape_glob(f"{table.location}/{file}") for file in files]
    return bool(paths) and not table.spark.read.parquet(*paths).isEmpty()


def _staging_prefix(table: Table) -> str:
    return f"{table.short_name.lower()}__staged_"


def _get_staging_table(table: Table, location: str, short_name: str) -> StagingTable:
    return StagingTable(
        table, short_name, Folder(table.spark, f"{location}/{short_name}")
    )
