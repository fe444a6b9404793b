"""Resumable appends for loads too large to redo: staged in steps, then committed in one swap.

Each step writes staging files under a unique step ID, followed by a manifest listing its sources.
Files without a manifest belong to an interrupted step and are never committed.
"""

import json
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame

from stationlake.sources.storage import OwnedFolder, escape_glob
from stationlake.table.catalog import Table
from stationlake.table.file_swap import stage_swap
from stationlake.table.lease import leased
from stationlake.table.writes import append_balanced, conform_to_schema

_APPENDS = "appends"
_FILES = "files"
_NOTES = "notes"
_CLOSED = "_CLOSED"


class BulkAppend:
    """Resumes the table's unfinished append `name`, or starts a new one. Use within `sole_writer`."""

    def __init__(self, table: Table, name: str):
        runs_dir = table.state(f"{_APPENDS}/{name}")
        open_run = next(
            (
                run
                for run in runs_dir.names()
                if not runs_dir.exists(f"{run}/{_CLOSED}")
            ),
            None,
        )
        self._table = table
        self._folder = (
            runs_dir.subfolder(open_run)
            if open_run
            else OwnedFolder(table.spark, runs_dir.path, "run")
        )
        self._staged = f"{_APPENDS}/{name}/{open_run or self._folder.name}/{_FILES}"
        for subdir in (_FILES, _NOTES):
            self._folder.create(subdir)

    def sources(self) -> DataFrame:
        """Return each `source` already staged by this run or an interrupted one."""
        reader = self._table.spark.read.schema("source string")
        return reader.json(escape_glob(self._folder / _NOTES), pathGlobFilter="*.json")

    def add(self, df: DataFrame, sources: Iterable[str]) -> None:
        """Stage `df` and record its `sources` in a manifest, without modifying the table."""
        table = self._table
        step_id = f"part-{uuid.uuid4().hex}"
        manifest = "".join(json.dumps({"source": source}) + "\n" for source in sources)
        with leased(table) as lease:
            append_balanced(
                conform_to_schema(table, df),
                self._folder / _FILES,
                table.partition_keys,
                step_id,
            )
            lease.renew()
            self._folder.write_text(f"{_NOTES}/{step_id}.json", manifest)

    def commit(self) -> None:
        """Move the staged files into the table in one swap and close the append.

        If another writer already completed the swap, no files remain, so no rows are duplicated.
        """
        manifest_names = set(self._folder.subfolder(_NOTES).names())
        staged_files = self._folder.data_files(_FILES)
        if completed_files := [
            file
            for file in staged_files
            if f"{_parse_step_id(file)}.json" in manifest_names
        ]:
            stage_swap(
                self._table, recalled=completed_files, recalled_from=self._staged
            ).swap_in()
        self._folder.create(_CLOSED)
        if isinstance(self._folder, OwnedFolder):
            self._folder.remove()


def _parse_step_id(file_path: str) -> str:
    return "-".join(file_path.rpartition("/")[2].split("-")[:2])
