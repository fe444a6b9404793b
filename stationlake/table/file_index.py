"""Look up the data files containing given station-days without listing or scanning the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.sources.scratch import materialize, scratch_scope
from stationlake.sources.storage import Folder
from stationlake.table.catalog import Table
from stationlake.table.compaction import FILE_THRESHOLD, find_compaction_candidates
from stationlake.table.files import collect_file_names, list_data_files
from stationlake.table.index_entries import (
    COVERED,
    KEY_BITS,
    ROOT_CELL,
    day_bit,
    entry_key,
    has_index,
    assign_cells,
    index_files,
    get_or_create_index_table,
)
from stationlake.table.lease import leased
from stationlake.table.partitions import (
    partition_file_counts,
    list_partition_files,
    parse_partition_path,
    scan_partitions,
)
from stationlake.table.rewrite import Rewrite, finish_interrupted_rewrite, writes_table
from stationlake.table.writes import append_balanced


class FileIndex:
    """A job's view of a table's persisted index, created on the first lookup if missing.

    This library's jobs index the files they write, but external writers may not. The index is
    therefore reconciled with the table's files on the first lookup, and again whenever the lease's
    fencing token shows that another job has written since the previous lookup.
    """

    def __init__(self, table: Table):
        self._table = table
        self._index: Table | None = None
        self._fence = 0

    def files_holding(self, station_days: DataFrame) -> set[str]:
        """Return the files containing any given (`station_id`, `record_date`) pair (null-safe)."""
        table = self._table
        with leased(table) as lease:
            if not self._index or lease.fence > self._fence + 1:
                self._index = refresh_index(table)
            self._fence = lease.fence

            lookup_df = station_days.select(
                entry_key().alias("wanted"), day_bit().alias("day")
            )
            entries_df = scan_partitions(
                self._index, _find_matching_cells(self._index, lookup_df)
            )
            join_condition = F.expr("key = wanted AND days & day <> 0")
            matched_files = collect_file_names(
                entries_df.join(lookup_df, join_condition, "left_semi")
            )
            return matched_files & list_partition_files(
                table, {parse_partition_path(table, file) for file in matched_files}
            )


@writes_table
def refresh_index(table: Table) -> Table:
    """Create the index if missing and add unindexed files. Indexed files are not read again."""
    index = get_or_create_index_table(table)
    finish_interrupted_rewrite(index)
    indexed_df = scan_partitions(index, [(COVERED,)])
    index_files(
        table,
        collect_file_names(
            list_data_files(table).join(indexed_df, "file", "left_anti")
        ),
    )
    return index


@writes_table
def fold_index(table: Table, threshold: int = FILE_THRESHOLD) -> None:
    """Compact index cells with more than `threshold` files, dropping entries for removed files.

    If the root cell has grown too large, its entries move to cells with longer key prefixes.
    """
    if not has_index(table):
        return
    index = get_or_create_index_table(table)
    rewrite = Rewrite(index)
    candidates_df = find_compaction_candidates(
        partition_file_counts(index), threshold
    ).select("cell")
    if not (cells := [tuple(row) for row in candidates_df.collect()]):
        return
    with scratch_scope():
        live_entries_df = rewrite.rows_of(cells).join(
            list_data_files(table), "file", "left_semi"
        )
        entries_df = materialize(live_entries_df.distinct())
        is_in_root = F.col("cell") == ROOT_CELL
        reassigned_df = assign_cells(entries_df.filter(is_in_root))
        compacted_df = entries_df.filter(~is_in_root).unionByName(reassigned_df)
        other_cells_df = reassigned_df.filter(
            ~F.col("cell").isin([cell for (cell,) in cells])
        )
        append_balanced(other_cells_df, index.location, index.partition_keys)
        rewrite.replace(rewrite.within(compacted_df, cells), cells)


def _find_matching_cells(index: Table, lookup_df: DataFrame) -> list[tuple[int]]:
    """Return the existing cells that are a bit prefix of any key in `lookup_df`."""
    names = Folder(index.spark, index.location).names()
    existing_cells = {
        parse_partition_path(index, name)[0] for name in names if "=" in name
    } - {COVERED}
    cells = {ROOT_CELL}
    if prefix_lengths := {cell.bit_length() for cell in existing_cells - cells}:
        prefixes = F.array(
            *(F.shiftright("wanted", KEY_BITS - length) for length in prefix_lengths)
        )
        cells.update(
            cell
            for (cell,) in lookup_df.select(F.explode(prefixes)).distinct().collect()
        )
    return [(cell,) for cell in cells & existing_cells]
