"""Roll back interrupted loads so that their files can be redelivered or reloaded."""

from collections.abc import Collection

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.operators.frames import create_local_dataframe
from stationlake.operators.normalize import normalize_observations
from stationlake.operators.parsing import parse_observations
from stationlake.operators.validation import validate_files
from stationlake.sources.files import scan_delimited
from stationlake.sources.ledger import Ledger
from stationlake.table.catalog import Table
from stationlake.table.file_swap import has_receipt
from stationlake.table.repairs import remove_observations
from stationlake.table.rewrite import writes_table


@writes_table
def roll_back_loads(
    table: Table,
    raw_zone: str,
    ledger_dir: str,
    file_names: Collection[str] | None = None,
) -> DataFrame:
    """Delete one row per record published from unfinished files, and reset those files' progress.

    If `file_names` is given, those files are rolled back instead, finished or not. Their publishers
    must have stopped, and the stream must have stored everything they sent. Returns each replaced
    data `file` with its partition and `n_removed`.

    Progress is reset first, which records the sent ranges in the ledger as a withdrawal. The file
    swap that deletes their rows stores a receipt (commit marker) with the table. After a failure at
    any point, the next run applies only withdrawals without a receipt, so no record is rolled back
    twice.
    """
    spark = table.spark
    ledger = Ledger(table.spark, ledger_dir)
    if file_names is None:
        files_df = (
            ledger.file_states().filter("is_finished IS NOT TRUE").select("file_name")
        )
    else:
        files_df = create_local_dataframe(
            spark, ((name,) for name in file_names), "file_name string"
        )
    sent_ranges_df = ledger.sent_ranges().join(files_df, "file_name", "left_semi")
    if not sent_ranges_df.isEmpty():
        ledger.withdraw(sent_ranges_df)

    removed_df = create_local_dataframe(
        spark, [], f"file string, {table.key_schema.toDDL()}, n_removed bigint"
    )
    for withdrawal in ledger.withdrawals():
        if not has_receipt(table, withdrawal):
            ranges_df = ledger.withdrawn_ranges(withdrawal)
            started_files_df = (
                ranges_df.filter(F.col("end_record") > 0).select("file_name").distinct()
            )
            lines_df = scan_delimited(
                spark, raw_zone, [row.file_name for row in started_files_df.collect()]
            )
            to_remove_df = normalize_observations(
                parse_observations(validate_files(lines_df).records_within(ranges_df))
            )
            removed_df = removed_df.union(
                remove_observations(table, to_remove_df, withdrawal)
            )
    return removed_df
