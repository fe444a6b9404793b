"""Reconstruct delivered files from archived lines."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions.file_names import escape_file_name
from stationlake.session import session_options
from stationlake.sources import transfer
from stationlake.sources.storage import Folder, OwnedFolder

_LINES_PER_CHUNK = 1 << 12
# Each row is a whole chunk, so a default-sized Arrow batch would hold all of a task's text at once.
_SMALL_BATCH_OPTIONS = {"spark.sql.execution.arrow.maxBytesPerBatch": 2 << 20}
_INVALID_FILE_NAME_PATTERN = r"\A\.{0,2}\z|[/\x00]"


def write_files(raw_lines: DataFrame, folder: str, as_delivered: bool = False) -> None:
    """Write one file per `file_name`, with LF-terminated lines in `line_no` order.

    File names are escaped as in the raw zone. With `as_delivered`, the original drop folder names
    are used instead; invalid names such as `a/b` are skipped, and landing reports them as missing.
    """
    destination = Folder(raw_lines.sparkSession, folder)
    destination.create()
    if as_delivered:
        lines = raw_lines.filter(~F.col("file_name").rlike(_INVALID_FILE_NAME_PATTERN))
    else:
        lines = raw_lines.withColumn("file_name", F.expr(escape_file_name("file_name")))
    write_fn = _write_in_chunks if destination.is_mounted else _write_sequentially
    write_fn(lines, destination)


def _write_in_chunks(lines: DataFrame, destination: Folder) -> None:
    """Concatenate lines into chunks and write them in parallel at their offsets in each file."""
    lines_by_chunk = lines.groupBy(
        "file_name", F.expr(f"line_no div {_LINES_PER_CHUNK} AS chunk")
    )
    file_window = Window.partitionBy("file_name").orderBy("chunk")
    offsets_df = lines_by_chunk.agg(
        F.expr("sum(octet_length(line) + 1) AS size")
    ).withColumn("start", F.sum("size").over(file_window) - F.col("size"))
    text_expr = "array_join(sort_array(collect_list(struct(line_no, line))).line, chr(10)) || chr(10)"
    written_df = (
        lines_by_chunk.agg(F.expr(f"binary({text_expr}) AS data"))
        .join(offsets_df, ["file_name", "chunk"])
        .select("file_name", "start", "data")
        .mapInArrow(transfer.write_chunks(destination.path), "file_name string")
    )
    with session_options(lines.sparkSession, _SMALL_BATCH_OPTIONS):
        written_df.write.format("noop").mode("append").save()


def _write_sequentially(lines: DataFrame, destination: Folder) -> None:
    """Write each file from a single task, as HDFS and object stores allow one writer per file."""
    staging_folder = OwnedFolder(destination.spark, destination.path, "_drafts")
    (
        lines.withColumn("name", F.hex("file_name"))
        .repartition("name")
        .sortWithinPartitions("name", "line_no")
        .select("name", "line")
        .write.partitionBy("name")
        .options(compression="none", maxRecordsPerFile=0)
        .text(staging_folder.path)
    )
    for staged_file in staging_folder.data_files():
        file_name = bytes.fromhex(
            staged_file.split("/")[0].removeprefix("name=")
        ).decode()
        destination.move(f"{staging_folder.name}/{staged_file}", file_name)
    staging_folder.remove()
