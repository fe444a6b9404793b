"""Read delivered files as a DataFrame of lines.

Every reader returns `file_name`, `line_no` (order within the file, possibly with gaps), `line`
(the content) and `delivered` (the raw line). Trailing carriage returns are preserved; they are
removed later, when whitespace is stripped from the last cell.
"""

from collections.abc import Collection, Iterator
from functools import cached_property

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from stationlake.functions.delimited import BYTE_ORDER_MARK
from stationlake.functions.file_names import (
    PARTS_MARKER_PATTERN,
    unescape_file_name,
    is_parts_marker,
    from_parts_marker_name,
)
from stationlake.operators.frames import create_local_dataframe
from stationlake.operators.multiline import join_quoted_lines
from stationlake.operators.running import with_running
from stationlake.session import get_parallelism, clone_session
from stationlake.sources.scratch import materialize
from stationlake.sources.storage import BINARY_FILE_SCHEMA, Folder, escape_glob
from stationlake.sources.transfer import MAX_PART_BYTES, PARTS_DIR

FILES_PER_GROUP = 5_000
BYTES_PER_GROUP = 32 << 30
# Session config that enables multiline quoted cells in every job that reads files.
MULTILINE_CELLS_CONF = "spark.stationlake.multilineCells"

# Opening a file takes about as long as parsing this much text. At Spark's default of 4 MiB, many
# small files inflate the split size until all the large files are read by a single task.
_OPEN_COST_BYTES = 32 << 10
# Line numbers reserved per byte of split offset, far more than the preceding splits can use.
_LINE_NUMBERS_PER_BYTE = 1 << 10
_ROW_INDEX_MASK = (1 << 33) - 1
# Spark percent-encodes file names but leaves `+` as a literal.
_STORED_NAME_EXPR = "url_decode(replace(_metadata.file_name, '+', '%2B'))"
_FILE_NAME_EXPR = unescape_file_name(_STORED_NAME_EXPR)
_MULTIPART_METADATA_SCHEMA = "file_name string, size_bytes bigint, parts string"


class DeliveredFiles:
    """Reader for the files in `folder`. The listing is cached on the first scan.

    If `multiline` is true (default: `MULTILINE_CELLS_CONF`), lines spanned by a quoted cell are
    merged into one row, and each row includes an `n_lines` count.
    """

    def __init__(self, spark: SparkSession, folder: str, multiline: bool | None = None):
        self._folder = folder
        self._multiline = has_multiline_cells(spark) if multiline is None else multiline
        options = {
            "spark.sql.files.openCostInBytes": _OPEN_COST_BYTES,
            "spark.sql.files.minPartitionNum": 2 * get_parallelism(spark),
            MULTILINE_CELLS_CONF: self._multiline,
        }
        self._session = clone_session(spark, options)

    def lines(
        self, file_names: Collection[str] | None = None, with_splits: bool = False
    ) -> DataFrame:
        """Return the lines of all files, or only of those in `file_names`.

        Large files are read in parallel splits. Line numbers are derived from the split offset and
        row index, without a shuffle. They must be stable across passes, so the scan uses its own
        session to pin the split size even if the executor count changes. `with_splits` adds a
        `split` column that increases with position in the file.
        """

        def add_line_numbers(text_df: DataFrame, split_expr: str) -> DataFrame:
            return text_df.selectExpr(
                f"{_FILE_NAME_EXPR} AS file_name",
                f"({split_expr}) * {_LINE_NUMBERS_PER_BYTE}"
                f" + (monotonically_increasing_id() & {_ROW_INDEX_MASK}) AS line_no",
                "value AS line",
                "value AS delivered",
                *[f"{split_expr} AS split"] * with_splits,
            )

        whole_files_df = self._whole_files.filter(
            _file_name_filter(_FILE_NAME_EXPR, file_names)
        )
        lines_df = add_line_numbers(whole_files_df, "_metadata.file_block_start")
        if (parts_df := self._parts(file_names)) is not None:
            split_expr = f"part * {2 * MAX_PART_BYTES} + _metadata.file_block_start"
            lines_df = lines_df.union(add_line_numbers(parts_df, split_expr))
        return join_quoted_lines(lines_df) if self._multiline else lines_df

    @cached_property
    def _whole_files(self) -> DataFrame:
        text_df = self._session.read.text(escape_glob(self._folder), lineSep="\n")
        return text_df.filter(~F.expr(is_parts_marker(_STORED_NAME_EXPR)))

    @cached_property
    def _notes(self) -> DataFrame:
        return list_multipart_files(self._session, self._folder)

    def _parts(self, file_names: Collection[str] | None) -> DataFrame | None:
        """Return the text of multipart files with each `part` number, or None if none match."""
        # Safe to collect: only files larger than one part have a marker, and the scan needs
        # each path anyway.
        markers = self._notes.filter(
            _file_name_filter("file_name", file_names)
        ).collect()
        if not markers:
            return None
        raw_folder = Folder(self._session, self._folder)
        reader = self._session.read.schema(
            "value string, version string, step bigint, part bigint"
        )
        paths = [escape_glob(raw_folder / marker.parts) for marker in markers]
        return reader.option("basePath", raw_folder / PARTS_DIR).text(
            paths, lineSep="\n"
        )


def scan_delimited(
    spark: SparkSession,
    folder: str,
    file_names: Collection[str] | None = None,
    multiline: bool | None = None,
) -> DataFrame:
    """Read lines with `DeliveredFiles.lines`, for jobs that scan the folder only once."""
    return DeliveredFiles(spark, folder, multiline).lines(file_names)


def file_groups(
    files_df: DataFrame, max_files: int, max_bytes: int
) -> Iterator[dict[str, Row]]:
    """Yield groups of files, keyed by name, limited to `max_files` and `max_bytes`.

    A file larger than `max_bytes` gets its own group.
    """
    group, group_bytes = {}, 0
    for file in files_df.toLocalIterator():
        if group and (
            len(group) == max_files or group_bytes + file.size_bytes > max_bytes
        ):
            yield group
            group, group_bytes = {}, 0
        group[file.file_name] = file
        group_bytes += file.size_bytes
    if group:
        yield group


def has_multiline_cells(spark: SparkSession) -> bool:
    return spark.conf.get(MULTILINE_CELLS_CONF, "false").lower() == "true"


def list_files(spark: SparkSession, folder: str) -> DataFrame:
    """List `file_name` and `size_bytes` of non-empty files in `folder` without opening them."""
    files_df = spark.read.format("binaryFile").load(escape_glob(folder))
    whole_files_df = files_df.filter(f"NOT {is_parts_marker(_STORED_NAME_EXPR)}")
    sizes_df = whole_files_df.selectExpr(
        f"{_FILE_NAME_EXPR} AS file_name", "length AS size_bytes"
    )
    return sizes_df.union(list_multipart_files(spark, folder).drop("parts"))


def list_multipart_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the `file_name`, `size_bytes` and `parts` subfolder of each multipart file."""
    if not Folder(spark, folder).exists(PARTS_DIR):
        return create_local_dataframe(spark, [], _MULTIPART_METADATA_SCHEMA)
    return spark.read.schema(_MULTIPART_METADATA_SCHEMA).json(
        escape_glob(folder), pathGlobFilter=PARTS_MARKER_PATTERN
    )


def watch_files(
    spark: SparkSession, folder: str, max_files: int = FILES_PER_GROUP
) -> DataFrame:
    """Stream the `file_name` of each new file in `folder`, for `scan_delimited` to read.

    A micro-batch can contain duplicate names: Spark repeats all files in the batch for each path
    containing a glob character such as `[`. Streaming the lines directly would duplicate them too.
    """
    # By default, the source ignores files a week older than the newest one it has seen.
    reader = spark.readStream.format("binaryFile").option("maxFileAge", "36500d")
    reader = reader.option("maxFilesPerTrigger", max_files)
    files_df = reader.schema(BINARY_FILE_SCHEMA).load(escape_glob(folder))
    name_expr = f"if({is_parts_marker(_STORED_NAME_EXPR)}, {from_parts_marker_name(_STORED_NAME_EXPR)}, {_FILE_NAME_EXPR})"
    return files_df.selectExpr(f"{name_expr} AS file_name")


def renumber_lines(lines_df: DataFrame) -> DataFrame:
    """Renumber each file's lines consecutively from 1. This shuffles the text.

    A row spanning `n_lines` lines gets the number of its first line.
    """
    running_counts_df = with_running(
        lines_df,
        "lines_before",
        F.expr("n_lines" if "n_lines" in lines_df.columns else "1L"),
        keys=["file_name"],
        order=["line_no"],
        block=F.shiftright("line_no", 20),
    )
    return running_counts_df.withColumn(
        "line_no", F.expr("coalesce(lines_before, 0) + 1")
    ).drop("lines_before")


def read_archived_lines(archive_df: DataFrame) -> DataFrame:
    """Read raw lines archived as rows of `file_name`, `line_no` and `line`.

    A byte order mark is stripped only at the start of a file, matching the file reader.
    """
    first_lines_df = archive_df.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    has_bom = F.col("is_start") & F.col("line").startswith(BYTE_ORDER_MARK)
    return archive_df.join(
        materialize(first_lines_df.withColumn("is_start", F.lit(True))),
        ["file_name", "line_no"],
        "left",
    ).select(
        "file_name",
        "line_no",
        F.when(has_bom, F.expr("substring(line, 2)"))
        .otherwise(F.col("line"))
        .alias("line"),
        F.col("line").alias("delivered"),
    )


def _file_name_filter(name_expr: str, file_names: Collection[str] | None) -> Column:
    """Build a file name predicate. On file metadata, it prunes other files from the scan."""
    if not file_names:
        return F.lit(file_names is None)
    hex_literals = ", ".join(
        f"'{file_name.encode().hex().upper()}'" for file_name in file_names
    )
    return F.expr(f"hex({name_expr}) IN ({hex_literals})")
