"""Copy delivered files from the drop folder into the raw zone."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from stationlake.functions.file_names import (
    unescape_file_name,
    is_parts_marker,
    to_parts_marker_name,
    escape_file_name,
)
from stationlake.operators.frames import create_local_dataframe
from stationlake.session import get_parallelism
from stationlake.sources import transfer
from stationlake.sources.files import list_multipart_files
from stationlake.sources.scratch import materialize
from stationlake.sources.storage import Folder

RANGE_BYTES = 256 << 20

# Matches temporary and checksum files; landed files are never stored under these names.
_HIDDEN_PATH_PATTERN = r"(?:\A|/)[._]"


def get_manifest_files_for_years(
    manifest: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return the manifest's distinct `file_name` values for an inclusive range of years."""
    filtered_df = manifest.filter(F.col("data_year").between(first_year, last_year))
    return filtered_df.select("file_name").distinct()


def land_new_files(
    manifest: DataFrame,
    drop_folder: str,
    raw_zone: str,
    range_bytes: int = RANGE_BYTES,
    in_parts: bool = False,
) -> DataFrame:
    """Copy each file in `manifest` unless its name already exists in the raw zone.

    Returns one row per file name with its `status` ('landed', 'skipped', 'missing' or 'failed'),
    `n_lines` and `n_bytes` for a new copy, `n_copied` (bytes copied by this run), and the `error`
    for a failed copy.

    Large files are copied in parallel byte ranges and become visible only when all ranges are
    complete, so an interrupted copy never counts as landed. On mounted storage, tasks write to one
    hidden temporary file. Other storage allows only one writer per file. In that case, or if
    `in_parts` is set, each range is stored as a separate part, which readers reassemble and later
    runs do not copy again. Names that Spark would ignore are escaped on write and unescaped on read.
    """
    job = LandingJob(manifest, drop_folder, raw_zone, range_bytes, in_parts)
    return job.carry_out(job.ranges())


class LandingJob:
    """Runs the phases of `land_new_files`, materializing each so retries cannot change its result."""

    def __init__(
        self,
        manifest: DataFrame,
        drop_folder: str,
        raw_zone: str,
        range_bytes: int,
        in_parts: bool,
    ):
        if not 0 < range_bytes <= transfer.MAX_PART_BYTES:
            raise ValueError(f"range_bytes must be from 1 to {transfer.MAX_PART_BYTES}")
        spark = manifest.sparkSession
        raw_folder = Folder(spark, raw_zone)
        raw_folder.create()
        self._source = Folder(spark, drop_folder).for_tasks()
        self._target = raw_folder.for_tasks()
        file_names_df = manifest.select("file_name").distinct()
        pending_df = file_names_df.selectExpr(
            "file_name",
            f"{escape_file_name('file_name')} AS stored",
            f"{to_parts_marker_name('file_name')} AS note",
            f"concat('.landing-{uuid.uuid4().hex}-', md5(file_name)) AS draft",
            f"{not raw_folder.is_mounted or in_parts} AS in_parts",
            f"{range_bytes}L AS step",
            "string(NULL) AS parts",
            "'failed' AS status",
            "0L AS size",
            "string(NULL) AS error",
        )
        inspect_file = partial(transfer.inspect, self._source, self._target)
        self._files = _run_on_executors(pending_df, inspect_file)

    def ranges(self) -> DataFrame:
        """Return the byte ranges (`start`, `end`) of the new files, with each file's `size`."""
        return _split_into_ranges(self._files.filter("status = 'new'"), "step")

    def carry_out(self, ranges_df: DataFrame) -> DataFrame:
        """Copy the byte ranges, commit fully copied files, and return the status of each file."""
        count_columns = "n_lines", "n_bytes", "n_copied"
        copied_df = _run_on_executors(
            ranges_df.withColumns(dict.fromkeys(count_columns, F.expr("0L"))),
            partial(transfer.copy_range, self._source, self._target),
        )
        files_df = copied_df.groupBy(
            "file_name", "stored", "note", "draft", "parts", "size"
        ).agg(
            *(F.sum(column).alias(column) for column in count_columns),
            F.max("error").alias("error"),
        )
        attempted_df = _run_on_executors(
            files_df, partial(transfer.complete, self._target)
        ).selectExpr(
            "file_name",
            "if(error IS NULL, 'landed', 'failed') AS status",
            "if(error IS NULL, n_lines, 0) AS n_lines",
            "if(error IS NULL, n_bytes, 0) AS n_bytes",
            "n_copied",
            "error",
        )
        unattempted_df = self._files.filter("status <> 'new'")
        return attempted_df.union(
            unattempted_df.selectExpr("file_name", "status", "0L", "0L", "0L", "error")
        )


def list_delivered_files(spark: SparkSession, drop_folder: str) -> DataFrame:
    """List `file_name` and `size_bytes` of each file; the result is empty if the folder is missing.

    Spark's built-in listing would omit empty files and names that start with `_` or `.`.
    """
    folder = Folder(spark, drop_folder)
    roots_df = create_local_dataframe(
        spark, [("",)] if folder.exists() else [], "subfolder string"
    )
    list_sizes = partial(transfer.list_sizes, folder.for_tasks())
    return roots_df.mapInArrow(list_sizes, "file_name string, size_bytes bigint")


def list_landed(spark: SparkSession, raw_zone: str) -> DataFrame:
    """List the original `file_name` and `size_bytes` of each fully landed file in the raw zone."""
    sizes_df = _whole_files(spark, raw_zone).select(
        "file_name", F.col("size").alias("size_bytes")
    )
    return sizes_df.union(list_multipart_files(spark, raw_zone).drop("parts"))


def get_stored_bytes(spark: SparkSession, raw_zone: str) -> DataFrame:
    """Return the `n_bytes` stored in the raw zone per `file_name`, including uncommitted parts."""
    segments_df = _whole_files(spark, raw_zone).unionByName(
        _parts(spark, raw_zone), True
    )
    return segments_df.groupBy("file_name").agg(F.sum("size").alias("n_bytes"))


def checksum_landed_files(
    spark: SparkSession, raw_zone: str, range_bytes: int = RANGE_BYTES
) -> DataFrame:
    """Compute each landed file's `n_bytes` and CRC-32 `checksum` for comparison with the source.

    Large files are read in parallel byte ranges, and the partial checksums are combined.
    """
    landed_parts_df = _parts(spark, raw_zone).join(
        list_multipart_files(spark, raw_zone), "parts", "semi"
    )
    reverse_part_window = Window.partitionBy("file_name").orderBy(F.desc("part"))
    segments_df = _whole_files(spark, raw_zone).unionByName(landed_parts_df, True)
    remaining_bytes_df = segments_df.withColumn(
        "rest", F.sum("size").over(reverse_part_window)
    )
    ranges_df = _split_into_ranges(remaining_bytes_df, f"{range_bytes}L").selectExpr(
        "file_name",
        "path",
        "start",
        "end",
        "rest - end AS bytes_after",
        "0L AS term",
        "string(NULL) AS error",
    )
    checksum_range = partial(
        transfer.checksum_range, Folder(spark, raw_zone).for_tasks()
    )
    return (
        _run_on_executors(ranges_df, checksum_range)
        .groupBy("file_name")
        .agg(
            F.expr("sum(end - start) AS n_bytes"),
            F.expr("bit_xor(if(error IS NULL, term, raise_error(error))) AS checksum"),
        )
    )


def _whole_files(spark: SparkSession, raw_zone: str) -> DataFrame:
    files_df = list_delivered_files(spark, raw_zone).toDF("path", "size")
    whole_files_df = files_df.filter(~F.col("path").rlike(_HIDDEN_PATH_PATTERN)).filter(
        f"NOT {is_parts_marker('path')}"
    )
    return whole_files_df.withColumn("file_name", F.expr(unescape_file_name("path")))


def _parts(spark: SparkSession, raw_zone: str) -> DataFrame:
    """List every stored part with its file's `parts` subfolder and its part number."""
    part_files_df = list_delivered_files(
        spark, f"{raw_zone}/{transfer.PARTS_DIR}"
    ).toDF("below", "size")
    return part_files_df.filter(~F.col("below").rlike(_HIDDEN_PATH_PATTERN)).selectExpr(
        f"'{transfer.PARTS_DIR}/' || below AS path",
        "size",
        f"""{unescape_file_name("substring_index(below, '/', -1)")} AS file_name""",
        "substring_index(path, '/', 3) AS parts",
        "bigint(regexp_extract(below, '/part=([0-9]+)/', 1)) AS part",
    )


def _split_into_ranges(files_df: DataFrame, step_expr: str) -> DataFrame:
    start_offsets = F.expr(f"explode(sequence(0L, greatest(size - 1, 0), {step_expr}))")
    end_offset = F.expr(f"least(start + {step_expr}, size)")
    return files_df.withColumn("start", start_offsets).withColumn("end", end_offset)


def _run_on_executors(df: DataFrame, row_fn) -> DataFrame:
    repartitioned_df = df.repartition(get_parallelism(df.sparkSession), *df.columns)
    return materialize(
        repartitioned_df.mapInArrow(
            transfer.make_file_mapper(row_fn), df.schema.toNullable()
        )
    )
