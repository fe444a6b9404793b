"""Validates input files and selects the lines to load.

Input is a DataFrame of lines from `sources.files`: `file_name`, `line_no` (order within the file,
possibly with gaps) and `line`. A *header* is identified by its first cell; any other line is a
*record* if it has ten cells, else *malformed*. A file is rejected unless it starts with a valid
header, and is aborted at its 100th consecutive malformed line; headers neither count nor end a run.

The text is never shuffled. One pass builds a bitmap index with one bit per line, order-dependent
rules run on that index, and only the list of failed files is joined back to the lines.
"""

import logging
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationlake.functions import delimited
from stationlake.operators.frames import full_outer_join
from stationlake.operators.running import with_running
from stationlake.schema import CELLS
from stationlake.sources.scratch import materialize

log = logging.getLogger(__name__)

MAX_MALFORMED_RUN = 100

_LINES_PER_BLOCK = 1 << 20
_LAST_LINE_NO = (1 << 63) - 1


def classify_line() -> Column:
    """Classify a line as 'header', 'record' or 'malformed'. A short header is still a header."""
    line = F.col("line")
    return (
        F.when(delimited.is_header(line), "header")
        .when(delimited.count_cells(line) == len(CELLS), "record")
        .otherwise("malformed")
    )


def drop_header_rows(lines: DataFrame) -> DataFrame:
    """Drop all header lines, regardless of their position in the file."""
    return lines.filter(~delimited.is_header(F.col("line")))


def split_malformed(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split non-header lines into records and malformed lines."""
    data_lines = drop_header_rows(lines)
    has_all_cells = delimited.count_cells(F.col("line")) == len(CELLS)
    return data_lines.filter(has_all_cells), data_lines.filter(~has_all_cells)


def validate_headers(lines: DataFrame, manifest: DataFrame) -> DataFrame:
    """Validate the first non-blank line of every file in `lines` or `manifest`."""
    line = F.col("line")
    nonblank_line_no = F.when(~delimited.is_blank(line), F.col("line_no"))
    header_checks = lines.groupBy("file_name").agg(
        F.min_by(delimited.count_raw_fields(line), nonblank_line_no).alias("n_cells"),
        F.min_by(delimited.is_valid_header(line), nonblank_line_no).alias("is_valid"),
    )
    manifest_files = manifest.select("file_name", F.lit(True).alias("is_listed"))
    return full_outer_join(["file_name"], manifest_files, header_checks).selectExpr(
        "file_name",
        "coalesce(is_listed, false) AS is_listed",
        "coalesce(n_cells, 0) AS n_cells",
        "coalesce(is_valid, false) AS is_valid",
    )


def index_lines(lines: DataFrame) -> DataFrame:
    """Materialize a bitmap index with one row per 64 line numbers of a file, keyed by `start`.

    `records`, `malformed` and `headers` have a bit set for each line of that kind. `first_text` is
    the first non-blank line and `first_proper` the first valid header. The `split` column is
    preserved if present.
    """
    line, line_no = F.col("line"), F.col("line_no")
    source_columns = [
        column for column in ("file_name", "split") if column in lines.columns
    ]
    classified = lines.select(
        *source_columns,
        F.expr("line_no & -64").alias("start"),
        F.expr("shiftleft(1L, int(line_no & 63))").alias("bit"),
        classify_line().alias("kind"),
        F.when(~delimited.is_blank(line), line_no).alias("text"),
        F.when(delimited.is_valid_header(line), line_no).alias("proper"),
    )
    return materialize(
        classified.groupBy(*source_columns, "start").agg(
            F.expr("bit_or(if(kind = 'record', bit, 0)) AS records"),
            F.expr("bit_or(if(kind = 'malformed', bit, 0)) AS malformed"),
            F.expr("bit_or(if(kind = 'header', bit, 0)) AS headers"),
            F.expr("min(text) AS first_text"),
            F.expr("min(proper) AS first_proper"),
        )
    )


def malformed_runs(lines: DataFrame, max_run: int = MAX_MALFORMED_RUN) -> DataFrame:
    """Return one row per run of malformed lines, with the line at which it would abort a load."""
    malformed = _malformed_lines(index_lines(lines))
    runs = malformed.groupBy("file_name", "run").agg(
        F.min("line_no").alias("first_line_no"),
        F.max("line_no").alias("last_line_no"),
        F.count("*").alias("n_lines"),
    )
    return runs.join(
        _find_abort_lines(malformed, max_run), ["file_name", "run"], "left"
    ).drop("run")


def truncate_at_malformed_run(
    lines: DataFrame, max_run: int = MAX_MALFORMED_RUN
) -> DataFrame:
    """Truncate each file after its first `max_run` consecutive malformed lines."""
    aborts = _find_abort_lines(_malformed_lines(index_lines(lines)), max_run)
    cutoffs = materialize(
        aborts.groupBy("file_name").agg(F.min("abort_line_no").alias("cut"))
    )
    return (
        lines.join(cutoffs, "file_name", "left")
        .filter("cut IS NULL OR line_no <= cut")
        .drop("cut")
    )


def ingest_report(lines: DataFrame, max_run: int = MAX_MALFORMED_RUN) -> DataFrame:
    """Return the load status of each file, with counts that account for every line."""
    return validate_files(lines, max_run).report()


@dataclass(frozen=True)
class ValidatedFiles:
    """Input lines and their per-file validation results, as returned by `validate_files`."""

    lines: DataFrame
    index: DataFrame
    faults: DataFrame

    def records(self) -> DataFrame:
        """Return the valid records that a load publishes."""
        accepted = self._judged(self.lines).filter(
            "fault IS NULL OR line_no <= abort_line_no"
        )
        return split_malformed(accepted.drop("fault", "abort_line_no"))[0]

    def records_after(self, progress: DataFrame) -> DataFrame:
        """Return `records`, skipping the first `record_count` of each `file_name` in `progress`."""
        started_files = progress.filter("record_count > 0")
        next_lines = (
            _with_records_before(self.index)
            .join(started_files, "file_name")
            .filter(
                "record_count - records_before BETWEEN 0 AND bit_count(records) - 1"
            )
            .transform(_explode_line_index, "records")
            .filter("records_before = record_count")
            .select("file_name", "line_no")
        )
        resume_offsets = started_files.join(next_lines, "file_name", "left").select(
            "file_name", F.coalesce("line_no", F.lit(_LAST_LINE_NO)).alias("resume_at")
        )
        return (
            self.records()
            .join(materialize(resume_offsets), "file_name", "left")
            .filter("resume_at IS NULL OR line_no >= resume_at")
            .drop("resume_at")
        )

    def records_within(self, ranges: DataFrame) -> DataFrame:
        """Return the `records` in `ranges`, given as [`first_record`, `end_record`) by `file_name`.

        Positions are zero-based. The join key includes the block to avoid skew from large files.
        """
        record_counts = self.report().select("file_name", "n_valid")
        last_record = "least(end_record, n_valid) - 1"
        blocks = f"sequence(first_record div {_LINES_PER_BLOCK}, ({last_record}) div {_LINES_PER_BLOCK})"
        range_blocks = (
            ranges.join(record_counts, "file_name")
            .filter(f"first_record <= {last_record}")
            .withColumn("block", F.explode(F.expr(blocks)))
        )
        lines = (
            _explode_line_index(_with_records_before(self.index), "records")
            .withColumn("block", F.expr(f"records_before div {_LINES_PER_BLOCK}"))
            .join(range_blocks, ["file_name", "block"])
            .filter("records_before >= first_record AND records_before < end_record")
        )
        return self.records().join(lines, ["file_name", "line_no"], "left_semi")

    def records_per_split(self) -> DataFrame:
        """Count records per `file_name` and `split`, ignoring file validation results."""
        return self.index.groupBy("file_name", "split").agg(
            F.sum(F.bit_count("records"))
        )

    def rejects(self) -> DataFrame:
        """Return the raw text and rejection reason of each unpublished non-header line."""
        line = F.col("line")
        n_cells = delimited.count_cells(line)
        reason = (
            F.when(F.col("fault") == "bad_header", "bad_header")
            .when(F.col("line_no") > F.col("abort_line_no"), "after_abort")
            .when(n_cells > len(CELLS), "too_many_cells")
            .when(delimited.is_blank(line), "blank")
            .when(n_cells < len(CELLS), "too_few_cells")
        )
        return (
            self._judged(drop_header_rows(self.lines))
            .withColumn("reason", reason)
            .selectExpr("file_name", "line_no", "reason", "delivered AS line")
            .filter("reason IS NOT NULL")
        )

    def report(self) -> DataFrame:
        """Return each file's status and its counts of valid, invalid, header and unread lines."""
        read_mask = """
            CASE WHEN fault IS NULL OR abort_line_no - start >= 63 THEN -1L
                 WHEN abort_line_no >= start THEN ~shiftleft(-2L, int(abort_line_no - start))
                 ELSE 0L END"""
        return (
            self._judged(self.index)
            .withColumn("read", F.expr(read_mask))
            .groupBy("file_name", F.expr("coalesce(fault, 'ok') AS status"))
            .agg(
                F.expr("sum(bit_count(records | malformed | headers)) AS n_lines"),
                F.expr("sum(bit_count(records & read)) AS n_valid"),
                F.expr("sum(bit_count(malformed & read)) AS n_invalid"),
                F.expr("sum(bit_count(headers & read)) AS n_header"),
                F.expr(
                    "sum(bit_count((records | malformed | headers) & ~read)) AS n_unread"
                ),
            )
        )

    def _judged(self, df: DataFrame) -> DataFrame:
        return df.join(self.faults, "file_name", "left")


def validate_files(
    lines: DataFrame, max_run: int = MAX_MALFORMED_RUN
) -> ValidatedFiles:
    """Validate each file in full before any of its records are used."""
    index = index_lines(lines)
    aborts = _find_abort_lines(_malformed_lines(index), max_run)
    faults = (
        index.select("file_name", "first_text", "first_proper")
        .unionByName(aborts, allowMissingColumns=True)
        .groupBy("file_name")
        .agg(
            F.expr(
                "coalesce(min(first_text) = min(first_proper), false) AS has_header"
            ),
            F.min("abort_line_no").alias("abort_line_no"),
        )
        .filter("NOT has_header OR abort_line_no IS NOT NULL")
        .selectExpr(
            "file_name",
            "if(has_header, 'aborted', 'bad_header') AS fault",
            "if(has_header, abort_line_no, NULL) AS abort_line_no",
        )
    )
    return ValidatedFiles(lines, index, materialize(faults))


def validate_for_load(lines: DataFrame) -> ValidatedFiles:
    """Run `validate_files` and log warnings about files that the load will reject or abort."""
    validated = validate_files(lines)
    fault_counts = validated.faults.groupBy("fault").agg(
        F.count("*"), F.min("file_name")
    )
    for fault, n_files, example in fault_counts.collect():
        log.warning("Files with the status %s: %d, such as %s", fault, n_files, example)
    return validated


def _with_records_before(index: DataFrame) -> DataFrame:
    return with_running(
        index,
        "records_before",
        F.bit_count("records").cast("bigint"),
        keys=["file_name"],
        order=["start"],
        block=F.expr(f"start div {_LINES_PER_BLOCK}"),
    ).fillna(0, "records_before")


def _explode_line_index(index: DataFrame, kind: str) -> DataFrame:
    """Explode the `kind` bitmask into one row per line, updating `records_before` for each."""
    return (
        index.filter(f"{kind} <> 0")
        .withColumn("at", F.expr("explode(sequence(0, 63))"))
        .filter(f"getbit({kind}, at) = 1")
        .withColumns(
            {
                "line_no": F.expr("start + at"),
                "records_before": F.expr(
                    "records_before + bit_count(records & ~shiftleft(-1L, at))"
                ),
            }
        )
    )


def _malformed_lines(index: DataFrame) -> DataFrame:
    """Return malformed lines, using the number of preceding records as their `run` id."""
    lines = _explode_line_index(_with_records_before(index), "malformed")
    return lines.selectExpr("file_name", "records_before AS run", "line_no")


def _find_abort_lines(malformed: DataFrame, max_run: int) -> DataFrame:
    # Spark applies the rank limit before the shuffle, so even a very long run shuffles few rows.
    row_number = F.row_number().over(
        Window.partitionBy("file_name", "run").orderBy("line_no")
    )
    return (
        malformed.withColumn("place", row_number)
        .filter(F.col("place") == max_run)
        .selectExpr("file_name", "run", "line_no AS abort_line_no")
    )
