"""Merges the lines of a multiline quoted cell into one *entry*, regardless of file splits.

Whether a line begins inside quotes depends on all preceding lines. However, each line either
preserves the quote state, toggles it, or resets it to a fixed value. The state at any line thus
follows from the last reset and the number of toggles since, both of which are running aggregates.

These run on a bitmap index with one bit per line. Only lines of multiline entries are shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.delimited import has_unclosed_quote
from stationlake.operators.running import with_running
from stationlake.sources.scratch import materialize

MAX_ENTRY_BYTES = 256 << 20

_LINES_PER_BLOCK = 1 << 20
_START, _AT = "line_no & -64", "int(line_no & 63)"


def join_quoted_lines(
    lines: DataFrame, max_entry_bytes: int = MAX_ENTRY_BYTES
) -> DataFrame:
    """Merge `lines`, as read by `sources.files`, into one row per entry and add `n_lines`.

    An entry ends at a line break outside quotes or at the end of its file. Its text retains
    embedded line feeds, and its other columns come from its first line. Each entry is held as a
    single value, so exceeding `max_entry_bytes` (e.g. due to an unclosed quote) raises ValueError.
    """
    flagged = (
        lines.withColumn("start", F.expr(_START))
        .join(_find_quoted_spans(lines), ["file_name", "start"], "left")
        .withColumn("is_spanned", F.expr(f"getbit(spanned, {_AT}) <=> 1"))
    )
    entry_no = (
        f"entries_before + bit_count(beginnings & ~shiftleft(-2L, {_AT})) AS entry_no"
    )
    multiline = materialize(
        flagged.filter("is_spanned").selectExpr(*lines.columns, entry_no)
    )
    entries = multiline.groupBy("file_name", "entry_no")
    sizes = entries.agg(F.sum(F.octet_length("line") + 1).alias("n_bytes"))
    for file_name, _, n_bytes in sizes.filter(F.col("n_bytes") > max_entry_bytes).take(
        1
    ):
        raise ValueError(f"A quoted cell of {file_name} runs on for {n_bytes} bytes")

    def merge_column(column: str) -> Column:
        if column not in ("line", "delivered"):
            return F.min_by(column, "line_no")
        sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", column)))
        return F.array_join(sorted_lines[column], "\n")

    merged = entries.agg(
        *(
            merge_column(column).alias(column)
            for column in lines.columns
            if column != "file_name"
        ),
        F.count("*").alias("n_lines"),
    )
    single_line = flagged.filter("NOT is_spanned").selectExpr(
        *lines.columns, "1L AS n_lines"
    )
    return single_line.unionByName(materialize(merged.drop("entry_no")))


def _find_quoted_spans(lines: DataFrame) -> DataFrame:
    """Return the groups of 64 line numbers, keyed by `start`, that overlap a multiline cell.

    The `spanned` bitmask marks lines that begin or end inside quotes, and `beginnings` marks lines
    that begin an entry.
    """
    line = F.col("line")
    bit = F.expr(f"shiftleft(1L, {_AT})")

    def build_mask(condition: Column) -> Column:
        return F.bit_or(F.when(line.contains('"') & condition, bit).otherwise(0))

    groups = materialize(
        lines.groupBy("file_name", F.expr(f"{_START} AS start"))
        .agg(
            F.bit_or(bit).alias("present"),
            build_mask(has_unclosed_quote(line)).alias("opens"),
            build_mask(~has_unclosed_quote(F.concat(F.lit('"'), line))).alias("closes"),
        )
        .select(
            "file_name",
            "start",
            "present",
            _ends_in_quotes_mask(0).alias("from_outside"),
            _ends_in_quotes_mask(1).alias("from_inside"),
        )
    )

    # The sign bit corresponds to the group's last line.
    toggles = F.expr("bigint(from_outside < 0 AND from_inside >= 0)")
    with_toggles = materialize(
        _with_running_per_file(groups, "flips", toggles).fillna(0, "flips")
    )
    state_reset = F.expr(
        "if((from_outside < 0) = (from_inside < 0),"
        " struct(start, flips + int(from_outside < 0) AS parity), NULL)"
    )
    states = materialize(
        _with_running_per_file(with_toggles, "fixed", state_reset, F.max).selectExpr(
            "file_name",
            "start",
            "(flips + coalesce(fixed.parity, 0)) & 1 AS state",
            "if(state = 1, from_inside, from_outside) AS ends_inside",
            "shiftleft(ends_inside, 1) | state AS begins_inside",
            "present & (begins_inside | ends_inside) AS spanned",
            "present & ~begins_inside AS beginnings",
        )
    )
    with_counts = _with_running_per_file(
        states, "entries_before", F.expr("bigint(bit_count(beginnings))")
    )
    spans = with_counts.filter("spanned <> 0").fillna(0, "entries_before")
    return materialize(spans.drop("state", "ends_inside", "begins_inside"))


def _ends_in_quotes_mask(initial_state: int) -> Column:
    """Return a 64-bit mask of the lines that end inside quotes, given the initial quote state.

    Each line that changes the state toggles its own bit and all higher bits.
    """
    changes_state = "getbit(if(getbit(inside, at) = 1, closes, opens), at) = 1"
    merge_expr = (
        f"(inside, at) -> if({changes_state}, inside ^ shiftleft(-1L, at), inside)"
    )
    initial_mask = f"bigint({-initial_state})"
    return F.expr(
        f"if(opens | closes = 0, {initial_mask}, aggregate(sequence(0, 63), {initial_mask}, {merge_expr}))"
    )


def _with_running_per_file(
    groups: DataFrame, name: str, value: Column, combine=F.sum
) -> DataFrame:
    block = F.expr(f"start div {_LINES_PER_BLOCK}")
    return with_running(
        groups,
        name,
        value,
        keys=["file_name"],
        order=["start"],
        block=block,
        combine=combine,
    )
