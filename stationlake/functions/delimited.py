"""Column expressions for parsing semicolon-delimited lines.

A cell that starts with `"` is quoted up to the closing quote, or to the end of the line if there
is none. Inside quotes, `;` is literal and `""` is an escaped quote. Any other quote is literal. A
cell spans lines only if `operators.multiline` has joined them.

Parsing is implemented here because `from_csv` can't report the cell count of a malformed line and
handles unescaped quotes differently. Lines without quotes skip regex-based parsing.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.functions.text import WHITE_SPACE, strip
from stationlake.schema import CELLS, HEADER_MARKER

SEPARATOR = ";"
BYTE_ORDER_MARK = "\N{ZERO WIDTH NO-BREAK SPACE}"

_QUOTED_CONTENT_PATTERN = '[^"]*+(?:""[^"]*+)*+'
_FIELD_PATTERN = f'(?:"{_QUOTED_CONTENT_PATTERN}"?)?+[^{SEPARATOR}]*+'
_QUOTED_FIELD_PATTERN = f'(?s)\\A"({_QUOTED_CONTENT_PATTERN})"?(.*)'


def split_cells(line: Column) -> Column:
    """Split a line into unquoted, untrimmed cells. An empty line yields an empty array."""
    raw_cells = F.regexp_extract_all(
        _prepend_separator(line), F.lit(f"{SEPARATOR}({_FIELD_PATTERN})"), 1
    )
    return (
        F.when(line.contains('"'), F.transform(raw_cells, _unquote))
        .when(_is_empty(line), F.array().cast("array<string>"))
        .otherwise(F.split(line, SEPARATOR))
    )


def count_cells(line: Column) -> Column:
    """Count the cells `split_cells` would return, without building the array."""
    n_matches = F.regexp_count(
        _prepend_separator(line), F.lit(SEPARATOR + _FIELD_PATTERN)
    )
    return (
        F.when(line.contains('"'), n_matches)
        .when(_is_empty(line), 0)
        .otherwise(count_raw_fields(line))
    )


def count_raw_fields(line: Column) -> Column:
    """Count the fields produced by splitting on every separator, ignoring quoting."""
    return F.octet_length(line) - F.octet_length(F.replace(line, F.lit(SEPARATOR))) + 1


def has_unclosed_quote(line: Column) -> Column:
    """Check whether the line ends inside a quoted cell."""
    closed_cell_pattern = f'(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^{SEPARATOR}]*+'
    return line.rlike(
        f'\\A(?:{closed_cell_pattern}{SEPARATOR})*+"{_QUOTED_CONTENT_PATTERN}\\z'
    )


def is_blank(line: Column) -> Column:
    """Check whether the line is empty or contains only whitespace."""
    return F.ltrim(line, F.lit(WHITE_SPACE)) == ""


def is_header(line: Column) -> Column:
    """Check whether the trimmed first cell is the header marker, regardless of cell count."""
    first_cell = _unquote(F.regexp_extract(line, f"\\A{_FIELD_PATTERN}", 0))
    is_candidate = line.contains(HEADER_MARKER) | line.startswith('"')
    return is_candidate & (strip(first_cell) == HEADER_MARKER)


def is_valid_header(line: Column) -> Column:
    """Check for a valid file header: ten raw fields, the first exactly the header marker."""
    starts_with_marker = F.ltrim(line, F.lit(WHITE_SPACE)).startswith(
        HEADER_MARKER + SEPARATOR
    )
    return starts_with_marker & (count_raw_fields(line) == len(CELLS))


def _is_empty(line: Column) -> Column:
    return line.isin("", "\r")


def _prepend_separator(line: Column) -> Column:
    return F.concat(F.lit(SEPARATOR), line)


def _unquote(cell: Column) -> Column:
    content = F.replace(
        F.regexp_extract(cell, _QUOTED_FIELD_PATTERN, 1), F.lit('""'), F.lit('"')
    )
    suffix = F.regexp_extract(cell, _QUOTED_FIELD_PATTERN, 2)
    return F.when(cell.startswith('"'), F.concat(content, suffix)).otherwise(cell)
