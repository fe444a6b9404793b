"""SQL expressions that map source file names to and from raw zone file names.

Spark's readers skip files whose names start with `_` or `.`, fail on colons, and decompress files
with a compression extension. Such names are escaped as `%<URL-encoded name>%`. Names starting with
`%` are also escaped, which keeps the mapping reversible. A file landed in multiple parts instead
has a marker file, `%<URL-encoded name>%parts`, that records where the parts are stored.
"""

PARTS_MARKER_PATTERN = "%*%parts"

_NEEDS_ESCAPE_PATTERN = (
    r"\A(?:[._%]|\z)|[/:\x00]|\.(?:gz|gzip|bz2|zst|zstd|lz4|snappy|deflate|_COPYING_)\z"
)


def escape_file_name(name_sql: str) -> str:
    """Build SQL for the raw zone file name from a SQL expression for the source file name."""
    escaped_sql = f"concat('%', url_encode({name_sql}), '%')"
    return f"if({name_sql} RLIKE r'{_NEEDS_ESCAPE_PATTERN}', {escaped_sql}, {name_sql})"


def unescape_file_name(name_sql: str) -> str:
    """Build SQL that inverts `escape_file_name`. Names it could not have produced are unchanged."""
    decoded_sql = rf"try_url_decode(regexp_extract({name_sql}, r'\A%(.*)%\z', 1))"
    return f"if(startswith({name_sql}, '%') AND {escape_file_name(decoded_sql)} = {name_sql}, {decoded_sql}, {name_sql})"


def to_parts_marker_name(name_sql: str) -> str:
    """Build SQL for the name of a multipart file's marker."""
    return f"concat('%', url_encode({name_sql}), '%parts')"


def is_parts_marker(name_sql: str) -> str:
    return f"(startswith({name_sql}, '%') AND endswith({name_sql}, '%parts'))"


def from_parts_marker_name(marker_name_sql: str) -> str:
    """Build SQL that inverts `to_parts_marker_name`."""
    return rf"try_url_decode(regexp_extract({marker_name_sql}, r'\A%(.*)%parts\z', 1))"
