"""Schema evolution: add table columns for new measures sent by producers."""

import re

from stationlake.schema import FIELDS, SEND_ORDER_COLUMNS, TRACKED_SCHEMA
from stationlake.table.catalog import ADDED_MEASURES_DIR, Table, with_current_columns
from stationlake.table.rewrite import writes_table

_COLUMN_NAME_PATTERN = re.compile(r"[a-z][a-z0-9_]*")
_MESSAGE_KEY_PATTERN = re.compile(r"[A-Za-z0-9_.-]+")
# Column names used during message ingestion.
_RESERVED_NAMES = {
    *TRACKED_SCHEMA.names,
    *FIELDS,
    *SEND_ORDER_COLUMNS,
    "payload",
    "message",
    "is_broken",
    "reason",
}


@writes_table
def add_measure(table: Table, column: str, message_key: str) -> Table:
    """Add a nullable double `column` that streams populate from the message field `message_key`.

    No data files are rewritten: the column is null in existing rows and has no default. The mapping
    is persisted to storage, so later jobs preserve the column automatically, even in a new catalog.
    A running stream only populates it after a restart. Adding the same measure again is a no-op.
    Returns the table with the updated schema.
    """
    if table.measures.get(column) == message_key:
        return table
    if (
        not _COLUMN_NAME_PATTERN.fullmatch(column)
        or column in _RESERVED_NAMES
        or column in table.schema.names
    ):
        raise ValueError(f"{column!r} is taken, or is no lower-case name for a column")
    # Keys are case-sensitive, but Spark doesn't allow two fields that differ only in case.
    known_keys = {key.lower() for key in (*FIELDS, *table.measures.values())}
    if (
        not _MESSAGE_KEY_PATTERN.fullmatch(message_key)
        or message_key.lower() in known_keys
    ):
        raise ValueError(f"{message_key!r} is read already, or is no plain message key")
    table.state(ADDED_MEASURES_DIR).create(
        f"{len(table.measures):04}={column}={message_key}"
    )
    return with_current_columns(table)
