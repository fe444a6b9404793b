"""Null-safe expressions over partition keys."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationlake.schema import NULL_PARTITION_VALUE

Partition = tuple
"""The values of a table's partition keys, in order."""


def normalize_partition_value(value: Column) -> Column:
    """Map empty strings and the null sentinel to null, as when reading a partition path."""
    return F.when(~value.isin("", NULL_PARTITION_VALUE), value)


def normalize_partition(*values: str | int | None) -> Partition:
    """Normalize literal partition values the same way as `normalize_partition_value`."""
    return tuple(
        None if value in ("", NULL_PARTITION_VALUE) else value for value in values
    )


def partition_label(keys: Sequence[str]) -> Column:
    """Return a non-null partition label, hex-encoded so any value is safe to embed in SQL."""
    return F.expr(_label_sql(keys))


def format_partition_label(partition: Partition) -> str:
    """Compute the `partition_label` for a tuple of literal partition values."""
    values = (
        NULL_PARTITION_VALUE if value is None else str(value) for value in partition
    )
    return "\0".join(values).encode().hex().upper()


def in_partitions(keys: Sequence[str], partitions: Iterable[Partition]) -> Column:
    """Build a pruning predicate for any number of partitions, with one set lookup per partition."""
    labels = ", ".join(
        f"'{format_partition_label(partition)}'" for partition in partitions
    )
    return F.expr(f"{_label_sql(keys)} IN ({labels})") if labels else F.lit(False)


def _label_sql(keys: Sequence[str]) -> str:
    values = ", ".join(
        f"coalesce(string(`{key}`), '{NULL_PARTITION_VALUE}')" for key in keys
    )
    return f"hex(concat_ws(chr(0), {values}))"
