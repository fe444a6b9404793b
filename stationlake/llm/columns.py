"""Column expressions shared across operators."""

import json
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` once per row however often it is referenced.

    Spark would otherwise re-evaluate the expression for each element in a higher-order function.
    """
    return F.transform(F.array(value), lambda x: body(x))[0]


def typed_literal(value: object, data_type: str) -> Column:
    """Build a single literal of type `data_type` from nested lists and dicts."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def total(values: Column) -> Column:
    """Return the sum of an array as a double."""
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def null_to_empty(text: Column | str) -> Column:
    return F.coalesce(text, F.lit(""))


def to_utf8_bytes(text: Column | str) -> Column:
    """Encode a string as UTF-8 bytes, treating null as empty."""
    return null_to_empty(text).cast("binary")


def row_key(*columns: Column | str) -> Column:
    """Return a null-safe 128-bit hash of the column values.

    A struct would also work as a join key, but Spark casts it when the two sides differ in
    nullability, which reshuffles data that is already partitioned by that key.
    """
    return F.unhex(F.md5(F.to_json(F.struct(*columns))))


def ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def url_host(url: Column | str) -> Column:
    """Extract the lowercased host between the first `://` and `/`, `?` or `#`; empty if absent."""
    return ascii_lower(F.regexp_extract(null_to_empty(url), r"://([^/?#]*)", 1))


def url_path(url: Column | str) -> Column:
    """Extract the path between the host and `?` or `#`; empty if the URL has no `://`."""
    return F.regexp_extract(null_to_empty(url), r"://[^/?#]*([^?#]*)", 1)
