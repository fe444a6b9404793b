"""Look up a small batch of incoming rows in a large table with minimal scanning and shuffling."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.operators.frames import null_safe_join


def date_bounds(df: DataFrame) -> tuple[Column, Column]:
    """Return the minimum and maximum `record_date` as constants for predicate pushdown."""
    # Use epoch days because PySpark can't create a date literal before the year 1000.
    epoch_day = F.unix_date("record_date")
    min_day, max_day = df.agg(F.min(epoch_day), F.max(epoch_day)).first()
    return F.date_from_unix_date(F.lit(min_day)), F.date_from_unix_date(F.lit(max_day))


def filter_to_date_range(stored: DataFrame, incoming: DataFrame) -> DataFrame:
    """Return the `stored` rows whose date is null or within the date range of `incoming`.

    Parquet statistics let the scan skip files outside the range, regardless of partitioning.
    """
    date = F.col("record_date")
    return stored.filter(date.between(*date_bounds(incoming)) | date.isNull())


def anti_join_stored(
    incoming: DataFrame, stored: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the `incoming` rows whose keys are not in `stored`, using null-safe equality.

    `keys` must include the date. `stored` is first reduced to the incoming keys with a semi join,
    so it is never shuffled when `incoming` is small.
    """
    candidate_keys = filter_to_date_range(stored, incoming).select(*keys)
    existing_keys = null_safe_join(
        candidate_keys, incoming.select(*keys), keys, "left_semi"
    ).distinct()
    return null_safe_join(incoming, existing_keys, keys, "left_anti")
