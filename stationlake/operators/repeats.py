"""Separates the few rows with duplicate station-day keys from those with unique keys."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationlake.functions.measures import has_station_day
from stationlake.schema import STATION_DAY_KEY
from stationlake.sources.scratch import materialize


@dataclass(frozen=True)
class DuplicateKeys:
    """Hashes of duplicate station-day keys. A collision only adds a unique row as a candidate.

    Using the hash as the join key matters once there are too many hashes to broadcast: a
    downstream aggregation by station-day can't reuse the join's partitioning, so Spark is free to
    split the skewed partition of a heavily duplicated key.
    """

    hashes: DataFrame

    def among(self, df: DataFrame) -> DataFrame:
        """Return all rows whose station-day key may be duplicated."""
        keyed = df.filter(has_station_day())
        return keyed.join(
            self.hashes, _station_day_hash() == F.col("day_hash"), "left_semi"
        )

    def apart_from(self, df: DataFrame) -> DataFrame:
        """Return the rows that `among` excludes."""
        return df.join(
            self.hashes, _station_day_hash() == F.col("day_hash"), "left_anti"
        )


def find_duplicate_keys(observations: DataFrame) -> DuplicateKeys:
    """Find duplicate station-day keys, shuffling an 8-byte hash per key instead of full rows."""
    counts = (
        observations.filter(has_station_day())
        .groupBy(_station_day_hash().alias("day_hash"))
        .count()
    )
    return DuplicateKeys(materialize(counts.filter("count > 1").select("day_hash")))


def _station_day_hash() -> Column:
    return F.when(has_station_day(), F.xxhash64(*STATION_DAY_KEY))
