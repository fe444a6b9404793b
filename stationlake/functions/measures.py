"""Column expressions for validating measurements.

The table stores missing numbers as 0 and does not validate producer values. Analyses use these
expressions to replace invalid readings with null.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Physically plausible limits, in degrees Celsius and millimetres per day.
COLDEST, HOTTEST = -90, 60
MAX_PLAUSIBLE_AMOUNT = 2000
# Minimum precipitation for a wet day, in millimetres.
WET_DAY_THRESHOLD = 1


def finite_or_null(column: str) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.expr(f"CASE WHEN abs({column}) < double('Infinity') THEN {column} END")


def temperature(column: str) -> Column:
    """Return the temperature, or null if it is out of range or zero (which may mean missing)."""
    return F.expr(
        f"CASE WHEN {column} <> 0 AND {column} >= {COLDEST} AND {column} <= {HOTTEST} "
        f"THEN {column} END"
    )


def amount(column: str) -> Column:
    """Return the rain or snow amount, or null if it is out of range. Zero is valid."""
    return F.expr(
        f"CASE WHEN {column} >= 0 AND {column} <= {MAX_PLAUSIBLE_AMOUNT} THEN {column} END"
    )


def has_coordinates_in_range() -> Column:
    """Check whether latitude and longitude are in range. NaN counts as out of range."""
    return F.expr("abs(latitude) <= 90 AND abs(longitude) <= 180")


def has_valid_position() -> Column:
    """Check whether the coordinates are in range and not (0, 0), the missing-value sentinel."""
    return has_coordinates_in_range() & F.expr("latitude <> 0 OR longitude <> 0")


def has_station_day() -> Column:
    """Check whether `station_id` and `record_date` are both non-null."""
    return F.expr("station_id IS NOT NULL AND record_date IS NOT NULL")


def median_of_sorted(values: str, count: str | None = None) -> Column:
    """Return the median of a sorted array, or of its first `count` values.

    For an even count, the two middle values are averaged.
    """
    count = count or f"size({values})"
    lower, upper = (
        f"get({values}, int(({count} - {offset}) div 2))" for offset in (1, 0)
    )
    return F.expr(f"({lower} + {upper}) / 2")
