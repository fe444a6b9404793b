"""Great-circle distances and grid coordinates that avoid pole and antimeridian discontinuities."""

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_M = 6_371_000
AXES = ("x", "y", "z")


def distance_m(a: Column, b: Column) -> Column:
    """Return the great-circle distance in whole metres between `latitude`/`longitude` structs."""

    def haversine(coordinate: str) -> Column:
        return F.pow(F.sin(F.radians(b[coordinate] - a[coordinate]) / 2), 2)

    cos_lat_product = F.cos(F.radians(a["latitude"])) * F.cos(F.radians(b["latitude"]))
    half_chord = F.sqrt(
        haversine("latitude") + cos_lat_product * haversine("longitude")
    )
    return F.round(2 * EARTH_RADIUS_M * F.asin(F.least(half_chord, F.lit(1.0)))).cast(
        "bigint"
    )


def cartesian_coordinates() -> dict[str, Column]:
    """Return the row's Cartesian `x`, `y` and `z` in metres, offset to be non-negative.

    The Euclidean distance between two such points never exceeds their great-circle distance.
    """
    unit_vector = (
        "cos(radians(latitude)) * cos(radians(longitude))",
        "cos(radians(latitude)) * sin(radians(longitude))",
        "sin(radians(latitude))",
    )
    return {
        axis: F.expr(f"{EARTH_RADIUS_M} * (1 + {d})")
        for axis, d in zip(AXES, unit_vector)
    }


def cell_longitude() -> Column:
    """Floor the row's longitude to whole degrees, wrapping 180 to -180."""
    return F.expr("int(pmod(floor(longitude) + 180, 360) - 180)")
