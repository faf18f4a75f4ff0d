"""Great-circle distances between coordinates given in degrees."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.functions.columns import ColumnOrName, as_column

EARTH_RADIUS_KM = 6371
METRES_PER_DEGREE = math.radians(1000 * EARTH_RADIUS_KM)


def distance_km(
    from_lat: ColumnOrName,
    from_long: ColumnOrName,
    to_lat: ColumnOrName,
    to_long: ColumnOrName,
) -> Column:
    """Return the haversine distance in kilometres."""
    sin_half_dlat = F.sin(F.radians(as_column(to_lat) - as_column(from_lat)) / 2)
    sin_half_dlong = F.sin(F.radians(as_column(to_long) - as_column(from_long)) / 2)
    cos_product = F.cos(F.radians(from_lat)) * F.cos(F.radians(to_lat))
    return (
        2
        * EARTH_RADIUS_KM
        * F.asin(
            F.sqrt(
                sin_half_dlat * sin_half_dlat
                + cos_product * sin_half_dlong * sin_half_dlong
            )
        )
    )


def rounded_distance_metres(
    from_lat: ColumnOrName,
    from_long: ColumnOrName,
    to_lat: ColumnOrName,
    to_long: ColumnOrName,
) -> Column:
    """Return the haversine distance in whole metres, rounded half up."""
    return (distance_km(from_lat, from_long, to_lat, to_long) * 1000 + 0.5).cast("int")
