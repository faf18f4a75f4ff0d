"""The square grid that divides the map into zones.

Jobs group by the two cell indices, then add zone ids and centres to the much smaller aggregated result.
"""

from itertools import product

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.functions.columns import ColumnOrName, as_column
from curbflow.settings import ZONE_DEGREES

CELL = ("lat_cell", "long_cell")
ZONE = ("zone_id", "zone_center_lat", "zone_center_long")

_MAX_COORDINATE = 1e9
# Cell centres are rounded to four decimal places.
_CENTRE_SCALE = 10_000


def _cell(coordinate: ColumnOrName, cell_degrees: float) -> Column:
    value = as_column(coordinate)
    return F.when(F.abs(value) <= _MAX_COORDINATE, F.floor(value / cell_degrees))


def _cell_centre(cell_col: str, cell_degrees: float) -> Column:
    """Return the rounded cell centre. Matches ``round`` but avoids its per-row decimal conversion."""
    return (
        F.rint((F.col(cell_col) + 0.5) * (cell_degrees * _CENTRE_SCALE)) / _CENTRE_SCALE
    )


def cell_columns(
    lat: ColumnOrName, long: ColumnOrName, cell_degrees: float = ZONE_DEGREES
) -> dict[str, Column]:
    """Return ``lat_cell`` and ``long_cell`` for a position. A null, NaN or extremely large coordinate yields null.

    Stored zone ids depend on double-precision division: 79.02 falls in cell 3950, not 3951.
    """
    return {
        "lat_cell": _cell(lat, cell_degrees),
        "long_cell": _cell(long, cell_degrees),
    }


def zone_id(
    lat_cell: ColumnOrName = "lat_cell", long_cell: ColumnOrName = "long_cell"
) -> Column:
    """Return a cell's zone id, such as ``Z_1056_3950``. Null cell indices are skipped."""
    return F.concat_ws("_", F.lit("Z"), lat_cell, long_cell)


def zone_at(lat: ColumnOrName, long: ColumnOrName) -> Column:
    """Return the id of the zone containing a position."""
    return zone_id(**cell_columns(lat, long))


def zone_columns(cell_degrees: float = ZONE_DEGREES) -> dict[str, Column]:
    """Derive the zone id and centre from the ``lat_cell`` and ``long_cell`` columns."""
    return {
        "zone_id": zone_id(),
        "zone_center_lat": _cell_centre("lat_cell", cell_degrees),
        "zone_center_long": _cell_centre("long_cell", cell_degrees),
    }


def neighbour_offsets() -> Column:
    """Generate nine rows of ``lat_step`` and ``long_step`` offsets, covering a cell and its eight neighbours."""
    offsets = (
        F.struct(F.lit(lat), F.lit(long)) for lat, long in product((-1, 0, 1), repeat=2)
    )
    return F.inline(F.array(*offsets)).alias("lat_step", "long_step")
