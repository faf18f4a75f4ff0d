"""Find connected regions of dense demand in space and time."""

from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from curbflow.functions.clock import slot_number
from curbflow.functions.grid import CELL
from curbflow.operators import solvers
from curbflow.operators.zones import with_cell
from curbflow.workspace import materialize

# A cell id packs the time slot and position, so ids sort in cell order and neighbours are at constant offsets.
_LAT_STRIDE = 1 << 17
_SLOT_STRIDE = 1 << 33
_NEIGHBOUR_OFFSETS = (
    slot * _SLOT_STRIDE + lat * _LAT_STRIDE + long
    for slot, lat, long in product((-1, 0, 1), repeat=3)
)
_FORWARD_OFFSETS = [offset for offset in _NEIGHBOUR_OFFSETS if offset > 0]


def find_dense_regions(
    rides: DataFrame,
    degrees: float = 0.005,
    slot_seconds: int = 600,
    min_rides: int = 3,
    fan_in: int = 64,
) -> DataFrame:
    """Return one row per region of adjacent cells that each have at least ``min_rides`` rides.

    ``rides`` must be valid records with an ``event_time``.
    """
    cells = materialize(
        with_cell(rides, degrees=degrees)
        .groupBy(slot_number("event_time", slot_seconds).alias("slot"), *CELL)
        .agg(
            F.count("*").alias("rides"),
            F.sum("pickup_lat").alias("lat_sum"),
            F.sum("pickup_long").alias("long_sum"),
        )
        .where(F.col("rides") >= min_rides)
        .withColumn(
            "cell_id",
            F.col("slot") * _SLOT_STRIDE
            + F.col("lat_cell") * _LAT_STRIDE
            + F.col("long_cell"),
        )
    )
    edges = (
        cells.select(
            "slot",
            F.col("cell_id").alias("a"),
            F.explode(F.lit(_FORWARD_OFFSETS)).alias("step"),
        )
        .select(
            F.col("slot").alias("block"), "a", (F.col("a") + F.col("step")).alias("b")
        )
        .join(cells.select(F.col("cell_id").alias("b")), "b", "left_semi")
    )
    return (
        _label_connected_components(
            cells.withColumn("label", F.col("cell_id")), edges, fan_in
        )
        .groupBy("label")
        .agg(
            F.timestamp_seconds(F.min("slot") * slot_seconds).alias("start_time"),
            F.min_by("lat_cell", "cell_id").alias("first_lat_cell"),
            F.min_by("long_cell", "cell_id").alias("first_long_cell"),
            F.timestamp_seconds((F.max("slot") + 1) * slot_seconds).alias("end_time"),
            F.count("*").alias("cell_count"),
            F.sum("rides").alias("ride_count"),
            (F.sum("lat_sum") / F.sum("rides")).alias("center_lat"),
            (F.sum("long_sum") / F.sum("rides")).alias("center_long"),
        )
        .drop("label")
    )


def _label_connected_components(
    cells: DataFrame, edges: DataFrame, fan_in: int
) -> DataFrame:
    """Give each cell the minimum label of its component, in a number of passes logarithmic in the time span.

    Each pass solves blocks of ``fan_in`` slots in parallel, so a task sees each grid cell at most ``fan_in``
    times. A label on the boundary between two blocks gets a new label from each. Those two labels form an edge
    in the next pass, which treats each block as one slot.
    """
    while True:
        label_mapping = materialize(
            edges.withColumn("block", F.floor(F.col("block") / fan_in))
            .groupBy("block")
            .applyInPandas(
                solvers.least_connected, "block BIGINT, label BIGINT, least BIGINT"
            )
            .groupBy("label")
            .agg(
                F.min("block").alias("block"),
                F.min("least").alias("a"),
                F.max("least").alias("b"),
            )
        )
        relabelled = cells.join(label_mapping.select("label", "a"), "label", "left")
        cells = relabelled.withColumn("label", F.coalesce("a", "label")).drop("a")
        edges = label_mapping.where(F.col("a") != F.col("b")).drop("label")
        if edges.isEmpty():
            return cells
