"""Find the nearest available driver for each ride without comparing every ride with every nearby driver.

An *offer* is an available driver's report with its validity interval. Offers are indexed by grid cell and minute,
and a ride *probes* the cells within its search radius. Sparse cells are compared in full. In a hot cell, only a
sample with the lowest driver ids is compared. The remaining offers are split into sixteen subcells, and a ride
probes only those that could beat its best offer so far, by distance and then by id. The work per ride therefore
grows logarithmically with driver density, even when thousands of drivers tie. The result is exact.
"""

import math
from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from curbflow.functions.clock import MICROS_PER_SECOND, slot_number
from curbflow.functions.columns import ColumnOrName, as_column
from curbflow.functions.geo import (
    METRES_PER_DEGREE,
    distance_km,
    rounded_distance_metres,
)
from curbflow.functions.grid import CELL
from curbflow.operators.joins import LookupTable
from curbflow.operators.ordering import with_next, with_row_number
from curbflow.operators.tracks import STATUS_CODES, tracks
from curbflow.operators.zones import with_cell
from curbflow.settings import (
    MINUTE,
    OFFER_TTL_SECONDS,
    PICKUP_RADIUS_METRES,
    SERVICE_AREA,
)
from curbflow.sources.feeds import DRIVERS
from curbflow.workspace import materialize_with_size_stats

# Up to about this many offers, comparing them all is cheaper than the shuffles needed to split their cell.
HOT_CELL_OFFER_THRESHOLD = 512

_JOIN_KEY = ["minute", *CELL]
_OFFER_ORDER = ["driver_id", "since"]
# Cells start at about four kilometres. After eight splits they are a few centimetres wide.
_MAX_CELL_DEGREES = 0.04
_SPLIT_BITS = 2
_MAX_SPLITS = 8
# The largest rank limit that Spark pushes down before the shuffle.
_EARLY_RANK_LIMIT = 1000
# Time bucket size for joining rides to offers that are valid for less than a second.
_SHORT_SLOT_MICROS = 10_000
# On a sphere, a bounding box can be this much closer than the point found by clamping latitude and longitude to it.
_CURVATURE_MARGIN_METRES = 0.001
# The minimum length of a degree of longitude within the service area.
_METRES_PER_LONG_DEGREE = METRES_PER_DEGREE * math.cos(
    math.radians(max(SERVICE_AREA.north, -SERVICE_AREA.south))
)


def explode_to_nearby_cells(
    rows: DataFrame, lat: str, long: str, radius_metres: int, degrees: float
) -> DataFrame:
    """Explode each row to every ``degrees``-wide cell that may hold a service area point within ``radius_metres``."""
    for cell, centre, metres_per_degree in zip(
        CELL, (lat, long), (METRES_PER_DEGREE, _METRES_PER_LONG_DEGREE)
    ):
        radius_degrees = (radius_metres + 1) / metres_per_degree
        first, last = (
            F.floor((F.col(centre) + offset) / degrees)
            for offset in (-radius_degrees, radius_degrees)
        )
        rows = rows.withColumn(cell, F.explode(F.sequence(first, last)))
    return rows


def nearest_drivers(
    rides: DataFrame,
    reports: DataFrame,
    reach_metres: int = PICKUP_RADIUS_METRES,
    holds_seconds: int = OFFER_TTL_SECONDS,
    crowd: int = HOT_CELL_OFFER_THRESHOLD,
) -> DataFrame:
    """Return one row per ride with the nearest driver whose latest status is available, or nulls if there is none.

    Both inputs are valid topic records with an ``event_time``. Ties in whole metres go to the lowest
    ``driver_id``. A cell is hot when it holds more than ``crowd`` offers.
    """
    requests = rides.select(
        "message_id",
        "ride_id",
        "pickup_lat",
        "pickup_long",
        F.unix_micros("event_time").alias("asked_at"),
        slot_number("event_time", MINUTE).alias("minute"),
        F.lit(None).cast("bigint").alias("to_beat"),
    )
    probes = explode_to_nearby_cells(
        requests, "pickup_lat", "pickup_long", reach_metres, _MAX_CELL_DEGREES
    )
    offers = _index_offers_by_cell(_build_offers(reports, holds_seconds), splits=0)
    candidates = []
    for splits in count():
        hot_cells = LookupTable(
            offers.rows.groupBy(*_JOIN_KEY).count().where(F.col("count") > crowd),
            _JOIN_KEY,
        )
        if not hot_cells.size:
            candidates.append(_meet(probes, offers, reach_metres))
            break
        # Splitting cannot separate drivers at the same location, so grow the sample past the maximum split depth.
        sample_size = max(crowd // 8, 1) * 4 ** max(splits - _MAX_SPLITS, 0)
        sampled, remaining = _sample_hot_cells(offers.rows, hot_cells, sample_size)
        best = materialize_with_size_stats(
            _select_best_per_ride(
                _meet(probes, LookupTable(sampled, _JOIN_KEY), reach_metres)
            )
        )
        candidates.append(best)
        if not splits:
            is_short_lived = F.col("until") - F.col("since") < MICROS_PER_SECOND - 1
            candidates.append(
                _join_short_lived_offers(
                    probes, remaining.where(is_short_lived), reach_metres
                )
            )
            remaining = remaining.where(~is_short_lived)
        offers = _index_offers_by_cell(remaining, splits + 1)
        next_probes = LookupTable(
            _refine_candidate_cells(probes, best, offers.rows, reach_metres), _JOIN_KEY
        )
        if next_probes.size <= crowd:
            candidates.append(_meet(offers.rows, next_probes, reach_metres))
            break
        probes = next_probes.rows
    return _build_match_results(
        requests, reduce(DataFrame.unionByName, candidates), reach_metres
    )


def _build_offers(reports: DataFrame, holds_seconds: int) -> DataFrame:
    """Return each available report with its inclusive validity interval in microseconds, once per minute it spans."""
    since = F.unix_micros("event_time")
    until = F.least(
        F.unix_micros("next_time") - 1, since + holds_seconds * MICROS_PER_SECOND
    )
    minutes = F.sequence(
        slot_number("event_time", MINUTE),
        slot_number(F.timestamp_micros(until), MINUTE),
    )
    validity_cols = (
        since.alias("since"),
        until.alias("until"),
        F.explode(minutes).alias("minute"),
    )
    return (
        with_next(
            tracks(reports),
            "driver_id",
            "event_time",
            {"next_time": "event_time"},
            within_seconds=holds_seconds,
        )
        .where(F.col("status_no") == STATUS_CODES["available"])
        .select("driver_id", "driver_lat", "driver_long", *validity_cols)
    )


def _index_offers_by_cell(offers: DataFrame, splits: int) -> LookupTable:
    return LookupTable(
        with_cell(offers, DRIVERS, _MAX_CELL_DEGREES / 2 ** (_SPLIT_BITS * splits)),
        _JOIN_KEY,
    )


def _sample_hot_cells(
    offers: DataFrame, hot_cells: LookupTable, size: int
) -> tuple[DataFrame, DataFrame]:
    """Split offers into those to compare now (all in sparse cells, the first ``size`` per hot cell) and the rest."""
    hot_offers = hot_cells.joined_to(offers, "left_semi").select(
        *_JOIN_KEY, *_OFFER_ORDER
    )
    if size <= _EARLY_RANK_LIMIT:
        ranked = hot_offers.withColumn(
            "number",
            F.row_number().over(Window.partitionBy(*_JOIN_KEY).orderBy(*_OFFER_ORDER)),
        )
    else:
        ranked = with_row_number(hot_offers, "number", _OFFER_ORDER, _JOIN_KEY)
    sort_key = F.struct(*_OFFER_ORDER)
    cutoffs = materialize_with_size_stats(
        ranked.where(F.col("number") == size).select(*_JOIN_KEY, sort_key.alias("end"))
    )
    offers_with_cutoff = LookupTable(cutoffs, _JOIN_KEY).joined_to(offers, "left")
    is_deferred = (sort_key > F.col("end")).eqNullSafe(True)
    return offers_with_cutoff.where(~is_deferred).drop("end"), offers_with_cutoff.where(
        is_deferred
    ).drop("end")


def _meet(one_side: DataFrame, other_side: LookupTable, reach_metres: int) -> DataFrame:
    """Join probes to the offers that are valid at request time and may be in range, and add ``distance_m``.

    A cheap planar distance, which never overestimates, filters out distant pairs first.
    """
    north_metres = (F.col("driver_lat") - F.col("pickup_lat")) * METRES_PER_DEGREE
    east_metres = (
        F.col("driver_long") - F.col("pickup_long")
    ) * _METRES_PER_LONG_DEGREE
    distance = rounded_distance_metres(
        "pickup_lat", "pickup_long", "driver_lat", "driver_long"
    )
    return (
        other_side.joined_to(one_side)
        .where(F.col("asked_at").between(F.col("since"), F.col("until")))
        .where(
            north_metres * north_metres + east_metres * east_metres
            <= (reach_metres + 1) ** 2
        )
        .select(
            "message_id", "ride_id", "driver_id", "since", distance.alias("distance_m")
        )
    )


def _join_short_lived_offers(
    probes: DataFrame, offers: DataFrame, reach_metres: int
) -> DataFrame:
    """Also join on time bucket, which is more selective than location for a shared login's many short-lived offers."""
    request_slot, first, last = (
        F.floor(F.col(name) / _SHORT_SLOT_MICROS)
        for name in ("asked_at", "since", "until")
    )
    offers_by_slot = LookupTable(
        offers.withColumn("slot", F.explode(F.sequence(first, last))),
        [*_JOIN_KEY, "slot"],
    )
    return _meet(probes.withColumn("slot", request_slot), offers_by_slot, reach_metres)


def _packed_sort_key(
    metres: ColumnOrName = "distance_m", driver_id: ColumnOrName = "driver_id"
) -> Column:
    """Pack the distance and 32-bit driver id into one number to keep aggregations hash-based. Lower is better."""
    return F.shiftleft(as_column(metres).cast("bigint"), 32) + as_column(driver_id)


def _select_best_per_ride(candidates: DataFrame) -> DataFrame:
    best_offer_cols = (
        F.min_by(name, _packed_sort_key()).alias(name)
        for name in ("driver_id", "since", "distance_m")
    )
    return candidates.groupBy("message_id", "ride_id").agg(*best_offer_cols)


def _second_of_minute(micros_col: str) -> Column:
    """Convert a microsecond timestamp to whole seconds since the start of the row's ``minute``."""
    return F.floor(
        (F.col(micros_col) - F.col("minute") * (MINUTE * MICROS_PER_SECOND))
        / MICROS_PER_SECOND
    ).cast("int")


def _parts(offers: DataFrame) -> DataFrame:
    """Summarise offers per subcell, keyed by parent cell: bounding box, lowest id and bitmask of active seconds."""
    start_second = F.greatest(_second_of_minute("since"), F.lit(0))
    end_second = F.least(_second_of_minute("until") + 1, F.lit(MINUTE))
    start_bit, end_bit = (
        F.call_function("shiftleft", F.lit(1).cast("bigint"), s)
        for s in (start_second, end_second)
    )
    return (
        offers.groupBy(*_JOIN_KEY)
        .agg(
            F.min("driver_lat").alias("south"),
            F.max("driver_lat").alias("north"),
            F.min("driver_long").alias("west"),
            F.max("driver_long").alias("east"),
            F.min("driver_id").alias("least_id"),
            F.bit_or(end_bit - start_bit).alias("second_bits"),
        )
        .withColumnsRenamed({cell: f"part_{cell}" for cell in CELL})
        .withColumns({cell: F.shiftright(f"part_{cell}", _SPLIT_BITS) for cell in CELL})
    )


def _refine_candidate_cells(
    probes: DataFrame, best: DataFrame, offers: DataFrame, reach_metres: int
) -> DataFrame:
    """Narrow each probe to the subcells that could hold a better offer than the ride's best so far."""
    south, north, west, east = map(F.col, ("south", "north", "west", "east"))
    nearest_point = F.least(F.greatest("pickup_lat", south), north), F.least(
        F.greatest("pickup_long", west), east
    )
    margin = F.when(south < north, _CURVATURE_MARGIN_METRES).otherwise(0.0)
    min_metres = F.floor(
        distance_km("pickup_lat", "pickup_long", *nearest_point) * 1000 + 0.5 - margin
    )
    can_improve = F.isnull("to_beat") | (
        _packed_sort_key(min_metres, "least_id") < F.col("to_beat")
    )
    probes_with_best = probes.join(
        best.select("message_id", _packed_sort_key().alias("found")),
        "message_id",
        "left",
    )
    return (
        LookupTable(_parts(offers), _JOIN_KEY)
        .joined_to(probes_with_best.withColumn("to_beat", F.least("to_beat", "found")))
        .where(F.getbit("second_bits", _second_of_minute("asked_at")) == 1)
        .where(can_improve & (min_metres <= reach_metres))
        .withColumns({cell: F.col(f"part_{cell}") for cell in CELL})
        .select(*probes.columns)
    )


def _build_match_results(
    requests: DataFrame, candidates: DataFrame, reach_metres: int
) -> DataFrame:
    """Return every ride with its best candidate, or nulls if none is within ``reach_metres``."""
    all_candidates = candidates.unionByName(
        requests.select("message_id", "ride_id"), allowMissingColumns=True
    )
    is_in_range = F.col("distance_m") <= reach_metres
    offer_cols = (
        F.when(is_in_range, F.col(name)).alias(name)
        for name in ("driver_id", "distance_m", "reported_at")
    )
    best = _select_best_per_ride(all_candidates).withColumn(
        "reported_at", F.timestamp_micros("since")
    )
    return best.select("message_id", "ride_id", *offer_cols)
