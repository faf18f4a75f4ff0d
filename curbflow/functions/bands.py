"""Price and recommendation band lookups by ride count. A null count yields null."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from curbflow.functions.columns import ColumnOrName, as_column
from curbflow.settings import (
    RECOMMENDATION_BANDS,
    PRICE_BANDS,
    RecommendationBand,
    PriceBand,
)


def _lookup_by_threshold(
    ride_count: ColumnOrName, values: Mapping[int, float | str]
) -> Column:
    """Return the value for the highest threshold less than or equal to the ride count."""
    count = as_column(ride_count)
    return F.coalesce(
        *(
            F.when(count >= threshold, values[threshold])
            for threshold in sorted(values, reverse=True)
        )
    )


def surge_multiplier(
    ride_count: ColumnOrName, bands: Sequence[PriceBand] = PRICE_BANDS
) -> Column:
    """Return the fare multiplier for a window's ride count."""
    return _lookup_by_threshold(
        ride_count, {band.from_rides: float(band.multiplier) for band in bands}
    )


def pricing_status(
    ride_count: ColumnOrName, bands: Sequence[PriceBand] = PRICE_BANDS
) -> Column:
    """Return the price band name for a window's ride count."""
    return _lookup_by_threshold(
        ride_count, {band.from_rides: band.status for band in bands}
    )


def recommendation(
    ride_count: ColumnOrName, bands: Sequence[RecommendationBand] = RECOMMENDATION_BANDS
) -> Column:
    """Return the driver recommendation for a zone's ride count."""
    return _lookup_by_threshold(
        ride_count, {band.from_rides: band.text for band in bands}
    )
