"""Business constants shared by all jobs."""

from typing import NamedTuple


class BoundingBox(NamedTuple):
    """A bounding box in degrees, with inclusive bounds."""

    south: float
    north: float
    west: float
    east: float


class PriceBand(NamedTuple):
    """A pricing tier that applies once a window has at least ``from_rides`` rides."""

    from_rides: int
    multiplier: float
    status: str


class RecommendationBand(NamedTuple):
    """A driver recommendation that applies once a zone has at least ``from_rides`` rides."""

    from_rides: int
    text: str


MINUTE = 60
HOUR = 60 * MINUTE
DAY = 24 * HOUR

# Service area bounds and zone side length (about two kilometres).
SERVICE_AREA = BoundingBox(south=21.0, north=21.3, west=78.9, east=79.2)
ZONE_DEGREES = 0.02

# Valid statuses reported by the driver app.
DRIVER_STATUSES = ("available", "on_trip", "offline")

# Pricing window duration and allowed lateness.
WINDOW_SECONDS = 120
LATENESS_SECONDS = 30

# Trigger intervals for live event streams and summary streams (prices and rankings).
EVENT_REFRESH_SECONDS = 5
SUMMARY_REFRESH_SECONDS = 10

# Pricing tiers, in ascending order of demand.
PRICE_BANDS = (
    PriceBand(0, 1.0, "NORMAL"),
    PriceBand(3, 1.5, "MODERATE SURGE"),
    PriceBand(6, 2.0, "HIGH SURGE"),
    PriceBand(10, 2.5, "PEAK SURGE"),
)
NORMAL_MULTIPLIER = PRICE_BANDS[0].multiplier
SURGE_MIN_RIDES = PRICE_BANDS[1].from_rides

# Driver recommendations, in ascending order of demand.
RECOMMENDATION_BANDS = (
    RecommendationBand(0, "LOW - Monitor zone"),
    RecommendationBand(3, "MODERATE - Worth moving here"),
    RecommendationBand(5, "HIGH DEMAND - Head here now"),
)

# Time until a driver report goes stale, and the maximum plausible vehicle speed.
REPORT_TTL_SECONDS = 300
MAX_SPEED_KMH = 150

# Maximum inactivity gap within a driver session and within a rider's request burst.
SESSION_GAP_SECONDS = 600
BURST_GAP_SECONDS = 300

# Maximum pickup distance and maximum age of a driver's position for dispatch.
PICKUP_RADIUS_METRES = 2000
OFFER_TTL_SECONDS = 120
