"""Compute upserts from new ride messages for a table that holds the current version of each ride."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Ride ids are reused, so the key also needs the user id.
RIDE_KEY = ("ride_id", "user_id")

# Versions of a ride are ordered by these columns; the greatest is the latest.
_VERSION_COLUMNS = ("received_at", "message_id")


def get_ride_upserts(stored: DataFrame, rides: DataFrame) -> DataFrame:
    """Return the latest version of each valid ride that is not yet stored or is strictly newer than the stored one.

    ``action`` is ``inserted`` or ``updated``. Resends are deduplicated with partial aggregation before the shuffle,
    so the join key is unique on both sides. Only the key and version columns of the stored rides are read.
    """
    latest = F.max(
        F.struct(*_VERSION_COLUMNS, "pickup_lat", "pickup_long", "timestamp")
    ).alias("newest")
    version = F.struct(*_VERSION_COLUMNS)
    action = F.when(F.isnull("stored_version"), "inserted").when(
        version > F.col("stored_version"), "updated"
    )
    return (
        rides.withColumns({name: F.col(name).cast("bigint") for name in RIDE_KEY})
        .groupBy(*RIDE_KEY)
        .agg(latest)
        .select(*RIDE_KEY, "newest.*")
        .join(
            stored.select(*RIDE_KEY, version.alias("stored_version")),
            list(RIDE_KEY),
            "left",
        )
        .withColumn("action", action)
        .where(F.isnotnull("action"))
        .drop("stored_version")
    )
