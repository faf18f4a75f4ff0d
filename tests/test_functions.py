"""Test edge cases of the timestamp, grid cell, band and distance column expressions."""

import math
from datetime import date, datetime

import pytest

from curbflow.functions import clock
from curbflow.functions.bands import pricing_status, recommendation, surge_multiplier
from curbflow.functions.geo import distance_km, rounded_distance_metres
from curbflow.functions.grid import cell_columns, zone_columns
from curbflow.settings import PriceBand
from curbflow.workspace import create_local_dataframe
from tests.compare import to_row_tuples

# The unparseable strings are synthetic test data.
TIMESTAMP_CASES = {
    "2025-03-09 02:30:00": datetime(2025, 3, 9, 2, 30),
    "2025-03-09T02:30:00Z": datetime(2025, 3, 9, 2, 30),
    "2025-03-09 08:00:00+05:30": datetime(2025, 3, 9, 2, 30),
    "2025-03-09T00:00:00.5-01:00": datetime(2025, 3, 9, 1, 0, 0, 500000),
    " \t2025-03-09 02:30:00\n": datetime(2025, 3, 9, 2, 30),
    "2025-03-09 02:30:00.1234569": datetime(2025, 3, 9, 2, 30, 0, 123456),
    "2025-3-9 2:3:4": datetime(2025, 3, 9, 2, 3, 4),
    "2025-03-09 02:30": datetime(2025, 3, 9, 2, 30),
    "2025-03-09T02": datetime(2025, 3, 9, 2),
    "2025-03-09": datetime(2025, 3, 9),
    "2025-03": datetime(2025, 3, 1),
    "2025": datetime(2025, 1, 1),
    "1969-12-31 23:59:59": datetime(1969, 12, 31, 23, 59, 59),
    "2025-02-29 00:00:00": None,
    "2025-03-09 24:00:00": None,
    "2025-03-09 02:30:60": None,
    "2025-03-09t02:30:00": None,
    "2025-03-09 02:30:00 and more": None,
    "09-03-2025 02:30:00": None,
    "1741487400": None,
    "02:30:00": None,
    "now": None,
    "２０２５-03-09": None,
    "9" * 5000: None,
    "": None,
    None: None,
}


@pytest.mark.parametrize("in_utc", [True, False], ids=["utc", "far_time_zone"])
def test_parse_timestamp_returns_utc_or_null(spark, request, in_utc):
    if not in_utc:
        request.getfixturevalue("far_time_zone")
    input_df = create_local_dataframe(
        spark, [(text,) for text in TIMESTAMP_CASES], "text STRING"
    )
    assert (
        dict(to_row_tuples(input_df.select("text", clock.parse_timestamp("text"))))
        == TIMESTAMP_CASES
    )


def test_slots_and_date_parts_use_utc_before_and_after_unix_epoch(spark, far_time_zone):
    timestamps = [
        datetime(1969, 12, 31, 23, 59, 59, 999999),
        datetime(2025, 3, 9, 0, 2),
    ]
    date_parts_df = create_local_dataframe(
        spark, [(timestamp,) for timestamp in timestamps], "time TIMESTAMP"
    ).select(
        clock.slot_start("time", 120),
        clock.slot_end("time", 120),
        clock.utc_date("time"),
        clock.utc_hour("time"),
        clock.utc_weekday("time"),
    )
    assert to_row_tuples(date_parts_df) == [
        (
            datetime(1969, 12, 31, 23, 58),
            datetime(1970, 1, 1),
            date(1969, 12, 31),
            23,
            3,
        ),
        (
            datetime(2025, 3, 9, 0, 2),
            datetime(2025, 3, 9, 0, 4),
            date(2025, 3, 9),
            0,
            7,
        ),
    ]


def test_zones_use_double_arithmetic_and_skip_invalid_coordinates(spark):
    expected = [
        ((21.12, 79.02), ("Z_1056_3950", 21.13, 79.01)),
        ((21.1, 79.1), ("Z_1055_3954", 21.11, 79.09)),
        ((-0.01, 0.0), ("Z_-1_0", -0.01, 0.01)),
        ((None, 79.0), ("Z_3950", None, 79.01)),
        ((79.0, math.nan), ("Z_3950", 79.01, None)),
        ((math.inf, -1.1e9), ("Z", None, None)),
    ]
    positions_df = create_local_dataframe(
        spark, [position for position, _ in expected], "lat DOUBLE, long DOUBLE"
    )
    zones_df = positions_df.withColumns(cell_columns("lat", "long")).select(
        *zone_columns().values()
    )
    assert to_row_tuples(zones_df) == [zone for _, zone in expected]


def test_band_lower_bounds_are_inclusive(spark):
    low = "LOW - Monitor zone"
    moderate = "MODERATE - Worth moving here"
    high = "HIGH DEMAND - Head here now"
    expected = [
        (None, None, None, None),
        (0, 1.0, "NORMAL", low),
        (2, 1.0, "NORMAL", low),
        (3, 1.5, "MODERATE SURGE", moderate),
        (4, 1.5, "MODERATE SURGE", moderate),
        (5, 1.5, "MODERATE SURGE", high),
        (6, 2.0, "HIGH SURGE", high),
        (9, 2.0, "HIGH SURGE", high),
        (10, 2.5, "PEAK SURGE", high),
    ]
    counts_df = create_local_dataframe(spark, [row[:1] for row in expected], "n BIGINT")
    assert (
        to_row_tuples(
            counts_df.select(
                "n", surge_multiplier("n"), pricing_status("n"), recommendation("n")
            )
        )
        == expected
    )


def test_price_bands_can_be_overridden(spark):
    bands = [PriceBand(1, 3.0, "driver's \\ choice"), PriceBand(0, 0.5, "calm")]
    prices_df = spark.range(2).select(
        surge_multiplier("id", bands), pricing_status("id", bands)
    )
    assert to_row_tuples(prices_df) == [(0.5, "calm"), (3.0, "driver's \\ choice")]


def test_great_circle_distances(spark):
    positions = [(0, 0, 0, 90), (21, 79, 22, 79), (21, 79, 21, 79)]
    endpoints_df = create_local_dataframe(
        spark, positions, "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
    )
    kilometres, metres = zip(
        *to_row_tuples(
            endpoints_df.select(distance_km(*"abcd"), rounded_distance_metres(*"abcd"))
        )
    )
    assert kilometres == pytest.approx((6371 * math.pi / 2, 6371 * math.pi / 180, 0))
    assert metres == (10_007_543, 111_195, 0)
