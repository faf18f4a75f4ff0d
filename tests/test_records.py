"""Tests for record parsing, validation and repair. The malformed payloads and statuses are synthetic."""

import math
from dataclasses import replace

from curbflow.operators import dead_letters
from curbflow.operators.parsing import (
    parse_messages,
    profile_payload_fields,
    filter_valid_event_time,
)
from curbflow.operators.surge import compute_window_prices
from curbflow.operators.validation import accepted, build_reject_report
from curbflow.operators.zones import compute_zone_demand
from curbflow.settings import RecommendationBand
from curbflow.sources.feeds import DRIVERS, RIDES
from tests.compare import assert_same_rows, to_row_tuples
from tests.tables import (
    make_archive_df,
    timestamp_at,
    make_dead_letter,
    make_dead_letter_table,
    make_report,
    ride,
    make_topic_table,
)

NULL_FIELDS = (None,) * 5

RIDE_PAYLOADS = {
    '{"timestamp": "t", "pickup_long": 79, "pickup_lat": 2.1e1, "user_id": -2, "ride_id": 1}': (
        1,
        -2,
        21.0,
        79.0,
        "t",
    ),
    '{"ride_id": "1", "user_id": 2}': (None, 2, None, None, None),
    '{"ride_id": 2147483648, "user_id": 2147483647}': (
        None,
        2147483647,
        None,
        None,
        None,
    ),
    '{"ride_id": 1.0, "user_id": 1e2, "pickup_lat": "21.1", "pickup_long": 79.5}': (
        None,
        None,
        None,
        79.5,
        None,
    ),
    '{"ride_id": [1], "user_id": {"user_id": 2}, "pickup_lat": true, "timestamp": 17}': (
        None,
        None,
        None,
        None,
        "17",
    ),
    '{"RIDE_ID": 1, "extra": {"ride_id": 2}, "timestamp": "\\u00e9\\n"}': (
        None,
        None,
        None,
        None,
        "é\n",
    ),
    '{"ride_id": 1, "complaint": "the app is slow"}': (1, None, None, None, None),
    '{"ride_id": "1", "user_id": 2, "complaint": "the app is slow"}': (
        None,
        2,
        None,
        None,
        None,
    ),
    '{"log": "' + "x" * 50_000 + '", "ride_id": 1}': (1, None, None, None, None),
    '{"ride_id": 1, "user_id": 2': NULL_FIELDS,
    '{"ride_id": "1", "user_id": 2, "pickup_lat": 21.': NULL_FIELDS,
    '[{"ride_id": 1}]': NULL_FIELDS,
    '"text"': NULL_FIELDS,
    "{}": NULL_FIELDS,
    " ": NULL_FIELDS,
    "": NULL_FIELDS,
    None: NULL_FIELDS,
}


def messages(spark, payloads):
    return spark.createDataFrame(
        make_topic_table(RIDES, [ride(value=payload) for payload in payloads])
    )


def test_mistyped_fields_and_malformed_payloads_parse_to_null(spark):
    parsed_rows = sorted(
        to_row_tuples(parse_messages(messages(spark, RIDE_PAYLOADS), RIDES))
    )
    assert {
        payload: row[1:6]
        for payload, row in zip(RIDE_PAYLOADS, parsed_rows, strict=True)
    } == RIDE_PAYLOADS


def test_payload_profile_distinguishes_json_types(spark):
    payloads = [
        '{"ride_id": 123456789012345678901234567890123456789012345, "a": 1.0, "b": 1e3, "c": -0, "d": 0.25}',
        '{"ride_id": null, "\\u0061": [], "A": {}, "b": "1", "c": false}',
        "{}",
        "[]",
        '{"a": 1',
    ]
    profile_df = profile_payload_fields(messages(spark, payloads), RIDES)
    assert sorted(
        to_row_tuples(
            profile_df.select("field_name", "json_type", "in_schema", "message_count")
        )
    ) == [
        ("", "unreadable", False, 2),
        ("A", "object", False, 1),
        ("a", "array", False, 1),
        ("a", "decimal", False, 1),
        ("b", "decimal", False, 1),
        ("b", "string", False, 1),
        ("c", "boolean", False, 1),
        ("c", "integer", False, 1),
        ("d", "decimal", False, 1),
        ("ride_id", "integer", True, 1),
        ("ride_id", "null", True, 1),
    ]


def test_validation_uses_inclusive_bounds_and_ignores_timestamp(spark):
    valid_records = [
        ride(pickup_lat=21.0, pickup_long=78.9),
        ride(pickup_lat=21.3, pickup_long=79.2),
        ride(timestamp=None),
    ] * 2
    invalid_records = [
        ride(pickup_lat=math.nextafter(21.3, 22)),
        ride(pickup_long=math.nan),
        ride(pickup_long=math.nan),
    ]
    rides_df = make_archive_df(
        spark,
        RIDES,
        [
            *valid_records,
            *invalid_records,
            ride(ride_id=None, user_id=None, pickup_lat=None),
        ],
    )

    assert accepted(rides_df, RIDES).count() == len(valid_records)
    assert sorted(
        to_row_tuples(
            build_reject_report(rides_df, RIDES).select("failed_rules", "row_count")
        )
    ) == [
        ("pickup_lat", 1),
        ("pickup_long", 2),
        ("ride_id,user_id,pickup_lat", 1),
    ]


def test_service_area_grid_window_and_recommendation_bands_are_configurable(spark):
    feed = replace(
        RIDES,
        rules={**RIDES.rules, "pickup_lat": lambda lat: lat.between(-34.0, -33.0)},
    )
    records = [ride(0, pickup_lat=-33.9), ride(299, pickup_lat=-33.6), ride(0)]
    rides_df = filter_valid_event_time(
        accepted(make_archive_df(spark, RIDES, records), feed)
    )

    assert to_row_tuples(compute_window_prices(rides_df, seconds=300)) == [
        (timestamp_at(0), timestamp_at(300), 2, 1.0, "NORMAL")
    ]
    demand_df = compute_zone_demand(
        rides_df,
        degrees=0.5,
        bands=[RecommendationBand(0, "wait"), RecommendationBand(2, "go")],
    )
    assert to_row_tuples(demand_df) == [("Z_-68_158", -33.75, 79.25, 2, "go")]


def test_status_validation_requires_exact_match(spark):
    statuses = [
        "available",
        "on_trip",
        "offline",
        "Offline",
        "offline ",
        "оffline",
        "",
        None,
    ]
    reports_df = make_archive_df(
        spark, DRIVERS, [make_report(status=status) for status in statuses]
    )
    assert to_row_tuples(accepted(reports_df, DRIVERS).select("status")) == [
        (status,) for status in statuses[:3]
    ]


def test_repair_swaps_coordinates_and_normalizes_only_ascii_in_statuses(spark):
    dead_letter_records = [
        make_dead_letter(
            make_report(status=" On-Trip  ", driver_lat=79.05, driver_long=21.15)
        ),
        make_dead_letter(make_report(status="\tOFFLINE")),
        make_dead_letter(
            make_report(status="OFFLİNE", driver_lat=79.05, driver_long=25.0)
        ),
        make_dead_letter(make_report(), source="elsewhere"),
    ]
    repaired_df = dead_letters.repair_records(
        spark.createDataFrame(make_dead_letter_table(dead_letter_records))
    )
    assert_same_rows(
        to_row_tuples(
            repaired_df.select("status", "driver_lat", "driver_long", "recovered")
        ),
        [
            ("on_trip", 21.15, 79.05, True),
            ("\toffline", 21.15, 79.05, False),
            ("offlİne", 79.05, 25.0, False),
            ("available", 21.15, 79.05, False),
        ],
    )
