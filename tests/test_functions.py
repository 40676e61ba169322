"""Tests for column expressions: explicit cases, plus property-based checks against Python's standard library."""

import csv
import io
import math
import re
from datetime import date, datetime, timedelta
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, format_string, transform

from arrivalcast.functions import (
    bands,
    calendar,
    delimited,
    filenames,
    sites,
    timestamps,
)
from arrivalcast.settings import StaffingPolicy
from arrivalcast.storage.tables import create_local_dataframe

# Each Hypothesis example runs a Spark query, so generate a batch of values per example.
property_test_settings = settings(
    max_examples=15, deadline=None, database=None, derandomize=True
)
date_like_texts = st.from_regex(
    r" ?[0-1]?[0-9]/[0-3]?[0-9]/[12][0-9]{2,4}[ /a-z0-9:]{0,9}", fullmatch=True
)


def evaluate(spark, column_fn, values, data_type="string"):
    df = create_local_dataframe(
        spark, [(value,) for value in values], f"value {data_type}"
    )
    return [row[0] for row in df.select(column_fn(col("value"))).collect()]


@property_test_settings
@given(st.lists(date_like_texts, min_size=30))
def test_registration_dates_match_strptime(spark, texts):
    def parse_date(text):
        try:
            return datetime.strptime(
                re.match(r"\d\d?/\d\d?/\d{4}", text)[0], "%m/%d/%Y"
            ).date()
        except (TypeError, ValueError):
            return None

    assert evaluate(spark, timestamps.registration_date, texts) == [
        parse_date(text) for text in texts
    ]


@property_test_settings
@given(
    st.lists(st.from_regex(r"[0-9]{1,5}(\.[0-9]{1,60})?", fullmatch=True), min_size=30)
)
def test_serial_to_timestamp_matches_exact_arithmetic(spark, serials):
    # Half a second is 0.000005787037037... days, so the first two values straddle it beyond fixed-precision limits.
    serials = [
        *serials,
        "0.000005787" + "037" * 20,
        "0.000005787" + "037" * 20 + "1",
        "1.00015625",
    ]
    offsets = (
        math.floor(Fraction(serial) * 86_400 + Fraction(1, 2)) for serial in serials
    )
    expected = [
        datetime(1899, 12, 30) + timedelta(seconds=offset) for offset in offsets
    ]
    assert evaluate(spark, timestamps.serial_to_timestamp, serials) == expected


def test_serial_to_timestamp_returns_null_for_invalid_input(spark):
    assert (
        evaluate(
            spark,
            timestamps.serial_to_timestamp,
            [None, "", "1.", "1e3", "1.x", "9" * 12],
        )
        == [None] * 6
    )


@property_test_settings
@given(
    st.lists(
        st.lists(st.text('ab|"\\é', max_size=6), min_size=2, max_size=6), min_size=20
    )
)
def test_split_fields_round_trips_csv_writer_output(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer, delimiter="|").writerows(records)

    def parse_fields(line):
        return transform(delimited.split_fields(line), delimited.field_value)

    expected = [[value or None for value in record] for record in records]
    assert evaluate(spark, parse_fields, buffer.getvalue().splitlines()) == expected


def test_split_fields_treats_mid_field_quote_as_literal(spark):
    assert evaluate(spark, delimited.split_fields, ['a|5" nail|b']) == [
        ["a", '5" nail', "b"]
    ]


def test_hour_index_ranges_from_1_to_24(spark):
    times = [
        f"03/01/2019 {time}"
        for time in ("00:00:00", "23:59:59", "24:00:00", "7:05:00", "+1:00", "")
    ]
    assert evaluate(spark, timestamps.hour_index, times) == [
        1,
        24,
        None,
        None,
        None,
        None,
    ]


def test_reported_shifts_start_an_hour_before_clock_shifts(spark):
    hours = [*range(1, 25), None]
    reported_shifts = evaluate(
        spark, lambda hour: calendar.shift_for_hour(hour, (7, 15, 23)), hours, "int"
    )
    clock_shifts = evaluate(
        spark, lambda hour: calendar.shift_for_clock_hour(hour - 1), hours, "int"
    )
    assert reported_shifts == [3] * 6 + [1] * 8 + [2] * 8 + [3] * 2 + [None]
    assert clock_shifts == [3] * 7 + [1] * 8 + [2] * 8 + [3] + [None]
    assert (
        evaluate(
            spark, lambda hour: calendar.shift_for_hour(hour, (8, 16, 24)), hours, "int"
        )
        == clock_shifts
    )


def test_weeks_are_seven_day_blocks_from_january_first(spark):
    days = [
        date(2017, 1, 1),
        date(2017, 1, 7),
        date(2017, 1, 8),
        date(2017, 12, 30),
        date(2020, 12, 31),
    ]
    assert evaluate(
        spark, lambda day: calendar.year_and_week(day)[1], days, "date"
    ) == [1, 1, 2, 52, 53]


@pytest.mark.parametrize(
    ("name", "feed", "delivered"),
    [
        ("ed_2018_03_05.dat", "ed", date(2018, 3, 5)),
        ("ed_kiosk_2018_3_5.dat", "ed_kiosk", date(2018, 3, 5)),
        ("ed_2018_02_30.dat", "ed", None),
        ("ward7_2018_02_20.dat", "ward7", None),
        ("ed_2018_03_05.dat.dat", "ed_2018_03_05.dat.dat", date(2018, 3, 5)),
        ("ed_2018_03_05xdat", "ed_2018_03_05xdat", date(2018, 3, 5)),
        ("ed_latest.dat", "ed_latest.dat", None),
    ],
)
def test_parses_feed_and_delivery_date_from_filename(spark, name, feed, delivered):
    assert evaluate(spark, filenames.feed_group, [name]) == [feed]
    assert evaluate(spark, filenames.delivery_date, [name]) == [delivered]


def test_site_matching_returns_first_configured_match(spark):
    names = ["North", "North Annex", "St. Ode", "^Lake"]
    locations = [
        "North Annex",
        "St- Ode near North",
        "St\n Ode",
        "Lake View",
        "Old Lake",
        "north",
        None,
    ]
    hospitals = evaluate(
        spark, lambda location: sites.first_matching_site(location, names), locations
    )
    assert hospitals == ["North", "North", "St. Ode", "^Lake", None, None, None]


def test_site_matching_compiles_with_long_site_list(spark):
    names = [f"Site {number:04}" for number in range(1_500)]
    location = format_string("desk at Site %04d", "id")
    matches = (
        spark.range(1_600).select(sites.first_matching_site(location, names)).collect()
    )
    assert [row[0] for row in matches] == names + [None] * 100


def test_staff_needed_rounds_half_to_even_and_normalizes_negative_zero(spark):
    staff = evaluate(
        spark,
        lambda value: bands.staff_needed(value, 4),
        [1.125, 0.375, -1e-9, None],
        "double",
    )
    assert list(map(repr, staff)) == ["0.2812", "0.0938", "0.0", "None"]


@pytest.mark.parametrize(
    "options", [{"rate": 0}, {"upper_quantile": 0.1}, {"shift_starts": (15, 7, 23)}]
)
def test_staffing_policy_rejects_invalid_options(options):
    with pytest.raises(ValueError):
        StaffingPolicy(**options)
