"""Tests for the time, money and tariff code functions."""

from datetime import datetime
from decimal import ROUND_HALF_UP, Decimal, localcontext

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tallywatt.functions import clock
from tallywatt.functions.money import calculate_cost, rounded_ratio
from tallywatt.functions.tariff_codes import NightWindow, extract_fuel, extract_product
from tests.support import at, make_df

LONDON = "Europe/London"


@pytest.fixture
def check(spark):
    """Return a helper that asserts a column function maps each key of ``cases`` to its value."""

    def assert_cases(column_fn, cases):
        results = (
            spark.range(1)
            .select(*(column_fn(lit(argument)) for argument in cases))
            .first()
        )
        assert dict(zip(cases, results, strict=True)) == cases

    return assert_cases


def test_parse_instant_requires_time_zone_and_valid_date(check):
    noon = at("2024-07-01 12:00")
    valid = dict.fromkeys(
        [
            "2024-07-01T12:00:00Z",
            "2024-07-01T13:00:00+01:00",
            "2024-07-01T08:30:00-03:30",
        ],
        noon,
    )
    invalid = [
        "2024-07-01T12:00:00",
        "2024-07-01",
        "2025-02-30T00:00:00Z",
        "2024-07-01T25:00:00Z",
        "now",
        "",
    ]
    check(clock.parse_instant, valid | dict.fromkeys(invalid))


def test_parse_instant_uses_default_only_for_null_or_empty_input(check):
    check(
        lambda text: clock.parse_instant(text, blank=7),
        {None: 7, "": 7, " ": None, "unknown": None},
    )


def test_parse_local_instant_handles_both_dst_transitions(check):
    cases = {
        "2024-07-01 13:00:00": at("2024-07-01 12:00"),
        "2024-07-01T13:00:00Z": at("2024-07-01 13:00"),
        "2024-10-27 01:30:00": at("2024-10-27 00:30"),
        "2025-03-30T01:30:00": at("2025-03-30 01:30"),
        "junk": None,
    }
    check(lambda text: clock.parse_local_instant(text, LONDON), cases)


def test_sentinel_epochs_convert_to_regular_timestamps(check):
    cases = {0: datetime(1970, 1, 1, 1), 2147483647: datetime(2038, 1, 19, 3, 14, 7)}
    check(lambda seconds: clock.to_local_timestamp(seconds, LONDON), cases)


def test_week_labels_use_iso_year(check):
    cases = {
        "2023-01-01": "2022wk52",
        "2024-12-30": "2025wk01",
        "2021-01-03": "2020wk53",
    }
    check(lambda day: clock.format_iso_week(day.cast("date")), cases)


def test_time_bucket_rounds_down_before_and_after_epoch(check):
    check(
        lambda seconds: clock.time_bucket(seconds, 1800),
        {-1801: -2, -1: -1, 0: 0, 1799: 0, 1800: 1},
    )


def test_local_day_and_month_bounds_respect_dst():
    assert clock.start_of_local_day(at("2025-04-01 00:00"), LONDON) == at(
        "2025-03-31 23:00"
    )
    assert clock.local_month_bounds(at("2025-03-15"), LONDON) == (
        at("2025-03-01"),
        at("2025-03-31 23:00"),
    )


def test_cost_rounds_half_away_from_zero_to_four_decimal_places(check):
    cases = {
        Decimal("10.0001"): Decimal("5.0001"),
        Decimal("-10.0001"): Decimal("-5.0001"),
    }
    check(lambda pence: calculate_cost(pence, lit(Decimal("0.5"))), cases)


def test_rounded_ratio_avoids_double_rounding(check):
    cases = {
        49999999: Decimal("0.0"),
        50000000: Decimal("0.1"),
        -50000000: Decimal("-0.1"),
    }
    check(
        lambda numerator: rounded_ratio(
            numerator.cast("decimal(38,6)"), lit(10**9).cast("decimal(38,6)"), 1
        ),
        cases,
    )


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(*[st.decimals(-(10**9), 10**9, places=3)] * 2),
        min_size=20,
        max_size=20,
    )
)
def test_rounded_ratio_matches_exact_arithmetic(spark, pairs):
    df = make_df(spark, "top decimal(26,6), bottom decimal(22,3)", pairs)
    for numerator, denominator, ratio in df.select(
        "*", rounded_ratio(col("top"), col("bottom"), 2)
    ).collect():
        with localcontext(prec=60, rounding=ROUND_HALF_UP):
            assert ratio == (
                (numerator / denominator).quantize(Decimal("0.01"))
                if denominator
                else None
            )


def test_extracts_product_and_fuel_from_tariff_code(check):
    check(
        extract_product,
        {
            "E-2R-DRIFT-22-C": "DRIFT-22",
            "E-1R-X-C": "X",
            "E-1R--C": "",
            "HOLD": "",
            "": "",
        },
    )
    check(extract_fuel, {"E-1R": "electricity", "GX": "gas", "e-1R": None, "": None})
    check(lambda code: extract_fuel(code, strict=True), {"G-1R": "gas", "GX": None})


@pytest.mark.parametrize(
    ("window", "night", "day"),
    [
        ("00:30-07:30", ["00:30", "07:00"], ["00:29:59", "07:00:01", "07:30"]),
        ("22:30-04:30", ["22:30", "00:00", "04:00"], ["22:00", "04:30"]),
        ("22:00-00:00", ["22:00", "23:30", "23:45"], ["00:00", "21:59"]),
        ("00:30-01:00", [], ["00:00", "00:30", "01:00"]),
        ("00:30-00:30", ["00:00", "00:30", "12:00"], ["00:15"]),
    ],
)
def test_night_window_classifies_readings(check, window, night, day):
    cases = {at(f"2024-07-01 {time}"): time in night for time in night + day}
    check(NightWindow.parse(window).holds_reading, cases)


def test_night_window_includes_start_instant_and_excludes_end(check):
    cases = {"00:29:59": False, "00:30": True, "07:29:59": True, "07:30": False}
    check(
        NightWindow().holds_instant,
        {at(f"2024-07-01 {time}"): is_night for time, is_night in cases.items()},
    )


@pytest.mark.parametrize(
    "text",
    [
        "",
        "0030-0730",
        "00:30",
        "24:00-07:30",
        "00:60-07:30",
        "late-early",
        "1:00-2:00-3",
    ],
)
def test_rejects_malformed_night_window(text):
    with pytest.raises(ValueError, match="night window"):
        NightWindow.parse(text)
