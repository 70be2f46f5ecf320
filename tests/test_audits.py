"""Tests for the data quality audits on meter readings, using cases small enough to verify by hand."""

from decimal import Decimal

from tallywatt.functions.clock import DAY, HOUR
from tallywatt.operators.audits import find_meter_conflicts, find_reading_gaps
from tallywatt.operators.gas import audit_gas_units, compute_monthly_gas_bills
from tests.support import (
    GAS_FLAT_TARIFF,
    make_agreement,
    at,
    make_price_book,
    make_df,
    rate,
    reading,
    collect_sorted,
)

MIDNIGHT = at("2025-01-10")


def test_finds_gaps_across_midnight_and_around_irregular_intervals(spark):
    full_day = [reading(MIDNIGHT - 1800 * offset) for offset in range(49)]
    later = [
        reading(MIDNIGHT + 2 * HOUR),
        reading(MIDNIGHT + 9001, length=DAY),
        reading(MIDNIGHT + 5 * HOUR),
    ]
    provisional = [
        reading(MIDNIGHT + start, 2, meter="fast-feed") for start in (900, 1800, 5400)
    ]

    gaps_df = find_reading_gaps(
        make_df(spark, "meter_readings", full_day + later + provisional)
    )

    assert collect_sorted(
        gaps_df, "gap_start", "gap_seconds", "provisional_readings", "provisional_kwh"
    ) == [
        (MIDNIGHT + 1800, 5400, 2, 4),
        (MIDNIGHT + 9000, 1, 0, 0),
    ]


def test_meters_conflict_only_on_shared_interval(spark):
    old_meter = [
        reading(MIDNIGHT, seq=1),
        reading(MIDNIGHT + 1800, 2, seq=2),
        reading(MIDNIGHT + 1800, 3, seq=3),
    ]
    new_meter = [
        reading(MIDNIGHT + 1800, 0, seq=4, meter="M2"),
        reading(MIDNIGHT + HOUR, seq=5, meter="M2"),
    ]
    conflicts_df = find_meter_conflicts(
        make_df(spark, "meter_readings", old_meter + new_meter)
    )
    assert collect_sorted(
        conflicts_df, "interval_start", "kept_meter", "lost_meters", "lost_consumption"
    ) == [(MIDNIGHT + 1800, "M2", "M1", 3)]


def test_gas_in_cubic_metres_is_detected_and_converted_for_billing(spark):
    settled = [reading(MIDNIGHT, 1, fuel="gas", meter_point=point) for point in "abc"]
    provisional = [
        settled[0] | {"meter": "fast-feed", "consumption": 11},
        settled[1] | {"meter": "fast-feed"},
    ]
    readings_df = make_df(spark, "meter_readings", settled + provisional)

    price_book = make_price_book(
        spark, [make_agreement(GAS_FLAT_TARIFF)], [rate(20, GAS_FLAT_TARIFF)]
    )
    bills_df = compute_monthly_gas_bills(
        readings_df, price_book, make_df(spark, "calorific_values", [])
    )

    assert collect_sorted(audit_gas_units(readings_df), "meter_point", "unit") == [
        ("a", "m3"),
        ("b", "kwh"),
        ("c", "unknown"),
    ]
    assert collect_sorted(bills_df) == [
        (
            1,
            "2025-01",
            3,
            Decimal("13.2206"),
            Decimal("11.2206"),
            1,
            Decimal("2.776326"),
        )
    ]
