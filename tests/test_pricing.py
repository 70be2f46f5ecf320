"""Unit tests for the pricing rules."""

from decimal import Decimal

import pytest

from tallywatt.functions.clock import DAY, HOUR
from tallywatt.functions.tariff_codes import NightWindow
from tallywatt.operators.pricing import compute_prices, unpriced
from tallywatt.operators.tariffs import current_tariff
from tests.support import (
    DUAL_TARIFF,
    FLAT_TARIFF,
    GAS_FLAT_TARIFF,
    make_agreement,
    at,
    make_price_book,
    make_df,
    make_rate_override,
    rate,
    reading,
    collect_sorted,
)

NOON = at("2024-01-04 12:00")


def test_reading_spanning_a_validity_boundary_is_unpriced_but_gets_the_rate_at_its_start(
    spark,
):
    price_book = make_price_book(
        spark,
        [make_agreement(start=NOON - DAY)],
        [rate(20, end=NOON), rate(40, start=NOON)],
    )
    readings_df = make_df(
        spark,
        "meter_readings",
        [reading(NOON - DAY - 900), reading(NOON - 900), reading(NOON)],
    )
    rated_df = price_book.rate_settled(readings_df)

    assert collect_sorted(unpriced(rated_df), "reason", "tariff") == [
        ("no_price", FLAT_TARIFF),
        ("no_tariff", None),
    ]
    assert collect_sorted(
        compute_prices(rated_df), "interval_start", "price_inc_vat"
    ) == [(NOON, 42)]
    assert collect_sorted(
        price_book.rates_at(readings_df, "interval_start"), "rate_inc_vat"
    ) == [(None,), (21,), (42,)]


def test_missing_rate_does_not_fall_back_to_lower_precedence_agreement(spark):
    price_book = make_price_book(
        spark, [make_agreement(), make_agreement(DUAL_TARIFF, start=NOON)], [rate(20)]
    )
    rated_df = price_book.rate_settled(
        make_df(spark, "meter_readings", [reading(NOON)])
    )
    assert collect_sorted(unpriced(rated_df), "tariff", "rate_type", "reason") == [
        (DUAL_TARIFF, "day", "no_price")
    ]


@pytest.mark.parametrize(
    ("options", "settled_rate"), [({}, 50), ({"override_fuels": ["electricity"]}, 6)]
)
def test_promotions_apply_to_gas_only_when_settled_and_enabled(
    spark, options, settled_rate
):
    price_book = make_price_book(
        spark,
        [make_agreement(GAS_FLAT_TARIFF)],
        [rate(6, GAS_FLAT_TARIFF)],
        [make_rate_override(50, NOON, NOON + HOUR)],
        **options
    )
    gas_df = make_df(spark, "meter_readings", [reading(NOON, fuel="gas")])

    assert collect_sorted(price_book.price_settled(gas_df), "reduced_rate_exc_vat") == [
        (settled_rate,)
    ]
    assert collect_sorted(
        price_book.rates_at(gas_df, "interval_start"), "reduced_rate_exc_vat", "comment"
    ) == [(6, "")]


def test_night_window_selects_day_or_night_rate(spark):
    rates = [
        rate(36, DUAL_TARIFF, rate_type="day"),
        rate(9, DUAL_TARIFF, rate_type="night"),
    ]
    price_book = make_price_book(
        spark, [make_agreement(DUAL_TARIFF)], rates, night=NightWindow("12:00", "13:00")
    )
    readings_df = make_df(
        spark, "meter_readings", [reading(NOON + 1800 * slot) for slot in range(-1, 3)]
    )
    assert [
        row[1]
        for row in collect_sorted(
            price_book.price_settled(readings_df), "interval_start", "rate_exc_vat"
        )
    ] == [36, 9, 9, 36]


def test_provisional_readings_use_current_tariff_and_historical_rate(spark):
    agreements = [
        make_agreement(end=NOON + HOUR),
        make_agreement(DUAL_TARIFF, start=NOON + HOUR),
    ]
    price_book = make_price_book(
        spark, agreements, [rate(20)], [make_rate_override(2, NOON, NOON + HOUR)]
    )
    readings_df = make_df(
        spark, "meter_readings", [reading(NOON), reading(NOON, account_id=2)]
    )

    usage_df = price_book.price_provisional(readings_df, now=NOON + DAY)

    assert collect_sorted(
        usage_df, "account_id", "tariff", "rate_inc_vat", "reduced_price_inc_vat"
    ) == [
        (1, DUAL_TARIFF, 21, Decimal("2.1")),
        (2, "", None, 0),
    ]


def test_newer_tariff_is_current_at_the_switch_boundary(spark):
    agreements = [
        make_agreement(end=NOON),
        make_agreement(DUAL_TARIFF, start=NOON),
        make_agreement(GAS_FLAT_TARIFF, end=NOON),
    ]
    assert collect_sorted(
        current_tariff(make_df(spark, "agreements", agreements), NOON), "tariff"
    ) == [(DUAL_TARIFF,), (GAS_FLAT_TARIFF,)]
