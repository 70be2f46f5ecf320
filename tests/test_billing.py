"""Tests for billing against a hand-calculated example, and for edge cases in rollups and reports."""

import csv
from decimal import Decimal

import pytest

from tallywatt.functions.clock import HOUR
from tallywatt.operators.billing import GRAINS, bill_lines, roll_up
from tallywatt.operators.tariffs import attach_threshold
from tallywatt.plans import billing, reports
from tests.support import (
    DUAL_TARIFF,
    make_agreement,
    at,
    make_price_book,
    to_decimal,
    make_df,
    make_rate_override,
    rate,
    reading,
    collect_sorted,
)

MIDNIGHT = at("2024-01-04")


@pytest.fixture(scope="module")
def worked_usage(spark):
    """Return usage priced at 37.80p (day), 9.45p (night) and 2.10p (13:00-15:00 override), including VAT."""
    rates = [
        rate(36, DUAL_TARIFF, rate_type="day"),
        rate(9, DUAL_TARIFF, rate_type="night"),
    ]
    price_book = make_price_book(
        spark,
        [make_agreement(DUAL_TARIFF)],
        rates,
        [make_rate_override(2, MIDNIGHT + 13 * HOUR, MIDNIGHT + 15 * HOUR)],
    )
    kwh_by_time = {
        "00:00": 0.25,
        "00:30": 1.2345,
        "07:00": 0.5,
        "07:30": 0.4,
        "13:00": 2,
        "15:00": 0.1,
    }
    readings = [
        reading(at(f"2024-01-04 {time}"), kwh) for time, kwh in kwh_by_time.items()
    ]
    return price_book.price_settled(
        make_df(spark, "meter_readings", readings)
    ).checkpoint()


def test_bill_lines_match_worked_example(worked_usage):
    lines = (
        bill_lines(worked_usage, newest_first=True)
        .select("kwh_peak", "kwh_offpeak", "cost")
        .collect()
    )
    expected = [
        (0.1, 0, 0.0378),
        (0, 2, 0.042),
        (0.4, 0, 0.1512),
        (0, 0.5, 0.04725),
        (0, 1.235, 0.11666),
    ]
    assert lines == [
        tuple(map(to_decimal, line)) for line in [*expected, (0.25, 0, 0.0945)]
    ]


@pytest.mark.parametrize(
    ("grain", "period", "dates"),
    [
        ("day", "2024-01-04", []),
        ("week", "2024wk01", ["2024-01-04 ~> 2024-01-04"]),
        ("month", "2024-01", []),
        ("year", "2024", []),
    ],
)
def test_bill_totals_match_worked_example(worked_usage, grain, period, dates):
    totals = map(Decimal, ["4.485", "0.750", "3.735", "83.3", "0.489410", "10.91"])
    assert collect_sorted(roll_up(bill_lines(worked_usage), grain)) == [
        (1, period, *totals, DUAL_TARIFF, *dates)
    ]


def test_roll_up_respects_time_zone_and_newest_first(worked_usage):
    daily_df = roll_up(
        bill_lines(worked_usage), "day", "America/New_York", newest_first=True
    )
    assert [row.period for row in daily_df.collect()] == ["2024-01-04", "2024-01-03"]


def test_rate_is_offpeak_at_threshold_and_unclassified_without_threshold(
    spark, worked_usage
):
    agreements = [
        make_agreement(DUAL_TARIFF, end=MIDNIGHT + HOUR, threshold=37.8),
        make_agreement(DUAL_TARIFF, end=MIDNIGHT + 2 * HOUR),
    ]
    usage_df = attach_threshold(
        worked_usage.drop("offpeak_threshold"), make_df(spark, "agreements", agreements)
    )
    totals = collect_sorted(
        roll_up(bill_lines(usage_df), "day"), "kwh_total", "kwh_peak", "kwh_offpeak"
    )
    assert totals == [(Decimal("4.485"), 0, Decimal("1.485"))]


def test_repeated_dst_hour_is_one_period_and_zero_usage_gives_mean_rate(spark):
    bst_start = at("2024-10-27 00:30")
    gmt_start = at("2024-10-27 01:30")
    price_book = make_price_book(
        spark, [make_agreement()], [rate(10, end=gmt_start), rate(30, start=gmt_start)]
    )
    lines_df = bill_lines(
        price_book.price_settled(
            make_df(
                spark, "meter_readings", [reading(bst_start, 0), reading(gmt_start, 0)]
            )
        )
    )
    assert collect_sorted(
        roll_up(lines_df, "hour"), "period", "percent_offpeak", "ppkwh"
    ) == [("2024-10-27 01:00:00", 0, 21)]


def test_totals_agree_across_all_grains(spark, awkward_tables):
    lines_df = billing.billing_half_hour(spark, awkward_tables).checkpoint()
    sum_exprs = ["sum(kwh_total)", "sum(kwh_peak + kwh_offpeak)", "sum(cost)"]
    expected = lines_df.selectExpr(*sum_exprs).first()
    assert expected[0] == expected[1]
    assert {
        roll_up(lines_df, grain).selectExpr(*sum_exprs).first() for grain in GRAINS
    } == {expected}


def test_each_exported_bill_file_is_sorted(spark, awkward_tables, tmp_path):
    exported_df = billing.export_itemised_bills(
        spark, awkward_tables, str(tmp_path / "bills")
    )
    files = [
        list(csv.DictReader(path.read_text().splitlines()))
        for path in tmp_path.glob("bills/*.csv")
    ]
    sort_keys_per_file = [
        [(int(line["account_id"]), int(line["line_no"])) for line in lines]
        for lines in files
    ]
    assert sort_keys_per_file == [sorted(keys) for keys in sort_keys_per_file]
    assert sum(map(len, sort_keys_per_file)) == exported_df.count() > 0


@pytest.mark.parametrize(
    ("report", "column"),
    [
        (reports.reduced_rates_report, "valid_to"),
        (reports.saving_session_report, "start_at"),
    ],
)
def test_reports_respect_newest_first(spark, small_tables, report, column):
    timestamps = [
        row[column]
        for row in report(spark, small_tables, "UTC", newest_first=True).collect()
    ]
    assert timestamps == sorted(timestamps, reverse=True)
