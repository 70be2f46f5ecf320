"""Tests that sketch-based approximations stay within their error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from tallywatt.operators.demand import estimate_active_supplies
from tallywatt.plans import readings
from tallywatt.plans.fragments_sql import READING_KEY, london_time_sql, utc_time_sql
from tallywatt.plans.readings_sql import SETTLED_HALF_HOURS, VALID_READINGS
from tests.support import query, collect_sorted


@pytest.fixture(params=["medium_tables", "awkward_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, values):
    assert list(estimates) == sorted(estimates)
    for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
        low_rank = bisect_left(values, estimate)
        high_rank = bisect_right(values, estimate)
        assert (
            low_rank < high_rank
            and low_rank <= (quantile + 0.01) * len(values)
            and high_rank >= (quantile - 0.01) * len(values)
        )


def test_consumption_quantiles(spark, tables):
    exact_sql = f"""
        SELECT fuel, strftime(clock, '%Y-%m'), hour(clock) * 2 + minute(clock) // 30, count(*),
               list(consumption ORDER BY consumption)
        FROM (SELECT *, {london_time_sql("interval_start")} AS clock FROM ({SETTLED_HALF_HOURS})) GROUP BY ALL ORDER BY ALL"""
    actual = collect_sorted(readings.approx_consumption_quantiles(spark, tables))
    for row, expected in zip(actual, query(tables, exact_sql), strict=True):
        assert row[:4] == expected[:4]
        assert_quantiles(row[4:], expected[4])


def test_settlement_lag(spark, tables):
    exact_sql = f"""
        SELECT fuel, feed, strftime({utc_time_sql("interval_start")}, '%Y-%m'), count(*), count(*) FILTER (lag > 777600),
               list(lag ORDER BY lag)
        FROM (SELECT {READING_KEY}, feed, floor(epoch(min(received_at))) - interval_end AS lag
              FROM ({VALID_READINGS}) GROUP BY {READING_KEY}, feed)
        GROUP BY ALL ORDER BY ALL"""
    for row, expected in zip(
        collect_sorted(readings.approx_settlement_lag(spark, tables)),
        query(tables, exact_sql),
        strict=True,
    ):
        assert row[:5] == expected[:5]
        assert_quantiles(row[5:], expected[5])


def test_active_supplies(spark, tables):
    exact_sql = f"""
        WITH active AS (
            SELECT DISTINCT fuel, feed, {utc_time_sql("interval_start")}::DATE AS day, (account_id, meter_point) AS supply
            FROM ({VALID_READINGS}))
        SELECT fuel, feed, d.day, count(DISTINCT supply) FILTER (a.day = d.day), count(DISTINCT supply)
        FROM (SELECT DISTINCT fuel, feed, day FROM active) d JOIN active a USING (fuel, feed)
        WHERE a.day BETWEEN d.day - 8 AND d.day GROUP BY ALL ORDER BY ALL"""
    actual = collect_sorted(readings.approx_active_supplies(spark, tables))
    for row, expected in zip(actual, query(tables, exact_sql), strict=True):
        assert row[:3] == expected[:3]
        assert row[3:] == pytest.approx(expected[3:], rel=0.05, abs=2)


def test_active_supplies_at_high_cardinality(spark):
    readings_df = spark.range(200_000).selectExpr(
        "id % 150000 AS account_id",
        "'gas' AS fuel",
        "'1' AS meter_point",
        "'M1' AS meter",
        "id div 100000 * 86400 AS interval_start",
        "interval_start + 1800 AS interval_end",
        "1 AS consumption",
    )
    first_day, second_day = collect_sorted(estimate_active_supplies(readings_df))
    assert (*first_day[3:], *second_day[3:]) == pytest.approx(
        (100_000, 100_000, 100_000, 150_000), rel=0.03
    )
