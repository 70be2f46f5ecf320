"""Test the models against a brute-force fit, on held-out data and with insufficient data."""

import random
from collections import Counter
from decimal import ROUND_HALF_UP, Decimal
from statistics import mean
from unittest import mock

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, unix_date, when

from tallywatt.functions.clock import DAY
from tallywatt.models import charging, estimation, forecast
from tallywatt.models.features import clean_readings, get_complete_days
from tallywatt.models.load_shapes import cluster_load_shapes
from tallywatt.models.projection import project_month_end
from tallywatt.models.records import MODEL_QUALITY, record_model_metrics
from tallywatt.plans import models
from tallywatt.plans.inputs import read
from tallywatt.plans.pricing_sql import PRICE_SETTLED_READINGS
from tallywatt.plans.readings_sql import SETTLED_HALF_HOURS
from tests.support import (
    make_agreement,
    assert_matches_sql,
    at,
    make_price_book,
    make_df,
    query,
    rate,
    reading,
    collect_sorted,
)

CLEAN_READINGS_SQL = (
    f"({SETTLED_HALF_HOURS} AND fuel = 'electricity' AND consumption BETWEEN 0 AND 50)"
)
FIRST_DAY = at("2025-01-01")


@pytest.fixture(scope="module")
def clean(spark, medium_tables):
    return clean_readings(read(spark, medium_tables, "meter_readings")).checkpoint()


def make_constant_readings(spark, days):
    return clean_readings(
        make_df(
            spark,
            "meter_readings",
            [reading(FIRST_DAY + 1800 * n) for n in range(48 * days)],
        )
    )


def reference_threshold(rates):
    def round_rate(value):
        return value.quantize(Decimal("0.0001"), ROUND_HALF_UP)

    threshold = round_rate(mean(rates))
    while True:
        offpeak = [value for value in rates if value <= threshold]
        peak = [value for value in rates if value > threshold]
        if (
            not offpeak
            or not peak
            or round_rate((mean(offpeak) + mean(peak)) / 2) == threshold
        ):
            return len(rates), threshold, len(offpeak)
        threshold = round_rate((mean(offpeak) + mean(peak)) / 2)


@pytest.mark.parametrize("tables", ["medium_tables", "awkward_tables"])
def test_offpeak_thresholds_match_reference_fit(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    rates_sql = f"""SELECT account_id, tariff, list(rate_inc_vat) FROM ({PRICE_SETTLED_READINGS})
                 WHERE fuel = 'electricity' GROUP BY ALL ORDER BY ALL"""
    expected = [
        (account, tariff, *reference_threshold(rates))
        for account, tariff, rates in query(data_dir, rates_sql)
    ]
    assert collect_sorted(models.fit_offpeak_threshold(spark, data_dir)) == expected


def test_load_shape_clusters_are_compact_converged_and_deterministic(
    spark, medium_tables, clean
):
    days = collect_sorted(models.cluster_load_shapes(spark, medium_tables))
    profiles = np.array(
        [
            row[3]
            for row in collect_sorted(get_complete_days(clean).where("day_kwh > 0"))
        ],
        dtype=float,
    )
    shapes = profiles / profiles.sum(axis=1, keepdims=True)
    labels = np.array([day[4] for day in days])
    centroids = np.array(
        [shapes[labels == cluster].mean(axis=0) for cluster in range(5)]
    )
    sq_distances = ((shapes[:, None] - centroids) ** 2).sum(axis=2)
    assigned_sq_distances = sq_distances[np.arange(len(days)), labels]

    assert [day[5] for day in days] == pytest.approx(assigned_sq_distances)
    assert (sq_distances.argmin(axis=1) == labels).mean() >= 0.98
    assert (
        assigned_sq_distances.sum() <= 0.8 * ((shapes - shapes.mean(axis=0)) ** 2).sum()
    )
    refit = cluster_load_shapes(clean.repartition(7))
    assert [day[:5] for day in collect_sorted(refit.days)] == [day[:5] for day in days]
    assert np.array([row[2] for row in collect_sorted(refit.centres)]) == pytest.approx(
        centroids
    )


def test_forecast_beats_naive_baseline_without_data_leakage(
    spark, medium_tables, clean
):
    backtest_df = models.forecast_consumption(spark, medium_tables)
    expected_sql = f"""
        WITH complete AS (
            FROM {CLEAN_READINGS_SQL} QUALIFY count(*) OVER (PARTITION BY account_id, meter_point, interval_start // 86400) = 48)
        SELECT account_id, meter_point, interval_start, consumption AS actual_kwh,
               lag(consumption) OVER days AS naive_kwh
        FROM complete
        WINDOW days AS (PARTITION BY account_id, meter_point, interval_start % 86400 ORDER BY interval_start)
        QUALIFY row_number() OVER days >= 8 AND lead(interval_start) OVER days IS NULL"""
    assert assert_matches_sql(
        backtest_df.drop("predicted_kwh"), expected_sql, medium_tables
    )
    metrics = forecast.evaluate_forecast(backtest_df)
    assert metrics["mean_absolute_error"] < 0.9 * metrics["naive_mean_absolute_error"]

    test_days_df = backtest_df.groupBy("account_id", "meter_point").agg(
        F.min("interval_start").alias("test_day")
    )
    perturbed_df = clean.join(
        test_days_df, ["account_id", "meter_point"], "left"
    ).withColumn("consumption", expr("IF(interval_start >= test_day, 49, consumption)"))
    compared_columns = ("account_id", "meter_point", "interval_start", "predicted_kwh")
    assert collect_sorted(
        forecast.backtest_forecast(perturbed_df), *compared_columns
    ) == collect_sorted(backtest_df, *compared_columns)


def test_estimates_beat_supply_mean_baseline_without_data_leakage(
    spark, medium_tables, clean
):
    estimates_df = models.estimate_missing_readings(spark, medium_tables)
    expected_sql = f"""
        WITH marked AS (SELECT *, interval_start // 1800 % 23 = 0 AS hidden FROM {CLEAN_READINGS_SQL}), calendar AS (
            SELECT account_id, meter_point,
                   unnest(generate_series(min(m.interval_start), max(m.interval_start), 1800)) AS interval_start
            FROM marked m GROUP BY 1, 2 HAVING NOT bool_and(hidden))
        SELECT account_id, meter_point, interval_start, consumption AS actual_kwh
        FROM calendar LEFT JOIN marked USING (account_id, meter_point, interval_start) WHERE hidden IS NOT FALSE"""
    assert assert_matches_sql(
        estimates_df.drop("estimated_kwh"), expected_sql, medium_tables
    )
    baseline_mae_sql = f"""
        SELECT avg(abs(consumption - usual)) FROM (
            SELECT *, avg(consumption) FILTER (interval_start % 41400 > 0)
                          OVER (PARTITION BY account_id, meter_point) AS usual
            FROM {CLEAN_READINGS_SQL})
        WHERE interval_start % 41400 = 0"""
    mae = estimation.evaluate_estimates(estimates_df)["mean_absolute_error"]
    assert mae < 0.6 * query(medium_tables, baseline_mae_sql)[0][0]
    assert estimates_df.where(
        "NOT nvl(estimated_kwh BETWEEN 0 AND 50, false)"
    ).isEmpty()

    is_held_out = col("interval_start") % 41400 == 0
    perturbed_df = clean.withColumn(
        "consumption", when(is_held_out, 49).otherwise(col("consumption"))
    )
    refit_df = estimation.estimate_missing_readings(perturbed_df, is_held_out)
    assert collect_sorted(refit_df.drop("actual_kwh")) == collect_sorted(
        estimates_df.drop("actual_kwh")
    )


def test_detects_charging_nights_without_label_leakage(spark, medium_tables, clean):
    nights_df = models.detect_charging_nights(spark, medium_tables)
    expected_sql = f"""
        SELECT account_id, meter_point, DATE '1970-01-01' + night::INT AS night_date,
               EXISTS (FROM dispatches d WHERE d.account_id = n.account_id AND d.meter_point = n.meter_point
                       AND start_at < end_at AND (start_at - 43200) // 86400 = night) AS dispatched,
               night % 4 = 0 AS held_out
        FROM (SELECT account_id, meter_point, (interval_start - 43200) // 86400 AS night
              FROM {CLEAN_READINGS_SQL} GROUP BY ALL HAVING count(*) = 48) n"""
    assert assert_matches_sql(nights_df.drop("score"), expected_sql, medium_tables)
    metrics = charging.evaluate_detection(nights_df)
    assert metrics["dispatched"] >= 20 and metrics["area_under_roc"] >= 0.95

    is_held_out = unix_date("night_date") % 4 == 0
    train_dispatches_df = read(spark, medium_tables, "dispatches").where(
        "(start_at - 43200) div 86400 % 4 <> 0"
    )
    refit_df = charging.detect_charging_nights(clean, train_dispatches_df, is_held_out)
    assert collect_sorted(refit_df.drop("dispatched")) == collect_sorted(
        nights_df.drop("dispatched")
    )


@pytest.mark.parametrize("days", [0, 8])
def test_models_handle_empty_and_constant_input(spark, days):
    readings_df = make_constant_readings(spark, days)
    expected_forecast = [
        (1, "007", FIRST_DAY + days * DAY + 1800 * n, 1.0)
        for n in range(48 if days else 0)
    ]
    is_held_out = col("interval_start") == FIRST_DAY + DAY

    assert collect_sorted(forecast.forecast_next_day(readings_df)) == expected_forecast
    assert collect_sorted(
        estimation.estimate_missing_readings(readings_df, is_held_out), "estimated_kwh"
    ) == [(1.0,)] * bool(days)
    assert [
        row[5] for row in collect_sorted(cluster_load_shapes(readings_df).days)
    ] == pytest.approx([0] * days)
    nights_df = charging.detect_charging_nights(
        readings_df, make_df(spark, "dispatches", []), lit(False)
    )
    assert [score < 0.5 for (score,) in collect_sorted(nights_df, "score")] == [
        True
    ] * max(days - 1, 0)


def test_next_day_forecast_tracks_random_walk_and_handles_short_histories(spark):
    rng = random.Random(4)
    rows = []
    latest_kwh = {}
    mean_kwh = {}
    for account, days in enumerate([1, 2] + [30] * 8):
        levels = (
            np.exp(np.cumsum([rng.gauss(0, 0.2) for _ in range(days)]))
            .round(3)
            .tolist()
        )
        rows += [
            reading(FIRST_DAY + 1800 * n, levels[n // 48], account_id=account)
            for n in range(48 * days)
        ]
        latest_kwh[account], mean_kwh[account] = levels[-1], mean(
            levels[-forecast.HISTORY :]
        )

    with mock.patch.object(
        forecast, "fit_linear", wraps=forecast.fit_linear
    ) as fit_spy:
        predictions = forecast.forecast_next_day(
            clean_readings(make_df(spark, "meter_readings", rows))
        ).collect()

    assert fit_spy.call_args.args[0].count() == len(rows) - 48 * len(latest_kwh)
    assert Counter(row.account_id for row in predictions) == dict.fromkeys(
        latest_kwh, 48
    )
    # The best predictor of a random walk is its last value, which is far from the regression's baseline (the mean).
    mae = mean(
        abs(row.predicted_kwh - latest_kwh[row.account_id]) for row in predictions
    )
    assert mae < 0.35 * mean(
        abs(mean_kwh[account] - latest_kwh[account]) for account in latest_kwh
    )


def test_projection_covers_every_account_and_reports_its_basis(spark):
    price_book = make_price_book(
        spark, [make_agreement(account_id=account) for account in (1, 2, 4)], [rate(20)]
    )
    usage_by_account = {1: (0, 10), 2: (-60, 5), 3: (0, 20), 4: (0, 9000)}
    rows = [
        reading(FIRST_DAY + day * DAY, kwh, length=DAY, account_id=account)
        for account, (day, kwh) in usage_by_account.items()
    ]
    usage_df = price_book.price_provisional(
        make_df(spark, "meter_readings", rows), FIRST_DAY
    )

    projections_df = project_month_end(usage_df, now=FIRST_DAY + 10 * DAY)

    assert collect_sorted(
        projections_df, "account_id", "basis", "cost_to_date", "projected_cost"
    ) == [
        (1, "recent_days", Decimal("2.1"), 31 * Decimal("2.1")),
        (2, "earlier_days", 0, 31 * Decimal("1.05")),
        (3, "mean_price", 0, 31 * Decimal("4.2")),
        (4, "nothing", 1890, 1890),
    ]
    assert collect_sorted(projections_df.where("account_id IN (2, 3)"), "low_cost") == [
        (0,),
        (0,),
    ]


def test_most_final_bills_fall_within_the_prediction_interval(spark):
    rng, accounts = random.Random(11), range(200)
    daily_readings = [
        reading(
            FIRST_DAY + day * DAY,
            round((5 + account % 20) * rng.uniform(0.5, 1.5), 3),
            length=DAY,
        )
        | {"account_id": account}
        for account in accounts
        for day in range(-(account % 30), 31)
    ]
    price_book = make_price_book(
        spark, [make_agreement(account_id=account) for account in accounts], [rate(20)]
    )
    usage_df = price_book.price_settled(
        make_df(spark, "meter_readings", daily_readings)
    ).checkpoint()
    month_usage_df = usage_df.where(col("interval_start") >= FIRST_DAY)
    actual_costs = dict(
        collect_sorted(
            month_usage_df.groupBy("account_id").agg(
                F.sum("reduced_price_inc_vat") / 100
            )
        )
    )

    incomplete_usage_df = usage_df.where(col("interval_start") != FIRST_DAY + 3 * DAY)
    projections = project_month_end(
        incomplete_usage_df, now=FIRST_DAY + 10 * DAY
    ).collect()

    assert {row.period for row in projections} == {"2025-01"}
    assert all(
        row.cost_to_date <= row.low_cost < row.projected_cost < row.high_cost
        for row in projections
    )
    assert mean(
        float(row.projected_cost / actual_costs[row.account_id]) for row in projections
    ) == pytest.approx(1, abs=0.02)
    assert (
        0.8
        <= mean(
            row.low_cost <= actual_costs[row.account_id] <= row.high_cost
            for row in projections
        )
        <= 0.98
    )


def test_projections_have_valid_bounds_on_edge_case_readings(spark, awkward_tables):
    projections = models.project_month_end_bill(spark, awkward_tables).collect()
    assert projections and all(
        row.low_cost <= row.projected_cost <= row.high_cost for row in projections
    )


def test_record_model_metrics_upserts_by_model_and_metric(store):
    record_model_metrics(store, "first", {"error": 0.5, "rows": 3})
    record_model_metrics(store, "first", {"error": None})
    assert collect_sorted(store[MODEL_QUALITY].read()) == [
        ("first", "error", None),
        ("first", "rows", 3),
    ]
