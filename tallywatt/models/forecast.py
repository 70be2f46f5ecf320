"""Forecast a supply's half-hourly electricity consumption for one day from its recent complete days.

The baseline for each half hour is the supply's own mean for that time of day. A single linear regression,
fitted across the portfolio, adjusts the baseline using the median, the same day type (weekday or weekend),
the adjacent half hours and the latest day.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    desc,
    explode,
    expr,
    last,
    row_number,
    transform,
    when,
)

from tallywatt.functions.clock import DAY, HALF_HOUR, HALF_HOURS_PER_DAY, is_weekend
from tallywatt.models.features import (
    get_complete_days,
    build_features_per_supply,
    fit_linear,
    from_log_kwh,
    to_log_kwh,
)
from tallywatt.schemas import METER_POINT_KEY

# The lookback window is at most HISTORY complete days. Backtesting requires at least LEAST_TESTED_HISTORY.
HISTORY = 14
LEAST_TESTED_HISTORY = 7

_FEATURES = (
    "to_median",
    "to_same_kind",
    "to_neighbours",
    "to_latest",
    "latest_day_shift",
)


def forecast_next_day(clean_readings: DataFrame) -> DataFrame:
    """Return half-hourly ``predicted_kwh`` for the day after each supply's last complete day. One day of history is enough."""
    return _fit_and_predict(clean_readings, _append_next_day, least_history=1).drop(
        "actual_kwh", "naive_kwh"
    )


def backtest_forecast(clean_readings: DataFrame) -> DataFrame:
    """Hold out each supply's last complete day and return its forecast alongside ``actual_kwh``.

    ``naive_kwh`` is the naive baseline: the same half hour of the previous complete day.
    """
    return _fit_and_predict(clean_readings, _add_days_back, LEAST_TESTED_HISTORY)


def evaluate_forecast(backtest: DataFrame) -> dict[str, float | None]:
    """Return the mean absolute errors of the forecast and the naive baseline, in kWh."""
    errors = backtest.selectExpr(
        "avg(abs(predicted_kwh - actual_kwh)) AS mean_absolute_error",
        "avg(double(abs(naive_kwh - actual_kwh))) AS naive_mean_absolute_error",
    )
    return errors.first().asDict()


def _add_days_back(days: DataFrame) -> DataFrame:
    days_back = (
        row_number().over(
            Window.partitionBy(*METER_POINT_KEY).orderBy(desc("usage_date"))
        )
        - 1
    )
    return days.select(
        *METER_POINT_KEY, "usage_date", "kwh", days_back.alias("days_back")
    )


def _append_next_day(days: DataFrame) -> DataFrame:
    """Append a placeholder day after each supply's last and count ``days_back`` from it, with no extra shuffle."""
    day_offset = explode(expr("IF(days_back = 0, array(0, 1), array(0))"))
    return (
        _add_days_back(days)
        .withColumn("ahead", day_offset)
        .selectExpr(
            *METER_POINT_KEY,
            "usage_date + ahead AS usage_date",
            "IF(ahead = 0, kwh, transform(kwh, value -> NULL)) AS kwh",
            "days_back + 1 - ahead AS days_back",
        )
    )


def _fit_and_predict(
    clean_readings: DataFrame,
    index_days: Callable[[DataFrame], DataFrame],
    least_history: int,
) -> DataFrame:
    """Train on the earlier days that have at least one day of history, then predict those where ``days_back`` is 0."""
    examples = build_features_per_supply(
        clean_readings,
        lambda readings: _build_features(
            _explode_half_hours(index_days(get_complete_days(readings)))
        ).where("history > 0"),
    )
    model = fit_linear(
        examples.where("days_back > 0"),
        _FEATURES,
        to_log_kwh(col("actual_kwh")) - col("usual"),
    )
    return examples.where(f"days_back = 0 AND history >= {least_history}").select(
        *METER_POINT_KEY,
        "interval_start",
        "actual_kwh",
        "naive_kwh",
        from_log_kwh(col("usual") + model.column()).alias("predicted_kwh"),
    )


def _explode_half_hours(days: DataFrame) -> DataFrame:
    """Return one row per half hour with its log kWh (``level``), its neighbours' mean (``around``) and the daily mean."""
    slots = HALF_HOURS_PER_DAY
    return (
        days.withColumn("levels", transform("kwh", to_log_kwh))
        .selectExpr(
            "*",
            f"aggregate(levels, 0D, (total, level) -> total + level) / {slots} AS day_level",
        )
        .selectExpr("*", "posexplode(levels) AS (half_hour, level)")
        .selectExpr(
            "* EXCEPT (kwh, levels)",
            f"unix_date(usage_date) * {DAY}L + half_hour * {HALF_HOUR} AS interval_start",
            "kwh[half_hour] AS actual_kwh",
            f"(levels[pmod(half_hour - 1, {slots})] + levels[pmod(half_hour + 1, {slots})]) / 2 AS around",
        )
    )


def _build_features(half_hours: DataFrame) -> DataFrame:
    """Compute the features over a trailing window that excludes the current day, to avoid target leakage."""
    history_window = (
        Window.partitionBy(*METER_POINT_KEY, "half_hour")
        .orderBy("usage_date")
        .rowsBetween(-HISTORY, -1)
    )
    weekend = is_weekend("usage_date")
    level = col("level")
    aggregates = {
        "levels": collect_list(level),
        "usual": avg(level),
        "at_weekends": avg(when(weekend, level)),
        "on_weekdays": avg(when(~weekend, level)),
        "usually_around": avg("around"),
        "naive_kwh": last("actual_kwh"),
        "latest": last(level),
        "latest_day": last("day_level"),
        "usual_day": avg("day_level"),
    }
    return (
        half_hours.withColumns(
            {
                name: aggregate.over(history_window)
                for name, aggregate in aggregates.items()
            }
        )
        .withColumn(
            "same_kind", when(weekend, col("at_weekends")).otherwise(col("on_weekdays"))
        )
        .selectExpr(
            *METER_POINT_KEY,
            "days_back",
            "interval_start",
            "actual_kwh",
            "naive_kwh",
            "usual",
            "size(levels) AS history",
            "get(sort_array(levels), int(size(levels) / 2)) - usual AS to_median",
            "nvl(same_kind - usual, 0) AS to_same_kind",
            "usually_around - usual AS to_neighbours",
            "latest - usual AS to_latest",
            "latest_day - usual_day AS latest_day_shift",
        )
    )
