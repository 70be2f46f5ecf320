"""Impute missing half-hourly readings in a meter point's electricity history.

The baseline is the meter point's mean for that time of day. A single regression, fitted on the whole portfolio,
adjusts it using the residuals of the readings on either side.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    expr,
    lag,
    lead,
    lit,
    when,
)

from tallywatt.functions.clock import HALF_HOUR, half_hour_of_day
from tallywatt.models.features import (
    build_features_per_supply,
    fit_linear,
    from_log_kwh,
    to_log_kwh,
)
from tallywatt.schemas import METER_POINT_KEY

# Each time-of-day mean is smoothed towards the meter point's overall mean, weighted as this fraction of a reading.
_PRIOR_WEIGHT = 0.3

# Maps each feature name to its lag/lead offset in half hours.
_NEIGHBOUR_OFFSETS = {"pull_of_adjacent": 1, "pull_of_next_but_one": 2}


def estimate_missing_readings(
    readings: DataFrame, is_masked: Column | None = None
) -> DataFrame:
    """Return ``estimated_kwh`` for every missing half hour between a meter point's first and last reading.

    Readings matching ``is_masked`` are treated as missing, and their values are returned as ``actual_kwh`` for
    evaluation. A meter point has at most 48 cleaned readings a day, so window sizes are bounded by the date range.
    """
    is_masked = lit(False) if is_masked is None else is_masked
    features_df = build_features_per_supply(
        readings, lambda df: _build_features(_build_half_hour_grid(df, is_masked))
    )
    model = fit_linear(
        features_df.where("level IS NOT NULL"),
        list(_NEIGHBOUR_OFFSETS),
        expr("level - usual"),
    )
    estimate = from_log_kwh(col("usual") + model.column()).alias("estimated_kwh")
    return features_df.where("level IS NULL").select(
        *METER_POINT_KEY, "interval_start", "actual_kwh", estimate
    )


def evaluate_estimates(estimates: DataFrame) -> dict[str, float | None]:
    """Return the number of masked readings and the mean absolute error of their estimates in kWh."""
    metrics = [
        "count(actual_kwh) AS hidden_readings",
        "avg(abs(estimated_kwh - actual_kwh)) AS mean_absolute_error",
    ]
    return estimates.selectExpr(*metrics).first().asDict()


def _build_half_hour_grid(readings: DataFrame, is_masked: Column) -> DataFrame:
    """Fill gaps between readings with one row per half hour. ``level`` is null for missing and masked readings."""
    next_start = lead("interval_start").over(
        Window.partitionBy(*METER_POINT_KEY).orderBy("interval_start")
    )
    consumption = when(expr("half_hour_start = interval_start"), col("consumption"))
    return (
        readings.withColumn("until", coalesce(next_start - HALF_HOUR, "interval_start"))
        .selectExpr(
            "*",
            f"explode(sequence(interval_start, until, {HALF_HOUR})) AS half_hour_start",
        )
        .select(
            *METER_POINT_KEY,
            col("half_hour_start").alias("interval_start"),
            when(is_masked, consumption).alias("actual_kwh"),
            when(~is_masked, to_log_kwh(consumption)).alias("level"),
        )
    )


def _build_features(grid_df: DataFrame) -> DataFrame:
    """Add the time-of-day baseline and neighbour residuals. The mean is leave-one-out so training matches inference."""
    ordered_window = Window.partitionBy(*METER_POINT_KEY).orderBy("interval_start")
    meter_point_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    time_of_day_window = Window.partitionBy(
        *METER_POINT_KEY, half_hour_of_day("interval_start")
    )
    level = col("level")
    neighbours = {
        name: array(
            lag(level, offset).over(ordered_window),
            lead(level, offset).over(ordered_window),
        )
        for name, offset in _NEIGHBOUR_OFFSETS.items()
    }
    leave_one_out_sum = coalesce(
        F.sum(level).over(time_of_day_window), lit(0)
    ) - coalesce(level, lit(0))
    leave_one_out_count = count(level).over(
        time_of_day_window
    ) - level.isNotNull().cast("int")
    return (
        grid_df.withColumns(
            {"overall": avg(level).over(meter_point_window), **neighbours}
        )
        .where("overall IS NOT NULL")
        .withColumn(
            "usual",
            (leave_one_out_sum + col("overall") * _PRIOR_WEIGHT)
            / (leave_one_out_count + _PRIOR_WEIGHT),
        )
        .withColumns(
            {
                name: expr(f"nvl({name}[0] - usual, 0) + nvl({name}[1] - usual, 0)")
                for name in _NEIGHBOUR_OFFSETS
            }
        )
        .drop("overall")
    )
