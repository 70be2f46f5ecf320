"""Training data preparation and linear regression helpers shared by the models."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exp, expr, greatest, least, lit, log, size

from tallywatt.functions.clock import HALF_HOURS_PER_DAY, seconds_to_date
from tallywatt.operators.placement import repartition_by_keys
from tallywatt.operators.readings import (
    get_latest_settled,
    filter_by_fuel,
    filter_aligned_half_hours,
)
from tallywatt.schemas import ELECTRICITY, METER_POINT_KEY
from tallywatt.scratch import Scratch, stored

# More than this many kWh in a half hour indicates a meter fault.
MAX_PLAUSIBLE_KWH = 50

# Added before the log transform, so that an idle half hour doesn't become an outlier.
_STANDBY_KWH = 0.05


def clean_readings(delivered_readings: DataFrame) -> DataFrame:
    """Return the latest settled electricity readings that cover one aligned half hour and have a plausible value."""
    aligned_df = filter_aligned_half_hours(
        get_latest_settled(filter_by_fuel(delivered_readings, ELECTRICITY))
    )
    valid_df = aligned_df.where(col("consumption").between(0, MAX_PLAUSIBLE_KWH))
    return valid_df.select(*METER_POINT_KEY, "interval_start", "consumption")


def build_features_per_supply(
    readings: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Repartition the readings by meter point into bounded partitions, apply ``transform`` and materialize the result.

    Aggregations and windows within a meter point then need no further shuffle.
    """
    with Scratch(readings.sparkSession) as scratch:
        staged_df = scratch.table(readings)
        return stored(
            transform(
                repartition_by_keys(staged_df, METER_POINT_KEY, staged_df.count())
            )
        )


def get_complete_days(readings: DataFrame, day_start_seconds: int = 0) -> DataFrame:
    """Return each meter point's days that have all 48 readings, collected in time order into the array ``kwh``.

    Days start ``day_start_seconds`` after midnight UTC.
    """
    return (
        readings.groupBy(
            *METER_POINT_KEY,
            seconds_to_date(col("interval_start") - day_start_seconds).alias(
                "usage_date"
            )
        )
        .agg(
            expr(
                "sort_array(collect_list(struct(interval_start, consumption))).consumption AS kwh"
            ),
            F.sum("consumption").alias("day_kwh"),
        )
        .where(size("kwh") == HALF_HOURS_PER_DAY)
    )


def to_log_kwh(kwh: Column) -> Column:
    """Log-transform consumption so that rare spikes don't skew averages."""
    return log(kwh.cast("double") + _STANDBY_KWH)


def from_log_kwh(log_kwh: Column) -> Column:
    """Invert :func:`to_log_kwh`, clamping to the plausible range and rounding to meter resolution."""
    return F.round(
        least(greatest(exp(log_kwh) - _STANDBY_KWH, lit(0.0)), lit(MAX_PLAUSIBLE_KWH)),
        4,
    )


@dataclass(frozen=True)
class LinearScore:
    """The intercept and weights of a fitted linear model, applied as a native column expression."""

    intercept: float = 0.0
    weights: Mapping[str, float] = field(default_factory=dict)

    def column(self) -> Column:
        """Return a column expression that computes each row's score."""
        return sum(
            (col(name) * weight for name, weight in self.weights.items()),
            lit(self.intercept),
        )


def fit_linear(
    examples: DataFrame,
    features: Sequence[str],
    label: Column,
    estimator: Estimator | None = None,
) -> LinearScore:
    """Fit a linear model, using ridge regression by default. If ``examples`` is empty, every score is 0.

    The weights are rounded for reproducibility, because their last digits depend on task completion order.
    """
    if examples.isEmpty():
        return LinearScore()
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    train_df = assembler.transform(examples).select(
        "features", label.cast("double").alias("label")
    )
    model = (estimator or LinearRegression(solver="normal", regParam=1e-3)).fit(
        train_df
    )
    weights = {
        name: round(float(weight), 6)
        for name, weight in zip(features, model.coefficients, strict=True)
    }
    return LinearScore(round(model.intercept, 6), weights)
