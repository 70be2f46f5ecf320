"""Machine learning queries. Models evaluated on held-out data log their metrics and save them to ``store_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, unix_date

from tallywatt.functions.clock import HALF_HOUR
from tallywatt.models import (
    charging,
    estimation,
    forecast,
    load_shapes,
    projection,
    thresholds,
)
from tallywatt.models.features import clean_readings
from tallywatt.models.records import LOAD_SHAPE_CENTRES, record_model_metrics
from tallywatt.plans.inputs import (
    AS_OF,
    read,
    load_reconciled_usage,
    load_settled_usage,
    open_store,
)

# Holdout strides. Neither divides a day or a week evenly, so the test sets cover every time of day and weekday.
HIDE_EVERY_NTH_HALF_HOUR = 23
HOLD_OUT_EVERY_NTH_NIGHT = 4


def fit_offpeak_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a threshold that separates off-peak rates from peak rates for each account and tariff."""
    return thresholds.fit_offpeak_thresholds(load_settled_usage(spark, data_dir))


def cluster_load_shapes(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Assign each complete day of electricity usage to one of five load shape clusters and save the centroids."""
    clusters = load_shapes.cluster_load_shapes(_load_clean_readings(spark, data_dir))
    open_store(spark, store_dir)[LOAD_SHAPE_CENTRES].replace(clusters.centres)
    return clusters.days


def forecast_consumption(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Backtest the forecast on each supply's latest complete day against actual usage and a naive baseline."""
    backtest = forecast.backtest_forecast(_load_clean_readings(spark, data_dir))
    record_model_metrics(
        open_store(spark, store_dir), "forecast", forecast.evaluate_forecast(backtest)
    )
    return backtest


def forecast_next_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast consumption for the day after each supply's latest complete day."""
    return forecast.forecast_next_day(_load_clean_readings(spark, data_dir))


def estimate_missing_readings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Impute each supply's missing half-hourly readings, along with a held-out sample for evaluation."""
    is_holdout = col("interval_start") % (HIDE_EVERY_NTH_HALF_HOUR * HALF_HOUR) == 0
    estimates = estimation.estimate_missing_readings(
        _load_clean_readings(spark, data_dir), is_holdout
    )
    record_model_metrics(
        open_store(spark, store_dir),
        "estimation",
        estimation.evaluate_estimates(estimates),
    )
    return estimates


def detect_charging_nights(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Score each complete night of readings for the likelihood of EV charging."""
    is_holdout = unix_date("night_date") % HOLD_OUT_EVERY_NTH_NIGHT == 0
    predictions = charging.detect_charging_nights(
        _load_clean_readings(spark, data_dir),
        read(spark, data_dir, "dispatches"),
        is_holdout,
    )
    record_model_metrics(
        open_store(spark, store_dir),
        "charging",
        charging.evaluate_detection(predictions),
    )
    return predictions


def project_month_end_bill(
    spark: SparkSession, data_dir: str, now: int = AS_OF
) -> DataFrame:
    """Project each account's electricity bill to the end of the current month, with a prediction interval."""
    return projection.project_month_end(
        load_reconciled_usage(spark, data_dir, now), now
    )


def _load_clean_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_readings(read(spark, data_dir, "meter_readings"))
