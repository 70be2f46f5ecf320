"""Validation, audit and demand queries that need only the raw readings and samples."""

from pyspark.sql import DataFrame, SparkSession

from tallywatt.functions.clock import BILLING_ZONE
from tallywatt.functions.periods import Period
from tallywatt.operators import audits, demand, gas, readings, saving_sessions, skew
from tallywatt.plans.inputs import read, load_settled_readings, open_store
from tallywatt.sources.store import REJECTED_READINGS

DEFAULT_PERIODS = tuple(map(Period, ("PT15M", "PT1H", "P1D", "P1W", "P1M")))


def latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest valid version of each reading in each feed."""
    return readings.get_latest_readings(read(spark, data_dir, "meter_readings"))


def hot_accounts(
    spark: SparkSession, data_dir: str, num_partitions: int = 200
) -> DataFrame:
    """Find skewed accounts with more than ``1 / num_partitions`` of all raw readings, and the salt count each needs."""
    return skew.find_hot_keys(
        read(spark, data_dir, "meter_readings"), ["account_id"], num_partitions
    )


def rejected_readings(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Quarantine the readings that fail validation and return them with the rejection reason."""
    quarantine = open_store(spark, store_dir)[REJECTED_READINGS]
    quarantine.upsert(
        readings.rejected_readings(read(spark, data_dir, "meter_readings"))
    )
    return quarantine.read().drop("received_at")


def resample_half_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the fast feed's high-frequency samples into half-hourly readings."""
    return readings.resample(
        readings.deduplicate_samples(read(spark, data_dir, "energy_samples"))
    ).drop("period")


def usage_by_period(
    spark: SparkSession,
    data_dir: str,
    period: Period | None = None,
    zone: str = BILLING_ZONE,
) -> DataFrame:
    """Aggregate the samples by ``period``, or by each of ``DEFAULT_PERIODS`` (15 minutes to a month) if omitted."""
    samples = readings.deduplicate_samples(
        read(spark, data_dir, "energy_samples"), placed=True
    )
    return readings.resample(samples, [period] if period else DEFAULT_PERIODS, zone)


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the gaps in each supply's settled history, and how much of each the fast feed could fill."""
    return audits.find_reading_gaps(read(spark, data_dir, "meter_readings"))


def provisional_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the error of each supply's provisional readings against the readings that settled later."""
    return audits.compute_provisional_accuracy(read(spark, data_dir, "meter_readings"))


def gas_unit_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer whether each gas meter's settled readings are in cubic metres or kWh."""
    return gas.audit_gas_units(read(spark, data_dir, "meter_readings"))


def meter_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals reported by more than one meter on the same supply."""
    return audits.find_meter_conflicts(read(spark, data_dir, "meter_readings"))


def unusual_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the days on which a supply's consumption was far above or below its recent baseline."""
    return audits.find_anomalous_days(load_settled_readings(spark, data_dir))


def approx_settlement_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the arrival latency of readings per fuel, feed and month."""
    return audits.compute_settlement_lag(read(spark, data_dir, "meter_readings"))


def portfolio_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total portfolio demand per fuel and half hour."""
    return demand.compute_portfolio_demand(load_settled_readings(spark, data_dir))


def load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's typical consumption per half hour of the day, for weekdays and weekends."""
    return demand.compute_load_profile(load_settled_readings(spark, data_dir))


def approx_consumption_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate consumption quantiles per month and half hour of the day, for benchmarking households."""
    return demand.compute_consumption_quantiles(load_settled_readings(spark, data_dir))


def approx_active_supplies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct supplies in each feed, per day and over a trailing nine-day window."""
    return demand.estimate_active_supplies(read(spark, data_dir, "meter_readings"))


def saving_session_reduction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the points credited for each saving session with the points expected from the metered reduction."""
    sessions = read(spark, data_dir, "saving_sessions")
    return saving_sessions.compute_saving_session_reduction(
        sessions, read(spark, data_dir, "meter_readings")
    )
