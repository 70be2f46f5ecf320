"""Queries on tariff agreements."""

from pyspark.sql import DataFrame, SparkSession

from tallywatt.operators import tariffs
from tallywatt.plans.inputs import AS_OF, read

# The default start of the billing period, 2024-10-01 00:00 UTC.
BILLING_START = 1727740800


def current_tariff(spark: SparkSession, data_dir: str, now: int = AS_OF) -> DataFrame:
    """Return the tariff active at ``now`` for each account and fuel."""
    return tariffs.current_tariff(read(spark, data_dir, "agreements"), now)


def supply_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's supply start time, which is where a full backfill begins."""
    return tariffs.supply_start(read(spark, data_dir, "agreements"))


def tariff_rate_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rate series required by the portfolio's agreements."""
    return tariffs.get_tariff_rate_series(read(spark, data_dir, "agreements"))


def agreement_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a non-overlapping history of the active tariff for each account and fuel."""
    return tariffs.build_agreement_timeline(read(spark, data_dir, "agreements"))


def tariff_switches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise switches between products by month."""
    return tariffs.summarise_tariff_switches(agreement_timeline(spark, data_dir))


def rate_coverage_gaps(
    spark: SparkSession, data_dir: str, since: int = BILLING_START, now: int = AS_OF
) -> DataFrame:
    """Find the periods in which an account's tariff has no stored rate."""
    unit_rates_df = read(spark, data_dir, "unit_rates")
    return tariffs.find_rate_coverage_gaps(
        agreement_timeline(spark, data_dir), unit_rates_df, since, now
    )


def rates_to_fetch(
    spark: SparkSession, data_dir: str, since: int = BILLING_START, now: int = AS_OF
) -> DataFrame:
    """Return the missing periods of each rate series that at least one account needs."""
    return tariffs.get_rates_to_fetch(rate_coverage_gaps(spark, data_dir, since, now))
