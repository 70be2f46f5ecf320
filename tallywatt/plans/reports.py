"""Report queries with human-readable timestamps, and the SQL views that expose all reports."""

from pyspark.sql import DataFrame, SparkSession

from tallywatt.functions.clock import BILLING_ZONE
from tallywatt.jobs.gap_fill import add_provisional
from tallywatt.jobs.usage import rebuild_usage
from tallywatt.jobs.views import publish_views, summarise_views
from tallywatt.operators import reports
from tallywatt.plans.inputs import (
    AS_OF,
    load_price_book,
    read,
    load_reconciled_usage,
    create_seeded_store,
)
from tallywatt.session import checkpoint_to_shared_dir
from tallywatt.sources.store import PRICE, REDUCED_RATES, SAVING_SESSION, TARIFF


def usage_report(
    spark: SparkSession, data_dir: str, zone: str = BILLING_ZONE, now: int = AS_OF
) -> DataFrame:
    """Build a report of all usage across both fuels and both feeds."""
    return reports.build_usage_report(load_reconciled_usage(spark, data_dir, now), zone)


def price_report(
    spark: SparkSession, data_dir: str, zone: str = BILLING_ZONE
) -> DataFrame:
    """Build a report of all unit rates."""
    return reports.build_price_report(read(spark, data_dir, "unit_rates"), zone)


def reduced_rates_report(
    spark: SparkSession,
    data_dir: str,
    zone: str = BILLING_ZONE,
    newest_first: bool = False,
) -> DataFrame:
    """Build a report of all promotional rate overrides."""
    return reports.build_reduced_rates_report(
        read(spark, data_dir, "reduced_rates"), zone, newest_first
    )


def tariff_report(
    spark: SparkSession, data_dir: str, zone: str = BILLING_ZONE
) -> DataFrame:
    """Build a report of each account's tariff agreements."""
    return reports.build_tariff_report(read(spark, data_dir, "agreements"), zone)


def saving_session_report(
    spark: SparkSession,
    data_dir: str,
    zone: str = BILLING_ZONE,
    newest_first: bool = False,
) -> DataFrame:
    """Build a report of all saving sessions and the value of their points."""
    return reports.build_saving_session_report(
        read(spark, data_dir, "saving_sessions"), zone, newest_first
    )


def publish_report_views(
    spark: SparkSession, data_dir: str, zone: str = BILLING_ZONE, now: int = AS_OF
) -> DataFrame:
    """Publish the eleven report views over settled usage, add provisional usage, then query and summarise each view."""
    raw_readings = read(spark, data_dir, "meter_readings")
    price_book = load_price_book(spark, data_dir)
    store = create_seeded_store(
        spark, data_dir, TARIFF, PRICE, REDUCED_RATES, SAVING_SESSION
    )
    rebuild_usage(store, raw_readings, price_book)
    view_names = publish_views(store, zone)
    add_provisional(store, raw_readings, price_book, now)
    return checkpoint_to_shared_dir(summarise_views(spark, view_names))
