"""Queries for electricity bills at each time grain and the statements derived from them."""

from pyspark.sql import DataFrame, SparkSession

from tallywatt.functions.clock import BILLING_ZONE
from tallywatt.jobs.archived import compute_archived_bills
from tallywatt.operators import billing, gas, statements
from tallywatt.plans.inputs import (
    During,
    load_price_book,
    read,
    create_scratch_archive,
    load_settled_readings,
    load_settled_usage,
)
from tallywatt.session import new_scratch_path
from tallywatt.sources.exports import export

# The default billing run to restate, 2025-04-01 00:00 UTC.
LAST_BILLING_RUN = 1743465600


def billing_half_hour(
    spark: SparkSession,
    data_dir: str,
    zone: str = BILLING_ZONE,
    newest_first: bool = False,
    during: During = None,
) -> DataFrame:
    """Return one bill line per settled electricity reading, with kWh, peak and off-peak split, cost and rate."""
    return billing.bill_lines(
        load_settled_usage(spark, data_dir, during=during), zone, newest_first
    )


def billing_hour(
    spark: SparkSession,
    data_dir: str,
    zone: str = BILLING_ZONE,
    newest_first: bool = False,
    during: During = None,
) -> DataFrame:
    """Aggregate bills by account and hour. The repeated hour at the end of DST counts as a single period."""
    return billing.roll_up(
        billing_half_hour(spark, data_dir, zone, during=during),
        "hour",
        zone,
        newest_first,
    )


def billing_day(
    spark: SparkSession,
    data_dir: str,
    zone: str = BILLING_ZONE,
    newest_first: bool = False,
    during: During = None,
) -> DataFrame:
    """Aggregate bills by account and day, with kWh, off-peak share, cost, average rate and tariffs held."""
    return billing.roll_up(
        billing_half_hour(spark, data_dir, zone, during=during),
        "day",
        zone,
        newest_first,
    )


def billing_week(
    spark: SparkSession,
    data_dir: str,
    zone: str = BILLING_ZONE,
    newest_first: bool = False,
    during: During = None,
) -> DataFrame:
    """Aggregate bills by account and ISO week, with the first and last dates that have bill lines."""
    return billing.roll_up(
        billing_half_hour(spark, data_dir, zone, during=during),
        "week",
        zone,
        newest_first,
    )


def billing_month(
    spark: SparkSession,
    data_dir: str,
    zone: str = BILLING_ZONE,
    newest_first: bool = False,
    during: During = None,
) -> DataFrame:
    """Aggregate bills by account and month."""
    return billing.roll_up(
        billing_half_hour(spark, data_dir, zone, during=during),
        "month",
        zone,
        newest_first,
    )


def billing_year(
    spark: SparkSession,
    data_dir: str,
    zone: str = BILLING_ZONE,
    newest_first: bool = False,
    during: During = None,
) -> DataFrame:
    """Aggregate bills by account and calendar year."""
    return billing.roll_up(
        billing_half_hour(spark, data_dir, zone, during=during),
        "year",
        zone,
        newest_first,
    )


def archived_daily_bills(
    spark: SparkSession, data_dir: str, zone: str = BILLING_ZONE, during: During = None
) -> DataFrame:
    """Write the delivered readings to a bucketed archive and compute each account's daily bills from it."""
    return compute_archived_bills(
        create_scratch_archive(spark, data_dir),
        load_price_book(spark, data_dir),
        "day",
        zone,
        during,
    )


def gas_bill_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's monthly gas bill, converting to kWh for meters that settle in cubic metres."""
    raw_readings = read(spark, data_dir, "meter_readings")
    price_book = load_price_book(spark, data_dir, promotions=False)
    return gas.compute_monthly_gas_bills(
        raw_readings, price_book, read(spark, data_dir, "calorific_values")
    )


def costliest_half_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most expensive bill lines per account and month."""
    return billing.get_top_cost_lines(billing_half_hour(spark, data_dir))


def running_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's month-to-date spend and rolling totals for the last and previous seven days."""
    return billing.compute_running_spend(billing_half_hour(spark, data_dir))


def export_itemised_bills(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export every account's numbered bill lines as CSV files, each sorted by account and line number."""
    bill_lines = billing.itemised_bills(
        billing_half_hour(spark, data_dir)
    ).sortWithinPartitions("account_id", "line_no")
    return export(
        bill_lines, out_dir or new_scratch_path(spark, "itemised-bills"), "csv"
    )


def bill_restatement(
    spark: SparkSession, data_dir: str, billed_at: int = LAST_BILLING_RUN
) -> DataFrame:
    """Return the daily bills that changed after the billing run at ``billed_at``."""
    return statements.bill_restatement(
        read(spark, data_dir, "meter_readings"),
        load_price_book(spark, data_dir),
        billed_at,
    )


def promotion_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly statements per account and fuel, with base cost, promotion savings, tax and amount due."""
    return statements.promotion_savings(load_settled_usage(spark, data_dir))


def product_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate portfolio consumption, revenue and customer counts by fuel, product and month, with subtotals."""
    return statements.product_revenue(load_settled_usage(spark, data_dir))


def tariff_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the tariffs in each account's region by what its actual consumption would have cost."""
    return statements.tariff_comparison(
        load_settled_readings(spark, data_dir), load_price_book(spark, data_dir)
    )
