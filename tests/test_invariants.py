"""Invariants that must hold across results for any input data."""

from tallywatt.operators.billing import bill_lines, roll_up
from tallywatt.operators.pricing import PriceBook, compute_prices, unpriced
from tallywatt.operators.readings import (
    get_latest_readings,
    get_latest_settled,
    rejected_readings,
)
from tallywatt.plans.billing import billing_day
from tallywatt.plans.inputs import load_price_book, read, load_settled_readings
from tallywatt.schemas import READING_KEY
from tests.support import collect_sorted


def test_every_ingested_reading_is_rejected_or_counted_as_a_version(
    spark, awkward_tables
):
    readings_df = read(spark, awkward_tables, "meter_readings")
    version_count = (
        get_latest_readings(readings_df).selectExpr("sum(versions)").first()[0]
    )
    assert (
        rejected_readings(readings_df).count() + version_count
        == readings_df.select("ingest_seq").distinct().count()
    )


def test_every_settled_reading_is_priced_or_unpriced_exactly_once(
    spark, awkward_tables
):
    settled_df = load_settled_readings(spark, awkward_tables, with_meter=True)
    rated_df = load_price_book(spark, awkward_tables).rate_settled(settled_df)
    output_keys = collect_sorted(
        compute_prices(rated_df), *READING_KEY
    ) + collect_sorted(unpriced(rated_df), *READING_KEY)
    assert sorted(output_keys) == collect_sorted(settled_df, *READING_KEY)


def test_bill_is_independent_of_other_accounts_partitioning_and_session_config(
    spark, awkward_tables
):
    session = spark.newSession()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    session.conf.set("spark.sql.ansi.enabled", "false")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    readings_df, agreements_df, rates_df, overrides_df = (
        read(session, awkward_tables, name).repartition(5)
        for name in ("meter_readings", "agreements", "unit_rates", "reduced_rates")
    )
    price_book = PriceBook(
        agreements_df.where("account_id = 2"), rates_df, overrides_df
    )

    single_account_df = roll_up(
        bill_lines(
            price_book.price_settled(
                get_latest_settled(readings_df.where("account_id = 2"))
            )
        ),
        "day",
    )

    assert (
        collect_sorted(single_account_df)
        == collect_sorted(billing_day(spark, awkward_tables).where("account_id = 2"))
        != []
    )
