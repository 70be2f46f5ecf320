"""Queries that price readings and samples."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from tallywatt.functions.clock import BILLING_ZONE
from tallywatt.functions.tariff_codes import NightWindow
from tallywatt.jobs import archived
from tallywatt.jobs.gap_fill import add_provisional
from tallywatt.jobs.usage import rebuild_usage, stored_price_book
from tallywatt.operators import demand, pricing, provisional
from tallywatt.operators.readings import (
    deduplicate_samples,
    get_latest_settled,
    filter_by_fuel,
)
from tallywatt.operators.skew import SketchedSalting
from tallywatt.plans.inputs import (
    AS_OF,
    load_price_book,
    read,
    create_scratch_archive,
    create_scratch_store,
    load_settled_usage,
    create_seeded_store,
)
from tallywatt.schemas import (
    ELECTRICITY,
    GAS,
    LINEAGE_COLUMNS,
    RATE_COLUMNS,
    USAGE_COLUMNS,
)
from tallywatt.session import run_concurrently
from tallywatt.sources.store import PRICE, USAGE

DEFAULT_NIGHT_WINDOWS = ("00:30-07:30", "22:30-04:30", "00:30-01:00")

# Default (timestamp, time zone) pairs for supply_status: just after the spring DST transition, and the default "now".
STATUS_TIMES = ((1743336045, BILLING_ZONE), (AS_OF, "UTC"))


def price_settled_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Price every settled reading, write the result to the usage table, and return that table."""
    store = create_scratch_store(spark)
    rebuild_usage(
        store, read(spark, data_dir, "meter_readings"), load_price_book(spark, data_dir)
    )
    return store[USAGE].read().select(*USAGE_COLUMNS)


def archived_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw readings to a bucketed archive and price each settled reading's latest version within its bucket."""
    usage = archived.price_archived_usage(
        create_scratch_archive(spark, data_dir),
        load_price_book(spark, data_dir),
        with_meter=True,
    )
    return usage.select(*USAGE_COLUMNS)


def archive_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the raw readings to a bucketed archive and report each bucket's size and largest account."""
    return create_scratch_archive(spark, data_dir).balance()


def rates_in_force(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a non-overlapping history of each rate series, read from the resolved ranges stored for pricing."""
    return stored_price_book(
        create_seeded_store(spark, data_dir, PRICE)
    ).rates_in_force()


def unpriced_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the settled readings that cannot be priced, with the reason for each."""
    price_book = load_price_book(spark, data_dir, promotions=False)
    return pricing.unpriced_readings(
        read(spark, data_dir, "meter_readings"), price_book
    ).drop("ingest_seq")


def backfill_window(spark: SparkSession, data_dir: str, now: int = AS_OF) -> DataFrame:
    """Return the time range to backfill from the fast feed for each supply."""
    price_book = load_price_book(spark, data_dir, promotions=False)
    return provisional.backfill_window(
        read(spark, data_dir, "meter_readings"), price_book, now
    )


def price_provisional_readings(
    spark: SparkSession, data_dir: str, now: int = AS_OF
) -> DataFrame:
    """Return the provisional readings that follow each supply's settled readings, priced where a rate exists."""
    usage = provisional.provisional_usage(
        read(spark, data_dir, "meter_readings"), load_price_book(spark, data_dir), now
    )
    return usage.select(*USAGE_COLUMNS)


def reconcile_usage(spark: SparkSession, data_dir: str, now: int = AS_OF) -> DataFrame:
    """Write both feeds to one usage table and return it. Settled readings supersede provisional ones."""
    store = create_scratch_store(spark)
    raw_readings = read(spark, data_dir, "meter_readings")
    price_book = load_price_book(spark, data_dir)
    rebuild_usage(store, raw_readings, price_book)
    add_provisional(store, raw_readings, price_book, now)
    return store[USAGE].read().drop(*LINEAGE_COLUMNS)


def supply_status(
    spark: SparkSession, data_dir: str, now: int | None = None, zone: str = BILLING_ZONE
) -> DataFrame:
    """Return each supply's tariff, unsettled period and month-to-date spend as of ``now`` (default: ``STATUS_TIMES``)."""
    raw_readings = read(spark, data_dir, "meter_readings")
    price_book = load_price_book(spark, data_dir)
    status_times = STATUS_TIMES if now is None else [(now, zone)]
    status_dfs = run_concurrently(
        spark,
        *(
            partial(provisional.supply_status, raw_readings, price_book, *args)
            for args in status_times
        )
    )
    return reduce(DataFrame.union, status_dfs)


def electricity_price_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the electricity rates, including any promotion, in effect at each sample's timestamp."""
    return _get_rates_at_samples(spark, data_dir, ELECTRICITY)


def gas_price_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the gas rates in effect at each sample's timestamp."""
    return _get_rates_at_samples(spark, data_dir, GAS)


def register_consumption(
    spark: SparkSession,
    data_dir: str,
    night_windows: Sequence[str] = DEFAULT_NIGHT_WINDOWS,
) -> DataFrame:
    """Split two-register consumption into day and night usage for each of the given night windows."""
    windows = [NightWindow.parse(window) for window in night_windows]
    raw_readings = read(spark, data_dir, "meter_readings")
    agreements = read(spark, data_dir, "agreements")
    return demand.split_consumption_by_register(
        get_latest_settled(raw_readings),
        agreements,
        windows,
        SketchedSalting(raw_readings),
    )


def cheapest_daily_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each supply's cheapest three-hour window per day, and how much of the day's electricity was used in it."""
    return demand.find_cheapest_daily_window(load_settled_usage(spark, data_dir))


def _get_rates_at_samples(spark: SparkSession, data_dir: str, fuel: str) -> DataFrame:
    samples = filter_by_fuel(read(spark, data_dir, "energy_samples"), fuel)
    price_book = load_price_book(
        spark, data_dir, promotions=fuel == ELECTRICITY, raw=samples
    )
    samples_with_rates = price_book.rates_at(deduplicate_samples(samples), "instant")
    return samples_with_rates.select(
        "sample_id", "account_id", "instant", "tariff", *RATE_COLUMNS, "comment"
    )
