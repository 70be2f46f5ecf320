"""Input loading and storage setup helpers shared by the queries."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tallywatt.jobs.archived import archive_new_files
from tallywatt.jobs.create_tables import DEFAULT_SOURCES
from tallywatt.operators.pricing import PriceBook
from tallywatt.operators.provisional import reconcile_usage
from tallywatt.operators.readings import get_latest_settled
from tallywatt.session import new_scratch_path, run_concurrently
from tallywatt.sources.archive import DeliveryArchive
from tallywatt.sources.folder import DataDirectory
from tallywatt.sources.store import USAGE, TableStore
from tallywatt.sources.table import TableSpec

# Default value of "now": 2025-04-10 12:00 UTC. Queries never read the system clock, so results are reproducible.
AS_OF = 1744286400

# Optional [start, end) bounds on interval_start. Unlike a filter on the result, they are pushed down to the scan.
type During = Sequence[int] | None


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table by name."""
    return DataDirectory(spark, data_dir).read(name)


def load_price_book(
    spark: SparkSession,
    data_dir: str,
    promotions: bool = True,
    raw: DataFrame | None = None,
) -> PriceBook:
    """Load the agreements and unit rates, plus the promotional overrides if ``promotions`` is true.

    Account skew is estimated from ``raw``, the query's source table, which defaults to the raw meter readings.
    """
    overrides = read(spark, data_dir, "reduced_rates") if promotions else None
    price_book = PriceBook(
        read(spark, data_dir, "agreements"),
        read(spark, data_dir, "unit_rates"),
        overrides,
    )
    return price_book.for_accounts_of(
        deliveries(spark, data_dir) if raw is None else raw
    )


def deliveries(spark: SparkSession, data_dir: str, during: During = None) -> DataFrame:
    """Read the raw meter readings from both feeds, including every version."""
    raw_readings = read(spark, data_dir, "meter_readings")
    return (
        raw_readings.where(
            raw_readings["interval_start"].between(during[0], during[1] - 1)
        )
        if during
        else raw_readings
    )


def load_settled_readings(
    spark: SparkSession, data_dir: str, with_meter: bool = False, during: During = None
) -> DataFrame:
    """Load the latest valid version of each settled reading."""
    return get_latest_settled(deliveries(spark, data_dir, during), with_meter)


def load_settled_usage(
    spark: SparkSession, data_dir: str, with_meter: bool = False, during: During = None
) -> DataFrame:
    """Load the settled readings that can be priced, with their rates, prices and off-peak threshold."""
    raw_readings = deliveries(spark, data_dir, during)
    return load_price_book(spark, data_dir, raw=raw_readings).price_latest(
        raw_readings, with_meter
    )


def load_reconciled_usage(spark: SparkSession, data_dir: str, now: int) -> DataFrame:
    """Load the priced settled readings, plus the provisional readings that follow them up to ``now``."""
    return reconcile_usage(
        read(spark, data_dir, "meter_readings"), load_price_book(spark, data_dir), now
    )


def create_scratch_store(spark: SparkSession) -> TableStore:
    """Create an empty store in the shared directory for a single query run, with tables partitioned by week."""
    return TableStore(spark, new_scratch_path(spark, "store"), partition_days=7)


def create_scratch_archive(spark: SparkSession, data_dir: str) -> DeliveryArchive:
    """Create a bucketed archive of all raw readings in the shared directory."""
    archive = DeliveryArchive(spark, new_scratch_path(spark, "archive"))
    archive_new_files(archive, DataDirectory(spark, data_dir))
    return archive


def open_store(spark: SparkSession, store_dir: str | None) -> TableStore:
    """Open the store at ``store_dir``, or create a scratch store for disposable output if no directory is given."""
    return TableStore(spark, store_dir) if store_dir else create_scratch_store(spark)


def create_seeded_store(
    spark: SparkSession,
    data_dir: str,
    *specs: TableSpec,
    usage: DataFrame | None = None,
) -> TableStore:
    """Copy the given input tables and optional ``usage`` into a scratch store, so jobs never modify their inputs."""
    store = create_scratch_store(spark)
    seed_data = {
        spec: read(spark, data_dir, DEFAULT_SOURCES[spec.name]) for spec in specs
    }
    if usage is not None:
        seed_data[USAGE] = usage
    run_concurrently(
        spark, *(partial(store[spec].replace, df) for spec, df in seed_data.items())
    )
    return store
