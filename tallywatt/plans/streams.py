"""Streaming queries. Each runs on a scratch store until all input files are processed, then returns the final table."""

from pyspark.sql import DataFrame, SparkSession

from tallywatt.functions.periods import HALF_HOURLY, Period
from tallywatt.jobs.usage import PRICE_TABLES, stored_price_book
from tallywatt.plans.inputs import (
    AS_OF,
    load_price_book,
    create_scratch_store,
    create_seeded_store,
)
from tallywatt.sources.folder import DataDirectory
from tallywatt.sources.store import USAGE
from tallywatt.streaming import readings, responses, samples


def stream_usage_import(
    spark: SparkSession, data_dir: str, now: int = AS_OF
) -> DataFrame:
    """Stream settled and provisional readings into the priced usage table and return it."""
    store = create_seeded_store(spark, data_dir, *PRICE_TABLES)
    readings_df = DataDirectory(spark, data_dir).stream("meter_readings")
    readings.maintain_usage(
        readings_df, store, lambda: stored_price_book(store), lambda: now
    ).awaitTermination()
    return store[USAGE].read().drop("doc_id", "arrived_at")


def stream_daily_bills(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily electricity bills, updated incrementally from settled readings and their corrections."""
    store = create_scratch_store(spark)
    readings_df = DataDirectory(spark, data_dir).stream("meter_readings")
    price_book = load_price_book(spark, data_dir)
    readings.maintain_daily_bills(
        readings_df, store, lambda: price_book
    ).awaitTermination()
    return store[readings.SETTLED_DAILY_BILLS].read()


def stream_settlement_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the electricity intervals where settled and provisional readings differ."""
    store = create_scratch_store(spark)
    readings_df = DataDirectory(spark, data_dir).stream("meter_readings")
    readings.maintain_settlement_differences(readings_df, store).awaitTermination()
    return store[readings.SETTLEMENT_DIFFERENCES].read()


def stream_resample(
    spark: SparkSession, data_dir: str, period: Period = HALF_HOURLY
) -> DataFrame:
    """Sum energy samples per half hour, or per another period that divides a day evenly."""
    store = create_scratch_store(spark)
    samples_df = DataDirectory(spark, data_dir).stream("energy_samples")
    samples.maintain_sums(samples_df, store, period=period).awaitTermination()
    return store[samples.get_sums_table_spec(period)].read()


def stream_reporting_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionise each supply's live feed into periods of continuous reporting."""
    store = create_scratch_store(spark)
    samples.maintain_reporting_spells(
        DataDirectory(spark, data_dir).stream("energy_samples"), store
    ).awaitTermination()
    return store[samples.REPORTING_SPELLS].read()


def stream_consumption_pages(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Return the latest version of each reading in the landed consumption pages."""
    store = create_scratch_store(spark)
    pages_df = DataDirectory(spark, data_dir, file_format).stream("consumption_pages")
    responses.maintain_landed_readings(pages_df, store).awaitTermination()
    return store[responses.LANDED_READINGS].read().drop("entry_no")


def stream_latest_reading(
    spark: SparkSession, data_dir: str, file_format: str = "parquet"
) -> DataFrame:
    """Return the latest live electricity reading for each supply."""
    store = create_scratch_store(spark)
    docs_df = DataDirectory(spark, data_dir, file_format).stream("fast_feed_docs")
    responses.maintain_current_readings(docs_df, store).awaitTermination()
    responses.publish_current_readings(store)
    return store[responses.CURRENT_READINGS].read()
