"""Queries over the raw responses landed from the supplier feed and the fast feed. Duplicate documents count once."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from tallywatt.operators import meter_points
from tallywatt.operators.readings import filter_valid_settled
from tallywatt.plans.inputs import read, open_store
from tallywatt.session import new_scratch_path
from tallywatt.sources import fast_feed, supplier_feed
from tallywatt.sources.exports import export
from tallywatt.sources.landed import get_valid_entries, get_unreadable_documents
from tallywatt.sources.store import UNREADABLE_DOCUMENTS

DEFAULT_PAGE_LIMIT = 3


def _parse_distinct_documents(
    spark: SparkSession, data_dir: str, source: str
) -> DataFrame:
    """Read, deduplicate and parse the documents of a supplier feed source."""
    return supplier_feed.BODY_SCHEMAS[source].parse(
        read(spark, data_dir, source).distinct()
    )


def read_account_agreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw tariff agreements of the first property in each account document."""
    return supplier_feed.extract_raw_agreements(
        _parse_distinct_documents(spark, data_dir, "account_docs")
    )


def read_account_meters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each account's meters with their fuel and meter point, which determine the consumption to fetch."""
    return supplier_feed.extract_account_meters(
        supplier_feed.ACCOUNT_SCHEMA.parse(read(spark, data_dir, "account_docs"))
    )


def meter_point_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report supplies that the import skips, that have no readings, or that have readings but are not listed."""
    accounts = supplier_feed.ACCOUNT_SCHEMA.parse(read(spark, data_dir, "account_docs"))
    pages = supplier_feed.CONSUMPTION_PAGE_SCHEMA.parse(
        read(spark, data_dir, "consumption_pages")
    )
    settled_readings = filter_valid_settled(read(spark, data_dir, "meter_readings"))
    page_entries = supplier_feed.extract_consumption_entries(pages)
    readings = settled_readings.unionByName(
        get_valid_entries(page_entries), allowMissingColumns=True
    )
    return meter_points.audit_meter_points(
        supplier_feed.extract_meter_points(accounts), readings
    )


def read_rate_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid effective-dated rates from all rate pages."""
    return get_valid_entries(
        supplier_feed.extract_rate_entries(
            _parse_distinct_documents(spark, data_dir, "rate_pages")
        )
    )


def read_consumption_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid interval readings from all consumption pages."""
    return get_valid_entries(
        supplier_feed.extract_consumption_entries(
            _parse_distinct_documents(spark, data_dir, "consumption_pages")
        )
    )


def read_cheap_slots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid promotions from all promotion lists, with London local times converted to epoch seconds."""
    return get_valid_entries(
        supplier_feed.extract_promotion_entries(
            _parse_distinct_documents(spark, data_dir, "cheap_slot_docs")
        )
    )


def read_provisional_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the fast feed's valid timestamp-value pairs as half-hourly readings."""
    responses = fast_feed.parse_endpoint(
        read(spark, data_dir, fast_feed.SOURCE).distinct(), "readings"
    )
    return get_valid_entries(fast_feed.provisional_entries(responses))


def read_live_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid live electricity readings that were fetched, including stale ones."""
    return fast_feed.live_readings(read(spark, data_dir, fast_feed.SOURCE)).distinct()


def list_resources(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the resources exposed by each account's fast-feed entities, for use when configuring supplies."""
    return fast_feed.resource_catalog(read(spark, data_dir, fast_feed.SOURCE))


def limit_pages(
    spark: SparkSession, data_dir: str, limit: int = DEFAULT_PAGE_LIMIT
) -> DataFrame:
    """Return the pages an import reads under a page limit, flagging those where the series is truncated."""
    rate_pages, consumption_pages = (
        supplier_feed.summarise_pages(read(spark, data_dir, source), source, limit)
        for source in ("rate_pages", "consumption_pages")
    )
    return rate_pages.union(consumption_pages)


def feed_quarantine(
    spark: SparkSession, data_dir: str, store_dir: str | None = None
) -> DataFrame:
    """Upsert unreadable responses into the quarantine table for refetching, and list them with the failure reason."""
    unreadable_dfs = [
        get_unreadable_documents(schema.parse(read(spark, data_dir, source)), source)
        for source, schema in supplier_feed.BODY_SCHEMAS.items()
    ]
    unreadable_dfs.append(
        fast_feed.unreadable_responses(read(spark, data_dir, fast_feed.SOURCE))
    )
    quarantine_table = open_store(spark, store_dir)[UNREADABLE_DOCUMENTS]
    quarantine_table.upsert(reduce(DataFrame.union, unreadable_dfs))
    return quarantine_table.read().selectExpr(
        "source", "doc_id", "reason", "bigint(length(body)) AS body_chars"
    )


def export_current_readings(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Export each supply's latest live electricity reading to the ``json`` and ``csv`` subdirectories of ``out_dir``."""
    out_dir = out_dir or new_scratch_path(spark, "current-readings")
    current_readings = fast_feed.current_readings(
        read(spark, data_dir, fast_feed.SOURCE)
    ).drop("doc_id")
    return export(
        export(current_readings, f"{out_dir}/json", "json"), f"{out_dir}/csv", "csv"
    )
