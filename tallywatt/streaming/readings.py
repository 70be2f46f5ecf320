"""Streaming jobs over delivered meter readings: priced usage, daily bills, and differences between the feeds."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from tallywatt.functions.clock import BILLING_ZONE
from tallywatt.jobs.quarantine import quarantine_unpriced
from tallywatt.jobs.usage import merge_usage
from tallywatt.operators.audits import settlement_differences
from tallywatt.operators.billing import bill_lines, roll_up
from tallywatt.operators.pricing import PriceBook, has_rate, compute_prices
from tallywatt.operators.readings import (
    get_latest_values,
    filter_by_fuel,
    pivot_feeds,
    rejected_readings,
    with_feed,
)
from tallywatt.schemas import (
    BILLED_KWH_DECIMAL,
    ELECTRICITY,
    FAST_FEED_METER,
    INTERVAL_COLUMNS,
    KWH_DECIMAL,
    KWH_SUM_DECIMAL,
    METER_POINT_KEY,
    POUNDS_DECIMAL,
    PROVISIONAL,
    RATE_DECIMAL,
    READING_KEY,
    SETTLED,
    USAGE_COLUMNS,
)
from tallywatt.scratch import Scratch
from tallywatt.session import run_concurrently
from tallywatt.sources.store import (
    BILL_DAY_EXPR,
    BILL_SCHEMA,
    READING_KEY_SCHEMA,
    REJECTED_READINGS,
    USAGE,
    TableStore,
)
from tallywatt.sources.table import TableSpec
from tallywatt.streaming.batches import DerivedTable, start_foreach_batch

_DELIVERY_COLUMNS = ("ingest_seq", "arrived_at")
_LINE_KEY = (*METER_POINT_KEY, *INTERVAL_COLUMNS)
_LINE_KEY_SCHEMA = (
    "account_id bigint, meter_point string, interval_start bigint, interval_end bigint"
)

SETTLED_DAILY_BILLS = TableSpec(
    "settled_daily_bills", BILL_SCHEMA, ("account_id", "period"), time=BILL_DAY_EXPR
)
SETTLEMENT_DIFFERENCES = TableSpec(
    "settlement_differences",
    f"{_LINE_KEY_SCHEMA}, settled_kwh {KWH_DECIMAL}, provisional_kwh {KWH_DECIMAL}, difference_kwh {KWH_SUM_DECIMAL}",
    _LINE_KEY,
    time="interval_start",
)

_BILL_LINES = TableSpec(
    "ledgers/bill_lines",
    f"""{_LINE_KEY_SCHEMA}, period timestamp_ntz, kwh_total {BILLED_KWH_DECIMAL}, kwh_peak {BILLED_KWH_DECIMAL},
        kwh_offpeak {BILLED_KWH_DECIMAL}, cost {POUNDS_DECIMAL}, ppkwh {RATE_DECIMAL}, tariffs string, ingest_seq bigint""",
    _LINE_KEY,
    time=BILL_DAY_EXPR,
)
_FEED_VALUES = TableSpec(
    "ledgers/feed_values",
    f"{READING_KEY_SCHEMA}, feed string, consumption {KWH_DECIMAL}, ingest_seq bigint",
    (*READING_KEY, "feed"),
    time="interval_start",
)


def maintain_usage(
    delivered: DataFrame,
    store: TableStore,
    current_book: Callable[[], PriceBook],
    clock: Callable[[], int],
    every: str | None = None,
) -> StreamingQuery:
    """Stream readings from both feeds into the usage table, fetching the price book and current time for each batch.

    A priced settled reading takes precedence over any provisional one regardless of arrival order, and a delivered
    reading replaces an imported one only if it arrived later. Invalid readings and unpriced settled ones are quarantined.
    """

    def process_batch(batch: DataFrame) -> None:
        run_concurrently(
            store.spark,
            lambda: import_readings(store, batch, current_book(), clock()),
            lambda: store[REJECTED_READINGS].upsert(rejected_readings(batch)),
        )

    return start_foreach_batch(delivered, store, USAGE.name, process_batch, every)


def import_readings(
    store: TableStore, batch: DataFrame, price_book: PriceBook, now: int
) -> None:
    """Price a batch of readings from both feeds, upsert them into the usage table, and quarantine unpriced settled ones."""
    price_book = price_book.for_accounts_of(batch)
    with Scratch(store.spark) as scratch:
        _upsert_rated_readings(
            store,
            scratch.table(price_book.rate_settled(pivot_feeds(batch, with_meter=True))),
            price_book,
            now,
        )


def _upsert_rated_readings(
    store: TableStore, rated_df: DataFrame, price_book: PriceBook, now: int
) -> None:
    def select_feed(feed: str) -> DataFrame:
        renames = {
            f"{feed}_kwh": "consumption",
            f"{feed}_seq": "ingest_seq",
            f"{feed}_at": "arrived_at",
        }
        return (
            rated_df.withColumnsRenamed(renames)
            .where("ingest_seq IS NOT NULL")
            .selectExpr("*", "bigint(NULL) AS doc_id")
        )

    fallback_df = select_feed(PROVISIONAL).where(
        col("settled_seq").isNull() | ~has_rate()
    )
    fallback_df = fallback_df.selectExpr(
        *READING_KEY, f"'{FAST_FEED_METER}' AS meter", "consumption", *_DELIVERY_COLUMNS
    )
    settled_df = compute_prices(select_feed(SETTLED))
    provisional_df = price_book.price_provisional(fallback_df, now)
    columns = [*USAGE_COLUMNS, *_DELIVERY_COLUMNS]
    usage_df = with_feed(
        settled_df.select(*columns).union(provisional_df.select(*columns))
    )
    merge_usage(store, usage_df, placed=not price_book.moves_readings)
    quarantine_unpriced(store, select_feed(SETTLED))


def maintain_daily_bills(
    delivered: DataFrame,
    store: TableStore,
    current_book: Callable[[], PriceBook],
    zone: str = BILLING_ZONE,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain the daily bills for settled electricity. A correction or late reading causes its day to be recomputed."""
    bills = DerivedTable(
        ledger=_BILL_LINES,
        result=SETTLED_DAILY_BILLS,
        result_key=["account_id", "string(date(period)) AS period"],
        derive=lambda lines: roll_up(lines, "day", zone),
        newest_by=["ingest_seq"],
    )

    def process_batch(batch: DataFrame) -> None:
        usage_df = current_book().for_accounts_of(batch).price_latest(batch)
        bills.absorb(store, bill_lines(usage_df, zone, keep=["ingest_seq"]))

    return start_foreach_batch(
        filter_by_fuel(delivered, ELECTRICITY),
        store,
        SETTLED_DAILY_BILLS.name,
        process_batch,
        every,
    )


def maintain_settlement_differences(
    delivered: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the table of electricity intervals where the feeds differ. A correction can remove an interval from it."""
    differences = DerivedTable(
        _FEED_VALUES,
        SETTLEMENT_DIFFERENCES,
        _LINE_KEY,
        settlement_differences,
        ["ingest_seq"],
    )

    def process_batch(batch: DataFrame) -> None:
        differences.absorb(store, get_latest_values(batch))

    return start_foreach_batch(
        filter_by_fuel(delivered, ELECTRICITY),
        store,
        SETTLEMENT_DIFFERENCES.name,
        process_batch,
        every,
    )
