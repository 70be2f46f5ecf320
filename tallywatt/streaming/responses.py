"""Streaming jobs over landed responses: consumption pages and live readings."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tallywatt.jobs.quarantine import quarantine_landed
from tallywatt.operators.versions import get_latest_version
from tallywatt.schemas import ENTRY_ORDER, KWH_DECIMAL, READING_KEY, SUPPLY_KEY
from tallywatt.session import checkpoint_to_shared_dir, run_concurrently
from tallywatt.sources.fast_feed import LIVE_ORDER, current_readings
from tallywatt.sources.landed import get_valid_entries
from tallywatt.sources.store import READING_KEY_SCHEMA, SUPPLY_SCHEMA, TableStore
from tallywatt.sources.supplier_feed import (
    CONSUMPTION_PAGE_SCHEMA,
    extract_consumption_entries,
)
from tallywatt.sources.table import TableSpec
from tallywatt.streaming.batches import start_foreach_batch
from tallywatt.streaming.state import StreamStateReader

LANDED_READINGS = TableSpec(
    "landed_readings",
    f"{READING_KEY_SCHEMA}, meter string, consumption {KWH_DECIMAL}, doc_id bigint, entry_no int",
    READING_KEY,
    time="interval_start",
)
CURRENT_READINGS = TableSpec(
    "current_readings",
    f"{SUPPLY_SCHEMA}, read_at bigint, reading bigint, doc_id bigint",
    SUPPLY_KEY,
)


def maintain_landed_readings(
    pages: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain the latest value of each reading from the consumption pages, even if pages arrive out of order.

    Unreadable pages and invalid entries are quarantined and don't fail the stream.
    """

    def process_batch(batch: DataFrame) -> None:
        entries = checkpoint_to_shared_dir(
            extract_consumption_entries(CONSUMPTION_PAGE_SCHEMA.parse(batch.distinct()))
        )
        readings = get_latest_version(
            get_valid_entries(entries), READING_KEY, ENTRY_ORDER
        )
        run_concurrently(
            store.spark,
            lambda: store[LANDED_READINGS].upsert(readings, newest_by=ENTRY_ORDER),
            lambda: quarantine_landed(store, {"consumption_pages": entries}),
        )

    return start_foreach_batch(pages, store, LANDED_READINGS.name, process_batch, every)


def maintain_current_readings(
    responses: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Maintain each supply's live electricity reading in Spark's state store, for ``read_current_readings`` to read.

    Each batch writes state only for the supplies that appear in it.
    """

    def process_batch(batch: DataFrame) -> None:
        batch.write.save(format="noop", mode="append")

    return start_foreach_batch(
        current_readings(responses), store, CURRENT_READINGS.name, process_batch, every
    )


def read_current_readings(
    store: TableStore, after_batch: int | None = None
) -> DataFrame:
    """Return each supply's reading as of the last committed batch, whether or not the stream is running.

    With ``after_batch``, return only the supplies that appeared in later batches.
    """
    reader = StreamStateReader(store, CURRENT_READINGS.name)
    if (
        reader.last_batch is None
        or after_batch is not None
        and after_batch >= reader.last_batch
    ):
        return store[CURRENT_READINGS].read(partitions=())
    state_df = (
        reader.rows() if after_batch is None else reader.rows_written_after(after_batch)
    )
    return (
        state_df.toDF(*SUPPLY_KEY, "newest")
        .select(*SUPPLY_KEY, "newest.*")
        .select(*CURRENT_READINGS.columns())
    )


def publish_current_readings(store: TableStore) -> None:
    """Upsert the current readings into their table for Parquet-only consumers. Run as infrequently as they allow."""
    store[CURRENT_READINGS].upsert(read_current_readings(store), newest_by=LIVE_ORDER)
