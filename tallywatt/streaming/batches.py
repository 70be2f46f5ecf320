"""Helpers for processing the micro-batches of a stream with ``foreachBatch``.

Corrections arrive up to weeks late and must never be dropped, so the streams keep their history in
stored tables rather than in watermarked state. A batch may be replayed after a restart, so every batch
function is idempotent.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct
from pyspark.sql.streaming import StreamingQuery

from tallywatt.sources.store import TableStore
from tallywatt.sources.table import TableSpec


def get_checkpoint_path(store: TableStore, name: str) -> str:
    """Return the checkpoint location that holds a stream's progress and state."""
    return f"{store.path}/checkpoints/{name}"


def start_foreach_batch(
    stream: DataFrame,
    store: TableStore,
    name: str,
    process_batch: Callable[[DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Start a ``foreachBatch`` query, checkpointed in the store under ``name`` so that it resumes after a restart.

    ``every`` sets the trigger interval, e.g. ``"5 minutes"``. Without it, the query processes the available files and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream.writeStream.outputMode("update")
        .foreachBatch(lambda batch, _: process_batch(batch))
        .option("checkpointLocation", get_checkpoint_path(store, name))
        .trigger(**trigger)
        .start()
    )


@dataclass(frozen=True)
class DerivedTable:
    """A ``result`` table that is maintained incrementally from a ``ledger`` table of the input rows seen so far.

    ``result_key`` holds the SQL expressions that map a ledger row to the key of its result row, and ``derive``
    computes result rows from all the ledger rows for those keys.
    """

    ledger: TableSpec
    result: TableSpec
    result_key: Sequence[str]
    derive: Callable[[DataFrame], DataFrame]
    newest_by: Sequence[str] = ()

    def absorb(self, store: TableStore, df: DataFrame) -> None:
        """Upsert ``df`` into the ledger, then recompute or delete the affected result rows."""
        upsert_result = store[self.ledger].upsert(df, self.newest_by)
        ledger_df = store[self.ledger].read(
            upsert_result.partitions, upsert_result.after
        )
        if not upsert_result.before.folders:
            store[self.result].upsert(self.derive(ledger_df))
        elif upsert_result.partitions:
            key = struct(*map(expr, self.result_key))
            affected_keys = upsert_result.batch.select(key.alias("affected")).distinct()
            affected_df = ledger_df.join(
                affected_keys, key == col("affected"), "left_semi"
            )
            store[self.result].upsert(
                self.derive(affected_df), removing=affected_keys.select("affected.*")
            )
