"""Read the state of a streaming aggregation as a table, through Spark's state data source."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import max_by

from tallywatt.sources.files import FileSystemClient
from tallywatt.sources.store import TableStore
from tallywatt.streaming.batches import get_checkpoint_path


class StreamStateReader:
    """Reads a stream's aggregation state as of ``last_batch``, the last committed batch ID (None before the first).

    Uncommitted batches are never visible. Spark retains state for ``spark.sql.streaming.minBatchesToRetain``
    batches, so read the rows before the stream advances by that many batches.
    """

    def __init__(self, store: TableStore, name: str) -> None:
        self._spark = store.spark
        self._checkpoint = get_checkpoint_path(store, name)
        commit_files = FileSystemClient(store.spark, self._checkpoint).names_in(
            "commits"
        )
        self.last_batch = max(
            (int(file_name) for file_name in commit_files if file_name.isdigit()),
            default=None,
        )

    def rows(self) -> DataFrame:
        """Return one row per group, with its grouping keys followed by its aggregates."""
        return self._read(batchId=self.last_batch).select("key.*", "value.*")

    def rows_written_after(self, batch_id: int) -> DataFrame:
        """Like ``rows``, but only for groups written after ``batch_id``. Reads only the later batches' change feed."""
        changes_df = self._read(
            readChangeFeed=True,
            changeStartBatchId=batch_id + 1,
            changeEndBatchId=self.last_batch,
        )
        return (
            changes_df.groupBy("key")
            .agg(max_by("value", "batch_id").alias("value"))
            .select("key.*", "value.*")
        )

    def _read(self, **options: int) -> DataFrame:
        return self._spark.read.load(self._checkpoint, "statestore", **options)
