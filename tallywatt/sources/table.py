"""A versioned Parquet table with atomic upserts.

Plain Parquet has no ``MERGE``, and overwriting partitions in place loses rows if the job fails midway.
Each write therefore puts the changed partitions in a new folder, then publishes a small numbered commit file
that maps every partition to its folder. Until that file exists, readers see the previous snapshot.

A table supports one writer at a time. This module never deletes files: ``superseded_folders`` lists what a
retention job may remove once the readers of older versions have finished.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Collection, Sequence
from dataclasses import asdict, dataclass, field, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count_if, expr, lit, struct
from pyspark.sql.types import DataType

from tallywatt.functions.clock import DAY, clamped_time_bucket
from tallywatt.operators.joins import semi_join_keys, anti_join_keys
from tallywatt.operators.series_merge import SeriesMerge
from tallywatt.scratch import Scratch, releasing_shuffles, override_setting
from tallywatt.sources.catalog import CatalogEntry
from tallywatt.sources.files import FileSystemClient

type Provenance = dict[str, int | str]

# All rows of the partitions that an upsert changes (None if there are no changes), and the IDs of those partitions.
type Merged = tuple[DataFrame | None, Collection[int]]

# A task writes to this many partitions before falling back to a sort. Capping file size keeps writer buffers small.
_MAX_FILE_WRITERS_SETTING = ("spark.sql.maxConcurrentOutputFileWriters", "16")
_WRITE_OPTIONS = {
    "maxRecordsPerFile": 1_000_000,
    "compression": "zstd",
    # Prices have high cardinality, so they quickly overflow a small dictionary and fall back to delta encoding.
    "parquet.dictionary.page.size": 64 << 10,
    "parquet.writer.version": "v2",
}


@dataclass(frozen=True)
class TableSpec:
    """A table's name, schema and key. If set, ``time`` is a SQL expression for the epoch seconds to partition by.

    The ``optional`` columns are null when a writer, or an older version of the table, omits them. For a time series
    table, where ``time`` is a key column, ``series`` lists the key columns that identify one series.
    """

    name: str
    schema: str
    key: tuple[str, ...]
    time: str | None = None
    optional: tuple[str, ...] = ()
    series: tuple[str, ...] = ()

    def columns(self) -> dict[str, str]:
        """Map each column name to its declared type."""
        return {
            column.name: column.dataType.simpleString()
            for column in DataType.fromDDL(self.schema)
        }

    def partition(self, days: int) -> Column:
        """Return the expression for a row's partition ID, where each partition spans ``days`` days."""
        return clamped_time_bucket(expr(self.time), days * DAY) if self.time else lit(0)


@dataclass(frozen=True)
class Snapshot:
    """One version of a table; version 0 means never written. A derived table records its lineage in ``built_from``."""

    version: int
    schema: str
    partition_days: int
    folders: dict[int, str] = field(default_factory=dict)
    built_from: Provenance = field(default_factory=dict)

    def changed_since(self, previous: "Snapshot") -> set[int]:
        """Return the IDs of the partitions written or emptied since the ``previous`` snapshot."""
        return {
            partition_id
            for partition_id, _ in self.folders.items() ^ previous.folders.items()
        }


@dataclass(frozen=True)
class UpsertResult:
    """The result of an upsert: the input ``batch`` and the snapshots ``before`` and ``after`` it.

    ``partitions`` are those targeted by the batch or the deletes, whether or not their contents changed.
    """

    batch: DataFrame
    before: Snapshot
    after: Snapshot
    partitions: set[int]


class Table:
    """A stored table defined by a ``TableSpec``. Its ``partition_days`` is fixed by the first write."""

    def __init__(
        self, spark: SparkSession, path: str, spec: TableSpec, partition_days: int
    ) -> None:
        self.layout = spec
        self._partition_days = partition_days
        self._spark = spark
        self._files = FileSystemClient(spark, path)
        self._entry = CatalogEntry(spark, self._files)

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot of the given version, or the latest one by default."""
        version = self._last_version() if version is None else version
        if version == 0:
            return Snapshot(0, self.layout.schema, self._partition_days)
        metadata = json.loads(self._files.read_text(_commit_file_path(version)))
        return Snapshot(
            **metadata
            | {
                "folders": {
                    int(partition_id): folder
                    for partition_id, folder in metadata["folders"].items()
                }
            }
        )

    def exists(self) -> bool:
        """Return whether the table has at least one commit."""
        return self._files.exists(_commit_file_path(1))

    def read(
        self,
        partitions: Collection[int] | None = None,
        snapshot: Snapshot | None = None,
    ) -> DataFrame:
        """Read the given partitions, or all of them, from one snapshot. Later commits don't affect the result."""
        snapshot = snapshot or self.snapshot()
        folders = [
            folder
            for partition_id, folder in snapshot.folders.items()
            if partitions is None or partition_id in partitions
        ]
        if folders:
            df = self._spark.read.schema(snapshot.schema).parquet(
                *map(self._files.location, folders)
            )
        else:
            df = self._spark.range(0).selectExpr(
                f"inline(CAST(NULL AS array<struct<{snapshot.schema}>>))"
            )
        return self._with_optional(df)

    def register(self) -> str:
        """Register the table in the Spark catalog and return its catalog name. Later commits keep the entry in sync."""
        snapshot = self.snapshot()
        self._entry.create(self.layout.schema)
        self._update_catalog(snapshot)
        return self._entry.name

    def can_read(self, snapshot: Snapshot) -> bool:
        """Return whether all of a snapshot's folders still exist."""
        return all(map(self._files.exists, snapshot.folders.values()))

    def replace(
        self,
        df: DataFrame,
        partitions: Collection[int] | None = None,
        built_from: Provenance | None = None,
        placed: bool = False,
    ) -> None:
        """Overwrite the whole table with ``df``, or only the given partitions and any new ones.

        ``built_from`` is committed with the data, so the next run can tell how far this one got. Set ``placed`` to
        skip the rebalance when ``df`` is already clustered with a few adjacent days in each task.
        """
        before = self.snapshot()
        df = df if placed else self._placed(df, before)
        self._commit(
            before, df, before.folders if partitions is None else partitions, built_from
        )

    def upsert(
        self,
        batch: DataFrame,
        newest_by: Sequence[str] = (),
        removing: DataFrame | None = None,
        built_from: Provenance | None = None,
        update_condition: Column | None = None,
        placed: bool = False,
    ) -> UpsertResult:
        """Upsert a batch with one row per key, reading only its partitions and rewriting only those that change.

        A batch row replaces the whole stored row. With ``newest_by`` it must be greater in those columns, and with
        ``update_condition`` that condition must hold for the ``new`` and ``old`` structs. Stored rows whose key is in
        ``removing`` are deleted unless the batch has a row for that key. The remaining rows of a changed partition
        are copied without a shuffle. See ``replace`` for ``placed``.
        """
        before = self.snapshot()
        key = list(self.layout.key)
        batch = self._conformed(batch)
        if not before.folders:
            after = self._commit(
                before, batch if placed else self._placed(batch, before), (), built_from
            )
            return UpsertResult(batch, before, after, set(after.folders))

        source_df = batch.withColumn("incoming", lit(True))
        if removing is not None:
            source_df = source_df.unionByName(
                removing.select(*key), allowMissingColumns=True
            )
        with Scratch(self._spark) as scratch:
            source_df = scratch.table(source_df)
            partition_counts = self._rows_by_partition(source_df, before)
            is_changed = _is_changed(
                _is_newer(newest_by) if update_condition is None else update_condition
            )
            if not partition_counts:
                merged_df, changed_partitions = None, ()
            elif self.layout.series:
                merged_df, changed_partitions = self._merged_by_day(
                    source_df, partition_counts, before, is_changed, scratch, placed
                )
            else:
                merged_df, changed_partitions = self._merged_by_key(
                    source_df, partition_counts, before, is_changed, scratch
                )
            return UpsertResult(
                batch,
                before,
                self._commit(before, merged_df, changed_partitions, built_from),
                set(partition_counts),
            )

    def superseded_folders(self) -> list[str]:
        """List the folders that the current snapshot doesn't reference. Call only while no job is writing the table."""
        in_use = set(self.snapshot().folders.values())
        writes = [
            self._written(f"data/{name}") for name in self._files.names_in("data")
        ]
        return sorted(
            self._files.location(folder)
            for write in writes
            for folder in set(write.values()) - in_use
        )

    def _merged_by_key(
        self,
        source_df: DataFrame,
        partition_counts: dict[int, int],
        before: Snapshot,
        is_changed: Column,
        scratch: Scratch,
    ) -> Merged:
        key = list(self.layout.key)
        matched_df = semi_join_keys(
            self.read(partition_counts, before),
            source_df.select(*key),
            sum(partition_counts.values()),
        )
        changes_df = scratch.table(
            _compute_changes(
                source_df.where("incoming").drop("incoming"),
                matched_df,
                key,
                is_changed,
            )
        )
        changed_partitions = self._rows_by_partition(
            changes_df, before, counting="displaces"
        )
        if not changed_partitions:
            return None, ()
        unchanged_df = self.read(changed_partitions, before)
        if superseded_count := sum(changed_partitions.values()):
            unchanged_df = anti_join_keys(
                unchanged_df,
                changes_df.where("displaces").select(*key),
                superseded_count,
            )
        return (
            self._placed(changes_df.where("incoming"), before).unionByName(
                unchanged_df
            ),
            changed_partitions,
        )

    def _merged_by_day(
        self,
        source_df: DataFrame,
        partitions: Collection[int],
        before: Snapshot,
        is_changed: Column,
        scratch: Scratch,
        placed: bool,
    ) -> Merged:
        spec = self.layout
        target_df = self.read(partitions, before)
        merge = SeriesMerge(
            source_df, target_df, spec.key, spec.series, spec.time, is_changed, scratch
        )
        changed_partitions = self._rows_by_partition(merge.changes(), before)
        if not changed_partitions:
            return None, ()
        appended_df = merge.appended if placed else self._placed(merge.appended, before)
        compared_df = merge.compared().where(
            spec.partition(before.partition_days).isin(*changed_partitions)
        )
        return (
            appended_df.unionByName(compared_df).unionByName(
                merge.bystanders(self.read(changed_partitions, before))
            ),
            changed_partitions,
        )

    def _last_version(self) -> int:
        """Find the latest version by binary search, because a table written by a stream has too many commits to list."""
        upper_bound = 1
        while self._files.exists(_commit_file_path(upper_bound)):
            upper_bound *= 2
        return bisect_left(
            range(1, upper_bound),
            True,
            key=lambda version: not self._files.exists(_commit_file_path(version)),
        )

    def _rows_by_partition(
        self, df: DataFrame, snapshot: Snapshot, counting: str = "true"
    ) -> dict[int, int]:
        """Map each partition present in ``df`` to its number of rows that match the ``counting`` predicate."""
        grouped = df.groupBy(
            self.layout.partition(snapshot.partition_days).alias("part")
        )
        return dict(grouped.agg(count_if(expr(counting))).collect())

    def _with_optional(self, df: DataFrame) -> DataFrame:
        missing_columns = [
            name for name in self.layout.optional if name not in df.columns
        ]
        return df.withColumns(
            {
                name: lit(None).cast(self.layout.columns()[name])
                for name in missing_columns
            }
        )

    def _conformed(self, df: DataFrame) -> DataFrame:
        cast_exprs = (
            f"CAST({name} AS {data_type}) AS {name}"
            for name, data_type in self.layout.columns().items()
        )
        return self._with_optional(df).selectExpr(*cast_exprs)

    def _commit(
        self,
        before: Snapshot,
        df: DataFrame | None,
        replaced_partitions: Collection[int],
        built_from: Provenance | None,
    ) -> Snapshot:
        retained_folders = {
            partition_id: folder
            for partition_id, folder in before.folders.items()
            if partition_id not in replaced_partitions
        }
        new_folders = (
            {}
            if df is None
            else self._write(self._conformed(df), before.partition_days)
        )
        if retained_folders.keys() & new_folders.keys():
            raise ValueError(
                f"Rows for {self.layout.name} lie in stored partitions that aren't being replaced"
            )
        schema = " ".join(self.layout.schema.split())
        after = Snapshot(
            before.version,
            schema,
            before.partition_days,
            retained_folders | new_folders,
            built_from or {},
        )
        if after != before or not before.version:
            after = replace(after, version=before.version + 1)
            self._files.publish_text(
                _commit_file_path(after.version), json.dumps(asdict(after))
            )
        self._update_catalog(after)
        return after

    def _update_catalog(self, current: Snapshot) -> None:
        """Sync the catalog entry. Also runs after a no-op upsert, as the previous job may have failed before this step."""
        catalog_version = self._entry.version()
        if catalog_version is not None and catalog_version != current.version:
            changed_partitions = current.changed_since(self.snapshot(catalog_version))
            self._entry.update(
                current.version,
                {
                    partition_id: current.folders.get(partition_id)
                    for partition_id in changed_partitions
                },
            )

    def _placed(self, df: DataFrame, snapshot: Snapshot) -> DataFrame:
        """Rebalance by day and sort for writing. This splits skewed days across tasks and coalesces small ones."""
        df = self._conformed(df)
        if not self.layout.time:
            return df
        rebalanced_df = (
            df.withColumn("day", self.layout.partition(1))
            .hint("rebalance", "day")
            .drop("day")
        )
        return rebalanced_df.sortWithinPartitions(
            self.layout.partition(snapshot.partition_days), *self.layout.key
        )

    def _write(self, df: DataFrame, partition_days: int) -> dict[int, str]:
        """Write ``df`` to a new folder without repartitioning, and return the folder of each partition written."""
        folder = f"data/{uuid.uuid4().hex}"
        spark = df.sparkSession
        with (
            releasing_shuffles(spark),
            override_setting(spark, *_MAX_FILE_WRITERS_SETTING),
        ):
            if self.layout.time:
                output_df = df.withColumn("part", self.layout.partition(partition_days))
                output_df.write.options(**_WRITE_OPTIONS).partitionBy("part").parquet(
                    self._files.location(folder)
                )
            else:
                df.write.options(**_WRITE_OPTIONS).parquet(
                    self._files.location(f"{folder}/part=0")
                )
        return self._written(folder)

    def _written(self, folder: str) -> dict[int, str]:
        names = [
            name for name in self._files.names_in(folder) if name.startswith("part=")
        ]
        return {int(name.removeprefix("part=")): f"{folder}/{name}" for name in names}


def _is_newer(order_columns: Sequence[str]) -> Column:
    new, old = (
        struct(*(f"{side}.{name}" for name in order_columns)) for side in ("new", "old")
    )
    return new > old if order_columns else lit(True)


def _is_changed(update_condition: Column) -> Column:
    return expr("new IS NULL OR old IS NULL") | expr("new <> old") & update_condition


def _compute_changes(
    batch: DataFrame, matched_df: DataFrame, key: list[str], is_changed: Column
) -> DataFrame:
    """Return the inserts and updates, flagged ``incoming``, and the deletes: matched stored rows with no batch row.

    ``displaces`` is true for updates and deletes, which supersede a stored row.
    """
    row_struct = struct(*batch.columns)
    new_df = batch.select(*key, row_struct.alias("new"))
    old_df = matched_df.select(*key, row_struct.alias("old"))
    changes_df = new_df.join(old_df, key, "full").where(is_changed)
    flag_exprs = "new IS NOT NULL AS incoming", "old IS NOT NULL AS displaces"
    return changes_df.withColumn("row", expr("nvl(new, old)")).selectExpr(
        "row.*", *flag_exprs
    )


def _commit_file_path(version: int) -> str:
    return f"commits/{version:010d}.json"
