"""Merge a batch into stored time series, shuffling only the (series, day) groups present on both sides.

Those groups are shuffled once, in order, so the shuffle data compresses well and the output matches the table layout.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, lit

from tallywatt.functions.clock import clamped_time_bucket
from tallywatt.operators.joins import MAY_MATCH, add_bloom_filter_flag
from tallywatt.operators.placement import UTC_DAY, repartition_by_day
from tallywatt.scratch import Scratch

# Number of concurrent sorts that buffer each row in a comparison task.
_SORTS = 2


class SeriesMerge:
    """Merge ``source_df`` into ``target_df``. A source row is an upsert if ``incoming`` is true, otherwise a delete.

    ``series`` and ``time`` are columns of ``key``. An incoming row replaces a stored one if ``change_condition``,
    an expression over the ``new`` and ``old`` structs, is true. Keys that contain a null never match.
    """

    def __init__(
        self,
        source_df: DataFrame,
        target_df: DataFrame,
        key: Sequence[str],
        series: Sequence[str],
        time: str,
        change_condition: Column,
        scratch: Scratch,
    ) -> None:
        self._requests = source_df
        self._key = key
        self._time = time
        self._columns = source_df.drop("incoming").columns
        grouped_by_day = self._beside_requests(target_df).groupBy(*series, UTC_DAY)
        counts_df = grouped_by_day.agg(
            count("*").alias("rows"), count("is_stored").alias("stored_rows")
        )
        shared_days_df = scratch.table(
            counts_df.where("0 < stored_rows AND stored_rows < rows")
        )
        self._shared_days = shared_days_df.select(*series, UTC_DAY)
        self._day_count, row_count = shared_days_df.selectExpr(
            "count(*)", "nvl(sum(rows), 0)"
        ).first()

        flagged_df = self._marked(target_df)
        self.appended = flagged_df.where("incoming AND NOT contested").select(
            *self._columns
        )
        candidates_df = flagged_df.where("contested").select(
            *self._columns, "incoming", "is_stored"
        )
        resolved_df = self._decide(
            repartition_by_day(candidates_df, key, _SORTS * row_count, time),
            change_condition,
        )
        self._decided = (
            scratch.table(resolved_df) if row_count else resolved_df.limit(0)
        )

    def changes(self) -> DataFrame:
        """Return all upserted and deleted rows. ``appended`` rows had no match and keep the batch's partitioning."""
        return (
            self._decided.where("changed").select(*self._columns).union(self.appended)
        )

    def compared(self) -> DataFrame:
        """Return the post-merge rows of the shuffled days, both existing and new, partitioned by day."""
        return self._decided.where("remains").select(*self._columns)

    def bystanders(self, target_df: DataFrame) -> DataFrame:
        """Return the rows of ``target_df`` that the merge didn't shuffle, preserving their partitioning."""
        return (
            self._marked(target_df)
            .where("is_stored AND NOT contested")
            .select(*self._columns)
        )

    def _beside_requests(self, target_df: DataFrame) -> DataFrame:
        combined_df = self._requests.unionByName(
            target_df.withColumn("is_stored", lit(True)), allowMissingColumns=True
        )
        return combined_df.withColumn(UTC_DAY, clamped_time_bucket(self._time))

    def _marked(self, target_df: DataFrame) -> DataFrame:
        """Flag rows that may match. Both sides use the same Bloom filter, so a false positive flags the whole day."""
        combined_df = self._beside_requests(target_df)
        if not self._day_count:
            return combined_df.withColumn("contested", lit(False))
        conditions = [MAY_MATCH, *(f"{name} IS NOT NULL" for name in self._key)]
        return add_bloom_filter_flag(
            combined_df, self._shared_days, self._day_count
        ).withColumn("contested", expr(" AND ".join(conditions)))

    def _decide(self, placed: DataFrame, change_condition: Column) -> DataFrame:
        """Pair each key's rows as a full outer join would. Its stored rows are kept unless any pair has changed."""
        partition_cols = [UTC_DAY, *self._key]
        row_struct = f"struct({', '.join(self._columns)})"
        over_clause = f"OVER (PARTITION BY {', '.join(partition_cols)})"
        windowed_df = placed.selectExpr(
            "*",
            f"collect_list(IF(incoming, {row_struct}, NULL)) {over_clause} AS rivals",
            f"count(is_stored) {over_clause} AS holders",
            f"bool_or(is_stored IS NULL) {over_clause} AS requested",
        )
        pairs_df = windowed_df.where(
            "is_stored OR incoming AND holders = 0"
        ).selectExpr(
            *partition_cols,
            "requested",
            f"IF(is_stored, {row_struct}, NULL) AS old",
            f"posexplode_outer(IF(is_stored, rivals, array({row_struct}))) AS (rival_no, new)",
        )
        return (
            pairs_df.withColumn(
                "changed", (col("requested") & change_condition).eqNullSafe(True)
            )
            .selectExpr(
                "*",
                "IF(changed, nvl(new, old), old) AS row",
                "NOT changed OR new IS NOT NULL AS remains",
            )
            .withColumn("displaced", expr(f"bool_or(changed) {over_clause}"))
            .where("changed OR NOT displaced AND nvl(rival_no, 0) = 0")
            .select("row.*", "changed", "remains")
        )
