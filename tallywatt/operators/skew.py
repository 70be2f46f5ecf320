"""Detect hot keys that would overload a task, and salt each one in proportion to its share of the rows.

Hot keys are found with a frequent-items sketch. It reads only the key columns and shuffles no input rows, so it runs
on the raw table: validation and version selection barely change an account's share.
"""

import math
from collections.abc import Mapping, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

# Number of salts per key when the key distribution is unknown.
SALTS = 16

# Name of the salt column on rows that are already salted.
SALT = "salt"

# Maximum number of equal splits of a table, which bounds the sketch size and the number of hot keys.
_MOST_PIECES = 4096

# With this many counters per split, the sketch overestimates a count by at most a tenth of a split.
_COUNTERS_A_PIECE = 32
_MERGING_TASKS = 64


class Salting:
    """Salt counts for the values of ``keys``, looked up in ``hot`` by key fingerprint and defaulting to ``usual``.

    For rows that are already salted, ``stored_as`` names the salt column.
    """

    def __init__(
        self,
        keys: Sequence[str],
        hot: Mapping[int, int],
        usual: int = 1,
        stored_as: str | None = None,
    ) -> None:
        self.keys = keys
        self._hot = hot
        self._usual = usual
        self._stored_as = stored_as

    @property
    def hot(self) -> Mapping[int, int]:
        """The salt count for each hot key's fingerprint, most frequent key first."""
        return self._hot

    def salt(self, *spread_by: Column | str) -> Column:
        """Return each row's salt. Rows with the same key and ``spread_by`` values get the same salt."""
        if self._stored_as:
            return col(self._stored_as)
        return pmod(xxhash64(*spread_by), self._salts()).cast("int")

    def as_stored(self) -> "Salting":
        """Return an equivalent salting that reads each row's salt from the ``SALT`` column."""
        return Salting(self.keys, self.hot, self._usual, stored_as=SALT)

    def every_salt(self) -> Column:
        """Return an expression that replicates each row once per salt of its key."""
        return explode(sequence(lit(0), self._salts() - 1))

    def _salts(self) -> Column:
        if not self.hot:
            return lit(self._usual)
        # Map lookups are linear scans, so check hash set membership first and look up only the hot keys.
        key_hash = fingerprint(self.keys)
        map_entries = ", ".join(
            f"{hot_hash}L, {num_salts}" for hot_hash, num_salts in self.hot.items()
        )
        return when(
            key_hash.isin(*self.hot), expr(f"map({map_entries})")[key_hash]
        ).otherwise(self._usual)


EVENLY = Salting((), {}, SALTS)


class SketchedSalting(Salting):
    """Salting that gives each key of ``rows`` enough salts for each salt to fill at most half a partition.

    The sketch is computed once, when a join first needs it. ``partitions`` defaults to the shuffle partition count.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str] = ("account_id",),
        partitions: int | None = None,
    ) -> None:
        super().__init__(keys, {})
        self._rows, self._partitions = rows, partitions

    @cached_property
    def hot(self) -> Mapping[int, int]:
        num_partitions = self._partitions or int(
            self._rows.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        num_splits = min(2 * num_partitions, _MOST_PIECES)
        total_rows, estimates = frequent_keys(self._rows, self.keys, num_splits)
        return {
            key_hash: math.ceil(count * num_splits / total_rows)
            for key_hash, count in estimates.items()
        }


def fingerprint(keys: Sequence[str]) -> Column:
    """Hash a row's key columns to a single value that is independent of their integer types."""
    return xxhash64(lit(0), *(col(name).cast("string") for name in keys))


def frequent_keys(
    rows: DataFrame, keys: Sequence[str], pieces: int
) -> tuple[int, dict[int, int]]:
    """Return the total row count and, by fingerprint, estimated counts for keys with over ``1 / pieces`` of the rows.

    There are no false negatives, and counts are never underestimated. Per-task sketches are merged in two stages so
    that no single task has to read them all.
    """
    num_counters = _COUNTERS_A_PIECE * pieces
    hashed_df = rows.select(
        fingerprint(keys).alias("key"),
        (spark_partition_id() % _MERGING_TASKS).alias("lane"),
    )
    sketches_df = hashed_df.groupBy("lane").agg(
        expr(f"approx_top_k_accumulate(key, {num_counters}) AS sketch"),
        F.count("*").alias("rows"),
    )
    top_k_expr = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {num_counters}), {2 * pieces})"
    )
    # Spark can't combine zero sketches. Grouping by a constant avoids that, as an empty table then has no groups.
    total_rows, top_keys = sketches_df.groupBy(lit(True)).agg(
        F.sum("rows"), top_k_expr
    ).drop("true").first() or (0, [])
    return total_rows, {
        key_hash: count for key_hash, count in top_keys if count * pieces > total_rows
    }


def find_hot_keys(rows: DataFrame, keys: Sequence[str], pieces: int) -> DataFrame:
    """Return the keys with over ``1 / pieces`` of the rows, with their exact ``rows`` count and required ``salts``.

    Only the candidate keys found by the sketch are counted.
    """
    total_rows, estimates = frequent_keys(rows, keys, pieces)
    counts_df = (
        rows.where(fingerprint(keys).isin(*estimates))
        .groupBy(*keys)
        .agg(F.count("*").alias("rows"))
    )
    num_salts = expr(f"(rows * {pieces} + {total_rows - 1}) div {max(total_rows, 1)}")
    return counts_df.withColumn("salts", num_salts).where("salts > 1")
