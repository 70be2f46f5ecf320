"""Equi-join helpers that keep partitions balanced regardless of input size or key skew."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    col,
    explode,
    expr,
    lit,
    sequence,
    shiftrightunsigned,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType, StringType, StructType

from tallywatt.functions.clock import HALF_HOURS_PER_DAY, clamped_time_bucket
from tallywatt.operators.placement import repartition_by_keys
from tallywatt.operators.skew import Salting, SketchedSalting
from tallywatt.session import checkpoint_to_shared_dir

BROADCAST_BYTES_SETTING = "spark.tallywatt.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 256 << 20

# Estimated sizes in a broadcast hash table: the per-row overhead, and a string field such as a code, serial or comment.
_ROW_BYTES = 48
_TEXT_BYTES = 48

# The flag column added by ``add_bloom_filter_flag``.
MAY_MATCH = "may_match"

# Each key sets five bits in one word of the Bloom filter. At four keys per word, the false positive rate is under 1%.
_BLOOM_KEYS_PER_WORD = 4
_BLOOM_WORD_BYTES = _ROW_BYTES + 24
_BLOOM_MASK_SQL = " | ".join(
    f"shiftleft(1L, int(shiftright(key_hash, {6 * i}) & 63))" for i in range(5)
)


def fits_broadcast(df: DataFrame, at_most: int) -> bool:
    """Return whether ``at_most`` rows of ``df``, at their estimated width, fit the session's broadcast limit."""
    return at_most * (_ROW_BYTES + _width(df.schema)) <= _get_broadcast_limit(df)


def _get_broadcast_limit(df: DataFrame) -> int:
    return int(
        df.sparkSession.conf.get(BROADCAST_BYTES_SETTING, str(DEFAULT_BROADCAST_BYTES))
    )


def _width(data_type: DataType) -> int:
    if isinstance(data_type, StructType):
        return 8 + sum(_width(field.dataType) for field in data_type)
    if isinstance(data_type, ArrayType):
        return 16 + HALF_HOURS_PER_DAY * _width(data_type.elementType)
    return _TEXT_BYTES if isinstance(data_type, StringType) else 8


def broadcast_if_small(df: DataFrame, at_most: int) -> DataFrame:
    """Add a broadcast hint to ``df`` if ``at_most`` rows fit the broadcast limit; otherwise the join shuffles."""
    return broadcast(df) if fits_broadcast(df, at_most) else df


def add_bloom_filter_flag(df: DataFrame, keys_df: DataFrame, at_most: int) -> DataFrame:
    """Add ``MAY_MATCH``, which is true for every row whose key is in ``keys_df`` and for a few false positives.

    A Bloom filter sized for ``at_most`` keys is broadcast, so ``df`` isn't shuffled. The filter is capped at the
    broadcast limit; beyond that, more keys only raise the false positive rate.
    """
    num_words = min(
        at_most // _BLOOM_KEYS_PER_WORD + 1,
        _get_broadcast_limit(df) // _BLOOM_WORD_BYTES,
    )
    if num_words < 1:
        return df.withColumn(MAY_MATCH, lit(True))
    key_hash = xxhash64(
        *(col(name).try_cast(df.schema[name].dataType) for name in keys_df.columns)
    )
    word_index = shiftrightunsigned("key_hash", 30) % num_words
    bit_mask = expr(_BLOOM_MASK_SQL)
    hashes = keys_df.select(key_hash.alias("key_hash"))
    bloom_filter = hashes.groupBy(word_index.alias("bloom_word")).agg(
        bit_or(bit_mask).alias("bloom_bits")
    )
    probed_df = df.withColumn("key_hash", key_hash).join(
        broadcast(bloom_filter), word_index == col("bloom_word"), "left"
    )
    all_bits_set = col("bloom_bits").bitwiseAND(bit_mask).eqNullSafe(bit_mask)
    return probed_df.select(*df.columns, all_bits_set.alias(MAY_MATCH))


def semi_join_keys(df: DataFrame, keys_df: DataFrame, at_most: int) -> DataFrame:
    """Return the rows whose key is in ``keys_df``, which has up to ``at_most`` rows. Few non-matching rows are shuffled."""
    if fits_broadcast(keys_df, at_most):
        return df.join(broadcast(keys_df), keys_df.columns, "left_semi")
    return _join_bloom_candidates(
        add_bloom_filter_flag(df, keys_df, at_most), keys_df, at_most, "left_semi"
    )


def anti_join_keys(df: DataFrame, keys_df: DataFrame, at_most: int) -> DataFrame:
    """Return the stored rows that ``semi_join_keys`` excludes. Nearly all keep their partition and sort order."""
    if fits_broadcast(keys_df, at_most):
        return df.join(broadcast(keys_df), keys_df.columns, "left_anti")
    flagged_df = add_bloom_filter_flag(df, keys_df, at_most)
    unmatched_df = flagged_df.where(~col(MAY_MATCH)).drop(MAY_MATCH)
    return unmatched_df.unionByName(
        _join_bloom_candidates(flagged_df, keys_df, at_most, "left_anti").hint(
            "rebalance"
        )
    )


def _join_bloom_candidates(
    flagged_df: DataFrame, keys_df: DataFrame, at_most: int, how: str
) -> DataFrame:
    keys = keys_df.columns
    candidates = flagged_df.where(MAY_MATCH).drop(MAY_MATCH)
    return repartition_by_keys(candidates, keys, at_most).join(
        repartition_by_keys(keys_df, keys, at_most), keys, how
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    on: Column,
    at_most: int,
    keys: Sequence[str],
    spread_by: Sequence[str],
    salting: Salting | None = None,
) -> DataFrame:
    """Left-join a much larger fact table to a dimension of up to ``at_most`` rows. ``on`` must equate both sides' ``keys``.

    A small dimension is broadcast. Otherwise the facts of each hot key are salted by the ``spread_by`` columns, and
    only the dimension rows of hot keys are replicated. Adaptive query execution picks the join strategy and splits
    any partitions that are still too large. Without a ``salting`` over a subset of the keys, hot keys are detected
    by sketching the facts, which evaluates them twice: pass one unless they are read directly from storage.
    """
    if fits_broadcast(dimension, at_most):
        return facts.join(broadcast(dimension), on, "left")
    salting = salting or SketchedSalting(facts, keys)
    salted_facts = facts.withColumn("fact_salt", salting.salt(*spread_by))
    replicated_dimension = dimension.withColumn("copy_salt", salting.every_salt())
    return salted_facts.join(
        replicated_dimension, on & expr("fact_salt = copy_salt"), "left"
    ).drop("fact_salt", "copy_salt")


class SpanIndex:
    """An index of time spans by ``keys``, for range joins that find the readings fully contained in each span.

    Spans are bucketed by day and joined only to readings in the same bucket, which also splits a hot key by day.
    They are checkpointed once, counted, and broadcast if small enough.
    """

    def __init__(
        self, spans: DataFrame, keys: Sequence[str], start: str, end: str
    ) -> None:
        self._spans = checkpoint_to_shared_dir(spans)
        self._keys = keys
        bucketed_df = self._spans.withColumn(
            "cell",
            explode(sequence(clamped_time_bucket(start), clamped_time_bucket(end))),
        )
        self._days = broadcast_if_small(bucketed_df, bucketed_df.count()).alias("span")
        self._inside = [
            *(expr(f"span.{key} = reading.{key}") for key in keys),
            col("span.cell") == clamped_time_bucket("reading.interval_start"),
            expr(
                f"reading.interval_start >= span.{start} AND reading.interval_end <= span.{end}"
            ),
        ]

    def keep_inside(self, readings: DataFrame) -> DataFrame:
        """Filter to the readings contained in any span. Apply this early to reduce the input to later steps."""
        return readings.alias("reading").join(self._days, self._inside, "left_semi")

    def totals(self, readings: DataFrame, *aggregates: Column) -> DataFrame:
        """Return every span with ``aggregates`` over the readings it contains. Each group also includes one row of nulls."""
        joined_df = readings.alias("reading").join(self._days, self._inside)
        span_readings = joined_df.selectExpr(
            *(f"span.{name}" for name in self._spans.columns),
            *(f"reading.{name}" for name in readings.columns if name not in self._keys),
        )
        return (
            span_readings.unionByName(self._spans, allowMissingColumns=True)
            .groupBy(*self._spans.columns)
            .agg(*aggregates)
        )
