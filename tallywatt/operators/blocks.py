"""Per-reading aggregation that shuffles only one row for every few hours of a supply's readings.

Nearly every reading has a unique key, so a plain ``groupBy`` shuffles as many rows as it reads and spreads
each supply's day across all partitions. Here, consecutive half hours are packed into the *slots* of one *block*
row with a fixed number of fields. Duplicates and versions are still combined map-side, keys are shuffled once
per block, and adjacent readings stay together, so downstream daily or monthly sums also benefit from partial
aggregation. Any interval that isn't an aligned half hour becomes a block with a single occupied slot.

When the readings will be joined to agreements too large to broadcast, pass a ``salting`` to repartition them while
still packed. The output is then partitioned by account, fuel and ``SALT``, so that join doesn't shuffle them again.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, when

from tallywatt.functions.clock import HALF_HOUR, HALF_HOURS_PER_DAY, time_bucket
from tallywatt.operators.placement import UTC_DAY, repartition_by_day
from tallywatt.operators.skew import SALT, Salting
from tallywatt.operators.tariffs import ACCOUNT_FUEL_KEY
from tallywatt.schemas import INTERVAL_COLUMNS

# More slots would push the widest aggregations past Spark's 100-field limit for whole-stage code generation.
SLOTS_PER_BLOCK = 12


def is_aligned_half_hour() -> Column:
    """Return whether a reading starts on a half-hour boundary and lasts exactly half an hour."""
    return expr(
        f"interval_start % {HALF_HOUR} = 0 AND try_subtract(interval_end, interval_start) = {HALF_HOUR}"
    )


def aggregate_per_reading(
    valid_readings: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    salting: Salting | None = None,
) -> DataFrame:
    """Compute named SQL aggregates over valid readings, grouped by ``keys`` and interval.

    A string-typed aggregate forces a sort-based aggregation. Blocks give no benefit in that case and are skipped.
    """
    aggregated = valid_readings.groupBy(*keys, *INTERVAL_COLUMNS).agg(
        *(expr(f"{sql} AS {name}") for name, sql in aggregates.items())
    )
    if any(
        dtype == "string" for name, dtype in aggregated.dtypes if name in aggregates
    ):
        return dealt(aggregated, salting)
    return _unpack_blocks(
        _pack_blocks(valid_readings, keys, aggregates), keys, aggregates, salting
    )


def get_latest_per_reading(
    valid_readings: DataFrame,
    keys: Sequence[str],
    label_column: str,
    value_column: str,
    order_column: str,
    salting: Salting | None = None,
    placed: bool = False,
) -> DataFrame:
    """Return the string label and value of each reading's latest version. Only duplicates may tie on ``order_column``.

    Aggregating a string would make Spark sort all rows on both sides of the shuffle. Instead, the label is part of the
    block key and only the blocks are sorted, to clear the slots for which another label has a later version. With
    ``placed``, the same shuffle also partitions the readings by day to match the table's storage layout.
    """
    aggregates = {
        value_column: f"max_by({value_column}, {order_column})",
        order_column: f"max({order_column})",
    }
    blocks = _pack_blocks(valid_readings, [*keys, label_column], aggregates)
    partition_keys = keys
    if placed:
        blocks = repartition_by_day(blocks, keys, valid_readings.count(), "first_start")
        partition_keys = [UTC_DAY, *keys]
    block_window = (
        f"OVER (PARTITION BY {', '.join(partition_keys)}, first_start, first_end)"
    )
    latest_slot_bits = (
        f"IF({order_column}[{slot}] = max({order_column}[{slot}]) {block_window}, {1 << slot}, 0)"
        for slot in range(SLOTS_PER_BLOCK)
    )
    blocks = blocks.withColumn("used", expr(" + ".join(latest_slot_bits)))
    return _unpack_blocks(blocks, [*keys, label_column], aggregates, salting)


def deduplicate_intervals(
    valid_readings: DataFrame, keys: Sequence[str], salting: Salting | None = None
) -> DataFrame:
    """Return the distinct intervals per key. With no values to store, a slot is one bit, so a block holds a whole day."""
    return _unpack_blocks(
        _pack_blocks(valid_readings, keys, {}, HALF_HOURS_PER_DAY),
        keys,
        (),
        salting,
        HALF_HOURS_PER_DAY,
    )


def dealt(
    df: DataFrame, salting: Salting | None, start_column: str = "interval_start"
) -> DataFrame:
    """Add ``SALT`` and repartition by account, fuel and salt for downstream joins. No-op if ``salting`` is None."""
    if salting is None:
        return df
    return df.withColumn(SALT, salting.salt("meter_point", start_column)).repartition(
        *ACCOUNT_FUEL_KEY, SALT
    )


def _pack_blocks(
    valid_readings: DataFrame,
    keys: Sequence[str],
    aggregates: Mapping[str, str],
    num_slots: int = SLOTS_PER_BLOCK,
) -> DataFrame:
    slot = when(
        is_aligned_half_hour(), time_bucket("interval_start", HALF_HOUR) % num_slots
    ).otherwise(0)
    slot_arrays = [
        _aggregate_per_slot(sql).alias(name) for name, sql in aggregates.items()
    ]
    return (
        valid_readings.withColumn("slot", slot.cast("int"))
        .groupBy(
            *keys,
            expr(f"interval_start - slot * {HALF_HOUR} AS first_start"),
            expr(f"interval_end - slot * {HALF_HOUR} AS first_end"),
        )
        .agg(expr("bit_or(shiftleft(1L, slot)) AS used"), *slot_arrays)
    )


def _unpack_blocks(
    blocks: DataFrame,
    keys: Sequence[str],
    value_columns: Iterable[str],
    salting: Salting | None,
    num_slots: int = SLOTS_PER_BLOCK,
) -> DataFrame:
    if salting:
        blocks = dealt(blocks, salting, "first_start")
        keys = [*keys, SALT]
    return (
        blocks.selectExpr("*", f"explode(sequence(0, {num_slots - 1})) AS slot")
        .where("getbit(used, slot) = 1")
        .selectExpr(
            *keys,
            f"first_start + slot * {HALF_HOUR} AS interval_start",
            f"first_end + slot * {HALF_HOUR} AS interval_end",
            *(f"get({name}, slot) AS {name}" for name in value_columns),
        )
    )


def _aggregate_per_slot(aggregate: str) -> Column:
    return expr(
        f"array({', '.join(f'{aggregate} FILTER (WHERE slot = {slot})' for slot in range(SLOTS_PER_BLOCK))})"
    )
