"""Merge intervals, find the gaps between them, and measure how much of a reading they cover."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    expr,
    greatest,
    lag,
    lit,
    sequence,
    stack,
    when,
)

from tallywatt.functions.clock import DAY, floor_to, clamped_time_bucket
from tallywatt.schemas import INTERVAL_COLUMNS

_SWEEP_BUCKET_SECONDS = 7 * DAY


def merge_intervals(
    intervals: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    sums: Sequence[str] = (),
    bridge: int = 0,
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``bridge`` seconds apart, summing the ``sums`` columns.

    Intervals that start in the same ``bridge``-sized bucket are pre-aggregated before the shuffle, and each day is
    then merged separately. The final merge of a hot key therefore handles only a few rows per day in one task.
    """
    preaggregated_df = intervals.groupBy(*keys, floor_to(start_col, bridge + 1)).agg(
        *_merge_aggregates(start_col, end_col, sums)
    )
    bucketed_df = preaggregated_df.withColumn("cell", clamped_time_bucket(start_col))
    daily_merged_df = _merge_overlapping(
        bucketed_df, [*keys, "cell"], start_col, end_col, sums, bridge
    )
    return _merge_overlapping(daily_merged_df, keys, start_col, end_col, sums, bridge)


def find_interval_gaps(
    merged_intervals: DataFrame, keys: Sequence[str], start_col: str, end_col: str
) -> DataFrame:
    """Return the gaps ``[gap_start, gap_end)`` between each key's merged intervals."""
    previous_end = lag(end_col).over(Window.partitionBy(*keys).orderBy(start_col))
    gaps = merged_intervals.select(
        *keys, previous_end.alias("gap_start"), col(start_col).alias("gap_end")
    )
    return gaps.where("gap_start < gap_end")


def with_covered_seconds(
    readings: DataFrame, covering_intervals: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``covered_seconds``, each distinct reading's overlap with the union of its key's ``covering_intervals``.

    This avoids a pairwise range join. A sweep line over each key and week tracks the cumulative covered seconds,
    and a reading's coverage is the difference between the values at its two endpoints.
    """
    first_week, last_week = (
        clamped_time_bucket(bound, _SWEEP_BUCKET_SECONDS)
        for bound in ("interval_start", col("interval_end") - 1)
    )

    def explode_weeks(df: DataFrame) -> DataFrame:
        return df.where("interval_start < interval_end").withColumn(
            "week", explode(sequence(first_week, last_week))
        )

    week = col("week")
    clipped_start = when(week == first_week, col("interval_start")).otherwise(
        week * _SWEEP_BUCKET_SECONDS
    )
    clipped_end = when(week == last_week, col("interval_end")).otherwise(
        (week + 1) * _SWEEP_BUCKET_SECONDS
    )
    endpoints = stack(lit(2), clipped_start, lit(-1), clipped_end, lit(1)).alias(
        "instant", "sign"
    )
    reading_events = explode_weeks(readings).select(
        *keys, *INTERVAL_COLUMNS, "week", endpoints
    )
    coverage_events = explode_weeks(covering_intervals).selectExpr(
        *keys, "week", "interval_start AS instant", "interval_end AS until"
    )

    sweep_window = Window.partitionBy(*keys, "week").orderBy("instant", "until")
    preceding_window = sweep_window.rowsBetween(Window.unboundedPreceding, -1)
    high_water_mark = greatest(F.max("until").over(preceding_window), "instant")
    cumulative_coverage = F.sum(greatest(col("until") - col("reached"), lit(0))).over(
        preceding_window
    )
    events = reading_events.unionByName(
        coverage_events, allowMissingColumns=True
    ).withColumn("reached", high_water_mark)
    cumulative_df = events.withColumn(
        "so_far", coalesce(cumulative_coverage, lit(0)) - expr("reached - instant")
    )
    coverage = cumulative_df.where("sign IS NOT NULL").groupBy(*keys, *INTERVAL_COLUMNS)
    coverage = coverage.agg(expr("sum(sign * so_far) AS covered_seconds"))
    return readings.join(coverage, [*keys, *INTERVAL_COLUMNS], "left").fillna(
        {"covered_seconds": 0}
    )


def _merge_overlapping(
    df: DataFrame,
    keys: Sequence[str],
    start_col: str,
    end_col: str,
    sums: Sequence[str],
    bridge: int,
) -> DataFrame:
    ordered_window = Window.partitionBy(*keys).orderBy(start_col)
    max_previous_end = F.max(end_col).over(
        ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        df.withColumn("after_break", col(start_col) - bridge > max_previous_end)
        .withColumn("run", count_if("after_break").over(ordered_window))
        .groupBy(*keys, "run")
        .agg(*_merge_aggregates(start_col, end_col, sums))
        .drop("run")
    )


def _merge_aggregates(
    start_col: str, end_col: str, sums: Sequence[str]
) -> list[Column]:
    return [
        F.min(start_col).alias(start_col),
        F.max(end_col).alias(end_col),
        *(F.sum(name).alias(name) for name in sums),
    ]
