"""Operators for dispatches (planned EV charging periods) and the off-peak overnight core hours."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, concat_ws, count, lit, pmod, unix_seconds, when
from pyspark.sql.types import StringType, TimestampNTZType, TimestampType

from tallywatt.functions.clock import (
    DAY,
    HALF_HOUR,
    HOUR,
    seconds_to_timestamp_ntz,
    format_iso_utc,
    parse_local_instant,
)
from tallywatt.functions.money import sum_or_zero
from tallywatt.operators.intervals import merge_intervals
from tallywatt.operators.joins import SpanIndex
from tallywatt.operators.readings import filter_by_fuel
from tallywatt.schemas import (
    ELECTRICITY,
    KWH_SUM_DECIMAL,
    METER_POINT_KEY,
    PENCE_SUM_DECIMAL,
)

# Core hours run from 23:30 to 05:30 (exclusive), in UTC all year.
CORE_START = 23 * HOUR + HALF_HOUR
CORE_LENGTH = 6 * HOUR

_EXTEND_BY_SLOTS_SQL = """
    aggregate(
        sort_array(filter(coalesce(slots, array()), slot -> slot.start_at IS NOT NULL AND slot.end_at IS NOT NULL)),
        struct(end_at AS extended_end, 0 AS slots_taken),
        (plan, slot) -> IF(
            plan.extended_end <= slot.start_at,
            struct(slot.end_at AS extended_end, plan.slots_taken + 1 AS slots_taken),
            plan))
"""


def with_epoch_bounds(dispatches: DataFrame) -> DataFrame:
    """Convert ISO string or timestamp bounds to epoch seconds. Values without a time zone are treated as UTC."""

    def to_epoch_seconds(col_name: str) -> Column:
        match dispatches.schema[col_name].dataType:
            case StringType():
                return parse_local_instant(col(col_name), "UTC")
            case TimestampType():
                return unix_seconds(col_name)
            case TimestampNTZType():
                return (col(col_name) - seconds_to_timestamp_ntz(lit(0))).cast("bigint")
            case _:
                return col(col_name).cast("bigint")

    return dispatches.withColumns(
        {col_name: to_epoch_seconds(col_name) for col_name in ("start_at", "end_at")}
    )


def _seconds_since_core_start(time_col: str) -> Column:
    return pmod(col(time_col) - CORE_START, lit(DAY))


def _is_in_core_hours(time_col: str) -> Column:
    return _seconds_since_core_start(time_col) < CORE_LENGTH


def _snap_bound(time_col: str, core_offset_seconds: int) -> Column:
    snapped_time = (
        col(time_col) - _seconds_since_core_start(time_col) + core_offset_seconds
    )
    return when(_is_in_core_hours(time_col), snapped_time).otherwise(col(time_col))


def flag_core_hours(dispatches: DataFrame) -> DataFrame:
    """Flag whether each dispatch starts and ends in core hours. The two bounds are checked independently."""
    return (
        with_epoch_bounds(dispatches)
        .select("dispatch_id", "account_id", "start_at", "end_at")
        .distinct()
        .withColumns(
            {
                "start_in_core": _is_in_core_hours("start_at"),
                "end_in_core": _is_in_core_hours("end_at"),
            }
        )
    )


def snap_to_core_hours(dispatches: DataFrame) -> DataFrame:
    """Snap each valid dispatch's start and end outward to the bounds of the core period they fall in, if any."""
    return (
        with_epoch_bounds(dispatches)
        .where("start_at <= end_at")
        .select(
            "dispatch_id",
            *METER_POINT_KEY,
            _snap_bound("start_at", 0).alias("snapped_start"),
            _snap_bound("end_at", CORE_LENGTH).alias("snapped_end"),
        )
        .distinct()
        .withColumn(
            "label",
            concat_ws(
                " ~> ", format_iso_utc("snapped_start"), format_iso_utc("snapped_end")
            ),
        )
    )


def extend_dispatches(dispatches: DataFrame) -> DataFrame:
    """Extend each dispatch by its offered slots, in chronological order.

    A slot is applied if it starts at or after the current end, regardless of the gap. Overlapping slots are ignored.
    """
    dispatch_cols = ["dispatch_id", "account_id", "start_at", "end_at"]
    return (
        with_epoch_bounds(dispatches)
        .selectExpr(*dispatch_cols, f"{_EXTEND_BY_SLOTS_SQL} AS plan")
        .selectExpr(
            *dispatch_cols,
            "plan.extended_end",
            "plan.slots_taken",
            "plan.slots_taken > 0 AS extended",
        )
        .distinct()
    )


def build_charging_windows(dispatches: DataFrame) -> SpanIndex:
    """Merge each meter point's overlapping or adjacent snapped dispatches into charging windows."""
    snapped_df = snap_to_core_hours(dispatches).selectExpr(
        *METER_POINT_KEY,
        "snapped_start AS window_start",
        "snapped_end AS window_end",
        "1L AS dispatches",
    )
    bound_cols = ("window_start", "window_end")
    windows = merge_intervals(
        snapped_df.where("window_start < window_end"),
        METER_POINT_KEY,
        *bound_cols,
        sums=["dispatches"],
    )
    return SpanIndex(windows, METER_POINT_KEY, *bound_cols)


def compute_window_costs(windows: SpanIndex, usage: DataFrame) -> DataFrame:
    """Aggregate the billed electricity fully contained in each window from ``build_charging_windows``."""
    return windows.totals(
        filter_by_fuel(usage, ELECTRICITY),
        count("interval_start").alias("readings"),
        sum_or_zero("consumption", KWH_SUM_DECIMAL).alias("kwh"),
        sum_or_zero("reduced_price_inc_vat", PENCE_SUM_DECIMAL).alias("cost_pence"),
    )
