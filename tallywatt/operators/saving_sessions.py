"""Measure saving sessions, which reward an account for using less electricity than usual for an hour or two."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, sequence

from tallywatt.functions.clock import DAY, HOUR, clamped_time_bucket
from tallywatt.functions.money import rounded_ratio
from tallywatt.operators.joins import SpanIndex, broadcast_if_small
from tallywatt.operators.readings import get_latest_settled, filter_by_fuel
from tallywatt.schemas import (
    ELECTRICITY,
    INTERVAL_COLUMNS,
    KWH_SUM_DECIMAL,
    OPEN_END_EPOCH,
)

BASELINE_DAYS = 10

_SESSION_KEY = ("account_id", "start_at", "end_at")


def compute_saving_session_reduction(
    sessions: DataFrame, raw_df: DataFrame
) -> DataFrame:
    """Compare an account's settled electricity usage in each session with the same hours on the preceding days.

    Usage is first summed across each account's meter points, and sessions are deduplicated by account and
    time range, so a hot account doesn't skew the join.
    """
    valid_sessions_df = sessions.where("start_at < end_at")
    spans_df = (
        valid_sessions_df.select(*_SESSION_KEY)
        .distinct()
        .selectExpr("*", f"explode(sequence(0, {BASELINE_DAYS})) AS days_back")
        .selectExpr(
            "*",
            f"start_at - days_back * {DAY} AS span_start",
            f"end_at - days_back * {DAY} AS span_end",
        )
    )
    account_usage_df = (
        get_latest_settled(
            _filter_to_span_hours(spans_df, filter_by_fuel(raw_df, ELECTRICITY))
        )
        .groupBy("account_id", *INTERVAL_COLUMNS)
        .agg(F.sum("consumption").alias("consumption"))
    )
    savings_df = (
        SpanIndex(spans_df, ["account_id"], "span_start", "span_end")
        .totals(
            account_usage_df, F.sum("consumption").cast(KWH_SUM_DECIMAL).alias("kwh")
        )
        .groupBy(*_SESSION_KEY)
        .agg(
            expr("max(kwh) FILTER (WHERE days_back = 0) AS session_kwh"),
            expr("int(count(kwh) FILTER (WHERE days_back > 0)) AS baseline_days"),
            expr("sum(kwh) FILTER (WHERE days_back > 0) AS baseline_sum"),
        )
        .withColumn(
            "baseline_kwh",
            rounded_ratio(col("baseline_sum"), col("baseline_days"), 4).cast(
                KWH_SUM_DECIMAL
            ),
        )
        .withColumn(
            "saved_kwh",
            expr("IF(baseline_kwh < session_kwh, 0, baseline_kwh - session_kwh)").cast(
                KWH_SUM_DECIMAL
            ),
        )
    )
    return valid_sessions_df.join(savings_df, list(_SESSION_KEY)).selectExpr(
        "session_id",
        "account_id",
        "points",
        "session_kwh",
        "baseline_days",
        "baseline_kwh",
        "saved_kwh",
        "bigint(floor(saved_kwh * points_per_kwh)) AS expected_points",
    )


def _filter_to_span_hours(spans_df: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the readings that start in an hour overlapping any span. All accounts share the same few events."""
    hour_buckets = sequence(
        clamped_time_bucket("span_start", HOUR),
        clamped_time_bucket(col("span_end") - 1, HOUR),
    )
    hours_df = (
        spans_df.select("span_start", "span_end")
        .distinct()
        .select(explode(hour_buckets).alias("hour"))
        .distinct()
    )
    join_condition = clamped_time_bucket("interval_start", HOUR) == col("hour")
    return readings.join(
        broadcast_if_small(hours_df, at_most=OPEN_END_EPOCH // HOUR + 1),
        join_condition,
        "left_semi",
    )
