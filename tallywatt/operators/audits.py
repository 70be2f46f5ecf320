"""Data quality checks on delivered readings, to catch faults before billing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    expr,
    max_by,
    min_by,
    sort_array,
    struct,
    trunc,
    unix_date,
    when,
)

from tallywatt.functions.clock import (
    DAY,
    HALF_HOUR,
    HALF_HOURS_PER_DAY,
    seconds_to_date,
    floor_to,
    half_hour_of_day,
    format_month,
    clamped_time_bucket,
)
from tallywatt.functions.money import sum_or_zero
from tallywatt.functions.quantiles import approximate_quantiles
from tallywatt.operators.blocks import is_aligned_half_hour, aggregate_per_reading
from tallywatt.operators.intervals import find_interval_gaps, merge_intervals
from tallywatt.operators.joins import SpanIndex, broadcast_if_small
from tallywatt.operators.provisional import FIRST_LOOKBACK
from tallywatt.operators.readings import (
    get_latest_provisional,
    filter_by_fuel,
    pivot_feeds,
    filter_valid_readings,
    filter_valid_settled,
    with_feed,
)
from tallywatt.schemas import (
    ELECTRICITY,
    INTERVAL_COLUMNS,
    KWH_SUM_DECIMAL,
    METER_POINT_KEY,
    READING_KEY,
    SUPPLY_KEY,
)
from tallywatt.session import checkpoint_to_shared_dir

# A day is anomalous if it differs from the trailing median by more than this factor, given enough history.
ANOMALY_FACTOR = 3
HISTORY_DAYS = 14
MIN_HISTORY_DAYS = 5


def find_reading_gaps(delivered: DataFrame) -> DataFrame:
    """Return the gaps in each supply's settled history, with totals of the provisional readings fully inside each."""
    covered = merge_intervals(
        _compact_intervals(filter_valid_settled(delivered)),
        SUPPLY_KEY,
        *INTERVAL_COLUMNS,
    )
    gaps = SpanIndex(
        find_interval_gaps(covered, SUPPLY_KEY, *INTERVAL_COLUMNS),
        SUPPLY_KEY,
        "gap_start",
        "gap_end",
    )
    return gaps.totals(
        get_latest_provisional(gaps.keep_inside(delivered)),
        expr("gap_end - gap_start AS gap_seconds"),
        count("interval_start").alias("provisional_readings"),
        sum_or_zero("consumption", KWH_SUM_DECIMAL).alias("provisional_kwh"),
    )


def _compact_intervals(readings: DataFrame) -> DataFrame:
    """Merge consecutive aligned half hours into runs and deduplicate other intervals, preserving time coverage.

    Each day's aligned half hours are packed into a bitmask before the shuffle, and the runs are decoded from it.
    """
    is_aligned = is_aligned_half_hour()
    start = col("interval_start")
    half_hours = f"sequence(0, {HALF_HOURS_PER_DAY - 1})"
    runs = f"""zip_with(
        filter({half_hours}, i -> getbit(seen & ~shiftleft(seen, 1), i) = 1),
        filter({half_hours}, i -> getbit(seen & ~shiftright(seen, 1), i) = 1),
        (first, last) -> struct(
            origin + first * {HALF_HOUR} AS interval_start, origin + (last + 1) * {HALF_HOUR} AS interval_end))"""
    return (
        readings.withColumn("half_hour", half_hour_of_day(start))
        .groupBy(
            *SUPPLY_KEY,
            when(is_aligned, floor_to(start, DAY)).otherwise(start).alias("origin"),
            when(~is_aligned, col("interval_end")).alias("odd_end"),
        )
        .agg(expr("bit_or(shiftleft(1L, half_hour)) AS seen"))
        .selectExpr(
            *SUPPLY_KEY,
            f"inline(IF(odd_end IS NULL, {runs}, array(struct(origin AS interval_start, odd_end AS interval_end))))",
        )
    )


def compute_provisional_accuracy(delivered: DataFrame) -> DataFrame:
    """Measure the error of provisional readings against settled readings for each supply on the provisional feed."""
    is_paired = col("error").isNotNull()
    largest_error_first = when(is_paired, struct(-col("error"), "interval_start"))
    return (
        pivot_feeds(delivered)
        .where("provisional_kwh IS NOT NULL")
        .withColumn("error", expr("abs(provisional_kwh - settled_kwh)"))
        .groupBy(*SUPPLY_KEY)
        .agg(
            count("error").alias("pairs"),
            count_if(col("error") == 0).alias("equal_pairs"),
            count_if(~is_paired).alias("unsettled"),
            sum_or_zero("settled_kwh", KWH_SUM_DECIMAL).alias("settled_kwh"),
            sum_or_zero(when(is_paired, col("provisional_kwh")), KWH_SUM_DECIMAL).alias(
                "provisional_kwh"
            ),
            sum_or_zero("error", KWH_SUM_DECIMAL).alias("abs_error_kwh"),
            min_by("interval_start", largest_error_first).alias("worst_start"),
        )
    )


def settlement_differences(delivered: DataFrame) -> DataFrame:
    """Return the electricity intervals whose settled and provisional values both exist and differ."""
    return (
        pivot_feeds(filter_by_fuel(delivered, ELECTRICITY))
        .where("settled_kwh <> provisional_kwh")
        .selectExpr(
            *METER_POINT_KEY,
            *INTERVAL_COLUMNS,
            "settled_kwh",
            "provisional_kwh",
            f"CAST(settled_kwh - provisional_kwh AS {KWH_SUM_DECIMAL}) AS difference_kwh",
        )
    )


def find_meter_conflicts(delivered: DataFrame) -> DataFrame:
    """Return the intervals reported by multiple meters of one supply, with the retained and overwritten meters.

    A first pass finds the few days on which a supply had multiple meters, so only those days' readings are
    shuffled. Resent readings are deduplicated first, so each interval collects one entry per meter.
    """
    supply_day_key = [*SUPPLY_KEY, "day"]
    settled = filter_valid_settled(delivered).withColumn(
        "day", clamped_time_bucket("interval_start")
    )
    multi_meter_days = checkpoint_to_shared_dir(
        settled.groupBy(*supply_day_key)
        .agg(count_distinct("meter").alias("n"))
        .where("n > 1")
    )
    latest_per_meter = (
        settled.join(
            broadcast_if_small(multi_meter_days, multi_meter_days.count()),
            supply_day_key,
            "left_semi",
        )
        .groupBy(*READING_KEY, "meter")
        .agg(
            max_by("consumption", "ingest_seq").alias("consumption"),
            F.max("ingest_seq").alias("ingest_seq"),
        )
    )
    return (
        latest_per_meter.groupBy(*READING_KEY)
        .agg(
            count("*").alias("meters"),
            max_by("meter", "ingest_seq").alias("kept_meter"),
            max_by("consumption", "ingest_seq").alias("kept_consumption"),
            collect_list("meter").alias("serials"),
            F.sum("consumption").alias("reported"),
        )
        .where("meters > 1")
        .selectExpr(
            *READING_KEY,
            "meters",
            "kept_meter",
            "kept_consumption",
            "array_join(sort_array(array_remove(serials, kept_meter)), ',') AS lost_meters",
            f"CAST(reported - kept_consumption AS {KWH_SUM_DECIMAL}) AS lost_consumption",
        )
    )


def find_anomalous_days(settled: DataFrame) -> DataFrame:
    """Return the UTC days on which a supply's consumption is far above or below the lower median of its recent days."""
    daily_totals = settled.groupBy(
        *SUPPLY_KEY, seconds_to_date("interval_start").alias("usage_date")
    ).agg(
        F.sum("consumption").cast(KWH_SUM_DECIMAL).alias("consumption"),
        count("*").alias("readings"),
    )
    history_window = (
        Window.partitionBy(*SUPPLY_KEY)
        .orderBy(unix_date("usage_date"))
        .rangeBetween(-HISTORY_DAYS, -1)
    )
    return (
        daily_totals.withColumn(
            "history", sort_array(collect_list("consumption").over(history_window))
        )
        .selectExpr(
            "*",
            "get(history, int((size(history) - 1) div 2)) AS usual",
            "size(history) AS history_days",
        )
        .drop("history")
        .selectExpr(
            "*",
            f"""CASE WHEN consumption > {ANOMALY_FACTOR} * usual THEN 'high'
                     WHEN {ANOMALY_FACTOR} * consumption < usual THEN 'low' END AS direction""",
        )
        .where(
            f"history_days >= {MIN_HISTORY_DAYS} AND usual > 0 AND direction IS NOT NULL"
        )
    )


def compute_settlement_lag(delivered: DataFrame) -> DataFrame:
    """Compute approximate quantiles of the seconds from interval end to first arrival, per fuel, feed and UTC month."""
    return (
        aggregate_per_reading(
            with_feed(filter_valid_readings(delivered)),
            [*SUPPLY_KEY, "feed"],
            {"first_received": "min(received_at)"},
        )
        .withColumn("lag", expr("unix_seconds(first_received) - interval_end"))
        .groupBy(
            "fuel",
            "feed",
            trunc(seconds_to_date("interval_start"), "month").alias("period"),
        )
        .agg(
            count("*").alias("readings"),
            count_if(col("lag") > FIRST_LOOKBACK).alias("over_nine_days"),
            *approximate_quantiles("lag", suffix="_seconds"),
        )
        .withColumn("period", format_month("period"))
    )
