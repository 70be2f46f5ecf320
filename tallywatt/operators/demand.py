"""Energy demand aggregations at portfolio, account and register level."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_distinct,
    date_add,
    expr,
    hll_sketch_agg,
    inline,
    lit,
    struct,
    when,
    xxhash64,
)

from tallywatt.functions.clock import (
    BILLING_ZONE,
    DAY,
    HALF_HOUR,
    seconds_to_date,
    floor_to,
    half_hour_of_day,
    is_weekend,
    local_month,
    to_local_seconds,
    format_month,
)
from tallywatt.functions.money import rounded_ratio
from tallywatt.functions.quantiles import approximate_quantiles
from tallywatt.functions.tariff_codes import (
    NightWindow,
    has_two_registers,
    resolve_register,
)
from tallywatt.operators.provisional import FIRST_LOOKBACK
from tallywatt.operators.readings import (
    filter_by_fuel,
    filter_valid_readings,
    filter_aligned_half_hours,
    with_feed,
)
from tallywatt.operators.skew import Salting
from tallywatt.operators.slots import each_half_hour
from tallywatt.operators.tariffs import assign_tariff
from tallywatt.schemas import (
    ELECTRICITY,
    KWH_DECIMAL,
    KWH_SUM_DECIMAL,
    METER_POINT_KEY,
    RATE_DECIMAL,
)

# 2 ** 14 HyperLogLog registers keep the standard error of a distinct count under one percent.
_HLL_LG_CONFIG_K = 14


def compute_portfolio_demand(settled_readings: DataFrame) -> DataFrame:
    """Compute total consumption and distinct supply and account counts per fuel and half hour.

    A reading that isn't aligned to a single half-hour slot is prorated by its overlap with each slot, in seconds.
    The prorated rows are shuffled once, by account and slot, and both distinct counts reuse that partitioning.
    """
    overlap_seconds = expr(
        f"least(interval_end, slot_start + {HALF_HOUR}) - greatest(interval_start, slot_start)"
    )
    duration = expr("interval_end - interval_start")
    consumption = col("consumption")
    prorated = rounded_ratio(
        consumption * overlap_seconds.cast("int"), duration, 4
    ).cast(KWH_DECIMAL)
    account_slot_keys = ["fuel", "slot_start", "account_id"]
    return (
        each_half_hour(
            settled_readings,
            "slot_start",
            floor_to("interval_start", HALF_HOUR),
            col("interval_end") - 1,
        )
        .select(
            *account_slot_keys,
            "meter_point",
            when(overlap_seconds == duration, consumption)
            .otherwise(prorated)
            .alias("share"),
        )
        .repartition(*account_slot_keys)
        .groupBy(*account_slot_keys)
        .agg(
            F.sum("share").alias("consumption"),
            count_distinct("meter_point").alias("supplies"),
        )
        .groupBy("fuel", "slot_start")
        .agg(
            F.sum("consumption").cast(KWH_SUM_DECIMAL).alias("consumption"),
            F.sum("supplies").alias("supplies"),
            count("*").alias("accounts"),
        )
    )


def compute_load_profile(
    settled_readings: DataFrame, zone: str = BILLING_ZONE
) -> DataFrame:
    """Compute each account's mean, median and 90th percentile consumption per half hour, for weekdays and weekends.

    The percentiles are exact. They are derived from the frequency of each distinct value, so the work for a hot
    account scales with the resolution of its meters rather than the number of its readings.
    """
    local_seconds = to_local_seconds("interval_start", zone)
    group_keys = ["account_id", "fuel", "weekend", "half_hour"]
    cumulative_window = Window.partitionBy(*group_keys).orderBy("consumption")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        filter_aligned_half_hours(settled_readings)
        .withColumns(
            {
                "weekend": is_weekend(seconds_to_date(local_seconds)),
                "half_hour": half_hour_of_day(local_seconds),
            }
        )
        .groupBy(*group_keys, "consumption")
        .agg(count("*").alias("times"))
        .withColumns(
            {
                "last_place": F.sum("times").over(cumulative_window),
                "readings": F.sum("times").over(group_window),
            }
        )
        .groupBy(*group_keys, "readings")
        .agg(
            rounded_ratio(
                expr("sum(consumption * times)").cast(KWH_SUM_DECIMAL),
                col("readings"),
                4,
            )
            .cast(KWH_DECIMAL)
            .alias("mean_kwh"),
            expr(
                "min(consumption) FILTER (WHERE 2 * last_place >= readings) AS median_kwh"
            ),
            expr(
                "min(consumption) FILTER (WHERE 10 * last_place >= 9 * readings) AS p90_kwh"
            ),
        )
    )


def compute_consumption_quantiles(
    settled_readings: DataFrame, zone: str = BILLING_ZONE
) -> DataFrame:
    """Compute approximate quantiles of portfolio consumption per fuel, month and half hour of the day."""
    return (
        filter_aligned_half_hours(settled_readings)
        .groupBy(
            "fuel",
            local_month("interval_start", zone).alias("period"),
            half_hour_of_day(to_local_seconds("interval_start", zone)).alias(
                "half_hour"
            ),
        )
        .agg(count("*").alias("readings"), *approximate_quantiles("consumption"))
        .withColumn("period", format_month("period"))
    )


def estimate_active_supplies(raw_readings: DataFrame) -> DataFrame:
    """Estimate the distinct supplies in each feed per UTC day and over the trailing nine days.

    One HyperLogLog sketch is built per day, and the nine-day estimates are unions of those sketches.
    """
    daily_keys = ["fuel", "feed", "usage_date"]
    daily_sketches = (
        with_feed(filter_valid_readings(raw_readings))
        .select(
            "fuel",
            "feed",
            seconds_to_date("interval_start").alias("usage_date"),
            xxhash64(*METER_POINT_KEY).alias("supply"),
        )
        .distinct()
        .groupBy(*daily_keys)
        .agg(hll_sketch_agg("supply", _HLL_LG_CONFIG_K).alias("sketch"))
    )
    return (
        daily_sketches.selectExpr(
            "*", f"explode(sequence(0, {FIRST_LOOKBACK // DAY - 1})) AS days_ago"
        )
        .withColumn("usage_date", date_add("usage_date", "days_ago"))
        .groupBy(*daily_keys)
        .agg(
            expr(
                "max(hll_sketch_estimate(sketch)) FILTER (WHERE days_ago = 0) AS supplies"
            ),
            expr("hll_sketch_estimate(hll_union_agg(sketch)) AS supplies_9_days"),
        )
        .where("supplies IS NOT NULL")
    )


def find_cheapest_daily_window(usage: DataFrame, half_hours: int = 6) -> DataFrame:
    """Find the cheapest window of consecutive half hours per supply and UTC day, with its electricity consumption."""
    daily_keys = [*METER_POINT_KEY, "usage_date"]
    sliding_window = (
        Window.partitionBy(*daily_keys)
        .orderBy("interval_start")
        .rangeBetween(0, (half_hours - 1) * HALF_HOUR)
    )
    cheapest = expr(
        "min(struct(rate_sum, interval_start, window_kwh)) FILTER (WHERE unbroken) AS cheapest"
    )
    return (
        filter_aligned_half_hours(filter_by_fuel(usage, ELECTRICITY))
        .withColumn("usage_date", seconds_to_date("interval_start"))
        .withColumns(
            {
                "unbroken": count("*").over(sliding_window) == half_hours,
                "rate_sum": F.sum("reduced_rate_inc_vat").over(sliding_window),
                "window_kwh": F.sum("consumption").over(sliding_window),
            }
        )
        .groupBy(*daily_keys)
        .agg(cheapest, F.sum("consumption").alias("day_kwh"))
        .where("cheapest IS NOT NULL")
        .select(
            *daily_keys,
            col("cheapest.interval_start").alias("window_start"),
            rounded_ratio(col("cheapest.rate_sum"), lit(half_hours), 4)
            .cast(RATE_DECIMAL)
            .alias("mean_rate"),
            "cheapest.window_kwh",
            "day_kwh",
        )
    )


def split_consumption_by_register(
    settled_readings: DataFrame,
    agreements: DataFrame,
    night_windows: Sequence[NightWindow],
    salting: Salting | None = None,
) -> DataFrame:
    """Split each account's two-register electricity consumption into day and night for each of ``night_windows``."""
    tariff = col("tariff")
    start = col("interval_start")
    register_structs = [
        struct(
            lit(str(window)).alias("night_window"),
            resolve_register(tariff, window.holds_reading(start)).alias("rate_type"),
        )
        for window in night_windows
    ]
    return (
        assign_tariff(
            filter_by_fuel(settled_readings, ELECTRICITY), agreements, salting
        )
        .where(has_two_registers(tariff))
        .select("account_id", "consumption", inline(array(*register_structs)))
        .groupBy("account_id", "night_window", "rate_type")
        .agg(
            count("*").alias("readings"),
            F.sum("consumption").cast(KWH_SUM_DECIMAL).alias("kwh"),
        )
    )
