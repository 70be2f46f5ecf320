"""Gas unit inference, conversion and billing. Meters settle in either cubic metres or kWh and don't report the unit."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, max_by, trim, upper

from tallywatt.functions.clock import (
    BILLING_ZONE,
    DAY,
    floor_to,
    local_month,
    format_month,
)
from tallywatt.functions.money import rounded_ratio, sum_or_zero
from tallywatt.functions.tariff_codes import extract_region
from tallywatt.operators.joins import broadcast_if_small, join_dimension
from tallywatt.operators.pricing import PriceBook, has_rate
from tallywatt.operators.readings import filter_by_fuel, pivot_feeds
from tallywatt.operators.skew import SketchedSalting
from tallywatt.schemas import GAS, KWH_SUM_DECIMAL, METER_POINT_KEY, POUNDS_SUM_DECIMAL
from tallywatt.session import checkpoint_to_shared_dir

# The standard volume correction factor for temperature and pressure, and the megajoules per kWh.
VOLUME_CORRECTION = Decimal("1.02264")
MJ_PER_KWH = Decimal("3.6")

# Fallback when a region and day have no published value: the constants above applied to a typical 39.5 MJ per cubic metre.
TYPICAL_KWH_PER_CUBIC_METRE = Decimal("11.2206")

# A provisional-to-settled ratio above this threshold indicates that the settled value is in cubic metres.
CUBIC_METRE_RATIO = 5


def audit_gas_units(raw_readings: DataFrame) -> DataFrame:
    """Infer whether each gas meter settles in cubic metres or kWh by comparing it with the provisional feed's kWh."""
    comparable_sql = "settled_kwh > 0 AND provisional_kwh > 0"
    return (
        pivot_feeds(filter_by_fuel(raw_readings, GAS), with_meter=True)
        .where("settled_kwh IS NOT NULL")
        .groupBy(*METER_POINT_KEY, "meter")
        .agg(
            count("*").alias("readings"),
            F.sum("settled_kwh").cast(KWH_SUM_DECIMAL).alias("consumption"),
            expr(f"count_if({comparable_sql}) AS pairs"),
            expr(
                f"count_if({comparable_sql} AND provisional_kwh > {CUBIC_METRE_RATIO} * settled_kwh) AS cubic_pairs"
            ),
        )
        .selectExpr(
            "*",
            "IF(pairs = 0, 'unknown', IF(2 * cubic_pairs > pairs, 'm3', 'kwh')) AS unit",
        )
    )


def compute_conversion_factors(calorific_values: DataFrame) -> DataFrame:
    """Compute ``kwh_per_m3`` per region and UTC day, to 4 decimal places, from the latest positive published value."""
    valid_df = calorific_values.where("mj_per_m3 > 0").withColumn(
        "region", upper(trim("region"))
    )
    factor = rounded_ratio(
        max_by("mj_per_m3", "publication_id") * lit(VOLUME_CORRECTION),
        lit(MJ_PER_KWH),
        4,
    )
    return valid_df.groupBy("region", "day_start").agg(
        factor.cast("decimal(8,4)").alias("kwh_per_m3")
    )


def compute_monthly_gas_bills(
    raw_readings: DataFrame,
    price_book: PriceBook,
    calorific_values: DataFrame,
    zone: str = BILLING_ZONE,
) -> DataFrame:
    """Aggregate priced settled gas per account and month, in kWh and in pounds at the base rate.

    Readings from meters that ``audit_gas_units`` classifies as cubic metres are first converted, using the calorific
    value for their tariff's region and start day, and are totalled in ``converted_kwh``. Readings from meters with
    an unknown unit are treated as kWh and totalled in ``unverified_kwh``.
    """
    units = checkpoint_to_shared_dir(
        audit_gas_units(raw_readings)
        .where("unit <> 'kwh'")
        .select(*METER_POINT_KEY, "meter", "unit")
    )
    rated_df = price_book.rate_latest(
        filter_by_fuel(raw_readings, GAS), with_meter=True
    ).where(has_rate())
    join_condition = expr(
        " AND ".join(
            f"reading.{key} = audited.{key}" for key in (*METER_POINT_KEY, "meter")
        )
    )
    with_unit_df = join_dimension(
        rated_df.alias("reading"),
        units.alias("audited"),
        join_condition,
        at_most=units.count(),
        keys=METER_POINT_KEY,
        spread_by=["interval_start"],
        salting=SketchedSalting(filter_by_fuel(raw_readings, GAS), METER_POINT_KEY),
    )
    factors = checkpoint_to_shared_dir(compute_conversion_factors(calorific_values))
    keyed_df = with_unit_df.withColumns(
        {
            "region": extract_region(col("tariff")),
            "day_start": floor_to("interval_start", DAY),
        }
    )
    converted_kwh_sql = (
        f"round(consumption * nvl(kwh_per_m3, {TYPICAL_KWH_PER_CUBIC_METRE}), 4)"
    )
    return (
        keyed_df.join(
            broadcast_if_small(factors, factors.count()),
            ["region", "day_start"],
            "left",
        )
        .withColumn("kwh", expr(f"IF(unit = 'm3', {converted_kwh_sql}, consumption)"))
        .groupBy(
            "reading.account_id", local_month("interval_start", zone).alias("period")
        )
        .agg(
            count("*").alias("readings"),
            F.sum("kwh").cast(KWH_SUM_DECIMAL).alias("kwh"),
            sum_or_zero(expr("IF(unit = 'm3', kwh, NULL)"), KWH_SUM_DECIMAL).alias(
                "converted_kwh"
            ),
            sum_or_zero(expr("IF(unit = 'unknown', kwh, NULL)"), KWH_SUM_DECIMAL).alias(
                "unverified_kwh"
            ),
            expr("sum(round(kwh * rate_inc_vat, 4)) * 0.01")
            .cast(POUNDS_SUM_DECIMAL)
            .alias("cost"),
        )
        .withColumn("period", format_month("period"))
    )
