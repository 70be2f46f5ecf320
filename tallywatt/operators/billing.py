"""Electricity bill lines and their rollups, from hourly to yearly."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    lead,
    lit,
    row_number,
    trunc,
    unix_date,
    when,
    year,
)

from tallywatt.functions.clock import (
    BILLING_ZONE,
    HOUR,
    seconds_to_timestamp_ntz,
    seconds_to_date,
    floor_to,
    local_date,
    local_month,
    to_local_seconds,
    format_month,
    to_local_timestamp,
    format_iso_week,
)
from tallywatt.functions.money import pence_to_pounds, rounded_ratio
from tallywatt.operators.ordering import (
    sort_descending_if_requested,
    with_running_totals,
)
from tallywatt.operators.readings import filter_by_fuel
from tallywatt.schemas import (
    BILLED_KWH_DECIMAL,
    BILLED_KWH_SUM_DECIMAL,
    ELECTRICITY,
    INTERVAL_COLUMNS,
    METER_POINT_KEY,
    POUNDS_SUM_DECIMAL,
)


@dataclass(frozen=True)
class Grain:
    """A billing period granularity: ``start`` truncates local seconds to the period start, and ``label`` formats it."""

    start: Callable[[Column], Column]
    label: Callable[[Column], Column]
    has_many_lines: bool = True
    lists_dates: bool = False


GRAINS = {
    "hour": Grain(
        lambda local_seconds: floor_to(local_seconds, HOUR),
        lambda start: seconds_to_timestamp_ntz(start).cast("string"),
        has_many_lines=False,
    ),
    "day": Grain(seconds_to_date, lambda start: start.cast("string")),
    "week": Grain(
        lambda local_seconds: trunc(seconds_to_date(local_seconds), "week"),
        format_iso_week,
        lists_dates=True,
    ),
    "month": Grain(
        lambda local_seconds: trunc(seconds_to_date(local_seconds), "month"),
        format_month,
    ),
    "year": Grain(
        lambda local_seconds: year(seconds_to_date(local_seconds)),
        lambda start: start.cast("string"),
    ),
}

_KWH_COLUMNS = ("kwh_total", "kwh_peak", "kwh_offpeak")

# Measures needed per period in addition to the sums, as name -> (aggregate function, per-line expression).
_AUXILIARY_AGGREGATES = {
    "lowest_rate": ("min", "ppkwh"),
    "highest_rate": ("max", "ppkwh"),
    "rate_sum": ("sum", "ppkwh"),
    "rates": ("sum", "int(ppkwh IS NOT NULL)"),
    "first_start": ("min", "interval_start"),
    "last_start": ("max", "interval_start"),
}


def bill_lines(
    usage: DataFrame,
    zone: str = BILLING_ZONE,
    newest_first: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return one bill line per electricity row of priced usage, which must have an ``offpeak_threshold`` column.

    Off-peak is determined by the rate, not the time of day or the meter register. A line with no rate or no
    threshold is neither peak nor off-peak. The ``keep`` columns are passed through.
    """
    kwh = f"CAST(consumption AS {BILLED_KWH_DECIMAL})"
    lines = filter_by_fuel(usage, ELECTRICITY).select(
        *METER_POINT_KEY,
        *INTERVAL_COLUMNS,
        to_local_timestamp("interval_start", zone).alias("period"),
        expr(f"{kwh} AS kwh_total"),
        expr(f"IF(reduced_rate_inc_vat > offpeak_threshold, {kwh}, 0.000) AS kwh_peak"),
        expr(
            f"IF(reduced_rate_inc_vat <= offpeak_threshold, {kwh}, 0.000) AS kwh_offpeak"
        ),
        pence_to_pounds(col("reduced_price_inc_vat")).alias("cost"),
        col("reduced_rate_inc_vat").alias("ppkwh"),
        col("tariff").alias("tariffs"),
        *keep,
    )
    return sort_descending_if_requested(lines, "interval_start", newest_first)


def roll_up(
    lines: DataFrame,
    grain: str,
    zone: str = BILLING_ZONE,
    newest_first: bool = False,
    extra_kwh_columns: Sequence[str] = (),
    within: Sequence[str] = (),
) -> DataFrame:
    """Aggregate bill lines per account and period at one of the ``GRAINS``. Each line counts in the period it starts in.

    ``ppkwh`` is the cost per kWh, or the unweighted mean rate when all rates are equal or consumption is zero.
    ``extra_kwh_columns`` lists additional kWh columns to sum. Lines already partitioned by account and the
    ``within`` columns are aggregated without being shuffled again.
    """
    period = GRAINS[grain]
    kwh_total = col("kwh_total")
    percent_offpeak = coalesce(
        rounded_ratio(col("kwh_offpeak") * 100, kwh_total, 1), lit(0)
    )
    mean_rate = rounded_ratio(col("rate_sum"), col("rates"), 2)
    cost_per_kwh = rounded_ratio(
        col("cost").cast(POUNDS_SUM_DECIMAL) * 100, kwh_total, 2
    )
    ppkwh = when(
        expr("lowest_rate = highest_rate OR kwh_total = 0"), mean_rate
    ).otherwise(cost_per_kwh)
    columns = [
        "account_id",
        period.label(col("period_start")).alias("period"),
        *(col(name).cast(BILLED_KWH_SUM_DECIMAL) for name in _KWH_COLUMNS),
        percent_offpeak.cast("decimal(20,1)").alias("percent_offpeak"),
        col("cost").cast(POUNDS_SUM_DECIMAL),
        ppkwh.cast("decimal(20,2)").alias("ppkwh"),
        "tariffs",
        *(col(name).cast(BILLED_KWH_SUM_DECIMAL) for name in extra_kwh_columns),
    ]
    if period.lists_dates:
        date_bounds = (
            local_date(name, zone).cast("string")
            for name in ("first_start", "last_start")
        )
        columns.append(concat_ws(" ~> ", *date_bounds).alias("dates"))
    totals = _aggregate_by_period(
        lines, period, zone, [*_KWH_COLUMNS, "cost", *extra_kwh_columns], within
    )
    return sort_descending_if_requested(totals.select(*columns), "period", newest_first)


def _aggregate_by_period(
    lines: DataFrame,
    period: Grain,
    zone: str,
    sum_columns: Sequence[str],
    within: Sequence[str],
) -> DataFrame:
    """Compute the sums, auxiliary measures and tariff list for each account and period.

    Periods with many lines are pre-aggregated per tariff with a plain hash aggregation, so ``collect_set``
    processes one row per tariff instead of one per line.
    """
    measures = {
        **{name: ("sum", name) for name in sum_columns},
        **_AUXILIARY_AGGREGATES,
    }
    aggregates = [
        expr(f"{function}({name}) AS {name}")
        for name, (function, _) in measures.items()
    ]
    partials = lines.select(
        "account_id",
        period.start(to_local_seconds("interval_start", zone)).alias("period_start"),
        "tariffs",
        *within,
        *(expr(f"{line_expr} AS {name}") for name, (_, line_expr) in measures.items()),
    )
    if period.has_many_lines:
        partials = partials.groupBy(
            "account_id", "period_start", "tariffs", *within
        ).agg(*aggregates)
    tariff_list = expr("array_join(sort_array(collect_set(tariffs)), ',') AS tariffs")
    return partials.groupBy("account_id", "period_start").agg(*aggregates, tariff_list)


def itemised_bills(lines: DataFrame) -> DataFrame:
    """Number each account's lines newest first (``line_no``) and add a running total (``cost_so_far``)."""
    output_columns = [
        "meter_point",
        "interval_start",
        "period",
        "kwh_total",
        "cost",
        "tariffs",
    ]
    numbered = with_running_totals(
        lines.select("account_id", "interval_end", *output_columns),
        keys=["account_id"],
        order=[desc("interval_start"), asc("meter_point"), asc("interval_end")],
        amounts={"line_no": lit(1), "cost_so_far": col("cost")},
    )
    return numbered.select(
        "account_id",
        "line_no",
        *output_columns,
        col("cost_so_far").cast(POUNDS_SUM_DECIMAL),
    )


def get_top_cost_lines(
    lines: DataFrame, top_n: int = 10, zone: str = BILLING_ZONE
) -> DataFrame:
    """Return the ``top_n`` most expensive lines per account and month, with the month's total cost.

    Spark applies the rank limit within each task before the shuffle, and the total is a separate partial
    aggregation, so no single task receives a skewed account's whole month. The join is null-safe only to stop
    Spark inferring a filter on one side, which lets both sides reuse the same shuffle of the readings.
    """
    month_key = ["account_id", "month"]
    with_month = lines.withColumn("month", local_month("interval_start", zone))
    rank_window = Window.partitionBy(*month_key).orderBy(
        desc("cost"), "interval_start", "meter_point", "interval_end"
    )
    top_lines = with_month.withColumn("place", row_number().over(rank_window)).where(
        col("place") <= top_n
    )
    totals = with_month.groupBy(*month_key).agg(
        F.sum("cost").cast(POUNDS_SUM_DECIMAL).alias("month_cost")
    )
    join_condition = expr(
        "line.account_id <=> total.account_id AND line.month <=> total.month"
    )
    return (
        top_lines.alias("line")
        .join(totals.alias("total"), join_condition)
        .select(
            "line.account_id",
            format_month("line.month").alias("period"),
            "place",
            "meter_point",
            *INTERVAL_COLUMNS,
            "kwh_total",
            "ppkwh",
            "cost",
            "month_cost",
        )
    )


def compute_running_spend(lines: DataFrame, zone: str = BILLING_ZONE) -> DataFrame:
    """Compute month-to-date and week-on-week spend for every day from each account's first billed day to its last."""
    daily = lines.groupBy(
        "account_id", unix_date(local_date("interval_start", zone)).alias("billed_day")
    ).agg(F.sum("cost").alias("cost"))
    next_billed_day = lead("billed_day").over(
        Window.partitionBy("account_id").orderBy("billed_day")
    )
    calendar = (
        daily.withColumn("last_day", coalesce(next_billed_day - 1, "billed_day"))
        .selectExpr("*", "explode(sequence(billed_day, last_day)) AS day")
        .selectExpr(
            "account_id",
            "day",
            "date_from_unix_date(day) AS bill_date",
            "day = billed_day AS billed",
            f"CAST(IF(day = billed_day, cost, 0) AS {POUNDS_SUM_DECIMAL}) AS cost",
        )
    )
    account_window = Window.partitionBy("account_id").orderBy("day")
    windows = {
        "month_to_date": Window.partitionBy(
            "account_id", trunc("bill_date", "month")
        ).orderBy("day"),
        "last_7_days": account_window.rowsBetween(-6, 0),
        "previous_7_days": account_window.rowsBetween(-13, -7),
    }
    spend = {
        name: coalesce(F.sum("cost").over(window), lit(0)).cast(POUNDS_SUM_DECIMAL)
        for name, window in windows.items()
    }
    return calendar.withColumns(spend).drop("day")
