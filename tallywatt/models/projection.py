"""Project each account's electricity bill to the end of the month."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    get,
    greatest,
    least,
    lit,
    min_by,
    sqrt,
    when,
)

from tallywatt.functions.clock import (
    BILLING_ZONE,
    DAY,
    HALF_HOUR,
    local_date,
    local_month_bounds,
    format_month,
)
from tallywatt.functions.money import pence_to_pounds, sum_or_zero
from tallywatt.models.features import MAX_PLAUSIBLE_KWH
from tallywatt.operators.pricing import has_rate
from tallywatt.operators.readings import filter_by_fuel
from tallywatt.schemas import ELECTRICITY, METER_POINT_KEY, POUNDS_SUM_DECIMAL
from tallywatt.session import checkpoint_to_shared_dir

# Lookback window, in days, for estimating a supply's daily cost. Used if it contains priced readings.
RECENT_DAYS = 28

# Sources for the daily cost estimate, from most to least reliable.
PROJECTION_BASES = ("recent_days", "earlier_days", "mean_price", "nothing")
_RECENT, _EARLIER, _UNPRICED, _NOTHING = range(len(PROJECTION_BASES))

# Z-score for a two-sided prediction interval with about 90% coverage.
INTERVAL_Z_SCORE = 1.645

# Prior coefficient of variation of a supply's daily cost. Its weight falls as more days are observed.
_ASSUMED_VARIATION = 0.4


def project_month_end(
    usage: DataFrame, now: int, zone: str = BILLING_ZONE
) -> DataFrame:
    """Return month-to-date cost, projected cost and a prediction interval for each account with electricity usage.

    Each supply is projected independently. The part of the month not yet covered by priced readings, including
    days with late data, is charged at the supply's estimated daily cost. The estimate uses ``recent_days``, falling
    back to ``earlier_days``, then to unpriced kWh at the portfolio's ``mean_price``, and finally to 0 (``nothing``).
    An account's ``basis`` is the least reliable among its supplies.

    The interval accounts for day-to-day variance and for the sampling error of the estimate. On a fallback basis
    it also allows for no further cost being incurred. Usage at or after ``now`` is ignored.
    """
    month_start, month_end = local_month_bounds(now, zone)
    basis_totals = checkpoint_to_shared_dir(
        _aggregate_by_basis(usage, now, month_start, zone)
    )
    is_priced = col("basis") <= _EARLIER
    mean_price = (
        basis_totals.where(is_priced)
        .selectExpr("try_divide(sum(amount), sum(kwh))")
        .first()[0]
    )
    uncovered_seconds = f"{month_end} - greatest(min(first_start), {month_start}) - nvl(sum(seconds_in_month), 0)"
    supplies = basis_totals.groupBy(*METER_POINT_KEY).agg(
        F.sum("cost_in_month").alias("cost_to_date"),
        expr(f"greatest({uncovered_seconds}, 0) / {DAY} AS days_left"),
        *(
            min_by(name, "basis").alias(name)
            for name in ("basis", "days_seen", "amount", "sum_of_squares")
        ),
    )
    pounds_per_unit = when(is_priced, 1.0).when(
        col("basis") == _UNPRICED, lit(mean_price).cast("double")
    )
    supply_estimates = supplies.withColumn("to_pounds", pounds_per_unit).withColumn(
        "daily", expr("amount / days_seen")
    )
    sum_squared_deviations = "greatest(sum_of_squares - days_seen * pow(daily, 2), 0)"
    daily_variance = f"({sum_squared_deviations} + pow({_ASSUMED_VARIATION} * daily, 2)) / greatest(days_seen, 1)"
    fallback_variance = (
        f"IF(basis = {_RECENT}, 0, pow(daily * days_left / {INTERVAL_Z_SCORE}, 2))"
    )
    variance = f"({daily_variance} * days_left * (1 + days_left / days_seen) + {fallback_variance}) * pow(to_pounds, 2)"
    accounts = supply_estimates.groupBy("account_id").agg(
        count("*").alias("supplies"),
        expr(f"max(IF(to_pounds IS NULL, {_NOTHING}, basis)) AS basis"),
        sum_or_zero("cost_to_date", POUNDS_SUM_DECIMAL).alias("cost_to_date"),
        sum_or_zero(expr("daily * days_left * to_pounds"), "double").alias("to_come"),
        sum_or_zero(expr(variance), "double").alias("variance"),
    )
    projected = expr("cost_to_date + to_come")
    margin = sqrt("variance") * INTERVAL_Z_SCORE
    cost_floor = least(projected, "cost_to_date")
    costs = {
        "projected_cost": projected,
        "low_cost": greatest(projected - margin, cost_floor),
        "high_cost": projected + margin,
    }
    return accounts.select(
        "account_id",
        format_month(local_date(lit(now), zone)).alias("period"),
        "supplies",
        get(lit(list(PROJECTION_BASES)), "basis").alias("basis"),
        "cost_to_date",
        *(cost.cast(POUNDS_SUM_DECIMAL).alias(name) for name, cost in costs.items()),
    )


def _aggregate_by_basis(
    usage: DataFrame, now: int, month_start: int, zone: str
) -> DataFrame:
    """Aggregate usage per supply and ``basis``, an index into ``PROJECTION_BASES``.

    ``amount`` is in pounds, or in kWh for unpriced usage. Implausible readings count toward the cost to date
    but are excluded from the daily cost estimate.
    """
    start = col("interval_start")
    duration = expr("interval_end - interval_start")
    kwh = col("consumption")
    cost = pence_to_pounds(col("reduced_price_inc_vat"))
    is_usable = (start < now) & kwh.between(0, duration / HALF_HOUR * MAX_PLAUSIBLE_KWH)
    is_billed = has_rate() & (start >= month_start) & (start < now)
    recency_basis = when(start < now - RECENT_DAYS * DAY, _EARLIER).otherwise(_RECENT)
    basis = (
        when(~is_usable, _NOTHING).when(~has_rate(), _UNPRICED).otherwise(recency_basis)
    )
    days = filter_by_fuel(usage, ELECTRICITY).groupBy(
        *METER_POINT_KEY, basis.alias("basis"), local_date(start, zone)
    )
    days = days.agg(
        F.min(start).alias("first_start"),
        F.sum(when(is_billed, cost)).alias("cost_in_month"),
        F.sum(when(is_billed, duration)).alias("seconds_in_month"),
        F.sum(when(has_rate(), cost).otherwise(kwh)).cast("double").alias("amount"),
        F.sum(kwh).cast("double").alias("kwh"),
        (F.sum(duration) / DAY).alias("days_seen"),
    )
    return days.groupBy(*METER_POINT_KEY, "basis").agg(
        F.min("first_start").alias("first_start"),
        *(
            F.sum(name).alias(name)
            for name in (
                "cost_in_month",
                "seconds_in_month",
                "amount",
                "kwh",
                "days_seen",
            )
        ),
        expr("sum(pow(amount, 2) / days_seen) AS sum_of_squares"),
    )
