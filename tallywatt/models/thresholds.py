"""Suggest the threshold that best separates an account's off-peak rates from its peak rates."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    expr,
    lit,
    struct,
    when,
)

from tallywatt.functions.money import rounded_ratio
from tallywatt.operators.readings import filter_by_fuel
from tallywatt.schemas import ELECTRICITY, RATE_DECIMAL

_COUNT_TYPE = "decimal(14,0)"
_AMOUNT_TYPE = "decimal(22,4)"


def fit_offpeak_thresholds(usage: DataFrame) -> DataFrame:
    """Return a ``threshold`` and the count of readings at or below it for each account and electricity tariff.

    The threshold is initialised to the mean base rate, then repeatedly set to the midpoint of the mean rates on
    either side until it converges (one-dimensional k-means with k = 2). It is fitted on a histogram of rates,
    whose size is bounded by the tariff's distinct rates regardless of the number of readings.

    The threshold moves monotonically and only keeps moving after crossing another distinct rate. One iteration
    per distinct rate therefore guarantees convergence, with no further pass over the data.
    """
    histograms = (
        filter_by_fuel(usage, ELECTRICITY)
        .groupBy("account_id", "tariff", col("rate_inc_vat").alias("rate"))
        .agg(F.count("*").alias("times"))
        .withColumn("amount", expr("rate * times").cast(_AMOUNT_TYPE))
        .groupBy("account_id", "tariff")
        .agg(
            F.sum("times").alias("readings"),
            F.sum("amount").cast(_AMOUNT_TYPE).alias("total"),
            collect_list(struct("rate", "times", "amount")).alias("rates"),
        )
    )
    initial_state = _make_fit_state(
        rounded_ratio(col("total"), col("readings"), 4), before=lit(None)
    )
    fitted = histograms.withColumn(
        "threshold",
        aggregate("rates", initial_state, lambda state, _: _update_threshold(state))[
            "threshold"
        ],
    )
    offpeak_count = aggregate(
        "rates", _make_accumulator(lit(0), lit(0)), _sum_at_or_below(col("threshold"))
    )["times"].cast("bigint")
    return fitted.select(
        "account_id",
        "tariff",
        "readings",
        "threshold",
        offpeak_count.alias("offpeak_readings"),
    )


def _make_fit_state(threshold: Column, before: Column) -> Column:
    return struct(
        threshold.cast(RATE_DECIMAL).alias("threshold"),
        before.cast(RATE_DECIMAL).alias("before"),
    )


def _make_accumulator(count: Column, amount: Column) -> Column:
    return struct(
        count.cast(_COUNT_TYPE).alias("times"),
        amount.cast(_AMOUNT_TYPE).alias("amount"),
    )


def _sum_at_or_below(threshold: Column) -> Callable[[Column, Column], Column]:
    def accumulate(acc: Column, entry: Column) -> Column:
        updated = _make_accumulator(
            acc["times"] + entry["times"], acc["amount"] + entry["amount"]
        )
        return when(entry["rate"] <= threshold, updated).otherwise(acc)

    return accumulate


def _update_threshold(state: Column) -> Column:
    threshold = state["threshold"]

    def move_to_midpoint(offpeak: Column) -> Column:
        peak = _make_accumulator(
            col("readings") - offpeak["times"], col("total") - offpeak["amount"]
        )
        numerator = (
            offpeak["amount"] * peak["times"] + peak["amount"] * offpeak["times"]
        )
        midpoint = rounded_ratio(numerator, offpeak["times"] * peak["times"] * 2, 4)
        return _make_fit_state(coalesce(midpoint, threshold), before=threshold)

    next_state = aggregate(
        "rates",
        _make_accumulator(lit(0), lit(0)),
        _sum_at_or_below(threshold),
        move_to_midpoint,
    )
    return when(threshold == state["before"], state).otherwise(next_state)
