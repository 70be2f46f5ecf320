"""Build human-readable reports from the stored tables, with local timestamps in place of epoch seconds."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, floor

from tallywatt.functions.clock import BILLING_ZONE, to_local_timestamp
from tallywatt.operators.ordering import sort_descending_if_requested
from tallywatt.schemas import INTERVAL_COLUMNS, METER_POINT_KEY

POINTS_PER_PENNY = 8

_VALIDITY_COLUMNS = ("valid_from", "valid_to")


def _with_local_times(df: DataFrame, time_cols: Sequence[str], zone: str) -> DataFrame:
    return df.withColumns({name: to_local_timestamp(name, zone) for name in time_cols})


def build_usage_report(usage: DataFrame, zone: str = BILLING_ZONE) -> DataFrame:
    """Return usage for both fuels and feeds. Gas is reported in its source unit."""
    return _with_local_times(usage, INTERVAL_COLUMNS, zone).select(
        *METER_POINT_KEY,
        *INTERVAL_COLUMNS,
        "consumption",
        "meter",
        "tariff",
        "fuel",
        "rate_exc_vat",
        "rate_inc_vat",
        "price_exc_vat",
        "price_inc_vat",
        "reduced_rate_inc_vat",
        "reduced_rate_exc_vat",
        "reduced_price_exc_vat",
        "reduced_price_inc_vat",
    )


def build_price_report(unit_rates: DataFrame, zone: str = BILLING_ZONE) -> DataFrame:
    """Return all unit rates. The open-start and open-end sentinels are converted like any other timestamp."""
    return _with_local_times(unit_rates, _VALIDITY_COLUMNS, zone).select(
        *_VALIDITY_COLUMNS,
        "value_exc_vat",
        "value_inc_vat",
        "comment",
        "tariff",
        "rate_type",
    )


def build_reduced_rates_report(
    overrides: DataFrame, zone: str = BILLING_ZONE, newest_first: bool = False
) -> DataFrame:
    """Return all promotional overrides, optionally sorted by ``valid_to`` descending."""
    ordered_df = sort_descending_if_requested(overrides, "valid_to", newest_first)
    return _with_local_times(ordered_df, _VALIDITY_COLUMNS, zone).select(
        *_VALIDITY_COLUMNS, "value_exc_vat", "value_inc_vat", "comment"
    )


def build_tariff_report(agreements: DataFrame, zone: str = BILLING_ZONE) -> DataFrame:
    """Return all agreements as stored, including stale and overlapping ones."""
    return _with_local_times(agreements, _VALIDITY_COLUMNS, zone).select(
        "account_id", *_VALIDITY_COLUMNS, "tariff", "offpeak_threshold"
    )


def build_saving_session_report(
    sessions: DataFrame, zone: str = BILLING_ZONE, newest_first: bool = False
) -> DataFrame:
    """Return all saving sessions, with the value of their points in whole pence as ``reward``."""
    ordered_df = sort_descending_if_requested(sessions, "start_at", newest_first)
    reward = floor(col("points") / POINTS_PER_PENNY).alias("reward")
    return _with_local_times(ordered_df, ("start_at", "end_at"), zone).select(
        "session_id", "account_id", "code", "start_at", "end_at", "points", reward
    )
