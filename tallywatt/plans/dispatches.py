"""Queries for planned electric vehicle charging dispatches."""

from pyspark.sql import DataFrame, SparkSession

from tallywatt.operators import dispatches
from tallywatt.operators.readings import get_latest_settled
from tallywatt.plans.inputs import load_price_book, read
from tallywatt.session import run_concurrently


def flag_core_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each dispatch's start and end fall within the overnight off-peak core hours."""
    return dispatches.flag_core_hours(read(spark, data_dir, "dispatches"))


def snap_to_core_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Expand each dispatch to cover the full core period that its start or end falls in."""
    return dispatches.snap_to_core_hours(read(spark, data_dir, "dispatches"))


def extend_dispatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extend each dispatch with the later slots offered for it."""
    return dispatches.extend_dispatches(read(spark, data_dir, "dispatches"))


def dispatch_window_costs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the billed energy and cost for each meter point's charging windows."""
    charging_windows, price_book = run_concurrently(
        spark,
        lambda: dispatches.build_charging_windows(read(spark, data_dir, "dispatches")),
        lambda: load_price_book(spark, data_dir),
    )
    charging_readings = get_latest_settled(
        charging_windows.keep_inside(read(spark, data_dir, "meter_readings"))
    )
    return dispatches.compute_window_costs(
        charging_windows, price_book.price_settled(charging_readings)
    )
