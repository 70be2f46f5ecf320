"""Reconcile the meter points listed on accounts with those that have readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode_outer, expr

from tallywatt.schemas import FUELS, SUPPLY_KEY
from tallywatt.session import checkpoint_to_shared_dir


def audit_meter_points(meter_points: DataFrame, readings: DataFrame) -> DataFrame:
    """Return every supply from ``extract_meter_points`` or the readings, with its ``meters`` count and last reading time.

    ``listing`` is ``first`` if the import reads the supply, ``other`` if the import skips it, ``unlisted`` if it is
    missing from the account's document, and ``no_document`` if the account has none. ``last_reading_end`` is null
    for a supply without readings.
    """
    meter_points = checkpoint_to_shared_dir(meter_points)
    meters = meter_points.where("meter_point IS NOT NULL").withColumn(
        "serial", explode_outer("serials")
    )
    listed_supplies = meters.groupBy(*SUPPLY_KEY).agg(
        F.max("is_first").alias("is_first"),
        expr("count(DISTINCT nullif(serial, '')) AS meters"),
    )
    last_readings = (
        readings.where(col("fuel").isin(*FUELS))
        .groupBy(*SUPPLY_KEY)
        .agg(F.max("interval_end").alias("last_end"))
    )
    documented_accounts = meter_points.selectExpr(
        "account_id", "true AS has_document"
    ).distinct()
    supplies = listed_supplies.join(last_readings, list(SUPPLY_KEY), "full").join(
        documented_accounts, "account_id", "left"
    )
    listing_sql = """CASE WHEN is_first THEN 'first' WHEN NOT is_first THEN 'other'
                      WHEN has_document THEN 'unlisted' ELSE 'no_document' END AS listing"""
    return supplies.selectExpr(
        *SUPPLY_KEY,
        listing_sql,
        "nvl(meters, 0) AS meters",
        "last_end AS last_reading_end"
    )
