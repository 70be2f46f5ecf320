"""Validate raw readings, keep the latest version of each, and aggregate fine-grained samples into readings."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    unix_seconds,
    when,
)

from tallywatt.functions.clock import BILLING_ZONE
from tallywatt.functions.periods import HALF_HOURLY, Period
from tallywatt.functions.validation import first_validation_error
from tallywatt.operators.blocks import (
    is_aligned_half_hour,
    get_latest_per_reading,
    aggregate_per_reading,
)
from tallywatt.operators.placement import UTC_DAY, repartition_by_day
from tallywatt.operators.skew import Salting
from tallywatt.schemas import (
    FAST_FEED_METER,
    FUELS,
    INTERVAL_COLUMNS,
    KWH_SUM_DECIMAL,
    OPEN_END_EPOCH,
    OPEN_START_EPOCH,
    PROVISIONAL,
    READING_KEY,
    SETTLED,
    SUPPLY_KEY,
)

# Conditions that a raw reading must satisfy, in evaluation order, keyed by rejection reason.
_VALIDATION_RULES = {
    "bad_fuel": f"fuel IN {FUELS}",
    "no_time": "interval_start IS NOT NULL AND interval_end IS NOT NULL",
    "bad_interval": f"interval_start >= {OPEN_START_EPOCH} AND interval_start < interval_end AND interval_end <= {OPEN_END_EPOCH}",
    "no_consumption": "consumption IS NOT NULL",
}

_LATEST_VALUE_AGGS = {
    "consumption": "max_by(consumption, ingest_seq)",
    "ingest_seq": "max(ingest_seq)",
}
_LATEST_WITH_METER_AGGS = {"meter": "max_by(meter, ingest_seq)", **_LATEST_VALUE_AGGS}


def is_provisional() -> Column:
    """Return whether a raw reading came from the fast feed."""
    return col("meter") == FAST_FEED_METER


def with_feed(raw_df: DataFrame) -> DataFrame:
    """Add a ``feed`` column naming each reading's source feed, unless it already exists."""
    if "feed" in raw_df.columns:
        return raw_df
    return raw_df.withColumn(
        "feed", when(is_provisional(), PROVISIONAL).otherwise(SETTLED)
    )


def filter_valid_readings(raw_df: DataFrame) -> DataFrame:
    """Return the rows that pass every validation rule, including duplicates and superseded versions."""
    return raw_df.where(" AND ".join(_VALIDATION_RULES.values()))


def filter_valid_settled(raw_df: DataFrame) -> DataFrame:
    """Return the valid rows from the supplier, including duplicates and superseded versions."""
    return filter_valid_readings(raw_df).where(~is_provisional())


def rejected_readings(raw_df: DataFrame) -> DataFrame:
    """Return the distinct rows that fail validation, with the first failed rule as ``reason``."""
    reason = first_validation_error(
        {name: f"({rule}) IS NOT TRUE" for name, rule in _VALIDATION_RULES.items()}
    )
    return raw_df.withColumn("reason", reason).where("reason IS NOT NULL").distinct()


def get_latest_readings(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid version of every reading in each feed, with the number of distinct ``versions``.

    A single shuffle by supply and day covers both deduplication and version selection.
    """
    valid_df = filter_valid_readings(raw_df).select(
        *READING_KEY, *_LATEST_WITH_METER_AGGS
    )
    versions_df = with_feed(
        repartition_by_day(valid_df, SUPPLY_KEY, raw_df.count()).distinct()
    )
    return aggregate_per_reading(
        versions_df,
        [UTC_DAY, *SUPPLY_KEY, "feed"],
        _LATEST_WITH_METER_AGGS | {"versions": "count(*)"},
    ).drop(UTC_DAY)


def get_latest_values(raw_df: DataFrame) -> DataFrame:
    """Return the latest valid ``consumption`` of every reading in each feed, which is enough to compare the feeds."""
    return aggregate_per_reading(
        with_feed(filter_valid_readings(raw_df)),
        [*SUPPLY_KEY, "feed"],
        _LATEST_VALUE_AGGS,
    )


def get_latest_settled(
    raw_df: DataFrame,
    with_meter: bool = False,
    within: Sequence[str] = (),
    dealt_by: Salting | None = None,
    placed: bool = False,
) -> DataFrame:
    """Return the latest valid version of every supplier reading. Including ``meter`` doubles the shuffle.

    ``within`` lists additional partitioning columns, which must be equal across all versions of a reading.
    If ``dealt_by`` is given, the result includes the salt column and is partitioned for a join with the agreements.
    Otherwise ``placed`` repartitions it by day for writing to a table. Setting ``placed`` always includes ``meter``.
    """
    valid_df = filter_valid_settled(raw_df)
    keys = [*SUPPLY_KEY, *within]
    if with_meter or placed:
        return get_latest_per_reading(
            valid_df, keys, "meter", "consumption", "ingest_seq", dealt_by, placed
        )
    return aggregate_per_reading(valid_df, keys, _LATEST_VALUE_AGGS, dealt_by)


def get_latest_provisional(
    raw_df: DataFrame, dealt_by: Salting | None = None
) -> DataFrame:
    """Return the latest valid version of every fast-feed reading. See ``get_latest_settled`` for ``dealt_by``."""
    return aggregate_per_reading(
        filter_valid_readings(raw_df).where(is_provisional()),
        [*SUPPLY_KEY, "meter"],
        _LATEST_VALUE_AGGS,
        dealt_by,
    )


def pivot_feeds(raw_df: DataFrame, with_meter: bool = False) -> DataFrame:
    """Pivot each interval's latest value per feed into ``<feed>_kwh`` and ``<feed>_seq``; null if a feed has none.

    One aggregation selects and pairs the versions, avoiding a join. ``with_meter`` adds the settled ``meter`` and
    the arrival times, ``<feed>_at``. Aggregating a string requires a sort, so rows are first repartitioned by day.
    """

    def latest_expr(column: str, feed: str) -> str:
        return f"max_by({column}, IF(feed = '{feed}', ingest_seq, NULL))"

    aggregates = {"meter": latest_expr("meter", SETTLED)} if with_meter else {}
    for feed in (SETTLED, PROVISIONAL):
        aggregates |= {
            f"{feed}_kwh": latest_expr("consumption", feed),
            f"{feed}_seq": latest_expr("ingest_seq", feed),
        }
        if with_meter:
            aggregates[f"{feed}_at"] = latest_expr("received_at", feed)
    valid_df = filter_valid_readings(raw_df)
    keys = SUPPLY_KEY
    if with_meter:
        valid_df = repartition_by_day(valid_df, SUPPLY_KEY, raw_df.count())
        keys = (UTC_DAY, *SUPPLY_KEY)
    return aggregate_per_reading(with_feed(valid_df), keys, aggregates).drop(UTC_DAY)


def filter_by_fuel(df: DataFrame, fuel: str) -> DataFrame:
    """Return the rows for the given fuel."""
    return df.where(col("fuel") == fuel)


def filter_aligned_half_hours(readings: DataFrame) -> DataFrame:
    """Return the readings that cover exactly one clock-aligned half hour."""
    return readings.where(is_aligned_half_hour())


def deduplicate_samples(samples: DataFrame, placed: bool = False) -> DataFrame:
    """Return the distinct samples that have a timestamp, converted to epoch seconds as ``instant``.

    ``placed`` repartitions by day, co-locating a supply's adjacent samples so that later sums combine map-side.
    """
    instant = unix_seconds("sampled_at").alias("instant")
    timestamped_df = samples.where("sampled_at IS NOT NULL").select(
        "sample_id", *SUPPLY_KEY, instant, "kwh"
    )
    if placed:
        timestamped_df = repartition_by_day(
            timestamped_df,
            [*SUPPLY_KEY, "instant", "sample_id"],
            samples.count(),
            "instant",
        )
    return timestamped_df.distinct().drop(UTC_DAY)


def resample(
    timed_samples: DataFrame,
    periods: Sequence[Period] = (HALF_HOURLY,),
    zone: str = BILLING_ZONE,
) -> DataFrame:
    """Sum the output of ``deduplicate_samples`` into readings per ``period`` in one pass, omitting empty intervals."""
    intervals = [
        struct(lit(period.name), *period.bounds(col("instant"), zone))
        for period in periods
    ]
    interval = intervals[0] if len(intervals) == 1 else explode(array(*intervals))
    return (
        timed_samples.where("kwh IS NOT NULL")
        .withColumn("bounds", interval)
        .select("bounds.*", *SUPPLY_KEY, "kwh")
        .toDF("period", *INTERVAL_COLUMNS, *SUPPLY_KEY, "kwh")
        .groupBy("period", *SUPPLY_KEY, *INTERVAL_COLUMNS)
        .agg(
            F.sum("kwh").cast(KWH_SUM_DECIMAL).alias("consumption"),
            count("*").alias("samples"),
        )
    )
