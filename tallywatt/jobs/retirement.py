"""Retire provisional readings covered by settled readings with different intervals, to prevent double billing."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, sequence

from tallywatt.functions.clock import DAY, clamped_time_bucket
from tallywatt.jobs.daily_bills import reissue_daily_bills
from tallywatt.jobs.stored_days import StoredDays
from tallywatt.operators.intervals import with_covered_seconds
from tallywatt.operators.joins import MAY_MATCH, add_bloom_filter_flag
from tallywatt.schemas import (
    PENCE_DECIMAL,
    PROVISIONAL,
    READING_KEY,
    SETTLED,
    SUPPLY_KEY,
)
from tallywatt.scratch import stored
from tallywatt.session import checkpoint_to_shared_dir
from tallywatt.sources.store import RETIRED_USAGE, USAGE, TableStore


def retire_overtaken(store: TableStore) -> DataFrame:
    """Archive provisional rows that are fully covered by settled readings, and reissue the daily bills.

    Partially covered rows are kept, since their remaining energy is not billed anywhere else. Rows are archived
    before they are deleted, so the job is safe to rerun after an interruption. Returns every provisional row that was
    in the store, with its ``covered_seconds``, a ``retired`` flag, and the resulting ``credit_pence``.
    """
    is_covered = expr(
        "covered_seconds > 0 AND covered_seconds = interval_end - interval_start"
    )
    coverage = stored(
        _compute_coverage(StoredDays(store, USAGE)).withColumn("retired", is_covered)
    )
    retired = coverage.where("retired")
    store[RETIRED_USAGE].upsert(retired)
    store[USAGE].upsert(store[USAGE].read(partitions=()), removing=retired)
    reissue_daily_bills(store)
    credit_expr = f"CAST(nvl(IF(retired, reduced_price_inc_vat, 0), 0) AS {PENCE_DECIMAL}) AS credit_pence"
    return coverage.selectExpr(
        *READING_KEY, "consumption", "covered_seconds", "retired", credit_expr
    )


def _compute_coverage(usage: StoredDays) -> DataFrame:
    """Add ``covered_seconds`` to provisional rows, reading only their days and days with possible settled overlaps."""
    provisional_ends = usage.last_ends([PROVISIONAL])
    overlapping_days = [
        day
        for day, end in usage.last_ends([SETTLED]).items()
        if any(
            day * DAY < other_end and other_day * DAY < end
            for other_day, other_end in provisional_ends.items()
        )
    ]
    provisional = usage.read(provisional_ends).where(col("feed") == PROVISIONAL)
    settled = usage.read(overlapping_days).where(col("feed") == SETTLED)
    return with_covered_seconds(
        provisional, _filter_overlap_candidates(settled, provisional), SUPPLY_KEY
    )


def _filter_overlap_candidates(settled: DataFrame, provisional: DataFrame) -> DataFrame:
    """Keep settled rows that span multiple days or may share a supply and day with a provisional row."""
    first_day = clamped_time_bucket("interval_start")
    last_day = clamped_time_bucket(col("interval_end") - 1)
    days = provisional.where("interval_start < interval_end").withColumn(
        "day", explode(sequence(first_day, last_day))
    )
    supply_days = checkpoint_to_shared_dir(days.select(*SUPPLY_KEY, "day").distinct())
    return add_bloom_filter_flag(
        settled.withColumn("day", first_day), supply_days, supply_days.count()
    ).where(col(MAY_MATCH) | (first_day != last_day))
