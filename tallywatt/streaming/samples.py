"""Streaming jobs over the fast feed's high-frequency samples: sums per period, and reporting spells (sessions)."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, window
from pyspark.sql.streaming import StreamingQuery

from tallywatt.functions.clock import DAY, HALF_HOUR
from tallywatt.functions.periods import HALF_HOURLY, Period
from tallywatt.operators.intervals import merge_intervals
from tallywatt.operators.readings import deduplicate_samples, resample
from tallywatt.schemas import KWH_DECIMAL, KWH_SUM_DECIMAL, SUPPLY_KEY
from tallywatt.sources.store import READING_KEY_SCHEMA, SUPPLY_SCHEMA, TableStore
from tallywatt.sources.table import TableSpec
from tallywatt.streaming.batches import DerivedTable, start_foreach_batch

# A gap of at least this many seconds between a supply's samples counts as an outage.
OUTAGE_GAP_SECONDS = HALF_HOUR

HALF_HOUR_SUMS = TableSpec(
    "half_hour_sums",
    f"{READING_KEY_SCHEMA}, consumption {KWH_SUM_DECIMAL}, samples bigint",
    (*SUPPLY_KEY, "interval_start"),
    time="interval_start",
)
REPORTING_SPELLS = TableSpec(
    "reporting_spells",
    f"{SUPPLY_SCHEMA}, first_at bigint, last_at bigint, samples bigint, kwh {KWH_SUM_DECIMAL}",
    (*SUPPLY_KEY, "first_at"),
    time="last_at",
)

_SAMPLE_SCHEMA = f"sample_id bigint, {SUPPLY_SCHEMA}, instant bigint, kwh {KWH_DECIMAL}"
_SUMMED_SAMPLES = TableSpec(
    "ledgers/summed_samples", _SAMPLE_SCHEMA, ("sample_id",), time="instant"
)

# added_in records the ledger version in which the sample was inserted.
_SPELL_SAMPLES = TableSpec(
    "ledgers/spell_samples",
    f"{_SAMPLE_SCHEMA}, added_in bigint",
    ("sample_id",),
    time="instant",
)


def get_sums_table_spec(period: Period) -> TableSpec:
    """Return the spec of the sums table for a period that evenly divides a day. Use ``usage_by_period`` for longer ones."""
    if not period.seconds or DAY % period.seconds:
        raise ValueError(
            f"A stream keeps sums over periods that divide the day, which {period.name} doesn't"
        )
    return (
        HALF_HOUR_SUMS
        if period == HALF_HOURLY
        else replace(HALF_HOUR_SUMS, name=f"sums_{period.name.lower()}")
    )


def maintain_sums(
    samples: DataFrame,
    store: TableStore,
    every: str | None = None,
    period: Period = HALF_HOURLY,
) -> StreamingQuery:
    """Maintain each supply's sums per period. Samples are deduplicated and update their period however late they arrive."""
    result_key = [
        *SUPPLY_KEY,
        f"instant - pmod(instant, {period.seconds}) AS interval_start",
    ]
    result_spec = get_sums_table_spec(period)
    ledger_spec = (
        _SUMMED_SAMPLES
        if period == HALF_HOURLY
        else replace(_SUMMED_SAMPLES, name=f"ledgers/{result_spec.name}")
    )
    sums = DerivedTable(
        ledger_spec, result_spec, result_key, partial(resample, periods=[period])
    )
    return start_foreach_batch(
        samples,
        store,
        result_spec.name,
        lambda batch: sums.absorb(store, deduplicate_samples(batch)),
        every,
    )


def aggregate_with_watermark(
    samples: DataFrame, delay: str, window_seconds: int = HALF_HOUR
) -> DataFrame:
    """Sum samples over tumbling windows in Spark's state store, for dashboards that need results within seconds.

    Unlike ``maintain_sums``, this may drop samples that are more than ``delay`` late, so don't use it for billing.
    """
    return (
        samples.where("sampled_at IS NOT NULL AND kwh IS NOT NULL")
        .withWatermark("sampled_at", delay)
        .dropDuplicates(["sample_id", "sampled_at"])
        .groupBy(*SUPPLY_KEY, window("sampled_at", f"{window_seconds} seconds"))
        .agg(
            F.sum("kwh").cast(KWH_SUM_DECIMAL).alias("consumption"),
            count("*").alias("samples"),
        )
        .selectExpr(
            *SUPPLY_KEY,
            "unix_seconds(window.start) AS interval_start",
            "unix_seconds(window.end) AS interval_end",
            "consumption",
            "samples",
        )
    )


def maintain_reporting_spells(
    samples: DataFrame, store: TableStore, every: str | None = None
) -> StreamingQuery:
    """Sessionize each supply's samples into reporting spells separated by outages. A late sample can merge two spells."""

    def process_batch(batch: DataFrame) -> None:
        ledger = store[_SPELL_SAMPLES]
        incoming_df = deduplicate_samples(batch).withColumn(
            "added_in", lit(ledger.snapshot().version + 1)
        )
        # A duplicate has the same instant, so it is never newer and the ledger keeps the first occurrence.
        ledger.upsert(incoming_df, newest_by=["instant"])
        _merge_new_samples_into_spells(store)

    return start_foreach_batch(
        samples, store, REPORTING_SPELLS.name, process_batch, every
    )


def _merge_new_samples_into_spells(store: TableStore) -> None:
    """Merge the samples added to the ledger since the spells table was last written.

    Each new sample starts as a single-sample spell. Spells that ended more than one partition before the earliest
    new sample can't be affected, so their partitions are pruned.
    """
    ledger = store[_SPELL_SAMPLES]
    spells = store[REPORTING_SPELLS]
    ledger_snapshot = ledger.snapshot()
    spells_snapshot = spells.snapshot()
    last_merged_version = spells_snapshot.built_from.get("ledger", 0)
    changed_partitions = ledger_snapshot.changed_since(
        ledger.snapshot(last_merged_version)
    )
    if not changed_partitions:
        return
    new_spells = (
        ledger.read(changed_partitions, ledger_snapshot)
        .where(col("added_in") > last_merged_version)
        .selectExpr(
            *SUPPLY_KEY,
            "instant AS first_at",
            "instant AS last_at",
            "1L AS samples",
            "nvl(kwh, 0) AS kwh",
        )
    )
    candidate_partitions = {
        partition_id
        for partition_id in spells_snapshot.folders
        if partition_id >= min(changed_partitions) - 1
    }
    intervals_df = spells.read(candidate_partitions, spells_snapshot).unionByName(
        new_spells
    )
    merged_df = merge_intervals(
        intervals_df,
        SUPPLY_KEY,
        "first_at",
        "last_at",
        sums=["samples", "kwh"],
        bridge=OUTAGE_GAP_SECONDS - 1,
    )
    spells.replace(
        merged_df, candidate_partitions, built_from={"ledger": ledger_snapshot.version}
    )
