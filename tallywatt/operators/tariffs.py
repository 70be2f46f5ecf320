"""Tariff agreement operators: resolve each account's tariff over time and the rates it requires."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    explode,
    expr,
    lag,
    lit,
    min_by,
    struct,
    try_subtract,
)

from tallywatt.functions.clock import BILLING_ZONE, local_date, format_month
from tallywatt.functions.tariff_codes import (
    extract_fuel,
    extract_product,
    required_registers,
)
from tallywatt.operators.intervals import find_interval_gaps, merge_intervals
from tallywatt.operators.joins import join_dimension
from tallywatt.operators.lookup import TemporalLookup, Shelf
from tallywatt.operators.precedence import build_timeline
from tallywatt.operators.skew import EVENLY, Salting
from tallywatt.schemas import RATE_SERIES_KEY
from tallywatt.session import checkpoint_to_shared_dir

ACCOUNT_FUEL_KEY = ("account_id", "fuel")
THRESHOLD_KEY = ("account_id", "tariff")


def with_fuel(agreements: DataFrame, strict: bool = True) -> DataFrame:
    """Add a ``fuel`` column derived from the tariff code and drop agreements where it is null."""
    return agreements.withColumn("fuel", extract_fuel(col("tariff"), strict)).where(
        "fuel IS NOT NULL"
    )


def build_tariff_lookup(
    agreements: DataFrame, strict: bool = False, shelf: Shelf | None = None
) -> TemporalLookup:
    """Build a temporal lookup of ``tariff`` and ``offpeak_threshold``, keyed by account and fuel.

    For settled readings, the fuel is derived from the first letter of the tariff code only.
    All point-in-time lookups use ``strict`` parsing.
    """
    return TemporalLookup(
        with_fuel(agreements, strict),
        ACCOUNT_FUEL_KEY,
        ["tariff", "offpeak_threshold"],
        shelf=shelf,
    )


def assign_tariff(
    readings: DataFrame, agreements: DataFrame, salting: Salting | None = None
) -> DataFrame:
    """Add ``tariff`` and ``offpeak_threshold`` from the agreement covering each reading, or nulls if unmatched."""
    return build_tariff_lookup(agreements).containing(readings, salting)


def attach_threshold(
    usage: DataFrame,
    agreements: DataFrame,
    salting: Salting | None = None,
    shelf: Shelf | None = None,
) -> DataFrame:
    """Add ``offpeak_threshold`` from the covering agreement with the same account and tariff, or null if unmatched."""
    return TemporalLookup(
        agreements, THRESHOLD_KEY, ["offpeak_threshold"], shelf=shelf
    ).containing(usage, salting)


def current_tariff(agreements: DataFrame, now: int) -> DataFrame:
    """Return the agreement in effect at ``now`` for each account and fuel, treating ``valid_to`` as inclusive."""
    return (
        with_fuel(agreements)
        .where(lit(now).between(col("valid_from"), col("valid_to")))
        .groupBy(*ACCOUNT_FUEL_KEY)
        .agg(
            expr(
                "min(struct(~valid_from AS age, valid_to, tariff, valid_from)) AS winner"
            )
        )
        .select(
            *ACCOUNT_FUEL_KEY, "winner.tariff", "winner.valid_from", "winner.valid_to"
        )
    )


def supply_start(agreements: DataFrame) -> DataFrame:
    """Return each account's earliest agreement start and distinct tariff count."""
    return agreements.groupBy("account_id").agg(
        F.min("valid_from").alias("supply_start"),
        count_distinct("tariff").alias("tariffs_held"),
    )


def get_distinct_tariffs(agreements: DataFrame) -> DataFrame:
    """Return each distinct tariff code with its account count and latest agreement end."""
    return agreements.groupBy("tariff").agg(
        count_distinct("account_id").alias("accounts"),
        F.max("valid_to").alias("last_valid_to"),
    )


def get_tariff_rate_series(agreements: DataFrame) -> DataFrame:
    """Return the rate series to import, one per register of each tariff in the agreements."""
    tariff = col("tariff")
    return get_distinct_tariffs(agreements).select(
        tariff,
        explode(required_registers(tariff)).alias("rate_type"),
        extract_fuel(tariff).alias("fuel"),
        extract_product(tariff).alias("product"),
        "accounts",
        "last_valid_to",
    )


def build_agreement_timeline(agreements: DataFrame) -> DataFrame:
    """Merge agreements into maximal contiguous single-tariff spans, with the ``gap_before`` each in seconds.

    If a newer agreement is nested inside an older one, the older one resumes when the newer one ends.
    """
    window = Window.partitionBy(*ACCOUNT_FUEL_KEY).orderBy("span_start")
    gap_before = try_subtract("span_start", lag("span_end").over(window))
    return (
        build_timeline(with_fuel(agreements), ACCOUNT_FUEL_KEY, ["tariff"])
        .withColumns(
            {
                "gap_before": gap_before,
                "switched": lag("tariff").over(window) != col("tariff"),
            }
        )
        .withColumn("run", count_if(expr("switched OR gap_before > 0")).over(window))
        .groupBy(*ACCOUNT_FUEL_KEY, "run", "tariff")
        .agg(
            F.min("span_start").alias("span_start"),
            F.max("span_end").alias("span_end"),
            min_by("gap_before", "span_start").alias("gap_before"),
        )
        .select(*ACCOUNT_FUEL_KEY, "span_start", "span_end", "tariff", "gap_before")
    )


def summarise_tariff_switches(
    timeline: DataFrame, zone: str = BILLING_ZONE
) -> DataFrame:
    """Aggregate tariff switches by fuel, month and product pair, with the time spent on the previous tariffs.

    ``timeline`` is the output of ``build_agreement_timeline``.
    """
    window = Window.partitionBy(*ACCOUNT_FUEL_KEY).orderBy("span_start")
    previous_span = lag(struct("tariff", "span_start", "span_end")).over(window)
    return (
        timeline.withColumn("previous", previous_span)
        .where("previous.tariff <> tariff")
        .groupBy(
            "fuel",
            format_month(local_date("span_start", zone)).alias("period"),
            extract_product(col("previous.tariff")).alias("from_product"),
            extract_product(col("tariff")).alias("to_product"),
        )
        .agg(
            count("*").alias("switches"),
            count_distinct("account_id").alias("accounts"),
            expr("sum(previous.span_end - previous.span_start) AS seconds_held"),
        )
    )


def find_rate_coverage_gaps(
    timeline: DataFrame, unit_rates: DataFrame, period_start: int, period_end: int
) -> DataFrame:
    """Find the intervals of a billing period in which an agreement span is missing a required rate.

    ``timeline`` is the output of ``build_agreement_timeline``. Gaps are computed once per rate series and
    then clipped to the spans, which avoids joining accounts to individual rates.
    """
    series_gaps = checkpoint_to_shared_dir(
        _find_series_gaps(unit_rates, period_start, period_end)
    )
    required_spans = timeline.selectExpr(
        *ACCOUNT_FUEL_KEY,
        "tariff",
        f"greatest(span_start, {period_start}) AS span_start",
        f"least(span_end, {period_end}) AS span_end",
    ).withColumn("rate_type", explode(required_registers(col("tariff"))))
    join_condition = expr(
        "span.tariff = hole.tariff AND span.rate_type = hole.rate_type"
    )
    return (
        join_dimension(
            required_spans.where("span_start < span_end").alias("span"),
            series_gaps.alias("hole"),
            join_condition,
            at_most=series_gaps.count(),
            keys=RATE_SERIES_KEY,
            spread_by=["account_id"],
            salting=EVENLY,
        )
        .selectExpr(
            *ACCOUNT_FUEL_KEY,
            "span.rate_type",
            "greatest(span_start, hole.gap_start) AS gap_start",
            "least(span_end, hole.gap_end) AS gap_end",
            "span.tariff",
        )
        .where("gap_start < gap_end")
    )


def get_rates_to_fetch(gaps: DataFrame) -> DataFrame:
    """Merge the gaps from ``find_rate_coverage_gaps`` into the fewest fetch ranges per rate series.

    Each range includes the count and total duration of the account gaps it fills. Fetching these ranges
    is sufficient, so tariffs that no account holds any more are never requested again.
    """
    fetch_ranges = gaps.selectExpr(
        *RATE_SERIES_KEY,
        "gap_start AS fetch_from",
        "gap_end AS fetch_to",
        "1L AS account_gaps",
        "gap_end - gap_start AS account_seconds",
    )
    return merge_intervals(
        fetch_ranges,
        RATE_SERIES_KEY,
        "fetch_from",
        "fetch_to",
        sums=["account_gaps", "account_seconds"],
    )


def _find_series_gaps(
    unit_rates: DataFrame, period_start: int, period_end: int
) -> DataFrame:
    """Find the uncovered intervals of each rate series that has at least one rate in the period.

    The leading and trailing gaps are kept even when empty. This distinguishes a fully covered series
    from a series with no rates, which produces no rows.
    """
    period_rates = unit_rates.where(
        f"valid_from < valid_to AND valid_from < {period_end} AND valid_to > {period_start}"
    )
    covered_intervals = merge_intervals(
        period_rates, RATE_SERIES_KEY, "valid_from", "valid_to"
    )
    boundary_gaps = (
        covered_intervals.groupBy(*RATE_SERIES_KEY)
        .agg(
            F.min("valid_from").alias("first_start"),
            F.max("valid_to").alias("last_end"),
        )
        .selectExpr(
            *RATE_SERIES_KEY,
            f"stack(2, {period_start}L, first_start, last_end, {period_end}L) AS (gap_start, gap_end)",
        )
    )
    return find_interval_gaps(
        covered_intervals, RATE_SERIES_KEY, "valid_from", "valid_to"
    ).unionByName(boundary_gaps)
