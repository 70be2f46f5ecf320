"""Price readings by their agreement, register, unit rate and any promotional override.

Every step is a left join with at most one match, so readings are never duplicated, and those that
can't be priced are retained for reporting.
"""

from collections.abc import Sequence
from copy import copy
from dataclasses import dataclass
from functools import cache
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from tallywatt.functions.money import calculate_cost
from tallywatt.functions.tariff_codes import (
    DEFAULT_NIGHT_WINDOW,
    NightWindow,
    resolve_register,
)
from tallywatt.operators.blocks import dealt, deduplicate_intervals
from tallywatt.operators.intervals import merge_intervals
from tallywatt.operators.joins import join_dimension
from tallywatt.operators.lookup import TemporalLookup, Shelf
from tallywatt.operators.readings import (
    get_latest_provisional,
    get_latest_settled,
    filter_valid_settled,
)
from tallywatt.operators.skew import SALT, Salting, SketchedSalting
from tallywatt.operators.tariffs import (
    ACCOUNT_FUEL_KEY,
    current_tariff,
    build_tariff_lookup,
)
from tallywatt.operators.versions import get_latest_version
from tallywatt.schemas import (
    ELECTRICITY,
    FUELS,
    GAS,
    INTERVAL_COLUMNS,
    LINEAGE_COLUMNS,
    PENCE_DECIMAL,
    RATE_DECIMAL,
    RATE_COLUMNS,
    RATE_KEY,
    RATE_SERIES_KEY,
    READING_KEY,
)
from tallywatt.session import run_concurrently

OVERRIDE_RATES = ("override_exc_vat", "override_inc_vat")

_OVERRIDE_COLUMN_TYPES = {
    **dict.fromkeys(OVERRIDE_RATES, RATE_DECIMAL),
    "comment": "string",
}


@dataclass(frozen=True)
class LookupCaches:
    """Optional caches that persist each of a price book's lookups between jobs."""

    tariffs: Shelf | None = None
    strict_tariffs: Shelf | None = None
    rates: Shelf | None = None
    overrides: Shelf | None = None


_NO_CACHES = LookupCaches()


class PriceBook:
    """Lookups for agreements, unit rates and overrides, built once and reused to price readings.

    Without ``overrides`` no promotion applies. ``override_fuels`` lists the fuels whose settled readings
    are eligible for promotions; point-in-time lookups apply them to electricity only.
    """

    def __init__(
        self,
        agreements: DataFrame,
        unit_rates: DataFrame,
        overrides: DataFrame | None = None,
        night: NightWindow = DEFAULT_NIGHT_WINDOW,
        override_fuels: Sequence[str] = FUELS,
        caches: LookupCaches = _NO_CACHES,
    ) -> None:
        self.agreements = agreements
        self.unit_rates = unit_rates
        self.salting: Salting | None = None
        self._night = night
        self._override_fuels = override_fuels
        self._tariffs, self._rates, self._overrides = run_concurrently(
            agreements.sparkSession,
            lambda: build_tariff_lookup(agreements, shelf=caches.tariffs),
            lambda: _build_rate_lookup(unit_rates, caches.rates),
            lambda: (
                None
                if overrides is None
                else _build_override_lookup(overrides, caches.overrides)
            ),
        )
        self._strict_tariffs = cache(
            lambda: build_tariff_lookup(
                agreements, strict=True, shelf=caches.strict_tariffs
            )
        )

    @property
    def moves_readings(self) -> bool:
        """Whether the agreements are too large to broadcast, so that the join must shuffle the readings."""
        return self._tariffs.moves_facts

    def salted_by(self, salting: Salting) -> Self:
        """Return a copy that applies ``salting`` to account joins when the agreements are too large to broadcast."""
        price_book = copy(self)
        price_book.salting = salting
        return price_book

    def for_accounts_of(self, raw_df: DataFrame) -> Self:
        """Return a copy salted for data derived from ``raw_df``. All joins share one sketch of its accounts."""
        return self.salted_by(SketchedSalting(raw_df))

    def rate_settled(self, readings: DataFrame) -> DataFrame:
        """Add the tariff, off-peak threshold, override, register and four rates that apply throughout each reading.

        A reading that straddles two agreements or two rates is contained in neither and gets nulls.
        """
        if self._overrides is None:
            return self.with_base_rates(readings)
        with_tariff_df = self._tariffs.containing(readings, self.salting)
        return self.rate_under_tariff(
            self._overrides.containing(with_tariff_df).drop("comment")
        )

    def with_base_rates(self, readings: DataFrame) -> DataFrame:
        """Like ``rate_settled``, but skip promotions, which never affect whether a reading has a rate."""
        with_tariff_df = self._tariffs.containing(readings, self.salting)
        return self.rate_under_tariff(
            _with_null_overrides(with_tariff_df).drop("comment")
        )

    def rate_under_tariff(self, readings: DataFrame) -> DataFrame:
        """Add the register and four rates to readings that already have a ``tariff`` and the ``OVERRIDE_RATES``."""
        register = resolve_register(
            col("tariff"), self._night.holds_reading(col("interval_start"))
        )
        rated_df = self._rates.containing(readings.withColumn("rate_type", register))
        return _with_reduced_rates(rated_df, col("fuel").isin(*self._override_fuels))

    def price_settled(self, readings: DataFrame) -> DataFrame:
        """Return the settled readings that have a tariff and a rate, with their four rates and four prices."""
        return compute_prices(self.rate_settled(readings))

    def rate_latest(
        self, raw_df: DataFrame, with_meter: bool = False, placed: bool = False
    ) -> DataFrame:
        """Apply ``rate_settled`` to the latest valid version of each settled reading in ``raw_df``.

        If the agreements can't be broadcast, readings are shuffled in blocks rather than as individual rows.
        Otherwise, ``placed`` repartitions the readings by day while they are still packed in blocks.
        """
        salting, price_book = self._dealing(raw_df)
        return price_book.rate_settled(
            get_latest_settled(raw_df, with_meter, dealt_by=salting, placed=placed)
        ).drop(SALT)

    def price_latest(
        self, raw_df: DataFrame, with_meter: bool = False, placed: bool = False
    ) -> DataFrame:
        """Return the rows of ``rate_latest`` that have a tariff and a rate, with their four prices."""
        return compute_prices(self.rate_latest(raw_df, with_meter, placed))

    def priceable(self, valid_df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return each interval at least once per ``keys`` (the supply key plus any extras), with a ``has_rate`` flag.

        The flag doesn't depend on a reading's value or version, so there is no shuffle when the agreements are
        broadcast. Otherwise only one row per supply and day is shuffled.
        """
        salting, price_book = self._dealing(valid_df)
        intervals_df = (
            deduplicate_intervals(valid_df, keys, salting) if salting else valid_df
        )
        return price_book.with_base_rates(intervals_df).select(
            *keys, *INTERVAL_COLUMNS, has_rate().alias("has_rate")
        )

    def rates_at(self, df: DataFrame, time_col: str) -> DataFrame:
        """Add the tariff, four rates and promotion ``comment`` for each row's account and fuel as of ``time_col``.

        Gas has no promotions, so rated gas rows get an empty comment.
        """
        with_tariff_df = self._strict_tariffs().at(df, time_col, self.salting)
        register = resolve_register(
            col("tariff"), self._night.holds_instant(col(time_col))
        )
        rated_df = self._rates.at(
            with_tariff_df.withColumn("rate_type", register), time_col
        )
        rated_df = (
            self._overrides.at(rated_df, time_col)
            if self._overrides
            else _with_null_overrides(rated_df)
        )
        comment = when(
            has_rate(), when(col("fuel") == GAS, "").otherwise(col("comment"))
        )
        return (
            _with_reduced_rates(rated_df, col("fuel") == ELECTRICITY)
            .withColumn("comment", comment)
            .drop("offpeak_threshold", "rate_type", *OVERRIDE_RATES)
        )

    def price_provisional(self, readings: DataFrame, now: int) -> DataFrame:
        """Price provisional readings as of their start time, and label them with the tariff in effect at ``now``.

        No rows are dropped: a missing rate gives prices of 0, and a missing tariff gives an empty label.
        """
        salting, price_book = self._dealing(readings)
        return price_book._price_where_they_lie(dealt(readings, salting), now)

    def price_latest_provisional(self, raw_df: DataFrame, now: int) -> DataFrame:
        """Like ``price_provisional``, for each reading's latest valid version. Rows are shuffled in blocks if needed."""
        salting, price_book = self._dealing(raw_df)
        return price_book._price_where_they_lie(
            get_latest_provisional(raw_df, salting), now
        )

    def rates_in_force(self) -> DataFrame:
        """Return the maximal spans of constant base rates in each series, with overlaps and stale rows removed."""
        merge_keys = [*RATE_SERIES_KEY, "rate_exc_vat", "rate_inc_vat"]
        return merge_intervals(
            self._rates.in_force(), merge_keys, "span_start", "span_end"
        )

    def _dealing(self, raw_df: DataFrame) -> tuple[Salting | None, Self]:
        """Return the salting for the agreements join (None if broadcast) and a price book for the salted readings."""
        if not self.moves_readings:
            return None, self
        salting = self.salting or SketchedSalting(raw_df)
        return salting, self.salted_by(salting.as_stored())

    def _price_where_they_lie(self, provisional_df: DataFrame, now: int) -> DataFrame:
        """Price provisional readings, running both account joins before the rate joins so they share a partitioning."""
        labelled_df = join_dimension(
            provisional_df.alias("reading"),
            current_tariff(self.agreements, now).alias("held"),
            expr("reading.account_id = held.account_id AND reading.fuel = held.fuel"),
            at_most=self._strict_tariffs().at_most,
            keys=ACCOUNT_FUEL_KEY,
            spread_by=["meter_point", "interval_start"],
            salting=self.salting,
        ).selectExpr("reading.*", "coalesce(held.tariff, '') AS held_now")
        rated_df = self.rates_at(labelled_df, "interval_start").drop(
            "tariff", "comment", SALT
        )
        prices = {
            name: coalesce(price, lit(0).cast(PENCE_DECIMAL))
            for name, price in _build_price_columns().items()
        }
        return rated_df.withColumns({"tariff": col("held_now"), **prices}).drop(
            "held_now"
        )


def has_rate() -> Column:
    """Return whether a rated row matched both a tariff and a base rate."""
    return col("rate_inc_vat").isNotNull()


def compute_prices(rated_df: DataFrame) -> DataFrame:
    """Drop readings without a rate and add a price for each of the four rates."""
    return rated_df.where(has_rate()).withColumns(_build_price_columns())


def unpriced(rated_df: DataFrame) -> DataFrame:
    """Return the readings that ``compute_prices`` drops, with ``no_tariff`` or ``no_price`` as the ``reason``."""
    reason = "IF(tariff IS NULL, 'no_tariff', 'no_price') AS reason"
    columns = [*READING_KEY, "meter", "consumption", "tariff", "rate_type", reason]
    return rated_df.where(~has_rate()).selectExpr(
        *columns, *(name for name in LINEAGE_COLUMNS if name in rated_df.columns)
    )


def unpriced_readings(raw_df: DataFrame, price_book: PriceBook) -> DataFrame:
    """Return the latest version of every settled reading that is ``unpriced``.

    Whether a reading has a price doesn't depend on its version, so only the few unpriced rows are shuffled. If the
    agreements join must shuffle all readings anyway, they are shuffled in blocks and deduplicated in the same step.
    """
    if price_book.moves_readings:
        return unpriced(price_book.rate_latest(raw_df, with_meter=True))
    return get_latest_version(
        unpriced(price_book.rate_settled(filter_valid_settled(raw_df))),
        READING_KEY,
        ["ingest_seq"],
    )


def _build_price_columns() -> dict[str, Column]:
    return {
        rate.replace("rate", "price"): calculate_cost(col(rate), col("consumption"))
        for rate in RATE_COLUMNS
    }


def _build_rate_lookup(
    unit_rates: DataFrame, lookup_cache: Shelf | None
) -> TemporalLookup:
    rates_df = unit_rates.selectExpr(
        *RATE_KEY, "value_exc_vat AS rate_exc_vat", "value_inc_vat AS rate_inc_vat"
    )
    return TemporalLookup(
        rates_df,
        RATE_SERIES_KEY,
        ["rate_exc_vat", "rate_inc_vat"],
        dense=True,
        shelf=lookup_cache,
    )


def _build_override_lookup(
    overrides: DataFrame, lookup_cache: Shelf | None
) -> TemporalLookup:
    renamed_df = overrides.withColumnsRenamed(
        {"value_exc_vat": "override_exc_vat", "value_inc_vat": "override_inc_vat"}
    )
    return TemporalLookup(
        renamed_df, [], list(_OVERRIDE_COLUMN_TYPES), dense=True, shelf=lookup_cache
    )


def _with_null_overrides(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit(None).cast(dtype) for name, dtype in _OVERRIDE_COLUMN_TYPES.items()}
    )


def _with_reduced_rates(rated_df: DataFrame, is_eligible: Column) -> DataFrame:
    """Add the reduced rates. An override replaces the base rate even if higher, but never fills in a missing one."""
    override_applies = is_eligible & has_rate()
    reduced_rates = {
        f"reduced_rate_{suffix}": coalesce(
            when(override_applies, col(f"override_{suffix}")), f"rate_{suffix}"
        )
        for suffix in ("exc_vat", "inc_vat")
    }
    return rated_df.withColumns(reduced_rates)
