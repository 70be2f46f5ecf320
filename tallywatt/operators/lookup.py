"""Look up the effective-dated row for each reading, using one hash join and without shuffling the readings."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    explode,
    expr,
    percentile_approx,
    sequence,
    try_subtract,
)

from tallywatt.functions.clock import DAY, clamped_time_bucket
from tallywatt.operators.joins import fits_broadcast, join_dimension
from tallywatt.operators.precedence import (
    build_candidates,
    resolve_large_groups,
    resolve_small_groups,
)
from tallywatt.operators.skew import EVENLY, Salting, SketchedSalting
from tallywatt.schemas import OPEN_END_EPOCH, OPEN_START_EPOCH
from tallywatt.session import checkpoint_to_shared_dir

# A group with more effective-dated rows than this is treated as skewed.
MAX_SMALL_GROUP_ROWS = 128

# Day buckets only cover the time range with periods this short; longer periods can't skew a join.
_SHORT_PERIOD_SECONDS = 32 * DAY
_OUTLIER_FRACTION = 0.0005

type Span = tuple[int, int]


@dataclass(frozen=True)
class ResolvedRanges:
    """Up to ``at_most`` ranges resolved by precedence. If ``span`` is set, each has a ``cell`` day bucket within it."""

    rows: DataFrame
    at_most: int
    span: Span | None = None

    def flat(self) -> DataFrame:
        """Flatten the rows for joining, with the winning candidate's end and values as top-level columns."""
        return self.rows.select("*", "claim.*").drop("claim", "age")


# Caches a lookup's ranges between jobs. It receives a function that resolves them on a cache miss.
type Shelf = Callable[[Callable[[], list[ResolvedRanges]]], list[ResolvedRanges]]


class TemporalLookup:
    """A lookup over rows with ``valid_from`` and ``valid_to`` that finds the row in effect for an interval.

    Set ``dense`` if keys have many rows, as half-hourly rate series do; the day then becomes part of the
    join key. Building the lookup computes the row count and the largest group size. The former decides whether to
    broadcast. The latter routes skewed groups to a slower path with no size limit, so ``dense`` only
    affects performance. Pass a ``shelf`` cache to skip this work for previously resolved rows.

    If the ranges can't be broadcast, facts are salted with the ``salting`` passed alongside them. A dense lookup
    has few keys, all of them hot, so it needs no ``salting`` argument.
    """

    def __init__(
        self,
        dated_df: DataFrame,
        keys: Sequence[str],
        value_cols: Sequence[str],
        dense: bool = False,
        shelf: Shelf | None = None,
    ) -> None:
        def resolve() -> list[ResolvedRanges]:
            candidates = build_candidates(dated_df, keys, value_cols)
            return (
                [_resolve_ranges_by_day(candidates, keys)]
                if dense
                else _resolve_ranges_by_key(
                    candidates, keys, *_get_group_size_stats(dated_df, keys)
                )
            )

        self._keys = keys
        self._values = value_cols
        self._dense = dense
        self._parts = shelf(resolve) if shelf else resolve()

    @property
    def at_most(self) -> int:
        """An upper bound on the range count. Unless the lookup is dense, it also bounds the input rows, including empty periods."""
        return sum(part.at_most for part in self._parts)

    @property
    def moves_facts(self) -> bool:
        """Whether the ranges of the non-skewed keys are too large to broadcast, so the facts must be shuffled."""
        return not fits_broadcast(self._parts[0].flat(), self._parts[0].at_most)

    def containing(self, facts: DataFrame, salting: Salting | None = None) -> DataFrame:
        """Add the values of the row that contains each fact's non-empty interval; nulls if none does."""
        return self._attach(facts, "fact.interval_start", "fact.interval_end", salting)

    def at(
        self, facts: DataFrame, time_col: str, salting: Salting | None = None
    ) -> DataFrame:
        """Add the values of the row with ``valid_from <= time_col < valid_to``; nulls if there is none."""
        return self._attach(facts, f"fact.{time_col}", f"fact.{time_col} + 1", salting)

    def in_force(self) -> DataFrame:
        """Return the values that ``at`` would find at any time, as disjoint spans ``[span_start, span_end)``."""

        def to_spans(part: ResolvedRanges) -> DataFrame:
            lower_bounds = "start_from, end_after"
            upper_bounds = "start_before, claim.valid_to"
            if part.span:
                first_day, last_day = (bound // DAY for bound in part.span)
                lower_bounds += f", IF(cell > {first_day}, cell * {DAY}, NULL)"
                upper_bounds += f", IF(cell < {last_day}, (cell + 1) * {DAY}, NULL)"
            bound_exprs = (
                f"greatest({lower_bounds}) AS span_start",
                f"least({upper_bounds}) AS span_end",
            )
            return part.rows.selectExpr(
                *self._keys, *bound_exprs, *(f"claim.{name}" for name in self._values)
            )

        return reduce(DataFrame.union, map(to_spans, self._parts)).where(
            "span_start < span_end"
        )

    def _attach(
        self, facts: DataFrame, start_expr: str, end_expr: str, salting: Salting | None
    ) -> DataFrame:
        salting = salting or (
            EVENLY if self._dense else SketchedSalting(facts, self._keys)
        )
        parts_by_alias = {f"dated_{i}": part for i, part in enumerate(self._parts)}
        joined_df = facts.alias("fact")
        spread_by = (
            [start_expr, "fact.meter_point"]
            if "meter_point" in facts.columns
            else [start_expr]
        )
        for alias, part in parts_by_alias.items():
            predicates = [
                *(f"{alias}.{key} = fact.{key}" for key in self._keys),
                f"{alias}.start_from <= {start_expr} AND {start_expr} < {alias}.start_before",
                f"{alias}.end_after < {end_expr} AND {end_expr} <= {alias}.valid_to",
            ]
            join_condition = expr(" AND ".join(predicates))
            if part.span:
                join_condition &= col(f"{alias}.cell") == clamped_time_bucket(
                    start_expr, span=part.span
                )
            joined_df = join_dimension(
                joined_df,
                part.flat().alias(alias),
                join_condition,
                part.at_most,
                self._keys,
                spread_by,
                salting,
            )
            joined_df = joined_df.drop(*(col(f"{alias}.{key}") for key in self._keys))
        value_exprs = (
            f"coalesce({', '.join(f'{alias}.{name}' for alias in parts_by_alias)}) AS {name}"
            for name in self._values
        )
        return joined_df.selectExpr("fact.*", *value_exprs)


def _resolve_ranges_by_key(
    candidates: DataFrame, keys: Sequence[str], row_count: int, max_group_size: int
) -> list[ResolvedRanges]:
    """Resolve the ranges for each key. Any skewed keys are resolved separately and bucketed by day."""
    if max_group_size <= MAX_SMALL_GROUP_ROWS:
        return [ResolvedRanges(resolve_small_groups(candidates, keys), 2 * row_count)]
    skewed_keys = checkpoint_to_shared_dir(
        candidates.groupBy(*keys).count().where(col("count") > MAX_SMALL_GROUP_ROWS)
    )
    non_skewed_df, skewed_df = (
        candidates.join(skewed_keys, list(keys), how)
        for how in ("left_anti", "left_semi")
    )
    return [
        ResolvedRanges(resolve_small_groups(non_skewed_df, keys), 2 * row_count),
        _resolve_skewed_ranges(skewed_df, keys),
    ]


def _resolve_ranges_by_day(
    candidates: DataFrame, keys: Sequence[str]
) -> ResolvedRanges:
    """Resolve each key and day independently, which also distributes a long series across many tasks."""
    span = _estimate_dense_span(candidates, "valid_from", "valid_to")
    bucketed_df = _explode_day_buckets(candidates, "valid_from", "valid_to", span)
    group_keys = [*keys, "cell"]
    row_count, max_group_size = _get_group_size_stats(bucketed_df, group_keys)
    if max_group_size > MAX_SMALL_GROUP_ROWS:
        return _resolve_skewed_ranges(candidates, keys)
    reaches_bucket = clamped_time_bucket(col("start_before") - 1, span=span) >= col(
        "cell"
    )
    return ResolvedRanges(
        resolve_small_groups(bucketed_df, group_keys).where(reaches_bucket),
        2 * row_count,
        span,
    )


def _resolve_skewed_ranges(
    candidates: DataFrame, keys: Sequence[str]
) -> ResolvedRanges:
    """Resolve the ranges before bucketing by day, so that fully superseded rows aren't replicated."""
    ranges = checkpoint_to_shared_dir(resolve_large_groups(candidates, keys))
    span = _estimate_dense_span(ranges, "start_from", "start_before")
    bucketed_df = _explode_day_buckets(ranges, "start_from", "start_before", span)
    return ResolvedRanges(bucketed_df, bucketed_df.count(), span)


def _get_group_size_stats(df: DataFrame, group_keys: Sequence[str]) -> tuple[int, int]:
    return (
        df.groupBy(*group_keys)
        .count()
        .selectExpr("nvl(sum(count), 0)", "nvl(max(count), 0)")
        .first()
    )


def _estimate_dense_span(periods: DataFrame, start_col: str, end_col: str) -> Span:
    """Estimate the time range in which nearly all short periods start. Open-ended periods are replicated for these days only."""
    short_df = periods.where(
        col(start_col).between(OPEN_START_EPOCH, OPEN_END_EPOCH)
        & (try_subtract(end_col, start_col) <= _SHORT_PERIOD_SECONDS)
    )
    bounds = short_df.agg(
        percentile_approx(start_col, [_OUTLIER_FRACTION, 1 - _OUTLIER_FRACTION])
    ).first()[0]
    return tuple(bounds or (OPEN_START_EPOCH, OPEN_START_EPOCH))


def _explode_day_buckets(
    periods: DataFrame, start_col: str, end_col: str, span: Span
) -> DataFrame:
    day_buckets = sequence(
        clamped_time_bucket(start_col, span=span),
        clamped_time_bucket(col(end_col) - 1, span=span),
    )
    return periods.withColumn("cell", explode(day_buckets))
