"""Resolve precedence between overlapping effective-dated rows, independently of the readings.

Agreements, unit rates and overrides all follow one rule: of the rows that contain an interval, the
one with the latest ``valid_from`` applies, then the earliest ``valid_to``, then the lowest values.
Applying that rule per reading would fan out the largest table and need a shuffle to deduplicate it.
Instead it is applied once to the effective-dated rows, producing ranges that match a reading at most once.

A range's ``claim`` applies to every interval with ``start_from <= start < start_before`` and
``end_after < end <= claim.valid_to``. The end bounds matter because a reading that extends past the
newest row falls back to an older, longer one. There are at most twice as many ranges as rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    expr,
    lead,
    least,
    length,
    row_number,
)

_NON_EMPTY_RANGE_SQL = "start_from < start_before AND end_after < claim.valid_to"

# For each row in a group, lowest priority first: the start times at which a higher-priority row raises ``end_after``.
_RANGE_BOUNDS_SQL = """
    transform(rows, (row, i) -> struct(
        row.claim AS claim,
        aggregate(
            IF(get(rows, i + 1).valid_from < row.valid_to, slice(rows, i + 2, size(rows)), array()),
            array(struct(row.valid_from AS start_from, row.valid_from AS end_after)),
            (steps, rival) -> IF(
                rival.valid_from < row.valid_to AND rival.valid_to > element_at(steps, -1).end_after,
                concat(steps, array(struct(rival.valid_from AS start_from, rival.valid_to AS end_after))),
                steps)
        ) AS steps))
"""


def build_candidates(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Drop empty validity periods and pack ``value_cols`` into a ``claim`` struct. The lowest claim takes priority."""
    return df.where("valid_from < valid_to").selectExpr(
        *keys,
        "valid_from",
        "valid_to",
        f"struct(~valid_from AS age, valid_to, {', '.join(value_cols)}) AS claim",
    )


def resolve_small_groups(claimed: DataFrame, group: Sequence[str]) -> DataFrame:
    """Resolve each group's effective ranges in one aggregation. The caller must ensure that all groups are small."""
    return (
        claimed.groupBy(*group)
        .agg(
            expr(
                "sort_array(collect_list(struct(claim, valid_from, valid_to)), false) AS rows"
            )
        )
        .selectExpr(*group, f"inline({_RANGE_BOUNDS_SQL})")
        .selectExpr("*", "posexplode(steps) AS (step_no, step)")
        .selectExpr(
            *group,
            "step.start_from",
            "coalesce(get(steps, step_no + 1).start_from, claim.valid_to) AS start_before",
            "step.end_after",
            "claim",
        )
        .where(_NON_EMPTY_RANGE_SQL)
    )


def resolve_large_groups(claimed: DataFrame, group: Sequence[str]) -> DataFrame:
    """Resolve effective ranges for groups of any size and overlap, in O(n log n) using operators that can spill.

    Each row emits one range for the period in which it is the newest. It emits a second for the nearest
    lower-priority row that ends later, covering intervals that end between the two rows' end times. That
    range lasts until the start of a higher-priority row that also ends later.
    """
    periods = claimed.groupBy(*group, "valid_from", "valid_to").agg(
        F.min("claim").alias("claim")
    )
    neighbours_df = _with_later_ending_neighbours(
        _assign_overlap_clusters(periods, group), [*group, "cluster"]
    )
    return neighbours_df.selectExpr(
        *group,
        "valid_from AS start_from",
        """stack(2,
            newest_until, valid_from, claim,
            least(weaker.valid_to, outlasted_at), valid_to, weaker
        ) AS (start_before, end_after, claim)""",
    ).where(_NON_EMPTY_RANGE_SQL)


def build_timeline(
    df: DataFrame, keys: Sequence[str], value_cols: Sequence[str]
) -> DataFrame:
    """Return the ``value_cols`` in effect at each instant, as disjoint ``[span_start, span_end)`` spans."""
    return (
        resolve_large_groups(build_candidates(df, keys, value_cols), keys)
        .selectExpr(
            *keys,
            "greatest(start_from, end_after) AS span_start",
            "start_before AS span_end",
            *(f"claim.{name}" for name in value_cols),
        )
        .where("span_start < span_end")
    )


def _assign_overlap_clusters(periods: DataFrame, group: Sequence[str]) -> DataFrame:
    """Assign a ``cluster`` ID to rows that overlap directly or transitively. Clusters are independent of each other."""
    priority_window = Window.partitionBy(*group).orderBy("valid_from", desc("valid_to"))
    max_previous_end = F.max("valid_to").over(
        priority_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_df = periods.withColumns(
        {
            "newest_until": least("valid_to", lead("valid_from").over(priority_window)),
            "after_break": max_previous_end <= col("valid_from"),
        }
    )
    return flagged_df.withColumn(
        "cluster", count_if("after_break").over(priority_window)
    ).drop("after_break")


def _with_later_ending_neighbours(
    df: DataFrame, cluster_keys: Sequence[str]
) -> DataFrame:
    """Add the nearest lower-priority claim and the nearest higher-priority start, among rows that end no earlier.

    Comparing all pairs would be quadratic, so rows are ranked by end time and recursively bisected.
    For any row and one that ends later, exactly one level puts them in the lower and upper halves of the
    same partition. Within a level, the nearest such rows are found with ``lag`` and ``lead``.
    """
    end_window = Window.partitionBy(*cluster_keys).orderBy("valid_to", "valid_from")
    size = count("*").over(
        end_window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    bisected_df = (
        df.withColumns(
            {
                "end_rank": row_number().over(end_window) - 1,
                "halvings": length(F.bin(size - 1)),
            }
        )
        .selectExpr("*", "explode(sequence(0, halvings - 1)) AS halving")
        .selectExpr(
            "*",
            "getbit(end_rank, halving) = 1 AS upper",
            "shiftright(end_rank, halving + 1) AS part",
        )
    )
    over_clause = f"OVER (PARTITION BY {', '.join(cluster_keys)}, halving, part ORDER BY valid_from, valid_to DESC)"
    neighbours_df = bisected_df.selectExpr(
        "*",
        f"lag(IF(upper, claim, NULL)) IGNORE NULLS {over_clause} AS weaker",
        f"lead(IF(upper, valid_from, NULL)) IGNORE NULLS {over_clause} AS outlasted_at",
    )
    return neighbours_df.groupBy(*df.columns).agg(
        expr("min(weaker) FILTER (WHERE NOT upper) AS weaker"),
        expr("min(outlasted_at) FILTER (WHERE NOT upper) AS outlasted_at"),
    )
