"""Sort reports and compute running totals, including over groups that are too large for one task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, desc, expr, lit

from tallywatt.operators.joins import broadcast_if_small
from tallywatt.operators.placement import repartition_by_keys
from tallywatt.operators.skew import fingerprint
from tallywatt.session import checkpoint_to_shared_dir


def sort_descending_if_requested(
    report: DataFrame, sort_col: str, should_sort: bool
) -> DataFrame:
    """Sort a report in descending order if ``should_sort`` is set. A global sort is too expensive to run by default."""
    return report.orderBy(desc(sort_col)) if should_sort else report


def with_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    amounts: Mapping[str, Column],
    chunk_rows: int = 2**16,
) -> DataFrame:
    """Add a running total for each entry in ``amounts``, from the group's first row through the current row.

    Group sizes are counted first. Groups of at most ``chunk_rows`` rows need one shuffle and a window; only the few
    larger ones are sorted across partitions, which needs two shuffles.
    """
    group_sizes = df.groupBy(fingerprint(keys).alias("key")).count()
    row_count, large_keys = group_sizes.selectExpr(
        "nvl(sum(count), 0)", f"collect_list(IF(count > {chunk_rows}, key, NULL))"
    ).first()
    is_large = fingerprint(keys).isin(*large_keys)
    running_window = (
        Window.partitionBy(*keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: F.sum(amount).over(running_window) for name, amount in amounts.items()
    }
    small_groups = repartition_by_keys(
        df.where(~is_large), keys, row_count
    ).withColumns(totals)
    return (
        _compute_chunked_running_totals(
            df.where(is_large), keys, order, amounts, chunk_rows
        ).unionByName(small_groups)
        if large_keys
        else small_groups
    )


def _compute_chunked_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    amounts: Mapping[str, Column],
    chunk_rows: int,
) -> DataFrame:
    """Compute running totals for groups of any size.

    A window over the whole group would put a hot key in a single task. Instead, the sorted rows are split into
    chunks of at most ``chunk_rows``, each chunk is summed independently, and a group that continues from
    earlier chunks is offset by its total in them. Only the first group in a chunk can need an offset.
    """
    chunk_id = expr(f"monotonically_increasing_id() div {chunk_rows}")
    chunked_df = checkpoint_to_shared_dir(
        df.orderBy(*keys, *order).withColumn("chunk", chunk_id)
    )
    chunk_keys = [*keys, "chunk"]
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("chunk")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    offsets = checkpoint_to_shared_dir(
        chunked_df.groupBy(*chunk_keys)
        .agg(*(F.sum(amount).alias(name) for name, amount in amounts.items()))
        .withColumns(
            {
                "continued": count("*").over(preceding_window) > 0,
                **{name: F.sum(name).over(preceding_window) for name in amounts},
            }
        )
        .where("continued")
    )
    running_window = (
        Window.partitionBy(*chunk_keys)
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    totals = {
        name: coalesce(name, lit(0)) + F.sum(amount).over(running_window)
        for name, amount in amounts.items()
    }
    with_offsets_df = chunked_df.join(
        broadcast_if_small(offsets, offsets.count()), chunk_keys, "left"
    )
    return with_offsets_df.withColumns(totals).drop("chunk", "continued")
