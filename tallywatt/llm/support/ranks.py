"""Assign global row numbers in sort order without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id, shiftright

from tallywatt.llm.support.scratch import Scratch

# monotonically_increasing_id() stores the row index in this many low bits, and the partition id above them.
_ROW_BITS = 33


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], scratch: Scratch
) -> DataFrame:
    """Add a zero-based ``rank``. Rows are range-partitioned and materialised; only partition sizes are collected."""
    sorted_df = scratch.table(
        df.orderBy(*order_by).withColumn("rank", monotonically_increasing_id())
    )
    partition_id = shiftright("rank", _ROW_BITS).cast("int")
    sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
    )
    partition_offset = expr(f"array({', '.join(f'{offset}L' for offset in offsets)})")[
        partition_id
    ]
    return sorted_df.withColumn(
        "rank", partition_offset + col("rank") % (1 << _ROW_BITS)
    )
