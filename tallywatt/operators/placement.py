"""Repartitioning helpers that derive the number of partitions from the row count.

Readings are many times larger in memory than in files or shuffle data. Partitions that are sized by those serialized
bytes, or whose number is fixed, grow with the data until their sorts spill to disk.
"""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from tallywatt.functions.clock import clamped_time_bucket

TASK_ROWS_SETTING = "spark.tallywatt.taskRows"
DEFAULT_TASK_ROWS = 500_000

# The column added by ``repartition_by_day``. Include it in grouping or window keys to avoid another shuffle.
UTC_DAY = "utc_day"

# Fewer rows than this don't justify a separate task.
_MIN_TASK_ROWS = 10_000


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], row_count: int
) -> DataFrame:
    """Hash-partition by ``keys`` into enough partitions for ``row_count`` rows."""
    return df.repartition(_get_num_partitions(df, row_count), *keys)


def repartition_by_day(
    df: DataFrame,
    keys: Sequence[str],
    row_count: int,
    start_col: str = "interval_start",
) -> DataFrame:
    """Range-partition by ``UTC_DAY`` and ``keys``. Each partition holds adjacent days, so it can be written directly to a table."""
    return df.withColumn(UTC_DAY, clamped_time_bucket(start_col)).repartitionByRange(
        _get_num_partitions(df, row_count), UTC_DAY, *keys
    )


def _get_num_partitions(df: DataFrame, row_count: int) -> int:
    spark = df.sparkSession
    required_partitions = math.ceil(
        row_count / int(spark.conf.get(TASK_ROWS_SETTING, str(DEFAULT_TASK_ROWS)))
    )
    return max(
        required_partitions,
        min(spark.sparkContext.defaultParallelism, row_count // _MIN_TASK_ROWS),
        2,
    )
