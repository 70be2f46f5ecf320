"""Intermediate tables materialised in the shared directory to truncate lineage and survive executor loss."""

import itertools
import threading
from collections import Counter
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from tallywatt.session import new_scratch_path

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_SETTINGS_LOCK = threading.Lock()
_setting_ref_counts: Counter[tuple[SparkSession, str]] = Counter()
_original_settings: dict[tuple[SparkSession, str], str] = {}


@contextmanager
def override_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session setting. Concurrent callers must use the same value; the last to exit restores it."""
    setting_key = spark, name
    with _SETTINGS_LOCK:
        if not _setting_ref_counts[setting_key]:
            _original_settings[setting_key] = spark.conf.get(name)
            spark.conf.set(name, value)
        _setting_ref_counts[setting_key] += 1
    try:
        yield
    finally:
        with _SETTINGS_LOCK:
            _setting_ref_counts[setting_key] -= 1
            if not _setting_ref_counts[setting_key]:
                del _setting_ref_counts[setting_key]
                spark.conf.set(name, _original_settings.pop(setting_key))


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context in which Spark deletes a write's shuffle files as soon as the write finishes."""
    return override_setting(spark, _SHUFFLE_CLEANUP_SETTING, "true")


def stored(
    df: DataFrame, path: str | None = None, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write ``df`` as Parquet (to the shared directory by default), clean up its shuffle files and read it back."""
    spark = df.sparkSession
    path = path or new_scratch_path(spark, "result")
    with releasing_shuffles(spark):
        df.write.parquet(path, partitionBy=list(partition_by), compression="zstd")
    return spark.read.schema(df.schema).parquet(path)


class Scratch:
    """Context manager for the temporary tables of one operator run. Their directory is deleted on exit.

    The operator's result must not depend on these tables, so materialise it with :func:`stored`. Materialise an
    aggregate before joining it back to its input: AQE splits a skewed join key only if nothing else needs that shuffle.
    """

    def __init__(self, spark: SparkSession) -> None:
        self._spark = spark
        self._folder = new_scratch_path(spark, "working")
        self._numbers = itertools.count()
        self._paths: dict[DataFrame, str] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self._remove(self._folder)

    def new_path(self) -> str:
        return f"{self._folder}/{next(self._numbers)}"

    def table(self, df: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        path = self.new_path()
        table_df = stored(df, path, partition_by)
        self._paths[table_df] = path
        return table_df

    def release(self, table_df: DataFrame) -> None:
        """Delete a table created by :meth:`table` early to free its storage."""
        self._remove(self._paths.pop(table_df))

    def _remove(self, scratch_path: str) -> None:
        hadoop_path = self._spark._jvm.org.apache.hadoop.fs.Path(scratch_path)
        hadoop_path.getFileSystem(self._spark._jsc.hadoopConfiguration()).delete(
            hadoop_path, True
        )
