"""Tables bucketed by ``target``, so that joins and cogroups on it shuffle only the other side."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallywatt.llm.support.scratch import releasing_shuffles
from tallywatt.sources.files import FileSystemClient

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000


@dataclass(frozen=True)
class BucketedTable:
    """A Parquet directory with schema ``ddl``. It must always be opened with the same number of ``buckets``."""

    spark: SparkSession
    path: str
    ddl: str
    buckets: int

    def append(self, df: DataFrame) -> None:
        """Append rows and release the shuffles that produced them."""
        with self._in_catalog() as table_name, releasing_shuffles(self.spark):
            df.write.insertInto(table_name)

    def read(self) -> DataFrame:
        """Return the table's current contents."""
        with self._in_catalog() as table_name:
            return self.spark.table(table_name)

    @contextmanager
    def _in_catalog(self) -> Iterator[str]:
        """Temporarily register an external table and yield its name.

        Spark reads bucketing metadata only from its catalog. Dropping an external table keeps its files.
        """
        table_name = f"default.bucketed_{uuid.uuid4().hex}"
        location = (
            FileSystemClient(self.spark, self.path)
            .address()
            .replace("\\", "\\\\")
            .replace("'", "\\'")
        )
        bucket_spec = (
            f"CLUSTERED BY (target) INTO {min(self.buckets, MAX_BUCKETS)} BUCKETS"
        )
        self.spark.sql(
            f"CREATE TABLE {table_name} ({self.ddl}) USING parquet {bucket_spec} LOCATION '{location}'"
        )
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE {table_name}")
