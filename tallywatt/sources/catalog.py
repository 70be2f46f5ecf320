"""Register a stored table as an external, partitioned table in the Spark catalog, so persistent views can read it."""

import hashlib
from collections.abc import Mapping
from functools import cached_property

from pyspark.sql import SparkSession

from tallywatt.sources.files import FileSystemClient

_VERSION_PROPERTY = "tallywatt.version"


class CatalogEntry:
    """An external table whose ``part`` partitions point to one version's directories. Dropping one deletes no files."""

    def __init__(self, spark: SparkSession, fs_client: FileSystemClient) -> None:
        self._spark, self._files = spark, fs_client

    @cached_property
    def name(self) -> str:
        """The table name, derived from the table's URI so that all jobs sharing the catalog update the same entry."""
        return f"default.stored_{hashlib.sha256(self._files.address().encode()).hexdigest()[:16]}"

    def create(self, schema: str) -> None:
        """Create the catalog table, with no partitions, if it does not exist."""
        self._spark.sql(
            f"""CREATE TABLE IF NOT EXISTS {self.name} ({schema}, part bigint) USING parquet PARTITIONED BY (part)
                LOCATION {self._location("data")} TBLPROPERTIES ('{_VERSION_PROPERTY}' = '0')"""
        )

    def version(self) -> int | None:
        """Return the version recorded in the catalog, or ``None`` if the table is not registered."""
        if not self._spark.catalog.tableExists(self.name):
            return None
        return int(
            self._spark.sql(
                f"SHOW TBLPROPERTIES {self.name} ('{_VERSION_PROPERTY}')"
            ).first()["value"]
        )

    def update(self, version: int, partition_dirs: Mapping[int, str | None]) -> None:
        """Point partitions to their new directories, drop those mapped to ``None`` and record the version. Idempotent."""
        existing_partitions = {
            name
            for (name,) in self._spark.sql(f"SHOW PARTITIONS {self.name}").collect()
        }
        alter_clauses, new_partitions = [], []
        for partition_id, directory in partition_dirs.items():
            partition_spec = f"PARTITION (part = {partition_id})"
            if directory is None:
                alter_clauses.append(f"DROP IF EXISTS {partition_spec}")
            elif f"part={partition_id}" in existing_partitions:
                alter_clauses.append(
                    f"{partition_spec} SET LOCATION {self._location(directory)}"
                )
            else:
                new_partitions.append(
                    f"{partition_spec} LOCATION {self._location(directory)}"
                )
        if new_partitions:
            alter_clauses.append(f"ADD {' '.join(new_partitions)}")
        for clause in (
            *alter_clauses,
            f"SET TBLPROPERTIES ('{_VERSION_PROPERTY}' = '{version}')",
        ):
            self._spark.sql(f"ALTER TABLE {self.name} {clause}")

    def _location(self, directory: str) -> str:
        return (
            "'"
            + f"{self._files.address()}/{directory}".replace("\\", "\\\\").replace(
                "'", "\\'"
            )
            + "'"
        )
