"""Batch and streaming reads from a directory of input tables, always using the declared schemas."""

import re
from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tallywatt.schemas import INPUT_SCHEMAS
from tallywatt.sources.arrival_folders import ArrivalPartitions

FORMATS = ("parquet", "json")

# A malformed JSON line indicates a fault in the landing process rather than a bad response, so fail the job.
_READ_OPTIONS = {"mode": "FAILFAST"}

_GLOB_METACHAR_PATTERN = re.compile(r"[\\*?\[\]{}]")


@dataclass(frozen=True)
class DataDirectory:
    """Input tables at ``<name>.parquet`` or ``<name>.json``, each a file or a directory of files or arrival partitions.

    With ``relist``, all partitions are treated as unsealed. This detects files overwritten in place after sealing.
    """

    spark: SparkSession
    path: str
    file_format: str = "parquet"
    relist: bool = False

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"Input files must be one of {FORMATS}, not {self.file_format!r}"
            )

    def read(self, table_name: str, files: list[str] | None = None) -> DataFrame:
        """Read a whole table, or only the given ``files``."""
        reader = self.spark.read.schema(INPUT_SCHEMAS[table_name]).options(
            **_READ_OPTIONS
        )
        if files is None:
            return reader.load(
                self._root(table_name),
                self.file_format,
                recursiveFileLookup=self._is_by_arrival(table_name),
            )
        return reader.load(list(map(_escape_glob, files)), self.file_format)

    def sealed_folders(self, table_name: str) -> dict[str, str]:
        """Map each of a table's sealed arrival partitions to its mtime fingerprint."""
        partitions = ArrivalPartitions(self.spark, self._root(table_name))
        partition_names = [] if self.relist else partitions.names()
        return {
            name: fingerprint
            for name in partition_names
            if (fingerprint := partitions.stamp(name))
        }

    def files(
        self, table_name: str, skip_partitions: Collection[str] = ()
    ) -> DataFrame:
        """List the ``path``, ``length`` and ``modified_at`` of a table's files without opening them.

        Arrival partitions in ``skip_partitions`` are not listed.
        """
        paths = [self._root(table_name)]
        if skip_partitions:
            children = set(
                ArrivalPartitions(self.spark, self._root(table_name)).names_in(".")
            ) - set(skip_partitions)
            paths = [
                f"{self._root(table_name)}/{_escape_glob(child)}"
                for child in sorted(children)
                if child[0] not in "_."
            ]
        files_df = self.spark.read.load(paths, "binaryFile", recursiveFileLookup=True)
        return files_df.selectExpr("path", "length", "modificationTime AS modified_at")

    def stream(self, table_name: str, files_per_batch: int = 1000) -> DataFrame:
        """Read a table as a stream, picking up files as they arrive."""
        reader = self.spark.readStream.schema(INPUT_SCHEMAS[table_name]).options(
            **_READ_OPTIONS
        )
        options = {
            "maxFilesPerTrigger": files_per_batch,
            "recursiveFileLookup": self._is_by_arrival(table_name),
        }
        # The braces turn the path into a glob, so the file source accepts a single file as well as a directory.
        return reader.load(
            f"{self.path}/{table_name}.{{{self.file_format}}}",
            self.file_format,
            **options,
        )

    def _root(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.{self.file_format}"

    def _is_by_arrival(self, table_name: str) -> bool:
        """Return whether the table has arrival partitions and so needs a recursive file lookup.

        Spark's partition discovery would otherwise add a partition column and ignore files outside the partitions.
        """
        return bool(ArrivalPartitions(self.spark, self._root(table_name)).names())


def _escape_glob(path: str) -> str:
    return _GLOB_METACHAR_PATTERN.sub(r"\\\g<0>", path)
