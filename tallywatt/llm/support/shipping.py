"""Distribute this package to the executors, so that they need only its dependencies installed."""

import threading
import zipfile
from pathlib import Path

from pyspark import SparkFiles
from pyspark.sql import SparkSession

import tallywatt

_ARCHIVE_NAME = "tallywatt-code.zip"
_SHIP_LOCK = threading.Lock()


def ship_code(spark: SparkSession) -> None:
    """Zip the package source and add it to Spark, once per context. Skipped if it was submitted as an archive."""
    sc = spark.sparkContext
    package_dir = Path(tallywatt.__file__).parent
    with _SHIP_LOCK:
        if not package_dir.is_dir() or any(
            name.endswith(_ARCHIVE_NAME) for name in sc.listFiles
        ):
            return
        archive_path = Path(SparkFiles.getRootDirectory(), "outgoing", _ARCHIVE_NAME)
        archive_path.parent.mkdir(exist_ok=True)
        with zipfile.ZipFile(archive_path, "w", strict_timestamps=False) as archive:
            for source in package_dir.rglob("*.py"):
                archive.write(source, source.relative_to(package_dir.parent))
        sc.addPyFile(archive_path.absolute().as_uri())
