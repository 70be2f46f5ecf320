"""Read and write small files through the Hadoop FileSystem API. Nothing here deletes or overwrites files."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Accesses files by their path relative to a root directory."""

    def __init__(self, spark: SparkSession, root: str) -> None:
        self._root = root.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path_class(root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def location(self, name: str) -> str:
        """Return the full path to pass to Spark readers and writers."""
        return f"{self._root}/{name}"

    def address(self) -> str:
        """Return the fully qualified URI of the root, which is valid from any working directory."""
        return self._system.makeQualified(self._path_class(self._root)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._system.exists(self._path(name))

    def names_in(self, directory: str) -> list[str]:
        """Return the names of a directory's children, or an empty list if it does not exist."""
        children = (
            self._system.listStatus(self._path(directory))
            if self.exists(directory)
            else []
        )
        return [child.getPath().getName() for child in children]

    def read_text(self, name: str) -> str:
        """Read a whole file as UTF-8 text."""
        stream = self._system.open(self._path(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> None:
        """Create a file atomically by renaming a temporary file. Raises ``FileExistsError`` if it already exists."""
        temp_path = self._path(f"{name}.{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists(name) or not self._system.rename(temp_path, self._path(name)):
            raise FileExistsError(self.location(name))

    def _path(self, name: str) -> object:
        return self._path_class(self.location(name))
