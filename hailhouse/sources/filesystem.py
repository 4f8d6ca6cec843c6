"""File operations with no DataFrame API equivalent, on any storage that Spark is configured for."""

import uuid

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``path``: HDFS, an object store or a local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())
        self._temporary: list[str] = []

    def absolute(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def is_file(self, path: str) -> bool:
        return self._fs.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths, sorted by name."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def last_match(self, pattern: str) -> str | None:
        """Return the last matching path in name order, or None if nothing matches."""
        matches = self._fs.globStatus(self._path(pattern))
        return matches[-1].getPath().toString() if matches else None

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, path: str, text: str) -> None:
        """Create a text file atomically. Fails if the path already exists."""
        temp_path = self._path(f"{path}.{uuid.uuid4().hex}.draft")
        target_path = self._path(path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self._fs.exists(target_path) or not self._fs.rename(temp_path, target_path):
            raise FileExistsError(path)

    def create_temporary_folder(self, parent: str, prefix: str) -> str:
        """Create a temporary directory that is deleted when the application exits."""
        temp_dir = self._path(f"{parent}/{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(temp_dir)
        self._fs.deleteOnExit(temp_dir)
        self._temporary.append(self._fs.makeQualified(temp_dir).toString())
        return self._temporary[-1]

    def remove_temporary(self, path: str) -> None:
        """Delete a path inside a temporary directory created by this instance. Any other path is rejected."""
        target_path = self._path(path)
        if not target_path.toString().startswith(
            tuple(f"{temp_dir}/" for temp_dir in self._temporary)
        ):
            raise ValueError(f"{path} is not in a temporary folder of this job")
        self._fs.delete(target_path, True)
