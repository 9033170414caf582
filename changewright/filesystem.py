"""File operations missing from the DataFrame API, for any file system that Spark supports."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class RemotePath:
    """A path on a Hadoop-compatible file system, for directories and small control files."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )
        self._text = path.rstrip("/")

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, name: str) -> RemotePath:
        return RemotePath(self._spark, f"{self}/{name}")

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """List the entry names in this directory, or return [] if it does not exist."""
        if not self.exists():
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def size(self) -> int:
        """Return the size in bytes of this file, or the recursive size of this directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, text: str) -> None:
        self.publish(text.encode())

    def publish(self, content: bytes) -> None:
        """Create this file atomically, so that readers never see a partial write."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if self.exists() or not self._files.rename(temp_path, self._path):
            raise FileExistsError(f"{self} already exists")

    def make_folder(self) -> None:
        self._files.mkdirs(self._path)

    def remove_folder(self) -> None:
        self._files.delete(self._path, True)
        self._files.cancelDeleteOnExit(self._path)

    def remove_at_exit(self) -> None:
        self._files.deleteOnExit(self._path)


def require_path_absent(spark: SparkSession, path: str) -> None:
    """Fail fast if the output path already exists."""
    if RemotePath(spark, path).exists():
        raise FileExistsError(f"output {path} already exists")
