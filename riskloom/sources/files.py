"""Small-file I/O through the Hadoop FileSystem API, for uniform access to any location Spark can write to."""

import uuid

from pyspark.sql import SparkSession


def join_path(base_path: str, *parts: str) -> str:
    """Append path components to a base path or URL."""
    return "/".join([str(base_path).rstrip("/"), *parts])


class Folder:
    """A directory on any Hadoop-compatible file system. It does not have to exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(str(location))
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    @property
    def url(self) -> str:
        """The fully qualified URL, including the scheme."""
        return self._files.makeQualified(self._path).toString()

    def names(self) -> list[str]:
        """List entry names in sorted order, excluding hidden and marker files."""
        if not self._files.exists(self._path):
            return []
        names = (
            status.getPath().getName() for status in self._files.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def has(self, name: str) -> bool:
        """Return whether the directory contains an entry called `name`."""
        return self._files.exists(self._hadoop_path(self._path, name))

    def signature(self) -> str:
        """Return a fingerprint that changes when files are added, removed or rewritten."""
        summary = self._files.getContentSummary(self._path)
        modification_time = self._files.getFileStatus(self._path).getModificationTime()
        return f"{self.url} files={summary.getFileCount()} bytes={summary.getLength()} modified={modification_time}"

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._hadoop_path(self._path, name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def add_text(self, name: str, text: str) -> None:
        """Create a text file atomically. An existing file is never overwritten."""
        temp_path = self._hadoop_path(self._path, f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.has(name) or not self._files.rename(
            temp_path, self._hadoop_path(self._path, name)
        ):
            raise FileExistsError(join_path(self.url, name))

    def remove(self) -> None:
        """Delete the directory recursively. Intended only for scratch directories created by the caller."""
        self._files.delete(self._path, True)
