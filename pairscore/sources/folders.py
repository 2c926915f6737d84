"""Hadoop file system operations that the DataFrame API does not expose."""

from pyspark.sql import SparkSession


class Folder:
    """A directory on the file system resolved from its path: local, HDFS or an object store."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.path).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def child(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def names(self) -> list[str]:
        """Return the entry names, or an empty list if the directory does not exist."""
        dir_path = self._hadoop_path(self.path)
        if not self._files.exists(dir_path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(dir_path)
        ]

    def has(self, name: str) -> bool:
        """Return whether the entry exists."""
        return self._files.exists(self._hadoop_path(self.child(name)))

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files in an entry."""
        return self._files.getContentSummary(
            self._hadoop_path(self.child(name))
        ).getLength()

    def touch(self, name: str) -> None:
        """Create an empty file."""
        self._files.create(self._hadoop_path(self.child(name)), False).close()

    def delete(self, name: str) -> None:
        """Recursively delete an entry. Use only with names that the caller generated."""
        self._files.delete(self._hadoop_path(self.child(name)), True)
