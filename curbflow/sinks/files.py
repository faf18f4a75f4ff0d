"""List and rename operations for any Hadoop-compatible file system."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class FolderStats(NamedTuple):
    """The file count and total size of a directory."""

    files: int
    bytes: int


class HadoopFileSystem:
    """A wrapper around the Hadoop file system for ``path``."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return the sorted names of a directory's non-hidden entries, or an empty list if it does not exist."""
        hadoop_path = self._path(directory)
        if not self._system.exists(hadoop_path):
            return []
        names = (
            status.getPath().getName()
            for status in self._system.listStatus(hadoop_path)
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def descend(self, directory: str, depth: int) -> list[str]:
        """List the paths ``depth`` levels below a directory, as suffixes such as ``/a/b``."""
        suffixes = [""] if self.exists(directory) else []
        for _ in range(depth):
            suffixes = [
                f"{suffix}/{name}"
                for suffix in suffixes
                for name in self.names(directory + suffix)
            ]
        return suffixes

    def size(self, directory: str) -> FolderStats:
        summary = self._system.getContentSummary(self._path(directory))
        return FolderStats(summary.getFileCount(), summary.getLength())

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def move(self, source: str, target: str) -> None:
        """Rename a file or directory. The target must not already exist."""
        target_path = self._path(target)
        self._system.mkdirs(target_path.getParent())
        if self._system.exists(target_path) or not self._system.rename(
            self._path(source), target_path
        ):
            raise OSError(f"Could not move {source} to {target}")
