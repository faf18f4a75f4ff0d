"""A rename-based commit protocol that applies each load exactly once, even if the job is interrupted.

Spark writes each load to a staging directory next to the target. A single rename commits it, and further renames
move it into place. A load interrupted before its commit is rewritten on retry; after the commit, only the
remaining renames are performed, and readers see the complete replacement in the meantime.
Nothing is deleted: replaced files are retained in ``_loads/<folder>/replaced``.
"""

import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import SparkSession

from curbflow.sinks.files import HadoopFileSystem

Writer = Callable[[str], object]


def new_load_id() -> str:
    """Generate a unique ID for a load that is not a retry of an earlier one."""
    return uuid.uuid4().hex


class StagedFolder:
    """A directory with ``depth`` partition levels. Any number of jobs may append, but only one may replace."""

    def __init__(self, spark: SparkSession, path: str, depth: int = 0):
        parent, name = path.rsplit("/", 1)
        self._path = path
        self._depth = depth
        self._loads = f"{parent}/_loads/{name}"
        self._files = HadoopFileSystem(spark, path)

    def exists(self) -> bool:
        return self._files.exists(self._path) or self.is_changing()

    def is_changing(self) -> bool:
        """Return whether a replacement is committed but not yet fully moved into place."""
        return bool(self._files.names(f"{self._loads}/replacing"))

    def locations(self) -> dict[str, str]:
        """Map each partition to its base directory, including committed replacements not yet moved into place."""
        base_paths = dict.fromkeys(
            self._files.descend(self._path, self._depth), self._path
        )
        for load_id in self._files.names(f"{self._loads}/replacing"):
            load_dir = f"{self._loads}/replacing/{load_id}"
            for partition in self._files.descend(f"{load_dir}/emptied", self._depth):
                base_paths.pop(partition, None)
            base_paths |= dict.fromkeys(
                self._files.descend(f"{load_dir}/content", self._depth),
                f"{load_dir}/content",
            )
        return base_paths

    def partitions(self) -> list[str]:
        """List the existing partitions as path suffixes, such as ``/year=2025/month=3``."""
        return list(self.locations())

    def holds(self, load_id: str) -> bool:
        """Return whether the load has completed."""
        return self._files.exists(f"{self._loads}/done/{load_id}")

    def add(self, writer: Writer, load_id: str) -> bool:
        """Append the files that ``writer`` stages in the directory passed to it. Return False if already loaded."""
        if self.holds(load_id):
            return False
        load_dir = f"{self._loads}/adding/{load_id}"
        if not self._files.exists(load_dir):
            self._files.move(self._draft(writer), load_dir)
        for file in self._files.descend(f"{load_dir}/content", self._depth + 1):
            self._files.move(f"{load_dir}/content{file}", self._path + file)
        self._files.move(load_dir, f"{self._loads}/done/{load_id}")
        return True

    def replace(
        self, writer: Writer, load_id: str, clear: Callable[[], Iterable[str]] = tuple
    ) -> None:
        """Overwrite the partitions that ``writer`` produces and drop any others that ``clear`` returns."""
        self.recover()
        if self.holds(load_id):
            return
        staging_dir = self._draft(writer)
        for partition in clear():
            if not self._files.exists(f"{staging_dir}/content{partition}"):
                self._files.make_folder(f"{staging_dir}/emptied{partition}")
        self._files.move(staging_dir, f"{self._loads}/replacing/{load_id}")
        self._swap_in(load_id)

    def recover(self) -> None:
        """Complete any replacement that was interrupted after its commit."""
        for load_id in self._files.names(f"{self._loads}/replacing"):
            self._swap_in(load_id)

    def _draft(self, writer: Writer) -> str:
        staging_dir = f"{self._loads}/drafts/{new_load_id()}"
        writer(f"{staging_dir}/content")
        return staging_dir

    def _swap_in(self, load_id: str) -> None:
        load_dir = f"{self._loads}/replacing/{load_id}"
        for partition in self._files.descend(f"{load_dir}/emptied", self._depth):
            self._set_aside(partition, load_id)
        for partition in self._files.descend(f"{load_dir}/content", self._depth):
            self._set_aside(partition, load_id)
            self._files.move(f"{load_dir}/content{partition}", self._path + partition)
        self._files.move(load_dir, f"{self._loads}/done/{load_id}")

    def _set_aside(self, partition: str, load_id: str) -> None:
        if self._files.exists(self._path + partition):
            self._files.move(
                self._path + partition, f"{self._loads}/replaced/{load_id}{partition}"
            )
