"""A minimal wrapper around the Hadoop FileSystem API, independent of the storage backend."""

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Folder:
    """A path on a Hadoop-compatible file system."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names, or an empty list if the folder does not exist."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        return sorted(status.getPath().getName() for status in fs.listStatus(path))

    def matches(self, pattern: str) -> list[tuple[str, str]]:
        """Return ``(subfolder, entry)`` for matching entries in all subfolders, using one glob."""
        escaped_path = re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)
        fs, path = self._resolve(f"{escaped_path}/*/{pattern}")
        matched_paths = (
            status.getPath().toString() for status in fs.globStatus(path) or ()
        )
        return sorted(
            tuple(matched_path.split("/")[-2:]) for matched_path in matched_paths
        )

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def claim(self, owner: str) -> None:
        """Record the folder's owner, raising ``ValueError`` if it already has a different one."""
        owner_dir = self / "owner"
        if other_owners := set(owner_dir.names()) - {owner}:
            raise ValueError(
                f"{self.path} belongs to {min(other_owners)}, not to {owner}"
            )
        (owner_dir / owner).make()

    def move_to(self, target: "Folder") -> None:
        """Rename the file or folder to ``target``, which must not exist."""
        fs, path = self._resolve()
        if target.exists() or not fs.rename(path, target._resolve()[1]):
            raise OSError(f"cannot move {self.path} to {target.path}")

    def touch(self, time_ms: int) -> None:
        """Set the modification time."""
        fs, path = self._resolve()
        fs.setTimes(path, time_ms, -1)

    def make(self) -> "Folder":
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def remove(self) -> None:
        """Delete the folder recursively. Use only on folders the caller created in this run."""
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        """Delete the folder on application exit. Use only on folders created in this run."""
        fs, path = self._resolve()
        fs.deleteOnExit(path)

    def _resolve(self, path_str: str | None = None):
        path = getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(
            path_str or self.path
        )
        return path.getFileSystem(self.spark._jsc.hadoopConfiguration()), path
