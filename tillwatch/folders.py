"""Folder operations on the file system Spark is configured for.

Every result is written to a hidden staging folder and then renamed into place, so readers
never see partial output and nothing is overwritten. This requires a file system with
atomic directory renames, such as HDFS, ADLS Gen2 or a POSIX mount.
"""

import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import urlsplit

from pyspark.sql import SparkSession


def validate_path_name(name: str) -> str:
    """Return `name` if it is a safe file or folder name on any file system, otherwise raise `ValueError`."""
    if not re.fullmatch(r"[A-Za-z0-9][\w.-]*", name, re.ASCII):
        raise ValueError(
            f"the name {name!r} may hold only letters, digits, dots, dashes and underscores"
        )
    return name


class Folder:
    """A path on a Hadoop file system. Pass `str(folder)` to Spark's readers and writers."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __str__(self) -> str:
        return self.path

    def __truediv__(self, name: str) -> "Folder":
        return Folder(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def _hadoop(self, class_name: str):
        return getattr(self.spark._jvm, f"org.apache.hadoop.{class_name}")

    def _resolve(self):
        path = self._hadoop("fs.Path")(self.path)
        return (
            path.getFileSystem(
                self.spark._jsparkSession.sessionState().newHadoopConf()
            ),
            path,
        )

    def hadoop_settings(self) -> dict[str, str]:
        """Return the session's Hadoop file system and security configuration."""
        hadoop_conf = self.spark._jsparkSession.sessionState().newHadoopConf()
        return dict(hadoop_conf.getValByRegex(r"^(fs|dfs|hadoop\.security)\."))

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        fs, path = self._resolve()
        return fs.makeQualified(path).toString()

    def absolute(self) -> str:
        """Return the normalized absolute path. A path with a scheme is returned unchanged."""
        if urlsplit(self.path).scheme:
            return self.path
        fs, path = self._resolve()
        return fs.makeQualified(path).toUri().getPath()

    def exists(self) -> bool:
        fs, path = self._resolve()
        return fs.exists(path)

    def create(self) -> "Folder":
        fs, path = self._resolve()
        fs.mkdirs(path)
        return self

    def size(self) -> int:
        """Return the total size in bytes of all files under this folder."""
        fs, path = self._resolve()
        return fs.getContentSummary(path).getLength()

    def file_count(self) -> int:
        fs, path = self._resolve()
        return fs.getContentSummary(path).getFileCount()

    def entry_count(self) -> int:
        """Return the number of files and folders directly in this folder, or 0 if it doesn't exist."""
        fs, path = self._resolve()
        return len(fs.listStatus(path)) if fs.exists(path) else 0

    def has_match(self, pattern: str) -> bool:
        fs, path = (self / pattern)._resolve()
        return bool(fs.globStatus(path))

    def matching(self, pattern: str) -> list[str]:
        """Return the URIs under this folder that match the glob `pattern`."""
        fs, path = (self / pattern)._resolve()
        return [status.getPath().toString() for status in fs.globStatus(path) or ()]

    def numbered(self, partition_key: str) -> list[int]:
        """Return the numbers of the subfolders named `<partition_key>=<number>`, in ascending order."""
        fs, path = self._resolve()
        if not fs.exists(path):
            return []
        # Fetch the listing as a single string: a stream creates too many entries for one JVM round trip each.
        entries = self._hadoop("fs.FileUtil").stat2Paths(fs.listStatus(path))
        listing = getattr(
            self.spark._jvm, "org.apache.commons.lang3.ArrayUtils"
        ).toString(entries)
        return sorted(
            map(int, re.findall(rf"/{partition_key}=(-?[0-9]+)(?:,|}}$)", listing))
        )

    def move_to(self, target: "Folder") -> None:
        """Rename this folder to `target`. Fail if it exists instead of overwriting or merging into it."""
        fs, path = self._resolve()
        _, destination = target._resolve()
        if fs.exists(destination):
            raise FileExistsError(f"{target} already exists")
        if not fs.rename(path, destination):
            raise OSError(f"could not rename {self} to {target}")

    def write_file(self, name: str, content: bytes) -> None:
        fs, path = (self / name)._resolve()
        stream = fs.create(path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def read_file(self, name: str) -> bytes:
        fs, path = (self / name)._resolve()
        stream = fs.open(path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def unique(self, prefix: str) -> "OwnFolder":
        """Return a uniquely named subfolder path without creating it."""
        return OwnFolder(self.spark, f"{self.path}/{prefix}-{uuid.uuid4().hex}")

    @contextmanager
    def drafting(self) -> Iterator["OwnFolder"]:
        """Yield a unique hidden staging path that is deleted if the block raises."""
        staging = self.unique("_draft")
        try:
            yield staging
        except Exception:
            staging.remove()
            raise

    @contextmanager
    def publishing(self, name: str) -> Iterator["OwnFolder"]:
        """Yield a staging path that is renamed to the subfolder `name` if the block succeeds."""
        with self.drafting() as staging:
            yield staging
            staging.move_to(self / name)

    def publish_file(self, name: str, content: bytes) -> None:
        """Like `write_file`, but atomic: the file is visible only once it is fully written."""
        with self.publishing(name) as staging:
            self.write_file(staging.name, content)


class OwnFolder(Folder):
    """A uniquely named folder owned by the current run. Only these folders can be deleted."""

    def move_to(self, target: Folder) -> None:
        super().move_to(target)
        self.path = target.path

    def remove(self) -> None:
        fs, path = self._resolve()
        fs.delete(path, True)

    def remove_at_exit(self) -> None:
        fs, path = self._resolve()
        fs.deleteOnExit(path)
