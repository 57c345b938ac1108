"""File operations used by the tables, for any Hadoop-compatible file system."""

import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that ``path`` matches literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", path)


def require_new_folder(spark: SparkSession, path: str) -> str:
    """Return ``path``, or raise if it already exists. Jobs call this first to fail fast."""
    if Folder(spark, path).exists():
        raise FileExistsError(f"{path} exists already; name a new folder")
    return path


class Folder:
    """A folder on a Hadoop-compatible file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_type(self.path).getFileSystem(hadoop_conf)
        self._published: set[str] = set()

    def exists(self, name: str = "") -> bool:
        return self._files.exists(self._resolve(name))

    def make(self, name: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._files.mkdirs(self._resolve(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        depth = pattern.count("/") + 1
        statuses = self._files.globStatus(
            self._path_type(f"{escape_glob(self.path)}/{pattern}")
        )
        paths = [status.getPath().toString() for status in statuses or ()]
        return sorted("/".join(path.split("/")[-depth:]) for path in paths)

    def write_lines(self, name: str, lines: Iterable[str]) -> None:
        """Write a small text file, failing if it already exists."""
        with closing(self._files.create(self._resolve(name), False)) as file:
            file.write(bytearray("\n".join(lines), "utf-8"))

    def read_lines(self, name: str) -> list[str]:
        """Read the lines of a small text file."""
        with closing(self._files.open(self._resolve(name))) as file:
            return file.readAllBytes().decode().splitlines()

    @contextmanager
    def staging(self) -> Iterator[str]:
        """Yield a unique name for a hidden staging folder, and delete the folder on exit."""
        name = f"_staging-{uuid.uuid4().hex}"
        try:
            yield name
        finally:
            self._files.delete(self._resolve(name), True)

    def publish(self, staged: str, name: str, subfolders: Iterable[str] = ()) -> None:
        """Publish a staged folder as ``name`` with an atomic rename.

        Its staged ``subfolders`` are tracked so that :meth:`withdraw` can delete them individually.
        """
        target = self._resolve(name)
        self._files.mkdirs(target.getParent())
        if self._files.exists(target) or not self._files.rename(
            self._resolve(staged), target
        ):
            raise OSError(f"cannot publish {self.path}/{name}")
        self._published.update(
            name + path.removeprefix(staged) for path in (staged, *subfolders)
        )

    def withdraw(self, name: str) -> None:
        """Delete a folder only if this instance published it."""
        if name in self._published:
            self._files.delete(self._resolve(name), True)
            self._published.remove(name)

    def _resolve(self, name: str):
        return self._path_type(f"{self.path}/{name}")
