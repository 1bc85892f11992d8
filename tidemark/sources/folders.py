"""Small-file I/O and renames within a directory on any Hadoop-compatible file system."""

from collections.abc import Callable, Iterator
from contextlib import closing
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory at ``path``, which need not exist yet. All names are relative to it."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        sc = spark.sparkContext
        self.path = path.rstrip("/")
        self._hadoop_path = sc._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(path).getFileSystem(
            sc._jsc.hadoopConfiguration()
        )

    def path_of(self, name: str) -> str:
        """Return the full path of an entry."""
        return f"{self.path}/{name}"

    def absolute(self) -> str:
        """Return the directory's fully qualified path, including its scheme."""
        return self._files.makeQualified(self._hadoop_path(self.path)).toString()

    def exists(self, name: str) -> bool:
        """Return whether the file or directory exists."""
        return self._files.exists(self._at(name))

    def names(self, subdir: str = ".") -> list[str]:
        """List the entry names in a subdirectory, or return an empty list if it is missing."""
        statuses = (
            self._files.listStatus(self._at(subdir)) if self.exists(subdir) else ()
        )
        return [status.getPath().getName() for status in statuses]

    def modified(self, name: str) -> float:
        """Return an entry's modification time in seconds since the Unix epoch."""
        return self._files.getFileStatus(self._at(name)).getModificationTime() / 1000

    def parquet_sizes(self, subdir: str) -> Iterator[int]:
        """Recursively yield the size in bytes of each Parquet file under a subdirectory."""
        for status in self._files.listStatus(self._at(subdir)):
            name = status.getPath().getName()
            if name.endswith(".parquet"):
                yield status.getLen()
            elif status.isDirectory():
                yield from self.parquet_sizes(f"{subdir}/{name}")

    def read(self, name: str) -> str:
        """Read a small file as text."""
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def publish(self, name: str, text: str) -> None:
        """Atomically create a small text file."""
        temp_name = f"{name}.{uuid4().hex}.draft"
        with closing(self._files.create(self._at(temp_name), False)) as stream:
            stream.write(text.encode())
        self._rename(temp_name, name)

    def write_once(self, name: str, write_fn: Callable[[str], None]) -> bool:
        """Atomically create a subdirectory unless it exists, and return whether it was created.

        ``write_fn`` is called with the temporary path to write to.
        """
        if self.exists(name):
            return False
        # Spark readers ignore names that start with an underscore.
        temp_name = f"_draft-{uuid4().hex}"
        write_fn(self.path_of(temp_name))
        self._rename(temp_name, name)
        return True

    def delete(self, name: str) -> bool:
        """Recursively delete an entry created by the caller and return whether it succeeded."""
        return self._files.delete(self._at(name), True)

    def _rename(self, temp_name: str, name: str) -> None:
        if self.exists(name) or not self._files.rename(
            self._at(temp_name), self._at(name)
        ):
            raise FileExistsError(f"{self.path} was changed by another writer")

    def _at(self, name: str) -> Any:
        return self._hadoop_path(self.path_of(name))
