"""Basic file operations on any Hadoop-compatible file system available to Spark."""

import json
from collections.abc import Iterator
from contextlib import closing, contextmanager
from dataclasses import dataclass
from typing import Any
from uuid import uuid4

from pyspark.sql import SparkSession


@dataclass(frozen=True)
class Location:
    """A file or directory path, resolved using the session's Hadoop configuration."""

    spark: SparkSession
    path: str

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.path.rstrip('/')}/{name}")

    def exists(self) -> bool:
        file_system, path = self._resolve()
        return file_system.exists(path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            return []
        return sorted(
            status.getPath().getName() for status in file_system.listStatus(path)
        )

    def read_json(self) -> Any:
        file_system, path = self._resolve()
        with closing(file_system.open(path)) as stream:
            return json.loads(bytes(stream.readAllBytes()))

    def create_json(self, content: Any) -> None:
        """Atomically write ``content`` as JSON. Raise ``FileExistsError`` if the file already exists."""
        file_system, path = self._resolve()
        temp_path = path.suffix(f".{uuid4().hex}.draft")
        with closing(file_system.create(temp_path)) as stream:
            stream.write(json.dumps(content).encode())
        if file_system.exists(path) or not file_system.rename(temp_path, path):
            raise FileExistsError(f"{self.path} was written by another run")

    def create_folder(self) -> None:
        """Create this directory if it does not exist."""
        file_system, path = self._resolve()
        file_system.mkdirs(path)

    def rename(self, name: str, new_name: str) -> None:
        """Rename a file within this directory. The destination must not exist."""
        (file_system, old_path), (_, new_path) = (self / name)._resolve(), (
            self / new_name
        )._resolve()
        if file_system.exists(new_path) or not file_system.rename(old_path, new_path):
            raise FileExistsError(f"cannot rename {name} to {new_name} in {self.path}")

    def uri(self) -> str:
        """Return the fully qualified URI, for use by executors and other libraries."""
        file_system, path = self._resolve()
        return file_system.makeQualified(path).toUri().toASCIIString()

    def create_until_exit(self) -> None:
        """Create this directory and mark it for deletion on application exit. Do nothing if it already exists."""
        file_system, path = self._resolve()
        if not file_system.exists(path):
            file_system.mkdirs(path)
            file_system.deleteOnExit(path)

    @contextmanager
    def temporary_subfolder(self) -> Iterator["Location"]:
        """Yield a temporary subdirectory that is deleted when the context exits."""
        subfolder = self / f"temporary-{uuid4().hex}"
        file_system, path = subfolder._resolve()
        file_system.mkdirs(path)
        try:
            yield subfolder
        finally:
            file_system.delete(path, True)

    def _resolve(self) -> tuple[Any, Any]:
        sc = self.spark.sparkContext
        path = getattr(sc._jvm, "org.apache.hadoop.fs.Path")(self.path)
        return path.getFileSystem(sc._jsc.hadoopConfiguration()), path
