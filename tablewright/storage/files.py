"""Paths on any Hadoop-compatible file system configured in Spark."""

from __future__ import annotations

import os
import uuid
from contextlib import closing

from pyspark.sql import SparkSession

_owned_folders: dict[str, OwnedFolder] = {}


class SharedPath:
    """A file or directory on HDFS, an object store or local disk. Does not support deletion."""

    def __init__(self, spark: SparkSession, path: Location):
        self.spark = spark
        hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))
        self._system = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._path = self._system.makeQualified(hadoop_path)
        self._text = self._path.toString()

    def __str__(self) -> str:
        return self._text

    def __truediv__(self, child: str) -> SharedPath:
        return SharedPath(self.spark, f"{self}/{child}")

    @property
    def name(self) -> str:
        return self._text.rsplit("/", 1)[-1]

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def names(self) -> list[str]:
        """Return this directory's sorted entry names, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        )

    def read_text(self) -> str:
        """Read a small UTF-8 file, stripping any byte order mark."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readAllBytes()).decode("utf-8-sig")

    def create(self, text: str) -> OwnedFile:
        """Atomically create a small file. Never overwrites an existing one."""
        temp_file = SharedPath(self.spark, f"{self}.{uuid.uuid4().hex}.draft")
        with closing(self._system.create(temp_file._path, False)) as stream:
            stream.write(bytearray(text.encode()))
        if self.exists() or not self._system.rename(temp_file._path, self._path):
            raise FileExistsError(str(self))
        return OwnedFile(self.spark, self)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def new_folder(self, prefix: str) -> OwnedFolder:
        """Create an empty subdirectory with a unique name."""
        subdir = OwnedFolder(self.spark, f"{self}/{prefix}{uuid.uuid4().hex}")
        subdir.make_folder()
        _owned_folders[str(subdir)] = subdir
        return subdir

    def if_own(self) -> OwnedFolder | None:
        """Return the ``OwnedFolder`` if this process created it via ``new_folder``, else None."""
        return _owned_folders.get(str(self))


Location = str | os.PathLike | SharedPath


class OwnedFile(SharedPath):
    """A file written by ``create`` in this run."""

    def remove(self) -> None:
        self._system.delete(self._path, False)


class OwnedFolder(SharedPath):
    """A directory created by ``new_folder`` in this run. The library moves or deletes no others."""

    def remove(self) -> None:
        self._system.delete(self._path, True)
        _owned_folders.pop(str(self), None)

    def move(self, source: str, target: str) -> None:
        """Move ``source`` to ``target``, both relative to this directory."""
        if not self._system.rename((self / source)._path, (self / target)._path):
            raise OSError(f"could not move {source} to {target} in {self}")
