"""Read and write custom-format files on shared storage from Spark tasks."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import SparkSession

from tablewright.storage.files import Location, SharedPath

# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def create_output_folder(spark: SparkSession, location: Location) -> str:
    """Create an output folder and return its full path. Raise ``FileExistsError`` if non-empty."""
    folder = SharedPath(spark, location)
    if folder.names():
        raise FileExistsError(f"{folder} is not empty")
    folder.make_folder()
    return str(folder)


def part_file_name(file_index: int, suffix: str) -> str:
    """Return a part file name for the current task. Names sort by partition, then file index."""
    return f"part-{TaskContext.get().partitionId():08d}-{file_index:06d}{suffix}"


@contextmanager
def publishing(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` on success.

    A failed task leaves at most a hidden temporary file, and its retry writes the same file names.
    """
    filesystem, path = _resolve_filesystem(folder)
    temp_path = f"{path}/.{name}.{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        yield stream
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(location: str) -> pa.NativeFile:
    """Open a file for random-access reads. Local files are memory-mapped to avoid a copy."""
    filesystem, path = _resolve_filesystem(location)
    if isinstance(filesystem, LocalFileSystem):
        return pa.memory_map(path)
    return filesystem.open_input_file(path)


def _resolve_filesystem(location: str) -> tuple[FileSystem, str]:
    if location.startswith("/"):
        return LocalFileSystem(), location
    scheme, _, rest = location.partition(":")
    return FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
