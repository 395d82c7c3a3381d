"""A small JSON record that persists across sessions and is updated atomically."""

import json
from collections import deque

from tablewright.storage.files import OwnedFile, SharedPath

# A reader may be about to open a version that has just been superseded, so a few are retained.
RETAINED_VERSIONS = 16


class ConcurrentWriteError(RuntimeError):
    """Raised when another writer has modified the record since it was read."""


class Journal:
    """A versioned record in which the highest version number is current.

    Each version is a new file, so a crash leaves either the old record or the new one. A writer
    that commits often, such as a stream, removes the older versions that it wrote itself.
    """

    def __init__(self, folder: SharedPath):
        self._folder = folder
        self._written: deque[OwnedFile] = deque()
        self._version = self._latest_version()
        text = self._file(self._version).read_text() if self._version else "{}"
        self.record: dict = json.loads(text)

    def commit(self, record: dict) -> None:
        """Commit ``record`` as the next version, or raise ``ConcurrentWriteError`` on conflict."""
        conflict_error = ConcurrentWriteError(f"{self._folder} changed; open it again")
        # The next version's file may be absent only because a writer far ahead has cleaned it up.
        if self._latest_version() != self._version:
            raise conflict_error
        try:
            self._written.append(
                self._file(self._version + 1).create(json.dumps(record, indent=1))
            )
        except FileExistsError as error:
            raise conflict_error from error
        self._version += 1
        self.record = record
        if len(self._written) > RETAINED_VERSIONS:
            self._written.popleft().remove()

    def _file(self, version: int) -> SharedPath:
        return self._folder / f"{version:012d}.json"

    def _latest_version(self) -> int:
        files = [name for name in self._folder.names() if name.endswith(".json")]
        return int(files[-1].removesuffix(".json")) if files else 0
