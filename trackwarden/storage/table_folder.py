"""Folder layout and atomic commit protocol for a single table.

Spark's overwrite mode deletes the old files before writing the new ones, so an interrupted job loses the table.
Here every write goes to a new folder, `<number>-<mode>-<label>-<attempt>`, and becomes visible only once it contains
a commit marker. Nothing is overwritten or deleted, so running queries also get snapshot isolation.
A compacted upsert is suffixed with the sequence number of the first write it replaces. An append may be
suffixed with the latest date its rows cover, so that reads of later dates can skip it.
"""

import hashlib
import json
from collections import Counter
from collections.abc import Mapping
from datetime import date
from functools import cached_property
from typing import Any, Literal, NamedTuple, Self
from uuid import uuid4

from trackwarden.errors import ConcurrentWriteError
from trackwarden.storage.files import Files

COMMIT_MARKER = "_COMMITTED"

type Mode = Literal["full", "append", "upsert"]


def digest(text: str) -> str:
    """Return a short hash of `text` that is safe to use in a folder or database name."""
    return hashlib.sha256(text.encode()).hexdigest()[:16]


class WriteAttempt(NamedTuple):
    """A write attempt parsed from its folder name. It supersedes earlier writes numbered `since` or higher."""

    folder: str
    number: int
    mode: Mode
    label_digest: str
    since: int
    last_day: date = date.max

    @classmethod
    def of_folder(cls, folder: str) -> Self:
        number, mode, label_digest, _, *suffix = folder.rpartition("/")[2].split("-")
        write = cls(
            folder,
            int(number),
            mode,
            label_digest,
            since=0 if mode == "full" else int(number),
        )
        match mode, suffix:
            case "upsert", [first_number]:
                return write._replace(since=int(first_number))
            case "append", [day]:
                return write._replace(last_day=date.fromisoformat(day))
        return write

    @property
    def name(self) -> str:
        return self.folder.rpartition("/")[2]


class TableFolder:
    """A snapshot of a table's write attempts, taken from a single listing of its folder."""

    def __init__(self, fs: Files, path: str):
        self._files = fs
        self._path = path
        self._attempts = [
            WriteAttempt.of_folder(folder) for folder in fs.glob(f"{path}/*-*-*-*")
        ]

    @cached_property
    def live(self) -> list[WriteAttempt]:
        """The committed writes that make up the current table, oldest first.

        A sequence number is assigned only after the previous one commits. An append with a unique number therefore
        needs no marker check if a later write follows, so a long log opens as fast as a short one.
        """
        attempt_counts = Counter(write.number for write in self._attempts)
        live_writes = []
        for write in reversed(self._attempts):
            if live_writes and write.number >= live_writes[-1].since:
                continue
            if (
                live_writes
                and write.mode == "append"
                and attempt_counts[write.number] == 1
            ) or self._is_committed(write):
                live_writes.append(write)
        return live_writes[::-1]

    def superseded(self) -> list[WriteAttempt]:
        """Return superseded writes and abandoned attempts, excluding any write that may still be in progress."""
        return [
            write
            for write in self._attempts
            if write.number <= self._latest and write not in self.live
        ]

    def has_label(self, label: str | None) -> bool:
        label_digest = label and digest(label)
        return any(
            write.label_digest == label_digest and self._is_committed(write)
            for write in self._attempts
        )

    def next_write(
        self, mode: Mode, label: str | None, suffix: int | date | None = None
    ) -> WriteAttempt:
        name = f"{self._latest + 1:09d}-{mode}-{digest(label or '')}-{uuid4().hex[:8]}"
        if suffix:
            name += "-" + str(suffix).replace("-", "")
        return WriteAttempt.of_folder(f"{self._path}/{name}")

    def commit(self, write: WriteAttempt, metadata: Mapping[str, Any]) -> None:
        """Commit a write, or raise if another job has committed since it began. A best-effort check, not a lock."""
        if self._files.glob(f"{self._path}/{write.number:09d}-*/{COMMIT_MARKER}"):
            raise ConcurrentWriteError(
                f"another job has changed {self._path} in the meantime; run this one again"
            )
        self._files.write_text(f"{write.folder}/{COMMIT_MARKER}", json.dumps(metadata))

    def details(self, write: WriteAttempt) -> dict[str, Any]:
        """Return the commit metadata of a write."""
        return json.loads(self._files.read_text(f"{write.folder}/{COMMIT_MARKER}"))

    @property
    def _latest(self) -> int:
        return self.live[-1].number if self.live else 0

    def _is_committed(self, write: WriteAttempt) -> bool:
        return self._files.is_file(f"{write.folder}/{COMMIT_MARKER}")
