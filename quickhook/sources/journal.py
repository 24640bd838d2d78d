"""An append-only journal of job activity, stored as numbered directories and read by listing them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import SparkSession

from quickhook.sources.files import find, make_directory

_COMPLETE_MARKER = "_COMPLETE"


class JournalEntry(NamedTuple):
    """A directory such as `000012_release_tuned`, parsed into its kind, remaining name parts and path."""

    kind: str
    details: list[str]
    path: str


@dataclass(frozen=True)
class Journal:
    """A journal stored under `path`. Supports one writer at a time."""

    spark: SparkSession
    path: str

    def latest_first(self) -> list[JournalEntry]:
        """Return all entries, newest first, including incomplete ones."""
        return [
            JournalEntry(name.split("_")[1], name.split("_")[2:], f"{self.path}/{name}")
            for name in self._names()
        ]

    def note(self, kind: str, *details: object) -> str:
        """Append an entry and return its directory."""
        entry_number = max(map(_parse_entry_number, self._names()), default=0) + 1
        entry_dir = (
            f"{self.path}/{'_'.join(map(str, [f'{entry_number:06}', kind, *details]))}"
        )
        make_directory(self.spark, entry_dir)
        return entry_dir

    @contextmanager
    def filing(self, kind: str, *details: object) -> Iterator[str]:
        """Yield a new entry's directory for writing, then atomically mark it complete if the block succeeds."""
        entry_dir = self.note(kind, *details)
        yield entry_dir
        make_directory(self.spark, f"{entry_dir}/{_COMPLETE_MARKER}")

    def is_complete(self, entry: JournalEntry) -> bool:
        """Return whether the entry has a completion marker."""
        return bool(find(self.spark, f"{entry.path}/{_COMPLETE_MARKER}"))

    def _names(self) -> list[str]:
        return sorted(
            find(self.spark, f"{self.path}/[0-9]*_*"),
            key=_parse_entry_number,
            reverse=True,
        )


def _parse_entry_number(name: str) -> int:
    return int(name.partition("_")[0])
