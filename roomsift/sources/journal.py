"""A commit log on shared storage. Writing a numbered entry commits the work it describes."""

import json
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import SparkSession

from roomsift.sources.files import exists, read_text, write_text


def find_first_missing(is_present: Callable[[int], bool], start: int = 0) -> int:
    """Return the first number after a contiguous sequence. Uses exponential search to avoid listing files."""
    step = 1
    while is_present(start + step - 1):
        step *= 2
    return start + bisect_left(
        range(step - 1), True, step // 2, key=lambda n: not is_present(start + n)
    )


@dataclass(frozen=True)
class Journal:
    """A log of JSON files under ``path``, numbered from 0. Each entry is written atomically."""

    spark: SparkSession
    path: str

    def count(self) -> int:
        """Return the number of entries."""
        return find_first_missing(
            lambda entry_id: exists(self.spark, self._file(entry_id))
        )

    def note(self, entry_id: int) -> dict:
        """Read the entry with the given ID."""
        return json.loads(read_text(self.spark, self._file(entry_id)))

    def last(self) -> dict | None:
        """Return the latest entry, or ``None`` if the journal is empty."""
        count = self.count()
        return self.note(count - 1) if count else None

    def append(self, **entry: object) -> None:
        """Append an entry."""
        write_text(self.spark, self._file(self.count()), json.dumps(entry))

    def _file(self, entry_id: int) -> str:
        return f"{self.path}/{entry_id}.json"
