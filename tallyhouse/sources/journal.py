"""Commit log of the versions published in a layer.

Data is only written to new folders and becomes visible once a journal entry commits its version.
Each entry is encoded entirely in its file name, so commits are atomic on any file system and one
listing gives the state of the whole layer. A single entry can publish several layers that share a
journal.
"""

from typing import NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import SparkSession

from tallyhouse.sources.files import HadoopFolder

REPLACE = "replace"
APPEND = "append"
WITHDRAW = "withdraw"


class JournalEntry(NamedTuple):
    """A commit that replaces, appends to or withdraws earlier versions of ``date`` in ``layers``.

    ``origin`` identifies its input: a source version or a streaming micro-batch.
    """

    version: int
    date: str
    action: str
    layers: tuple[str, ...]
    origin: str = ""
    written: int = 0


class Journal:
    """A folder of journal entries. Concurrent writes to the same date are not supported."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def notes(self) -> list[JournalEntry]:
        """Return all entries in version order, with ``written`` times in epoch milliseconds."""
        entries = []
        for file in HadoopFolder(self._spark, self._path).entries("[0-9]*"):
            version, date, action, layers, origin = map(unquote, file.name.split("@"))
            layer_names = tuple(layers.split("+"))
            entries.append(
                JournalEntry(
                    int(version), date, action, layer_names, origin, file.modified
                )
            )
        return sorted(entries)

    def position(self) -> int:
        """Return the highest committed version, or 0. Writes started later get a higher version."""
        return max((entry.version for entry in self.notes()), default=0)

    def add(self, entry: JournalEntry) -> None:
        parts = (
            f"{entry.version:06d}",
            entry.date,
            entry.action,
            "+".join(entry.layers),
            entry.origin,
        )
        HadoopFolder(self._spark, self._path).put(
            "@".join(quote(part, safe="+") for part in parts), ""
        )
