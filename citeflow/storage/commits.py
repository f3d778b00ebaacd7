"""An append-only commit log of small JSON entries that tracks the current state of a table directory."""

from __future__ import annotations

import json
import re
from typing import Any

from pyspark.sql import SparkSession

from citeflow.storage.files import FileSystem, generate_unique_name

_ENTRY_NAME_PATTERN = re.compile(r"[0-9]{10}\.json")


class ConcurrentWriteError(RuntimeError):
    """Another job modified the directory during this write. Nothing was committed; rerun the job."""


class CommitLog:
    """Sequentially numbered entries under ``<folder>/_log``. Each entry is committed atomically.

    Supports one writer at a time and any number of readers per directory.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._files = FileSystem(spark)
        self._folder = f"{folder}/_log"
        self._contents: dict[str, bytes] = {}

    def _paths(self) -> list[str]:
        return [
            status.path
            for status in self._files.list(self._folder)
            if _ENTRY_NAME_PATTERN.fullmatch(status.name)
        ]

    def entries(self) -> list[dict[str, Any]]:
        """Return all entries, oldest first. Entries are immutable, so each is read once and cached."""
        self._contents = {
            path: self._contents.get(path) or self._files.read(path)
            for path in self._paths()
        }
        return list(map(json.loads, self._contents.values()))

    def latest(self) -> dict[str, Any] | None:
        paths = self._paths()
        return json.loads(self._files.read(paths[-1])) if paths else None

    def append(self, entry: dict[str, Any]) -> None:
        temp_path = f"{self._folder}/draft-{generate_unique_name()}"
        self._files.create(temp_path, json.dumps(entry, indent=1).encode())
        self._files.move(
            temp_path, f"{self._folder}/{len(self._paths()) + 1:010d}.json"
        )
