"""List landed feed files and parse their names. Handles metadata only: one object per file, none per record."""

from __future__ import annotations

import math
import re
from collections.abc import Iterable
from dataclasses import dataclass
from fnmatch import fnmatchcase

from pyspark.sql import SparkSession

from citeflow.functions.identifiers import SECTION_PATTERN
from citeflow.storage.files import FileSystem

# The folders of a feed, in processing order.
FEED_FOLDERS = ("baseline", "updatefiles")

# Matches a feed's regular release files. Only these are included in the abstract index.
RELEASE_GLOB = "cite*n*.xml.gz"


@dataclass(frozen=True)
class FeedFile:
    """A landed file, with its ``uri`` as reported by a scan, size on disk in bytes and modification time in ms."""

    path: str
    uri: str
    size: int
    modified: int

    @property
    def folder(self) -> str:
        return self.path.split("/")[-2]

    @property
    def name(self) -> str:
        return self.path.split("/")[-1]

    @property
    def label(self) -> str:
        """The path relative to the feed root. Labels sort in feed order."""
        return f"{self.folder}/{self.name}"

    @property
    def section_digits(self) -> str | None:
        """The section number as it appears in the file name, including leading zeros."""
        match = re.search(SECTION_PATTERN, self.name)
        return match[1] if match else None

    @property
    def section_no(self) -> int | None:
        digits = self.section_digits
        return int(digits) if digits else None

    @property
    def is_packed(self) -> bool:
        return self.name.endswith(".gz")

    @property
    def is_section_file(self) -> bool:
        """Whether the file is eligible for staging: its name ends in ``.gz`` and contains a section number."""
        return self.is_packed and self.section_no is not None


def list_feed_files(spark: SparkSession, feed_dir: str) -> list[FeedFile]:
    """List all feed files, including empty ones, in feed order: baseline before updates, each sorted by name."""
    fs = FileSystem(spark)
    if not fs.exists(feed_dir):
        raise FileNotFoundError(f"no feed at {feed_dir}")
    entries = [
        entry for folder in FEED_FOLDERS for entry in fs.list(f"{feed_dir}/{folder}")
    ]
    return [
        FeedFile(entry.path, entry.uri, entry.size, entry.modified)
        for entry in entries
        if not entry.is_folder
    ]


def get_file_metadata(spark: SparkSession, paths: Iterable[str]) -> list[FeedFile]:
    """Return metadata for the given paths, deduplicated and in input order."""
    entries = dict.fromkeys(map(FileSystem(spark).describe, paths))
    return [
        FeedFile(entry.path, entry.uri, entry.size, entry.modified) for entry in entries
    ]


def filter_release_files(
    files: Iterable[FeedFile], glob: str = RELEASE_GLOB
) -> list[FeedFile]:
    """Return the regular release files. A file's position in this list is its file index, even if it is corrupt."""
    return [file for file in files if fnmatchcase(file.name, glob)]


def group_files(
    files: Iterable[FeedFile], max_bytes: float = math.inf, max_files: float = math.inf
) -> list[list]:
    """Split files into batches within both limits, preserving order. A file over ``max_bytes`` gets its own batch."""
    batches, batch_bytes = [], 0
    for file in files:
        if (
            not batches
            or batch_bytes + file.size > max_bytes
            or len(batches[-1]) >= max_files
        ):
            batches.append([])
            batch_bytes = 0
        batches[-1].append(file)
        batch_bytes += file.size
    return batches


def deduplicate_by_section(valid_files: Iterable[FeedFile]) -> list[FeedFile]:
    """Select the valid files to stage, keeping only the first section file for each section number."""
    first_by_section: dict[int, FeedFile] = {}
    for file in valid_files:
        if file.is_section_file:
            first_by_section.setdefault(file.section_no, file)
    return list(first_by_section.values())
