"""Current-state view of each citation, derived by filtering the staged history with a version list."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, collect_set, concat_ws, sort_array

from citeflow.functions.identifiers import is_trial_id
from citeflow.functions.text import is_non_empty, or_empty
from citeflow.operators.versions import (
    first_row_per_version,
    join_versions,
    resolve_versions,
)
from citeflow.schemas import VERSION_KEY, StagedReader
from citeflow.session import full_parallelism

# Authors are keyed by name only, so people with the same name are not disambiguated.
AUTHOR_COLUMNS = ["last_name", "fore_name"]


def is_major_topic() -> Column:
    """Return whether a heading row flags its descriptor or qualifier as a major topic of the paper."""
    return col("mesh_major").eqNullSafe("Y") | col("qual_major").eqNullSafe("Y")


def heading_sets(mesh: DataFrame) -> DataFrame:
    """Collect each version's sorted, distinct descriptor codes as ``headings``. The vocabulary bounds the array size."""
    return (
        mesh.filter(is_non_empty("mesh"))
        .groupBy(VERSION_KEY)
        .agg(sort_array(collect_set("mesh")).alias("headings"))
    )


@dataclass(frozen=True)
class Corpus:
    """Staged tables and the version list, (pmid, section_no, pmcid), that says which of their rows are current.

    The methods that give one row per pmid aggregate by version first and consult the version list afterwards. A pmid
    with very many rows is thus reduced before any shuffle, and their results, all partitioned by ``VERSION_KEY``,
    join each other on that key without another one.
    """

    staged: StagedReader
    versions: DataFrame

    @classmethod
    def resolve(cls, staged: StagedReader, deleted: DataFrame | None) -> Corpus:
        """Build a corpus from the latest version of every pmid that is not in ``deleted``."""
        return cls(staged, resolve_versions(staged, deleted))

    def current(self, table: str) -> DataFrame:
        """Return the current rows of a staged table, including duplicates."""
        return join_versions(self.staged, table, self.versions, "left_semi")

    def citations(self, **columns: Column) -> DataFrame:
        """Return one row per citation: the version list's columns, plus ``columns`` from its first current info row."""
        return first_row_per_version(self.staged("info"), **columns).join(
            self.versions, VERSION_KEY
        )

    def texts(self, **columns: Column) -> DataFrame:
        """Return ``citations`` plus ``text`` (title and abstract), evenly partitioned for text processing.

        Each citation's line is selected without reading its text, and texts are shuffled by line to avoid pmid skew.
        """
        join_keys = [*VERSION_KEY, "line_id"]
        texts = self.staged("info").select(
            *join_keys, concat_ws(" ", "title", "abstract").alias("text")
        )
        citations = self.citations(line_id=col("line_id"), **columns)
        return texts.repartition(full_parallelism(texts.sparkSession), *join_keys).join(
            citations.hint("merge"), join_keys
        )

    def heading_sets(self) -> DataFrame:
        """Return one row per pmid that has headings: pmid, section_no, pmcid and ``headings``."""
        return heading_sets(self.staged("mesh")).join(self.versions, VERSION_KEY)

    def author_rows(self) -> DataFrame:
        """Return the current author rows with a non-empty last name, replacing a null fore name with ''."""
        return (
            self.current("authors")
            .filter(is_non_empty("last_name"))
            .withColumn("fore_name", or_empty("fore_name"))
        )

    def authorships(self) -> DataFrame:
        """Return the distinct (pmid, last_name, fore_name) rows."""
        return self.author_rows().select("pmid", *AUTHOR_COLUMNS).distinct()

    def trials(self) -> DataFrame:
        """Return the distinct (pmid, trial_id) pairs, regardless of data bank."""
        trial_accessions = self.current("accessions").filter(is_trial_id("acc"))
        return trial_accessions.select("pmid", col("acc").alias("trial_id")).distinct()
