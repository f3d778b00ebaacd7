"""The text format of the staged tables: headerless, unquoted TSV, with six files per section."""

from __future__ import annotations

import logging
import re
from urllib.parse import urlsplit

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    concat,
    concat_ws,
    create_map,
    get,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    replace,
    split,
    substring_index,
    try_element_at,
    when,
)

from citeflow.functions.identifiers import numeric_id
from citeflow.functions.text import or_empty, strip
from citeflow.schemas import STAGED_FIELDS, VERSION_KEY
from citeflow.session import create_local_df
from citeflow.storage.files import FileSystem, escape_glob

log = logging.getLogger(__name__)

# The file name of each staged table in a section folder. External tools depend on these names.
FILE_NAMES = {
    "info": "pub-info.txt.gz",
    "ids": "pub-ids.txt.gz",
    "mesh": "pmid-mesh.txt.gz",
    "authors": "author-info.txt.gz",
    "types": "pub-type.txt.gz",
    "accessions": "pub-acc.txt.gz",
}

# In multipart staging, each table is a folder with the name above that contains numbered part files.
PART_NAME_TEMPLATE = "part-{:05d}.txt.gz"

_SECTION_FILE_PATTERN = r"/([0-9]{1,9})/([^/]+)"
_PART_FILE_PATTERN = r"(?:/part-([0-9]{1,9})\.txt\.gz)?"

# The number of low bits in monotonically_increasing_id() that hold the row number within a partition.
_ROW_BITS = 33

LINES_SCHEMA = "line_id bigint, section_no int, table_name string, line_text string"


def format_line(table: str, section_digits: Column) -> Column:
    """Format a staged row as a TSV line: the pmid, the section (info table only), then the fields.

    Tabs and line breaks within a value are replaced with spaces; nothing else is escaped.
    """
    section_cols = [section_digits] if table == "info" else []
    fields = [or_empty(field) for field in STAGED_FIELDS[table]]
    for separator in "\t\r\n":
        fields = [replace(field, lit(separator), lit(" ")) for field in fields]
    return concat_ws("\t", col("pmid").cast("string"), *section_cols, *fields)


def read_section_lines(
    spark: SparkSession, sections_dir: str, table: str | None = None
) -> DataFrame:
    """Read the lines under ``sections_dir`` as ``LINES_SCHEMA``, optionally for a single table.

    ``line_id`` orders the lines of a table within a section. Paths are parsed once per file rather than per line,
    and hidden folders and unrecognized files are never opened.
    """
    root = FileSystem(spark).describe(sections_dir)
    uri = col("_metadata.file_path")
    text_df = spark.read.text(
        escape_glob(root.path), lineSep="\n", recursiveFileLookup=True
    )
    name_filter = FILE_NAMES[table] if table else ".txt.gz"
    table_by_file = {
        file_name: table_name for table_name, file_name in FILE_NAMES.items()
    }
    matched_files, ignored_uris = [], []
    for path in (path for path in text_df.inputFiles() if name_filter in path):
        rel_path = urlsplit(path).path.removeprefix(urlsplit(root.uri).path)
        if (
            match := re.fullmatch(_SECTION_FILE_PATTERN + _PART_FILE_PATTERN, rel_path)
        ) and match[2] in table_by_file:
            matched_files.append(
                (
                    root.uri + rel_path,
                    int(match[1]),
                    table_by_file[match[2]],
                    int(match[3] or 0) << _ROW_BITS,
                )
            )
        else:
            ignored_uris.append(root.uri + rel_path)
    row_index = monotonically_increasing_id().bitwiseAND((1 << _ROW_BITS) - 1)
    return (
        text_df.filter(uri.contains(name_filter) & ~uri.isin(ignored_uris))
        .select(
            uri.alias("uri"), row_index.alias("row"), col("value").alias("line_text")
        )
        .join(
            create_local_df(
                spark,
                matched_files,
                "uri string, section_no int, table_name string, start bigint",
            ),
            "uri",
        )
        .select(
            (col("start") + col("row")).alias("line_id"),
            "section_no",
            "table_name",
            "line_text",
        )
    )


def parse_line_paths(lines_df: DataFrame) -> DataFrame:
    """Convert (line_id, file_path, line_text) to ``LINES_SCHEMA``, keeping only ``sections/<section>/<file>`` paths."""
    pattern = rf"\Asections{_SECTION_FILE_PATTERN}\z"
    table_by_file = create_map(
        *[lit(value) for table, name in FILE_NAMES.items() for value in (name, table)]
    )
    parsed_df = lines_df.select(
        "line_id",
        regexp_extract("file_path", pattern, 1).try_cast("int").alias("section_no"),
        try_element_at(table_by_file, substring_index("file_path", "/", -1)).alias(
            "table_name"
        ),
        "line_text",
    )
    return parsed_df.dropna(subset=["section_no", "table_name"])


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Trim and split lines of ``LINES_SCHEMA`` into (line_id, table_name, section_no, pmid, fields).

    ``fields`` always has one entry per string column of the table: short lines are padded with nulls and extra
    fields are dropped. ``pmid`` is null if the first field is not numeric.
    """
    field_counts = create_map(
        *[
            lit(value)
            for table, names in STAGED_FIELDS.items()
            for value in (table, len(names))
        ]
    )
    padding = array_repeat(
        lit(None).cast("string"), 1 + max(map(len, STAGED_FIELDS.values()))
    )
    first_field_pos = when(col("table_name") == "info", 3).otherwise(2)
    return lines_df.withColumn("parts", split(strip("line_text"), "\t")).select(
        "line_id",
        "table_name",
        "section_no",
        numeric_id(get("parts", 0)).alias("pmid"),
        F.slice(
            concat("parts", padding), first_field_pos, field_counts[col("table_name")]
        ).alias("fields"),
    )


def count_dropped_lines(split_df: DataFrame) -> int:
    """Count and log the split lines that have no valid pmid."""
    n_dropped = split_df.filter(col("pmid").isNull()).count()
    log.log(
        logging.WARNING if n_dropped else logging.INFO,
        "dropped %d lines without a numeric pmid",
        n_dropped,
    )
    return n_dropped


def to_staged_table(split_df: DataFrame, table: str) -> DataFrame:
    """Select one table's split lines that have a pmid, and map their fields to named columns by position."""
    fields = [
        col("fields")[i].alias(name) for i, name in enumerate(STAGED_FIELDS[table])
    ]
    valid_df = split_df.filter((col("table_name") == table) & col("pmid").isNotNull())
    return valid_df.select("line_id", *VERSION_KEY, *fields)
