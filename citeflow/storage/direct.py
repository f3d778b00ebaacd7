"""Direct file access from Python through Arrow, for cases that Spark's readers and writers do not support."""

from __future__ import annotations

import re
import shutil
import string
import sys
import uuid
from collections.abc import Iterator, Sequence
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle
from pyspark.sql import SparkSession

# Serialize this module with task closures, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a Hadoop-style URI to an Arrow file system and path."""
    return fs.FileSystem.from_uri(
        re.sub("^s3[an]:", "s3:", quote(uri, safe=string.punctuation))
    )


def is_reachable(uri: str) -> bool:
    """Return whether Arrow can find the path. Some stores, or their credentials, are available only to Hadoop."""
    try:
        filesystem, path = locate(uri)
        return filesystem.get_file_info(path).type != fs.FileType.NotFound
    except (pa.ArrowException, OSError):
        return False


def concatenate(
    spark: SparkSession, file_groups: Sequence[Sequence[str]], output_uri: str
) -> list[str]:
    """Concatenate each file group into a new file under ``output_uri``, one task per group, and return the file names.

    Each task attempt writes to a unique name, so failed or duplicate attempts are safe.
    """

    def concatenate_groups(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        filesystem, output_dir = locate(output_uri)
        for group_id in (
            group_id for batch in batches for group_id in batch["id"].to_pylist()
        ):
            file_name = uuid.uuid4().hex
            with filesystem.open_output_stream(f"{output_dir}/{file_name}") as target:
                for uri in file_groups[group_id]:
                    with filesystem.open_input_stream(
                        locate(uri)[1], compression=None
                    ) as source:
                        shutil.copyfileobj(source, target, 1 << 20)
            yield pa.record_batch({"id": [group_id], "name": [file_name]})

    if not file_groups:
        return []
    outputs_df = spark.range(
        len(file_groups), numPartitions=len(file_groups)
    ).mapInArrow(concatenate_groups, "id bigint, name string")
    return [file_name for _, file_name in sorted(outputs_df.collect())]
