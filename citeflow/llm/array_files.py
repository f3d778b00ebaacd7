"""Write and memory-map files of named arrays on shared storage from within tasks.

Each file uses the Arrow IPC format and has a single row with one list column per array.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from citeflow.storage.files import FileSystem


def create_folder(spark: SparkSession, folder: str, description: str) -> str:
    """Create a folder with a ``_FORMAT`` file, which must not already exist. Return the folder URI for use in tasks."""
    filesystem = FileSystem(spark)
    filesystem.create(f"{folder}/_FORMAT", description.encode())
    return filesystem.describe(folder).uri


def write_arrays(uri: str, arrays: Mapping[str, np.ndarray]) -> None:
    """Write arrays to a file atomically, so that failed or duplicate task attempts are safe."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    columns = {
        name: pa.LargeListArray.from_arrays([0, array.size], array.ravel())
        for name, array in arrays.items()
    }
    batch = pa.record_batch(columns)
    temp_path = f"{path}.{uuid.uuid4().hex}.partial"
    with filesystem.open_output_stream(temp_path) as sink, pa.ipc.new_file(
        sink, batch.schema
    ) as writer:
        writer.write_batch(batch)
    filesystem.move(temp_path, path)


def map_arrays(uri: str) -> dict[str, np.ndarray]:
    """Return read-only views of a file's arrays. Local files are memory-mapped; remote files are read in full."""
    filesystem, path = fs.FileSystem.from_uri(uri)
    with (
        pa.memory_map(path)
        if isinstance(filesystem, fs.LocalFileSystem)
        else filesystem.open_input_file(path)
    ) as source:
        batch = pa.ipc.open_file(source).get_batch(0)
    return {name: batch[name].values.to_numpy() for name in batch.schema.names}
