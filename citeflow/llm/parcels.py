"""Shuffle billions of small records as packed binary payloads, with one row per source and target shard.

A record is a few fixed-width integers. Shuffling each record as its own row would take several times the space and
time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa

from citeflow.llm.arrays import (
    binary_array,
    binary_data,
    mix64,
    lengths_to_offsets,
    run_starts,
)

_TALLIED_AT_ONCE = 2_000_000


def byte_width(max_value: int) -> int:
    """Return the number of bytes needed to store any integer up to ``max_value``."""
    return max(-(-int(max_value).bit_length() // 8), 1)


def pack_records(columns: Sequence[np.ndarray], widths: Sequence[int]) -> np.ndarray:
    """Pack integer columns into a byte matrix with one row per record."""
    records = np.empty((len(columns[0]), sum(widths)), np.uint8)
    for column, start, width in zip(
        columns, lengths_to_offsets(widths)[:-1], widths, strict=True
    ):
        column_bytes = column.astype("<i8").view(np.uint8)
        for byte in range(width):
            records[:, start + byte] = column_bytes[byte::8]
    return records


def unpack_records(payloads: pa.Array, widths: Sequence[int]) -> list[np.ndarray]:
    """Unpack payloads into integer columns, concatenating their records in order."""
    data = binary_data(payloads)[0]
    record_size = sum(widths)
    padded = np.pad(data, (0, record_size + 8))
    return [
        (
            np.ndarray(len(data) // record_size, "<u8", padded, start, (record_size,))
            & (1 << 8 * width) - 1
        ).view(np.int64)
        for start, width in zip(lengths_to_offsets(widths)[:-1], widths, strict=True)
    ]


def pack_payload(columns: Sequence[np.ndarray], widths: Sequence[int]) -> pa.Array:
    return binary_array(pack_records(columns, widths), np.array([0, len(columns[0])]))


def hash_to_shard(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Range-partition hashes into shards, so records sorted by unsigned hash are also sorted by shard."""
    return ((hashes.view(np.uint64) >> 32) * n_shards >> 32).astype(
        np.min_scalar_type(n_shards)
    )


def hash_rows(columns: Sequence[np.ndarray]) -> np.ndarray:
    hashes = mix64(columns[0].view(np.uint64))
    for column in columns[1:]:
        hashes = mix64(hashes + column.view(np.uint64))
    return hashes


def partition_by_shard(
    shards: np.ndarray, columns: Sequence[np.ndarray], widths: Sequence[int]
) -> tuple[np.ndarray, pa.Array]:
    """Return the non-empty shards and one payload for each, preserving record order within a shard."""
    order = np.argsort(shards, kind="stable")
    shard_starts = run_starts(shards[order])
    records = pack_records([column[order] for column in columns], widths)
    return shards[order[shard_starts]], binary_array(
        records, np.append(shard_starts, len(order))
    )


def sum_by_key(columns: Sequence[np.ndarray]) -> list[np.ndarray]:
    """Sum the last column, grouping by all the others. A hash collision may leave a key split across several rows."""
    order = np.argsort(hash_rows(columns[:-1]))
    *keys, counts = (column[order] for column in columns)
    group_starts = run_starts(*keys)
    return [
        *(key[group_starts] for key in keys),
        np.diff(lengths_to_offsets(counts)[np.append(group_starts, len(counts))]),
    ]


def aggregate_payloads(
    batches: Iterable[pa.RecordBatch], widths: Sequence[int]
) -> list[np.ndarray]:
    """Collect a shard's count records, summing by key periodically so memory scales with the distinct key count.

    The result is only partially aggregated and may contain duplicate keys.
    """
    buffered, limit = [], _TALLIED_AT_ONCE
    for batch in batches:
        buffered.append(unpack_records(batch["records"], widths))
        if sum(len(part[0]) for part in buffered) > limit:
            buffered = [
                sum_by_key(
                    [np.concatenate(parts) for parts in zip(*buffered, strict=True)]
                )
            ]
            limit = max(limit, 2 * len(buffered[0][0]))
    return [np.concatenate(parts) for parts in zip(*buffered, strict=True)]
