"""Exact substring deduplication: remove every repeated passage in a corpus, using suffix arrays of bounded size.

A window is the ``length``-byte substring at a given position. Its route is a partition key hashed from the bytes
around its minimizer, so equal windows always share a route and adjacent windows usually do. A piece is the text
covered by a run of windows with the same route. Spark shuffles each route's distinct pieces to one task, which sorts
the suffixes of a batch of routes at a time (``suffix_array``). A window is unique if it differs from both of its
neighbours in suffix order.

Tasks emit unique windows rather than repeated ones. A unique window has exactly one location, so duplicates can be
aggregated to a count at every stage and never need to be expanded again.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from math import isqrt

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
)

from citeflow.llm.arrays import (
    uint64_view,
    concat_ranges,
    run_starts,
    slice_by_bytes,
    true_runs,
    rebatch_by_key,
)
from citeflow.llm.frames import (
    SLICE_BYTES,
    Store,
    deduplicate_texts,
    map_batches,
    stored,
    with_computed_columns,
    join_results_by_text,
    workspace,
)
from citeflow.llm.suffix_array import SuffixSorter
from citeflow.llm.texts import TextBuffer, hash_spans, to_text_buffer
from citeflow.operators.skew import skew_join
from citeflow.session import full_parallelism, union_all

# Skew threshold: a route with more distinct pieces than this is split into finer routes.
ROUTE_PIECES = 512
MAX_PIECES_PER_ROUTE = 4096

_SEGMENT_BITS = 17
_SEGMENT_SIZE = 1 << (_SEGMENT_BITS - 1)
_SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"

# A run of windows is packed into one integer: start position in the high bits, window count in the low bits.
_RUN_BITS = 24


def _minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return each window's minimum 8-byte hash, with its first position in the segment packed into the low bits."""
    min_hashes = uint64_view(data) * 0x9E3779B97F4A7C15
    min_hashes &= (1 << 64) - (1 << _SEGMENT_BITS)
    min_hashes |= np.arange(len(min_hashes), dtype=np.uint64)
    n_covered = 1
    while step := min(n_covered, length - 7 - n_covered):
        min_hashes = np.minimum(min_hashes[:-step], min_hashes[step:])
        n_covered = n_covered + step
    return min_hashes


def _iter_routed_runs(
    texts: TextBuffer, length: int, width: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield (text index, start position, window count, route) arrays for runs of at most ``width`` windows.

    Each window belongs to exactly one run. The distance from a window's start to its minimizer is rounded down to a
    multiple of ``width``. The route is the hash of the bytes shared by all windows with that minimizer and rounded
    distance.
    """
    data, offsets = texts
    stops = np.maximum(offsets[1:] - length, offsets[:-1])
    boundaries = np.concatenate([offsets, stops])
    for low in range(0, offsets[-1] - length, _SEGMENT_SIZE):
        minimizers = _minimizers(data[low : low + _SEGMENT_SIZE + length - 1], length)
        high = low + len(minimizers)
        starts = np.union1d(
            low + run_starts(minimizers),
            boundaries[(boundaries > low) & (boundaries < high)],
        )
        ends = np.append(starts[1:], high)
        text_ids = np.searchsorted(offsets[:-1], starts, "right") - 1
        anchors = low + (minimizers[starts - low] % (1 << _SEGMENT_BITS)).astype(
            np.int64
        )

        min_bucket = (anchors - ends + 1) // width
        max_bucket = (anchors - starts) // width
        n_runs = (max_bucket - min_bucket + 1) * (starts < stops[text_ids])
        parents = np.repeat(np.arange(len(starts)), n_runs)
        key_start = anchors[parents] - concat_ranges(min_bucket, n_runs) * width
        run_start = np.maximum(starts[parents], key_start - width + 1)
        run_end = np.minimum(ends[parents], key_start + 1)
        yield text_ids[parents], run_start, run_end - run_start, hash_spans(
            data, key_start, key_start + length - width + 1
        ).view(np.int64)


def _iter_text_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, TextBuffer]]:
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"], SLICE_BYTES):
            yield batch[row_slice], to_text_buffer(batch["text"][row_slice])


def _find_singleton_runs(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Return (node, unique) for runs whose route occurs only once. These are unique, so their text skips the shuffle."""

    def compute_routes(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch, buffer in _iter_text_slices(batches):
            for text_ids, starts, n_windows, routes in _iter_routed_runs(
                buffer, length, width
            ):
                runs = (starts - buffer.offsets[text_ids]) << _RUN_BITS | n_windows
                yield routes, batch["copies"].take(text_ids), batch["node"].take(
                    text_ids
                ), runs

    schema = "route bigint, copies bigint, node bigint, run bigint"
    return (
        map_batches(texts.select("node", "copies", "text"), compute_routes, schema)
        .groupBy("route")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("node").alias("node"),
            F.min("run").alias("run"),
        )
        .filter("copies = 1")
        .repartition("node")
        .groupBy("node")
        .agg(collect_list("run").alias("unique"))
    )


def _split_into_pieces(texts: DataFrame, length: int, width: int) -> DataFrame:
    """Split (text, copies, node, start, unique) rows into distinct pieces, skipping runs known to be unique.

    ``node`` and ``start`` locate a text or piece, and are only meaningful when ``copies`` is 1.
    """

    def extract_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch, buffer in _iter_text_slices(batches):
            data, offsets, unique_runs = (
                buffer.data.tobytes(),
                buffer.offsets,
                batch["unique"],
            )
            is_candidate = np.ones(len(data), bool)
            is_candidate[
                offsets[unique_runs.value_parent_indices()]
                + (unique_runs.flatten().to_numpy() >> _RUN_BITS)
            ] = False
            copies, nodes, base_offsets = (
                batch[name].to_numpy() for name in ("copies", "node", "start")
            )
            for runs in _iter_routed_runs(buffer, length, width):
                text_ids, starts, n_windows, routes = (
                    column[is_candidate[runs[1]]] for column in runs
                )
                spans = zip(
                    starts.tolist(),
                    (starts + n_windows + length - 1).tolist(),
                    strict=True,
                )
                pieces = [data[start:end] for start, end in spans]
                yield routes, pieces, copies[text_ids], nodes[text_ids], base_offsets[
                    text_ids
                ] + starts - offsets[text_ids]

    schema = "route bigint, text binary, copies bigint, node bigint, start bigint"
    return (
        map_batches(
            texts.select("text", "copies", "node", "start", "unique"),
            extract_pieces,
            schema,
        )
        .groupBy("route", "text")
        .agg(
            F.sum("copies").alias("copies"),
            F.min("node").alias("node"),
            F.min("start").alias("start"),
        )
    )


def _split_skewed_routes(
    texts: DataFrame, length: int, widths: Sequence[int], store: Store
) -> Iterator[DataFrame]:
    """Yield DataFrames of pieces in which no route is skewed.

    A passage shared by many texts skews the routes at its ends, where pieces differ in their surrounding context.
    Those pieces are split into narrower runs, whose routes hash more bytes; at width 1, the whole window is hashed.
    """
    for width in widths:
        pieces_df = store(_split_into_pieces(texts, length, width))
        skewed_routes_df = store(
            pieces_df.groupBy("route")
            .count()
            .filter(col("count") > ROUTE_PIECES)
            .select("route")
        )
        if width == 1 or skewed_routes_df.isEmpty():
            yield pieces_df
            return
        yield skew_join(pieces_df, skewed_routes_df, "route", "left_anti")
        texts = skew_join(pieces_df, skewed_routes_df, "route", "left_semi").withColumn(
            "unique", array().cast("array<bigint>")
        )


def _find_unique_runs(pieces: pa.RecordBatch, length: int) -> Sequence:
    """Return (node, run) for the unique windows in a batch, which must hold every piece of its routes."""
    data, offsets = to_text_buffer(pieces["text"])
    n_windows = np.diff(offsets) - length
    positions = concat_ranges(offsets[:-1], n_windows)
    windows = sliding_window_view(data, length)
    words = uint64_view(data)
    is_unique = np.zeros(len(data), bool)
    is_unique[positions] = np.repeat(pieces["copies"].to_numpy() == 1, n_windows)
    for suffixes in SuffixSorter(data).buckets(positions):
        tails = words[suffixes + length - 8]
        candidates = np.flatnonzero(tails[1:] == tails[:-1])
        matches = candidates[
            (windows[suffixes[candidates]] == windows[suffixes[candidates + 1]]).all(
                axis=1
            )
        ]
        is_unique[suffixes[matches]] = is_unique[suffixes[matches + 1]] = False
    starts, ends = true_runs(is_unique)
    piece_ids = np.searchsorted(offsets, starts, "right") - 1
    starts_in_text = pieces["start"].to_numpy()[piece_ids] + starts - offsets[piece_ids]
    return pieces["node"].take(piece_ids), starts_in_text << _RUN_BITS | ends - starts


def _covered_spans(
    unique_runs: np.ndarray, n_windows: int, length: int
) -> list[tuple[int, int]]:
    """Return the maximal byte ranges covered by a text's repeated windows, given its runs of unique windows."""
    unique_starts, counts = np.divmod(np.sort(unique_runs), 1 << _RUN_BITS)
    starts = np.append(0, unique_starts + counts)
    stops = np.append(unique_starts, n_windows)
    starts, ends = starts[starts < stops], stops[starts < stops] + length - 1
    overlaps = np.flatnonzero(starts[1:] <= ends[:-1])
    return list(
        zip(
            np.delete(starts, overlaps + 1).tolist(),
            np.delete(ends, overlaps).tolist(),
            strict=True,
        )
    )


def _find_repeated_spans(docs: DataFrame, length: int) -> DataFrame:
    """Return (text_key, spans) for the texts that may contain repeated windows."""

    def find_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            rows = zip(batch["unique"], batch["n_windows"].to_pylist(), strict=True)
            yield batch["text_key"], [
                _covered_spans(runs.values.to_numpy(), count, length)
                for runs, count in rows
            ]

    spark = docs.sparkSession
    max_width = (length - 6) // 2
    empty_runs = array().cast("array<bigint>")
    with workspace(spark, "repeats") as store:
        texts = deduplicate_texts(docs.filter(octet_length("text") >= length), store)
        n_known_unique = aggregate(
            "unique",
            lit(0).cast("bigint"),
            lambda acc, run: acc + run % (1 << _RUN_BITS),
        )
        candidates_df = store(
            texts.join(
                store(_find_singleton_runs(texts, length, max_width)), "node", "left"
            )
            .withColumns(
                {
                    "unique": coalesce("unique", empty_runs),
                    "n_windows": octet_length("text") - length + 1,
                }
            )
            .filter(n_known_unique < col("n_windows"))
        )
        full_texts_df = candidates_df.withColumn("start", lit(0).cast("bigint"))
        pieces_df = union_all(
            _split_skewed_routes(
                full_texts_df, length, (max_width, isqrt(max_width), 1), store
            )
        )
        unique_runs_df = map_batches(
            pieces_df.repartition(
                full_parallelism(spark), "route"
            ).sortWithinPartitions("route"),
            lambda batches: (
                _find_unique_runs(batch, length)
                for batch in rebatch_by_key(batches, "route", MAX_PIECES_PER_ROUTE)
            ),
            "node bigint, run bigint",
        )
        runs_by_node_df = unique_runs_df.groupBy("node").agg(
            collect_list("run").alias("found")
        )
        all_runs_df = candidates_df.join(runs_by_node_df, "node", "left").select(
            "text_key",
            "n_windows",
            concat("unique", coalesce("found", empty_runs)).alias("unique"),
        )
        return stored(
            map_batches(
                all_runs_df, find_spans, f"text_key binary, spans {_SPANS_TYPE}"
            )
        )


def _remove_spans(texts: pa.Array, spans: pa.Array) -> Sequence:
    kept_bytes, kept_texts = [], []
    for text, text_spans in zip(
        texts.cast(pa.binary()).to_pylist(), spans.to_pylist(), strict=True
    ):
        bounds = [
            0,
            *(bound for span in text_spans for bound in (span["start"], span["end"])),
            None,
        ]
        parts = [
            (text or b"")[start:end]
            for start, end in zip(bounds[::2], bounds[1::2], strict=True)
        ]
        kept_bytes.append(b"".join(parts))
        kept_texts.append(
            text and "".join(part.decode(errors="ignore") for part in parts)
        )
    return kept_bytes, kept_texts


def remove_repeats(docs: DataFrame, length: int = 200) -> DataFrame:
    """Remove every byte covered by a substring of ``length`` UTF-8 bytes that also occurs elsewhere in the corpus.

    Adds ``spans`` (the maximal removed byte ranges), ``n_removed``, ``kept_bytes``, and ``kept_text``, which also
    drops partial characters left at span boundaries. All occurrences are removed, whether they are in another row,
    in the same text or overlapping, so duplicate rows lose all their text. Matches never cross text boundaries.
    Null, empty and short texts are unchanged, and null stays null in ``kept_text``. Long texts are searched in full.
    Empty input returns an empty result.
    """
    if not 8 <= length <= _SEGMENT_SIZE:
        raise ValueError(f"length must be from 8 to {_SEGMENT_SIZE}")
    n_removed = aggregate(
        "spans",
        lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    annotated_df = (
        join_results_by_text(docs, _find_repeated_spans(docs, length))
        .withColumn("spans", coalesce("spans", array().cast(_SPANS_TYPE)))
        .withColumn("n_removed", n_removed)
    )
    return with_computed_columns(
        annotated_df,
        _remove_spans,
        "kept_bytes binary, kept_text string",
        ["text", "spans"],
    )
