"""Detect benchmark items in a corpus, even when their numbers, names or units have been changed.

Items and documents are normalized to templates (``templates``) and joined on the hashes of their token windows.
Windows that match at the same alignment only count if their slots are consistent: each item value must always map to
the same document value, and distinct names must stay distinct (``alignments``).

Each window is joined as a single row, however often it repeats within a text or item. Stock phrases, which are shared
by many items and too short to be a leak, are only looked up for (text, item) pairs that already matched on another
window. The same applies to windows that are mostly placeholders, as long as this cannot cause a leak to be missed.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_remove,
    bool_or,
    coalesce,
    col,
    collect_list,
    collect_set,
    count,
    desc,
    expr,
    flatten,
    inline,
    isnull,
    least,
    lit,
    make_valid_utf8,
    sequence,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from citeflow.llm.alignments import SharedWindow, compute_consistent_coverage
from citeflow.llm.arrays import (
    list_array,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    run_starts,
    slice_by_bytes,
)
from citeflow.llm.frames import (
    SLICE_BYTES,
    Store,
    map_batches,
    broadcast_per_worker,
    stored,
    text_key,
    with_computed_columns,
    join_results_by_text,
    workspace,
)
from citeflow.llm.templates import TokenizedTexts, tokenize_templates
from citeflow.llm.texts import hash_windows, count_remaining_words
from citeflow.operators.skew import skew_join, with_group_size

log = logging.getLogger(__name__)

# A partial match needs at least this many non-placeholder words to be distinguishable from chance.
MIN_PLAIN_WORDS = 4

# Shorter items, such as "Yes", would match nearly every text, so they are reported as unmatchable instead.
MIN_ITEM_TOKENS = 4

# A bitmap of the item windows filters out nearly all non-matching windows before the shuffle. It uses about 1,000 bits
# per window, capped at 32 MB; a denser bitmap only sends more rows to the join.
_BITMAP_BITS = range(16, 29)

_MATCH_KEY = ["text_key", "item"]


def _read(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, int, TokenizedTexts]]:
    for rows in (
        batch[part]
        for batch in batches
        for part in slice_by_bytes(batch["text"], SLICE_BYTES // 2)
    ):
        for variant, tokenized in enumerate(tokenize_templates(rows["text"])):
            yield rows, variant, tokenized


def _group_by_window(
    tokenized: TokenizedTexts, window_hashes: np.ndarray, starts: np.ndarray
) -> tuple:
    """Group window start positions by text and window hash.

    Returns the sorted start positions and the group offsets, followed by each group's text index, hash and positions
    within the text.
    """
    text_idx = np.searchsorted(tokenized.bounds, starts, "right") - 1
    starts = starts[np.lexsort((window_hashes[starts], text_idx))]
    group_starts = run_starts(text_idx, window_hashes[starts])
    offsets = np.append(group_starts, len(starts))
    positions = list_array(starts - tokenized.bounds[text_idx], offsets)
    return (
        starts,
        offsets,
        text_idx[group_starts],
        window_hashes[starts[group_starts]].view(np.int64),
        positions,
    )


def _can_match(tokenized: TokenizedTexts) -> np.ndarray:
    """Return a mask of the items that are long enough to match and have at least one non-placeholder token."""
    n_plain = np.diff(lengths_to_offsets(tokenized.slots == 0)[tokenized.bounds])
    return (np.diff(tokenized.bounds) >= MIN_ITEM_TOKENS) & (n_plain > 0)


def unmatchable_items(benchmark: DataFrame) -> DataFrame:
    """Return (item_id, text) for items that can never match, such as null items and those under four tokens."""

    def check_matchable(texts: pa.Array) -> Sequence:
        return [np.logical_or(*map(_can_match, tokenize_templates(texts)))]

    flagged = with_computed_columns(
        benchmark.select("item_id", "text"),
        check_matchable,
        "can_match boolean",
        [make_valid_utf8("text")],
    )
    return flagged.filter("NOT can_match").drop("can_match")


def _build_item_windows(benchmark: DataFrame, width: int) -> DataFrame:
    """Return the distinct windows of both tokenization variants of each item.

    ``item`` identifies one variant of one item. ``tokens`` lists the token positions a window covers, and ``words``
    the subset that are not placeholders. An item shorter than ``width`` yields a single window.
    """

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows, variant, tokenized in _read(batches):
            remaining = count_remaining_words(tokenized.bounds)
            lengths = np.diff(tokenized.bounds)
            widths = np.minimum(remaining, width)
            token_to_item = segment_ids(tokenized.bounds)
            starts = np.flatnonzero(
                (widths == np.minimum(lengths, width)[token_to_item])
                & _can_match(tokenized)[token_to_item]
            )
            window_hashes = np.zeros(len(remaining), np.uint64)
            for item_width in np.unique(widths[starts]):
                np.copyto(
                    window_hashes,
                    hash_windows(tokenized.hashes, remaining, item_width) + variant,
                    where=widths == item_width,
                )
            starts, offsets, item_idx, hashes, positions = _group_by_window(
                tokenized, window_hashes, starts
            )
            slots = list_array(
                tokenized.slots[concat_ranges(starts, widths[starts])],
                lengths_to_offsets(widths[starts])[offsets],
            )
            item_keys = rows["item"].to_numpy()[item_idx] ^ variant
            yield rows["item_id"].take(item_idx), item_keys, lengths[
                item_idx
            ], hashes, positions, slots

    items = benchmark.select(
        col("item_id").cast("bigint"), make_valid_utf8("text").alias("text")
    ).distinct()
    schema = "item_id bigint, item bigint, length bigint, window bigint, places array<bigint>, slots array<bigint>"
    covered_positions = flatten(
        transform("places", lambda start: sequence(start, start + col("width") - 1))
    )
    return (
        map_batches(
            items.withColumn("item", xxhash64("item_id", "text")),
            extract_windows,
            schema,
        )
        .withColumn("width", least("length", lit(width)))
        .withColumn("tokens", array_distinct(covered_positions))
        .withColumn(
            "words",
            array_distinct(
                F.filter(covered_positions, lambda _, i: col("slots")[i] == 0)
            ),
        )
    )


def _union(arrays: Column | str) -> Column:
    return array_distinct(flatten(arrays))


def _flag_stock_phrases(item_windows: DataFrame, meets_threshold: Column) -> DataFrame:
    """Flag each item's most widely shared windows as ``is_stock``, as long as together they stay below the threshold.

    Among equally shared windows, those with fewer plain words are flagged first, since they often match by chance.
    """

    def cumulative_distinct_count(positions_col: str) -> Column:
        window_spec = Window.partitionBy("item").orderBy(desc("n_items"), "plainness")
        return size(_union(collect_list(_union(positions_col)).over(window_spec)))

    return (
        with_group_size(item_windows, ["window"], "n_items")
        .repartition("item")
        .groupBy(
            "item",
            "length",
            "n_items",
            least(size("words"), lit(MIN_PLAIN_WORDS)).alias("plainness"),
        )
        .agg(collect_list(struct(*item_windows.columns)).alias("windows"))
        .withColumns(
            {
                "covered": cumulative_distinct_count("windows.tokens"),
                "plain": cumulative_distinct_count("windows.words"),
            }
        )
        .select("windows", (~meets_threshold).alias("is_stock"))
        .select(inline("windows"), "is_stock")
    )


def _build_document_windows(docs: DataFrame, item_windows: DataFrame) -> DataFrame:
    """Return the distinct document windows that pass the bitmap prefilter, for every width used by the items."""
    n_windows, widths = item_windows.agg(count("*"), collect_set("width")).first()
    n_bits = int(
        np.clip(n_windows.bit_length() + 10, _BITMAP_BITS[0], _BITMAP_BITS[-1])
    )
    bits = item_windows.select(shiftrightunsigned("window", 64 - n_bits).alias("bit"))
    bitmap_words = (
        bits.groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (n_bits - 6), "<i8")
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    get_bitmap = broadcast_per_worker(docs.sparkSession, lambda: bitmap.view(np.uint8))

    def extract_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows, variant, tokenized in _read(batches):
            remaining = count_remaining_words(tokenized.bounds)
            for width in widths:
                window_hashes = (
                    hash_windows(tokenized.hashes, remaining, width) + variant
                )
                bit = (window_hashes >> (64 - n_bits)).view(np.int64)
                starts = np.flatnonzero(get_bitmap().take(bit >> 3) != 0)
                starts = starts[
                    (get_bitmap()[bit[starts] >> 3] >> (bit[starts] & 7) & 1 == 1)
                    & (remaining[starts] >= width)
                ]
                starts, offsets, text_idx, hashes, positions = _group_by_window(
                    tokenized, window_hashes, starts
                )
                slots = tokenized.slots[np.add.outer(starts, np.arange(width))]
                slot_values = list_array(
                    slots[slots != 0],
                    lengths_to_offsets(np.count_nonzero(slots, axis=1))[offsets],
                )
                yield rows["text_key"].take(text_idx), hashes, positions, slot_values

    texts = docs.select(text_key(), make_valid_utf8("text").alias("text"))
    schema = (
        "text_key binary, window bigint, found_at array<bigint>, fillings array<bigint>"
    )
    return map_batches(texts, extract_windows, schema).distinct()


def _find_shared_windows(item_windows: DataFrame, doc_windows: DataFrame) -> DataFrame:
    """Return all shared windows for the (text, item) pairs that match on at least one non-stock window."""
    non_stock_matches = skew_join(
        doc_windows, item_windows.filter(~col("is_stock")), "window"
    )
    stock_windows = item_windows.filter("is_stock")
    if stock_windows.isEmpty():
        return non_stock_matches
    stock_candidates = skew_join(
        non_stock_matches.select(_MATCH_KEY).distinct(), stock_windows, "item"
    )
    return non_stock_matches.unionByName(
        skew_join(stock_candidates, doc_windows, ["text_key", "window"])
    )


def _check_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
    def to_shared_window(window: pa.StructScalar) -> SharedWindow:
        return SharedWindow(
            *(window[name].values.to_numpy() for name in SharedWindow._fields)
        )

    for batch in filter(len, batches):
        matches = zip(batch["shared"], batch["length"].to_pylist(), strict=True)
        coverages = [
            compute_consistent_coverage(list(map(to_shared_window, windows)), length)
            for windows, length in matches
        ]
        yield batch["text_key"], batch["item_id"], batch["length"], *zip(
            *coverages, strict=True
        )


def _find_leaks(
    shared_windows: DataFrame, meets_threshold: Column, store: Store
) -> DataFrame:
    """Return one row per text and item variant that meet the match threshold.

    ``covered`` is the number of matched tokens, and ``changed`` is true if any slot value differs. A match never has
    more windows than the item. The slot consistency check is skipped if all of them have the item's original values.
    """
    occurs_once = (size("places") == 1) & (size("found_at") == 1)
    is_literal = (size("fillings") == 0) | (
        occurs_once & (array_remove("slots", 0) == col("fillings"))
    )
    matches = shared_windows.groupBy(*_MATCH_KEY, "item_id", "length").agg(
        size(_union(collect_list("tokens"))).alias("covered"),
        size(_union(collect_list("words"))).alias("plain"),
        when(bool_or(~is_literal), collect_list(struct(*SharedWindow._fields))).alias(
            "shared"
        ),
    )
    matches = store(matches.filter(meets_threshold))
    schema = "text_key binary, item_id bigint, length bigint, covered int, plain int, changed boolean"
    verified_matches = map_batches(
        matches.dropna(subset="shared"), _check_slots, schema
    ).filter(meets_threshold)
    literal_matches = matches.filter(isnull("shared")).withColumn("changed", lit(False))
    return verified_matches.union(literal_matches.select(verified_matches.columns))


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    width: int = 8,
    min_tokens: int = 13,
    min_share: float = 0.7,
) -> DataFrame:
    """Add ``contaminated``, ``item_ids``, ``coverage`` (the maximum over matched items) and ``reparameterised``.

    ``benchmark`` must have ``item_id`` and ``text`` columns. A document matches an item if consistent windows of
    ``width`` tokens, anywhere in its full text, cover at least ``min_tokens`` of the item's tokens or at least the
    fraction ``min_share`` of them. At least four covered tokens must be plain (non-placeholder) words, unless the whole
    item is covered. Case, whitespace and punctuation are ignored, and in scripts without spaces each character is a
    token. A match is reparameterised if any slot value differs from the item's.

    Null or empty documents are marked clean, with no items and coverage 0, as are all documents if the benchmark is
    empty. The number of ``unmatchable_items`` is logged as a warning. Duplicate items count once, and an item with a
    null id flags documents but is not listed in ``item_ids``. Duplicate documents get identical results, and empty
    input gives empty output.
    """
    if n_unmatchable := unmatchable_items(benchmark).count():
        log.warning(
            "%d benchmark items are too short to be found; unmatchable_items lists them",
            n_unmatchable,
        )
    coverage = col("covered") / col("length")
    is_long_enough = (col("covered") >= min_tokens) | (coverage >= min_share)
    meets_threshold = (is_long_enough & (col("plain") >= MIN_PLAIN_WORDS)) | (
        coverage == 1
    )
    with workspace(docs.sparkSession, "decontamination") as store:
        item_windows = store(
            _flag_stock_phrases(
                store(_build_item_windows(benchmark, width)), meets_threshold
            )
        )
        leaks = _find_leaks(
            _find_shared_windows(
                item_windows, store(_build_document_windows(docs, item_windows))
            ),
            meets_threshold,
            store,
        )
        leaks_by_text = leaks.groupBy("text_key").agg(
            lit(True).alias("contaminated"),
            sort_array(collect_set("item_id")).alias("item_ids"),
            F.max(coverage).alias("coverage"),
            bool_or("changed").alias("reparameterised"),
        )
        flagged_docs = join_results_by_text(docs, stored(leaks_by_text))
    defaults = {
        "contaminated": False,
        "item_ids": array(),
        "coverage": 0.0,
        "reparameterised": False,
    }
    return flagged_docs.withColumns(
        {name: coalesce(name, lit(value)) for name, value in defaults.items()}
    )
