"""Vectorized word splitting and hashing for batches of texts, without creating per-word Python objects."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from citeflow.llm.arrays import (
    binary_data,
    uint64_view,
    mix64,
    segment_ids,
    concat_ranges,
    true_runs,
)

# Spans of up to this many bytes use vectorized hashing; longer ones are hashed individually.
_SHORT_SPAN_BYTES = 32
LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)

# Half-open code point ranges. Punctuation: Latin-1, general, CJK and full-width.
_PUNCTUATION_RANGES = [
    (0x80, 0xC0),
    (0x2000, 0x2040),
    (0x3000, 0x3040),
    (0xFF00, 0xFF10),
    (0xFF1A, 0xFF21),
]
# Scripts without spaces: Thai to Myanmar, Khmer, kana to Han, and the rare Han characters.
_UNSPACED_SCRIPT_RANGES = [
    (0xE00, 0x10A0),
    (0x1780, 0x1800),
    (0x3040, 0xA000),
    (0xF900, 0xFB00),
    (0x20000, 0x40000),
]
_UNICODE_BLOCK_BOUNDS = [
    np.array(
        [
            int.from_bytes(chr(bound).encode().ljust(8, b"\0"), "big")
            for bound in np.ravel(ranges)
        ],
        np.uint64,
    )
    for ranges in (_PUNCTUATION_RANGES, _UNSPACED_SCRIPT_RANGES)
]


class TextBuffer(NamedTuple):
    """The UTF-8 bytes of a batch of texts, each newline-terminated, with eight more newlines as trailing padding."""

    data: np.ndarray
    offsets: np.ndarray


class Spans(NamedTuple):
    """Byte ranges in a ``TextBuffer``. The spans of text i are at indices ``bounds[i]:bounds[i + 1]``."""

    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray


def to_text_buffer(column: pa.Array) -> TextBuffer:
    """Concatenate a column of texts into one buffer, treating nulls as empty strings."""
    empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
    terminated = pc.binary_join_element_wise(
        column.cast(pa.large_binary()).fill_null(empty), empty, newline
    )
    data, offsets = binary_data(terminated)
    return TextBuffer(np.pad(data, (0, 8), constant_values=ord("\n")), offsets)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes in the inclusive ASCII range from ``first`` to ``last``."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def spans_from_mask(texts: TextBuffer, mask: np.ndarray) -> Spans:
    starts, ends = true_runs(mask)
    return Spans(starts, ends, np.searchsorted(starts, texts.offsets))


def split_on_whitespace(texts: TextBuffer) -> Spans:
    """Split texts on ASCII whitespace."""
    return spans_from_mask(
        texts, (texts.data != ord(" ")) & ~between(texts.data, "\t", "\r")
    )


def split_alphanumeric(texts: TextBuffer, symbols: str = "") -> Spans:
    """Split texts into alphanumeric runs. Each character in ``symbols`` or an unspaced script is its own word.

    Any non-ASCII character outside the punctuation ranges counts as a letter. The texts must be valid UTF-8.
    """
    data = texts.data
    in_word = between(data | 0x20, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    char_starts = np.flatnonzero((data == 0xC2) | (data >= 0xE0))
    sizes = np.searchsorted([0xE0, 0xF0], data[char_starts], "right") + 2
    # UTF-8 byte order matches code point order, so characters can be compared without decoding.
    characters = (uint64_view(data)[char_starts] & LOW_BYTE_MASKS[sizes]).byteswap()
    is_punctuation, is_unspaced = (
        np.searchsorted(bounds, characters, "right") % 2 == 1
        for bounds in _UNICODE_BLOCK_BOUNDS
    )
    in_word[concat_ranges(char_starts[is_punctuation], sizes[is_punctuation])] = False
    single_char_spans = [(char_starts[is_unspaced], sizes[is_unspaced])]
    for symbol in map(str.encode, symbols):
        matches = np.flatnonzero(data[len(symbol) - 1 :] == symbol[-1])
        matches = matches[
            uint64_view(data)[matches] & LOW_BYTE_MASKS[len(symbol)]
            == int.from_bytes(symbol, "little")
        ]
        single_char_spans.append((matches, np.full(len(matches), len(symbol))))

    single_char_starts, sizes = map(
        np.concatenate, zip(*single_char_spans, strict=True)
    )
    in_word[concat_ranges(single_char_starts, sizes)] = False
    starts, ends = true_runs(in_word)
    if len(single_char_starts):
        starts = np.sort(np.append(starts, single_char_starts))
        ends = np.sort(np.append(ends, single_char_starts + sizes))
    return Spans(starts, ends, np.searchsorted(starts, texts.offsets))


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash over all bytes of each span."""
    lengths, chunks = ends - starts, uint64_view(data)
    hashes = mix64(
        chunks[starts] & LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _SHORT_SPAN_BYTES, 8):
        remaining = lengths[pending] - offset
        hashes[pending] = mix64(hashes[pending]) + (
            chunks[starts[pending] + offset] & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        pending = pending[remaining > 8]
    view = memoryview(data)
    spans = zip(starts[pending].tolist(), ends[pending].tolist(), strict=True)
    hashes[pending] = np.fromiter(
        (xxh3_64_intdigest(view[start:end]) for start, end in spans), np.uint64
    )
    return mix64(hashes)


def hash_strings(strings: list[str]) -> np.ndarray:
    """Hash the UTF-8 bytes of each string, consistently with ``hash_spans``."""
    data, offsets = to_text_buffer(pa.array(strings, pa.string()))
    return hash_spans(data, offsets[:-1], offsets[1:] - 1)


def count_remaining_words(bounds: np.ndarray) -> np.ndarray:
    """For each word, count the words remaining in its text, including itself."""
    return bounds[1:][segment_ids(bounds)] - np.arange(bounds[-1])


def hash_windows(hashes: np.ndarray, remaining: np.ndarray, width: int) -> np.ndarray:
    """Hash the window of ``width`` words starting at each word, truncated to the words ``remaining`` in its text."""
    windows = mix64(hashes)
    for offset in range(1, width):
        windows[:-offset] += hashes[offset:] * (remaining[:-offset] > offset)
        windows = mix64(windows)
    return windows
