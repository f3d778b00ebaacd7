"""Tokenize texts word by word, caching the token ids of recently seen words.

Most words in a corpus are repeats, so a cache lookup is many times cheaper than encoding them again.
"""

from __future__ import annotations

import os
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from citeflow.functions.text import WHITE_SPACE
from citeflow.llm.arrays import (
    binary_array,
    binary_data,
    uint64_view,
    list_array,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    slice_by_bytes,
)
from citeflow.llm.frames import SLICE_BYTES
from citeflow.llm.texts import LOW_BYTE_MASKS, between

# The cache uses 64 MB for slots and 32 MB for token ids. A slot holds a word of up to 23 bytes and its length.
CACHED_WORDS = 2 << 20
CACHED_IDS = 8 << 20
_KEY_BYTES = 23

# Lookup table for the second-to-last UTF-8 byte of each non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(
    np.arange(256), [space.encode()[-2] for space in WHITE_SPACE if not space.isascii()]
)

_PROBE_TEXT = "It's  a probe:\n\n12 345   café !\n (x) . \nOne, two.\nThree..."


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def _is_latin_letter(data: np.ndarray) -> np.ndarray:
    """Flag the bytes of ASCII and Latin-1 letters. The latter have lead byte C3, as do × and ÷, which are excluded."""
    is_letter = between(data | 0x20, "a", "z")
    is_latin1_lead = (data[:-1] == 0xC3) & (data[1:] | 0x20 != 0xB7)
    is_letter[:-1] |= is_latin1_lead
    is_letter[1:] |= is_latin1_lead
    return is_letter


def _find_word_boundaries(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return word boundaries: text edges, whitespace runs, punctuation after a letter, and a letter on a new line."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = _is_latin_letter(data)
    is_line_feed = data == ord("\n")
    is_boundary[2:-1] = ((data[2:] == ord(" ")) | is_line_feed[2:]) & (
        data[1:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    is_boundary[after_multibyte] = ~_IS_UNICODE_SPACE_BYTE[data[after_multibyte - 2]]
    is_boundary[1:-1] |= is_boundary[:-2] & is_line_feed[:-1] & is_letter[1:]
    is_boundary[1:-1] |= (
        is_letter[:-1] & between(data[1:], "!", "/") & (data[1:] != ord("'"))
    )
    is_boundary[offsets] = True
    return np.flatnonzero(is_boundary)


def read_tokenizer(path: str) -> str:
    """Return a tokenizer's JSON with truncation and padding disabled. Its tokens must not span word boundaries."""
    tokenizer = Tokenizer.from_file(path)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = " ".join(
        [
            *(token.content for token in tokenizer.get_added_tokens_decoder().values()),
            _PROBE_TEXT,
        ]
    )
    data, offsets = binary_data(pa.array([probe]))
    words = (
        binary_array(data, _find_word_boundaries(data, offsets))
        .view(pa.string())
        .to_pylist()
    )
    word_encoding = tokenizer.encode(
        words, is_pretokenized=True, add_special_tokens=False
    )
    if word_encoding.ids != tokenizer.encode(probe, add_special_tokens=False).ids:
        raise ValueError(f"{path} cannot be applied word by word")
    return tokenizer.to_str()


def _cache_keys(data: np.ndarray, boundaries: np.ndarray) -> np.ndarray:
    """Pack each word into a column of three uint64s: its first 23 bytes, then its length (capped at 24) in the last."""
    chunks = uint64_view(np.pad(data, (0, 8)))
    lengths = np.diff(boundaries)
    keys = np.zeros((3, len(lengths)), np.uint64)
    keys[0] = chunks[boundaries[:-1]] & LOW_BYTE_MASKS.take(lengths, mode="clip")
    keys[2] = np.minimum(lengths, _KEY_BYTES + 1) << 56
    for part, masks in ((1, LOW_BYTE_MASKS), (2, LOW_BYTE_MASKS[:-1])):
        long_words = np.flatnonzero(lengths > 8 * part)
        keys[part, long_words] |= chunks[
            boundaries[long_words] + 8 * part
        ] & masks.take(lengths[long_words] - 8 * part, mode="clip")
    return keys


class WordCache:
    """Direct-mapped cache around a function that encodes distinct words as lists of token ids.

    Each word hashes to one slot in a fixed-size table and evicts the previous entry. Words are compared in full, so
    hash collisions never change a result. The cache is cleared when the token id buffer is full.
    """

    def __init__(self, encode_words: Callable[[pa.Array], pa.Array]):
        self._encode_words = encode_words
        self._slots = np.zeros((CACHED_WORDS, 4), np.uint64)
        self._ids = np.empty(CACHED_IDS * 17 // 16, np.int32)
        self._n_ids = 0

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, treating null as the empty string."""
        return pa.concat_arrays(
            [
                self._encode(texts[part].fill_null(""))
                for part in slice_by_bytes(texts, SLICE_BYTES // 2)
            ]
        )

    def _encode(self, texts: pa.Array) -> pa.Array:
        data, offsets = binary_data(texts)
        if self._n_ids > CACHED_IDS:
            self._slots[:] = self._n_ids = 0
        boundaries = _find_word_boundaries(data, offsets)
        keys = _cache_keys(data, boundaries)
        slot_indices = (
            (mix64(keys[0] + mix64(keys[1] + keys[2])) >> 32) * len(self._slots) >> 32
        ).view(np.int64)
        *cached_keys, entries = self._slots.take(slot_indices, axis=0).T
        misses = np.flatnonzero(
            (cached_keys[0] != keys[0])
            | (cached_keys[1] != keys[1])
            | (cached_keys[2] != keys[2])
        )

        missed_words = binary_array(data, boundaries).take(misses).dictionary_encode()
        entries[misses] = self._add(missed_words.dictionary.view(pa.string()))[
            missed_words.indices.to_numpy()
        ]
        cacheable = misses[boundaries[misses + 1] - boundaries[misses] <= _KEY_BYTES]
        self._slots[slot_indices[cacheable]] = np.vstack(
            [keys[:, cacheable], entries[cacheable]]
        ).T

        starts = (entries >> 32).view(np.int64)
        lengths = (entries & 0xFFFFFFFF).view(np.int64)
        return list_array(
            self._ids.take(concat_ranges(starts, lengths)),
            lengths_to_offsets(lengths)[np.searchsorted(boundaries, offsets)],
        )

    def _add(self, words: pa.Array) -> np.ndarray:
        """Encode words and append their token ids to the buffer. Return one ``offset << 32 | count`` entry per word."""
        ids = self._encode_words(words)
        offsets = self._n_ids + ids.offsets.to_numpy().astype(np.int64)
        if offsets[-1] > len(self._ids):
            self._ids = np.resize(self._ids, offsets[-1])
        self._ids[self._n_ids : offsets[-1]], self._n_ids = (
            ids.values.to_numpy(),
            offsets[-1],
        )
        return offsets[:-1] << 32 | np.diff(offsets)
