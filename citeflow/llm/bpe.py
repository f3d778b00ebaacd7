"""Encode texts to BPE token ids and decode them, matching the output of the tokenizers library.

The library is only used for normalization and pre-tokenization, so that its Unicode tables apply. Merges are applied
with segment trees (``merge_tree``). Encoding and decoding are narrow transformations: there is no shuffle, and only
the vocabulary is broadcast.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import make_valid_utf8
from tokenizers import Tokenizer

from citeflow.llm.arrays import (
    binary_array,
    binary_data,
    list_array,
    lengths_to_offsets,
)
from citeflow.llm.frames import broadcast_per_worker, with_computed_columns
from citeflow.llm.merge_tree import MergeRules
from citeflow.llm.word_cache import WordCache, read_tokenizer

# Byte-level vocabularies map printable Latin-1 bytes to themselves and all other bytes to characters from U+0100 up.
_PRINTABLE_BYTES = [
    byte for byte in range(256) if chr(byte).isprintable() and byte != ord(" ")
]
_NON_PRINTABLE_BYTES = [byte for byte in range(256) if byte not in _PRINTABLE_BYTES]
_CHAR_TO_BYTE = {chr(byte): byte for byte in _PRINTABLE_BYTES} | {
    chr(256 + i): byte for i, byte in enumerate(_NON_PRINTABLE_BYTES)
}


def pack_ids(ids: pa.Array) -> pa.Array:
    """Serialize each list of token ids as little-endian unsigned 32-bit integers."""
    offsets = ids.offsets.to_numpy()
    return binary_array(
        ids.flatten().to_numpy().astype("<i4", copy=False), offsets - offsets[0]
    )


def unpack_ids(packed: pa.Array) -> pa.Array:
    data, offsets = binary_data(packed.fill_null(b""))
    return list_array(data.view("<u4"), offsets // 4)


def _check_supported(config: dict) -> None:
    model = config["model"]
    unsupported = [
        name
        for name in ("dropout", "continuing_subword_prefix", "ignore_merges")
        if model.get(name)
    ]
    for option in ("single_word", "lstrip", "rstrip", "normalized"):
        unsupported += [
            f"{option} on {token['content']}"
            for token in config["added_tokens"]
            if token[option]
        ]
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
        unsupported.append("a model other than byte-level BPE")
    if config["decoder"] and config["decoder"]["type"] != "ByteLevel":
        unsupported.append(f"the decoder {config['decoder']['type']}")
    if unsupported:
        raise ValueError(f"not supported in a tokenizer: {', '.join(unsupported)}")


class Codec:
    """Executor-side BPE encoder and decoder for a single vocabulary."""

    def __init__(self, tokenizer_json: str):
        config = json.loads(tokenizer_json)
        model = config["model"]
        vocabulary = config["model"]["vocab"]
        base_tokenizer = Tokenizer.from_str(
            json.dumps({**config, "model": {**model, "vocab": {}, "merges": []}})
        )
        self._normalize = (
            base_tokenizer.normalizer.normalize_str
            if base_tokenizer.normalizer
            else str
        )
        self._split = base_tokenizer.pre_tokenizer.pre_tokenize_str

        self._added = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        added_token_pattern = (
            "|".join(map(re.escape, sorted(self._added, key=len, reverse=True)))
            or "(?!)"
        )
        self._around_added = re.compile(f"({added_token_pattern})").split

        id_to_token = {
            token_id: token for token, token_id in (vocabulary | self._added).items()
        }
        pairs = (
            rule.split(" ") if isinstance(rule, str) else rule
            for rule in model["merges"]
        )
        rules = [
            (vocabulary[left], vocabulary[right], vocabulary[left + right])
            for left, right in pairs
        ]
        self._merges = MergeRules(
            np.array(rules, np.int64).reshape(-1, 3), max(id_to_token) + 1
        )

        # Token id lookup tables for each byte-level character: one for inside a word, one for the end of a word.
        self._inner, self._final = np.zeros(
            (2, 256 + len(_NON_PRINTABLE_BYTES)), np.int64
        )
        for char in _CHAR_TO_BYTE:
            self._inner[ord(char)] = vocabulary[char]
            self._final[ord(char)] = vocabulary[
                char + (model.get("end_of_word_suffix") or "")
            ]

        self._spells_bytes = config["decoder"] is not None
        self._spellings = pa.array(
            [
                self._spell(id_to_token.get(token_id, ""))
                for token_id in range(max(id_to_token) + 1)
            ]
        )
        self._cache = WordCache(self._encode_words)

    def _spell(self, token: str) -> bytes:
        is_byte_level = self._spells_bytes and all(
            char in _CHAR_TO_BYTE for char in token
        )
        return bytes(map(_CHAR_TO_BYTE.get, token)) if is_byte_level else token.encode()

    def _encode_words(self, words: pa.Array) -> pa.Array:
        pre_tokens = []
        added_token_ids = {}
        word_offsets = [0]
        for word in words.to_pylist():
            for part in self._around_added(word):
                if part in self._added:
                    # An added token is a single symbol, so any character works as a placeholder.
                    added_token_ids[len(pre_tokens)] = self._added[part]
                    pre_tokens.append("a")
                else:
                    pre_tokens += [
                        pre_token for pre_token, _ in self._split(self._normalize(part))
                    ]
            word_offsets.append(len(pre_tokens))
        offsets = lengths_to_offsets(np.fromiter(map(len, pre_tokens), np.int64))
        code_points = np.frombuffer("".join(pre_tokens).encode("utf-16-le"), "<u2")
        symbols = self._inner[code_points]
        symbols[offsets[1:] - 1] = self._final[code_points[offsets[1:] - 1]]
        symbols[offsets[list(added_token_ids)]] = list(added_token_ids.values())
        ids, offsets = self._merges.apply(symbols, offsets)
        return list_array(ids.astype(np.int32), offsets[word_offsets])

    def encode(self, texts: pa.Array) -> pa.Array:
        return self._cache.encode(texts)

    def decode(self, ids: pa.Array) -> pa.Array:
        offsets = ids.offsets.to_numpy()
        token_bytes = list_array(
            self._spellings.take(ids.flatten()), offsets - offsets[0]
        )
        joined = pc.binary_join(token_bytes, b"" if self._spells_bytes else b" ")
        if not self._spells_bytes:
            return joined.view(pa.string())
        return pa.array(
            [text.decode(errors="replace") for text in joined.to_pylist()], pa.string()
        )


def _broadcast_codec(spark: SparkSession, tokenizer_path: str) -> Callable[[], Codec]:
    tokenizer_json = read_tokenizer(tokenizer_path)
    _check_supported(json.loads(tokenizer_json))
    return broadcast_per_worker(spark, lambda: Codec(tokenizer_json))


def encode_documents(
    docs: DataFrame, tokenizer_path: str, with_decoded: bool = False
) -> DataFrame:
    """Tokenize each text in full and add ``n_tokens`` and ``token_ids`` (little-endian unsigned 32-bit integers).

    Nothing is truncated, padded or appended. A special token's string in a text is encoded as that token, and a null
    or empty text has no tokens. Encoding is O(n log n) in word length, and ties between merges go to the leftmost.
    Rows are encoded independently, so duplicates get identical results and empty input gives empty output.
    ``with_decoded`` also adds the ``decoded`` column of ``decode_documents`` in the same pass.
    """
    get_codec = _broadcast_codec(docs.sparkSession, tokenizer_path)

    def encode(texts: pa.Array) -> list[pa.Array]:
        ids = get_codec().encode(texts)
        return [
            ids.value_lengths(),
            pack_ids(ids),
            *([get_codec().decode(ids)] if with_decoded else []),
        ]

    schema = "n_tokens bigint, token_ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return with_computed_columns(docs, encode, schema, [make_valid_utf8("text")])


def decode_documents(encoded_df: DataFrame, tokenizer_path: str) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column, keeping special tokens. Null decodes to an empty string.

    If the tokenizer has no decoder, tokens are joined with spaces. Invalid UTF-8 is replaced with U+FFFD, and an id
    outside the vocabulary's range raises an error.
    """
    get_codec = _broadcast_codec(encoded_df.sparkSession, tokenizer_path)
    return with_computed_columns(
        encoded_df,
        lambda ids: [get_codec().decode(unpack_ids(ids))],
        "decoded string",
        ["token_ids"],
    )
