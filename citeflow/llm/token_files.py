"""Write a corpus as one token id stream, in files that support reading, counting and search without full decoding.

The output folder contains shard files, each a wavelet matrix over the tokens of consecutive documents, and a Parquet
manifest with each shard's offset in the stream. The manifest is committed last and is the source of truth for
readers, so orphaned files from failed or retried tasks are never read.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import partial
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col, make_valid_utf8, xxhash64
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from citeflow.llm.array_files import map_arrays, create_folder, write_arrays
from citeflow.llm.arrays import binary_array, list_array, slice_by_bytes
from citeflow.llm.frames import (
    map_batches,
    broadcast_per_worker,
    with_prefix_sum,
    workspace,
)
from citeflow.llm.wavelet import WaveletMatrix, build_matrix
from citeflow.llm.word_cache import WordCache, read_tokenizer
from citeflow.session import full_parallelism
from citeflow.storage.files import FileSystem

_FORMAT_DESCRIPTION = (
    "Token ids as wavelet matrices in Arrow files; the manifest lists them in order.\n"
)
_MANIFEST_SCHEMA = "file string, n_documents bigint, n_tokens bigint, start bigint"

# Latin letters with an optional leading space. The separator is the NUL byte, which vocabularies encode as U+0100.
_PLAIN_WORD_PATTERN = "^ ?[A-Za-zÀ-ÖØ-öø-ɏ]+$"
_GAP, _SPELLED_GAP = "\0", "\u0100"
_WORDS_PER_RUN = 16


def _can_skip_pretokenization(config: dict) -> bool:
    """Check that the tokenizer only applies byte-level BPE merges to plain words and never merges the separator."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    model = config["model"]
    return (
        (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            config["normalizer"],
        )
        == ("ByteLevel", False, None)
        and model["type"] == "BPE"
        and not any(
            map(
                model.get,
                ("continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"),
            )
        )
        and not any(
            re.fullmatch(r" ?\w*", token["content"]) for token in config["added_tokens"]
        )
        and [token for token in model["vocab"] if _SPELLED_GAP in token]
        == [_SPELLED_GAP]
    )


class _LibraryEncoder:
    """Encodes words with the tokenizers library.

    Pre-tokenization dominates the runtime. Plain words do not need it, so they bypass it and are encoded in batches
    with a separator after each word.
    """

    def __init__(self, tokenizer_json: str, skip_pretokenization: bool):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._skips_splitting = skip_pretokenization
        self._unsplit = Tokenizer(self._tokenizer.model)
        self._unsplit.pre_tokenizer = ByteLevel(add_prefix_space=False, use_regex=False)

    def _any_words(self, words: list[str]) -> pa.Array:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        offsets = np.searchsorted(encoding.word_ids, np.arange(len(words) + 1))
        return list_array(np.array(encoding.ids, np.int32), offsets)

    def _plain_words(self, words: list[str]) -> pa.Array:
        chunks = [
            _GAP.join(words[start : start + _WORDS_PER_RUN]) + _GAP
            for start in range(0, len(words), _WORDS_PER_RUN)
        ]
        encodings = self._unsplit.encode_batch_fast(chunks, add_special_tokens=False)
        token_ids = np.fromiter(
            chain.from_iterable(encoding.ids for encoding in encodings), np.int32
        )
        separators = np.flatnonzero(
            token_ids == self._unsplit.token_to_id(_SPELLED_GAP)
        )
        return list_array(
            np.delete(token_ids, separators),
            np.append(0, separators - np.arange(len(separators))),
        )

    def __call__(self, words: pa.Array) -> pa.Array:
        is_plain = (
            np.asarray(pc.match_substring_regex(words, _PLAIN_WORD_PATTERN))
            & self._skips_splitting
        )
        other_words = words.filter(~is_plain).to_pylist()
        plain_words = words.filter(is_plain).to_pylist()
        indices = (
            np.where(
                is_plain, len(other_words) + np.cumsum(is_plain), np.cumsum(~is_plain)
            )
            - 1
        )
        return pa.concat_arrays(
            [self._any_words(other_words), self._plain_words(plain_words)]
        ).take(indices)


def _get_encoder(tokenizer_json: str, skip_pretokenization: bool) -> WordCache:
    # Spark already runs a task on every core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordCache(_LibraryEncoder(tokenizer_json, skip_pretokenization))


def _build_shard_arrays(
    doc_ids: pa.Array, token_ids: pa.Array, end_id: int
) -> dict[str, np.ndarray]:
    offsets = token_ids.offsets.to_numpy()
    return {
        "doc_ids": doc_ids.fill_null(0).to_numpy(),
        "without_id": np.flatnonzero(doc_ids.is_null()),
        "doc_offsets": offsets + np.arange(len(offsets)),
        **build_matrix(np.insert(token_ids.values.to_numpy(), offsets[1:], end_id)),
    }


class TokenShard:
    """A memory-mapped shard: its ``tokens``, its documents, and ``start``, its token offset in the stream."""

    def __init__(self, uri: str, start: int):
        arrays = map_arrays(uri)
        self.start = start
        self.tokens = WaveletMatrix(arrays)
        self.offsets = arrays["doc_offsets"]
        is_null = np.isin(np.arange(len(arrays["doc_ids"])), arrays["without_id"])
        self.doc_ids = pa.array(arrays["doc_ids"], mask=is_null)


class TokenFiles:
    """Reader for a stored token stream. Each query is a Spark job whose tasks memory-map a subset of the shards."""

    def __init__(self, spark: SparkSession, folder: str):
        self.manifest = spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{folder}/manifest"
        )
        self._uri = FileSystem(spark).describe(folder).uri

    def _scan(
        self,
        files: DataFrame,
        read_shard: Callable[[TokenShard], Iterable[Sequence]],
        schema: str,
    ) -> DataFrame:
        uri = self._uri

        def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
            for batch in batches:
                for entry in batch.to_pylist():
                    yield from read_shard(
                        TokenShard(f"{uri}/{entry['file']}", entry["start"])
                    )

        return map_batches(
            files.repartition(full_parallelism(files.sparkSession), "start"),
            scan_partition,
            schema,
        )

    def documents(self) -> DataFrame:
        """Return (doc_id, start, n_tokens, token_ids), with the ids, including the end id, as little-endian uint32."""

        def read_shard(shard: TokenShard) -> Iterator[Sequence]:
            token_ids = binary_array(
                shard.tokens.decode().astype("<u4", copy=False), shard.offsets
            )
            yield shard.doc_ids, shard.start + shard.offsets[:-1], np.diff(
                shard.offsets
            ), token_ids

        return self._scan(
            self.manifest,
            read_shard,
            "doc_id bigint, start bigint, n_tokens bigint, token_ids binary",
        )

    def tokens_between(self, start: int, end: int) -> DataFrame:
        """Return (position, token_id) for the stream range [start, end). Only overlapping shards are opened."""

        def read_shard(shard: TokenShard) -> Iterator[Sequence]:
            local_positions = np.arange(
                max(start - shard.start, 0), min(end - shard.start, shard.tokens.length)
            )
            for positions in np.array_split(
                local_positions, len(local_positions) // 10_000 + 1
            ):
                yield shard.start + positions, shard.tokens.access(positions)

        files = self.manifest.filter(
            (col("start") < end) & (col("start") + col("n_tokens") > start)
        )
        return self._scan(files, read_shard, "position bigint, token_id bigint")

    def counts(self, token_ids: Sequence[int]) -> DataFrame:
        """Return (token_id, n_occurrences) over the whole stream, or no rows if the stream is empty."""
        unique_ids = sorted(set(token_ids))

        def read_shard(shard: TokenShard) -> Iterator[Sequence]:
            yield unique_ids, [shard.tokens.count(token_id) for token_id in unique_ids]

        shard_counts = self._scan(
            self.manifest, read_shard, "token_id bigint, n bigint"
        )
        return shard_counts.groupBy("token_id").agg(F.sum("n").alias("n_occurrences"))

    def occurrences(self, token_id: int) -> DataFrame:
        """Return (doc_id, offset, position) per occurrence: its offset in the document and position in the stream."""

        def read_shard(shard: TokenShard) -> Iterator[Sequence]:
            positions = shard.tokens.locate(token_id)
            doc_indices = np.searchsorted(shard.offsets, positions, "right") - 1
            yield shard.doc_ids.take(doc_indices), positions - shard.offsets[
                doc_indices
            ], shard.start + positions

        return self._scan(
            self.manifest, read_shard, "doc_id bigint, offset bigint, position bigint"
        )


def write_token_files(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    end_id: int,
    shard_text_bytes: int = 4 << 20,
) -> TokenFiles:
    """Tokenize each full text, append ``end_id``, and write the ids to a new folder in ascending ``doc_id`` order.

    A null or empty text produces only the end id. Every row is written: rows with the same ``doc_id`` are ordered by
    text hash, and null ids sort last. Each shard holds up to about ``shard_text_bytes`` of text, but longer documents
    are never split. Empty input produces an empty manifest. Other columns are ignored.
    """
    spark = docs.sparkSession
    tokenizer_json = read_tokenizer(tokenizer_path)
    encoder = broadcast_per_worker(
        spark,
        partial(
            _get_encoder,
            tokenizer_json,
            _can_skip_pretokenization(json.loads(tokenizer_json)),
        ),
    )
    uri = create_folder(spark, folder, _FORMAT_DESCRIPTION)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        partition_id = TaskContext.get().partitionId()
        shards = (
            batch[rows]
            for batch in batches
            for rows in slice_by_bytes(batch["text"], shard_text_bytes)
        )
        for shard_index, shard in enumerate(shards):
            file_name = (
                f"{partition_id:06}-{shard_index:04}-{uuid.uuid4().hex[:8]}.tokens"
            )
            arrays = _build_shard_arrays(
                shard["doc_id"], encoder().encode(shard["text"]), end_id
            )
            write_arrays(f"{uri}/{file_name}", arrays)
            yield [partition_id], [shard_index], [file_name], [len(shard)], arrays[
                "length"
            ]

    sort_keys = [asc_nulls_last("doc_id"), "tie"]
    keyed_docs = docs.select(
        col("doc_id").cast("bigint"), "text", xxhash64("text").alias("tie")
    )
    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    sorted_docs = sorted_docs.select("doc_id", make_valid_utf8("text").alias("text"))
    shard_metadata = map_batches(
        sorted_docs,
        write_partition,
        "part int, number int, file string, n_documents bigint, n_tokens bigint",
    )
    with workspace(spark, "token-files") as store:
        manifest = with_prefix_sum(
            store(shard_metadata), ["part", "number"], col("n_tokens"), store
        )
        manifest.selectExpr(
            "file", "n_documents", "n_tokens", "before AS start"
        ).write.parquet(f"{folder}/manifest")
    return TokenFiles(spark, folder)
