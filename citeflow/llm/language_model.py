"""Train an n-gram language model on a whole corpus, and score texts with it.

The model grows with the corpus, so it is never broadcast. It is a folder of small files that tasks memory-map:
vocabulary shards, and Elias-Fano tries (``trie``) of the n-grams, sharded by their first two words. Texts are
split into chunks of whole documents. Each chunk sends each shard one packed payload of counts or lookup requests,
and lookup results are returned in request order.

Smoothing is interpolated. Unigrams use add-one smoothing. For a one-word context with count c, the unigram
distribution acts as a Dirichlet prior whose weight grows like the number of distinct words that follow c tokens
(Heaps' law). Longer contexts use absolute discounting.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator, Sequence
from dataclasses import asdict, dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    from_json,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from citeflow.llm.array_files import map_arrays, create_folder, write_arrays
from citeflow.llm.arrays import (
    binary_array,
    binary_data,
    list_array,
    lengths_to_offsets,
    run_starts,
    slice_by_bytes,
)
from citeflow.llm.frames import (
    SLICE_BYTES,
    Store,
    arrow_schema,
    map_batches,
    stored,
    to_batch,
    workspace,
)
from citeflow.llm.parcels import (
    partition_by_shard,
    byte_width,
    pack_payload,
    pack_records,
    aggregate_payloads,
    hash_rows,
    hash_to_shard,
    sum_by_key,
    unpack_records,
)
from citeflow.llm.texts import (
    hash_spans,
    to_text_buffer,
    split_on_whitespace,
    count_remaining_words,
)
from citeflow.llm.trie import CODE_TO_PROBABILITY, Trie, build_trie
from citeflow.session import union_all
from citeflow.storage.files import FileSystem

CHUNK_BYTES = 6 << 20

# Large shuffles run in this many waves, each covering a subset of the shards or chunks, so that only one wave's
# shuffle data is on disk at a time.
TASK_WAVES = 2

# The prior weight for a context word with count c is _PRIOR_WEIGHT * c ** _PRIOR_EXPONENT.
_PRIOR_WEIGHT = 10
_PRIOR_EXPONENT = 0.75

_COUNT_BYTES = 4
_WORD_COUNT_WIDTHS = (8, _COUNT_BYTES)
# A bigram's divisor is shuffled as a two-byte fixed-point log2 value with a resolution of 1/1000.
_DIVISOR_SCALE = 1000

_CHUNK_SCHEMA = "doc_ids array<bigint>, training array<boolean>, lengths array<bigint>, n_words bigint, tokens binary"
_PAYLOAD_SCHEMA = "chunk int, shard int, records binary"
_SCORES_SCHEMA = "doc_id bigint, training boolean, n_tokens bigint, n_known bigint, base_score double, score double"

ChunkPartitioner = Callable[[pa.RecordBatch], tuple[np.ndarray, pa.Array]]


@dataclass(frozen=True)
class LanguageModel:
    """Model metadata: location, n-gram order, shard counts, and total and distinct training token counts."""

    uri: str
    order: int
    word_shards: int
    gram_shards: int = 1
    n_tokens: int = 0
    n_distinct: int = 0
    highest_id: int = 0

    def file(self, kind: str, shard: int) -> str:
        return f"{self.uri}/{kind}-{shard:06}.arrow"

    @property
    def entry_widths(self) -> tuple[int, int]:
        """Byte widths of a word's id and count."""
        return byte_width(self.highest_id), byte_width(self.n_tokens)

    @property
    def gram_widths(self) -> tuple[int, ...]:
        return (byte_width(self.highest_id),) * self.order


def load_model(spark: SparkSession, folder: str) -> LanguageModel:
    """Load the model that ``train_and_score`` wrote to ``folder``."""
    fs = FileSystem(spark)
    return LanguageModel(
        **json.loads(fs.read(f"{folder}/model.json")) | {"uri": fs.describe(folder).uri}
    )


def _prior_weight(counts: np.ndarray) -> np.ndarray:
    return _PRIOR_WEIGHT * np.maximum(counts, 1) ** _PRIOR_EXPONENT


def _flatten_column(chunk: pa.RecordBatch, name: str) -> np.ndarray:
    return chunk[name].flatten().to_numpy(zero_copy_only=False)


def _store_with_chunk_ids(chunks: DataFrame, store: Store) -> DataFrame:
    """Materialize chunks and add ``chunk``, a consecutive zero-based id. The driver collects one count per task."""
    row_index = monotonically_increasing_id() % (1 << 33)
    chunks = store(
        chunks.withColumns(
            {"task": spark_partition_id(), "place": row_index.cast("int")}
        )
    )
    counts = dict(chunks.groupBy("task").count().collect())
    task_offsets = lengths_to_offsets(
        [counts.get(task, 0) for task in range(max(counts, default=0))]
    ).tolist()
    task_offset = from_json(lit(json.dumps(task_offsets)), "array<int>")[col("task")]
    return chunks.withColumn("chunk", task_offset + col("place")).drop("task", "place")


def _build_chunks(docs: DataFrame, is_training: Column, store: Store) -> DataFrame:
    """Tokenize documents into one row per chunk.

    ``words`` holds the chunk's sorted distinct word hashes with their training counts; ``tokens`` indexes into it.
    """

    def tokenize(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for rows in (
            batch[part]
            for batch in batches
            for part in slice_by_bytes(batch["text"], CHUNK_BYTES)
        ):
            texts = to_text_buffer(pc.ascii_lower(rows["text"]))
            starts, ends, doc_offsets = split_on_whitespace(texts)
            # The end-of-text token is the empty word, whose hash is 0.
            hashes = np.insert(hash_spans(texts.data, starts, ends), doc_offsets[1:], 0)
            (words, tokens), lengths = (
                np.unique(hashes, return_inverse=True),
                np.diff(doc_offsets) + 1,
            )
            counts = np.bincount(tokens, np.repeat(rows["training"], lengths))
            doc_columns = [
                list_array(column, [0, len(rows)])
                for column in (rows["doc_id"], rows["training"], lengths)
            ]
            tokens = pack_payload([tokens], [byte_width(len(words))])
            yield *doc_columns, [len(words)], tokens, pack_payload(
                [words, counts], _WORD_COUNT_WIDTHS
            )

    training = coalesce(is_training, lit(False)).alias("training")
    rows = docs.select(col("doc_id").cast("bigint"), training, "text")
    return _store_with_chunk_ids(
        map_batches(rows, tokenize, f"{_CHUNK_SCHEMA}, words binary"), store
    )


def _partition_chunks(chunks: DataFrame, partitioner: ChunkPartitioner) -> DataFrame:
    """Split every chunk into per-shard payloads, returned as (chunk, shard, records) rows."""

    def partition_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for chunk in (
            batch.slice(row, 1) for batch in batches for row in range(len(batch))
        ):
            shards, payloads = partitioner(chunk)
            yield np.repeat(chunk["chunk"], len(shards)), shards, payloads

    return map_batches(chunks, partition_batches, _PAYLOAD_SCHEMA)


def _build_shards(
    payloads: DataFrame, shards: range, write_shard: Callable[..., tuple[int, int]]
) -> tuple[int, int, int]:
    """Write every shard, including empty ones. Return (max entries per shard, total entries, sum of counts)."""
    schema = "n_entries bigint, n_counted bigint"
    output_schema = arrow_schema(schema)

    def build_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield to_batch(
            [[total] for total in write_shard(shards[key[0].as_py()], batches)],
            output_schema,
        )

    placeholders = payloads.sparkSession.range(len(shards), numPartitions=1).select(
        col("id").cast("int"), lit(b"")
    )
    all_payloads = payloads.selectExpr(
        f"int(shard DIV {shards.step}) AS task", "records"
    ).union(placeholders)
    shard_stats = (
        all_payloads.repartitionById(len(shards), "task")
        .groupBy("task")
        .applyInArrow(build_shard, schema)
    )
    with workspace(payloads.sparkSession, "shards") as store:
        return tuple(
            store(
                shard_stats.agg(
                    F.max("n_entries"), F.sum("n_entries"), F.sum("n_counted")
                )
            ).first()
        )


def _query_shards(
    requests: DataFrame, open_shard: Callable[[int], Callable], widths: Sequence[int]
) -> DataFrame:
    """Run the lookups in every payload. Any task can memory-map any shard, so a hot shard is spread across tasks."""

    def run_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        shard_cache = {}
        for payloads in (
            batch[part]
            for batch in batches
            for part in slice_by_bytes(batch["records"], SLICE_BYTES)
        ):
            boundaries = [*run_starts(payloads["shard"].to_numpy()), len(payloads)]
            for group in (
                payloads[start:end]
                for start, end in zip(boundaries, boundaries[1:], strict=False)
            ):
                shard = group["shard"][0].as_py()
                shard_cache = {shard: shard_cache.get(shard) or open_shard(shard)}
                results = shard_cache[shard](unpack_records(group["records"], widths))
                offsets = binary_data(group["records"])[1]
                yield group["chunk"], group["shard"], binary_array(
                    results, offsets // sum(widths)
                )

    return map_batches(
        requests.hint("rebalance", "shard").sortWithinPartitions("shard"),
        run_lookups,
        _PAYLOAD_SCHEMA,
    )


def _join_lookup_results(
    chunks: DataFrame,
    results: DataFrame,
    combine: Callable[..., Sequence],
    schema: str,
    store: Store,
) -> DataFrame:
    """Apply ``combine`` to each chunk and its lookup results, ordered by shard, and materialize the output.

    Each chunk gets its own task. With hash partitioning, the largest partition would keep growing with the corpus.
    """
    output_schema = arrow_schema(schema)
    chunks_per_wave = max(-(-chunks.count() // TASK_WAVES), 1)

    def combine_group(chunk: pa.Table, payloads: pa.Table) -> pa.Table:
        columns = combine(
            chunk.to_batches()[0], payloads.sort_by("shard")["records"].combine_chunks()
        )
        return pa.Table.from_batches([to_batch(columns, output_schema)])

    def process_wave(wave: int) -> DataFrame:
        in_wave = col("chunk").between(
            wave * chunks_per_wave, (wave + 1) * chunks_per_wave - 1
        )
        wave_chunks, wave_results = (
            df.filter(in_wave).repartitionById(chunks_per_wave, "chunk")
            for df in (chunks, results)
        )
        return store(
            wave_chunks.groupBy("chunk")
            .cogroup(wave_results.groupBy("chunk"))
            .applyInArrow(combine_group, schema)
        )

    return union_all(map(process_wave, range(TASK_WAVES)))


def _train_vocabulary(
    chunks: DataFrame, uri: str, order: int, shard_records: int
) -> LanguageModel:
    """Write each shard's sorted words and their counts. A word's id is derived from its shard and position."""
    cores = chunks.sparkSession.sparkContext.defaultParallelism
    n_records = chunks.agg(F.sum("n_words")).first()[0] or 0
    model = LanguageModel(
        uri, order, word_shards=max(n_records // shard_records, cores)
    )

    def partition_word_counts(chunk: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        words, counts = unpack_records(chunk["words"], _WORD_COUNT_WIDTHS)
        seen = counts > 0
        return partition_by_shard(
            hash_to_shard(words[seen], model.word_shards),
            [words[seen], counts[seen]],
            _WORD_COUNT_WIDTHS,
        )

    def write_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> tuple[int, int]:
        words, counts = sum_by_key(aggregate_payloads(batches, _WORD_COUNT_WIDTHS))
        order = np.argsort(words)
        write_arrays(
            model.file("words", shard), {"words": words[order], "counts": counts[order]}
        )
        return len(words), counts.sum()

    max_shard_size, n_distinct, n_tokens = _build_shards(
        _partition_chunks(chunks.select("chunk", "words"), partition_word_counts),
        range(model.word_shards),
        write_shard,
    )
    sizes = {
        "n_tokens": n_tokens,
        "n_distinct": n_distinct,
        "highest_id": max_shard_size * model.word_shards,
    }
    return replace(
        model, gram_shards=max(n_tokens // shard_records, cores, TASK_WAVES), **sizes
    )


def _encode_chunks(chunks: DataFrame, model: LanguageModel, store: Store) -> DataFrame:
    """Replace each chunk's ``words`` with vocabulary ``entries``: (id, count), or zeros for out-of-vocabulary words."""

    def build_requests(chunk: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        words = unpack_records(chunk["words"], _WORD_COUNT_WIDTHS)[0]
        return partition_by_shard(hash_to_shard(words, model.word_shards), [words], [8])

    def look_up_words(
        shard: int, vocab: dict[str, np.ndarray], request: Sequence[np.ndarray]
    ) -> np.ndarray:
        positions = np.searchsorted(vocab["words"], request[0])
        known = np.flatnonzero(positions < len(vocab["words"]))
        known = known[vocab["words"][positions[known]] == request[0][known]]
        entries = np.zeros((2, len(positions)), np.int64)
        entries[:, known] = (
            1 + positions[known] * model.word_shards + shard,
            vocab["counts"][positions[known]],
        )
        return pack_records(entries, model.entry_widths)

    results = _query_shards(
        _partition_chunks(chunks.select("chunk", "words"), build_requests),
        lambda shard: partial(
            look_up_words, shard, map_arrays(model.file("words", shard))
        ),
        [8],
    )
    with workspace(chunks.sparkSession, "entries") as temp_store:
        return _join_lookup_results(
            chunks.drop("words"),
            temp_store(results),
            lambda chunk, payloads: [
                *chunk.columns,
                [binary_data(payloads)[0].tobytes()],
            ],
            f"{_CHUNK_SCHEMA}, chunk int, entries binary",
            store,
        )


class _ChunkNgrams:
    """The n-grams of an encoded chunk, one per token: the previous token, the token, and the next ones in its text.

    The previous text's end-of-text token doubles as the start-of-text token.
    """

    def __init__(self, chunk: pa.RecordBatch, model: LanguageModel):
        ids, self.word_counts = unpack_records(chunk["entries"], model.entry_widths)
        (self.tokens,) = unpack_records(chunk["tokens"], [byte_width(len(ids))])
        self.bounds = lengths_to_offsets(_flatten_column(chunk, "lengths"))
        ids, n_remaining = ids[self.tokens], count_remaining_words(self.bounds)
        next_ids = [
            np.roll(ids, -step) * (n_remaining > step)
            for step in range(1, model.order - 1)
        ]
        self.words = [np.roll(ids, 1), ids, *next_ids]
        self.shards = hash_to_shard(hash_rows(self.words[:2]), model.gram_shards)


def _train_tries(chunks: DataFrame, model: LanguageModel) -> None:
    """Write the tries. Counts are pre-aggregated, so even the most frequent n-gram is one record per chunk."""
    widths = (*model.gram_widths, 2, _COUNT_BYTES)

    def partition_ngram_counts(
        wave: int, chunk: pa.RecordBatch
    ) -> tuple[np.ndarray, pa.Array]:
        ngrams = _ChunkNgrams(chunk, model)
        in_training = np.repeat(
            _flatten_column(chunk, "training"), np.diff(ngrams.bounds)
        )
        rows = np.flatnonzero(in_training & (ngrams.shards % TASK_WAVES == wave))
        divisors = np.rint(
            _DIVISOR_SCALE
            * np.log2(ngrams.word_counts + _prior_weight(ngrams.word_counts))
        )
        first_word_divisors = divisors.astype(np.int64)[ngrams.tokens[rows - 1]]
        ngram_counts = sum_by_key(
            [
                *(words[rows] for words in ngrams.words),
                first_word_divisors,
                np.ones_like(rows),
            ]
        )
        return partition_by_shard(
            hash_to_shard(hash_rows(ngram_counts[:2]), model.gram_shards),
            ngram_counts,
            widths,
        )

    def write_shard(shard: int, batches: Iterator[pa.RecordBatch]) -> tuple[int, int]:
        *words, divisors, counts = aggregate_payloads(batches, widths)
        write_arrays(
            model.file("grams", shard),
            build_trie(words, np.exp2(divisors / _DIVISOR_SCALE), counts),
        )
        return len(counts), counts.sum()

    for wave in range(TASK_WAVES):
        _build_shards(
            _partition_chunks(chunks, partial(partition_ngram_counts, wave)),
            range(wave, model.gram_shards, TASK_WAVES),
            write_shard,
        )


def _scores(chunks: DataFrame, model: LanguageModel, store: Store) -> DataFrame:
    """Look up every n-gram in the tries, then interpolate each token's probability from the shortest context up."""

    def build_requests(wave: int, chunk: pa.RecordBatch) -> tuple[np.ndarray, pa.Array]:
        ngrams = _ChunkNgrams(chunk, model)
        rows = np.flatnonzero(ngrams.shards % TASK_WAVES == wave)
        return partition_by_shard(
            ngrams.shards[rows],
            [words[rows] for words in ngrams.words],
            model.gram_widths,
        )

    def open_trie(shard: int) -> Callable:
        return Trie(map_arrays(model.file("grams", shard)), model.order).look_up

    def score_chunk(chunk: pa.RecordBatch, payloads: pa.Array) -> Sequence:
        ngrams = _ChunkNgrams(chunk, model)
        codes = np.empty((2 * model.order - 3, len(ngrams.tokens)), np.uint8)
        codes[:, np.argsort(ngrams.shards, kind="stable")] = (
            binary_data(payloads)[0].reshape(-1, len(codes)).T
        )
        counts = ngrams.word_counts
        prior = _prior_weight(ngrams.word_counts)
        unigram_prob = ((counts + 1) / (model.n_tokens + model.n_distinct + 1))[
            ngrams.tokens
        ]
        ngram_prob = (
            CODE_TO_PROBABILITY[codes[0]]
            + np.roll((prior / (counts + prior))[ngrams.tokens], 1) * unigram_prob
        )
        # A token's longer contexts are prefixes of earlier tokens' n-grams. Nothing follows an end-of-text token, so
        # codes that roll over into the next text have no effect there.
        for step in range(1, model.order - 1):
            backoff, discounted_prob = CODE_TO_PROBABILITY[
                np.roll(codes[2 * step - 1 : 2 * step + 1], step, axis=1)
            ]
            ngram_prob = discounted_prob + backoff * ngram_prob
        token_metrics = (
            (counts > 0)[ngrams.tokens],
            np.log10(unigram_prob),
            np.log10(np.minimum(ngram_prob, 1)),
        )
        totals = [
            np.add.reduceat(values, ngrams.bounds[:-1]) for values in token_metrics
        ]
        return (
            *(chunk[name].flatten() for name in ("doc_ids", "training", "lengths")),
            *totals,
        )

    wave_results = (
        _query_shards(
            _partition_chunks(chunks, partial(build_requests, wave)),
            open_trie,
            model.gram_widths,
        )
        for wave in range(TASK_WAVES)
    )
    return _join_lookup_results(
        chunks, union_all(map(store, wave_results)), score_chunk, _SCORES_SCHEMA, stored
    )


def train_and_score(
    docs: DataFrame,
    is_training: Column,
    folder: str,
    order: int = 3,
    shard_records: int = 600_000,
) -> tuple[LanguageModel, DataFrame]:
    """Train a model on the rows where ``is_training`` is true, write it to a new folder, and score every row.

    The scores match ``score_documents``, plus a ``training`` column; the texts are read only once for both steps.
    Training rows are not deduplicated. A model trained on no rows assigns probability 1 to every token. Each task
    builds a shard from about ``shard_records`` records, using roughly 200 bytes of memory per record; for a very
    large corpus, raise it as far as memory allows.
    """
    if order < 2:
        raise ValueError("order must be at least 2")
    spark = docs.sparkSession
    uri = create_folder(
        spark,
        folder,
        "An n-gram model in Arrow files. It is complete once model.json exists.\n",
    )
    with workspace(spark, "language-model") as store:
        with workspace(spark, "words") as temp_store:
            chunks = _build_chunks(docs, is_training, temp_store)
            model = _train_vocabulary(chunks, uri, order, shard_records)
            chunks = _encode_chunks(chunks, model, store)
        _train_tries(chunks, model)
        FileSystem(spark).create(
            f"{folder}/model.json", json.dumps(asdict(model)).encode()
        )
        return model, _scores(chunks, model, store)


def score_documents(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return (doc_id, n_tokens, n_known, base_score, score) for every row; other input columns are ignored.

    Texts are split on ASCII whitespace, A-Z is lowercased, and words are identified by 64-bit hashes. An end-of-text
    token is appended, and is the only token of a null or empty text. ``score`` is the log10 probability of the whole
    text, ``base_score`` is its unigram equivalent, and ``n_known`` counts the tokens seen in training. Identical
    texts get the same scores regardless of id, and empty input produces empty output.
    """
    with workspace(docs.sparkSession, "language-model") as store:
        chunks = _encode_chunks(_build_chunks(docs, lit(False), store), model, store)
        return _scores(chunks, model, store).drop("training")
