"""Mine collocations: phrases whose words co-occur far more often than expected by chance.

Texts are split into chunks. Each chunk's distinct words are shuffled to shards, which count them and return ids for
the frequent ones, so the vocabulary is never broadcast. For each phrase length, every chunk then counts its n-grams
in counting quotient filters (``quotient_filter``). The filters are merged across chunks in multiple passes, each of
which narrows a filter's key range by the same factor as it increases the number of chunks covered. A task therefore
holds about one chunk's worth of counters regardless of corpus size, and even the most frequent phrase needs only one
counter per chunk.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    call_function,
    coalesce,
    col,
    collect_list,
    desc,
    explode,
    expr,
    inline,
    isnull,
    left,
    length,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    substring_index,
    xxhash64,
)

from citeflow.llm.arrays import (
    binary_array,
    binary_data,
    list_array,
    lengths_to_offsets,
    segment_ids,
    run_starts,
    slice_by_bytes,
    struct_array,
)
from citeflow.llm.frames import (
    Store,
    arrow_schema,
    map_batches,
    broadcast_per_worker,
    stored,
    to_batch,
    workspace,
)
from citeflow.llm.quotient_filter import (
    KeyShape,
    QuotientFilter,
    sum_counts_by_key,
    merge_filter_entries,
    build_filters_by_prefix,
)
from citeflow.llm.texts import (
    TextBuffer,
    between,
    hash_spans,
    to_text_buffer,
    spans_from_mask,
)
from citeflow.operators.skew import skew_join
from citeflow.session import full_parallelism, union_all

# Phrases never span these delimiters. Between delimiters, words are separated by spaces and tabs.
PHRASE_DELIMITERS = b".,;:!?\n\x0b\x0c\r"

CHUNK_BYTES = 16 << 20

# Each pass merges the filters of at most 2**MERGE_BITS chunks or chunk groups.
MERGE_BITS = 8

# A phrase is never more frequent than its subphrases, so a bitmap of frequent n-grams prunes most (n+1)-grams.
# It uses about 64 bits per phrase, capped at 16 MB; a denser bitmap only means more candidates to count.
_PREFILTER_BITS = range(10, 28)

# Fan-in of the top-k reduction: the number of partial rankings merged per round.
_RANKED_LISTS = 64

_IN_WORD, _BLANK, _PIECE_END = range(3)
_BYTE_KINDS = np.array(
    [
        _PIECE_END if byte in PHRASE_DELIMITERS else byte in b" \t"
        for byte in range(256)
    ],
    np.uint8,
)

_CHUNKS_SCHEMA = (
    "totals array<struct<lang: string, n: bigint>>,"
    " dictionary array<struct<shard: int, keys: binary, sizes_and_counts: binary>>, codes binary"
)
_WORD_IDS_SCHEMA = (
    "chunk bigint, shard int, ids binary, key binary, f bigint, id bigint"
)
_FILTERS_SCHEMA = "group bigint, prefix bigint, filter binary"
_COUNTS_SCHEMA = "ids array<bigint>, f bigint, top_bits bigint"


def _encode_chunk(langs: pa.Array, texts: pa.Array, n_shards: int) -> Sequence:
    """Dictionary-encode a chunk of texts into one row of per-language word totals, dictionary and codes.

    The dictionary holds the distinct words, each prefixed with its language and a newline, packed by shard. Codes are
    1-based dictionary indices, and code 0 marks a phrase boundary.
    """
    data, offsets = to_text_buffer(texts)
    data |= between(data, "A", "Z").view(np.uint8) << 5
    byte_kinds = _BYTE_KINDS[data]
    in_word = byte_kinds == _IN_WORD
    starts, ends, bounds = spans_from_mask(TextBuffer(data, offsets), in_word)
    words = binary_array(
        data[in_word], lengths_to_offsets(ends - starts)
    ).dictionary_encode()
    langs = langs.dictionary_encode()
    n_langs = len(langs.dictionary)
    word_langs = langs.indices.to_numpy()[segment_ids(bounds)]
    pairs = pa.array(
        words.indices.to_numpy().astype(np.int64) * n_langs + word_langs
    ).dictionary_encode()
    (word_idx, lang_idx), codes = (
        np.divmod(pairs.dictionary.to_numpy(), n_langs),
        pairs.indices.to_numpy(),
    )

    keys = pc.binary_join_element_wise(
        langs.dictionary.take(lang_idx).cast("binary"),
        words.dictionary.take(word_idx),
        b"\n",
    )
    key_bytes, key_offsets = to_text_buffer(keys)
    shards = (
        hash_spans(key_bytes, key_offsets[:-1], key_offsets[1:]) % n_shards
    ).astype(np.int32)
    order = np.argsort(shards)
    key_bytes, key_offsets = binary_data(keys.take(order))
    shard_offsets = np.append(run_starts(shards[order]), len(order))
    sizes_and_counts = np.column_stack(
        [np.diff(key_offsets), np.bincount(codes)[order]]
    ).astype("<i4")
    dictionary = struct_array(
        shard=shards[order[shard_offsets[:-1]]],
        keys=binary_array(key_bytes, key_offsets[shard_offsets]),
        sizes_and_counts=binary_array(sizes_and_counts, shard_offsets),
    )
    totals = struct_array(
        lang=langs.dictionary, n=np.bincount(word_langs, minlength=n_langs)
    )
    codes = (np.argsort(order) + 1).astype("<i4")[codes]
    codes = np.insert(
        codes, np.searchsorted(starts, np.flatnonzero(byte_kinds == _PIECE_END)), 0
    )
    return (
        list_array(totals, [0, n_langs]),
        list_array(dictionary, [0, len(dictionary)]),
        [codes.tobytes()],
    )


def _build_chunks(docs: DataFrame, n_shards: int) -> DataFrame:
    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for batch in batches:
            yield from (
                _encode_chunk(*batch[part].columns, n_shards)
                for part in slice_by_bytes(batch["text"], CHUNK_BYTES)
            )

    texts = docs.select(coalesce("lang", lit("und")).alias("lang"), "text")
    return map_batches(texts, encode_batches, _CHUNKS_SCHEMA).withColumn(
        "chunk", monotonically_increasing_id()
    )


def _assign_word_ids(parts: pa.Table, min_count: int, n_shards: int) -> pa.Table:
    """Sum the word counts of one shard across all chunks and assign ids to the frequent words.

    Returns one row per input row with that chunk's id mapping, plus one row per frequent word.
    """
    shard, (packed, offsets) = parts["shard"][0].as_py(), binary_data(
        parts["sizes_and_counts"].combine_chunks()
    )
    sizes, counts = packed.view("<i4").reshape(-1, 2).T
    keys = binary_array(
        binary_data(parts["keys"].combine_chunks())[0], lengths_to_offsets(sizes)
    ).dictionary_encode()
    totals = np.zeros(len(keys.dictionary), np.int64)
    np.add.at(totals, keys.indices.to_numpy(), counts.astype(np.int64))
    frequent = np.flatnonzero(totals >= min_count)
    ids = np.zeros(len(totals), "<i8")
    ids[frequent] = np.arange(len(frequent)) * n_shards + shard + 1
    id_mappings = parts.select(["chunk", "shard"]).append_column(
        "ids", binary_array(ids[keys.indices], offsets // 8)
    )
    words = pa.table(
        {
            "key": keys.dictionary.take(frequent),
            "f": totals[frequent],
            "id": ids[frequent],
        }
    )
    return pa.concat_tables([id_mappings, words], promote_options="default")


def _id_type(n_ids: int) -> str:
    return "<i4" if n_ids <= 1 << 31 else "<i8"


def _encode(
    docs: DataFrame, min_count: int, keep: Store
) -> tuple[DataFrame, DataFrame, int]:
    """Build the vocabulary of frequent words and encode each chunk as word ids.

    Returns the vocabulary as (lang, word, f, id, n), the chunks as ``ids`` with 0 for infrequent words and phrase
    boundaries, and the exclusive upper bound of the ids.
    """
    n_shards = full_parallelism(docs.sparkSession)
    with workspace(docs.sparkSession, "words") as store:
        chunks = store(_build_chunks(docs, n_shards))
        shards = (
            chunks.select("chunk", inline("dictionary"))
            .repartition(n_shards, "shard")
            .groupBy("shard")
        )
        word_ids = store(
            shards.applyInArrow(
                lambda parts: _assign_word_ids(parts, min_count, n_shards),
                _WORD_IDS_SCHEMA,
            )
        )

        key = col("key").cast("string")
        word = substring_index(key, "\n", -1)
        lang = left(key, length(key) - length(word) - 1)
        words = word_ids.dropna(subset="id").select(
            lang.alias("lang"), word.alias("word"), "f", "id"
        )
        totals = (
            chunks.select(inline("totals")).groupBy("lang").agg(F.sum("n").alias("n"))
        )
        vocabulary = keep(skew_join(words, totals, "lang"))
        n_ids = (vocabulary.agg(F.max("id")).first()[0] or 0) + 1

        def map_codes_to_ids(chunk: pa.Table, id_mappings: pa.Table) -> pa.Table:
            ids = np.frombuffer(
                b"".join(id_mappings.sort_by("shard")["ids"].to_pylist()), "<i8"
            )
            ids = np.append(0, ids).astype(_id_type(n_ids))[
                np.frombuffer(chunk["codes"][0].as_buffer(), "<i4")
            ]
            return pa.table({"chunk": chunk["chunk"], "ids": [ids.tobytes()]})

        id_mappings = (
            word_ids.dropna(subset="chunk")
            .select("chunk", "shard", "ids")
            .groupBy("chunk")
        )
        cogrouped = (
            chunks.select("chunk", "codes").groupBy("chunk").cogroup(id_mappings)
        )
        return (
            vocabulary,
            keep(cogrouped.applyInArrow(map_codes_to_ids, "chunk bigint, ids binary")),
            n_ids,
        )


def _top_bits(shape: KeyShape, keys: np.ndarray) -> np.ndarray:
    return (keys[0] >> (shape.limb_bits[0] - _PREFILTER_BITS[-1])).view(np.int64)


def _build_prefilter(
    frequent_ngrams: DataFrame, shape: KeyShape
) -> Callable[[list[np.ndarray]], np.ndarray]:
    """Build a bitmap membership test for frequent n-grams, with no false negatives and few false positives."""
    n_bits = int(
        np.clip(
            frequent_ngrams.count().bit_length() + 6,
            _PREFILTER_BITS[0],
            _PREFILTER_BITS[-1],
        )
    )
    bits = frequent_ngrams.select(
        shiftright("top_bits", _PREFILTER_BITS[-1] - n_bits).alias("bit")
    )
    bitmap_words = (
        bits.groupBy(expr("bit DIV 64"))
        .agg(expr("bit_or(shiftleft(1L, int(bit % 64)))"))
        .toArrow()
    )
    bitmap = np.zeros(1 << (n_bits - 6), "<i8")
    bitmap[bitmap_words[0].to_numpy()] = bitmap_words[1].to_numpy()
    get_bitmap = broadcast_per_worker(
        frequent_ngrams.sparkSession, lambda: bitmap.view(np.uint8)
    )

    def might_contain(ids: list[np.ndarray]) -> np.ndarray:
        bit = _top_bits(shape, shape.permute(ids)) >> (_PREFILTER_BITS[-1] - n_bits)
        return get_bitmap()[bit >> 3] >> (bit & 7) & 1 == 1

    return might_contain


def _filters_to_rows(group: int, filters: Iterable[QuotientFilter]) -> Sequence:
    serialized = {qf.prefix: qf.to_bytes() for qf in filters}
    return [group] * len(serialized), list(serialized), list(serialized.values())


def _merge_filters(
    filters: DataFrame, shape: KeyShape, finalize: Callable[..., Sequence], schema: str
) -> DataFrame:
    """Merge filters by (group, prefix) and apply ``finalize`` to the group id and the merged entries."""
    output_schema = arrow_schema(schema)

    def merge(rows: pa.Table) -> pa.Table:
        entries = merge_filter_entries(
            QuotientFilter.from_bytes(shape, data)
            for data in rows["filter"].to_pylist()
        )
        return pa.table(
            to_batch(finalize(rows["group"][0].as_py(), *entries), output_schema)
        )

    return filters.groupBy("group", "prefix").applyInArrow(
        lambda rows: merge(rows), schema
    )


def _frequent_ngrams(
    chunks: DataFrame, shape: KeyShape, min_count: int, prefilter: Callable | None
) -> DataFrame:
    """Return (ids, f, top_bits) for the n-grams of one length that occur at least ``min_count`` times."""
    n_words = shape.n_words
    total_bits = max(chunks.count() - 1, 1).bit_length()
    n_passes = -(-total_bits // MERGE_BITS)
    first_pass_bits, *later_pass_bits = (
        total_bits * pass_number // n_passes for pass_number in range(1, n_passes + 1)
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Sequence]:
        for ids, group in (
            row for batch in batches for row in zip(*batch.columns, strict=True)
        ):
            ids = np.frombuffer(ids.as_buffer(), _id_type(shape.n_ids))
            # Find the start positions of the (n-1)-grams. Every chunk ends in a 0, so indexing stays in bounds.
            starts = np.flatnonzero(ids)
            for offset in range(1, n_words - 1):
                starts = starts[ids[starts + offset] != 0]
            if prefilter:
                starts = starts[
                    prefilter([ids[starts + offset] for offset in range(n_words - 1)])
                ]
            starts = starts[:-1][np.diff(starts) == 1]
            keys = shape.permute(ids[starts + offset] for offset in range(n_words))
            entries = sum_counts_by_key(keys, np.ones(len(starts), np.int64))
            yield _filters_to_rows(
                group.as_py(), build_filters_by_prefix(shape, *entries, first_pass_bits)
            )

    def make_prefix_splitter(prefix_bits: int) -> Callable[..., Sequence]:
        n_groups = 1 << (total_bits - prefix_bits)
        return lambda group, *entries: _filters_to_rows(
            group % n_groups, build_filters_by_prefix(shape, *entries, prefix_bits)
        )

    def emit_frequent(_group: int, keys: np.ndarray, counts: np.ndarray) -> Sequence:
        keys = keys[:, counts >= min_count]
        counts = counts[counts >= min_count]
        ids = list_array(
            shape.restore(keys).T.ravel(), np.arange(len(counts) + 1) * n_words
        )
        return ids, counts, _top_bits(shape, keys)

    group = pmod(xxhash64("chunk"), lit(1 << (total_bits - first_pass_bits)))
    filters = map_batches(
        chunks.select("ids", group.alias("group")), count_ngrams, _FILTERS_SCHEMA
    )
    for prefix_bits in later_pass_bits:
        filters = _merge_filters(
            filters, shape, make_prefix_splitter(prefix_bits), _FILTERS_SCHEMA
        )
    return _merge_filters(filters, shape, emit_frequent, _COUNTS_SCHEMA)


def frequent_phrases(
    docs: DataFrame, max_words: int = 5, min_count: int = 100
) -> DataFrame:
    """Return (lang, words, f, n) for phrases of 1 to ``max_words`` words seen at least ``min_count`` times in a language.

    ``f`` is the exact phrase count, including overlapping occurrences, and ``n`` is the language's total word count.
    ASCII letters are lowercased, and a null language is treated as ``und``.
    """
    with workspace(docs.sparkSession, "phrases") as store:
        vocabulary, chunks, n_ids = _encode(docs, min_count, store)
        ngram_counts = [vocabulary.select(array("id").alias("ids"), "f")]
        for n_words in range(2, max_words + 1):
            prefilter = (
                _build_prefilter(ngram_counts[-1], KeyShape(n_words - 1, n_ids))
                if n_words > 2
                else None
            )
            ngram_counts.append(
                store(
                    _frequent_ngrams(
                        chunks, KeyShape(n_words, n_ids), min_count, prefilter
                    )
                )
            )
        exploded = union_all(ngram_counts).select(
            "ids", "f", posexplode("ids").alias("place", "id")
        )
        ordered_words = sort_array(
            collect_list(struct("place", col("word").cast("string").alias("word")))
        )
        grouped = skew_join(exploded, vocabulary.drop("f"), "id").groupBy(
            "ids", "lang", "f", "n"
        )
        return stored(
            grouped.agg(ordered_words["word"].alias("words")).select(
                "lang", "words", "f", "n"
            )
        )


def _as_decimal(name: str) -> Column:
    return col(name).cast("decimal(19, 0)")


def _top_k_per_language(candidates: DataFrame, top: int) -> DataFrame:
    """Return the ``top`` candidates per language, using a tree reduction so that no task sorts a whole language."""
    n_buckets = full_parallelism(candidates.sparkSession)
    while True:
        bucket_window = Window.partitionBy(
            "lang", pmod(xxhash64("phrase"), lit(n_buckets))
        )
        rank = row_number().over(
            bucket_window.orderBy(desc("score"), desc("a"), "phrase")
        )
        candidates = candidates.withColumn("rank", rank.cast("bigint")).filter(
            col("rank") <= top
        )
        if n_buckets == 1:
            return candidates
        n_buckets = -(-n_buckets // _RANKED_LISTS)


def rank_collocations(
    phrases: DataFrame, top: int = 2_000, covered_percent: int = 100
) -> DataFrame:
    """Return (lang, rank, phrase, a, l, r, n, score) for the ``top`` highest-scoring ``frequent_phrases`` per language.

    A phrase with count ``a`` is scored by its lowest-scoring split into two parts with counts ``l`` and ``r``; ties go
    to the first split. The score is floor(1000 * a * n / (l * r)), computed from exact 38-digit products. A phrase is
    dropped if a longer phrase containing it occurs at least ``covered_percent`` percent as often. Ties in score are
    broken by ``a`` descending, then by the byte order of the phrase.
    """
    n_words, split_pos = size("words"), col("cut")
    splits = (
        phrases.filter(n_words > 1)
        .withColumn("cut", explode(sequence(lit(1), n_words - 1)))
        .select(
            "lang",
            "n",
            "cut",
            "f",
            "words",
            F.slice("words", 1, split_pos),
            F.slice("words", split_pos + 1, n_words),
        )
        .toDF("lang", "n", "cut", "a", "phrase", "first", "rest")
        .withColumns(
            {name: array_join(name, " ") for name in ("phrase", "first", "rest")}
        )
    )
    # Prefixes and suffixes are sufficient: any longer phrase includes a one-word extension that is at least as frequent.
    subphrases = splits.select(
        "lang", explode(array("first", "rest")).alias("phrase"), "a"
    )
    superphrase_counts = subphrases.groupBy("lang", "phrase").agg(
        F.max("a").alias("longer")
    )
    for part_col, count_col in (("first", "l"), ("rest", "r")):
        counts = phrases.select("lang", array_join("words", " "), "f").toDF(
            "lang", part_col, count_col
        )
        splits = skew_join(splits, counts, ["lang", part_col])
    score = call_function(
        "div",
        1000 * _as_decimal("a") * _as_decimal("n"),
        _as_decimal("l") * _as_decimal("r"),
    )
    candidates = (
        splits.groupBy("lang", "phrase")
        .agg(
            F.min(struct(score.alias("score"), "cut", "a", "l", "r", "n")).alias(
                "weakest"
            )
        )
        .select("lang", "phrase", "weakest.*")
        .join(superphrase_counts, ["lang", "phrase"], "left")
        .filter(
            isnull("longer")
            | (100 * _as_decimal("longer") < covered_percent * _as_decimal("a"))
        )
    )
    return _top_k_per_language(candidates, top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score"
    )


def mine_collocations(
    docs: DataFrame,
    max_words: int = 5,
    min_count: int = 100,
    top: int = 2_000,
    covered_percent: int = 100,
) -> DataFrame:
    """Run ``frequent_phrases`` and ``rank_collocations`` on the full texts of ``docs``.

    Only the ``text`` and ``lang`` columns are used. Null or empty texts contribute no words, duplicate rows are each
    counted, and a text is never split across chunks. The result is empty if the input is empty or has no frequent
    phrases.
    """
    return rank_collocations(
        frequent_phrases(docs, max_words, min_count), top, covered_percent
    )
