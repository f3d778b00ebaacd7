"""Queries that run each operator on a directory's full ``documents`` table, with texts and token ids as digests."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, lit, octet_length, sha2

from citeflow.functions.text import or_empty
from citeflow.llm.bpe import encode_documents
from citeflow.llm.collocations import mine_collocations
from citeflow.llm.decontamination import find_contamination
from citeflow.llm.frames import stored
from citeflow.llm.jaccard import jaccard_join
from citeflow.llm.language_id import identify_languages, train_language_profiles
from citeflow.llm.language_model import train_and_score
from citeflow.llm.line_dedup import LineIndex
from citeflow.llm.quality import (
    METRIC_COLUMNS,
    fit_label_model,
    classify_quality,
    add_quality_metrics,
)
from citeflow.llm.repeats import remove_repeats
from citeflow.llm.sharding import assign_shards
from citeflow.llm.tables import read_table
from citeflow.llm.token_files import write_token_files
from citeflow.llm.toxicity import fit_toxicity_model, score_toxicity
from citeflow.llm.word_cache import resolve_tokenizer_path
from citeflow.operators.skew import ensure_parallelism
from citeflow.storage.scratch import new_scratch_path


def _read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return read_table(spark, sf_dir, "documents")


def _is_held_out(n_folds: int, fold: int) -> Column:
    """Flag rows in the fold excluded from training. Rows with a null ``doc_id`` are never held out."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds)
        .eqNullSafe(fold)
        .alias("held_out")
    )


def jaccard_components(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's 4-word shingle count, connected component and link count at Jaccard threshold 0.85."""
    components_df = jaccard_join(_read_documents(spark, sf_dir), width=4, percent=85)
    return components_df.select("doc_id", "n_shingles", "component_id", "n_links")


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's BPE token count, and digests of its token ids and decoded text."""
    docs = ensure_parallelism(_read_documents(spark, sf_dir))
    return encode_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), with_decoded=True
    ).select(
        "doc_id",
        "n_tokens",
        sha2("token_ids", 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove repeated 200-byte substrings, and return each document's removal counts and a digest of the remainder."""
    return remove_repeats(_read_documents(spark, sf_dir), length=200).select(
        "doc_id",
        octet_length(or_empty("text")).cast("bigint").alias("n_bytes"),
        "n_removed",
        F.size("spans").cast("bigint").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 6/7 of the documents.

    Probability mostly reflects text length, so per-token ``perplexity`` is better for comparing texts.
    """
    model, scores_df = train_and_score(
        ensure_parallelism(_read_documents(spark, sf_dir)),
        ~_is_held_out(7, 2),
        new_scratch_path(spark, "model"),
    )
    held_out = ~col("training")
    train_tokens = lit(model.n_tokens).cast("bigint")
    perplexity = F.pow(10, -col("score") / col("n_tokens")).alias("perplexity")
    return scores_df.withColumns(
        {"held_out": held_out, "train_tokens": train_tokens}
    ).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        perplexity,
    )


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's basic quality metrics and whether it passes the weakly supervised quality filter."""
    metrics_df = stored(
        add_quality_metrics(ensure_parallelism(_read_documents(spark, sf_dir))).select(
            "doc_id", *METRIC_COLUMNS
        )
    )
    return classify_quality(metrics_df, fit_label_model(metrics_df)).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "p_good",
    )


def language_predictions(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's dominant language and span count, using profiles trained on 3/4 of the documents."""
    docs = ensure_parallelism(_read_documents(spark, sf_dir))
    held_out = _is_held_out(4, 2)
    predictions_df = identify_languages(
        docs, train_language_profiles(docs.filter(~held_out))
    )
    return predictions_df.select(
        "doc_id", held_out, "lang_pred", "score", F.size("spans").alias("n_spans")
    )


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign documents to 16 shards of equal row count, clustered by language, source and size."""
    text = or_empty("text")
    size = (octet_length(text).cast("bigint") + 1).alias("size")
    checksum = crc32(text).alias("text_crc32")
    metadata_df = _read_documents(spark, sf_dir).select(
        "doc_id", "lang", "source", size, checksum
    )
    sharded_df = assign_shards(
        metadata_df, ["lang", "source", "size"], 16, ties=["text_crc32", "doc_id"]
    )
    return sharded_df.withColumns(
        {"law": lit("rows"), "grown_shard": lit(None).cast("int")}
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        "law",
        "shard",
        "slot",
        "grown_shard",
        "curve_index",
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's toxicity score and neighbour count, training on the labels of 2/3 of the documents."""
    docs = _read_documents(spark, sf_dir)
    held_out = _is_held_out(3, 1)
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~held_out)
    )
    scores_df = score_toxicity(ensure_parallelism(docs), model, threshold=0.7)
    return scores_df.select(
        "doc_id",
        held_out,
        "score",
        "predicted",
        F.size("evidence").alias("n_neighbours"),
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` items, either verbatim or with different numbers, names and units."""
    flagged_df = find_contamination(
        _read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id",
        "contaminated",
        F.size("item_ids").alias("n_items"),
        "coverage",
        "reparameterised",
    )


def token_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents to token files, and read back each document's offset, token count and checksum."""
    output_dir = new_scratch_path(spark, "tokens")
    tokenizer_path = resolve_tokenizer_path("byte_bpe_50k.json")
    token_files = write_token_files(
        _read_documents(spark, sf_dir), output_dir, tokenizer_path, end_id=2
    )
    return token_files.documents().select(
        "doc_id", "start", "n_tokens", crc32("token_ids").alias("ids_crc32")
    )


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each language's 2,000 most cohesive phrases of 2 to 5 words that occur at least 100 times."""
    return mine_collocations(
        ensure_parallelism(_read_documents(spark, sf_dir)),
        max_words=5,
        min_count=100,
        top=2_000,
    )


def common_lines(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove lines found in at least 10 documents, and return each document's line counts and cleaned-text digest."""
    docs = _read_documents(spark, sf_dir)
    index = LineIndex.create(spark, new_scratch_path(spark, "lines"), min_docs=10)
    index.insert(docs)
    cleaned_df = index.remove_common_lines(docs)
    return cleaned_df.select(
        "doc_id", "n_lines", "n_dropped", sha2("kept_text", 256).alias("kept_sha256")
    )
