"""From raw documents to token ids: drop toxic texts, near duplicates, repeated passages and benchmark leaks.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` contains the ``documents``, ``labels`` and ``benchmark``
tables. All stages except the last return exactly the columns of ``documents``. Null or empty texts pass through every
stage and produce no tokens. Identical rows are deduplicated only if they contain at least one word.
Nulls in other columns do not affect filtering, and empty input produces empty output. Texts are never truncated.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from citeflow.functions.text import strip
from citeflow.llm.bpe import encode_documents
from citeflow.llm.decontamination import find_contamination
from citeflow.llm.frames import stored
from citeflow.llm.jaccard import drop_near_duplicates
from citeflow.llm.repeats import remove_repeats
from citeflow.llm.tables import read_table
from citeflow.llm.toxicity import fit_toxicity_model, score_toxicity
from citeflow.llm.word_cache import resolve_tokenizer_path
from citeflow.session import create_session
from citeflow.storage.scratch import scratch_generations

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.7, based on their nearest labelled neighbours."""
    model = fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return score_toxicity(docs, model).filter("predicted = 0").select(COLUMNS)


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return drop_near_duplicates(docs, width=5, percent=80).select(COLUMNS)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove every 200-byte substring that occurs more than once, and drop documents that become blank as a result."""
    is_modified = col("n_removed") > 0
    column_updates = {"text": col("kept_text"), "n_chars": length("kept_text")}
    return (
        remove_repeats(docs, length=200)
        .filter(~is_modified | (strip("kept_text") != ""))
        .withColumns(
            {
                name: when(is_modified, value).otherwise(col(name))
                for name, value in column_updates.items()
            }
        )
        .select(COLUMNS)
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with substituted numbers, names and units."""
    return (
        find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
        .filter("NOT contaminated")
        .select(COLUMNS)
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add each document's ``n_tokens``, BPE ``token_ids`` and decoded text length."""
    encoded_df = encode_documents(
        docs, resolve_tokenizer_path("word_bpe_49k.json"), with_decoded=True
    )
    return encoded_df.select(
        *COLUMNS, "n_tokens", "token_ids", length("decoded").alias("n_decoded_chars")
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("jaccard_join", keep_one_per_group),
    ("suffix_array_dedup", cut_repeated_passages),
    ("decontamination", drop_contaminated),
    ("bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet.

    The final output is written to the new directory ``output_dir`` if given, otherwise to scratch space that is kept
    until the application ends.
    """
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_generations(spark, "pipeline") as scratch_dirs:
        for stage in filter_stages:
            stage_dir = next(scratch_dirs)
            docs = stored(stage(spark, docs, sf_dir), f"{stage_dir}/documents")
        return stored(final_stage(spark, docs, sf_dir), output_dir)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "--tables", required=True, help="the folder of documents, labels and benchmark"
    )
    parser.add_argument(
        "--output",
        required=True,
        help="the new Parquet folder for the tokenized documents",
    )
    arguments = parser.parse_args()
    run(create_session(), arguments.tables, arguments.output)
