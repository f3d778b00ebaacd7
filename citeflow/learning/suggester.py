"""Suggest labels, such as subject headings or journals, from the title and abstract.

The model is a sparse (word, label, weight) table. A word's weight for a label is the squared increase in that label's
probability, so one highly predictive word outweighs many weak ones. Unlike a dense word-by-label matrix, the table
stays small with tens of thousands of labels, and it remains distributed during both training and prediction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    explode_outer,
    lit,
    row_number,
    sqrt,
    transform,
    xxhash64,
)

from citeflow.functions.text import or_null
from citeflow.learning.examples import (
    PRIOR_WORD,
    WEIGHT_SCALE,
    Examples,
    report_metrics,
)
from citeflow.operators.corpus import Corpus, heading_sets
from citeflow.operators.skew import skew_join
from citeflow.operators.versions import first_row_per_version
from citeflow.schemas import VERSION_KEY
from citeflow.storage.outputs import replace_table
from citeflow.storage.scratch import materialize, materialize_with_metrics

N_SUGGESTIONS = 5

# A (word, label) pair is kept if its count exceeds the expected count by more than SIGNIFICANCE standard deviations
# and the word increases the label's probability by at least MIN_GAIN.
SIGNIFICANCE = 2
MIN_GAIN = 0.02

# Pseudo-count of zero-gain observations added to each word to shrink the weights of rare words.
SMOOTHING = 5


def _top_k(df: DataFrame, partition_col: str, score_col: str, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(partition_col).orderBy(desc(score_col), "label")
    )
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def _weight(gain: Column) -> Column:
    return F.round(gain * gain * WEIGHT_SCALE).cast("bigint").alias("weight")


def train_suggester(training_df: DataFrame) -> DataFrame:
    """Return (word, label, weight). ``PRIOR_WORD`` maps to the most frequent labels, so every text gets suggestions."""
    word_freq = (
        training_df.select(explode("words").alias("word"))
        .groupBy("word")
        .agg(count("*").alias("n_word"))
    )
    word_freq, totals = materialize_with_metrics(word_freq, n=F.max("n_word"))
    n_texts = totals["n"] or 1
    label_freq = (
        training_df.select(explode("labels").alias("label"))
        .groupBy("label")
        .agg(count("*").alias("n_label"))
    )
    # Word-label pairs are by far the largest intermediate result, and aggregate much faster on hashes than on strings.
    pair_freq = (
        training_df.select(
            "words", transform("labels", lambda label: xxhash64(label)).alias("labels")
        )
        .select(explode("words").alias("word"), "labels")
        .select(xxhash64("word").alias("word_hash"), "labels")
        .select("word_hash", explode_outer("labels").alias("label_hash"))
        .groupBy("word_hash", "label_hash")
        .count()
        .filter(col("count") > 1)
    )
    for name, counts in {"word": word_freq, "label": label_freq}.items():
        pair_freq = skew_join(
            pair_freq, counts.withColumn(f"{name}_hash", xxhash64(name)), f"{name}_hash"
        )

    expected = col("n_word") * (col("n_label") / n_texts)
    excess = col("count") - expected
    gain = excess / (col("n_word") + SMOOTHING)
    significant_pairs = pair_freq.filter(
        (excess > SIGNIFICANCE * sqrt(expected)) & (gain >= MIN_GAIN)
    )
    prior = _top_k(
        label_freq.withColumn("word", lit(PRIOR_WORD)), "word", "n_label", N_SUGGESTIONS
    )
    weights = significant_pairs.select("word", "label", _weight(gain))
    return weights.union(
        prior.select("word", "label", _weight(col("n_label") / n_texts))
    )


def suggest(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Return the top labels for (pmid, words) rows as (pmid, suggestion_no, label), with ties ranked by label."""
    weights = skew_join(
        texts.select("pmid", explode("words").alias("word")), model, "word"
    )
    label_scores = weights.groupBy("pmid", "label").agg(F.sum("weight").alias("weight"))
    top_labels = _top_k(label_scores, "pmid", "weight", N_SUGGESTIONS)
    return top_labels.select("pmid", col("rank").alias("suggestion_no"), "label")


def count_held_out_hits(
    suggestions: DataFrame, targets: DataFrame, model: DataFrame
) -> dict:
    """Count the held-out labels, those the model suggested, and those a most-frequent-labels baseline would suggest."""
    baseline = model.filter(col("word") == PRIOR_WORD).select("label", "word")
    ground_truth = targets.select("pmid", explode("labels").alias("label"))
    joined = ground_truth.join(suggestions, ["pmid", "label"], "left").join(
        baseline, "label", "left"
    )
    counts = joined.agg(
        count("*").alias("labels"),
        count("suggestion_no").alias("hits"),
        count("word").alias("baseline_hits"),
    )
    return counts.first().asDict()


def _train_and_suggest(examples: Examples, model_dir: str) -> DataFrame:
    model = replace_table(train_suggester(examples.training), model_dir)
    suggestions = materialize(suggest(examples.targets, model))
    report_metrics(
        model.sparkSession,
        model_dir,
        count_held_out_hits(suggestions, examples.targets, model),
    )
    return suggestions


def suggest_headings(corpus: Corpus, model_dir: str) -> DataFrame:
    """Train and save the model, then suggest headings for held-out and unindexed citations."""
    labels = heading_sets(corpus.staged("mesh")).withColumnRenamed("headings", "labels")
    return _train_and_suggest(Examples.of(corpus, labels), model_dir).withColumnRenamed(
        "label", "mesh"
    )


def suggest_journals(corpus: Corpus, model_dir: str) -> DataFrame:
    """Train and save the model, then suggest journals for citations that are held out or have no journal."""
    journals = first_row_per_version(
        corpus.staged("info"), journal=or_null("journal")
    ).dropna()
    labels = journals.select(*VERSION_KEY, array("journal").alias("labels"))
    return _train_and_suggest(Examples.of(corpus, labels), model_dir).withColumnRenamed(
        "label", "journal"
    )
