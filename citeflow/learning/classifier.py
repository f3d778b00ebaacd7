"""Binary classifier that detects a publication type, such as trial reports, from the title and abstract.

The model is naive Bayes over binary word features. It trains in a single pass and is stored as a plain (word, weight)
table that is easy to inspect or apply with a join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_set,
    count_if,
    exp,
    explode,
    lit,
    log,
    try_divide,
    when,
)

from citeflow.functions.text import is_non_empty
from citeflow.learning.examples import (
    PRIOR_WORD,
    WEIGHT_SCALE,
    Examples,
    report_metrics,
)
from citeflow.operators.corpus import Corpus
from citeflow.operators.skew import skew_join
from citeflow.schemas import VERSION_KEY
from citeflow.storage.outputs import replace_table
from citeflow.storage.scratch import materialize, materialize_with_metrics

# Publication type ID for trial reports.
TRIAL_REPORT = "T900002"

# Pseudo-count added to each word, split between the classes at the overall rate, to shrink the weights of rare words.
SMOOTHING = 200

# Log-odds are rounded to this many decimals when computing AUC; equal rounded values count as ties.
_AUC_DECIMALS = 2


def train_classifier(training_df: DataFrame, label: str) -> DataFrame:
    """Return each word's log-odds contribution to ``label`` as (word, weight). Empty if either class is missing."""
    counts = (
        training_df.select(
            explode("words").alias("word"),
            array_contains("labels", label).alias("is_positive"),
        )
        .groupBy("word")
        .agg(
            count_if("is_positive").alias("positive"),
            count_if(~col("is_positive")).alias("negative"),
        )
    )
    counts, totals = materialize_with_metrics(
        counts, positive=F.sum("positive"), negative=F.sum("negative")
    )
    if not (totals["positive"] and totals["negative"]):
        return counts.select("word", lit(0).cast("bigint").alias("weight")).filter(
            lit(False)
        )
    positive = col("positive")
    negative = col("negative")
    smoothing_rate = SMOOTHING / (totals["positive"] + totals["negative"])
    ratio = (positive / totals["positive"] + smoothing_rate) / (
        negative / totals["negative"] + smoothing_rate
    )
    word_log_odds = log(
        when(col("word") == PRIOR_WORD, positive / negative).otherwise(ratio)
    )
    return counts.select(
        "word", F.round(word_log_odds * WEIGHT_SCALE).cast("bigint").alias("weight")
    )


def log_odds(texts: DataFrame, model: DataFrame) -> DataFrame:
    """Score each text, replacing ``words`` with ``log_odds``. The remaining columns must uniquely identify a text."""
    key_cols = texts.drop("words").columns
    weighted = skew_join(
        texts.select(*key_cols, explode("words").alias("word")), model, "word", "left"
    )
    return weighted.groupBy(key_cols).agg(
        (coalesce(F.sum("weight"), lit(0)) / WEIGHT_SCALE).alias("log_odds")
    )


def area_under_curve(scored_df: DataFrame) -> dict:
    """Compute ROC AUC from (is_positive, log_odds), counting ties as half. Scores are binned to keep the data small."""
    bins = scored_df.groupBy(F.round("log_odds", _AUC_DECIMALS).alias("bin")).agg(
        count_if("is_positive").alias("positive"),
        count_if(~col("is_positive")).alias("negative"),
    )
    negatives_below = (
        F.sum("negative").over(Window.orderBy("bin")) - col("negative") / 2
    )
    metrics = bins.withColumn("wins", col("positive") * negatives_below).agg(
        try_divide(
            F.sum("wins"), F.sum("positive").cast("double") * F.sum("negative")
        ).alias("auc"),
        F.sum("positive").alias("positives"),
        F.sum("negative").alias("negatives"),
    )
    return metrics.first().asDict()


def classify_trial_reports(
    corpus: Corpus, model_dir: str, label: str = TRIAL_REPORT
) -> DataFrame:
    """Train and save the model, then return (pmid, is_trial, score) for held-out and unlabelled citations."""
    pub_types = corpus.staged("types").filter(is_non_empty("pub_type"))
    examples = Examples.of(
        corpus,
        pub_types.groupBy(VERSION_KEY).agg(collect_set("pub_type").alias("labels")),
    )
    model = replace_table(train_classifier(examples.training, label), model_dir)
    targets = examples.targets.select(
        "pmid", array_contains("labels", label).alias("is_positive"), "words"
    )
    scored_df = materialize(log_odds(targets, model))
    report_metrics(scored_df.sparkSession, model_dir, area_under_curve(scored_df))
    score = 1 / (1 + exp(-col("log_odds")))
    return scored_df.select(
        "pmid", col("is_positive").alias("is_trial"), score.alias("score")
    )
