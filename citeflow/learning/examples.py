"""Tokenize and label citations, and split them into training and prediction sets."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array_append, array_distinct, col

from citeflow.functions.text import words
from citeflow.operators.corpus import Corpus
from citeflow.schemas import VERSION_KEY
from citeflow.storage.commits import CommitLog
from citeflow.storage.scratch import materialize

log = logging.getLogger(__name__)

# Citations whose pmid is a multiple of this are held out from training. Their labels are used only for evaluation.
HOLD_OUT_EVERY = 5

# Model weights are stored as fixed-point integers with this scale factor. Integer sums do not depend on row order,
# so identical texts get identical scores.
WEIGHT_SCALE = 1_000_000

# Bias token added to every text. Its counts equal the label counts, and its weights encode the prior.
PRIOR_WORD = ""


@dataclass(frozen=True)
class Examples:
    """Two (pmid, words, labels) DataFrames. ``targets`` holds the held-out and unlabelled (null labels) citations."""

    training: DataFrame
    targets: DataFrame

    @classmethod
    def of(cls, corpus: Corpus, labels: DataFrame) -> Examples:
        """Build the split from a corpus. ``labels`` has (pmid, section_no, labels) for each labelled version."""
        labelled_corpus = Corpus(
            corpus.staged, corpus.versions.join(labels, VERSION_KEY, "left")
        )
        examples_df = materialize(
            tokenize_texts(labelled_corpus.texts()).select("pmid", "words", "labels")
        )
        is_training = col("labels").isNotNull() & (col("pmid") % HOLD_OUT_EVERY != 0)
        return cls(examples_df.filter(is_training), examples_df.filter(~is_training))


def tokenize_texts(texts: DataFrame) -> DataFrame:
    """Replace ``text`` with ``words``, an array of its distinct words plus ``PRIOR_WORD``."""
    return texts.withColumn(
        "words", array_append(array_distinct(words("text")), PRIOR_WORD)
    ).drop("text")


def report_metrics(spark: SparkSession, model_dir: str, metrics: dict) -> None:
    """Log a model's held-out evaluation metrics and save them alongside the model."""
    log.info("held-out quality of %s: %s", model_dir, metrics)
    CommitLog(spark, f"{model_dir}/quality").append(metrics)


def read_metrics(spark: SparkSession, model_dir: str) -> dict | None:
    """Return the latest metrics reported for a model, or None if there are none."""
    return CommitLog(spark, f"{model_dir}/quality").latest()
