"""Queries that train and apply models. Each takes a Spark session and a directory of Parquet tables.

If ``model_dir`` is omitted, the model is saved to scratch storage that lasts until the application ends.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from citeflow.learning import classifier, suggester, topics
from citeflow.sources.tables import Tables
from citeflow.storage.scratch import new_scratch_path


def classify_trial_reports(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Predict the probability that each held-out or unlabelled citation is a trial report."""
    corpus = Tables(spark, data_dir).corpus()
    return classifier.classify_trial_reports(
        corpus, model_dir or new_scratch_path(spark, "model")
    )


def suggest_headings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Suggest five subject headings for each held-out or unindexed citation."""
    return suggester.suggest_headings(
        Tables(spark, data_dir).corpus(), model_dir or new_scratch_path(spark, "model")
    )


def suggest_journals(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Suggest five journals for each citation that is held out or has no journal."""
    return suggester.suggest_journals(
        Tables(spark, data_dir).corpus(), model_dir or new_scratch_path(spark, "model")
    )


def cluster_abstract_topics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Assign each citation with an abstract to one of twenty learned topics."""
    return topics.cluster_abstract_topics(
        Tables(spark, data_dir).corpus(), model_dir or new_scratch_path(spark, "model")
    )
