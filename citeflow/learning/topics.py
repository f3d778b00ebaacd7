"""Topic clustering with Spark ML, using spherical k-means over TF-IDF vectors of titles and abstracts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, ElementwiseProduct, HashingTF
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, lit, log, row_number

from citeflow.functions.text import is_non_empty
from citeflow.learning.examples import PRIOR_WORD, tokenize_texts
from citeflow.operators.corpus import Corpus
from citeflow.operators.skew import skew_join
from citeflow.storage.commits import CommitLog
from citeflow.storage.files import generate_unique_name
from citeflow.storage.outputs import get_current_path
from citeflow.storage.scratch import materialize, materialize_with_metrics

# Number of feature hashing buckets, which fixes the model size.
N_FEATURES = 1 << 16

# Cosine distance needs non-zero vectors. A small weight on PRIOR_WORD ensures this even for texts with no known words.
_PRIOR_WEIGHT = 1e-3

N_TOPIC_KEYWORDS = 10


def train_topics(texts: DataFrame, n_topics: int, seed: int = 1) -> PipelineModel:
    """Fit a pipeline that predicts ``topic_id`` from the ``words`` column."""
    hashing_tf = HashingTF(
        numFeatures=N_FEATURES, binary=True, inputCol="words", outputCol="present"
    )
    # A feature that occurs in only one text adds no similarity to any other, so it gets zero weight.
    idf = (
        IDF(minDocFreq=2, inputCol="present")
        .fit(hashing_tf.transform(texts))
        .idf.toArray()
        .copy()
    )
    idf[hashing_tf.indexOf(PRIOR_WORD)] = _PRIOR_WEIGHT
    stages = [
        hashing_tf,
        ElementwiseProduct(
            scalingVec=Vectors.dense(idf), inputCol="present", outputCol="features"
        ),
    ]
    # Short texts are nearly orthogonal, so the default initialization would average most into one dominant centroid.
    kmeans = KMeans(
        k=n_topics,
        distanceMeasure="cosine",
        initMode="random",
        seed=seed,
        predictionCol="topic_id",
    )
    return PipelineModel([*stages, kmeans.fit(PipelineModel(stages).transform(texts))])


def extract_topic_keywords(texts: DataFrame, model: PipelineModel) -> DataFrame:
    """Return (topic_id, word_no, word) for each topic's most overrepresented words, ranked by log-likelihood ratio."""
    words = model.transform(texts).select("topic_id", explode("words").alias("word"))
    counts = materialize(words.groupBy("topic_id", "word").count())
    totals = counts.groupBy("word").agg(F.sum("count").alias("total"))
    shares = skew_join(counts, totals, "word").withColumn(
        "share", col("count") / col("total")
    )
    topic_priors = shares.filter(col("word") == PRIOR_WORD).select(
        "topic_id", col("share").alias("expected")
    )
    llr = col("count") * (log(col("share") / col("expected")) - 1) + col("total") * col(
        "expected"
    )
    rank = row_number().over(Window.partitionBy("topic_id").orderBy(llr.desc(), "word"))
    candidates = shares.join(topic_priors, "topic_id").filter(
        col("share") > col("expected")
    )
    return candidates.select("topic_id", rank.alias("word_no"), "word").filter(
        col("word_no") <= N_TOPIC_KEYWORDS
    )


def save_topic_model(texts: DataFrame, model: PipelineModel, model_dir: str) -> None:
    """Atomically replace the model and its keyword table at ``model_dir``."""
    run_id = generate_unique_name()
    model.save(f"{model_dir}/{run_id}/model")
    extract_topic_keywords(texts, model).write.parquet(f"{model_dir}/{run_id}/words")
    CommitLog(texts.sparkSession, model_dir).append({"run": run_id})


def read_topic_words(spark: SparkSession, model_dir: str) -> DataFrame:
    """Read the topic keywords of the saved model."""
    return spark.read.parquet(f"{get_current_path(spark, model_dir)}/words")


def assign_topics(texts: DataFrame, model_dir: str) -> DataFrame:
    """Apply the saved model to (pmid, words) rows and return (pmid, topic_id)."""
    model = PipelineModel.load(
        f"{get_current_path(texts.sparkSession, model_dir)}/model"
    )
    return model.transform(texts).select("pmid", "topic_id")


def cluster_abstract_topics(
    corpus: Corpus, model_dir: str, n_topics: int = 20
) -> DataFrame:
    """Train and save the topic model, then assign a topic to every citation with an abstract.

    Texts are deduplicated before training so that a frequently repeated text cannot bias the centroids.
    """
    citations = corpus.texts(has_abstract=is_non_empty("abstract")).filter(
        "has_abstract"
    )
    texts = materialize(tokenize_texts(citations).select("pmid", "words"))
    distinct_texts, totals = materialize_with_metrics(
        texts.select("words").distinct(), n=count("*")
    )
    if not totals["n"]:
        return texts.select("pmid", lit(0).alias("topic_id"))
    save_topic_model(distinct_texts, train_topics(distinct_texts, n_topics), model_dir)
    return assign_topics(texts, model_dir)
