"""Run all saved searches in one batch, by subject heading and by free text."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_except,
    arrays_overlap,
    avg,
    col,
    count,
    count_if,
    explode,
    explode_outer,
    floor,
    greatest,
    lit,
    log,
    min_by,
    regexp_extract_all,
    row_number,
    sequence,
    size,
    sort_array,
    when,
)

from citeflow.functions.text import words
from citeflow.operators.corpus import Corpus
from citeflow.operators.skew import skew_join
from citeflow.session import create_local_df
from citeflow.storage.scratch import materialize, materialize_with_metrics

# Standard BM25 parameters: term frequency saturation (K1) and document length normalization (B).
K1 = 1.2
B = 0.75

# Postings are bucketed by their fraction of the term's maximum score, so a search can join only the top buckets.
_SCORE_BUCKETS = 16

# Ranking rounds scores to six decimals, so a score this far below another can still tie with it.
_ROUNDING_TOLERANCE = 2e-6


def saved_searches(requests: DataFrame, key_kind: str) -> DataFrame:
    """Return the distinct non-null key values of the requests with the given ``key_kind``, as ``search_text``."""
    return (
        requests.filter(col("key_kind") == key_kind)
        .select(col("key_value").alias("search_text"))
        .dropna()
        .distinct()
    )


def subject_search(corpus: Corpus, searches: DataFrame) -> DataFrame:
    """Return the citations matching each search, a list of required codes and hyphen-prefixed excluded codes.

    Each search is joined to citations on its least frequent required heading, and the other conditions are applied
    as a row filter. A search with no required heading matches nothing.
    """
    parsed = searches.select(
        "search_text",
        regexp_extract_all("search_text", lit("(?<![^ ])([^ -][^ ]*)")).alias(
            "required"
        ),
        regexp_extract_all("search_text", lit("(?<![^ ])-([^ ]*)")).alias("excluded"),
    )
    heading_counts = corpus.staged("mesh").groupBy("mesh").count()
    keyed_searches = materialize(
        skew_join(
            parsed.withColumn("mesh", explode("required")), heading_counts, "mesh"
        )
        .groupBy(parsed.columns)
        .agg(min_by("mesh", "count").alias("mesh"))
    )
    postings = corpus.heading_sets().select(
        "pmid", "pmcid", "headings", explode("headings").alias("mesh")
    )
    is_match = (size(array_except("required", "headings")) == 0) & ~arrays_overlap(
        "excluded", "headings"
    )
    return (
        skew_join(postings, keyed_searches, "mesh")
        .filter(is_match)
        .select("search_text", "pmid", "pmcid")
    )


def _build_postings(corpus: Corpus, query_terms: DataFrame) -> DataFrame:
    """Return (word, pmid, score): the BM25 contribution of each query term to each citation that contains it."""
    # Append an empty sentinel token to every document; its postings give the document count and mean length.
    query_terms = query_terms.union(
        create_local_df(query_terms.sparkSession, [("",)], "word string")
    ).distinct()
    tokens = (
        corpus.texts()
        .select("pmid", words("text").alias("words"))
        .select(
            "pmid",
            size("words").alias("length"),
            array_append("words", "").alias("words"),
        )
        .select("pmid", "length", explode_outer("words").alias("word"))
    )
    term_counts, stats = materialize_with_metrics(
        skew_join(tokens, query_terms, "word", "left_semi")
        .groupBy("pmid", "length", "word")
        .agg(count("*").alias("tf")),
        n=count_if(col("word") == ""),
        mean_length=avg(when(col("word") == "", col("length"))),
    )
    doc_freq, tf = count("*"), col("tf")
    idf = term_counts.groupBy("word").agg(
        log(1 + (stats["n"] - doc_freq + 0.5) / (doc_freq + 0.5)).alias("idf")
    )
    tf_weight = (
        (K1 + 1)
        * tf
        / (tf + K1 * (1 - B + B * col("length") / lit(stats["mean_length"] or 1.0)))
    )
    with_idf = skew_join(term_counts.filter(col("word") != ""), idf, "word")
    return with_idf.select("word", "pmid", (col("idf") * tf_weight).alias("score"))


def _top_k(scored: DataFrame, partition_key: str, k: int) -> DataFrame:
    rank = row_number().over(
        Window.partitionBy(partition_key).orderBy(F.round("score", 6).desc(), "pmid")
    )
    return scored.withColumn("hit_no", rank).filter(col("hit_no") <= k)


def _rank_candidates(candidates: DataFrame, postings: DataFrame, k: int) -> DataFrame:
    """Fully score the (terms, pmid) candidates and return the top k per query as (terms, pmid, score, hit_no)."""
    candidate_terms = (
        candidates.select("terms", "pmid")
        .distinct()
        .withColumn("word", explode("terms"))
    )
    scores = (
        candidate_terms.join(postings, ["word", "pmid"])
        .groupBy("terms", "pmid")
        .agg(F.sum("score").alias("score"))
    )
    return _top_k(scores, "terms", k)


def _select_maxscore_candidates(
    terms: DataFrame, postings: DataFrame, k: int
) -> DataFrame:
    """Return the (terms, pmid) candidates that may reach the top k, using MaxScore pruning (Turtle and Flood, 1995).

    Scoring each term's top citations gives a lower bound on the k-th best score. A citation is then selected through
    its term with the highest upper bound, and only if adding the upper bounds of all lower terms reaches that threshold.
    """
    top_postings = materialize(_top_k(postings, "word", k))
    upper_bounds = top_postings.filter("hit_no = 1").select(
        "word", (col("score") + _ROUNDING_TOLERANCE).alias("ceiling")
    )
    thresholds = _rank_candidates(
        skew_join(terms, top_postings, "word"), postings, k
    ).filter(col("hit_no") == k)
    remaining_bound = F.sum("ceiling").over(
        Window.partitionBy("terms").orderBy("ceiling", "word")
    ) - col("ceiling")
    bucket = floor(_SCORE_BUCKETS * col("score") / col("ceiling"))
    candidate_buckets = (
        skew_join(terms, upper_bounds, "word")
        .join(thresholds.select("terms", "score"), "terms", "left")
        .withColumn(
            "score",
            greatest(col("score") - _ROUNDING_TOLERANCE - remaining_bound, lit(0.0)),
        )
        .filter(col("score") < col("ceiling"))
        .select(
            "terms",
            "word",
            explode(sequence(bucket, lit(_SCORE_BUCKETS))).alias("grade"),
        )
    )
    bucketed_postings = skew_join(postings, upper_bounds, "word").select(
        "word", "pmid", bucket.alias("grade")
    )
    return skew_join(bucketed_postings, candidate_buckets, ["word", "grade"])


def ranked_text_search(corpus: Corpus, searches: DataFrame, k: int = 10) -> DataFrame:
    """Return the top k citations for each search by BM25 over title and abstract, breaking ties by lowest pmid.

    The texts are scanned once and only query terms are indexed. Searches with the same term set are deduplicated,
    and pruning skips only citations that provably cannot reach the top k.
    """
    searches = materialize(
        searches.withColumn("terms", sort_array(array_distinct(words("search_text"))))
    )
    terms = searches.select("terms").distinct().withColumn("word", explode("terms"))
    postings = materialize(_build_postings(corpus, terms.select("word")))
    top_hits = _rank_candidates(
        _select_maxscore_candidates(terms, postings, k), postings, k
    )
    return skew_join(searches, top_hits, "terms").select(
        "search_text", "hit_no", "pmid", "score"
    )
