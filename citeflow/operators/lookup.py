"""Batch lookups for (request_id, key_kind, key_value) requests, which may be delivered more than once.

Many requests may share a key, so each distinct key is resolved once and the results are joined back to the requests.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    collect_set,
    create_map,
    explode,
    lit,
    sort_array,
    when,
)

from citeflow.functions.identifiers import numeric_id, parse_year
from citeflow.functions.text import is_non_empty, or_null
from citeflow.operators.corpus import Corpus, is_major_topic
from citeflow.operators.pruning import pushdown_filter
from citeflow.operators.skew import skew_join, with_group_size
from citeflow.operators.snapshot import snapshot_table, unpivot_ids
from citeflow.operators.versions import filter_current_rows, first_row_per_version
from citeflow.schemas import STAGED_FIELDS, VERSION_KEY
from citeflow.session import full_parallelism, union_all
from citeflow.storage.scratch import materialize

KEY_COLUMNS = ["key_kind", "key_value"]


def lookup(df: DataFrame, column: str, keys: DataFrame | list) -> DataFrame:
    """Return the rows whose ``column`` value is in ``keys``, given as a single-column DataFrame or a short list.

    A list is pushed down to the Parquet scan, where a snapshot's sort order and Bloom filters skip most of the data.
    """
    if isinstance(keys, DataFrame):
        return skew_join(df, keys.toDF(column).distinct(), column, "left_semi").select(
            df.columns
        )
    return df.filter(col(column).isin(keys))


def semi_join_batch(df: DataFrame, batch: DataFrame, join_keys: list[str]) -> DataFrame:
    """Semi-join a large table with a materialized batch on ``join_keys``.

    The batch's values or value ranges for the first join key are also pushed down to the scan, which enables data
    skipping when the table is sorted by that column.
    """
    return skew_join(
        df.filter(pushdown_filter(batch, join_keys[0])),
        batch.select(join_keys),
        join_keys,
        "left_semi",
    )


def requested_keys(requests: DataFrame, *kinds: str) -> DataFrame:
    """Return the distinct, non-empty (key_kind, key_value) pairs from requests of the given kinds."""
    return (
        requests.filter(col("key_kind").isin(*kinds) & is_non_empty("key_value"))
        .select(KEY_COLUMNS)
        .distinct()
    )


def _pmid_requests(requests: DataFrame) -> DataFrame:
    pmid_requests = requests.filter(col("key_kind") == "pmid")
    return pmid_requests.select(
        "request_id", numeric_id("key_value").alias("pmid")
    ).distinct()


def filter_corpus(corpus: Corpus, column: str, keys: DataFrame) -> Corpus:
    """Filter the corpus to the requested citations, materializing their versions so Spark knows their size."""
    return Corpus(corpus.staged, materialize(lookup(corpus.versions, column, keys)))


def select_citations(corpus: Corpus, pmids: DataFrame, **columns: Column) -> DataFrame:
    """Select ``columns`` for the given pmids, filtering out other citations before any text is shuffled."""
    return first_row_per_version(
        filter_corpus(corpus, "pmid", pmids).current("info"), **columns
    )


def _join_requested_keys(df: DataFrame, requests: DataFrame, *kinds: str) -> DataFrame:
    """Return each row once per requested key it matches. Each key kind is matched on the column of the same name."""
    key_map = create_map(*[expr for kind in kinds for expr in (lit(kind), col(kind))])
    keyed_rows = df.select("*", explode(key_map).alias(*KEY_COLUMNS)).filter(
        is_non_empty("key_value")
    )
    return skew_join(
        keyed_rows, requested_keys(requests, *kinds), KEY_COLUMNS, "left_semi"
    )


def lookup_citations(corpus: Corpus, requests: DataFrame) -> DataFrame:
    """Return the full current citation for each pmid request, with sorted arrays, or nulls if there is no match."""
    pmid_requests = _pmid_requests(requests)
    requested_corpus = filter_corpus(corpus, "pmid", pmid_requests.select("pmid"))
    array_columns = {
        "headings": "mesh",
        "pub_types": "pub_type",
        "accessions": "acc",
        "alt_ids": "alt",
    }
    sources = [corpus.staged(table) for table in ("mesh", "types", "accessions")] + [
        unpivot_ids(corpus.staged("ids"))
    ]
    grouped = filter_current_rows(
        union_all(sources), requested_corpus.versions
    ).groupBy(VERSION_KEY)
    aggregated = grouped.agg(
        *[
            collect_set(or_null(column)).alias(name)
            for name, column in array_columns.items()
        ]
    )
    fields = {
        "pub_year": parse_year("pub_year"),
        "journal": or_null("journal"),
        "title": or_null("title"),
    }
    citations = (
        first_row_per_version(requested_corpus.current("info"), **fields)
        .join(aggregated, VERSION_KEY, "left")
        .withColumns(
            {name: coalesce(sort_array(name), array()) for name in array_columns}
        )
        .select(col("pmid").alias("key"), "pmid", *fields, *array_columns)
    )
    return skew_join(
        pmid_requests.withColumnRenamed("pmid", "key"), citations, "key", "left"
    ).drop("key")


def lookup_alt_ids(corpus: Corpus, requests: DataFrame) -> DataFrame:
    """Resolve each DOI or other alternate ID request to its current pmids, or one row with a null pmid if unmatched."""
    alt_requests = requests.filter(col("key_kind") == "alt").select(
        "request_id", col("key_value").alias("alt")
    )
    matched_ids = skew_join(
        unpivot_ids(corpus.current("ids")),
        alt_requests.select("alt").distinct(),
        "alt",
        "left_semi",
    )
    matches = with_group_size(
        matched_ids.select("alt", "pmid").distinct(), ["alt"], "n_matches"
    )
    # An ID shared by many pmids fans out in the join, so repartition the requests even when there are few of them.
    repartitioned = alt_requests.distinct().repartition(
        full_parallelism(alt_requests.sparkSession), "request_id"
    )
    return skew_join(repartitioned, matches, "alt", "left").select(
        "request_id", "pmid", coalesce("n_matches", lit(0)).alias("n_matches")
    )


def lookup_accessions(corpus: Corpus, requests: DataFrame) -> DataFrame:
    """Return the papers that report each requested accession or data bank, with their title and year."""
    accessions = corpus.current("accessions").filter(is_non_empty("acc"))
    matches = materialize(
        _join_requested_keys(accessions, requests, "acc", "bank")
        .select(*KEY_COLUMNS, "pmid", "acc")
        .distinct()
    )
    papers = select_citations(
        corpus,
        matches.select("pmid"),
        title=or_null("title"),
        pub_year=parse_year("pub_year"),
    )
    return skew_join(matches, papers, "pmid", "left").select(
        *KEY_COLUMNS, "pmid", "acc", "title", "pub_year"
    )


def lookup_headings(corpus: Corpus, requests: DataFrame) -> DataFrame:
    """Return the pmids indexed under each requested MeSH descriptor or qualifier, with a major-topic flag."""
    return (
        _join_requested_keys(corpus.staged("mesh"), requests, "mesh", "qual")
        .join(corpus.versions, VERSION_KEY)
        .groupBy(*KEY_COLUMNS, "pmid", "pmcid")
        .agg(bool_or(is_major_topic()).alias("is_major"))
    )


def lookup_archive_numbers(corpus: Corpus, requests: DataFrame) -> DataFrame:
    """Return the MeSH heading rows of the citations requested by pmcid."""
    pmcids = requests.filter(col("key_kind") == "pmcid").select(numeric_id("key_value"))
    return snapshot_table(filter_corpus(corpus, "pmcid", pmcids), "mesh").select(
        "pmcid", "pmid", *STAGED_FIELDS["mesh"]
    )


def lookup_abstracts(index: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the indexed abstract for each pmid request, or null. The scan skips pmid ranges with no requests."""
    pmid_requests = _pmid_requests(requests)
    matches = semi_join_batch(
        index, materialize(pmid_requests.select("pmid").distinct()), ["pmid"]
    )
    return skew_join(pmid_requests, matches, "pmid", "left").select(
        "request_id", "pmid", "abstract"
    )


def known_keys(corpus: Corpus) -> DataFrame:
    """Return (key_kind, key) for every current pmid, alternate ID and accession, including duplicates."""
    sources = {
        "pmid": corpus.versions,
        "alt": unpivot_ids(corpus.current("ids")),
        "acc": corpus.current("accessions").filter(is_non_empty("acc")),
    }
    return union_all(
        df.select(lit(kind).alias("key_kind"), col(kind).cast("string").alias("key"))
        for kind, df in sources.items()
    )


def flag_request_hits(existing_keys: DataFrame, requests: DataFrame) -> DataFrame:
    """Add an ``is_hit`` column indicating whether each request's key appears in the output of ``known_keys``."""
    key = when(
        col("key_kind") == "pmid", numeric_id("key_value").cast("string")
    ).otherwise(col("key_value"))
    keyed_requests = requests.withColumn("key", key)
    matched_keys = semi_join_batch(
        existing_keys, keyed_requests, ["key", "key_kind"]
    ).distinct()
    joined = skew_join(
        keyed_requests,
        matched_keys.withColumn("found", lit(True)),
        existing_keys.columns,
        "left",
    )
    return joined.select(*requests.columns, col("found").isNotNull().alias("is_hit"))
