"""Streaming monitors for the feed and its consumers: new trial alerts, daily volume and lookup hits."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, octet_length, struct
from pyspark.sql.streaming import StreamingQuery

from citeflow.functions.dates import utc_day
from citeflow.functions.identifiers import is_trial_id
from citeflow.operators.corpus import Corpus
from citeflow.operators.flatten import explode_accessions, required_fields
from citeflow.operators.lookup import known_keys, flag_request_hits, semi_join_batch
from citeflow.operators.records import (
    prefilter_by_element,
    parse_records,
    classify_records,
    filter_valid_citations,
)
from citeflow.session import create_local_df, union_all
from citeflow.storage.outputs import (
    append_batch,
    read_batches,
    read_table,
    replace_table,
)
from citeflow.storage.scratch import materialize, scratch_folder
from citeflow.streaming.runner import Schedule, wrap_stateful_handler

ALERT_SCHEMA = "trial_id string, pmid bigint, record_id bigint"
VOLUME_SCHEMA = "landed_on date, n_files bigint, n_records bigint, n_valid bigint, n_malformed bigint, n_bytes bigint"
LOOKUP_RESULT_SCHEMA = "request_id bigint, requested_at timestamp, key_kind string, key_value string, is_hit boolean"

_ALERT_KEY_COLUMNS = ["trial_id", "pmid"]


def _materialize_sorted_by_key(df: DataFrame, key: str) -> DataFrame:
    """Materialize the distinct rows once, sorted by ``key``, so that each micro-batch can look up its own keys."""
    return materialize(df.distinct().orderBy(key))


@contextmanager
def _deduplicate_batch(
    batch_df: DataFrame, keys: list[str], *existing_dfs: DataFrame
) -> Iterator[DataFrame]:
    """Yield one row per key in the micro-batch, excluding keys already present in ``existing_dfs``.

    Duplicates are partially aggregated before the shuffle.
    """
    with scratch_folder(batch_df.sparkSession, "batch") as scratch_dir:
        deduped_df = (
            batch_df.groupBy(keys)
            .agg(F.min(struct(*batch_df.columns)).alias("first"))
            .select("first.*")
        )
        deduped_df = materialize(deduped_df, f"{scratch_dir}/firsts")
        existing_keys_df = semi_join_batch(
            union_all(df.select(keys) for df in existing_dfs), deduped_df, keys
        )
        yield materialize(
            deduped_df.join(existing_keys_df, keys, "left_anti"),
            f"{scratch_dir}/unseen",
        )


def stream_trial_alerts(
    raw_df: DataFrame, accessions_df: DataFrame, alerts_dir: str, config: Schedule
) -> StreamingQuery:
    """Append one alert the first time a stream of (record_id, xml_text) links a paper to a trial.

    Links already staged in ``accessions_df`` do not trigger an alert. Alerts are never retracted.
    """
    staged_links_df = accessions_df.filter(is_trial_id("acc")).select(
        col("acc").alias("trial_id"), "pmid"
    )
    known_links_df = _materialize_sorted_by_key(staged_links_df, "trial_id")
    candidates_df = prefilter_by_element(raw_df, "AccessionNumber").select(
        "record_id", "xml_text"
    )
    links_df = (
        explode_accessions(
            filter_valid_citations(
                parse_records(candidates_df, required_fields("accessions"))
            ),
            ["pmid", "record_id"],
        )
        .filter(is_trial_id("acc"))
        .select(col("acc").alias("trial_id"), "pmid", "record_id")
    )

    def write_alerts(batch_df: DataFrame, batch_id: int) -> None:
        with _deduplicate_batch(
            batch_df,
            _ALERT_KEY_COLUMNS,
            known_links_df,
            read_alerts(batch_df.sparkSession, alerts_dir),
        ) as new_df:
            append_batch(new_df, alerts_dir, batch_id)

    return config.start(links_df.writeStream.foreachBatch(write_alerts))


def read_alerts(spark: SparkSession, alerts_dir: str) -> DataFrame:
    """Read the alerts from all committed batches."""
    return read_batches(spark, alerts_dir, ALERT_SCHEMA)


def stream_daily_volume(
    raw_df: DataFrame, files_df: DataFrame, report_dir: str, config: Schedule
) -> StreamingQuery:
    """Maintain file, record, valid, malformed and byte counts per UTC arrival day from a stream of (file_id, xml_text).

    The state holds one row per file, so the distinct file count is exact even when a file spans several micro-batches.
    """
    metrics = {
        "n_records": count("*"),
        "n_valid": count_if(col("status") == "valid"),
        "n_malformed": count_if(col("status") == "malformed"),
        "n_bytes": F.sum("size"),
    }
    classified_df = classify_records(
        raw_df.select("file_id", octet_length("xml_text").alias("size"), "xml_text")
    )
    per_file_df = classified_df.groupBy("file_id").agg(
        *[metric.alias(name) for name, metric in metrics.items()]
    )

    def write_report(totals_df: DataFrame, _batch_id: int) -> None:
        grouped_by_day = totals_df.join(files_df, "file_id").groupBy(
            utc_day("landed_at").alias("landed_on")
        )
        volume_df = grouped_by_day.agg(
            count("*").alias("n_files"), *[F.sum(name).alias(name) for name in metrics]
        )
        replace_table(volume_df, report_dir)

    return config.start(
        per_file_df.writeStream.outputMode("complete").foreachBatch(
            wrap_stateful_handler(write_report)
        )
    )


def read_daily_volume(spark: SparkSession, report_dir: str) -> DataFrame:
    """Read the volume table as of the latest batch, or return an empty DataFrame if no batch has run yet."""
    try:
        return read_table(spark, report_dir)
    except FileNotFoundError:
        return create_local_df(spark, [], VOLUME_SCHEMA)


def stream_lookup_hits(
    requests_df: DataFrame, corpus: Corpus, results_dir: str, config: Schedule
) -> StreamingQuery:
    """Store one hit or miss result per pmid, alt or acc request, ignoring redeliveries no matter how late they arrive."""
    known_keys_df = _materialize_sorted_by_key(known_keys(corpus), "key")

    def write_results(batch_df: DataFrame, batch_id: int) -> None:
        with _deduplicate_batch(
            batch_df,
            ["request_id"],
            read_batches(batch_df.sparkSession, results_dir, LOOKUP_RESULT_SCHEMA),
        ) as new_df:
            append_batch(
                flag_request_hits(known_keys_df, new_df), results_dir, batch_id
            )

    return config.start(
        requests_df.filter(
            col("key_kind").isin("pmid", "alt", "acc")
        ).writeStream.foreachBatch(write_results)
    )


def aggregate_daily_hits(spark: SparkSession, results_dir: str) -> DataFrame:
    """Count requests and hits per UTC day and key kind from the stored results. Late requests are counted by event time."""
    return (
        read_batches(spark, results_dir, LOOKUP_RESULT_SCHEMA)
        .groupBy(utc_day("requested_at").alias("requested_on"), "key_kind")
        .agg(count("*").alias("n_requests"), count_if("is_hit").alias("n_hits"))
    )
