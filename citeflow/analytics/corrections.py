"""Link comments, errata and retractions to their papers and trials. These links are read from the feed, not staged."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_union,
    coalesce,
    col,
    collect_list,
    explode,
    inline,
    lit,
    sort_array,
)

from citeflow.analytics.impact import after_refresh
from citeflow.functions.identifiers import numeric_id
from citeflow.operators.flatten import required_fields
from citeflow.operators.lookup import filter_corpus
from citeflow.operators.skew import skew_join
from citeflow.schemas import StagedReader
from citeflow.storage.scratch import materialize


def correction_links(
    feed_dir: str, staged: StagedReader, deleted: DataFrame
) -> DataFrame:
    """Return (pmid, ref_type, target_pmid, target_status, trial_ids) per distinct link in the feed's current records.

    Versions are resolved as in a refresh. ``target_status`` is ``deleted`` (even if the target was never staged),
    ``current`` or ``unknown``. ``trial_ids`` is the sorted union of both papers' trials. Self-references are dropped.
    """
    with after_refresh(
        feed_dir, staged, deleted, ["corrections", *required_fields("accessions")]
    ) as (corpus, records):
        links = materialize(
            records.select("pmid", inline("corrections"))
            .select("pmid", "ref_type", numeric_id("target").alias("target_pmid"))
            .filter(col("pmid") != col("target_pmid"))
            .distinct()
        )
        linked_corpus = filter_corpus(
            corpus, "pmid", links.select(explode(array("pmid", "target_pmid")))
        )
        trials = (
            linked_corpus.trials()
            .groupBy("pmid")
            .agg(collect_list("trial_id").alias("trials"))
        )
        statuses = linked_corpus.versions.select("pmid", lit("current")).union(
            deleted.select("pmid", lit("deleted"))
        )
        enriched = skew_join(links, trials, "pmid", "left")
        for lookup_df, name in (
            (trials, "target_trials"),
            (statuses.distinct(), "target_status"),
        ):
            enriched = skew_join(
                enriched, lookup_df.toDF("target_pmid", name), "target_pmid", "left"
            )
        trial_ids = array_union(
            *[coalesce(name, array()) for name in ("trials", "target_trials")]
        )
        enriched = enriched.select(
            *links.columns, "target_status", sort_array(trial_ids).alias("trial_ids")
        )
        return materialize(enriched.fillna("unknown", "target_status"))
