"""Tests that key range filters retain every key in a batch and let scans skip data outside the ranges."""

import random
from itertools import pairwise

import pytest
from pyspark.sql.functions import concat, lit

from citeflow.operators.lookup import lookup_abstracts, semi_join_batch
from citeflow.operators.pruning import covering_ranges, range_filter
from citeflow.plans.abstract_index import AbstractIndex
from citeflow.session import create_local_df
from tests.support.settings import settings

LOWEST, HIGHEST = -(1 << 63), (1 << 63) - 1


def batch(spark, keys):
    return create_local_df(spark, zip(keys), "pmid bigint")


@pytest.mark.parametrize(
    "keys, limit, expected",
    [
        ([], 4, []),
        ([None], 4, []),
        ([7, 7, None, 8, 9], 4, [(7, 9)]),
        ([1, 3, 50, 52, 90], 1, [(1, 90)]),
        ([1, 3, 50, 52, 90], 3, [(1, 3), (50, 52), (90, 90)]),
        (
            [*range(1_000), *range(5_000, 6_000), HIGHEST],
            64,
            [(0, 999), (5_000, 5_999), (HIGHEST, HIGHEST)],
        ),
    ],
)
def test_covering_ranges_split_at_largest_gaps(spark, keys, limit, expected):
    assert covering_ranges(batch(spark, keys), "pmid", limit) == expected


def test_range_filter_retains_keys_across_full_bigint_range(spark):
    rng = random.Random(0)
    keys = [
        LOWEST,
        HIGHEST,
        *(rng.randrange(LOWEST, HIGHEST) >> rng.randrange(64) for _ in range(5_000)),
    ]
    keys_df = batch(spark, keys)
    ranges = covering_ranges(keys_df, "pmid")
    assert len(ranges) == 64 and all(
        left[1] < right[0] for left, right in pairwise(ranges)
    )
    assert keys_df.filter(range_filter(keys_df, "pmid")).count() == len(keys)
    assert keys_df.filter(range_filter(batch(spark, []), "pmid")).isEmpty()


def test_semi_join_matches_all_keys_in_large_string_batch(spark):
    table_df, keys_df = (
        spark.range(0, 900, step).selectExpr("string(id) AS key") for step in (1, 3)
    )
    assert semi_join_batch(table_df, keys_df, ["key"]).count() == 300


def test_large_batch_lookup_prunes_abstract_index_scan(spark, tmp_path):
    def build_abstracts(step: int, prefix: str):
        pmids_df = spark.range(0, 400_000, step, numPartitions=1).toDF("pmid")
        return pmids_df.withColumn("abstract", concat(lit(prefix), "pmid"))

    index = AbstractIndex(spark, f"{tmp_path}/layers")
    pmids = [*range(500), *range(399_000, 400_500), 10**17]
    index.import_abstracts(build_abstracts(1, "old "))
    index.import_abstracts(build_abstracts(100, "new "))
    request_rows = [(pmid, "pmid", str(pmid)) for pmid in pmids]
    requests_df = create_local_df(
        spark, request_rows, "request_id bigint, key_kind string, key_value string"
    )
    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": False,
        },
    ):
        result_df = lookup_abstracts(index.abstracts(), requests_df)
        actual = {row.request_id: row.abstract for row in result_df.collect()}
    assert actual == {
        pmid: f"{'old' if pmid % 100 else 'new'} {pmid}" if pmid < 400_000 else None
        for pmid in pmids
    }
    leaves = result_df._jdf.queryExecution().executedPlan().collectLeaves()
    scans = [
        leaf
        for leaf in map(leaves.apply, range(leaves.size()))
        if "parquet" in leaf.nodeName()
    ]
    index_scans = [
        scan
        for scan in scans
        if "/layers/" in str(scan.relation().location().rootPaths())
    ]
    assert (
        1_500
        < sum(scan.metrics().apply("numOutputRows").value() for scan in index_scans)
        < 60_000
    )
