"""Test the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import pytest

from citeflow.llm import jaccard
from citeflow.llm.jaccard import drop_near_duplicates, jaccard_join
from citeflow.session import create_local_df
from tests.llm.brute_force import compute_jaccard_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    preserves_input_columns,
    generate_text,
)
from tests.support.compare import assert_rows_equal
from tests.support.settings import settings

RESULT_COLUMNS = ("doc_id", "n_shingles", "component_id", "n_links")


def apply_random_edits(text: str, seed: int, n_edits: int) -> str:
    words, rng = text.split(), random.Random(seed)
    for _ in range(n_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(4)}"
    return " ".join(words)


def make_near_duplicates() -> list[tuple]:
    """Build near-threshold clusters, a sliding-window chain, templated texts, and pairs at and just below 0.85."""
    texts = [
        apply_random_edits(generate_text(size, size), seed, seed % 4)
        for size in (12, 30, 90, 400)
        for seed in range(25)
    ]
    texts += [
        " ".join(f"w{n}" for n in range(start, start + 103))
        for start in range(0, 120, 6)
    ]
    texts += [
        f"{generate_text(50, size)} {number} {generate_text(51, size)}"
        for size in (8, 60)
        for number in range(10)
    ]
    threshold_cases = [("x", 23), ("x", 20), ("y", 22), ("y", 19)]
    texts += [
        " ".join(f"{prefix}{n}" for n in range(size))
        for prefix, size in threshold_cases
    ]
    ids = random.Random(0).sample(range(100, 1000), len(texts))
    return list(zip(ids, texts, strict=True))


@pytest.mark.parametrize(
    "boundary", [None, 0, 1000], ids=["by cost", "all large", "all small"]
)
def test_links_and_components_match_brute_force(spark, monkeypatch, boundary):
    monkeypatch.setattr(jaccard, "BLOCK_SHINGLES", 1_500)
    rows = make_near_duplicates() + make_edge_case_documents()
    result = jaccard_join(documents(spark, rows), 4, 85, boundary)
    assert_rows_equal(result.select(*RESULT_COLUMNS), compute_jaccard_rows(rows, 4, 85))
    assert preserves_input_columns(result, RESULT_COLUMNS)


def test_large_cluster_spanning_multiple_groups_and_blocks(spark):
    rows = [
        (seed, apply_random_edits(generate_text(0, 120), seed, 1 + seed % 3))
        for seed in range(400)
    ]
    assert_rows_equal(
        jaccard_join(documents(spark, rows)).select(*RESULT_COLUMNS),
        compute_jaccard_rows(rows, 5, 80),
    )


def test_boundary_separates_short_prefixes_with_long_posting_lists(spark):
    short_prefix_rows = [
        (node, node, [node % 20, 100 + node // 20]) for node in range(400)
    ]
    long_prefix_rows = [
        (1000 + node, 1000 + node, list(range(1000 + 50 * node, 1040 + 50 * node)))
        for node in range(20)
    ]
    prefixes_df = create_local_df(
        spark,
        short_prefix_rows + long_prefix_rows,
        "node bigint, block bigint, prefix array<bigint>",
    )
    assert jaccard._choose_prefix_boundary(prefixes_df) == 2


def test_keeps_one_row_per_component(spark):
    first = generate_text(1, 200)
    second = generate_text(2, 200)
    third = generate_text(3, 200)
    rows = [
        (5, first),
        (5, first),
        (5, first + " more"),
        (9, first),
        (5, second),
        (None, third),
        (None, third + " x"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [*rows, (7, None), (8, "")])
    )
    assert_rows_equal(
        deduplicated_df.select("doc_id"), [(5,), (5,), (None,), (7,), (8,)]
    )


def test_joins_texts_to_dedup_results_with_single_shuffle_join(spark):
    rows = [
        (3, generate_text(1, 200)),
        (1, generate_text(1, 200) + " more"),
        (2, generate_text(1, 200)),
        (4, generate_text(2, 200)),
        (None, None),
    ]
    deduplicated_df = drop_near_duplicates(documents(spark, rows)).select(
        "doc_id", "text"
    )
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert (plan.count("Join"), plan.count("Exchange")) == (1, 2)
    assert_rows_equal(deduplicated_df, [rows[1], *rows[3:]])


def test_rejects_low_threshold(spark):
    with pytest.raises(ValueError, match="percent"):
        jaccard_join(documents(spark, []), percent=50)
