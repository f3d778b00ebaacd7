"""Test Hilbert curve properties, shard balance and shard pruning."""

import math
import random
from collections import Counter
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import array, length

from citeflow.llm.sharding import assign_shards, curve_index, read_shards, write_shards
from citeflow.session import create_local_df
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    preserves_input_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.faults import losing_shuffles


@pytest.mark.parametrize("n_axes, bits", [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    axes = list("wxyz"[:n_axes])
    cells_df = create_local_df(
        spark,
        product(range(1 << bits), repeat=n_axes),
        ", ".join(f"{axis} int" for axis in axes),
    )
    curve = sorted(
        cells_df.select(
            curve_index(axes, bits).alias("curve_index"), array(*axes).alias("cell")
        ).collect()
    )
    assert [row.curve_index for row in curve] == list(range(1 << bits * n_axes))
    assert all(math.dist(prev.cell, curr.cell) == 1 for prev, curr in pairwise(curve))


def test_shards_are_balanced_and_contiguous_on_skewed_input(spark):
    rows = make_edge_case_documents() + [(4, "the same row")] * 90
    result_df = assign_shards(
        documents(spark, rows), ["lang", "size", length("text")], 16
    )
    assignments = (
        result_df.select("shard", "slot", "curve_index", "doc_id")
        .orderBy("shard", "slot")
        .collect()
    )
    counts = Counter(row.shard for row in assignments)
    assert sorted(counts) == list(range(16)) and set(counts.values()) == {6, 7}
    assert [row.slot for row in assignments] == [
        slot for count in counts.values() for slot in range(count)
    ]
    assert all(
        prev.curve_index <= curr.curve_index for prev, curr in pairwise(assignments)
    )
    assert Counter(row.doc_id for row in assignments) == Counter(
        doc_id for doc_id, _ in rows
    )
    assert preserves_input_columns(result_df, ("shard", "slot"))


def test_filter_on_either_dimension_prunes_most_shards(spark, tmp_path):
    rng = random.Random(0)
    rows = [
        (doc_id, f"s{rng.randrange(100):02}", int(rng.expovariate(1e-3)))
        for doc_id in range(4_000)
    ]
    df = create_local_df(spark, rows, "doc_id bigint, source string, size bigint")
    output_dir = f"{tmp_path}/shards"
    write_shards(
        assign_shards(df, ["source", "size"], 64), ["source", "size"], output_dir
    )
    for col_index, col_name, low, high in [
        (1, "source", "s30", "s33"),
        (2, "size", 0, 50),
    ]:
        filtered_df = read_shards(spark, output_dir, {col_name: (low, high)})
        assert_rows_equal(
            filtered_df.select(df.columns),
            [row for row in rows if low <= row[col_index] <= high],
        )
        shard_bounds = (
            spark.read.parquet(f"{output_dir}/boxes").select(f"{col_name}.*").collect()
        )
        assert (
            sum(bounds.low <= high and bounds.high >= low for bounds in shard_bounds)
            <= 16
        )


def reference_hilbert_index(x: int, y: int, side: int) -> int:
    """Compute the Hilbert index recursively over four quadrants, reflecting the first and last across a diagonal."""
    half = side // 2
    if not half:
        return 0
    quadrant = [(0, 0), (0, 1), (1, 1), (1, 0)].index((x // half, y // half))
    local_coords = {0: (y, x), 3: (half - 1 - y, side - 1 - x)}.get(
        quadrant, (x % half, y % half)
    )
    return quadrant * half * half + reference_hilbert_index(*local_coords, half)


def test_shard_assignment_matches_brute_force_under_executor_loss(spark):
    rng = random.Random(0)
    rows = [
        (n, rng.choice([None, "hot", "hot", *"abcde"]), int(rng.expovariate(0.02)))
        for n in range(500)
    ]

    def quantize(row: tuple, axis: int) -> int:
        if row[axis] is None:
            return 0
        n_preceding = sum(
            other[axis] is None or other[axis] < row[axis] for other in rows
        )
        return (
            (2 * n_preceding + sum(other[axis] == row[axis] for other in rows))
            * 256
            // (2 * len(rows))
        )

    expected, shard_sizes = [], Counter()
    for rank, (index, doc_id) in enumerate(
        sorted(
            (reference_hilbert_index(quantize(r, 1), quantize(r, 2), 256), r[0])
            for r in rows
        )
    ):
        expected.append(
            (doc_id, index, shard := rank * 16 // len(rows), shard_sizes[shard])
        )
        shard_sizes[shard] += 1
    df = create_local_df(spark, rows, "doc_id bigint, source string, size bigint")
    with losing_shuffles(spark, every_seconds=0.4, times=8):
        assert_rows_equal(
            assign_shards(df, ["source", "size"], 16).drop("source", "size"), expected
        )


@pytest.mark.parametrize("rows", [[], [(1, None), (2, None), (3, 7)]])
def test_empty_tables_and_null_dimensions_round_trip(spark, tmp_path, rows):
    df = create_local_df(spark, rows, "doc_id bigint, size bigint")
    output_dir = f"{tmp_path}/shards"
    write_shards(assign_shards(df, ["size"], 3), ["size"], output_dir)
    assert_rows_equal(read_shards(spark, output_dir, {}).select(df.columns), rows)
    assert_rows_equal(
        read_shards(spark, output_dir, {"size": (0, 9)}).select(df.columns), rows[2:]
    )
