"""Test connected components, pairs, centrality, communities and related citations against brute-force results.

Large-group thresholds are lowered so that small inputs exercise the code paths for skewed data.
"""

import random
from collections import Counter, defaultdict
from itertools import combinations, permutations

import pytest

from citeflow.analytics import queries
from citeflow.analytics.communities import research_communities
from citeflow.analytics.network import (
    Network,
    author_centrality,
    collaboration_distance,
)
from citeflow.analytics.related import related_citations
from citeflow.operators.components import connected_components
from citeflow.operators.pairs import (
    collect_groups,
    find_overlapping_pairs,
    find_weighted_pairs,
)
from citeflow.session import create_local_df
from tests.support.builders import build_corpus
from tests.support.compare import run_reference_sql, assert_rows_equal


def make_random_groups(sizes: list[int], population: int) -> dict[int, set[int]]:
    rng = random.Random(len(sizes))
    return {
        group: set(rng.sample(range(population), size))
        for group, size in enumerate(sizes)
    }


def build_network(spark, papers: dict) -> Network:
    rows = [
        {"pmid": pmid, "last_name": str(author)}
        for pmid, authors in papers.items()
        for author in authors
    ]
    return Network.of(build_corpus(spark, authors=rows))


def components(groups) -> dict:
    """Map each node to the smallest node in its connected component."""
    component_by_node = {}
    for group in groups:
        merged = set(group).union(*(component_by_node.get(node, ()) for node in group))
        component_by_node.update(dict.fromkeys(merged, merged))
    return {node: min(merged) for node, merged in component_by_node.items()}


def test_connected_components_with_chains_hubs_and_self_loops(spark):
    rng = random.Random(1)
    chain = rng.sample(range(1_000), 200)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((5_000, leaf) for leaf in range(4_900, 5_100)),
    ]
    edges += [
        (rng.randrange(2_000, 2_300), rng.randrange(2_000, 2_300)) for _ in range(200)
    ] + [(9_999, 9_999)]
    expected = components(edge for edge in edges if edge[0] != edge[1])
    assert_rows_equal(
        connected_components(create_local_df(spark, edges, "a bigint, b bigint")),
        expected.items(),
    )


@pytest.mark.parametrize("min_shared", [1, 2, 3])
def test_overlapping_pairs_with_large_groups(spark, min_shared):
    groups = make_random_groups(
        [60, 40, 40, 13, 9, 5, *[4, 3, 2, 1] * 15], population=60
    )
    weights_by_pair = defaultdict(list)
    for members in groups.values():
        for pair in combinations(sorted(members), 2):
            weights_by_pair[pair].append(1 / (len(members) - 1))
    memberships_df = create_local_df(
        spark,
        [(g, member) for g in groups for member in groups[g]],
        "group bigint, member bigint",
    )
    expected = [
        (*pair, len(weights), sum(weights))
        for pair, weights in weights_by_pair.items()
        if len(weights) >= min_shared
    ]
    assert_rows_equal(
        find_overlapping_pairs(
            collect_groups(memberships_df, small=4), min_shared, small=4
        ),
        expected,
    )


def test_weighted_pairs_with_large_groups(spark):
    rng = random.Random(0)
    groups = [
        (rng.sample(range(40), rng.choice([1, 3, 8, 30])), rng.randint(1, 10))
        for _ in range(25)
    ]
    rows = [
        (n, member, weight, 20)
        for n, (members, weight) in enumerate(groups)
        for member in members
    ]
    memberships_df = create_local_df(
        spark, rows, "group int, member int, weight int, needed int"
    )
    weights_by_pair = {
        pair: [w for members, w in groups if set(pair) <= set(members)]
        for pair in combinations(range(40), 2)
    }
    expected = [
        (*pair, 20, sorted(weights, reverse=True))
        for pair, weights in weights_by_pair.items()
        if sum(weights) >= 20
    ]
    assert 0 < len(expected) < len(weights_by_pair)
    assert_rows_equal(find_weighted_pairs(memberships_df, small=4), expected)


def test_centrality_matches_pagerank_with_large_papers(spark):
    papers = make_random_groups([30, 25, 25, 8, *[4, 3, 2, 1] * 10], population=90)
    neighbours = defaultdict(set)
    for a, b in (
        pair for authors in papers.values() for pair in permutations(authors, 2)
    ):
        neighbours[a].add(b)
    n = len(neighbours)
    scores = dict.fromkeys(neighbours, 1 / n)
    for _ in range(6):
        scores = {
            a: 0.15 / n
            + 0.85 * sum(scores[b] / len(neighbours[b]) for b in neighbours[a])
            for a in scores
        }
    centrality_df = author_centrality(
        build_network(spark, papers), iterations=6, largest_listed=5
    )
    assert_rows_equal(
        centrality_df,
        [(str(a), "", len(neighbours[a]), score) for a, score in scores.items()],
    )


def test_collaboration_distance_with_large_papers_and_long_chain(spark):
    papers = {**{n: {n, n + 1} for n in range(20)}, 50: {0}, 51: {0}, 52: {98, 99}}
    expected = [(str(n), "", n) for n in range(21)] + [
        ("98", "", None),
        ("99", "", None),
    ]
    assert_rows_equal(
        collaboration_distance(build_network(spark, papers), largest_listed=1), expected
    )


def compute_modularity(papers: list[set], rows) -> float:
    """Validate the community assignments and return their modularity."""
    papers = [authors for authors in papers if len(authors) > 1]
    labels = {row[:2]: row.community_id for row in rows}
    component_ids = components(papers)
    sizes = Counter(labels.values())
    assert len(rows) == len(labels) and labels.keys() == component_ids.keys()
    assert all(
        row.community_id is not None and row.community_size == sizes[row.community_id]
        for row in rows
    )
    assert len({(labels[author], component_ids[author]) for author in labels}) == len(
        sizes
    )
    degrees = Counter(labels[author] for authors in papers for author in authors)
    internal_weight = sum(
        n * (n - 1) / (len(team) - 1)
        for team in papers
        for n in Counter(map(labels.get, team)).values()
    )
    total_degree = degrees.total() or 1
    return internal_weight / total_degree - sum(
        (degree / total_degree) ** 2 for degree in degrees.values()
    )


def test_communities(spark, data_dir, duck):
    papers = [
        set(names)
        for (names,) in run_reference_sql(
            duck, "SELECT list((last_name, fore_name)) FROM mentions GROUP BY pmid"
        )
    ]
    rows = queries.research_communities(spark, data_dir).collect()
    assert compute_modularity(papers, rows) >= (0.8 if len(rows) >= 1_000 else 0)


def test_communities_with_few_very_large_papers(spark):
    papers = {n: set(range(300 * n, 300 * n + 305)) for n in range(4)}
    rows = research_communities(build_network(spark, papers)).collect()
    assert (
        compute_modularity(
            [{(str(author), "") for author in authors} for authors in papers.values()],
            rows,
        )
        > 0.7
    )


@pytest.mark.parametrize(
    "n_groups, n_authors, n_papers, team", [(5, 400, 400, 30), (4, 500, 12, 400)]
)
def test_detects_dense_communities_regardless_of_team_size(
    spark, n_groups, n_authors, n_papers, team
):
    teams = make_random_groups([team] * n_papers * n_groups, n_authors)
    papers = {
        pmid: {pmid % n_groups * n_authors + author for author in teams[pmid]}
        for pmid in teams
    }
    rows = research_communities(build_network(spark, papers)).collect()
    assert (
        compute_modularity(
            [{(str(author), "") for author in authors} for authors in papers.values()],
            rows,
        )
        > 0.7
    )
    assert len({row.community_id for row in rows}) == n_groups


def test_no_merge_improves_modularity_after_convergence(spark, monkeypatch):
    monkeypatch.setattr("citeflow.analytics.communities.SMALL_GROUP", 2)
    papers = make_random_groups([40, 30, 20, *[3, 2] * 30], population=120)
    rows = research_communities(build_network(spark, papers), block=2).collect()
    labels = {int(row.last_name): row.community_id for row in rows}
    degrees = Counter(
        labels[author] for authors in papers.values() for author in authors
    )
    weights = Counter()
    for authors in papers.values():
        for pair in permutations(map(labels.get, authors), 2):
            weights[pair] += 1 / (len(authors) - 1)
    assert all(
        a == b or weights[a, b] <= degrees[a] * degrees[b] / degrees.total() + 1e-9
        for a, b in weights
    )


def assert_related(headings_by_pmid: dict[int, set], rows) -> None:
    """Assert that rows are unique pairs meeting the Jaccard threshold, five per citation or all matches if fewer."""
    headings_by_pmid = {
        pmid: headings
        for pmid, headings in headings_by_pmid.items()
        if len(headings) >= 5
    }
    scored_pairs = (
        (
            a,
            b,
            len(headings_by_pmid[a] & headings_by_pmid[b])
            / len(headings_by_pmid[a] | headings_by_pmid[b]),
        )
        for a, b in permutations(headings_by_pmid, 2)
    )
    related_pairs = {pair for pair in scored_pairs if pair[2] >= 0.6}
    assert len(set(rows)) == len(rows) and set(map(tuple, rows)) <= related_pairs
    expected_counts = {
        pmid: min(count, 5)
        for pmid, count in Counter(pair[0] for pair in related_pairs).items()
    }
    assert Counter(row.pmid for row in rows) == expected_counts


def test_related_citations(spark, data_dir, duck):
    headings_by_pmid = {
        pmid: set(codes)
        for pmid, codes in run_reference_sql(
            duck, "SELECT pmid, list(mesh) FROM headings GROUP BY pmid"
        )
    }
    assert_related(
        headings_by_pmid, queries.related_citations(spark, data_dir).collect()
    )


def test_related_citations_with_duplicate_and_large_heading_sets(spark):
    heading_sets = (
        list(make_random_groups([*range(4, 12)] * 12, population=16).values())
        + [set(range(6))] * 80
    )
    heading_sets += [
        set(range(100 * size, 100 * size + n))
        for size in (15, 18, 30)
        for n in (size, size * 5 // 3)
    ]
    rows = [
        {"pmid": pmid, "mesh": f"D{code}"}
        for pmid, codes in enumerate(heading_sets)
        for code in codes
    ]
    assert_related(
        dict(enumerate(heading_sets)),
        related_citations(build_corpus(spark, mesh=rows), block=4).collect(),
    )
