"""Tests for institution resolution and author disambiguation. All names, places and email addresses are synthetic."""

import random
from collections import Counter, defaultdict
from math import comb

from citeflow.analytics import queries
from citeflow.analytics.disambiguation import disambiguate_authors
from citeflow.analytics.institutions import institution_output, resolve_institutions
from tests.support.builders import build_corpus
from tests.support.compare import run_reference_sql, assert_rows_equal

ALDER_AFFILIATION = "Department of Botany, University of Alder, Oakton, USA."
BIRCH_AFFILIATION = "Birch Hospital, Elmford, Eastland"
CEDAR_AFFILIATION = "Cedar Institute, Ashby, Westland"

EXPECTED_RESOLUTIONS = {
    ALDER_AFFILIATION: ("University of Alder", "Oakton", "United States"),
    "1 University of Alder, Oakton 12345, United States": (
        "University of Alder",
        "Oakton",
        "United States",
    ),
    "Institute of Moss, UNIV. ÁLDER, U.S.A. E-mail: a@b.example.": (
        "University of Alder",
        None,
        "United States",
    ),
    "The University of Alder": ("The University of Alder", None, None),
    "The Birch Hosp.": ("Birch Hospital", None, "Eastland"),
    "University of Alder, Fern, Eastland": ("University of Alder", "Fern", "Eastland"),
    f"{BIRCH_AFFILIATION}; {CEDAR_AFFILIATION}": (
        "Birch Hospital",
        "Elmford",
        "Eastland",
        "Cedar Institute",
        "Ashby",
        "Westland",
    ),
    "Department of Botany; Maple University, Oakton, USA": (
        "Maple University",
        "Oakton",
        "United States",
    ),
    "Alder University, Oakton": ("Alder University", "Oakton", "United States"),
    "Department of Moss, Alder University, Oakton, MA 02115": (
        "Alder University",
        "Oakton",
        "United States",
    ),
    "Department of Moss, Alder University, Oakton, MA, USA": (
        "Alder University",
        "Oakton",
        "United States",
    ),
    "Alder University, Norway": ("Alder University", None, "Norway"),
    "Yew College, Hazel, Westland": ("Yew College", "Hazel", "Westland"),
    "Rowan College, Thornby": ("Rowan College", "Thornby", None),
    "Division of Bark, Larchworks, Ashby, England": (
        "Larchworks",
        "Ashby",
        "United Kingdom",
    ),
    "a@b.example": (None, None, None),
    " ; ": (None, None, None),
}

# Author mentions as (pmid, last_name, fore_name, initials, affiliation), grouped by expected person.
PERSONS = [
    [
        (1, "Müller", "Ada", "AB", ALDER_AFFILIATION),
        (2, "MULLER", "Ada", "A", "Dept of Zoology, Univ of Alder, Oakton, USA"),
        (3, "Müller", "A", "A", ALDER_AFFILIATION),
        (4, "Müller", "Ada", "AB", BIRCH_AFFILIATION + ". ada@b.example"),
        (5, "Müller", "Ada B", "AB", "ada@b.example"),
        (6, "Müller", "AB", "AB", BIRCH_AFFILIATION),
    ],
    [(1, "Spruce", "Bo", "B", ALDER_AFFILIATION), (4, "Spruce", "Bo", "B", "")],
    [(7, "Müller", "Ada", "AB", CEDAR_AFFILIATION)],
    [(8, "Müller", "Ada", "AC", "Maple College")],
    [(10, "Fir", "Cy", "C", CEDAR_AFFILIATION), (13, "Fir", "Cy", "C", "")],
    [(11, "Fir", "Cleo", "C", CEDAR_AFFILIATION)],
    [(12, "Fir", "C", "C", CEDAR_AFFILIATION)],
    [(14, "Fir", "Cy", "C", "")],
]


def test_spelling_variants_resolve_to_same_institution(spark):
    corpus = build_corpus(
        spark,
        authors=[{"pmid": 1, "affiliation": text} for text in EXPECTED_RESOLUTIONS],
    )
    rows = resolve_institutions(corpus).orderBy("address_no").collect()
    actual = defaultdict(tuple)
    for row in rows:
        actual[row.affiliation] += row.institution, row.city, row.country
    assert actual == EXPECTED_RESOLUTIONS
    assert len({row.institution_id for row in rows}) == len(
        {(row.institution, row.country) for row in rows}
    )


def test_streets_cities_and_regions_are_not_parsed_as_countries(spark):
    expected = {
        "Birch Hospital, 3 High Road, Elmford": ("Elmford", None),
        "Birch Hospital, Elmford": ("Elmford", None),
        "Birch Hospital, Lindenstraße 5, Elmford, Upper Vale": ("Elmford", None),
        "Alder University, Oakton, Massachusetts": ("Oakton", "United States"),
        "Alder University, Fernby, Massachusetts": ("Fernby", "United States"),
        "Alder University, Oakton, Massachusetts, USA": ("Oakton", "United States"),
        "Alder University, Oakton, USA": ("Oakton", "United States"),
        "Alder University, 12 Main Street, Oakton": ("Oakton", "United States"),
        "Alder University, North Campus, Oakton": ("Oakton", "United States"),
        "Alder University, South Campus, Oakton": ("Oakton", "United States"),
    }
    resolved_df = resolve_institutions(
        build_corpus(
            spark, authors=[{"pmid": 1, "affiliation": text} for text in expected]
        )
    )
    rows = resolved_df.collect()
    assert {row.affiliation: (row.city, row.country) for row in rows} == expected
    assert len({row.institution_id for row in rows}) == 2


def test_paper_is_counted_once_per_institution(spark):
    mentions = [
        (1, ALDER_AFFILIATION),
        (1, "University of Alder"),
        (1, BIRCH_AFFILIATION),
        (2, ALDER_AFFILIATION),
        (3, ""),
        (4, f"{BIRCH_AFFILIATION}; {CEDAR_AFFILIATION}"),
    ]
    mentions += [
        (4, "Birch Hospital, Fern, Eastland; Cedar Institute, Hazel, Westland")
    ]
    corpus = build_corpus(
        spark,
        authors=[
            {"pmid": pmid, "affiliation": text, "pub_year": "2020"}
            for pmid, text in mentions
        ],
    )
    expected = [
        ("University of Alder", "United States", 2020, 2, 1),
        ("Birch Hospital", "Eastland", 2020, 2, 2),
    ]
    expected += [("Cedar Institute", "Westland", 2020, 1, 1)]
    assert_rows_equal(institution_output(corpus).drop("institution_id"), expected)


def test_merges_name_variants_and_separates_authors_with_same_name(spark):
    columns = ("pmid", "last_name", "fore_name", "initials", "affiliation")
    authors = [
        dict(zip(columns, mention, strict=True))
        for person in PERSONS
        for mention in person
    ]
    topics = [
        {"pmid": pmid, "journal": "J", "mesh": "D1", "mesh_major": "Y"}
        for pmid in (10, 13)
    ]
    mentions_by_person = defaultdict(list)
    for row in disambiguate_authors(
        build_corpus(spark, authors=authors, info=topics, mesh=topics)
    ).collect():
        mentions_by_person[row.person_id].append(row[:5])
    assert sorted(map(sorted, mentions_by_person.values())) == sorted(PERSONS)


def test_coauthor_and_topic_features_match_for_any_team_size(spark):
    authors, topics = [], []
    for size in (25, 26, 200):
        same_team_pmids, same_topic_pmids = (10 * size, 10 * size + 1), (
            10 * size + 2,
            10 * size + 3,
        )
        authors += [
            {"pmid": pmid, "last_name": f"Team{size}x{n}"}
            for pmid in same_team_pmids
            for n in range(size)
        ]
        authors += [
            {"pmid": pmid, "last_name": f"Once{pmid}x{n}"}
            for pmid in same_topic_pmids
            for n in range(size - 1)
        ]
        authors += [
            {"pmid": pmid, "last_name": f"Twice{size}"} for pmid in same_topic_pmids
        ]
        topics += [
            {"pmid": pmid, "mesh": f"D{size}x{n}", "mesh_major": "Y"}
            for pmid in same_topic_pmids
            for n in range(3)
        ]
    info = [{"pmid": pmid, "journal": "J"} for pmid in {row["pmid"] for row in topics}]
    rows = disambiguate_authors(
        build_corpus(spark, authors=authors, info=info, mesh=topics)
    ).collect()
    assert all(
        row.n_papers == (1 if row.last_name.startswith("Once") else 2) for row in rows
    )


def test_weak_features_combine_even_when_other_mentions_share_one(spark):
    """Per name, three papers share two topics, both of which are needed to match. Eight others have a single topic."""
    topics_per_paper = ["xy", "xy", "xyz", *"xxxyyyzz"]
    authors = []
    mesh = []
    for name_idx in range(12):
        for pmid, codes in enumerate(topics_per_paper, start=100 * name_idx):
            authors.append(
                {"pmid": pmid, "last_name": f"Common{name_idx}", "fore_name": "Kim"}
            )
            mesh += [
                {"pmid": pmid, "mesh": f"D{name_idx}{code}", "mesh_major": "Y"}
                for code in codes
            ]
    info = [{"pmid": row["pmid"], "journal": "J"} for row in authors]
    persons_df = disambiguate_authors(
        build_corpus(spark, authors=authors, info=info, mesh=mesh)
    )
    assert_rows_equal(
        persons_df.select("pmid", "n_papers"),
        [(row["pmid"], 3 if row["pmid"] % 100 < 3 else 1) for row in info],
    )


def test_disambiguates_common_names_with_high_precision_and_recall(spark):
    """Simulate 100 labs of 8 authors. Half the authors share 12 names, and a third of mentions have no affiliation."""
    rng = random.Random(0)
    authors = []
    info = []
    mesh = []
    ground_truth = {}
    for lab in range(100):
        names = [
            *(f"Common{n}" for n in rng.sample(range(12), 4)),
            *(f"Rare{lab}x{n}" for n in range(4)),
        ]
        topics = rng.sample(range(60), 3)
        for pmid in range(10 * lab, 10 * lab + 10):
            info.append({"pmid": pmid, "journal": f"J{rng.choice(topics) % 8}"})
            mesh += [
                {"pmid": pmid, "mesh": f"D{code}", "mesh_major": "Y"}
                for code in (0, rng.choice(topics))
            ]
            for name in rng.sample(names, 5):
                affiliation = rng.choice(
                    [f"Place{lab} University", f"Place{lab} Hospital", ""]
                )
                authors.append(
                    {
                        "pmid": pmid,
                        "last_name": name,
                        "fore_name": "Kim",
                        "affiliation": affiliation,
                    }
                )
                ground_truth[pmid, name] = lab, name
    rows = disambiguate_authors(
        build_corpus(spark, authors=authors, info=info, mesh=mesh)
    ).collect()

    def count_pairs(key) -> int:
        return sum(comb(n, 2) for n in Counter(map(key, rows)).values())

    true_positives = count_pairs(lambda row: (row.person_id, ground_truth[row[:2]]))
    precision = true_positives / count_pairs(lambda row: row.person_id)
    recall = true_positives / count_pairs(lambda row: ground_truth[row[:2]])
    assert precision > 0.95 and recall > 0.8, (precision, recall)


def test_every_affiliation_is_resolved_once(spark, data_dir, duck):
    current_authors_sql = "staged_authors SEMI JOIN versions USING (pmid, section_no)"
    expected = run_reference_sql(
        duck,
        f"SELECT affiliation, count(*) FROM {current_authors_sql} WHERE affiliation <> '' GROUP BY affiliation",
    )
    resolved_df = queries.resolve_institutions(spark, data_dir)
    assert_rows_equal(
        resolved_df.filter("address_no = 1").select("affiliation", "n_mentions"),
        expected,
    )


def test_every_mention_is_assigned_one_person_id(spark, data_dir, duck):
    expected = run_reference_sql(
        duck,
        """SELECT DISTINCT pmid, last_name, concat(fore_name), concat(initials), concat(affiliation)
        FROM staged_authors SEMI JOIN versions USING (pmid, section_no) WHERE last_name <> ''""",
    )
    rows = queries.disambiguate_authors(spark, data_dir).collect()
    pmids_by_person = defaultdict(set)
    assert_rows_equal([row[:5] for row in rows], expected)
    for row in rows:
        pmids_by_person[row.person_id].add(row.pmid)
    assert all(
        row.person_id and row.n_papers == len(pmids_by_person[row.person_id])
        for row in rows
    )
