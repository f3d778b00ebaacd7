"""Test decontamination with synthetic questions inserted verbatim or with consistent or inconsistent slot values."""

import random

import pytest

from citeflow.llm.decontamination import find_contamination, unmatchable_items
from citeflow.session import create_local_df
from tests.llm.brute_force import compute_item_coverage
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    preserves_input_columns,
    generate_text,
)
from tests.support.compare import assert_rows_equal

QUESTION_TEMPLATE = (
    "{0} walks {2} {4} to the market and {1} walks {3} {4} to the river. "
    "How many more {5} does {6} walk than {7} on the way there and back?"
)
ORIGINAL_QUESTION = QUESTION_TEMPLATE.format(
    "Tom", "Anna", 12, 5, "miles", "miles", "Tom", "Anna"
)
PASSAGE = generate_text(77, 60, 50_000)
BENCHMARK_ITEMS = [
    (1, ORIGINAL_QUESTION),
    (1, ORIGINAL_QUESTION),
    (2, PASSAGE),
    (3, "name the tallest known tree"),
    (4, "Yes"),
    (5, None),
    (6, ""),
]
BENCHMARK_ITEMS += [(None, generate_text(78, 20, 50_000))]

# Each case is (inserted text, expected item IDs or None if uncontaminated, expected reparameterised flag).
CASES = [
    (ORIGINAL_QUESTION, [1], False),
    (ORIGINAL_QUESTION.upper(), [1], False),
    (ORIGINAL_QUESTION.lower().replace(" ", " \n").replace(".", "…"), [1], False),
    (
        QUESTION_TEMPLATE.format(
            "Mary Jane", "Élodie", 7.5, "twenty one", "km", "km", "Mary Jane", "Élodie"
        ),
        [1],
        True,
    ),
    (f"İ {ORIGINAL_QUESTION} and {PASSAGE}", [1, 2], False),
    (" ".join(PASSAGE.split()[20:33]), [2], False),
    ("Name the tallest known tree", [3], False),
    (
        QUESTION_TEMPLATE.format("Ben", "Cara", 3, 4, "feet", "feet", "Cara", "Ben"),
        None,
        False,
    ),
    (
        QUESTION_TEMPLATE.format("Ben", "Ben", 3, 4, "feet", "feet", "Ben", "Ben"),
        None,
        False,
    ),
    (
        QUESTION_TEMPLATE.format("Ben", "Cara", 3, 4, "feet", "hours", "Ben", "Cara"),
        None,
        False,
    ),
    (" ".join(PASSAGE.split()[20:32]), None, False),
    ("Yes", None, False),
    (BENCHMARK_ITEMS[-1][1], [], False),
    (
        "Question: "
        + QUESTION_TEMPLATE.format(
            "Ben", "Cara", "1,200", 4, "feet", "feet", "Ben", "Cara"
        ),
        [1],
        True,
    ),
    (
        "More Exercises\n"
        + QUESTION_TEMPLATE.format(
            "Ben", "Cara", 3, 3, "miles", "miles", "Ben", "Cara"
        ),
        [1],
        True,
    ),
]


def test_matches_items_with_consistent_slot_values(spark):
    case_rows = [
        (100 + n, f"{generate_text(n, 50)} x. {case[0]} x {generate_text(-n, 50)}")
        for n, case in enumerate(CASES)
    ]
    rows = [
        *case_rows,
        case_rows[0],
        (200, f"{generate_text(5, 200_000)} {ORIGINAL_QUESTION}"),
        *make_edge_case_documents(),
    ]
    result = find_contamination(
        documents(spark, rows),
        create_local_df(spark, BENCHMARK_ITEMS, "item_id bigint, text string"),
    )

    expected = [
        (100 + n, item_ids is not None, item_ids or [], reparameterised)
        for n, (_, item_ids, reparameterised) in enumerate(CASES)
    ]
    expected += [
        expected[0],
        (200, True, [1], False),
        *((doc_id, False, [], False) for doc_id, _ in make_edge_case_documents()),
    ]
    assert_rows_equal(
        result.select("doc_id", "contaminated", "item_ids", "reparameterised"), expected
    )
    assert_rows_equal(
        result.filter("doc_id IN (103, 105, 110)").select("coverage"),
        [(1.0,), (13 / 60,), (0.0,)],
    )
    assert preserves_input_columns(result, ("coverage",))


def test_matches_slot_heavy_questions(spark):
    race_template = (
        "{} ran {} km in {} minutes and {} ran {} km in {} minutes. Who ran faster?"
    )
    # No window in this template contains four literal (non-slot) tokens.
    weights_template = "{} has {} kg, {} has {} kg, {} has {} kg, {} has {} kg"
    series_template = "{}, {}, {}, {}, {}, {}, {}, {}, {}, {}, {}, {}, {}, {}: which number comes next"
    items = [
        race_template.format("Tom", 5, 20, "Anna", 8, 30),
        weights_template.format("Tom", 1, "Anna", 2, "Eve", 3, "Max", 4),
    ]
    items += [series_template.format(*range(14))]
    cases = [
        (race_template.format("Ben", 6, 25, "Cara", 9, 35), [0], 1.0, True),
        (items[0], [0], 1.0, False),
        (race_template.format("Ben", 6, 25, "Ben", 9, 35), [], 0.0, False),
        (
            weights_template.format("Ben", 5, "Cara", 6, "Dan", 7, "Fay", 8),
            [1],
            1.0,
            True,
        ),
        (series_template.format(*range(50, 64)), [2], 1.0, True),
        (
            series_template.format(*range(50, 64)).replace("next", "first"),
            [],
            0.0,
            False,
        ),
        (", ".join(map(str, range(100, 200))), [], 0.0, False),
    ]
    docs = documents(
        spark,
        [(n, f"{generate_text(n, 50)} x. {case[0]} x") for n, case in enumerate(cases)],
    )
    result = find_contamination(
        docs, create_local_df(spark, enumerate(items), "item_id bigint, text string")
    )
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert_rows_equal(
        result.select("doc_id", "item_ids", "coverage", "reparameterised"), expected
    )


def test_matches_common_variants_and_unsegmented_scripts(spark):
    hats_template = "{0} has {2} red hats. {1} gives {0} {3} more hats. How many hats does {4} have now?"
    pencils_template = (
        "{0} buys {2} pencils for {3} dollars and gives {4} of them to {1}. "
        "How many pencils does {0} have left at the end of the day?"
    )
    tank_template = "A tank holds {1} {0} of water and loses {2} {0} each day. How many {0} are left after {3} days?"
    chinese_template = "小明有{}个苹果，他又买了{}个，现在一共有多少个？"
    chinese_question = "中国的首都是哪里，它有多少人口？"
    items = [
        hats_template.format("Tom", "Anna", 3, 4, "Tom"),
        pencils_template.format("Tom", "Anna", 12, 5, 5),
    ]
    items += [
        tank_template.format("acres", 40, 3, 6),
        "Solve for x: 12x + 7 = 31",
        chinese_question,
        chinese_template.format(3, 4),
    ]
    items += ["What is 12 + 7?", "เมืองหลวงของไทยคืออะไร"]
    cases = [
        ("Today " + hats_template.format("Ben", "Cara", 5, 9, "Ben"), [0], 1.0, True),
        ("Today " + items[0], [0], 1.0, False),
        (hats_template.format("Will", "Cara", 5, 9, "Will"), [0], 1.0, True),
        (hats_template.format("Miles", "Cara", 5, 9, "Miles"), [0], 17 / 18, True),
        (hats_template.format("Ann Lee", "Bo Lee", 5, 9, "Ann Lee"), [0], 1.0, True),
        (hats_template.format("Ben", "Cara", 5, 9, "Cara"), [], 0.0, False),
        ("Today " + hats_template.format("Ben", "Ben", 5, 9, "Ben"), [], 0.0, False),
        (pencils_template.format("Ben", "Cara", 20, 7, 7), [1], 1.0, True),
        (pencils_template.format("Ben", "Cara", 20, 7, 3), [1], 17 / 27, True),
        (tank_template.format("barrels", 90, 2, 8), [2], 1.0, True),
        ("Solve for x: 5x + 2 = 17", [3], 1.0, True),
        ("Solve for x: 5x ÷ 2 = 17", [], 0.0, False),
        (chinese_question, [4], 1.0, False),
        (f"请问{chinese_question.replace('，', ',')}谢谢", [4], 1.0, False),
        (chinese_template.format(15, 8), [5], 1.0, True),
        ("what is 40+2", [6], 1.0, True),
        ("what is 40 or 2", [], 0.0, False),
        (f"คำถาม{items[7]}ครับ", [7], 1.0, False),
    ]
    docs = documents(spark, [(n, case[0]) for n, case in enumerate(cases)])
    result = find_contamination(
        docs, create_local_df(spark, enumerate(items), "item_id bigint, text string")
    )
    expected = [(n, *case[1:]) for n, case in enumerate(cases)]
    assert_rows_equal(
        result.select("doc_id", "item_ids", "coverage", "reparameterised"), expected
    )


def test_reports_unmatchable_items(spark, caplog):
    items = create_local_df(
        spark,
        [*BENCHMARK_ITEMS, (7, "1, 2, 3, 4"), (8, "2 + 3 =")],
        "item_id bigint, text string",
    )
    assert_rows_equal(unmatchable_items(items), [(4, "Yes"), (5, None), (6, "")])
    assert find_contamination(
        documents(spark, [(1, "1 2 3 4 + 5 = 9")]), items
    ).first().item_ids == [7, 8]
    assert "3 benchmark items are too short" in caplog.text


def test_empty_benchmark_flags_no_documents(spark):
    result = find_contamination(
        documents(spark, [(1, ORIGINAL_QUESTION)]),
        create_local_df(spark, [], "item_id int, text string"),
    )
    assert not result.first().contaminated


def test_handles_highly_repetitive_texts_and_items(spark):
    def make_log_text(numbers) -> str:
        return " ".join(f"step number {number} has ended" for number in numbers)

    items = create_local_df(
        spark,
        [(1, "echo " * 40), (2, make_log_text([7] * 10))],
        "item_id bigint, text string",
    )
    rows = [
        (1, "echo " * 600_000),
        (2, make_log_text(range(10, 60_000))),
        (3, make_log_text([*range(10, 60_000), *[5] * 10])),
    ]
    result = find_contamination(documents(spark, rows), items, min_tokens=30)
    expected = [(1, [1], False), (2, [], False), (3, [2], True)]
    assert_rows_equal(result.select("doc_id", "item_ids", "reparameterised"), expected)


@pytest.mark.parametrize("more_slots", [[], ["#", "of", "@", "#", "@", "#", "in"]])
def test_shared_phrases_and_repeated_windows_match_brute_force(spark, more_slots):
    rng = random.Random(0)
    phrases = [
        generate_text(n, 3, 50_000).split()
        + ["#@"[n % 2]]
        + generate_text(-n, 3 + n % 4, 50_000).split()
        for n in range(1, 7)
    ]

    def sample_words(n_phrases: int) -> list[str]:
        slot_values = {"#": ["1", "2"], "@": ["Ann", "Bob", "Cyd"]}
        sampled_phrases = rng.choices(phrases, [9, 5, 1, 1, 1, 1], k=n_phrases)
        return [
            rng.choice(slot_values.get(word, [word]))
            for phrase in sampled_phrases
            for word in phrase + more_slots
        ]

    items = [sample_words(1 + n % 5) for n in range(25)]
    texts = [sample_words(1 + n % 9) for n in range(40)]
    expected = []
    for doc_id, text in enumerate(texts):
        overlaps = [
            (n, *compute_item_coverage(item, text, typed))
            for n, item in enumerate(items)
            for typed in (True, False)
        ]
        coverages = [
            (n, n_covered, n_covered / len(items[n]), reparameterised)
            for n, n_covered, reparameterised in overlaps
        ]
        matches = [
            (n, coverage, reparameterised)
            for n, n_covered, coverage, reparameterised in coverages
            if n_covered >= 13 or coverage >= 0.7
        ]
        item_ids, coverages, reparameterised_flags = (
            zip(*matches, strict=True) if matches else ((), (0.0,), ())
        )
        expected.append(
            (doc_id, sorted(set(item_ids)), max(coverages), any(reparameterised_flags))
        )
    benchmark = create_local_df(
        spark, enumerate(map(" ".join, items)), "item_id bigint, text string"
    )
    result = find_contamination(
        documents(spark, list(enumerate(map(" ".join, texts)))), benchmark
    )
    assert_rows_equal(
        result.select("doc_id", "item_ids", "coverage", "reparameterised"), expected
    )
