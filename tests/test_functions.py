"""Test column expressions against pure Python reference implementations."""

import regex
from hypothesis import example, given, settings
from hypothesis import strategies as st

from citeflow.functions.identifiers import (
    numeric_id,
    parse_pmcid,
    parse_year,
    plain_decimal,
)
from citeflow.functions.text import WHITE_SPACE, fold, normalize_text, strip, words
from citeflow.session import create_local_df
from tests.support.brute_force import number

fast_settings = settings(max_examples=8, deadline=None, database=None, derandomize=True)


def texts_strategy(*fragments: str):
    return st.lists(
        st.lists(st.sampled_from(fragments), max_size=8).map("".join),
        min_size=40,
        max_size=80,
    )


def evaluate(spark, texts: list[str], *functions) -> list[tuple]:
    df = create_local_df(spark, [(text,) for text in texts], "text string")
    return [
        tuple(row)
        for row in df.select([function("text") for function in functions]).collect()
    ]


@fast_settings
@given(
    texts=texts_strategy(
        *WHITE_SPACE, *"  aB9é٣½𝒜İΣ_-\N{ZERO WIDTH SPACE}\N{COMBINING ACUTE ACCENT}"
    )
)
@example(texts=[f"{space}a{space}b{space}" for space in WHITE_SPACE] + ["İx", "ΟΔΟΣ.Α"])
def test_whitespace_normalization_and_tokenization(spark, texts):
    expected = [
        (
            " ".join(text.split()),
            text.strip(),
            [token.lower() for token in regex.findall(r"[\p{L}\p{N}]+", text)],
        )
        for text in texts
    ]
    assert evaluate(spark, texts, normalize_text, strip, words) == expected


@fast_settings
@given(
    texts=texts_strategy(
        "PMC", "pmc", "0", "7", "922337203685477580", "8", "-", "+", " ", "\n", ".", "٣"
    )
)
@example(
    texts=[
        f"{prefix}{value}"
        for prefix in ("", "-", "PMC", "PMC00")
        for value in (0, 2**63 - 1, 2**63)
    ]
)
def test_parses_numbers_from_unvalidated_text(spark, texts):
    def parse_bigint(pattern: str, text: str) -> int | None:
        match = regex.match(pattern, text)
        return int(match[1]) if match and -(2**63) <= int(match[1]) < 2**63 else None

    expected = [
        (
            number(text),
            number(text, 9),
            parse_bigint(r"(0|-?[1-9][0-9]*)\Z", text),
            parse_bigint("PMC([0-9]+)", text),
        )
        for text in texts
    ]
    assert (
        evaluate(spark, texts, numeric_id, parse_year, plain_decimal, parse_pmcid)
        == expected
    )


def test_fold_normalizes_case_accents_and_punctuation(spark):
    names = ["  van ŁØÜ-O'Neil ", "E\N{COMBINING ACUTE ACCENT}mile", "李", None]
    assert evaluate(spark, names, fold) == [
        ("van lou o neil",),
        ("emile",),
        ("李",),
        ("",),
    ]
