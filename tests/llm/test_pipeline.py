"""Test that each pipeline stage removes only the synthetic content it targets."""

from tokenizers import Tokenizer

import corpus_pipeline
from citeflow.llm.frames import stored
from citeflow.llm.tables import read_table
from citeflow.llm.word_cache import resolve_tokenizer_path
from tests.llm.brute_force import packed
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_clashing_columns,
    write_corpus,
)
from tests.support.compare import assert_rows_equal
from tests.support.faults import losing_shuffles


def test_each_stage_produces_expected_output_under_executor_loss(spark, tmp_path):
    text, passage, benchmark_item = (
        {n: generate_text(n, 150, 50_000) for n in range(100, 200)},
        generate_text(50, 60),
        generate_text(51, 20, 50_000),
    )
    # "grobble" is a placeholder for a toxic word.
    text |= {n: f"{text[n]} grobble" for n in range(100, 115)}
    text |= {
        121: text[120],
        122: f"{text[120]} again",
        130: f"{text[130]}+{passage}",
        131: f"{passage}-{text[131]}",
    }
    text |= {132: passage, 140: f"{text[140]} {benchmark_item}"}
    labels = [(n, 1, int(n < 115)) for n in range(103, 200)]
    corpus_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, benchmark_item)])

    rows = [*text.items(), *make_edge_case_documents()]
    duplicate_text = dict(make_edge_case_documents())[-5].lower()
    dropped_by_stage = [
        [(n, text[n]) for n in range(100, 115)],
        [
            (121, text[121]),
            (122, text[122]),
            (None, duplicate_text),
            (4, duplicate_text),
        ],
        [(132, passage), *(row for row in rows if row[0] in (9, 11))],
        [(140, text[140])],
        [],
    ]
    docs = documents(spark, rows)
    for (name, stage), dropped_rows in zip(
        corpus_pipeline.STAGES, dropped_by_stage, strict=True
    ):
        assert (
            docs.select(corpus_pipeline.COLUMNS).dtypes
            == read_table(spark, corpus_dir, "documents").dtypes
        )
        with losing_shuffles(spark, every_seconds=1, times=5):
            docs = stored(stage(spark, with_clashing_columns(docs), corpus_dir))
        rows = [row for row in rows if row not in dropped_rows]
        if name == "suffix_array_dedup":
            rows = [
                (doc_id, text and text.replace(passage, "")) for doc_id, text in rows
            ]
            assert docs.filter("doc_id = 130").first().n_chars == len(dict(rows)[130])
        assert_rows_equal(docs.select("doc_id", "text"), rows)
        assert name == "bpe" or docs.columns == corpus_pipeline.COLUMNS

    reference_tokenizer = Tokenizer.from_file(
        resolve_tokenizer_path("word_bpe_49k.json")
    )
    assert_rows_equal(
        docs.select("doc_id", "token_ids"),
        [(n, packed(reference_tokenizer.encode(text or "").ids)) for n, text in rows],
    )


def test_end_to_end_on_synthetic_corpus(spark, tmp_path):
    text, benchmark_item = {
        n: generate_text(n, 150, 50_000) for n in range(100)
    }, generate_text(200, 20, 50_000)
    text |= {n: f"{text[n]} grobble" for n in range(15)} | {
        21: f"{text[20]} again",
        40: f"{text[40]} {benchmark_item}",
    }
    labels = [(n, 1, int(n < 15)) for n in range(3, 100)]
    corpus_dir = write_corpus(
        tmp_path,
        documents=[*text.items(), (100, None)] * 2,
        labels=labels,
        benchmark=[(1, benchmark_item)],
    )
    expected = [(n, text[n]) for n in range(15, 100) if n not in (21, 40)]
    assert_rows_equal(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", "text"),
        expected + [(100, None)] * 2,
    )


def test_empty_input_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path)).isEmpty()
