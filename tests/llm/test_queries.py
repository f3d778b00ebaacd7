"""Test the queries on empty tables and on the sample corpus, against brute-force results or held-out labels."""

import inspect
import re
import zlib
from collections import Counter
from hashlib import sha256
from statistics import median

import duckdb
import pytest
from pyspark.sql import DataFrameWriter
from tokenizers import Tokenizer

from citeflow.llm import queries
from citeflow.llm.tables import read_table
from citeflow.llm.word_cache import resolve_tokenizer_path
from tests.llm import brute_force
from tests.llm.brute_force import is_in_fold, packed
from tests.llm.corpora import write_corpus
from tests.support.compare import assert_matches_sql, assert_rows_equal

QUERIES = [
    query
    for name, query in inspect.getmembers(queries, inspect.isfunction)
    if query.__module__ == queries.__name__ and not name.startswith("_")
]


@pytest.fixture(scope="module")
def texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        read_table(spark, sample_dir, "documents")
        .select("doc_id", "text")
        .orderBy("doc_id")
        .collect()
    )


@pytest.fixture(autouse=True)
def written_plans(monkeypatch):
    """Capture the physical plan of each Parquet write and assert that none has a Cartesian or nested loop join."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, path):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    yield plans
    assert not re.search("Cartesian|NestedLoop", "".join(plans))


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_empty_input_returns_no_rows(query, spark, tmp_path):
    assert query(spark, write_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query",
    [queries.jaccard_components, queries.phrase_collocations, queries.common_lines],
)
def test_query_matches_reference_sql(query, spark, sample_dir):
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_dir}/documents.parquet").create_view("documents")
        assert_matches_sql(query, spark, sample_dir, conn)


def test_bpe_round_trip(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("word_bpe_49k.json"))
    expected = []
    for doc_id, text in texts.items():
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        decoded = tokenizer.decode(ids, skip_special_tokens=False).encode()
        expected.append(
            (
                doc_id,
                len(ids),
                sha256(packed(ids)).hexdigest(),
                sha256(decoded).hexdigest(),
            )
        )
    assert_rows_equal(queries.bpe_round_trip(spark, sample_dir), expected)


def test_repeated_passages(spark, sample_dir, texts):
    reference = zip(
        texts.items(),
        brute_force.find_repeated_spans(list(texts.values()), 200),
        strict=True,
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in reference
    ]
    assert_rows_equal(queries.repeated_passages(spark, sample_dir), expected)


def test_language_model_scores(spark, sample_dir, texts):
    train_texts = [
        text for doc_id, text in texts.items() if not is_in_fold(doc_id, 7, 2)
    ]
    baseline = zip(
        texts,
        brute_force.compute_unigram_scores(train_texts, list(texts.values())),
        strict=True,
    )
    actual = queries.language_model_scores(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:6] for row in actual],
        [(doc_id, is_in_fold(doc_id, 7, 2), *row) for doc_id, row in baseline],
    )
    beats_baseline = [row.score > row.base_score for row in actual if row.held_out]
    assert sum(beats_baseline) > 0.9 * len(beats_baseline)
    assert [row.perplexity for row in actual] == pytest.approx(
        [10 ** (-row.score / row.n_tokens) for row in actual]
    )
    train_counts = Counter(train_texts)
    ppl_seen_once, ppl_seen_twice = (
        [row.perplexity for row in actual if train_counts[texts[row.doc_id]] == n]
        for n in (1, 2)
    )
    assert max(ppl_seen_twice) < median(ppl_seen_once)


def test_quality_verdicts(spark, sample_dir, texts):
    actual = queries.quality_verdicts(spark, sample_dir).collect()
    metrics = [
        (doc_id, *brute_force.text_measures(text)) for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        [row[:7] for row in actual],
        [(*row, row[1] < 50 or 2 * row[5] > row[1]) for row in metrics],
    )
    labels = dict(
        read_table(spark, sample_dir, "labels").select("doc_id", "quality").collect()
    )
    is_correct = [
        row.kept == labels[row.doc_id]
        for row in actual
        if row.doc_id in labels and not row.base_failed
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_language_predictions(spark, sample_dir):
    languages = dict(
        read_table(spark, sample_dir, "documents").select("doc_id", "lang").collect()
    )
    actual = queries.language_predictions(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:2] for row in actual],
        [(doc_id, is_in_fold(doc_id, 4, 2)) for doc_id in languages],
    )
    is_correct = [
        row.lang_pred == languages[row.doc_id] for row in actual if row.held_out
    ]
    assert sum(is_correct) > 0.98 * len(is_correct)


def test_hilbert_shards(spark, sample_dir, texts, written_plans):
    actual = queries.hilbert_shards(spark, sample_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "rows")
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:4] for row in actual], expected)
    counts = Counter(row.shard for row in actual)
    assert max(counts.values()) - min(counts[shard] for shard in range(16)) <= 1
    assert_rows_equal(
        [row[4:7] for row in actual],
        [(shard, slot, None) for shard in counts for slot in range(counts[shard])],
    )
    assert written_plans and not re.search(
        "Python|Arrow|Pandas", "".join(written_plans)
    )


def test_toxicity_scores(spark, sample_dir, texts):
    labels = dict(
        read_table(spark, sample_dir, "labels").select("doc_id", "toxic").collect()
    )
    actual = queries.toxicity_scores(spark, sample_dir).collect()
    assert_rows_equal(
        [row[:2] for row in actual],
        [(doc_id, is_in_fold(doc_id, 3, 1)) for doc_id in texts],
    )
    confusion = Counter(
        (labels.get(row.doc_id), row.predicted) for row in actual if row.held_out
    )
    assert confusion[1, 1] >= 0.7 * (confusion[1, 1] + confusion[1, 0])
    assert confusion[1, 1] >= 0.9 * (confusion[1, 1] + confusion[0, 1])


def test_benchmark_leaks(spark, sample_dir, texts):
    benchmark_items = [
        row.text.lower() for row in read_table(spark, sample_dir, "benchmark").collect()
    ]
    expected = [
        (doc_id, any(item in text.lower() for item in benchmark_items))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal(
        queries.benchmark_leaks(spark, sample_dir).select("doc_id", "contaminated"),
        expected,
    )


def test_token_stream(spark, sample_dir, texts):
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path("byte_bpe_50k.json"))
    start = 0
    expected = []
    for doc_id, text in texts.items():
        ids = [*tokenizer.encode(text, add_special_tokens=False).ids, 2]
        expected.append((doc_id, start, len(ids), zlib.crc32(packed(ids))))
        start += len(ids)
    assert_rows_equal(queries.token_stream(spark, sample_dir), expected)
