"""Test cuckoo filter membership, and compare the incremental line index with a full recount after each change."""

from collections import Counter

import numpy as np
import pytest

from citeflow.llm.cuckoo import CuckooFilter, FilterFullError
from citeflow.llm.frames import stored
from citeflow.llm.line_dedup import LineIndex
from citeflow.session import create_local_df
from citeflow.storage.commits import CommitLog
from tests.llm.brute_force import normalize_lines, compute_line_dedup_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    preserves_input_columns,
    generate_text,
    with_clashing_columns,
)
from tests.support.compare import assert_rows_equal
from tests.support.faults import losing_shuffles, stopping
from tests.support.settings import settings

RESULT_COLUMNS = ["doc_id", "n_lines", "n_dropped", "kept_text"]
EVENTS_SCHEMA = "doc_id bigint, text string, is_deleted boolean, sequence int"


def test_cuckoo_filter_preserves_membership_across_inserts_and_deletes():
    hashes = np.random.default_rng(0).integers(1 << 64, size=200_000, dtype=np.uint64)
    cuckoo_filter = CuckooFilter.holding(hashes[:20_000])
    cuckoo_filter.insert(hashes[20_000:30_000])
    cuckoo_filter.insert(hashes[:100])
    cuckoo_filter.delete(hashes[:10_000])
    cuckoo_filter = CuckooFilter(cuckoo_filter.to_bytes())
    assert len(cuckoo_filter.to_bytes()) < 2.2 * 30_000
    assert (
        cuckoo_filter.contains(hashes[10_000:30_000]).all()
        and cuckoo_filter.contains(hashes[:100]).all()
    )
    assert (
        cuckoo_filter.contains(hashes[100:10_000]).mean() < 0.001
        and cuckoo_filter.contains(hashes[30_000:]).mean() < 0.001
    )
    with pytest.raises(KeyError):
        cuckoo_filter.delete(hashes[-5:])
    with pytest.raises(FilterFullError):
        cuckoo_filter.insert(hashes[30_000:50_000])


@pytest.mark.parametrize("min_docs, min_chars", [(3, 1), (2, 0), (3, 4)])
def test_handles_edge_case_documents(spark, tmp_path, min_docs, min_chars):
    rows = [
        *make_edge_case_documents(),
        (20, "\n".join(generate_text(n, 2) for n in range(50_000)) + "\nMenu"),
        (21, "same\n" * 9),
    ]
    rows += [
        (30, "MENU\r\nÉté\n\nown"),
        (31, "\x0b menu\nété\nÉté"),
        (32, "menu\nÉté\n"),
        (33, " menu\nété\rmenu"),
    ]
    index = LineIndex.create(spark, str(tmp_path), min_docs, min_chars)
    docs = documents(spark, rows)
    index.insert(docs)
    cleaned_df = index.remove_common_lines(docs)
    assert_rows_equal(
        cleaned_df.select(RESULT_COLUMNS),
        compute_line_dedup_rows(rows, rows, min_docs, min_chars),
    )
    assert preserves_input_columns(cleaned_df, ())


def test_upserts_and_deletes_are_reversible_under_executor_loss(spark, tmp_path):
    def make_document(doc_id: int | None, seed: int, vocabulary_size: int) -> tuple:
        return doc_id, generate_text(seed, 30, vocabulary_size).replace(" ", "\n")

    first_batch = [make_document(n, n, 20) for n in range(6)] + [
        make_document(None, 7, 20),
        make_document(0, 0, 20),
    ]
    # This batch adds enough common lines to exceed the capacity of the cuckoo filters.
    second_batch = [make_document(n, -n, 3_000) for n in range(4, 200)]
    LineIndex.create(spark, str(tmp_path), min_docs=3, n_shards=3)
    indexed_rows, all_docs = [], documents(spark, first_batch + second_batch)
    steps = [
        (first_batch, []),
        (second_batch, []),
        (second_batch, []),
        ([], [0, None, 999, *range(50, 200)]),
        (first_batch, []),
    ]
    for inserted_rows, deleted_ids in steps:
        index, affected_ids = LineIndex(spark, str(tmp_path)), {
            *deleted_ids,
            *dict(inserted_rows),
        }
        with losing_shuffles(spark, every_seconds=0.7, times=2):
            if inserted_rows:
                index.insert(documents(spark, inserted_rows))
            else:
                index.delete(
                    create_local_df(
                        spark,
                        [(doc_id,) for doc_id in deleted_ids * 2],
                        "doc_id bigint",
                    )
                )
        indexed_rows = [
            row for row in indexed_rows if row[0] not in affected_ids
        ] + inserted_rows
        counts = Counter(
            key for _, text in indexed_rows for key in set(normalize_lines(text))
        )
        assert sorted(
            row.n_docs for row in index.reference_counts().collect()
        ) == sorted(counts.values())
        assert_rows_equal(
            index.remove_common_lines(all_docs).select(RESULT_COLUMNS),
            compute_line_dedup_rows(indexed_rows, first_batch + second_batch, 3),
        )
        filter_bytes = b"".join(
            row["filter"]
            for row in index._read("filters", index._changes()[-1:]).collect()
        )
        assert np.count_nonzero(np.frombuffer(filter_bytes, "<u2")) == sum(
            n >= 3 for n in counts.values()
        )


def test_filter_false_positives_do_not_remove_lines(spark, tmp_path, monkeypatch):
    rows = [(n, f"shared\nown {n}") for n in range(3)]
    index = LineIndex.create(spark, str(tmp_path), min_docs=3, n_shards=1)
    index.insert(documents(spark, rows))
    monkeypatch.setattr(
        "citeflow.llm.line_dedup._probe",
        lambda _shard, keys, _filters: keys.select(["key"]),
    )
    assert_rows_equal(
        index.remove_common_lines(documents(spark, rows)).select(RESULT_COLUMNS),
        compute_line_dedup_rows(rows, rows, 3),
    )


def test_uncommitted_and_empty_inserts_leave_index_empty(spark, tmp_path):
    index = LineIndex.create(spark, str(tmp_path), min_docs=1)
    rows = [(1, "a line")]
    with stopping(CommitLog, "append"):
        index.insert(documents(spark, rows))
    index.insert(documents(spark, []))
    assert_rows_equal(
        index.remove_common_lines(documents(spark, rows)).select(RESULT_COLUMNS),
        [(1, 1, 0, "a line")],
    )
    assert index.remove_common_lines(documents(spark, [])).isEmpty()
    with pytest.raises(FileExistsError):
        LineIndex.create(spark, str(tmp_path))


def test_stale_documents_match_documents_with_changed_output(spark, tmp_path):
    first_batch = [
        (1, "menu\nfooter\nown"),
        (2, "MENU\nadvert\nadvert"),
        (None, "advert"),
        (3, "menu"),
        (4, None),
        (5, "x"),
    ]
    second_batch = [(3, "footer\nadvert"), (6, "footer"), (7, "twice"), (7, "twice")]
    index = LineIndex.create(spark, str(tmp_path), min_docs=3, n_shards=2)
    indexed_rows = [*first_batch[:3], *first_batch[4:], *second_batch]
    index.insert(documents(spark, first_batch))
    index.insert(documents(spark, second_batch))
    expected_stale = [(1, 1, 1), (2, 1, 1), (None, 1, 0), (3, 2, 0), (6, 1, 0)]
    assert_rows_equal(index.stale_documents(since=1), expected_stale)
    changed_rows = set(compute_line_dedup_rows(first_batch, indexed_rows, 3)) ^ set(
        compute_line_dedup_rows(indexed_rows, indexed_rows, 3)
    )
    assert {row[0] for row in changed_rows} == {row[0] for row in expected_stale}
    index.restore(1)
    assert_rows_equal(
        index.stale_documents(since=2), [(1, 1, 1), (2, 1, 1), (None, 0, 1), (3, 1, 0)]
    )
    assert index.stale_documents(since=1).isEmpty()


def test_compaction_drops_deleted_rows_and_keeps_earlier_versions_restorable(
    spark, tmp_path
):
    rows = [(n, f"everywhere\ngroup {n // 3}\nown {n}") for n in range(9)]
    index = LineIndex.create(spark, str(tmp_path), min_docs=3, n_shards=2)
    docs = documents(spark, rows)

    def assert_index_matches(indexed_rows: list[tuple]) -> None:
        cleaned_df = LineIndex(spark, str(tmp_path)).remove_common_lines(docs)
        assert_rows_equal(
            cleaned_df.select(RESULT_COLUMNS),
            compute_line_dedup_rows(indexed_rows, rows, 3),
        )

    index.insert(docs)
    index.delete(documents(spark, rows[5:]))
    with stopping(CommitLog, "append"):
        index.compact()
    assert index.version() == 2
    index.compact()
    row_counts = [
        index._read(table, index._changes()).count()
        for table in ("members", "references")
    ]
    assert row_counts == [5, 1 + 2 + 5]
    index.delete(documents(spark, rows[:1]))
    assert_index_matches(rows[1:5])
    assert_rows_equal(index.stale_documents(since=2), [(1, 0, 1), (2, 0, 1)])
    index.restore(1)
    assert_index_matches(rows)
    index.restore(0)
    index.compact()
    assert index.reference_counts().isEmpty()
    for invalid_version in (-1, index.version() + 1):
        with pytest.raises(ValueError):
            index.restore(invalid_version)


def test_stream_applies_latest_event_per_document_across_restart(spark, tmp_path):
    first_batch = [
        (1, "old\nmenu", False, 1),
        (1, "new\nmenu", None, 2),
        (1, "older", False, None),
        (2, "menu", False, 1),
    ]
    first_batch += [
        (3, "menu", False, 5),
        (3, None, True, 5),
        (4, None, False, 1),
        *[(None, "menu\nnew", False, 1)] * 2,
    ]
    second_batch = [
        (2, None, True, 0),
        (None, None, True, 9),
        (3, "NEW\nback", False, 6),
        (99, "menu", True, 1),
    ]
    expected_states = [
        [(1, "new\nmenu"), (2, "menu"), (None, "menu\nnew")],
        [(1, "new\nmenu"), (3, "NEW\nback")],
    ]
    index = LineIndex.create(spark, f"{tmp_path}/index", min_docs=2, n_shards=2)
    events_stream = with_clashing_columns(
        spark.readStream.schema(EVENTS_SCHEMA).parquet(f"{tmp_path}/events*")
    )

    def reference_counts_match(rows: list[tuple]) -> bool:
        counts = Counter(key for _, text in rows for key in set(normalize_lines(text)))
        return sorted(
            row.n_docs for row in index.reference_counts().collect()
        ) == sorted(counts.values())

    create_local_df(spark, first_batch, EVENTS_SCHEMA).write.parquet(
        f"{tmp_path}/events1"
    )
    with stopping(LineIndex, "update", after_it=True):
        index.following(events_stream).trigger(
            availableNow=True
        ).start().awaitTermination()
    assert reference_counts_match(expected_states[0]) and index.version() == 1
    create_local_df(spark, second_batch, EVENTS_SCHEMA).write.parquet(
        f"{tmp_path}/events2"
    )
    index.following(events_stream).trigger(availableNow=True).start().awaitTermination()
    index.update(create_local_df(spark, [], EVENTS_SCHEMA))
    assert reference_counts_match(expected_states[1])
    assert_rows_equal(
        index.remove_common_lines(documents(spark, expected_states[0])).select(
            RESULT_COLUMNS
        ),
        compute_line_dedup_rows(expected_states[1], expected_states[0], 2),
    )


def test_delete_prunes_members_scan_by_id_range(spark, tmp_path):
    index = LineIndex.create(spark, f"{tmp_path}/index")
    deleted_ids = [*range(300), *range(99_800, 100_100)]
    index.insert(
        spark.range(100_000, numPartitions=20).selectExpr(
            "id AS doc_id", "string(id % 7) AS text"
        )
    )
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        members_df = index._members_of(
            stored(create_local_df(spark, zip(deleted_ids), "doc_id bigint")),
            index._changes(),
        )
        assert sorted(row.doc_id for row in members_df.collect()) == deleted_ids[:500]
    scan = members_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert 500 <= scan.metrics().apply("numOutputRows").value() <= 10_000
