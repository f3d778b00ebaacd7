"""Test BPE and token files against the tokenizers library, and wavelet matrices against plain arrays."""

import json
import random
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from citeflow.llm import token_files, word_cache
from citeflow.llm.bpe import Codec, decode_documents, encode_documents
from citeflow.llm.token_files import TokenFiles, write_token_files
from citeflow.llm.wavelet import WaveletMatrix, build_matrix
from citeflow.llm.word_cache import read_tokenizer, resolve_tokenizer_path
from citeflow.session import create_local_df
from tests.llm.brute_force import packed
from tests.llm.corpora import (
    documents,
    make_edge_case_documents,
    preserves_input_columns,
    generate_text,
)
from tests.support.compare import assert_rows_equal
from tests.support.faults import losing_shuffles

BYTE_BPE = "byte_bpe_50k.json"

# Strings that trigger special cases in pre-tokenization and normalization.
FRAGMENTS = [
    *"aAsté É×÷ΣİßǅK日🙂1²,.!#'-<|\0\x1c\n\r\t\x85\u00a0\u0301\u1680\u2003\u2028\u3000",
    *(
        "'s",
        "'ll",
        "  ",
        "\n\n",
        "the",
        "aaaa",
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
    ),
]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", BYTE_BPE])
def path(request) -> str:
    return resolve_tokenizer_path(request.param)


def make_edge_case_texts(seed: int) -> list[str]:
    rng = random.Random(seed)
    random_chars = [
        chr(rng.choice([rng.randrange(0xD800), rng.randrange(0xE000, 0x20000)]))
        for _ in range(30)
    ]
    return [
        "".join(rng.choices(FRAGMENTS + random_chars, k=rng.randrange(25)))
        for _ in range(400)
    ]


@pytest.mark.parametrize(
    "slots, ids", [(1 << 16, 1 << 22), (7, 10)], ids=["roomy cache", "tiny cache"]
)
def test_both_encoders_match_reference_tokenizer(path, monkeypatch, slots, ids):
    monkeypatch.setattr(word_cache, "CACHED_WORDS", slots)
    monkeypatch.setattr(word_cache, "CACHED_IDS", ids)
    tokenizer = Tokenizer.from_file(path)
    tokenizer_json = read_tokenizer(path)
    codec = Codec(tokenizer_json)
    word_encoder = token_files._get_encoder(
        tokenizer_json,
        token_files._can_skip_pretokenization(json.loads(tokenizer_json)),
    )
    for seed in range(8):
        texts = [
            *make_edge_case_texts(seed),
            generate_text(seed, 500),
            *("a" * size for size in range(70)),
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        encoded = codec.encode(pa.array(texts))
        assert (
            encoded.to_pylist()
            == word_encoder.encode(pa.array(texts)).to_pylist()
            == expected
        )
        assert codec.decode(encoded).to_pylist() == tokenizer.decode_batch(
            expected, skip_special_tokens=False
        )


def test_edge_case_documents_round_trip(spark, path):
    tokenizer = Tokenizer.from_file(path)
    rows = make_edge_case_documents()
    result_df = decode_documents(encode_documents(documents(spark, rows), path), path)
    encoded = [
        (doc_id, tokenizer.encode(text or "", add_special_tokens=False).ids)
        for doc_id, text in rows
    ]
    assert_rows_equal(
        result_df.select("doc_id", "n_tokens", "token_ids", "decoded"),
        [
            (
                doc_id,
                len(ids),
                packed(ids),
                tokenizer.decode(ids, skip_special_tokens=False),
            )
            for doc_id, ids in encoded
        ],
    )
    assert preserves_input_columns(result_df, ("n_tokens", "token_ids"))


def test_decodes_null_and_truncated_token_ids(spark):
    path = resolve_tokenizer_path(BYTE_BPE)
    partial_char_ids = Tokenizer.from_file(path).encode("日").ids[:1]
    ids_df = create_local_df(
        spark, [(None,), (packed(partial_char_ids),)], "token_ids binary"
    )
    assert_rows_equal(
        decode_documents(ids_df, path).select("decoded"), [("",), ("\ufffd",)]
    )


def test_replaces_invalid_utf8_bytes(spark):
    # The text is intentionally invalid UTF-8.
    invalid_df = create_local_df(spark, [(b"a\xffb",)], "text binary").selectExpr(
        "string(text) AS text"
    )
    assert (
        encode_documents(
            invalid_df, resolve_tokenizer_path(BYTE_BPE), with_decoded=True
        )
        .first()
        .decoded
        == "a\ufffdb"
    )


def test_rejects_tokenizer_that_cannot_encode_per_word(spark, tmp_path):
    config = json.loads(read_tokenizer(resolve_tokenizer_path(BYTE_BPE)))
    config["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(config))
    with pytest.raises(ValueError, match="word by word"):
        encode_documents(documents(spark, []), str(tmp_path / "prefixed.json"))


@settings(deadline=None, max_examples=40)
@given(
    st.sampled_from([1, 2, 511, 512, 513, 3000]),
    st.sampled_from([1, 2, 5, 256, 257, 70_000]),
    st.integers(0, 9),
)
def test_wavelet_matrix_matches_plain_array(length, n_symbols, seed):
    symbols = np.random.default_rng(seed).integers(n_symbols, size=length)
    matrix = WaveletMatrix(
        {name: array.ravel() for name, array in build_matrix(symbols).items()}
    )
    assert (
        matrix.decode().tolist()
        == matrix.access(np.arange(length)).tolist()
        == symbols.tolist()
    )
    for symbol in (0, symbols[0], symbols.max(), n_symbols):
        assert (
            matrix.locate(symbol).tolist() == np.flatnonzero(symbols == symbol).tolist()
        )
        assert (
            matrix.count(symbol, length // 3)
            == (symbols[length // 3 :] == symbol).sum()
        )


def test_token_files_support_read_count_and_search(spark, tmp_path):
    path = resolve_tokenizer_path(BYTE_BPE)
    output_dir = f"{tmp_path}/token files"
    rows = make_edge_case_documents() + [
        (doc_id, generate_text(doc_id, 150)) for doc_id in range(200, 100, -1)
    ]
    with losing_shuffles(spark, every_seconds=0.5, times=4):
        write_token_files(
            documents(spark, rows), output_dir, path, end_id=2, shard_text_bytes=4_000
        )
    files = TokenFiles(spark, output_dir)
    tokenizer = Tokenizer.from_file(path)

    actual = files.documents().orderBy("start").collect()
    expected = [
        (doc_id, packed([*tokenizer.encode(text or "").ids, 2]))
        for doc_id, text in rows
    ]
    assert_rows_equal([(row.doc_id, row.token_ids) for row in actual], expected)
    assert [row.doc_id for row in actual] == sorted(
        doc_id for doc_id, _ in rows if doc_id is not None
    ) + [None, None]
    assert [row.start for row in actual] == [
        0,
        *accumulate(row.n_tokens for row in actual[:-1]),
    ]
    assert files.manifest.count() > 10

    stream = np.frombuffer(b"".join(row.token_ids for row in actual), "<u4").tolist()
    assert_rows_equal(
        files.tokens_between(len(stream) - 5_000, len(stream) + 9),
        list(enumerate(stream))[-5_000:],
    )
    assert_rows_equal(
        files.counts([2, 50256, 99_999]), [(2, len(rows)), (50256, 1), (99_999, 0)]
    )
    assert_rows_equal(
        files.occurrences(2),
        [
            (row.doc_id, row.n_tokens - 1, row.start + row.n_tokens - 1)
            for row in actual
        ],
    )
