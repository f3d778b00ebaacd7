"""Small test corpora. All texts are synthetic, including the toxic and garbled ones."""

from __future__ import annotations

import random

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from citeflow.llm.frames import arrow_schema
from citeflow.llm.tables import CORPUS_SCHEMAS
from citeflow.session import create_local_df

# Column names that operators use in auxiliary inputs, intermediate results and outputs, for testing name collisions.
CLASHING_COLUMNS = (
    "text_key node copies size count rank shard slot before value chunk window start tie spans score kept evidence "
    "n_tokens n_words token_ids n_links coverage _0 _key_hash _range axis0"
).split()


def generate_text(
    seed: int, n_words: int, vocabulary: int = 5_000, letters: str = "aeinorst"
) -> str:
    """Generate random words from a fixed vocabulary, with frequencies skewed towards its first entries."""
    rng = random.Random(seed)
    word_ids = [
        int(vocabulary ** rng.random()) + len(letters) ** 2 for _ in range(n_words)
    ]
    base = len(letters)
    return " ".join(
        "".join(
            letters[word_id // base**i % base] for i in range(8) if base**i <= word_id
        )
        for word_id in word_ids
    )


def make_edge_case_documents() -> list[tuple[int | None, str | None]]:
    """Return documents covering nulls, blanks, duplicate rows and ids, non-Latin scripts, and a very long text and word."""
    duplicate_text = generate_text(1, 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\r\x0b\x0c"),
        (None, None),
        (None, duplicate_text),
        (4, duplicate_text),
        (4, duplicate_text),
        (4, generate_text(2, 60)),
        (-5, duplicate_text.upper()),
        (6, "One"),
        (7, "one two\u00a0three\u2003four \0 five"),
        (
            8,
            "İstanbul ΟΔΟΣ Straße e\u0301 日本語のテキスト 🙂🙂 “quoted” it's 12,345.6 × ÷, <|endoftext|>  end ",
        ),
        (9, "line one\nline one\n\n  \nline one\r\nline one\n" * 9),
        (10, generate_text(3, 60_000)),
        (11, "ab" * 10_000),
        (2**63 - 2, generate_text(4, 80)),
    ]


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: lit("other") for name in [*CLASHING_COLUMNS, "a.b"]})


def documents(spark, rows: list[tuple]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) rows, adding null metadata and the clashing columns."""
    padded_rows = [(*row, None, None, None) for row in rows]
    return with_clashing_columns(
        create_local_df(spark, padded_rows, CORPUS_SCHEMAS["documents"]).coalesce(2)
    )


def write_corpus(output_dir, **tables: list[tuple]) -> str:
    """Write the corpus tables as Parquet. Missing columns are filled with nulls and missing tables are written empty."""
    for name, schema in CORPUS_SCHEMAS.items():
        schema = arrow_schema(schema)
        rows = [
            dict(zip(schema.names, row, strict=False)) for row in tables.get(name, [])
        ]
        pq.write_table(
            pa.Table.from_pylist(rows, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def preserves_input_columns(
    result_df: DataFrame, added_columns: tuple[str, ...]
) -> bool:
    """Return whether each clashing column appears once and keeps its input string type unless the operator adds it."""
    string_flags = [
        (name, dtype == "string")
        for name, dtype in result_df.dtypes
        if name in CLASHING_COLUMNS
    ]
    return sorted(string_flags) == sorted(
        (name, name not in added_columns) for name in CLASHING_COLUMNS
    )
