"""Parse raw XML rows, each containing one top-level element, into typed records."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from xml.etree.ElementTree import ParseError, fromstring

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode, when
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeflow.functions.identifiers import numeric_id
from citeflow.functions.record import (
    NOTICE_ELEMENT,
    RECORD_ELEMENT,
    record_pmid,
    build_record_schema,
)
from citeflow.functions.xml import count_paths, slice_batches, to_columns


def parse_records(raw_df: DataFrame, fields: Iterable[str] = ()) -> DataFrame:
    """Replace ``xml_text`` with the requested record fields and ``pmid``, passing other columns through.

    Each row is parsed once, without a shuffle. Rows with malformed XML are kept, with all parsed fields null.
    """
    record_schema = build_record_schema(fields)
    passthrough_fields = [field for field in raw_df.schema if field.name != "xml_text"]
    output_schema = StructType([*passthrough_fields, *record_schema.data_type])
    arrow_schema = to_arrow_schema(record_schema.data_type)

    def parse_document(document: str | None) -> tuple | None:
        try:
            return record_schema.read(fromstring(document or ""))
        except ParseError:
            return None

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            parsed_columns = to_columns(
                [parse_document(text.as_py()) for text in batch["xml_text"]],
                arrow_schema,
            )
            yield pa.record_batch(
                [*batch.drop_columns("xml_text").columns, *parsed_columns],
                names=output_schema.names,
            )

    return raw_df.mapInArrow(parse_batches, output_schema).withColumn(
        "pmid", record_pmid()
    )


def prefilter_by_element(raw_df: DataFrame, element: str) -> DataFrame:
    """Keep the raw rows that may contain ``element``. A substring search is far cheaper than parsing the XML."""
    return raw_df.where(col("xml_text").contains(element))


def filter_valid_citations(records: DataFrame) -> DataFrame:
    """Keep the records valid for staging: those with a pmid and an article. Invalid ones never supersede a version."""
    return records.where(col("has_article") & col("pmid").isNotNull())


def classify_records(raw_df: DataFrame) -> DataFrame:
    """Replace ``xml_text`` with ``status`` ("valid" or the first validation failure) and ``pmid``."""
    status = (
        when(col("element").isNull(), "malformed")
        .when(col("element") != RECORD_ELEMENT, "other_element")
        .when(col("pmid_text") == "", "no_pmid")
        .when(col("pmid").isNull(), "bad_pmid")
        .when(~col("has_article"), "no_article")
        .otherwise("valid")
    )
    return parse_records(raw_df).select(
        *raw_df.drop("xml_text").columns, status.alias("status"), "pmid"
    )


def extract_deleted_pmids(raw_df: DataFrame) -> DataFrame:
    """Extract the pmids listed in the feed's deletion notices, including duplicates."""
    candidates = prefilter_by_element(raw_df, NOTICE_ELEMENT).select("xml_text")
    return (
        parse_records(candidates, ["withdrawn_pmids"])
        .where(col("element") == NOTICE_ELEMENT)
        .select(explode("withdrawn_pmids").alias("text"))
        .select(numeric_id("text").alias("pmid"))
        .dropna()
    )


def xml_path_census(raw_df: DataFrame) -> DataFrame:
    """Count every element path in the well-formed rows, to detect schema drift and content that is not extracted."""
    counts_type = pa.list_(
        pa.struct([("element_path", pa.string()), ("n", pa.int64())])
    )

    def count_batch_paths(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            counts = pa.array(
                [count_paths(text.as_py() or "") for text in batch["xml_text"]],
                counts_type,
            )
            yield pa.RecordBatch.from_struct_array(counts.flatten())

    return (
        raw_df.select("xml_text")
        .mapInArrow(count_batch_paths, "element_path string, n bigint")
        .groupBy("element_path")
        .agg(
            F.sum("n").alias("n_elements"),
            count("*").alias("n_records"),
            F.max("n").alias("max_per_record"),
        )
    )
