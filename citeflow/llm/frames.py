"""Shared Spark helpers for applying batch functions to texts and materializing intermediate tables."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from string import ascii_lowercase, ascii_uppercase
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count,
    inline,
    length,
    lower,
    monotonically_increasing_id,
    octet_length,
    sha2,
    spark_partition_id,
    struct,
    translate,
    unhex,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from citeflow.functions.text import or_empty
from citeflow.llm.arrays import slice_by_bytes
from citeflow.operators.skew import skew_join
from citeflow.storage.files import generate_unique_name
from citeflow.storage.scratch import ROW_GROUP_BYTES, scratch_folder, new_scratch_path

Value = TypeVar("Value")
Store = Callable[[DataFrame], DataFrame]

SLICE_BYTES = 1 << 20

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_TABLE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": 1,
    "parquet.block.size": ROW_GROUP_BYTES,
    # A single row can be several megabytes, so the writer must check its buffer size starting from the first row.
    "parquet.page.size.row.check.min": 1,
}


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each query, unless the session sets the option explicitly."""
    if spark.conf.get(_FREE_SHUFFLES, None) is not None:
        yield
        return
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.unset(_FREE_SHUFFLES)


def stored(rows: DataFrame, path: str | None = None) -> DataFrame:
    """Materialize ``rows`` in the shared checkpoint directory and read them back, freeing upstream shuffle files."""
    spark = rows.sparkSession
    path = path or new_scratch_path(spark, "table")
    with _shuffle_cleanup(spark):
        rows.write.options(**_TABLE_OPTIONS).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession, label: str) -> Iterator[Store]:
    """Yield a version of ``stored`` for temporary tables that are only needed inside the ``with`` block."""
    with scratch_folder(spark, label) as scratch_dir:
        yield lambda rows: stored(rows, f"{scratch_dir}/{generate_unique_name()}")


def broadcast_per_worker(
    spark: SparkSession, factory: Callable[[], Value]
) -> Callable[[], Value]:
    """Broadcast a factory of bounded size. Each Python worker builds the value once and caches it across tasks."""
    broadcast = spark.sparkContext.broadcast({"recipe": cloudpickle.dumps(factory)})

    def get_value() -> Value:
        if "value" not in broadcast.value:
            broadcast.value["value"] = pickle.loads(broadcast.value["recipe"])()
        return broadcast.value["value"]

    return get_value


def to_batch(columns: Sequence, schema: pa.Schema) -> pa.RecordBatch:
    """Build a record batch from NumPy arrays, Arrow arrays or lists."""
    arrays = [
        (
            column.cast(field.type)
            if isinstance(column, pa.Array)
            else pa.array(column, field.type)
        )
        for column, field in zip(columns, schema, strict=True)
    ]
    return pa.RecordBatch.from_arrays(arrays, schema=schema)


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def map_batches(
    rows: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Sequence]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields sequences of columns instead of record batches."""
    output_schema = arrow_schema(schema)
    return rows.mapInArrow(
        lambda batches: (to_batch(columns, output_schema) for columns in func(batches)),
        schema,
    )


def with_isolated_columns(
    rows: DataFrame,
    new_columns: list[str],
    add_columns: Callable[[list[Column]], DataFrame],
) -> DataFrame:
    """Call ``add_columns`` with the existing columns under temporary aliases to avoid name collisions."""
    passthrough_columns = rows.drop(*new_columns).columns
    quoted_names = ["`" + name.replace("`", "``") + "`" for name in passthrough_columns]
    temp_names = [f"_{i}" for i in range(len(passthrough_columns))]
    result = add_columns(
        [
            col(name).alias(alias)
            for name, alias in zip(quoted_names, temp_names, strict=True)
        ]
    )
    return result.select(*temp_names, *new_columns).toDF(
        *passthrough_columns, *new_columns
    )


def with_computed_columns(
    rows: DataFrame,
    func: Callable[..., Sequence],
    schema: str,
    inputs: Sequence[Column | str] = ("text",),
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``func`` computes from slices of ``inputs``. Slices are sized by the first input's bytes."""
    output_schema = arrow_schema(schema)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            columns = batch.flatten()
            for part in slice_by_bytes(columns[0], slice_bytes):
                yield to_batch(
                    func(*(column[part] for column in columns)), output_schema
                ).to_struct_array()

    # Wrap the UDF in a generator expression so it runs once, however many of its columns are selected or filtered on.
    results = inline(array(arrow_udf(process_batches, schema)(struct(*inputs))))
    return with_isolated_columns(
        rows, output_schema.names, lambda columns: rows.select(*columns, results)
    )


def lower_ascii(col_name: str) -> Column:
    """Lowercase only the letters A-Z. Pure ASCII values use the much faster built-in ``lower``."""
    is_ascii = octet_length(col_name) == length(col_name)
    return when(is_ascii, lower(col_name)).otherwise(
        translate(col_name, ascii_uppercase, ascii_lowercase)
    )


def text_key() -> Column:
    """Return the SHA-256 digest of ``text`` for use as a join key. Null is treated as an empty string."""
    return unhex(sha2(or_empty("text"), 256)).alias("text_key")


def join_results_by_text(docs: DataFrame, results: DataFrame) -> DataFrame:
    """Left-join ``results`` to ``docs`` on ``text_key``. ``results`` must have at most one row per key."""
    new_columns = results.drop("text_key").columns
    return with_isolated_columns(
        docs,
        new_columns,
        lambda columns: skew_join(
            docs.select(*columns, text_key()), results, "text_key", "left"
        ),
    )


def deduplicate_texts(docs: DataFrame, store: Store) -> DataFrame:
    """Return (text, copies, first_id, text_key, node) for each distinct text, with a unique id in ``node``.

    Duplicates are aggregated map-side before the shuffle, so even a heavily duplicated text does not cause skew.
    """
    texts = docs.groupBy(or_empty("text").alias("text")).agg(
        count("*").alias("copies"), F.min("doc_id").alias("first_id")
    )
    return store(
        texts.select("*", text_key(), monotonically_increasing_id().alias("node"))
    )


def with_prefix_sum(
    rows: DataFrame, order_by: Sequence[Column | str], weight: Column, store: Store
) -> DataFrame:
    """Add ``before``, the exclusive prefix sum of ``weight``. The global window sees only one row per range partition."""
    partitioned = store(
        rows.repartitionByRange(*order_by).withColumns(
            {"_range": spark_partition_id(), "_weight": weight}
        )
    )
    partition_offset = F.sum("_weight").over(Window.orderBy("_range")) - col("_weight")
    partition_totals = partitioned.groupBy("_range").agg(
        F.sum("_weight").alias("_weight")
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned.withColumn(
            "before", F.sum("_weight").over(running_window) - col("_weight")
        )
        .join(
            partition_totals.select("_range", partition_offset.alias("_base")), "_range"
        )
        .withColumn("before", col("before") + col("_base"))
        .drop("_range", "_weight", "_base")
    )
