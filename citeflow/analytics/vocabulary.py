"""Map the snapshot's codes to their names, and find mentions of heading names in titles and abstracts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_join,
    col,
    count,
    count_distinct,
    count_if,
    create_map,
    explode,
    inline,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    struct,
    substring_index,
    when,
)

from citeflow.functions.text import is_non_empty, or_null, words
from citeflow.operators.corpus import Corpus, heading_sets
from citeflow.operators.records import filter_valid_citations
from citeflow.operators.skew import skew_join, ensure_parallelism
from citeflow.schemas import VERSION_KEY
from citeflow.session import union_all
from citeflow.sources.feed import deduplicate_by_section, list_feed_files
from citeflow.sources.xml_files import scan_files
from citeflow.storage.outputs import replace_table
from citeflow.storage.scratch import materialize

# Code kind -> (record field holding its names, staging table, staging column).
_CODE_KINDS = {
    "mesh": ("descriptor_names", "mesh", "mesh"),
    "qual": ("qualifier_names", "mesh", "qual"),
    "type": ("type_names", "types", "pub_type"),
}
_CODE_KEY = ["code_kind", "code"]
_LINE_KEY = [*VERSION_KEY, "line_id"]


def code_names(spark: SparkSession, feed_dir: str) -> DataFrame:
    """Return (code_kind, code, code_name, n_names) for every code in the valid records of files that can be staged.

    Each code takes its name from the latest section that provides one. Ties go to the name that sorts first.
    """
    files = [file for file in list_feed_files(spark, feed_dir) if file.is_section_file]
    with scan_files(
        spark, files, [field for field, _, _ in _CODE_KINDS.values()]
    ) as scan:
        by_kind = create_map(
            *[
                value
                for kind, (field, _, _) in _CODE_KINDS.items()
                for value in (lit(kind), field)
            ]
        )
        name_variants = (
            filter_valid_citations(scan.records(deduplicate_by_section(scan.sound)))
            .select("section_no", explode(by_kind).alias("code_kind", "named"))
            .select("section_no", "code_kind", inline("named"))
            .filter(is_non_empty("code"))
            .groupBy(*_CODE_KEY, or_null("name").alias("name"))
            .agg(F.max("section_no").alias("section_no"))
        )
        latest_name = F.min(
            when(is_non_empty("name"), struct(-col("section_no"), "name"))
        )["name"]
        return materialize(
            name_variants.groupBy(_CODE_KEY).agg(
                latest_name.alias("code_name"), count("name").alias("n_names")
            )
        )


def build_code_vocabulary(
    corpus: Corpus, names: DataFrame, vocabulary_dir: str
) -> DataFrame:
    """Overwrite the vocabulary table with ``code_names`` and current citation counts, including unnamed codes in use."""
    code_usage = union_all(
        corpus.current(table).select(
            lit(kind).alias("code_kind"), col(column).alias("code"), "pmid"
        )
        for kind, (_, table, column) in _CODE_KINDS.items()
    )
    counts = (
        code_usage.filter(is_non_empty("code"))
        .groupBy(_CODE_KEY)
        .agg(count_distinct("pmid").alias("n_citations"))
    )
    return replace_table(
        names.join(counts, _CODE_KEY, "full").fillna(0), vocabulary_dir
    )


def tag_heading_mentions(corpus: Corpus, names: DataFrame) -> DataFrame:
    """Count title and abstract mentions per citation and heading, and flag whether the heading is assigned.

    At each token that starts a heading name, the n-gram of that name's length is looked up, so overlapping and nested
    mentions all count. Matching runs on all staged texts as they are scanned, including superseded versions; only the
    much smaller set of mentions is shuffled to filter to each citation's current line.
    """
    heading_tokens = names.filter(col("code_kind") == "mesh").select(
        "code", words("code_name").alias("words")
    )
    entries = heading_tokens.select(
        "code", array_join("words", " "), size("words")
    ).toDF("mesh", "phrase", "length")
    dictionary = materialize(entries.filter("length > 0"))
    first_tokens = dictionary.select(
        substring_index("phrase", " ", 1).alias("word"), "length"
    ).distinct()
    max_length = dictionary.agg(F.max("length")).first()[0] or 1

    texts = ensure_parallelism(
        corpus.staged("info")
        .select(*_LINE_KEY, "title", "abstract")
        .dropna(subset=_LINE_KEY)
    )
    token_windows = (
        texts.withColumn("row", monotonically_increasing_id())
        .select(
            *_LINE_KEY,
            "row",
            posexplode(array(words("title"), words("abstract"))).alias(
                "field", "words"
            ),
        )
        .select("*", posexplode("words").alias("place", "word"))
        .select(
            *_LINE_KEY,
            "row",
            "field",
            "word",
            F.slice("words", col("place") + 1, max_length).alias("run"),
        )
    )
    ngrams = (
        skew_join(token_windows, first_tokens, "word")
        .filter(col("length") <= size("run"))
        .select(
            *_LINE_KEY,
            "row",
            "field",
            array_join(F.slice("run", 1, "length"), " ").alias("phrase"),
        )
    )
    # Deduplicate lines that were staged more than once.
    mentions = (
        skew_join(ngrams, dictionary, "phrase")
        .join(corpus.citations(line_id=col("line_id")), _LINE_KEY, "left_semi")
        .withColumn("last_row", F.max("row").over(Window.partitionBy(_LINE_KEY)))
        .filter("row = last_row")
    )
    return (
        mentions.groupBy(*VERSION_KEY, "mesh")
        .agg(
            count_if(col("field") == 0).alias("n_in_title"),
            F.sum("field").alias("n_in_abstract"),
        )
        .join(heading_sets(corpus.staged("mesh")), VERSION_KEY, "left")
        .withColumn(
            "is_assigned", array_contains("headings", col("mesh")).eqNullSafe(True)
        )
        .select("pmid", "mesh", "n_in_title", "n_in_abstract", "is_assigned")
    )
