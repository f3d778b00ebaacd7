"""Group spelling variants at edit distance 1 using a join-based trie traversal.

The trie is stored as an edge table and the search as a table of (word, position, node, edits) states. Each level
joins the two, and a state that reaches a leaf with exactly one edit is a match. Four optimizations limit the work:

- A single edit leaves either the first or the second half of a word intact. Words are therefore also searched in
  reverse, with a separate root per length and intact half (Mihov and Schulz, Computational Linguistics 2004). This
  avoids trying edits near the top of a trie, where the branching factor is highest.
- Edit distance is symmetric. A state only deletes a letter or substitutes a greater one, and pairs are then mirrored.
- Paths are compressed: an edge holds all letters up to the next branch, so long words need no extra levels.
- After its edit, a state must match the remaining suffix exactly. Each edge has a 64-bit Bloom filter of the word
  suffixes below it, and an edit is pruned if the state's own suffix is not in that filter.

Join fan-out is at most one edge per letter of the alphabet, regardless of how many words are below a node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    length,
    lit,
    regexp_extract_all,
)

from citeflow.llm.frames import Store, lower_ascii, stored, workspace
from citeflow.operators.skew import skew_join
from citeflow.session import union_all

# The ASCII letters and the upper quarter of Latin-1.
LATIN_LETTER = "[a-zA-ZÀ-ÿ]"

_SEARCH_COLUMNS = ["word", "n", "backwards", "target_length"]


def extract_words(
    docs: DataFrame, letter_pattern: str = LATIN_LETTER, min_length: int = 1
) -> DataFrame:
    """Return (doc_id, word) for every maximal run of at least ``min_length`` letters, with A-Z lowercased.

    ``letter_pattern`` is a regex matching one character. Texts are not truncated, null or empty texts produce no
    rows, duplicate documents produce duplicate rows, and other columns are ignored.
    """
    matches = regexp_extract_all(
        "text", lit(f"{letter_pattern}{{{min_length},}}"), lit(0)
    )
    return docs.select("doc_id", explode(matches).alias("word")).withColumn(
        "word", lower_ascii("word")
    )


def _common_prefix_length_sql(a: str, b: str) -> str:
    """Build SQL for the common prefix length of two strings. Binary search keeps it cheap for very long strings."""
    candidate_length = "known + shiftleft(1, bit)"
    return f"""CASE
        WHEN startswith({b}, {a}) THEN length({a})
        WHEN left({a}, 2) != left({b}, 2) THEN int(left({a}, 1) = left({b}, 1))
        ELSE aggregate(
            sequence(int(log2(length({a}))) + 1, 0), 0,
            (known, bit) -> IF(left({a}, {candidate_length}) = left({b}, {candidate_length}), {candidate_length}, known)
        )
    END"""


def _suffix_bit_sql(start: str) -> str:
    """Build SQL for the Bloom filter bit of the suffix of ``rest`` beginning at ``start``."""
    return f"shiftleft(1L, hash(substr(rest, {start})) & 63)"


def _initial_states(counts: DataFrame) -> DataFrame:
    """Create each word's forward and reverse search states, targeting words of equal length or one letter shorter."""
    return (
        counts.selectExpr("word", "n", "explode(array(false, true)) AS backwards")
        .withColumn("word", expr("IF(backwards, reverse(word), word)"))
        .selectExpr(
            "*", "explode(array(length(word), length(word) - 1)) AS target_length"
        )
        .selectExpr(
            *_SEARCH_COLUMNS,
            "shiftright(target_length + int(backwards), 1) AS position",
            "0 AS edits",
        )
        .selectExpr(
            "*",
            "concat_ws(':', int(backwards), target_length, left(word, position)) AS node",
        )
    )


def _with_remaining_suffix(states: DataFrame) -> DataFrame:
    """Add ``rest``, the unread suffix, and ``surplus``, the number of deletions needed to reach the target length."""
    return states.selectExpr(
        "*",
        "substr(word, position + 1) AS rest",
        "length(word) - target_length AS surplus",
    )


def _next_trie_edges(states: DataFrame) -> DataFrame:
    """Build the next level of trie edges from the unedited states whose word has the target length.

    A node is identified by its root and path, so an edge points to ``node`` concatenated with ``label``. An edge with
    only one word below it points to a leaf, and ``leaf_n`` is that word's count.
    """
    aggs = [
        "min(rest) AS lowest",
        "max(rest) AS highest",
        "max(n) AS n",
        f"bit_or({_suffix_bit_sql('2')}) AS endings",
    ]
    label = f"left(lowest, {_common_prefix_length_sql('lowest', 'highest')}) AS label"
    return (
        _with_remaining_suffix(states)
        .filter("edits = 0 AND surplus = 0")
        .groupBy("node", expr("left(rest, 1) AS letter"))
        .agg(*map(expr, aggs))
        .selectExpr(
            "node",
            "letter",
            label,
            "endings",
            "IF(lowest = highest, n, NULL) AS leaf_n",
        )
    )


def _advance(states: DataFrame, edges: DataFrame) -> DataFrame:
    """Advance each state along every compatible outgoing edge, applying its edit at the first mismatch."""
    probes = _with_remaining_suffix(states).selectExpr(
        "*", f"IF(edits = 0, {_suffix_bit_sql('2 + surplus')}, 0) AS ending"
    )
    can_edit = "(ending & endings) != 0 AND IF(surplus = 0, rest < letter, substr(rest, 2, 1) = letter)"
    matches_after_edit = (
        "startswith(substr(rest, shared + 2), substr(label, shared + 2 - surplus))"
    )
    return (
        skew_join(probes, edges, "node")
        .filter(f"startswith(rest, letter) OR ({can_edit})")
        .selectExpr(
            "*",
            "length(label) AS width",
            f"explode(array({_common_prefix_length_sql('label', 'rest')})) AS shared",
        )
        .filter(
            f"shared = width OR (edits = 0 AND (surplus = 1 OR rest < label) AND {matches_after_edit})"
        )
        .selectExpr(
            *_SEARCH_COLUMNS,
            "position + width + IF(shared = width, 0, surplus) AS position",
            "concat(node, label) AS node",
            # Reaching a leaf with one letter left over counts as deleting that last letter.
            "IF(shared < width OR (leaf_n IS NOT NULL AND surplus = 1), 1, edits) AS edits",
            "leaf_n",
        )
        .filter("leaf_n IS NULL OR edits = 1")
    )


def find_single_edit_pairs(counts: DataFrame, store: Store = stored) -> DataFrame:
    """Return (word, n, near, near_n), in both orders, for words one insertion, deletion or substitution apart.

    ``counts`` must contain distinct non-empty words and their count ``n``. Edits operate on code points. Each trie
    level is materialized with ``store``.
    """
    frontier, levels = _initial_states(counts), []
    while not levels or not frontier.isEmpty():
        levels.append(store(_advance(frontier, _next_trie_edges(frontier))))
        frontier = levels[-1].filter("leaf_n IS NULL").drop("leaf_n")

    unreversed_cols = {
        name: expr(f"IF(backwards, reverse({name}), {name})")
        for name in ("word", "near")
    }
    found_forwards = "startswith(word, left(near, shiftright(target_length, 1)))"
    symmetric_pairs = "stack(2, word, n, near, leaf_n, near, leaf_n, word, n) AS (word, n, near, near_n)"
    return (
        union_all(levels)
        .filter("leaf_n IS NOT NULL")
        .selectExpr("*", "right(node, target_length) AS near")
        .withColumns(unreversed_cols)
        .filter(f"NOT (backwards AND {found_forwards})")
        .selectExpr(symmetric_pairs)
    )


def _resolve_roots(forms: DataFrame, store: Store) -> DataFrame:
    """Add the ``root`` of each word's ``form`` chain by pointer jumping, which doubles the distance on each pass."""
    roots = forms.selectExpr("*", "form AS root", "true AS moved")
    while not roots.filter("moved").isEmpty():
        joined = skew_join(
            roots, roots.selectExpr("word AS root", "root AS further"), "root", "left"
        )
        update_exprs = "coalesce(further, root) AS root", "further IS NOT NULL AS moved"
        roots = store(joined.selectExpr(*forms.columns, *update_exprs))
    return roots.drop("moved")


def group_spellings(
    occurrences: DataFrame, min_length: int = 6, min_count: int = 5, min_ratio: int = 5
) -> DataFrame:
    """Group spelling variants, returning (word, form, root, n, n_near, form_n).

    ``occurrences`` has one ``word`` row per occurrence, as returned by ``extract_words``. Only words with at least
    ``min_length`` letters and ``min_count`` occurrences are kept. A word's ``form`` is the most frequent of its
    ``n_near`` neighbors at edit distance 1, with ties broken by code point order, provided it is at least
    ``min_ratio`` times as frequent as the word; otherwise ``form`` and ``form_n`` are null. ``root`` is the end of
    the ``form`` chain, or the word itself if it has no form.

    Null and empty words are ignored, duplicate rows are all counted, word length is unbounded, other columns are
    ignored, and empty input produces empty output.
    """
    if min_ratio <= 1:
        raise ValueError(
            f"a form must be commoner than its word, or forms could run in circles: {min_ratio}"
        )
    with workspace(occurrences.sparkSession, "spelling") as store:
        # The generator blocks filter pushdown, which would make Spark compute each word twice.
        words = occurrences.selectExpr("stack(1, word) AS word").filter(
            length("word") >= max(min_length, 1)
        )
        counts = store(
            words.groupBy("word")
            .agg(count("*").alias("n"))
            .filter(col("n") >= min_count)
        )
        pairs = find_single_edit_pairs(counts, store)
        neighbor_counts = pairs.groupBy("word").agg(count("*").alias("n_near"))
        form_aggs = expr("min(struct(-near_n, near)).near AS form"), F.max(
            "near_n"
        ).alias("form_n")
        forms = store(
            pairs.filter(col("near_n") >= min_ratio * col("n"))
            .groupBy("word")
            .agg(*form_aggs)
        )
        joined = counts.join(neighbor_counts, "word", "left").join(
            _resolve_roots(forms, store), "word", "left"
        )
        filled = joined.withColumn("root", coalesce("root", "word")).fillna(
            {"n_near": 0}
        )
        return stored(filled.select("word", "form", "root", "n", "n_near", "form_n"))
