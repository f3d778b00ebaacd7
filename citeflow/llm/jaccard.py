"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

With shingles sorted by ascending frequency, two distinct matching sets share at least two shingles in their prefixes.
Sets are split by prefix length. A small set enumerates the shingle pairs in its prefix and is matched to other small
sets with an equi-join; a large set scans the inverted lists of its shingles and counts the hits. The boundary is the
prefix length that minimizes the combined estimated cost of the two strategies.

Document pairs are never materialized. Inverted lists point to blocks of similar sets, and the sets in a block probe
them together. Each set is verified exactly against its candidate blocks, and verification emits only a count of links
(matching pairs) and a spanning forest.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_min,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    getbit,
    greatest,
    lit,
    nullif,
    pmod,
    posexplode,
    row_number,
    sha2,
    shiftright,
    sort_array,
    struct,
    to_json,
    unhex,
    when,
    xxhash64,
)

from citeflow.llm.arrays import (
    list_array,
    lengths_to_offsets,
    segment_ids,
    run_starts,
    rebatch_by_key,
)
from citeflow.llm.frames import (
    Store,
    deduplicate_texts,
    map_batches,
    stored,
    with_computed_columns,
    join_results_by_text,
    workspace,
)
from citeflow.llm.texts import (
    hash_spans,
    to_text_buffer,
    split_on_whitespace,
    hash_windows,
    count_remaining_words,
)
from citeflow.operators.components import connected_components
from citeflow.operators.skew import skew_join
from citeflow.session import full_parallelism

# Target shingle count per side of a verification tile. Each set weighs at least _MIN_WEIGHT, which caps the set count.
BLOCK_SHINGLES = 32_768
_MIN_WEIGHT = 256

# Longest prefix considered as the boundary. Above this, a single set would generate over half a million pairs.
_MAX_BOUNDARY = 1024

# Broadcast up to this many node ids (32 MB) to avoid shuffling all texts. Above that, fall back to a regular join.
_BROADCAST_NODES = 4_000_000

# Rank offset that puts large sets above all small ones. Each link is found by the higher-ranked set of the pair.
_LARGE = 1 << 62
_NO_ID = (1 << 63) - 1


def _with_shingles(
    texts: DataFrame, width: int, hash_fraction: float = 1.0
) -> DataFrame:
    """Replace ``text`` with its set ``size`` and the ``shingles`` in the lowest ``hash_fraction`` of the hash range."""
    max_hash = np.uint64(min(int(hash_fraction * 2**64), 2**64 - 1))

    def compute_shingles(column: pa.Array) -> Sequence:
        buffer = to_text_buffer(pc.ascii_lower(column))
        starts, ends, word_offsets = split_on_whitespace(buffer)
        remaining = count_remaining_words(word_offsets)
        text_ids = segment_ids(word_offsets)
        valid = (remaining >= width) | (remaining == np.diff(word_offsets)[text_ids])
        hashes = hash_windows(hash_spans(buffer.data, starts, ends), remaining, width)[
            valid
        ]
        text_ids = text_ids[valid]
        for text_hashes in np.split(hashes, run_starts(text_ids)):
            text_hashes.sort()
        distinct = run_starts(text_ids, hashes)
        sampled = distinct[hashes[distinct] <= max_hash]
        offsets = lengths_to_offsets(
            np.bincount(text_ids[sampled], minlength=len(column))
        )
        return np.bincount(text_ids[distinct], minlength=len(column)), list_array(
            hashes[sampled].view(np.int64), offsets
        )

    return with_computed_columns(
        texts, compute_shingles, "size bigint, shingles array<bigint>"
    ).drop("text")


def _max_missing_shingles(percent: int) -> Column:
    """Return the maximum number of a set's shingles that can be missing from a matching set."""
    return expr(f"size * {100 - percent} DIV 100")


def _compute_set_sizes(
    texts: DataFrame, width: int, percent: int, store: Store
) -> DataFrame:
    """Replace ``text`` with ``size`` and ``may_link``, which is false for sets that cannot match any other.

    A set cannot match if more than ``_max_missing_shingles`` of its shingles are unique to it. Counting shingles in
    a fraction of the hash range, across all texts, is enough to prune most texts.
    """
    with workspace(texts.sparkSession, "own-shingles") as store_temp:
        sets = store_temp(
            _with_shingles(
                texts.select("node", "text"), width, 1.75 * (100 - percent) / 100
            )
        )
        by_shingle = sets.select("node", explode("shingles").alias("shingle")).groupBy(
            "shingle"
        )
        unique_counts = (
            by_shingle.agg(count("*").alias("n"), F.min("node").alias("node"))
            .filter("n = 1")
            .groupBy("node")
            .count()
        )
        may_link = (col("size") > 0) & (
            coalesce("count", lit(0)) <= _max_missing_shingles(percent)
        )
        sizes = sets.join(unique_counts, "node", "left").select(
            "node", "size", may_link.alias("may_link")
        )
        return store(texts.drop("text").join(sizes, "node"))


def _build_candidate_sets(
    docs: DataFrame, width: int, percent: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the set sizes of the deduplicated texts, and the full shingle sets of those that may match."""
    with workspace(docs.sparkSession, "texts") as store_temp:
        texts = deduplicate_texts(docs, store_temp)
        sizes = _compute_set_sizes(texts, width, percent, store)
        nodes = sizes.filter("may_link").select("node")
        nodes = broadcast(nodes) if nodes.count() <= _BROADCAST_NODES else nodes
        return sizes, store(
            _with_shingles(
                texts.select("node", "text").join(nodes, "node", "left_semi"), width
            )
        )


def _shared_shingles(sets: DataFrame, percent: int) -> DataFrame:
    """Return (node, size, shared, twins), where ``shared`` holds the shingles also found in other sets, rarest first.

    ``twins`` is an equivalence class key: it is equal for same-size sets that differ only in their unique shingles,
    such as instances of a template. They have the same similarity to every other set, so one can represent the class.
    """
    postings = sets.select("node", "size", explode("shingles").alias("shingle"))
    frequencies = postings.groupBy("shingle").count().filter("count > 1")
    return (
        skew_join(postings, frequencies, "shingle")
        .groupBy("node", "size")
        .agg(
            sort_array(collect_list(struct("count", "shingle")))["shingle"].alias(
                "shared"
            )
        )
        .filter(col("size") - F.size("shared") <= _max_missing_shingles(percent))
        .withColumn("twins", unhex(sha2(to_json(struct("size", "shared")), 256)))
    )


def _partition_by_weight(df: DataFrame, key: str, name: str) -> DataFrame:
    """Split each ``key`` group into partitions of bounded weight, and add the partition id as column ``name``."""
    partition_counts = df.groupBy(key).agg(
        ceil(F.sum("weight") / BLOCK_SHINGLES).alias("n_parts")
    )
    partition_id = xxhash64(key, pmod(xxhash64("node", key), "n_parts"))
    return (
        skew_join(df, partition_counts, key)
        .withColumn(name, partition_id)
        .drop("n_parts")
    )


def _assign_blocks(sets: DataFrame, percent: int) -> DataFrame:
    """Add each set's ``prefix`` and ``block``, blocking on the minimum hash in the rarer half of its shared shingles.

    Also add ``team``, a group of up to 64 sets within the block, and ``seat``, the set's bit index in that group.
    """
    n_shared = F.size("shared")
    columns = {
        "prefix": F.slice(
            "shared",
            1,
            (_max_missing_shingles(percent) - (col("size") - n_shared) + 2).cast("int"),
        ),
        "anchor": array_min(F.slice("shared", 1, ceil(n_shared / 2).cast("int"))),
        "weight": greatest(n_shared, lit(_MIN_WEIGHT)),
    }
    position = row_number().over(Window.partitionBy("block").orderBy("node")) - 1
    bitmask_columns = {
        "team": xxhash64("block", shiftright(position, 6)),
        "seat": position % 64,
    }
    return (
        _partition_by_weight(sets.withColumns(columns), "anchor", "block")
        .drop("anchor")
        .withColumns(bitmask_columns)
    )


def _choose_prefix_boundary(sets: DataFrame) -> int:
    """Return the prefix length up to which enumerating shingle pairs costs fewer rows than scanning inverted lists.

    A pair costs one row, plus one per matching block. If its two inverted lists are similar, as estimated by a
    min-hash of their blocks, it matches about as many blocks as the shorter list contains.
    """
    postings = sets.select(
        "node",
        "block",
        F.size("prefix").alias("length"),
        explode("prefix").alias("key"),
    )
    list_stats = postings.groupBy("key").agg(
        count_distinct("block").alias("n_blocks"), F.min("block").alias("min_hash")
    )
    by_min_hash = skew_join(postings, list_stats, "key").groupBy(
        "node", "length", "min_hash"
    )
    costs = by_min_hash.agg(
        count("*").alias("n"),
        F.sum("n_blocks").alias("scanned"),
        F.min("n_blocks").alias("found"),
    )
    pair_cost = col("n") * (col("length") - 1 + (col("n") - 1) * col("found")) / 2
    by_length = (
        costs.filter(col("length") <= _MAX_BOUNDARY)
        .groupBy("length")
        .agg(F.sum(pair_cost - col("scanned")))
    )
    lengths, extra_costs = zip((0, 0), *sorted(by_length.collect()), strict=True)
    return min(zip(accumulate(extra_costs), lengths, strict=True))[1]


def _probe_blocks(probes: DataFrame, postings: DataFrame, min_hits: int) -> DataFrame:
    """Return (team, home, seats, lowest) for each group of probing sets (``team``) and candidate block (``home``).

    ``seats`` is a bitmask of the sets with at least ``min_hits`` (1 or 2) keys in the block, and ``lowest`` is the
    block's minimum rank for the matched keys. Each group reads an inverted list once for all its sets, and counts
    their hits in parallel using two bitmasks.
    """

    def merge_hits(acc: Column, mask: Column) -> Column:
        return array(acc[0].bitwiseOR(mask), acc[1].bitwiseOR(acc[0].bitwiseAND(mask)))

    inverted_lists = postings.groupBy("key", col("block").alias("home")).agg(
        F.min("rank").alias("lowest")
    )
    probe_mask = expr("bit_or(shiftleft(1L, seat))").alias("seats")
    probe_groups = probes.groupBy("key", "team").agg(
        probe_mask, F.max("rank").alias("highest")
    )
    hits = skew_join(probe_groups, inverted_lists, "key").filter(
        col("highest") > col("lowest")
    )
    match_mask = aggregate(collect_list("seats"), expr("array(0L, 0L)"), merge_hits)[
        min_hits - 1
    ]
    return hits.groupBy("team", "home").agg(
        match_mask.alias("seats"), F.min("lowest").alias("lowest")
    )


def _find_candidate_blocks(sets: DataFrame) -> DataFrame:
    """Return (node, weight, home) candidates. Small sets join on shingle pairs; large sets scan inverted lists."""
    set_columns = ["rank", "block", "team", "seat"]
    is_large = col("rank") >= _LARGE
    postings = sets.select(*set_columns, explode("prefix").alias("key"))
    pairs = (
        sets.filter(~is_large)
        .select(*set_columns, "prefix", posexplode("prefix").alias("place", "first"))
        .select(
            *set_columns,
            "first",
            explode(F.slice("prefix", col("place") + 2, F.size("prefix"))).alias(
                "second"
            ),
        )
        .select(*set_columns, xxhash64("first", "second").alias("key"))
    )
    candidates = _probe_blocks(pairs, pairs, 1).union(
        _probe_blocks(postings.filter(is_large), postings, 2)
    )
    is_candidate = (getbit("seats", "seat") == 1) & (col("rank") > col("lowest"))
    return (
        skew_join(candidates, sets, "team")
        .filter(is_candidate)
        .select("node", "weight", "home")
    )


def _intersection_sizes(
    shingles: np.ndarray, offsets: np.ndarray, n_members: int
) -> np.ndarray:
    """Return the pairwise intersection sizes between the first ``n_members`` sets and the remaining sets."""
    values, columns = np.unique(shingles, return_inverse=True)
    on_side = np.zeros((2, len(values)), bool)
    on_side[0, columns[: offsets[n_members]]] = on_side[
        1, columns[offsets[n_members] :]
    ] = True
    on_both = on_side.all(axis=0)
    matrix = np.zeros((len(offsets) - 1, on_both.sum()))
    is_shared = on_both[columns]
    matrix[
        segment_ids(offsets)[is_shared], (np.cumsum(on_both) - 1)[columns[is_shared]]
    ] = 1
    return (matrix[:n_members] @ matrix[n_members:].T).astype(np.int64)


def _find_component_roots(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the lowest node in each node's connected component, given the edges from ``left`` to ``right``."""
    roots = np.arange(n_nodes)
    while (roots[left] != roots[right]).any():
        np.minimum.at(
            roots,
            np.maximum(roots[left], roots[right]),
            np.minimum(roots[left], roots[right]),
        )
        roots = roots[roots]
    return roots


def _verify_tiles(batch: pa.RecordBatch, percent: int) -> Sequence:
    """Return the name, tile-local component root and linked document count of each set with a match in its tile."""
    columns = ("tile", "visiting", "rank", "size", "n_docs")
    tile, is_probe, rank, size, n_docs = (
        batch[column].to_numpy(zero_copy_only=False) for column in columns
    )
    shingles = batch["shared"].values.to_numpy()
    offsets = batch["shared"].offsets.to_numpy()
    roots = np.arange(len(batch))
    n_links = np.zeros(len(batch), np.int64)
    tile_starts = run_starts(tile)
    for start, end in zip(tile_starts, [*tile_starts[1:], len(batch)], strict=True):
        split = end - is_probe[start:end].sum()
        members = slice(start, split)
        probes = slice(split, end)
        tile_offsets = offsets[start : end + 1]
        overlap = _intersection_sizes(
            shingles[tile_offsets[0] : tile_offsets[-1]],
            tile_offsets - tile_offsets[0],
            split - start,
        )
        union = size[members, None] + size[probes] - overlap
        links = (100 * overlap >= percent * union) & (
            rank[members, None] < rank[probes]
        )
        n_links[members], n_links[probes] = (
            links @ n_docs[probes],
            n_docs[members] @ links,
        )
        member_idx, probe_idx = np.nonzero(links)
        roots[start:end] = start + _find_component_roots(
            end - start, member_idx, probe_idx + split - start
        )
    linked = np.flatnonzero(n_links)
    return (
        batch["name"].take(linked),
        batch["name"].take(roots[linked]),
        n_links[linked],
    )


def _build_links(
    sets: DataFrame, percent: int, boundary: int | None, store: Store
) -> DataFrame:
    """Return (name, root, n_links) edges that preserve the link graph's components and count each link once."""
    boundary = _choose_prefix_boundary(sets) if boundary is None else boundary
    sets = sets.withColumn(
        "rank", col("node") + when(F.size("prefix") > boundary, _LARGE).otherwise(0)
    )
    candidates = store(
        _partition_by_weight(store(_find_candidate_blocks(sets)), "home", "tile").drop(
            "weight"
        )
    )
    columns = ["tile", "name", "rank", "size", "n_docs", "shared"]
    probes = skew_join(candidates, sets, "node").select(
        *columns, lit(True).alias("visiting")
    )
    block_tiles = candidates.select(col("home").alias("block"), "tile").distinct()
    members = skew_join(block_tiles, sets, "block").select(
        *columns, lit(False).alias("visiting")
    )
    tiles = probes.union(members).repartition(
        full_parallelism(sets.sparkSession), "tile"
    )
    name_type = sets.schema["name"].dataType.simpleString()
    return map_batches(
        tiles.sortWithinPartitions("tile", "visiting"),
        lambda batches: (
            _verify_tiles(batch, percent)
            for batch in rebatch_by_key(batches, "tile", 1000)
        ),
        f"name {name_type}, root {name_type}, n_links bigint",
    )


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 80, boundary: int | None = None
) -> DataFrame:
    """Add ``n_shingles``, ``n_links`` (number of other matching rows) and ``component_id`` (lowest connected id).

    Shingles are the distinct ``width``-word n-grams of a text, after lowercasing A-Z and splitting on ASCII whitespace;
    a shorter text forms a single shingle. Two rows are linked if their Jaccard similarity is greater than or equal to
    ``percent`` / 100. Shingles are compared by 64-bit hash, and texts are never truncated. ``boundary`` overrides the
    cost-based prefix boundary and does not affect the result.

    Null texts and texts without words have no links. Duplicate rows are linked like any other identical texts. Rows
    with a null id are linked too, and ``component_id`` is null only if every id in the component is null.
    ``is_lead_text`` flags the rows containing each component's representative text, which is one of the texts with
    the lowest id. Empty input produces empty output.
    """
    if not 50 < percent <= 100:
        raise ValueError("percent must be above 50 and at most 100")
    with workspace(docs.sparkSession, "jaccard") as store:
        texts, sets = _build_candidate_sets(docs, width, percent, store)
        shared = store(_shared_shingles(sets, percent))
        matches_within_class = 100 * F.size("shared") >= percent * (
            2 * col("size") - F.size("shared")
        )
        class_keys = shared.select(
            "node", "twins", matches_within_class.alias("links_twins")
        )
        texts = store(texts.join(class_keys, "node", "left"))

        # A text's name is its (lowest id, node); an equivalence class or component takes its members' minimum name.
        text_name = struct(
            coalesce(col("first_id").cast("bigint"), lit(_NO_ID)).alias("doc_id"),
            "node",
        )
        classes = texts.dropna(subset="twins").groupBy("twins")
        classes = store(
            classes.agg(F.min(text_name).alias("name"), F.sum("copies").alias("n_docs"))
        )
        sets = shared.drop("twins").join(
            classes.select("name.node", "name", "n_docs"), "node"
        )
        links = store(
            _build_links(store(_assign_blocks(sets, percent)), percent, boundary, store)
        )

        components = connected_components(links.select("name", "root")).toDF(
            "name", "component"
        )
        link_counts = links.groupBy("name").agg(F.sum("n_links").alias("n_outside"))
        class_results = classes.join(link_counts, "name", "left").join(
            components, "name", "left"
        )
        representative = coalesce(
            "component", when(col("links_twins"), col("name")), text_name
        )
        n_class_links = (
            when(col("links_twins"), col("n_docs")).otherwise(col("copies")) - 1
        )
        results = skew_join(
            texts.filter("size > 0"), class_results, "twins", "left"
        ).select(
            "text_key",
            col("size").alias("n_shingles"),
            nullif(representative["doc_id"], lit(_NO_ID)).alias("component_id"),
            (n_class_links + coalesce("n_outside", lit(0))).alias("n_links"),
            (representative["node"] == col("node")).alias("is_lead_text"),
        )
        joined = join_results_by_text(docs, stored(results))
    defaults = {
        "n_shingles": 0,
        "component_id": col("doc_id"),
        "n_links": 0,
        "is_lead_text": True,
    }
    return joined.withColumns(
        {column: coalesce(column, lit(value)) for column, value in defaults.items()}
    )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep exactly one row with the lowest id from each ``jaccard_join`` component.

    All unlinked rows are kept, including duplicate rows without words. The texts are joined to the results only once.
    """
    is_linked = col("n_links") > 0
    is_representative = col("is_lead_text") & col("doc_id").eqNullSafe(
        col("component_id")
    )
    deduplicated = jaccard_join(docs, width, percent).filter(
        ~is_linked | is_representative
    )
    # A component has multiple representatives only if they share both id and text. Checking ids usually rules that out.
    if docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return deduplicated
    deduplicated = stored(deduplicated)
    return deduplicated.filter(~is_linked).union(
        deduplicated.filter(is_linked).dropDuplicates(["text"])
    )
