"""Author name disambiguation: cluster the author mentions that refer to the same person.

Mentions with the same name (ignoring case and accents) and institution are treated as one person. Other mentions are
matched on shared features (the ``clue`` column): another institution, an email address, a co-author, or a major topic
in the same journal. Rarer features have higher weights, and the match threshold rises with the number of candidates
sharing the name. A single common feature therefore cannot transitively merge people with a common name, and a
co-author on a very large paper contributes little.

An abbreviated name (an initial for the fore name, or no middle initials) is then merged into the fuller name with the
highest shared weight. It merges into at most one, so "A. Birch" can never connect "Ada Birch" and "Abe Birch".
Same-name candidates are compared pairwise only if they share one of their rarer features and that feature alone is
below the threshold.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    explode,
    greatest,
    inline,
    least,
    left,
    length,
    lit,
    log,
    lower,
    min_by,
    regexp_extract_all,
    replace,
    reverse,
    size,
    sort_array,
    split,
    stack,
    struct,
    substr,
    transform,
    when,
    xxhash64,
)

from citeflow.analytics.institutions import EMAIL_PATTERN, locate_addresses
from citeflow.functions.text import fold, or_empty, or_null
from citeflow.operators.components import connected_components, link_by_key, relabel
from citeflow.operators.corpus import Corpus, heading_sets, is_major_topic
from citeflow.operators.pairs import (
    SMALL_GROUP,
    collect_groups,
    find_overlapping_pairs,
    explode_pairs,
    find_weighted_pairs,
)
from citeflow.operators.skew import skew_join, disable_broadcast
from citeflow.schemas import VERSION_KEY
from citeflow.session import full_parallelism, union_all
from citeflow.storage.scratch import materialize, materialize_with_metrics

# Mentions match if the probability that any same-name candidate has all their shared features by chance is below this.
FALSE_MATCH_PROBABILITY = 0.01

# Minimum assumed population size, so that features can still count as rare in a small corpus.
MIN_POPULATION = 2_000

# Approximate number of people whose features are sorted in one task.
PEOPLE_PER_TASK = 50_000

_NAME_COLUMNS = ["last_name", "fore_name", "initials"]
_MENTION_COLUMNS = ["pmid", *_NAME_COLUMNS, "affiliation"]
_NODE_COLUMNS = ["node", "name", "member", "n_shorter"]


def _normalize_name() -> Column:
    """Return a normalized (last, fore, middle) struct. ``fore`` is a single letter if only an initial is known."""
    given_names = split(fold("fore_name"), " ")
    first_letters = array_join(
        transform(given_names, lambda word: left(word, lit(1))), ""
    )
    initials = coalesce(or_null(replace(fold("initials"), lit(" "))), first_letters)
    is_spelled_out = ~array_join(given_names, "").isin(lit(""), initials) | col(
        "fore_name"
    ).rlike(r"\p{Ll}|\p{Lo}")
    return struct(
        coalesce(or_null(fold("last_name")), "last_name").alias("last"),
        when(is_spelled_out, given_names[0])
        .otherwise(left(initials, lit(1)))
        .alias("fore"),
        substr(initials, lit(2)).alias("middle"),
    )


def _hash_abbreviated_forms(name: Column) -> Column:
    """Return the distinct hashes of a name's abbreviated forms, excluding the name itself."""
    initial_form = name.withField("fore", left(name["fore"], lit(1)))
    forms = [
        initial_form,
        name.withField("middle", lit("")),
        initial_form.withField("middle", lit("")),
    ]
    return array_remove(array_distinct(array(*map(xxhash64, forms))), xxhash64(name))


def _hash_names(author_rows: DataFrame) -> DataFrame:
    """Hash each distinct spelling into ``name``, ``shorter`` (abbreviations) and ``member`` (last name and initial)."""
    return (
        author_rows.select(_NAME_COLUMNS)
        .distinct()
        .withColumn("parts", _normalize_name())
        .select(
            *_NAME_COLUMNS,
            xxhash64("parts").alias("name"),
            _hash_abbreviated_forms(col("parts")).alias("shorter"),
            xxhash64("parts.last", left("parts.fore", lit(1))).alias("member"),
        )
    )


def _build_mentions(author_rows: DataFrame, names: DataFrame) -> DataFrame:
    """Add institutions, name hashes and a ``node`` ID shared by mentions with the same name and institution."""
    addresses = locate_addresses(author_rows.select("affiliation").distinct()).groupBy(
        "affiliation"
    )
    institutions = addresses.agg(
        min_by("institution_id", "address_no").alias("institution"),
        collect_set("institution_id").alias("institutions"),
    )
    with_hashes = skew_join(
        author_rows,
        disable_broadcast(names.withColumn("n_shorter", size("shorter"))),
        _NAME_COLUMNS,
    )
    mentions = skew_join(with_hashes, disable_broadcast(institutions), "affiliation")
    node_id = xxhash64("name", coalesce("institution", col("pmid").cast("string")))
    return mentions.withColumn("node", node_id).select(
        *_MENTION_COLUMNS, "institutions", *_NODE_COLUMNS
    )


def _get_coauthor_features(mentions: DataFrame) -> DataFrame:
    """Return (pmid, member, colleague, holders), with co-authors keyed by last name and initial.

    ``holders`` estimates how many people have ``colleague`` as a co-author. Only names that co-occur on at least two
    papers can be a shared feature, and those pairs are found without enumerating every pair in a large author list.
    """
    author_lists = collect_groups(
        mentions.select(col("pmid").alias("group"), "member").distinct()
    )
    author_lists = materialize(author_lists.filter(col("size") > 1))
    authorships = author_lists.select(
        col("group").alias("pmid"), "size", explode("members").alias("member")
    )
    coauthor_counts = disable_broadcast(
        authorships.groupBy("member").agg(F.sum(col("size") - 1))
    )
    pairs = find_overlapping_pairs(author_lists, 2).select("a", "b")
    for side in "ab":
        pairs = skew_join(pairs, coauthor_counts.toDF(side, f"reach_{side}"), side)
    pairs = materialize(pairs)
    is_large = col("size") > SMALL_GROUP
    # Enumerate pairs for small papers. Joining each pair to all papers of one name would be quadratic for common names.
    small_paper_pairs = explode_pairs(
        author_lists.filter(~is_large).withColumnRenamed("group", "pmid"), "pmid"
    )
    small_matches = skew_join(small_paper_pairs, disable_broadcast(pairs), ["a", "b"])
    # Find shared large papers by joining first on the name with fewer co-authors.
    ordered_pair = when(col("reach_a") <= col("reach_b"), array("a", "b")).otherwise(
        array("b", "a")
    )
    large_papers = authorships.filter(is_large)
    candidates = skew_join(
        pairs.withColumn("member", ordered_pair[0]),
        disable_broadcast(large_papers, unique=False),
        "member",
    )
    large_matches = skew_join(
        candidates.withColumn("member", ordered_pair[1]),
        disable_broadcast(large_papers),
        ["pmid", "member"],
        "left_semi",
    )
    both_directions = stack(lit(2), "a", "b", "reach_b", "b", "a", "reach_a").alias(
        "member", "colleague", "holders"
    )
    return union_all(
        df.select("pmid", both_directions) for df in (small_matches, large_matches)
    )


def _get_non_coauthor_features(corpus: Corpus, mentions: DataFrame) -> DataFrame:
    """Return each node's distinct institution, email and journal-topic features."""
    topics = heading_sets(corpus.staged("mesh").filter(is_major_topic()))
    journal_topics = (
        corpus.citations(journal=or_null("journal"))
        .dropna(subset="journal")
        .join(topics, VERSION_KEY)
    )
    emails = regexp_extract_all(lower("affiliation"), lit(EMAIL_PATTERN), lit(0))
    sources = [
        (mentions, lit("institution"), col("institutions")),
        (mentions.filter(col("affiliation").contains("@")), lit("mail"), emails),
        (
            skew_join(mentions, disable_broadcast(journal_topics), "pmid"),
            col("journal"),
            col("headings"),
        ),
    ]
    return union_all(
        df.withColumn("value", explode(values)).select(
            *_NODE_COLUMNS, xxhash64(namespace, "value").alias("clue")
        )
        for df, namespace, values in sources
    ).distinct()


def _build_weighted_features(
    corpus: Corpus, mentions: DataFrame, population: int
) -> DataFrame:
    """Return distinct (node, name, clue, weight), weighted by information content in thousandths of a nat.

    All forms of a name have the same last name and initial, so a single shuffle on that blocking key and the feature
    computes the ``with_namesake``, ``with_shorter`` and ``with_fuller`` flags, which mark the kinds of name that may
    share the feature. Features with no flag set cannot produce a match and are dropped.
    """
    base_features = materialize(_get_non_coauthor_features(corpus, mentions))
    coauthors = skew_join(
        mentions,
        disable_broadcast(_get_coauthor_features(mentions), unique=False),
        ["pmid", "member"],
    )
    features = union_all(
        [
            base_features,
            coauthors.select(*_NODE_COLUMNS, col("colleague").alias("clue"), "holders"),
        ]
    )
    window = Window.partitionBy("member", "clue")
    n_shorter = col("n_shorter")
    flags = {
        "with_namesake": count("*").over(window.orderBy("name").rangeBetween(0, 0)) > 1,
        "with_shorter": n_shorter > F.min(n_shorter).over(window),
        "with_fuller": n_shorter < F.max(n_shorter).over(window),
    }
    n_partitions = max(
        math.ceil(population / PEOPLE_PER_TASK), full_parallelism(features.sparkSession)
    )
    matchable = (
        features.repartition(n_partitions, "member", "clue")
        .distinct()
        .withColumns(flags)
        .filter(" OR ".join(flags))
    )
    with_counts = skew_join(
        matchable,
        disable_broadcast(base_features.groupBy("clue").count()),
        "clue",
        "left",
    )
    weight = greatest(
        F.round(1000 * log(population / coalesce("holders", "count"))).cast("bigint"),
        lit(1),
    )
    return with_counts.select("node", "name", "clue", weight.alias("weight"), *flags)


def _joint_weight(weights: Column, n_features: Column) -> Column:
    """Combine the ``weights`` of shared features, sorted descending, for a node with ``n_features`` features.

    Any k of n features could match by chance, so the sum of the top k weights is penalized by log(n choose k).
    The maximum over k is used, so an additional shared feature never lowers the score.
    """
    gains = transform(
        weights, lambda weight, k: weight - 1000 * (log(n_features - k) - log(k + 1))
    )
    return aggregate(
        reverse(gains), lit(0.0), lambda acc, gain: greatest(gain + acc, lit(0.0))
    )


def _build_multi_feature_edges(features: DataFrame) -> DataFrame:
    """Build match edges from features that are individually below the threshold.

    Nodes with identical feature sets are deduplicated to the lowest node ID before pairwise comparison.
    """
    profiles = features.groupBy("name", "needed", "node").agg(
        sort_array(collect_list(struct("clue", "weight"))).alias("clues"),
        F.sum("weight").alias("total"),
    )
    profiles = materialize(profiles.filter(col("total") >= col("needed")))
    distinct_profiles = profiles.groupBy("name", "needed", "clues").agg(
        F.min("node").alias("member")
    )
    exploded = distinct_profiles.select("name", "needed", "member", inline("clues"))
    pairs = find_weighted_pairs(
        exploded.select(
            xxhash64("name", "clue").alias("group"), "member", "weight", "needed"
        )
    )
    for side in "ab":
        pairs = skew_join(
            pairs,
            profiles.select("node", size("clues")).toDF(side, f"n_clues_{side}"),
            side,
        )
    pairs = pairs.filter(
        _joint_weight(col("weights"), least("n_clues_a", "n_clues_b")) >= col("needed")
    )
    return link_by_key(profiles, "node", ["name", "clues"]).union(
        pairs.select("a", "b")
    )


def _build_match_edges(features: DataFrame, nodes: DataFrame) -> DataFrame:
    """Build edges connecting same-name nodes whose shared features meet the threshold, individually or combined."""
    thresholds = nodes.groupBy("name").agg(
        (1000 * log(count("*") / FALSE_MATCH_PROBABILITY)).alias("needed")
    )
    shared = features.filter("with_namesake").select("node", "name", "clue", "weight")
    shared = materialize(skew_join(shared, disable_broadcast(thresholds), "name"))
    meets_threshold = col("weight") >= col("needed")
    single_feature_edges = link_by_key(
        shared.filter(meets_threshold), "node", ["name", "clue"]
    )
    return single_feature_edges.union(
        _build_multi_feature_edges(shared.filter(~meets_threshold))
    )


def _select_top_voted(votes: DataFrame) -> DataFrame:
    """Return the ``fuller`` cluster with the most votes for each node. Nodes with a tie for first place are dropped."""
    totals = votes.groupBy("node", "fuller").agg(F.sum("count").alias("count"))
    ranked = totals.groupBy("node").agg(
        F.max(struct("count", "fuller"))["fuller"].alias("fuller"),
        F.min(struct(-col("count"), "fuller"))["fuller"].alias("rival"),
    )
    return ranked.filter(col("fuller") == col("rival")).drop("rival")


def _match_fuller_names(features: DataFrame, names: DataFrame) -> DataFrame:
    """Return (node, fuller), mapping each abbreviated name to the fuller-name cluster with the most shared weight."""
    join_key = xxhash64("name", "clue").alias("key")
    forms = skew_join(
        features.filter("with_shorter"),
        disable_broadcast(names.select("name", "shorter").distinct()),
        "name",
    )
    candidates = (
        forms.withColumn("name", explode("shorter"))
        .select(join_key, col("node").alias("fuller"))
        .distinct()
    )
    abbreviated = (
        features.filter("with_fuller").select(join_key, "node", "weight").distinct()
    )
    shared = skew_join(candidates, disable_broadcast(abbreviated, unique=False), "key")
    votes = materialize(
        shared.groupBy("node", "fuller").agg(F.sum("weight").alias("count"))
    )
    # If a candidate itself maps to a fuller name, transfer its votes to that name so the two do not split the vote.
    return _select_top_voted(relabel(votes, _select_top_voted(votes), "fuller"))


def disambiguate_authors(corpus: Corpus) -> DataFrame:
    """Return each distinct current mention of a named author with its ``person_id``, person name and paper count."""
    author_rows = (
        corpus.author_rows()
        .withColumn("affiliation", or_empty("affiliation"))
        .fillna("", "initials")
    )
    author_rows = materialize(author_rows.select(_MENTION_COLUMNS).distinct())
    names = materialize(_hash_names(author_rows))
    mentions = materialize(_build_mentions(author_rows, names))
    nodes, metrics = materialize_with_metrics(
        mentions.select("node", "name").distinct(), n=count("*")
    )
    features = materialize(
        _build_weighted_features(corpus, mentions, MIN_POPULATION + metrics["n"])
    )
    clusters = connected_components(_build_match_edges(features, nodes))
    fuller_name_matches = _match_fuller_names(
        relabel(features, clusters, "node"), names
    )
    resolved = relabel(relabel(mentions, clusters, "node"), fuller_name_matches, "node")
    resolved = materialize(
        resolved.select(*_MENTION_COLUMNS, col("node").alias("person_id"))
    )
    spelling = struct(
        length("fore_name"),
        concat_ws(", ", "last_name", or_null("fore_name")).alias("text"),
    )
    persons = resolved.groupBy("person_id").agg(
        F.max(spelling)["text"].alias("person_name"),
        count_distinct("pmid").alias("n_papers"),
    )
    return skew_join(resolved, persons, "person_id").select(
        *_MENTION_COLUMNS, *persons.columns
    )
