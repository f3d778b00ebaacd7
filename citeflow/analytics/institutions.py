"""Resolve free-text affiliations to institutions and countries."""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    array_min,
    array_position,
    array_remove,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    exists,
    get,
    isnull,
    lit,
    map_from_arrays,
    md5,
    min_by,
    posexplode_outer,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    try_element_at,
    when,
)

from citeflow.functions.identifiers import parse_year
from citeflow.functions.text import (
    fold,
    is_non_empty,
    normalize_text,
    or_empty,
    or_null,
)
from citeflow.operators.corpus import Corpus
from citeflow.operators.skew import skew_join, with_group_size
from citeflow.session import create_local_df, union_all
from citeflow.storage.scratch import materialize

EMAIL_PATTERN = r"(?<![\w.+-])[\w.+-]+@[\w-]+(?:\.[\w-]+)+"

# Keyword patterns that identify the institution name within an affiliation, in descending order of priority.
INSTITUTION_MARKERS = (
    r"\b(univ|universit\w*|universidad\w*|polytechni\w+)\b",
    r"\b(hosp|hospital\w*|hopital|clinic|klinik\w*|infirmary)\b",
    r"\b(inst|institut\w*|istituto|academy|college|ctr|cent(er|re|ro)|foundation|council|ministry|inc|ltd|gmbh)\b",
)

# Matches address parts that name a sub-unit of an institution, such as a department or lab.
UNIT_MARKER = r"^(\d+ ?)?(department|dept|division|div|laboratory|lab|school|faculty|section|unit|program|service)\b"

# Matches a street or PO box in folded text: a street keyword at the end, after a house number, or as a prefix.
STREET_PATTERN = (
    r"(\b(street|st|road|rd|avenue|ave|boulevard|blvd|drive|lane|way|square|place)|(stra(ss|ß)e|weg|laan))( \d\w*)*$"
    r"|^\d\w* .*\b(street|road|avenue|ave|boulevard|blvd|drive)\b|^(\d\w* )?(rue|via|calle|avenida|(p ?o )?box) "
)

# Minimum number of distinct towns that must precede an unknown final place for it to be inferred as a country.
MIN_TOWNS = 2

ABBREVIATIONS = {
    "univ": "university",
    "hosp": "hospital",
    "inst": "institute",
    "ctr": "center",
    "centre": "center",
    "natl": "national",
    "med": "medical",
    "res": "research",
}
FILLER_WORDS = ("and", "at", "for", "of", "the")

# Maps common country aliases, in folded form, to canonical names.
COUNTRY_NAMES = {
    "usa": "United States",
    "u s a": "United States",
    "us": "United States",
    "united states of america": "United States",
    "uk": "United Kingdom",
    "u k": "United Kingdom",
    "england": "United Kingdom",
    "scotland": "United Kingdom",
    "wales": "United Kingdom",
    "pr china": "China",
    "p r china": "China",
    "people s republic of china": "China",
    "republic of korea": "South Korea",
    "the netherlands": "Netherlands",
}


def _lookup_replacement(key: Column, mapping: dict[str, str]) -> Column:
    return try_element_at(
        map_from_arrays(lit(list(mapping)), lit(list(mapping.values()))), key
    )


@cache
def _get_country_names(spark: SparkSession) -> list[str]:
    """Return the JVM's English ISO 3166 country names plus the canonical names in ``COUNTRY_NAMES``."""
    locale = getattr(spark._jvm, "java.util.Locale")
    names = [
        locale("", code).getDisplayCountry(locale.ENGLISH)
        for code in locale.getISOCountries()
    ]
    return [*(name.replace("&", "and") for name in names), *COUNTRY_NAMES.values()]


def _split_address(address: Column) -> Column:
    """Split an address on commas, removing streets, footnote markers and trailing periods."""
    street_regex = "^(?!.*(" + "|".join(INSTITUTION_MARKERS) + f")).*({STREET_PATTERN})"
    parts = F.filter(
        split(address, ","),
        lambda part, index: (index == 0) | ~fold(part).rlike(street_regex),
    )
    return array_remove(
        transform(
            parts, lambda part: regexp_replace(part, r"^[\d\W&&\P{L}]+|[ .]+$", "")
        ),
        "",
    )


def _explode_addresses(affiliations: DataFrame) -> DataFrame:
    """Explode affiliations into one row per semicolon-separated address, with its ``parts``.

    Segments that contain only sub-units belong to an adjacent address, so they are dropped unless no others exist.
    """
    text = normalize_text(
        regexp_replace(
            "affiliation", rf"(?i)(electronic address|e-?mail):|{EMAIL_PATTERN}", " "
        )
    )
    addresses = F.filter(
        transform(split(text, ";"), _split_address), lambda parts: size(parts) > 0
    )
    full_addresses = F.filter(
        "addresses",
        lambda parts: exists(parts, lambda part: ~fold(part).rlike(UNIT_MARKER)),
    )
    return (
        affiliations.withColumn("addresses", addresses)
        .withColumn(
            "addresses",
            when(size(full_addresses) > 0, full_addresses).otherwise(col("addresses")),
        )
        .select(
            *affiliations.columns,
            posexplode_outer("addresses").alias("address_no", "parts"),
        )
        .withColumn("address_no", coalesce("address_no", lit(0)) + 1)
    )


def _normalize_place(part: Column) -> Column:
    """Normalize an address part to a place name without postcodes. Return null for sub-units and region codes."""
    place = or_null(normalize_text(regexp_replace(part, r"(?<!\S)\S*\d\S*", "")))
    is_code_or_unit = place.rlike("^[A-Z]{2,3}$") | fold(place).rlike(UNIT_MARKER)
    return coalesce(
        _lookup_replacement(fold(place), COUNTRY_NAMES), when(~is_code_or_unit, place)
    )


def _institution_name_rank(part: Column) -> Column:
    """Rank a folded address part as a candidate institution name; lower is better."""
    marker_ranks = [
        when(part.rlike(marker), rank)
        for rank, marker in enumerate(INSTITUTION_MARKERS)
    ]
    default_rank = len(INSTITUTION_MARKERS)
    return 2 * coalesce(*marker_ranks, lit(default_rank)) + part.rlike(
        UNIT_MARKER
    ).cast("int")


def _parse_addresses(affiliations: DataFrame) -> DataFrame:
    """Parse each address into an institution ``name``, a normalized ``name_key`` and the ``places`` that follow it."""
    name_words = F.filter(
        split(fold("name"), " "), lambda word: ~word.isin(*FILLER_WORDS)
    )
    name_key = array_join(
        transform(
            name_words,
            lambda word: coalesce(_lookup_replacement(word, ABBREVIATIONS), word),
        ),
        " ",
    )
    places = array_compact(
        transform(F.slice("parts", col("name_at") + 1, size("parts")), _normalize_place)
    )
    return (
        _explode_addresses(affiliations)
        .withColumn(
            "ranks", transform("parts", lambda part: _institution_name_rank(fold(part)))
        )
        .withColumn("name_at", array_position("ranks", array_min("ranks")).cast("int"))
        .withColumns({"name": get("parts", col("name_at") - 1), "places": places})
        .withColumn("name_key", or_null(name_key))
        .drop("parts", "ranks", "name_at")
    )


def _place_from_end(n: int | Column) -> Column:
    return try_element_at("places", -lit(n))


def _classify_places(parsed: DataFrame) -> DataFrame:
    """Classify the trailing places of addresses as country, region or town, returning (place, kind).

    An unknown final place is a region if another address with the same institution and town ends in a known country.
    Any other place that follows at least ``MIN_TOWNS`` towns is a country, unless it precedes a country itself.
    """
    spark = parsed.sparkSession
    countries = create_local_df(
        spark, zip(_get_country_names(spark)), "name string"
    ).select(fold("name").alias("place"))
    suffixes = parsed.filter(size("places") > 1).select(
        "name_key", fold(_place_from_end(2)), fold(_place_from_end(1))
    )
    suffixes = materialize(suffixes.toDF("name_key", "town", "place").distinct())
    matched, unmatched = (
        suffixes.join(countries, "place", how) for how in ("left_semi", "left_anti")
    )
    regions = unmatched.join(matched, ["name_key", "town"], "left_semi").select("place")
    inferred_countries = (
        unmatched.groupBy("place")
        .agg(count_distinct("town").alias("n"))
        .filter(col("n") >= MIN_TOWNS)
        .drop("n")
    )
    towns = skew_join(
        suffixes, inferred_countries.union(countries), "place", "left_semi"
    ).select("town")
    # Ordered by precedence: the first match determines the kind.
    rules = [
        (countries, "country"),
        (regions, "region"),
        (towns, "town"),
        (inferred_countries, "country"),
    ]
    candidates = union_all(
        places.select("*", lit(kind), lit(rank)).toDF("place", "kind", "rank")
        for rank, (places, kind) in enumerate(rules)
    )
    return materialize(
        candidates.groupBy("place").agg(min_by("kind", "rank").alias("kind"))
    )


def locate_addresses(affiliations: DataFrame) -> DataFrame:
    """Return address_no, name, city, country and institution_id for each address of each distinct ``affiliation``.

    Institutions are keyed by normalized name and country, so variations in department, spelling or email address
    resolve to one ID, while same-named institutions in different countries stay separate. If the country is missing,
    the ID uses the country seen with the same name and town, or else the same name alone, provided it is unique.
    All derived columns except address_no are null if the text contains no name.
    """
    addresses = materialize(_parse_addresses(affiliations))
    place_kinds = _classify_places(addresses)
    for n, column in ((1, "last"), (2, "before")):
        addresses = skew_join(
            addresses.withColumn(column, fold(_place_from_end(n))),
            place_kinds.toDF(column, f"{column}_kind"),
            column,
            "left",
        )
    is_country = col("last_kind") == "country"
    ends_in_town = (col("last_kind") == "town") | (
        isnull("last_kind") & (size("places") == 1)
    )
    city = _place_from_end(
        when(ends_in_town, 1).when(col("before_kind") == "region", 3).otherwise(2)
    )
    location_cols = {
        "city": city,
        "town": or_null(fold(city)),
        "country": when(is_country, _place_from_end(1)),
    }
    located = addresses = materialize(
        addresses.withColumns({**location_cols, "place": when(is_country, col("last"))})
    )
    unique_country = when(F.min("place") == F.max("place"), F.min("place")).alias(
        "home"
    )
    for join_keys in (["name_key", "town"], ["name_key"]):
        joined = skew_join(
            addresses, located.groupBy(join_keys).agg(unique_country), join_keys, "left"
        )
        addresses = joined.withColumn("place", coalesce("place", "home")).drop("home")
    institution_id = md5(concat("name_key", lit("|"), or_empty("place"))).alias(
        "institution_id"
    )
    return addresses.select(
        *affiliations.columns, "address_no", "name", "city", "country", institution_id
    )


def _most_frequent_value(df: DataFrame, column: str) -> DataFrame:
    """Return the most frequently mentioned value of ``column`` per institution, breaking ties by lowest value."""
    counts = (
        df.dropna(subset=column)
        .groupBy("institution_id", column)
        .agg(F.sum("n_mentions").alias("n"))
    )
    return counts.groupBy("institution_id").agg(
        F.min(struct(-col("n"), column))[column].alias(column)
    )


def resolve_institutions(corpus: Corpus) -> DataFrame:
    """Return the institution, city, country and mention count for each address of each distinct current affiliation.

    Institutions are identified by ``locate_addresses`` and labeled with their most frequent spelling.
    """
    mentions = corpus.current("authors").filter(is_non_empty("affiliation"))
    located = materialize(
        locate_addresses(
            mentions.groupBy("affiliation").agg(count("*").alias("n_mentions"))
        )
    )
    canonical_names = _most_frequent_value(located, "name").join(
        _most_frequent_value(located, "country"), "institution_id", "left"
    )
    resolved = skew_join(
        located.drop("name", "country"), canonical_names, "institution_id", "left"
    )
    return resolved.withColumnRenamed("name", "institution").select(
        "affiliation",
        "address_no",
        "institution_id",
        "institution",
        "city",
        "country",
        "n_mentions",
    )


def institution_output(corpus: Corpus) -> DataFrame:
    """Count distinct papers, and those co-authored with another institution, per institution and year."""
    institution_cols = ["institution_id", "institution", "country"]
    resolved = resolve_institutions(corpus).dropna(subset="institution_id")
    papers = (
        skew_join(corpus.current("authors"), resolved, "affiliation")
        .groupBy("pmid", *institution_cols)
        .agg(F.min(parse_year("pub_year")).alias("pub_year"))
    )
    return (
        with_group_size(papers, ["pmid"], "n_institutions")
        .groupBy(*institution_cols, "pub_year")
        .agg(
            count("*").alias("n_papers"),
            count_if(col("n_institutions") > 1).alias("n_joint_papers"),
        )
    )
