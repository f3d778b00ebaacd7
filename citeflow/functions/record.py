"""The fixed schema of a citation record, and the column expressions that derive a citation's fields from it."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    array_remove,
    coalesce,
    col,
    concat_ws,
    get,
    lit,
    regexp_extract,
    transform,
    when,
)

from citeflow.functions.identifiers import numeric_id
from citeflow.functions.text import or_empty, or_null
from citeflow.functions.xml import (
    NAME,
    TEXT,
    VERBATIM_TEXT,
    Field,
    attribute,
    each,
    each_except,
    exists,
    first,
    struct,
    text,
)

# XML element names in the feed: the document root, a citation record and a deletion notice.
SET_ELEMENT = "PubmedArticleSet"
RECORD_ELEMENT = "PubmedArticle"
NOTICE_ELEMENT = "DeleteCitation"

_ARTICLE = "MedlineCitation/Article"
_IDENTIFIER = struct(kind=attribute("IdType"), text=TEXT)
_SUBJECT = struct(code=attribute("UI"), major=attribute("MajorTopicYN"))
_HEADING = struct(
    descriptor=first("DescriptorName", _SUBJECT),
    qualifiers=each("QualifierName", _SUBJECT),
)
_NAMED_CODE = struct(code=attribute("UI"), name=TEXT)
_BANK = struct(
    name=text("DataBankName"), numbers=each("AccessionNumberList/AccessionNumber")
)
_CORRECTION = struct(ref_type=attribute("RefType"), target=text("PMID"))
_AUTHOR = struct(
    last_name=text("LastName"),
    fore_name=text("ForeName"),
    initials=text("Initials"),
    affiliation=text("AffiliationInfo/Affiliation"),
)

# All fields that are extracted from a top-level element, keyed by column name.
RECORD_FIELDS = {
    "element": NAME,
    "pmid_text": text("MedlineCitation/PMID"),
    "has_article": exists(_ARTICLE),
    "has_data": exists("PubmedData"),
    "journal_title": first(_ARTICLE, text("Journal/Title")),
    "issue_year": first(_ARTICLE, text("Journal/JournalIssue/PubDate/Year")),
    "issue_date_text": first(
        _ARTICLE, text("Journal/JournalIssue/PubDate/MedlineDate")
    ),
    "article_title": first(_ARTICLE, text("ArticleTitle")),
    "vernacular_title": first(_ARTICLE, text("VernacularTitle")),
    "passages": first(
        _ARTICLE,
        each("Abstract/AbstractText", struct(label=attribute("Label"), text=TEXT)),
    ),
    "passages_anywhere": each(
        "//Abstract/AbstractText", struct(label=attribute("Label"), text=VERBATIM_TEXT)
    ),
    "authors": first(_ARTICLE, each("AuthorList/Author", _AUTHOR)),
    "type_codes": first(
        _ARTICLE, each("PublicationTypeList/PublicationType", attribute("UI"))
    ),
    "banks": first(_ARTICLE, each("DataBankList/DataBank", _BANK)),
    "stray_accessions": first(
        _ARTICLE,
        each_except(
            "//AccessionNumber",
            "DataBankList/DataBank/AccessionNumberList/AccessionNumber",
        ),
    ),
    "headings": each("MedlineCitation/MeshHeadingList/MeshHeading", _HEADING),
    "descriptor_names": each(
        "MedlineCitation/MeshHeadingList/MeshHeading/DescriptorName", _NAMED_CODE
    ),
    "qualifier_names": each(
        "MedlineCitation/MeshHeadingList/MeshHeading/QualifierName", _NAMED_CODE
    ),
    "type_names": first(
        _ARTICLE, each("PublicationTypeList/PublicationType", _NAMED_CODE)
    ),
    "history_years": each("PubmedData/History/PubMedPubDate", text("Year")),
    "article_ids": each("PubmedData/ArticleIdList/ArticleId", _IDENTIFIER),
    "cited_ids": each("//Reference/ArticleIdList/ArticleId", _IDENTIFIER),
    "corrections": each(
        "MedlineCitation/CommentsCorrectionsList/CommentsCorrections", _CORRECTION
    ),
    "withdrawn_pmids": each("PMID"),
}

# Fields required to validate a record. These are always read.
IDENTITY_FIELDS = ("element", "pmid_text", "has_article")
YEAR_FIELDS = ("has_data", "issue_year", "issue_date_text", "history_years")


def build_record_schema(fields: Iterable[str]) -> Field:
    """Build a schema of the identity fields plus ``fields``, since Spark cannot prune columns inside the parser."""
    return struct(**{name: RECORD_FIELDS[name] for name in (*IDENTITY_FIELDS, *fields)})


def record_pmid() -> Column:
    """Return the pmid of a citation record, or null for other elements and for a missing or non-numeric PMID."""
    return when(col("element") == RECORD_ELEMENT, numeric_id("pmid_text"))


def _first_non_empty(array_col: str) -> Column:
    """Return the first non-empty string in an array, or '' if there is none."""
    return or_empty(get(array_remove(array_col, ""), 0))


def first_author() -> Column:
    """Return the first last name in the author list, skipping group authors, which have none."""
    return _first_non_empty("authors.last_name")


def resolve_title() -> Column:
    """Return the article title, falling back to the original-language title."""
    return coalesce(or_null("article_title"), "vernacular_title")


def _year_candidates() -> dict[str, Column]:
    """Return the year expressions by source, in priority order. Each yields '' if its source has no year."""
    return {
        "pub_date": col("issue_year"),
        "free_text": regexp_extract("issue_date_text", r"\p{Nd}{4}", 0),
        "history": _first_non_empty("history_years"),
    }


def resolve_year() -> Column:
    """Return the publication year as unvalidated text. Records without PubmedData yield '', even with an issue date."""
    return or_empty(
        when(col("has_data"), coalesce(*map(or_null, _year_candidates().values())))
    )


def year_source() -> Column:
    """Return the source used by ``resolve_year``: pub_date, free_text or history, otherwise no_data or none."""
    sources = [when(year != "", source) for source, year in _year_candidates().items()]
    return coalesce(when(~col("has_data"), "no_data"), *sources, lit("none"))


def _join_passages(passages_col: str) -> Column:
    def format_passage(passage: Column) -> Column:
        return when(
            passage["text"] != "",
            concat_ws(": ", or_null(passage["label"]), passage["text"]),
        )

    return array_join(transform(passages_col, format_passage), " ")


def assemble_abstract() -> Column:
    """Join the abstract's non-empty passages into one line, formatting labelled ones as ``LABEL: text``."""
    return _join_passages("passages")


def verbatim_abstract() -> Column:
    """Join the abstract passages from anywhere in the record, preserving their internal whitespace."""
    return _join_passages("passages_anywhere")
