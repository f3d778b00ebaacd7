"""Slow, DOM-based reference implementation of the record parsing rules. It shares no code with the library."""

from __future__ import annotations

import re
from xml.dom import minidom
from xml.parsers.expat import ExpatError

ID_TYPES = ("pmc", "doi", "pii", "mid", "pmcid", "medline", "pmpid")


class Node:
    """An XML element that lists its descendants by relative path, so they can be looked up with a regex."""

    def __init__(self, element: minidom.Element):
        self.name = element.tagName
        self.get = element.getAttribute
        self.text, self.below = "", []
        for child in element.childNodes:
            if child.nodeType == child.ELEMENT_NODE:
                node = Node(child)
                self.text += node.text
                self.below += [
                    (node.name, node),
                    *(
                        (f"{node.name}/{path}", descendant)
                        for path, descendant in node.below
                    ),
                ]
            elif child.nodeType in (child.TEXT_NODE, child.CDATA_SECTION_NODE):
                self.text += child.data
        self.clean = " ".join(self.text.split())

    def all(self, pattern: str) -> list[Node]:
        return [node for path, node in self.below if re.fullmatch(pattern, path)]

    def value(self, pattern: str) -> str:
        return next((node.clean for node in self.all(pattern)), "")


def parse(text: str) -> Node | None:
    try:
        return Node(minidom.parseString(text).documentElement)
    except ExpatError:
        return None


def number(text: str | None, max_digits: int = 18) -> int | None:
    return int(text) if re.fullmatch(f"[0-9]{{1,{max_digits}}}", text or "") else None


def _join_labelled_passages(passages: list[tuple[str, str]]) -> str:
    return " ".join(
        ": ".join(filter(None, passage)) for passage in passages if passage[1]
    )


class Record:
    """A parsed top-level element of a feed file."""

    def __init__(self, text: str):
        self.root = parse(text)
        self.is_citation = self.root is not None and self.root.name == "PubmedArticle"
        self.pmid_text = (
            self.root.value("MedlineCitation/PMID") if self.is_citation else ""
        )
        self.pmid = number(self.pmid_text)
        self.article = (
            next(iter(self.root.all("MedlineCitation/Article")), None)
            if self.is_citation
            else None
        )
        failures = {
            "malformed": self.root is None,
            "other_element": not self.is_citation,
            "no_pmid": not self.pmid_text,
            "bad_pmid": self.pmid is None,
            "no_article": self.article is None,
        }
        self.status = next(
            (status for status, failed in failures.items() if failed), "valid"
        )
        self.is_valid = self.status == "valid"

    def year(self) -> tuple[str, str]:
        if not self.root.all("PubmedData"):
            return "", "no_data"
        date_path = "Journal/JournalIssue/PubDate/"
        candidates = [
            (self.article.value(date_path + "Year"), "pub_date"),
            *(
                (year, "free_text")
                for year in re.findall(
                    r"\d{4}", self.article.value(date_path + "MedlineDate")
                )
            ),
            *(
                (event.value("Year"), "history")
                for event in self.root.all("PubmedData/History/PubMedPubDate")
            ),
        ]
        return next(
            (candidate for candidate in candidates if candidate[0]), ("", "none")
        )

    def passages(self) -> list[tuple[str, str]]:
        return [
            (node.get("Label"), node.clean)
            for node in self.article.all("Abstract/AbstractText")
            if node.clean
        ]

    def verbatim_abstract(self) -> str:
        nodes = (
            self.root.all("(.*/)?Abstract/AbstractText")
            if self.pmid is not None
            else []
        )
        return _join_labelled_passages(
            [(node.get("Label"), node.text.strip()) for node in nodes]
        )

    def rows(self, table: str) -> list[tuple]:
        """Return this record's rows for the given staged table, without the pmid and section columns."""
        return getattr(self, f"_{table}")() if self.is_valid else []

    def _info(self) -> list[tuple]:
        last_names = [
            author.value("LastName") for author in self.article.all("AuthorList/Author")
        ]
        title = self.article.value("ArticleTitle") or self.article.value(
            "VernacularTitle"
        )
        journal = self.article.value("Journal/Title")
        return [
            (
                next(filter(None, last_names), ""),
                self.year()[0],
                journal,
                title,
                _join_labelled_passages(self.passages()),
            )
        ]

    def _ids(self) -> list[tuple]:
        ids_by_type = {
            node.get("IdType"): node.clean
            for node in self.root.all("PubmedData/ArticleIdList/ArticleId")
        }
        return [tuple(ids_by_type.get(id_type, "") for id_type in ID_TYPES)]

    def _mesh(self) -> list[tuple]:
        def extract_mesh_terms(heading: Node, tag: str) -> list[tuple]:
            return [
                (node.get("UI"), node.get("MajorTopicYN")) for node in heading.all(tag)
            ]

        return [
            descriptor + qualifier
            for heading in self.root.all("MedlineCitation/MeshHeadingList/MeshHeading")
            for descriptor in extract_mesh_terms(heading, "DescriptorName")[:1]
            for qualifier in extract_mesh_terms(heading, "QualifierName") or [("", "")]
        ]

    def _authors(self) -> list[tuple]:
        year = self.year()[0]
        field_paths = (
            "LastName",
            "ForeName",
            "Initials",
            "AffiliationInfo/Affiliation",
        )
        authors = [
            (year, *map(author.value, field_paths))
            for author in self.article.all("AuthorList/Author")
        ]
        return [author for author in authors if author[-1]]

    def _types(self) -> list[tuple]:
        codes = [
            node.get("UI")
            for node in self.article.all("PublicationTypeList/PublicationType")
        ]
        return [(code,) for code in codes if code]

    def _accessions(self) -> list[tuple]:
        bank_name_by_node = {
            node: bank.value("DataBankName")
            for bank in self.article.all("DataBankList/DataBank")
            for node in bank.all("AccessionNumberList/AccessionNumber")
        }
        return [
            (bank_name_by_node.get(node, ""), accession)
            for node in self.article.all("(.*/)?AccessionNumber")
            for accession in re.findall(r"NCT\d+", node.clean)
            or filter(None, [node.clean])
        ]
