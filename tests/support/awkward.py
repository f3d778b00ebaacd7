"""Generate a small synthetic mirror in which nearly every row is an edge case. Some data is intentionally corrupt.

Values are drawn from small pools, so nulls, ties, duplicates and key collisions are common. The data is also skewed:
one hot pmid accounts for about a third of the staged rows.
"""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone
from itertools import islice

from tests.support.builders import EPILOG, PROLOG, record

HOT_PMID = 7
PMIDS = [*range(1, 60), 0, -3, 2**63 - 1, -(2**63), None, None]
SECTIONS = [0, 1, 2, 30, 31, 45, 50, 60, 61, 75]
YEARS = [
    "2019",
    "2020",
    "2020",
    "2021",
    "02021",
    "2023",
    "0",
    "20xx",
    " 2020",
    "2020\n",
    "1234567890",
    "٢٠٢٠",
    "",
    None,
]
TEXTS = [
    "Alpha beta",
    "alpha  BETA beta",
    'Gamma "δ" \\ 5µg',
    "beta-gamma\n٣",
    "Ünï 𝒜lpha",
    " ",
    "",
    "",
    None,
]
ARCHIVE_IDS = [
    "PMC12",
    "PMC012",
    "PMC12.2",
    "PMC5\n",
    "pmc7",
    "PMC",
    "PMC" + "9" * 19,
    " PMC3",
    *[""] * 20,
    None,
]
DOIS = [
    *(f"10.1/{letter}" for letter in "aAbBcdefghijklmnop"),
    "10.1/a ",
    "12",
    "PMC12",
    *[""] * 10,
    None,
]
CODES = [
    "D1",
    "D1",
    "D2",
    "D2",
    "D3",
    "D4",
    "D5",
    "D6",
    "D7",
    "d1",
    "-D2",
    "𝒟",
    "Ｄ",
    "",
    None,
]
FLAGS = ["Y", "N", "N", "y", "", None]
ACCESSIONS = [
    *(f"NCT{n}" for n in range(1, 30)),
    "NCT01",
    "nct1",
    "NCT",
    "NCT1\n",
    "NCT٣",
    "X1",
    "X2",
    "",
    None,
]
LAST_NAMES = [
    *(f"Name{n}" for n in range(25)),
    "name1",
    "Ünal",
    "𝒜",
    "Ａ",
    " ",
    "",
    None,
]
FORE_NAMES = ["Ada", "A", "ada", "", None]
DELETION_LINES = [
    "2",
    "2",
    "11",
    "-3",
    "70",
    "999",
    " 4",
    "5\r",
    "06",
    "+8",
    "9.0",
    "-0",
    "",
    "id",
    "9" * 19,
]
AFFILIATIONS = [
    "Dept of X, Alder University, Town, Land.",
    "alder university",
    "Birch Hospital",
    ";",
    " ",
    "",
    None,
]
START_TIME = datetime(2025, 3, 1, tzinfo=timezone.utc)

XML_TEXTS = [
    "plain",
    " two\n\twords ",
    "H<sub>2</sub>O <i>in</i> <b><i>vivo</i></b>",
    "a &amp; b &lt;i&gt;",
    "x\u200by",
    "a<!-- note -->b",
    "<![CDATA[<raw> & ]]>z",
    "a<?hint x?>b",
    'q"\\',
    "&#13;&#10;x&#9;",
    "é𝒜",
    '<m:math xmlns:m="urn:test"><m:mi>x</m:mi></m:math>',
    '<u k="a>b">u</u>',
    "",
    " ",
    "<br/>",
    "\u00a0x\u2003\u0085y",
]


class _EdgeCaseGenerator(random.Random):
    def some(self, factory, max_count: int = 2) -> str:
        """Concatenate the results of calling ``factory`` usually once, but sometimes zero or ``max_count`` times."""
        return "".join(
            factory()
            for _ in range(self.choice([0, 1, 1, 1, 1, 1, max_count, max_count]))
        )

    def element(
        self, name: str, *children, max_count: int = 2, **attributes: list
    ) -> str:
        def build_element() -> str:
            sampled_attrs = {
                key: self.choice(values) for key, values in attributes.items()
            }
            start_tag = name + "".join(
                f' {key}="{value}"'
                for key, value in sampled_attrs.items()
                if value is not None
            )
            content = "".join(
                child() if callable(child) else self.choice(child) for child in children
            )
            return f"<{start_tag}>{content}</{name}>" if content else f"<{start_tag}/>"

        return lambda: self.some(build_element, max_count)

    def records(self):
        tag, texts = self.element, XML_TEXTS
        year = tag("Year", ["2020", " 1999 ", "20xx", "", " "])
        abstract = tag(
            "Abstract",
            tag(
                "AbstractText", texts, max_count=3, Label=["AIM", " a&#9;b ", "", None]
            ),
        )
        accession_values = [
            "NCT1",
            "see NCT2, NCT40x NCT2",
            "nct3",
            "NCT٣",
            "N<i>CT</i>41",
            " X  9 ",
            " ",
        ]
        accession = tag("AccessionNumber", accession_values)
        data_bank = tag(
            "DataBank",
            tag("DataBankName", texts),
            tag("AccessionNumberList", accession),
            accession,
        )
        mesh_attrs = {"UI": ["D1", "D2", "D3", " D4", "", None], "MajorTopicYN": FLAGS}
        heading = tag(
            "MeshHeading",
            tag("DescriptorName", **mesh_attrs),
            tag("QualifierName", **mesh_attrs),
        )
        pub_date = tag(
            "PubDate",
            year,
            tag(
                "MedlineDate",
                ["Winter 1998-1999", "٢٠٢٠", "12345", "99", "19<i>7</i>5"],
            ),
        )
        name_parts = [tag(part, texts) for part in ("LastName", "ForeName", "Initials")]
        article = tag(
            "Article",
            tag("Journal", tag("JournalIssue", pub_date), tag("Title", texts)),
            tag("ArticleTitle", texts),
            tag("Supplement", accession),
            abstract,
            tag(
                "AuthorList",
                tag(
                    "Author",
                    *name_parts,
                    tag("AffiliationInfo", tag("Affiliation", texts)),
                    max_count=3,
                ),
            ),
            tag("DataBankList", data_bank),
            tag(
                "PublicationTypeList",
                tag("PublicationType", texts, UI=["T1", " t2 ", "", None]),
            ),
            tag("VernacularTitle", texts),
        )
        pmid = tag(
            "PMID",
            [
                *map(str, range(1, 90)),
                " 5 ",
                "007",
                "<b>1</b>2",
                "",
                "x9",
                "٣",
                "1" * 19,
                "-3",
            ],
        )
        citation = tag(
            "MedlineCitation",
            pmid,
            article,
            tag(
                "OtherAbstract",
                tag("AbstractText", texts),
                tag("Abstract", abstract, tag("AbstractText", texts)),
            ),
            tag("MeshHeadingList", heading),
            max_count=1,
        )
        id_types = ["pmc", "pmc", "doi", "pii", "pmcid", "DOI", "other", None]
        ids = tag(
            "ArticleIdList",
            tag(
                "ArticleId",
                ["PMC4", "PMC8.1", " 10.1/a ", ""],
                max_count=4,
                IdType=id_types,
            ),
        )
        references = tag("ReferenceList", tag("Reference", ids))
        pubmed_data = tag(
            "PubmedData",
            tag("History", tag("PubMedPubDate", year)),
            ids,
            references,
            max_count=1,
        )
        while True:
            yield self.choice(
                [
                    *[f"<PubmedArticle>{citation()}{pubmed_data()}</PubmedArticle>\n"]
                    * 12,
                    f"<PubmedBookArticle>{citation()}</PubmedBookArticle>",
                    f"<DeleteCitation>{pmid()}{pmid()}<Note>{pmid()}</Note></DeleteCitation>\n",
                ]
            )

    def feed(self) -> dict:
        template = record(3, title="{}").strip()
        files = [
            *[
                ("baseline", f"cite25n{n:04d}.xml.gz", PROLOG, EPILOG, [])
                for n in (2, 3, 29)
            ],
            *[
                ("updatefiles", f"cite25n{n:04d}.xml.gz", PROLOG, EPILOG, [])
                for n in (3, 40, 80, 81, 100)
            ],
            ("baseline", "cite26n0090.xml.gz", PROLOG, EPILOG, []),
            ("updatefiles", "cite26n0080.xml.gz", PROLOG, EPILOG, []),
            (
                "updatefiles",
                "cite25n0082.xml.gz",
                PROLOG,
                EPILOG,
                [template.format("<i>a</b>")],
            ),
            ("updatefiles", "cite26n0082.xml.gz", PROLOG, EPILOG, []),
            (
                "updatefiles",
                "cite25n0083.xml.gz",
                PROLOG,
                EPILOG,
                [template.format("a & b"), template.format("&nbsp;")],
            ),
            (
                "updatefiles",
                "cite25n0084.xml.gz",
                PROLOG,
                template.format("ends on an end tag"),
                [],
            ),
            ("updatefiles", "cite25n0085.xml.gz", PROLOG, EPILOG + "junk", []),
            ("updatefiles", "cite25n0086.xml.gz", "", "", None),
            ("updatefiles", "cite25n0087.xml.gz", "<html><hr>Busy</html>", "", None),
            ("updatefiles", "cite25n0088.xml.gz", "<html>Gone</html>", "", None),
            ("updatefiles", "cite25n0089.xml.gz", PROLOG, EPILOG, None),
            (
                "updatefiles",
                "cite25n0091.xml.gz",
                PROLOG,
                EPILOG,
                [template.format("<![CDATA[</PubmedArticle>]]>")],
            ),
            (
                "updatefiles",
                "cite25n0092.xml.gz",
                PROLOG,
                EPILOG,
                ["<PubmedArticle/>", "stray text"],
            ),
            ("updatefiles", "cite25n0093.xml.gz", "<Other>", "</Other>", []),
            ("updatefiles", "cite [1] {a,b} 100%n7.xml.gz", PROLOG, EPILOG, []),
            ("updatefiles", "cite25n1234567890.xml.gz", PROLOG, EPILOG, []),
            ("updatefiles", "Cite25n0095.xml.old.gz", PROLOG, EPILOG, []),
            ("updatefiles", "cite25n0096.xml", PROLOG, EPILOG, []),
            ("updatefiles", "notes.xml.gz", PROLOG, EPILOG, []),
            ("updatefiles", "README.txt", "Nothing here.", "", None),
            ("elsewhere", "cite25n0097.xml.gz", PROLOG, EPILOG, []),
        ]
        records = self.records()
        elements = [(999, next(records))]
        for file_id, (*_, extra_records) in enumerate(files):
            if extra_records is not None:
                elements += [
                    (file_id, text) for text in [*extra_records, *islice(records, 9)]
                ]
        self.shuffle(elements)
        return {
            "feed_files": [
                (file_id, folder, name, self.instant(), prolog, epilog)
                for file_id, (folder, name, prolog, epilog, _) in enumerate(files)
            ],
            "feed_records": [
                (7 * position - 50, *element)
                for position, element in enumerate(elements)
            ],
        }

    def instant(self) -> datetime:
        return START_TIME + timedelta(
            days=self.choice([0, 1, 2, 40]),
            microseconds=self.choice([-1, 0, 5 * 10**10]),
        )

    def staged(
        self, n_rows: int, *value_pools: list, numbered: bool = False
    ) -> list[tuple]:
        def sample_version_key() -> tuple:
            if self.random() < 1 / 3:
                return HOT_PMID, SECTIONS[-1]
            pmid = self.choice(PMIDS)
            pmid_sections = sorted(random.Random(str(pmid)).sample(SECTIONS, 3))
            return pmid, self.choice([*pmid_sections, *pmid_sections[-1:] * 4])

        rows = [
            (*sample_version_key(), *map(self.choice, value_pools))
            for _ in range(n_rows)
        ]
        rows += self.sample(rows, n_rows // 10)
        line_ids = self.sample([-(2**63), 2**63 - 1, *range(-5, len(rows))], len(rows))
        return (
            [(line_id, *row) for line_id, row in zip(line_ids, rows, strict=True)]
            if numbered
            else rows
        )

    def section_lines(self) -> list[tuple]:
        file_stems = [
            "pub-info",
            "pub-ids",
            "pub-ids",
            "pmid-mesh",
            "author-info",
            "pub-type",
            "pub-acc",
            "other",
        ]
        folders = ["sections/0001", "sections/0002", "sections/10"] * 4 + [
            "sections/.tmp",
            "sections/1/2",
            "old/0001",
        ]
        pmids = [*"12345689", "007", "x", "", "5 ", "1" * 19]
        fields = ["PMC4", "2020", "a b", '"q', "\\", " pad ", "x\ry", "", "", "\u00a0"]
        return [
            (
                line_id,
                f"{self.choice(folders)}/{self.choice(file_stems)}.txt.gz{self.choice([''] * 9 + ['.bak'])}",
                self.choice(["", "", "", " ", "\t"])
                + "\t".join(
                    [self.choice(pmids), *self.choices(fields, k=self.randrange(10))]
                )
                + self.choice(["", "", "\r", "\x1c"]),
            )
            for line_id in self.sample(range(1_000), 400)
        ]

    def requests(self) -> list[tuple]:
        keys_by_kind = {
            "pmid": [*map(str, range(70)), "007", " 7", "-3", "1" * 19],
            "pmcid": ["12", "012", "5", "7", "PMC12"],
            "alt": [*DOIS, *ARCHIVE_IDS],
            "acc": ACCESSIONS,
            "bank": ["B1", "b1", "X1"],
            "mesh": CODES,
            "qual": ["Q1", "D1"],
            "subjects": [
                "D1",
                "D1  D2 D1",
                "D2 -D3",
                "-D1",
                "D1 -D1",
                "D3 -",
                "D4 --D2",
                "D1 D99",
                "D1\tD2",
                " ",
            ],
            "words": ["alpha", "BETA, gamma beta", "δ 5µg", "٣", "unknown", "?!"],
            "PMID": ["7"],
            None: ["7"],
        }
        kinds = self.choices(list(keys_by_kind), k=400)
        rows = [
            (
                request_id,
                self.instant(),
                kind,
                self.choice([*keys_by_kind[kind], "", None]),
            )
            for request_id, kind in enumerate(kinds)
        ]
        return rows + self.choices(rows, k=80)


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[tuple]]:
    """Return the rows of every mirror table, keyed by table name."""
    generator = _EdgeCaseGenerator(seed)
    other_id_pools = [["", "", None, "S1", "10.1/a"]] * 5
    return {
        **generator.feed(),
        "staged_info": generator.staged(
            300, TEXTS, YEARS, ["J", "j", "K", "", None], TEXTS, TEXTS, numbered=True
        ),
        "staged_ids": generator.staged(
            300, ARCHIVE_IDS, DOIS, *other_id_pools, numbered=True
        ),
        "staged_mesh": generator.staged(
            1_200, CODES, FLAGS, ["Q1", "Q2", "D1", "", "", None], FLAGS
        ),
        "staged_authors": generator.staged(
            330, YEARS, LAST_NAMES, FORE_NAMES, ["A", "AB", "", None], AFFILIATIONS
        ),
        "staged_types": generator.staged(
            200, ["T900001", "T900002", "T900003", "", None]
        ),
        "staged_accessions": generator.staged(150, ["B1", "b1", "", None], ACCESSIONS),
        "section_lines": generator.section_lines(),
        "deleted_pmids": [(line,) for line in DELETION_LINES],
        "abstract_store": [
            (pmid, generator.choice(["plain", "Old\ntext ", ""]))
            for pmid in range(1, 100, 2)
        ],
        "lookup_requests": generator.requests(),
    }
