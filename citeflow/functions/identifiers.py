"""Column expressions that parse numbers and identifiers from raw text. Invalid input yields null, not an error."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, when

from citeflow.functions.text import as_column

# The sequence number in a feed file's name: cite25n0042.xml.gz is section 42.
SECTION_PATTERN = r"n([0-9]{1,9})\.xml"

# The number in a full-text archive id: PMC123.2 is archive number 123.
ARCHIVE_PATTERN = r"\APMC([0-9]+)"

# A clinical trial registry id, as a full match and as a mention in free text (which allows any Unicode digits).
TRIAL_ID_PATTERN = r"\ANCT[0-9]+\z"
TRIAL_MENTION_PATTERN = r"NCT\p{Nd}+"


def _parse_number(text: Column | str, max_digits: int, data_type: str) -> Column:
    text = as_column(text)
    return when(text.rlike(rf"\A[0-9]{{1,{max_digits}}}\z"), text.try_cast(data_type))


def numeric_id(text: Column | str) -> Column:
    """Parse a digits-only string of length 1 to 18 as a bigint. Leading zeros are allowed."""
    return _parse_number(text, 18, "bigint")


def plain_decimal(text: Column | str) -> Column:
    """Parse a bigint in canonical decimal form only: no padding, plus sign or leading zeros."""
    text = as_column(text)
    number = text.try_cast("bigint")
    return when(number.cast("string") == text, number)


def parse_year(text: Column | str) -> Column:
    """Parse a digits-only string of length 1 to 9 as a year, without range validation."""
    return _parse_number(text, 9, "int")


def section_number(file_name: Column | str) -> Column:
    """Extract the section number from a file name, or null if there is none."""
    return regexp_extract(file_name, SECTION_PATTERN, 1).try_cast("int")


def archive_digits(pmc: Column | str) -> Column:
    """Extract the digits after an uppercase PMC prefix as a string, or '' if there are none."""
    return regexp_extract(pmc, ARCHIVE_PATTERN, 1)


def parse_pmcid(pmc: Column | str) -> Column:
    """Parse the archive number from a ``pmc`` value, or return null if it is missing or overflows a bigint."""
    pmc = as_column(pmc)
    # Check the prefix first, because every failed try_cast throws and catches an exception internally.
    return when(pmc.startswith("PMC"), archive_digits(pmc).try_cast("bigint"))


def is_trial_id(accession: Column | str) -> Column:
    """Check whether an accession number fully matches the trial id pattern."""
    return as_column(accession).rlike(TRIAL_ID_PATTERN)
