"""Column expressions for text. A value is *empty* if it is null or ''."""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    sha2,
    to_json,
    transform,
    translate,
    trim,
    unhex,
    when,
)

# Unicode White_Space plus the four information separators, U+001C to U+001F.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x10000))))
_SPACE = r"[\t-\r\x1c-\x1f\x85\p{Z}]"

# Any whitespace sequence except a single space, which is by far the most common case and needs no replacement.
_IRREGULAR_WHITESPACE = rf"{_SPACE}(?:{_SPACE}+|(?<! ))"

_WORD = r"[a-z\p{L}\p{N}]+"

# Maps lowercase Latin letters with an accent or a stroke to their base letters, based on their Unicode names.
_ACCENT_FOLDING_MAP = {
    letter: name.split()[3].lower()
    for letter in map(chr, range(0xC0, 0x1F00))
    if re.match(r"LATIN SMALL LETTER . WITH", name := unicodedata.name(letter, ""))
}


def as_column(value: Column | str) -> Column:
    """Accept a column or its name, as Spark's own functions do."""
    return col(value) if isinstance(value, str) else value


def or_empty(text: Column | str) -> Column:
    """Replace null with ''."""
    return coalesce(text, lit(""))


def or_null(text: Column | str) -> Column:
    """Replace '' with null."""
    return nullif(text, lit(""))


def is_non_empty(text: Column | str) -> Column:
    """Check that the text is neither null nor ''. The result is never null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def normalize_text(text: Column | str) -> Column:
    """Collapse consecutive whitespace to a single space and trim both ends. Null becomes ''."""
    return trim(regexp_replace(or_empty(text), _IRREGULAR_WHITESPACE, " "))


def strip(text: Column | str) -> Column:
    """Trim leading and trailing Unicode whitespace, preserving internal whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def words(text: Column | str) -> Column:
    """Tokenize text into lowercase sequences of Unicode letters and numbers, keeping duplicates."""
    text = or_empty(text)
    slow_path = transform(
        regexp_extract_all(text, lit(_WORD), lit(0)), lambda token: lower(token)
    )
    fast_path = regexp_extract_all(lower(text), lit(_WORD), lit(0))
    # Lowercasing first is faster and equivalent, except for U+0130 (adds a combining mark) and U+03A3 (context-sensitive).
    return when(text.contains("İ") | text.contains("Σ"), slow_path).otherwise(fast_path)


def fold(text: Column | str) -> Column:
    """Build a name-matching key: lowercase, single-spaced words without accents or punctuation. Null becomes ''."""
    folded = translate(
        lower(or_empty(text)),
        "".join(_ACCENT_FOLDING_MAP),
        "".join(_ACCENT_FOLDING_MAP.values()),
    )
    without_diacritics = regexp_replace(folded, r"[\u0300-\u036f]", "")
    return trim(regexp_replace(without_diacritics, r"[^\p{L}\p{M}\p{N}]+", " "))


def fingerprint(*cols: Column | str) -> Column:
    """Compute a SHA-256 digest to shuffle in place of long text columns. Null and '' hash differently."""
    return unhex(sha2(to_json(array(*cols)), 256))
