"""String cleaning and normalization expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    initcap,
    lit,
    lower,
    nullif,
    regexp_replace,
    regexp_substr,
    replace,
    rlike,
    trim,
    upper,
    url_decode,
    when,
)

_CASED_CHAR_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# The uppercase form of U+0149 starts with this uncased apostrophe, so it must be treated as the start of a word.
_APOSTROPHE = r"\u02BC"


def title_case(text: Column | str) -> Column:
    """Capitalize each run of cased letters: ``o'zel 3ka`` becomes ``O'Zel 3Ka``.

    ``initcap`` only treats spaces as word boundaries, which is enough for ASCII letters and spaces. For other
    strings, a temporary space is inserted before each run and removed afterwards.
    """
    spaced = regexp_replace(text, f"{_CASED_CHAR_PATTERN}+|{_APOSTROPHE}", " $0")
    capitalized = regexp_replace(
        initcap(spaced), f" (?={_CASED_CHAR_PATTERN}|{_APOSTROPHE})", ""
    )
    return when(rlike(text, lit("[^A-Za-z ]")), capitalized).otherwise(initcap(text))


def comparable_name(name: Column | str) -> Column:
    """Lowercase and trim a name and collapse repeated spaces. Return null if the result is empty."""
    return nullif(trim(regexp_replace(lower(name), " {2,}", " ")), lit(""))


def normalize_club_name(club: Column | str) -> Column:
    """Trim and uppercase a club name."""
    return upper(trim(club))


def extract_number(text: Column | str) -> Column:
    """Extract the first sequence of digits as a double, or null if none. Signs, decimals and units are ignored."""
    return regexp_substr(text, lit("[0-9]+")).cast("double")


def unescape_path(path: Column | str) -> Column:
    """Decode a URL-encoded path or file name from the ``_metadata`` column to its on-disk form."""
    return url_decode(replace(path, lit("+"), lit("%2B")))
