"""Column expressions for normalizing names, codes and file names."""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from groovelake.functions import ColumnOrName, column

# Suffixes that streaming platforms append to artist names.
PLATFORM_ARTEFACTS = (" - Topic", " (Official)", "VEVO")
# Canonical spellings for words that title casing gets wrong.
CANONICAL_SPELLINGS = {"Dj ": "DJ ", "Mc ": "MC ", "Ft. ": "ft. ", "Feat. ": "feat. "}

_CASED = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"
# Fast path: most names are already in title case, and checking is several times faster than converting.
_ASCII_TITLE_CASE = r"\A(?:[A-Z][a-z]*+(?![A-Z])|[ -@]++)*+\z"


def trim_to_null(text: ColumnOrName) -> Column:
    """Trim leading and trailing spaces, returning null if the result is empty."""
    return F.when(F.trim(text) != "", F.trim(text))


def folded(text: ColumnOrName) -> Column:
    """Apply `trim_to_null` and lowercase the result, for case-insensitive matching of names and titles."""
    return F.lower(trim_to_null(text))


def clean_code(text: ColumnOrName) -> Column:
    """Trim an ISRC or UPC. Exports write a missing code as blank or "nan"; both become null."""
    return F.when(~F.trim(text).isin("", "nan"), F.trim(text))


def strip_non_alphanumeric(text: ColumnOrName) -> Column:
    """Remove all characters except ASCII letters and digits."""
    return F.regexp_replace(text, "[^A-Za-z0-9]", "")


def title_case(text: ColumnOrName) -> Column:
    """Capitalize each sequence of letters regardless of the preceding character: "ab.cd 2x" becomes "Ab.Cd 2X"."""
    # initcap only splits words on spaces, so temporarily insert one before each sequence of letters.
    padded = F.regexp_replace(text, f"{_CASED}+", " $0")
    capitalized = F.regexp_replace(F.initcap(padded), f" (?={_CASED})", "")
    return F.when(column(text).rlike(_ASCII_TITLE_CASE), column(text)).otherwise(
        capitalized
    )


def clean_artist_name(name: ColumnOrName) -> Column:
    """Strip platform suffixes from an artist name, title-case it and collapse whitespace. Return null if empty."""
    name = F.regexp_replace(name, r"\A\s+|(?<!\s)\s++\z", "")
    for artefact in PLATFORM_ARTEFACTS:
        name = F.replace(name, F.lit(artefact))
    name = title_case(name)
    for word, spelling in CANONICAL_SPELLINGS.items():
        name = F.replace(name, F.lit(word), F.lit(spelling))
    return trim_to_null(F.regexp_replace(name, r"\s+", " "))


def matches_any_glob(name: ColumnOrName, *patterns: str) -> Column:
    """Check whether the entire name matches any of the glob patterns. Only the `*` wildcard is supported."""
    alternatives = "|".join(
        ".*".join(map(re.escape, pattern.split("*"))) for pattern in patterns
    )
    return column(name).rlike(rf"(?s)\A(?:{alternatives})\z")


def file_stem(name: ColumnOrName) -> Column:
    """Remove the last extension from a file name."""
    return F.regexp_replace(name, r"\.[^.]*\z", "")


def translate(value: ColumnOrName, mapping: Mapping) -> Column:
    """Look up `value` in a small literal map, returning null if the key is missing."""
    entries = [F.lit(item) for entry in mapping.items() for item in entry]
    return F.create_map(*entries)[column(value)]


def rank_in(value: ColumnOrName, order: Sequence[str]) -> Column:
    """Return the 1-based position of `value` in `order`. Unlisted values rank last."""
    ranks = {name: rank for rank, name in enumerate(order, 1)}
    return F.coalesce(translate(value, ranks), F.lit(len(order) + 1))
