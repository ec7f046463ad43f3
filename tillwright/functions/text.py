"""Unicode-aware text expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "N/A"

WHITESPACE_PATTERN = r"\p{IsWhite_Space}"
_WORD_PATTERN = r"[\p{L}\p{Nd}]+"
_CASED_LETTER_PATTERN = r"[\p{IsLowercase}\p{IsUppercase}\p{IsTitlecase}]"

# Replacements that convert form encoding to URL percent-encoding.
_FORM_TO_PERCENT = {"+": "%20", "*": "%2A", "%2F": "/", "%7E": "~"}


def fill_not_available(text: Column | str) -> Column:
    """Replace null with the `NOT_AVAILABLE` display placeholder."""
    return F.coalesce(text, F.lit(NOT_AVAILABLE))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~F.coalesce(text, F.lit("")).rlike(f"[^{WHITESPACE_PATTERN}]")


def strip(text: Column | str) -> Column:
    """Remove leading and trailing Unicode whitespace; `trim` only removes ASCII spaces."""
    return F.regexp_replace(
        text,
        rf"\A{WHITESPACE_PATTERN}+|(?<!{WHITESPACE_PATTERN}){WHITESPACE_PATTERN}++\z",
        "",
    )


def normalize_whitespace(text: Column | str) -> Column:
    """Trim the text and collapse consecutive whitespace into a single space."""
    return F.trim(F.regexp_replace(text, f"{WHITESPACE_PATTERN}+", " "))


def title_case(text: Column | str) -> Column:
    """Capitalize every run of cased letters, so that "men's 3d" becomes "Men'S 3D".

    `initcap` only starts a word after a space, so a temporary space is inserted before each run.
    """
    capitalized = F.initcap(F.regexp_replace(text, f"{_CASED_LETTER_PATTERN}+", " $0"))
    # U+0149 is the only letter whose capitalized form starts with an uncased character.
    return F.regexp_replace(capitalized, rf" (?={_CASED_LETTER_PATTERN}|ʼN)", "")


def words(text: Column | str) -> Column:
    """Tokenize the text into lowercase runs of letters and decimal digits."""
    return F.regexp_extract_all(F.lower(text), F.lit(_WORD_PATTERN), 0)


def translate_label(label: Column | str, translations: Mapping[str, str]) -> Column:
    """Translate a label by exact-match lookup, falling back to the lowercased label."""
    if not translations:
        return F.lower(label)
    lookup_map = F.create_map(
        *(F.lit(text) for entry in translations.items() for text in entry)
    )
    return F.coalesce(F.try_element_at(lookup_map, label), F.lower(label))


def percent_encode(text: Column | str) -> Column:
    """Percent-encode UTF-8 bytes as %XX, except ASCII letters, digits and the characters _.-~/."""
    encoded = F.url_encode(text)
    for form_encoded, percent_encoded in _FORM_TO_PERCENT.items():
        encoded = F.replace(encoded, F.lit(form_encoded), F.lit(percent_encoded))
    return encoded
