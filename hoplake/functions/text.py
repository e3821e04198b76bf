"""Predicates and normalization functions for the text fields of a listing."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_distinct,
    coalesce,
    java_method,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sha2,
    to_json,
    trim,
    unhex,
    when,
)

from hoplake.functions.columns import ColumnOrName, as_column

MIN_PHONE_DIGITS = 7

_HOST_PATTERN = (
    r"^(?:https?://)?+(?:www\.)?+([a-z0-9-]++(?:\.[a-z0-9-]++)++)(?:[/?#:]|\z)"
)


def is_present(text: ColumnOrName) -> Column:
    """Check that text is neither null nor empty. Space-only text passes. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (text != "")


def is_filled(text: ColumnOrName) -> Column:
    """Check that text contains a non-space character. Never returns null."""
    text = as_column(text)
    return text.isNotNull() & (trim(text) != "")


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null, leaving space-only strings unchanged."""
    return nullif(text, lit(""))


def normalize_text(text: ColumnOrName) -> Column:
    """Lowercase the text and trim leading and trailing spaces."""
    return lower(trim(text))


def plain_form(text: ColumnOrName) -> Column:
    """Lowercase the text, strip accents and keep only letters and digits.

    Spark has no built-in for canonical decomposition (NFD), so this calls its bundled ICU library.
    """
    decomposed = java_method(
        lit("com.ibm.icu.text.Normalizer"), lit("decompose"), text, lit(False)
    )
    alphanumeric = regexp_replace(lower(decomposed), r"[^\p{L}\p{Nd}]+", "")
    return when(as_column(text).isNotNull(), alphanumeric)


def distinct_words(text: ColumnOrName) -> Column:
    """Return the distinct lowercase words in the text, or an empty array for null."""
    text = lower(coalesce(text, lit("")))
    return array_distinct(regexp_extract_all(text, lit(r"[\p{L}\p{M}\p{Nd}]+"), 0))


def character_shape(text: ColumnOrName) -> Column:
    """Build a format mask by replacing ASCII digits with 9 and ASCII letters with A."""
    return regexp_replace(regexp_replace(text, "[0-9]", "9"), "[A-Za-z]", "A")


def phone_digits(phone: ColumnOrName) -> Column:
    """Extract a phone number's digits; null if fewer than ``MIN_PHONE_DIGITS`` or all zeros."""
    digits = regexp_replace(phone, "[^0-9]+", "")
    return regexp_substr(digits, lit(f"^(?!0*+$)[0-9]{{{MIN_PHONE_DIGITS},}}"))


def web_host(url: ColumnOrName) -> Column:
    """Extract the lowercase hostname from a URL, without ``www.``; null if there is none."""
    return empty_to_null(regexp_extract(lower(url), _HOST_PATTERN, 1))


def fingerprint(*columns: str) -> Column:
    """Hash the columns with SHA-256 to compare wide rows without shuffling their contents."""
    return unhex(sha2(to_json(array(*columns)), 256))
