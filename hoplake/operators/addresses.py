"""Street address parsing for common international formats.

Supported formats are "12 Mill Rd", "Mühlenstr. 12", "Rua Nova, 12" and "ул. Мира, 12", each with an
optional unit such as "Suite 4". The format is inferred from the text, since the country may be
unknown.
"""

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    btrim,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    replace,
    str_to_map,
    substr,
    try_element_at,
    when,
)

from hoplake.functions.columns import ColumnOrName
from hoplake.functions.text import empty_to_null

ADDRESS_PARTS = (
    "house_number",
    "street_name",
    "street_kind",
    "unit_kind",
    "unit_number",
)

Vocabulary = Mapping[str, Sequence[str]]

# Canonical terms and their abbreviations, grouped by position in the address.
STREET_SUFFIXES: Vocabulary = {
    "Alley": ("aly",),
    "Avenue": ("ave", "av"),
    "Boulevard": ("blvd",),
    "Circle": ("cir",),
    "Court": ("ct",),
    "Drive": ("dr",),
    "Highway": ("hwy",),
    "Lane": ("ln",),
    "Parkway": ("pkwy",),
    "Place": ("pl",),
    "Road": ("rd",),
    "Square": ("sq",),
    "Street": ("st",),
    "Terrace": ("ter",),
    "Trail": ("trl",),
    "Way": (),
}
COMPOUND_STREET_SUFFIXES: Vocabulary = {
    "Allee": (),
    "Gasse": (),
    "Platz": (),
    "Straße": ("strasse", "str"),
    "Weg": (),
}
STREET_PREFIXES: Vocabulary = {
    "Avenida": ("avda", "av"),
    "Calle": (),
    "Rua": ("r",),
    "Rue": (),
    "Travessa": ("tv",),
    "Via": (),
    "Переулок": ("пер",),
    "Проспект": ("просп", "пр"),
    "Улица": ("ул",),
}
UNIT_DESIGNATORS: Vocabulary = {
    "Apartment": ("apt",),
    "Box": ("po box", "p.o. box"),
    "Building": ("bldg",),
    "Dock": (),
    "Floor": ("fl",),
    "Gate": (),
    "Hall": (),
    "Rear gate": (),
    "Room": ("rm",),
    "Suite": ("ste",),
    "Unit": ("#",),
}

_HOUSE_NUMBER = r"[0-9]++\p{L}?(?:[-/][0-9]++\p{L}?)?"
_SEPARATORS = " ,-"


def _build_spelling_map(vocabulary: Vocabulary) -> dict[str, str]:
    return {
        alias: word
        for word, aliases in vocabulary.items()
        for alias in (word.lower(), *aliases)
    }


def _build_vocabulary_pattern(vocabulary: Vocabulary) -> str:
    """Build a regex that captures a vocabulary term in group 1, with an optional trailing dot."""
    return f"({'|'.join(map(re.escape, _build_spelling_map(vocabulary)))})\\.?"


def _expand_abbreviation(token: Column, vocabulary: Vocabulary) -> Column:
    entries = ";".join(
        f"{alias}={word}" for alias, word in _build_spelling_map(vocabulary).items()
    )
    return try_element_at(str_to_map(lit(entries), lit(";"), lit("=")), lower(token))


_UNIT_PATTERN = (
    rf"(?iu)(?:^|[ ,]){_build_vocabulary_pattern(UNIT_DESIGNATORS)}(?!\p{{L}}) ?#?"
    r"(\p{L}?-?[0-9][\p{L}0-9-]*+|\p{L})(?=$|,| [0-9])"
)
_NUMBER_IN_LINE_PATTERN = (
    rf"^({_HOUSE_NUMBER})(?:[ ,]|$)|^(?:.*[ ,.])({_HOUSE_NUMBER})$"
)
_STREET_KIND_PATTERNS = (
    (
        rf"(?iu) {_build_vocabulary_pattern(STREET_SUFFIXES)}(?=(?: [NS]?[EW]| [NS])?$)",
        STREET_SUFFIXES,
    ),
    (
        rf"(?iu)(?<=.){_build_vocabulary_pattern(COMPOUND_STREET_SUFFIXES)}$",
        COMPOUND_STREET_SUFFIXES,
    ),
    (rf"(?iu)^{_build_vocabulary_pattern(STREET_PREFIXES)} ", STREET_PREFIXES),
)


def split_address(
    df: DataFrame, address_col: str, further_lines: Sequence[str] = ()
) -> DataFrame:
    """Add the ``ADDRESS_PARTS`` columns parsed from ``address_col``; missing parts are null.

    The unit, house number and street type are extracted in that order, and the remainder is the
    street name. The unit may also appear in one of the ``further_lines`` columns.
    """
    lines = concat_ws(",", *map(_normalize_whitespace, [address_col, *further_lines]))
    parts = df.withColumns(
        {"_lines": lines, "_rest": _normalize_whitespace(address_col)}
    )
    for extract in (_extract_unit, _extract_house_number, _extract_street_kind):
        parts = extract(parts)
    return parts.select(*df.columns, *ADDRESS_PARTS)


def _normalize_whitespace(text: ColumnOrName) -> Column:
    return _strip_separators(regexp_replace(text, r"[\s\p{Z}]+", " "))


def _strip_separators(text: ColumnOrName) -> Column:
    return btrim(text, lit(_SEPARATORS))


def _extract_unit(parts: DataFrame) -> DataFrame:
    unit = col("_unit")
    return parts.withColumn(
        "_unit", regexp_extract("_lines", _UNIT_PATTERN, 0)
    ).withColumns(
        {
            "unit_kind": _expand_abbreviation(
                regexp_extract(unit, _UNIT_PATTERN, 1), UNIT_DESIGNATORS
            ),
            "unit_number": empty_to_null(regexp_extract(unit, _UNIT_PATTERN, 2)),
            "_rest": _strip_separators(replace("_rest", unit)),
        }
    )


def _extract_house_number(parts: DataFrame) -> DataFrame:
    remainder = col("_rest")
    leading = col("_leading")
    trailing = col("_trailing")
    number_columns = {
        "_leading": regexp_extract(remainder, _NUMBER_IN_LINE_PATTERN, 1),
        "_trailing": regexp_extract(remainder, _NUMBER_IN_LINE_PATTERN, 2),
    }
    number = concat(leading, trailing)
    street = substr(remainder, length(leading) + 1, length(remainder) - length(number))
    return parts.withColumns(number_columns).withColumns(
        {"house_number": empty_to_null(number), "_rest": _strip_separators(street)}
    )


def _extract_street_kind(parts: DataFrame) -> DataFrame:
    def parse_street(pattern: str, vocabulary: Vocabulary) -> Column:
        kind = _expand_abbreviation(regexp_extract("_rest", pattern, 1), vocabulary)
        name = _strip_separators(regexp_replace("_rest", pattern, ""))
        return when(col("_rest").rlike(pattern), array(kind, name))

    street = col("_street")
    first_match = coalesce(
        *[parse_street(*street_format) for street_format in _STREET_KIND_PATTERNS]
    )
    return parts.withColumn("_street", first_match).withColumns(
        {
            "street_kind": street[0],
            "street_name": empty_to_null(coalesce(street[1], "_rest")),
        }
    )
