"""Transducers that deobfuscate PII while tracking offsets into the original text.

Each transducer scans a text and yields edits from left to right. Transducers run in sequence, and
a span of the final text can be mapped back through their edits to its source characters.
"""

import html
import re
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple
from urllib.parse import unquote

# Map Cyrillic and Greek letters, the ideographic full stop and the minus sign to ASCII look-alikes.
_HOMOGLYPHS = dict(
    zip(
        "асеһіјорԛѕԝхуАВСЕНІЈКМОРЅТХУαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ。−",
        "acehijopqswxyABCEHIJKMOPSTXYaikvopuABEZHIKMNOPTYX.-",
        strict=True,
    )
)
_LETTERS_AS_DIGITS = {"O": "0", "o": "0", "I": "1", "l": "1"}

# The digits from 0 to 9 in English, German, French and Spanish.
_DIGIT_NAMES = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGIT_BY_NAME = {
    name: str(digit)
    for names in _DIGIT_NAMES
    for digit, name in enumerate(names.split())
}
_ANY_DIGIT = f"(?:{'|'.join(_DIGIT_BY_NAME)})"
_AT_NAMES = "at|arobase|arroba"
_DOT_NAMES = "dot|punkt|point|punto"
_REPEAT_COUNTS = {"double": 2, "triple": 3}
# Context words indicating that an adjacent "at" is ordinary prose.
_PROSE_WORDS_BEFORE_AT = (
    "available",
    "found",
    "her",
    "him",
    "it",
    "online",
    "them",
    "us",
)
_PROSE_WORDS_AFTER_AT = "a|any|one|some|that|the|this|which"

_ESCAPE = re.compile(
    r"&(?:#[0-9]{1,7}|#[xX][0-9A-Fa-f]{1,6}|commat|period);|%40|%2[BbEe]"
)
_SPACED_OUT = re.compile(r"(?<![\w'])\w(?: [\w@.+-](?!\w)){6,}+")
_OPENING = r"(?: {0,3}[\[({<] ?| [*-])"
_CLOSING = r"(?: ?[\])}>] {0,3}|[*-] )"
_DOT = rf"(?:{_OPENING}(?:{_DOT_NAMES}|\.){_CLOSING}|[ _](?:{_DOT_NAMES})[ _])"
_SPACED_DOT = r" \. (?=(?-i:com|edu|gov|net|org)\b)"
_OBFUSCATED_DOT = re.compile(rf"(?<=\w)(?:{_DOT}|{_SPACED_DOT})(?=\w)", re.IGNORECASE)
_DELIMITED_AT = rf"{_OPENING}(?:{_AT_NAMES}|@){_CLOSING}| @ |_at_"
_EMAIL_ADDRESS = (
    rf"[\w.+-]{{1,64}}+(?:{_DOT}[\w.+-]{{1,64}}+){{0,8}}"
    rf"(?:@|{_DELIMITED_AT}| (?:{_AT_NAMES}) )[\w-]{{1,63}}(?:\.|{_DOT})\w"
)
# Match a bare "at" only if the following host has an obfuscated dot and does not start an address.
_BARE_AT = (
    rf"(?= (?:{_AT_NAMES}) )"
    + "".join(rf"(?<!(?<![\w.+-]){word})" for word in _PROSE_WORDS_BEFORE_AT)
    + rf" \w+ (?!(?:{_PROSE_WORDS_AFTER_AT}) |{_EMAIL_ADDRESS})(?=[\w.-]{{1,253}}{_DOT})"
)
_OBFUSCATED_AT = re.compile(
    rf"(?<=\w)(?:{_DELIMITED_AT}|{_BARE_AT})(?=\w)", re.IGNORECASE
)
_DIGIT_NAME = rf"(?<![^\W\d]){_ANY_DIGIT}(?![^\W\d])"
_REPEATED_DIGIT = re.compile(
    rf"\b((?a:{'|'.join(_REPEAT_COUNTS)})) ({_DIGIT_NAME})", re.IGNORECASE
)
_NUMBER = re.compile(
    rf"(?:\bplus |\+ )?(?:[0-9]|{_DIGIT_NAME})(?:[ ().-]{{0,3}}(?:[0-9]|{_DIGIT_NAME}))++",
    re.IGNORECASE,
)
_NUMBER_WORD = re.compile(r"([^\W\d]+|\+(?= ))(?: (?=\w))?")
_MISSPELLED_NUMBER = re.compile(r"\b(?=[OoIl]*+[0-9])[0-9OoIl]{3,}+\b")
# Any character other than ASCII and accented Latin letters.
_NON_LATIN_CHAR = re.compile("[^\x00-\x7f\xc0-\u024f]")

# RE2 prefilter: a text with no match, no digit and no at sign has nothing to deobfuscate.
OBFUSCATION_HINT_PATTERN = (
    r"[^\x00-\x7f\xc0-\x{24f}]|[\[({<_]|&(?:commat|period);"
    rf"|(?i: (?:{_DOT_NAMES}) | [*-](?:{_AT_NAMES}|{_DOT_NAMES}|\.)"
    rf"|(?:{'|'.join(_REPEAT_COUNTS)}|{_ANY_DIGIT})[ ().-]+{_ANY_DIGIT})"
)


class Edit(NamedTuple):
    start: int
    end: int
    replacement: str


def escapes(text: str) -> Iterator[Edit]:
    """Decode HTML character references such as ``&#64;`` and URL escapes such as ``%40``."""
    for match in _ESCAPE.finditer(text):
        yield Edit(*match.span(), html.unescape(unquote(match[0])))


def homoglyphs(text: str) -> Iterator[Edit]:
    """Map homoglyphs, wide or styled forms and Unicode digits to ASCII; drop invisible characters."""
    for match in _NON_LATIN_CHAR.finditer(text):
        if (normalized := _normalize_char(match[0])).isascii():
            yield Edit(*match.span(), normalized)


def spaced_letters(text: str) -> Iterator[Edit]:
    """Remove the spaces from an email address written as space-separated characters."""
    for match in _SPACED_OUT.finditer(text) if " @ " in text else ():
        if "@" in match[0]:
            yield from (
                Edit(pos, pos + 1, "")
                for pos in range(match.start() + 1, match.end(), 2)
            )


def at_signs(text: str) -> Iterator[Edit]:
    """Replace ``[at]``, ``(at)``, `` at `` and similar forms with ``@``."""
    return (Edit(*match.span(), "@") for match in _OBFUSCATED_AT.finditer(text))


def dots(text: str) -> Iterator[Edit]:
    """Replace ``[dot]``, ``[.]``, `` dot `` and similar forms with ``.``."""
    return (Edit(*match.span(), ".") for match in _OBFUSCATED_DOT.finditer(text))


def letters_as_digits(text: str) -> Iterator[Edit]:
    """Replace letters such as ``O`` and ``l`` with 0 and 1 in otherwise numeric words."""
    for match in _MISSPELLED_NUMBER.finditer(text):
        for position, char in enumerate(match[0], match.start()):
            if char in _LETTERS_AS_DIGITS:
                yield Edit(position, position + 1, _LETTERS_AS_DIGITS[char])


def repeated_digits(text: str) -> Iterator[Edit]:
    """Expand ``double five`` to ``five five``, and likewise for ``triple``."""
    for match in _REPEATED_DIGIT.finditer(text):
        yield Edit(
            *match.span(), " ".join([match[2]] * _REPEAT_COUNTS[match[1].lower()])
        )


def spelled_digits(text: str) -> Iterator[Edit]:
    """Convert spelled-out digits to numerals and a leading "plus" to ``+``.

    A single digit word before or after a number, such as the French article "un", is left as is.
    """
    for number in _NUMBER.finditer(text):
        words = list(_NUMBER_WORD.finditer(text, *number.span()))
        digit_names = {word[1].lower() for word in words} & _DIGIT_BY_NAME.keys()
        is_enclosed = number[0][0] in "+0123456789" and number[0][-1].isdigit()
        if len(digit_names) > 1 or (digit_names and is_enclosed):
            for word in words:
                name = word[1].lower()
                yield Edit(
                    *word.span(),
                    "+" if name == "plus" else _DIGIT_BY_NAME.get(name, word[1]),
                )


TRANSDUCERS = (
    escapes,
    homoglyphs,
    spaced_letters,
    at_signs,
    dots,
    letters_as_digits,
    repeated_digits,
    spelled_digits,
)


@dataclass(frozen=True)
class _Alignment:
    """One transducer's ``edits`` and the output offset of each replacement (``starts``)."""

    edits: list[Edit]
    starts: list[int]

    def origin(self, position: int) -> tuple[int, int]:
        """Return the input span that produced the output character at ``position``."""
        index = bisect_right(self.starts, position) - 1
        if index < 0:
            return position, position + 1
        edit = self.edits[index]
        offset = position - self.starts[index] - len(edit.replacement)
        return (
            (edit.start, edit.end)
            if offset < 0
            else (edit.end + offset, edit.end + offset + 1)
        )


@dataclass(frozen=True)
class DeobfuscatedText:
    """Deobfuscated text and the alignments that map it back to the original."""

    text: str
    alignments: list[_Alignment]

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        """Map ``text[start:end]`` to its code point span in the original text."""
        for alignment in reversed(self.alignments):
            start = alignment.origin(start)[0]
            end = alignment.origin(end - 1)[1]
        return start, end


def deobfuscate(text: str) -> DeobfuscatedText:
    alignments = []
    for transducer in TRANSDUCERS:
        if edits := list(transducer(text)):
            text, starts = apply_edits(text, edits)
            alignments.append(_Alignment(edits, starts))
    return DeobfuscatedText(text, alignments)


def apply_edits(text: str, edits: Iterable[Edit]) -> tuple[str, list[int]]:
    """Return the edited text and the start offset of each replacement in it."""
    parts, starts, read_pos, write_pos = [], [], 0, 0
    for start, end, replacement in edits:
        parts += [text[read_pos:start], replacement]
        starts.append(write_pos + start - read_pos)
        read_pos = end
        write_pos = starts[-1] + len(replacement)
    return "".join([*parts, text[read_pos:]]), starts


@cache
def _normalize_char(sign: str) -> str:
    by_category = {
        "Cf": "",
        "Pd": "-",
        "Zs": " ",
        "Nd": str(unicodedata.decimal(sign, "")),
    }
    normalized = unicodedata.normalize("NFKC", sign)
    return by_category.get(
        unicodedata.category(sign), _HOMOGLYPHS.get(normalized, normalized)
    )
