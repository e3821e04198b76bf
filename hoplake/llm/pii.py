"""Detect and redact PII: email addresses, IPv4 addresses, card numbers and phone numbers.

The detectors run on the original text and again on its deobfuscated form. Matches found only in
the second pass are mapped back to offsets in the original text and marked as ``disguised``.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column

from hoplake.functions.columns import ColumnOrName
from hoplake.llm.deobfuscation import (
    OBFUSCATION_HINT_PATTERN,
    Edit,
    deobfuscate,
    apply_edits,
)
from hoplake.llm.tasks import map_texts

SPANS_SCHEMA = "array<struct<kind: string, start: long, end: long, disguised: boolean>>"

_SPAN_ARROW_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "disguised": pa.bool_(),
    }
)
_TOP_LEVEL_DOMAIN = regex.compile(r"[A-Za-z]{2,24}")


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    disguised: bool


def _extract_digits(match: str) -> list[int]:
    return [int(char) for char in match if char.isdigit()]


def _is_ip_address(match: str) -> bool:
    octets = [octet.lstrip("0") or "0" for octet in match.split(".")]
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card_number(match: str) -> bool:
    digits = _extract_digits(match)
    luhn_sum = sum(digits[-1::-2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]
    )
    return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _is_phone_number(match: str) -> bool:
    return 9 <= len(_extract_digits(match)) <= 15


# Pattern and validator for each PII kind. A match that fails at the start of a character run also
# fails from inside it, so (*SKIP) keeps matching linear on long runs without changing the results.
_DETECTORS: dict[str, tuple[regex.Pattern, Callable[[str], bool]]] = {
    "email": (
        regex.compile(r"[A-Za-z0-9._%+-]++(*SKIP)@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"),
        bool,
    ),
    "ip": (regex.compile(r"[0-9]++(*SKIP)(?:\.[0-9]++){3}"), _is_ip_address),
    "card": (regex.compile(r"[0-9](?:[ -]?[0-9]++)++"), _is_card_number),
    "phone": (regex.compile(r"\+[0-9][ ().0-9-]+[0-9]"), _is_phone_number),
}
PII_KINDS = tuple(_DETECTORS)


def detect_pii(text: ColumnOrName) -> Column:
    """Return each text's PII spans as ``SPANS_SCHEMA``, sorted by start, then ``PII_KINDS`` order.

    Offsets are 0-based code point positions with exclusive ends. Unobfuscated spans of each kind
    are the leftmost non-overlapping matches; obfuscated spans are added and never replace them.
    A null or empty text has no spans. Each text is scanned in full, in linear time. Rows are
    processed independently, so duplicates, other columns and empty inputs need no special handling.
    """

    def detect_batch(texts: pa.Array) -> pa.Array:
        candidates = pc.if_else(_may_contain_pii(texts), texts, "").to_pylist()
        return pa.array(
            [find_spans(text) if text else [] for text in candidates],
            pa.list_(_SPAN_ARROW_TYPE),
        )

    return map_texts(text, detect_batch, SPANS_SCHEMA)


def redact_pii(text: ColumnOrName) -> Column:
    """Replace the spans found by ``detect_pii`` with placeholders such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's placeholder. A null text becomes an empty
    string, and any other text without PII is unchanged.
    """

    def redact_batch(texts: pa.Array) -> pa.Array:
        is_candidate = _may_contain_pii(texts)
        redacted = pa.array(
            map(redact, texts.filter(is_candidate).to_pylist()), texts.type
        )
        return pc.replace_with_mask(texts, is_candidate, redacted)

    return map_texts(text, redact_batch, "string")


def find_spans(text: str) -> list[Span]:
    spans = [
        Span(kind, *match.span(), False) for kind, match in _iter_valid_matches(text)
    ]
    deobfuscated = deobfuscate(text)
    if deobfuscated.text != text:
        for kind, match in _iter_valid_matches(deobfuscated.text):
            start, end = deobfuscated.source_span(*match.span())
            is_plausible = kind != "email" or _TOP_LEVEL_DOMAIN.fullmatch(
                match[0].split(".")[-1]
            )
            if is_plausible and text[start:end] != match[0]:
                spans.append(Span(kind, start, end, True))
    unique_spans = {span[:3]: span for span in reversed(spans)}.values()
    return sorted(
        unique_spans,
        key=lambda span: (span.start, PII_KINDS.index(span.kind), span.end),
    )


def redact(text: str) -> str:
    # Repeat, as a card number directly before an address fails validation until that is redacted.
    while spans := find_spans(text):
        edits = []
        for kind, start, end, _ in spans:
            if edits and start < edits[-1].end:
                edits[-1] = edits[-1]._replace(end=max(end, edits[-1].end))
            else:
                edits.append(Edit(start, end, f"[{kind.upper()}]"))
        text, _ = apply_edits(text, edits)
    return text


def _iter_valid_matches(text: str) -> Iterator[tuple[str, regex.Match]]:
    for kind, (pattern, is_valid) in _DETECTORS.items():
        yield from (
            (kind, match) for match in pattern.finditer(text) if is_valid(match[0])
        )


def _may_contain_pii(texts: pa.Array) -> pa.BooleanArray:
    """Prefilter texts with no false negatives, so that most skip the Python detectors."""
    return pc.match_substring_regex(texts, f"[0-9@]|{OBFUSCATION_HINT_PATTERN}")
