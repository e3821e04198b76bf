"""Detection and redaction of plain and obfuscated PII. All addresses and numbers are synthetic."""

import re
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from hoplake.llm import pii, queries
from hoplake.llm.deobfuscation import deobfuscate
from tests.llm.support import EDGE_CASE_TEXTS, create_documents_df, values
from tests.support import table

REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
OBFUSCATED_PII = [
    ("email", "ann [at] example [dot] org"),
    ("email", "ann.lee(at)mail.example.org"),
    ("email", "ann dot lee at example dot org"),
    ("email", "ANN AT EXAMPLE DOT ORG"),
    ("email", "ana arroba example punto org"),
    ("email", "ann@example[.]org"),
    ("email", "jоhn＠ex​ample。org"),
    ("email", "ann  [at]  example  [dot]  org"),
    ("email", "ann -at- example -dot- org"),
    ("email", "ann *at* example.org"),
    ("email", "ann @ example . org"),
    ("email", "a n n @ e x a m p l e . o r g"),
    ("email", "&#97;nn&#x40;example&period;or&#103;"),
    ("email", "ann&commat;example.org"),
    ("email", "ann%40example.org"),
    ("ip", "192[.]0[.]2[.]17"),
    ("ip", "one nine two dot zero dot two dot one"),
    ("ip", "١٩٢.٠.٢.١"),
    ("card", "four one one one 1111 1111 one one one one"),
    ("card", "\U0001d7d2111–1111–1111–111l"),
    ("phone", "plus one two zero two five five five zero one four three"),
    ("phone", "+49 drei null 5550 1234"),
    ("phone", "plus one two zero two triple five zero one double four"),
    ("phone", "＋１ 202 555 O143"),
]
fragments = st.sampled_from(
    [
        *"0129.@+-( )aé🙂\n",
        "255.",
        "256",
        ".0.1",
        "4111 1111 1111 1111",
        "x.org",
        "5550143",
        "１",
    ]
    + ["​", " at ", " dot ", "[at]", "one ", "two", "ﬁ", "plus "]
    + [
        "&#64;",
        "&commat;",
        "&#1;",
        "%40",
        " -at- ",
        " . org",
        "double ",
        "a b c ",
        " @ ",
    ]
)
synthetic_texts = st.lists(fragments, max_size=25).map("".join)
deterministic_settings = settings(
    deadline=None, derandomize=True, database=None, max_examples=1_500
)


def is_valid_match(kind: str, match: str) -> bool:
    digits = [int(char) for char in reversed(re.sub("[^0-9]", "", match))]
    luhn_sum = sum(
        int(d) for pos, digit in enumerate(digits) for d in str(digit * (1 + pos % 2))
    )
    if kind == "ip":
        return all(int(octet) <= 255 for octet in match.split("."))
    if kind == "card":
        return 12 <= len(digits) <= 19 and luhn_sum % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def find_reference_spans(text: str) -> list[tuple]:
    spans = [
        (kind, *match.span())
        for kind, pattern in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text)
        if is_valid_match(kind, match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


@deterministic_settings
@given(synthetic_texts)
def test_plain_spans_match_reference_and_prefilter_has_no_false_negatives(text):
    spans = pii.find_spans(text)

    assert [span[:3] for span in spans if not span.disguised] == find_reference_spans(
        text
    )
    assert pii._may_contain_pii(pa.array([text]))[0].as_py() or not spans
    assert not pii.find_spans(pii.redact(text))


@deterministic_settings
@given(synthetic_texts)
def test_deobfuscated_characters_map_to_ordered_source_spans(text):
    deobfuscated = deobfuscate(text)

    source_spans = [
        deobfuscated.source_span(pos, pos + 1) for pos in range(len(deobfuscated.text))
    ]

    assert source_spans == sorted(source_spans)
    assert all(0 <= start < end <= len(text) for start, end in source_spans)
    assert all(
        text[a:b] == c
        for (a, b), c in zip(source_spans, deobfuscated.text)
        if c in "é🙂\n"
    )


@pytest.mark.parametrize(("kind", "written"), OBFUSCATED_PII)
def test_detects_obfuscated_pii_at_source_offsets(kind, written):
    text = f"ﬁrst 🙂​, {written}, and more"

    matches = [
        (span.kind, text[span.start : span.end]) for span in pii.find_spans(text)
    ]

    assert (kind, written) in matches
    assert pii._may_contain_pii(pa.array([written]))[0].as_py()
    assert pii.redact(text) == f"ﬁrst 🙂​, [{kind.upper()}], and more"


@pytest.mark.parametrize(
    "prose",
    [
        "Read it at example.org or look at the dot product.",
        "We met at some point later, at one or two.",
        "Visit us at example dot org, it is available at example dot com.",
        "A stay-at-home.org double two-seater, graded a b c d e f g.",
        "dos " * 17,
        "1234567890123456 un",
        "Привет, это обычный текст.",
        "Version 1.2.3 of 2024, p. 300.1.2.3",
    ],
)
def test_no_false_positives_in_prose(prose):
    assert pii.find_spans(prose) == []


@pytest.mark.parametrize(
    "written", ["ann dot lee at example dot org", "ann[dot]lee@example.org"]
)
def test_preposition_at_before_email_is_not_redacted(written):
    assert (
        pii.redact(f"Reach Ann at {written} at noon") == "Reach Ann at [EMAIL] at noon"
    )


def test_redaction_handles_overlapping_and_adjacent_spans():
    assert pii.redact("to 192.0.2.1@example.org.") == "to [EMAIL]."
    assert pii.redact("4111111111111111 192.0.2.1") == "[CARD] [IP]"


def test_handles_edge_case_and_very_long_texts(spark):
    long_texts = [
        "7" * 300_000,
        "a" * 300_000 + "@",
        "1." * 100_000 + "999",
        "+1" + " " * 300_000,
    ]
    texts = [*EDGE_CASE_TEXTS, long_texts[0], long_texts[1], long_texts[3]]

    assert values(spark, texts, pii.detect_pii("text")) == [[]] * len(texts)
    assert values(spark, texts, pii.redact_pii("text")) == [
        text or "" for text in texts
    ]
    assert len(pii.find_spans(long_texts[2])) == 25_000
    assert create_documents_df(spark, []).select(pii.detect_pii("text")).collect() == []


def test_query_matches_reference_patterns(spark, sample_dir):
    texts = {row["doc_id"]: row["text"] for row in table(sample_dir, "documents")}

    rows = queries.personal_data(spark, sample_dir).collect()

    assert sorted(row.doc_id for row in rows) == sorted(texts)
    for row in rows:
        spans = find_reference_spans(texts[row.doc_id] or "")
        serialized = ",".join(":".join(map(str, span)) for span in spans)
        counts = [sum(span[0] == kind for span in spans) for kind in REFERENCE_PATTERNS]
        assert list(row[1:7]) == [
            *counts,
            sha256(serialized.encode()).hexdigest(),
            serialized,
        ]
