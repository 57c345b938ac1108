"""Tests for PII detection and masking. All addresses, numbers and keys are synthetic."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm import pii
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_rows

CARD_NUMBER = "4111 1111 1111 1111"
CASES = {
    "😀 write to a.b+c@mail.example.org.": [("email", "a.b+c@mail.example.org")],
    "a@b.c@d.e and x@y": [("email", "a@b.c")],
    "from 10.0.0.255 or 10.0.0.256 or 999.1.2.3.4": [("ip", "10.0.0.255")],
    f"order {CARD_NUMBER} but not 4111 1111 1111 1112": [("card", CARD_NUMBER)],
    "+1 (555) 555-0100, +12 345": [("phone", "+1 (555) 555-0100")],
    f"+1 (555) 555-0100 {CARD_NUMBER}": [
        ("adjoined_card", CARD_NUMBER),
        ("adjoined_phone", "+1 (555) 555-0100"),
    ],
    "GB82 WEST 1234 5698 7654 32, GB83WEST12345698765432": [
        ("iban", "GB82 WEST 1234 5698 7654 32")
    ],
    "BE68 5390 0754 7034 EUR": [("iban", "BE68 5390 0754 7034")],
    "at 12:30:45 from 2001:db8::1": [("ipv6", "2001:db8::1")],
    "amex 378282246310005": [("short_card", "378282246310005")],
    "part 378282246310005": [],
    "call 555-555-0100": [("national_phone", "555-555-0100")],
    "call about invoice 555-555-0100": [],
    "SSN 123-45-6789, SSN 000-45-6789": [("ssn", "123-45-6789")],
    'token = "0123456789abcdef0123456789abcdef"': [("secret", "0123456789abcdef" * 2)],
    "commit 0123456789abcdef0123456789abcdef": [],
}
REFERENCE_PATTERNS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_detection_applies_validators_and_context_rules(spark):
    rows = pii.with_pii_spans(create_documents_df(spark, CASES)).collect()
    assert CASES == {
        row.text: [(span.kind, row.text[span.start : span.end]) for span in row.spans]
        for row in rows
    }


def test_context_words_adjust_score(spark):
    texts = [
        f"Visa: {CARD_NUMBER}",
        CARD_NUMBER,
        f"{CARD_NUMBER} (serial)",
        f"visa {'.' * 40} {CARD_NUMBER}",
    ]
    spans_df = pii.with_pii_spans(create_documents_df(spark, texts)).orderBy("doc_id")
    assert [row.spans[0].score for row in spans_df.collect()] == [1.0, 0.8, 0.6, 0.8]


@settings(max_examples=1000, deadline=None)
@given(
    st.lists(st.sampled_from([*"a@.+- (1é", "25", "1.1.", "@b.c", "4111111111111111"]))
)
def test_linear_time_patterns_match_reference_patterns(parts):
    text = "".join(parts)
    for recogniser in pii.BASE_RECOGNISERS:
        reference_matches = re.finditer(REFERENCE_PATTERNS[recogniser.kind], text)
        expected = [
            match.span() for match in reference_matches if recogniser.confirms(match[0])
        ]
        assert [span[1:3] for span in recogniser.spans(text)] == expected


def test_masking_changes_only_pii(spark):
    long_texts = [
        generate_text(1, 100_000),
        "a" * 10**6 + " @",
        "1" * 10**6,
        "9" * 5000 + ".1.1.1",
    ]
    pii_row = {"doc_id": None, "text": f"é 1.2.3.4@b.example pays {CARD_NUMBER}!"}
    docs_df = with_conflicting_columns(
        create_documents_df(spark, [*EDGE_CASE_TEXTS, *long_texts, pii_row, pii_row])
    )
    expected = collect_rows(docs_df)
    for row in expected[-2:]:
        row["text"] = "é [EMAIL] pays [CARD]!"
    assert collect_rows(pii.mask_pii(docs_df)) == expected
    spans_df = pii.with_pii_spans(docs_df.withColumnRenamed("row", "spans"))
    assert [len(row["spans"]) for row in collect_rows(spans_df)] == [0] * 11 + [3, 3]


def test_empty_input_returns_no_rows(spark):
    assert pii.with_pii_spans(pii.mask_pii(create_documents_df(spark, []))).isEmpty()
