"""Test license detection on verbatim and deliberately edited license texts."""

import random
import re

import pytest

from quotemill.llm.license_templates import (
    BASE_TEMPLATES,
    NOTICE_TEMPLATES,
    LicenseTemplate,
)
from quotemill.llm.licenses import find_license_matches
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)

NOTICE_TEXT_BY_LABEL = {template.label: template.text for template in NOTICE_TEMPLATES}


def words(text: str | None) -> list[str]:
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def test_finds_every_occurrence_of_exact_phrases(spark):
    rng = random.Random(3)
    fragments = [
        "under the",
        "MIT",
        "license",
        "Apache",
        "version 2",
        "CC_BY",
        "nc",
        "ſ",
        "cc by-nc",
    ]
    fragments += ["under the MIT", "apache\nLICENSE,"]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(150)]
    texts += [
        *EDGE_CASE_TEXTS,
        "cc by nc " * 3000,
        f"{generate_text(1, 100_000)} under the mit license",
    ]
    phrases = [(template.label, words(template.text)) for template in BASE_TEMPLATES]

    df = with_conflicting_columns(create_documents_df(spark, texts))
    actual = sorted(find_license_matches(df, BASE_TEMPLATES).collect())
    for row, doc_words in zip(actual, map(words, texts), strict=True):
        assert row.n_words == len(doc_words)
        assert [(m.first_word, m.end_word, m.label, m.score) for m in row.matches] == [
            (start, start + len(phrase), label, 1.0)
            for start in range(len(doc_words))
            for label, phrase in phrases
            if doc_words[start : start + len(phrase)] == phrase
        ]


def test_edited_notices_are_aligned_across_diagonals_and_verified(spark):
    mit_words = words(NOTICE_TEXT_BY_LABEL["mit"])
    swapped_words = [
        word
        for n in range(0, len(mit_words), 6)
        for word in mit_words[n + 3 : n + 6] + mit_words[n : n + 3]
    ]
    texts = [
        " ".join(
            ["preface"] * 5
            + mit_words[:12]
            + ["two", "more"]
            + mit_words[12:30]
            + mit_words[33:]
        ),
        NOTICE_TEXT_BY_LABEL["gpl-2"].replace("program", "library"),
        f"{NOTICE_TEXT_BY_LABEL['isc']} {NOTICE_TEXT_BY_LABEL['isc']}",
        " ".join(mit_words[:20]),
        " ".join(mit_words[:9] + swapped_words[12:]),
        generate_text(1, 300),
    ]
    actual = sorted(
        find_license_matches(
            create_documents_df(spark, texts), NOTICE_TEMPLATES
        ).collect()
    )
    labels = [[m.label for m in row.matches] for row in actual]
    assert labels == [["mit"], ["gpl-2"], ["isc", "isc"], [], [], []]
    (match,) = actual[0].matches
    assert (match.first_word, match.end_word) == (5, 5 + len(mit_words) - 1)
    assert match.score == pytest.approx(1 - 3 / len(mit_words))


def test_rows_with_duplicate_or_null_ids_are_matched_independently(spark):
    rows = [
        (1, "cc by nc"),
        (1, "cc by nc"),
        (1, "cc by"),
        (None, "All rights reserved."),
    ]
    df = create_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    actual = [
        (row.doc_id, len(row.matches)) for row in find_license_matches(df).collect()
    ]
    assert sorted(actual, key=str) == [(1, 0), (1, 1), (1, 1), (None, 1)]


def test_empty_input_returns_no_rows_and_short_template_is_rejected(spark):
    assert find_license_matches(create_documents_df(spark, [])).isEmpty()
    with pytest.raises(ValueError, match="3 words"):
        find_license_matches(
            create_documents_df(spark, []), [LicenseTemplate("mit", "MIT License")]
        )
