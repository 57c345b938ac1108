"""Test cross-parsing against naive substring search, and its accuracy on unseen texts."""

import random
import re
import string

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.language import (
    LanguageModel,
    drop_unidentified,
    fit_language_model,
    with_language,
)
from tests.llm.corpus import (
    SYLLABLES,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)


def count_phrases(text: bytes, sample: bytes) -> int:
    count = start = 0
    while start < len(text):
        end = start + 1
        while end < len(text) and text[start : end + 1] in sample:
            end += 1
        count, start = count + 1, end
    return count


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        {"text": generate_text(n, 200, lang), "lang": lang}
        for n in range(30)
        for lang in SYLLABLES
    ]
    rows += [
        {"text": None, "lang": "xx"},
        {"text": "123", "lang": "yy"},
        {"text": "no label"},
    ]
    df = with_conflicting_columns(create_documents_df(spark, rows))
    return fit_language_model(df, sample_documents=20, sample_chars=10_000)


@settings(deadline=None)
@given(
    st.text("ab ", min_size=1),
    st.lists(st.text("abAé ,"), min_size=1),
    st.integers(1, 90),
)
def test_phrase_counts_match_greedy_parse_of_full_text(sample, texts, repeats):
    texts = [text * repeats for text in texts]
    counts, sizes = LanguageModel({"xx": sample.encode() * 9}).phrase_counts(
        pa.array(texts)
    )
    normalized_texts = [
        re.sub("[ ,]+", " ", f" {text.lower()} ").encode() for text in texts
    ]
    assert sizes.tolist() == list(map(len, normalized_texts))
    assert counts[:, 0].tolist() == [
        count_phrases(text, sample.encode() * 9) for text in normalized_texts
    ]


def test_fit_enforces_size_limits_and_ignores_invalid_rows(spark, model):
    assert list(model.samples) == sorted(SYLLABLES)
    assert all(
        9000 < len(sample.decode()) < 10_050 for sample in model.samples.values()
    )
    three_languages_df = create_documents_df(
        spark, [{"text": "a", "lang": lang} for lang in "xyz"]
    )
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(three_languages_df, max_languages=2)


def test_identifies_language_of_unseen_texts(spark, model):
    rows = [
        {"text": generate_text(-n, n, lang), "lang": lang}
        for n in range(31, 60)
        for lang in SYLLABLES
    ]
    rows += [
        {"text": generate_text(99, 3, lang).upper(), "lang": lang} for lang in SYLLABLES
    ]
    rows.append(
        {
            "text": f"{generate_text(1, 20_000, 'en')} {generate_text(1, 80_000, 'de')}",
            "lang": "de",
        }
    )
    for row in with_language(create_documents_df(spark, rows), model).collect():
        assert row.language.lang_pred == row.lang and 0.9 < row.language.score <= 1


def test_texts_without_letters_are_undetermined_and_ties_break_alphabetically(spark):
    tied_model = LanguageModel({"aa": b" same ", "bb": b" same "})
    result_df = with_language(
        create_documents_df(spark, [None, "", "12 ²!", "same"]), tied_model
    ).orderBy("doc_id")
    assert [row.language[:2] for row in result_df.collect()] == [("und", 0.0)] * 3 + [
        ("aa", 0.5)
    ]


def test_keeps_only_texts_in_known_languages(spark, model):
    noise = "".join(random.Random(1).choices(string.ascii_lowercase + " ", k=500))
    valid_row = {"doc_id": None, "text": generate_text(77, 30, "es")}
    df = with_conflicting_columns(
        create_documents_df(
            spark, [valid_row, valid_row, noise, "中文 文本", "1", None]
        )
    )
    assert drop_unidentified(df, model).collect() == df.take(2)

    empty_model = fit_language_model(create_documents_df(spark, []))
    assert drop_unidentified(df, empty_model).count() == 4
    assert {
        row.language.lang_pred for row in with_language(df, empty_model).collect()
    } == {"und"}
    assert with_language(create_documents_df(spark, []), model).isEmpty()
