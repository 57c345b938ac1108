"""Tests for the five pipeline stages on a synthetic corpus with injected cases and a fake email address."""

from collections import Counter

import pytest

import corpus_pipeline
from quotemill.llm.tasks import materialise
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)
from tests.support import collect_rows

DUPLICATE_ROW = {"doc_id": 1, "text": generate_text(1, 50), "lang": "en"}
EDGE_CASE_ROWS = [
    DUPLICATE_ROW,
    DUPLICATE_ROW,
    {"doc_id": 1, "text": generate_text(2, 50)},
    {"doc_id": 2, "text": generate_text(3, 60_000), "lang": "en"},
    {"doc_id": 3, "text": ""},
    {"doc_id": 4},
    {"doc_id": None, "text": generate_text(4, 50)},
    DUPLICATE_ROW | {"doc_id": 5},
    DUPLICATE_ROW | {"doc_id": 5},
]


def test_each_stage_processes_previous_stage_output(spark, encode):
    clean_rows = [
        {"text": generate_text(n, 150, lang), "lang": lang, "source": "abc"[n % 3]}
        for n, lang in enumerate(["en", "de"] * 30)
    ]
    injected_rows = [
        clean_rows[2] | {"text": f"{generate_text(99, 150)} jo@mail.example.org"},
        clean_rows[0],
        clean_rows[1] | {"text": replace_random_words(clean_rows[1]["text"], 1, 2)},
        *({"text": text} for text in (None, "", "12 34", "未知的语言")),
    ]
    docs_df = create_documents_df(spark, clean_rows + injected_rows)
    results = {}
    input_dtypes = docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        docs_df = materialise(stage(spark, docs_df, "unused"))
        results[name] = collect_rows(docs_df)
        assert name == "packing" or docs_df.dtypes == input_dtypes

    assert sorted(row["doc_id"] for row in results["language_id"]) == list(range(63))
    assert sorted(row["doc_id"] for row in results["near_duplicates"]) == list(
        range(61)
    )
    masked_texts = {row["doc_id"]: row["text"] for row in results["personal_data"]}
    assert masked_texts == dict(
        enumerate(
            [*(row["text"] for row in clean_rows), f"{generate_text(99, 150)} [EMAIL]"]
        )
    )
    word_counts = Counter()
    token_counts = Counter()
    packed_counts = Counter()
    for row in results["source_mix"]:
        word_counts[row["source"]] += len(words_of(row["text"]))
        token_counts[row["doc_id"]] += len(encode(row["text"])) + 1
    assert word_counts == pytest.approx(
        {"a": 9151 / 6, "b": 9151 / 3, "c": 9151 / 2}, abs=76
    )
    for chunk in results["packing"]:
        packed_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_counts == token_counts


@pytest.mark.parametrize(
    ("stage", "dropped"),
    [
        (corpus_pipeline.keep_known_languages, {4, 5}),
        (corpus_pipeline.drop_near_duplicates, {1, 7, 8}),
        (corpus_pipeline.mask_personal_data, set()),
        (corpus_pipeline.mix_sources, set()),
    ],
)
def test_stage_drops_only_expected_rows_and_preserves_extra_columns(
    spark, stage, dropped
):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    result_df = stage(spark, docs_df, "unused")
    actual = collect_rows(result_df)
    expected = [row for index, row in enumerate(EDGE_CASE_ROWS) if index not in dropped]
    assert result_df.dtypes == docs_df.dtypes
    assert {row[name] for row in actual for name in CONFLICTING_COLUMN_NAMES} == {
        "extra"
    }
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(
        (row["doc_id"], row.get("text")) for row in expected
    )


def test_packing_includes_all_edge_case_rows(spark, encode):
    docs_df = with_conflicting_columns(create_documents_df(spark, EDGE_CASE_ROWS))
    token_counts, packed_counts = Counter(), Counter()
    for row in EDGE_CASE_ROWS:
        token_counts[row["doc_id"]] += len(encode(row.get("text"))) + 1
    for chunk in collect_rows(corpus_pipeline.pack_sequences(spark, docs_df, "unused")):
        packed_counts[chunk["doc_id"]] += chunk["length"]
    assert packed_counts == token_counts


def test_empty_input_returns_no_sequences(spark, tmp_path):
    create_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
