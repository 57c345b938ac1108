"""Tests for substring deduplication, checked against brute-force sliding-window counts."""

import random
from collections import Counter, defaultdict
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from xxhash import xxh3_128_digest

from quotemill.llm.repeats import remove_repeated_substrings, find_repeat_groups
from quotemill.llm.suffix_array import Fragment, maximal_repeats
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def brute_force_repeats(texts: list, window: int) -> list[tuple]:
    encoded_texts = [(text or "").encode() for text in texts]
    window_hashes = [
        [xxh3_128_digest(text[n : n + window]) for n in range(len(text) - window + 1)]
        for text in encoded_texts
    ]
    counts = Counter(digest for doc_hashes in window_hashes for digest in doc_hashes)
    results = []
    for doc_id, (text, doc_hashes) in enumerate(zip(encoded_texts, window_hashes)):
        removal_mask = bytearray(len(text))
        for start in (
            start for start, digest in enumerate(doc_hashes) if counts[digest] > 1
        ):
            removal_mask[start : start + window] = b"\1" * window
        runs = [
            list(run)
            for is_removed, run in groupby(range(len(text)), removal_mask.__getitem__)
            if is_removed
        ]
        retained_bytes = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (doc_id, len(text), [(run[0], run[-1] + 1) for run in runs], retained_bytes)
        )
    return results


def brute_force_passages(texts: list, window: int) -> list[list[tuple]]:
    ngrams = [
        [tuple(words[n : n + window]) for n in range(len(words) - window + 1)]
        for words in map(words_of, texts)
    ]
    counts = Counter(ngram for doc_ngrams in ngrams for ngram in doc_ngrams)
    results = []
    for doc_ngrams in ngrams:
        spans = []
        for start in (
            start for start, ngram in enumerate(doc_ngrams) if counts[ngram] > 1
        ):
            span_start = spans.pop()[0] if spans and start <= spans[-1][1] else start
            spans.append((span_start, start + window))
        results.append(spans)
    return results


def quoting_corpus() -> list:
    passage = generate_text(0, 90, "de")
    base_text = generate_text(1, 300)
    long_text = generate_text(2, 30_000)
    texts = [
        f"{generate_text(10 + n, n)} {passage} {generate_text(100 + n, 60 - n)}"
        for n in range(60)
    ]
    texts += [replace_random_words(base_text, seed, seed % 4) for seed in range(30)]
    at_threshold = generate_text(3, 200)[:400]
    below_threshold = generate_text(4, 200)[:399]
    texts += [
        at_threshold,
        f"<{at_threshold}>",
        f"({below_threshold})",
        f"[{below_threshold}]",
        below_threshold[:200],
        below_threshold[200:] + "!",
    ]
    return [
        *texts,
        "z" * 400,
        "y" * 401,
        "é😀" * 300,
        long_text,
        long_text[70_000:71_000],
        *EDGE_CASE_TEXTS,
    ]


def binary_corpus() -> list:
    rng = random.Random(1)
    return ["".join(rng.choices("ab", k=rng.randrange(90))) for _ in range(150)]


def two_word_corpus() -> list:
    return [" ".join(text) for text in binary_corpus()]


@pytest.mark.parametrize(
    ("corpus", "window", "bucket_fragments"),
    [(quoting_corpus, 400, 40), (binary_corpus, 15, 3)],
)
def test_removal_matches_brute_force_when_buckets_are_split(
    spark, corpus, window, bucket_fragments
):
    docs_df = with_conflicting_columns(create_documents_df(spark, corpus()))
    result_df = remove_repeated_substrings(docs_df, window, bucket_fragments)
    assert sorted(result_df.collect()) == brute_force_repeats(corpus(), window)


@pytest.mark.parametrize(
    ("corpus", "window", "bucket_fragments"),
    [(quoting_corpus, 51, 40), (two_word_corpus, 15, 3)],
)
def test_passages_match_brute_force_and_do_not_affect_removal(
    spark, corpus, window, bucket_fragments
):
    docs_df = with_conflicting_columns(create_documents_df(spark, corpus()))
    actual = sorted(
        remove_repeated_substrings(
            docs_df, 400, bucket_fragments, passage_words=window
        ).collect()
    )
    assert [row.passages for row in actual] == brute_force_passages(corpus(), window)
    assert [row[:-1] for row in actual] == brute_force_repeats(corpus(), 400)


@settings(deadline=None)
@given(
    st.lists(
        st.tuples(st.text("ab", max_size=5), st.text("ab", max_size=5)), unique=True
    )
)
def test_interval_tree_returns_exactly_the_maximal_repeats(context_pairs):
    fragments = [
        Fragment(f"{left}|{right}".encode(), len(left), 1)
        for left, right in context_pairs
    ]
    occurrences_by_substring = defaultdict(list)
    for index, (text, anchor, _) in enumerate(fragments):
        for start in range(anchor + 1):
            for end in range(start + 6, len(text) + 1):
                adjacent_bytes = (
                    text[start - 1 : start] or index,
                    text[end : end + 1] or index,
                )
                occurrences_by_substring[anchor - start, text[start:end]].append(
                    (index, *adjacent_bytes)
                )
    expected = [
        (anchor_offset, len(text), [index for index, *_ in occurrences])
        for (anchor_offset, text), occurrences in occurrences_by_substring.items()
        if all(len(set(column)) > 1 for column in zip(*occurrences))
    ]
    actual = [
        (anchor_offset, size, sorted(members))
        for anchor_offset, size, members in maximal_repeats(fragments, 6)
    ]
    assert sorted(actual) == sorted(expected)


def test_repeat_group_lists_every_occurrence_of_long_repeat(spark):
    long_passage = generate_text(1, 500)
    short_passage = generate_text(2, 90)
    texts = [
        f"a{long_passage}b",
        f"cc{long_passage}d{long_passage}",
        long_passage,
        f"e{short_passage}",
        f"{short_passage}f",
    ]
    groups = defaultdict(set)
    for repeat_id, length, doc_id, start in find_repeat_groups(
        create_documents_df(spark, texts)
    ).collect():
        groups[repeat_id, length].add((doc_id, start))
    assert len(groups) == 2
    assert {length: occurrences for (_, length), occurrences in groups.items()} == {
        len(long_passage): {(0, 1), (1, 2), (1, 3 + len(long_passage)), (2, 0)},
        len(short_passage): {(3, 1), (4, 0)},
    }


def test_removal_treats_rows_with_duplicate_or_null_ids_as_separate_documents(spark):
    duplicate_text, unique_text, shared_text = (
        generate_text(seed, 100) for seed in range(3)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, shared_text),
        (2, f"{shared_text}!"),
    ]
    result_df = remove_repeated_substrings(
        create_documents_df(
            spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
        )
    )
    expected = [(1, b""), (1, b""), (1, unique_text.encode()), (None, b""), (2, b"!")]
    assert Counter(
        (row.doc_id, bytes(row.kept)) for row in result_df.collect()
    ) == Counter(expected)


def test_passages_are_reported_per_row_with_duplicate_or_null_ids(spark):
    duplicate_text, unique_text, shared_text = (
        generate_text(seed, 51) for seed in range(3)
    )
    rows = [
        (1, duplicate_text),
        (1, duplicate_text),
        (1, unique_text),
        (None, shared_text),
        (2, f"! {shared_text}"),
    ]
    docs_df = create_documents_df(
        spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows]
    )
    actual = remove_repeated_substrings(docs_df, passage_words=51).collect()
    expected = [(1, (0, 51)), (1, (0, 51)), (1,), (None, (0, 51)), (2, (1, 52))]
    assert Counter((row.doc_id, *row.passages) for row in actual) == Counter(expected)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_substrings(create_documents_df(spark, [])).isEmpty()
