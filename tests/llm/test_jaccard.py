"""Test the Jaccard similarity join against a brute-force comparison of all pairs."""

from collections import Counter
from fractions import Fraction
from itertools import chain, combinations

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.llm.jaccard import (
    drop_near_duplicates,
    choose_required_matches,
    cluster_similar_documents,
)
from quotemill.llm.shingles import compute_shingle_sets
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    find_connected_components,
    create_documents_df,
    replace_random_words,
    generate_text,
    with_conflicting_columns,
    words_of,
)


def shingles(text: str | None, width: int) -> set[tuple]:
    words = [word.encode().lower() for word in words_of(text)]
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_clusters(
    texts: list, width: int, threshold_percent: int
) -> list[tuple]:
    shingle_sets = [shingles(text, width) for text in texts]
    edges = [
        (left_id, right_id)
        for (left_id, left_set), (right_id, right_set) in combinations(
            enumerate(shingle_sets), 2
        )
        if left_set
        and 100 * len(left_set & right_set)
        >= threshold_percent * len(left_set | right_set)
    ]
    roots = find_connected_components(range(len(shingle_sets)), edges)
    degrees = Counter(chain.from_iterable(edges))
    return [(n, len(shingle_sets[n]), roots[n], degrees[n]) for n in roots]


def build_near_duplicate_corpus() -> list:
    """Build a large loose cluster, edit chains, small clusters, shared passages and edge cases."""
    base = generate_text(0, 150)
    passage = generate_text(1, 70)
    texts = [replace_random_words(base, seed, seed % 6) for seed in range(150)] + [
        base.upper()
    ] * 40
    for text in (base, generate_text(2, 90), texts[5]):
        for step in range(12):
            text = replace_random_words(text, len(texts) + step, 1)
            texts.append(text)
    texts += [
        replace_random_words(generate_text(10 + n // 3, 20 + n // 3 * 4), n, n % 3)
        for n in range(90)
    ]
    texts += [f"{passage} {generate_text(100 + n, n % 14)}" for n in range(50)]
    numbered_words = [f"w{n}" for n in range(25)]
    texts += [
        " ".join(numbered_words[:n]) for n in (1, 2, 2, 3, 8, 9, 11, 12, 20, 22, 24)
    ]
    long_text = generate_text(3, 60_000)
    return [
        *texts,
        long_text,
        replace_random_words(long_text, 1, 300),
        "a b " * 500,
        "a b " * 9,
        *EDGE_CASE_TEXTS * 2,
    ][::-1]


@pytest.mark.parametrize(
    ("width", "percent", "count_links"), [(3, 90, False), (5, 80, False), (3, 85, True)]
)
def test_clusters_match_brute_force(spark, monkeypatch, width, percent, count_links):
    monkeypatch.setattr("quotemill.llm.shingles.SHARD_BYTES", 200_000)
    texts = build_near_duplicate_corpus()
    df = with_conflicting_columns(create_documents_df(spark, texts))
    result_df = cluster_similar_documents(df, width, percent / 100, 8000, count_links)
    expected = [
        row[: 3 + count_links] for row in brute_force_clusters(texts, width, percent)
    ]
    assert sorted(result_df.collect()) == expected


@settings(deadline=None)
@given(st.lists(st.none() | st.text("aAbÉé \n\x0b\xa0"), min_size=1), st.integers(1, 4))
def test_hashing_preserves_shingle_set_sizes_and_overlap(texts, width):
    hashes, offsets = compute_shingle_sets(
        pa.chunked_array([texts], pa.string()), width
    )
    hashed_sets = [set(doc_hashes) for doc_hashes in np.split(hashes, offsets[1:-1])]
    reference_sets = [shingles(text, width) for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, reference_sets))
    assert [len(hashed_sets[0] & other) for other in hashed_sets] == [
        len(reference_sets[0] & other) for other in reference_sets
    ]


def test_prefix_is_extended_only_while_savings_exceed_cost():
    def get_required_matches(*frequencies: int) -> int:
        return choose_required_matches(np.array(frequencies), Fraction(9, 10))

    assert get_required_matches(*[5] * 100) == 8
    assert get_required_matches(*[5] * 13, *[10**6] * 87) == 3
    assert get_required_matches(*[5] * 11, *[10**6] * 89) == 1
    assert get_required_matches(9) == 1


def test_deduplication_keeps_one_row_per_cluster_and_preserves_columns(spark):
    text = generate_text(1, 200)
    rows = [
        (7, text),
        (3, replace_random_words(text, 1, 1)),
        (7, text),
        (None, text),
        (8, None),
        (9, None),
    ]
    df = with_conflicting_columns(
        create_documents_df(spark, [{"doc_id": n, "text": t} for n, t in rows])
    )
    deduplicated_df = drop_near_duplicates(df)
    assert deduplicated_df.columns == df.columns
    assert sorted((row.doc_id for row in deduplicated_df.collect()), key=str) == [
        3,
        8,
        9,
        None,
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_similar_documents(create_documents_df(spark, [])).isEmpty()
