"""Test embedding deduplication against brute-force cosine similarity in double precision."""

import math

import numpy as np
import pyarrow as pa
import pytest

from quotemill.llm.embedding_dedup import (
    find_near_duplicate_vectors,
    iter_candidate_pairs,
    quantise_vectors,
)
from tests.llm.corpus import find_connected_components, with_conflicting_columns
from tests.support import collect_rows


def create_embeddings_df(spark, rows):
    ids, vectors = zip(*rows) if rows else ((), ())
    columns = [pa.array(ids, pa.int64()), pa.array(vectors, pa.list_(pa.float64()))]
    return spark.createDataFrame(pa.table(columns, ["vec_id", "embedding"]))


def compute_cosine_similarities(vectors: np.ndarray) -> np.ndarray:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    return unit_vectors @ unit_vectors.T


@pytest.mark.parametrize("width", [2, 64, 1500])
def test_candidate_filter_keeps_all_matches_and_prunes_distant_pairs(
    width, monkeypatch
):
    monkeypatch.setattr("quotemill.llm.embedding_dedup.BLOCK_VECTORS", 70)
    rng = np.random.default_rng(width)
    vectors = rng.normal(size=(5, width)).repeat(60, axis=0) + rng.normal(
        0, 0.23, (300, width)
    )
    tile = quantise_vectors(vectors)
    similarities = compute_cosine_similarities(vectors)
    candidates = [
        pair for block in iter_candidate_pairs(tile, tile, 0.95) for pair in zip(*block)
    ]
    assert len(candidates) == len(set(candidates))
    assert set(zip(*np.nonzero(np.triu(similarities >= 0.95, 1)))) <= set(candidates)
    assert min(similarities[pair] for pair in candidates) > 0.9


def test_links_and_components_across_tiles_match_brute_force(spark):
    rng = np.random.default_rng(1)
    borderline = rng.normal(size=16) + rng.normal(0, 0.25, (120, 16))
    angles = 0.25 * rng.permutation(12)
    chain = np.pad(np.column_stack([np.cos(angles), np.sin(angles)]), ((0, 0), (0, 14)))
    vectors = np.vstack(
        [borderline, chain, rng.normal(size=(80, 16)), *[borderline[:1]] * 90]
    )
    rng.shuffle(vectors)
    adjacency = (compute_cosine_similarities(vectors) >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    roots = find_connected_components(range(len(vectors)), zip(*np.nonzero(adjacency)))

    df = create_embeddings_df(spark, list(enumerate(vectors.tolist())))
    result_df = find_near_duplicate_vectors(df, tile_components=40 * 16)
    assert sorted(result_df.collect()) == [
        (n, adjacency[n].sum(), roots[n], roots[n] == n) for n in roots
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ]
    rows = [
        *enumerate(invalid_vectors * 2),
        (20, [1e300, 1e300]),
        (21, [1e-320, 1e-320]),
        (22, [1.0] * 3),
    ]
    rows += [(None, [1.0, 1.0]), (23, [2.0, 2.0]), (23, [2.0, 2.0]), (23, [-1.0, 5.0])]
    actual = collect_rows(
        find_near_duplicate_vectors(
            with_conflicting_columns(create_embeddings_df(spark, rows))
        )
    )
    singletons = {vec_id: (0, vec_id) for vec_id in (*range(12), 22)}
    assert len(actual) == 16
    assert {
        row["vec_id"]: (row["n_links"], row["component_id"]) for row in actual
    } == singletons | {vec_id: (2, 20) for vec_id in (20, 21, 23)}


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicate_vectors(create_embeddings_df(spark, [])).isEmpty()
