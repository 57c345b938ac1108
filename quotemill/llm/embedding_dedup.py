"""Exact near-duplicate detection for embeddings, with an int8 candidate filter.

Unit vectors are quantised to one byte per component and packed into tiles, and all tile pairs are
compared. If two vectors have quantisation errors ``e`` and ``f``, their cosine similarity differs
from the quantised dot product by at most ``e + f + e * f`` (Cauchy-Schwarz). Only pairs that this
bound cannot rule out are recomputed in double precision, so there are no false negatives or false
positives.

Compute cost is quadratic in the number of distinct vectors, as for any exact method in high
dimensions. Each tile pair, however, emits only one row per matched vector, regardless of the
number of edges.
"""

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemill.llm.links import find_local_roots
from quotemill.llm.tasks import flatten_lists, ship_package, materialise
from quotemill.operators.components import find_connected_components
from quotemill.operators.skew import salted_join
from quotemill.session import get_shuffle_partitions

MIN_COSINE = 0.95
# Large tiles reduce shuffle size; each task multiplies them in smaller blocks.
TILE_COMPONENTS = 1 << 21
BLOCK_VECTORS = 2048

_MAX_QUANTISED_VALUE = 127
# Added to every error bound; well above the float32 rounding error in the candidate filter.
_ROUNDING_TOLERANCE = 1e-5
_VERIFY_BATCH_COMPONENTS = 1 << 20
_PACKED_TILE_SCHEMA = (
    "width int, tile bigint, nodes binary, codes binary, scales binary, errors binary"
)

IndexPairs = tuple[np.ndarray, np.ndarray]


class Tile(NamedTuple):
    """Quantised unit vectors, approximated by ``scales`` times ``codes`` to within ``errors``."""

    codes: np.ndarray
    scales: np.ndarray
    errors: np.ndarray

    def block(self, start: int) -> "Tile":
        return Tile(*(values[start : start + BLOCK_VECTORS] for values in self))


def find_near_duplicate_vectors(
    embeddings_df: DataFrame,
    min_cosine: float = MIN_COSINE,
    tile_components: int = TILE_COMPONENTS,
) -> DataFrame:
    """Cluster rows (``vec_id``, ``embedding``) whose cosine similarity is at least ``min_cosine``.

    The result has one row per id: ``n_links`` is the number of direct neighbours, ``component_id``
    is the smallest id in the connected component, and ``kept`` is true for the row with that id.

    Vectors that are null, empty or zero, or have a null or non-finite component, never match.
    Neither do vectors of different dimensions. Rows with a null id are dropped, and duplicate ids
    are resolved by taking the maximum vector. Other columns are ignored.
    """
    ship_package(embeddings_df.sparkSession)
    vector = F.max("embedding").cast("array<double>")
    is_valid = F.forall(vector, lambda x: F.abs(x) < math.inf) & F.exists(
        vector, lambda x: x != 0
    )
    vectors_df = materialise(
        embeddings_df.filter(F.col("vec_id").isNotNull())
        .groupBy(F.col("vec_id").cast("bigint").alias("vec_id"))
        .agg(F.when(is_valid, vector).alias("vector"))
    )
    distinct_df = materialise(
        vectors_df.filter(F.col("vector").isNotNull())
        .groupBy("vector")
        .agg(F.min("vec_id").alias("node"), F.count("*").alias("copies"))
    )
    edges_df = materialise(
        _find_similarity_edges(distinct_df, min_cosine, tile_components)
    )
    degrees_df = edges_df.groupBy("node").agg(F.sum("partners").alias("partners"))
    clusters_df = materialise(
        distinct_df.join(degrees_df, "node", "left")
        .join(find_connected_components(edges_df, "node", "root"), "node", "left")
        .selectExpr(
            "vector",
            "copies - 1 + zeroifnull(partners) AS n_links",
            "nvl(root, node) AS root",
        )
    )
    return salted_join(vectors_df, clusters_df, ["vector"], "left").selectExpr(
        "vec_id",
        "zeroifnull(n_links) AS n_links",
        "nvl(root, vec_id) AS component_id",
        "nvl(root, vec_id) = vec_id AS kept",
    )


def quantise_vectors(vectors: np.ndarray) -> Tile:
    """Normalise each matrix row to unit length and quantise it to int8. Rows must be non-zero."""
    vectors = _rescale_vectors(vectors)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    scales = np.abs(unit_vectors).max(axis=1, keepdims=True) / _MAX_QUANTISED_VALUE
    codes = np.rint(unit_vectors / scales).astype(np.int8)
    return Tile(
        codes, scales.ravel(), np.linalg.norm(unit_vectors - scales * codes, axis=1)
    )


def iter_candidate_pairs(
    left: Tile, right: Tile, min_cosine: float
) -> Iterator[IndexPairs]:
    """Yield the indices of all pairs that may reach ``min_cosine``, in batches of bounded size."""
    batch_size = max(1, _VERIFY_BATCH_COMPONENTS // left.codes.shape[1])
    for row_offset in range(0, len(left.codes), BLOCK_VECTORS):
        for col_offset in range(
            row_offset if left is right else 0, len(right.codes), BLOCK_VECTORS
        ):
            rows, columns = _find_block_candidates(
                left.block(row_offset), right.block(col_offset), min_cosine
            )
            rows = rows + row_offset
            columns = columns + col_offset
            if left is right:
                rows, columns = rows[rows < columns], columns[rows < columns]
            for start in range(0, len(rows), batch_size):
                yield rows[start : start + batch_size], columns[
                    start : start + batch_size
                ]


def _find_block_candidates(left: Tile, right: Tile, min_cosine: float) -> IndexPairs:
    # Integer dot products are exact in floating point as long as the sums fit in the mantissa.
    dtype = (
        np.float32
        if left.codes.shape[1] * _MAX_QUANTISED_VALUE**2 < 2**24
        else np.float64
    )
    products = left.codes.astype(dtype) @ right.codes.astype(dtype).T
    products *= right.scales.astype(dtype)

    def compute_thresholds(
        rows: np.ndarray | slice, right_errors: np.ndarray
    ) -> np.ndarray:
        error_bound = (
            (1 + left.errors[rows]) * (1 + right_errors) - 1 + _ROUNDING_TOLERANCE
        )
        return (min_cosine - error_bound) / left.scales[rows]

    coarse_thresholds = compute_thresholds(slice(None), right.errors.max()).astype(
        dtype
    )
    rows, columns = np.divmod(
        np.flatnonzero(products >= coarse_thresholds[:, None]), products.shape[1]
    )
    is_candidate = products[rows, columns] >= compute_thresholds(
        rows, right.errors[columns]
    )
    return rows[is_candidate], columns[is_candidate]


def _find_similarity_edges(
    distinct_df: DataFrame, min_cosine: float, tile_components: int
) -> DataFrame:
    """Return each matched ``node``'s degree (``partners``) and local ``root``, per tile pair."""
    n_vectors, total_components = distinct_df.agg(
        F.count("*"), F.sum(F.size("vector"))
    ).first()
    # Even when the memory bound allows fewer, aim for enough tiles to give each task a few pairs.
    tiles_for_parallelism = math.isqrt(
        8 * get_shuffle_partitions(distinct_df.sparkSession)
    )
    n_tiles = max(
        math.ceil((total_components or 1) / tile_components),
        min(tiles_for_parallelism, n_vectors // BLOCK_VECTORS),
    )
    tiled_df = distinct_df.withColumns(
        {"width": F.size("vector"), "tile": F.pmod(F.xxhash64("node"), F.lit(n_tiles))}
    )
    candidates_df = (
        tiled_df.groupBy("width", "tile")
        .applyInArrow(_pack_tile, _PACKED_TILE_SCHEMA)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(n_tiles - 1))))
        .withColumn(
            "meeting", F.least("tile", "other") * n_tiles + F.greatest("tile", "other")
        )
        .groupBy("width", "meeting")
        .applyInArrow(
            lambda tiles: _screen_candidates(tiles, min_cosine),
            "meeting bigint, node bigint",
        )
    )
    return (
        candidates_df.join(tiled_df, "node")
        .groupBy("width", "meeting")
        .applyInArrow(
            lambda rows: _verify_candidates(rows, min_cosine),
            "node bigint, partners bigint, root bigint",
        )
    )


def _pack_tile(rows: pa.Table) -> pa.Table:
    arrays = {
        "nodes": rows["node"].to_numpy(),
        **quantise_vectors(_to_matrix(rows))._asdict(),
    }
    packed = {name: [array.tobytes()] for name, array in arrays.items()}
    return pa.table({"width": rows["width"][:1], "tile": rows["tile"][:1], **packed})


def _screen_candidates(packed_tiles: pa.Table, min_cosine: float) -> pa.Table:
    """Return the nodes that may have a match in a tile pair. A tile can be paired with itself."""
    rows = packed_tiles.to_pylist()
    nodes = [np.frombuffer(row["nodes"], np.int64) for row in rows]
    tiles = [
        Tile(
            np.frombuffer(row["codes"], np.int8).reshape(-1, row["width"]),
            np.frombuffer(row["scales"]),
            np.frombuffer(row["errors"]),
        )
        for row in rows
    ]
    masks = [np.zeros(len(tile_nodes), bool) for tile_nodes in nodes]
    for left_idx, right_idx in iter_candidate_pairs(tiles[0], tiles[-1], min_cosine):
        masks[0][left_idx] = masks[-1][right_idx] = True
    candidates = np.concatenate(nodes)[np.concatenate(masks)]
    return pa.table(
        {"meeting": np.full(len(candidates), rows[0]["meeting"]), "node": candidates}
    )


def _verify_candidates(candidates: pa.Table, min_cosine: float) -> pa.Table:
    """Regenerate the candidate pairs and verify their cosine similarity in double precision."""
    candidates = candidates.sort_by("node")
    vectors = _rescale_vectors(_to_matrix(candidates))
    nodes, copies, tile_ids = (
        candidates[name].to_numpy() for name in ("node", "copies", "tile")
    )
    indices_by_tile = [
        np.flatnonzero(tile_ids == tile_id) for tile_id in np.unique(tile_ids)
    ]
    tiles = [quantise_vectors(vectors[indices]) for indices in indices_by_tile]
    squared_norms = np.einsum("ij,ij->i", vectors, vectors)
    degrees = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left_idx, right_idx in iter_candidate_pairs(tiles[0], tiles[-1], min_cosine):
        left_idx = indices_by_tile[0][left_idx]
        right_idx = indices_by_tile[-1][right_idx]
        products = np.einsum("ij,ij->i", vectors[left_idx], vectors[right_idx])
        is_match = (
            products / np.sqrt(squared_norms[left_idx] * squared_norms[right_idx])
            >= min_cosine
        )
        left_idx = left_idx[is_match]
        right_idx = right_idx[is_match]
        np.add.at(degrees, left_idx, copies[right_idx])
        np.add.at(degrees, right_idx, copies[left_idx])
        roots = find_local_roots(len(nodes), roots[left_idx], roots[right_idx])[roots]
    edges = pa.table({"node": nodes, "partners": degrees, "root": nodes[roots]})
    return edges.filter(degrees > 0)


def _to_matrix(rows: pa.Table) -> np.ndarray:
    return flatten_lists(rows["vector"])[0].reshape(len(rows), -1)


def _rescale_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale each row exactly by a power of two so its squared norm cannot overflow or underflow."""
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
