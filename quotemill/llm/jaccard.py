"""Exact Jaccard similarity self-join on word shingles, using adaptive prefix filtering.

See Wang, Li and Feng, "Can We Beat the Prefix Filtering?" (2012). Shingles are sorted by ascending
document frequency. Two similar sets must share a shingle in their prefixes; if each prefix is
extended by ``k - 1`` shingles, they must share ``k``. Each document chooses its own ``k`` from the
estimated filtering and verification cost, and a pair is verified only if its prefix overlap reaches
the smaller ``k`` of the two.

Candidate pairs are enumerated only for rare shingles. Documents that share a frequent prefix
shingle form a *candidate group*, whose *leader* is its most representative member. Each member is
compared with the leader, which resolves a group of near-duplicates in linear time. Members that do
not match the leader are compared with the rest of the group block by block, using the same prefix
filter, and each block pair emits only a spanning forest of its edges.
"""

import math
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from quotemill.functions.columns import union_by_name
from quotemill.llm.links import find_local_roots
from quotemill.llm.shingles import CountedShingleSets, map_shingle_sets
from quotemill.llm.tasks import (
    lengths_to_offsets,
    group_round_robin,
    flatten_lists,
    get_segment_indices,
    materialise,
)
from quotemill.operators.components import find_connected_components
from quotemill.operators.skew import salted_join
from quotemill.session import get_shuffle_partitions

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_PREFIX_MATCHES = 8
# Maximum document frequency of a rare shingle. Must not exceed 126.
MAX_RARE_FREQUENCY = 16
BLOCK_SHINGLES = 400_000

# Each set counts at least this much towards a block's weight, which bounds the block's matrix sizes.
_MIN_SET_WEIGHT = 256
_MIN_BLOCK_WEIGHT = 64 * _MIN_SET_WEIGHT
_MATRIX_COLUMNS = 2048
_SET_METADATA_TYPE = pa.struct(
    {
        "digest": pa.binary(),
        "matches": pa.int32(),
        "shingles": pa.list_(pa.int64()),
        "frequencies": pa.list_(pa.int32()),
    }
)


def cluster_similar_documents(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
    block_shingles: int = BLOCK_SHINGLES,
    count_links: bool = False,
) -> DataFrame:
    """Cluster similar documents, returning ``doc_id``, ``n_shingles`` and ``component_id`` per row.

    Two documents are linked if the Jaccard similarity of their shingle sets is at least
    ``min_similarity``. ``component_id`` is the smallest id in the connected component. A text with
    too few words is a single shingle; a null text or one without words has no shingles or links.
    Rows with a null id are dropped, rows with the same id share their links, and other columns are
    ignored.

    ``count_links`` adds ``n_links``, the number of other rows linked directly. This disables the
    leader shortcut, so the cost of a candidate group is quadratic in its number of distinct texts.
    """
    if not 0 < min_similarity <= 1:
        raise ValueError("min_similarity must be above 0 and at most 1")
    threshold = Fraction(min_similarity).limit_denominator(1_000_000)
    set_metadata = materialise(
        map_shingle_sets(
            documents.filter(F.col("doc_id").isNotNull()),
            shingle_words,
            lambda counted_sets: _build_set_metadata(counted_sets, threshold),
            "doc_id bigint, n_shingles bigint, digest binary, matches int, "
            "shingles array<bigint>, frequencies array<int>",
        )
    )
    candidates = set_metadata.filter(F.col("digest").isNotNull())
    set_columns = ("n_shingles", "matches", "shingles", "frequencies")
    sets = materialise(
        candidates.groupBy("digest").agg(
            F.min("doc_id").alias("node"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in set_columns),
        )
    )
    edges = materialise(
        (_find_all_edges if count_links else _find_spanning_edges)(
            sets, threshold, block_shingles
        )
    )
    components = sets.join(
        find_connected_components(edges, "node", "root"), "node", "left"
    )
    count_columns = ["n_links"] if count_links else []
    if count_links:
        degrees = edges.groupBy("node").agg(F.sum("partners").alias("partners"))
        components = components.join(degrees, "node", "left")
        components = components.withColumn(
            "n_links", F.expr("copies - 1 + zeroifnull(partners)")
        )
    components = materialise(
        components.selectExpr(
            "digest", "nvl(root, node) AS component_id", *count_columns
        )
    )
    rows = set_metadata.select("doc_id", "n_shingles", "digest")
    clustered = salted_join(
        rows.filter(F.col("digest").isNotNull()), components, ["digest"]
    )
    singletons = rows.filter(F.col("digest").isNull()).withColumn(
        "component_id", F.col("doc_id")
    )
    return union_by_name([singletons, clustered]).drop("digest").fillna(0)


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Keep the document with the smallest id in each :func:`cluster_similar_documents` cluster.

    Rows with the same id are kept or dropped together. If they also have the same text, only the
    row whose JSON representation sorts first is kept. Rows with a null id and documents without
    words are kept. Retained rows are unchanged.
    """
    clusters = cluster_similar_documents(documents, shingle_words, min_similarity)
    duplicate_ids = materialise(
        clusters.groupBy("doc_id")
        .agg(
            F.bool_and(F.expr("doc_id = component_id")).alias("stays"),
            F.count("*").alias("rows"),
        )
        .filter("NOT stays OR rows > 1")
    )
    rows = documents.select("doc_id", F.struct("*").alias("row"))
    result = rows.join(duplicate_ids, "doc_id", "left_anti").select("row")
    if not (retained_duplicate_ids := duplicate_ids.filter("stays")).isEmpty():
        deduplicated = (
            rows.join(retained_duplicate_ids, "doc_id", "left_semi")
            .groupBy("doc_id", "row.text")
            .agg(F.min_by("row", F.to_json("row")).alias("row"))
        )
        result = result.union(deduplicated.select("row"))
    return result.select("row.*")


def choose_required_matches(frequencies: np.ndarray, threshold: Fraction) -> int:
    """Return the lowest-cost ``k`` for a set, given its shingle frequencies in ascending order.

    Filtering scans the other documents in each prefix shingle's posting list. A candidate must
    appear ``k`` times, at least once within the shortest prefix, which bounds the candidate count.
    Verifying a candidate costs one scan of a set.
    """
    size = len(frequencies)
    min_prefix_length = size - math.ceil(threshold * size) + 1
    filter_costs = np.cumsum(
        frequencies[: min_prefix_length + MAX_PREFIX_MATCHES - 1] - 1.0
    )[min_prefix_length - 1 :]
    candidate_counts = np.minimum(
        filter_costs[0], filter_costs / np.arange(1, len(filter_costs) + 1)
    )
    return int(np.argmin(filter_costs + size * candidate_counts)) + 1


def _build_set_metadata(
    counted_sets: CountedShingleSets, threshold: Fraction
) -> pa.Table:
    """Return each set's size, plus its join metadata unless all its prefix shingles are unique.

    ``shingles`` holds the shingles that may also occur in other documents, rarest first, and
    ``frequencies`` holds the document frequencies of those that are in the prefix.
    """
    sizes = np.diff(counted_sets.bounds)
    unique_counts = np.diff(
        lengths_to_offsets(counted_sets.frequencies == 1)[counted_sets.bounds]
    )
    min_overlaps = -(-sizes * threshold.numerator // threshold.denominator)
    metadata = [None] * len(sizes)
    for row in np.flatnonzero((sizes > 0) & (sizes - unique_counts >= min_overlaps)):
        row_slice = slice(*counted_sets.bounds[row : row + 2])
        order = np.argsort(counted_sets.frequencies[row_slice], kind="stable")
        shingles = counted_sets.shingles[row_slice][order]
        frequencies = counted_sets.frequencies[row_slice][order]
        required_matches = choose_required_matches(frequencies, threshold)
        prefix = slice(
            unique_counts[row], sizes[row] - min_overlaps[row] + required_matches
        )
        digest = xxh3_128_digest(shingles)
        metadata[row] = (
            digest,
            required_matches,
            shingles[unique_counts[row] :],
            frequencies[prefix],
        )
    metadata = dict(
        zip(_SET_METADATA_TYPE.names, pa.array(metadata, _SET_METADATA_TYPE).flatten())
    )
    return pa.table({"doc_id": counted_sets.doc_ids, "n_shingles": sizes, **metadata})


def _find_spanning_edges(
    sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Return ``(node, root)`` edges that preserve the similarity graph's connected components."""
    pairs, members = _generate_candidates(sets, threshold)
    pairs = pairs.union(members.filter("leader != node").select("leader", "node"))
    verified_pairs = materialise(
        _verify_pairs(materialise(pairs.distinct()), sets, threshold)
    )
    leader_matches = verified_pairs.selectExpr(
        "first AS leader", "second AS node", "true AS settled"
    )
    members = members.join(leader_matches, ["leader", "node"], "left").withColumn(
        "settled", F.coalesce("settled", F.col("leader") == F.col("node"))
    )
    group_edges = _find_group_edges(
        materialise(members), sets, threshold, block_shingles
    )
    return group_edges.select("node", "root").union(
        verified_pairs.select("first", "second")
    )


def _find_all_edges(
    sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Like :func:`_find_spanning_edges`, with ``partners`` summing to each node's linked row count.

    Two sets may be candidates more than once. They are counted only in their first shared group, or
    as a rare-shingle pair if they share no group.
    """
    pairs, members = _generate_candidates(sets, threshold)
    leaders_by_node = members.groupBy("node").agg(
        F.collect_list("leader").alias("leaders")
    )
    sets = sets.join(leaders_by_node, "node", "left")
    sets = materialise(sets.withColumn("leaders", F.coalesce("leaders", F.array())))
    pair_edges = (
        _verify_pairs(materialise(pairs), sets, threshold, "copies", "leaders")
        .filter(~F.arrays_overlap("first_leaders", "second_leaders"))
        .selectExpr(
            "stack(2, first, second, second_copies, second, first, first_copies)"
        )
    )
    members = members.withColumn("settled", F.lit(False))
    return _find_group_edges(members, sets, threshold, block_shingles).union(pair_edges)


def _generate_candidates(
    sets: DataFrame, threshold: Fraction
) -> tuple[DataFrame, DataFrame]:
    """Return candidate pairs and group members. Any two similar sets are paired or share a group."""
    prefix = F.slice("shingles", 1, F.size("frequencies")).alias("shingle")
    postings = sets.select(
        "node",
        "n_shingles",
        "matches",
        F.greatest(F.size("shingles"), F.lit(_MIN_SET_WEIGHT)).alias("weight"),
        # The more frequent a set's rarest shingle, the more representative the set is of its group.
        F.when(
            F.size("shingles") == F.col("n_shingles"), F.get("frequencies", 0)
        ).alias("rarest"),
        F.inline(F.arrays_zip(prefix, F.col("frequencies").alias("frequency"))),
    )
    is_rare = F.col("frequency") <= MAX_RARE_FREQUENCY
    members = materialise(_assign_candidate_groups(postings.filter(~is_rare)))
    return _find_rare_shingle_pairs(postings.filter(is_rare), threshold), members


def _find_rare_shingle_pairs(postings: DataFrame, threshold: Fraction) -> DataFrame:
    """Return pairs that pass the size filter and share enough rare prefix shingles."""
    left = postings.alias("one")
    right = postings.alias("other")
    size_columns = ("one.n_shingles", "other.n_shingles")
    return (
        left.join(right, "shingle")
        .filter("one.node < other.node")
        .filter(
            _meets_threshold(
                F.least(*size_columns), F.greatest(*size_columns), threshold
            )
        )
        .groupBy(F.col("one.node").alias("first"), F.col("other.node").alias("second"))
        .agg(
            (F.count("*") >= F.min(F.least("one.matches", "other.matches"))).alias(
                "enough"
            )
        )
        .filter("enough")
        .drop("enough")
    )


def _assign_candidate_groups(postings: DataFrame) -> DataFrame:
    """Assign each set to the ``leader`` of each of its frequent prefix shingles.

    Near-duplicates share most of these shingles, so they map to the same few leaders.
    """
    leaders = materialise(
        postings.groupBy("shingle")
        .agg(
            F.max(F.struct("rarest", "node"))["node"].alias("leader"),
            F.count("*").alias("sets"),
        )
        .filter("sets > 1")
    )
    members = salted_join(
        postings.select("shingle", "node", "weight"), leaders, ["shingle"]
    )
    return members.groupBy("leader", "node").agg(F.max("weight").alias("weight"))


def _verify_pairs(
    pairs: DataFrame, sets: DataFrame, threshold: Fraction, *extra_columns: str
) -> DataFrame:
    """Return the pairs that meet the similarity threshold, with ``extra_columns`` from both sets."""
    sides = ("first", "second")
    set_columns = ("n_shingles", "shingles", *extra_columns)
    first_sets, second_sets = (
        sets.selectExpr(
            f"node AS {side}", *(f"{name} AS {side}_{name}" for name in set_columns)
        )
        for side in sides
    )
    overlap = F.size(F.array_intersect("first_shingles", "second_shingles")).cast(
        "bigint"
    )
    total_size = F.col("first_n_shingles") + F.col("second_n_shingles")
    return (
        salted_join(pairs, first_sets, ["first"])
        .join(second_sets, "second")
        .filter(_meets_threshold(overlap, total_size, threshold / (1 + threshold)))
        .select(*sides, *(f"{side}_{name}" for side in sides for name in extra_columns))
    )


def _find_group_edges(
    members: DataFrame, sets: DataFrame, threshold: Fraction, block_shingles: int
) -> DataFrame:
    """Compare each block of unresolved (not ``settled``) members with every block in its group."""
    # Within the memory limit, split a large group into enough blocks to give each task a block pair.
    target_block_weight = F.sum("weight") / math.sqrt(
        2 * get_shuffle_partitions(sets.sparkSession)
    )
    block_weight = F.least(
        F.greatest(target_block_weight, F.lit(_MIN_BLOCK_WEIGHT)), F.lit(block_shingles)
    )

    def count_blocks(condition: Column) -> Column:
        return F.ceil(
            F.sum(F.when(condition, F.col("weight")).otherwise(0)) / block_weight
        )

    is_resolved = F.col("settled")
    groups = materialise(
        members.groupBy("leader")
        .agg(
            count_blocks(~is_resolved).alias("loose"),
            count_blocks(is_resolved).alias("tight"),
            # A leader and its only other member have already been compared if either is resolved.
            ((F.count("*") > 2) | ~F.bool_or(is_resolved)).alias("has_work"),
        )
        .filter("loose > 0 AND has_work")
    )
    # Blocks of unresolved members are numbered first.
    block_expr = (
        "if(settled, loose + pmod(xxhash64(node), tight), pmod(xxhash64(node), loose))"
    )
    other_blocks_expr = "sequence(0, if(settled, loose, loose + tight) - 1)"
    round_robin_expr = (
        "int(pmod(hash(leader) + high * (high + 1) div 2 + low, 2147483647))"
    )
    block_pair_rows = (
        salted_join(members, groups, ["leader"])
        .join(sets, "node")
        .withColumns({"prefix": F.size("frequencies"), "block": F.expr(block_expr)})
        .withColumn("other", F.explode(F.expr(other_blocks_expr)))
        .drop(
            "digest", "frequencies", "weight", "settled", "loose", "tight", "has_work"
        )
        .withColumns(
            {"low": F.least("block", "other"), "high": F.greatest("block", "other")}
        )
        .withColumn("turn", F.expr(round_robin_expr))
    )
    return group_round_robin(
        block_pair_rows, "turn", "leader", "low", "high"
    ).applyInArrow(
        lambda rows: _compare_blocks(rows, threshold),
        "node bigint, root bigint, partners bigint",
    )


def _compare_blocks(rows: pa.Table, threshold: Fraction) -> pa.Table:
    """Prefix-filter and verify the pairs between two blocks using incidence matrix products."""
    rows = rows.sort_by("node")
    nodes, sizes, required_matches, prefix_lengths, block_ids = (
        rows[name].to_numpy()
        for name in ("node", "n_shingles", "matches", "prefix", "block")
    )
    left, right = (
        np.flatnonzero(block_ids == rows[side][0].as_py()) for side in ("low", "high")
    )
    shingles, offsets = flatten_lists(rows["shingles"])
    col_indices = pa.array(shingles).dictionary_encode().indices.to_numpy()
    row_indices, positions = get_segment_indices(np.diff(offsets))

    in_prefix = positions < prefix_lengths[row_indices]
    overlaps = _count_overlaps(
        row_indices[in_prefix], col_indices[in_prefix], left, right
    )
    is_candidate = overlaps >= np.minimum.outer(
        required_matches[left], required_matches[right]
    )
    if rows["low"][0] == rows["high"][0]:
        is_candidate &= left[:, None] < right
    if "leaders" in rows.column_names:
        is_candidate &= ~_share_earlier_group(rows, left, right)
    left_mask = is_candidate.any(axis=1)
    right_mask = is_candidate.any(axis=0)
    left, right = left[left_mask], right[right_mask]
    overlaps = _count_overlaps(row_indices, col_indices, left, right).astype(np.int64)
    is_similar = _meets_threshold(
        overlaps, sizes[left, None] + sizes[right], threshold / (1 + threshold)
    )

    src, dst = np.nonzero(is_similar & is_candidate[left_mask][:, right_mask])
    src = left[src]
    dst = right[dst]
    copies = rows["copies"].to_numpy()
    degrees = np.zeros(len(nodes), np.int64)
    np.add.at(degrees, src, copies[dst])
    np.add.at(degrees, dst, copies[src])
    roots = nodes[find_local_roots(len(nodes), src, dst)]
    return pa.table({"node": nodes, "root": roots, "partners": degrees}).filter(
        degrees > 0
    )


def _share_earlier_group(
    rows: pa.Table, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    leaders, offsets = flatten_lists(rows["leaders"])
    is_earlier = leaders < rows["leader"][0].as_py()
    row_indices = get_segment_indices(np.diff(offsets))[0][is_earlier]
    col_indices = np.unique(leaders[is_earlier], return_inverse=True)[1]
    return _count_overlaps(row_indices, col_indices, left, right) > 0


def _count_overlaps(
    row_indices: np.ndarray,
    col_indices: np.ndarray,
    left: np.ndarray,
    right: np.ndarray,
) -> np.ndarray:
    """Count the incidence matrix columns shared by each pair of ``left`` and ``right`` rows."""
    overlaps = np.zeros((len(left), len(right)), np.int32)
    side_masks = [np.isin(row_indices, side, kind="table") for side in (left, right)]
    is_shared = np.bincount(col_indices) > 1
    for side_mask in side_masks:
        is_shared &= np.bincount(col_indices[side_mask], minlength=len(is_shared)) > 0
    chunk_ids, positions = np.divmod(np.cumsum(is_shared) - 1, _MATRIX_COLUMNS)
    for chunk_id, width in enumerate(np.bincount(chunk_ids[is_shared])):
        in_chunk = (is_shared & (chunk_ids == chunk_id))[col_indices]
        matrices = [np.zeros((len(side), width), np.float32) for side in (left, right)]
        for matrix, side, side_mask in zip(matrices, (left, right), side_masks):
            entries = np.flatnonzero(in_chunk & side_mask)
            matrix[
                np.searchsorted(side, row_indices[entries]),
                positions[col_indices[entries]],
            ] = 1
        overlaps += (matrices[0] @ matrices[1].T).astype(np.int32)
    return overlaps


def _meets_threshold(numerator, denominator, threshold: Fraction):
    """Check ``numerator / denominator >= threshold`` in integer arithmetic, on columns or arrays."""
    return numerator * threshold.denominator >= denominator * threshold.numerator
