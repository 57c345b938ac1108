"""Compute word shingles and their document frequencies across the corpus.

One row per shingle would shuffle several times the size of the corpus. Instead, documents are
hash-partitioned into *batches* and shingle counters into *shards*. Both have a fixed size, so their
numbers grow with the corpus. A batch sends each shard one request row with the counters it uses and
its local counts, and receives the totals in the same order. Even a shingle that occurs in a third
of all documents costs only one entry per batch.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quotemill.llm.tasks import (
    lengths_to_offsets,
    to_list_array,
    group_round_robin,
    flatten_lists,
    ship_package,
)

BATCH_BYTES = 4 << 20
# Bytes of text per shard. At this size, about one in twenty of a shard's counters is in use.
SHARD_BYTES = 6 << 20

_ROW_BYTES = 64
# Each entry packs a shard-local counter index and a saturating count into a 32-bit integer.
_COUNTER_BITS, _COUNT_BITS = 24, 7
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class CountedShingleSets(NamedTuple):
    """Flattened shingle sets for a batch of documents, delimited by the offsets in ``bounds``.

    A shingle has the same frequency in every set. Up to 127, the frequency never underestimates
    the number of sets containing the shingle, and it overestimates only on counter collisions.
    """

    doc_ids: pa.ChunkedArray
    shingles: np.ndarray
    frequencies: np.ndarray
    bounds: np.ndarray


def map_shingle_sets(
    documents: DataFrame,
    shingle_size: int,
    func: Callable[[CountedShingleSets], pa.Table],
    schema: str,
) -> DataFrame:
    """Count all shingles of ``shingle_size`` words, then apply ``func`` to each batch's sets."""
    spark = documents.sparkSession
    ship_package(spark)
    total_bytes = (
        documents.agg(F.sum(F.zeroifnull(F.octet_length("text")) + _ROW_BYTES)).first()[
            0
        ]
        or 1
    )
    parallelism = spark.sparkContext.defaultParallelism
    n_batches = max(parallelism, math.ceil(total_bytes / BATCH_BYTES))
    n_shards = math.ceil(total_bytes / SHARD_BYTES)
    batch_id = F.pmod(F.hash("doc_id"), F.lit(n_batches)).alias("bundle")
    batches = group_round_robin(
        documents.select(batch_id, F.col("doc_id").cast("bigint"), "text"), "bundle"
    )

    def build_count_requests(batch: pa.Table) -> pa.Table:
        shingles, _ = compute_shingle_sets(batch["text"], shingle_size)
        counter_ids, counts = np.unique(
            _counters(shingles, n_shards), return_counts=True
        )
        shards, local_indices = np.divmod(counter_ids, 1 << _COUNTER_BITS)
        entries = local_indices << _COUNT_BITS | np.minimum(
            counts, (1 << _COUNT_BITS) - 1
        )
        shard_starts = np.flatnonzero(np.diff(shards, prepend=-1))
        return pa.table(
            {
                "asker": np.full(
                    len(shard_starts), batch["bundle"][0].as_py(), np.int32
                ),
                "shard": shards[shard_starts].astype(np.int32),
                "entries": to_list_array(
                    entries.astype(np.int32), np.append(shard_starts, len(counter_ids))
                ),
            }
        )

    def apply_with_counts(batch: pa.Table, responses: pa.Table) -> pa.Table:
        shingles, offsets = compute_shingle_sets(batch["text"], shingle_size)
        request_indices = np.unique(_counters(shingles, n_shards), return_inverse=True)[
            1
        ]
        totals, _ = flatten_lists(responses.sort_by("shard")["totals"])
        return func(
            CountedShingleSets(
                batch["doc_id"], shingles, totals[request_indices], offsets
            )
        )

    requests = batches.applyInArrow(
        build_count_requests, "asker int, shard int, entries array<int>"
    )
    responses = group_round_robin(requests, "shard").applyInArrow(
        _resolve_count_requests, "asker int, shard int, totals array<int>"
    )
    return batches.cogroup(group_round_robin(responses, "asker")).applyInArrow(
        apply_with_counts, schema
    )


def compute_shingle_sets(
    texts: pa.ChunkedArray, shingle_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingles as sorted 64-bit hashes, and the per-text offsets.

    Words are split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_size`` words yields one shingle, and a text with no words yields none.
    """
    word_lists = pc.ascii_split_whitespace(
        pc.ascii_lower(texts.combine_chunks().fill_null(""))
    )
    words = word_lists.flatten().cast(pa.large_binary()).dictionary_encode()
    vocabulary = words.dictionary.to_numpy(zero_copy_only=False)
    word_hashes = np.fromiter(map(xxh3_64_intdigest, vocabulary), np.uint64)[
        words.indices.to_numpy()
    ]
    # Leading or trailing whitespace produces an empty word.
    empty_indices = np.flatnonzero(word_hashes == xxh3_64_intdigest(b""))
    offsets = word_lists.offsets.to_numpy()
    offsets = offsets - np.searchsorted(empty_indices, offsets)
    # Zero-pad each text so that shingles never span two texts and short texts fill one shingle.
    padded = np.insert(
        np.delete(word_hashes, empty_indices), np.repeat(offsets[1:], shingle_size), 0
    )
    shingle_hashes = np.zeros(len(padded), np.uint64)
    for shift in range(shingle_size):
        shingle_hashes[: len(padded) - shift] += padded[shift:]
        shingle_hashes *= _HASH_MULTIPLIER
        shingle_hashes ^= shingle_hashes >> np.uint64(32)
    shingle_hashes, n_words = shingle_hashes.view(np.int64), np.diff(offsets)
    starts = offsets[:-1] + shingle_size * np.arange(len(n_words))
    ends = starts + np.maximum(n_words - shingle_size + 1, n_words > 0)
    sorted_hashes = np.concatenate(
        [np.sort(shingle_hashes[start:end]) for start, end in zip(starts, ends)]
    )
    offsets = lengths_to_offsets(ends - starts)
    duplicate_indices = np.setdiff1d(
        np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1]) + 1, offsets
    )
    return np.delete(sorted_hashes, duplicate_indices), offsets - np.searchsorted(
        duplicate_indices, offsets
    )


def _counters(shingles: np.ndarray, n_shards: int) -> np.ndarray:
    return shingles % (n_shards << _COUNTER_BITS)


def _resolve_count_requests(questions: pa.Table) -> pa.Table:
    entries, offsets = flatten_lists(questions["entries"])
    counter_indices, counts = np.divmod(entries, 1 << _COUNT_BITS)
    counter_indices = pa.array(counter_indices).dictionary_encode().indices.to_numpy()
    totals = np.minimum(np.bincount(counter_indices, counts), 2**31 - 1).astype(
        np.int32
    )
    return questions.select(["asker", "shard"]).append_column(
        "totals", to_list_array(totals[counter_indices], offsets)
    )
