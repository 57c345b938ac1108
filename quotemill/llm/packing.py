"""Pack documents into training sequences using shortest-pack-first histogram packing.

See Krell et al., "Efficient Sequence Packing without Cross-contamination" (2021). Planning only
needs the histogram of chunk lengths, so the plan size depends on the sequence length rather than
the corpus size. Chunks are then assigned to slots by their rank among chunks of the same length.
"""

from collections import defaultdict
from collections.abc import Iterator, Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.tasks import (
    to_binary_array,
    get_segment_indices,
    iter_chunk_slices,
    materialise,
)
from quotemill.llm.tokens import CHUNK_BYTES, broadcast_encoder
from quotemill.session import get_shuffle_partitions

SEQUENCE_TOKENS = 2048
ID_BYTES = 4

_SLOT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "repeats",
    "first_sequence",
    "first_offset",
)


class Pattern(NamedTuple):
    """A layout shared by ``count`` sequences, with ``runs`` of (chunk length, repeat count)."""

    runs: tuple[tuple[int, int], ...]
    count: int

    def extended(self, length: int, count: int) -> "Pattern":
        """Return a pattern for ``count`` sequences with a chunk of ``length`` appended."""
        *previous_runs, (last_length, repeats) = self.runs
        if last_length == length:
            return Pattern((*previous_runs, (length, repeats + 1)), count)
        return Pattern((*self.runs, (length, 1)), count)


def tokenize_and_chunk(
    documents: DataFrame,
    tokenizer_file: str,
    end_id: int,
    capacity: int = SEQUENCE_TOKENS,
) -> DataFrame:
    """Tokenize each text, append ``end_id`` and split into chunks of at most ``capacity`` tokens.

    Each chunk has ``doc_id``, ``start`` (token offset in the document), ``length``, ``doc_tokens``
    and ``ids`` (little-endian 32-bit integers). Null or empty text yields one chunk containing only
    ``end_id``. Each row is a separate document regardless of its ID; other columns are ignored.
    """
    encoder = broadcast_encoder(documents.sparkSession, tokenizer_file, end_id)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                token_ids, doc_offsets = encoder.value.encode(batch["text"][row_slice])
                doc_lengths = np.diff(doc_offsets)
                doc_indices, chunk_indices = get_segment_indices(
                    -(-doc_lengths // capacity)
                )
                chunk_offsets = np.append(
                    doc_offsets[doc_indices] + chunk_indices * capacity, len(token_ids)
                )
                token_bytes = to_binary_array(
                    token_ids.astype("<u4").view(np.uint8), ID_BYTES * chunk_offsets
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"][row_slice].take(doc_indices),
                        "start": chunk_indices * capacity,
                        "length": np.diff(chunk_offsets),
                        "doc_tokens": doc_lengths[doc_indices],
                        "ids": token_bytes.cast(pa.binary()),
                    }
                )

    return documents.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(
        tokenize_batches,
        "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary",
    )


def pack_chunks(chunks: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to rows with a ``length`` from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Duplicate rows each get
    their own slot, and empty input yields no sequences. Existing ``sequence_id`` and ``offset``
    columns are overwritten.
    """
    n_salts = max(1, get_shuffle_partitions(chunks.sparkSession) // 4)
    chunk_hash = F.xxhash64("piece")
    salted_chunks = materialise(
        chunks.select(F.struct("*").alias("piece"), "length").withColumns(
            {"turn": chunk_hash, "salt": F.pmod(chunk_hash, F.lit(n_salts))}
        )
    )
    histogram = dict(
        salted_chunks.groupBy("length").count().limit(capacity + 1).collect()
    )
    if not histogram.keys() <= set(range(1, capacity + 1)):
        raise ValueError(f"every piece must have a length from 1 to {capacity}")
    slots = np.array(
        list(_iter_slots(shortest_pack_first(histogram, capacity))), np.int64
    )
    columns = dict(
        zip(_SLOT_COLUMNS, slots.reshape(-1, len(_SLOT_COLUMNS)).T, strict=True)
    )
    # Each length adds at most three patterns, and a pattern has under sqrt(2 * capacity) runs.
    plan = F.broadcast(chunks.sparkSession.createDataFrame(pa.table(columns)))

    rank_in_slot = F.col("rank") - F.col("first_rank")
    sequence_id = F.col("first_sequence") + F.call_function(
        "div", rank_in_slot, F.col("repeats")
    )
    offset = F.col("first_offset") + rank_in_slot % F.col("repeats") * F.col("length")
    packed_chunk = (
        F.col("piece").withField("sequence_id", sequence_id).withField("offset", offset)
    )
    return (
        _with_ranks(salted_chunks)
        .join(plan, "length")
        .filter("rank >= first_rank AND rank < end_rank")
        .select(packed_chunk.alias("piece"))
        .select("piece.*")
    )


def assemble_sequences(
    packed_chunks: DataFrame, pad_id: int, capacity: int = SEQUENCE_TOKENS
) -> DataFrame:
    """Build one row per sequence with ``n_tokens``, ``doc_ids``, ``offsets`` and padded ``ids``.

    Sequences are padded to ``capacity`` unless their length is a power of two.
    """
    n_tokens = F.col("n_tokens")
    pad_length = F.when(F.bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens)
    padding = F.unhex(
        F.repeat(F.lit(pad_id.to_bytes(ID_BYTES, "little").hex()), pad_length)
    )
    token_bytes = F.reduce(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
                "pieces"
            ),
        )
        .select(
            "sequence_id",
            "n_tokens",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.concat(token_bytes, padding).alias("ids"),
        )
    )


def shortest_pack_first(histogram: Mapping[int, int], capacity: int) -> list[Pattern]:
    """Assign chunks, longest first, to the sequences with the most remaining capacity."""
    patterns_by_space: defaultdict[int, list[Pattern]] = defaultdict(list)
    for length, n_remaining in sorted(histogram.items(), reverse=True):
        for free_space in range(capacity - length, length - 1, -1):
            while n_remaining and patterns_by_space[free_space]:
                pattern = patterns_by_space[free_space].pop()
                n_assigned = min(n_remaining, pattern.count)
                if n_assigned < pattern.count:
                    patterns_by_space[free_space].append(
                        pattern._replace(count=pattern.count - n_assigned)
                    )
                patterns_by_space[free_space - length].append(
                    pattern.extended(length, n_assigned)
                )
                n_remaining -= n_assigned
            if not n_remaining:
                break
        # No existing sequence fits this length, so fill each new sequence before opening another.
        chunks_per_sequence = capacity // length
        for repeats, count in (
            (chunks_per_sequence, n_remaining // chunks_per_sequence),
            (n_remaining % chunks_per_sequence, 1),
        ):
            if repeats and count:
                patterns_by_space[capacity - repeats * length].append(
                    Pattern(((length, repeats),), count)
                )
    return [
        pattern
        for free_space in sorted(patterns_by_space)
        for pattern in patterns_by_space[free_space]
    ]


def _iter_slots(patterns: list[Pattern]) -> Iterator[tuple[int, ...]]:
    """Yield the chunk rank range and starting position for each run of each pattern."""
    next_rank: defaultdict[int, int] = defaultdict(int)
    sequence_id = 0
    for runs, count in patterns:
        offset = 0
        for length, repeats in runs:
            first_rank = next_rank[length]
            next_rank[length] += repeats * count
            yield length, first_rank, next_rank[length], repeats, sequence_id, offset
            offset += repeats * length
        sequence_id += count


def _with_ranks(chunks: DataFrame) -> DataFrame:
    """Add a zero-based ``rank`` within each length, using salt buckets to handle length skew."""
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("salt"))
    bucket_offsets = (
        chunks.groupBy("length", "salt")
        .count()
        .withColumn("before", running_count - F.col("count"))
    )
    rank_in_bucket = F.row_number().over(
        Window.partitionBy("length", "salt").orderBy("turn")
    )
    return chunks.join(bucket_offsets, ["length", "salt"]).withColumn(
        "rank", F.col("before") + rank_in_bucket - 1
    )
