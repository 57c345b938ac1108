"""Split texts into overlapping fragments so that identical windows hash to the same bucket.

A *window* is any substring of ``window`` bytes. Its *anchor* is the position of its minimizer, the
k-gram with the smallest hash (Roberts et al., 2004). Identical windows therefore have the same
*anchor offset*, measured from the start of the window. Consecutive windows that share an anchor
form a fragment, and the bytes common to all of them determine its bucket.

A *span* describes a fragment without storing its text: ``owner`` (the source text's key),
``start``, ``length``, ``anchor`` (relative to the fragment), ``bucket``, ``digest`` (the hash of
its bytes), and ``copies`` (the number of copies of the source text).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quotemill.llm.tasks import iter_chunk_slices, ship_package, flatten_texts

CHUNK_BYTES = 1 << 16

_FRAGMENT_SPAN_SCHEMA = (
    "start int, length int, anchor int, bucket bigint, digest bigint"
)
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)


def count_anchor_offsets(window: int) -> int:
    """Return the number of possible anchor offsets in a window, leaving room for the k-gram."""
    return window - max(1, window // 6) + 1


def split_into_fragments(texts: DataFrame, window: int) -> DataFrame:
    """Return the fragment spans for rows with an ``owner`` and a binary ``text`` column."""
    ship_package(texts.sparkSession)

    def split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            span_batches = [
                _split_batch(batch[chunk], window)
                for chunk in iter_chunk_slices(batch["text"], CHUNK_BYTES)
            ]
            yield pa.concat_batches(span_batches)

    owner_type = texts.schema["owner"].dataType.simpleString()
    return texts.mapInArrow(
        split_batches, f"owner {owner_type}, {_FRAGMENT_SPAN_SCHEMA}"
    ).withColumn("copies", F.lit(1))


def refine_fragments(fragments: DataFrame, window: int, band_width: int) -> DataFrame:
    """Split fragments into bands whose anchor offsets differ by less than ``band_width``.

    Windows in a band share more bytes, so their buckets are more selective. With a band width of 1,
    each bucket contains only copies of a single window.
    """
    last_window_start = F.col("length") - window
    bands = F.sequence(
        F.floor((F.col("anchor") - last_window_start) / band_width),
        F.floor(F.col("anchor") / band_width),
    )
    shared_start = (F.col("anchor") - F.col("band") * band_width).cast("int")
    start = F.greatest(shared_start - band_width + 1, F.lit(0))
    length = F.least(shared_start, last_window_start) - start + window
    shared_bytes = F.substring("text", shared_start + 1, F.lit(window - band_width + 1))
    return fragments.withColumn("band", F.explode(bands)).select(
        "owner",
        start.alias("start"),
        length.alias("length"),
        (F.col("anchor") - start).alias("anchor"),
        F.xxhash64("bucket", "band", shared_bytes).alias("bucket"),
        F.xxhash64(F.substring("text", start + 1, length)).alias("digest"),
        "copies",
    )


def _split_batch(batch: pa.RecordBatch, window: int) -> pa.RecordBatch:
    data, offsets = flatten_texts(batch["text"])
    n_anchor_offsets = count_anchor_offsets(window)
    kgram_size = window - n_anchor_offsets + 1
    anchors = _sliding_argmin(
        _compute_rolling_hashes(data, kgram_size), n_anchor_offsets
    )
    # Also split at the start of each text and where a window would first cross into the next one.
    boundaries = np.concatenate([offsets, offsets[1:] - window + 1]).clip(
        0, len(anchors)
    )
    boundaries = np.union1d(np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, boundaries)
    starts = boundaries[:-1]
    ends = boundaries[1:] + window - 1
    row_indices = np.searchsorted(offsets, starts, side="right") - 1
    in_bounds = ends <= offsets[row_indices + 1]
    starts = starts[in_bounds]
    ends = ends[in_bounds]
    row_indices = row_indices[in_bounds]
    anchors, content = anchors[starts], data.tobytes()

    def hash_slices(slice_starts: np.ndarray, slice_ends: np.ndarray) -> np.ndarray:
        substrings = map(
            content.__getitem__, map(slice, slice_starts.tolist(), slice_ends.tolist())
        )
        return np.fromiter(map(xxh3_64_intdigest, substrings), np.uint64).view(np.int64)

    return pa.record_batch(
        {
            "owner": batch["owner"].take(row_indices),
            "start": (starts - offsets[row_indices]).astype(np.int32),
            "length": (ends - starts).astype(np.int32),
            "anchor": (anchors - starts).astype(np.int32),
            "bucket": hash_slices(anchors, anchors + kgram_size),
            "digest": hash_slices(starts, ends),
        }
    )


def _compute_rolling_hashes(data: np.ndarray, kgram_size: int) -> np.ndarray:
    """Hash the ``kgram_size`` bytes starting at each position, using prefix doubling."""
    hashes = data.astype(np.uint32)
    for step in _iter_doubling_steps(kgram_size):
        hashes = hashes[:-step] * _HASH_MULTIPLIER + hashes[step:]
        hashes ^= hashes >> np.uint32(15)
    return hashes * _HASH_MULTIPLIER


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the leftmost minimum in each sliding window of ``width`` hashes."""
    packed = hashes.astype(np.uint64) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    for step in _iter_doubling_steps(width):
        packed = np.minimum(packed[:-step], packed[step:])
    return packed.astype(np.uint32)


def _iter_doubling_steps(target_width: int) -> Iterator[int]:
    """Yield increments that grow a width from 1 to ``target_width``, at most doubling each time."""
    width = 1
    while width < target_width:
        yield min(width, target_width - width)
        width = min(2 * width, target_width)
