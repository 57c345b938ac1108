"""Shared utilities for operators that run Python inside Spark tasks."""

import shutil
from collections.abc import Iterator
from functools import cache
from pathlib import Path
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import SparkContext, SparkFiles
from pyspark.sql import DataFrame, GroupedData, SparkSession

from quotemill.session import materialise_to_parquet, get_shuffle_partitions

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_SHIP_LOCK = Lock()


def ship_package(spark: SparkSession) -> None:
    """Ship quotemill to the executors, so that it only needs to be installed on the driver."""
    with _SHIP_LOCK:
        _ship_once(spark.sparkContext)


@cache
def _ship_once(context: SparkContext) -> None:
    package_path = Path(__file__).parents[1]
    # If the package is not a directory, it came from an archive that spark-submit already shipped.
    if package_path.is_dir():
        archive_path = Path(
            SparkFiles.getRootDirectory(), "outgoing", package_path.name
        )
        context.addPyFile(
            shutil.make_archive(
                str(archive_path), "zip", package_path.parent, package_path.name
            )
        )


def materialise(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared directory, clean up its shuffle files and read it back.

    Downstream stages read the written table, so they survive the loss of any executor.
    """
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_SETTING)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return materialise_to_parquet(df)
    finally:
        conf.set(SHUFFLE_CLEANUP_SETTING, previous_value)


def group_round_robin(df: DataFrame, group_id_col: str, *keys: str) -> GroupedData:
    """Assign groups to partitions round-robin by ``group_id_col``. Hashing would cause skew."""
    n_partitions = get_shuffle_partitions(df.sparkSession)
    return df.repartitionById(n_partitions, group_id_col).groupBy(group_id_col, *keys)


def flatten_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the texts' concatenated UTF-8 bytes and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array over ``data``; the inverse of :func:`flatten_texts`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def flatten_lists(lists: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lists' concatenated values and their offsets."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return lists.flatten().to_numpy(), lengths_to_offsets(
        lists.value_lengths().to_numpy()
    )


def to_list_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a list array from values and offsets; the inverse of :func:`flatten_lists`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each segment, followed by the end offset of the last."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def get_segment_indices(lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each element's segment index and position within it, given the segment lengths."""
    segment_ids = np.repeat(np.arange(len(lengths)), lengths)
    return (
        segment_ids,
        np.arange(len(segment_ids)) - lengths_to_offsets(lengths)[segment_ids],
    )


def iter_chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    """Return slices of whole texts of about ``chunk_bytes`` each, to limit a task's memory use."""
    byte_offsets = flatten_texts(texts)[1][:-1]
    chunk_starts = np.unique(byte_offsets // chunk_bytes, return_index=True)[1].tolist()
    return map(slice, chunk_starts, [*chunk_starts[1:], len(texts)])
