"""Session set-up, shared working folders and small helpers for running Spark actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import reduce
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

CHECKPOINT_SETTING = "spark.checkpoint.dir"
SKEW_THRESHOLD_SETTING = "spark.quotemill.harmlessGroupRows"
FILES_PER_BATCH_SETTING = "spark.quotemill.filesPerBatch"
KEY_BUCKETS_SETTING = "spark.quotemill.keyBuckets"
PRICE_TOPIC_SETTING = "spark.quotemill.priceTopic"
MARKET_DATA_TOPIC_SETTING = "spark.quotemill.marketDataTopic"

# Unlike the default INT96, this encoding has statistics, so time filters skip row groups.
WRITE_SETTINGS = {"spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS"}
# Duplicate keys are valid JSON, and the last value is used. Spark only exposes this as a setting.
JSON_SETTINGS = {"spark.sql.variant.allowDuplicateKeys": "true"}

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    **WRITE_SETTINGS,
    **JSON_SETTINGS,
    # Recording the Python call site of every column expression slows each micro-batch down.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A loader micro-batch generates more classes than the default codegen cache size of 100,
    # so they would all be recompiled for every batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Listing a few hundred partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "500",
    # Keeps streaming state off the executors' heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(app_name: str = "quotemill") -> SparkSession:
    """Build a session with the recommended settings; ``spark-submit`` sets master and resources."""
    return (
        SparkSession.builder.appName(app_name)
        .config(map=RECOMMENDED_SETTINGS)
        .getOrCreate()
    )


def apply_json_settings(spark: SparkSession) -> None:
    """Apply :data:`JSON_SETTINGS`. Jobs that parse payloads call this at startup."""
    for name, value in JSON_SETTINGS.items():
        spark.conf.set(name, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave the setting out. It then gets a folder until it ends.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        folder = tempfile.mkdtemp(prefix="quotemill-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder, for runs with no explicit output path."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared folder so that they survive executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialise_to_parquet(rows: DataFrame) -> DataFrame:
    """Like :func:`checkpoint_dataframe`, but write compressed, prunable Parquet for large data."""
    path = new_work_folder(rows.sparkSession, "rows")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_skew_threshold_rows(spark: SparkSession) -> int:
    """Return the row count up to which a group may run in a single task, regardless of skew."""
    return int(spark.conf.get(SKEW_THRESHOLD_SETTING, "250000"))


def get_max_files_per_batch(spark: SparkSession) -> int | None:
    """Return the maximum number of input files per micro-batch, or None if unlimited."""
    limit = spark.conf.get(FILES_PER_BATCH_SETTING, None)
    return int(limit) if limit else None


def get_key_bucket_count(spark: SparkSession) -> int:
    """Return the bucket count per hour for new keyed tables. The default scales with core count."""
    default_buckets = 1 + spark.sparkContext.defaultParallelism // 16
    return int(spark.conf.get(KEY_BUCKETS_SETTING, str(default_buckets)))


def ensure_parallelism(rows: DataFrame) -> DataFrame:
    """Repartition ``rows`` before expensive work if there are fewer partitions than cores.

    This happens with few input files or few topic partitions. Large inputs are not shuffled.
    """
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows.repartition(cores) if rows.rdd.getNumPartitions() < cores else rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache ``rows`` within a ``with`` block. Lost partitions are recomputed from lineage."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def materialise_caches(*dfs: DataFrame) -> None:
    """Materialise :func:`cached` DataFrames in a single action.

    Otherwise concurrent readers of a cold cache would each compute the same data.
    """
    without_columns = reduce(DataFrame.union, [df.select() for df in dfs])
    without_columns.write.format("noop").mode("append").save()


def run_in_parallel(spark: SparkSession, *actions: Callable[[], T]) -> list[T]:
    """Run independent Spark actions concurrently and return their results in order.

    The actions inherit the caller's job group, so stopping a stream cancels them too.
    """
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
