"""Parquet output tables with idempotent writes, so micro-batches can be retried safely.

``foreachBatch`` may rerun a batch after a failure, and plain Parquet has neither transactions
nor ``MERGE``. Both table types therefore write to a staging folder and rename the output into
each partition under the write's *token*, an idempotency key that is stable across retries. A
partition that already contains the token is skipped::

    raw_prices/yyyymm=202503/batch=<token>/part-*.parquet
    prices/yyyymm=202503/day=2/hour=7/bucket=0/version=<number>_<token>/part-*.parquet

Like streaming checkpoints, this requires a file system with atomic folder renames.
"""

import posixpath
import re
import uuid
from abc import ABC, abstractmethod
from collections.abc import Callable, Collection, Sequence
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import date
from functools import cached_property
from itertools import groupby
from typing import Self

from pyspark.sql import Column, DataFrame, DataFrameWriter, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from quotemill.functions.times import (
    DAY,
    HOUR,
    bucket_index,
    day_of_month,
    month_number,
    add_seconds,
)
from quotemill.operators.ranking import last_per_group
from quotemill.session import cached, get_key_bucket_count, get_shuffle_partitions
from quotemill.sources.files import Folder, escape_glob

BY_MONTH = ("yyyymm",)
BY_DAY = ("yyyymm", "day")
# The bucket is a hash of the table's sort columns, which must be part of its key.
BY_HOUR_AND_BUCKET = ("yyyymm", "day", "hour", "bucket")
# Maximum number of rows to broadcast, as two hashes each, when looking up nearby stored rows.
BROADCAST_PROBE_ROWS = 1_000_000
# Keep the latest version of a partition, plus the previous one for in-flight readers.
RETAINED_VERSIONS = 2
PUBLISHING_THREADS = 8

_PARTITION_VALUES = {
    "yyyymm": month_number,
    "day": day_of_month,
    "hour": lambda time_col: F.pmod(bucket_index(time_col, HOUR), F.lit(DAY // HOUR)),
}
# A compacted leaf has this prefix before its number, and a file listing the tokens it replaces.
_COMPACTED_MARKER = "~"
_TOKEN_FILE = "_tokens"
_VERSION_PATTERN = re.compile(r"(?P<partition>.*)version=(?P<number>\d+)_(?P<token>.+)")


@dataclass(frozen=True)
class TableLayout:
    """A table's schema, sort order within files, and partitioning on the ``time`` column.

    By default, rows are ``rebalanced`` into a few large files per partition. That shuffle can be
    skipped when each task's rows already fall into few partitions.
    """

    columns: str
    order: tuple[str, ...] = ()
    partitions: tuple[str, ...] = ()
    time: str = "event_time"
    rebalanced: bool = True

    @property
    def cluster(self) -> tuple[str, ...]:
        """The clustering columns.

        A table sorted by symbol keeps each symbol's hour in one file, so lookups skip other files.
        """
        return ("symbol",) if self.order[:1] == ("symbol",) else ()


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""

    def cast_expr(field: StructField) -> str:
        value = f"`{field.name}`" if field.name in df.columns else "NULL"
        return f"CAST({value} AS {field.dataType.simpleString()}) AS `{field.name}`"

    return df.selectExpr(*map(cast_expr, schema))


def new_write_token() -> str:
    """Generate a unique token for a non-streaming write."""
    return uuid.uuid4().hex


class Table(ABC):
    """Base class for append-only and keyed tables.

    A *partition* is a path like ``yyyymm=202503/``, and a *leaf* is one write's folder within it.
    """

    def __init__(self, spark: SparkSession, path: str, layout: TableLayout):
        self.spark = spark
        self.folder = Folder(spark, path)
        self.layout = layout
        self.schema = StructType.fromDDL(layout.columns)
        self._any_partition = "".join(f"{name}=*/" for name in layout.partitions)

    def exists(self) -> bool:
        return self.folder.exists()

    def create(self) -> Self:
        """Create an empty table if it does not exist."""
        self.folder.make()
        return self

    def is_blank(self) -> bool:
        """Return whether the table has never been written to."""
        return not self.folder.find("*=*")

    def read(
        self, with_partitions: bool = False, since: date | None = None
    ) -> DataFrame:
        """Read the table, optionally including the partition columns for partition pruning.

        Partitions that end before the UTC day ``since`` are excluded from file listing.
        """
        partitions = [self._any_partition]
        if since and self.layout.partitions:
            partitions = [
                name
                for name, has_ended in self._periods(since).items()
                if not has_ended
            ]
        return self._read(self._live_leaves(partitions), with_partitions)

    def read_near(
        self,
        probe_df: DataFrame,
        keys: Sequence[str],
        before: int = 0,
        after: int = 0,
        unless_from: str | None = None,
    ) -> DataFrame:
        """Return a superset of the stored rows that match ``probe_df`` by key and time range.

        A match has equal ``keys`` and lies from ``before`` seconds before to ``after`` seconds
        after a probe row. Only overlapping partitions are listed, and only the relevant range of
        each is read. Rows written with the token ``unless_from`` are excluded, so that a retry
        does not read its own output.
        """
        if self.is_blank():
            return self._read([])
        spans = self._spans(probe_df, before, after)
        leaves = [
            leaf
            for leaf in self._live_leaves(spans)
            if self._token_of(leaf) != unless_from
        ]
        if not leaves:
            return self._read([])
        time_filter = " OR ".join(
            f"{self.layout.time} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
            for start, end, _ in spans.values()
        )
        stored = self._read(leaves).filter(time_filter)
        if sum(span.rows for span in spans.values()) > BROADCAST_PROBE_ROWS:
            return stored
        return self._sharing_a_cell(stored, probe_df, keys, before, after)

    def leaves(self) -> set[str]:
        """Return all leaves, including superseded ones."""
        return set(self._leaves([self._any_partition]))

    def superseded(self) -> list[str]:
        """Return the paths of superseded leaves, which a retention job may delete."""
        return [f"{self.folder.path}/{leaf}" for leaf in self._old_leaves()]

    def prune(self) -> Self:
        """Delete the :meth:`superseded` leaves that this instance wrote."""
        for leaf in self._old_leaves():
            self.folder.withdraw(leaf)
        return self

    @abstractmethod
    def _live_leaves(self, partitions: Collection[str]) -> Collection[str]:
        """Return the leaves that hold the current rows of the given partitions."""

    @abstractmethod
    def _token_of(self, leaf: str) -> str:
        """Return the token of the write that created a leaf."""

    def _old_leaves(self) -> list[str]:
        return sorted(self.leaves() - set(self._live_leaves([self._any_partition])))

    def _periods(self, as_of: date) -> dict[str, bool]:
        """Map each month's or day's partition glob to whether it ended before ``as_of``."""
        depth = len(self.layout.partitions[: len(BY_DAY)])
        levels = self._any_partition.split("/")
        suffix = "/".join(levels[depth:])
        cutoff = [as_of.year * 100 + as_of.month, as_of.day]
        return {
            f"{period}/{suffix}": list(map(int, re.findall(r"=(-?\d+)", period)))
            < cutoff[:depth]
            for period in self.folder.find("/".join(levels[:depth]))
        }

    @cached_property
    def _buckets(self) -> int:
        """The bucket count, fixed by the first write and persisted as a folder name."""
        if not self.folder.find("_buckets/*"):
            self.folder.make(f"_buckets/{get_key_bucket_count(self.spark)}")
        return int(self.folder.find("_buckets/*")[0].partition("/")[2])

    def _partition_values(self) -> dict[str, Column]:
        def partition_expr(name: str) -> Column:
            if name == "bucket":
                return F.pmod(F.xxhash64(*self.layout.order), F.lit(self._buckets))
            return _PARTITION_VALUES[name](self.layout.time)

        return {name: partition_expr(name) for name in self.layout.partitions}

    def _partition_of(self, row: Row) -> str:
        return "".join(f"{name}={row[name]}/" for name in self.layout.partitions)

    def _spans(
        self, probe_df: DataFrame, before: int = 0, after: int = 0
    ) -> dict[str, Row]:
        """Return the lookup range (in microseconds) and probe row count per overlapping partition.

        There is at most one partition per calendar day, which bounds the size of the collect.
        """
        partition_cols = self.layout.partitions
        time_col = self.layout.time
        start = add_seconds(time_col, -before)
        end = add_seconds(time_col, after)
        days = probe_df.select(
            F.unix_micros(start).alias("start"),
            F.unix_micros(end).alias("end"),
            F.explode(
                F.sequence(bucket_index(start, DAY), bucket_index(end, DAY))
            ).alias("day_no"),
        )
        spans = (
            days.withColumn(time_col, F.timestamp_seconds(F.col("day_no") * DAY))
            .withColumns(self._partition_values())
            .groupBy(*partition_cols)
            .agg(
                F.expr(
                    "struct(min(start) AS start, max(end) AS end, count(*) AS rows) AS span"
                )
            )
            .filter("span.rows > 0")
        )
        return {self._partition_of(row): row.span for row in spans.collect()}

    def _sharing_a_cell(
        self,
        stored: DataFrame,
        probe_df: DataFrame,
        keys: Sequence[str],
        before: int,
        after: int,
    ) -> DataFrame:
        """Prefilter with a broadcast semi join, so that a few late ticks do not shuffle whole days.

        The join key ``_cell`` is a hash of ``keys`` and a time bucket. Buckets are as wide as the
        lookup range, so each probe row overlaps at most two.
        """

        def join_key(offset: int) -> Column:
            time = add_seconds(self.layout.time, offset)
            return F.xxhash64(
                *keys, bucket_index(time, before + after) if before + after else time
            )

        hashes = probe_df.select(
            F.explode(F.array(join_key(-before), join_key(after))).alias("_cell")
        )
        keyed_df = stored.withColumn("_cell", join_key(0))
        return keyed_df.join(F.broadcast(hashes), "_cell", "left_semi").drop("_cell")

    def _leaves(self, partitions: Collection[str]) -> list[str]:
        return [
            leaf
            for partition in partitions
            for leaf in self.folder.find(f"{partition}*=*")
        ]

    def _read(
        self, leaves: Collection[str], with_partitions: bool = False
    ) -> DataFrame:
        extra = self.layout.partitions if with_partitions else ()
        schema = StructType(
            [*self.schema, *(StructField(name, IntegerType()) for name in extra)]
        )
        if not leaves:
            return conform_to_schema(self.spark.range(0).limit(0), schema)
        root = self.folder.path
        reader = self.spark.read.schema(schema).option("basePath", root)
        paths = [f"{escape_glob(root)}/{leaf}" for leaf in leaves]
        return reader.parquet(*paths).select(*schema.names)

    def _writer(self, df: DataFrame, **subpartitions: Column) -> DataFrameWriter:
        """Build a writer that applies the layout, with ``subpartitions`` below its partitions."""
        layout = self.layout
        partition_cols = self._partition_values() | subpartitions
        df = conform_to_schema(df, self.schema).withColumns(partition_cols)
        if "bucket" in layout.partitions:
            df = df.repartition(get_shuffle_partitions(self.spark), *layout.partitions)
        elif layout.partitions and layout.rebalanced:
            # Rebalance by hour to spread out skewed months or symbols. Spark splits partitions
            # that are still too large for one task, and coalesces small ones.
            df = df.withColumn("_hour", bucket_index(layout.time, HOUR))
            df = df.hint("rebalance", "_hour", *layout.cluster).drop("_hour")
        if layout.order:
            df = df.sortWithinPartitions(*partition_cols, *layout.order)
        return df.write.partitionBy(*partition_cols)

    def _write(
        self,
        df: DataFrame,
        get_leaf: Callable[[str], str | None],
        replaces: Collection[str] = (),
    ) -> list[str]:
        """Stage ``df`` and publish each partition as ``get_leaf(partition)``, unless that is None.

        Each leaf records the superseded write tokens given in ``replaces``.
        """
        writer = self._writer(df)

        def publish(staged: str, partition: str) -> None:
            if leaf := get_leaf(partition):
                if replaces:
                    self.folder.write_lines(f"{staged}/{_TOKEN_FILE}", sorted(replaces))
                self.folder.publish(staged, leaf)

        with self.folder.staging() as staging, ThreadPoolExecutor(
            PUBLISHING_THREADS
        ) as pool:
            writer.parquet(f"{self.folder.path}/{staging}")
            staged_paths = self.folder.find(
                f"{staging}/{self._any_partition}".rstrip("/")
            )
            partitions = [
                f"{name}/".removeprefix(f"{staging}/") for name in staged_paths
            ]
            list(pool.map(publish, staged_paths, partitions))
        return partitions


class AppendTable(Table):
    """An append-only table that supports concurrent writers and a single compaction job."""

    def append(self, df: DataFrame, token: str | None = None) -> Self:
        """Append rows. Retrying with the same token is idempotent, even after compaction."""
        token = token or new_write_token()

        def get_leaf(partition: str) -> str | None:
            leaf = f"{partition}batch={token}"
            if self.folder.exists(leaf):
                return None
            compacted = self.folder.find(f"{partition}batch={_COMPACTED_MARKER}*")
            return None if token in self._replaced_tokens(compacted) else leaf

        self._write(df, get_leaf)
        return self

    def stream(self) -> DataFrame:
        """Read existing and future appends as a stream, ignoring compaction output.

        Like a topic consumer, the stream must keep up: rows pruned before it reads them are missed.
        """
        pattern = f"{escape_glob(self.folder.path)}/{self._any_partition}batch=[^{_COMPACTED_MARKER}]*"
        return self.spark.readStream.schema(self.schema).parquet(pattern)

    def compact(self, as_of: date, among: Collection[str] | None = None) -> Self:
        """Compact each partition that ended before ``as_of`` and has new rows into a single leaf.

        ``among`` restricts which appended :meth:`leaves` are included. The new leaf supersedes the
        old ones with an atomic rename; they remain available to streams until they are pruned.
        """
        for partition in (
            name for name, has_ended in self._periods(as_of).items() if has_ended
        ):
            live = self._live_leaves([partition])
            compacted = [leaf for leaf in live if self._is_compacted(leaf)]
            new = [
                path
                for path in live
                if path not in compacted and (among is None or path in among)
            ]
            if new:
                tokens = {
                    *self._replaced_tokens(compacted),
                    *map(self._token_of, compacted + new),
                }
                # Each compaction replaces more tokens than the previous one, so it sorts last.
                leaf = f"{partition}batch={_COMPACTED_MARKER}{len(tokens):010d}"
                self._write(self._read(compacted + new), {partition: leaf}.get, tokens)
        return self

    def compacted_months(self) -> list[int]:
        """Return the months (e.g. 202502) that have at least one compacted partition."""
        leaves = self.folder.find(f"{self._any_partition}batch={_COMPACTED_MARKER}*")
        return sorted({int(re.match(r"yyyymm=(-?\d+)", leaf)[1]) for leaf in leaves})

    def _live_leaves(self, partitions: Collection[str]) -> Collection[str]:
        live = []
        for _, leaves in groupby(self._leaves(partitions), posixpath.dirname):
            leaves = list(leaves)
            replaced = self._replaced_tokens(leaves)
            live += [leaf for leaf in leaves if self._token_of(leaf) not in replaced]
        return live

    def _token_of(self, leaf: str) -> str:
        return leaf.partition("batch=")[2]

    def _is_compacted(self, leaf: str) -> bool:
        return self._token_of(leaf).startswith(_COMPACTED_MARKER)

    def _replaced_tokens(self, leaves: Collection[str]) -> set[str]:
        """Return the tokens replaced by the latest compaction among one partition's leaves."""
        latest = max(filter(self._is_compacted, leaves), default=None)
        return (
            set(self.folder.read_lines(f"{latest}/{_TOKEN_FILE}")) if latest else set()
        )


class KeyedTable(Table):
    """A copy-on-write table that supports updates from one writer at a time.

    A write creates a new version of each affected partition, and readers see the latest. The
    previous version is retained for in-flight readers. Older ones are deleted by the run that
    wrote them; :meth:`superseded` lists those left by earlier runs.
    """

    def merge(
        self, df: DataFrame, token: str, combine: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Merge ``df`` (one row per key) into the table. Retrying with the same token is safe.

        ``combine`` receives the stored and new rows of the affected partitions, flagged by
        ``is_new``, and returns the rows to store. Rows with the same key must share a partition.
        """
        self._revise(
            df, token, lambda new, stored, _: combine(_union_with_new_flag(new, stored))
        )

    def upsert(
        self,
        df: DataFrame,
        token: str,
        keys: Sequence[str],
        order_by: Sequence[str] = (),
    ) -> None:
        """Upsert rows, keeping the last per key by ``order_by`` and preferring new rows on ties.

        Without ``order_by``, ``df`` must be unique by key. Only stored rows whose keys appear in
        the batch are deduplicated; the rest are copied unchanged.
        """

        def apply_upsert(
            new: DataFrame, stored: DataFrame, new_count: int
        ) -> DataFrame:
            hashes = new.select(F.xxhash64(*keys).alias("_key"))
            hashes = (
                F.broadcast(hashes) if new_count <= BROADCAST_PROBE_ROWS else hashes
            )
            matched, unmatched = (
                stored.withColumn("_key", F.xxhash64(*keys))
                .join(hashes, "_key", how)
                .drop("_key")
                for how in ("left_semi", "left_anti")
            )
            latest = last_per_group(
                _union_with_new_flag(new, matched), keys, [*order_by, "is_new"]
            )
            return unmatched.union(latest.drop("is_new"))

        if order_by:
            df = last_per_group(conform_to_schema(df, self.schema), keys, order_by)
        self._revise(df, token, apply_upsert)

    def replace(self, df: DataFrame, token: str | None = None) -> Self:
        """Overwrite the entire table with ``df``."""
        token = token or new_write_token()
        current = self._current([self._any_partition])
        written = self._write_versions(df, token, current)
        for stale_partition in current.keys() - written:
            if leaf := self._next_version(stale_partition, current, token):
                self.folder.make(leaf)
        return self

    def current_tokens(self) -> set[str]:
        """Return the write tokens of all current partition versions."""
        return set(map(self._token_of, self._live_leaves([self._any_partition])))

    def was_written_by(self, token: str) -> bool:
        """Return whether any partition's current version was written with ``token``."""
        return token in self.current_tokens()

    def _live_leaves(self, partitions: Collection[str]) -> Collection[str]:
        return self._current(partitions).values()

    def _token_of(self, leaf: str) -> str:
        return _VERSION_PATTERN.fullmatch(leaf)["token"]

    def _revise(
        self,
        df: DataFrame,
        token: str,
        merge_fn: Callable[[DataFrame, DataFrame, int], DataFrame],
    ) -> None:
        """Rewrite the affected partitions with the result of ``merge_fn(new, stored, new_count)``.

        The initial load writes ``df`` directly.
        """
        df = conform_to_schema(df, self.schema)
        if self.is_blank():
            self._write_first_versions(df, token)
            return
        with cached(df):
            # The size of the collect is bounded by the time range and the bucket count.
            grouped = df.withColumns(self._partition_values()).groupBy(
                *self.layout.partitions
            )
            counts = {
                self._partition_of(row): row["count"]
                for row in grouped.count().collect()
            }
            current = self._current(counts)
            stored = self._read(current.values())
            self._write_versions(
                merge_fn(df, stored, sum(counts.values())), token, current
            )

    def _current(self, partitions: Collection[str]) -> dict[str, str]:
        """Map each partition to its latest leaf, relying on leaves being sorted by version."""
        return {
            _VERSION_PATTERN.fullmatch(leaf)["partition"]: leaf
            for leaf in self._leaves(partitions)
        }

    def _next_version(
        self, partition: str, current: dict[str, str], token: str
    ) -> str | None:
        """Return the partition's next leaf, or None if ``token`` wrote the current one."""
        version = _VERSION_PATTERN.fullmatch(current.get(partition, ""))
        if version and version["token"] == token:
            return None
        number = int(version["number"]) + 1 if version else 0
        return f"{partition}version={_version_name(number, token)}"

    def _write_first_versions(self, df: DataFrame, token: str) -> None:
        """Run the initial load with one rename per month, regardless of the number of leaves."""
        if not self.layout.partitions:
            # The single leaf must record the token even for empty input, for which partitionBy
            # would create no folder.
            self._write_versions(df, token, {})
            return
        writer = self._writer(df, version=F.lit(_version_name(0, token)))
        with self.folder.staging() as staging:
            writer.parquet(f"{self.folder.path}/{staging}")
            leaves = self.folder.find(f"{staging}/{self._any_partition}version=*")
            for month, month_leaves in groupby(leaves, lambda leaf: leaf.split("/")[1]):
                self.folder.publish(f"{staging}/{month}", month, month_leaves)

    def _write_versions(
        self, df: DataFrame, token: str, current: dict[str, str]
    ) -> list[str]:
        written = self._write(
            df, lambda partition: self._next_version(partition, current, token)
        )
        for partition in current.keys() & written:
            for leaf in self._leaves([partition])[:-RETAINED_VERSIONS]:
                self.folder.withdraw(leaf)
        return written


def _version_name(number: int, token: str) -> str:
    if not re.fullmatch(r"[\w.-]+", token):
        raise ValueError(f"the token {token!r} cannot be part of a folder's name")
    return f"{number:010d}_{token}"


def _union_with_new_flag(new: DataFrame, stored: DataFrame) -> DataFrame:
    return new.withColumn("is_new", F.lit(True)).union(
        stored.withColumn("is_new", F.lit(False))
    )
