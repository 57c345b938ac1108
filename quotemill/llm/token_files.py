"""Store token ids in ORC files that support stripe-level reads and lookups by document id.

Each row holds ``doc_id``, ``n_tokens`` and ``ids``. Rows are sorted by ``doc_id`` within and across
files, in filename order. ORC stores all three columns with its integer run-length encoding. Stripe
and row group statistics let a reader skip to a range of documents, and a Bloom filter per row group
rules out ids that are within its range but absent.
"""

import zlib
from collections.abc import Iterator, Sequence
from itertools import pairwise

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm.tasks import flatten_lists, ship_package, materialise
from quotemill.llm.tokens import tokenize_documents
from quotemill.operators.scans import with_global_running_total
from quotemill.sources.files import escape_glob

SCHEMA = "doc_id bigint, n_tokens bigint, ids array<int>"
STRIPE_BYTES = 16 << 20
# The smallest row index stride that ORC allows.
ROW_GROUP_ROWS = 1000


def write_token_files(
    documents: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    stripe_bytes: int = STRIPE_BYTES,
) -> None:
    """Tokenize each text, append ``end_id`` and write the ids to the new directory ``path``.

    A null or empty text yields only ``end_id``. Every row is written, with null ids first and ties
    ordered by text. Other columns are ignored. Empty input produces a directory that reads back as
    an empty DataFrame.
    """
    sorted_documents = (
        documents.select("doc_id", "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    tokens_df = tokenize_documents(sorted_documents, tokenizer_file, end_id).select(
        "doc_id", F.size("ids").cast("bigint").alias("n_tokens"), "ids"
    )
    orc_options = {
        # This file version supports the more efficient RLE v2 encoding.
        "orc.write.format": "0.12",
        "orc.stripe.size": stripe_bytes,
        "orc.rows.between.memory.checks": ROW_GROUP_ROWS,
        "orc.create.index": True,
        "orc.row.index.stride": ROW_GROUP_ROWS,
        "orc.bloom.filter.columns": "doc_id",
        "orc.bloom.filter.fpp": 0.01,
    }
    tokens_df.write.options(**orc_options).orc(path, compression="zstd")


def read_token_files(
    spark: SparkSession, path: str, doc_ids: Sequence[int] | None = None
) -> DataFrame:
    """Read all documents, or only ``doc_ids``. Filters on ``doc_id`` are pushed down to ORC."""
    tokens_df = spark.read.schema(SCHEMA).orc(escape_glob(path))
    return (
        tokens_df
        if doc_ids is None
        else tokens_df.filter(F.col("doc_id").isin(list(doc_ids)))
    )


def build_token_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read all token ids back and return each document's offset in the global token stream.

    The columns are ``doc_id``, ``start`` (the token count of all preceding documents), ``n_tokens``
    and ``ids_crc32``, the checksum of its ids as little-endian 32-bit integers.
    """
    ship_package(spark)
    checksums = read_token_files(spark, path).select("doc_id", "ids")
    checksums = checksums.mapInArrow(
        _compute_checksums, "doc_id bigint, n_tokens bigint, ids_crc32 bigint"
    )
    end_offsets = with_global_running_total(
        materialise(checksums), "end", F.col("n_tokens"), "doc_id"
    )
    return end_offsets.selectExpr(
        "doc_id", "end - n_tokens AS start", "n_tokens", "ids_crc32"
    )


def _compute_checksums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, offsets = flatten_lists(batch["ids"])
        ids = ids.astype("<i4", copy=False)
        checksums = [
            zlib.crc32(ids[start:end]) for start, end in pairwise(offsets.tolist())
        ]
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": offsets[1:] - offsets[:-1],
                "ids_crc32": pa.array(checksums, pa.int64()),
            }
        )
