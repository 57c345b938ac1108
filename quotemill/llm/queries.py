"""Queries that run each operator on a full table with production settings.

Each query takes a SparkSession and a directory containing ``documents.parquet`` or
``embeddings.parquet``. The results are reports with counts and checksums; call the operators
directly for the underlying text, spans and files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import (
    jaccard,
    language,
    licenses,
    mixing,
    packing,
    pii,
    repeats,
    token_files,
)
from quotemill.llm.embedding_dedup import find_near_duplicate_vectors
from quotemill.llm.fingerprints import with_fingerprint
from quotemill.llm.license_templates import BASE_TEMPLATES
from quotemill.llm.tasks import materialise
from quotemill.llm.tokens import resolve_tokenizer_path
from quotemill.session import ensure_parallelism, new_work_folder
from quotemill.sources.inputs import read_table

SOURCE_WEIGHTS = (1, 2, 3)
PACKING_END_ID = 1
FILE_END_ID = 0


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table (``doc_id``, ``text``, ``lang``, ``source``, ``n_chars``)."""
    return read_table(spark, data_dir, "documents")


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's matches at cosine similarity >= 0.95, cluster and keep flag."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), min_cosine=0.95
    )


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents by Jaccard similarity >= 0.9 over three-word shingles."""
    documents = read_documents(spark, data_dir)
    return jaccard.cluster_similar_documents(
        documents, shingle_words=3, min_similarity=0.9
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per-document results of removing all repeated substrings of at least 400 bytes.

    ``n_repeated_words`` counts words in repeated passages of over 50 words, whether removed or not.
    """
    documents = read_documents(spark, data_dir)
    repeated_words = F.aggregate(
        "passages",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return repeats.remove_repeated_substrings(
        documents, min_bytes=400, passage_words=51
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
        repeated_words.alias("n_repeated_words"),
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count email addresses, IP addresses, card numbers and phone numbers per document.

    ``spans`` lists every match as ``kind:start:end``, and ``base_sha256`` is the digest of that
    list filtered to the four base kinds.
    """

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        fields = ("kind", "start", "end")
        formatted = F.transform(
            spans, lambda span: F.concat_ws(":", *(span[field] for field in fields))
        )
        return F.array_join(formatted, ",")

    return pii.with_pii_spans(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in pii.BASE_KINDS
        ),
        F.sha2(format_spans(filter_spans(*pii.BASE_KINDS)), 256).alias("base_sha256"),
        format_spans(F.col("spans")).alias("spans"),
        F.array_max("spans.score").alias("top_score"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to a corpus-sized mix, including copies."""
    size = mixing.word_count(F.col("text")).alias("size")
    doc_sizes = materialise(
        read_documents(spark, data_dir).select("doc_id", "source", size)
    )
    mixed = mixing.with_copy_counts(
        doc_sizes, mixing.assign_round_robin_weights(doc_sizes, SOURCE_WEIGHTS)
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "size * copies AS taken",
        "source",
        "copies",
    )


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, excluding the 25% ``held_out`` split from training."""
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    documents = read_documents(spark, data_dir)
    model = language.fit_language_model(documents.filter(~held_out))
    return language.with_language(ensure_parallelism(documents), model).select(
        "doc_id", held_out.alias("held_out"), "language.*"
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk after packing into 2,048-token sequences."""
    return build_packing_layout(read_documents(spark, data_dir), tokenizer_dir)


def training_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    pad_id: int = 0,
) -> DataFrame:
    """Build packed training sequences with their token IDs and document offsets."""
    documents = ensure_parallelism(read_documents(spark, data_dir))
    chunks = packing.tokenize_and_chunk(
        documents, resolve_tokenizer_path(tokenizer_dir), PACKING_END_ID
    )
    return packing.assemble_sequences(packing.pack_chunks(chunks), pad_id)


def build_packing_layout(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize and pack ``documents``, replacing each chunk's token IDs with their checksum."""
    chunks = packing.tokenize_and_chunk(
        ensure_parallelism(documents),
        resolve_tokenizer_path(tokenizer_dir),
        PACKING_END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return packing.pack_chunks(
        chunks.select("doc_id", "start", "length", checksum, "doc_tokens")
    )


def document_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fingerprint per document. Texts with the same paragraphs share a fingerprint."""
    return with_fingerprint(ensure_parallelism(read_documents(spark, data_dir))).select(
        "doc_id", "fingerprint"
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected license ``labels`` and best match ``score``.

    The other columns summarise matches of the three base templates.
    """

    def format_labels(matches_col: str) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(f"{matches_col}.label")), ",")

    base_matches = F.filter(
        "matches", lambda match: match["template"] < len(BASE_TEMPLATES)
    )
    matched = licenses.find_license_matches(
        ensure_parallelism(read_documents(spark, data_dir))
    )
    return matched.withColumn("base", base_matches).select(
        "doc_id",
        "n_words",
        F.size("base").cast("bigint").alias("n_base"),
        F.array_min("base.first_word").alias("first_word"),
        F.array_max("base.first_word").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("matches").alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def token_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all token IDs as ORC files to the new directory ``output`` and return a manifest."""
    output = output or new_work_folder(spark, "tokens")
    documents = read_documents(spark, data_dir)
    token_files.write_token_files(
        documents, output, resolve_tokenizer_path(tokenizer_dir), FILE_END_ID
    )
    return token_files.build_token_manifest(spark, output)
