"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the output of the previous stage, and the directory of the input
tables. All stages except the last return the ``documents`` schema.

Every stage processes texts without truncation and returns an empty result for empty input. Extra
columns of any name pass through the first four stages unchanged and are ignored by the last.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotemill.llm import jaccard, language, mixing, pii
from quotemill.llm.queries import SOURCE_WEIGHTS, build_packing_layout, read_documents
from quotemill.llm.tasks import materialise


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Filter out documents that contain no letters or match none of the labelled languages.

    Null and empty texts are dropped. Rows without ``lang`` are excluded from training but are still
    classified, and duplicate rows get the same result. If no rows are labelled, every text that
    contains a letter is kept.
    """
    return language.drop_unidentified(docs, language.fit_language_model(docs))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents whose five-word shingles have a Jaccard similarity of at least 0.8.

    Each cluster keeps the document with the smallest id, and duplicate rows are reduced to one.
    Rows with a null id or no words are not clustered and are always kept.
    """
    return jaccard.drop_near_duplicates(docs, shingle_words=5, min_similarity=0.8)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII and secrets with placeholders and recompute ``n_chars``.

    All rows are kept, including duplicates. Empty text stays empty, and null text has a null count.
    """
    return pii.mask_pii(docs).withColumn("n_chars", F.length("text").cast("bigint"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source's share of words matches its target weight.

    A null source is treated as a separate source and sorts last. Null or empty text has zero words.
    Sampling is deterministic by id, so identical rows are sampled the same number of times.
    """
    return mixing.mix(docs, mixing.assign_round_robin_weights(docs, SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each chunk of each row, including duplicates, a position in a 2,048-token sequence.

    Null or empty text yields only the end token, and null ids are preserved. Chunks of equal length
    are ordered by content hash.
    """
    return build_packing_layout(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", drop_near_duplicates),
    ("personal_data", mask_personal_data),
    ("source_mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result in the shared directory."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialise(stage(spark, docs, sf_dir))
    return docs
