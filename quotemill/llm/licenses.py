"""License text detection using diagonal voting from sequence search (Wilbur and Lipman, 1983).

Each word trigram in a document is hashed and joined to an index of template trigrams. Each hit
votes for a diagonal: its document position minus its template position. An exact copy puts all its
votes on one diagonal, and each inserted or deleted word shifts subsequent hits to an adjacent one.
Nearby diagonals are merged into a band, which is scored by how much of the template its hits cover
in order.
"""

import re
import string
from collections.abc import Iterator, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotemill.llm.license_templates import TEMPLATES, LicenseTemplate

NGRAM_WORDS = 3
# Maximum gap between diagonals in a band, i.e. the most consecutive words inserted or deleted.
MAX_DRIFT = 6
MIN_SCORE = 0.75
# Cap the size of the template index because it is broadcast.
MAX_TEMPLATE_NGRAMS = 1_000_000

# Words are delimited by ASCII control characters, whitespace and punctuation.
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def find_license_matches(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_score: float = MIN_SCORE,
    max_drift: int = MAX_DRIFT,
) -> DataFrame:
    """Return ``doc_id``, ``n_words`` and the license ``matches`` for each row.

    Each match has ``first_word`` and ``end_word`` (zero-based, end exclusive), a ``template``
    index, a ``label`` and a ``score``. The score is the number of template words matched in order,
    divided by the template or span length, whichever is greater. Matching ignores ASCII case and
    punctuation. Null or empty text has no words and no matches. Rows with a null or duplicate ID
    are each matched on their own text; other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    row_key = F.struct("doc_id", F.xxhash64("text").alias("text_hash")).alias("row")
    hits = _find_ngram_hits(documents.select(row_key, text.alias("text")), templates)
    spans = _select_best_chains(_group_hits_into_bands(hits, max_drift)).filter(
        F.col("score") >= min_score
    )
    match = F.struct("first_word", "end_word", "template", "label", "score")
    matches = spans.groupBy("row").agg(
        F.sort_array(F.collect_list(match)).alias("matches")
    )
    return (
        documents.select(
            row_key,
            F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("bigint").alias("n_words"),
        )
        .join(matches, "row", "left")
        .select(
            "row.doc_id", "n_words", F.coalesce("matches", F.array()).alias("matches")
        )
    )


def _find_ngram_hits(
    texts: DataFrame, templates: Sequence[LicenseTemplate]
) -> DataFrame:
    """Return every pair of document and template positions whose n-gram hashes match."""
    entries = [
        entry
        for template_id, template in enumerate(templates)
        for entry in _iter_template_ngrams(template_id, template)
    ]
    if len(entries) > MAX_TEMPLATE_NGRAMS:
        raise ValueError(
            f"the templates have more than {MAX_TEMPLATE_NGRAMS} runs of words"
        )
    template_index = texts.sparkSession.createDataFrame(
        entries,
        "wording struct<template: int, label: string, size: int, key_grams: int, exact: boolean>, "
        "place int, in_key boolean, expected array<string>",
    )
    lowercase_text = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    ngram_count = F.greatest(F.size("words") - NGRAM_WORDS + 1, F.lit(0))
    shifted_words = (
        F.slice("words", i + 1, ngram_count).alias(f"word{i}")
        for i in range(NGRAM_WORDS)
    )
    ngram_cols = [F.col(f"gram.word{i}") for i in range(NGRAM_WORDS)]
    return (
        texts.select(
            "row",
            F.regexp_extract_all(lowercase_text, F.lit(_WORD_PATTERN), 0).alias(
                "words"
            ),
        )
        .select(
            "row", F.posexplode(F.arrays_zip(*shifted_words)).alias("position", "gram")
        )
        .join(
            F.broadcast(template_index),
            F.xxhash64(*ngram_cols) == F.xxhash64("expected"),
        )
        .select(
            "row",
            "wording",
            (F.col("position") - F.col("place")).alias("diagonal"),
            F.struct(
                "position",
                "place",
                "in_key",
                (F.array(*ngram_cols) == F.col("expected")).alias("same"),
            ).alias("hit"),
        )
    )


def _iter_template_ngrams(
    template_id: int, template: LicenseTemplate
) -> Iterator[tuple]:
    words = _split_words(template.text)
    key = _split_words(template.key or template.text)
    key_starts = [
        start for start in range(len(words)) if words[start : start + len(key)] == key
    ]
    if len(key) < NGRAM_WORDS or not key_starts:
        raise ValueError(
            f"{template.label}: a template must hold a key of {NGRAM_WORDS} words"
        )
    key_positions = range(key_starts[0], key_starts[0] + len(key) - NGRAM_WORDS + 1)
    metadata = (
        template_id,
        template.label,
        len(words),
        len(key_positions),
        template.key is None,
    )
    for position in range(len(words) - NGRAM_WORDS + 1):
        yield metadata, position, position in key_positions, words[
            position : position + NGRAM_WORDS
        ]


def _split_words(text: str) -> list[str]:
    return re.findall(_WORD_PATTERN, text.encode().lower().decode())


def _group_hits_into_bands(hits: DataFrame, max_drift: int) -> DataFrame:
    """Group hits on nearby diagonals into bands. Each group is limited to a single document."""
    diagonals = (
        hits.repartition("row")
        .groupBy("row", "wording", "diagonal")
        .agg(F.collect_set("hit").alias("votes"))
    )
    diagonal_window = Window.partitionBy("row", "wording").orderBy("diagonal")
    gap = F.col("diagonal") - F.lag("diagonal").over(diagonal_window)
    return (
        diagonals.withColumn(
            "opens", gap > F.when(F.col("wording.exact"), 0).otherwise(max_drift)
        )
        .withColumn("band", F.count_if("opens").over(diagonal_window))
        .groupBy("row", "wording", "band")
        .agg(F.sort_array(F.flatten(F.collect_list("votes"))).alias("votes"))
        .filter(F.size("votes") >= F.col("wording.key_grams"))
    )


def _select_best_chains(bands: DataFrame) -> DataFrame:
    """Return each band's best chain of hits, provided it covers the template's full key phrase."""
    verified_hits = F.filter("votes", lambda hit: hit["same"])
    empty_chains = F.array().cast(
        "array<struct<key_grams: int, covered: int, first: int, position: int, place: int>>"
    )
    best_chain = F.array_max(F.aggregate(verified_hits, empty_chains, _extend_chains))
    end = F.col("chain.position") + NGRAM_WORDS
    max_length = F.greatest("wording.size", end - F.col("chain.first"))
    return (
        bands.select("row", "wording", F.explode(F.array(best_chain)).alias("chain"))
        .filter(F.col("chain.key_grams") == F.col("wording.key_grams"))
        .select(
            "row",
            F.col("chain.first").cast("bigint").alias("first_word"),
            end.cast("bigint").alias("end_word"),
            "wording.template",
            "wording.label",
            (F.col("chain.covered") / max_length).alias("score"),
        )
    )


def _extend_chains(chains: Column, hit: Column) -> Column:
    """Extend ``chains`` with ``hit``, keeping the best chain ending at each template position."""

    def build_chain(key_grams: Column, covered: Column, start: Column) -> Column:
        return F.struct(
            (key_grams + hit["in_key"].cast("int")).alias("key_grams"),
            covered.alias("covered"),
            start.alias("first"),
            hit["position"].alias("position"),
            hit["place"].alias("place"),
        )

    def extend_chain(chain: Column) -> Column:
        deltas = (hit[name] - chain[name] for name in ("position", "place"))
        gain = F.least(*deltas, F.lit(NGRAM_WORDS))
        extended_chain = build_chain(
            chain["key_grams"], chain["covered"] + gain, chain["first"]
        )
        return F.when(gain > 0, extended_chain).when(
            chain["place"] == hit["place"], chain
        )

    single_hit_chain = build_chain(F.lit(0), F.lit(NGRAM_WORDS), hit["position"])
    best_chain = F.greatest(
        F.array_max(F.transform(chains, extend_chain)), single_hit_chain
    )
    return F.array_append(
        F.filter(chains, lambda chain: chain["place"] != hit["place"]), best_chain
    )
