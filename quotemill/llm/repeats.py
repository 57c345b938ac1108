"""Find and remove long repeated byte strings with a partitioned suffix array.

Texts are split into fragments such that all occurrences of a window share a bucket (see
:mod:`quotemill.llm.fragments`). Singleton buckets are dropped and identical fragments are
deduplicated before any of their text is fetched. Each bucket then gets an enhanced suffix array,
whose LCP interval tree yields the maximal repeats with all their occurrences (see
:mod:`quotemill.llm.suffix_array`).

A bucket with too many distinct fragments, such as at the edges of a passage quoted by a third of
the corpus, is split further and processed recursively. Nothing is capped or sampled.

Word-level repeats are found by the same search, after replacing each word with a fixed-width hash.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quotemill.llm.fragments import (
    split_into_fragments,
    refine_fragments,
    count_anchor_offsets,
)
from quotemill.llm.suffix_array import Fragment, maximal_repeats
from quotemill.llm.tasks import materialise
from quotemill.operators.skew import salted_join, with_group_aggregate

MIN_BYTES = 400
MAX_BUCKET_FRAGMENTS = 500

# Refinement factor for the fragments of an oversized bucket.
_FAN_OUT = 7
_MATCH_COLUMNS = ("bucket", "digest", "offset", "length", "repeat")
_BATCH_ROWS = 10_000
_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_WORD_HASH_BYTES = 6

# Maps a bucket's fragments to (fragment index, offset, length, repeat id) rows.
RepeatFinder = Callable[[Sequence[Fragment], int], Iterator[tuple[int, int, int, int]]]


def remove_repeated_substrings(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_fragments: int = MAX_BUCKET_FRAGMENTS,
    passage_words: int | None = None,
) -> DataFrame:
    """Remove every byte covered by a substring of ``min_bytes`` that occurs more than once.

    Returns one row per document with ``doc_id``, ``n_bytes``, the removed ``spans`` (maximal runs,
    with ``start`` and exclusive ``end`` in UTF-8 bytes) and the ``kept`` bytes. All occurrences are
    removed, including those that overlap or repeat within a single text.

    A quoted passage is missed if its words are short or its line breaks differ. If
    ``passage_words`` is set, the ``passages`` column lists the maximal runs covered by repeated
    sequences of that many words. Words are delimited by ASCII whitespace, and ``start`` and ``end``
    are word offsets. These passages are only reported; they do not affect what is removed.

    Null text is treated as empty. Each row is a separate document, even if its id is null or not
    unique, so a duplicate row counts as a repeat. Other columns are ignored.
    """
    texts = _build_keyed_texts(documents)
    byte_spans = _merge_spans(
        _find_occurrences(texts, min_bytes, max_bucket_fragments, _iter_covered_spans)
    )
    starts, ends = (F.coalesce(name, F.array()) for name in ("starts", "ends"))
    spans = F.arrays_zip(starts.alias("start"), ends.alias("end"))
    n_bytes = F.length("text").cast("bigint")
    retained_segments = F.zip_with(
        F.array_prepend(ends, F.lit(0).cast("bigint")),
        F.array_append(starts, n_bytes),
        lambda start, end: F.substring("text", start + 1, end - start).cast("string"),
    )
    result = texts.join(materialise(byte_spans), "owner", "left").select(
        "owner",
        "owner.doc_id",
        n_bytes.alias("n_bytes"),
        spans.alias("spans"),
        F.array_join(retained_segments, "").cast("binary").alias("kept"),
    )
    if passage_words is not None:
        word_spans = _merge_spans(
            _find_repeated_word_spans(texts, passage_words, max_bucket_fragments)
        )
        result = result.join(materialise(word_spans), "owner", "left").withColumn(
            "passages", spans
        )
    return result.drop("owner", "starts", "ends")


def find_repeat_groups(
    documents: DataFrame,
    min_bytes: int = MIN_BYTES,
    max_bucket_fragments: int = MAX_BUCKET_FRAGMENTS,
) -> DataFrame:
    """Return ``repeat``, ``length``, ``doc_id`` and ``start`` for each occurrence of a repeat.

    The occurrences cover the bytes that :func:`remove_repeated_substrings` removes, with the same
    handling of nulls and duplicate rows. A repeat is maximal within its fragment, and is extended
    across subsequent fragments for as long as it has the same occurrences.
    """
    occurrences = _find_occurrences(
        _build_keyed_texts(documents),
        min_bytes,
        max_bucket_fragments,
        _iter_repeat_occurrences,
    )
    occurrences = materialise(
        with_group_aggregate(
            materialise(occurrences), "first", F.min("start"), ["repeat"]
        )
    )
    # Two repeats share a fingerprint if their occurrences differ only by a constant offset.
    fingerprint = F.sum(
        F.xxhash64("owner", F.col("start") - F.col("first")).cast("decimal(28,0)")
    )
    pattern_window = Window.partitionBy("pattern").orderBy("first", "repeat")
    prev_max_end = F.max("end").over(
        pattern_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    merged_repeats = (
        occurrences.groupBy(
            "repeat", "first", (F.col("first") + F.col("length")).alias("end")
        )
        .agg(fingerprint.alias("pattern"))
        .withColumn("opens", F.col("first") > prev_max_end)
        .withColumn("chain", F.count_if("opens").over(pattern_window))
        .groupBy("pattern", "chain")
        .agg(
            F.min(F.struct("first", "repeat"))["repeat"].alias("repeat"),
            (F.max("end") - F.min("first")).alias("length"),
        )
    )
    return salted_join(occurrences.drop("length"), merged_repeats, ["repeat"]).select(
        "repeat", "length", "owner.doc_id", "start"
    )


def _build_keyed_texts(documents: DataFrame) -> DataFrame:
    """Return texts as bytes, keyed by id and text hash to distinguish rows that share an id."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    owner_key = F.struct(
        F.col("doc_id").cast("bigint").alias("doc_id"), F.hash(text).alias("check")
    )
    return documents.select(owner_key.alias("owner"), text.alias("text"))


def _merge_spans(spans: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent spans into ``starts`` and ``ends`` arrays per ``owner``."""
    endpoints = spans.groupBy("owner").agg(
        F.sort_array(F.collect_list("start")).alias("starts"),
        F.sort_array(F.collect_list(F.col("start") + F.col("length"))).alias("ends"),
    )
    # A new merged span starts only after all earlier spans have ended.
    return endpoints.selectExpr(
        "owner",
        "filter(starts, (start, no) -> nvl(start > get(ends, no - 1), true)) AS starts",
        "filter(ends, (end, no) -> nvl(end < get(starts, no + 1), true)) AS ends",
    )


def _find_repeated_word_spans(
    texts: DataFrame, min_words: int, max_bucket_fragments: int
) -> DataFrame:
    """Return ``owner``, ``start`` and ``length`` (in words) for repeats of ``min_words`` or more."""
    hashed_texts = texts.withColumn("text", _hash_words(F.col("text").cast("string")))
    byte_spans = _find_occurrences(
        hashed_texts,
        min_words * _WORD_HASH_BYTES,
        max_bucket_fragments,
        _iter_covered_spans,
    )
    # Hashes of different words can share a prefix or suffix, so count only complete hashes.
    start = F.ceil(F.col("start") / _WORD_HASH_BYTES)
    end = F.floor((F.col("start") + F.col("length")) / _WORD_HASH_BYTES)
    return byte_spans.select(
        "owner", start.alias("start"), (end - start).alias("length")
    )


def _hash_words(text: Column) -> Column:
    """Concatenate the fixed-width hashes of the text's words into a binary value."""

    def hash_to_hex(word: Column) -> Column:
        truncated_hash = F.shiftrightunsigned(
            F.xxhash64(word), 64 - 8 * _WORD_HASH_BYTES
        )
        return F.lpad(F.hex(truncated_hash), 2 * _WORD_HASH_BYTES, "0")

    words = F.regexp_extract_all(text, F.lit(_WORD_PATTERN), 0)
    return F.unhex(F.array_join(F.transform(words, hash_to_hex), ""))


def _find_occurrences(
    texts: DataFrame,
    window: int,
    max_bucket_fragments: int,
    find_repeats: RepeatFinder,
    n_anchor_offsets: int | None = None,
) -> DataFrame:
    """Return the matches of ``find_repeats`` as ``owner``, ``start``, ``length`` and ``repeat``.

    ``n_anchor_offsets`` is set in recursive calls, where texts are fragments of oversized buckets.
    """
    fragment_refs = materialise(
        refine_fragments(texts, window, n_anchor_offsets)
        if n_anchor_offsets
        else split_into_fragments(texts, window)
    )
    n_anchor_offsets = n_anchor_offsets or count_anchor_offsets(window)
    candidate_buckets = (
        fragment_refs.groupBy("bucket")
        .agg(F.sum("copies").alias("all"))
        .filter("all > 1")
        .drop("all")
    )
    fragment_refs = materialise(
        salted_join(fragment_refs, materialise(candidate_buckets), ["bucket"])
    )
    fragments = materialise(_deduplicate_fragments(fragment_refs, texts))
    oversized_buckets = materialise(
        fragments.groupBy("bucket")
        .count()
        .filter(F.col("count") > max_bucket_fragments)
    )
    if n_anchor_offsets == 1 or oversized_buckets.isEmpty():
        matches = _scan_buckets(fragments, window, find_repeats)
    else:
        flagged_fragments = salted_join(
            fragments, oversized_buckets, ["bucket"], "left"
        )
        fragments_to_refine = materialise(
            flagged_fragments.filter(F.col("count").isNotNull())
        )
        refined_matches = _find_occurrences(
            fragments_to_refine,
            window,
            max_bucket_fragments,
            find_repeats,
            math.ceil(n_anchor_offsets / _FAN_OUT),
        )
        matches = _scan_buckets(
            flagged_fragments.filter(F.col("count").isNull()), window, find_repeats
        ).union(
            refined_matches.select(
                "owner.bucket", "owner.digest", "start", "length", "repeat"
            )
        )
    locations = fragment_refs.select("bucket", "digest", "owner", "start")
    return salted_join(
        locations, materialise(matches), ["bucket", "digest"]
    ).selectExpr("owner", "start + offset AS start", "length", "repeat")


def _deduplicate_fragments(fragment_refs: DataFrame, texts: DataFrame) -> DataFrame:
    """Return one row per distinct fragment, with its ``text`` and its own ``owner`` key."""
    representative = F.min(F.struct("owner", "start", "length", "anchor")).alias(
        "example"
    )
    return (
        fragment_refs.groupBy("bucket", "digest")
        .agg(F.sum("copies").alias("copies"), representative)
        .select("bucket", "digest", "copies", "example.*")
        .join(texts.select("owner", "text"), "owner")
        .select(
            F.struct("bucket", "digest").alias("owner"),
            *("bucket", "length", "anchor", "copies"),
            F.substring("text", F.col("start") + 1, F.col("length")).alias("text"),
        )
    )


def _scan_buckets(
    fragments: DataFrame, window: int, find_repeats: RepeatFinder
) -> DataFrame:
    def iter_matches(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, ...]]:
        for bucket, bucket_rows in groupby(_iter_rows(batches), itemgetter(0)):
            bucket_rows = list(bucket_rows)
            for fragment_idx, *span in find_repeats(
                [Fragment(*row[2:]) for row in bucket_rows], window
            ):
                yield bucket, bucket_rows[fragment_idx][1], *span

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = iter_matches(batches)
        while chunk := list(islice(matches, _BATCH_ROWS)):
            yield pa.record_batch(list(np.array(chunk, np.int64).T), _MATCH_COLUMNS)

    return (
        fragments.select("bucket", "owner.digest", *Fragment._fields)
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(
            scan_partition, ", ".join(f"{name} bigint" for name in _MATCH_COLUMNS)
        )
    )


def _iter_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(
            *(
                column.to_numpy(zero_copy_only=False).tolist()
                for column in batch.columns
            )
        )


def _iter_repeat_occurrences(
    fragments: Sequence[Fragment], window: int
) -> Iterator[tuple]:
    """Yield every occurrence of every maximal repeat, identified by a hash of its bytes."""
    for anchor_offset, length, members in maximal_repeats(fragments, window):
        text, anchor, _ = fragments[members[0]]
        repeat_id = xxh3_64_intdigest(text[anchor - anchor_offset :][:length]) - 2**63
        for fragment_idx in set(members):
            yield fragment_idx, fragments[
                fragment_idx
            ].anchor - anchor_offset, length, repeat_id


def _iter_covered_spans(fragments: Sequence[Fragment], window: int) -> Iterator[tuple]:
    """Yield the single span covered by each fragment's repeats, which all contain its anchor."""
    left_extents, right_extents = {}, {}
    for anchor_offset, length, members in maximal_repeats(fragments, window):
        for fragment_idx in members:
            left_extents.setdefault(fragment_idx, anchor_offset)
            if right_extents.get(fragment_idx, 0) < length - anchor_offset:
                right_extents[fragment_idx] = length - anchor_offset
    for fragment_idx, anchor_offset in left_extents.items():
        yield fragment_idx, fragments[
            fragment_idx
        ].anchor - anchor_offset, anchor_offset + right_extents[fragment_idx], 0
