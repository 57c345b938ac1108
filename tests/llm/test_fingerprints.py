"""Test the algebraic properties of fingerprints."""

import pytest
from pyspark.sql import functions as F

from quotemill.llm.fingerprints import (
    aggregate_fingerprints,
    subtract_fingerprint,
    fingerprint,
    add_fingerprint,
    estimate_jaccard,
    with_fingerprint,
)
from tests.llm.corpus import (
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import get_physical_plan

ZERO_FINGERPRINT = "0" * 512


def fingerprint_literal(text: str | None):
    return fingerprint(F.lit(text))


def test_fingerprints_are_equal_iff_paragraph_multisets_are_equal(spark):
    equivalence_classes = [
        [None, "", "\n\r\n"],
        ["a\nb\né😀", "é😀\n\na\r\nb\n"],
        ["a\nb"],
        ["a\na\nb", "a\nb\na", "a\nb\na"],
        ["a b"],
        ["a\n" * 2**16],
        [generate_text(1, 200_000)],
    ]
    rows = [
        {"text": text, "n_chars": n}
        for n, texts in enumerate(equivalence_classes)
        for text in texts
    ]
    df = with_conflicting_columns(create_documents_df(spark, rows)).withColumn(
        "fingerprint", F.lit(1)
    )
    result_df = with_fingerprint(df.repartition(2))
    pairs = {(row.n_chars, row.fingerprint) for row in result_df.collect()}
    assert (
        len(pairs)
        == len(dict(pairs))
        == len(set(dict(pairs).values()))
        == len(equivalence_classes)
    )
    assert dict(pairs)[0] == ZERO_FINGERPRINT
    assert "Python" not in get_physical_plan(result_df)


def test_paragraphs_can_be_added_and_removed_incrementally(spark):
    checks_df = spark.range(1).select(
        add_fingerprint(fingerprint_literal("a\nb"), fingerprint_literal("c\na"))
        == fingerprint_literal("a\na\nb\nc"),
        subtract_fingerprint(fingerprint_literal("a\nb\nc"), fingerprint_literal("b"))
        == fingerprint_literal("c\na"),
        add_fingerprint(
            subtract_fingerprint(fingerprint_literal("a"), fingerprint_literal("b")),
            fingerprint_literal("b"),
        )
        == fingerprint_literal("a"),
    )
    assert list(checks_df.first()) == [True] * 3


def test_jaccard_estimate_tracks_paragraph_overlap(spark):
    def fingerprint_lines(start: int, end: int):
        return fingerprint_literal(
            "\n".join(f"line {number}" for number in range(start, end))
        )

    pairs = [
        (fingerprint_lines(0, 10), fingerprint_lines(start, start + 10))
        for start in (0, 1, 5, 10)
    ]
    pairs += [
        (fingerprint_literal(None), fingerprint_literal("")),
        (fingerprint_literal(""), fingerprint_literal("a")),
    ]
    estimates = (
        spark.range(1).select(*(estimate_jaccard(*pair) for pair in pairs)).first()
    )
    assert estimates[1:3] == pytest.approx((9 / 11, 1 / 3), abs=0.15)
    assert (estimates[0], *estimates[3:]) == (1, 0, 1, 0)


def test_jaccard_estimate_is_accurate_across_text_lengths(spark):
    def generate_lines(seed: int, start: int, size: int) -> str:
        return "\n".join(
            f"line {number} of {seed}" for number in range(start, start + size)
        )

    rows = [
        (size, *(generate_lines(seed, start, size) for start in (0, size // 4, size)))
        for size in (4, 40, 400, 4000)
        for seed in range(20)
    ]
    df = spark.createDataFrame(rows, "size int, text string, near string, far string")
    near_similarity, far_similarity = (
        estimate_jaccard(fingerprint(F.col("text")), fingerprint(F.col(name)))
        for name in ("near", "far")
    )
    errors = (
        df.groupBy("size")
        .agg(F.avg(F.abs(near_similarity - 3 / 5)), F.avg(far_similarity))
        .collect()
    )
    assert sorted(size for size, *mean_errors in errors if max(mean_errors) < 0.1) == [
        4,
        40,
        400,
        4000,
    ]


def test_jaccard_estimate_is_null_for_null_fingerprint(spark):
    assert (
        spark.range(1)
        .select(estimate_jaccard(F.lit(None).cast("string"), fingerprint_literal("a")))
        .first()[0]
        is None
    )


def test_corpus_fingerprint_is_independent_of_document_boundaries(spark):
    def fingerprint_corpus(*texts: str) -> str:
        return aggregate_fingerprints(
            with_fingerprint(create_documents_df(spark, texts))
        ).first()[0]

    assert (
        fingerprint_corpus("a\nb", "c", "a")
        == fingerprint_corpus("c\na\na\nb")
        != fingerprint_corpus("a\nb\nc")
    )
    assert fingerprint_corpus() == ZERO_FINGERPRINT
