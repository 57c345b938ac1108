"""Test data mixing against hand-computed targets, sample sizes and inclusion probabilities."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from quotemill.llm.mixing import assign_round_robin_weights, mix, with_copy_counts
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_column_by_key, collect_rows


def test_weights_cycle_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a", "￿", "😀", None]
    df = create_documents_df(
        spark, [{"source": source} for source in sources[::-1] * 2]
    )
    weights = collect_column_by_key(
        assign_round_robin_weights(df, (1, 2, 3)), "source", "weight"
    )
    assert weights == dict(zip(sources, (1, 2, 3, 1, 2, 3)))


@pytest.mark.parametrize("broadcast_sources", [0, 10])
def test_excess_is_redistributed_and_each_source_is_close_to_target(
    spark, monkeypatch, broadcast_sources
):
    monkeypatch.setattr("quotemill.llm.mixing.BROADCAST_SOURCES", broadcast_sources)
    # Of the 20,000-word budget, "c" is capped at 300, then "b" at 6,900. The rest is split evenly.
    sizes_by_source = {
        "a": [1, 19] * 700,
        "b": [23] * 100,
        "c": [100, 0, None],
        None: [5, 31] * 100,
    }
    rows = [
        (source, size) for source, sizes in sizes_by_source.items() for size in sizes
    ]
    df = spark.createDataFrame(
        [(n, *row) for n, row in enumerate(rows)],
        "doc_id bigint, source string, size bigint",
    )
    weights_df = assign_round_robin_weights(df, (1, 2, 3))
    mixed_rows = collect_rows(with_copy_counts(df, weights_df).orderBy("doc_id"))

    targets = {doc["source"]: doc["target"] for doc in mixed_rows}
    assert targets == pytest.approx({"a": 6400, "b": 6900, "c": 300, None: 6400})
    sampled_sizes = Counter()
    copy_counts = defaultdict(set)
    for doc in mixed_rows:
        sampled_sizes[doc["source"]] += (doc["size"] or 0) * doc["copies"]
        copy_counts[doc["source"]].add(doc["copies"])
    assert copy_counts == {"a": {0, 1}, "b": {3}, "c": {3}, None: {1, 2}}
    assert (
        abs(sampled_sizes["a"] - 6400) <= 19 / 2
        and abs(sampled_sizes[None] - 6400) <= 31 / 2
    )
    if broadcast_sources:
        assert (
            collect_rows(
                with_copy_counts(df.repartition(3), weights_df).orderBy("doc_id")
            )
            == mixed_rows
        )


def test_sample_has_fixed_size_and_respects_unequal_probabilities(spark):
    df = spark.range(4000).selectExpr("id AS doc_id", "'a' AS source", "1 AS size")
    preference = F.col("doc_id") % 4 + 1
    mixed_df = with_copy_counts(
        df, assign_round_robin_weights(df, [1]), share=1.625, preference=preference
    )
    sampled_counts = dict(
        mixed_df.groupBy(preference).agg(F.sum(F.col("copies") - 1)).collect()
    )
    assert sum(sampled_counts.values()) == 2500 and sampled_counts[4] == 1000
    assert sampled_counts == pytest.approx({1: 250, 2: 500, 3: 750, 4: 1000}, abs=45)


def test_edge_case_rows_are_upsampled_unchanged(spark):
    duplicate_row = {"doc_id": None, "text": "two words"}
    df = with_conflicting_columns(
        create_documents_df(
            spark,
            [*EDGE_CASE_TEXTS, generate_text(1, 100_000), duplicate_row, duplicate_row],
        )
    )
    mixed_df = mix(df, assign_round_robin_weights(df, [1]), share=2)
    assert Counter(mixed_df.collect()) == Counter(df.collect() * 2)


def test_empty_input_returns_empty_mix(spark):
    df = create_documents_df(spark, [])
    assert mix(df, assign_round_robin_weights(df, [1])).isEmpty()
