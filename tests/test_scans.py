"""Test block-wise operators against plain Python loops and check their balance under skew."""

import random
import statistics
from collections import Counter, defaultdict
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from quotemill.operators.components import find_connected_components
from quotemill.operators.ranking import rank_alphabetically, top_overall, top_per_group
from quotemill.operators.scans import (
    as_of_join,
    compute_decayed_sums,
    compute_exact_median,
    with_running_aggregate,
    with_global_running_total,
    with_neighbours,
    with_row_positions,
)
from quotemill.operators.skew import (
    BLOCK_COLUMN,
    is_skewed,
    salted_join,
    with_blocks,
    with_group_aggregate,
)
from tests.support import collect_column_by_key, collect_rows, settings

NUM_ROWS = 3000


@pytest.fixture(scope="module")
def events():
    """Return skewed rows: a third share the same key and time. Some keys and values are null."""
    rng = random.Random(1)
    rows = []
    for i in range(NUM_ROWS):
        key = rng.choice(["hot", "b", "c", None])
        time = rng.randint(-500, 500)
        value = rng.choice([None, rng.randint(0, 10 * i)])
        rows.append((i * 17, *(("hot", 7) if i % 3 == 0 else (key, time)), value))
    return rows


@pytest.fixture(scope="module")
def table(spark, events):
    return spark.createDataFrame(
        events, "id bigint, key string, time bigint, value bigint"
    )


def test_blocks_preserve_order_and_stay_small_under_time_skew(table):
    rows = sorted(
        collect_rows(with_blocks(table, ["time", "id"])),
        key=lambda r: (r["time"], r["id"]),
    )
    blocks = [row[BLOCK_COLUMN] for row in rows]
    assert blocks == sorted(blocks)
    assert max(map(blocks.count, set(blocks))) < NUM_ROWS / 12


def test_is_skewed_requires_large_and_disproportionate_group(table):
    assert is_skewed(table, ["key", "time"])
    assert not is_skewed(table, ["id"])
    assert not is_skewed(table.filter("id < 1000"), ["key", "time"])
    assert not is_skewed(table.filter("false"), ["key"])


def test_salted_join_spreads_hot_key_across_partitions(table, events):
    keyed_df = table.filter("key IS NOT NULL")
    lookup_df = keyed_df.groupBy("key", "time").count().hint("merge")
    with settings(table.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        joined_df = salted_join(keyed_df, lookup_df, ["key", "time"])
        rows = collect_rows(joined_df.withColumn("task", F.spark_partition_id()))

    group_sizes = Counter((key, time) for _, key, time, _ in events)
    expected = [
        (row_id, group_sizes[key, time]) for row_id, key, time, _ in events if key
    ]
    assert sorted((row["id"], row["count"]) for row in rows) == expected
    assert (
        len({row["task"] for row in rows if (row["key"], row["time"]) == ("hot", 7)})
        > 3
    )


@pytest.mark.parametrize("last_id", [2000, NUM_ROWS * 17], ids=["even", "crowded"])
def test_group_aggregate_is_added_to_every_row(table, events, last_id):
    rows = [row for row in events if row[0] < last_id]
    first_id_by_time = {}
    expected = {
        row_id: first_id_by_time.setdefault(time, row_id) for row_id, _, time, _ in rows
    }
    result = with_group_aggregate(
        table.filter(F.col("id") < last_id), "first", F.min("id"), ["time"]
    )
    assert collect_column_by_key(result, "id", "first") == expected


@pytest.mark.parametrize("last_id", [2000, NUM_ROWS * 17], ids=["even", "crowded"])
def test_row_positions_count_preceding_and_following_rows(table, events, last_id):
    rows = [row for row in events if row[1] and row[0] < last_id]
    non_null_rows = [
        (key, time, row_id) for row_id, key, time, value in rows if value is not None
    ]
    expected = {
        row_id: [
            sum(k == key and (t, i) < (time, row_id) for k, t, i in non_null_rows),
            sum(k == key and (t, i) > (time, row_id) for k, t, i in non_null_rows),
        ]
        for row_id, key, time, _ in rows
    }
    keyed_df = table.filter(f"key IS NOT NULL AND id < {last_id}")
    positions_df = with_row_positions(
        keyed_df, F.isnotnull("value"), keys=["key"], order=["time", "id"]
    )
    result = positions_df.withColumn("sides", F.array("before", "after"))
    assert collect_column_by_key(result, "id", "sides") == expected


@pytest.mark.parametrize("inclusive", [True, False])
@pytest.mark.parametrize(("combine", "plain"), [(F.max, max), (F.sum, sum)])
def test_running_aggregate_matches_python_loop(
    table, events, combine, plain, inclusive
):
    expected, values_by_key = {}, defaultdict(list)
    for row_id, key, _, value in sorted(events, key=lambda row: (row[2], row[0])):
        preceding = list(values_by_key[key])
        values_by_key[key] += [] if value is None else [value]
        values = values_by_key[key] if inclusive else preceding
        expected[row_id] = plain(values) if values else None
    window_args = {"keys": ["key"], "order": ["time", "id"], "inclusive": inclusive}
    result = with_running_aggregate(
        table, "so_far", combine, F.col("value"), **window_args
    )
    assert collect_column_by_key(result, "id", "so_far") == expected


def test_running_total_accumulates_across_range_partitions(table, events):
    with settings(
        table.sparkSession, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result = with_global_running_total(table, "total", F.col("time"), "id")
    expected = zip([row[0] for row in events], accumulate(row[2] for row in events))
    assert collect_column_by_key(result, "id", "total") == dict(expected)


def test_as_of_join_matches_latest_fact_at_or_before_probe_time(table, events):
    facts = [row for row in events if row[0] % 2 and row[1]]
    expected = {
        row_id: max(
            [(t, i) for i, k, t, _ in facts if k == key and t <= time] or [(0, None)]
        )[1]
        for row_id, key, time, _ in events
    }
    joined_df = as_of_join(
        table,
        table.filter("id % 2 = 1 AND key IS NOT NULL"),
        "fact",
        F.struct("time", F.col("id").alias("fact_id")),
        key="key",
        probe_time=F.col("time"),
        fact_time=F.col("time"),
    )
    assert (
        collect_column_by_key(joined_df.select("id", "fact.fact_id"), "id", "fact_id")
        == expected
    )


def test_decayed_sums_retain_large_term_over_long_series(spark):
    rng = random.Random(2)
    terms = [1e250 if i == 3 else rng.uniform(1, 2) for i in range(9000)]
    decays = {"fast": 0.8, "slow": 25 / 27}
    rows = [("a", i, i // 70, term, term) for i, term in enumerate(terms)]
    df = spark.createDataFrame(
        rows, "key string, no bigint, step int, fast double, slow double"
    )
    result = compute_decayed_sums(df, decays, key="key", position="no", step="step")
    for name, decay in decays.items():
        total, expected = 0.0, {}
        for i, term in enumerate(terms):
            expected[i // 70] = total = total * decay + term
        assert collect_column_by_key(result, "step", name) == pytest.approx(
            expected, rel=1e-11
        )


def test_exact_median_from_histogram(spark):
    rng = random.Random(3)
    rows = [
        (rng.choice("abcdef"), rng.randint(0, 400) / 4, rng.randint(1, 3))
        for _ in range(900)
    ]
    rows += [("single", 5.0, 1), ("far apart", 0.0, 2), ("far apart", 100.0, 2)]
    values_by_key = defaultdict(list)
    for key, value, count in rows:
        values_by_key[key] += [value] * count
    histogram_df = spark.createDataFrame(rows, "key string, value double, n bigint")
    medians = collect_column_by_key(
        compute_exact_median(histogram_df, "key", "value", "n"), "key", "median"
    )
    assert medians == {
        key: statistics.median(sample) for key, sample in values_by_key.items()
    }


def test_top_rows_per_group_and_overall(table, events):
    ranked = sorted(events, key=lambda row: (row[2], row[0]), reverse=True)
    hot_key_ids = [row[0] for row in ranked if row[1] == "hot"]
    per_group_df = top_per_group(
        table.repartition(20), ["key"], ["time", "id"], 400, "rank"
    )
    assert collect_column_by_key(
        per_group_df.filter("key = 'hot'"), "rank", "id"
    ) == dict(enumerate(hot_key_ids[:400], 1))
    overall = collect_column_by_key(
        top_overall(table, ["time", "id"], 5, "rank"), "rank", "id"
    )
    assert overall == {rank: row[0] for rank, row in enumerate(ranked[:5], 1)}


def test_alphabetical_rank_uses_code_point_order(spark):
    names = ["A", "AB", "ABC", "AC", " A", "a", "Ø", "Ａ", "😀", "😀a"]
    df = spark.createDataFrame([(name,) for name in names], "name string")
    names_by_rank = collect_column_by_key(
        rank_alphabetically(df, "name", "no"), "no", "name"
    )
    assert names_by_rank == dict(enumerate(sorted(names), 1))


def test_connected_components_handle_long_chains_cliques_and_duplicate_edges(spark):
    shuffled = random.Random(4).sample(range(100, 160), 60)
    edges = [(i, i + 1) for i in range(60)] + list(zip(shuffled, shuffled[1:]))
    edges += [(a, b) for a in range(200, 208) for b in range(200, 208)] + [
        (301, 300),
        (300, 301),
    ]
    roots_df = find_connected_components(
        spark.createDataFrame(edges, "a int, b int"), "a", "b"
    )
    nodes = {node for edge in edges for node in edge}
    assert collect_column_by_key(roots_df, "node", "root") == {
        node: node // 100 * 100 for node in nodes if node % 100
    }


def test_neighbours_span_chunk_boundaries(table, events):
    result = with_neighbours(
        table, "around", F.col("id"), 2, 1, ["key"], ["time", "id"]
    )
    expected = {}
    for key in {row[1] for row in events}:
        ids = [
            row[0] for row in sorted(events, key=lambda row: row[2]) if row[1] == key
        ]
        expected |= {row_id: ids[max(0, i - 2) : i + 2] for i, row_id in enumerate(ids)}
    assert collect_column_by_key(result, "id", "around") == expected
