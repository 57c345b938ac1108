"""Test estimates against exact results, and models against brute force and held-out data."""

import bisect
import random
from itertools import product

import numpy as np
import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quotemill.operators import behaviour, estimates, forecasts
from quotemill.plans import tuning
from quotemill.sources.inputs import read_table
from quotemill.sources.tables import KeyedTable
from tests.support import (
    timestamp_at,
    collect_column_by_key,
    create_input_df,
    collect_rows,
    run_sql,
    make_tick,
    write_tables,
)

FEATURE_COLUMNS = ("activity", "avg_volatility", "spike_share")


@pytest.fixture(params=["sample_dir", "odd_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(row: dict, sorted_values: list, **quantiles: float) -> None:
    """Assert that each estimate is an input value with a rank error of at most 0.5% plus one."""
    assert row["tick_count"] == len(sorted_values)
    for name, quantile in quantiles.items():
        min_rank = bisect.bisect_left(sorted_values, row[name]) + 1
        max_rank = bisect.bisect(sorted_values, row[name])
        tolerance = 0.005 * len(sorted_values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= quantile * len(sorted_values)
            <= max_rank + tolerance
        )


def test_feed_latency_quantiles(spark, data_dir):
    sql = """SELECT source, arrived_at::DATE AS day,
        list_sort(list(floor((epoch_us(arrived_at) - epoch_us(event_time)) / 1000))) AS delays
        FROM ticks GROUP BY ALL"""
    exact = {
        (row["source"], row["day"]): row["delays"]
        for row in collect_rows(run_sql(data_dir, sql))
    }
    for row in collect_rows(tuning.approx_feed_latency(spark, data_dir)):
        delays = exact.pop((row["source"], row["arrival_date"]))
        assert_quantiles(row, delays, p50_ms=0.5, p95_ms=0.95, p99_ms=0.99)
        assert row["max_ms"] == delays[-1]
    assert not exact


def test_change_quantiles(spark, data_dir):
    sql = """SELECT symbol, list_sort(list(abs(price_change))) AS sizes FROM ticks
        WHERE symbol <> '' AND isfinite(price_change) AND price_change <> 0 GROUP BY ALL"""
    exact = {
        row["symbol"]: row["sizes"] for row in collect_rows(run_sql(data_dir, sql))
    }
    for row in collect_rows(tuning.approx_change_quantiles(spark, data_dir)):
        abs_changes = exact.pop(row["symbol"])
        assert_quantiles(row, abs_changes, p50=0.5, p90=0.9, p99=0.99)
        assert row["above_movement"] == sum(change > 1.5 for change in abs_changes)
        assert row["above_spike"] == sum(change > 2.5 for change in abs_changes)
    assert not exact


def test_distinct_counts_are_within_five_percent(spark, data_dir):
    sql = """SELECT coalesce(day, 'all') AS span, count(*) AS tick_count,
        count(DISTINCT symbol) AS symbols,
        count(DISTINCT (symbol, event_time, source)) AS price_keys
        FROM (SELECT *, event_time::DATE::VARCHAR AS day FROM ticks)
        WHERE symbol <> '' AND isfinite(price) AND price > 0 GROUP BY ROLLUP (day) ORDER BY span"""
    estimated = collect_rows(
        tuning.approx_distinct_counts(spark, data_dir).orderBy("span")
    )
    for row, exact in zip(estimated, collect_rows(run_sql(data_dir, sql)), strict=True):
        assert (row.pop("span"), row["tick_count"]) == (
            exact.pop("span"),
            exact["tick_count"],
        )
        assert row == pytest.approx(exact, rel=0.05)


def test_stored_sketches_estimate_date_range_without_raw_ticks(spark, tmp_path):
    symbols_by_day = ["AB", "BC", "CD", "XYZ"]
    ticks = [
        make_tick(0, day * 86_400, symbol=symbol)
        for day in range(4)
        for symbol in symbols_by_day[day]
    ]
    tuning.approx_distinct_counts(
        spark, write_tables(tmp_path, ticks=ticks), f"{tmp_path}/out"
    )
    sketches_df = KeyedTable(spark, f"{tmp_path}/out", tuning.DAILY_SKETCHES).read()
    in_range_df = sketches_df.filter("event_date BETWEEN '2025-03-01' AND '2025-03-02'")
    assert estimates.estimate_distinct_counts(in_range_df).collect() == [(4, 3, 4)]


def test_distinct_estimates_ignore_duplicates_and_order_beyond_sketch_size(spark):
    ticks_df = spark.range(150_000).selectExpr(
        "'AAA' AS symbol",
        "1d AS price",
        "timestamp_seconds(id) AS event_time",
        "'s' AS source",
    )
    baseline_estimate, estimate_with_duplicates = (
        estimates.estimate_distinct_counts(estimates.build_daily_sketches(df))
        .first()
        .price_keys
        for df in (ticks_df, ticks_df.union(ticks_df.limit(50_000)).repartition(5))
    )
    assert (
        baseline_estimate
        == estimate_with_duplicates
        == pytest.approx(150_000, rel=0.05)
    )


def get_scaled_features_and_labels(clusters_df) -> tuple[np.ndarray, np.ndarray]:
    rows = collect_rows(clusters_df.orderBy("symbol"))
    features = np.array([[row[name] for name in FEATURE_COLUMNS] for row in rows])
    return (features - features.mean(0)) / features.std(0), np.array(
        [row["cluster_no"] for row in rows]
    )


def compute_inertia(features: np.ndarray, labels: np.ndarray) -> float:
    return sum(
        features[labels == label].var(0).sum() * (labels == label).sum()
        for label in set(labels)
    )


def test_cluster_inertia_is_close_to_brute_force_optimum(spark):
    rng = random.Random(6)
    ticks = [
        make_tick(0, 0, symbol=f"S{i}", price_change=rng.gauss(0, 1 + i % 4))
        for i in range(8)
        for _ in range(rng.randint(5, 80))
    ]
    features, labels = get_scaled_features_and_labels(
        behaviour.cluster_symbols_by_behaviour(create_input_df(spark, "ticks", ticks))
    )
    min_inertia = min(
        compute_inertia(features, np.array([0, *other_labels]))
        for other_labels in product(range(4), repeat=7)
    )
    assert set(labels) == {0, 1, 2, 3}
    assert compute_inertia(features, labels) <= 1.25 * min_inertia


def test_clustering_converges_and_is_deterministic(spark, sample_dir):
    features, labels = get_scaled_features_and_labels(
        tuning.symbol_behaviour_clusters(spark, sample_dir)
    )
    centroids = np.array([features[labels == label].mean(0) for label in range(4)])
    assert (
        np.linalg.norm(features[:, None] - centroids, axis=2).argmin(1) == labels
    ).all()

    repartitioned_df = read_table(spark, sample_dir, "ticks").repartition(5)
    assert (
        get_scaled_features_and_labels(
            behaviour.cluster_symbols_by_behaviour(repartitioned_df)
        )[1]
        == labels
    ).all()


def test_small_input_gets_one_cluster_per_distinct_feature_vector(spark):
    changes = {"A": 1.0, "B": -1.0, "C": 3.0, "": 9.0, "D": float("nan")}
    rows = [
        make_tick(0, 0, symbol=symbol, price_change=change)
        for symbol, change in changes.items()
    ]
    ticks_df = create_input_df(spark, "ticks", rows)
    cluster_by_symbol = collect_column_by_key(
        behaviour.cluster_symbols_by_behaviour(ticks_df), "symbol", "cluster_no"
    )
    assert cluster_by_symbol == {"A": 0, "B": 0, "C": 1}


def compute_roc_auc(rows: list[dict], score_column: str) -> float:
    positive_scores, negative_scores = (
        np.array([r[score_column] for r in rows if r["spiked"] is label])
        for label in (True, False)
    )
    return (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2


def test_spike_warning_meets_baseline_auc_on_held_out_day_and_saves_model(
    spark, sample_dir, tmp_path
):
    predictions = collect_rows(
        tuning.spike_early_warning(spark, sample_dir, f"{tmp_path}/model")
    )
    sql = """WITH hours AS (
            SELECT symbol, date_trunc('hour', event_time) AS hour_start,
                max(abs(price_change)) AS peak
            FROM ticks WHERE symbol <> '' AND isfinite(price_change) GROUP BY ALL)
        SELECT a.symbol, a.hour_start, a.peak, b.peak > 2.5 FROM hours AS a JOIN hours AS b
            ON a.symbol = b.symbol AND b.hour_start = a.hour_start + INTERVAL 1 HOUR
        WHERE a.hour_start + INTERVAL 25 HOUR > (SELECT max(arrived_at) FROM ticks)"""
    examples = [tuple(row.values()) for row in collect_rows(run_sql(sample_dir, sql))]
    assert sorted(tuple(row.values())[:4] for row in predictions) == sorted(examples)
    assert compute_roc_auc(predictions, "score") >= compute_roc_auc(
        predictions, "peak_change"
    )

    model = PipelineModel.load(f"{tmp_path}/model")
    examples_df = forecasts.build_spike_examples(read_table(spark, sample_dir, "ticks"))
    prediction = predictions[0]
    rescored_df = forecasts.score_spikes(
        model, examples_df.filter(F.col("hour_start") == prediction["hour_start"])
    )
    assert collect_column_by_key(rescored_df, "symbol", "score")[
        prediction["symbol"]
    ] == pytest.approx(prediction["score"])


def test_outlook_scores_latest_hour_per_symbol_with_saved_or_new_model(spark, tmp_path):
    changes = {"CALM": 0.5, "WILD": -6.0, "": 9.0, "MUTE": float("nan")}
    ticks = [
        make_tick(hour, hour * 3600, symbol=symbol, price_change=change)
        for symbol, change in changes.items()
        for hour in range(60 if symbol == "WILD" else 50)
    ]
    data_dir = write_tables(tmp_path, ticks=ticks)
    held_out_df = tuning.spike_early_warning(spark, data_dir, f"{tmp_path}/model")
    scores = {row["symbol"]: row["score"] for row in collect_rows(held_out_df)}

    outlook_df = tuning.spike_outlook(spark, data_dir, f"{tmp_path}/model")
    assert collect_column_by_key(outlook_df, "symbol", "score") == pytest.approx(scores)
    forecast_hours = collect_column_by_key(outlook_df, "symbol", "forecast_hour")
    assert forecast_hours == {
        "CALM": timestamp_at(hours=50),
        "WILD": timestamp_at(hours=60),
    }
    retrained_scores = collect_column_by_key(
        tuning.spike_outlook(spark, data_dir), "symbol", "score"
    )
    assert retrained_scores["CALM"] < 0.1 and retrained_scores["WILD"] > 0.9


def test_spike_warning_does_not_leak_future_data(spark, tmp_path):
    rng = random.Random(8)
    ticks = [make_tick(i, i * 1800, price_change=rng.gauss(0, 2)) for i in range(200)]
    scored_hour = 75
    cutoff = timestamp_at(hours=scored_hour + 1)
    altered_ticks = [
        tick | {"price_change": 50.0} if tick["event_time"] >= cutoff else tick
        for tick in ticks
    ]
    folders = write_tables(tmp_path / "a", ticks=ticks), write_tables(
        tmp_path / "b", ticks=altered_ticks
    )
    scores = [
        collect_column_by_key(
            tuning.spike_early_warning(spark, folder), "hour_start", "score"
        )[timestamp_at(hours=scored_hour)]
        for folder in folders
    ]
    assert scores[0] == pytest.approx(scores[1])


@pytest.mark.parametrize(
    ("change", "hours", "score"), [(1.0, 40, 0), (9.0, 40, 1), (9.0, 5, 0.5)]
)
def test_score_falls_back_to_base_rate_with_fewer_than_two_classes(
    spark, tmp_path, change, hours, score
):
    ticks = [make_tick(hour, hour * 3600, price_change=change) for hour in range(hours)]
    data_dir = write_tables(tmp_path, ticks=ticks)
    held_out_df = tuning.spike_early_warning(spark, data_dir, f"{tmp_path}/model")
    outlook_df = tuning.spike_outlook(spark, data_dir, f"{tmp_path}/model")
    assert {
        row["score"] for row in collect_rows(held_out_df) + collect_rows(outlook_df)
    } == {score}


def test_estimates_and_models_handle_empty_input(spark, empty_dir):
    assert tuning.approx_distinct_counts(spark, empty_dir).collect() == [
        ("all", 0, 0, 0)
    ]
    for plan in (
        tuning.approx_feed_latency,
        tuning.approx_change_quantiles,
        tuning.symbol_behaviour_clusters,
        tuning.spike_early_warning,
        tuning.spike_outlook,
    ):
        assert plan(spark, empty_dir).count() == 0
