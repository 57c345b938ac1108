"""End-to-end tests from raw frames and polls to the dashboard panel, plus store queries."""

import json
import logging
from functools import partial
from pathlib import Path
from unittest.mock import Mock

import pytest
from pyspark.errors import StreamingQueryException

from quotemill import questions
from quotemill.cli import main
from quotemill.live import run_live
from quotemill.operators.candles import ALLOWED_PERIODS
from quotemill.plans.feeds import feeds_to_dashboard_job
from quotemill.settings import DEFAULT_TOPICS
from quotemill.sources.brokers import FolderBroker
from tests.odd_market import odd_market
from tests.support import (
    append_rows,
    timestamp_at,
    collect_column_by_key,
    collect_rows,
    write_tables,
)

NOW = timestamp_at(60)
EXPECTED_PANEL = {
    "symbol": "AAAUSDT",
    "price": 50.0,
    "change_24h": -3.0,
    "direction": "down",
    "rsi": 100.0,
    "rsi_state": "Overbought",
    "macd_state": "Bullish",
}


def make_ticker_frame(
    frame_id: int, seconds: float, price: float, change: float = 0.5
) -> dict:
    fields = {"s": "AAAUSDT", "c": price, "P": change, "v": 1, "h": 99, "l": 1}
    payload = json.dumps(fields | {"E": timestamp_at(seconds).timestamp() * 1000})
    return {
        "frame_id": frame_id,
        "venue": "alder",
        "payload": payload,
        "received_at": timestamp_at(seconds),
    }


# Thirty rising prices in one window, then a tick that closes the window and triggers a spike alert.
FRAMES = [
    *(make_ticker_frame(i, i / 2, 10 + i) for i in range(30)),
    make_ticker_frame(30, 45, 50, change=-3),
]


def write_feeds(data_dir: Path, frames: list[dict]) -> str:
    """Write input tables containing the given frames and one market poll for coin BBB."""
    numeric_fields = [
        "current_price",
        "market_cap",
        "total_volume",
        "price_change_percentage_24h",
    ]
    coin = {"id": "bbb", "symbol": "bbb", "name": "Bbb"} | dict.fromkeys(
        numeric_fields, 2
    )
    poll = {
        "poll_id": 1,
        "http_status": 200,
        "body": json.dumps([coin]),
        "polled_at": timestamp_at(1),
    }
    sources = odd_market()["feed_sources"]
    return write_tables(
        data_dir, feed_frames=frames, market_polls=[poll], feed_sources=sources
    )


def values(df, column: str) -> list:
    return [row[column] for row in collect_rows(df)]


@pytest.fixture(scope="module")
def two_runs(spark, tmp_path_factory):
    """Restart the pipeline mid-window; return the store path, first-run RSI and final panel."""
    base_dir = tmp_path_factory.mktemp("chain")
    data_dir = write_feeds(base_dir, FRAMES[:12])
    store_dir = f"{base_dir}/stores"
    first_run_rsi = collect_column_by_key(
        feeds_to_dashboard_job(spark, data_dir, store_dir), "symbol", "rsi"
    )
    append_rows(base_dir, "feed_frames", FRAMES[12:])
    return store_dir, first_run_rsi, feeds_to_dashboard_job(spark, data_dir, store_dir)


@pytest.fixture
def ask(spark, two_runs):
    return lambda query_fn, *args, **kwargs: query_fn(
        spark, two_runs[0], *args, **kwargs
    )


@pytest.mark.parametrize("resumable", [False, True])
def test_last_window_is_flushed_at_end_of_feed(spark, tmp_path, resumable):
    job_options = {"output": f"{tmp_path}/stores", "final": True} if resumable else {}
    panel_df = feeds_to_dashboard_job(
        spark, write_feeds(tmp_path, FRAMES[:30]), **job_options
    )
    assert panel_df.filter("symbol = 'AAAUSDT'").select(
        "rsi", "macd_state"
    ).first() == (100, "Bullish")


def test_serving_store_queries(ask):
    assert values(ask(questions.latest_prices, []), "price") == [50.0, 2.0]
    assert values(ask(questions.latest_prices), "price") == [50.0, 2.0]
    assert values(ask(questions.latest_prices, [" bbb", "?"]), "price") == [2.0]
    assert values(ask(questions.latest_prices, limit=1), "symbol") == ["AAAUSDT"]
    history_df = ask(questions.price_history, "aaausdt", limit=3, as_of=NOW)
    assert values(history_df, "price") == [50.0, 39.0, 38.0]
    assert values(ask(questions.latest_indicators, "AAAUSDT"), "sma") == [32.5]
    assert values(ask(questions.anomalies, as_of=NOW), "severity") == ["high", "medium"]
    (summary,) = collect_rows(ask(questions.market_summary, NOW))
    assert list(summary.values()) == [NOW, 2, 2, 2, ["BBB", "AAAUSDT"]]


def test_lookback_defaults_to_ending_at_current_time(ask):
    assert ask(questions.price_history, "AAAUSDT").isEmpty()


def test_analytics_store_queries(ask):
    volatility_df = ask(questions.volatility, ["aaausdt", "bbb"], as_of=NOW)
    assert values(volatility_df, "data_points") == [34, 4]
    assert ask(questions.volatility, [], as_of=NOW).isEmpty()
    trends_df = ask(questions.trends, as_of=NOW)
    assert values(trends_df, "trend_direction") == ["up", "bullish", "sideways"]
    assert values(ask(questions.indicator_history, "AAAUSDT", as_of=NOW), "sma_20") == [
        32.5
    ]
    assert values(ask(questions.chart, "AAAUSDT", 168, NOW), "point_price") == [50.0]


@pytest.mark.parametrize("minutes", ALLOWED_PERIODS)
def test_price_analytics_supports_stored_and_derived_periods(ask, minutes):
    (candle,) = collect_rows(
        ask(questions.price_analytics, "AAAUSDT", minutes, as_of=NOW)
    )
    assert (candle["period_minutes"], candle["price_change"]) == (minutes, 40.0)
    assert candle["avg_price"] == pytest.approx((sum(range(10, 40)) + 50) / 31)


def test_store_diagnostic_queries(ask):
    row_counts = collect_column_by_key(ask(questions.table_sizes), "table", "row_count")
    assert (
        row_counts["prices"],
        row_counts["candles"],
        row_counts["anomaly_history"],
    ) == (32, 6, 2)
    loader_counts_df = ask(questions.loader_counts).filter(
        f"topic = '{DEFAULT_TOPICS.prices}'"
    )
    assert collect_column_by_key(loader_counts_df, "store", "processed") == {
        "serving": 31,
        "analytics": 31,
    }
    assert ask(questions.late_ticks).isEmpty()
    updated_tables = {
        "candles",
        "panel",
        "prices",
        "newest_prices",
        "newest_indicators",
    }
    assert set(values(ask(questions.old_versions), "table")) == updated_tables


def test_cli_prints_sql_result_as_json(spark, two_runs, capsys):
    statement = """
        SELECT last_update, price, (SELECT total_symbols FROM market_overview) AS symbols
        FROM latest_prices JOIN prices USING (symbol) WHERE symbol = 'BBB'"""
    main(
        ["ask", "sql", two_runs[0], statement, "--as-of", NOW.isoformat(), "--json"],
        spark,
    )
    result = json.loads(capsys.readouterr().out)
    assert result == {
        "last_update": "2025-02-28T00:00:01+00:00",
        "price": 2.0,
        "symbols": 2,
    }


def test_queries_raise_on_missing_tables_or_invalid_arguments(spark, ask, tmp_path):
    with pytest.raises(FileNotFoundError, match="lacks the tables"):
        questions.latest_prices(spark, str(tmp_path))
    with pytest.raises(ValueError, match="at most 20"):
        ask(questions.volatility, ["AAA"] * 21)
    with pytest.raises(ValueError, match="periods"):
        ask(questions.price_analytics, "AAAUSDT", 10)


@pytest.fixture
def run_until_caught_up(spark, tmp_path, monkeypatch):
    """Return a single-refresh live runner that waits for streams to catch up, not for a timer."""

    def process_all_available(queries, seconds):
        for query in queries:
            query.processAllAvailable()
        return True

    monkeypatch.setattr("quotemill.live.keep_running", process_all_available)
    run_options = {"every": "1 second", "store_every": "1 second", "refreshes": 1}
    return partial(run_live, spark, f"{tmp_path}/stores", **run_options)


def test_live_run_consumes_ticks_from_external_producers(
    spark, tmp_path, run_until_caught_up
):
    messages = [
        (1, "AAA", json.dumps({"symbol": "AAA", "price": 7, "timestamp": 1000}))
    ]
    messages_df = spark.createDataFrame(
        messages, "message_id bigint, message_key string, payload string"
    )
    FolderBroker(spark, f"{tmp_path}/stores/topics").publish(
        messages_df, "ticks", "first"
    )
    panel_df = run_until_caught_up(topics=["ticks", "coins", "readings", "alerts"])
    assert collect_column_by_key(panel_df, "symbol", "price") == {"AAA": 7.0}


def test_live_run_continues_after_failed_refresh(
    run_until_caught_up, monkeypatch, caplog
):
    mock_refresh = Mock(side_effect=[OSError("sabotage"), None])
    monkeypatch.setattr(
        "quotemill.streaming.chain.MarketStores.refresh_panel", mock_refresh
    )
    run_until_caught_up(refreshes=2)
    assert mock_refresh.call_count == 2 and "sabotage" in caplog.text


def test_live_run_stops_all_streams_when_one_fails(spark, tmp_path):
    data_dir = write_feeds(tmp_path, [])
    # Deliberately corrupted for the test.
    (tmp_path / "market_polls.parquet" / "broken.parquet").write_bytes(b"not parquet")
    with pytest.raises(StreamingQueryException, match="broken.parquet"):
        run_live(
            spark, f"{tmp_path}/stores", data_dir, refresh_seconds=120, refreshes=1
        )
    assert not spark.streams.active


def test_empty_input_produces_empty_panel(spark, empty_dir):
    assert feeds_to_dashboard_job(spark, empty_dir).count() == 0
