"""Test report edge cases on small inputs against hand-computed results."""

import math
from operator import itemgetter

import pytest

from quotemill.cli import get_all_plans
from tests.support import timestamp_at, collect_rows, make_tick, write_tables

HOUR, DAY = 3600, 86_400
EPSILON = 1e-6


@pytest.fixture
def report(spark, tmp_path):
    """Return a function that runs a plan on the given tables and collects the named columns, sorted."""

    def run_plan(plan_name: str, columns: str, **tables) -> list:
        result = get_all_plans()[plan_name](spark, write_tables(tmp_path, **tables))
        return sorted(map(itemgetter(*columns.split()), collect_rows(result)))

    return run_plan


def make_closing_ticks(*prices: float) -> list[dict]:
    return [make_tick(i, i * 300, float(price)) for i, price in enumerate(prices)]


def make_snapshots(value_column: str, *rows: tuple) -> list[dict]:
    return [
        {
            "snapshot_id": i,
            "symbol": symbol,
            "event_time": timestamp_at(seconds),
            "arrived_at": timestamp_at(seconds),
        }
        | {"price_change_24h": 1.0, value_column: value}
        for i, (symbol, seconds, value) in enumerate(rows)
    ]


def test_gap_of_exactly_one_minute_ends_alert_episode(report):
    events = [(0, -4.0), (60 - EPSILON, 3.0), (120 - EPSILON, math.nan)]
    alerts = [
        {
            "alert_id": i,
            "symbol": "A",
            "event_time": timestamp_at(seconds),
            "price_change": change,
        }
        for i, (seconds, change) in enumerate(events)
    ]
    actual = report(
        "alert_episodes", "first_time alerts peak_change", alert_inbox=alerts
    )
    assert actual == [(timestamp_at(0), 2, 4.0), (timestamp_at(120 - EPSILON), 1, None)]


def test_failover_breaks_ties_by_name_and_spans_empty_minutes(report):
    sources = [
        {"source": name, "priority": 1, "enabled": name != "a"} for name in "abc"
    ]
    events = [(0, "c"), (59, "b"), (300, "b"), (360, "a"), (361, "c"), (420, "b")]
    ticks = [
        make_tick(i, seconds, source=source)
        for i, (seconds, source) in enumerate(events)
    ]
    columns = "first_minute source previous_source minutes"
    actual = report(
        "source_failover_episodes", columns, ticks=ticks, feed_sources=sources
    )
    assert actual == [
        (timestamp_at(0), "b", None, 2),
        (timestamp_at(360), "c", "b", 1),
        (timestamp_at(420), "b", "c", 1),
    ]


def test_interval_of_exactly_30_seconds_is_not_a_feed_gap(report):
    ticks = [
        make_tick(1, 0),
        make_tick(2, 30),
        make_tick(3, 60 + EPSILON),
        make_tick(4, 10, None, source="other"),
    ]
    actual = report("feed_silence_gaps", "silent_from gap_ms ongoing", ticks=ticks)
    assert actual == [
        (timestamp_at(10), 50_000, True),
        (timestamp_at(30), 30_000, False),
    ]


def test_spread_compares_latest_price_per_source_within_minute(report):
    quotes = [
        (0, 1.0, "b"),
        (0, 10.0, "b"),
        (5, 10.0, "c"),
        (60 - EPSILON, 12.0, "d"),
        (60, 99.0, "a"),
    ]
    ticks = [
        make_tick(i, *quote, source=source) for i, (*quote, source) in enumerate(quotes)
    ]
    actual = report(
        "cross_source_spread", "sources low_source high_source spread_pct", ticks=ticks
    )
    assert actual == [(3, "b", "d", 20.0)]


def test_tick_is_dropped_at_exact_watermark_delay(report):
    ticks = [
        make_tick(1, 22),
        make_tick(2, 19),
        make_tick(3, 20),
        make_tick(4, 0, partition_no=1),
    ]
    actual = report(
        "watermark_delay_loss", "lost_ticks window_seconds delay_ms", ticks=ticks
    )
    assert len(actual) == 10 and [row for row in actual if row[0]] == [
        (1, 20, 500),
        (1, 20, 2000),
    ]


def test_empty_hours_forward_fill_last_price(report):
    ticks = [
        make_tick(1, HOUR - EPSILON, 2.0),
        make_tick(2, HOUR - EPSILON, 3.0),
        make_tick(3, 2 * HOUR, 5.0),
    ]
    actual = report(
        "candles_gap_filled", "hour_start close_price tick_count", ticks=ticks
    )
    assert actual == [
        (timestamp_at(0), 3.0, 2),
        (timestamp_at(HOUR), 3.0, 0),
        (timestamp_at(2 * HOUR), 5.0, 1),
    ]


def test_bollinger_window_drops_first_close_at_15th_close(report):
    columns = "period_start closes_used sma band_state"
    actual = report(
        "candle_bollinger_bands", columns, ticks=make_closing_ticks(24, *[10] * 13, 38)
    )
    assert [row[1:] for row in actual[-2:]] == [
        (14, 11.0, "inside"),
        (14, 12.0, "above"),
    ]


def test_rsi_starts_at_15th_close_and_exactly_70_is_normal(report):
    ticks = make_closing_ticks(10, 10, 17, *[14] * 12, 16)
    actual = report("candle_rsi_states", "period_start rsi rsi_state", ticks=ticks)
    assert [row[1:] for row in actual[-3:]] == [
        (50, "Normal"),
        (70, "Normal"),
        (75, "Overbought"),
    ]


@pytest.mark.parametrize(("flat", "expected"), [(25, []), (26, [(27, "Bullish")])])
def test_earliest_macd_crossover_is_at_27th_close(report, flat, expected):
    actual = report(
        "candle_macd_crossovers",
        "close_no macd_state",
        ticks=make_closing_ticks(*[10] * flat, 20),
    )
    assert actual == expected


def test_max_drawdown_breaks_ties_by_earliest_trough_and_peak(report):
    ticks = make_closing_ticks(8, 10, 10, 5, 20, 10)
    actual = report("max_drawdown", "drawdown_pct peak_time trough_time", ticks=ticks)
    assert actual == [(50.0, timestamp_at(300), timestamp_at(900))]


def test_trend_prediction_is_evaluated_up_to_exactly_one_hour_later(report):
    rows = [
        ("a", 0, 5.0),
        ("A", 0, 6.0),
        ("A", HOUR, 6.0),
        ("A", 2 * HOUR + EPSILON, 9.0),
    ]
    snapshots = make_snapshots("current_price", *rows)
    assert report(
        "trend_outcomes", "calls judged hits", market_snapshots=snapshots
    ) == [(4, 2, 1)]


def test_market_breadth_uses_latest_change_per_symbol(report):
    rows = [("a", 0, -9.0), ("A", 0, 2.0), ("B", 1, 0.0), ("C", 2, -1.0), ("D", 3, 5.0)]
    snapshots = make_snapshots("price_change_24h", *rows, ("D", 4, math.nan))
    columns = "up_symbols down_symbols flat_symbols median_change"
    assert report("market_breadth", columns, market_snapshots=snapshots) == [
        (2, 1, 1, 1.0)
    ]


def test_market_cap_ties_rank_by_name_and_previous_rank_uses_only_prior_day(report):
    rows = [
        ("B", 0, 2.0),
        ("A", DAY - EPSILON, 2.0),
        ("B", DAY, 3.0),
        ("B", 3 * DAY, 1.0),
    ]
    columns = "event_date cap_rank symbol cap_share previous_rank"
    actual = report(
        "market_cap_ranking",
        columns,
        market_snapshots=make_snapshots("market_cap", *rows),
    )
    expected = [("A", 0.5, None), ("B", 0.5, None), ("B", 1.0, 2), ("B", 1.0, None)]
    assert [row[2:] for row in actual] == expected


def test_price_drop_beyond_threshold_is_bearish(report):
    ticks = [
        make_tick(i, 0, price_change=change)
        for i, change in enumerate([2.5, -5.0, 30.0])
    ]
    actual = report(
        "signed_spike_trends", "tick_id trend_direction strength", ticks=ticks
    )
    assert actual == [(1, "bearish", 0.5), (2, "bullish", 1.0)]


def test_volatility_does_not_mix_percentage_and_price_units(report):
    ticks = [
        make_tick(1, 0, 10.0, price_change=-1.0),
        make_tick(2, 300, 16.0, price_change=3.0),
    ]
    actual = report(
        "volatility_by_period", "period_minutes avg_volatility data_points", ticks=ticks
    )
    assert actual == [(1, 2.0, 2), (5, 0.0, 2), (60, 3.0, 1), (1440, 3.0, 1)]


def test_latest_quote_uses_corrected_price_even_if_negative(report):
    ticks = [
        make_tick(1, 5),
        make_tick(2, 5, -3.0, volume=None),
        make_tick(3, 4),
        make_tick(4, 6, math.nan),
    ]
    snapshots = make_snapshots("current_price", ("b", 0, 7.0))
    columns = "symbol current_price current_volume"
    actual = report("latest_quotes", columns, ticks=ticks, market_snapshots=snapshots)
    assert actual == [("AAAUSDT", -3.0, 0.0), ("B", 7.0, 0.0)]


def test_rolling_24h_window_bounds_are_inclusive(report):
    quotes = [
        (9, 100.0),
        (10, 90.0),
        (DAY + 9, 98.0),
        (DAY + 9, 97.5),
        (DAY + 10 + EPSILON, 95.0),
    ]
    ticks = [make_tick(i, *quote, price_change=0.0) for i, quote in enumerate(quotes)]
    columns = "tick_id high_24h low_24h base_price missed_alert"
    assert report("rolling_24h_backfill", columns, ticks=ticks)[1:] == [
        (1, 100.0, 90.0, None, None),
        (2, 100.0, 90.0, 100.0, "PRICE_MOVEMENT"),
        (3, 100.0, 90.0, 100.0, "PRICE_MOVEMENT"),
        (4, 98.0, 95.0, 90.0, "VOLATILITY_SPIKE"),
    ]


def test_eighth_identical_quote_is_stale_and_deviation_at_threshold_is_not_outlier(
    report,
):
    ticks = make_closing_ticks(*[100] * 8, 101.5, 101.6, 0) + [
        make_tick(99, DAY, 500.0)
    ]
    actual = report("quote_screening_job", "tick_id median_price verdict", ticks=ticks)
    verdicts = ["sound", "stuck", "sound", "stray", "unusable", "sound"]
    assert [row[1:] for row in actual[6:]] == list(
        zip([100.0] * 4 + [None] * 2, verdicts)
    )


def test_orders_fill_at_next_close_and_last_position_stays_open(report):
    ticks = make_closing_ticks(*range(30, 15, -1), 10, 200, 20, *range(19, 4, -1), 3)
    columns = "trade_no entry_price exit_price still_open equity"
    actual = report("rsi_rule_backtest", columns, ticks=ticks)
    assert actual == [(1, 10.0, 20.0, False, 2.0), (2, 6.0, 3.0, True, 1.0)]
