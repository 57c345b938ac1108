"""Property-based tests that check invariants on generated ticks."""

import math

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from quotemill.operators.alerts import detect_price_alerts
from quotemill.operators.candles import (
    CANDLE_VALUE_COLUMNS,
    CANDLE_KEY,
    candles,
    merge_candles,
)
from quotemill.operators.history_rows import ticks_to_quotes
from quotemill.operators.quality import reconcile_stores
from tests.support import assert_same_rows, create_input_df, collect_rows, make_tick

NUMERIC_VALUES = st.one_of(
    st.integers(-300, 900).map(lambda cents: cents / 100),
    st.integers(1, 10**7).map(lambda cents: cents / 100),
    st.sampled_from([None, 0.0, math.nan, math.inf, -math.inf]),
)
QUOTES = st.fixed_dictionaries(
    {
        "seconds": st.one_of(st.integers(0, 19), st.integers(-4000, 4000)),
        "symbol": st.sampled_from(["AAA", "AAA", "AAA", "BBB", "", None]),
        "price": NUMERIC_VALUES,
        "price_change": NUMERIC_VALUES,
    }
)
TICKS = st.lists(QUOTES, min_size=60, max_size=150).map(
    lambda quotes: [make_tick(tick_id, **quote) for tick_id, quote in enumerate(quotes)]
)
few_examples = settings(max_examples=8, deadline=None, derandomize=True, database=None)


@few_examples
@given(ticks=TICKS, cut=st.integers(0, 60))
def test_merged_candles_match_single_pass_aggregation(spark, ticks, cut):
    def build_hourly_candles(rows, periods):
        candles_df = candles(
            ticks_to_quotes(create_input_df(spark, "ticks", rows)), periods
        )
        return candles_df.filter("period_minutes = 60")

    merged_df = merge_candles(
        build_hourly_candles(ticks[:cut], [5, 60]).unionByName(
            build_hourly_candles(ticks[cut:], [60])
        )
    )
    columns = [*CANDLE_KEY, *CANDLE_VALUE_COLUMNS, "quote_count"]
    assert_same_rows(
        collect_rows(merged_df.select(columns)),
        collect_rows(build_hourly_candles(ticks, [60]).select(columns)),
    )


@few_examples
@given(ticks=TICKS)
def test_every_volatility_spike_is_also_a_price_movement(spark, ticks):
    alerts = collect_rows(detect_price_alerts(create_input_df(spark, "ticks", ticks)))
    spikes, movements = (
        {
            (alert["tick_id"], abs(alert["price_change"]))
            for alert in alerts
            if alert["alert_type"] == alert_type
        }
        for alert_type in ("VOLATILITY_SPIKE", "PRICE_MOVEMENT")
    )
    assert spikes <= movements
    assert all(math.isfinite(abs_change) for _, abs_change in movements)


@few_examples
@given(ticks=TICKS)
def test_reconciliation_accounts_for_every_quote(spark, ticks):
    for row in collect_rows(reconcile_stores(create_input_df(spark, "ticks", ticks))):
        assert (
            row["appended"]
            == row["refused"] + row["keyed"] + row["resent"] + row["corrected"]
        )
