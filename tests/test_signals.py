"""Test hand-computed indicator values, window emission timing and message payloads."""

import itertools
import json
import random
import statistics
from functools import reduce
from unittest.mock import Mock

import pytest
from quotemill.operators.technicals import compute_hourly_macd
from quotemill.plans.signals import (
    alert_feed_backfill,
    indicator_backfill,
    indicator_stream,
    signal_stream_job,
)
from quotemill.session import FILES_PER_BATCH_SETTING
from quotemill.settings import DEFAULT_TOPICS
from quotemill.sources.brokers import FolderBroker
from quotemill.sources.inputs import stream_table
from quotemill.sources.tables import KeyedTable
from quotemill.streaming.closed_windows import ClosedWindows
from quotemill.streaming.running_macd import RunningMacd
from quotemill.streaming.signals import IndicatorStream, SignalProcessor
from tests.support import (
    append_rows,
    timestamp_at,
    collect_column_by_key,
    create_input_df,
    collect_rows,
    settings,
    make_tick,
    write_tables,
)


def compute_ema(prices: list[float], span: int) -> float:
    return reduce(lambda ema, price: ema + (price - ema) * 2 / (span + 1), prices)


def read_payloads(broker: FolderBroker, topic: str) -> list[dict]:
    return [
        json.loads(row["payload"])
        for row in collect_rows(broker.read(topic).orderBy("message_id"))
    ]


@pytest.fixture
def broker(spark, tmp_path):
    return FolderBroker(spark, str(tmp_path / "topics"))


@pytest.fixture
def arrive(spark, tmp_path):
    """Return a function that appends ticks to the input and returns the stream of all ticks."""

    def append_ticks(*ticks):
        append_rows(tmp_path, "ticks", ticks)
        return stream_table(spark, str(tmp_path), "ticks")

    return append_ticks


def test_out_of_order_tick_does_not_update_past_macd_hour(spark):
    state_df = compute_hourly_macd(
        create_input_df(spark, "ticks", [make_tick(1, 7200)])
    )
    hourly_df = compute_hourly_macd(
        create_input_df(spark, "ticks", [make_tick(2, 0)]), state_df
    )
    assert collect_column_by_key(hourly_df, "hour_start", "prices_seen") == {
        timestamp_at(7200): 2
    }


def test_window_is_emitted_once_after_500_ms_watermark_delay(
    spark, broker, arrive, tmp_path, caplog
):
    job = IndicatorStream(spark, str(tmp_path / "job"), broker)

    def process_and_read_smas(*ticks) -> list[float]:
        job.catch_up(arrive(*ticks))
        return [
            record["sma"] for record in read_payloads(broker, DEFAULT_TOPICS.indicators)
        ]

    future_dated_tick = make_tick(3, 10**9, 7.0, arrived_at=timestamp_at(20))
    assert (
        process_and_read_smas(
            make_tick(1, 1, 2.0), make_tick(2, 20.499, 50.0), future_dated_tick
        )
        == []
    )
    assert process_and_read_smas(make_tick(4, 19, 4.0), make_tick(5, 20.5, 60.0)) == [
        3.0
    ]
    job.flush()
    late_ticks = make_tick(6, 2, 1000.0), make_tick(7, 21, 1000.0)
    assert sorted(process_and_read_smas(*late_ticks)) == [3.0, 7.0, 55.0]
    assert collect_column_by_key(job.late.read(), "tick_id", "reason") == dict.fromkeys(
        [6, 7], "window_closed"
    )
    assert caplog.text.count("dropped 2 late ticks") == 1


def test_interrupted_flush_completes_before_new_ticks_are_processed(
    spark, broker, arrive, tmp_path, monkeypatch
):
    job = IndicatorStream(spark, str(tmp_path / "job"), broker).catch_up(
        arrive(make_tick(1, 1, 2.0))
    )
    with monkeypatch.context() as patches, pytest.raises(OSError, match="sabotage"):
        patches.setattr(KeyedTable, "replace", Mock(side_effect=OSError("sabotage")))
        job.flush()
    job.catch_up(arrive(make_tick(2, 2, 4.0), make_tick(3, 30, 9.0))).flush()
    assert [
        record["sma"] for record in read_payloads(broker, DEFAULT_TOPICS.indicators)
    ] == [2.0, 9.0]


@pytest.fixture
def signals_after(spark, tmp_path):
    """Return a function that publishes quotes, resumes the job and returns its sorted signals.

    Each quote is (arrival time in seconds, event time in ms from the start, price, volume).
    """
    message_ids = itertools.count()
    start_ms = int(timestamp_at().timestamp() * 1000)

    def run_job(*quotes: tuple, **options) -> list[tuple]:
        messages = [
            {
                "message_id": next(message_ids),
                "topic": DEFAULT_TOPICS.prices,
                "arrived_at": timestamp_at(arrival_seconds),
                "payload": json.dumps(
                    {
                        "symbol": "A",
                        "timestamp": start_ms + offset_ms,
                        "price": price,
                        "volume": volume,
                    }
                ),
            }
            for arrival_seconds, offset_ms, price, volume in quotes
        ]
        append_rows(tmp_path, "topic_messages", messages)
        signals = signal_stream_job(
            spark, str(tmp_path), f"{tmp_path}/out", **options
        ).collect()
        return sorted(
            (row.event_ms - start_ms, row.kind, row.signal_value) for row in signals
        )

    return run_job


def test_future_dated_tick_is_assigned_to_its_event_time_window(signals_after):
    assert (
        signals_after((-10, 1000, 100, 100), (1, 600, -1, 100), corrections=False) == []
    )
    signals = signals_after(
        (2, 13_000, 200, 1000), (31, 31_000, 5, 1), corrections=False
    )
    assert signals == [(13_000, "INDICATOR", 150), (13_000, "VOLUME_SPIKE", 2.5)]


def test_extreme_timestamps_are_windowed_and_stream_resumes_after_final_run(
    signals_after,
):
    nanos = 1_740_000_000 * 10**9
    final_run_signals = [(-nanos, "INDICATOR", 5), (nanos + 1, "INDICATOR", 3)]
    final_run_signals.append((nanos + 1, "VOLUME_SPIKE", 1.5))
    first_batch = (0, nanos, 2, 1), (0, nanos + 1, 4, 3), (0, -nanos, 5, 1)
    assert (
        signals_after(*first_batch, final=True, corrections=False) == final_run_signals
    )
    resumed_signals = signals_after(
        (60, 60_000, 7, 1), (90, 90_000, 8, 1), corrections=False
    )
    assert resumed_signals == sorted([*final_run_signals, (60_000, "INDICATOR", 7)])


def test_late_tick_corrects_windows_without_republishing(
    signals_after, spark, tmp_path
):
    initial_signals = signals_after(
        (1, 1000, 2, 1), (2, 2000, 4, 3), (3600, 3_600_000, 9, 1)
    )
    assert initial_signals == [(2000, "INDICATOR", 3), (2000, "VOLUME_SPIKE", 1.5)]
    assert signals_after((3601, 3000, 6, 2)) == [(3000, "INDICATOR", 4)]
    broker = FolderBroker(spark, f"{tmp_path}/out/topics")
    assert len(read_payloads(broker, DEFAULT_TOPICS.indicators)) == 1


def test_running_macd_reports_out_of_order_tick_from_later_run(spark, arrive, tmp_path):
    job = RunningMacd(spark, str(tmp_path / "job")).catch_up(arrive(make_tick(1, 7200)))
    job.catch_up(
        arrive(make_tick(2, 7199), make_tick(3, 7200), make_tick(4, 0, symbol="NEW"))
    )
    assert collect_column_by_key(job.hours.read(), "symbol", "prices_seen") == {
        "AAAUSDT": 2,
        "NEW": 1,
    }
    assert [row["tick_id"] for row in collect_rows(job.late.read())] == [2]


def test_resumable_run_leaves_last_window_open_by_default(spark, tmp_path):
    def process_and_read_counts(*ticks) -> dict:
        append_rows(tmp_path, "ticks", ticks)
        indicators_df = indicator_stream(spark, str(tmp_path), f"{tmp_path}/out")
        return collect_column_by_key(indicators_df, "bucket_start", "price_count")

    assert process_and_read_counts(make_tick(1, 1)) == {}
    assert process_and_read_counts(make_tick(2, 2), make_tick(3, 21)) == {
        timestamp_at(0): 2
    }


def test_final_flush_waits_for_all_micro_batches(spark, tmp_path):
    for i in range(3):
        append_rows(tmp_path, "ticks", [make_tick(i, i)])
    with settings(spark, {FILES_PER_BATCH_SETTING: "1"}):
        indicators_df = indicator_stream(spark, str(tmp_path))
    assert collect_column_by_key(indicators_df, "bucket_start", "price_count") == {
        timestamp_at(0): 3
    }


def test_processor_publishes_complete_payloads_and_rejects_invalid_messages(
    spark, broker, tmp_path
):
    quotes = [
        {"symbol": "AAA", "price": 2, "volume": 1, "timestamp": 1000},
        {
            "symbol": "AAA",
            "price": 4,
            "volume": 3,
            "timestamp": 2000,
            "price_change": -3,
        },
        {"symbol": "AAA", "price": None},
    ]
    envelope = {
        "topic": DEFAULT_TOPICS.prices,
        "partition_no": 0,
        "arrived_at": timestamp_at(),
    }
    payloads = map(json.dumps, quotes)
    messages = [
        envelope | {"message_id": i, "payload": payload}
        for i, payload in enumerate(payloads)
    ]
    append_rows(tmp_path, "topic_messages", messages)
    job = SignalProcessor(spark, str(tmp_path / "job"), broker)
    job.catch_up(stream_table(spark, str(tmp_path), "topic_messages"), final=True)

    signals = read_payloads(broker, DEFAULT_TOPICS.indicators)
    signals += read_payloads(broker, DEFAULT_TOPICS.anomalies)
    for signal in signals:
        assert (signal.pop("symbol"), signal.pop("tick_id")) == ("AAA", 1)
        assert signal.pop("processed_at") > timestamp_at().timestamp() * 1000
    indicator, movement_alert, volatility_alert, volume_alert = signals
    indicator_fields = {"sma": 3, "ema": pytest.approx(10 / 3), "rsi": 50, "macd": 0}
    band_fields = {"bollinger_upper": 5, "bollinger_lower": 1}
    window_fields = {
        "current_price": 4,
        "price_count": 2,
        "window_start": 1000,
        "window_end": 2000,
    }
    assert indicator == indicator_fields | band_fields | window_fields
    alert_fields = {"price": 4, "timestamp": 2000}
    assert movement_alert.pop("severity") == "medium"
    assert movement_alert == alert_fields | {
        "alert_type": "PRICE_MOVEMENT",
        "price_change": -3,
    }
    assert volatility_alert == alert_fields | {
        "alert_type": "VOLATILITY_SPIKE",
        "price_change": 3,
    }
    volume_fields = {"volume": 3, "mean_volume": 2, "volume_ratio": 1.5}
    assert volume_alert == volume_fields | {
        "alert_type": "VOLUME_SPIKE",
        "timestamp": 2000,
    }
    assert collect_column_by_key(job.intake.rejects(), "message_id", "reason") == {
        2: "no_price"
    }


def test_windows_close_per_symbol_and_dropped_ticks_are_counted(
    spark, arrive, tmp_path
):
    job = ClosedWindows(spark, str(tmp_path / "job"))
    job.catch_up(
        arrive(
            make_tick(1, 1),
            make_tick(2, 20.5),
            make_tick(3, 2),
            make_tick(4, 3, symbol="SLOW"),
        )
    )
    job.catch_up(arrive(make_tick(5, 4), make_tick(6, 5, symbol="SLOW")))

    assert collect_column_by_key(job.closed.read(), "symbol", "price_count") == {
        "AAAUSDT": 1
    }
    assert collect_column_by_key(job.dropped_ticks(), "symbol", "dropped_ticks") == {
        "AAAUSDT": 2
    }
    assert sorted(row["price_count"] for row in collect_rows(job.all_windows())) == [
        1,
        1,
        2,
    ]


@pytest.mark.parametrize("backfill", [indicator_backfill, alert_feed_backfill])
def test_backfill_overwrites_previous_output(spark, tmp_path, backfill):
    for symbol, seconds in (("OLD", 0), ("NEW", 10**7)):
        ticks = [make_tick(1, seconds, symbol=symbol, price_change=9.0)]
        result = backfill(
            spark, write_tables(tmp_path / symbol, ticks=ticks), f"{tmp_path}/out"
        )
    assert {row["symbol"] for row in collect_rows(result)} == {"NEW"}
