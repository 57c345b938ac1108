"""Tests for how often jobs scan their input and how shared computations handle edge-case rows."""

import math
import random
import re

import pytest
from pyspark.sql import DataFrameWriter

from quotemill.functions.times import DAY
from quotemill.operators.rolling import compute_rolling_24h_stats
from quotemill.operators.screening import screen_ticks
from quotemill.plans.quality import quote_screening_job
from quotemill.plans.signals import rolling_24h_backfill
from quotemill.plans.stores import analytics_store_job
from quotemill.settings import DEFAULT_TOPICS
from quotemill.streaming.consumer import MessageConsumer, Route
from quotemill.streaming.stores import AnalyticsStore
from tests.support import (
    append_rows,
    timestamp_at,
    collect_column_by_key,
    create_input_df,
    get_physical_plan,
    settings,
    make_tick,
)


@pytest.fixture
def scans(spark, monkeypatch):
    """Yield a list that records each Parquet scan made by a write or ``approxQuantile`` call."""
    recorded_scans = []
    dataframe_cls = type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_approx_quantile = dataframe_cls.approxQuantile

    def record_scans(df):
        recorded_scans.extend(
            re.findall(r"^\(\d+\) Scan parquet", get_physical_plan(df), re.MULTILINE)
        )

    def spy_write(writer, path):
        record_scans(writer._df)
        original_write(writer, path)

    def spy_approx_quantile(df, *args):
        record_scans(df)
        return original_approx_quantile(df, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", spy_write)
    monkeypatch.setattr(dataframe_cls, "approxQuantile", spy_approx_quantile)
    # Disable AQE because adaptive plans only show reused exchanges after execution.
    with settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        yield recorded_scans


def test_screening_preserves_duplicates_and_ticks_with_null_time_or_symbol(spark):
    ticks = [
        make_tick(1, 0, 50.0, event_time=None),
        make_tick(2, 0, 60.0, event_time=None),
    ]
    ticks += [
        make_tick(3 + i, i, price)
        for i, price in enumerate([100.0, 100.25, 100.5, 101, 200])
    ]
    ticks += [make_tick(8, 0, symbol=None)] + [make_tick(9, 0, symbol="BBBUSDT")] * 8
    screened_df = screen_ticks(create_input_df(spark, "ticks", ticks))
    assert sorted(
        map(tuple, screened_df.select("tick_id", "median_price", "verdict").collect())
    ) == [
        *[(tick_id, None, "sound") for tick_id in (1, 2)],
        *[(tick_id, 100.5, "sound") for tick_id in (3, 4, 5, 6)],
        (7, 100.5, "stray"),
        (8, None, "unusable"),
        *[(9, 10.0, "sound")] * 7,
        (9, 10.0, "stuck"),
    ]


def test_rolling_24h_stats_preserve_duplicates_and_ticks_with_null_time_or_id(spark):
    ticks = [
        make_tick(1, 0, 70.0, event_time=None),
        make_tick(2, 0, 60.0, event_time=None),
    ]
    ticks += [make_tick(3, 5, 20.0, source=None)] * 2 + [
        make_tick(None, 5, 30.0),
        make_tick(3, 5, 10.0),
    ]
    ticks += [
        make_tick(4, DAY + 5, 15.0),
        make_tick(5, 9 * DAY, 40.0),
        make_tick(6, 5, 99.0, symbol=None),
    ]
    stats_df = compute_rolling_24h_stats(
        create_input_df(spark, "ticks", ticks)
    ).orderBy("tick_id")
    assert stats_df.select(
        "tick_id", "high_24h", "low_24h", "base_price"
    ).collect() == [
        (None, 30.0, 10.0, 60.0),
        *[(tick_id, 70.0, 60.0, 60.0) for tick_id in (1, 2)],
        *[(3, 30.0, 10.0, 60.0)] * 3,
        (4, 30.0, 10.0, 20.0),
        (5, 40.0, 40.0, 15.0),
    ]


def test_consumer_materializes_batch_once_before_routing(spark, tmp_path):
    rows_read = spark.sparkContext.accumulator(0)
    rows_read_before_route = []
    sink_counts = []

    def count_rows_read(record_batches):
        for record_batch in record_batches:
            rows_read.add(record_batch.num_rows)
            yield record_batch

    def decode(messages_df):
        rows_read_before_route.append(rows_read.value)
        return messages_df

    messages = [
        {"message_id": i, "topic": "abc"[i % 3], "arrived_at": timestamp_at()}
        for i in range(30)
    ]
    batch_df = create_input_df(spark, "topic_messages", messages)
    sinks = [lambda df, _: sink_counts.append(df.count())] * 2
    routes = [Route([topic], decode, sinks) for topic in "ab"]
    MessageConsumer(spark, str(tmp_path), routes).process(
        batch_df.mapInArrow(count_rows_read, batch_df.schema), "token"
    )
    assert rows_read_before_route == [30, 30]
    # Sinks run after the payloads are unpersisted, so an unmaterialized cache would reread them.
    assert (rows_read.value, sink_counts) == (30, [10] * 4)


def test_analytics_store_deduplicates_and_reports_invalid_and_unrouted_messages(
    spark, tmp_path
):
    def make_message(message_id, payload, topic=DEFAULT_TOPICS.prices):
        return {
            "message_id": message_id,
            "topic": topic,
            "payload": payload,
            "arrived_at": timestamp_at(),
        }

    # These payloads, including the malformed ones, are synthetic test data.
    quote = '{"symbol": "AAA", "price": 1}'
    messages = [
        make_message(1, quote),
        make_message(2, quote),
        make_message(3, None),
        make_message(4, quote[:-1]),
    ]
    messages += [
        make_message(5, '{"symbol": null}'),
        make_message(6, quote, "stray"),
        make_message(7, quote, None),
    ]
    store_dir = f"{tmp_path}/store"
    for batch in (messages + messages, messages, []):
        append_rows(tmp_path, "topic_messages", batch)
        counts_df = analytics_store_job(spark, str(tmp_path), store_dir, create=True)
    assert collect_column_by_key(counts_df, "target_table", "row_count") == {
        "prices_raw": 2,
        "price_analytics": 2,
    }
    reasons = collect_column_by_key(
        AnalyticsStore(spark, store_dir).loader().rejects(), "message_id", "reason"
    )
    assert reasons == {3: "empty", 4: "not_object", 5: "no_symbol", 6: "unknown_topic"}
