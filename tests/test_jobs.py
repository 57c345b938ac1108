"""Tests for job behavior beyond the main output: reporting, configuration and error handling.

The malformed frames and messages are synthetic test data.
"""

import json
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pyarrow.parquet as pq
import pytest

from quotemill.cli import main
from quotemill.operators import quality, serving
from quotemill.plans import analytics as analytics_plans
from quotemill.plans import candles as candle_plans
from quotemill.plans import feeds as feed_plans
from quotemill.plans import quality as quality_plans
from quotemill.session import FILES_PER_BATCH_SETTING
from quotemill.settings import DEFAULT_TOPICS
from quotemill.sources.brokers import FolderBroker
from quotemill.sources.inputs import stream_table
from quotemill.streaming.dedup import TickDedup
from quotemill.streaming.monitor import get_stream_health
from quotemill.streaming.signals import SignalProcessor
from quotemill.streaming.stores import AnalyticsStore, ServingStore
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


def test_ingest_filters_sources_adds_producer_metadata_and_reports_bad_frames(
    spark, odd_dir, tmp_path
):
    feed_plans.feed_ingest_job(spark, odd_dir, str(tmp_path), ["cedar_websocket"])

    messages = collect_rows(
        FolderBroker(spark, f"{tmp_path}/topics").read(DEFAULT_TOPICS.prices)
    )
    assert sorted(row["message_key"] for row in messages) == [
        "AB-C",
        "LUZEQUSDT",
        "LUZEQUSDT",
    ]
    for message in messages:
        payload = json.loads(message["payload"])
        assert (payload["symbol"], payload["source"]) == (
            message["message_key"],
            "cedar_websocket",
        )
        assert (
            datetime.fromisoformat(payload["produced_at"]) > timestamp_at()
            and payload["producer_id"]
        )
    reasons = {
        row["reason"]
        for row in collect_rows(spark.read.parquet(f"{tmp_path}/unreadable"))
    }
    assert {"empty", "broken", "unknown_venue", "bad_price", "bad_event_ms"} <= reasons
    assert "other_traffic" not in reasons


def test_poll_ingest_reports_failed_and_truncated_polls(spark, odd_dir, tmp_path):
    feed_plans.market_poll_ingest_job(spark, odd_dir, str(tmp_path))
    reasons = {
        row["reason"] for row in collect_rows(spark.read.parquet(f"{tmp_path}/faulty"))
    }
    assert reasons == {"failed_request", "not_a_list", "cut_short"}


def test_missing_table_raises_in_serving_store_but_warns_in_analytics_store(
    spark, tmp_path
):
    store = ServingStore(spark, str(tmp_path))
    store.prices.create()
    with pytest.raises(FileNotFoundError, match=r"\['indicators', 'anomalies'\]"):
        store.loader()
    with pytest.warns(UserWarning, match="prices_raw"):
        AnalyticsStore(spark, str(tmp_path)).loader()


def test_rejected_message_is_counted_and_does_not_overwrite_price(
    spark, tmp_path, caplog
):
    def make_message(
        message_id: int, price: str, topic: str = DEFAULT_TOPICS.prices
    ) -> dict:
        payload = f'{{"symbol": "AAA", "price": {price}, "timestamp": 5}}'
        return {
            "message_id": message_id,
            "topic": topic,
            "payload": payload,
            "arrived_at": timestamp_at(),
        }

    messages = [
        make_message(1, "1"),
        make_message(2, "1.000000005"),
        make_message(3, "-1"),
        make_message(4, "1", "stray"),
    ]
    append_rows(tmp_path, "topic_messages", messages + messages)
    store = ServingStore(spark, str(tmp_path / "store")).create()
    with caplog.at_level("INFO", "quotemill"):
        loader = store.loader().catch_up(
            stream_table(spark, str(tmp_path), "topic_messages")
        )

    assert "2 processed, 1 failed, 1 skipped" in caplog.text
    assert collect_column_by_key(store.prices.read(), "message_id", "price") == {
        2: Decimal("1.00000001")
    }
    reasons = collect_column_by_key(loader.rejects(), "message_id", "reason")
    assert reasons == {3: "price_not_positive", 4: "unknown_topic"}
    assert set(loader.counts().collect()) == {
        (DEFAULT_TOPICS.prices, 2, 1, 0),
        ("stray", 0, 0, 1),
    }


def test_fault_report_matches_consumer_rejects(spark, odd_dir, tmp_path):
    broker = FolderBroker(spark, f"{tmp_path}/topics")
    consumers = {
        "signals": SignalProcessor(spark, f"{tmp_path}/signals", broker).intake,
        "serving": ServingStore(spark, f"{tmp_path}/serving").create().loader(),
        "analytics": AnalyticsStore(spark, f"{tmp_path}/analytics").create().loader(),
    }
    messages_df = stream_table(spark, odd_dir, "topic_messages")
    reject_counts = Counter(
        (name, reject["topic"], reject["reason"])
        for name, consumer in consumers.items()
        for reject in collect_rows(consumer.catch_up(messages_df).rejects())
        if reject["reason"] != "unknown_topic"
    )
    report = collect_rows(quality_plans.message_faults_by_consumer(spark, odd_dir))
    assert {
        (row["consumer"], row["topic"], row["reason"]): row["messages"]
        for row in report
    } == reject_counts
    assert reject_counts["serving", DEFAULT_TOPICS.anomalies, "alert_type_length"] == 1


def test_files_per_batch_setting_splits_backlog_into_micro_batches(spark, tmp_path):
    for tick_id in range(3):
        append_rows(tmp_path, "ticks", [make_tick(tick_id, 0)])
    job = TickDedup(spark, f"{tmp_path}/job")
    with settings(spark, {FILES_PER_BATCH_SETTING: "1"}):
        query = job.start(stream_table(spark, str(tmp_path), "ticks"))
    query.awaitTermination()
    assert (get_stream_health(query).batches, job.kept.read().count()) == (3, 1)


def test_streams_avoid_int96_timestamps_without_changing_session_config(
    spark, tmp_path
):
    data_dir = write_tables(tmp_path, ticks=[make_tick(1, 0)])
    quality_plans.tick_dedup_stream(spark, data_dir, f"{tmp_path}/out")
    (parquet_path,) = tmp_path.glob("out/kept/**/*.parquet")
    assert "INT96" not in {
        column.physical_type for column in pq.ParquetFile(parquet_path).schema
    }
    assert spark.conf.get("spark.sql.parquet.outputTimestampType") == "INT96"


def test_resumable_daily_merge_skips_incomplete_day(spark, tmp_path):
    next_day = timestamp_at(days=1)
    data_dir = write_tables(
        tmp_path, ticks=[make_tick(1, 0), make_tick(2, 1, arrived_at=next_day)]
    )

    def merge_and_count_quotes(**job_options) -> int:
        merged_df = candle_plans.candle_daily_merge(
            spark, data_dir, f"{tmp_path}/out", **job_options
        )
        return merged_df.first().quote_count

    assert merge_and_count_quotes() == 1
    assert merge_and_count_quotes(through=next_day.date()) == 2


@pytest.mark.parametrize(
    ("plan", "settings", "error"),
    [
        (candle_plans.candles_all_periods, {"periods": [5, 7]}, ValueError),
        (analytics_plans.price_analytics_report, {"period_minutes": 120}, ValueError),
        (quality_plans.dataset_freshness, {"fail_on_missing": True}, FileNotFoundError),
    ],
)
def test_plans_raise_on_invalid_periods_or_missing_datasets(
    spark, empty_dir, plan, settings, error
):
    with pytest.raises(error):
        plan(spark, empty_dir, **settings)


def test_missing_dataset_warns_by_default(spark, empty_dir):
    with pytest.warns(UserWarning, match="price_aggregates"):
        quality_plans.dataset_freshness(spark, empty_dir)


def test_missing_column_warns(spark, tmp_path):
    create_input_df(spark, "ticks", [make_tick(1, 0)]).drop("price").write.parquet(
        f"{tmp_path}/ticks.parquet"
    )
    with pytest.warns(UserWarning) as caught_warnings:
        quality_plans.dataset_freshness(spark, str(tmp_path))
    assert "ticks lacks the columns ['price']" in [
        str(warning.message) for warning in caught_warnings
    ]


def test_symbol_filter_normalizes_input_and_never_matches_malformed_symbols(spark):
    ticks_df = create_input_df(
        spark,
        "ticks",
        [make_tick(1, 0), make_tick(2, 0, symbol="B!"), make_tick(3, 0, symbol="CCC")],
    )
    assert [
        row["tick_id"]
        for row in collect_rows(serving.filter_by_symbols(ticks_df, [" aaausdt", "B!"]))
    ] == [1]
    assert serving.filter_by_symbols(ticks_df, ["B!"]).count() == 0
    assert serving.filter_by_symbols(ticks_df, []).count() == 3


def test_validation_splits_valid_and_invalid_ticks(spark):
    ticks_df = create_input_df(
        spark, "ticks", [make_tick(1, 0, high=None), make_tick(2, 0, 0.0, volume=-1.0)]
    )
    valid_df, invalid_df = quality.validate(ticks_df, quality.price_rules())
    assert [row["tick_id"] for row in collect_rows(valid_df)] == [1]
    violations = collect_column_by_key(invalid_df, "tick_id", "broken_rules")
    assert violations == {2: ["price_not_positive", "volume_negative"]}
